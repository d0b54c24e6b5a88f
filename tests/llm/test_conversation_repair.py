import random
import re
from hashlib import sha256

from lakeshore.llm import conversation_repair as repair

TURNS = "conv_id long, turn long, role string, text string"


def all_scripts(turns, limit):
    """(cost, edits, roles) of every way to a sound conversation up to a cost, by
    trying all edits, without any idea of states."""
    n = len(turns) // 2
    found, open_ways = [], [(0, 0, "", "")]
    while open_ways:
        at, cost, edits, roles = open_ways.pop()
        if cost > limit or not re.fullmatch("(s?(ua)*u?)?", roles):
            continue
        if at == n and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, edits, roles))
        for role in "ua":
            open_ways.append((at, cost + 2, edits + "I", roles + role))
        if at < n:
            role, fault = turns[2 * at:2 * at + 2]
            open_ways.append((at + 1, cost + 3, edits + "D", roles))
            if fault in "-t":
                extra = fault == "t"
                open_ways += [(at + 1, cost + extra, edits + "K", roles + role)]
                open_ways += [(at + 1, cost + 2 + extra, edits + "R", roles + new) for new in "ua"]
    return found


def made_up_marks(rng, n):
    return "".join(rng.choice("uuuaaasx") + rng.choice("-----btd") for _ in range(n))


def test_least_script_of_all_is_found():
    rng = random.Random(1)
    for _ in range(300):
        turns = made_up_marks(rng, rng.randint(1, 5))
        cost, (edits,), _ = repair.repair((turns,))
        assert (cost, edits) == min(all_scripts(turns, cost))[:2], turns


def test_pieces_give_the_same_as_a_whole():
    rng = random.Random(2)
    for _ in range(60):
        turns = made_up_marks(rng, 12)
        cut = sorted(rng.sample(range(2, 24, 2), 2))
        cost, edits, _ = repair.repair((turns[:cut[0]], turns[cut[0]:cut[1]], turns[cut[1]:]))
        whole = repair.repair((turns,))
        assert (cost, "".join(edits)) == (whole[0], whole[1][0])


# Made-up chat turns.
CHATS = [
    (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"), (1, 3, "assistant", "And then?"),
    (2, 0, "user", " \n"), (3, None, None, "Who?"), (3, None, None, "Who?"),
    (4, 0, "system", "Be brief."), (4, 1, "user", "Go on"), (None, 5, "assistant", None),
]


def test_reports_and_turns(spark):
    turns = spark.createDataFrame(CHATS, TURNS).selectExpr("*", "'other' AS cost")
    found = {r.conv_id: r for r in repair.repair_reports(turns).collect()}
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    assert {key: tuple(row[n] for n in numbers) for key, row in found.items()} == {
        1: (1, 0, 0, 0, 1, 2, "KKIK"), 2: (0, 1, 0, 0, 0, 3, "D"), 3: (0, 0, 1, 0, 1, 6, "DD"),
        4: (0, 0, 0, 1, 0, 3, "KKI"), None: (0, 1, 0, 0, 0, 3, "D")}
    text = "user:Hello.\nassistant:Hi!\nuser:\nassistant:And then?"
    assert found[1].repaired_sha256 == sha256(text.encode()).hexdigest()
    assert found[2].repaired_sha256 == sha256(b"").hexdigest()
    rows = sorted(map(tuple, repair.repaired_turns(turns.where("conv_id = 1")).collect()))
    assert [f"{role}:{text}" for _, _, role, text in rows] == text.split("\n")
    assert [turn for _, turn, *_ in rows] == [0, 1, 2, 3]
    assert repair.repair_reports(turns.limit(0)).count() == 0


def test_long_conversation_and_text(spark):
    """One conversation of many pieces, with a very long turn; both made up."""
    n = 3 * repair.PIECE + 7
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}." if i else "x" * 2_000_000 + ".") for i in range(n)]
    turns = spark.createDataFrame(rows, TURNS)
    row = repair.repair_reports(turns).first()
    assert (row.cost, row.audit, row.gaps, row.illegal) == (2, "K" * n + "I", 0, 0)
    text = "\n".join(f"{role}:{text}" for _, role, text in
                     sorted((r.turn, r.role, r.text) for r in repair.repaired_turns(turns).collect()))
    assert row.repaired_sha256 == sha256(text.encode()).hexdigest()
