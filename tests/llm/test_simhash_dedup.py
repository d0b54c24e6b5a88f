import random
from itertools import combinations

import numpy as np
import xxhash

from lakeshore.llm import simhash_dedup as near
from lakeshore.llm.components import connected_components


def smallest_reachable(nodes, links):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_golay_anchors_cover_every_value():
    offsets = near.anchor_offsets(near.CODE_RADIUS)
    assert offsets.shape == (2048, 1) and (offsets >= 0).all()
    values = np.random.default_rng(0).integers(0, 1 << 23, 1000)
    assert (near.syndrome(values ^ offsets[near.syndrome(values)][:, 0]) == 0).all()


def test_linked_fingerprints_meet_at_an_anchor():
    rng = random.Random(2)
    for _ in range(500):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), rng.randint(0, 4)):
            b ^= 1 << bit
        row, cell, home = near.anchors(np.array([a, b], np.uint64))
        assert set(cell[(row == 0) & home]) & set(cell[row == 1])


def test_groups_match_comparing_all_pairs(spark):
    rng = random.Random(4)
    words = [f"word{i}" for i in range(400)]
    texts = [None, "", " \t", "One", "one", "a b c", "A b  c"]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.randint(5, 300))]
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i * 3 + 5, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, fingerprint string")
    prints = {i * 3 + 5: plain_fingerprint(t) for i, t in enumerate(texts)}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    expected = smallest_reachable(prints, links)
    got = near.group_near_duplicates(docs).collect()
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in got} == expected and len(got) == len(texts)
    kept = near.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_crowded_anchors_are_dealt_out_without_losing_links(spark):
    rng = random.Random(6)
    base, prints = rng.getrandbits(63), set()
    for _ in range(300):  # a chain-like cloud of near fingerprints
        value = base
        for bit in rng.sample(range(63), 3):
            value ^= 1 << bit
        prints.add(value)
    prints |= {rng.getrandbits(63) for _ in range(100)}
    frame = spark.createDataFrame([(p,) for p in prints], "print long")
    links = [(a, b) for a, b in combinations(prints, 2) if (a ^ b).bit_count() <= 4]
    expected = {n: c for n, c in smallest_reachable(prints, links).items()}
    got = {r.node: r.component for r in connected_components(near.near_links(frame, anchor_rows=40)).collect()}
    assert {n: got.get(n, n) for n in prints} == expected


def test_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (7, "a b c d e"), (7, "a b c d e"), (None, "z")],
                                 "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in near.group_near_duplicates(docs).collect()), key=str)
    assert got == [(7, 7), (7, 7), (None, 7), (None, None)]
    assert sorted(near.keep_first(docs).collect(), key=str) == [(7, "a b c d e"), (None, "z")]
    assert near.group_near_duplicates(docs.limit(0)).count() == 0


def test_an_id_with_several_texts_loses_only_copies(spark):
    docs = spark.createDataFrame([(1, "a b c d e", 1), (2, "a b c d e", 2), (2, "one two three four", 3),
                                  (3, "one two three four", 4)], "doc_id long, text string, document int")
    kept = near.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect()) == [(1, "a b c d e", 1), (2, "one two three four", 3)]


def test_components_of_paths_and_rings(spark):
    rng = random.Random(8)
    path = list(range(200))
    rng.shuffle(path)
    links = list(zip(path, path[1:])) + [(1000, 1001), (1001, 1002), (1002, 1000), (5000, 5000)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: 0 for n in path} | {n: 1000 for n in (1000, 1001, 1002)}
