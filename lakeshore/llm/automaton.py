"""Byte patterns compiled into deterministic automata.

Patterns use literal characters, `.`-free classes such as [A-Z0-9_], groups,
`|`, the repeats `? * + {m} {m,} {m,n}`, `\\` before a special character, and
`(?i:...)` for A-Z in either case. They are ASCII and never match nothing.
"""

from __future__ import annotations

from functools import cache, reduce
from itertools import count, takewhile

import numpy as np

# A parsed pattern is a frozenset of byte values, ("chain", parts),
# ("either", parts) or ("repeat", part, least, most).


def parse(pattern: str):
    node, rest = _either(pattern, False)
    if rest:
        raise ValueError(f"unbalanced pattern at {rest!r}")
    return node


def _either(text: str, fold: bool):
    parts = []
    while True:
        chain = []
        while text and text[0] not in "|)":
            part, text = _one(text, fold)
            part, text = _repeat(part, text)
            chain.append(part)
        parts.append(("chain", chain))
        if not text.startswith("|"):
            return ("either", parts), text
        text = text[1:]


def _letters(values, fold: bool) -> frozenset:
    chars = "".join(map(chr, values))
    return frozenset((chars + chars.lower() + chars.upper() if fold else chars).encode("ascii"))


def _one(text: str, fold: bool):
    if text.startswith("("):
        folded = text.startswith("(?i:")
        node, rest = _either(text[4 if folded else 1:], fold or folded)
        if not rest.startswith(")"):
            raise ValueError("a group is not closed")
        return node, rest[1:]
    if text.startswith("["):
        inside, _, rest = text[1:].partition("]")
        values, at = [], 0
        while at < len(inside):
            last = at + 2 if inside[at + 1:at + 2] == "-" and at + 2 < len(inside) else at
            values += range(ord(inside[at]), ord(inside[last]) + 1)
            at = last + 1
        return _letters(values, fold), rest
    at = int(text.startswith("\\"))
    return _letters([ord(text[at])], fold), text[at + 1:]


def _repeat(part, text: str):
    if text[:1] in ("?", "*", "+"):
        least, most = {"?": (0, 1), "*": (0, None), "+": (1, None)}[text[0]]
        return ("repeat", part, least, most), text[1:]
    if text.startswith("{"):
        inside, _, rest = text[1:].partition("}")
        least, comma, most = inside.partition(",")
        return ("repeat", part, int(least), int(most) if most else None if comma else int(least)), rest
    return part, text


def backwards(node):
    """The pattern of all matches read from their last byte to their first."""
    if isinstance(node, frozenset):
        return node
    if node[0] == "repeat":
        return ("repeat", backwards(node[1]), *node[2:])
    parts = [backwards(part) for part in node[1]]
    return (node[0], parts[::-1] if node[0] == "chain" else parts)


def beginning(node):
    """The pattern up to its first open repeat. It is found wherever the whole
    one is, and takes far fewer states beside other patterns."""
    return (node[0], [("chain", list(takewhile(lambda part: part[0] != "repeat" or part[3] is not None
                                               if isinstance(part, tuple) else True, chain[1])))
                      for chain in node[1]])


class Automaton:
    """The minimal deterministic automaton of some patterns.

    step[state + symbol] is the next state, where symbol is the class of a
    byte (`symbols`); states are numbered by their offset in `step`. From
    `first_accepting` on, states end a match of the patterns in `accepts`.
    With `anywhere`, a match may begin at every byte, and per pattern only the
    end that comes first is sure to be found; else a match begins at the first
    byte, and the state `dead` is never left.

    Overlapping matches inside a repeat such as [a-z]{20,} would need a state
    for every set of counts. The highest count reaches the end first, so with
    `anywhere` only that one is followed."""

    def __init__(self, patterns: list, anywhere: bool):
        moves: list[tuple[frozenset, int]] = []  # state -> (bytes, next), or no bytes
        silent: list[list[int]] = []
        numbers = count()
        counted: dict[int, tuple[int, int]] = {}  # state -> (open repeat, how often it has matched)

        def new() -> int:
            moves.append((frozenset(), -1))
            silent.append([])
            return next(numbers)

        def build(node, at: int) -> int:
            if isinstance(node, frozenset):
                here, end = new(), new()
                silent[at].append(here)
                moves[here] = (node, end)
                return end
            if node[0] == "chain":
                return reduce(lambda state, part: build(part, state), node[1], at)
            if node[0] == "either":
                end = new()
                for part in node[1]:
                    silent[build(part, at)].append(end)
                return end
            _, part, least, most = node
            run = len(moves)
            for done in range(least):
                at = build(part, at)
                if most is None and isinstance(part, frozenset):
                    counted[at - 1] = run, done
            if most is None:
                loop = new()
                silent[at].append(loop)
                end = build(part, loop)
                silent[end].append(loop)
                if isinstance(part, frozenset):
                    counted[end - 1] = run, least
                return loop
            end = new()
            silent[at].append(end)
            for _ in range(most - least):
                at = build(part, at)
                silent[at].append(end)
            return end

        begin = new()
        ends = {build(node, begin): i for i, node in enumerate(patterns)}

        @cache
        def closed(state: int) -> frozenset:
            seen, todo = {state}, [state]
            while todo:
                for other in silent[todo.pop()]:
                    if other not in seen:
                        seen.add(other)
                        todo.append(other)
            return frozenset(s for s in seen if moves[s][0] or s in ends)

        def furthest(states: frozenset) -> frozenset:
            highest: dict[int, int] = {}
            for run, done in (counted[s] for s in states if s in counted):
                highest[run] = max(done, highest.get(run, 0))
            return frozenset(s for s in states if s not in counted or highest[counted[s][0]] == counted[s][1])

        used = sorted({chars for chars, _ in moves if chars}, key=sorted)
        kinds: dict[tuple, int] = {}
        self.symbols = bytes(kinds.setdefault(tuple(b in chars for chars in used), len(kinds)) for b in range(256))
        examples = [self.symbols.index(i) for i in range(len(kinds))]

        # Subset construction.
        start = closed(begin)
        subsets, table = {start: 0}, []
        for subset in (todo := [start]):
            row = []
            for byte in examples:
                to = frozenset().union(*(closed(moves[s][1]) for s in subset if byte in moves[s][0]))
                if anywhere:
                    to = furthest(to | start)
                if to not in subsets:
                    subsets[to] = len(subsets)
                    todo.append(to)
                row.append(subsets[to])
            table.append(row)
        step = np.array(table)
        ending = [frozenset(ends[s] for s in subset if s in ends) for subset in subsets]

        # Minimisation: split groups of states until all steps agree.
        names: dict[frozenset, int] = {}
        group = np.array([names.setdefault(e, len(names)) for e in ending])
        while True:
            _, finer = np.unique(np.column_stack([group, group[step]]), axis=0, return_inverse=True)
            finer = finer.reshape(-1)
            if finer.max() == group.max():
                break
            group = finer
        members = np.unique(group, return_index=True)[1].tolist()
        members.sort(key=lambda s: (bool(ending[s]), s))
        place = {int(group[s]): i * len(kinds) for i, s in enumerate(members)}
        self.step = [place[int(group[to])] for s in members for to in step[s]]
        self.start = place[int(group[0])]
        self.first_accepting = sum(not ending[s] for s in members) * len(kinds)
        self.accepts = {place[int(group[s])]: tuple(sorted(ending[s])) for s in members if ending[s]}
        nothing = subsets.get(frozenset())
        self.dead = -1 if nothing is None else place[int(group[nothing])]

    def first_ends(self, data: bytes, at: int = 0) -> dict[int, int]:
        """Per pattern the end of the match from `at` on that is complete first."""
        step, state, first, found = self.step, self.start, self.first_accepting, {}
        for end, symbol in enumerate(data[at:].translate(self.symbols), at + 1):
            state = step[state + symbol]
            if state >= first:
                for pattern in self.accepts[state]:
                    found.setdefault(pattern, end)
        return found

    def first_end(self, data: bytes, at: int = 0) -> int | None:
        """As first_ends for a single pattern, reading no further than that end."""
        step, state, first, symbols = self.step, self.start, self.first_accepting, self.symbols
        for end in range(at, len(data)):
            state = step[state + symbols[data[end]]]
            if state >= first:
                return end + 1
        return None

    def longest(self, data: bytes, positions: range) -> int | None:
        """How many of the positions, read in turn, the longest match covers."""
        step, state, first, symbols, best = self.step, self.start, self.first_accepting, self.symbols, None
        for n, at in enumerate(positions, 1):
            state = step[state + symbols[data[at]]]
            if state == self.dead:
                break
            if state >= first:
                best = n
        return best
