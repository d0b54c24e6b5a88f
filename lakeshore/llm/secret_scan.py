"""Credentials in texts: found by one automaton for all rules, and redacted.

All patterns are compiled into a single minimal automaton, which reads each
text once, byte by byte, whatever the number of rules. Only where it reports a
rule are that rule's matches located: leftmost first, as long as possible,
without overlap, and in characters of the text.

Odd input: NULL and empty texts have no secrets. Ties between rules at the same
start are ordered as in RULES, and a text span may count for several rules.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.automaton import Automaton, backwards, beginning, parse
from lakeshore.llm.common import code_points, read_table

#: Kind -> pattern. The first three are the general shapes; the others are the
#: published prefixes of well-known services' credentials, where 16 characters
#: are enough, since a credential may be cut off.
RULES = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]+""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "private_key": r"-----BEGIN ([A-Z]+ )*PRIVATE KEY( BLOCK)?-----",
    "github": r"gh[pousr]_[A-Za-z0-9]{16,}",
    "slack": r"xox[abprs]-[A-Za-z0-9-]{10,}",
    "google": r"AIza[A-Za-z0-9_-]{16,}",
    "stripe": r"[rs]k_live_[A-Za-z0-9]{16,}",
    "web_token": r"eyJ[A-Za-z0-9_-]{8,}[.]eyJ[A-Za-z0-9_-]{8,}[.][A-Za-z0-9_-]{8,}",
}
#: What may stand between two lines of a key: white space, also as written in
#: source code, and marks of quotes and comments.
_BREAK = "([\t\n\r \"'>#*|]|\\\\[nr])+"
#: Kind -> how a match goes on after its rule. A private key goes up to its END
#: line. If that is missing, it goes on for lines of key characters and what is
#: left of a last one.
RESTS = {
    "private_key": "([\t-,.-~]|-[\t-,.-~])*-----END ([A-Z]+ )*PRIVATE KEY( BLOCK)?-----"
                   f"|({_BREAK}[A-Za-z-]+: [A-Za-z0-9,-]+)*({_BREAK}[A-Za-z0-9+/=]{{20,}})+({_BREAK}[A-Za-z0-9+/=]+)?"
                   "|([\n\r]|\\\\[nr])+[A-Za-z0-9+/=]+",
}
GENERAL = ("assign", "access", "hex")

#: A word after "password:" is taken for a value from this length on.
LEAST_VALUE = 6


def _is_value(match: bytes) -> bool:
    """Whether the value that an assignment names is long enough."""
    sign = min(at for at in (match.find(b":"), match.find(b"=")) if at >= 0)
    return len(match[sign + 1:].lstrip(b" ").lstrip(b"\"'")) >= LEAST_VALUE


def _whole(kind: str, node):
    """A parsed rule with what may follow it."""
    return ("chain", [node, ("repeat", parse(RESTS[kind]), 0, 1)]) if kind in RESTS else node


@dataclass
class _Rule:
    kind: str
    search: Automaton
    forwards: Automaton
    backwards: Automaton


class SecretScanner:
    """`rules` map kinds to patterns. The earliest match of a pattern must also
    be the one that is complete first, as with any prefix and a run of
    characters after it.

    Services' credentials begin with rare prefixes, so the combined automaton
    looks for those, and the rule's own automaton decides."""

    def __init__(self, rules: dict[str, str] | None = None):
        parsed = {kind: parse(pattern) for kind, pattern in (rules or RULES).items()}
        self.combined = Automaton([node if kind in GENERAL else beginning(node) for kind, node in parsed.items()],
                                  anywhere=True)
        self.rules = [_Rule(kind, Automaton([node], anywhere=True), Automaton([_whole(kind, node)], anywhere=False),
                            Automaton([backwards(node)], anywhere=False)) for kind, node in parsed.items()]

    def byte_spans(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, rule, end) of every match, sorted."""
        found = []
        for number, end in self.combined.first_ends(data).items():
            rule, done = self.rules[number], 0
            if rule.kind not in GENERAL:
                end = rule.search.first_end(data)
            while end is not None:
                start = end - rule.backwards.longest(data, range(end - 1, done - 1, -1))
                done = start + rule.forwards.longest(data, range(start, len(data)))
                if rule.kind != "assign" or _is_value(data[start:done]):
                    found.append((start, number, done))
                end = rule.search.first_end(data, done)
        return sorted(found)

    def spans(self, data: bytes | None) -> list[tuple[str, int, int]]:
        """(kind, start, end) in characters, by start and then rule."""
        found = self.byte_spans(data or b"")
        at = chars = 0
        places = {}
        for place in sorted({p for start, _, end in found for p in (start, end)}):
            chars += code_points(data[at:place])
            at = places[place] = place
            places[place] = chars
        return [(self.rules[number].kind, places[start], places[end]) for start, number, end in found]

    def redact(self, data: bytes | None) -> bytes | None:
        """The text with each stretch of secrets replaced by its first kind in
        angle brackets."""
        if data is None:
            return None
        parts, done = [], 0
        for start, number, end in self.byte_spans(data):
            if start >= done:
                parts += [data[done:start], f"<{self.rules[number].kind}>".encode()]
            done = max(done, end)
        return b"".join([*parts, data[done:]])


@cache
def _standard_scanner() -> SecretScanner:
    return SecretScanner()


def secret_spans(text: str | Column = "text", rules: dict[str, str] | None = None) -> Column:
    """An array of (kind, start, end) for a text column."""
    scanner = SecretScanner(rules) if rules else _standard_scanner()

    @F.pandas_udf("array<struct<kind: string, start: long, end: long>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(("kind", "start", "end"), span)) for span in scanner.spans(data)]
                             for data in texts], dtype=object)

    return spans((F.col(text) if isinstance(text, str) else text).cast("binary"))


def without_secrets(text: str | Column = "text", rules: dict[str, str] | None = None) -> Column:
    """The text with its secrets replaced; NULL stays NULL."""
    scanner = SecretScanner(rules) if rules else _standard_scanner()

    @F.pandas_udf("binary")
    def redacted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([scanner.redact(data) for data in texts], dtype=object)

    return redacted((F.col(text) if isinstance(text, str) else text).cast("binary")).cast("string")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of secrets of the general kinds, a digest of
    where they are, and all spans as kind:start:end."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    found = read_table(spark, folder, "documents").select("doc_id", secret_spans().alias("found"))
    general = F.filter("found", lambda s: s.kind.isin(*GENERAL))
    counts = [F.size(F.filter("found.kind", F.lit(kind).eqNullSafe)).cast("long").alias(f"n_{kind}")
              for kind in GENERAL]
    return found.select("doc_id", *counts, F.sha2(listed(general), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The documents with secrets replaced in `text` and `n_chars` kept true."""
    return docs.withColumn("text", without_secrets()).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
