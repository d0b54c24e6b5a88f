"""Benchmark decontamination: texts that contain a benchmark item.

Every item becomes a SimHash fingerprint of its word shingles. In a text,
windows as long as an item get fingerprints too, and a window is a candidate
when its fingerprint lies within `radius` bits of an item's. Candidates come
from an index over the eight bytes of the fingerprint: two fingerprints within
`radius` bits agree up to radius / 8 bits in one byte at least, so none is
missed. A candidate counts when the exact similarity of the two shingle bags,
shared over united occurrences, reaches `similarity`.

Windows without any shingle of an item cannot pass the exact test, so
fingerprints are made only around shingles that some item has, and only of the
lengths of those items. Clean texts cost one look-up per word.

The benchmark is a stated query set: it is sent to the executors in blocks of
`block_items` items, each of which meets every text.

Odd input: NULL, empty and short texts have no leaks; NULL items and items of
fewer than `shingle` words are no evidence and match nothing. A text shorter
than an item is compared as one window. Repeated rows are each reported. All
texts of an item id that repeats are compared; the id is reported once a block.
Of windows that are equally similar to an item, the first found is reported.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Similar bags of a dozen shingles differ in 10 of 64 bits on average; 24 is five deviations more.
RADIUS = 24
BLOCK_ITEMS = 20_000

WORD = re.compile(r"\w+")

#: Odd factors that mix the words of a shingle; any odd 64-bit numbers would do.
FACTORS = np.array([xxhash.xxh64_intdigest(str(i)) | 1 for i in range(64)], np.uint64)


def words_of(text: str | None) -> list[str]:
    """Letters and digits in lower case; punctuation and white space separate."""
    return WORD.findall(text.lower()) if text else []


class _Numbers(dict):
    """Word numbers from 1; any other word is 0."""

    def __missing__(self, word: str) -> int:
        return 0


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash for every run of `width` word hashes."""
    count = len(words) - width + 1
    mixed = np.zeros(max(0, count), np.uint64)
    for i in range(width):
        mixed += words[i:i + len(mixed)] * FACTORS[i]
        mixed ^= mixed >> np.uint64(29)
    mixed *= FACTORS[width]
    return mixed ^ (mixed >> np.uint64(32))


def window_prints(hashes: np.ndarray, size: int) -> np.ndarray:
    """The SimHash of every run of `size` shingle hashes."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    sums = np.zeros((len(hashes) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=sums[1:])
    ones = sums[size:] - sums[:-size]
    return np.packbits(2 * ones > size, axis=1, bitorder="little").view("<u8")[:, 0]


def word_hashes(words: list[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(word) for word in words), np.uint64, len(words))


class BenchmarkIndex:
    """Fingerprints and shingles of one block of items."""

    def __init__(self, items: list[tuple], shingle: int = SHINGLE_WORDS, similarity: float = SIMILARITY,
                 radius: int = RADIUS):
        self.shingle, self.similarity, self.radius = shingle, similarity, radius
        self.numbers = _Numbers()
        self.keys: list = []
        self.bags: list[Counter] = []
        by_length: dict[int, list] = defaultdict(list)
        lengths: dict[tuple, set[int]] = defaultdict(set)
        for key, text in items:
            words = words_of(text)
            if len(words) < shingle:
                continue
            for word in words:
                self.numbers.setdefault(word, len(self.numbers) + 1)
            grams = self._grams(words)
            self.keys.append(key)
            self.bags.append(Counter(grams))
            for gram in grams:
                lengths[gram].add(len(words))
            by_length[len(words)].append((len(self.bags) - 1, window_prints(shingle_hashes(word_hashes(words), shingle),
                                                                            len(grams))[0]))
        self.lengths = dict(lengths)
        self.by_length = {n: self._blocks([item for item, _ in own], np.array([p for _, p in own], np.uint64))
                          for n, own in by_length.items()}

    def _grams(self, words: list[str]) -> list[tuple]:
        return list(zip(*(words[i:] for i in range(self.shingle))))

    def _blocks(self, numbers: list[int], prints: np.ndarray) -> tuple:
        """near[b, v, i]: byte b of item i's fingerprint is close enough to v."""
        own = prints.astype("<u8").view(np.uint8).reshape(-1, 8)
        values = np.arange(256, dtype=np.uint8)
        near = np.bitwise_count(own.T[:, None, :] ^ values[None, :, None]) <= self.radius // 8
        return numbers, prints, near

    def _candidates(self, length: int, prints: np.ndarray) -> Iterator[tuple]:
        """(item, window) pairs within the radius."""
        numbers, items, near = self.by_length[length]
        own = prints.astype("<u8").view(np.uint8).reshape(-1, 8)
        found = near[0, own[:, 0]]
        for block in range(1, 8):
            found = found | near[block, own[:, block]]
        window, item = np.nonzero(found)
        close = np.bitwise_count(prints[window] ^ items[item]) <= self.radius
        return zip([numbers[i] for i in item[close]], window[close].tolist())

    def leaks(self, text: str | None) -> list[tuple]:
        """(item, similarity, first word, words) of the best window per item found."""
        words = words_of(text)
        width = self.shingle
        if len(words) < width:
            return []
        known = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)) > 0
        runs = np.flatnonzero(np.convolve(known, np.ones(width, np.int64), "valid") == width)
        wanted: dict[int, list[int]] = defaultdict(list)
        for at in runs.tolist():
            for length in self.lengths.get(tuple(words[at:at + width]), ()):
                wanted[length].append(at)
        best: dict = {}
        for length, hits in wanted.items():
            size = min(length, len(words))
            for first, last in _regions(hits, size - width, len(words) - size):
                part = words[first:last + size]
                prints = window_prints(shingle_hashes(word_hashes(part), width), size - width + 1)
                grams = self._grams(part)
                for item, at in self._candidates(length, prints):
                    shared = (self.bags[item] & Counter(grams[at:at + size - width + 1])).total()
                    alike = shared / (self.bags[item].total() + size - width + 1 - shared)
                    key = self.keys[item]
                    if alike >= self.similarity and alike > best.get(key, (0,))[0]:
                        best[key] = (alike, first + at, size)
        return [(item, *found) for item, found in sorted(best.items())]


def _regions(hits: list[int], before: int, last_start: int) -> Iterator[tuple[int, int]]:
    """Ranges of window starts whose windows hold one of the ascending hits."""
    first = last = None
    for hit in hits:
        a, b = min(max(0, hit - before), last_start), min(hit, last_start)
        if first is None:
            first, last = a, b
        elif a <= last + 1:
            last = max(last, b)
        else:
            yield first, last
            first, last = a, b
    if first is not None:
        yield first, last


def benchmark_leaks(items: DataFrame, text: str | Column = "text", key: str = "item_id",
                    item_text: str = "text", block_items: int = BLOCK_ITEMS, **options) -> Column:
    """A column of the leaks in a text column: an array of (item_id, similarity,
    first_word, n_words). `options` go to BenchmarkIndex."""
    kind = f"array<struct<item_id: {items.schema[key].dataType.simpleString()}, similarity: double, " \
           "first_word: int, n_words: int>>"
    source = F.col(text) if isinstance(text, str) else text
    rows = ((row[0], row[1]) for row in
            items.select(key, item_text).where(F.col(key).isNotNull()).distinct().toLocalIterator())
    columns = []
    while block := list(islice(rows, block_items)):
        columns.append(_leak_column(items.sparkSession, BenchmarkIndex(block, **options), kind)(source))
    return F.concat(*columns) if columns else F.array().cast(kind)


def _leak_column(spark: SparkSession, index: BenchmarkIndex, kind: str):
    shared = spark.sparkContext.broadcast(index)

    @F.pandas_udf(kind)
    def leaks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ("item_id", "similarity", "first_word", "n_words")
        for texts in batches:
            yield pd.Series([[dict(zip(names, leak)) for leak in shared.value.leaks(text)] for text in texts],
                            dtype=object)

    return leaks


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document and benchmark item found in it."""
    docs = read_table(spark, folder, "documents")
    found = benchmark_leaks(read_table(spark, folder, "benchmark"))
    return docs.select("doc_id", F.explode(found).alias("leak")).select("doc_id", "leak.*")


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents in which no benchmark item is found."""
    return docs.where(F.size(benchmark_leaks(items)) == 0)
