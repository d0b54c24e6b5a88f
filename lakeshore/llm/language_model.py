"""Log-probabilities of whole texts from a gated recurrent language model.

The model knows the words that make up most of the training texts, however many
that takes: the most frequent ones up to a share of KNOWN of all words, except
those seen only once. They and the end of a text are dealt by frequency into
classes of about equal counts. A probability is that of the class times those of
the yes-or-no decisions that lead to the word, of which a frequent word has few;
so the outputs of a step grow with the cube root of the vocabulary. The few other
words share one entry, and their own counts divide its probability among them.
It begins as the word frequencies and learns from every training text: each
task trains on its texts by truncated backpropagation, and Spark averages the
changes by tokens. State is carried from window to window, so the score of a
text rests on all of it.

Odd input: NULL and empty texts are their end alone. A NULL id belongs to the
training texts. Repeated rows are each counted and scored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from heapq import heapreplace
from itertools import count, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import cut, read_table

KNOWN = 0.9
HIDDEN = 16
WINDOW = 24
#: Rows of texts that are read side by side. Learning begins with few, for many
#: small steps, and takes more as it has read more.
STREAMS = 512
FIRST_STREAMS = 64
#: Entries that a task has learned for each further row.
PER_STREAM = 1_000
#: Texts of a row on average, and entries of one that is learned.
TEXTS = 8
ROW = 240
RATE = 0.2
#: Weights that travel in one row when the tasks' models are averaged.
PIECE = 16_384
#: Distinct words that a task counts before it passes the counts on.
WORDS_HELD = 200_000

END = b" "  # no word holds a space


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))


def _sums(rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of runs of rows that begin at `first`."""
    if len(rows) > 3 * len(first):  # faster for long runs only
        return np.add.reduceat(rows.astype(float), first, 0).astype(rows.dtype)
    run = np.repeat(np.arange(len(first)), np.diff(first, append=len(rows)))
    return np.stack([np.bincount(run, column) for column in rows.T], 1).astype(rows.dtype)


def _put(table: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """`table[at] = rows`, each row copied as one value."""
    if table.ndim > 1:
        whole = np.dtype((np.void, table[0].nbytes))
        table, rows = table.view(whole)[:, 0], np.ascontiguousarray(rows).view(whole)[:, 0]
    table[at] = rows


class RecurrentModel:
    """`counts` has the count of every entry, most frequent first but for the
    first two. Classes are ranges of entries. So are the two sides of a decision,
    which is named by the first entry of its second side."""

    def __init__(self, counts: np.ndarray, hidden: int = HIDDEN, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.side = next(n for n in count(2) if n ** 3 >= len(counts))
        size = len(counts)
        ends = np.concatenate([[0], np.cumsum(counts + 0.5)])
        middle = (ends[1:] + ends[:-1]) / (2 * ends[-1])
        first = _starts((middle * self.side).astype(int))
        last = np.append(first[1:], size)
        self.of_class = np.repeat(np.arange(len(first)), last - first)
        classes = (ends[last] - ends[first]) / ends[-1]
        self.next = np.zeros((2, size), np.int32)  # the decision behind each side of one; 0: none
        bias = np.zeros(size)
        self.root = np.zeros(len(first), np.int32)
        owner, place = np.arange(len(first)), None
        while len(first):
            more = last - first > 1
            first, last, owner = first[more], last[more], owner[more]
            cuts = np.searchsorted(ends, (ends[first] + ends[last]) / 2).clip(first + 1, last - 1)
            if place is None:
                self.root[owner] = cuts
            else:
                self.next[place[more], owner] = cuts
            bias[cuts] = np.log((ends[last] - ends[cuts]) / (ends[cuts] - ends[first]))
            place = np.tile([0, 1], len(cuts))
            first, last = np.stack([first, cuts], 1).ravel(), np.stack([cuts, last], 1).ravel()
            owner = np.repeat(cuts, 2)
        self.weights = {
            "inputs": rng.normal(0, 0.3, (size, hidden)),
            "gates": rng.normal(0, hidden ** -0.5, (hidden, 3 * hidden)), "gate_bias": np.zeros(3 * hidden),
            "state": rng.normal(0, hidden ** -0.5, (hidden, 3 * hidden)),
            "classes": np.zeros((len(classes), hidden)), "class_bias": np.log(classes),
            "decisions": np.zeros((size, hidden)), "decision_bias": bias}
        self.weights = {name: w.astype(np.float32) for name, w in self.weights.items()}
        self.hidden = hidden
        self.learned = 0
        self.squares: dict[str, np.ndarray] = {}
        self.grads: dict[str, np.ndarray] = {}
        self.touched: dict[str, np.ndarray] = {}

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def load(self, values: np.ndarray) -> None:
        at = 0
        for name, w in self.weights.items():
            self.weights[name] = values[at:at + w.size].reshape(w.shape).astype(np.float32)
            at += w.size

    def window(self, before: np.ndarray, after: np.ndarray, real: np.ndarray, state: np.ndarray, learn: bool):
        """One window of (steps, texts) entries: the log-probability of each
        `after` and the last state; with `learn`, also the gradients, which
        are zero outside the rows in `touched`."""
        w, n = self.weights, self.hidden
        steps, memory, after_step = len(before), [], []
        entered = w["inputs"].take(before.ravel(), 0)
        goes_on = (before != 0)[:, :, None]  # a text begins after an end, without a state
        given = (entered @ w["gates"] + w["gate_bias"]).reshape(steps, -1, 3 * n)
        gates = []
        for t in range(steps):
            state = state * goes_on[t]
            memory.append(state)
            own = state @ w["state"]
            mix = _sigmoid(given[t, :, :2 * n] + own[:, :2 * n])
            keep, reset = mix[:, :n], mix[:, n:]
            new = np.tanh(given[t, :, 2 * n:] + reset * own[:, 2 * n:])
            gates.append((keep, reset, new, own[:, 2 * n:]))
            state = new + keep * (state - new)
            after_step.append(state)
        if learn and not self.grads:
            self.grads = {name: np.zeros_like(value) for name, value in w.items()}
        there = np.flatnonzero(real)
        there = there[np.argsort(after.ravel()[there])]
        hidden = np.concatenate(after_step)
        found, change = self._choose(after.ravel()[there], hidden.take(there, 0), learn)
        scores = np.zeros_like(hidden[:, 0])
        scores[there] = found
        if learn:
            back = np.zeros_like(hidden)
            back[there] = change
            self._backwards(before.ravel(), entered, goes_on, memory, gates, back.reshape(steps, -1, n))
        return scores.reshape(after.shape), state, self.grads if learn else {}

    def _choose(self, target: np.ndarray, hidden: np.ndarray, learn: bool) -> tuple[np.ndarray, np.ndarray]:
        """The log-probability of each `target`, which ascend, and the gradients
        of `hidden`."""
        w, rows, pick = self.weights, np.arange(len(target)), self.of_class[target]
        out = w["classes"] @ hidden.T + w["class_bias"][:, None]
        out -= out.max(0)
        scores = out[pick, rows]
        np.exp(out, out=out)
        total = out.sum(0)
        scores -= np.log(total)
        back = np.zeros_like(hidden)
        if learn:
            out /= total
            out[pick, rows] -= 1
            back = out.T @ w["classes"]
            self.grads["classes"][:], self.grads["class_bias"][:] = out @ hidden, out.sum(1)
        used, node = [], self.root[pick]
        while True:
            more = np.flatnonzero(node)
            if not len(more):
                break
            if len(more) < len(node):
                rows, node = rows[more], node[more]
            given, weights = hidden.take(rows, 0), w["decisions"].take(node, 0)
            second = target[rows] >= node
            lean = np.einsum("ij,ij->i", given, weights) + w["decision_bias"][node]
            lean = np.where(second, lean, -lean)
            scores[rows] += np.minimum(lean, 0) - np.log(1 + np.exp(-np.abs(lean)))
            if learn:
                error = _sigmoid(-lean) * np.where(second, -1, 1).astype(lean.dtype)
                _put(back, rows, back.take(rows, 0) + error[:, None] * weights)
                first = _starts(node)  # ranges ascend with the targets
                used.append(node[first])
                _put(self.grads["decisions"], used[-1], _sums(error[:, None] * given, first))
                self.grads["decision_bias"][used[-1]] = np.add.reduceat(error, first)
            node = self.next.take(second * self.next.shape[1] + node)
        if learn:
            self.touched |= dict.fromkeys(("decisions", "decision_bias"), np.concatenate([*used, np.zeros(0, np.int32)]))
        return scores, back

    def _backwards(self, before, entered, goes_on, memory, gates, back) -> None:
        w, grads, later = self.weights, self.grads, np.zeros_like(memory[0])
        change = np.empty((*back.shape[:2], 3 * self.hidden), back.dtype)
        grads["state"][:] = 0
        for t in reversed(range(len(back))):
            (keep, reset, new, own), total = gates[t], back[t] + later
            d_new = total * (1 - keep) * (1 - new * new)
            d_keep = total * (memory[t] - new) * keep * (1 - keep)
            d_reset = d_new * own * reset * (1 - reset)
            np.concatenate([d_keep, d_reset, d_new], 1, out=change[t])
            through = np.concatenate([d_keep, d_reset, d_new * reset], 1)
            grads["state"] += memory[t].T @ through
            later = (total * keep + through @ w["state"].T) * goes_on[t]
        change = change.reshape(len(before), -1)
        grads["gates"][:], grads["gate_bias"][:] = entered.T @ change, change.sum(0)
        order = np.argsort(before)
        first = _starts(before[order])
        self.touched["inputs"] = found = before[order[first]]
        _put(grads["inputs"], found, _sums((change @ w["gates"].T).take(order, 0), first))

    def _learn(self, tokens: float) -> None:
        """A step along the last gradients, which then are zero again."""
        if not self.squares:
            self.squares = {name: np.full_like(w, 1e-4) for name, w in self.weights.items()}
        for name, grads in self.grads.items():
            rows = self.touched.get(name, np.arange(len(grads)))
            grad = grads.take(rows, 0) / np.float32(tokens)
            squares = self.squares[name].take(rows, 0) + grad * grad
            _put(self.squares[name], rows, squares)
            _put(self.weights[name], rows, self.weights[name].take(rows, 0) - RATE * grad / np.sqrt(squares))
            _put(grads, rows, np.zeros_like(grad))

    def read(self, texts: list[np.ndarray], learn: bool = False) -> np.ndarray:
        """The natural log-probability of each text, an array of entries that
        ends with the end. Texts are read in rows of about the same length."""
        scores = np.zeros(len(texts))
        for start in range(0, len(texts), STREAMS * TEXTS):
            part = range(start, min(start + STREAMS * TEXTS, len(texts)))
            rows = [(0, row, []) for row in range(min(STREAMS, len(part)))]
            for i in sorted(part, key=lambda i: -len(texts[i])):  # always to the shortest row
                size, row, members = rows[0]
                members.append(i)
                heapreplace(rows, (size + len(texts[i]), row, members))
            rows.sort(reverse=True)
            ids = [i for _, _, members in rows for i in members]
            found = self._read_rows(np.concatenate([texts[i] for i in ids]), np.array([size for size, _, _ in rows]), False)
            lengths = np.array([len(texts[i]) for i in ids])
            scores[ids] = np.add.reduceat(found, np.cumsum(lengths) - lengths)
        return scores

    def learn(self, texts: list[np.ndarray]) -> None:
        """Learn from all entries of the texts, cut into rows of the same length.
        What a cut leaves of a text is read like a text of its own."""
        flat, done = np.concatenate(texts), 0
        while done < len(flat):
            streams = min(STREAMS, max(FIRST_STREAMS, self.learned // PER_STREAM))
            part = flat[done:done + streams * ROW]
            done += len(part)
            self.learned += len(part)
            rows = min(streams, -(-len(part) // WINDOW))
            self._read_rows(part, np.array([len(p) for p in np.array_split(part, rows)]), True)

    def _read_rows(self, flat: np.ndarray, sizes: np.ndarray, learn: bool) -> np.ndarray:
        """The log-probability of every entry in rows of the given sizes, longest first."""
        found, first = np.zeros(len(flat)), np.cumsum(sizes) - sizes
        state, last = np.zeros((len(sizes), self.hidden), np.float32), np.zeros(len(sizes), flat.dtype)
        for start in range(0, sizes[0], WINDOW):
            n, place = np.count_nonzero(sizes > start), np.arange(start, min(start + WINDOW, sizes[0]))[:, None]
            real, at = place < sizes[:n], first[:n] + place
            after = np.where(real, flat[np.minimum(at, len(flat) - 1)], 0)
            scores, state, _ = self.window(np.vstack([last[None, :n], after[:-1]]), after, real, state[:n], learn)
            found[at[real]] = scores[real]
            last = after[-1]
            if learn:
                self._learn(real.sum())
        return found


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


def entries(words: list[bytes], numbers: dict[bytes, int]) -> np.ndarray:
    """Words as entries; 0 is the end, which is added, and 1 any word without a number."""
    found = np.zeros(len(words) + 1, np.int32)
    found[:-1] = np.fromiter(map(numbers.get, words, repeat(1)), np.int32, len(words))
    return found


def train(texts: DataFrame, model: RecurrentModel, numbers: dict[bytes, int]) -> None:
    """One pass over all rows of a binary column `text`."""
    def shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, begun = 0, model.flat()
        for batch in batches:
            found = [entries(words_of(text), numbers) for text in batch["text"]]
            tokens += sum(map(len, found))
            model.learn(found)
        if tokens:  # what the task did not meet is zero, which takes no room in a shuffle
            change = (model.flat() - begun).astype(np.float16)
            for piece, at in enumerate(range(0, len(change), PIECE)):
                yield pd.DataFrame({"piece": [piece], "tokens": [float(tokens)], "change": [change[at:at + PIECE].tobytes()]})

    def mean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        totals: Counter = Counter()
        for batch in batches:
            for piece, tokens, change in batch.itertuples(index=False):
                sums[piece] = sums.get(piece, 0) + np.frombuffer(change, np.float16) * np.float64(tokens)
                totals[piece] += tokens
        for piece, values in sums.items():
            yield pd.DataFrame({"piece": [piece], "tokens": [totals[piece]],
                                "change": [(values / totals[piece]).astype(np.float32).tobytes()]})

    row = "piece int, tokens double, change binary"
    pieces = texts.select("text").mapInPandas(shard, row).repartition("piece").mapInPandas(mean, row).collect()
    if pieces:  # together as large as the model
        change = np.frombuffer(b"".join(p.change for p in sorted(pieces, key=lambda p: p.piece)), np.float32)
        model.load(model.flat() + change)


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, c) of all words in a binary column `text`, an END for each text."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                held.update(words_of(text))
                held[END] += 1
                if len(held) > WORDS_HELD:
                    yield pd.DataFrame({"word": [*held], "c": [*held.values()]})
                    held = Counter()
        yield pd.DataFrame({"word": [*held], "c": [*held.values()]})

    return texts.select("text").mapInPandas(counted, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c"))


def least_count(counts: DataFrame, total: int) -> int:
    """The count from which on words are known: those of this count or more
    make up KNOWN of the `total`, or all that were seen twice do not."""
    covered = 0
    for row in counts.where("c > 1").groupBy("c").agg(F.sum("c").alias("tokens")).orderBy(F.desc("c")).collect():
        covered += row.tokens
        if covered >= KNOWN * total:
            return row.c
    return 2


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """`docs` (doc_id, text) with token counts, `base_score` from word counts
    and `score` from the model, which learns where `held_out` is false."""
    docs = docs.select("doc_id", held_out.alias("held_out"), F.col("text").cast("binary").alias("text"))
    training = docs.where(~F.col("held_out"))
    counts = cut(word_counts(training))
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    least = least_count(counts, total)
    top = counts.where((F.col("word") != END) & (F.col("c") >= least)).orderBy(F.desc("c"), "word").collect()
    ends = counts.where(F.col("word") == END).select("c").first()
    rare, rare_words = total - sum(row.c for row in top) - (ends.c if ends else 0), distinct - len(top) - bool(ends)

    numbers = {bytes(row.word): i for i, row in enumerate(top, 2)}
    sizes = np.array([ends.c if ends else 0, rare, *(row.c for row in top)])
    model = RecurrentModel(sizes)
    train(training, model, numbers)
    plain = np.log10((sizes + 0.5) / (total + 0.5 * (distinct + 1)))
    plain[1] = 0  # other words have counts of their own

    @F.pandas_udf("n_tokens long, common long, base double, model double, words array<binary>, times array<long>")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, others = [], []
            for words in map(words_of, batch):
                found.append(entries(words, numbers))
                others.append(Counter(words[i] for i in np.flatnonzero(found[-1] == 1)))
            yield pd.DataFrame({
                "n_tokens": [len(e) for e in found], "common": [np.count_nonzero((e != 1) & (sizes[e] > 0)) for e in found],
                "base": [plain[e].sum() for e in found], "model": model.read(found) / np.log(10),
                "words": [[*c] for c in others], "times": [[*c.values()] for c in others]})

    scored = cut(docs.select("doc_id", "held_out", read("text").alias("found")).select("doc_id", "held_out", "found.*"))
    scored = scored.withColumn("row", F.monotonically_increasing_id())
    others = scored.select("row", F.inline(F.arrays_zip("words", "times"))).join(
        counts.where(F.col("c") < least).withColumnRenamed("word", "words"), "words", "left")
    c = F.coalesce("c", F.lit(0))
    sums = others.groupBy("row").agg(
        F.sum(F.when(c > 0, F.col("times")).otherwise(0)).alias("seen"),
        F.sum(F.col("times") * F.log10((c + 0.5) / (total + 0.5 * (distinct + 1)))).alias("rare_base"),
        F.sum(F.col("times") * F.log10((c + 0.5) / (rare + 0.5 * (rare_words + 1)))).alias("rare_score"))
    return scored.drop("words", "times").join(sums, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("common") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
        (F.col("model") + F.coalesce("rare_score", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; a fifth of them, by a hash of the id, is held out."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 1
    return score_texts(read_table(spark, folder, "documents"), held_out)
