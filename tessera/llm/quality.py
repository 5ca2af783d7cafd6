"""A text quality classifier on random-indexing word vectors.

Every word has a fixed sparse random index vector, found by its hash; its word vector is the
sum of the index vectors of its neighbours over the whole corpus.  Word vectors lie in a
table of fixed size, where rare words may share a row.  The same is done for the forms of
words (case, ending, length, repetition), which show shouting, markup, tables and
stuttering in any language.  A document is the mean and spread of its vectors, which a
two-layer network turns into a probability; a temperature fitted on rows that the network
has not seen calibrates it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.labelled import scored, training_rows
from tessera.llm.words import Scanner, Words, blocks, mix

#: Rows of the vector table for forms and, after them, for words; its width; and the entries of an index vector.
FORMS, WORDS, WIDTH, NONZERO = 1 << 13, 1 << 15, 32, 4
ROWS = FORMS + WORDS
#: Tables that one task adds up.
FAN_IN = 64
#: Word vectors that a task looks up at a time.
LOOKED_UP = 1 << 15


def byte_kinds() -> np.ndarray:
    """0 lower case, 1 upper case, 2 digit, 3 other ASCII, 4 part of a longer character."""
    kind = np.full(256, 3, np.uint64)
    kind[97:123], kind[65:91], kind[48:58], kind[128:] = 0, 1, 2, 4
    return kind


def word_forms(words: Words) -> np.ndarray:
    """The row of each word's form in the vector table."""
    data, start, end = words.data, words.start, words.end
    kind, first = byte_kinds(), np.zeros(len(start), bool)
    first[words.first[:-1][np.diff(words.first) > 0]] = True
    again = np.zeros(len(start), np.uint64)
    again[1:] = (words.hash[1:] == words.hash[:-1]) & ~first[1:]
    size = np.minimum(np.log2(np.maximum(end - start, 1)).astype(np.uint64), np.uint64(7))
    last, inner = data[end - 1].astype(np.uint64), data[np.maximum(end - 2, start)]
    code = (((last * np.uint64(8) + kind[inner]) * np.uint64(8) + kind[data[start]]) * np.uint64(8) + size) * np.uint64(2) + again
    return (mix(code) % np.uint64(FORMS)).astype(np.int64)


def table_rows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The rows of each word's form and of the word itself in the vector table."""
    return word_forms(words), FORMS + (words.hash % np.uint64(WORDS)).astype(np.int64)


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the entries of each row's random index vector."""
    random = np.random.default_rng(7)
    return random.integers(0, WIDTH, (ROWS, NONZERO)), random.choice([-1.0, 1.0], (ROWS, NONZERO))


def packed(table: np.ndarray) -> bytes:
    return pa.compress(table.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, ROWS * WIDTH * 8, "zstd"))


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The vectors of all forms and words, from every text of ``docs``: a table of fixed size."""

    def count(batches):
        from pyspark import TaskContext

        scanner, table = Scanner(), np.zeros(ROWS * WIDTH)
        places, signs = index_vectors()
        for block in blocks(batches):
            words = scanner.words(block.column("text"))
            owner = words.owner()
            near = owner[1:] == owner[:-1]
            for row in table_rows(words):
                for own, other in ((row[1:][near], row[:-1][near]), (row[:-1][near], row[1:][near])):
                    for i in range(NONZERO):
                        table += np.bincount(own * WIDTH + places[other, i], signs[other, i], ROWS * WIDTH)
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "sums": [packed(table)]})

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(ROWS * WIDTH)
        for x in table.column("sums"):
            total += unpacked(x.as_buffer())
        return pa.table({"part": [table.column("part")[0].as_py() // FAN_IN], "sums": [packed(total)]})

    tables = docs.select(F.col("text").cast("string")).mapInArrow(count, "part long, sums binary")
    for group in (F.floor(F.col("part") / FAN_IN), F.floor(F.col("part") / FAN_IN), F.lit(0)):
        tables = tables.withColumn("meet", group).groupBy("meet").applyInArrow(add, "part long, sums binary")
    row = tables.first()
    vectors = unpacked(row.sums).reshape(ROWS, WIDTH) if row else np.zeros((ROWS, WIDTH))
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def running_sums(vectors: np.ndarray, rows: np.ndarray, count: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """Sums of the vectors at ``rows``, each taken ``count`` times, and of their squares, up
    to each place in ``cut``.  Few vectors are held at a time."""
    sums, before = np.zeros((2, len(cut), WIDTH)), np.zeros((2, WIDTH))
    for at in range(0, len(rows), LOOKED_UP):
        x = vectors[rows[at:at + LOOKED_UP]].astype(float)
        here = (cut > at) & (cut <= at + LOOKED_UP)
        for i, v in enumerate((x, x * x)):
            v = v * count[at:at + LOOKED_UP, None]
            v[0] += before[i]
            v = np.cumsum(v, 0)
            sums[i, here], before[i] = v[cut[here] - at - 1], v[-1]
    return sums


def pooled(scanner: Scanner, vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Mean and spread of the form and word vectors of each text, and the logarithm of its length."""
    words = scanner.words(texts)
    n, parts = np.diff(words.first), []
    for row in table_rows(words):
        key, count = np.unique(words.owner() * ROWS + row, return_counts=True)
        cut = np.searchsorted(key // ROWS, np.arange(len(n) + 1))
        mean, squares = np.diff(running_sums(vectors, key % ROWS, count, cut), axis=1) / np.maximum(n, 1)[:, None]
        parts += [mean, np.sqrt(np.maximum(squares - mean ** 2, 0))]
    return np.c_[*parts, np.log1p(n)]


class Network:
    """Two layers in numpy, trained by Adam on standardized inputs."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 32, rounds: int = 60, seed: int = 11):
        random = np.random.default_rng(seed)
        self.centre, self.scale, self.temperature = x.mean(0), x.std(0) + 1e-6, 1.0
        self.layers = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), random.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
        order = random.permutation(len(x))
        apart, own = order[:len(x) // 5], order[len(x) // 5:]
        moments, step = [[np.zeros_like(p), np.zeros_like(p)] for p in self.layers], 0
        for _ in range(rounds):
            for rows in np.array_split(random.permutation(own), max(1, len(own) // 128)):
                step += 1
                for p, g, m in zip(self.layers, self._gradients(x[rows], y[rows]), moments):
                    m[0] += 0.1 * (g - m[0])
                    m[1] += 0.001 * (g * g - m[1])
                    p -= 0.003 * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.999 ** step)) + 1e-8)
        if len(apart) and 0 < y[apart].mean() < 1:
            raw, sign = self.raw(x[apart]), 2 * y[apart] - 1
            self.temperature = min(np.geomspace(0.25, 8, 41), key=lambda t: np.logaddexp(0, -sign * raw / t).mean())

    def _gradients(self, x, y):
        x = (x - self.centre) / self.scale
        hidden = np.tanh(x @ self.layers[0] + self.layers[1])
        error = (1 / (1 + np.exp(-(hidden @ self.layers[2] + self.layers[3]))) - y) / len(y)
        back = np.outer(error, self.layers[2]) * (1 - hidden ** 2)
        return x.T @ back + 1e-4 * self.layers[0], back.sum(0), hidden.T @ error, error.sum(keepdims=True)

    def raw(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.centre) / self.scale @ self.layers[0] + self.layers[1]) @ self.layers[2] + self.layers[3]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(x) / self.temperature, -50, 50)))


def fitted(docs: DataFrame, labels: DataFrame, folds: int, held_out: int, most: int):
    """A function from texts to the probability that their quality is 1."""
    vectors = word_vectors(docs)

    def features(batches: Iterator[pa.RecordBatch]):
        scanner = Scanner()
        for block in blocks(batches):
            x = pooled(scanner, vectors, block.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(list(x)), block.column("label")], ["x", "label"])

    rows = training_rows(docs, labels, "quality", folds, held_out, most).mapInArrow(features, "x array<double>, label int").toPandas()
    network = Network(np.stack(rows.x), rows.label.to_numpy(float)) if len(rows) else None

    def probability(scanner: Scanner, texts: pa.Array) -> np.ndarray:
        return network.probability(pooled(scanner, vectors, texts)) if network else np.full(len(texts), 0.5)

    return probability


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2, most: int = 20_000, threshold: float = 0.7) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``: how likely
    ``labels.quality`` is 1, judged by the text alone.

    The network learns from at most ``most`` labelled rows outside the held-out fold.  Null
    and empty texts are scored as texts of no words.  Without labelled rows every score is
    0.5; with one class only, scores lean to that class.
    """
    probability = fitted(docs, labels, folds, held_out, most)

    def score(batches):
        scanner = Scanner()
        for block in blocks(batches):
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(probability(scanner, block.column("text")))], ["doc_id", "score"])

    return scored(docs, score, folds, held_out, threshold)


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5, most: int = 20_000) -> DataFrame:
    """The rows of ``docs`` whose text is of good quality with probability ``least`` or
    more; see ``score_quality`` for what the classifier learns from."""
    probability = fitted(docs, labels, 4, 2, most)

    def keep(batches):
        scanner = Scanner()
        for block in blocks(batches):
            yield block.filter(pa.array(probability(scanner, block.column("text")) >= least))

    docs = docs.withColumn("text", F.col("text").cast("string"))
    return docs.mapInArrow(keep, docs.schema)
