"""Toxicity scores by a weighted finite-state grammar over clauses.

Words are read as symbols: insults, threats, targets, negations, reports and everything
else.  One small transducer for each of targets, negation and reported speech rewrites the
symbols of insults and threats in its reach, and their composition reads a clause in one
pass: an insult aimed at someone weighs more than one that is denied or quoted.  Only
clauses that hold an insult or a threat are read.

The grammar's closed word classes are listed here.  Insults are learned from labelled
texts, as whole words and as word beginnings (for inflected languages), with the logarithm
of their odds as weight.  An occurrence counts once for each different word before it, so
that a text copied many times teaches no more than one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.labelled import scored, training_rows
from tessera.llm.quality import Network
from tessera.llm.words import Scanner, Words, blocks, sorted_groups
from tessera.sources.steps import stored

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
#: Words of the closed classes in English, German, French and Spanish.
CLOSED = {
    THREAT: "kill hurt destroy strangle murder töten umbringen tuer frapper matar golpear",
    TARGET: "you your yourself u du dich dir ihr euch toi vous tú usted ustedes vosotros",
    NEGATION: "not no never isn't aren't nicht kein keine nie pas jamais nunca jamás",
    REPORT: "said says called quoted wrote sagte nannte schrieb dit appelé écrit dijo llamó escribió",
}
#: Bytes of the word beginnings that may be learned.
BEGINNINGS = (4, 5, 6)
#: Everything in ASCII that is neither a letter, a digit nor an apostrophe.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum() and b != 39)
CLAUSE_ENDS = b".!?;:\n"


class Transducer:
    """Reads (symbol, weight) pairs and passes them on, changed by its state.

    ``step`` maps (state, symbol) to (next state, factor); state 0 is the start.
    """

    def __init__(self, step: dict[tuple[int, int], tuple[int, float]], states: int):
        self.step, self.states = step, states

    def then(self, other: Transducer) -> Transducer:
        """Both transducers as one: states are pairs, factors multiply."""
        joint = {}
        for (a, symbol), (a_next, x) in self.step.items():
            for b in range(other.states):
                b_next, y = other.step[b, symbol]
                joint[a * other.states + b, symbol] = a_next * other.states + b_next, x * y
        return Transducer(joint, self.states * other.states)

    def read(self, symbols: list[int], weights: list[float]) -> float:
        state, total = 0, 0.0
        for symbol, weight in zip(symbols, weights):
            state, factor = self.step[state, symbol]
            total += weight * factor
        return total


def within(trigger: int, reach: int, factor: float) -> Transducer:
    """Scales what follows ``trigger`` within ``reach`` words."""
    return Transducer({(s, symbol): (reach if symbol == trigger else max(s - 1, 0), factor if s else 1.0)
                       for s in range(reach + 1) for symbol in range(6)}, reach + 1)


def grammar() -> Transducer:
    return within(TARGET, 6, 1.5).then(within(NEGATION, 2, 0.5)).then(within(REPORT, 8, 0.6))


def beginnings(scanner: Scanner, words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """(word numbers, hashes): of whole words, then of the beginnings of longer words."""
    size = words.end - words.start
    found = [(np.arange(len(size)), words.hash)]
    for n in BEGINNINGS:
        long = np.flatnonzero(size > n)
        found.append((long, scanner.byte_hash(words.data, words.start[long], words.start[long] + n) ^ np.uint64(n)))
    return found


def learned_insults(rows: DataFrame, least: int, odds: float) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and weights of words and word beginnings that mark toxic texts."""

    def count(batches):
        scanner = Scanner(lower=True, separators=SEPARATORS)
        for batch in batches:
            terms, before, toxic = [], [], []
            for block in blocks(iter([batch])):
                words = scanner.words(block.column("text"))
                label = block.column("label").to_numpy()[words.owner()]
                for at, key in beginnings(scanner, words):
                    terms.append(key)
                    before.append(words.hash[np.maximum(at - 1, 0)])
                    toxic.append(label[at])
            term, before, toxic = (np.concatenate(x) for x in (terms, before, toxic))
            order, start = sorted_groups(term, before, toxic)
            term, toxic = term[order][start], toxic[order][start]
            new = np.flatnonzero(np.r_[True, term[1:] != term[:-1]])
            bad = np.add.reduceat(toxic, new) if len(new) else new
            yield pa.RecordBatch.from_arrays([pa.array(term[new].view(np.int64)), pa.array(bad.astype(np.int64)),
                                              pa.array(np.diff(np.r_[new, len(term)]) - bad)], ["term", "toxic", "clean"])

    found = (rows.mapInArrow(count, "term long, toxic long, clean long").groupBy("term")
             .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    total = found.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    weight = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5)) - F.log((F.col("all_toxic") + 1) / (F.col("all_clean") + 1))
    total = total.select(F.coalesce("toxic", F.lit(0)).alias("all_toxic"), F.coalesce("clean", F.lit(0)).alias("all_clean")).first()
    marks = (found.where(F.col("toxic") >= least).withColumns({k: F.lit(v) for k, v in total.asDict().items()})
             .select("term", weight.alias("weight")).where(F.col("weight") >= odds).orderBy("term").toPandas())
    return marks.term.to_numpy(np.int64).view(np.uint64), marks.weight.to_numpy(float)


class Reader:
    """Finds and weighs the clauses of texts that hold an insult or a threat."""

    def __init__(self, insults: np.ndarray, weights: np.ndarray):
        self.scanner = Scanner(lower=True, separators=SEPARATORS)
        order = np.argsort(insults)
        self.insults, self.weights, self.grammar = insults[order], weights[order], grammar()
        names = [(word, symbol) for symbol, words in CLOSED.items() for word in words.split()]
        keys = self.scanner.words(pa.array([word for word, _ in names])).hash
        order = np.argsort(keys)
        self.closed, self.symbols = keys[order], np.array([symbol for _, symbol in names])[order]
        self.ends = np.zeros(256, bool)
        self.ends[list(CLAUSE_ENDS)] = True

    def features(self, texts: pa.Array) -> np.ndarray:
        """Sum and largest of the clause weights of each text, damped."""
        words = self.scanner.words(texts)
        result = np.zeros((len(texts), 2))
        weight, symbol = np.zeros(len(words.hash)), np.zeros(len(words.hash), np.int64)
        if not len(weight):
            return result
        place = np.minimum(np.searchsorted(self.closed, words.hash), len(self.closed) - 1)
        symbol[:] = np.where(self.closed[place] == words.hash, self.symbols[place], OTHER)
        weight[symbol == THREAT] = 1.0
        for at, key in beginnings(self.scanner, words) if len(self.insults) else ():
            place = np.minimum(np.searchsorted(self.insults, key), len(self.insults) - 1)
            known = self.insults[place] == key
            weight[at[known]] = np.maximum(weight[at[known]], self.weights[place[known]])
            symbol[at[known]] = INSULT
        owner = words.owner()
        clause = np.cumsum(self.ends[words.data])[words.start] + owner
        for at in np.unique(clause[weight > 0]):
            a, b = np.searchsorted(clause, [at, at + 1])
            value = self.grammar.read(symbol[a:b].tolist(), weight[a:b].tolist())
            result[owner[a], 0] += value
            result[owner[a], 1] = max(result[owner[a], 1], value)
        return np.log1p(result)


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1, most: int = 20_000, threshold: float = 0.7,
                   least: int = 8, odds: float = 3.0) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``: how likely
    ``labels.toxic`` is 1, judged by the text alone.

    Insults and the scale of scores are learned from at most ``most`` labelled rows outside
    the held-out fold; an insult needs ``least`` different contexts in toxic texts and log
    odds of ``odds``.  Null and empty texts are scored as texts without a clause.  Without
    labelled rows every score is 0.
    """
    rows = stored(training_rows(docs, labels, "toxic", folds, held_out, most), "labelled-texts")
    insults, weights = learned_insults(rows, least, odds)

    def features(batches):
        reader = Reader(insults, weights)
        for block in blocks(batches):
            x = reader.features(block.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(x[:, 0]), pa.array(x[:, 1]), block.column("label")], ["total", "most", "label"])

    known = rows.mapInArrow(features, "total double, most double, label int").toPandas()
    network = Network(known[["total", "most"]].to_numpy(), known.label.to_numpy(float), hidden=4) if len(known) else None

    def score(batches):
        reader = Reader(insults, weights)
        for block in blocks(batches):
            x = reader.features(block.column("text"))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(network.probability(x) if network else np.zeros(len(x)))], ["doc_id", "score"])

    return scored(docs, score, folds, held_out, threshold)
