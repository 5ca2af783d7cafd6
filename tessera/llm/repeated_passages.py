"""Removal of long passages that another document has already.

A suffix of a document begins at each of its words; two suffixes lie below one deep node
of the suffix tree over all texts when their first ``length`` words are equal.  The tree is
built in parts: suffixes are dealt out by a run of words inside their prefix, the one with
the smallest hash.  How much of a prefix that run ends after varies, so neighbouring
suffixes mostly share it and travel together, and equal prefixes always meet in one part.

A task first resolves what it has itself.  Of suffixes with one prefix it passes on only
those of the smallest document, since all others are repeats whatever else there is.  A
passage that a third of all documents hold therefore reaches its part once per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.store import buckets
from tessera.llm.words import Scanner, blocks, sorted_groups

#: Words in the runs that suffixes are dealt out by.
SHORT = 8
NO_ID = np.iinfo(np.int64).max
SPAN = "doc bigint, version bigint, first int, last int"


def smallest_runs(short: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values (fewer at the end)."""
    least, reach = short, 1
    while reach < width:
        step = min(reach, width - reach)
        moved = np.full(len(least), np.iinfo(np.uint64).max, np.uint64)
        moved[:len(least) - step] = least[step:]
        least, reach = np.minimum(least, moved), reach + step
    return least


def suffixes(scanner: Scanner, block: pa.RecordBatch, length: int) -> tuple[np.ndarray, ...]:
    """``node, part, doc, version, at`` of each suffix with at least ``length`` words: the
    hashes of its prefix and of the run that it is dealt out by, and its place."""
    words = scanner.words(block.column("text"))
    node, whole = scanner.runs(words, length)
    short, _ = scanner.runs(words, min(SHORT, length))
    part = smallest_runs(short, length - min(SHORT, length) + 1)
    owner = words.owner()[whole]
    at = np.flatnonzero(whole) - words.first[owner]
    return node[whole], part[whole], *(np.asarray(block.column(c))[owner] for c in ("doc", "version")), at


def repeats(node: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether a smaller document has the same node."""
    order, start = sorted_groups(node, doc)
    node, doc = node[order], doc[order]
    new = np.flatnonzero(np.r_[True, node[1:] != node[:-1]]) if len(node) else start
    least = np.repeat(doc[new], np.diff(np.r_[new, len(doc)]))
    result = np.zeros(len(node), bool)
    result[order] = doc > least
    return result


def joined(doc: np.ndarray, version: np.ndarray, at: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the runs of neighbouring suffixes of one document."""
    new = np.ones(len(at), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (version[1:] != version[:-1]) | (at[1:] != at[:-1] + 1)
    for x in same:
        new[1:] |= x[1:] != x[:-1]
    start = np.flatnonzero(new)
    return start, np.diff(np.r_[start, len(at)])


def spans(doc, version, at, length: int) -> pa.Table:
    order = np.lexsort((at, version, doc))
    doc, version, at = doc[order], version[order], at[order]
    start, count = joined(doc, version, at)
    return pa.table({"doc": doc[start], "version": version[start], "first": at[start].astype(np.int32),
                     "last": (at[start] + count - 1 + length).astype(np.int32)})


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``doc, version, first, last``: word ranges that a smaller document has as well."""
    n = buckets(docs)

    def dealt(found: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        node, part, doc, version, at = (np.concatenate(x) for x in zip(*found))
        known = repeats(node, doc)
        done = spans(doc[known], version[known], at[known], length)
        node, part, doc, version, at = (x[~known] for x in (node, part, doc, version, at))
        start, count = joined(doc, version, at, part)
        bucket = (part[start] % np.uint64(n)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        ids, first = np.unique(bucket[order], return_index=True)
        cut = np.r_[0, np.cumsum(count)]
        out = {name: [] for name in ("doc", "version", "at", "count", "node")}
        for runs in np.split(order, first[1:]):
            out["node"].append(np.concatenate([node[cut[i]:cut[i + 1]] for i in runs]).tobytes())
            for name, x in (("doc", doc[start]), ("version", version[start]), ("at", at[start].astype(np.int32)), ("count", count.astype(np.int32))):
                out[name].append(x[runs].tobytes())
        if len(node):
            yield pa.RecordBatch.from_arrays([pa.array(ids), *(pa.array(x, pa.binary()) for x in out.values())], ["bucket", *out])
        if len(done):
            columns = {name: [done.column(c).to_numpy().tobytes()] for name, c in (("doc", "doc"), ("version", "version"), ("at", "first"), ("count", "last"))}
            yield pa.RecordBatch.from_arrays([pa.array([int(done.column("doc")[0].as_py() % n)], pa.int32()), *(pa.array(x, pa.binary()) for x in columns.values()),
                                              pa.array([None], pa.binary())], ["bucket", *out])

    def scan(batches):
        scanner, found, held = Scanner(), [], 0
        for block in blocks(batches):
            found.append(suffixes(scanner, block, length))
            held += len(found[-1][0])
            if held > 1_000_000:
                yield from dealt(found)
                found, held = [], 0
        if found:
            yield from dealt(found)

    def part_of_tree(table: pa.Table) -> pa.Table:
        own = table.filter(pa.compute.is_valid(table.column("node")))
        done = table.filter(pa.compute.is_null(table.column("node")))
        read = lambda t, name, kind: np.concatenate([np.zeros(0, kind), *(np.frombuffer(x, kind) for x in t.column(name).to_pylist())])
        count = read(own, "count", np.int32)
        doc, version = (np.repeat(read(own, c, np.int64), count) for c in ("doc", "version"))
        first = np.cumsum(count) - count
        at = np.repeat(read(own, "at", np.int32) - first, count) + np.arange(count.sum())
        known = repeats(read(own, "node", np.uint64), doc)
        return pa.concat_tables([spans(doc[known], version[known], at[known], length), pa.table(
            {"doc": read(done, "doc", np.int64), "version": read(done, "version", np.int64),
             "first": read(done, "at", np.int32), "last": read(done, "count", np.int32)})])

    return (docs.select("doc", "version", "text")
            .mapInArrow(scan, "bucket int, doc binary, version binary, at binary, count binary, node binary")
            .groupBy("bucket").applyInArrow(part_of_tree, SPAN))


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id, text, n_words, n_removed``: every row of ``docs`` without the words that
    are covered by ``length`` consecutive words which also start in a document with a
    smaller ``doc_id``.

    Kept words are joined by one space.  Repeats are judged on the texts as they came, not
    on what is left of them.  A null text has no words; a row without ``doc_id`` counts as
    later than all others; rows with one ``doc_id`` do not repeat each other.
    """

    def cut(batches):
        for batch in batches:
            kept, total, removed = [], [], []
            for text, found in zip(batch.column("text"), batch.column("spans")):
                words = (text.as_py() or "").encode().split()
                keep = np.ones(len(words), bool)
                for span in found.as_py() or ():
                    keep[span["first"]:span["last"]] = False
                total.append(len(words))
                removed.append(len(words) - int(keep.sum()))
                kept.append(b" ".join(words if not removed[-1] else [words[i] for i in np.flatnonzero(keep)]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()),
                                              pa.array(removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).withColumns(
        {"doc": F.coalesce("doc_id", F.lit(int(NO_ID))), "version": F.xxhash64("text")})
    found = repeated_spans(docs, length).groupBy("doc", "version").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    return (docs.join(found, ["doc", "version"], "left").select("doc_id", "text", "spans")
            .mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long"))
