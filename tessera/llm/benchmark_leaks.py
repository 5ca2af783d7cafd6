"""Passages of test questions that stand in documents.

The windows of all questions go into one Aho-Corasick automaton, which every worker holds
and runs once over each text.  Questions and texts are compared by their words in lower
case; the places found are given in the text as it was.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import blocks
from tessera.sources.steps import Versions, stored

#: Characters of windows in one automaton, which takes about 50 bytes for each.  More are
#: dealt to several automata, and the documents are scanned once with each.
MOST = 4_000_000

#: Words are runs of ASCII letters and digits and all characters beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if WORD.match(chr(c)) or c > 127 else 32 for c in range(256))
FOUND = "doc_id long, text string, n_words long, spans array<struct<word: int, end_word: int, start: int, end: int>>, items array<string>"


def windows(items: DataFrame, length: int) -> DataFrame:
    """``window, items``: each run of ``length`` words with the ids of the items that hold
    it; an item of fewer words is one window."""
    words = F.regexp_extract_all(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(f"({WORD.pattern})"), 1)

    def window(at: Column) -> Column:
        return F.array_join(F.slice("words", at, F.lit(length)), " ")

    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - length + 1))
    return (items.select(F.col("item_id").cast("string").alias("item"), words.alias("words")).where("size(words) > 0")
            .select("item", F.explode(F.transform(starts, window)).alias("window"))
            .groupBy("window").agg(F.collect_set("item").alias("items")))


def automaton_of(rows: list) -> ahocorasick.Automaton:
    """Finds each window where it begins and ends with whole words."""
    automaton = ahocorasick.Automaton()
    automaton.add_word("\0", (0, []))  # never occurs; an automaton needs a word
    for r in rows:
        automaton.add_word(f" {r.window} ", (r.window.count(" ") + 1, r.items))
    automaton.make_automaton()
    return automaton


def places(text: str, normal: str, n_words: int, found: list[tuple[int, int]]) -> list[dict]:
    """The runs of words that ``found`` windows cover, by word and by character of ``text``;
    a window is given by its number of words and the end of its last one in ``normal``."""
    gaps = np.flatnonzero(np.frombuffer(normal.encode("utf-32-le"), np.uint32) == 32)
    length, end = np.array(found).T
    end = np.searchsorted(gaps, end)
    change = np.zeros(n_words + 2, np.int64)
    np.add.at(change, end - length + 1, 1)
    np.add.at(change, end + 1, -1)
    edges = np.flatnonzero(np.diff(np.cumsum(change) > 0))
    words = [m.span() for m in WORD.finditer(text)]
    return [{"word": a, "end_word": b, "start": words[a][0], "end": words[b - 1][1]} for a, b in edges.reshape(-1, 2).tolist()]


def scanned(docs: DataFrame, automaton: ahocorasick.Automaton, keep_text: bool) -> DataFrame:
    """``docs`` with what this automaton finds added to their spans and items."""
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            rows = []
            for row in batch.to_pylist():
                text = row["text"] or ""
                words = text.encode().translate(NORMAL).split()
                normal = f" {b' '.join(words).decode()} "
                found = [(n, end, items) for end, (n, items) in shared.value.iter(normal)]
                row["n_words"] = len(words)
                if found:
                    gaps = [-1, *(m.start() for m in re.finditer(" ", normal))] if row["spans"] else []
                    earlier = [(s["end_word"] - s["word"], gaps[s["end_word"] + 1]) for s in row["spans"]]
                    row["spans"] = places(text, normal, len(words), earlier + [f[:2] for f in found])
                    row["items"] = sorted({*row["items"], *(i for *_, items in found for i in items)})
                if not keep_text:
                    row["text"] = None
                rows.append(row)
            yield pa.RecordBatch.from_pylist(rows, batch.schema)

    return docs.mapInArrow(scan, FOUND)


def benchmark_leaks(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """``doc_id, n_words, spans, items`` for each row of ``docs``: the runs of words that
    windows of ``items`` cover, and the sorted ids of those items, as text.

    A window is ``length`` successive words of an item's ``text``, or the whole item if it
    is shorter.  A span gives its first word and the one after its last, counted from 0, and
    the same as characters of the original text.  Null and empty texts have no words, so
    nothing is found in them, and such items are never found.  An item without an id covers
    words but isn't listed.  Without items every document comes back with empty lists.
    """
    searched = stored(windows(items, length), "windows")
    size = searched.agg(F.sum(F.length("window") + 2)).first()[0] or 0
    parts = max(1, -(-size // MOST))
    table = Versions("scanned")
    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.lit(0).cast("long").alias("n_words"),
                        F.expr("cast(array() as array<struct<word: int, end_word: int, start: int, end: int>>)").alias("spans"),
                        F.expr("cast(array() as array<string>)").alias("items"))
    for part in range(parts):
        rows = searched.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == part).collect()
        found = scanned(found, automaton_of(rows), part < parts - 1)
        if part < parts - 1:
            found = table.next(found)
    return found.drop("text")
