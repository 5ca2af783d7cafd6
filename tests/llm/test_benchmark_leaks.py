"""Test questions found in documents, against a plain search over word windows."""

import re

import pytest

from tessera.llm import benchmark_leaks as leaks

#: Invented questions: a long one, one within another, a short one, ones without words.
ITEMS = [(1, "Which river, in 1907, crossed the OLD town of Évora before the great flood came?"), (20, "the old town of évora BEFORE the great flood came down"),
         (3, "Why not?"), (3, "Why not?"), (4, None), (5, " ?! "), (None, "an item without any id"), (6, "naïve 漢字 test")]
DOCS = [(1, "x " * 30 + "Which river in 1907 crossed -- the old\ntown of Évora, before the great flood came? Nobody knew; why not"), (2, None), (3, ""), (4, "\t?!\n"),
        (5, "whynot why nots swhy not"), (6, "Why not Why not why\x00not"), (6, "an item without any id, NAÏVE_漢字.TEST"), (7, "river in 1907 crossed the old town of évora before"),
        (8, "river in 1907 crossed the old town of évora then"), (9, "clean words " * 5000), (None, "why not")]


def words(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def expected(text):
    own, hit, items = words(text), set(), set()
    for item, question in ITEMS:
        asked = words(question)
        for i in range(max(1, len(asked) - 9) if asked else 0):
            window = asked[i:i + 10]
            for at in range(len(own) - len(window) + 1):
                if own[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    items |= {str(item)} - {"None"}
    return len(own), hit, sorted(items)


@pytest.mark.parametrize("most", [4_000_000, 150])
def test_leaks_equal_a_plain_search(spark, monkeypatch, most):
    monkeypatch.setattr(leaks, "MOST", most)  # the smaller one needs several automata
    docs = spark.createDataFrame([(i, t, "a", 0) for i, t in DOCS], "doc_id long, text string, items string, spans int").repartition(3)
    found = leaks.benchmark_leaks(docs, spark.createDataFrame(ITEMS, "item_id long, text string")).collect()
    got = sorted((str(r.doc_id), r.n_words, sorted(w for s in r.spans for w in range(s.word, s.end_word)), r.items) for r in found)
    assert got == sorted((str(i), n, sorted(hit), items) for i, t in DOCS for n, hit, items in [expected(t)])


def test_spans_lead_to_the_original_text(spark):
    docs, items = spark.createDataFrame(DOCS[:1], "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id long, text string")
    text = DOCS[0][1]
    spans = leaks.benchmark_leaks(docs, items).first().spans
    assert [text[s.start:s.end] for s in spans] == ["Which river in 1907 crossed -- the old\ntown of Évora, before the great flood came", "why not"]


def test_without_items_or_documents(spark):
    docs, items = spark.createDataFrame(DOCS, "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert leaks.benchmark_leaks(docs.where("false"), items).collect() == []
    none = leaks.benchmark_leaks(docs, items.where("false")).collect()
    assert len(none) == len(DOCS) and not any(r.spans or r.items for r in none)
