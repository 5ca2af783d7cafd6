"""Text analysis: the Porter steps on the paper's examples, and top terms per group
against a brute-force count in plain Python."""

import collections
import math

import pytest
import regex

from tessera.functions import porter
from tessera.functions.text import STOP_WORDS, TOKEN_PATTERN
from tessera.operators import text

STEP1A = {"caresses": "caress", "ponies": "poni", "ties": "ti", "caress": "caress", "cats": "cat"}
STEP1B = {"feed": "feed", "agreed": "agree", "plastered": "plaster", "bled": "bled",
          "motoring": "motor", "sing": "sing", "conflated": "conflate", "troubled": "trouble",
          "sized": "size", "hopping": "hop", "tanned": "tan", "falling": "fall",
          "hissing": "hiss", "fizzed": "fizz", "failing": "fail", "filing": "file"}
STEP1C = {"happy": "happi", "sky": "sky"}
STEP2 = {"relational": "relate", "conditional": "condition", "rational": "rational",
         "valenci": "valence", "hesitanci": "hesitance", "digitizer": "digitize",
         "conformabli": "conformable", "radicalli": "radical", "differentli": "different",
         "vileli": "vile", "analogousli": "analogous", "vietnamization": "vietnamize",
         "predication": "predicate", "operator": "operate", "feudalism": "feudal",
         "decisiveness": "decisive", "hopefulness": "hopeful", "callousness": "callous",
         "formaliti": "formal", "sensitiviti": "sensitive", "sensibiliti": "sensible"}
STEP3 = {"triplicate": "triplic", "formative": "form", "formalize": "formal",
         "electriciti": "electric", "electrical": "electric", "hopeful": "hope", "goodness": "good"}
STEP4 = {"revival": "reviv", "allowance": "allow", "inference": "infer", "airliner": "airlin",
         "gyroscopic": "gyroscop", "adjustable": "adjust", "defensible": "defens",
         "irritant": "irrit", "replacement": "replac", "adjustment": "adjust",
         "dependent": "depend", "adoption": "adopt", "homologou": "homolog",
         "communism": "commun", "activate": "activ", "angulariti": "angular",
         "homologous": "homolog", "effective": "effect", "bowdlerize": "bowdler"}
STEP5 = {"probate": "probat", "rate": "rate", "cease": "ceas", "controll": "control", "roll": "roll"}


@pytest.mark.parametrize("fn,cases", [
    (porter._step1a, STEP1A), (porter._step1b, STEP1B), (porter._step1c, STEP1C),
    (lambda w: porter._replace_longest(w, porter._STEP2, 0), STEP2),
    (lambda w: porter._replace_longest(w, porter._STEP3, 0), STEP3),
    (porter._step4, STEP4), (porter._step5, STEP5)])
def test_porter_steps(fn, cases):
    for word, want in cases.items():
        assert fn(word) == want, word


def test_porter_whole_words():
    assert porter.stem("running") == "run"
    assert porter.stem("fitted") == "fit"
    assert porter.stem("lovely") == "love"
    assert porter.stem("i'm") == "i'm"
    assert porter.stem("is") == "is"
    assert porter.stem(None) is None


def _analyze(t):
    toks = regex.findall(TOKEN_PATTERN, t.lower())
    toks = [regex.sub(r"['’]s$", "", x) for x in toks]
    return [x for x in toks if x not in STOP_WORDS]


def test_top_terms_brute_force(spark):
    rows = [  # reviews made up for this test, including odd rows
        (1, 5, "Loved the dresses; I'm loving this dress's fit!"),
        (2, 5, "LOVE love LOVES. Fitted, fitting, fits."),
        (3, 1, "Runs small. Running shoes? It's the café’s naïve 3.5 size 5'4"),
        (4, 1, None), (5, None, "ignored because no rating"), (6, 1, ""),
        (7, 5, "dress dress dress"), (8, 1, "small small smaller smallest"),
    ]
    df = spark.createDataFrame(rows, "review_id long, rating int, review_text string")
    got = {(r.rating, r.term): (r.doc_count, r.other_count)
           for r in text.top_terms(df, "review_id", "review_text", "rating", size=3).collect()}
    per = collections.defaultdict(collections.Counter)
    for rid, rating, t in rows:
        if rating is None or t is None:
            continue
        for s in {porter.stem(x) for x in _analyze(t)}:
            per[rating][s] += 1
    want = {}
    for rating, cnt in per.items():
        ranked = sorted(cnt.items(), key=lambda kv: (-kv[1], kv[0]))
        other = sum(c for _, c in ranked[3:])
        for s, c in ranked[:3]:
            want[(rating, s)] = (c, other)
    assert got == want


def test_term_positions_skip_stop_words(spark):
    df = spark.createDataFrame([(1, "The dress is a DRESS's dream")], "id long, t string")
    got = [(r.position, r.term) for r in text.term_table(df, "id", "t").orderBy("position").collect()]
    assert got == [(0, "dress"), (1, "dress"), (2, "dream")]


def test_stemmed_terms_join_back(spark):
    df = spark.createDataFrame([(1, "running runs"), (2, "Runner's fitted")], "id long, t string")
    terms = text.term_table(df, "id", "t")
    got = sorted((r.id, r.position, r.stem) for r in text.stemmed_terms(terms).collect())
    assert got == [(1, 0, "run"), (1, 1, "run"), (2, 0, "runner"), (2, 1, "fit")]


REVIEWS = [(1, 5, "The fabric shrank in the wash! Fabrics shrink"), (2, 5, "washing washed WASH"), (3, 1, "lovely dress, fits"), (4, 1, ""), (5, None, "fabric"),
           (6, 1, None), (7, 1, "the of and"), (8, 2, "Fabric's fine; a lovely wash"), (9, 5, "lovely dress, fits")]


def test_relevance_equals_a_plain_count(spark):
    df = spark.createDataFrame(REVIEWS, "id int, rating int, body string")
    docs = {i: [porter.stem(t) for t in _analyze(b)] for i, _, b in REVIEWS if b}
    docs = {i: d for i, d in docs.items() if d}
    mean = sum(map(len, docs.values())) / len(docs)
    want = {}
    for q in {porter.stem(t) for t in _analyze("The fabric shrank in the wash, the wash")}:
        n = sum(q in d for d in docs.values())
        for i, d in docs.items():
            if f := d.count(q):
                want[i] = want.get(i, 0) + math.log(1 + (len(docs) - n + .5) / (n + .5)) * 2.2 * f / (f + 1.2 * (.25 + .75 * len(d) / mean))
    got = {r.id: r.score for r in text.relevance(df, "id", "body", "The fabric shrank in the wash, the wash").collect()}
    assert got == pytest.approx(want)
    assert text.relevance(df, "id", "body", "the of").count() == text.relevance(df.where("false"), "id", "body", "wash").count() == 0


def test_distinctive_terms_equal_a_plain_count(spark):
    df = spark.createDataFrame(REVIEWS, "id int, rating int, body string")
    docs = [(r, {porter.stem(t) for t in _analyze(b)}) for _, r, b in REVIEWS if b and r]
    docs = [(r, d) for r, d in docs if d]
    want = {}
    for rating in {r for r, _ in docs}:
        size = sum(r == rating for r, _ in docs)
        for stem in set().union(*(d for _, d in docs)):
            n, r = sum(stem in d for _, d in docs), sum(stem in d for g, d in docs if g == rating)
            if r * len(docs) > n * size:
                want[rating, stem] = (r, n, pytest.approx((r * len(docs) - n * size) * r / (n * size * size)))
    assert {(r.rating, r.stem): (r.doc_count, r.total_count, r.score) for r in text.distinctive_terms(df, "body", "rating").collect()} == want


def test_porter_on_words_of_reviews():
    stems = ("arrived arriv, beautifully beautifulli, buying bui, cozy cozi, definitely definit, disappointment disappoint, generously gener, "
             "happily happili, lined line, quality qualiti, receiving receiv, relaxation relax, sizing size, stretchy stretchi, très trè, "
             "typically typic, unfortunately unfortun, very veri, we're we'r")
    assert all(porter.stem(word) == stem for word, stem in map(str.split, stems.split(", ")))
