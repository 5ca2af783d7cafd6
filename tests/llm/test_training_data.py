"""Each operator against a plain version on small rows, with odd rows among them."""

import io
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import mixture, near_duplicates, neighbours, outliers, piece_codec, quality, repeated_lines, repeated_passages, token_files, toxicity, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_docs(n=60, seed=3):
    """Invented texts with copies, edited copies, a shared passage and odd rows."""
    random = np.random.default_rng(seed)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"Word{i}" for i in range(400)]
    text = lambda k: " ".join(random.choice(vocabulary, k))
    passage, rows = text(70), []
    for i in range(n):
        words = text(int(random.integers(1, 200)))
        if i % 4 == 1:
            parts = rows[-1][1].split(" ")
            parts[int(random.integers(len(parts)))] = "edited"
            words = " ".join(parts)
        elif i % 4 == 2:
            words = f"{words}\n{passage} {text(5)}"
        rows.append((i * 3 + 1, words))
    return rows + [(2, None), (5, ""), (8, " \t\n"), (11, "one two"), (14, "one two"), rows[7], (17, "ab  c d ▁ 漢字\r\x0b end"), (20, "x" * 3000 + " " + "rep rep " * 300)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs(), "doc_id long, text string").withColumns(
        {"source": F.concat(F.lit("s"), F.col("doc_id") % 3), "lang": F.lit("en"), "score": F.lit(1), "key": F.lit("k"), "size": F.lit(0)}).repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_groups(rows):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y) and group[a] > group[b]:
                    group[a], changed = group[b], True
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("rare", [32, 2])
def test_near_duplicates_equal_brute_force(docs, rare, monkeypatch):
    """With a low limit for rare segments, the paths for common ones do the work."""
    monkeypatch.setattr(near_duplicates, "RARE", rare)
    got = near_duplicates.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected_groups(made_up_docs())


def test_texts_that_share_only_a_phrase_are_not_compared(spark, monkeypatch):
    """Each phrase stands in three made-up texts, one more than a rare segment may have."""
    compared, verify = [], near_duplicates.verified

    def counted(docs, classes, pairs, *limits):
        compared.append(pairs.count())
        return verify(docs, classes, pairs, *limits)

    monkeypatch.setattr(near_duplicates, "RARE", 2)
    monkeypatch.setattr(near_duplicates, "verified", counted)
    rows = [(i, " ".join([f"phrase{i // 3}"] * 5 + [f"w{i}x{k}" for k in range(20)])) for i in range(120)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.component_id == r.doc_id for r in got) and len(got) == 120
    assert compared and not any(compared)


def test_common_segments_count_only_where_both_texts_have_them(spark):
    """Two made-up pairs share one rare segment each; 1 and 2 have different common ones, 3 and 4 the same."""
    classes = spark.createDataFrame([(key, 100, 7, 50, 0) for key in range(1, 5)], "key long, n_shingles long, size_band long, held long, held_next long")
    groups = {1: range(25), 2: range(25, 50), 3: range(25), 4: range(25)}
    common = spark.createDataFrame([(key, 7, g) for key, of in groups.items() for g in of], "a long, band long, grp long")
    pairs = spark.createDataFrame([(1, 2, 7, 1), (3, 4, 7, 1)], "a long, b long, band long, shared long")
    assert near_duplicates.enough(pairs, classes, common, 75).collect() == [(3, 4)]


def test_neighbourhoods_hold_every_similar_pair(spark, docs):
    rows = [(i, t) for i, t in made_up_docs() if len(shingles(t)) > 2]
    classes = near_duplicates.class_table(near_duplicates.set_sizes(docs, 5, 75)).withColumn("lone", F.lit(0)).localCheckpoint()
    own = {r.key: r.doc_id for r in classes.collect()}
    found = near_duplicates.neighbourhood_pairs(docs, classes.select("doc_id"), classes, spark.createDataFrame([], "node long, component long"), 5, 75)
    found = {frozenset((own[r.a], own[r.b])) for r in found.collect()}
    sets = {i: shingles(t) for i, t in rows if i in own.values()}
    similar = {frozenset((a, b)) for a, x in sets.items() for b, y in sets.items() if a < b and 100 * len(x & y) >= 75 * len(x | y)}
    assert len(similar) > 5 and similar <= found


def test_passages_equal_brute_force(docs):
    rows = made_up_docs()
    words, first = {i: WORD.findall(t or "") for i, t in rows}, {}
    for i in sorted(words):
        for j in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][j:j + 50]), i)
    expected = {}
    for i, w in words.items():
        gone = {k for j in range(len(w) - 49) if first[tuple(w[j:j + 50])] < i for k in range(j, j + 50)}
        expected[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeated_passages.without_repeats(docs).collect()}
    assert got == expected
    assert any(removed for _, removed, _ in got.values())


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    files = token_files.write_tokens(docs, path, str(tmp_path))
    got = token_files.read_tokens(spark, files).orderBy("start").collect()
    at = 0
    for row, (doc_id, text) in zip(got, sorted(made_up_docs(), key=lambda r: r[0]), strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, zlib.crc32(row.ids)) == (doc_id, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert {r.doc_id for r in token_files.read_tokens(spark, files, [4, 17]).collect()} == {4, 17}


def test_the_tokenizers_own_tokens_keep_their_ids(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Texts made up for this test, with the end mark in the middle, alone, twice and cut short.
    texts = ["plain words first", "a <|endoftext|> b<|endoftext|>c, d", "<|endoftext|>", "é<|endoftext|>\n", "<|endoftext| >", "", "last, one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in token_files.read_tokens(spark, token_files.write_tokens(docs, path, str(tmp_path))).collect()}
    assert got == {i: [*Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}


def test_a_reader_fetches_only_the_frames_it_needs_and_notices_damage():
    sink = io.BytesIO()
    writer = token_files.TokenFileWriter(sink)
    for i in range(6):
        writer.add(np.array([i]), np.array([token_files.FRAME_TOKENS]), np.full(token_files.FRAME_TOKENS, i, np.uint32))
    writer.close()
    reader = token_files.TokenFileReader(pa.BufferReader(sink.getvalue()))
    assert [(i, int(t[0]), len(t)) for i, t in reader.documents([3])] == [(3, 3, token_files.FRAME_TOKENS)]
    assert reader.fetched == 2  # the index and one frame
    damaged = bytearray(sink.getvalue())
    damaged[8] ^= 255
    with pytest.raises(Exception):
        list(token_files.TokenFileReader(pa.BufferReader(bytes(damaged))).documents())


def test_pieces_equal_the_library_and_decode_to_the_text(docs):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    for row in piece_codec.decode_pieces(piece_codec.encode_pieces(docs, path), path).collect():
        assert row.piece_ids == library.encode(row.text or "")
        assert row.decoded == library.decode(row.piece_ids)


def test_texts_are_decoded_in_parts(docs, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = piece_codec.encode_pieces(docs, path)
    whole = sorted(map(repr, piece_codec.decode_pieces(coded, path).select("doc_id", "decoded").collect()))
    monkeypatch.setattr(piece_codec, "DECODED", 100)
    assert sorted(map(repr, piece_codec.decode_pieces(coded, path).select("doc_id", "decoded").collect())) == whole


def test_mix_meets_targets_and_repeats_itself(docs):
    rows = mixture.mix_report(docs).toPandas()
    assert (rows.taken <= 2 * rows["size"]).all() and len(rows) == docs.count()
    by_source = rows.assign(source=rows.doc_id % 3).groupby("source").agg(taken=("taken", "sum"), target=("target", "first"), most=("size", "max"))
    assert (abs(by_source.taken - by_source.target) <= 2 * by_source.most).all()
    again = mixture.mix_report(docs.repartition(5)).toPandas()
    assert sorted(map(tuple, rows.values)) == sorted(map(tuple, again.values))


def test_other_columns_pass_through_whatever_they_are_called(spark):
    names = ["words", "gone", "version", "row", "group", "length", "line_doc", "pattern", "place"]
    docs = spark.createDataFrame([(1, "one two\nthree four five six\n\nlast", "en", "a"), (2, "Three four five six\nlast\n", "en", None), (3, None, None, "a")],
                                 "doc_id long, text string, lang string, source string").withColumns({c: F.concat(F.lit(c), "doc_id") for c in names})
    lines = repeated_lines.without_repeated_lines(docs)
    assert {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in lines.collect()} == {1: ("one two\nthree four five six\n\nlast", 4, 0), 2: ("", 3, 2), 3: (None, 0, 0)}
    mixed = mixture.mixed(docs, F.array("source"), {"a": 5, None: 5})
    judged = outliers.judged(docs.withColumn("n_words", F.lit("given way")))
    for result in (lines, mixed, judged):
        assert len(set(result.columns)) == len(result.columns)
        assert sorted(result.select(names).collect()) == sorted(docs.select(names).collect())


def test_flow_repeats_only_where_quotas_need_it():
    flow = mixture.routed([10, 10], [["a", "b"], ["a"]], {"a": 10, "b": 10}, 2)
    assert flow == [{"a": 0, "b": 10}, {"a": 10}]
    assert mixture.shared_out({"a": 10, "b": 100}, {"a": 5, "b": 1}, 100, 2) == {"a": 20, "b": 80}


def test_text_statistics_equal_brute_force(docs):
    for row in outliers.text_statistics(docs.withColumn("copy", F.col("text"))).collect():
        words = WORD.findall(row.copy or "")
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)} if len(set(runs)) < len(runs) else set()
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
    assert outliers.judged(docs).count() == docs.count()


def test_repeated_lines_keep_the_first_occurrence(spark):
    line = "the quick brown fox jumps over the lazy dog near the old mill"
    rows = [(1, f"{line}\nshort one"), (2, f"only here is this line\n{line.upper()}!"), (3, None), (None, line), (4, "")]
    got = {r.doc_id: r.text for r in repeated_lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "only here is this line", 3: None, None: "", 4: ""}


def test_nearest_vectors_equal_brute_force(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(300, 16))
    vectors[100:180] = vectors[7]  # many equal vectors
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (None, [1.0] * 16), (1004, [1.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, table.where("vec_id % 50 = 0")).collect()
    scale = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = set()
    for q in range(0, 300, 50):
        score = np.round(scale @ scale[q], 9)
        order = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:5]
        expected |= {(q, k + 1, i) for k, i in enumerate(order)}
    assert len(expected & {(r.query_id, r.rank, r.vec_id) for r in got}) >= 0.9 * len(expected)


def test_scores_tell_made_up_classes_apart_on_unseen_rows(spark):
    """The texts and the insults in them are invented for this test."""
    random, rows = np.random.default_rng(2), []
    for i in range(400):
        words = [f"ba{random.integers(500)}" for _ in range(60)]
        toxic, poor = i % 4 == 0, i % 5 == 0
        for at in random.integers(0, 60, 6) if toxic else ():
            words[at] = "zorgle"
        rows.append((i, " ".join(w.upper() + "!!" if poor else w for w in words), int(toxic), int(not poor)))
    table = spark.createDataFrame(rows + [(900, None, None, None), (901, "", None, None)], "doc_id long, text string, toxic int, quality int")
    labels, docs = table.select("doc_id", "toxic", "quality"), table.select("doc_id", "text")
    for scores, column in ((toxicity.score_toxicity(docs, labels), "toxic"), (quality.score_quality(docs, labels), "quality")):
        seen = scores.join(labels, "doc_id").toPandas()
        assert seen.score.between(0, 1).all() and len(seen) == len(rows) + 2
        unseen = seen[seen.held_out & seen[column].notna()]
        assert (unseen.predicted == unseen[column]).mean() > 0.95


def test_few_bytes_are_hashed_at_a_time(monkeypatch):
    texts = pa.array([text for _, text in made_up_docs()] + [None, ""])
    whole, hashed, longest = words.Scanner().words(texts), words.Scanner.span_hash, []
    monkeypatch.setattr(words, "HASHED", 50)
    monkeypatch.setattr(words.Scanner, "span_hash", lambda self, values, *spans: longest.append(len(values)) or hashed(self, values, *spans))
    assert np.array_equal(words.Scanner().words(texts).hash, whole.hash)
    assert max(longest) == max(50, *(whole.end - whole.start)), "only a longer word may be hashed with more bytes"


def test_few_word_vectors_are_looked_up_at_a_time(monkeypatch):
    class Table(np.ndarray):
        def __getitem__(self, rows):
            assert len(rows) <= quality.LOOKED_UP, "too many vectors at once"
            return np.asarray(self)[rows]

    texts = pa.array([text for _, text in made_up_docs()])
    vectors = np.random.default_rng(5).random((quality.ROWS, quality.WIDTH)).astype(np.float32).view(Table)
    whole = quality.pooled(quality.Scanner(), vectors, texts)
    monkeypatch.setattr(quality, "LOOKED_UP", 7)
    assert np.array_equal(quality.pooled(quality.Scanner(), vectors, texts), whole)


def test_poor_texts_in_normal_spelling_are_told_by_their_words(spark):
    """The words are invented; those of poor texts look like all others."""
    random, rows = np.random.default_rng(4), []
    letters = list("abcdefghijklmnopqrst")
    plain, spam = (["".join(random.choice(letters, 6)) for _ in range(n)] for n in (400, 40))
    for i in range(600):
        words = random.choice(plain, 60)
        if i % 3 == 0:
            words[random.choice(60, 20, replace=False)] = random.choice(spam, 20)
        rows.append((i, " ".join(words), int(i % 3 > 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    seen = quality.score_quality(table.select("doc_id", "text"), table.select("doc_id", "quality"), threshold=0.5).join(table, "doc_id").where("held_out").toPandas()
    assert (seen.predicted == seen.quality).mean() > 0.95


def test_empty_tables_give_empty_results(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (near_duplicates.near_duplicates(empty), repeated_passages.without_repeats(empty), repeated_lines.without_repeated_lines(empty),
                   outliers.judged(empty), mixture.mix_report(empty), toxicity.score_toxicity(empty, labels), quality.score_quality(empty, labels),
                   neighbours.nearest(vectors, vectors)):
        assert result.count() == 0


def test_line_hashes_hold_the_majority_of_bits(spark):
    words = [f"w{i % 977}" for i in range(400)]
    lines = spark.createDataFrame([(1, " ".join(words)), (1, " ".join(words)), *[(2, "one two three four five")] * 20_000], "key long, line string")
    hashes = {r.word: r.h for r in spark.createDataFrame([(w,) for w in {*words, "one", "two", "three", "four", "five"}], "word string").selectExpr("word", "xxhash64(word) h").collect()}
    got = {r.key: r.simhash % (1 << 64) for r in repeated_lines.line_hashes(lines).collect()}
    for key, line in ((1, words), (2, "one two three four five".split())):
        assert got[key] == sum(1 << b for b in range(64) if 2 * sum(hashes[w] >> b & 1 for w in line) > len(line))


def test_nearly_equal_lines_are_repeats(spark):
    words = [f"word{i}" for i in range(300)]
    near = [*words[:150], "changed", *words[151:]]
    very_long = " ".join(f"{i:x}" for i in range(20_000))
    rows = [(1, " ".join(words)), (2, " ".join(near)), (2, " ".join(near)), (3, " ".join(words[::2])), (4, very_long), (5, very_long.replace(" 1f4 ", " x "))]
    got = [(r.doc_id, r.n_removed) for r in repeated_lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()]
    assert got == [(1, 0), (2, 1), (2, 1), (3, 0), (4, 0), (5, 1)]


def test_short_lines_with_edited_words_are_repeats(spark):
    random, rows = np.random.default_rng(5), []
    for n in [*range(8, 31)] * 3:
        for edit in range(3):
            words = ["".join(random.choice(list("abcdefghijklmnop"), 9)) for _ in range(n)]
            one, two = sorted(random.choice(n, 2, replace=False))
            near = [[*words[:one], words[one][1:], *words[one + 1:two], words[two] + "z", *words[two + 1:]],
                    [*words[:one], "added", *words[one:]], [*words[:one], words[one][:5], *words[one + 1:]]][edit]
            rows += [(len(rows), " ".join(words)), (len(rows) + 1, " ".join(near))]
    got = repeated_lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("n_removed = 1").collect()
    assert {r.doc_id for r in got} == set(range(1, len(rows), 2))


def test_word_runs_outlast_edits_in_any_two_words(spark):
    rows = []
    for n in range(5, 16):
        words = [f"w{i}" for i in range(n)]
        for a in range(n):
            for b in range(a + 1, n):
                for one in (["x"], ["x", words[a]], []):
                    for two in (["y"], ["y", words[b]], []):
                        near = [*words[:a], *one, *words[a + 1:b], *two, *words[b + 1:]]
                        if len(near) >= 5:
                            rows.append((len(rows), " ".join(words), " ".join(near)))
    lines = spark.createDataFrame(rows, "key long, line string, near string")
    runs = repeated_lines.word_runs(lines)
    others = repeated_lines.word_runs(lines.select("key", F.col("near").alias("line")))
    assert runs.join(others, ["key", "run"]).select("key").distinct().count() == len(rows)


def test_lines_unlike_the_first_with_their_words_are_compared(spark):
    start = " ".join(f"start{i}" for i in range(6))
    ends = [" ".join(f"{c}{i}{c}" for i in range(12)) for c in "abcdefgh"]
    rows = [(2 * i + k, f"{start} {end}{' more' * k}") for i, end in enumerate(ends) for k in (0, 1)]
    got = repeated_lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got if r.n_removed} == {2 * i + 1 for i in range(len(ends))}


def test_equal_short_lines_are_repeats_and_edited_ones_are_not(spark):
    rows = [(1, "Read more\n\n---\n今天天气很好我们去公园"), (2, "read MORE!\n\n---\nread mores"), (3, "今天天气很好我们去公园。\nlast")]
    got = {r.doc_id: r.text for r in repeated_lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "\n---\nread mores", 3: "last"}


def texts_with_an_outlier(n, lang, source, first_id):
    """Invented texts of one kind, of which the last has many symbols."""
    random = np.random.default_rng(n)
    texts = [" ".join("".join(random.choice(list("abcdefgh"), 5)) for _ in range(60)) for _ in range(n)]
    texts[-1] = texts[-1].replace(" ", " #", 40)
    return [(first_id + i, text, lang, source) for i, text in enumerate(texts)]


def test_texts_beyond_the_chi_square_cut_are_rejected(spark):
    rows = texts_with_an_outlier(80, "en", "a", 0)
    got = outliers.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert [r.doc_id for r in got.where("not kept").collect()] == [79]


def test_texts_of_small_groups_are_judged_by_larger_ones(spark):
    """A null source of a large language, and a language that is small as a whole."""
    rows = texts_with_an_outlier(80, "en", "a", 0) + texts_with_an_outlier(6, "en", None, 100) + texts_with_an_outlier(7, None, "b", 200)
    schema = "doc_id long, text string, lang string, source string"
    assert {r.doc_id for r in outliers.judged(spark.createDataFrame(rows, schema)).where("not kept").collect()} == {79, 105, 206}
    assert [r.doc_id for r in outliers.judged(spark.createDataFrame(rows[-7:], schema)).where("not kept").collect()] == [206]


def test_parts_between_equal_ends_have_the_edit_distance_of_the_lines(spark):
    pairs = [("a b c d", "a b x c d"), ("a b", "a b c"), ("b c", "a b c"), ("a a a", "a a"), ("one two three", "one too three"), ("x y", "p q r"), ("a b a", "a c a b a")]
    table = repeated_lines.differing_parts(spark.createDataFrame(pairs, "a_line string, b_line string"))
    got = table.selectExpr("levenshtein(a_line, b_line) whole", "levenshtein(a_part, b_part) part", "length(a_part) < length(a_line) shorter").collect()
    assert all(r.whole == r.part for r in got)
    assert sum(r.shorter for r in got) == len(pairs) - 1
