"""The stages of preparing a corpus, on rows invented for this test."""

import glob

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string"


def test_documents_under_one_id_are_told_apart(spark):
    copied = " ".join(f"word{i}" for i in range(40))
    rows = [(1, copied, "a"), (2, f"{copied} more", "a"), (2, "another text under a repeated id", "b"), (2, "another text under a repeated id", "b"),
            (None, copied, "c"), (None, "without an id", "c"), (3, None, "a"), (4, "", None)]
    got = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert {tuple(r) for r in got} == {rows[i] for i in (0, 2, 5, 6, 7)} and len(got) == 5


def test_a_stage_frees_what_the_last_one_worked_with(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text number {i}", "a") for i in range(5)], SCHEMA)
    corpus_pipeline.drop_near_duplicates(spark, docs, "").write.parquet(str(tmp_path / "first"))
    left = [table.path for table in corpus_pipeline._left if table.path]
    assert left and all(glob.glob(f"{path.removeprefix('file:')}/*") for path in left)
    result = corpus_pipeline.mix_by_source(spark, spark.read.parquet(str(tmp_path / "first")), "")
    assert not any(glob.glob(f"{path.removeprefix('file:')}/*") for path in left)
    assert abs(3 * result.count() - 1.5 * 15) <= 1.5  # words wanted, to within half a document
