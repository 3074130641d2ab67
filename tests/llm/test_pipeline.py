"""The stages keep clean documents and hand on the columns that they got."""

import os

import corpus_pipeline
from startrail.llm.storage import Workspace


def test_stages_keep_columns_and_shrink(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs, space = spark.read.parquet(f"{folder}/documents.parquet"), Workspace(spark, "test-stages")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = space.save(stage(spark, docs, folder), name.replace(" ", "-"))
        assert kept.columns == docs.columns
        assert 0.5 * docs.count() < kept.count() <= docs.count()
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_stages_lose_no_text_and_no_column(spark):
    """Rows made up for the test: shared, missing and repeated doc_ids, and columns named like inner ones."""
    long = " ".join(f"w{n}" for n in range(60))
    rows = [(1, "A text", 1.0, 7), (1, "b text", 2.0, 7), (2, "B text", 3.0, 7), (None, "c", 4.0, 7), (None, "c", 5.0, 7),
            (4, "d", 6.0, 7), (4, "d", 6.0, 7), (5, None, 7.0, 7), (6, "", 8.0, 7), (7, long, 9.0, 7), (7, long + " end", 9.5, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _score double, row int")
    exact = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert exact.columns == docs.columns
    assert sorted((r.text or "").lower() for r in exact.collect()) == ["", "a text", "b text", "c", "d", long, long + " end"]
    near = corpus_pipeline.drop_near_copies(spark, exact, "")
    assert near.columns == docs.columns
    assert sorted((r.text or "").lower().removesuffix(" end") for r in near.collect()) == [
        "", "a text", "b text", "c", "d", long]
    assert corpus_pipeline.drop_exact_copies(spark, docs.limit(0), "").count() == 0
