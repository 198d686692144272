"""Every stage of the corpus pipeline on small tables with nulls, repeats, copies and extra columns."""

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_columns_and_clean_documents(spark, sf0001, tmp_path):
    given = spark.read.parquet(f"{sf0001}/documents.parquet")
    text = "quite clean words that stand in this document alone and nowhere else at all"
    extra = spark.createDataFrame([(9001, text, None, "s", 1), (9002, text, "en", "s", 1), (9002, text, "en", "s", 1), (9003, None, None, None, None),
                                   (9004, "", "en", "s", 0), (None, "no id here", "en", "s", 10)], given.schema)
    docs = given.unionByName(extra).selectExpr("*", "1 AS score", "'x' AS label")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, sf0001).write.parquet(f"{tmp_path}/{number}")
        result = spark.read.parquet(f"{tmp_path}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert result.columns == docs.columns
            assert stage(spark, docs.limit(0), sf0001).count() == 0
        docs = result
    kept = {r.doc_id for r in docs.collect()}
    assert 9001 in kept and None in kept and not kept & {9002, 9003, 9004}
