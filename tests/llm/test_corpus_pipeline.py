"""The stages of the corpus pipeline, on a stored folder and on odd rows."""

import corpus_pipeline


def test_pipeline_runs_and_drops_toxic_and_repeated_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    found = corpus_pipeline.run(spark, sf0001).collect()
    ids = [r.doc_id for r in found]
    assert 0 < len(ids) == len(set(ids)) < docs.count()
    assert found[0].token_ids


def test_stages_take_odd_rows(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    # Made up: nulls in every column but the key, an empty text, and a repeated row.
    odd = spark.createDataFrame([(1, None, None, None, None), (2, "", "en", "s", 0), (2, "", "en", "s", 0)], docs.schema)
    for name, stage in corpus_pipeline.STAGES:
        for rows in (odd, odd.where("false")):
            result = stage(spark, rows, sf0001)
            if name != corpus_pipeline.STAGES[-1][0]:
                assert result.columns == docs.columns
            assert result.count() <= rows.count()
