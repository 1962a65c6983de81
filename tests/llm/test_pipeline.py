"""The whole pipeline over small tables: what each stage must remove and keep."""

import corpus_pipeline


def test_pipeline_stages(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, kept = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small).cache()
        assert docs.columns == columns
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left <= kept and len(left) > 0.7 * len(kept), name
        kept = left
    packed = corpus_pipeline.pack(spark, docs, small)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == kept


def test_pipeline_runs_on_odd_tables(spark, data_root):
    assert corpus_pipeline.run(spark, f"{data_root}/odd").count() > 0


def test_filters_keep_columns_named_like_their_own(spark, small):
    # Made-up rows; the extra columns bear the names that the operators use.
    text = "The river rises in the hills and runs through three old towns before it meets the sea. " * 5
    docs = spark.createDataFrame([(1, text, 7, "x", None), (2, None, 8, "y", "z")],
                                 "doc_id long, text string, toxicity int, leaks string, quality string")
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.keep_good, corpus_pipeline.drop_leaked):
        kept = stage(spark, docs, small)
        assert kept.columns == docs.columns
        assert {tuple(r) for r in kept.collect()} <= {tuple(r) for r in docs.collect()}
    assert corpus_pipeline.drop_leaked(spark, docs, small).count() == 2
