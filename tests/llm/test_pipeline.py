"""The pipeline from documents to packed sequences."""

import corpus_pipeline


def test_stages_keep_clean_documents(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    sizes, columns = [docs.count()], docs.columns
    for _, function in corpus_pipeline.STAGES[:-1]:
        docs = function(spark, docs, base)
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.5 * sizes[0]


def test_run_packs_what_is_left(spark, data_dir):
    packed = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0
    assert packed.count() > 0
