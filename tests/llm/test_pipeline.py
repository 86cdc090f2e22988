import corpus_pipeline
from tidewater.llm import mixing
from tidewater.operators.common import store
from tidewater.session import work_path


def test_stages_keep_the_columns_and_the_last_counts_tokens(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    out = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, out, sf_dir)
        assert out.columns == docs.columns
    done = corpus_pipeline.STAGES[-1][1](spark, out, sf_dir)
    assert done.select("doc_id").distinct().count() <= docs.count()
    assert done.where("n_tokens < 1").count() == 0


def test_token_files_follow_the_training_order(spark, documents):
    rows = [(i, f"text {i} " + "w " * (i * 7 % 50), "en", "ab"[i % 2]) for i in range(3000)]
    mixed = mixing.mix_documents(documents(rows))
    expected = [r.doc_id for r in mixed.collect()]
    assert expected != sorted(expected)
    path = work_path(spark, "mixed")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")  # every file is read in several parts
    try:
        for docs in (mixed, store(mixed, path)):
            done = corpus_pipeline.write_tokens(spark, docs, "")
            assert [r.doc_id for r in done.orderBy("start").collect()] == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
