import os

import corpus_pipeline
from reelmine.llm.decontamination import benchmark_passages
from reelmine.llm.ngram_join import similar_documents


def test_every_stage_takes_effect(spark, small_dir):
    data = small_dir.replace("sf0.001", "sf0.01")
    docs = spark.read.parquet(f"{data}/documents.parquet")
    columns, kept = docs.columns, {"": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.saved(stage(spark, docs, data), "test")
        kept[name] = docs
        assert docs.columns[: len(columns)] == columns
    counts = [d.count() for d in kept.values()]
    assert counts[0] > counts[1] > counts[2] > counts[3] > counts[4] == counts[5] > 0
    clear = similar_documents(kept["near copies"], corpus_pipeline.SHINGLE_WORDS, corpus_pipeline.SIMILAR_PERCENT)
    assert clear.where("doc_id != component_id").count() == 0
    assert benchmark_passages(kept["benchmark decontamination"], spark.read.parquet(f"{data}/benchmark.parquet")).count() == 0
    labels = spark.read.parquet(f"{data}/labels.parquet")
    clean = kept[""].join(labels.where("toxic = 0"), "doc_id")
    assert kept["toxicity"].join(clean.select("doc_id"), "doc_id").count() >= 0.99 * clean.count()


def test_odd_and_empty_tables(spark, odd_dir, tmp_out):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").limit(0).write.parquet(os.path.join(tmp_out, f"{name}.parquet"))
    assert corpus_pipeline.run(spark, tmp_out).count() == 0
