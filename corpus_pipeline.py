"""Turns a folder of raw documents into a training corpus.

Toxic documents go, one document of each group of near copies stays, documents
that hold benchmark passages go, the rest is sampled to a balanced mix of
sources, languages and topics, and what is left is dealt to shards of bounded
size. Every stage takes the documents that the one before it kept, and its
result is saved before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.llm.decontamination import without_passages
from reelmine.llm.mixing import measured, sample_mix
from reelmine.llm.ngram_join import similar_documents
from reelmine.llm.saved import saved
from reelmine.llm.sharding import assign_shards
from reelmine.llm.toxicity import score_toxicity, train_toxicity_model
from reelmine.operators.joins import lookup_join

TOXIC_SCORE = 0.7
SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
KEPT_TOKENS = 0.5
SHARD_BYTES = 64 * 1024 * 1024


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below the toxicity threshold."""
    model = train_toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, model, "_toxic").where(F.col("_toxic") < TOXIC_SCORE).select(docs.columns)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, and all that have none."""
    groups = similar_documents(docs, SHINGLE_WORDS, SIMILAR_PERCENT)
    copies = saved(groups.where("doc_id != component_id").select("doc_id").distinct(), "near_copies")
    return lookup_join(docs, copies, "doc_id", "left_anti").select(docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    return without_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample in which sources, languages and topics have balanced shares of the tokens."""
    chosen = saved(sample_mix(measured(docs), keep=KEPT_TOKENS).select("doc_id").distinct(), "mixed")
    return lookup_join(docs, chosen, "doc_id", "left_semi").select(docs.columns)


def deal_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the shard that each belongs to."""
    return assign_shards(docs, SHARD_BYTES)


STAGES = [
    ("toxicity", remove_toxic),
    ("near copies", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_passages),
    ("source mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "corpus")
    return docs
