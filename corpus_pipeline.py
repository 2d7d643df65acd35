"""Corpus preprocessing pipeline: filter toxic and low-quality documents, deduplicate, and pack into training sequences.

Every stage takes the Spark session, the previous stage's output, and the corpus directory.
All but the last preserve the ``documents`` schema. The quality stage drops null and empty texts,
exact deduplication drops duplicate rows, and an empty corpus gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import exact_dedup, packing, quality, simhash, toxicity
from skyledger.llm.corpus import read_documents
from skyledger.llm.tokenizer import Tokenizer
from skyledger.sources.scratch import new_folder, scratch_scope


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels."""
    return toxicity.drop_toxic(docs, toxicity.fit_corpus_model(spark, sf_dir))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop texts that are short, repetitive or lost too much content."""
    return quality.apply_quality_rules(docs, length="n_chars")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the document with the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence."""
    return packing.packing_manifest(docs, Tokenizer.load(spark, "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` in ``sf_dir``, materializing each output to shared scratch storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        output_dir = new_folder(spark)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(output_dir)
        docs = spark.read.parquet(output_dir)
    return docs
