"""Corpus preparation, from raw documents to packed training sequences.

``run`` applies the stages in order and stores each one's result as Parquet, so that a stage
reads what its predecessor kept and a lost executor repeats only its own tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.decontamination import remove_benchmark_passages
from clicklens.llm.packing import pack_sequences
from clicklens.llm.personal_data import redact_personal_data
from clicklens.llm.queries import TOXIC_SCORE, id_remainder
from clicklens.llm.simhash import drop_near_duplicates
from clicklens.llm.toxicity import fit_toxicity_index, reject_toxic
from clicklens.session import read_table, scratch_path


def _recount(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with the changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that the nearest labelled examples show to be toxic."""
    labels = read_table(spark, sf_dir, "labels").where(id_remainder(3) != 1)
    return reject_toxic(docs, fit_toxicity_index(docs, labels), TOXIC_SCORE)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with close SimHash fingerprints."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts; reject texts that mostly consist of them."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _recount(remove_benchmark_passages(docs, benchmark, window=10, max_coverage=0.5))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and credentials in the texts by their kind."""
    return _recount(redact_personal_data(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts' tokens into full training sequences."""
    return pack_sequences(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; return the packed sequences' pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
