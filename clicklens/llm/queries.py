"""The text operators applied to the stored tables; each returns one compact result table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.decontamination import benchmark_matches
from clicklens.llm.importance_resampling import resample_towards
from clicklens.llm.language_model import bigram_scores, fit_bigram_model
from clicklens.llm.license_scan import scan_licenses
from clicklens.llm.packing import pack_sequences
from clicklens.llm.personal_data import PATTERNS, find_personal_data
from clicklens.llm.quality import fit_quality_model, quality_scores
from clicklens.llm.simhash import near_duplicate_groups
from clicklens.llm.toxicity import fit_toxicity_index, toxicity_scores
from clicklens.session import read_table

#: Documents scoring at least this much count as toxic.
TOXIC_SCORE = 0.7

#: Documents scoring at least this much count as good.
GOOD_SCORE = 0.3


def id_remainder(divisor: int) -> F.Column:
    """The remainder that decides whether a document's labels are held out of learning."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Bigram scores of every document, learnt from the texts of four fifths of the ids."""
    docs = read_table(spark, root, "documents")
    model = fit_bigram_model(docs.where(id_remainder(5) != 1))
    return bigram_scores(docs, model).select(
        "doc_id", F.coalesce(id_remainder(5) == 1, F.lit(False)).alias("held_out"), "n_tokens",
        "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score",
        "score", "perplexity")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of two thirds of the ids."""
    docs = read_table(spark, root, "documents")
    index = fit_toxicity_index(docs, read_table(spark, root, "labels").where(
        id_remainder(3) != 1))
    return toxicity_scores(docs, index).select(
        "doc_id", F.coalesce(id_remainder(3) == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "evidence")


def good_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from the labels of four fifths of the ids."""
    docs = read_table(spark, root, "documents")
    model = fit_quality_model(docs, read_table(spark, root, "labels").where(
        id_remainder(5) != 0))
    return quality_scores(docs, model).select(
        "doc_id", F.coalesce(id_remainder(5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where every token of ``documents`` lies in sequences of at most 2048 tokens."""
    pieces = pack_sequences(read_table(spark, root, "documents"), os.environ["TOKENIZER_DIR"])
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: 3-word shingles, at most 3 differing bits."""
    return near_duplicate_groups(read_table(spark, root, "documents"), shingle_words=3,
                                 max_bits=3)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of each of ``documents`` inside 10-word passages of ``benchmark``, with the items."""
    found = benchmark_matches(read_table(spark, root, "documents"),
                              read_table(spark, root, "benchmark"), window=10)
    names = F.array_sort(F.transform("item_ids", lambda x: x.cast("string")))
    return found.select("doc_id", "n_words", "n_hit",
                        F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind, and spans as ``kind:start:end``."""
    found = find_personal_data(read_table(spark, root, "documents"))

    def written(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(kind).eqNullSafe)).cast("bigint").alias(f"n_{kind}")
              for kind in PATTERNS]
    base = F.filter("spans", lambda s: s["kind"].isin(*PATTERNS))
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Words, plain license phrases and licenses of every document."""
    def listed(labels: F.Column) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    starts = F.transform("phrases", lambda p: p["start"].cast("bigint"))
    plain = F.transform("phrases", lambda p: p["label"])
    every = F.concat(plain, F.transform("licenses", lambda d: d["label"]))
    return scan_licenses(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        listed(plain).alias("base_labels"), listed(every).alias("labels"), "score")


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A draw of 5% of the documents, those like ``benchmark`` likeliest, with every weight."""
    return resample_towards(read_table(spark, root, "documents"),
                            read_table(spark, root, "benchmark"), percent=5).select(
        "doc_id", "n_features", "weight", "score", "rank")
