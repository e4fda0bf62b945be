"""Draw the documents that look most like a target collection, by importance resampling.

Runs of one to three words are hashed into buckets, and the buckets' shares in the target and in
the corpus give each document an importance weight. Gumbel noise added to the weights turns the
highest scores into a weighted draw without replacement.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.words import map_texts
from clicklens.operators.relational import add_row_number
from clicklens.session import scratch_path

#: Puts A-Z in lower case and a blank in place of every other ASCII character that is neither a
#: letter nor a digit. The bytes of all further characters stay as they are.
WORD_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32
                   for b in range(256))

#: Bytes of a text that are split into words at once.
BLOCK = 1 << 20


def feature_hashes(text: bytes) -> Iterator[np.ndarray]:
    """CRC-32 of every run of one to three consecutive words, in blocks.

    A run's words are joined by one space; its hash continues that of the run without its last
    word, so no run is ever put together. The hashes of single words come first in each block.
    """
    text = text.translate(WORD_BYTES)
    seen, start = 0, 0
    last_one, last_two = [], []
    while start < len(text):
        end = text.find(b" ", start + BLOCK)
        end = len(text) if end < 0 else end
        words = text[start:end].split()
        start = end
        if not words:
            continue
        further = [b" " + word for word in words]
        ones = list(map(crc32, words))
        twos = list(map(crc32, further[max(0, 1 - seen):], last_one + ones))
        threes = list(map(crc32, further[max(0, 2 - seen):], last_two + twos))
        seen += len(words)
        last_one, last_two = ones[-1:], twos[-1:]
        yield np.array(ones + twos + threes, np.int64)


def feature_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket's features occur in all of ``texts``.

    Every task sums its own texts first, so ``buckets`` rows a task are shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                for hashes in feature_hashes(text.as_py()):
                    found.update((hashes % buckets).tolist())
        yield pa.record_batch([pa.array(found.keys(), pa.int64()),
                               pa.array(found.values(), pa.int64())], ["bucket", "n"])

    counted = map_texts(texts.select(F.coalesce("text", F.lit(""))), count, "bucket long, n long")
    sums = np.zeros(buckets, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        sums[bucket] = n
    return sums


@dataclass
class ImportanceModel:
    """``gains``: by bucket, the thousandfold log ratio of its shares in target and corpus."""

    gains: np.ndarray


def fit_importance(docs: DataFrame, target: DataFrame, buckets: int = 10000) -> ImportanceModel:
    """Compare the features of all of ``target`` with those of all of ``docs``.

    One is added to every bucket's count, so that a bucket without features, or an empty table,
    has a finite gain.
    """
    corpus, wanted = feature_counts(docs, buckets).tolist(), feature_counts(
        target, buckets).tolist()
    all_corpus, all_wanted = sum(corpus) + buckets, sum(wanted) + buckets
    return ImportanceModel(np.array([
        math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_wanted)))
        for s, t in zip(corpus, wanted, strict=True)], np.int64))


def importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the sum of its features' gains."""
    gains = model.gains

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).cast(pa.binary()):
                features = weight = 0
                for hashes in feature_hashes(text.as_py()):
                    features += len(hashes)
                    weight += int(gains[hashes % len(gains)].sum())
                # n words make n + (n - 1) + (n - 2) features, and one word makes one.
                rows.append((features // 3 + 1 if features else 0, features, weight))
            columns = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.record_batch([batch.column(0), *(pa.array(c, pa.int64()) for c in columns)],
                                  ["doc_id", "n_words", "n_features", "weight"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")))
    return map_texts(texts, weigh, "doc_id long, n_words long, n_features long, weight long")


def resample_towards(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20,
                     seed: str = "42", buckets: int = 10000) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words, likest ``target`` first.

    Returns ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` for every
    row of ``docs``; the rank counts the drawn from 1 and is null for the others. The noise
    depends on ``seed`` and the id only, so a repeated run draws the same documents. Equal scores
    rank by id. A null or empty text has no features and is never drawn unless ``min_words`` is
    0; a null id has the noise of an empty one and ranks first among equals. Repeated rows are
    scored and drawn each for itself.
    """
    spark = docs.sparkSession
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.left(F.sha2(name, 256), F.lit(8)), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    path = scratch_path(spark, "importance")
    importance_weights(docs, fit_importance(docs, target, buckets)).withColumn(
        "score", F.col("weight") + noise).write.parquet(path)
    scored = spark.read.parquet(path)
    long_enough = F.col("n_words") >= min_words
    numbered = add_row_number(scored.where(long_enough), [F.desc("score"), "doc_id"], "place")
    drawn = scored.where(long_enough).count() * percent // 100
    ranked = numbered.withColumn("rank", F.when(F.col("place") < drawn, F.col("place") + 1))
    return ranked.drop("place").unionByName(scored.where(~long_enough).withColumn(
        "rank", F.lit(None).cast("bigint")))
