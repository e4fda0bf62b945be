"""Near-duplicate detection with 64-bit SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.words import FOLD_ASCII, block_pairs, map_texts
from clicklens.operators.components import connected_components
from clicklens.session import scratch_path

#: Seed of the shingle hash.
HASH_SEED = 42

#: Shingles whose bits are added up at once.
BLOCK = 1 << 16


def text_fingerprint(text: str, shingle_words: int = 3) -> int:
    """The SimHash of a text: a bit is set if it is set in over half of the shingle hashes.

    Words are separated by ASCII white space, with A-Z in lower case. A text of fewer words
    than a shingle is one shingle; a text without words has the fingerprint 0.
    """
    words = text.encode("utf-8", "replace").translate(FOLD_ASCII).split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    size = min(shingle_words, len(words))
    starts, ends = (ends - lengths)[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    counts, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for i in range(0, len(starts), BLOCK):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in
                           zip(starts[i:i + BLOCK], ends[i:i + BLOCK], strict=True)], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """The 64-bit ``fingerprint`` (as a signed bigint) of every row of ``docs``.

    Beside it stand ``doc_id`` and ``text_hash``, which tells rows that share an id apart.
    """
    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((text_fingerprint(t.as_py(), shingle_words)
                                  for t in batch.column(2)), np.uint64, batch.num_rows)
            yield pa.record_batch([batch.column(0), batch.column(1),
                                   pa.array(prints.view(np.int64))],
                                  ["doc_id", "text_hash", "fingerprint"])

    text = F.coalesce("text", F.lit(""))
    return map_texts(docs.select(F.col("doc_id").cast("bigint"), F.xxhash64(text), text),
                     fingerprint, "doc_id bigint, text_hash bigint, fingerprint bigint")


def segment_variants(max_bits: int) -> F.Column:
    """The index keys of ``fingerprint``: every segment whole and with each bit left out.

    The 64 bits are cut into the fewest segments for which two fingerprints within
    ``max_bits`` must have one that differs by at most one bit: ``max_bits // 2 + 1``.
    Each key is a struct of the segment number, the bit left out (-1: none), the rest of the
    segment, and the left-out bit's value as ``side``.
    """
    segments = max_bits // 2 + 1
    cuts = [64 * i // segments for i in range(segments + 1)]
    keys = []
    for number, (low, high) in enumerate(zip(cuts, cuts[1:], strict=False)):
        mask = (1 << (high - low)) - 1
        segment = (F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit(mask))
                   if mask < 1 << 63 else F.col("fingerprint"))
        for bit in range(-1, high - low):
            hole = 1 << bit if bit >= 0 else 0
            hole = hole - (1 << 64) if hole >= 1 << 63 else hole
            keys.append(F.struct(
                F.lit(number * 65 + bit + 1).cast("smallint").alias("variant"),
                segment.bitwiseAND(F.lit(~hole)).alias("rest"),
                (segment.bitwiseAND(F.lit(hole)) != 0).alias("side")))
    return F.array(*keys)


def _links_in_bucket(prints: np.ndarray, sides: np.ndarray, whole: bool,
                     max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints of a bucket which close pairs connect.

    Two fingerprints form a pair if they differ by at most ``max_bits`` and, where a bit was
    left out (not ``whole``), lie on different sides of it: the others meet in the bucket of
    the whole segment. A search from each fingerprint removes what it reaches, so a dense
    bucket costs little and gives fewer links than fingerprints.
    """
    links, free = [], [prints] if whole else [prints[~sides], prints[sides]]
    while len(free[0]):
        queue = [(0, free[0][0])]
        free[0] = free[0][1:]
        while queue:
            side, one = queue.pop()
            other = 0 if whole else 1 - side
            close = np.bitwise_count(free[other] ^ one) <= max_bits
            if close.any():
                found = free[other][close]
                free[other] = free[other][~close]
                links.extend((one, x) for x in found)
                queue.extend((other, x) for x in found)
    return links


def close_fingerprint_links(prints: DataFrame, max_bits: int = 3,
                            block: int = 20_000) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``max_bits`` in chains.

    ``prints`` holds distinct values in ``fingerprint``. They meet in buckets of equal segment
    variants (see :func:`segment_variants`) and each link is verified on all 64 bits. A bucket
    gives a spanning set of its links, not all its pairs. Buckets that may exceed ``block``
    fingerprints are dealt out in pairs of blocks, so no task holds a whole large bucket.
    """
    keyed = prints.select("fingerprint", F.inline(segment_variants(max_bits)))
    whole = [65 * i for i in range(max_bits // 2 + 1)]
    crowded = (keyed.where(F.col("variant").isin(whole)).groupBy("variant", "rest").count()
               .where(F.col("count") > block // 2))
    if crowded.isEmpty():
        keyed = keyed.withColumn("tile", F.lit(0))
    else:
        sizes = keyed.groupBy("variant", "rest").count().where(F.col("count") > block)
        tiles = block_pairs(F.col("count"), F.col("fingerprint"), block)
        keyed = keyed.join(sizes, ["variant", "rest"], "left").select(
            "fingerprint", "variant", "rest", "side", F.explode(tiles).alias("tile"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links_of(table: list[np.ndarray]) -> pa.RecordBatch:
            keys = table[:3]
            new = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
            starts = np.concatenate([[0], new])
            ends = np.concatenate([new, [len(keys[0])]])
            several = ends - starts > 1
            found: list[tuple[int, int]] = []
            for a, b in zip(starts[several].tolist(), ends[several].tolist(), strict=True):
                found += _links_in_bucket(table[4][a:b].view(np.uint64), table[3][a:b],
                                          int(keys[0][a]) in whole, max_bits)
            ends_of_links = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.record_batch([pa.array(ends_of_links[:, 0].copy()),
                                    pa.array(ends_of_links[:, 1].copy())], ["a", "b"])

        held: list[np.ndarray] | None = None
        for batch in batches:
            table = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if held is not None:
                table = [np.concatenate(pair) for pair in zip(held, table, strict=True)]
            if not len(table[0]):
                continue
            last = np.all([k == k[-1] for k in table[:3]], axis=0)
            cut = len(last) - int(np.argmin(last[::-1])) if not last.all() else 0
            held = [c[cut:] for c in table]
            if cut:
                yield links_of([c[:cut] for c in table])
        if held is not None:
            yield links_of(held)

    key = ["variant", "rest", "tile"]
    return (keyed.select(*key, "side", "fingerprint").repartition(*key)
            .sortWithinPartitions(*key).mapInArrow(link, "a bigint, b bigint"))


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """The rows of :func:`fingerprints` with the ``component`` each belongs to.

    A component is named by the smallest fingerprint in it.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "fingerprints")
    fingerprints(docs, shingle_words).write.parquet(path)
    marked = spark.read.parquet(path)
    links = close_fingerprint_links(marked.select("fingerprint").distinct(), max_bits)
    components = connected_components(links, "a", "b").withColumnRenamed("node", "fingerprint")
    return marked.join(components, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3,
                          max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints differ by at most ``max_bits``, directly or in chains.

    Returns one row per document: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` of its group. Documents with equal fingerprints,
    such as copies or texts without words (null and empty ones), are one group; they are
    merged before fingerprints are compared. A null ``doc_id`` is grouped like any other and is
    never a group's id unless the whole group has none. An empty table gives no rows.
    """
    grouped = _grouped(docs, shingle_words, max_bits)
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "component").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of ``docs``, with all its columns, from each near-duplicate group.

    The row of the smallest ``doc_id`` stays (see :func:`near_duplicate_groups`); a row without
    an id stays only if its whole group has none.
    """
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    kept = _grouped(docs, shingle_words, max_bits).groupBy("component").agg(
        F.min(first).alias("kept")).select(F.col("kept.doc_id").alias("_id"),
                                           F.col("kept.text_hash").alias("_hash")).distinct()
    own_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    marked = docs.withColumn("_own_hash", own_hash)
    return marked.join(kept, marked["doc_id"].eqNullSafe(kept["_id"])
                       & (marked["_own_hash"] == kept["_hash"]), "left_semi").dropDuplicates(
        ["doc_id", "_own_hash"]).select(*docs.columns)
