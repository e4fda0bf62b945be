"""Mine hard negatives: rows of other labels that score almost as high as an anchor's positives.

The inner products are exact integers. Each task holds a block of vectors by dimension and reads
an anchor's dimensions from the largest down; what the unread ones can still add, at least and at
most, removes rows from the candidates until few are left to score in full.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.session import scratch_path

#: Vectors held by one task, and anchors that are compared with all vectors before the next.
BLOCK_ROWS, SLAB_ANCHORS = 8192, 16384

#: Dimensions read between two looks at the candidates.
STEP = 8


def quantised(vector: Column) -> Column:
    """Components as whole numbers, ``floor(256 x)``; null if any is null or not finite."""
    wide = vector.cast("array<double>")
    usable = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return F.when(usable, F.transform(wide, lambda x: F.floor(x * 256)))


def _matrix(vectors: pa.ChunkedArray, dims: int = 0) -> np.ndarray:
    """One row per dimension and one column per vector; short vectors end in zeros."""
    rows = [np.asarray(v, np.int64) for v in vectors.to_numpy()]
    out = np.zeros((max([dims, *map(len, rows)]), len(rows)), np.int64)
    for i, row in enumerate(rows):
        out[:len(row), i] = row
    return out


def vertical_scan(columns: np.ndarray, limits: np.ndarray, anchor: np.ndarray, alive: np.ndarray,
                  low: int, high: int, keep: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Columns that are ``alive`` with an inner product from ``low`` to ``high``, and the products.

    ``limits`` has every dimension's least and greatest value. With ``keep``, ``low`` rises to the
    score that this many rows are already known to reach, so the ``keep`` best and their ties stay.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort(anchor[order, None] * limits[order], axis=1)
    rest = np.zeros((len(order) + 1, 2), np.int64)
    rest[:-1] = np.cumsum(ends[::-1], axis=0)[::-1]
    rows = np.flatnonzero(alive)
    sums = np.zeros(len(rows), np.int64)
    for start in range(0, len(order), STEP):
        read = order[start:start + STEP]
        sums += anchor[read] @ (columns[read] if len(rows) == columns.shape[1]
                                else columns[read[:, None], rows])
        least, most = rest[min(start + STEP, len(order))]
        if keep and len(rows) > keep:
            low = max(low, int(np.partition(sums, -keep)[-keep] + least))
        live = (sums + most >= low) & (sums + least <= high)
        if not live.all():
            rows, sums = rows[live], sums[live]
    return rows, sums


def _best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:count]


def _tile_function(found, schema: pa.Schema):
    """Apply ``found(block, anchor row, anchor vector)`` to every anchor that meets a block."""
    def tile(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        if not rows.num_rows or not anchors.num_rows:
            return schema.empty_table()
        wanted = _matrix(anchors["vector"])
        columns = _matrix(rows["vector"], len(wanted))
        wanted = np.pad(wanted, ((0, len(columns) - len(wanted)), (0, 0)))
        block = (rows["vec_id"].to_numpy(), rows["label"].to_numpy(), columns,
                 np.column_stack([columns.min(axis=1), columns.max(axis=1)]))
        out = [row for i, anchor in enumerate(anchors.drop(["vector"]).to_pylist())
               for row in found(block, anchor, wanted[:, i])]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*out, strict=True) if out else [[]] * len(schema), schema.types, strict=True)],
            schema=schema)

    return tile


def _long_schema(*names: str) -> pa.Schema:
    return pa.schema([(name, pa.int64()) for name in names])


def _first(found: DataFrame, keys: list[str], name: str, count: int) -> DataFrame:
    """The ``count`` best rows by ``<name>_score`` and ``<name>_id`` for every key, ranked."""
    order = Window.partitionBy(*keys).orderBy(F.desc(f"{name}_score"), f"{name}_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5,
                        negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """The hardest negatives of every anchor's best positives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` picks the anchors by
    ``vec_id``. A row scores its inner product with the anchor, in :func:`quantised` components;
    higher scores come first and ties go to the smaller id. An anchor's positives are the first
    ``positives`` other rows of its label. For each, the first ``negatives`` rows of other labels
    that score at least ``least_percent`` percent of the positive's score, and no more than it,
    are returned: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``,
    ``negative_score``. A pair without such rows, as when the positive's score is below 0, gives
    no row.

    Rows with a null id or label, or a vector that is null or has a null or infinite component or
    NaN, take no part. Of several rows with one id only the smallest label and vector counts.
    Vectors of unequal length are compared as if the shorter ended in zeros. Products must fit in
    64 bits.

    All anchors meet all rows, in tiles of :data:`BLOCK_ROWS` rows. Anchors are taken in slabs of
    about :data:`SLAB_ANCHORS` and each slab's result is stored, so that the vectors are shuffled
    once a slab and the disk that this takes does not grow with the number of anchors.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"),
                            quantised(F.col("embedding")).alias("vector")).dropna()
    path = scratch_path(spark, "vectors")
    usable.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("v")).select(
        "vec_id", "v.*").write.parquet(path)
    rows = spark.read.parquet(path)
    n_rows, n_anchors = rows.agg(F.count(F.lit(1)), F.count(F.when(is_anchor, 1))).first()
    blocks, slabs = (max(1, math.ceil(n / most)) for n, most in (
        (n_rows, BLOCK_ROWS), (n_anchors, SLAB_ANCHORS)))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).groupBy("block")
    every_block = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint")))
    slab = F.pmod(F.xxhash64(F.lit("slab"), "vec_id"), F.lit(slabs))

    def same_label(block, anchor, vector):
        ids, labels, columns, limits = block
        alive = (labels == anchor["label"]) & (ids != anchor["vec_id"])
        at, scores = vertical_scan(columns, limits, vector, alive, -2**63, 2**63 - 1, positives)
        for i in _best(ids[at], scores, positives):
            yield anchor["vec_id"], int(ids[at[i]]), int(scores[i])

    def other_label(block, anchor, vector):
        ids, labels, columns, limits = block
        # Whole numbers: the least score is the percentage rounded up.
        windows = [(p["id"], -(-least_percent * p["score"] // 100), p["score"])
                   for p in anchor["positives"]]
        at, scores = vertical_scan(columns, limits, vector, labels != anchor["label"],
                                   min(w[1] for w in windows), max(w[2] for w in windows))
        for positive, low, high in windows:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            for i in inside[_best(ids[at[inside]], scores[inside], negatives)]:
                yield anchor["vec_id"], positive, high, int(ids[at[i]]), int(scores[i])

    def tiles(anchors: DataFrame, found, *names: str) -> DataFrame:
        spread = anchors.withColumn("block", every_block).groupBy("block")
        return dealt.cogroup(spread).applyInArrow(
            _tile_function(found, _long_schema(*names)), ", ".join(f"{n} bigint" for n in names))

    out = scratch_path(spark, "hard-negatives")
    for number in range(slabs):
        anchors = spark.read.parquet(path).where(is_anchor & (slab == number))
        near = _first(tiles(anchors, same_label, "anchor_id", "positive_id", "positive_score"),
                      ["anchor_id"], "positive", positives)
        lists = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(
            F.col("positive_id").alias("id"), F.col("positive_score").alias("score")))
            .alias("positives"))
        found = tiles(anchors.join(lists, "vec_id"), other_label, "anchor_id", "positive_id",
                      "positive_score", "negative_id", "negative_score")
        _first(found, ["anchor_id", "positive_id"], "negative", negatives).select(
            "anchor_id", "positive_id", "rank", "negative_id", "positive_score",
            "negative_score").write.mode("append").parquet(out)
    return spark.read.parquet(out)
