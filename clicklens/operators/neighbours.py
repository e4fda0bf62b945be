"""Exact k-nearest-neighbour search without an all-pairs join.

The training points are partitioned into cells around pivots (the training rows with the
smallest hash of their id), and the pivots into branches, so that placing a row compares it with
the branches and one branch's pivots only. Each query first scans its own cell to get an upper
bound on its k-th neighbour distance, then visits only the cells whose pivot distance minus the
cell radius is within the bound (triangle inequality), and keeps the k nearest candidates by
(distance, id). For these visits neighbouring cells are joined to tiles, and a query is sent once
to a tile, not to each of its cells. In a cell, compressed vectors rule out most pairs before any exact distance. The
result equals brute force. Rows store no distance to any pivot, and no block of queries and
training rows grows with the data.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Least average number of training points per pivot cell.
CELL_TARGET = 256
#: Most training rows in one scoring group, and most pairs' rows compared at once.
BLOCK_ROWS = 2048
#: About as many queries share one copy of a training block.
QUERY_ROWS = 16384
#: Into about so many tiles the training rows are dealt, as long as a tile has no more than
#: ``TILE_ROWS`` of them; until then, the rows sent grow in proportion to the queries. Where no
#: cell can be ruled out, each row is sent about twice per tile, and the pairs of tiles are the
#: groups that run side by side: with 8 tiles some 64, none larger than ``TILE_ROWS`` allows.
TILES, TILE_ROWS = 8, 32768
#: Bounds leave a query many rows if more than one in ``MANY`` of a block; beyond that, finding
#: its k-th nearest among all rows costs less than exact distances to those left.
MANY = 64
_SLACK = 1e-7
_PAIR_SCHEMA = "_qid {qtype}, _tid bigint, _d double"


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    d2 = (a * a).sum(axis=1)[:, None] - 2.0 * (a @ b.T) + (b * b).sum(axis=1)
    return np.sqrt(np.clip(d2, 0.0, None))


class _PivotTree:
    """Pivots in branches around a few of them, so a vector meets only the branches it needs.

    A cell holds the vectors of one pivot. ``radii`` are the cells' and the branches' greatest
    distances to their pivots.
    """

    def __init__(self, pivots: np.ndarray):
        self.pivots = pivots
        tops = pivots[:max(1, math.isqrt(len(pivots)))]
        nearest = _distances(pivots, tops).argmin(axis=1)
        used = np.unique(nearest)
        self.tops = tops[used]
        self.branches = [np.flatnonzero(nearest == top) for top in used]
        self.size = np.sqrt((pivots * pivots).sum(axis=1)).max()
        self.radii = np.full(len(pivots), -np.inf), np.full(len(used), -np.inf)

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, ...]:
        """The nearest cell in the nearest branch, and the distances to both pivots."""
        to_top = _distances(vectors, self.tops)
        nearest = to_top.argmin(axis=1)
        cell, away = np.zeros(len(vectors), np.int64), np.zeros(len(vectors))
        for branch in np.unique(nearest):
            rows = nearest == branch
            to_pivot = _distances(vectors[rows], self.pivots[self.branches[branch]])
            cell[rows] = self.branches[branch][to_pivot.argmin(axis=1)]
            away[rows] = to_pivot.min(axis=1)
        return cell, away, to_top.min(axis=1)

    def measure(self, cell: int, away: float, from_top: float) -> None:
        """Widen a cell and its branch to vectors at these distances."""
        self.radii[0][cell] = away
        branch = next(i for i, b in enumerate(self.branches) if cell in b)
        self.radii[1][branch] = max(self.radii[1][branch], from_top)

    def _reach(self, vectors: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The bounds, widened by what rounding may add to a distance."""
        return bounds + _SLACK * (1.0 + self.size + np.sqrt((vectors * vectors).sum(axis=1)))

    def reached(self, cells: np.ndarray, vectors: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Those of a few ``cells`` that may hold others at most ``bounds`` away from any vector."""
        nearest = _distances(vectors, self.pivots[cells]) - self.radii[0][cells]
        return cells[(nearest <= self._reach(vectors, bounds)[:, None]).any(axis=0)]

    def within(self, vectors: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        """For each vector, the cells that may hold others at most ``bounds`` away."""
        reach = self._reach(vectors, bounds)
        open_branches = _distances(vectors, self.tops) - self.radii[1] <= reach[:, None]
        rows, cells = [], []
        for branch, members in enumerate(self.branches):
            some = np.flatnonzero(open_branches[:, branch])
            row, cell = np.nonzero(_distances(vectors[some], self.pivots[members])
                                   - self.radii[0][members] <= reach[some, None])
            rows.append(some[row])
            cells.append(members[cell])
        rows, cells = np.concatenate(rows), np.concatenate(cells)
        order = np.argsort(rows, kind="stable")
        return np.split(cells[order], np.cumsum(np.bincount(rows, minlength=len(vectors)))[:-1])

    def nearest(self, vectors: np.ndarray, count: int) -> list[np.ndarray]:
        """About the ``count`` nearest cells, from the nearest branches that hold as many."""
        out = []
        for vector, order in zip(vectors, _distances(vectors, self.tops).argsort(axis=1),
                                 strict=True):
            cells = np.concatenate([self.branches[b] for b in order[:count + 1]])
            away = _distances(vector[None], self.pivots[cells])[0]
            out.append(cells[np.argsort(away, kind="stable")[:count]])
        return out


def _own_precision(table: DataFrame, vec: str) -> Column:
    """The vectors as they are sent: single precision stays so, as half the bytes hold it."""
    single = table.schema[vec].dataType.simpleString() == "array<float>"
    return F.col(vec) if single else F.col(vec).cast("array<double>")


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def may_be_nearest(queries: np.ndarray, train: np.ndarray, k: int, bounds: np.ndarray,
                   barred: tuple[np.ndarray, np.ndarray] | None = None
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, training row) that may be among a query's ``k`` nearest within ``bounds``.

    Vectors are compressed to single precision, whose greatest possible error is known, and one
    matrix product gives the least possible distance of every pair. The bounds discard most pairs.
    Only for queries they leave with many, the nearest ``k`` are sought: a pair is discarded when
    its least possible distance exceeds the greatest possible one of ``k`` others. ``barred`` has
    the positions of pairs that take no part.
    """
    scale = max(np.abs(queries).max(initial=0.0), np.abs(train).max(initial=0.0)) or 1.0
    q, t = queries / scale, train / scale
    q2, t2 = (q * q).sum(axis=1), (t * t).sum(axis=1)
    error = (q.shape[1] + 8) * 2.0**-23
    slack = error * q2 + np.finfo(np.float32).tiny
    # Half of each least squared distance, without the query's own square, which ranks nothing.
    least = (np.column_stack([q, np.ones(len(q))]).astype(np.float32)
             @ np.column_stack([-t, (1.0 - error) * t2 / 2.0]).astype(np.float32).T)
    if barred is not None:
        least[barred] = np.nan
    most = ((bounds / scale) ** 2 - q2) / 2.0 + slack
    near = least <= most.astype(np.float32)[:, None]
    many = np.flatnonzero(np.count_nonzero(near, axis=1) > max(k, len(t) // MANY))
    if len(many):
        some = least[many]
        kth = np.partition(some + (error * t2).astype(np.float32), k - 1, axis=1)[:, k - 1]
        near[many] &= some <= (kth + slack[many]).astype(np.float32)[:, None]
    return np.divmod(np.flatnonzero(near), len(t))


def _score_blocks(k: int, exclude_self: bool, tree: _PivotTree | None = None):
    """Cogroup function: exact distances of one block of queries to one block of training
    rows, keeping each query's k nearest (distance, id) within the block.

    With a ``tree``, queries of neighbouring cells are taken together and compared only with the
    cells within their bounds. Pairs that :func:`may_be_nearest` leaves get an exact distance.
    Squared differences are summed coordinate by coordinate, in order, so equal vectors give
    bit-equal distances and ties are decided by training id exactly as a brute-force scan would.
    """

    def empty() -> pd.DataFrame:
        return pd.DataFrame({"_qid": pd.Series([], dtype=object),
                             "_tid": pd.Series([], dtype="int64"),
                             "_d": pd.Series([], dtype="float64")})

    def score(qdf: pd.DataFrame, tdf: pd.DataFrame) -> pd.DataFrame:
        if qdf.empty or tdf.empty:
            return empty()
        tv, qv = _matrix(tdf["_tv"]), _matrix(qdf["_qv"])
        tid, qids = tdf["_tid"].to_numpy(dtype=np.int64), qdf["_qid"].to_numpy()
        bounds = np.full(len(qv), np.inf)
        if "_bound" in qdf:
            bounds = qdf["_bound"].to_numpy(dtype=np.float64)
            bounds = bounds + _SLACK * (1.0 + bounds)
        order, near = np.arange(len(qv)), np.ones(len(tv), bool)
        if tree is not None:
            order, cells = np.argsort(tree.place(qv)[0], kind="stable"), tdf["_cell"].to_numpy()
            held = np.unique(cells)
        step = max(1, min(BLOCK_ROWS, BLOCK_ROWS**2 // len(tv)))
        parts = []
        for i in range(0, len(order), step):
            some = order[i:i + step]
            if tree is not None:
                near = np.isin(cells, tree.reached(held, qv[some], bounds[some]))
            if near.any():
                parts.append(score_part(qids[some], qv[some], bounds[some], tid[near], tv[near]))
        return pd.concat(parts) if parts else empty()

    def score_part(qids: np.ndarray, qv: np.ndarray, bounds: np.ndarray, tid: np.ndarray,
                   tv: np.ndarray) -> pd.DataFrame:
        barred = None
        if exclude_self:
            own = np.flatnonzero(np.isin(qids, tid))
            rows, cols = np.nonzero(qids[own, None] == tid)
            barred = own[rows], cols
        rows, cols = may_be_nearest(qv, tv, k, bounds, barred)
        if len(rows) == 0:
            return empty()
        squares = np.zeros(len(rows))
        for of_queries, of_train in zip(qv.T.copy(), tv.T.copy(), strict=True):
            diff = of_queries[rows] - of_train[cols]
            squares += diff * diff
        dist = np.sqrt(squares)
        order = np.lexsort((tid[cols], dist, rows))
        rows, cols, dist = rows[order], cols[order], dist[order]
        first = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
        return pd.DataFrame({"_qid": qids[rows[first]], "_tid": tid[cols[first]],
                             "_d": dist[first]})

    return score


class _PivotCells:
    """Training rows assigned to the cell of their nearest pivot, split into hash blocks."""

    def __init__(self, train: DataFrame, tid: str, vec: str):
        train = train.select(F.col(tid).alias("_tid"),
                             _own_precision(train, vec).alias("_tv"))
        train = train.where(F.col("_tv").isNotNull()).persist()
        self.n = train.count()
        if self.n == 0:
            return
        self.tile_rows = min(max(BLOCK_ROWS, math.ceil(self.n / TILES)), TILE_ROWS)
        # Beyond CELL_TARGET squared rows, cells grow like their number, with the square root.
        p = max(1, min(math.isqrt(self.n), math.ceil(self.n / CELL_TARGET)))
        pivot_rows = (train.orderBy(F.xxhash64(F.col("_tid")), F.col("_tid")).limit(p)
                      .select("_tv").collect())
        self.tree = tree = _PivotTree(np.array([r[0] for r in pivot_rows], dtype=np.float64))
        self.p = len(tree.pivots)

        @F.pandas_udf("cell int, away double, from_top double")
        def place(vecs: pd.Series) -> pd.DataFrame:
            columns = tree.place(_matrix(vecs)) if len(vecs) else ([], [], [])
            return pd.DataFrame(dict(zip(["cell", "away", "from_top"], columns, strict=True)))

        self.place = place
        cells = train.withColumn("_at", place("_tv")).select(
            "_tid", "_tv", F.col("_at.cell").alias("_cell"), "_at.away", "_at.from_top").persist()
        blocks, self.sizes = [0] * self.p, [0] * self.p
        for r in cells.groupBy("_cell").agg(F.max("away"), F.max("from_top"),
                                            F.count(F.lit(1))).collect():
            tree.measure(*r[:3])
            blocks[r[0]], self.sizes[r[0]] = math.ceil(r[3] / BLOCK_ROWS), r[3]
        self.blocks = F.array(*map(F.lit, blocks))
        # Rows of a cell are spread over its blocks by a hash of their id, so a crowded cell
        # is split without sorting it in one task.
        self.cells = cells.drop("away", "from_top").withColumn(
            "_blk", F.pmod(F.xxhash64("_tid"), F.get(self.blocks, F.col("_cell"))).cast("int"))

    def queries(self, queries: DataFrame, qid: str, vec: str) -> DataFrame:
        q = queries.where(F.col(vec).isNotNull()).select(
            F.col(qid).alias("_qid"), _own_precision(queries, vec).alias("_qv"))
        return q.persist()

    def home(self) -> Column:
        """The one cell of each query that is searched first."""
        return F.array(self.place("_qv")["cell"])

    def tiles(self) -> tuple[list[int], list[int]]:
        """Each cell's first tile, and over how many tiles its rows are spread.

        Cells of a branch follow each other, so near cells share tiles. Only a cell that is
        larger than a tile has several.
        """
        most = self.tile_rows
        first, spread, tile, filled = [0] * self.p, [1] * self.p, 0, 0
        for cell in np.concatenate(self.tree.branches).tolist():
            if filled and filled + self.sizes[cell] > most:
                tile, filled = tile + 1, 0
            first[cell], spread[cell] = tile, max(1, math.ceil(self.sizes[cell] / most))
            tile, filled = tile + spread[cell] - 1, filled + self.sizes[cell]
        return first, spread

    def nearest_within(self, queries: DataFrame, keep: int, exclude_self: bool,
                       qtype: str) -> DataFrame:
        """Per query, the ``keep`` nearest training rows at most its ``_bound`` away.

        A query is sent once to each tile that may hold such rows, and a tile's training rows
        once for about as many queries that visit it.
        """
        tree, (first, spread) = self.tree, self.tiles()
        holds = np.zeros((self.p, max(map(sum, zip(first, spread, strict=True)))), bool)
        for cell in range(self.p):
            holds[cell, first[cell]:first[cell] + spread[cell]] = True

        @F.pandas_udf("array<int>")
        def within(vecs: pd.Series, bounds: pd.Series) -> pd.Series:
            cells = tree.within(_matrix(vecs), bounds.to_numpy()) if len(vecs) else []
            return pd.Series([np.flatnonzero(holds[c].any(axis=0)) for c in cells], dtype=object)

        visits = queries.withColumn("_tile", F.explode(within("_qv", "_bound"))).persist()
        counts = dict(visits.groupBy("_tile").count().collect())
        chunks = F.array(*[F.lit(math.ceil(counts.get(t, 0) / self.tile_rows)).cast("bigint")
                           for t in range(holds.shape[1])])
        visits = visits.withColumn("_qc", F.pmod(F.xxhash64("_qid"), F.get(chunks, "_tile")))
        own = F.pmod(F.xxhash64("_tid"), F.get(F.array(*map(F.lit, spread)), F.col("_cell")))
        train = self.cells.select("_cell", "_tid", "_tv", (F.get(F.array(
            *map(F.lit, first)), F.col("_cell")) + own).cast("int").alias("_tile"))
        train = train.withColumn("_n", F.get(chunks, "_tile")).where("_n > 0").select(
            "_tile", "_cell", "_tid", "_tv",
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_n") - 1)).alias("_qc"))
        scored = visits.groupBy("_tile", "_qc").cogroup(train.groupBy("_tile", "_qc")).applyInPandas(
            _score_blocks(keep, exclude_self, tree), _PAIR_SCHEMA.format(qtype=qtype))
        return _first_pairs(scored, keep)

    def nearest_cells(self, count: int) -> Column:
        """About the ``count`` cells nearest to each query."""
        tree = self.tree

        @F.pandas_udf("array<int>")
        def nearest(vecs: pd.Series) -> pd.Series:
            return pd.Series(tree.nearest(_matrix(vecs), count) if len(vecs) else [], dtype=object)

        return nearest("_qv")

    def nearest(self, queries: DataFrame, cells: Column, keep: int, exclude_self: bool,
                qtype: str) -> DataFrame:
        """Per query, the ``keep`` nearest training rows within its visited ``cells``.

        A cell's training rows are copied once for about every ``QUERY_ROWS`` queries that
        visit it, and not at all if none does.
        """
        queries = queries.select("*", cells.alias("_cells")).persist()
        visits = {r["_cell"]: r["n"] for r in queries.select(F.explode("_cells").alias("_cell"))
                  .groupBy("_cell").agg(F.count(F.lit(1)).alias("n")).collect()}
        chunks = F.array(*[F.lit(math.ceil(visits.get(c, 0) / QUERY_ROWS)).cast("bigint")
                           for c in range(self.p)])
        per_cell = queries.select("*", F.explode("_cells").alias("_cell")).drop("_cells")
        per_block = per_cell.select("*", F.explode(F.sequence(
            F.lit(0), F.get(self.blocks, F.col("_cell")) - 1)).alias("_blk"))
        per_block = per_block.withColumn("_qc", F.pmod(F.xxhash64("_qid"),
                                                       F.get(chunks, F.col("_cell"))))
        tiles = self.cells.withColumn("_n", F.get(chunks, F.col("_cell"))).where("_n > 0").select(
            "_cell", "_blk", "_tid", "_tv",
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_n") - 1)).alias("_qc"))
        keys = ["_cell", "_blk", "_qc"]
        scored = per_block.groupBy(*keys).cogroup(tiles.groupBy(*keys)).applyInPandas(
            _score_blocks(keep, exclude_self), _PAIR_SCHEMA.format(qtype=qtype))
        return _first_pairs(scored, keep)


def _first_pairs(scored: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` nearest pairs of each query, ranked."""
    order = Window.partitionBy("_qid").orderBy("_d", "_tid")
    return scored.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= keep)


def _empty_pairs(spark, qid: str, qtype: str, tid: str) -> DataFrame:
    return spark.createDataFrame([], f"{qid} {qtype}, {tid} bigint, distance double, rank int")


def _named(top: DataFrame, qid: str, tid: str) -> DataFrame:
    return top.select(F.col("_qid").alias(qid), F.col("_tid").alias(tid),
                      F.col("_d").alias("distance"), F.col("_rank").cast("int").alias("rank"))


def knn_pairs(queries: DataFrame, train: DataFrame, k: int, exclude_self: bool = False,
              qid: str = "qid", tid: str = "tid", vec: str = "vec") -> DataFrame:
    """The k nearest training rows of every query: ``qid, tid, distance, rank`` (1..k).

    ``queries`` has ``qid, vec`` and ``train`` has ``tid, vec`` (arrays of equal lengths, whose
    numbers are taken as doubles); rows with a null vector take no part. Ties in distance go to the smaller
    ``tid``. With ``exclude_self`` a training row with ``tid == qid`` is never a neighbour
    of that query (leave one out).

    Scoring runs per tile and chunk of queries, of about :data:`TILE_ROWS` rows each at most, so
    no group grows with the data; each group keeps only k candidates per query before the final
    per-query top-k.
    """
    qtype = queries.schema[qid].dataType.simpleString()
    cells = _PivotCells(train, tid, vec)
    if cells.n == 0:
        return _empty_pairs(train.sparkSession, qid, qtype, tid)
    q = cells.queries(queries, qid, vec)
    home = cells.nearest(q, cells.home(), k, exclude_self, qtype)
    bound = home.where(F.col("_rank") == k).select("_qid", F.col("_d").alias("_bound"))
    visit = q.join(bound, "_qid", "left").withColumn(
        "_bound", F.coalesce(F.col("_bound"), F.lit(math.inf)))
    return _named(cells.nearest_within(visit, k, exclude_self, qtype), qid, tid)


def approx_knn_pairs(queries: DataFrame, train: DataFrame, k: int, probes: int = 3,
                     exclude_self: bool = False, qid: str = "qid", tid: str = "tid",
                     vec: str = "vec") -> DataFrame:
    """Approximate k nearest training rows: search only each query's ``probes`` nearest cells.

    This is the inverted-file scheme of vector search: the same pivot cells as
    :func:`knn_pairs`, but without the exactness pass, so the work per query is bounded by
    ``probes`` cells. Neighbours lying in other cells can be missed.
    """
    qtype = queries.schema[qid].dataType.simpleString()
    cells = _PivotCells(train, tid, vec)
    if cells.n == 0:
        return _empty_pairs(train.sparkSession, qid, qtype, tid)
    q = cells.queries(queries, qid, vec)
    return _named(cells.nearest(q, cells.nearest_cells(probes), k, exclude_self, qtype),
                  qid, tid)


def majority_vote(pairs: DataFrame, labels: DataFrame, k: int, qid: str = "qid",
                  tid: str = "tid", label: str = "label") -> DataFrame:
    """Most frequent neighbour label per query (ties to the smallest), with votes / k."""
    votes = pairs.join(labels.select(F.col(tid), F.col(label).alias("_label")), tid)
    counts = votes.groupBy(qid, "_label").agg(F.count(F.lit(1)).alias("_votes"))
    best = counts.groupBy(qid).agg(F.min(F.struct(
        (F.lit(0) - F.col("_votes")).alias("neg_votes"), F.col("_label").alias("label")))
        .alias("_best"))
    return best.select(qid, F.col("_best.label").alias("predicted"),
                       (-F.col("_best.neg_votes") / F.lit(float(k))).alias("share"))
