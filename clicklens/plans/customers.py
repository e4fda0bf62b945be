"""Customer segmentation over delivered orders (``delivered_commands``).

Default parameters: trailing six months before 2017-12-31, fleet customers
1001-1003 excluded, four segments. A segmentation run appends four centroid rows (new ids,
algorithm 1, one run stamp) and writes this run's memberships; a run counts as visible
once its centroids exist, so memberships are written first and centroids last.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.functions.dates import month_first_day, month_key
from clicklens.functions.numeric import round_half_up
from clicklens.operators.customers import (
    center_columns, column_stats, customer_monthly, customer_profile, distinct_orders,
    filter_trailing_months, initial_centers, lloyd_kmeans, minmax_scale, monthly_measures,
    standard_scale, stored_cluster_ids,
)
from clicklens.operators.relational import count_not_null, exclude_ids
from clicklens.plans.common import load
from clicklens.session import scratch_path

AS_OF, MONTHS, EXCLUDED, SEGMENTS = "2017-12-31", 6, (1001, 1002, 1003), 4
SEGMENT_SEED = 1
#: Most segments a stored run may have; ids of successive seconds lie this far apart.
MAX_SEGMENTS = 1000


def _monthly(spark: SparkSession, root: str) -> DataFrame:
    return customer_monthly(load(spark, root, "delivered_commands"), AS_OF, MONTHS, EXCLUDED)


def _profiles(spark: SparkSession, root: str) -> DataFrame:
    return customer_profile(_monthly(spark, root))


def orders_since_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Orders delivered on or after 2017-06-30, future dates included."""
    return filter_trailing_months(load(spark, root, "delivered_commands"), AS_OF, MONTHS)


def orders_without_excluded(spark: SparkSession, root: str) -> DataFrame:
    """Orders of customers other than 1001-1003, orders without a customer dropped."""
    return exclude_ids(load(spark, root, "delivered_commands"), "cust_id", EXCLUDED)


def order_column_fill(spark: SparkSession, root: str) -> DataFrame:
    """Non-null values per column of the delivered orders."""
    return count_not_null(load(spark, root, "delivered_commands"),
                          ["command_id", "cust_id", "com_deliverdate", "billing_command"])


def order_month_keys(spark: SparkSession, root: str) -> DataFrame:
    """'yyyy/MM' key and first day of the delivery month of each order."""
    orders = distinct_orders(load(spark, root, "delivered_commands"))
    orders = orders.where(F.col("com_deliverdate").isNotNull())
    return orders.select("command_id", month_key(F.col("com_deliverdate")).alias("tmonth"),
                         month_first_day(F.col("com_deliverdate")).alias("month_start"))


def customer_months(spark: SparkSession, root: str) -> DataFrame:
    """Orders, average bill and spend per customer and month, ordered by customer, month."""
    return _monthly(spark, root).orderBy("cust_id", "tmonth")


def customer_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Mean monthly frequency, average bill and spend per customer over active months."""
    return _profiles(spark, root).select("cust_id", "months", "frequency", "amount", "weight")


def rounded_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Customer profiles rounded to two places for storage."""
    p = _profiles(spark, root)
    return p.select("cust_id", round_half_up(F.col("frequency")).alias("frequency_2"),
                    round_half_up(F.col("amount")).alias("amount_2"),
                    round_half_up(F.col("weight")).alias("weight_2"))


def minmax_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Mean frequency and spend scaled to [0, 1]."""
    scaled = minmax_scale(_profiles(spark, root), ["frequency", "weight"])
    return scaled.select("cust_id", "frequency_scaled", "weight_scaled")


def standardised_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Mean frequency and spend standardised with the population deviation."""
    scaled = standard_scale(_profiles(spark, root), ["frequency", "weight"])
    return scaled.select("cust_id", F.col("frequency_z"), F.col("weight_z"))


def watched_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profiles of the customers on the watch list."""
    watch = load(spark, root, "watch_customers").select("cust_id")
    return _profiles(spark, root).join(watch, "cust_id", "left_semi").select(
        "cust_id", "frequency", "amount", "weight")


# ---------------------------------------------------------------------------------------
# Segments

def fixed_start_segments(profiles: DataFrame, k: int = SEGMENTS,
                         rounds: int = 20) -> DataFrame:
    """Reproducible segments: Lloyd rounds from evenly spaced distinct points.

    Distinct (frequency, weight) points are ordered by weight then frequency; the
    starting centres are those at positions ``floor(i*(n-1)/(k-1))``. The result does not
    depend on partitioning or run.
    """
    points = profiles.where(F.col("weight").isNotNull()).select("cust_id", "frequency",
                                                                 "weight")
    start = initial_centers(points, ["frequency", "weight"], ["weight", "frequency"], k)
    assigned, centers = lloyd_kmeans(points, ["frequency", "weight"], start, rounds)
    return assigned.select("cust_id", "cluster_group",
                           *center_columns("cluster_group", centers,
                                           ["frequency_centroid", "weight_centroid"]))


def reproducible_segments(spark: SparkSession, root: str) -> DataFrame:
    """Fixed-start k-means segment of every customer with its centre."""
    return fixed_start_segments(_profiles(spark, root))


def watched_per_segment(spark: SparkSession, root: str) -> DataFrame:
    """Watch-list customers per reproducible segment, largest count first."""
    seg = reproducible_segments(spark, root)
    watch = load(spark, root, "watch_customers").select("cust_id").distinct()
    joined = seg.join(watch, "cust_id")
    counts = joined.groupBy("cluster_group").agg(F.count_distinct("cust_id").alias("watched"))
    return counts.orderBy(F.desc("watched"), "cluster_group")


def segment_cluster_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's reproducible segment mapped to the latest run's stored centroid id."""
    seg = reproducible_segments(spark, root)
    ids = stored_cluster_ids(load(spark, root, "segment_clusters"))
    return seg.join(ids, "cluster_group").select("cust_id", "cluster_group", "cluster_id")


def kmeans_segments(profiles: DataFrame, k: int = SEGMENTS, seed: int = SEGMENT_SEED,
                    first_id: int = 1, scale: str | None = None
                    ) -> tuple[DataFrame, list[list[float]]]:
    """MLlib k-means on (frequency, weight); returns memberships and centres.

    Customers without any billed spend are left out. With ``scale="minmax"`` both measures
    are first scaled to [0, 1], so that spend does not decide the segments alone; memberships
    then have the scaled measures too, and centres are given with the scaling undone.
    ``cluster_id`` numbers the run's centroids from ``first_id`` by cluster number.
    """
    if scale not in (None, "minmax"):
        raise ValueError(f"scale must be None or 'minmax', not {scale!r}")
    measures = ["frequency", "weight"]
    points = profiles.where(F.col("weight").isNotNull())
    inputs = measures
    if scale:
        stats = column_stats(points, measures)
        points = minmax_scale(points, measures, stats=stats)
        inputs = [f"{m}_scaled" for m in measures]
    vectors = VectorAssembler(inputCols=inputs, outputCol="_features").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="cluster_group").fit(
        vectors)
    centers = [[float(x) for x in c] for c in model.clusterCenters()]
    if scale:
        centers = [[stats[m]["min"] + x * (stats[m]["max"] - stats[m]["min"])
                    for m, x in zip(measures, c)] for c in centers]
    members = model.transform(vectors).withColumn(
        "cluster_group", F.col("cluster_group").cast("int"))
    members = members.select(
        "cust_id", "frequency", "amount", "weight", *(inputs if scale else []), "cluster_group",
        (F.lit(first_id) + F.col("cluster_group")).cast("bigint").alias("cluster_id"),
        *center_columns("cluster_group", centers, ["frequency_centroid", "weight_centroid"]))
    return members, centers


def _next_cluster_id(clusters: DataFrame) -> int:
    top = clusters.agg(F.max("id")).first()[0]
    return int(top or 0) + 1


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """MLlib k-means segments of the profiled customers with new centroid ids."""
    first_id = _next_cluster_id(load(spark, root, "segment_clusters"))
    members, _ = kmeans_segments(_profiles(spark, root), first_id=first_id)
    return members


def scaled_customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Segments of the profiled customers with order frequency and spend on equal footing."""
    members, _ = kmeans_segments(_profiles(spark, root), scale="minmax")
    return members.select("cust_id", "frequency", "weight", "frequency_scaled", "weight_scaled",
                          "cluster_group", "frequency_centroid", "weight_centroid")


def watch_report(members: DataFrame, watch: DataFrame) -> DataFrame:
    """Per segment: centroid, customers and how many are on the watch list, most watched first.

    A customer listed several times counts once; ``position`` numbers the rows from 1.
    """
    listed = watch.select("cust_id").distinct().withColumn("_watched", F.lit(1))
    counts = members.join(listed, "cust_id", "left").groupBy(
        "cluster_group", "frequency_centroid", "weight_centroid").agg(
        F.count(F.lit(1)).alias("customers"), F.count("_watched").alias("watched"))
    # One row per segment, so a single task can number them.
    position = F.row_number().over(Window.orderBy(F.desc("watched"), "cluster_group"))
    return counts.select(position.alias("position"), "cluster_group", "frequency_centroid",
                         "weight_centroid", "customers", "watched").orderBy("position")


def segment_watch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Customers and watch-list customers of every k-means segment."""
    members, _ = kmeans_segments(_profiles(spark, root))
    return watch_report(members, load(spark, root, "watch_customers"))


def run_customer_segmentation(spark: SparkSession, orders: DataFrame, clusters_path: str,
                              members_path: str, as_of: str = AS_OF, months: int = MONTHS,
                              exclude=EXCLUDED, k: int = SEGMENTS, seed: int = SEGMENT_SEED,
                              stamp: dt.datetime | None = None, scale: str | None = None,
                              watch: DataFrame | None = None) -> DataFrame:
    """Fit segments and store the run: memberships first, then the centroid rows.

    Centroid ids come from the run's stamp (whole seconds), so no later run takes up the ids
    of one that stopped halfway; :func:`stored_members` therefore never shows such a run.
    Centroid rows have algorithm 1 and coordinates rounded to two places. Memberships
    (cust_id, cluster_id, frequency, amount to two places) go to ``members_path/run=<stamp>``.
    Returns the memberships or, given a ``watch`` list, its :func:`watch_report`.
    """
    stamp = (stamp or dt.datetime.now(dt.timezone.utc)).replace(microsecond=0)
    first_id = int(stamp.timestamp()) * MAX_SEGMENTS
    if k > MAX_SEGMENTS:
        raise ValueError(f"at most {MAX_SEGMENTS} segments, not {k}")
    profiles = customer_profile(customer_monthly(orders, as_of, months, exclude))
    members, centers = kmeans_segments(profiles, k, seed, first_id, scale)
    run = stamp.strftime("%Y%m%dT%H%M%S")
    (members.select("cust_id", "cluster_id", round_half_up(F.col("frequency")).alias("frequency"),
                    round_half_up(F.col("amount")).alias("amount"))
            .write.mode("errorifexists").parquet(f"{members_path.rstrip('/')}/run={run}"))
    rows = [(first_id + i, 1, i, *c, stamp) for i, c in enumerate(centers)]
    centroid_rows = spark.createDataFrame(
        rows, "id bigint, algorithm_id int, cluster_group int, frequency_centroid double, "
              "amount_centroid double, time_stamp timestamp")
    centroid_rows.withColumn("frequency_centroid", round_half_up(F.col("frequency_centroid"))) \
        .withColumn("amount_centroid", round_half_up(F.col("amount_centroid"))) \
        .coalesce(1).write.mode("append").parquet(clusters_path)
    return members if watch is None else watch_report(members, watch)


def stored_members(clusters: DataFrame, members: DataFrame) -> DataFrame:
    """Memberships of finished runs: those whose centroid is stored."""
    return members.join(clusters.select(F.col("id").alias("cluster_id")), "cluster_id",
                        "left_semi")


def stored_segment_run(spark: SparkSession, root: str) -> DataFrame:
    """Centroid and membership rows that one segmentation run adds to the stored runs."""
    base = scratch_path(spark, "segments")
    clusters_path, members_path = f"{base}/clusters", f"{base}/members"
    load(spark, root, "segment_clusters").write.parquet(clusters_path)
    stamp = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    run_customer_segmentation(spark, load(spark, root, "delivered_commands"), clusters_path,
                              members_path, stamp=stamp)
    clusters = spark.read.parquet(clusters_path).where(F.col("time_stamp") == F.lit(stamp))
    members = stored_members(clusters, spark.read.parquet(members_path))
    centroids = clusters.select(
        F.lit("centroid").alias("row_kind"), F.col("id").alias("cluster_id"), "algorithm_id",
        "cluster_group", "frequency_centroid", "amount_centroid", "time_stamp")
    rows = members.select(F.lit("member").alias("row_kind"), "cluster_id", "cust_id", "frequency",
                          "amount")
    return centroids.unionByName(rows, allowMissingColumns=True)


def segment_moves(orders: DataFrame, clusters: DataFrame, months: int = MONTHS,
                  exclude=EXCLUDED) -> DataFrame:
    """Customers who stay in, change, join or leave segments between successive stored runs.

    A run's customers are profiled from the orders of the ``months`` before its stamp and
    belong to the run's nearest centroid. Rows are ``from_run, to_run, from_id, to_id,
    customers``; an id is null where the customers have no profile in that run.
    """
    stored = clusters.where((F.col("algorithm_id") == 1) & F.col("time_stamp").isNotNull())
    runs = stored.groupBy(
        F.col("time_stamp").alias("stamp")).agg(F.collect_list(F.struct(
            "frequency_centroid", "amount_centroid", "id")).alias("centroids"))
    # One row per stored run, each with a handful of centroids.
    runs = runs.select("stamp", F.add_months(F.to_date("stamp"), -months).cast("timestamp")
                       .alias("since"), "centroids").orderBy("stamp").collect()
    if len(runs) < 2:
        return orders.sparkSession.createDataFrame(
            [], "from_run timestamp, to_run timestamp, from_id bigint, to_id bigint, "
                "customers bigint")
    delivered = F.col("com_deliverdate")
    covering = F.array(*[F.when(delivered.between(F.lit(r["since"]), F.lit(r["stamp"])), F.lit(i))
                         for i, r in enumerate(runs)])
    kept = orders.where(delivered.between(F.lit(min(r["since"] for r in runs)),
                                          F.lit(runs[-1]["stamp"])))
    kept = distinct_orders(exclude_ids(kept, "cust_id", exclude)).select(
        "cust_id", "com_deliverdate", "billing_command",
        F.explode(F.array_compact(covering)).alias("run"))
    profiles = customer_profile(monthly_measures(kept, ["run", "cust_id"]), ["run", "cust_id"])
    centroids = F.array(*[F.array(*[
        F.struct(F.lit(c["frequency_centroid"]).alias("f"), F.lit(c["amount_centroid"]).alias("w"),
                 F.lit(c["id"]).cast("bigint").alias("id")) for c in r["centroids"]])
        for r in runs])
    distances = F.transform(F.get(centroids, F.col("run")), lambda c: F.struct(
        ((c["f"] - F.col("frequency")) * (c["f"] - F.col("frequency"))
         + (c["w"] - F.col("weight")) * (c["w"] - F.col("weight"))).alias("d"), c["id"].alias("id")))
    placed = profiles.where(F.col("weight").isNotNull()).select(
        "cust_id", "run", F.array_min(distances)["id"].alias("id"))
    # Each membership ends one step between runs and begins the next.
    steps = placed.select("cust_id", F.explode(F.array(
        F.struct((F.col("run") - 1).alias("step"), F.lit(None).cast("bigint").alias("from_id"),
                 F.col("id").alias("to_id")),
        F.struct(F.col("run").alias("step"), F.col("id").alias("from_id"),
                 F.lit(None).cast("bigint").alias("to_id")))).alias("s")).select("cust_id", "s.*")
    moves = steps.where(F.col("step").between(0, len(runs) - 2)).groupBy("step", "cust_id").agg(
        F.max("from_id").alias("from_id"), F.max("to_id").alias("to_id"))
    stamps = F.array(*[F.lit(r["stamp"]) for r in runs])
    return moves.groupBy("step", "from_id", "to_id").agg(
        F.count(F.lit(1)).alias("customers")).select(
        F.get(stamps, F.col("step")).alias("from_run"),
        F.get(stamps, F.col("step") + 1).alias("to_run"), "from_id", "to_id", "customers")


def segment_history(spark: SparkSession, root: str) -> DataFrame:
    """Moves of customers between the segments of successive stored runs."""
    return segment_moves(load(spark, root, "delivered_commands"),
                         load(spark, root, "segment_clusters"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

_MONTHLY = """
WITH o AS (SELECT DISTINCT * FROM delivered_commands),
k AS (SELECT * FROM o
      WHERE com_deliverdate >= CAST(DATE '2017-12-31' - INTERVAL 6 MONTH AS TIMESTAMPTZ)
        AND cust_id IS NOT NULL AND cust_id NOT IN (1001, 1002, 1003)),
m AS (SELECT cust_id, strftime(timezone('UTC', com_deliverdate), '%Y/%m') AS tmonth,
             count(*) AS freq, sum(billing_command) AS weight FROM k GROUP BY ALL),
monthly AS (SELECT cust_id, tmonth, freq, CAST(weight AS DOUBLE) / freq AS amount, weight
            FROM m),
prof AS (SELECT cust_id, count(*) AS months, avg(freq) AS frequency, avg(amount) AS amount,
                avg(CAST(weight AS DOUBLE)) AS weight FROM monthly GROUP BY cust_id)
"""

CUSTOMER_MONTHS_SQL = _MONTHLY + "SELECT * FROM monthly"
CUSTOMER_PROFILES_SQL = _MONTHLY + "SELECT * FROM prof"
ROUNDED_PROFILES_SQL = _MONTHLY + """
, mc AS (SELECT cust_id, freq, CAST(weight * 100 AS HUGEINT) AS wc FROM m),
ex AS (SELECT cust_id, count(*) AS months, sum(freq) AS sf, sum(wc) AS sw, count(wc) AS nw,
              sum(wc * CAST(720720000000000000 AS HUGEINT) // freq) AS sa FROM mc GROUP BY ALL)
SELECT cust_id,
       sign(sf) * floor((abs(sf) * 200 + months) // (2 * months)) / 100.0 AS frequency_2,
       CASE WHEN nw > 0 THEN sign(sa) * ((abs(sa) * 2 + nw * CAST(720720000000000000 AS HUGEINT))
            // (2 * nw * CAST(720720000000000000 AS HUGEINT))) / 100.0 END AS amount_2,
       CASE WHEN nw > 0 THEN sign(sw) * ((abs(sw) * 2 + nw) // (2 * nw)) / 100.0 END AS weight_2
FROM ex
"""
MINMAX_PROFILES_SQL = _MONTHLY + """
, s AS (SELECT min(frequency) AS f0, max(frequency) AS f1, min(weight) AS w0,
               max(weight) AS w1 FROM prof)
SELECT cust_id,
       CASE WHEN f1 = f0 THEN 0.0 * frequency ELSE (frequency - f0) / (f1 - f0) END
         AS frequency_scaled,
       CASE WHEN w1 = w0 THEN 0.0 * weight ELSE (weight - w0) / (w1 - w0) END AS weight_scaled
FROM prof, s
"""
STANDARDISED_PROFILES_SQL = _MONTHLY + """
, s AS (SELECT avg(frequency) AS fm, stddev_pop(frequency) AS fs, avg(weight) AS wm,
               stddev_pop(weight) AS ws FROM prof)
SELECT cust_id,
       CASE WHEN fs = 0 THEN 0.0 * frequency ELSE (frequency - fm) / fs END AS frequency_z,
       CASE WHEN ws = 0 THEN 0.0 * weight ELSE (weight - wm) / ws END AS weight_z
FROM prof, s
"""
WATCHED_PROFILES_SQL = _MONTHLY + """
SELECT cust_id, frequency, amount, weight FROM prof
WHERE cust_id IN (SELECT cust_id FROM watch_customers)
"""
ORDERS_SINCE_CUTOFF_SQL = """
SELECT * FROM delivered_commands
WHERE com_deliverdate >= CAST(DATE '2017-12-31' - INTERVAL 6 MONTH AS TIMESTAMPTZ)
"""
ORDERS_WITHOUT_EXCLUDED_SQL = """
SELECT * FROM delivered_commands WHERE cust_id NOT IN (1001, 1002, 1003)
"""
ORDER_COLUMN_FILL_SQL = """
SELECT * FROM (VALUES
  ('command_id', (SELECT count(command_id) FROM delivered_commands)),
  ('cust_id', (SELECT count(cust_id) FROM delivered_commands)),
  ('com_deliverdate', (SELECT count(com_deliverdate) FROM delivered_commands)),
  ('billing_command', (SELECT count(billing_command) FROM delivered_commands)))
  AS t(column_name, non_null)
"""
ORDER_MONTH_KEYS_SQL = """
SELECT DISTINCT command_id, strftime(timezone('UTC', com_deliverdate), '%Y/%m') AS tmonth,
       CAST(date_trunc('month', timezone('UTC', com_deliverdate)) AS DATE) AS month_start
FROM delivered_commands WHERE com_deliverdate IS NOT NULL
"""


def _fixed_start_segments_sql(rounds: int = 20, k: int = SEGMENTS) -> str:
    """DuckDB SQL of the fixed-start Lloyd segmentation, one CTE per round."""
    nearest = " ".join(
        f"WHEN d{i} <= least({', '.join(f'd{j}' for j in range(k))}) THEN {i}"
        for i in range(k))
    parts = [_MONTHLY.rstrip() + """
, pts AS (SELECT cust_id, frequency AS f, weight AS w FROM prof WHERE weight IS NOT NULL),
dp AS (SELECT DISTINCT f, w FROM pts),
ranked AS (SELECT f, w, row_number() OVER (ORDER BY w, f) - 1 AS pos, count(*) OVER () AS n
           FROM dp),
c0 AS (SELECT g, f, w FROM ranked, range(""" + str(k) + """) t(g)
       WHERE pos = floor(g * (n - 1) / """ + str(k - 1) + """))"""]
    for r in range(1, rounds + 2):
        dists = ", ".join(
            f"(SELECT sqrt((p.f - c.f) ^ 2 + (p.w - c.w) ^ 2) FROM c{r - 1} c WHERE c.g = {i})"
            f" AS d{i}" for i in range(k))
        parts.append(f"""a{r} AS (SELECT cust_id, f, w, CASE {nearest} END AS g
        FROM (SELECT p.*, {dists} FROM pts p))""")
        if r <= rounds:
            parts.append(f"""c{r} AS (SELECT c.g, coalesce(m.f, c.f) AS f, coalesce(m.w, c.w) AS w
        FROM c{r - 1} c LEFT JOIN (SELECT g, avg(f) AS f, avg(w) AS w FROM a{r} GROUP BY g) m
        USING (g))""")
    last = rounds + 1
    parts.append(f"""seg AS (SELECT a.cust_id, CAST(a.g AS INTEGER) AS cluster_group,
        c.f AS frequency_centroid, c.w AS weight_centroid
        FROM a{last} a JOIN c{rounds} c USING (g))""")
    return ",\n".join(parts) + "\n"


_SEGMENTS = _fixed_start_segments_sql()

REPRODUCIBLE_SEGMENTS_SQL = _SEGMENTS + "SELECT * FROM seg"

WATCHED_PER_SEGMENT_SQL = _SEGMENTS + """
SELECT cluster_group, count(DISTINCT cust_id) AS watched FROM seg
WHERE cust_id IN (SELECT cust_id FROM watch_customers) GROUP BY cluster_group
"""

SEGMENT_CLUSTER_IDS_SQL = _SEGMENTS + """
, run AS (SELECT cluster_group, min(id) AS cluster_id FROM segment_clusters
          WHERE time_stamp = (SELECT max(time_stamp) FROM segment_clusters) AND algorithm_id = 1
          GROUP BY cluster_group)
SELECT cust_id, cluster_group, cluster_id FROM seg JOIN run USING (cluster_group)
"""
SEGMENT_HISTORY_SQL = """
WITH runs AS (SELECT time_stamp AS t, row_number() OVER (ORDER BY time_stamp) AS n
              FROM (SELECT DISTINCT time_stamp FROM segment_clusters WHERE algorithm_id = 1)),
o AS (SELECT DISTINCT * FROM delivered_commands
      WHERE cust_id IS NOT NULL AND cust_id NOT IN (1001, 1002, 1003)),
m AS (SELECT n, t, cust_id, strftime(timezone('UTC', com_deliverdate), '%Y/%m') AS tmonth,
             count(*) AS freq, sum(billing_command) AS weight
      FROM o JOIN runs ON com_deliverdate <= t AND timezone('UTC', com_deliverdate)
           >= CAST(timezone('UTC', t) AS DATE) - INTERVAL 6 MONTH
      GROUP BY ALL),
prof AS (SELECT n, t, cust_id, avg(freq) AS frequency, avg(CAST(weight AS DOUBLE)) AS weight
         FROM m GROUP BY ALL HAVING avg(CAST(weight AS DOUBLE)) IS NOT NULL),
placed AS (
  SELECT n, cust_id, id FROM prof JOIN segment_clusters c
    ON c.time_stamp = t AND c.algorithm_id = 1
  QUALIFY row_number() OVER (PARTITION BY n, cust_id ORDER BY
    (frequency_centroid - frequency) * (frequency_centroid - frequency)
    + (amount_centroid - weight) * (amount_centroid - weight), id) = 1),
moves AS (
  SELECT coalesce(a.n, b.n - 1) AS n, a.id AS from_id, b.id AS to_id
  FROM placed a FULL JOIN placed b ON b.n = a.n + 1 AND b.cust_id = a.cust_id)
SELECT r.t AS from_run, s.t AS to_run, from_id, to_id, count(*) AS customers
FROM moves JOIN runs r ON r.n = moves.n JOIN runs s ON s.n = moves.n + 1
GROUP BY ALL
"""
