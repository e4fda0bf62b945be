"""Clustering jobs over the click table's categorical car choices (``hits``).

Hits are de-duplicated by ``hit_id``; the five car-choice features are coded by frequency
rank. k-means and DBSCAN work on weighted distinct code vectors, so their cost grows with
the number of distinct car configurations rather than with the number of hits; only the
final labelling touches every hit, as a broadcast-sized join or a literal expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.functions.numeric import nearest_center
from clicklens.functions.text import join_values
from clicklens.operators.clustering import (
    dense_vector_clusters, fit_weighted_kmeans, kmeans_costs, label_rows, weighted_vectors,
)
from clicklens.operators.features import (
    code_vector, feature_columns, fit_value_indexer, hash_fraction, index_col, is_test_row,
    value_codes,
)
from clicklens.operators.neighbours import approx_knn_pairs, knn_pairs, majority_vote
from clicklens.operators.relational import zip_by_position
from clicklens.operators.reports import pivot_totals, signature_shares
from clicklens.plans.common import CAR_FEATURES, distinct_hits, load
from clicklens.session import scratch_path

KMEANS_K, KMEANS_SEED = 10, 1
ELBOW_KS, ELBOW_SAMPLE, ELBOW_SEED = tuple(range(2, 20)), 0.1, 42
#: Independent k-means fits of the elbow sweep submitted to the cluster at once.
ELBOW_PARALLEL_FITS = 6
DBSCAN_EPS, DBSCAN_MIN_SAMPLES = 0.12, 50
SPLIT_TEST_SHARE, SPLIT_SEED = 0.2, 100
#: Session and time columns of the clustering spec, plus the row key.
CLUSTER_SPEC_EXCLUDED = ("visit_high", "visit_low", "platform", "channel", "browser_language",
                         "hit_time", "hit_id")

CODE_COLS = [index_col(f) for f in CAR_FEATURES]


def coded_hits(hits: DataFrame, features=CAR_FEATURES):
    """Fit the value indexer on de-duplicated hits; return it and the coded hits."""
    model = fit_value_indexer(hits, features)
    return model, model.transform(hits)


def _coded(spark: SparkSession, root: str, *keep: str):
    hits = distinct_hits(spark, root).select("hit_id", *CAR_FEATURES, *keep)
    return coded_hits(hits)


# ---------------------------------------------------------------------------------------
# Features

def car_value_codes(spark: SparkSession, root: str) -> DataFrame:
    """Frequency-rank code of every value of the five car-choice features."""
    return value_codes(distinct_hits(spark, root), CAR_FEATURES)


def hit_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each hit's five feature codes as one numeric vector."""
    _, coded = _coded(spark, root)
    return coded.select("hit_id", code_vector(CAR_FEATURES).alias("features"))


def hit_signatures(spark: SparkSession, root: str) -> DataFrame:
    """Each hit's car-choice signature (five values joined with '_')."""
    hits = distinct_hits(spark, root)
    return hits.select("hit_id", join_values(list(CAR_FEATURES), "_").alias("signature"))


def click_feature_columns(spark: SparkSession, root: str) -> DataFrame:
    """Clustering feature columns: the click table's columns minus session, time and key."""
    cols = feature_columns(load(spark, root, "hits"), CLUSTER_SPEC_EXCLUDED)
    return spark.createDataFrame([(i + 1, c) for i, c in enumerate(cols)],
                                 "position int, column_name string")


def hit_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Stable 80/20 train/test assignment of the distinct hit ids (seed 100)."""
    ids = load(spark, root, "hits").select("hit_id").distinct()
    return ids.select("hit_id", is_test_row(F.col("hit_id"), SPLIT_TEST_SHARE, SPLIT_SEED)
                      .alias("is_test"))


# ---------------------------------------------------------------------------------------
# k-means

def fit_click_kmeans(coded: DataFrame, k: int = KMEANS_K, seed: int = KMEANS_SEED):
    """Fit k-means on the weighted distinct code vectors of coded hits."""
    weighted = weighted_vectors(coded, CODE_COLS)
    return fit_weighted_kmeans(weighted, CODE_COLS, k, seed)


def click_kmeans_pipeline(indexer, kmeans) -> PipelineModel:
    """A pipeline that scores raw hits: value codes, vector assembly, nearest centre."""
    assembler = VectorAssembler(inputCols=CODE_COLS, outputCol="features")
    return PipelineModel(stages=[indexer, assembler, kmeans])


def save_click_model(model: PipelineModel, folder: str, k: int = KMEANS_K) -> str:
    """Save the pipeline under ``folder/click_kmeans_k<k>``, overwriting; return the path."""
    path = f"{folder.rstrip('/')}/click_kmeans_k{k}"
    model.write().overwrite().save(path)
    return path


def click_kmeans(spark: SparkSession, root: str) -> DataFrame:
    """Every hit's code vector, k-means cluster (k 10, seed 1) and cluster centre."""
    _, coded = _coded(spark, root)
    model = fit_click_kmeans(coded)
    centers = [[float(x) for x in c] for c in model.clusterCenters()]
    vec = code_vector(CAR_FEATURES)
    out = coded.select("hit_id", vec.alias("features"))
    out = out.withColumn("cluster", nearest_center(F.col("features"), centers))
    lit_centers = F.array(*[F.array(*[F.lit(v) for v in c]) for c in centers])
    return out.withColumn("center", F.get(lit_centers, F.col("cluster")))


def fit_and_save_clicks(hits: DataFrame, folder: str):
    """Fit k-means on the hits' car choices and save it with its value codes under ``folder``.

    Returns the saved model's path, the coded hits and the cluster centres.
    """
    indexer, coded = coded_hits(hits)
    kmeans = fit_click_kmeans(coded)
    path = save_click_model(click_kmeans_pipeline(indexer, kmeans), folder)
    return path, coded, [[float(x) for x in c] for c in kmeans.clusterCenters()]


def saved_model_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of the hits from a saved and reloaded k-means pipeline, without refitting.

    The pipeline is fitted and saved under the shared checkpoint folder first, then loaded
    back and applied to the raw hits.
    """
    hits = distinct_hits(spark, root).select("hit_id", *CAR_FEATURES)
    path, _, _ = fit_and_save_clicks(hits, scratch_path(spark, "models"))
    return score_with_saved_model(path, hits)


def choice_profile(coded: DataFrame, centers: list[list[float]]) -> DataFrame:
    """One row per combination of car choices: its clicks, its cluster and share of the cluster.

    Combinations are told apart by their five values; ``signature`` is for display only.
    """
    combos = coded.groupBy(*CAR_FEATURES, *CODE_COLS).agg(F.count(F.lit(1)).alias("clicks"))
    combos = combos.withColumn("cluster", nearest_center(code_vector(CAR_FEATURES), centers))
    totals = combos.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"),
                                           F.sum("clicks").alias("cluster_clicks"))
    all_centers = F.array(*[F.array(*[F.lit(v) for v in c]) for c in centers])
    # ``totals`` has one row per cluster.
    return combos.join(F.broadcast(totals), "cluster").select(
        *CAR_FEATURES, join_values(list(CAR_FEATURES), "_").alias("signature"), "clicks",
        "cluster", F.get(all_centers, F.col("cluster")).alias("center"), "cluster_size",
        "cluster_clicks", (F.col("clicks") * 100.0 / F.col("cluster_clicks")).alias("percent"))


def run_click_clustering(hits: DataFrame, model_folder: str, report_out: str) -> DataFrame:
    """Cluster the hits by k-means, save the model, write the report; return the profile.

    ``hits`` has ``hit_id`` and the car choices once per hit. The report has one JSON record
    per cluster, see :func:`write_cluster_report`.
    """
    _, coded, centers = fit_and_save_clicks(hits, model_folder)
    profile = choice_profile(coded, centers)
    write_cluster_report(cluster_records(profile.withColumn(
        "percent", F.format_string("%.2f", "percent"))), report_out)
    return profile


def kmeans_choice_profile(spark: SparkSession, root: str) -> DataFrame:
    """The k-means clustering run over all hits: every combination of car choices profiled."""
    base = scratch_path(spark, "click-clustering")
    hits = distinct_hits(spark, root).select("hit_id", *CAR_FEATURES)
    return run_click_clustering(hits, f"{base}/models", f"{base}/report")


def choice_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per combination of car choices (rows) and k-means cluster (columns).

    Cells without clicks are null.
    """
    _, coded = _coded(spark, root)
    centers = [[float(x) for x in c] for c in fit_click_kmeans(coded).clusterCenters()]
    profile = choice_profile(coded, centers)
    return profile.select(*CAR_FEATURES, "signature", *[
        F.when(F.col("cluster") == i, F.col("clicks")).alias(f"cluster_{i}")
        for i in range(len(centers))])


def choice_pivot_totals(spark: SparkSession, root: str) -> DataFrame:
    """One row with the clicks of every k-means cluster."""
    return pivot_totals(choice_pivot(spark, root), [*CAR_FEATURES, "signature"])


def score_with_saved_model(path: str, hits: DataFrame, keep_unseen: bool = False) -> DataFrame:
    """Assign hits to the clusters of a saved click k-means pipeline: ``hit_id, cluster``.

    The saved value codes are reused; a value the model never saw fails the job unless
    ``keep_unseen`` gives such values one extra code of their own. Ties between equally
    near centres go to the lower cluster number.
    """
    model = PipelineModel.load(path)
    indexer = model.stages[0]
    indexer.setHandleInvalid("keep" if keep_unseen else "error")
    return model.transform(hits).select("hit_id", F.col("prediction").cast("int")
                                        .alias("cluster"))


def click_elbow(spark: SparkSession, root: str) -> DataFrame:
    """For k 2..19: centres fitted on a 10% sample and their cost over all hits."""
    _, coded = _coded(spark, root)
    coded = coded.persist()
    sample = coded.where(hash_fraction(F.col("hit_id"), ELBOW_SEED) < F.lit(ELBOW_SAMPLE))
    weighted_sample = weighted_vectors(sample, CODE_COLS).persist()
    weighted_all = weighted_vectors(coded, CODE_COLS).persist()
    def fit(k: int) -> list[list[float]]:
        model = fit_weighted_kmeans(weighted_sample, CODE_COLS, k, ELBOW_SEED)
        return [[float(x) for x in c] for c in model.clusterCenters()]

    with ThreadPoolExecutor(max_workers=ELBOW_PARALLEL_FITS) as pool:
        centers = dict(zip(ELBOW_KS, pool.map(fit, ELBOW_KS)))
    vec = F.array(*[F.col(c).cast("double") for c in CODE_COLS])
    costs = kmeans_costs(weighted_all, vec, centers)
    for df in (coded, weighted_sample, weighted_all):
        df.unpersist()
    rows = [(k, centers[k], costs[k]) for k in ELBOW_KS]
    return spark.createDataFrame(rows, "k int, centers array<array<double>>, cost double")


# ---------------------------------------------------------------------------------------
# DBSCAN and its reports

def density_labels(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicated hits with raw features, codes and DBSCAN cluster (noise 0)."""
    _, coded = _coded(spark, root)
    if DBSCAN_EPS >= 1:
        raise ValueError("integer code vectors need a general DBSCAN when eps >= 1")
    clusters = dense_vector_clusters(coded, CODE_COLS, DBSCAN_MIN_SAMPLES)
    return label_rows(coded, clusters, CODE_COLS)


def click_density_clusters(spark: SparkSession, root: str) -> DataFrame:
    """DBSCAN cluster (eps 0.12, 50 points per core, noise 0) of every hit."""
    labels = density_labels(spark, root)
    return labels.select("hit_id", join_values(list(CAR_FEATURES), "_").alias("signature"),
                         "cluster")


def density_cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Hits per DBSCAN cluster, noise included."""
    return density_labels(spark, root).groupBy("cluster").agg(F.count(F.lit(1)).alias("hits"))


def density_signature_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each signature's clicks and percent of its DBSCAN cluster."""
    shares = signature_shares(density_labels(spark, root), "cluster", CAR_FEATURES)
    return shares.select("cluster", *CAR_FEATURES,
                         join_values(list(CAR_FEATURES), "_").alias("signature"),
                         "clicks", "percent")


def cluster_records(shares: DataFrame) -> DataFrame:
    """One row per cluster with its signatures, most clicked first, as ``children``."""
    child = F.struct(F.lit(0) - F.col("clicks"), F.col("signature"), F.col("clicks"),
                     F.col("percent"))
    grouped = shares.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), F.sum("clicks").alias("clicks"),
        F.sort_array(F.collect_list(child)).alias("_children"))
    children = F.transform("_children", lambda c: F.struct(
        c["signature"].alias("name"), c["clicks"].alias("clicks"), c["percent"].alias("percent")))
    return grouped.select("cluster", F.concat(F.lit("Cluster_"), F.col("cluster")).alias("name"),
                          "size", F.col("clicks").cast("bigint").alias("clicks"),
                          children.alias("children"))


def density_cluster_report(spark: SparkSession, root: str) -> DataFrame:
    """Per DBSCAN cluster: name, distinct signatures, clicks and the signatures' shares."""
    return cluster_records(density_signature_shares(spark, root))


def write_cluster_report(report: DataFrame, out: str) -> None:
    """Write one JSON record per cluster ``{name, size, children}`` for the chart layer."""
    def child(c):
        return F.struct(
            F.lit(True).alias("display"), c["name"].alias("name"),
            F.concat(F.lit("Number of clicks: "), c["clicks"]).alias("subname"),
            F.concat(F.lit("Percent: "), c["percent"]).alias("key"), F.lit(1).alias("size"))

    report.select("name", "size", F.transform("children", child).alias("children")) \
        .write.mode("errorifexists").json(out)


def hits_zipped_with_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Hits paired by position (both in hit-id order) with the DBSCAN cluster labels."""
    labels = density_labels(spark, root)
    left = labels.select("hit_id", join_values(list(CAR_FEATURES), "_").alias("signature"))
    right = labels.select(F.col("hit_id").alias("labelled_hit_id"), "cluster")
    return zip_by_position(left, right, ["hit_id"], ["labelled_hit_id"])


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

_CODES = """
WITH d AS (SELECT DISTINCT hit_id, body_type, body_colour, model_line, engine, trim_level
           FROM hits),
long AS (
  SELECT 'body_type' AS feature, body_type AS value FROM d UNION ALL
  SELECT 'body_colour', body_colour FROM d UNION ALL
  SELECT 'model_line', model_line FROM d UNION ALL
  SELECT 'engine', engine FROM d UNION ALL
  SELECT 'trim_level', trim_level FROM d),
cnt AS (SELECT feature, value, count(*) AS hits FROM long GROUP BY ALL),
codes AS (SELECT feature, value, hits,
                 CAST(row_number() OVER (PARTITION BY feature ORDER BY hits DESC, value) - 1
                      AS DOUBLE) AS code FROM cnt),
coded AS (
  SELECT d.*, c1.code AS c1, c2.code AS c2, c3.code AS c3, c4.code AS c4, c5.code AS c5
  FROM d
  JOIN codes c1 ON c1.feature = 'body_type' AND c1.value = d.body_type
  JOIN codes c2 ON c2.feature = 'body_colour' AND c2.value = d.body_colour
  JOIN codes c3 ON c3.feature = 'model_line' AND c3.value = d.model_line
  JOIN codes c4 ON c4.feature = 'engine' AND c4.value = d.engine
  JOIN codes c5 ON c5.feature = 'trim_level' AND c5.value = d.trim_level),
dense AS (SELECT c1, c2, c3, c4, c5 FROM coded GROUP BY ALL HAVING count(*) >= 50),
num AS (SELECT *, CAST(row_number() OVER (ORDER BY c1, c2, c3, c4, c5) AS INTEGER) AS cluster
        FROM dense),
labelled AS (
  SELECT coded.*, CAST(coalesce(num.cluster, 0) AS INTEGER) AS cluster,
         concat_ws('_', body_type, body_colour, model_line, engine, trim_level) AS signature
  FROM coded LEFT JOIN num USING (c1, c2, c3, c4, c5)),
shares AS (
  SELECT cluster, body_type, body_colour, model_line, engine, trim_level,
         any_value(signature) AS signature, count(*) AS clicks,
         count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY cluster) AS percent
  FROM labelled GROUP BY cluster, body_type, body_colour, model_line, engine, trim_level)
"""

CAR_VALUE_CODES_SQL = _CODES + "SELECT * FROM codes"
HIT_FEATURE_VECTORS_SQL = _CODES + "SELECT hit_id, [c1, c2, c3, c4, c5] AS features FROM coded"
HIT_SIGNATURES_SQL = """
SELECT DISTINCT hit_id, concat_ws('_', body_type, body_colour, model_line, engine, trim_level)
  AS signature FROM hits
"""
CLICK_DENSITY_CLUSTERS_SQL = _CODES + "SELECT hit_id, signature, cluster FROM labelled"
DENSITY_CLUSTER_SIZES_SQL = _CODES + (
    "SELECT cluster, count(*) AS hits FROM labelled GROUP BY cluster")
DENSITY_SIGNATURE_SHARES_SQL = _CODES + "SELECT * FROM shares"
DENSITY_CLUSTER_REPORT_SQL = _CODES + """
SELECT cluster, 'Cluster_' || cluster AS name, count(*) AS size, sum(clicks) AS clicks,
       list({'name': signature, 'clicks': clicks, 'percent': percent}
            ORDER BY clicks DESC, signature) AS children
FROM shares GROUP BY cluster
"""
CLICK_FEATURE_COLUMNS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY column_index) AS INTEGER) AS position,
       column_name
FROM (SELECT column_name, column_index FROM duckdb_columns()
      WHERE table_name = 'hits' AND column_name NOT IN
        ('visit_high', 'visit_low', 'platform', 'channel', 'browser_language', 'hit_time',
         'hit_id'))
"""


# ---------------------------------------------------------------------------------------
# Nearest-neighbour trim prediction

KNN_K = 10
KNN_TARGET = "trim_level"
#: Neighbours that vote when every car choice is predicted from the others.
CHOICE_VOTES = 7
#: Pivot cells each test vector searches in the approximate trim prediction.
APPROX_PROBES = 2


def _knn_sides(coded: DataFrame, target: str, predictors: Sequence[str], k: int):
    """Coded hits split into test hits, training hits and training candidates.

    Training hits collapse to their distinct predictor vectors, each keeping only its ``k``
    smallest hit ids: a hit beyond those can never be among a query's nearest ``k`` because
    as many hits at the same distance have smaller ids. The row-number limit is applied
    inside each task before the shuffle, so a hot vector is cut early.
    """
    codes = [index_col(f) for f in predictors]
    vec = F.array(*[F.col(c).cast("double") for c in codes])
    key = F.concat_ws(",", *[F.col(c).cast("string") for c in codes])
    sides = coded.select("hit_id", F.col(target).alias("target"), vec.alias("vec"),
                         key.alias("vkey"),
                         is_test_row(F.col("hit_id"), SPLIT_TEST_SHARE, SPLIT_SEED)
                         .alias("is_test"))
    train = sides.where(~F.col("is_test"))
    first_ids = Window.partitionBy("vkey").orderBy("hit_id")
    items = train.withColumn("_rk", F.row_number().over(first_ids)).where(
        F.col("_rk") <= k).drop("_rk")
    return sides.where("is_test"), train, items


def predict_choice(coded: DataFrame, target: str = KNN_TARGET,
                   predictors: Sequence[str] | None = None, k: int = KNN_K) -> DataFrame:
    """One car choice of each held-out hit, predicted by a vote of its ``k`` nearest hits.

    ``predictors`` are the choices compared, by default all others. Returns ``hit_id, actual,
    predicted, share``.
    """
    predictors = predictors or [f for f in CAR_FEATURES if f != target]
    test, _, items = _knn_sides(coded, target, predictors, k)
    queries = test.select(F.col("vkey").alias("qid"), "vec").distinct()
    pairs = knn_pairs(queries, items.select(F.col("hit_id").alias("tid"), "vec"), k)
    votes = majority_vote(pairs, items.select(F.col("hit_id").alias("tid"),
                                              F.col("target").alias("label")), k)
    return test.join(votes, test["vkey"] == votes["qid"]).select(
        "hit_id", F.col("target").alias("actual"), "predicted", "share")


def click_trim_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Trim predicted for each held-out hit by a vote of its 10 nearest training hits."""
    _, coded = _coded(spark, root)
    return predict_choice(coded.persist())


def choice_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Every car choice of each held-out hit, predicted from its other four by 7 neighbours."""
    _, coded = _coded(spark, root)
    coded = coded.persist()
    return reduce(DataFrame.unionByName, [
        predict_choice(coded, target, k=CHOICE_VOTES).select(
            "hit_id", F.lit(target).alias("target"), "actual", "predicted", "share")
        for target in CAR_FEATURES])


def prediction_accuracy(predictions: DataFrame, *by: str) -> DataFrame:
    """Tested hits and the percentage predicted correctly, per value of the columns ``by``."""
    right = F.when(F.col("actual") == F.col("predicted"), F.lit(1.0)).otherwise(F.lit(0.0))
    return predictions.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"),
                                        (F.avg(right) * 100.0).alias("accuracy"))


def click_trim_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Percentage of held-out hits whose trim the neighbour vote predicts correctly."""
    return prediction_accuracy(click_trim_predictions(spark, root))


def approx_click_trim_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Trim prediction from approximate neighbours: each test vector searches only its
    ``APPROX_PROBES`` nearest pivot cells instead of every cell the exact bound allows.

    For hit volumes where the exact vote is too costly; the work per query is bounded by the
    probed cells. A test vector whose probed cells hold no training hit takes the most
    frequent training trim.
    """
    _, coded = _coded(spark, root)
    predictors = [f for f in CAR_FEATURES if f != KNN_TARGET]
    test, train, items = _knn_sides(coded.persist(), KNN_TARGET, predictors, KNN_K)
    queries = test.select(F.col("vkey").alias("qid"), "vec").distinct()
    pairs = approx_knn_pairs(queries, items.select(F.col("hit_id").alias("tid"), "vec"),
                             KNN_K, probes=APPROX_PROBES)
    votes = majority_vote(pairs, items.select(F.col("hit_id").alias("tid"),
                                              F.col("target").alias("label")), KNN_K)
    top = train.groupBy("target").agg(F.count(F.lit(1)).alias("n")).orderBy(
        F.desc("n"), "target").first()
    fallback = F.lit(top["target"] if top else None).cast("string")
    out = test.join(votes, test["vkey"] == votes["qid"], "left")
    return out.select("hit_id", F.col("target").alias("actual"),
                      F.coalesce("predicted", fallback).alias("predicted"),
                      F.coalesce("share", F.lit(0.0)).alias("share"))
