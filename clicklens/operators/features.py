"""Feature engineering for categorical click data.

Categorical values get ordinal codes by frequency: the most frequent value of a feature is
code 0, ties broken by ascending code-point order of the value. The codes are what the
clusterings measure distances on; they are frequency ranks, not a real metric, and are kept
because they are the established encoding of this data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def index_col(feature: str) -> str:
    """Name of the code column of a feature."""
    return f"{feature}_index"


def value_codes(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """``feature, value, hits, code`` for every feature and distinct value.

    The rows are unpivoted with ``stack`` and counted with map-side combining; the ranking
    window partitions by feature over the (small) distinct-value table.
    """
    pairs = ", ".join(f"'{f}', `{f}`" for f in features)
    long = df.select(F.expr(f"stack({len(features)}, {pairs}) as (feature, value)"))
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("hits"))
    rank = Window.partitionBy("feature").orderBy(F.desc("hits"), F.asc("value"))
    return counts.withColumn("code", (F.row_number().over(rank) - 1).cast("double"))


def fit_value_indexer(df: DataFrame, features: Sequence[str],
                      keep_unseen: bool = False) -> StringIndexerModel:
    """An indexer model holding exactly the codes of :func:`value_codes`.

    The code table is model-sized (one row per distinct value of each feature) and is
    collected once to build the model, so scoring new rows reuses the same codes. With
    ``keep_unseen`` a value never seen in fitting gets its own extra code; otherwise
    scoring such a value is an error.
    """
    labels: dict[str, list[tuple[float, str]]] = {f: [] for f in features}
    for row in value_codes(df, features).select("feature", "value", "code").collect():
        labels[row["feature"]].append((row["code"], row["value"]))
    arrays = [[value for _, value in sorted(labels[f])] for f in features]
    return StringIndexerModel.from_arrays_of_labels(
        arrays, inputCols=list(features), outputCols=[index_col(f) for f in features],
        handleInvalid="keep" if keep_unseen else "error")


def code_vector(features: Sequence[str]) -> Column:
    """The code columns of ``features`` as one ``array<double>``."""
    return F.array(*[F.col(index_col(f)).cast("double") for f in features])


def hash_fraction(key: Column, seed: int) -> Column:
    """A pseudo-random number in [0, 1) that depends only on ``seed`` and ``key``."""
    h = F.xxhash64(F.lit(seed), key)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def is_test_row(key: Column, test_share: float, seed: int) -> Column:
    """Stable train/test assignment: the same key and seed always land on the same side."""
    return hash_fraction(key, seed) < F.lit(test_share)


def feature_columns(df: DataFrame, excluded: Sequence[str]) -> list[str]:
    """Columns of ``df`` except ``excluded`` (matched by exact name), in schema order."""
    drop = set(excluded)
    return [c for c in df.columns if c not in drop]
