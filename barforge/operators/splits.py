"""Walk-forward folds and per-fold training inputs.

Folds are tables of row-index bounds per symbol, strategy and fold (ends
exclusive). Rows are matched to folds with a bucketed range join: each
fold range is expanded into the fixed-size row-index buckets it touches, so
the join is an equi-join on ``(symbol, bucket)`` plus a range filter. While
there are few folds, every task gets them all and no row moves.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.functions.windows import join_small

STRATEGIES = ("rolling", "expanding")
FOLD_KEYS = ["symbol", "strategy", "fold"]
RANGE_BUCKET_ROWS = 65_536
#: Most folds whose means and deviations, a few kilobytes each, go to every task.
SCALING_MAX_ROWS = 20_000


@dataclass(frozen=True)
class SplitConfig:
    """Walk-forward settings of the research run."""

    test_splits: int = 5
    rolling_window: int = 4000
    expanding_window: int = 4000
    purge: int = 0

    def window(self, strategy: str) -> int:
        return self.rolling_window if strategy == "rolling" else self.expanding_window


def fold_bounds(counts: DataFrame, cfg: SplitConfig = SplitConfig(), strategies: Sequence[str] = STRATEGIES, key: str = "symbol") -> DataFrame:
    """Fold bounds from per-symbol row counts ``(symbol, n_rows)``.

    ``step = max(1, floor((n - w) / k))``; fold ``s + 1`` tests
    ``[e, min(e + step, n))`` with ``e = w + s * step``, stopping once
    ``e >= n``; rolling trains on ``[e - w, e)``, expanding on ``[0, e)``.
    No folds when ``n <= w`` or ``k <= 0``. ``purge`` drops that many training
    rows before each test range (0 keeps the research run's behaviour).
    """
    parts = []
    k = cfg.test_splits
    for strategy in strategies:
        w = cfg.window(strategy)
        n = F.col("n_rows")
        step = F.greatest(F.lit(1).cast("long"), F.floor((n - F.lit(w)) / F.lit(max(k, 1))).cast("long"))
        rows = counts.filter((n > F.lit(w)) & F.lit(k > 0)).select(
            key, "n_rows", step.alias("_step"), F.explode(F.sequence(F.lit(0), F.lit(max(k, 1) - 1))).alias("_s")
        )
        e = F.lit(w) + F.col("_s") * F.col("_step")
        start = F.greatest(e - F.lit(w), F.lit(0)) if strategy == "rolling" else F.lit(0)
        parts.append(
            rows.filter(e < F.col("n_rows")).select(
                key,
                F.lit(strategy).alias("strategy"),
                (F.col("_s") + 1).cast("int").alias("fold"),
                start.cast("long").alias("train_start"),
                F.greatest(e - F.lit(cfg.purge), start).cast("long").alias("train_end"),
                e.cast("long").alias("test_start"),
                F.least(e + F.col("_step"), F.col("n_rows")).cast("long").alias("test_end"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_counts(labelled: DataFrame, key: str = "symbol") -> DataFrame:
    return labelled.groupBy(key).agg(F.count(F.lit(1)).cast("long").alias("n_rows"))


def range_join(
    rows: DataFrame,
    ranges: DataFrame,
    start: str,
    end: str,
    key: str = "symbol",
    idx: str = "row_index",
    bucket_rows: int = RANGE_BUCKET_ROWS,
) -> DataFrame:
    """Rows whose ``idx`` lies in ``[start, end)`` of a range of the same key, with the range's columns."""
    b = "_range_bucket"
    expanded = ranges.filter(F.col(end) > F.col(start)).withColumn(
        b,
        F.explode(
            F.sequence(
                F.floor(F.col(start) / F.lit(bucket_rows)).cast("long"),
                F.floor((F.col(end) - 1) / F.lit(bucket_rows)).cast("long"),
            )
        ),
    )
    keyed = rows.withColumn(b, F.floor(F.col(idx) / F.lit(bucket_rows)).cast("long"))
    joined = join_small(keyed, expanded, [key, b]).filter(
        (F.col(idx) >= F.col(start)) & (F.col(idx) < F.col(end))
    )
    return joined.drop(b)


def training_rows(labelled: DataFrame, folds: DataFrame, key: str = "symbol") -> DataFrame:
    """Every (fold, training row) pair, with the fold's columns."""
    return range_join(labelled, folds, "train_start", "train_end", key)


def test_rows(labelled: DataFrame, folds: DataFrame, key: str = "symbol") -> DataFrame:
    """Every (fold, test row) pair, with the fold's columns."""
    return range_join(labelled, folds, "test_start", "test_end", key)


def tuning_holdout(labelled: DataFrame, folds: DataFrame, fraction: float = 0.8, key: str = "symbol") -> DataFrame:
    """First fold's training rows in time order: the first ``floor(0.8 m)`` are ``fit``, the rest ``holdout``."""
    first = folds.filter(F.col("fold") == 1)
    rows = training_rows(labelled.select(key, "row_index"), first, key)
    m = F.col("train_end") - F.col("train_start")
    cut = F.col("train_start") + F.floor(m * F.lit(fraction))
    return rows.select(
        key,
        "strategy",
        "row_index",
        F.when(F.col("row_index") < cut, F.lit("fit")).otherwise(F.lit("holdout")).alias("part"),
    )


def class_weights(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each group and label present: ``class_weight = m / (classes present * count of the label)`` over the group's m rows."""
    keys = list(keys)
    per_class = rows.groupBy(*keys, "label").agg(F.count(F.lit(1)).alias("_c"))
    per_group = per_class.groupBy(*keys).agg(F.sum("_c").alias("_m"), F.count(F.lit(1)).alias("_k"))
    return per_class.join(per_group, on=keys).select(*keys, "label", (F.col("_m") / (F.col("_k") * F.col("_c"))).alias("class_weight"))


def balanced_weights(labelled: DataFrame, folds: DataFrame, key: str = "symbol") -> DataFrame:
    """Per training row of each fold its ``class_weight`` and ``weight`` = that x ``sample_weight``."""
    rows = training_rows(labelled.select(key, "row_index", "label", "sample_weight"), folds, key)
    g = [key, "strategy", "fold"]
    return join_small(rows, class_weights(rows, g), [*g, "label"]).select(
        *g,
        "row_index",
        "label",
        "class_weight",
        (F.col("class_weight") * F.coalesce(F.col("sample_weight"), F.lit(1.0))).alias("weight"),
    )


def assemble_features(labelled: DataFrame, feature_cols: Sequence[str], key: str = "symbol") -> DataFrame:
    """``symbol, timestamp, row_index, features, label, sample_weight`` with ``features`` an array of doubles.

    Targets (any ``future_*`` column), the label, the weight and the keys are
    never features.
    """
    leaked = [c for c in feature_cols if c.startswith("future_") or c in ("label", "sample_weight", "timestamp", key)]
    if leaked:
        raise ValueError(f"target or key columns cannot be features: {leaked}")
    return labelled.select(
        key,
        "timestamp",
        "row_index",
        F.array(*[F.col(c).cast("double") for c in feature_cols]).alias("features"),
        "label",
        "sample_weight",
    )


def standardize(assembled: DataFrame, folds: DataFrame, key: str = "symbol") -> DataFrame:
    """Scale each fold's train and test rows by the training rows' mean and population deviation.

    ``scaled_j = (x_j - mean_j) / sd_j``, or ``x_j - mean_j`` when ``sd_j = 0``.
    The statistics come from one vector ``Summarizer`` aggregate per fold.
    """
    g = [key, "strategy", "fold"]
    train = training_rows(assembled, folds, key)
    stats = (
        train.withColumn("_v", array_to_vector("features"))
        .groupBy(*g)
        .agg(Summarizer.metrics("mean", "variance", "count").summary(F.col("_v")).alias("_s"))
        .select(
            *g,
            vector_to_array(F.col("_s.mean")).alias("_mean"),
            vector_to_array(F.col("_s.variance")).alias("_var"),
            F.col("_s.count").alias("_n"),
        )
    )
    # Population variance from the sample variance: var * (n - 1) / n.
    stats = stats.select(
        *g,
        "_mean",
        F.transform("_var", lambda v: F.sqrt(v * (F.col("_n") - 1) / F.col("_n"))).alias("_sd"),
    )
    train_part = train.select(*g, "row_index", "features").withColumn("part", F.lit("train"))
    test_part = test_rows(assembled, folds, key).select(*g, "row_index", "features").withColumn("part", F.lit("test"))
    rows = join_small(train_part.unionByName(test_part), stats, g, max_rows=SCALING_MAX_ROWS)
    centred = F.zip_with("features", "_mean", lambda x, m: x - m)
    scaled = F.zip_with(centred, "_sd", lambda c, s: F.when(s == 0, c).otherwise(c / s))
    return rows.select(*g, "row_index", "part", scaled.alias("scaled"))


def label_balance(labelled: DataFrame, folds: DataFrame, key: str = "symbol") -> DataFrame:
    """Count and share of each label (-1, 0, 1) in every fold's ``train`` and ``test`` rows; labels that a part lacks have 0."""
    rows = labelled.select(key, "row_index", "label")
    parts = {"train": training_rows(rows, folds, key), "test": test_rows(rows, folds, key)}
    found = None
    for part, own in parts.items():
        own = own.select(key, "strategy", "fold", F.lit(part).alias("part"), "label")
        found = own if found is None else found.union(own)
    counts = [F.count_if(F.col("label") == label).alias(str(label)) for label in (-1, 0, 1)]
    counts = found.groupBy(key, "strategy", "fold", "part").agg(F.count(F.lit(1)).alias("total"), *counts)
    each = F.explode(F.array(*(F.struct(F.lit(label).alias("label"), F.col(str(label)).alias("count")) for label in (-1, 0, 1))))
    return counts.select(key, "strategy", "fold", "part", "total", each.alias("_l")).select(
        key, "strategy", "fold", "part", "_l.label", "_l.count", "total", (F.col("_l.count") / F.col("total")).alias("share")
    )
