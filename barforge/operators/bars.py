"""Bar building and cleaning: source choice, resampling, grid checks and gap filling.

Bars are keyed by ``(symbol, timestamp)``; ``timestamp`` is the start of the
bar in UTC. Grids are built two levels deep (days, then slots within a day)
so a long history never expands from a single row in a single task, and fills
carry values across weekly buckets instead of ordering a whole series in one
window partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.columns import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    bucket_start,
    clean_symbol,
    div,
    from_micros,
    interval_micros,
    micros,
)
from barforge.functions.windows import WEEK_MICROS, carry_last, join_small, time_bucket

BAR_COLUMNS = ("symbol", "timestamp", "open", "high", "low", "close", "volume")
PRICES = ("open", "high", "low", "close")
M5 = 5 * MICROS_PER_MINUTE
FILL_METHODS = ("ffill", "bfill", "none")


def bars_only(df: DataFrame) -> DataFrame:
    return df.select(*BAR_COLUMNS)


def source_fallback(primary: DataFrame, fallback: DataFrame) -> DataFrame:
    """Per symbol, all primary rows if the primary has any for it, else all fallback rows.

    The choice is per symbol and all-or-nothing, never row by row. Adds
    ``source`` = ``broker`` / ``archive``.
    """
    p = bars_only(primary.withColumn("symbol", clean_symbol("symbol")))
    f = bars_only(fallback.withColumn("symbol", clean_symbol("symbol")))
    covered = p.select("symbol").distinct()
    taken = join_small(f, covered, ["symbol"], "left_anti")
    return p.withColumn("source", F.lit("broker")).unionByName(taken.withColumn("source", F.lit("archive")))


def series_bounds(df: DataFrame, keys: Sequence[str] = ("symbol",), ts: str = "timestamp") -> DataFrame:
    """First and last timestamp per series: a one-row-per-series aggregate."""
    return df.groupBy(*keys).agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))


def drop_off_grid(rows: DataFrame, step: str = "1 minute", keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Keep rows a whole number of ``step`` after their series' first timestamp (to the microsecond)."""
    step_us = interval_micros(step)
    first = rows.groupBy(*keys).agg(F.min("timestamp").alias("_first"))
    kept = join_small(rows, first, list(keys)).filter(
        F.pmod(micros("timestamp") - micros("_first"), F.lit(step_us)) == 0
    )
    return kept.drop("_first")


def resample_ohlcv(rows: DataFrame, timeframe: str = "M5", keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Tumbling OHLCV buckets closed and labelled on the left, aligned to midnight UTC.

    Open of the earliest row, max high, min low, close of the latest row,
    summed volume; empty buckets are omitted. Rows must be unique per series
    and timestamp. The result does not depend on row order or partitioning.
    """
    width = interval_micros(timeframe)
    b = rows.withColumn("_bucket", bucket_start("timestamp", width))
    return b.groupBy(*keys, "_bucket").agg(
        F.min_by("open", "timestamp").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "timestamp").alias("close"),
        F.sum("volume").cast("long").alias("volume"),
    ).withColumnRenamed("_bucket", "timestamp").select(*keys, "timestamp", "open", "high", "low", "close", "volume")


def slot_grid(bounds: DataFrame, step_us: int, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Every ``first + k * step`` from ``_first`` to ``_last`` per series, weekends and nights included.

    Expanded per day first and then per slot inside the day, so the work of a
    long series spreads over many tasks.
    """
    keys = list(keys)
    f, l_ = micros("_first"), micros("_last")
    days = bounds.select(
        *keys,
        f.alias("_f"),
        l_.alias("_l"),
        F.explode(
            F.sequence(
                F.floor(f / F.lit(MICROS_PER_DAY)).cast("long"),
                F.floor(l_ / F.lit(MICROS_PER_DAY)).cast("long"),
            )
        ).alias("_day"),
    )
    # A shuffle here spreads the day rows of one series over all tasks before
    # each expands into its slots.
    days = days.repartition(*[F.col(k) for k in keys], F.col("_day"))
    day_start = F.col("_day") * F.lit(MICROS_PER_DAY)
    total = F.floor((F.col("_l") - F.col("_f")) / F.lit(step_us)).cast("long")
    k_lo = F.greatest(F.lit(0).cast("long"), -F.floor((F.col("_f") - day_start) / F.lit(step_us)).cast("long"))
    k_hi = F.least(
        total, F.floor((day_start + F.lit(MICROS_PER_DAY - 1) - F.col("_f")) / F.lit(step_us)).cast("long")
    )
    slots = days.filter(k_lo <= k_hi).select(
        *keys, "_f", F.explode(F.sequence(k_lo, k_hi)).alias("_k")
    )
    return slots.select(*keys, from_micros(F.col("_f") + F.col("_k") * F.lit(step_us)).alias("timestamp"))


def missing_bars(bars: DataFrame, timeframe: str = "M5", keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Grid slots between each series' first and last bar that have no bar."""
    step = interval_micros(timeframe)
    grid = slot_grid(series_bounds(bars, keys), step, keys)
    return grid.join(bars.select(*keys, "timestamp"), on=[*keys, "timestamp"], how="left_anti")


def fill_gaps(
    bars: DataFrame,
    method: str = "ffill",
    timeframe: str = "M5",
    keys: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Bars plus one row per missing grid slot with volume 0; prices filled by ``method``.

    ``ffill`` copies each of open, high, low, close from the last non-null
    value at an earlier time, ``bfill`` from the first at a later time, and
    ``none`` leaves them NULL. Under ``ffill`` / ``bfill`` a NULL price in a real
    bar is filled the same way. Adds ``is_filled`` (1 for inserted slots) and
    ``method``.
    """
    if method not in FILL_METHODS:
        raise ValueError(f"fill method must be one of {FILL_METHODS}")
    keys = list(keys)
    step = interval_micros(timeframe)
    rows = bars.select(*keys, "timestamp", *PRICES, "volume")
    # Bars without a key belong to no series: their slots stay empty.
    no_key = reduce(or_, (F.col(k).isNull() for k in keys))
    empty = slot_grid(series_bounds(rows.where(no_key), keys), step, keys)
    return _runs(drop_off_grid(rows, timeframe, keys), method, step, keys).unionByName(
        empty.select("*", F.lit(0).cast("long").alias("volume"), F.lit(1).alias("is_filled")), allowMissingColumns=True
    ).withColumn("method", F.lit(method))


#: Slots of a long gap that are generated at a time.
GAP_PART = 10_000


def _runs(bars: DataFrame, method: str, step: int, keys: list[str]) -> DataFrame:
    """Each bar followed by the empty slots that take its prices: those up to the next bar, or back to the previous one.

    Neighbours are found inside weekly buckets and carried across them through
    a small per-bucket table, so only real bars are shuffled and sorted.
    """
    forward = method != "bfill"
    week, at = "_week", F.col("timestamp")
    rows = bars.withColumn(week, time_bucket("timestamp", WEEK_MICROS))
    order, weeks = (at, F.col(week)) if forward else (at.desc(), F.col(week).desc())
    inner, across = Window.partitionBy(*keys, week).orderBy(order), Window.partitionBy(*keys).orderBy(weeks)
    nearest, latest = (F.min, F.max_by) if forward else (F.max, F.min_by)
    ends = rows.groupBy(*keys, week).agg(
        nearest("timestamp").alias("_edge"), *(latest(F.col(c), F.when(F.col(c).isNotNull(), at)).alias(f"_end_{c}") for c in PRICES)
    )
    so_far, earlier = (w.rowsBetween(Window.unboundedPreceding, n) for w, n in ((inner, 0), (across, -1)))
    carried = ends.select(
        *keys, week, F.lead("_edge").over(across).alias("_edge"), *(F.last(f"_end_{c}", ignorenulls=True).over(earlier).alias(f"_end_{c}") for c in PRICES)
    )
    known = rows.select("*", F.lead("timestamp").over(inner).alias("_next"), *(F.last(c, ignorenulls=True).over(so_far).alias(f"_last_{c}") for c in PRICES))
    slots = F.abs(micros(F.coalesce("_next", "_edge")) - micros("timestamp")) / F.lit(step)
    last = F.greatest(F.coalesce(slots.cast("long"), F.lit(1)) - 1, F.lit(0))
    prices = [F.coalesce(f"_last_{c}", f"_end_{c}").alias(f"_last_{c}") for c in PRICES]
    runs = known.join(carried, [*keys, week], "left").select(*keys, "timestamp", *PRICES, "volume", *prices, last.alias("_slots"))
    runs = runs.select("*", F.explode(F.sequence(F.lit(0).cast("long"), "_slots", F.lit(GAP_PART).cast("long"))).alias("_part"))
    runs = runs.select("*", F.explode(F.sequence("_part", F.least(F.col("_part") + GAP_PART - 1, "_slots"))).alias("_k"))
    real = F.col("_k") == 0
    return runs.select(
        *keys,
        from_micros(micros("timestamp") + F.col("_k") * F.lit(step if forward else -step)).alias("timestamp"),
        *(F.when(real, F.col(c)).alias(c) if method == "none" else F.col(f"_last_{c}").alias(c) for c in PRICES),
        F.when(real, F.coalesce(F.col("volume"), F.lit(0).cast("long"))).otherwise(F.lit(0).cast("long")).alias("volume"),
        F.when(real, F.lit(0)).otherwise(F.lit(1)).alias("is_filled"),
    )


def coverage_report(
    bars: DataFrame, sources: DataFrame, timeframe: str = "M5", keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Per series: source, first/last bar, real bars, missing slots, coverage and longest gap in slots.

    The gap before a bar is ``(t - previous t) / step - 1`` slots; the previous
    bar is found inside weekly buckets and carried across them, never by
    ordering a whole series in one task.
    """
    keys = list(keys)
    step = interval_micros(timeframe)
    b = bars.select(*keys, "timestamp").withColumn("_prev", F.col("timestamp"))
    prev = carry_last(b, keys, "timestamp", ["_prev"], include_current=False)
    gaps = prev.select(
        *keys,
        "timestamp",
        F.coalesce(
            F.floor((micros("timestamp") - micros("_prev")) / F.lit(step)) - 1, F.lit(0)
        ).cast("long").alias("_gap"),
    )
    stats = gaps.groupBy(*keys).agg(
        F.min("timestamp").alias("first_bar"),
        F.max("timestamp").alias("last_bar"),
        F.count(F.lit(1)).alias("real_bars"),
        F.sum("_gap").cast("long").alias("missing_slots"),
        F.max("_gap").cast("long").alias("longest_gap_slots"),
    )
    src = sources.groupBy(*keys).agg(F.min("source").alias("source"))
    return stats.join(src, on=keys, how="left").select(
        *keys,
        "source",
        "first_bar",
        "last_bar",
        "real_bars",
        "missing_slots",
        div(F.col("real_bars").cast("double"), (F.col("real_bars") + F.col("missing_slots")).cast("double")).alias(
            "coverage"
        ),
        "longest_gap_slots",
    )


REQUIRED_BAR_COLUMNS = ("timestamp", "open", "high", "low", "close", "volume")


class BarValidationError(ValueError):
    """A bar table is missing required columns or has no rows."""


def validate_bars(df: DataFrame, keys: Sequence[str] = ("symbol",), required: Sequence[str] = REQUIRED_BAR_COLUMNS) -> DataFrame:
    """Report per series: rows, null timestamps, duplicate timestamps and ``ok``.

    Raises :class:`BarValidationError` when a required column is missing or
    the table is empty (one cheap ``limit(1)`` probe).
    """
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise BarValidationError(f"missing required columns: {missing}")
    if df.limit(1).count() == 0:
        raise BarValidationError("bar table is empty")
    keys = list(keys)
    per_ts = df.groupBy(*keys, "timestamp").agg(F.count(F.lit(1)).alias("_n"))
    report = per_ts.groupBy(*keys).agg(
        F.sum("_n").cast("long").alias("rows"),
        F.sum(F.when(F.col("timestamp").isNull(), F.col("_n")).otherwise(0)).cast("long").alias("null_timestamps"),
        F.count(F.col("timestamp")).cast("long").alias("_distinct"),
    )
    return report.select(
        *keys,
        "rows",
        "null_timestamps",
        (F.col("rows") - F.col("_distinct") - F.col("null_timestamps")).alias("duplicate_timestamps"),
        F.when((F.col("rows") > 0) & (F.col("null_timestamps") == 0), F.lit(1)).otherwise(F.lit(0)).alias("ok"),
    )


TIMEFRAMES = ("M15", "H1", "H4", "D1")


def resample_timeframes(bars: DataFrame, timeframes: Sequence[str] = TIMEFRAMES) -> DataFrame:
    """Bars at several widths from finer bars, aligned to midnight UTC, tagged by ``timeframe``.

    One aggregation handles every width: each bar is copied once per timeframe
    (``explode`` of the bucket starts), then grouped by timeframe, symbol and
    bucket.
    """
    tagged = bars.select(
        "symbol",
        "timestamp",
        *PRICES,
        "volume",
        F.explode(
            F.array(*[F.struct(F.lit(tf).alias("tf"), bucket_start("timestamp", interval_micros(tf)).alias("b")) for tf in timeframes])
        ).alias("_t"),
    )
    return tagged.groupBy(F.col("_t.tf").alias("timeframe"), "symbol", F.col("_t.b").alias("bucket")).agg(
        F.min_by("open", "timestamp").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "timestamp").alias("close"),
        F.sum("volume").cast("long").alias("volume"),
    ).select("timeframe", "symbol", F.col("bucket").alias("timestamp"), "open", "high", "low", "close", "volume")


def row_positions(df: DataFrame, keys: Sequence[str] = ("symbol",), ts: str = "timestamp") -> DataFrame:
    """``row_index`` (0-based, by time) and ``n_rows`` per series."""
    from barforge.functions.windows import with_row_index

    keys = list(keys)
    numbered = with_row_index(df, keys, [ts], out="row_index")
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    return numbered.join(counts, on=keys, how="inner")


__all__ = [
    "source_fallback",
    "drop_off_grid",
    "resample_ohlcv",
    "missing_bars",
    "fill_gaps",
    "coverage_report",
    "validate_bars",
    "resample_timeframes",
    "row_positions",
    "slot_grid",
    "series_bounds",
    "time_bucket",
    "Window",
]


def reconcile_sources(broker: DataFrame, archive: DataFrame) -> DataFrame:
    """Compare the bars of two sources per symbol and UTC day on which both have some.

    ``common_bars``, ``broker_only`` and ``archive_only`` count slots. The close
    differences (relative to the broker's close) and the volumes cover the
    common slots; without one the differences are NULL and the volumes 0.
    """
    both = broker.select("symbol", "timestamp", F.struct("close", "volume").alias("_b"), F.lit(None).alias("_a")).unionByName(
        archive.select("symbol", "timestamp", F.lit(None).alias("_b"), F.struct("close", "volume").alias("_a"))
    )
    slots = both.groupBy("symbol", "timestamp").agg(F.max("_b").alias("_b"), F.max("_a").alias("_a"))
    has_b, has_a = F.col("_b").isNotNull(), F.col("_a").isNotNull()
    diff = F.when(has_b & has_a, F.abs(div(F.col("_a.close"), F.nullif(F.col("_b.close"), F.lit(0.0))) - 1))
    day = F.date_from_unix_date(F.floor(micros("timestamp") / F.lit(MICROS_PER_DAY)).cast("int"))

    def volume(source: str):
        return F.coalesce(F.sum(F.when(has_b & has_a, F.col(f"{source}.volume"))), F.lit(0)).cast("long")

    days = slots.groupBy("symbol", day.alias("day")).agg(
        F.count_if(has_b & has_a).alias("common_bars"),
        F.count_if(has_b & ~has_a).alias("broker_only"),
        F.count_if(has_a & ~has_b).alias("archive_only"),
        F.avg(diff).alias("mean_close_diff"),
        F.max(diff).alias("max_close_diff"),
        volume("_b").alias("broker_volume"),
        volume("_a").alias("archive_volume"),
    )
    return days.where((F.col("common_bars") + F.col("broker_only") > 0) & (F.col("common_bars") + F.col("archive_only") > 0))
