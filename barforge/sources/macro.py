"""Macro series (dxy, vix, us10y, spx) attached to bars as known at bar time.

Daily quotes are published after the close they describe, and later revised. A
bar sees a quote or revision only once both its quote time and its publication
have passed; until then an earlier value counts. Intraday ticks count from
their own time on.

Both become a table of changes by time. All bars of one moment see the same
values, so these are worked out once per distinct time, not per bar: times and
changes lie on one line that is filled forward in weekly buckets, and bars join
it on their timestamp.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.functions.columns import finite, micros
from barforge.functions.windows import carry_last
from barforge.session import ship_package

MACRO_SERIES = ("dxy", "vix", "us10y", "spx")

MACRO_SCHEMA = T.StructType(
    [
        T.StructField("quote_id", T.LongType()),
        T.StructField("series", T.StringType()),
        T.StructField("quote_time", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)


def read_macro_quotes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MACRO_SCHEMA).parquet(path)


TICK_SCHEMA = T.StructType(
    [
        T.StructField("tick_id", T.LongType()),
        T.StructField("series", T.StringType()),
        T.StructField("quote_time", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def read_macro_ticks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TICK_SCHEMA).parquet(path)


def _series() -> Column:
    return F.lower(F.trim("series")).alias("series")


def _known(rows: pd.DataFrame) -> pd.DataFrame:
    """The value known from each time on at which a quote of one series or a revision takes effect."""
    rows = rows.sort_values(["known_at", "published_at", "quote_id"])
    values: dict[int, float] = {}
    quoted: list[int] = []  # quote times with a value, in order
    changes: dict[int, float | None] = {}
    for at, quote_time, value in zip(rows["known_at"].tolist(), rows["quote_time"].tolist(), rows["value"].tolist()):
        if pd.isna(value):
            if values.pop(quote_time, None) is not None:
                del quoted[bisect_left(quoted, quote_time)]
        else:
            if quote_time not in values:
                insort(quoted, quote_time)
            values[quote_time] = value
        changes[at] = values[quoted[-1]] if quoted else None
    return pd.DataFrame({"series": rows["series"].iloc[0], "time": list(changes), "value": pd.Series(list(changes.values()), dtype="float64")})


def quote_changes(quotes: DataFrame, series: Sequence[str] = MACRO_SERIES) -> DataFrame:
    """``series, time, value``: what is known of each series from ``time`` on; a null value is no quote.

    Of one quote time the latest publication counts, then the larger
    ``quote_id``; a null there erases the quote, and the one before it counts
    again. A series has one quote a day, so one task orders it.
    """
    ship_package()
    at = F.greatest("quote_time", "published_at")
    rows = quotes.select("quote_id", _series(), *(micros(c).alias(c) for c in ("quote_time", "published_at")), micros(at).alias("known_at"), "value")
    known = rows.where(F.col("series").isin(*series)).groupBy("series").applyInPandas(_known, "series string, time long, value double")
    return known.select("series", F.timestamp_micros("time").alias("time"), "value")


def tick_changes(ticks: DataFrame, series: Sequence[str] = MACRO_SERIES) -> DataFrame:
    """``series, time, value`` of intraday levels; the largest ``tick_id`` of a time counts, values that are no number do not."""
    rows = ticks.select("tick_id", _series(), F.col("quote_time").alias("time"), "value")
    rows = rows.where(F.col("series").isin(*series) & F.col("time").isNotNull() & finite(F.col("value")))
    return rows.groupBy("series", "time").agg(F.max_by("value", "tick_id").alias("value"))


def attach_levels(bars: DataFrame, changes: DataFrame, series: Sequence[str] = MACRO_SERIES) -> DataFrame:
    """Bars with ``<series>_close``: the value of the latest change at or before each bar, NULL if there is none."""
    # A change to no value is one too, so values travel in a struct, which is never null itself.
    wide = changes.groupBy(F.col("time").alias("timestamp")).pivot("series", list(series)).agg(F.first(F.struct("value")))
    times = bars.select("timestamp").distinct().withColumn("_bar", F.lit(True))
    line = times.join(wide, "timestamp", "full").withColumn("_line", F.lit(0))
    filled = carry_last(line, ["_line"], "timestamp", list(series)).where("_bar")
    levels = filled.select("timestamp", *(F.col(s)["value"].alias(f"{s}_close") for s in series))
    return bars.join(levels, "timestamp", "left").select(*bars.columns, *(f"{s}_close" for s in series))


def attach_macro(bars: DataFrame, quotes: DataFrame, series: Sequence[str] = MACRO_SERIES) -> DataFrame:
    """Bars with the daily closes known at each bar."""
    return attach_levels(bars, quote_changes(quotes, series), series)
