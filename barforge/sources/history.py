"""A 5-minute bar history that an earlier system stored, taken over for research."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.functions.columns import clean_symbol, interval_micros, micros
from barforge.operators.bars import PRICES, fill_gaps

HISTORY_SCHEMA = T.StructType(
    [T.StructField("bar_id", T.LongType()), T.StructField("symbol", T.StringType()), T.StructField("timestamp", T.TimestampType())]
    + [T.StructField(c, T.DoubleType()) for c in ("open", "high", "low", "close")]
    + [T.StructField("volume", T.LongType())]
)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HISTORY_SCHEMA).parquet(path)


def judge_history(history: DataFrame, timeframe: str = "M5") -> DataFrame:
    """Stored bars with ``reason``: why a row is rejected, NULL if it is accepted.

    In this order: ``bad_time`` (missing or off the grid), ``missing_price`` (NULL
    or NaN), ``bad_price`` (infinite or not positive) and ``repeated`` (of
    otherwise good rows of one symbol and time the smallest ``bar_id`` stays).
    Symbols are cleaned and a missing volume becomes 0.
    """
    off_grid = F.pmod(micros("timestamp"), F.lit(interval_micros(timeframe))) != 0
    missing = F.exists(F.array(*PRICES), lambda p: p.isNull() | F.isnan(p))
    bad = F.exists(F.array(*PRICES), lambda p: (p <= 0) | (p == float("inf")))
    reason = F.when(F.col("timestamp").isNull() | off_grid, "bad_time").when(missing, "missing_price").when(bad, "bad_price")
    rows = history.select(
        "bar_id", clean_symbol("symbol").alias("symbol"), "timestamp", *PRICES, F.coalesce("volume", F.lit(0)).cast("long").alias("volume"), reason.alias("reason")
    )
    # Rejected rows stay out of the comparison, so that a symbol's many rows without a time do not meet in one task.
    good = rows.where(F.col("reason").isNull())
    first = F.min("bar_id").over(Window.partitionBy("symbol", "timestamp"))
    return good.withColumn("reason", F.when(F.col("bar_id") > first, "repeated")).union(rows.where(F.col("reason").isNotNull()))


def fill_history(judged: DataFrame, timeframe: str = "M5") -> DataFrame:
    """Accepted bars and every slot between a symbol's first and last, which repeats the bar before it with volume 0."""
    return fill_gaps(judged.where(F.col("reason").isNull()), "ffill", timeframe).drop("method")
