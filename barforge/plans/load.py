"""The bar load: raw broker candles and archive day files to stored, gap-filled bars.

Steps: parse and clean candles (valid time and prices, first-received candle
per minute); decode archive files; per symbol take the broker feed if it has
any rows, else the archive; resample to the bar width; fill every slot from
the symbol's first to its last bar; store as Parquet partitioned by symbol
and year, plus a CSV copy. Running the load twice gives the same table.

A restart (:func:`append_after_stored`) keeps the stored bars, appends only
bars after each symbol's stored maximum and fills the gap from the stored
last bar onwards. It never rewrites stored history and never overwrites the
path it reads: new rows are staged in the work folder and then appended.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barforge.functions.columns import MICROS_PER_DAY, micros
from barforge.operators.bars import fill_gaps, resample_ohlcv, source_fallback
from barforge.session import cut_lineage, fresh_path, path_exists
from barforge.sources.archive import archive_minutes, decode_records, file_day
from barforge.sources.candles import clean_candles, parse_open_time
from barforge.sources.storage import (
    BAR_COLUMNS,
    BAR_SCHEMA,
    read_stored_bars,
    write_bar_parquet,
    write_csv,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadConfig:
    """Bar width and gap-fill method of the load."""

    timeframe: str = "M5"
    fill_method: str = "ffill"


def minute_rows(candles: DataFrame, day_files: DataFrame, instruments: DataFrame | None) -> DataFrame:
    """Cleaned minute rows per symbol from the broker feed, else the archive: bar columns + ``source``."""
    decoded = decode_records(day_files)
    return source_fallback(clean_candles(candles), archive_minutes(decoded, instruments))


def raw_bars(
    candles: DataFrame,
    day_files: DataFrame,
    instruments: DataFrame | None,
    cfg: LoadConfig = LoadConfig(),
) -> DataFrame:
    """Bars before gap filling, from the broker feed or else the archive, per symbol.

    Both sources are resampled and stored first: candles are read once and
    files decoded once, however often later steps read the bars.
    """
    files = Observation("archive files")
    counts = [F.count_if((F.col("status") != "ok") | (F.col("record") == 0)).alias("files"), F.count_if(F.col("status") != "ok").alias("skipped")]
    decoded = decode_records(day_files).observe(files, *counts)
    broker = _stored(resample_ohlcv(clean_candles(candles), cfg.timeframe), "broker-bars")
    archive = _stored(resample_ohlcv(archive_minutes(decoded, instruments), cfg.timeframe), "archive-bars")
    log.info("archive files: %s", files.get)
    return source_fallback(broker, archive).select(*BAR_COLUMNS)


def _stored(bars: DataFrame, name: str) -> DataFrame:
    path = fresh_path(bars.sparkSession, name)
    bars.write.parquet(path)
    return bars.sparkSession.read.schema(bars.schema).parquet(path)


def build_bars(
    candles: DataFrame,
    day_files: DataFrame,
    instruments: DataFrame | None,
    cfg: LoadConfig = LoadConfig(),
) -> DataFrame:
    """Gap-filled bars (not stored): one row per symbol and slot from its first to its last bar."""
    bars = raw_bars(candles, day_files, instruments, cfg)
    return fill_gaps(bars, cfg.fill_method, cfg.timeframe).select(*BAR_COLUMNS)


@dataclass(frozen=True)
class LoadResult:
    bars: DataFrame
    parquet_path: str
    csv_path: str


def load_bars(
    spark: SparkSession,
    candles: DataFrame,
    day_files: DataFrame,
    instruments: DataFrame | None,
    out_dir: str | None = None,
    cfg: LoadConfig = LoadConfig(),
) -> LoadResult:
    """Build bars and store them as partitioned Parquet and as CSV; return the stored table.

    The returned DataFrame reads the written Parquet, so later steps start from
    stored data instead of recomputing the load.
    """
    out = out_dir or fresh_path(spark, "bars")
    parquet_path = f"{out}/bars.parquet"
    csv_path = f"{out}/bars.csv"
    bars = build_bars(candles, day_files, instruments, cfg)
    write_bar_parquet(bars, parquet_path)
    stored = read_stored_bars(spark, parquet_path).select(*BAR_COLUMNS)
    write_csv(stored, csv_path)
    return LoadResult(stored, parquet_path, csv_path)


def within_years(candles: DataFrame, day_files: DataFrame, start_year: int, end_year: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Only candles whose time and archive files whose day lie in these UTC years, both included.

    Without ``end_year`` the range ends with the current year. Files are chosen
    by their path, so no other file is decoded.
    """
    end_year = datetime.now(timezone.utc).year if end_year is None else end_year
    if end_year < start_year:
        raise ValueError(f"the range ends in {end_year}, before it starts in {start_year}")
    first, after = date(start_year, 1, 1), date(end_year + 1, 1, 1)
    day = F.floor(micros(parse_open_time(F.col("open_time"))) / F.lit(MICROS_PER_DAY))
    in_range = (day >= F.unix_date(F.lit(first))) & (day < F.unix_date(F.lit(after)))
    return candles.where(in_range), day_files.where((file_day() >= F.lit(first)) & (file_day() < F.lit(after)))


def stored_last_bars(stored: DataFrame) -> DataFrame:
    """Per symbol: the stored maximum timestamp and that bar's prices."""
    return stored.groupBy("symbol").agg(
        F.max("timestamp").alias("_stored_max"),
        F.max_by(F.struct("open", "high", "low", "close"), "timestamp").alias("_last"),
    )


def append_after_stored(
    spark: SparkSession,
    stored_path: str,
    new_bars: DataFrame,
    cfg: LoadConfig = LoadConfig(),
) -> DataFrame:
    """Append bars after each symbol's stored maximum; return the stored table with ``is_new``.

    New bars at or before the stored maximum are discarded (stored rows win);
    later ones are added and the slots from the stored last bar onwards are
    filled as the load fills them. A symbol not stored yet is loaded whole.
    Running it again with no newer bars appends nothing.
    """
    if path_exists(spark, stored_path):
        stored = read_stored_bars(spark, stored_path).select(*BAR_COLUMNS)
    else:
        stored = spark.createDataFrame([], BAR_SCHEMA)
    # The per-symbol maxima are materialised before anything is appended.
    last = cut_lineage(stored_last_bars(stored))
    fresh = (
        new_bars.select(*BAR_COLUMNS)
        .join(last.select("symbol", "_stored_max"), on="symbol", how="left")
        .filter(F.col("_stored_max").isNull() | (F.col("timestamp") > F.col("_stored_max")))
        .drop("_stored_max")
    )
    anchors = last.join(fresh.select("symbol").distinct(), on="symbol", how="left_semi").select(
        "symbol",
        F.col("_stored_max").alias("timestamp"),
        F.col("_last.open").alias("open"),
        F.col("_last.high").alias("high"),
        F.col("_last.low").alias("low"),
        F.col("_last.close").alias("close"),
        F.lit(0).cast("long").alias("volume"),
    )
    filled = fill_gaps(fresh.unionByName(anchors), cfg.fill_method, cfg.timeframe).select(*BAR_COLUMNS)
    appended = filled.join(last.select("symbol", "_stored_max"), on="symbol", how="left").filter(
        F.col("_stored_max").isNull() | (F.col("timestamp") > F.col("_stored_max"))
    ).select(*BAR_COLUMNS)
    staging = fresh_path(spark, "append-staging")
    appended.write.mode("overwrite").parquet(staging)
    write_bar_parquet(spark.read.schema(BAR_SCHEMA).parquet(staging), stored_path, mode="append")
    after = read_stored_bars(spark, stored_path).select(*BAR_COLUMNS)
    return after.join(last.select("symbol", "_stored_max"), on="symbol", how="left").select(
        *BAR_COLUMNS,
        F.when(F.col("_stored_max").isNull() | (F.col("timestamp") > F.col("_stored_max")), F.lit(1))
        .otherwise(F.lit(0))
        .alias("is_new"),
    )


def resume_load(
    spark: SparkSession,
    stored_path: str,
    candles: DataFrame,
    day_files: DataFrame,
    instruments: DataFrame | None,
    cfg: LoadConfig = LoadConfig(),
) -> DataFrame:
    """Restart a stopped load over all input: keep stored bars, append the rest (see :func:`append_after_stored`)."""
    new_bars = raw_bars(candles, day_files, instruments, cfg)
    return append_after_stored(spark, stored_path, new_bars, cfg).select(*BAR_COLUMNS)


def append_candles(
    spark: SparkSession,
    stored_path: str,
    candles: DataFrame,
    cfg: LoadConfig = LoadConfig(),
) -> DataFrame:
    """Append newly arrived broker candles (cleaned and resampled as the load does) after the stored bars."""
    c = clean_candles(candles)
    new_bars = resample_ohlcv(c.select(*BAR_COLUMNS), cfg.timeframe)
    return append_after_stored(spark, stored_path, new_bars, cfg)
