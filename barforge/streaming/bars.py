"""Streaming 5-minute bars and breakout signals from the broker candle stream.

Candles are cleaned as the batch load cleans them (parsed time, valid prices,
first-received candle per symbol and minute) and resampled to 5-minute bars
without gap filling. A candle that arrives more than ``allowed_lateness``
after the end of its bucket (by ``received_at``) is ignored; every other one
counts, and a repeated message counts once.

State is kept per (symbol, UTC day) in ``applyInPandasWithState``: the
first-received candle of each instant of that day (at most 1,440 minutes).
One call handles a whole day of a symbol with numpy, and emits the buckets
that received candles in the micro-batch. The watermark runs on
``received_at``; once it passes a day's end plus the allowed lateness, no
candle can still count for that day and its state is dropped, so state stays
bounded however long the stream runs.

Each micro-batch's updated bars are written by ``foreachBatch`` to a folder
named by the batch id (overwritten on replay), so a restart from the
checkpoint neither loses nor double counts anything; the current bar table is
the latest version of each (symbol, bucket).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from barforge.functions.columns import MICROS_PER_DAY, MICROS_PER_MINUTE, bucket_start, micros
from barforge.functions.columns import clean_symbol
from barforge.functions.windows import IDX, core_rows, join_small
from barforge.operators.features import FeatureConfig, add_price_action, prepare
from barforge.session import fresh_path, is_directory, ship_package
from barforge.sources.candles import CANDLE_SCHEMA, parse_open_time, valid_prices

BUCKET_MICROS = 5 * MICROS_PER_MINUTE
ALLOWED_LATENESS_MICROS = MICROS_PER_DAY

STATE_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.ArrayType(T.LongType())),
        T.StructField("recv", T.ArrayType(T.LongType())),
        T.StructField("cid", T.ArrayType(T.LongType())),
        T.StructField("open", T.ArrayType(T.DoubleType())),
        T.StructField("high", T.ArrayType(T.DoubleType())),
        T.StructField("low", T.ArrayType(T.DoubleType())),
        T.StructField("close", T.ArrayType(T.DoubleType())),
        T.StructField("volume", T.ArrayType(T.LongType())),
    ]
)

UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("bucket_us", T.LongType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

def candle_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Broker candles as a stream of Parquet files under ``path`` (declared schema).

    ``path`` is a folder that receives candle files; a single file is streamed
    by watching its folder for that file name.
    """
    reader = spark.readStream.schema(CANDLE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not is_directory(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def counted_candles(stream: DataFrame, allowed_lateness_us: int = ALLOWED_LATENESS_MICROS) -> DataFrame:
    """Cleaned candles that still count for their bucket, with times as micro-seconds."""
    ts = parse_open_time(F.col("open_time"))
    c = stream.select(
        clean_symbol("symbol").alias("symbol"),
        ts.alias("ts"),
        "candle_id",
        "open",
        "high",
        "low",
        "close",
        F.coalesce(F.col("volume"), F.lit(0).cast("long")).alias("volume"),
        "received_at",
    ).filter(F.col("ts").isNotNull() & valid_prices(stream))
    c = c.withColumn("bucket_us", micros(bucket_start(F.col("ts"), BUCKET_MICROS)))
    deadline = F.col("bucket_us") + F.lit(BUCKET_MICROS + allowed_lateness_us)
    return c.filter(micros("received_at") <= deadline).select(
        "symbol",
        "bucket_us",
        micros("ts").alias("ts_us"),
        micros("received_at").alias("recv_us"),
        "candle_id",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "received_at",
    )


def _bar_state_fn(allowed_lateness_us: int):
    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        symbol, day_us = key
        if state.hasTimedOut:
            state.remove()
            return
        cols = ["ts_us", "recv_us", "candle_id", "open", "high", "low", "close", "volume"]
        fresh = [b[cols] for b in batches if len(b)]
        if not fresh:
            return
        new = pd.concat(fresh, ignore_index=True) if len(fresh) > 1 else fresh[0]
        arrays = [new[c].to_numpy() for c in cols]
        touched = np.unique(new["ts_us"].to_numpy() - new["ts_us"].to_numpy() % BUCKET_MICROS)
        if state.exists:
            kept = state.get
            arrays = [np.concatenate([a, np.asarray(k, dtype=a.dtype)]) for a, k in zip(arrays, kept)]
        ts, recv, cid = arrays[0], arrays[1], arrays[2]
        # First received candle per instant (then the smallest id); repeats of a message collapse.
        order = np.lexsort((cid, recv, ts))
        ts_sorted = ts[order]
        first = np.ones(len(order), dtype=bool)
        first[1:] = ts_sorted[1:] != ts_sorted[:-1]
        pick = order[first]
        ts, recv, cid, o, h, lo, c, v = (a[pick] for a in arrays)
        state.update(tuple(a.tolist() for a in (ts, recv, cid, o, h, lo, c, v)))
        expires_ms = (int(day_us) + MICROS_PER_DAY + allowed_lateness_us) // 1000 + 1
        state.setTimeoutTimestamp(max(expires_ms, state.getCurrentWatermarkMs() + 1))
        bucket = ts - ts % BUCKET_MICROS
        mask = np.isin(bucket, touched)
        if not mask.any():
            return
        bucket, o, h, lo, c, v = bucket[mask], o[mask], h[mask], lo[mask], c[mask], v[mask]
        starts = np.r_[0, np.flatnonzero(bucket[1:] != bucket[:-1]) + 1]
        ends = np.r_[starts[1:], len(bucket)]
        yield pd.DataFrame(
            {
                "symbol": [symbol] * len(starts),
                "bucket_us": bucket[starts].astype("int64"),
                "open": o[starts].astype("float64"),
                "high": np.maximum.reduceat(h, starts).astype("float64"),
                "low": np.minimum.reduceat(lo, starts).astype("float64"),
                "close": c[ends - 1].astype("float64"),
                "volume": np.add.reduceat(v, starts).astype("int64"),
            }
        )

    return update


def bar_updates(stream: DataFrame, allowed_lateness_us: int = ALLOWED_LATENESS_MICROS) -> DataFrame:
    """Streaming bar updates: the current OHLCV of every (symbol, bucket) touched in a micro-batch."""
    ship_package()
    counted = counted_candles(stream, allowed_lateness_us).withWatermark(
        "received_at", f"{allowed_lateness_us // 1_000_000} seconds"
    )
    keyed = counted.withColumn("day_us", F.col("ts_us") - F.pmod(F.col("ts_us"), F.lit(MICROS_PER_DAY)))
    return keyed.groupBy("symbol", "day_us").applyInPandasWithState(
        _bar_state_fn(allowed_lateness_us),
        UPDATE_SCHEMA,
        STATE_SCHEMA,
        "update",
        GroupStateTimeout.EventTimeTimeout,
    )


def _write_batch(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{sink}/batch={batch_id}"
        )

    return write


def current_bars(spark: SparkSession, sink: str) -> DataFrame:
    """The latest version of every (symbol, bucket) written to ``sink``: ``symbol, timestamp, OHLCV``."""
    schema = T.StructType([*UPDATE_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
    updates = spark.read.schema(schema).parquet(f"{sink}/batch=*")
    latest = updates.groupBy("symbol", "bucket_us").agg(
        F.max_by(F.struct("open", "high", "low", "close", "volume"), "batch_id").alias("_b")
    )
    return latest.select(
        "symbol",
        F.timestamp_micros("bucket_us").alias("timestamp"),
        *[F.col(f"_b.{c}").alias(c) for c in ("open", "high", "low", "close", "volume")],
    )


def run_bar_stream(
    spark: SparkSession,
    candles_path: str,
    out_dir: str | None = None,
    allowed_lateness_us: int = ALLOWED_LATENESS_MICROS,
    max_files_per_trigger: int | None = None,
    write: Callable[[DataFrame, int], None] | None = None,
) -> tuple[str, str]:
    """Run the bar stream over everything available now; return (sink folder, checkpoint folder).

    ``write`` stores each micro-batch; by default its bars go to the sink folder.
    Calling it again with the same folders resumes from the checkpoint.
    """
    out = out_dir or fresh_path(spark, "stream-bars")
    sink, checkpoint = f"{out}/updates", f"{out}/checkpoint"
    updates = bar_updates(candle_stream(spark, candles_path, max_files_per_trigger), allowed_lateness_us)
    query = (
        updates.writeStream.outputMode("update")
        .foreachBatch(write or _write_batch(sink))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sink, checkpoint


def stream_m5_bars(spark: SparkSession, candles_path: str, out_dir: str | None = None) -> DataFrame:
    """Run the candle stream to the end of the available input and return the current bars."""
    sink, _ = run_bar_stream(spark, candles_path, out_dir)
    return current_bars(spark, sink)


OHLCV = ["open", "high", "low", "close", "volume"]
FLAGS = ["donchian_high", "donchian_low", "breakout_up", "breakout_down"]
SIGNAL_COLUMNS = ["symbol", "timestamp", "close", *FLAGS]
SIGNAL_SCHEMA = (
    "symbol string, timestamp timestamp, open double, high double, low double, close double, volume long, "
    "donchian_high double, donchian_low double, breakout_up int, breakout_down int"
)


def _flagged(bars: DataFrame) -> DataFrame:
    """Bars with their position, channel and breakout flags; other columns are kept."""
    cfg = FeatureConfig()
    return core_rows(add_price_action(prepare(bars, cfg, before=cfg.channel_window), cfg))


def breakout_signals(bars: DataFrame) -> DataFrame:
    """Donchian channel and breakout flags of a whole bar table."""
    return _flagged(bars.select("symbol", "timestamp", *OHLCV)).select(*SIGNAL_COLUMNS)


def _latest_signals(spark: SparkSession, signals: str, before: int | None = None) -> DataFrame:
    """Each bar with its last written flags, at most from batches earlier than ``before``."""
    rows = spark.read.schema(f"{SIGNAL_SCHEMA}, batch_id long").parquet(f"{signals}/batch=*")
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    latest = rows.groupBy("symbol", "timestamp").agg(F.max_by(F.struct(*OHLCV, *FLAGS), "batch_id").alias("_s"))
    return latest.select("symbol", "timestamp", "_s.*")


def current_signals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The flags of every bar as they are after the last micro-batch."""
    return _latest_signals(spark, f"{out_dir}/signals").select(*SIGNAL_COLUMNS)


def _write_signals(out: str, allowed_lateness_us: int):
    """Writes a micro-batch's bars and the signals that they change.

    A changed bar also changes the channels of the 20 bars after it, so each
    batch keeps the bars that late candles may still reach, and 20 bars before
    them, for the next one. If a bar older than that changes, the batch starts
    from all bars written so far. A batch reads only what earlier ones wrote
    and overwrites its own folders, so it can be repeated after a stop.
    """
    write_bars = _write_batch(f"{out}/updates")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_bars(batch, batch_id)
        spark = batch.sparkSession
        changed = spark.read.schema(UPDATE_SCHEMA).parquet(f"{out}/updates/batch={batch_id}")
        changed = changed.select("symbol", F.timestamp_micros("bucket_us").alias("timestamp"), *OHLCV)
        oldest, newest = changed.select(F.min(micros("timestamp")), F.max(micros("timestamp"))).first()
        known, settled = spark.createDataFrame([], SIGNAL_SCHEMA), None
        if batch_id:
            known = spark.read.schema(f"{SIGNAL_SCHEMA}, settled_us long").parquet(f"{out}/open-bars/batch={batch_id - 1}")
            settled = known.agg(F.max("settled_us")).first()[0]
            if settled is not None and oldest is not None and oldest < settled:
                known, settled = _latest_signals(spark, f"{out}/signals", before=batch_id), None
        edge = max((x for x in (settled, newest and newest - 2 * allowed_lateness_us) if x is not None), default=None)

        old = known.select("symbol", "timestamp", F.struct(*OHLCV, *FLAGS).alias("_old"))
        new = changed.select("symbol", "timestamp", F.struct(*OHLCV).alias("_new"))
        bars = old.join(new, ["symbol", "timestamp"], "full").select(
            "symbol", "timestamp", "_old", *[F.coalesce(F.col(f"_new.{c}"), F.col(f"_old.{c}")).alias(c) for c in OHLCV]
        )
        # Bars before the settled time only lead up to the others: their own channels reach further back.
        fixed = micros("timestamp") < F.lit(settled) if settled is not None else F.lit(False)
        flags = [F.when(fixed, F.col(f"_old.{c}")).otherwise(F.col(c)).alias(c) for c in FLAGS]
        rows = _flagged(bars).select("symbol", "timestamp", *OHLCV, *flags, "_old", IDX).persist()
        differs = ~F.struct(*OHLCV, *FLAGS).eqNullSafe(F.col("_old"))
        signals = rows.where(differs).select("symbol", "timestamp", *OHLCV, *FLAGS, F.lit(batch_id).cast("long").alias("batch_id"))
        signals.write.mode("overwrite").parquet(f"{out}/signals/batch={batch_id}")

        edge_us = F.lit(edge).cast("long")
        last = rows.where(micros("timestamp") < edge_us).groupBy("symbol").agg(F.max(IDX).alias("_last"))
        lead = F.col("_last").isNull() | (F.col(IDX) > F.col("_last") - FeatureConfig().channel_window)
        kept = join_small(rows, last, ["symbol"], "left").where(lead)
        kept.select("symbol", "timestamp", *OHLCV, *FLAGS, edge_us.alias("settled_us")).write.mode("overwrite").parquet(
            f"{out}/open-bars/batch={batch_id}"
        )
        rows.unpersist()

    return write


def stream_breakout_signals(
    spark: SparkSession,
    candles_path: str,
    out_dir: str | None = None,
    allowed_lateness_us: int = ALLOWED_LATENESS_MICROS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Flag breakouts on the streamed bars batch by batch, up to the end of the available input.

    ``<out_dir>/signals`` receives every new or changed signal once. Calling it
    again with the same folder goes on from the checkpoint.
    """
    out = out_dir or fresh_path(spark, "stream-signals")
    run_bar_stream(spark, candles_path, out, allowed_lateness_us, max_files_per_trigger, _write_signals(out, allowed_lateness_us))
    return current_signals(spark, out)
