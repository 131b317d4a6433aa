"""Broker minute candles: declared schema, time parsing, validation and de-duplication.

The broker feed delivers one row per message. The same message can arrive
twice (same ``candle_id``), a minute can be re-sent later under a new id with
corrected values, times come as text in several shapes, and prices can be
missing or broken. These functions turn that feed into one trusted candle per
symbol and minute.

Every de-duplication here is an aggregation (``min_by`` over an explicit
priority), which Spark combines map-side before the shuffle, so a hot symbol or
a heavily re-sent minute never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.functions.columns import MICROS_PER_MINUTE, clean_symbol, flag, micros

CANDLE_SCHEMA = T.StructType(
    [
        T.StructField("candle_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("open_time", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("tick_count", T.IntegerType()),
        T.StructField("spread", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

INSTRUMENT_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("asset_class", T.StringType()),
        T.StructField("quote_currency", T.StringType()),
        T.StructField("price_scale", T.IntegerType()),
        T.StructField("tick_size", T.DoubleType()),
        T.StructField("primary_source", T.StringType()),
        T.StructField("listed_at", T.TimestampType()),
        T.StructField("delisted_at", T.TimestampType()),
        T.StructField("description", T.StringType()),
    ]
)

# Accepted time text: date, a space or 'T', time, then optionally 'Z' or a
# '+HH:MM' / '-HH:MM' offset.
OPEN_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?\z"

DISPLAY_ZONE = "Europe/Berlin"

PRICE_COLUMNS = ("open", "high", "low", "close")


def read_candles(spark: SparkSession, path: str) -> DataFrame:
    """Read broker candles with the declared schema (no inference)."""
    return spark.read.schema(CANDLE_SCHEMA).parquet(path)


def read_instruments(spark: SparkSession, path: str) -> DataFrame:
    """Read the instrument list with the declared schema; symbols come back trimmed and upper-cased."""
    return spark.read.schema(INSTRUMENT_SCHEMA).parquet(path).withColumn("symbol", clean_symbol("symbol"))


def parse_open_time(text: Column) -> Column:
    """Parse candle time text to a UTC instant; anything else gives NULL.

    Text without a zone is UTC; an offset is converted to UTC. Impossible dates
    (month 13, 30 February, year 0) give NULL.
    """
    s = F.trim(text)
    # The pattern leaves only one form of text, which a cast reads much faster than a format; it would accept year 0.
    return F.when(s.rlike(OPEN_TIME_PATTERN) & ~s.startswith("0000"), s.try_cast("timestamp"))


def distinct_messages(candles: DataFrame) -> DataFrame:
    """One row per ``candle_id``: repeated deliveries of a message are identical copies."""
    return candles.dropDuplicates(["candle_id"])


def parse_timestamps(candles: DataFrame, display_zone: str = DISPLAY_ZONE) -> DataFrame:
    """``candle_id, ts, valid, local_ts``: parsed UTC instant, 1 if it parsed, wall clock in ``display_zone``."""
    ts = parse_open_time(F.col("open_time"))
    return (
        distinct_messages(candles)
        .select("candle_id", ts.alias("ts"))
        .select(
            "candle_id",
            "ts",
            flag(F.col("ts").isNotNull()).alias("valid"),
            F.from_utc_timestamp(F.col("ts"), display_zone).alias("local_ts"),
        )
    )


def with_parsed(candles: DataFrame) -> DataFrame:
    """Candles with ``symbol`` cleaned and ``ts`` parsed (NULL when the time is junk)."""
    return candles.withColumn("symbol", clean_symbol("symbol")).withColumn("ts", parse_open_time(F.col("open_time")))


def validate_candles(candles: DataFrame) -> DataFrame:
    """Judge each distinct message: ``candle_id, symbol, ts, reason`` (NULL reason = accepted).

    Rules in order: ``bad_time``, ``missing_price``, ``bad_price`` (not
    positive), ``bad_range`` (high below low/open/close or low above open/close),
    ``missing_volume``.
    """
    c = with_parsed(distinct_messages(candles))
    o, h, lo, cl = (F.col(x) for x in PRICE_COLUMNS)
    any_null = o.isNull() | h.isNull() | lo.isNull() | cl.isNull()
    not_positive = (o <= 0) | (h <= 0) | (lo <= 0) | (cl <= 0)
    bad_range = (h < lo) | (h < o) | (h < cl) | (lo > o) | (lo > cl)
    reason = (
        F.when(F.col("ts").isNull(), F.lit("bad_time"))
        .when(any_null, F.lit("missing_price"))
        .when(not_positive, F.lit("bad_price"))
        .when(bad_range, F.lit("bad_range"))
        .when(F.col("volume").isNull(), F.lit("missing_volume"))
    )
    return c.select("candle_id", "symbol", "ts", reason.alias("reason"))


def first_received(rows: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """Per ``keys``, the payload of the row received first (then the smallest ``candle_id``)."""
    priority = F.struct(F.col("received_at"), F.col("candle_id"))
    picked = F.min_by(F.struct(*[F.col(c) for c in payload]), priority).alias("_pick")
    return rows.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in payload])


def dedup_candles(candles: DataFrame) -> DataFrame:
    """One candle per symbol and instant, the first one received, prices kept as sent.

    Output: ``symbol, ts, candle_id, open, high, low, close, volume``.
    Idempotent: a second pass changes nothing.
    """
    c = with_parsed(candles).filter(F.col("ts").isNotNull())
    return first_received(c, ["symbol", "ts"], ["candle_id", *PRICE_COLUMNS, "volume"]).select(
        "symbol", "ts", "candle_id", *PRICE_COLUMNS, "volume"
    )


def valid_prices(df: DataFrame) -> Column:
    return F.col("open").isNotNull() & F.col("high").isNotNull() & F.col("low").isNotNull() & F.col(
        "close"
    ).isNotNull() & (F.col("open") > 0) & (F.col("high") > 0) & (F.col("low") > 0) & (F.col("close") > 0)


def clean_candles(candles: DataFrame) -> DataFrame:
    """The minute series bar building starts from: parsed, valid prices, one per symbol and minute.

    Keeps rows whose time parses and whose four prices are present and
    positive (swapped high/low are kept as sent), a NULL volume counts as 0,
    then the first-received candle per symbol and instant wins.
    Output: ``symbol, timestamp, open, high, low, close, volume, candle_id``.
    """
    c = (
        with_parsed(candles)
        .filter(F.col("ts").isNotNull() & valid_prices(candles))
        .withColumn("volume", F.coalesce(F.col("volume"), F.lit(0).cast("long")))
    )
    return first_received(c, ["symbol", "ts"], ["candle_id", *PRICE_COLUMNS, "volume"]).select(
        "symbol", F.col("ts").alias("timestamp"), *PRICE_COLUMNS, "volume", "candle_id"
    )


def arrival_lateness(candles: DataFrame) -> DataFrame:
    """How late candles arrive after their minute closes, per symbol.

    ``candles`` distinct messages with a parsed time; ``resent`` those whose
    symbol and minute were already received earlier; ``late_1h`` / ``late_1d``
    delays above an hour / a day; ``max_delay_s`` the largest delay in whole
    seconds (floor). Delay = received_at - (minute start + 1 minute).
    """
    c = with_parsed(distinct_messages(candles)).filter(F.col("ts").isNotNull())
    delay = micros("received_at") - micros("ts") - F.lit(MICROS_PER_MINUTE)
    # The window is per (symbol, minute): a handful of rows each, never a whole series.
    first_at = F.min("received_at").over(Window.partitionBy("symbol", "ts"))
    d = c.select("symbol", delay.alias("_delay"), (F.col("received_at") > first_at).alias("_resent"))
    return d.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("candles"),
        F.count_if(F.col("_resent")).alias("resent"),
        F.count_if(F.col("_delay") > F.lit(3600 * 1_000_000)).alias("late_1h"),
        F.count_if(F.col("_delay") > F.lit(86_400 * 1_000_000)).alias("late_1d"),
        F.floor(F.max("_delay") / F.lit(1_000_000)).cast("long").alias("max_delay_s"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw ``minute_candles`` table, used by the tests.

# Parsed open time per distinct message; the offset form '+HH:MM' is applied by hand.
PARSED_CANDLES_SQL = r"""
WITH msg AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY candle_id ORDER BY received_at) AS rn
        FROM minute_candles
    ) WHERE rn = 1
), txt AS (
    SELECT *, trim(open_time, ' ') AS t FROM msg
)
SELECT txt.* EXCLUDE (rn, t),
       upper(trim(symbol, ' ')) AS sym,
       CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?')
            THEN try_strptime(replace(substr(t, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S')
                 - CASE WHEN length(t) = 25
                        THEN (CASE WHEN substr(t, 20, 1) = '+' THEN 1 ELSE -1 END)
                             * (to_hours(CAST(substr(t, 21, 2) AS INTEGER)) + to_minutes(CAST(substr(t, 24, 2) AS INTEGER)))
                        ELSE INTERVAL 0 SECOND END
       END AS ts
FROM txt
"""

PARSE_TIMESTAMPS_SQL = f"""
WITH p AS ({PARSED_CANDLES_SQL})
SELECT candle_id, ts, CASE WHEN ts IS NULL THEN 0 ELSE 1 END AS valid,
       CAST(timezone('Europe/Berlin', timezone('UTC', ts)) AS TIMESTAMP) AS local_ts
FROM p
"""

VALIDATE_CANDLES_SQL = f"""
WITH p AS ({PARSED_CANDLES_SQL})
SELECT candle_id, sym AS symbol, ts,
       CASE WHEN ts IS NULL THEN 'bad_time'
            WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'missing_price'
            WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'bad_price'
            WHEN high < low OR high < open OR high < close OR low > open OR low > close THEN 'bad_range'
            WHEN volume IS NULL THEN 'missing_volume'
       END AS reason
FROM p
"""

DEDUP_BARS_SQL = f"""
WITH p AS ({PARSED_CANDLES_SQL})
SELECT symbol, ts, candle_id, open, high, low, close, volume FROM (
    SELECT sym AS symbol, ts, candle_id, open, high, low, close, volume,
           row_number() OVER (PARTITION BY sym, ts ORDER BY received_at, candle_id) AS r
    FROM p WHERE ts IS NOT NULL
) WHERE r = 1
"""

CLEAN_CANDLES_SQL = f"""
WITH p AS ({PARSED_CANDLES_SQL})
SELECT symbol, ts AS timestamp, open, high, low, close, volume, candle_id FROM (
    SELECT sym AS symbol, ts, open, high, low, close, coalesce(volume, 0) AS volume, candle_id,
           row_number() OVER (PARTITION BY sym, ts ORDER BY received_at, candle_id) AS r
    FROM p
    WHERE ts IS NOT NULL AND open > 0 AND high > 0 AND low > 0 AND close > 0
) WHERE r = 1
"""

ARRIVAL_LATENESS_SQL = f"""
WITH p AS ({PARSED_CANDLES_SQL}),
d AS (
    SELECT sym AS symbol, ts,
           epoch_us(received_at) - epoch_us(ts) - 60000000 AS delay_us,
           received_at > min(received_at) OVER (PARTITION BY sym, ts) AS resent
    FROM p WHERE ts IS NOT NULL
)
SELECT symbol, count(*) AS candles, count(*) FILTER (WHERE resent) AS resent,
       count(*) FILTER (WHERE delay_us > 3600000000) AS late_1h,
       count(*) FILTER (WHERE delay_us > 86400000000) AS late_1d,
       CAST(floor(max(delay_us) / 1000000) AS BIGINT) AS max_delay_s
FROM d GROUP BY symbol
"""
