"""The archive load's own log: which symbol-days are done, failed or still running.

An interrupted load leaves its last attempt per symbol marked ``running`` and
may have retried failed days. These reports tell a restart what is left and
how far each symbol got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.functions.columns import clean_symbol
from barforge.sources.archive import PATH_PATTERN

INGEST_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("source", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)

DONE_STATUSES = ("ok", "empty", "corrupt")


def read_ingest_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INGEST_SCHEMA).parquet(path)


def pending_days(day_files: DataFrame, ingest_log: DataFrame) -> DataFrame:
    """Calendar days per archive symbol still to load: ``symbol, day``.

    Candidates run from the symbol's earliest file day to 31 December of the
    year of its latest file day. A day is done when the log has a finished
    ``ok``, ``empty`` or ``corrupt`` attempt for it.
    """
    files = day_files.select(
        clean_symbol(F.regexp_extract("path", PATH_PATTERN, 1)).alias("symbol"),
        F.try_to_date(F.regexp_extract("path", PATH_PATTERN, 2), "yyyy-MM-dd").alias("day"),
    ).filter(F.col("day").isNotNull() & (F.col("symbol") != ""))
    span = files.groupBy("symbol").agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    year_end = F.make_date(F.year("_last"), F.lit(12), F.lit(31))
    candidates = span.select("symbol", F.explode(F.sequence(F.col("_first"), year_end)).alias("day"))
    done = ingest_log.filter(F.col("status").isin(*DONE_STATUSES) & F.col("finished_at").isNotNull()).select(
        clean_symbol("symbol").alias("symbol"), F.col("trade_date").alias("day")
    )
    return candidates.join(done, on=["symbol", "day"], how="left_anti")


def load_progress(ingest_log: DataFrame) -> DataFrame:
    """Per symbol: days ok / bad / running by each day's latest attempt, last done day, rows loaded.

    The latest attempt (largest ``started_at``, then ``log_id``) decides a
    day's state; a NULL ``finished_at`` means running.
    """
    latest = ingest_log.groupBy(clean_symbol("symbol").alias("symbol"), "trade_date").agg(
        F.max_by(
            F.struct("status", "finished_at", "rows_loaded"), F.struct("started_at", "log_id")
        ).alias("_a")
    )
    running = F.col("_a.finished_at").isNull() | (F.col("_a.status") == "running")
    ok = ~running & F.col("_a.status").isin("ok", "empty")
    bad = ~running & F.col("_a.status").isin("corrupt", "failed")
    return latest.groupBy("symbol").agg(
        F.count_if(ok).alias("days_ok"),
        F.count_if(bad).alias("days_bad"),
        F.count_if(running).alias("days_running"),
        F.max(F.when(ok, F.col("trade_date"))).alias("last_done_day"),
        F.sum("_a.rows_loaded").cast("long").alias("rows_loaded"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over ``day_files`` and ``ingest_log``, used by the tests.

PENDING_DAYS_SQL = r"""
WITH files AS (
    SELECT upper(trim(regexp_extract(path, '([^/]+)/(\d{4}-\d{2}-\d{2})\.bi5$', 1), ' ')) AS symbol,
           try_cast(regexp_extract(path, '([^/]+)/(\d{4}-\d{2}-\d{2})\.bi5$', 2) AS DATE) AS day
    FROM day_files
), span AS (
    SELECT symbol, min(day) AS first_day, max(day) AS last_day
    FROM files WHERE day IS NOT NULL AND symbol <> '' GROUP BY symbol
), candidates AS (
    SELECT symbol, CAST(unnest(generate_series(first_day, make_date(year(last_day), 12, 31), INTERVAL 1 DAY)) AS DATE) AS day
    FROM span
), done AS (
    SELECT DISTINCT upper(trim(symbol, ' ')) AS symbol, trade_date AS day
    FROM ingest_log WHERE status IN ('ok', 'empty', 'corrupt') AND finished_at IS NOT NULL
)
SELECT c.symbol, c.day FROM candidates c ANTI JOIN done d ON c.symbol = d.symbol AND c.day = d.day
"""

LOAD_PROGRESS_SQL = """
WITH latest AS (
    SELECT * FROM (
        SELECT upper(trim(symbol, ' ')) AS sym, trade_date, status, finished_at, rows_loaded,
               row_number() OVER (PARTITION BY upper(trim(symbol, ' ')), trade_date ORDER BY started_at DESC, log_id DESC) AS r
        FROM ingest_log
    ) WHERE r = 1
), s AS (
    SELECT *, finished_at IS NULL OR status = 'running' AS running FROM latest
)
SELECT sym AS symbol,
       count(*) FILTER (WHERE NOT running AND status IN ('ok', 'empty')) AS days_ok,
       count(*) FILTER (WHERE NOT running AND status IN ('corrupt', 'failed')) AS days_bad,
       count(*) FILTER (WHERE running) AS days_running,
       max(trade_date) FILTER (WHERE NOT running AND status IN ('ok', 'empty')) AS last_done_day,
       CAST(sum(rows_loaded) AS BIGINT) AS rows_loaded
FROM s GROUP BY sym
"""
