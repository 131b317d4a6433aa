"""Archive day files: LZMA-compressed runs of packed minute records.

Each file ``<SYMBOL>/<YYYY-MM-DD>.bi5`` holds 24-byte records of six
big-endian signed 32-bit integers: milliseconds since the file's midnight
(UTC), open, close, low, high, volume. Prices are integers scaled by the
instrument's ``price_scale``.

Decompression is the only step Spark has no built-in for, so it runs in
``mapInArrow`` (one file per row, ``lzma`` + ``numpy``); the
scaling, time arithmetic and de-duplication are native expressions and
aggregations. Files that are empty, not LZMA, or cut short (not a whole
number of records) yield no records and are reported with a status instead of
stopping the job.
"""

from __future__ import annotations

import lzma
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.functions.columns import MICROS_PER_DAY, clean_symbol
from barforge.session import ship_package

DAY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

RECORD_BYTES = 24
DEFAULT_PRICE_SCALE = 1000
PATH_PATTERN = r"([^/]+)/(\d{4}-\d{2}-\d{2})\.bi5$"

DECODED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("record", T.IntegerType()),
        T.StructField("time_ms", T.IntegerType()),
        T.StructField("open_i", T.IntegerType()),
        T.StructField("close_i", T.IntegerType()),
        T.StructField("low_i", T.IntegerType()),
        T.StructField("high_i", T.IntegerType()),
        T.StructField("volume_i", T.IntegerType()),
    ]
)


def read_day_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of landed day files (as a binary file listing gives them) with a declared schema."""
    return spark.read.schema(DAY_FILE_SCHEMA).parquet(path)


def list_day_files(spark: SparkSession, root: str) -> DataFrame:
    """List landed ``.bi5`` files under ``root`` with Spark's binary file source.

    Paths are made relative to ``root`` so they read ``<SYMBOL>/<day>.bi5``.
    Spark's binary source skips zero-length files.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.bi5")
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    return files.select(
        F.regexp_extract("path", r"([^/]+/[^/]+\.bi5)$", 1).alias("path"),
        F.col("modificationTime").alias("modification_time"),
        F.col("length"),
        F.col("content"),
    )


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One batch for each file, so that a task holds the records of a single file."""
    for batch in batches:
        for i, content in enumerate(batch.column("content")):
            status, records = _records(content.as_py() or b"")
            file = [batch.column(name)[i] for name in ("path", "symbol", "day", "modification_time")]
            if status == "ok":
                numbers = [pa.array(np.arange(len(records), dtype=np.int32)), *map(pa.array, np.ascontiguousarray(records.T))]
            else:
                numbers = [pa.nulls(1, pa.int32())] * 7
            columns = [pa.repeat(value, len(numbers[0])) for value in (*file, pa.scalar(status))]
            yield pa.RecordBatch.from_arrays([*columns, *numbers], names=DECODED_SCHEMA.names)


def _records(raw: bytes) -> tuple[str, np.ndarray | None]:
    """A file's status, and its records if that is ``ok``."""
    try:
        payload = lzma.decompress(raw) if raw else b""
    except (lzma.LZMAError, EOFError, ValueError):
        return "not_lzma", None
    if not payload:
        return "empty", None
    if len(payload) % RECORD_BYTES:
        return "truncated", None
    return "ok", np.frombuffer(payload, dtype=">i4").reshape(-1, 6).astype(np.int32)


def file_day() -> Column:
    """The day that a file's path names; NULL if there is none."""
    return F.try_to_date(F.regexp_extract("path", PATH_PATTERN, 2), "yyyy-MM-dd")


def decode_records(day_files: DataFrame) -> DataFrame:
    """Decompress every file: raw integer records, or one status row for a skipped file.

    Output: ``path, symbol, day, modification_time, status, record, time_ms,
    open_i, close_i, low_i, high_i, volume_i``; ``status`` is ``ok``,
    ``empty``, ``not_lzma`` or ``truncated``.
    """
    files = day_files.select(
        "path",
        clean_symbol(F.regexp_extract("path", PATH_PATTERN, 1)).alias("symbol"),
        file_day().alias("day"),
        "modification_time",
        "content",
    )
    ship_package()
    # A table holds its small compressed files in few pieces: they are dealt to all tasks before they are unpacked.
    files = files.repartition(int(day_files.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # File metadata passes through the decoder, so records need no join back to their file.
    return files.mapInArrow(_decode_batches, DECODED_SCHEMA)


def skipped_files(decoded: DataFrame) -> DataFrame:
    """Count of files per status (``ok`` included) from :func:`decode_records`."""
    return decoded.groupBy("status").agg(F.countDistinct("path").alias("files"))


def decode_candle_files(day_files: DataFrame, instruments: DataFrame | None = None) -> DataFrame:
    """Minute bars from archive day files, one row per symbol and timestamp.

    ``timestamp`` = the file's day at 00:00 UTC plus the record time; prices =
    integer / the symbol's ``price_scale`` (1000 when the symbol is not
    listed). Within a file a repeated time keeps the first record; across files
    the later ``modification_time`` wins.
    """
    return archive_minutes(decode_records(day_files), instruments)


def archive_minutes(decoded: DataFrame, instruments: DataFrame | None = None) -> DataFrame:
    ok = decoded.filter((F.col("status") == "ok") & F.col("day").isNotNull() & (F.col("symbol") != ""))
    if instruments is not None:
        scales = instruments.select(clean_symbol("symbol").alias("symbol"), "price_scale").dropDuplicates(["symbol"])
        ok = ok.join(scales, on="symbol", how="left")
        scale = F.coalesce(F.col("price_scale"), F.lit(DEFAULT_PRICE_SCALE)).cast("double")
    else:
        scale = F.lit(float(DEFAULT_PRICE_SCALE))
    ts = F.timestamp_micros(
        F.unix_date("day").cast("long") * F.lit(MICROS_PER_DAY) + F.col("time_ms").cast("long") * F.lit(1000)
    )
    rows = ok.select(
        "symbol",
        ts.alias("timestamp"),
        (F.col("open_i") / scale).alias("open"),
        (F.col("high_i") / scale).alias("high"),
        (F.col("low_i") / scale).alias("low"),
        (F.col("close_i") / scale).alias("close"),
        F.col("volume_i").cast("long").alias("volume"),
        "modification_time",
        "path",
        "record",
    )
    # Latest file first, then the first record of that file; ``path`` breaks a
    # tie between two files written at the same instant.
    priority = F.struct(F.col("modification_time"), F.col("path"), -F.col("record"))
    payload = F.struct(*[F.col(c) for c in ("open", "high", "low", "close", "volume")])
    return (
        rows.groupBy("symbol", "timestamp")
        .agg(F.max_by(payload, priority).alias("_p"))
        .select("symbol", "timestamp", *[F.col(f"_p.{c}").alias(c) for c in ("open", "high", "low", "close", "volume")])
    )
