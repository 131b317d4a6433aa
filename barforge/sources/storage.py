"""Stored bar tables: partitioned Snappy Parquet, CSV reports, and reading them back.

Bars are stored partitioned by ``symbol`` and UTC ``year`` so a reader that
filters on either prunes files, and so a rewrite of some symbols replaces only
their partitions (dynamic partition overwrite).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.session import path_exists

BAR_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)
STORED_SCHEMA = T.StructType([*BAR_SCHEMA.fields, T.StructField("year", T.IntegerType())])
BAR_COLUMNS = [f.name for f in BAR_SCHEMA.fields]

# ISO-8601 text in UTC with microseconds, e.g. 2024-01-02T03:05:00.000000Z.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


class StoredTableError(RuntimeError):
    """A stored table exists but cannot be read, or its format is unknown."""


def with_year(bars: DataFrame) -> DataFrame:
    return bars.withColumn("year", F.year("timestamp").cast("int"))


def write_bar_parquet(
    bars: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = ("symbol", "year"),
    max_records_per_file: int = 5_000_000,
) -> None:
    """Write bars as Snappy Parquet partitioned by symbol and year.

    ``overwrite`` replaces only the partitions present in ``bars`` (dynamic
    partition overwrite); ``append`` adds files. Rows are rebalanced by the
    partition columns: small partitions come from one task each, and a large one
    is split over several. Files are capped at ``max_records_per_file`` rows.
    """
    (
        with_year(bars.select(*BAR_COLUMNS))
        .hint("rebalance", *partition_by)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a table as CSV: one header line in schema order, no index column, NULL as an empty field."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )


def read_stored_bars(spark: SparkSession, path: str) -> DataFrame:
    """Read a partitioned bar table with its declared schema: the bar columns, then ``year``."""
    return spark.read.schema(STORED_SCHEMA).parquet(path).select(*BAR_COLUMNS, "year")


def scan_bars(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored bar table chosen by the path suffix (``.parquet`` or ``.csv``).

    A path that does not exist is no history: an empty table with the bar
    schema. A path that exists but cannot be read, or has another suffix, is an
    error.
    """
    suffix = path.rstrip("/").rsplit(".", 1)[-1].lower() if "." in path.rstrip("/").rsplit("/", 1)[-1] else ""
    if suffix not in ("parquet", "csv"):
        raise StoredTableError(f"unsupported bar table format: {path}")
    if not path_exists(spark, path):
        return spark.createDataFrame([], BAR_SCHEMA)
    try:
        if suffix == "parquet":
            df = spark.read.schema(STORED_SCHEMA).parquet(path).select(*BAR_COLUMNS)
        else:
            df = (
                spark.read.schema(BAR_SCHEMA)
                .option("header", True)
                .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
                .option("mode", "FAILFAST")
                .csv(path)
            )
        df.limit(1).collect()
    except Exception as exc:
        raise StoredTableError(f"cannot read bar table {path}: {exc}") from exc
    return df
