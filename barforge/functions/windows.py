"""Window machinery that keeps per-series work spread across the cluster.

A naive ``Window.partitionBy(symbol)`` puts a whole instrument in one task. A
single active instrument can hold a third of all bars, so the library never
does that on bar-sized data. Instead:

* :func:`with_row_index` numbers each series' rows 0, 1, 2, ... from small
  per-bucket counts and their prefix sums, then a row number inside each
  bucket. Only the (series, bucket) count table is ordered per series.
* :func:`blocked` cuts each series into blocks of ``block_rows`` rows and copies
  the ``before`` preceding (and ``after`` following) rows into each block as a
  halo, so any window whose frame reaches no further than the halo gives the
  same answer per block as over the whole series. Windows then partition by
  ``(series, block)``; :func:`core_rows` drops the halo afterwards.
* :func:`carry_last` finds the last non-null value at or before each row (a
  forward fill) within time buckets, carrying the value from earlier buckets
  through the small per-bucket table; :func:`carry_first` is the mirror.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.columns import MICROS_PER_DAY, micros

BLOCK = "_block"
CORE = "_core"
IDX = "_idx"

DEFAULT_BLOCK_ROWS = 20_000
DAY_BUCKET_MICROS = MICROS_PER_DAY
WEEK_MICROS = 7 * MICROS_PER_DAY


def time_bucket(ts: str | Column, width_micros: int = DAY_BUCKET_MICROS) -> Column:
    """Integer bucket of a timestamp: ``floor(micros / width)``."""
    return F.floor(micros(ts) / F.lit(width_micros)).cast("long")


def with_row_index(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    out: str = IDX,
    bucket: Column | None = None,
) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its series by ``order``.

    ``order`` must be unique within a series. ``bucket`` is a monotone function
    of the order (default: the UTC day of the first order column); a series is
    numbered bucket by bucket, so no task ever holds a whole series.
    """
    keys = list(keys)
    order = list(order)
    bucket_col = "_rowidx_bucket"
    b = bucket if bucket is not None else time_bucket(order[0])
    with_b = df.withColumn(bucket_col, b)
    counts = with_b.groupBy(*keys, bucket_col).agg(F.count(F.lit(1)).alias("_n"))
    prefix = Window.partitionBy(*keys).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *keys, bucket_col, F.coalesce(F.sum("_n").over(prefix), F.lit(0)).cast("long").alias("_offset")
    )
    inner = Window.partitionBy(*keys, bucket_col).orderBy(*order)
    numbered = with_b.withColumn("_rn", F.row_number().over(inner))
    return (
        numbered.join(offsets, on=[*keys, bucket_col], how="inner")
        .withColumn(out, (F.col("_offset") + F.col("_rn") - 1).cast("long"))
        .drop(bucket_col, "_rn", "_offset")
    )


BROADCAST_MAX_ROWS = 1_000_000


def join_small(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner", max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a table that is usually small: broadcast it when its row count is at most ``max_rows``.

    The count is checked first (the small side is cached for it), so the big
    side is never shuffled for a small lookup, and a larger table falls back
    to a shuffled join.
    """
    small = small.cache()
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on=on, how=how)
    return big.join(small, on=on, how=how)


def with_grid_index(df: DataFrame, keys: Sequence[str], ts: str, step_micros: int, out: str = IDX) -> DataFrame:
    """Add ``out`` = slots since the series' first timestamp, for rows known to fill a regular grid.

    Bars from the load fill every slot from their first to their last, so a
    row's position is arithmetic and needs no shuffle: only the per-series
    first timestamp (one row per series) is joined back.
    """
    keys = list(keys)
    first = df.groupBy(*keys).agg(F.min(ts).alias("_grid_first"))
    joined = join_small(df, first, keys)
    return joined.withColumn(
        out, F.floor((micros(ts) - micros("_grid_first")) / F.lit(step_micros)).cast("long")
    ).drop("_grid_first")


def blocked(
    df: DataFrame,
    idx: str = IDX,
    before: int = 0,
    after: int = 0,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Assign rows to blocks of ``block_rows`` and add halo copies.

    Adds ``_block`` and ``_core`` (False on halo copies). ``before`` and
    ``after`` may not exceed ``block_rows``.

    With ``keys`` the result is hash-partitioned by ``(keys, _block)`` into
    ``spark.sql.shuffle.partitions`` partitions. The window work on blocks is
    bound by CPU, not bytes: a partition count fixed by the parallelism keeps
    adaptive execution from merging narrow blocks into a few tasks, and every
    later window over ``(keys, _block)`` reuses this one shuffle.
    """
    if before > block_rows or after > block_rows:
        raise ValueError("halo larger than a block; raise block_rows")
    block = F.floor(F.col(idx) / F.lit(block_rows)).cast("long")
    pos = F.pmod(F.col(idx), F.lit(block_rows))
    parts = [df.withColumn(BLOCK, block).withColumn(CORE, F.lit(True))]
    if before > 0:
        parts.append(
            df.filter(pos >= F.lit(block_rows - before))
            .withColumn(BLOCK, block + 1)
            .withColumn(CORE, F.lit(False))
        )
    if after > 0:
        parts.append(
            df.filter((pos < F.lit(after)) & (block > 0))
            .withColumn(BLOCK, block - 1)
            .withColumn(CORE, F.lit(False))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if keys is not None:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        out = out.repartition(n, *[F.col(k) for k in keys], F.col(BLOCK))
    return out


def core_rows(df: DataFrame) -> DataFrame:
    """Drop halo copies and the block bookkeeping columns."""
    return df.filter(F.col(CORE)).drop(BLOCK, CORE)


def series_window(key: str | Sequence[str], idx: str = IDX) -> Window:
    """Ordered window over one block of one series."""
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys, BLOCK).orderBy(idx)


def trailing(w: Window, n: int) -> Window:
    """The current row and the ``n - 1`` rows before it."""
    return w.rowsBetween(-(n - 1), 0)


def preceding(w: Window, n: int) -> Window:
    """The ``n`` rows before the current one."""
    return w.rowsBetween(-n, -1)


def full_rows(agg: Column, value: Column, w: Window, n: int) -> Column:
    """``agg`` over the frame, NULL unless all ``n`` frame rows hold non-null values."""
    return F.when(F.count(value).over(w) == F.lit(n), agg.over(w))


def carry_last(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    columns: Sequence[str],
    bucket: Column | None = None,
    include_current: bool = True,
    suffix: str = "",
) -> DataFrame:
    """For each row, the last non-null value of each column at an earlier time (forward fill).

    Within a time bucket a window finds it; rows with no earlier non-null value
    in their bucket take it from the latest earlier bucket that has one, through
    the small per-(series, bucket) table. ``include_current`` decides whether a
    row's own value counts.
    """
    return _carry(df, list(keys), order, list(columns), bucket, include_current, suffix, forward=True)


def carry_first(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    columns: Sequence[str],
    bucket: Column | None = None,
    include_current: bool = True,
    suffix: str = "",
) -> DataFrame:
    """For each row, the first non-null value of each column at a later time (backward fill)."""
    return _carry(df, list(keys), order, list(columns), bucket, include_current, suffix, forward=False)


def _carry(
    df: DataFrame,
    keys: list[str],
    order: str,
    columns: list[str],
    bucket: Column | None,
    include_current: bool,
    suffix: str,
    forward: bool,
) -> DataFrame:
    bcol = "_carry_bucket"
    b = bucket if bucket is not None else time_bucket(order, WEEK_MICROS)
    with_b = df.withColumn(bcol, b)
    # Backward filling reverses the order, so the frame still ends at the
    # current row; a frame running to unboundedFollowing is re-evaluated for
    # every row.
    direction = F.col(order) if forward else F.col(order).desc()
    inner = Window.partitionBy(*keys, bcol).orderBy(direction).rowsBetween(
        Window.unboundedPreceding, 0 if include_current else -1
    )
    pick = F.last
    in_bucket = {c: pick(F.col(c), ignorenulls=True).over(inner) for c in columns}

    ends = with_b.groupBy(*keys, bcol).agg(
        *[
            (F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order)))
             if forward else
             F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order)))).alias(f"_end_{c}")
            for c in columns
        ]
    )
    if forward:
        across = Window.partitionBy(*keys).orderBy(bcol).rowsBetween(Window.unboundedPreceding, -1)
    else:
        across = Window.partitionBy(*keys).orderBy(F.col(bcol).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carries = ends.select(
        *keys, bcol, *[F.last(F.col(f"_end_{c}"), ignorenulls=True).over(across).alias(f"_carry_{c}") for c in columns]
    )
    filled = with_b.select("*", *[in_bucket[c].alias(f"_in_{c}") for c in columns])
    joined = filled.join(carries, on=[*keys, bcol], how="left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[F.coalesce(F.col(f"_in_{c}"), F.col(f"_carry_{c}")).alias(f"{c}{suffix}") for c in columns],
    ) if suffix else joined.select(
        *[
            (F.coalesce(F.col(f"_in_{c}"), F.col(f"_carry_{c}")).alias(c) if c in columns else F.col(c))
            for c in df.columns
        ]
    )


def index_bucket(idx: str | Column, rows: int = DEFAULT_BLOCK_ROWS) -> Column:
    """Integer bucket of a row position: ``floor(idx / rows)``."""
    c = F.col(idx) if isinstance(idx, str) else idx
    return F.floor(c / F.lit(rows)).cast("long")


def running_product(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out: str,
    bucket: Column,
) -> DataFrame:
    """Running product of ``value`` per series in ``order``, up to and including each row.

    Each bucket multiplies its own rows in order; the product of all earlier
    buckets comes from the small per-(series, bucket) table. Also adds
    ``<out>_peak``: the running maximum of the running product, which needs the
    in-bucket running minimum too when the carried product is negative.
    """
    keys = list(keys)
    bcol = "_prod_bucket"
    with_b = df.withColumn(bcol, bucket)
    inner = Window.partitionBy(*keys, bcol).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = with_b.select(
        "*",
        F.product(F.col(value)).over(inner).alias("_p_in"),
    )
    local = local.select(
        "*",
        F.max("_p_in").over(inner).alias("_p_in_max"),
        F.min("_p_in").over(inner).alias("_p_in_min"),
    )
    ends = local.groupBy(*keys, bcol).agg(
        F.max_by("_p_in", order).alias("_p_total"),
        F.max("_p_in").alias("_p_max"),
        F.min("_p_in").alias("_p_min"),
    )
    before = Window.partitionBy(*keys).orderBy(bcol).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(
        *keys,
        bcol,
        "_p_max",
        "_p_min",
        F.coalesce(F.product("_p_total").over(before), F.lit(1.0)).alias("_carry"),
    )
    peak_of_bucket = F.when(F.col("_carry") >= 0, F.col("_carry") * F.col("_p_max")).otherwise(
        F.col("_carry") * F.col("_p_min")
    )
    carried = carried.select(
        *keys, bcol, "_carry", F.max(peak_of_bucket).over(before).alias("_peak_before")
    )
    joined = local.join(carried, on=[*keys, bcol], how="inner")
    row_peak = F.when(F.col("_carry") >= 0, F.col("_carry") * F.col("_p_in_max")).otherwise(
        F.col("_carry") * F.col("_p_in_min")
    )
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("_carry") * F.col("_p_in")).alias(out),
        F.greatest(F.col("_peak_before"), row_peak).alias(f"{out}_peak"),
    )
