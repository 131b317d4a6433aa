"""Bar building: resampling, grid checks, gap filling, source choice, archive decoding."""

from __future__ import annotations

import datetime as dt
import lzma
import struct

import pytest
from pyspark.sql.functions import spark_partition_id

from barforge.operators import bars as B
from barforge.plans.load import within_years
from barforge.sources import archive as A
from barforge.sources import candles as C

BAR_DDL = "symbol string, timestamp timestamp, open double, high double, low double, close double, volume long"


def t(h: int, m: int, s: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 2, h, m, s)


def bars_df(spark, rows):
    return spark.createDataFrame(rows, BAR_DDL)


def test_resample_left_closed_left_labelled(spark):
    rows = [("X", t(0, 0), 10.0, 12.0, 9.0, 11.0, 1), ("X", t(0, 4), 11.0, 14.0, 10.0, 13.0, 2), ("X", t(0, 5), 13.0, 13.0, 12.0, 12.0, 3)]
    out = B.resample_ohlcv(bars_df(spark, rows), "M5").orderBy("timestamp").collect()
    assert [tuple(r)[1:] for r in out] == [(t(0, 0), 10.0, 14.0, 9.0, 13.0, 3), (t(0, 5), 13.0, 13.0, 12.0, 12.0, 3)]


def test_resample_ignores_row_order_and_partitioning(spark):
    rows = [("X", t(0, m, 30 if m == 3 else 0), float(m), float(m + 2), float(m - 1), float(m + 1), m) for m in range(1, 12)]
    a = B.resample_ohlcv(bars_df(spark, rows), "M5").orderBy("timestamp").collect()
    b = B.resample_ohlcv(bars_df(spark, list(reversed(rows))).repartition(5), "M5").orderBy("timestamp").collect()
    assert a == b


def test_fill_methods_and_off_grid(spark):
    rows = [("X", t(0, 0), 10.0, 12.0, 9.0, 11.0, 5), ("X", t(0, 7), 1.0, 1.0, 1.0, 1.0, 1), ("X", t(0, 10), 11.0, 13.0, 10.0, 12.0, 6)]
    on_grid = B.drop_off_grid(bars_df(spark, rows), "5 minutes").orderBy("timestamp").collect()
    assert [r["timestamp"] for r in on_grid] == [t(0, 0), t(0, 10)]
    grid_bars = bars_df(spark, [tuple(r) for r in on_grid])
    missing = B.missing_bars(grid_bars, "M5").collect()
    assert [r["timestamp"] for r in missing] == [t(0, 5)]
    ff = {r["timestamp"]: r for r in B.fill_gaps(grid_bars, "ffill").collect()}
    assert tuple(ff[t(0, 5)])[2:9] == (10.0, 12.0, 9.0, 11.0, 0, 1, "ffill")
    bf = {r["timestamp"]: r for r in B.fill_gaps(grid_bars, "bfill").collect()}
    assert tuple(bf[t(0, 5)])[2:7] == (11.0, 13.0, 10.0, 12.0, 0)
    none = {r["timestamp"]: r for r in B.fill_gaps(grid_bars, "none").collect()}
    assert none[t(0, 5)]["open"] is None and none[t(0, 0)]["is_filled"] == 0


def test_fill_carries_across_weeks(spark):
    # Two bars eleven days apart: every slot between them is filled from the first.
    first = dt.datetime(2024, 1, 1, 23, 55)
    last = dt.datetime(2024, 1, 12, 0, 5)
    rows = [("X", first, 1.0, 2.0, 0.5, 1.5, 3), ("X", last, 9.0, 9.0, 9.0, 9.0, 4)]
    filled = B.fill_gaps(bars_df(spark, rows), "ffill")
    n_slots = int((last - first).total_seconds() // 300) + 1
    assert filled.count() == n_slots
    assert filled.filter("is_filled = 1 and close <> 1.5").count() == 0
    back = B.fill_gaps(bars_df(spark, rows), "bfill")
    assert back.filter("is_filled = 1 and close <> 9.0").count() == 0


def test_source_fallback_is_all_or_nothing(spark):
    primary = bars_df(spark, [("a", t(0, 0), 1.0, 1.0, 1.0, 1.0, 1)])
    fallback = bars_df(spark, [("A", t(0, 1), 2.0, 2.0, 2.0, 2.0, 1), ("B", t(0, 1), 3.0, 3.0, 3.0, 3.0, 1)])
    out = {(r["symbol"], r["source"]) for r in B.source_fallback(primary, fallback).collect()}
    assert out == {("A", "broker"), ("B", "archive")}


def test_coverage_report_longest_gap(spark):
    rows = [("X", t(0, 0), 1.0, 1.0, 1.0, 1.0, 1), ("X", t(0, 5), 1.0, 1.0, 1.0, 1.0, 1), ("X", t(0, 25), 1.0, 1.0, 1.0, 1.0, 1), ("X", t(0, 35), 1.0, 1.0, 1.0, 1.0, 1)]
    b = bars_df(spark, rows)
    src = spark.createDataFrame([("X", "broker")], "symbol string, source string")
    r = B.coverage_report(b, src).collect()[0]
    assert (r["real_bars"], r["missing_slots"], r["longest_gap_slots"]) == (4, 4, 3)
    assert r["coverage"] == pytest.approx(0.5)


def test_validate_bars_raises_on_missing_columns(spark):
    with pytest.raises(B.BarValidationError):
        B.validate_bars(spark.createDataFrame([("X", t(0, 0))], "symbol string, timestamp timestamp"))
    with pytest.raises(B.BarValidationError):
        B.validate_bars(bars_df(spark, []))


def pack(records):
    return lzma.compress(b"".join(struct.pack(">6i", *r) for r in records))


def test_decode_day_files(spark):
    good = pack([(60000, 2000500, 2001000, 2000000, 2001500, 7), (60000, 1, 1, 1, 1, 1), (120000, 2000000, 2000000, 2000000, 2000000, 3)])
    truncated = lzma.compress(struct.pack(">6i", 0, 1, 1, 1, 1, 1)[:20])
    # The 'not LZMA' and truncated payloads are made up for the test.
    files = spark.createDataFrame(
        [
            ("xyz/2024-01-02.bi5", dt.datetime(2024, 1, 3), len(good), bytearray(good)),
            ("XYZ/2024-01-03.bi5", dt.datetime(2024, 1, 4), 0, bytearray(b"")),
            ("XYZ/2024-01-04.bi5", dt.datetime(2024, 1, 5), 5, bytearray(b"hello")),
            ("XYZ/2024-01-05.bi5", dt.datetime(2024, 1, 6), len(truncated), bytearray(truncated)),
        ],
        A.DAY_FILE_SCHEMA,
    )
    instruments = spark.createDataFrame([("XYZ", 1000)], "symbol string, price_scale int")
    out = A.decode_candle_files(files, instruments).orderBy("timestamp").collect()
    assert [tuple(r) for r in out] == [
        ("XYZ", dt.datetime(2024, 1, 2, 0, 1), 2000.5, 2001.5, 2000.0, 2001.0, 7),
        ("XYZ", dt.datetime(2024, 1, 2, 0, 2), 2000.0, 2000.0, 2000.0, 2000.0, 3),
    ]
    status = {r["status"]: r["files"] for r in A.skipped_files(A.decode_records(files)).collect()}
    assert status == {"ok": 1, "empty": 1, "not_lzma": 1, "truncated": 1}


def test_later_file_wins_and_unlisted_scale(spark):
    old = pack([(0, 1000, 1000, 1000, 1000, 1)])
    new = pack([(0, 2000, 2000, 2000, 2000, 2)])
    files = spark.createDataFrame(
        [
            ("ABC/2024-01-02.bi5", dt.datetime(2024, 1, 3), len(old), bytearray(old)),
            ("abc/2024-01-02.bi5", dt.datetime(2024, 1, 9), len(new), bytearray(new)),
        ],
        A.DAY_FILE_SCHEMA,
    )
    out = A.decode_candle_files(files, None).collect()
    assert [tuple(r) for r in out] == [("ABC", dt.datetime(2024, 1, 2), 2.0, 2.0, 2.0, 2.0, 2)]


def test_open_time_forms(spark):
    # Candle times as the feed sends them, including junk; made up for the test.
    texts = [
        (" 2024-01-02 03:04:05 ", dt.datetime(2024, 1, 2, 3, 4, 5)),
        ("2024-01-02T03:04:05Z", dt.datetime(2024, 1, 2, 3, 4, 5)),
        ("2024-01-02T05:04:05+02:00", dt.datetime(2024, 1, 2, 3, 4, 5)),
        ("2024-01-02T00:04:05-03:00", dt.datetime(2024, 1, 2, 3, 4, 5)),
        ("2024-02-30 00:00:00", None),
        ("0000-00-00 00:00:00", None),
        ("n/a", None),
        ("NaT", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(texts)], "i int, s string")
    got = {r["i"]: r["ts"] for r in df.select("i", C.parse_open_time(df["s"]).alias("ts")).collect()}
    assert [got[i] for i in range(len(texts))] == [want for _, want in texts]


def test_sources_compared_per_day(spark):
    def source(rows):
        return bars_df(spark, [("A", t(h, m), c, c, c, c, v) for h, m, c, v in rows])

    broker = source([(9, 0, 10.0, 5), (9, 5, 20.0, 6), (9, 10, 30.0, 7)])
    archive = source([(9, 0, 11.0, 50), (9, 5, 20.0, 60), (9, 15, 30.0, 70)])
    (day,) = B.reconcile_sources(broker, archive).collect()
    assert (day.common_bars, day.broker_only, day.archive_only) == (2, 1, 1)
    assert (day.broker_volume, day.archive_volume) == (11, 110)
    assert day.mean_close_diff == pytest.approx(0.05) and day.max_close_diff == pytest.approx(0.1)
    # No common slot: no difference. No bar of one source: no row.
    (day,) = B.reconcile_sources(broker.where("close = 10"), archive.where("volume = 60")).collect()
    assert (day.common_bars, day.mean_close_diff, day.broker_volume) == (0, None, 0)
    assert B.reconcile_sources(broker, archive.limit(0)).count() == 0


def test_years_of_the_load(spark):
    candles = spark.createDataFrame(
        [(1, "2005-12-31 23:59:00"), (2, "2006-01-01 00:00:00"), (3, "2007-12-31 23:59:59"), (4, "2008-01-01 00:00:00"), (5, "n/a"), (6, None)],
        "candle_id long, open_time string",
    )
    files = spark.createDataFrame([(f"ABC/{d}.bi5",) for d in ("2005-12-31", "2006-01-01", "2007-12-31", "2008-01-01")], "path string")
    kept = within_years(candles, files, 2006, 2007)
    assert [r.candle_id for r in kept[0].collect()] == [2, 3]
    assert [r.path for r in kept[1].collect()] == ["ABC/2006-01-01.bi5", "ABC/2007-12-31.bi5"]
    assert within_years(candles, files, 2006)[1].count() == 3
    with pytest.raises(ValueError):
        within_years(candles, files, 2006, 2005)


@pytest.mark.parametrize("method", ["ffill", "bfill", "none"])
def test_gaps_of_all_lengths_are_filled(spark, method):
    """Gaps within a week, over several weeks and longer than one generated part; NULL prices, bars off the grid and rows without a symbol."""
    bars = {("A", 0): 1.0, ("A", 1): None, ("A", 4): 2.0, ("A", 7000): 3.0, ("A", 7001): None, ("A", 30_000): 4.0, ("B", 5): None, ("B", 8): 9.0, ("C", 3): 7.0}
    start = dt.datetime(2024, 1, 3, 0, 5)
    rows = [(s, start + dt.timedelta(minutes=5 * k), p, p, p, p, 10) for (s, k), p in bars.items()]
    odd = [("A", start + dt.timedelta(minutes=7), 8.0, 8.0, 8.0, 8.0, 10), *((None, start + dt.timedelta(minutes=m), 5.0, 5.0, 5.0, 5.0, 10) for m in (0, 10))]
    table = bars_df(spark, rows + odd)
    found = sorted((r.symbol or "", (r.timestamp - start) // dt.timedelta(minutes=5), r.close, r.volume, r.is_filled) for r in B.fill_gaps(table, method).collect())

    expected = [("", k, None, 0, 1) for k in range(3)]
    for symbol in "ABC":
        slots = sorted(k for s, k in bars if s == symbol)
        run, price = [], None
        for k in range(slots[0], slots[-1] + 1) if method != "bfill" else range(slots[-1], slots[0] - 1, -1):
            own = bars.get((symbol, k))
            price = own if own is not None or method == "none" else price
            run.append((symbol, k, price, 10 if (symbol, k) in bars else 0, int((symbol, k) not in bars)))
        expected += sorted(run, key=lambda r: r[1])
    assert found == expected


def test_archive_files_are_unpacked_by_all_tasks(spark):
    files = spark.createDataFrame([(f"A/2024-01-{d:02}.bi5", None, 0, None) for d in range(1, 29)], A.DAY_FILE_SCHEMA).coalesce(1)
    tasks = A.decode_records(files).select(spark_partition_id()).distinct().count()
    assert tasks == int(spark.conf.get("spark.sql.shuffle.partitions"))
