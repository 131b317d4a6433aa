"""Stored bars round trips, restartable appends and the streaming bar job."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from barforge.operators import bars as B
from barforge.plans import load as LD
from barforge.sources import candles as C
from barforge.sources import storage as ST
from barforge.streaming import bars as SB

BAR_DDL = "symbol string, timestamp timestamp, open double, high double, low double, close double, volume long"


def t(i: int) -> dt.datetime:
    return dt.datetime(2023, 12, 31, 23, 50) + dt.timedelta(minutes=5 * i)


def sample_bars(spark):
    rows = [(s, t(i), 1.0 + i, 2.0 + i, 0.5 + i, 1.5 + i, i) for s in ("AAA", "BBB") for i in range(6)]
    return spark.createDataFrame(rows, BAR_DDL)


def rows_of(df):
    return sorted(tuple(r) for r in df.select("symbol", "timestamp", "open", "high", "low", "close", "volume").collect())


def test_parquet_and_csv_round_trip(spark):
    work = tempfile.mkdtemp(prefix="bars-")
    bars = sample_bars(spark)
    ST.write_bar_parquet(bars, f"{work}/bars.parquet")
    ST.write_csv(bars, f"{work}/bars.csv")
    assert rows_of(ST.scan_bars(spark, f"{work}/bars.parquet")) == rows_of(bars)
    assert rows_of(ST.scan_bars(spark, f"{work}/bars.csv")) == rows_of(bars)
    stored = ST.read_stored_bars(spark, f"{work}/bars.parquet")
    assert {r["year"] for r in stored.collect()} == {2023, 2024}
    header = open(next(p for p in (os.path.join(f"{work}/bars.csv", f) for f in os.listdir(f"{work}/bars.csv")) if p.endswith(".csv"))).readline()
    assert header.strip() == "symbol,timestamp,open,high,low,close,volume"


def test_dynamic_overwrite_keeps_other_symbols(spark):
    work = tempfile.mkdtemp(prefix="bars-")
    path = f"{work}/bars.parquet"
    ST.write_bar_parquet(sample_bars(spark), path)
    # Partitions are (symbol, year): rewriting AAA in both of its years replaces all of AAA.
    only_a = spark.createDataFrame([("AAA", t(0), 9.0, 9.0, 9.0, 9.0, 9), ("AAA", t(5), 9.0, 9.0, 9.0, 9.0, 9)], BAR_DDL)
    ST.write_bar_parquet(only_a, path)
    stored = ST.scan_bars(spark, path)
    assert stored.filter("symbol = 'BBB'").count() == 6
    assert stored.filter("symbol = 'AAA'").count() == 2


def test_scan_absent_and_unreadable(spark):
    work = tempfile.mkdtemp(prefix="bars-")
    empty = ST.scan_bars(spark, f"{work}/missing.parquet")
    assert empty.count() == 0 and empty.columns == ST.BAR_COLUMNS
    with pytest.raises(ST.StoredTableError):
        ST.scan_bars(spark, f"{work}/bars.json")
    os.makedirs(f"{work}/broken.parquet")
    with open(f"{work}/broken.parquet/part-0.parquet", "w") as fh:
        fh.write("not parquet")  # a corrupted file, made up for the test
    with pytest.raises(ST.StoredTableError):
        ST.scan_bars(spark, f"{work}/broken.parquet")


def test_append_after_stored_keeps_history_and_is_idempotent(spark):
    work = tempfile.mkdtemp(prefix="bars-")
    path = f"{work}/bars.parquet"
    stored = spark.createDataFrame([("AAA", t(0), 1.0, 2.0, 0.5, 1.5, 3), ("AAA", t(1), 1.0, 2.0, 0.5, 1.8, 3)], BAR_DDL)
    ST.write_bar_parquet(stored, path)
    new = spark.createDataFrame(
        [
            ("AAA", t(1), 7.0, 7.0, 7.0, 7.0, 7),  # at the stored maximum: discarded
            ("AAA", t(4), 3.0, 3.0, 3.0, 3.0, 1),
            ("BBB", t(2), 5.0, 5.0, 5.0, 5.0, 2),
        ],
        BAR_DDL,
    )
    out = LD.append_after_stored(spark, path, new)
    got = {(r["symbol"], r["timestamp"]): r for r in out.collect()}
    assert got[("AAA", t(1))]["close"] == 1.8 and got[("AAA", t(1))]["is_new"] == 0
    assert got[("AAA", t(2))]["close"] == 1.8 and got[("AAA", t(2))]["volume"] == 0  # filled from the stored last bar
    assert got[("AAA", t(4))]["close"] == 3.0 and got[("AAA", t(4))]["is_new"] == 1
    assert got[("BBB", t(2))]["is_new"] == 1
    before = rows_of(ST.scan_bars(spark, path))
    LD.append_after_stored(spark, path, new)
    assert rows_of(ST.scan_bars(spark, path)) == before


def candle_rows():
    # Broker messages made up for the test: a repeated message, a re-sent minute
    # with a corrected close, a candle arriving two days late, junk time text.
    base = dt.datetime(2024, 3, 4, 10, 0)
    rows = []
    cid = 1
    for m in range(12):
        rows.append((cid, "abc ", (base + dt.timedelta(minutes=m)).strftime("%Y-%m-%d %H:%M:%S"), 10.0 + m, 11.0 + m, 9.0 + m, 10.5 + m, 5, 3, 0.1,
                     base + dt.timedelta(minutes=m + 1, seconds=20), 1))
        cid += 1
    rows.append((1, "abc ", base.strftime("%Y-%m-%d %H:%M:%S"), 10.0, 11.0, 9.0, 10.5, 5, 3, 0.1, base + dt.timedelta(minutes=1, seconds=20), 1))
    rows.append((100, "ABC", (base + dt.timedelta(minutes=2)).strftime("%Y-%m-%dT%H:%M:%SZ"), 1.0, 99.0, 1.0, 50.0, 9, 3, None, base + dt.timedelta(hours=3), 4))
    rows.append((101, "ABC", (base + dt.timedelta(minutes=13)).strftime("%Y-%m-%d %H:%M:%S"), 30.0, 31.0, 29.0, 30.5, 1, 3, None, base + dt.timedelta(days=2), 50))
    rows.append((102, "ABC", "n/a", 30.0, 31.0, 29.0, 30.5, 1, 3, None, base + dt.timedelta(minutes=20), 5))
    return rows


def test_stream_bars_match_batch_and_restart(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    src = f"{work}/candles"
    df = spark.createDataFrame(candle_rows(), C.CANDLE_SCHEMA)
    df.coalesce(1).write.parquet(src)
    sink, checkpoint = SB.run_bar_stream(spark, src, f"{work}/out")
    got = sorted(tuple(r) for r in SB.current_bars(spark, sink).collect())
    # Batch expectation: cleaned candles (the two-day-late candle does not count), resampled.
    clean = C.clean_candles(df.filter("candle_id <> 101"))
    want = sorted(tuple(r) for r in B.resample_ohlcv(clean.drop("candle_id")).collect())
    assert got == want
    assert all(r[0] == "ABC" for r in got) and len(got) == 3
    # Restarting from the checkpoint with no new input changes nothing.
    SB.run_bar_stream(spark, src, f"{work}/out")
    again = sorted(tuple(r) for r in SB.current_bars(spark, sink).collect())
    assert again == got
    # New files are picked up incrementally and update the affected bar.
    extra = spark.createDataFrame(
        [(200, "ABC", "2024-03-04 10:14:00", 40.0, 41.0, 39.0, 40.5, 2, 3, None, dt.datetime(2024, 3, 4, 10, 15, 5), 6)], C.CANDLE_SCHEMA
    )
    extra.coalesce(1).write.mode("append").parquet(src)
    SB.run_bar_stream(spark, src, f"{work}/out")
    final = {r["timestamp"]: r for r in SB.current_bars(spark, sink).collect()}
    assert final[dt.datetime(2024, 3, 4, 10, 10)]["close"] == 40.5
    assert final[dt.datetime(2024, 3, 4, 10, 10)]["volume"] == 5 + 5 + 2
    assert len(final) == 3


def signal_candles(minutes, received_after=1, close=None, first_id=0):
    # Broker candles made up for the test.
    base = dt.datetime(2024, 3, 4)
    rows = []
    for i, m in enumerate(minutes):
        price = close or 100 + (m * 37 % 101) / 10
        at = base + dt.timedelta(minutes=m)
        rows.append((first_id + i, "ABC", at.strftime("%Y-%m-%d %H:%M:%S"), price, price + 1, price - 1, price, 5, 3, None,
                     at + dt.timedelta(minutes=received_after), 1))
    return rows


def test_signals_per_batch_survive_a_stop(spark):
    work = tempfile.mkdtemp(prefix="signals-")
    src, out = f"{work}/candles", f"{work}/out"
    hour = SB.BUCKET_MICROS * 12

    def step(rows):
        spark.createDataFrame(rows, C.CANDLE_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        got = SB.stream_breakout_signals(spark, src, out, allowed_lateness_us=hour)
        want = SB.breakout_signals(SB.current_bars(spark, f"{out}/updates"))
        got, want = sorted(map(tuple, got.collect()), key=lambda r: r[1]), sorted(map(tuple, want.collect()), key=lambda r: r[1])
        assert got == want
        return got

    def written():
        return spark.read.parquet(f"{out}/signals/batch=*").count()

    step(signal_candles(range(0, 600)))
    step(signal_candles(range(600, 900), first_id=1000))
    before = written()
    # A late candle changes one bar and the channels of the bars after it, which are written again.
    late = step(signal_candles([870], received_after=35, close=500.0, first_id=2000) + signal_candles([902], close=50.0, first_id=2001))
    assert late[-1][-1] == 1 and late[-1][-2] == 0
    assert before < written() < before + 20
    # Stopped before the last batch was marked as done: it runs again and leaves the same signals.
    done = written()
    last = max((f for f in os.listdir(f"{out}/checkpoint/commits") if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        os.remove(f"{out}/checkpoint/commits/{name}")
    again = SB.stream_breakout_signals(spark, src, out, allowed_lateness_us=hour)
    assert sorted(map(tuple, again.collect()), key=lambda r: r[1]) == late
    assert written() == done


def test_a_change_of_an_old_bar_starts_from_all_bars(spark):
    out = tempfile.mkdtemp(prefix="signals-")
    write = SB._write_signals(out, 0)
    start = 1_709_510_400_000_000

    def bars(slots, high=11.0):
        rows = [("ABC", start + i * SB.BUCKET_MICROS, 10.0, high, 9.0, 10.0 + i % 3, 1) for i in slots]
        return spark.createDataFrame(rows, SB.UPDATE_SCHEMA)

    for batch, changed in enumerate((bars(range(60)), bars([]), bars(range(60, 70)), bars([5], high=99.0), bars([70]))):
        write(changed, batch)
        want = SB.breakout_signals(SB.current_bars(spark, f"{out}/updates"))
        got = SB.current_signals(spark, out)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
