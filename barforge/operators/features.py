"""Bar features: returns, candle anatomy, rolling statistics, volatility, lags,
calendar and session flags, regimes, moving averages and price-action signals.

Every feature is computed per symbol in time order, counting bars (not clock
time). The work is laid out for series of any length:

1. rows are numbered per symbol (:func:`~barforge.functions.windows.with_row_index`);
2. each symbol is cut into blocks of ``block_rows`` rows with a halo of the
   preceding rows that the longest frame needs (199 rows for the regimes);
3. the full table is computed from each block's arrays in one pass, at a cost
   that doesn't grow with the windows (:func:`with_block_values`), which returns
   only the features asked for; some jobs for single features use window functions
   over ``Window.partitionBy(symbol, block)`` instead;
4. the halo copies are dropped.

The exponential averages are recurrences that never forget a bar. Every block
ends in a linear function of the averages it starts from, so a small table with
one row per block gives each block its exact start (:func:`with_block_values`).

A rolling statistic over ``n`` bars is NULL unless all ``n`` bars exist and are
non-null, as a trailing window of a fixed number of observations should be.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.functions.columns import div, flag, interval_micros, round_sig
from barforge.functions.rolling import rolling_correlation, rolling_max, rolling_mean_std, rolling_min, rolling_moments, rolling_skew_kurtosis
from barforge.session import ship_package
from barforge.functions.windows import (
    BLOCK,
    CORE,
    DEFAULT_BLOCK_ROWS,
    IDX,
    blocked,
    core_rows,
    full_rows,
    preceding,
    series_window,
    trailing,
    with_grid_index,
    with_row_index,
)


@dataclass(frozen=True)
class FeatureConfig:
    """Feature parameters; the defaults give the 215-feature table."""

    horizons: Sequence[int] = (1, 3, 6, 12, 24)
    rolling_windows: Sequence[int] = (5, 10, 20, 30, 50, 100)
    lag_windows: Sequence[int] = tuple(range(1, 31))
    volatility_windows: Sequence[int] = (5, 10, 20, 50)
    atr_window: int = 14
    regime_window: int = 100
    regime_quantiles: Sequence[float] = (0.2, 0.8)
    channel_window: int = 20
    strong_atr_window: int = 14
    strong_atr_mean_window: int = 50
    macro_window: int = 60
    ema_fast_span: int = 12
    ema_slow_span: int = 26
    macd_signal_span: int = 9
    block_rows: int = DEFAULT_BLOCK_ROWS
    key: str = "symbol"
    # Set when the bars fill every slot of this timeframe (as stored bars do):
    # row positions are then computed from the time, without a shuffle.
    grid: str | None = None

    def __post_init__(self) -> None:
        if any(h <= 0 for h in self.horizons):
            raise ValueError("horizons must be positive")
        if any(w <= 0 for w in self.rolling_windows):
            raise ValueError("rolling windows must be positive")

    @property
    def lookback(self) -> int:
        """Rows of history the window features need: a rolling window of a rolling window of returns."""
        regime = 2 * (self.regime_window - 1) + 1
        rolling = max(self.rolling_windows) + 1
        lags = max(self.lag_windows, default=0) + 1
        strong = self.strong_atr_window + self.strong_atr_mean_window - 1
        horizons = max(self.horizons)
        return max(regime, rolling, lags, strong, horizons, self.channel_window + 1, self.macro_window + 1, 3)


# ---------------------------------------------------------------------------
# Preparation


def prepare(bars: DataFrame, cfg: FeatureConfig, before: int | None = None, after: int = 0) -> DataFrame:
    """Number each symbol's bars and lay them out in blocks with a halo."""
    halo = cfg.lookback if before is None else before
    if cfg.grid:
        numbered = with_grid_index(bars, [cfg.key], "timestamp", interval_micros(cfg.grid))
    else:
        numbered = with_row_index(bars, [cfg.key], ["timestamp"])
    return blocked(numbered, before=halo, after=after, block_rows=cfg.block_rows, keys=[cfg.key])


def _w(cfg: FeatureConfig):
    return series_window(cfg.key)


# ---------------------------------------------------------------------------
# Feature groups. Each takes a prepared frame and returns it with columns added.


def returns_columns(cfg: FeatureConfig) -> list[Column]:
    """``return`` and ``log_return`` from the previous bar's close (NULL unless both closes are positive)."""
    w = _w(cfg)
    prev = F.lag("close", 1).over(w)
    ok = (F.col("close") > 0) & (prev > 0)
    return [
        F.when(ok, F.col("close") / prev - 1).alias("return"),
        F.when(ok, F.log(F.col("close")) - F.log(prev)).alias("log_return"),
    ]


def add_returns(df: DataFrame, cfg: FeatureConfig) -> DataFrame:
    return df.select("*", *returns_columns(cfg))


def horizon_return_columns(cfg: FeatureConfig) -> list[str]:
    return [c for h in cfg.horizons for c in (f"return_{h}", f"log_return_{h}")]


def horizon_returns_columns(cfg: FeatureConfig) -> list[Column]:
    """``return_h`` and ``log_return_h`` from the close ``h`` bars earlier."""
    w = _w(cfg)
    cols = []
    for h in cfg.horizons:
        prev = F.lag("close", h).over(w)
        ok = (F.col("close") > 0) & (prev > 0)
        cols.append(F.when(ok, F.col("close") / prev - 1).alias(f"return_{h}"))
        cols.append(F.when(ok, F.log(F.col("close")) - F.log(prev)).alias(f"log_return_{h}"))
    return cols


def add_horizon_returns(df: DataFrame, cfg: FeatureConfig) -> DataFrame:
    return df.select("*", *horizon_returns_columns(cfg))


CANDLE_COLUMNS = [
    "range",
    "body",
    "upper_wick",
    "lower_wick",
    "body_ratio",
    "upper_wick_ratio",
    "lower_wick_ratio",
    "close_position",
]


def candle_shape_columns() -> list[Column]:
    o, h, lo, c = F.col("open"), F.col("high"), F.col("low"), F.col("close")
    rng = F.nullif(h - lo, F.lit(0.0))
    body = F.abs(c - o)
    upper = h - F.greatest(o, c)
    lower = F.least(o, c) - lo
    return [
        rng.alias("range"),
        body.alias("body"),
        upper.alias("upper_wick"),
        lower.alias("lower_wick"),
        div(body, rng).alias("body_ratio"),
        div(upper, rng).alias("upper_wick_ratio"),
        div(lower, rng).alias("lower_wick_ratio"),
        div(c - lo, rng).alias("close_position"),
    ]


def add_candle_shape(df: DataFrame, cfg: FeatureConfig | None = None) -> DataFrame:
    """Range (NULL when 0), body, wicks, their ratios to the range and the close position."""
    return df.select("*", *candle_shape_columns())


def rolling_price_columns(cfg: FeatureConfig) -> list[str]:
    return [f"rolling_{s}_{n}" for n in cfg.rolling_windows for s in ("mean", "std", "min", "max")]


#: Arrays of one block of one series in time order, by column name.
Block = dict[str, np.ndarray]

#: Types of columns that block computations can read.
NUMBERS = (T.DoubleType, T.LongType)


def _first(block: Block) -> int:
    """Position in its series of a block's first row."""
    return int(block[IDX][0]) if len(block[IDX]) else 0


def _zscore(x: np.ndarray, mean: np.ndarray, std: np.ndarray) -> np.ndarray:
    """Distance to the mean in deviations; NaN where all values are equal."""
    return (x - mean) / np.where(std == 0, np.nan, std)


def price_stats(block: Block, cfg: FeatureConfig) -> Block:
    """Rolling mean, sample std, min and max of close over each window."""
    x, first, out = block["close"], _first(block), {}
    for n in cfg.rolling_windows:
        out[f"rolling_mean_{n}"], out[f"rolling_std_{n}"] = rolling_mean_std(x, n, first)
        out[f"rolling_min_{n}"], out[f"rolling_max_{n}"] = rolling_min(x, n, first), rolling_max(x, n, first)
    return out


def _mean_std_zscore(block: Block, name: str, cfg: FeatureConfig) -> Block:
    x, out = block[name], {}
    for n in cfg.rolling_windows:
        mean, std = rolling_mean_std(x, n, _first(block))
        out |= {f"{name}_mean_{n}": mean, f"{name}_std_{n}": std, f"{name}_zscore_{n}": _zscore(x, mean, std)}
    return out


def return_stats(block: Block, cfg: FeatureConfig) -> Block:
    """Rolling mean, sample std and z-score of ``return`` (z-score NULL when the std is 0)."""
    return _mean_std_zscore(block, "return", cfg)


def return_moments(block: Block, cfg: FeatureConfig) -> Block:
    """Bias-corrected rolling skewness and excess kurtosis of ``return``."""
    out = {}
    for n in cfg.rolling_windows:
        out[f"return_skew_{n}"], out[f"return_kurt_{n}"] = rolling_skew_kurtosis(block["return"], n, _first(block))
    return out


def volume_stats(block: Block, cfg: FeatureConfig) -> Block:
    """Rolling mean, sample std and z-score of volume (z-score NULL when the std is 0)."""
    return _mean_std_zscore(block, "volume", cfg)


def return_volatility(block: Block, cfg: FeatureConfig) -> Block:
    """``volatility_n``: rolling sample std of ``log_return`` (not annualised)."""
    return {f"volatility_{n}": rolling_mean_std(block["log_return"], n, _first(block))[1] for n in cfg.volatility_windows}


def regime_inputs(block: Block, cfg: FeatureConfig) -> Block:
    """``_vol`` and ``_trend``: rolling std and mean of ``log_return`` over the regime window."""
    trend, vol = rolling_mean_std(block["log_return"], cfg.regime_window, _first(block))
    return {"_vol": vol, "_trend": trend}


def regime_ranges(block: Block, cfg: FeatureConfig) -> Block:
    """The regime inputs with the low and high quantile of their last ``regime_window`` values.

    The quantiles interpolate linearly. The sorted window behind them takes one
    value in and one out per bar.
    """
    out = regime_inputs(block, cfg)
    for name in list(out):
        window = pd.Series(out[name]).rolling(cfg.regime_window)
        for end, q in zip(("low", "high"), cfg.regime_quantiles):
            out[f"{name}_{end}"] = window.quantile(q).to_numpy()
    return out


def _before(x: np.ndarray, k: int) -> np.ndarray:
    """The values ``k`` bars earlier."""
    return np.concatenate((np.full(min(k, len(x)), np.nan), x[: max(len(x) - k, 0)]))


def _flag(condition: np.ndarray) -> np.ndarray:
    return condition.astype("float64")


def _rounded(x: np.ndarray, digits: int) -> np.ndarray:
    """``x`` to ``digits`` significant decimal digits."""
    size = np.floor(np.log10(np.where((x == 0) | ~np.isfinite(x), 1.0, np.abs(x))))
    scale = 10.0 ** (digits - 1 - size)
    return np.rint(x * scale) / scale


def past_returns(block: Block, cfg: FeatureConfig) -> Block:
    """``return`` and ``log_return`` over one bar and over each horizon (missing unless both closes are positive)."""
    x = np.where(block["close"] > 0, block["close"], np.nan)
    logs, out = np.log(x), {}
    for h, end in ((1, ""), *((h, f"_{h}") for h in cfg.horizons)):
        out |= {f"return{end}": x / _before(x, h) - 1, f"log_return{end}": logs - _before(logs, h)}
    return out


def shapes(block: Block, cfg: FeatureConfig) -> Block:
    """The columns of :func:`candle_shape_columns`."""
    o, h, lo, c = (block[name] for name in ("open", "high", "low", "close"))
    spread = np.where(h == lo, np.nan, h - lo)
    body, upper, lower = np.abs(c - o), h - np.fmax(o, c), np.fmin(o, c) - lo
    return dict(zip(CANDLE_COLUMNS, (spread, body, upper, lower, body / spread, upper / spread, lower / spread, (c - lo) / spread)))


def all_return_stats(block: Block, cfg: FeatureConfig) -> Block:
    """:func:`return_stats` and :func:`return_moments` from the same sums."""
    x, out = block["return"], {}
    for n in cfg.rolling_windows:
        mean, std, skew, kurtosis = rolling_moments(x, n, _first(block))
        out |= {f"return_mean_{n}": mean, f"return_std_{n}": std, f"return_zscore_{n}": _zscore(x, mean, std)}
        out |= {f"return_skew_{n}": skew, f"return_kurt_{n}": kurtosis}
    return out


def ranges(block: Block, cfg: FeatureConfig) -> Block:
    """``atr``, ``parkinson_vol`` and, for strong breakouts, whether the ATR exceeds its mean (``_stronger``)."""
    high, low, prev, first = block["high"], block["low"], _before(block["close"], 1), _first(block)
    spread = np.fmax(high - low, np.fmax(np.abs(high - prev), np.abs(low - prev)))
    strong = rolling_mean_std(spread, cfg.strong_atr_window, first)[0]
    mean = rolling_mean_std(strong, cfg.strong_atr_mean_window, first)[0]
    term = np.log(np.where((high > 0) & (low > 0), high / low, np.nan)) ** 2 / (4.0 * math.log(2.0))
    return {
        "atr": rolling_mean_std(spread, cfg.atr_window, first)[0],
        "parkinson_vol": np.sqrt(rolling_mean_std(term, cfg.atr_window, first)[0]),
        "_stronger": _flag(_rounded(strong, 12) > _rounded(mean, 12)),
    }


def lags(block: Block, cfg: FeatureConfig) -> Block:
    return {f"{name}_lag_{k}": _before(block[name], k) for k in cfg.lag_windows for name in ("return", "log_return", "volume")}


def regimes(block: Block, cfg: FeatureConfig) -> Block:
    """The classes of :func:`regime` for volatility and trend."""
    found, out = regime_ranges(block, cfg), {}
    for name in ("_vol", "_trend"):
        value, low, high = (_rounded(found[name + end], 12) for end in ("", "_low", "_high"))
        out[f"{name[1:]}_regime"] = np.where(np.isnan(value + low + high), 1.0, np.where(value < low, 0.0, np.where(value > high, 2.0, 1.0)))
    return out


def price_action(block: Block, cfg: FeatureConfig) -> Block:
    """Gaps, swing levels, order blocks and breakouts, as :func:`add_price_action` and :func:`add_strong_breakout` define them."""
    o, h, lo, c = (block[name] for name in ("open", "high", "low", "close"))
    top, bottom = (_before(f(x, cfg.channel_window, _first(block)), 1) for f, x in ((rolling_max, h), (rolling_min, lo)))
    up, down, stronger = _flag(c > top), _flag(c < bottom), block["_stronger"]
    return {
        "bull_fvg": _flag((_before(lo, 2) > h) & (c > o)),
        "bear_fvg": _flag((_before(h, 2) < lo) & (c < o)),
        "swing_high": top,
        "swing_low": bottom,
        "in_bull_ob": _flag(c >= bottom),
        "in_bear_ob": _flag(c <= top),
        "donchian_high": top,
        "donchian_low": bottom,
        "breakout_up": up,
        "breakout_down": down,
        "strong_break_up": up * stronger,
        "strong_break_down": down * stronger,
    }


def trend(block: Block, cfg: FeatureConfig) -> Block:
    """``trend_dir`` as :func:`trend_direction` defines it."""
    fast, slow = _rounded(block["ema_fast"], 10), _rounded(block["ema_slow"], 10)
    return {"trend_dir": _flag(fast > slow) - _flag(fast < slow)}


def macro_correlations(series: Sequence[str]) -> Callable[[Block, FeatureConfig], Block]:
    """Rolling Pearson correlation of close with each ``<series>_close`` level, and its change since the bar before."""

    def part(block: Block, cfg: FeatureConfig) -> Block:
        out = {}
        for s in series:
            found = rolling_correlation(block["close"], block[f"{s}_close"], cfg.macro_window, _first(block))
            out |= {f"gold_{s}_cor": found, f"gold_{s}_cor_diff": found - _before(found, 1)}
        return out

    return part


#: Everything but the exponential averages and what the time alone gives. Later parts read what earlier ones found.
ALL_PARTS = (past_returns, shapes, price_stats, all_return_stats, volume_stats, return_volatility, ranges, lags, regimes, price_action)


def with_block_values(
    prepared: DataFrame,
    cfg: FeatureConfig,
    parts: Sequence[Callable[[Block, FeatureConfig], Block]],
    emas_of: DataFrame | None = None,
    columns: Sequence[str] | None = None,
    complete: Sequence[str] = (),
) -> DataFrame:
    """The prepared rows with the columns that ``parts`` compute from each block's arrays.

    All parts share one pass over a block, in Arrow tables: other columns go
    through untouched. NaN becomes NULL. With ``emas_of``, prepared rows with
    the closes, the exponential averages are found first (NULL on halo copies).
    ``columns`` names the found columns to return, by default all. Rows where
    one of ``complete`` is missing or infinite are dropped.
    """
    ship_package()
    read = [f.name for f in prepared.schema if isinstance(f.dataType, NUMBERS) and f.name != BLOCK]
    spans = (cfg.ema_fast_span, cfg.ema_slow_span, cfg.macd_signal_span)

    def found_in(block: Block) -> Block:
        """What the parts add to a block."""
        known = set(read)
        with np.errstate(all="ignore"):
            for part in parts:
                block = block | part(block, cfg)
        return {name: values for name, values in block.items() if name not in known}

    averages = [] if emas_of is None else EMA_COLUMNS
    names = list(columns) if columns is not None else list(found_in(dict.fromkeys([*read, *averages], np.empty(0))))

    def run(rows: pa.Table, start: pa.Table | None = None) -> pa.Table:
        rows = rows.sort_by(IDX)
        block = {c: rows[c].to_numpy().astype("float64") for c in read}
        if start is not None:
            core = rows[CORE].to_numpy().astype(bool)
            values = np.full((len(core), len(EMA_COLUMNS)), np.nan)
            if core.any():
                values[core] = _averages(block["close"][core], spans, np.array(start["start"][0].as_py(), "float64"))
            block |= dict(zip(EMA_COLUMNS, values.T))
        found = found_in(block)
        if complete:
            whole = np.ones(len(rows), bool)
            for name in complete:
                whole &= np.isfinite(found[name] if name in found else block[name])
            rows, found = rows.filter(pa.array(whole)), {name: found[name][whole] for name in names}
        arrays = [pa.array(np.ascontiguousarray(found[name]), from_pandas=True) for name in names]
        return pa.Table.from_arrays([*rows.columns, *arrays], names=[*rows.column_names, *names])

    schema = T.StructType([*prepared.schema.fields, *[T.StructField(c, T.DoubleType()) for c in names]])
    blocks = prepared.groupBy(cfg.key, BLOCK)
    if emas_of is None:
        return blocks.applyInArrow(lambda rows: run(rows), schema)
    starts = _block_starts(emas_of, cfg).groupBy(cfg.key, BLOCK)
    return blocks.cogroup(starts).applyInArrow(lambda rows, start: run(rows, start), schema)


def true_range(w) -> Column:
    """Largest of high-low, |high - previous close|, |low - previous close|, skipping NULL terms."""
    prev = F.lag("close", 1).over(w)
    return F.greatest(
        F.col("high") - F.col("low"), F.abs(F.col("high") - prev), F.abs(F.col("low") - prev)
    )


def add_true_range(df: DataFrame, cfg: FeatureConfig) -> DataFrame:
    return df.select("*", true_range(_w(cfg)).alias("true_range"))


def atr_column(cfg: FeatureConfig, window: int | None = None, name: str = "atr") -> Column:
    """Simple rolling mean of ``true_range``; not Wilder smoothing."""
    n = window or cfg.atr_window
    tr = F.col("true_range")
    return full_rows(F.avg(tr), tr, trailing(_w(cfg), n), n).alias(name)


def add_atr(df: DataFrame, cfg: FeatureConfig, window: int | None = None, name: str = "atr") -> DataFrame:
    """Add :func:`atr_column` (needs :func:`add_true_range`)."""
    return df.select("*", atr_column(cfg, window, name))


def parkinson_column(cfg: FeatureConfig) -> Column:
    """``sqrt(mean(ln(high/low)^2 / (4 ln 2)))`` over ``atr_window`` bars; a term needs positive high and low."""
    n = cfg.atr_window
    term = F.when((F.col("high") > 0) & (F.col("low") > 0), F.pow(F.log(F.col("high") / F.col("low")), 2) / F.lit(4.0 * math.log(2.0)))
    return F.sqrt(full_rows(F.avg(term), term, trailing(_w(cfg), n), n)).alias("parkinson_vol")


def add_parkinson(df: DataFrame, cfg: FeatureConfig) -> DataFrame:
    return df.select("*", parkinson_column(cfg))


def lag_columns(cfg: FeatureConfig) -> list[str]:
    return [c for k in cfg.lag_windows for c in (f"return_lag_{k}", f"log_return_lag_{k}", f"volume_lag_{k}")]


def lags_columns(cfg: FeatureConfig) -> list[Column]:
    """``return_lag_k``, ``log_return_lag_k``, ``volume_lag_k``: values ``k`` bars earlier."""
    w = _w(cfg)
    cols = []
    for k in cfg.lag_windows:
        cols += [
            F.lag("return", k).over(w).alias(f"return_lag_{k}"),
            F.lag("log_return", k).over(w).alias(f"log_return_lag_{k}"),
            F.lag("volume", k).over(w).alias(f"volume_lag_{k}"),
        ]
    return cols


def add_lags(df: DataFrame, cfg: FeatureConfig) -> DataFrame:
    return df.select("*", *lags_columns(cfg))


CALENDAR_COLUMNS = ["hour", "minute", "day_of_week", "is_weekend"]
SESSION_COLUMNS = ["session_asia", "session_europe", "session_us"]


def calendar_columns() -> list[Column]:
    """Hour, minute, weekday (Monday = 0) and weekend flag in UTC.

    Computed from the epoch offset, so the answer is UTC whatever the session
    time zone is.
    """
    secs = F.unix_seconds(F.col("timestamp"))
    hour = F.pmod(F.floor(secs / 3600), F.lit(24)).cast("int")
    minute = F.pmod(F.floor(secs / 60), F.lit(60)).cast("int")
    # 1970-01-01 was a Thursday (weekday 3 with Monday = 0).
    dow = F.pmod(F.floor(secs / 86400) + 3, F.lit(7)).cast("int")
    return [hour.alias("hour"), minute.alias("minute"), dow.alias("day_of_week"), flag(dow >= 5).alias("is_weekend")]


def session_columns() -> list[Column]:
    """Asian [0, 7), European [7, 15) and US [13, 21) sessions by UTC hour."""
    hour = F.pmod(F.floor(F.unix_seconds(F.col("timestamp")) / 3600), F.lit(24))
    return [
        flag((hour >= 0) & (hour < 7)).alias("session_asia"),
        flag((hour >= 7) & (hour < 15)).alias("session_europe"),
        flag((hour >= 13) & (hour < 21)).alias("session_us"),
    ]


def approximate_ranges(df: DataFrame, cfg: FeatureConfig, accuracy: int) -> DataFrame:
    """``_vol`` with its low and high rolling quantile by ``percentile_approx`` (needs :func:`regime_inputs`)."""
    n = cfg.regime_window
    fr = trailing(_w(cfg), n)
    both = full_rows(F.percentile_approx("_vol", list(cfg.regime_quantiles), accuracy), F.col("_vol"), fr, n)
    return df.withColumn("_both", both).select("*", F.col("_both")[0].alias("_vol_low"), F.col("_both")[1].alias("_vol_high")).drop("_both")


def regime(v: str) -> Column:
    """Class of ``v`` (``_vol`` or ``_trend``): 0 below its low quantile, 2 above its high one, else 1.

    A NULL anywhere gives class 1. Comparisons use values rounded to 12
    significant digits so ties are stable.
    """
    rv, low, high = (round_sig(F.col(c), 12) for c in (v, f"{v}_low", f"{v}_high"))
    return F.when(rv < low, F.lit(0)).when(rv > high, F.lit(2)).otherwise(F.lit(1)).cast("int").alias(f"{v[1:]}_regime")


def price_action_base_columns(cfg: FeatureConfig) -> list[Column]:
    """Fair value gap flags and the channel of the previous ``channel_window`` bars (window part)."""
    w = _w(cfg)
    n = cfg.channel_window
    fr = preceding(w, n)
    hi = F.when((F.count("high").over(fr) == n), F.max("high").over(fr))
    lo = F.when((F.count("low").over(fr) == n), F.min("low").over(fr))
    low2, high2 = F.lag("low", 2).over(w), F.lag("high", 2).over(w)
    return [
        flag((low2 > F.col("high")) & (F.col("close") > F.col("open"))).alias("bull_fvg"),
        flag((high2 < F.col("low")) & (F.col("close") < F.col("open"))).alias("bear_fvg"),
        hi.alias("_channel_high"),
        lo.alias("_channel_low"),
    ]


def price_action_columns() -> list[Column]:
    """Swing levels, order-block and breakout flags from the channel columns."""
    c = F.col("close")
    return [
        F.col("_channel_high").alias("swing_high"),
        F.col("_channel_low").alias("swing_low"),
        flag(c >= F.col("_channel_low")).alias("in_bull_ob"),
        flag(c <= F.col("_channel_high")).alias("in_bear_ob"),
        F.col("_channel_high").alias("donchian_high"),
        F.col("_channel_low").alias("donchian_low"),
        flag(c > F.col("_channel_high")).alias("breakout_up"),
        flag(c < F.col("_channel_low")).alias("breakout_down"),
    ]


def add_price_action(df: DataFrame, cfg: FeatureConfig) -> DataFrame:
    """Fair value gaps, order blocks and the Donchian channel with breakout flags.

    ``bull_fvg``: the low two bars earlier is above this high and the candle
    rises; ``bear_fvg``: the high two bars earlier is below this low and the
    candle falls (a gap down with a rising candle is 'bull'). The swing levels
    and the Donchian channel are the max high and min low of the previous
    ``channel_window`` bars, NULL unless all exist.
    """
    base = df.select("*", *price_action_base_columns(cfg))
    return base.select("*", *price_action_columns()).drop("_channel_high", "_channel_low")


def strong_atr_mean_column(cfg: FeatureConfig) -> Column:
    """``_atr_avg``: rolling mean of ``_atr_strong`` over ``strong_atr_mean_window`` bars."""
    m = cfg.strong_atr_mean_window
    a = F.col("_atr_strong")
    return full_rows(F.avg(a), a, trailing(_w(cfg), m), m).alias("_atr_avg")


def strong_breakout_columns() -> list[Column]:
    """Breakout flags kept only while the ATR exceeds its rolling mean (12 significant digits)."""
    stronger = round_sig(F.col("_atr_strong"), 12) > round_sig(F.col("_atr_avg"), 12)
    return [
        flag((F.col("breakout_up") == 1) & stronger).alias("strong_break_up"),
        flag((F.col("breakout_down") == 1) & stronger).alias("strong_break_down"),
    ]


def add_strong_breakout(df: DataFrame, cfg: FeatureConfig) -> DataFrame:
    """Breakouts while the ``strong_atr_window`` ATR exceeds its own rolling mean.

    Needs ``_atr_strong`` (ATR over the fixed 14-bar window) and the breakout flags.
    """
    t = df.select("*", strong_atr_mean_column(cfg))
    return t.select("*", *strong_breakout_columns()).drop("_atr_avg")


# ---------------------------------------------------------------------------
# Exponential moving averages


EMA_COLUMNS = ["ema_fast", "ema_slow", "macd", "macd_signal", "macd_hist"]


def _ema(x: np.ndarray, span: int, start: float) -> np.ndarray:
    """``y = (1-a) y_prev + a x`` with ``a = 2 / (span + 1)``, from ``start`` on; the first value itself where that is NaN."""
    return pd.Series(np.concatenate(([start], x))).ewm(span=span, adjust=False, ignore_na=True).mean().to_numpy()[1:]


def _averages(x: np.ndarray, spans: Sequence[int], start: np.ndarray) -> np.ndarray:
    """A row of ``EMA_COLUMNS`` per price; ``start`` has the fast and slow average and the signal before the first."""
    fast, slow = _ema(x, spans[0], start[0]), _ema(x, spans[1], start[1])
    signal = _ema(fast - slow, spans[2], start[2])
    return np.column_stack([fast, slow, fast - slow, signal, fast - slow - signal])


#: Places in ``EMA_COLUMNS`` of the averages that the next bar goes on from.
EMA_STATE = [0, 1, 3]


def _block_starts(prepared: DataFrame, cfg: FeatureConfig) -> DataFrame:
    """Per block, the averages of the bar before it (NaN before the first price): ``start``.

    Each block sends where it ends when it starts anew, from zero, and from each
    unit vector without prices; only these few numbers are read in order.
    """
    key = cfg.key
    spans = (cfg.ema_fast_span, cfg.ema_slow_span, cfg.macd_signal_span)
    keys = T.StructType([T.StructField(key, prepared.schema[key].dataType), T.StructField(BLOCK, T.LongType())])

    def ends(rows: pd.DataFrame) -> pd.DataFrame:
        x = rows.sort_values(IDX)["close"].to_numpy("float64")
        runs = [(x, np.full(3, np.nan)), (x, np.zeros(3)), *((x * 0, unit) for unit in np.eye(3))]
        found = np.concatenate([_averages(prices, spans, start)[-1, EMA_STATE] for prices, start in runs])
        return rows[[key, BLOCK]].head(1).assign(ends=[found])

    def starts(rows: pd.DataFrame) -> pd.DataFrame:
        rows, state, out = rows.sort_values(BLOCK), np.full(3, np.nan), []
        for found in rows["ends"]:
            out.append(state)
            anew, from_zero, *units = np.reshape(found, (5, 3))
            state = anew if np.isnan(state).any() else from_zero + state @ np.array(units)
        return rows[[key, BLOCK]].assign(start=out)

    numbers = T.ArrayType(T.DoubleType())
    blocks = prepared.filter(CORE).select(key, BLOCK, IDX, "close").groupBy(key, BLOCK).applyInPandas(ends, T.StructType(keys.fields + [T.StructField("ends", numbers)]))
    return blocks.groupBy(key).applyInPandas(starts, T.StructType(keys.fields + [T.StructField("start", numbers)]))


def trend_direction(fast: Column, slow: Column) -> Column:
    """1, -1 or 0 as the fast average is above, below or equal to the slow one (10 significant digits)."""
    f, s = round_sig(fast, 10), round_sig(slow, 10)
    return F.when(f > s, F.lit(1)).when(f < s, F.lit(-1)).otherwise(F.lit(0)).cast("int")


# ---------------------------------------------------------------------------
# Macro correlations


MACRO_SERIES = ("dxy", "vix", "us10y", "spx")


def macro_correlation_columns(series: Sequence[str] = MACRO_SERIES) -> list[str]:
    return [c for s in series for c in (f"gold_{s}_cor", f"gold_{s}_cor_diff")]


# ---------------------------------------------------------------------------
# The full table


def feature_columns(cfg: FeatureConfig = FeatureConfig()) -> list[str]:
    """The model features in table order: OHLCV, then the 215 derived features at defaults."""
    cols = ["open", "high", "low", "close", "volume", "return", "log_return"]
    cols += horizon_return_columns(cfg)
    cols += CANDLE_COLUMNS
    cols += rolling_price_columns(cfg)
    for n in cfg.rolling_windows:
        cols += [f"return_mean_{n}", f"return_std_{n}", f"return_zscore_{n}", f"return_skew_{n}", f"return_kurt_{n}"]
        cols += [f"volume_mean_{n}", f"volume_std_{n}", f"volume_zscore_{n}"]
    cols += [f"volatility_{n}" for n in cfg.volatility_windows]
    cols += ["atr", "parkinson_vol"]
    cols += lag_columns(cfg)
    cols += CALENDAR_COLUMNS + SESSION_COLUMNS
    cols += ["vol_regime", "trend_regime"]
    cols += EMA_COLUMNS
    cols += ["trend_dir", "bull_fvg", "bear_fvg", "swing_high", "swing_low", "in_bull_ob", "in_bear_ob"]
    cols += ["donchian_high", "donchian_low", "breakout_up", "breakout_down", "strong_break_up", "strong_break_down"]
    return cols


def macro_columns(series: Sequence[str] = MACRO_SERIES) -> list[str]:
    """The features that macro levels add: the levels, then the correlations with them."""
    return [f"{s}_close" for s in series] + macro_correlation_columns(series)


#: Features that are whole numbers.
FLAGS = {*CALENDAR_COLUMNS, *SESSION_COLUMNS, "vol_regime", "trend_regime", "trend_dir", "bull_fvg", "bear_fvg", "in_bull_ob", "in_bear_ob"}
FLAGS |= {"breakout_up", "breakout_down", "strong_break_up", "strong_break_down"}


def wide_features(
    bars: DataFrame,
    cfg: FeatureConfig = FeatureConfig(),
    with_emas: bool = True,
    macro: Sequence[str] = (),
    columns: Sequence[str] | None = None,
    only_complete: bool = False,
) -> DataFrame:
    """Every feature as a column, one row per bar.

    ``macro`` names series whose levels are attached to the bars; they and their
    correlations with the close (:func:`macro_columns`) follow the others.

    Output: ``symbol, timestamp`` and :func:`feature_columns` in order, or only
    ``columns``, which may name columns of ``bars`` too. With ``only_complete``
    bars that lack any feature are dropped, whichever columns are returned.

    The features of a block come from one pass over its arrays. Only bars are
    shuffled, and features that nobody asked for never leave the pass.
    """
    features = [c for c in feature_columns(cfg) if with_emas or c not in EMA_COLUMNS + ["trend_dir"]] + (macro_columns(macro) if macro else [])
    asked = features if columns is None else list(columns)
    given = ["open", "high", "low", "close", "volume", *[f"{s}_close" for s in macro]]
    carried = [c for c in asked if c in bars.columns and c not in given]
    p = prepare(bars.select(cfg.key, "timestamp", *given, *carried), cfg)
    by_time = CALENDAR_COLUMNS + SESSION_COLUMNS
    parts = [*ALL_PARTS, *([trend] if with_emas else []), *([macro_correlations(macro)] if macro else [])]
    f = with_block_values(
        p,
        cfg,
        parts,
        emas_of=p if with_emas else None,
        columns=[c for c in asked if c not in [*given, *carried, *by_time]],
        complete=[c for c in features if c not in by_time] if only_complete else (),
    )
    f = core_rows(f).select("*", *[c for c, name in zip([*calendar_columns(), *session_columns()], by_time) if name in asked])
    kinds = {c: "int" for c in FLAGS} | {f"volume_lag_{k}": "long" for k in cfg.lag_windows}
    return f.select(cfg.key, "timestamp", *[F.col(c).cast(kinds[c]).alias(c) if c in kinds else F.col(c) for c in asked])


def to_long(wide: DataFrame, columns: Sequence[str], key: str = "symbol") -> DataFrame:
    """One row per bar and feature: ``symbol, timestamp, feature, position, value``."""
    parts = []
    for i, c in enumerate(columns, start=1):
        parts.append(f"'{c}', {i}, CAST(`{c}` AS DOUBLE)")
    gen = f"stack({len(columns)}, {', '.join(parts)}) AS (feature, position, value)"
    return wide.select(key, "timestamp", F.expr(gen)).select(
        key, "timestamp", "feature", F.col("position").cast("int").alias("position"), "value"
    )


def build_features(bars: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """The long feature table of bars complete in every feature (one row per bar and feature)."""
    cols = feature_columns(cfg)
    return to_long(kept_wide_features(bars, cfg), cols, cfg.key)


def kept_wide_features(bars: DataFrame, cfg: FeatureConfig = FeatureConfig(), macro: Sequence[str] = (), columns: Sequence[str] | None = None) -> DataFrame:
    """The wide feature table, or its ``columns``, restricted to bars complete in every feature."""
    return wide_features(bars, cfg, macro=macro, columns=columns, only_complete=True)


# ---------------------------------------------------------------------------
# Single-group entry points (each runs only the windows it needs)


def _single(bars: DataFrame, cfg: FeatureConfig, steps: Sequence[Callable[[DataFrame, FeatureConfig], DataFrame]], out: Sequence[str | Column], before: int | None = None) -> DataFrame:
    p = prepare(bars.select(cfg.key, "timestamp", "open", "high", "low", "close", "volume"), cfg, before=before)
    for step in steps:
        p = step(p, cfg)
    return core_rows(p).select(cfg.key, "timestamp", *out)


def _rolling(part: Callable[[Block, FeatureConfig], Block]) -> Callable[[DataFrame, FeatureConfig], DataFrame]:
    return lambda df, cfg: with_block_values(df, cfg, [part])


def returns(bars: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    return _single(bars, cfg, [add_returns], ["return", "log_return"], before=1)


def horizon_returns(bars: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    return _single(bars, cfg, [add_horizon_returns], horizon_return_columns(cfg), before=max(cfg.horizons))


def candle_shape(bars: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    return bars.select(cfg.key, "timestamp", *candle_shape_columns())


def rolling_price_stats(bars: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    return _single(bars, cfg, [_rolling(price_stats)], rolling_price_columns(cfg), before=max(cfg.rolling_windows))


def rolling_return_stats(bars: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    out = [c for n in cfg.rolling_windows for c in (f"return_mean_{n}", f"return_std_{n}", f"return_zscore_{n}")]
    return _single(bars, cfg, [add_returns, _rolling(return_stats)], out, before=max(cfg.rolling_windows) + 1)


def rolling_return_moments(bars: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    out = [c for n in cfg.rolling_windows for c in (f"return_skew_{n}", f"return_kurt_{n}")]
    return _single(bars, cfg, [add_returns, _rolling(return_moments)], out, before=max(cfg.rolling_windows) + 1)


def rolling_volume_stats(bars: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    out = [c for n in cfg.rolling_windows for c in (f"volume_mean_{n}", f"volume_std_{n}", f"volume_zscore_{n}")]
    return _single(bars, cfg, [_rolling(volume_stats)], out, before=max(cfg.rolling_windows))


def realized_volatility(bars: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    out = [f"volatility_{n}" for n in cfg.volatility_windows]
    return _single(bars, cfg, [add_returns, _rolling(return_volatility)], out, before=max(cfg.volatility_windows) + 1)


def average_true_range(bars: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    return _single(bars, cfg, [add_true_range, add_atr], ["true_range", "atr"], before=cfg.atr_window)


def parkinson_volatility(bars: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    return _single(bars, cfg, [add_parkinson], ["parkinson_vol"], before=cfg.atr_window)


def lag_features(bars: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Long form: one row per bar and lag ``k``: ``return_lag, log_return_lag, volume_lag``."""
    wide = _single(bars, cfg, [add_returns, add_lags], lag_columns(cfg), before=max(cfg.lag_windows) + 1)
    parts = ", ".join(
        f"{k}, `return_lag_{k}`, `log_return_lag_{k}`, `volume_lag_{k}`" for k in cfg.lag_windows
    )
    gen = f"stack({len(cfg.lag_windows)}, {parts}) AS (lag, return_lag, log_return_lag, volume_lag)"
    return wide.select(cfg.key, "timestamp", F.expr(gen)).select(
        cfg.key,
        "timestamp",
        F.col("lag").cast("int").alias("lag"),
        "return_lag",
        "log_return_lag",
        F.col("volume_lag").cast("long").alias("volume_lag"),
    )


def calendar_features(bars: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    return bars.select(cfg.key, "timestamp", *calendar_columns())


def session_flags(bars: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    return bars.select(cfg.key, "timestamp", *session_columns())


def _regime(bars: DataFrame, cfg: FeatureConfig, value: str) -> DataFrame:
    return _single(bars, cfg, [add_returns, _rolling(regime_ranges)], [regime(value)], before=2 * cfg.regime_window - 1)


def volatility_regime(bars: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    return _regime(bars, cfg, "_vol")


def trend_regime(bars: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    return _regime(bars, cfg, "_trend")


def approx_volatility_regime(bars: DataFrame, cfg: FeatureConfig = FeatureConfig(), accuracy: int = 10_000) -> DataFrame:
    """``vol_regime`` with ``percentile_approx`` quantiles (rank error well under one position of 100)."""
    steps = [add_returns, _rolling(regime_inputs), lambda df, c: approximate_ranges(df, c, accuracy)]
    return _single(bars, cfg, steps, [regime("_vol")], before=2 * cfg.regime_window - 1)


def _with_emas(bars: DataFrame, cfg: FeatureConfig) -> DataFrame:
    p = prepare(bars.select(cfg.key, "timestamp", "close"), cfg, before=0)
    return core_rows(with_block_values(p, cfg, [], emas_of=p))


def ema(bars: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    return _with_emas(bars, cfg).select(cfg.key, "timestamp", "ema_fast", "ema_slow")


def macd(bars: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    return _with_emas(bars, cfg).select(cfg.key, "timestamp", "macd", "macd_signal", "macd_hist")


def trend_dir(bars: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    return _with_emas(bars, cfg).select(cfg.key, "timestamp", trend_direction(F.col("ema_fast"), F.col("ema_slow")).alias("trend_dir"))


def fair_value_gaps(bars: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    return _single(bars, cfg, [add_price_action], ["bull_fvg", "bear_fvg"], before=cfg.channel_window)


def order_blocks(bars: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    return _single(bars, cfg, [add_price_action], ["swing_high", "swing_low", "in_bull_ob", "in_bear_ob"], before=cfg.channel_window)


def donchian_breakout(bars: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    return _single(
        bars, cfg, [add_price_action], ["donchian_high", "donchian_low", "breakout_up", "breakout_down"], before=cfg.channel_window
    )


def strong_breakout(bars: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    def strong_atr(df: DataFrame, c: FeatureConfig) -> DataFrame:
        return add_atr(df, c, window=c.strong_atr_window, name="_atr_strong")

    steps = [add_true_range, strong_atr, add_price_action, add_strong_breakout]
    before = max(cfg.strong_atr_window + cfg.strong_atr_mean_window, cfg.channel_window)
    return _single(bars, cfg, steps, ["strong_break_up", "strong_break_down"], before=before)


SESSIONS = ("asia", "europe", "us")


def session_return_stats(bars: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Per symbol and trading session: bars with a return, their mean and sample std.

    A sanity check of the session flags: sessions overlap (Europe and US share
    13:00-15:00 UTC), so a bar counts in every session it falls in. Returns
    are those of :func:`returns`; bars without one are not counted. The
    aggregation combines map-side, so a hot symbol adds no skewed shuffle.
    """
    r = returns(bars, cfg).select(cfg.key, "timestamp", "return", *session_columns())
    parts = ", ".join(f"'{s}', session_{s}" for s in SESSIONS)
    flagged = r.select(cfg.key, "return", F.expr(f"stack({len(SESSIONS)}, {parts}) AS (session, in_session)"))
    return (
        flagged.filter((F.col("in_session") == 1) & F.col("return").isNotNull())
        .groupBy(cfg.key, "session")
        .agg(
            F.count(F.lit(1)).alias("bars"),
            F.avg("return").alias("mean_return"),
            F.stddev_samp("return").alias("std_return"),
        )
    )


def macro_correlation(attached: DataFrame, cfg: FeatureConfig = FeatureConfig(), series: Sequence[str] = MACRO_SERIES) -> DataFrame:
    """Rolling correlation of close with each macro level attached to the bars (see ``attach_macro``)."""
    cols = [f"{s}_close" for s in series]
    p = prepare(attached.select(cfg.key, "timestamp", "close", *cols), cfg, before=cfg.macro_window + 1)
    f = with_block_values(p, cfg, [macro_correlations(series)])
    return core_rows(f).select(cfg.key, "timestamp", *macro_correlation_columns(series))
