"""Labels and sample weights from forward returns.

``future_return`` and ``future_log_return`` look ``horizon`` rows ahead in the
rows they are given (after incomplete feature rows are dropped, a horizon can
span dropped bars or a weekend). They are targets: they never enter a feature
vector.

Looking ahead uses the same blocked layout as the features, with a halo of
the following rows, so a long series is never ordered in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.functions.windows import (
    DEFAULT_BLOCK_ROWS,
    IDX,
    blocked,
    core_rows,
    join_small,
    series_window,
    trailing,
    with_row_index,
)


@dataclass(frozen=True)
class LabelConfig:
    """Labelling parameters.

    The defaults are those of the research run: horizon 3 and threshold 0.0,
    so label 0 means an unchanged close. The trend veto and macro weight are
    off by default: in the research run the final label is not vetoed and the
    macro column is never present.
    """

    horizon: int = 3
    threshold: float = 0.0
    use_context: bool = True
    fvg_boost: float = 1.4
    breakout_boost: float = 1.8
    trend_min_strength: float = 1.0
    trend_window: int = 5
    trend_min_rows: int = 3
    apply_trend_veto: bool = False
    macro_column: str | None = None
    macro_min_corr: float = -0.5
    macro_factor: float = 0.6
    block_rows: int = DEFAULT_BLOCK_ROWS
    key: str = "symbol"


def direction_label(future_return: Column, threshold: float) -> Column:
    """1 above ``threshold``, -1 below ``-threshold``, else 0 (both strict); NULL stays NULL."""
    return (
        F.when(future_return.isNull(), F.lit(None))
        .when(future_return > F.lit(threshold), F.lit(1))
        .when(future_return < F.lit(-threshold), F.lit(-1))
        .otherwise(F.lit(0))
        .cast("int")
    )


def context_weight(cfg: LabelConfig) -> Column:
    """1, times ``fvg_boost`` when a gap precedes a move its way, times ``breakout_boost`` likewise.

    A bull gap (or an upside breakout) followed by a positive future return,
    or a bear gap (downside breakout) by a negative one; compared with 0,
    not the threshold. A NULL future return gives weight 1.
    """
    fr = F.col("future_return")
    fvg = ((F.col("bull_fvg") == 1) & (fr > 0)) | ((F.col("bear_fvg") == 1) & (fr < 0))
    brk = ((F.col("breakout_up") == 1) & (fr > 0)) | ((F.col("breakout_down") == 1) & (fr < 0))
    return (
        F.lit(1.0)
        * F.when(F.coalesce(fvg, F.lit(False)), F.lit(cfg.fvg_boost)).otherwise(F.lit(1.0))
        * F.when(F.coalesce(brk, F.lit(False)), F.lit(cfg.breakout_boost)).otherwise(F.lit(1.0))
    )


def with_forward_returns(rows: DataFrame, cfg: LabelConfig, before: int = 0) -> DataFrame:
    """Add ``future_return`` and ``future_log_return`` from the close ``horizon`` rows later.

    Returns the frame still blocked (``_block``, ``_core``, ``_idx``) so callers
    can add more window columns before :func:`core_rows`.
    """
    numbered = with_row_index(rows, [cfg.key], ["timestamp"])
    p = blocked(numbered, before=before, after=cfg.horizon, block_rows=cfg.block_rows, keys=[cfg.key])
    w = series_window(cfg.key)
    nxt = F.lead("close", cfg.horizon).over(w)
    ok = (F.col("close") > 0) & (nxt > 0)
    return p.select(
        "*",
        F.when(ok, nxt / F.col("close") - 1).alias("future_return"),
        F.when(ok, F.log(nxt) - F.log(F.col("close"))).alias("future_log_return"),
    )


def forward_returns(rows: DataFrame, cfg: LabelConfig = LabelConfig()) -> DataFrame:
    """``symbol, timestamp, future_return, future_log_return``; NULL on the last ``horizon`` rows."""
    return core_rows(with_forward_returns(rows, cfg)).select(cfg.key, "timestamp", "future_return", "future_log_return")


def direction_labels(rows: DataFrame, cfg: LabelConfig) -> DataFrame:
    """``symbol, timestamp, future_return, label`` over the given rows."""
    f = core_rows(with_forward_returns(rows, cfg))
    return f.select(cfg.key, "timestamp", "future_return", direction_label(F.col("future_return"), cfg.threshold).alias("label"))


def context_weights(kept: DataFrame, cfg: LabelConfig) -> DataFrame:
    """``symbol, timestamp, sample_weight`` over kept feature rows."""
    f = core_rows(with_forward_returns(kept, cfg))
    return f.select(cfg.key, "timestamp", context_weight(cfg).alias("sample_weight"))


def trend_strength(cfg: LabelConfig) -> Column:
    """Mean of ``trend_dir`` over the current and previous rows, defined with at least ``trend_min_rows``."""
    fr = trailing(series_window(cfg.key), cfg.trend_window)
    return F.when(F.count("trend_dir").over(fr) >= cfg.trend_min_rows, F.avg("trend_dir").over(fr))


def vetoed(label: Column, strength: Column, cfg: LabelConfig) -> Column:
    """A label against a weak trend becomes 0: 1 needs strength >= min, -1 needs <= -min."""
    strong_bull = F.coalesce(strength >= F.lit(cfg.trend_min_strength), F.lit(False))
    strong_bear = F.coalesce(strength <= F.lit(-cfg.trend_min_strength), F.lit(False))
    return (
        F.when((label == 1) & ~strong_bull, F.lit(0))
        .when((label == -1) & ~strong_bear, F.lit(0))
        .otherwise(label)
        .cast("int")
    )


def trend_veto(kept: DataFrame, cfg: LabelConfig) -> DataFrame:
    """``symbol, timestamp, label, trend_strength, vetoed_label`` over kept feature rows."""
    f = with_forward_returns(kept, cfg, before=cfg.trend_window - 1)
    f = f.select("*", direction_label(F.col("future_return"), cfg.threshold).alias("label"), trend_strength(cfg).alias("trend_strength"))
    f = f.select("*", vetoed(F.col("label"), F.col("trend_strength"), cfg).alias("vetoed_label"))
    return core_rows(f).select(cfg.key, "timestamp", "label", "trend_strength", "vetoed_label")


def macro_weight(weights: DataFrame, vetoes: DataFrame, correlation: DataFrame, cfg: LabelConfig, column: str = "gold_dxy_cor") -> DataFrame:
    """Weight times ``macro_factor`` on directional rows unless the correlation is below ``macro_min_corr``.

    A NULL correlation counts as not below, so it reduces the weight.
    """
    k = [cfg.key, "timestamp"]
    j = weights.join(vetoes.select(*k, "vetoed_label"), on=k, how="left").join(
        correlation.select(*k, column), on=k, how="left"
    )
    below = F.coalesce(F.col(column) < F.lit(cfg.macro_min_corr), F.lit(False))
    reduce = (F.col("vetoed_label") != 0) & ~below
    return j.select(
        *k,
        F.when(F.coalesce(reduce, F.lit(False)), F.col("sample_weight") * F.lit(cfg.macro_factor))
        .otherwise(F.col("sample_weight"))
        .alias("sample_weight"),
    )


TARGET_COLUMNS = ["future_return", "future_log_return", "label", "sample_weight"]


def label_rows(kept: DataFrame, cfg: LabelConfig = LabelConfig()) -> DataFrame:
    """Kept feature rows with their :func:`label_targets`."""
    return kept.join(label_targets(kept, cfg), [cfg.key, "timestamp"])


def target_inputs(cfg: LabelConfig = LabelConfig()) -> list[str]:
    """Features that targets and weights depend on."""
    needed = ["close", "bull_fvg", "bear_fvg", "breakout_up", "breakout_down"]
    if cfg.use_context and cfg.apply_trend_veto:
        needed.append("trend_dir")
    if cfg.use_context and cfg.macro_column:
        needed.append(cfg.macro_column)
    return needed


def label_targets(kept: DataFrame, cfg: LabelConfig = LabelConfig(), columns: Sequence[str] = ()) -> DataFrame:
    """``symbol, timestamp, row_index``, targets and weight of kept feature rows, and those of their ``columns``.

    The last ``horizon`` rows of each symbol, which have no future close, are
    dropped. ``row_index`` numbers the remaining rows from 0 in time order (the
    dropped rows are the last ones, so the numbering is unchanged by the drop).
    Only the few columns that targets depend on are read.
    """
    k = [cfg.key, "timestamp"]
    narrow = kept.select(*k, *[c for c in dict.fromkeys([*target_inputs(cfg), *columns]) if c in kept.columns])
    return _targets(narrow, cfg).select(*k, *columns, F.col(IDX).alias("row_index"), *TARGET_COLUMNS)


def _targets(kept: DataFrame, cfg: LabelConfig) -> DataFrame:
    before = cfg.trend_window - 1 if cfg.apply_trend_veto else 0
    f = with_forward_returns(kept, cfg, before=before)
    label = direction_label(F.col("future_return"), cfg.threshold)
    weight = context_weight(cfg) if cfg.use_context else F.lit(1.0)
    f = f.select("*", label.alias("label"), weight.alias("sample_weight"))
    if cfg.use_context and cfg.apply_trend_veto:
        f = f.withColumn("label", vetoed(F.col("label"), trend_strength(cfg), cfg))
    if cfg.use_context and cfg.macro_column:
        below = F.coalesce(F.col(cfg.macro_column) < F.lit(cfg.macro_min_corr), F.lit(False))
        f = f.withColumn(
            "sample_weight",
            F.when((F.col("label") != 0) & ~below, F.col("sample_weight") * F.lit(cfg.macro_factor)).otherwise(
                F.col("sample_weight")
            ),
        )
    return core_rows(f).filter(F.col("future_return").isNotNull())


def label_distribution(labelled: DataFrame, key: str = "symbol") -> DataFrame:
    """Share of each label per symbol: ``count``, ``total`` and ``percent`` (rounded half-even to 4 places, times 100)."""
    counts = labelled.groupBy(key, "label").agg(F.count(F.lit(1)).alias("count"))
    totals = labelled.groupBy(key).agg(F.count(F.lit(1)).alias("total"))
    return counts.join(totals, on=key, how="inner").select(
        key,
        "label",
        "count",
        "total",
        (F.bround(F.col("count") / F.col("total"), 4) * 100).alias("percent"),
    )


def row_index(labelled: DataFrame, key: str = "symbol") -> DataFrame:
    """``symbol, timestamp, row_index, n_rows`` of labelled rows."""
    n = labelled.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    return join_small(labelled.select(key, "timestamp", "row_index"), n, [key])


def compare_settings(rows: DataFrame, horizons: Sequence[int], thresholds: Sequence[float], cost: float, cfg: LabelConfig = LabelConfig()) -> DataFrame:
    """Label shares for every pair of a horizon and a threshold, and how often the move exceeds ``cost``.

    All horizons look ahead in one layout of the rows. A row without a close
    that far ahead does not count for that horizon.
    """
    numbered = with_row_index(rows.select(cfg.key, "timestamp", "close"), [cfg.key], ["timestamp"])
    p = blocked(numbered, after=max(horizons), block_rows=cfg.block_rows, keys=[cfg.key])

    def move(horizon: int) -> Column:
        later = F.lead("close", horizon).over(series_window(cfg.key))
        return F.when((F.col("close") > 0) & (later > 0), later / F.col("close") - 1).alias(f"_move_{horizon}")

    moves = core_rows(p.select("*", *[move(h) for h in horizons]))
    each = F.explode(F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"_move_{h}").alias("move")) for h in horizons]))
    long = moves.select(cfg.key, each.alias("_m")).select(cfg.key, "_m.*").where(F.col("move").isNotNull())
    labels = [F.struct(F.lit(float(t)).alias("threshold"), direction_label(F.col("move"), t).alias("label")) for t in thresholds]
    settings = long.select(cfg.key, "horizon", "move", F.explode(F.array(*labels)).alias("_l")).select(cfg.key, "horizon", "move", "_l.*")
    shares = [(F.count_if(F.col("label") == v) / F.count(F.lit(1))).alias(f"{name}_share") for v, name in ((-1, "down"), (0, "flat"), (1, "up"))]
    return settings.groupBy(cfg.key, "horizon", "threshold").agg(
        F.count(F.lit(1)).alias("rows"), *shares, (F.count_if(F.abs("move") > cost) / F.count(F.lit(1))).alias("covered_share")
    )
