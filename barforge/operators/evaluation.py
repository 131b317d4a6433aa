"""Scoring of fold predictions: classification metrics and trading returns.

The input is a prediction table with one row per symbol, model, strategy,
fold and test row: ``row_index, timestamp, y_true, y_pred, future_return``.
The "backtest" is column arithmetic on that table: the predicted label is the
position, costs are charged on position changes, equity compounds net returns.

Running quantities (previous position, equity, running peak) are computed
within row-index buckets and carried across buckets through small
per-bucket tables, so a long group never sits whole in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.functions.columns import div
from barforge.functions.windows import (
    IDX,
    WEEK_MICROS,
    blocked,
    carry_first,
    carry_last,
    core_rows,
    index_bucket,
    join_small,
    running_product,
    series_window,
    time_bucket,
    with_row_index,
)
from barforge.operators.splits import test_rows

GROUP = ["symbol", "model", "strategy", "fold"]
CURVE = ["symbol", "model", "strategy"]


@dataclass(frozen=True)
class EvalConfig:
    """Costs and annualisation: 2 basis points per unit of position change, 5-minute bars."""

    cost_bps: float = 2.0
    periods_per_year: int = 252 * 288
    top_k: int = 2
    bucket_rows: int = 100_000


RULE_MODELS = ("momentum", "trend", "breakout")
#: Features that the rules read.
RULE_INPUTS = ("return", "trend_dir", "breakout_up", "breakout_down")


def rule_positions() -> Column:
    """What each rule predicts for a feature row: an array of ``model`` and ``y_pred``."""
    return F.array(
        F.struct(F.lit("momentum").alias("model"), F.signum(F.col("return")).cast("int").alias("y_pred")),
        F.struct(F.lit("trend").alias("model"), F.col("trend_dir").cast("int").alias("y_pred")),
        F.struct(F.lit("breakout").alias("model"), (F.col("breakout_up") - F.col("breakout_down")).cast("int").alias("y_pred")),
    )


def rule_predictions(labelled: DataFrame, folds: DataFrame, key: str = "symbol") -> DataFrame:
    """Stand-in predictions of three fixed rules on every fold's test rows.

    ``momentum`` = sign of the last return, ``trend`` = ``trend_dir``,
    ``breakout`` = ``breakout_up - breakout_down``.
    """
    rows = test_rows(
        labelled.select(key, "row_index", "timestamp", "label", "future_return", *RULE_INPUTS),
        folds,
        key,
    )
    return rows.select(
        key,
        "strategy",
        "fold",
        "row_index",
        "timestamp",
        F.col("label").cast("int").alias("y_true"),
        "future_return",
        F.explode(rule_positions()).alias("_p"),
    ).select(
        key,
        F.col("_p.model").alias("model"),
        "strategy",
        "fold",
        "row_index",
        "timestamp",
        "y_true",
        F.col("_p.y_pred").alias("y_pred"),
        "future_return",
    )


def classification_metrics(preds: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """Accuracy and macro precision, recall and F1 per group.

    Classes are those seen in truth or prediction of the group; an undefined
    ratio counts as 0. Built from confusion counts: one aggregate to cells,
    one to per-class totals, one to the group.
    """
    g = list(group)
    cells = preds.groupBy(*g, "y_true", "y_pred").agg(F.count(F.lit(1)).alias("_n"))
    roles = cells.select(
        *g,
        F.explode(
            F.array(
                F.struct(
                    F.col("y_true").alias("c"),
                    F.col("_n").alias("t"),
                    F.lit(0).cast("long").alias("p"),
                    F.when(F.col("y_true") == F.col("y_pred"), F.col("_n")).otherwise(0).cast("long").alias("tp"),
                ),
                F.struct(
                    F.col("y_pred").alias("c"),
                    F.lit(0).cast("long").alias("t"),
                    F.col("_n").alias("p"),
                    F.lit(0).cast("long").alias("tp"),
                ),
            )
        ).alias("_r"),
    )
    per_class = roles.groupBy(*g, F.col("_r.c").alias("c")).agg(
        F.sum("_r.t").alias("t"), F.sum("_r.p").alias("p"), F.sum("_r.tp").alias("tp")
    )
    prec = F.coalesce(div(F.col("tp").cast("double"), F.col("p").cast("double")), F.lit(0.0))
    rec = F.coalesce(div(F.col("tp").cast("double"), F.col("t").cast("double")), F.lit(0.0))
    scored = per_class.select(*g, "t", "tp", prec.alias("_prec"), rec.alias("_rec"))
    f1 = F.coalesce(div(2 * F.col("_prec") * F.col("_rec"), F.col("_prec") + F.col("_rec")), F.lit(0.0))
    return scored.select("*", f1.alias("_f1")).groupBy(*g).agg(
        (F.sum("tp") / F.sum("t")).alias("accuracy"),
        F.avg("_prec").alias("precision_macro"),
        F.avg("_rec").alias("recall_macro"),
        F.avg("_f1").alias("f1_macro"),
    )


def net_returns(
    preds: DataFrame,
    cfg: EvalConfig = EvalConfig(),
    group: Sequence[str] = GROUP,
    order: str = "row_index",
    bucket=None,
) -> DataFrame:
    """Add ``position`` (= ``y_pred``) and ``net_return`` per group in ``order``.

    ``net_return = future_return * position - |position - previous| * cost_bps / 10000``;
    the previous position is 0 on a group's first row and a NULL future return
    counts as 0. Positions are never closed at the end.
    """
    g = list(group)
    b = bucket if bucket is not None else index_bucket(order, cfg.bucket_rows)
    with_pos = preds.withColumn("position", F.col("y_pred").cast("int")).withColumn("_prev_pos", F.col("position"))
    prev = carry_last(with_pos, g, order, ["_prev_pos"], bucket=b, include_current=False)
    previous = F.coalesce(F.col("_prev_pos"), F.lit(0))
    net = F.coalesce(F.col("future_return"), F.lit(0.0)) * F.col("position") - F.abs(
        F.col("position") - previous
    ) * F.lit(cfg.cost_bps / 10_000.0)
    return prev.withColumn("net_return", net).withColumn("_changed", (F.col("position") != previous)).drop("_prev_pos")


def equity_curve(
    netted: DataFrame, cfg: EvalConfig = EvalConfig(), group: Sequence[str] = GROUP, order: str = "row_index", bucket=None
) -> DataFrame:
    """Add ``equity`` (running product of ``1 + net_return``) and ``equity_peak`` per group."""
    b = bucket if bucket is not None else index_bucket(order, cfg.bucket_rows)
    g = netted.withColumn("_growth", 1.0 + F.col("net_return"))
    return running_product(g, list(group), order, "_growth", "equity", b).drop("_growth")


def drawdowns(curves: DataFrame) -> DataFrame:
    """``drawdown = equity / running peak - 1``; the starting capital is not a peak."""
    return curves.withColumn("drawdown", div(F.col("equity"), F.col("equity_peak")) - 1)


def trading_metrics(preds: DataFrame, cfg: EvalConfig = EvalConfig(), group: Sequence[str] = GROUP) -> DataFrame:
    """Per group: ``sharpe``, ``max_drawdown``, ``winrate``, ``n_rows`` (positions restart per group)."""
    g = list(group)
    curves = drawdowns(equity_curve(net_returns(preds, cfg, g), cfg, g))
    sd = F.stddev_pop("net_return")
    sharpe = F.coalesce(div(F.avg("net_return"), F.nullif(sd, F.lit(0.0))) * F.lit(math.sqrt(cfg.periods_per_year)), F.lit(0.0))
    return curves.groupBy(*g).agg(
        sharpe.alias("sharpe"),
        F.coalesce(F.min("drawdown"), F.lit(0.0)).alias("max_drawdown"),
        F.avg(F.when(F.col("net_return") > 0, 1.0).otherwise(0.0)).alias("winrate"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def fold_report(preds: DataFrame, cfg: EvalConfig = EvalConfig(), group: Sequence[str] = GROUP) -> DataFrame:
    """One row per group: classification metrics, Sharpe, maximum drawdown and win rate."""
    g = list(group)
    cls = classification_metrics(preds, g)
    trade = trading_metrics(preds, cfg, g)
    return cls.join(trade, on=g, how="inner").select(
        *g, "accuracy", "precision_macro", "recall_macro", "f1_macro", "sharpe", "max_drawdown", "winrate"
    )


SUMMARY_METRICS = [
    ("accuracy", "accuracy"),
    ("precision", "precision_macro"),
    ("recall", "recall_macro"),
    ("f1", "f1_macro"),
    ("sharpe", "sharpe"),
]


def model_summary(report: DataFrame, keys: Sequence[str] = CURVE) -> DataFrame:
    """Mean and sample std of fold metrics per symbol, model and strategy, with ``stability_score`` = f1 std or 0."""
    aggs = []
    for name, col in SUMMARY_METRICS:
        aggs += [F.avg(col).alias(f"{name}_mean"), F.stddev_samp(col).alias(f"{name}_std")]
    aggs += [F.avg("max_drawdown").alias("max_drawdown_mean"), F.avg("winrate").alias("winrate_mean")]
    out = report.groupBy(*keys).agg(*aggs)
    # A single fold has no sample deviation: NULL (Spark gives NaN under non-ANSI settings).
    out = out.select(
        *keys,
        *[
            (F.when(~F.isnan(F.col(c)), F.col(c)) if c.endswith("_std") else F.col(c)).alias(c)
            for c in out.columns
            if c not in keys
        ],
    )
    return out.withColumn("stability_score", F.coalesce(F.col("f1_std"), F.lit(0.0)))


def stitched_equity(preds: DataFrame, cfg: EvalConfig = EvalConfig(), keys: Sequence[str] = CURVE) -> DataFrame:
    """One curve per symbol, model and strategy across its test folds in time order.

    The previous position carries across folds; only the very first row starts
    from 0. Output: ``symbol, model, strategy, timestamp, fold, net_return, equity``.
    """
    k = list(keys)
    b = time_bucket("timestamp", 7 * 86_400 * 1_000_000)
    n = net_returns(preds, cfg, k, order="timestamp", bucket=b)
    e = equity_curve(n, cfg, k, order="timestamp", bucket=b)
    return e.select(*k, "timestamp", "fold", "net_return", "equity")


def top_folds(report_or_metrics: DataFrame, k: int, keys: Sequence[str] = CURVE) -> DataFrame:
    """The ``k`` folds with the best ``f1_macro`` per symbol, model and strategy (ties: smaller fold)."""
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(F.col("f1_macro").desc(), F.col("fold").asc())
    return report_or_metrics.select(*keys, "fold", "f1_macro").withColumn("_rank", F.row_number().over(w)).filter(
        F.col("_rank") <= k
    ).drop("_rank")


def top_folds_equity(preds: DataFrame, cfg: EvalConfig = EvalConfig(), keys: Sequence[str] = CURVE) -> DataFrame:
    """Curve stitched from only the ``top_k`` folds by their own macro F1 (a hindsight selection).

    Nothing is returned when ``top_k <= 1``. This picks folds by their own test
    score; it does not combine models.
    """
    k = list(keys)
    if cfg.top_k <= 1:
        return stitched_equity(preds.limit(0), cfg, k)
    chosen = top_folds(classification_metrics(preds, [*k, "fold"]), cfg.top_k, k)
    kept = preds.join(chosen.select(*k, "fold"), on=[*k, "fold"], how="left_semi")
    return stitched_equity(kept, cfg, k)


def backtest_summary(rows: DataFrame, cfg: EvalConfig = EvalConfig(), key: str = "symbol") -> DataFrame:
    """Per symbol: bars, total return, Sharpe, win rate and trades of a ``position`` column with ``future_return``.

    ``rows`` carries ``symbol, row_index, position, future_return``.
    """
    preds = rows.withColumn("y_pred", F.col("position"))
    n = net_returns(preds.drop("position"), cfg, [key], order="row_index")
    sd = F.stddev_pop("net_return")
    return n.groupBy(key).agg(
        F.count(F.lit(1)).alias("bars"),
        (F.product(1.0 + F.col("net_return")) - 1).alias("total_return"),
        F.coalesce(div(F.avg("net_return"), F.nullif(sd, F.lit(0.0))) * F.lit(math.sqrt(cfg.periods_per_year)), F.lit(0.0)).alias("sharpe"),
        F.avg(F.when(F.col("net_return") > 0, 1.0).otherwise(0.0)).alias("winrate"),
        F.count_if(F.col("_changed")).alias("trades"),
    )


def trade_ledger(rows: DataFrame, cfg: EvalConfig = EvalConfig(), keys: Sequence[str] = CURVE) -> DataFrame:
    """Trades of positions ``y_pred`` held over consecutive rows with ``timestamp`` and ``close``.

    A trade is a longest run of rows with the same position, 1 or -1. It ends at
    the next row, at whose price a reversal opens the next trade; a trade without
    a next row is still open and has no exit. ``net_return`` counts the cost of
    entering and leaving.

    A run starts where the position differs from the row before, which weekly
    buckets carry across their edges. Only the starts are looked at from then on:
    a run ends at the next one.
    """
    k = list(keys)
    week = time_bucket("timestamp", WEEK_MICROS)
    numbered = with_row_index(rows.select(*k, "timestamp", "close", F.col("y_pred").alias("side")), k, ["timestamp"], bucket=week)
    before = carry_last(numbered.withColumn("_before", F.col("side")), k, "timestamp", ["_before"], include_current=False)
    starts = before.where(F.col("_before").isNull() | (F.col("_before") != F.col("side")))
    following = starts.withColumn("_next", F.struct("timestamp", "close", IDX))
    runs = carry_first(following, k, "timestamp", ["_next"], include_current=False).where("side != 0")
    sizes = numbered.groupBy(*k).agg(F.count(F.lit(1)).alias("_rows"))
    gain = F.col("side") * (F.col("_next")["close"] / F.col("close") - 1)
    return join_small(runs, sizes, k).select(
        *k,
        F.col("timestamp").alias("entry_time"),
        F.col("side").cast("int").alias("side"),
        F.col("close").alias("entry_price"),
        F.col("_next")["timestamp"].alias("exit_time"),
        F.col("_next")["close"].alias("exit_price"),
        (F.coalesce(F.col("_next")[IDX], F.col("_rows")) - F.col(IDX)).alias("bars"),
        (gain - 2 * cfg.cost_bps / 10_000).alias("net_return"),
    )


def rule_returns(kept: DataFrame, cfg: EvalConfig = EvalConfig(), key: str = "symbol") -> DataFrame:
    """What each rule earns on every bar by the position taken at the bar before: ``symbol, timestamp, model, net_return``.

    Changing the position costs ``cost_bps`` per unit, paid on the first bar it
    is held. A symbol's first bar earns nothing.
    """
    numbered = with_row_index(kept.select(key, "timestamp", "close", rule_positions().alias("_rules")), [key], ["timestamp"])
    w = series_window(key)
    lagged = core_rows(
        blocked(numbered, before=2, keys=[key]).select(
            "*", F.lag("close").over(w).alias("_close"), F.lag("_rules").over(w).alias("_held"), F.lag("_rules", 2).over(w).alias("_left")
        )
    )
    rows = lagged.select(key, "timestamp", "close", "_close", "_held", "_left", F.posexplode("_rules").alias("_at", "_rule"))
    held, left = (F.coalesce(F.get(F.col(c), F.col("_at"))["y_pred"], F.lit(0)) for c in ("_held", "_left"))
    gain = held * (F.col("close") / F.col("_close") - 1) - F.abs(held - left) * F.lit(cfg.cost_bps / 10_000)
    return rows.select(key, "timestamp", F.col("_rule.model").alias("model"), F.coalesce(gain, F.lit(0.0)).alias("net_return"))


def portfolio_report(returns: DataFrame, cfg: EvalConfig = EvalConfig(), key: str = "symbol") -> DataFrame:
    """Per model and UTC year, the results of holding all symbols with a bar in equal parts.

    ``returns`` is shaped like :func:`rule_returns`. Equity and drawdown start anew each year.
    """
    year = F.year(F.date_from_unix_date(time_bucket("timestamp").cast("int")))
    g = ["model", "year"]
    symbols = returns.select("model", year.alias("year"), key).distinct().groupBy(*g).agg(F.count(F.lit(1)).alias("symbols"))
    portfolio = returns.groupBy("model", "timestamp").agg(F.avg("net_return").alias("net_return")).withColumn("year", year)
    curves = drawdowns(equity_curve(portfolio, cfg, g, "timestamp", time_bucket("timestamp", WEEK_MICROS)))
    ratio = div(F.avg("net_return"), F.nullif(F.stddev_pop("net_return"), F.lit(0.0))) * F.lit(math.sqrt(cfg.periods_per_year))
    years = curves.groupBy(*g).agg(
        (F.max_by("equity", "timestamp") - 1).alias("total_return"),
        F.min("drawdown").alias("max_drawdown"),
        F.coalesce(ratio, F.lit(0.0)).alias("sharpe"),
        F.avg(F.when(F.col("net_return") > 0, 1.0).otherwise(0.0)).alias("winrate"),
    )
    return symbols.join(years, g)
