"""barforge: market time-series research on Spark.

Raw minute candles and archive day files become clean, gap-filled OHLCV bars;
bars become a 220-column feature table, forward-return labels and sample
weights; walk-forward folds train Spark ML classifiers; predictions are scored
with classification metrics and cost-adjusted returns, equity curves and
drawdowns. Every step is a ``DataFrame -> DataFrame`` function that works over
many instruments at once.
"""

__version__ = "0.1.0"
