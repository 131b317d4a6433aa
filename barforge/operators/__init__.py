"""DataFrame operators: bars, features, labels, splits, models and evaluation."""
