"""DataFrame operators: summaries, joins, fills, encoding, profiling, folds, models."""
