"""DataFrame-to-DataFrame operators: quality, joins, aggregates, windows, repair,
encoders, splits, metrics, models, selection, blending and vectors."""
