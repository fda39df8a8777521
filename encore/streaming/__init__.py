"""Incremental versions of the summaries, the typed ingest and the feature
table, on Structured Streaming.

New input files are picked up by file-stream sources whose progress is kept
in a checkpoint folder, so a stopped job resumes where it stopped.  Per-account
summaries are stateful streaming aggregations; their changed rows are merged
into bucketed Parquet tables by an idempotent upsert, so a micro-batch that
is replayed after a failure leaves the same table.
"""
