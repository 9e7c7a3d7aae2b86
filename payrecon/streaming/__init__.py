"""Continuous jobs on Structured Streaming: ingest, first cancellations, status upserts, windowed counts.

Every job reads a file stream with a declared schema, keeps its progress (and, for
aggregations, its state) in a checkpoint under the session's shared checkpoint
folder, and writes through ``foreachBatch`` with an idempotent write, so that a
batch replayed after a restart leaves the target unchanged.
"""
