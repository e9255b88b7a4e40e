"""Structured Streaming jobs, restartable from their checkpoint folders.

Sources are folders of Parquet files read with ``readStream``; progress
(processed files, aggregation state) lives in the checkpoint folder, so a
stopped query restarts where it left off without losing or doubling input.
Results land through ``foreachBatch`` in keyed tables
(``tabulon.operators.keyed_table``) whose writes are idempotent per batch id.
"""
