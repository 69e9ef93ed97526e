"""Structured Streaming jobs: the same results as the batch jobs, kept current as input arrives.

Sources are file streams with declared schemas. Per-key state (the current file of a languoid, the
name counts of a code, the record counts of an hour, the newest good page of a batch) lives in
Spark's state store, checkpointed with the query's progress. Each micro-batch's changed keys are
upserted into a versioned table by foreachBatch, idempotently per batch id, so a stop and restart
neither loses nor double-applies input. No watermark is set: late rows are never dropped.
"""
