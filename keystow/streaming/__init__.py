"""Incremental ingestion from a landing folder into targets, using Structured Streaming.

Each micro-batch is one load, recorded as a delivery of its stream. Deduplication state is kept in
the targets rather than in Spark's state store, so no watermark is needed, no row is dropped for
arriving late, and executors hold no unbounded state.
"""
