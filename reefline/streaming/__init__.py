"""Structured Streaming versions of ingest, threshold alerting and liveness.

Every stream reads Parquet envelopes or rows with an explicit schema, keeps its
progress in a checkpoint folder and writes its output so that a restarted or
retried micro-batch gives the same result.
"""
