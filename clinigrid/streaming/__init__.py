"""Incremental versions of the jobs on Structured Streaming.

Sources are append-only folders (or globs) of Parquet files. Every query keeps its
progress in a checkpoint folder, so a stopped run restarts where it left off; sinks
are either the exactly-once file sink or writes that replace whole workbook partitions,
so a replayed micro-batch never doubles rows.
"""

__all__ = [
           ]
