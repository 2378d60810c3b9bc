"""plantwatch: Spark jobs for industrial equipment telemetry.

Raw sensor observations (typed Parquet or landed CSV export lines) are conformed
into a Silver table, profiled and validated, summarised into Gold reliability
tables, and turned into the figures an operations dashboard shows. Batch jobs,
incremental merges and Structured Streaming variants share the same operators.
"""

__version__ = "0.1.0"
