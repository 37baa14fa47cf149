"""strata: change history, current state and per-consumer copies of keyed JSON feeds, on Spark.

Subpackages: `sources` (landed tables, envelopes, the person feed, fetching),
`functions` (per-document JSON rules as Arrow UDFs), `operators` (DataFrame
operators), `sinks` (safe layer writes on Parquet), `plans` (the jobs and
queries) and `streaming` (Structured Streaming versions).
"""

__version__ = "0.1.0"
