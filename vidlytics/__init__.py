"""vidlytics: video and channel statistics analytics on Spark.

The package turns raw API call logs into keyed tables, cleans and enriches them
into an analysis table, and answers ranking, timing, growth, tag, distribution
and correlation questions, with summary marts for BI tools.

Layout:

- ``functions``  column expressions (parsing, text, classes, statistics)
- ``operators``  reusable DataFrame -> DataFrame building blocks
- ``sources``    table, log, CSV and versioned-store I/O
- ``plans``      the named analyses, each a DataFrame -> DataFrame function
- ``streaming``  incremental log loading and live reports
- ``jobs``       every analysis as a ``(spark, table_dir)`` job over stored tables
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs", "session", "schemas"]
