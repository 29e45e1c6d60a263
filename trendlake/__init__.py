"""trendlake: turn landing folders of CSV files into analysis-ready Spark tables and report on them.

The package is a set of plain DataFrame functions:

- ``trendlake.sources``    read the stored tables and the landing files (listing, encoding, CSV parsing)
- ``trendlake.functions``  column expressions shared by the jobs (category labels, rates, months, types)
- ``trendlake.operators``  reusable relational building blocks (keyed merges, top-k, exact quantiles, profiles)
- ``trendlake.plans``      the analytics and the lake jobs (video trends, epidemic reports, ingestion, refresh)
- ``trendlake.streaming``  the same merges and counts kept current by Structured Streaming
"""

__version__ = "0.1.0"
