"""hitwave: chart and trend analytics for music search rankings on Apache Spark.

The library turns landed search responses into scored daily chart snapshots per
market, maintains the snapshot table (``raw_tracks``), derives the staging view and
the three marts, answers the report queries of a chart dashboard and runs the live
message feed with Structured Streaming.  Every operation is a plain function over
Spark DataFrames; the I/O helpers sit in :mod:`hitwave.sources`.
"""

from hitwave.config import DASHBOARD_MARKETS

__all__ = ["DASHBOARD_MARKETS"]
