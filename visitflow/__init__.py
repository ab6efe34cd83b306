"""visitflow: clickstream ELT and per-user analytics on Spark.

The package turns a raw web-analytics visit export into session and
pageview facts, loads batch files and posted JSON records into
day-partitioned tables with whole-row upserts, and builds a per-user
dimension (engagement, conversion, preferences and trailing revenue).

Every job is a function from DataFrames to a DataFrame; reading and
writing tables happens at the edges (``visitflow.sources`` and
``visitflow.store``).
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
