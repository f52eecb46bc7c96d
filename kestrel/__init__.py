"""kestrel: ad-click, order-stream, sensor and versioned-cell data jobs on Spark.

Every job is a plain function from DataFrames (or a folder of tables) to a
DataFrame.  Parsing is done with column expressions, relational work with the
DataFrame API, and streaming with Structured Streaming, so Catalyst plans the
whole job and the work spreads over the cluster.
"""

__version__ = "0.1.0"
