"""Car-sales analytics on Spark.

Monthly CSV files of dealer sales land as raw string rows; this package types and
cleans them, keys them, builds a star schema (car and seller dimensions, an
incrementally upserted sales fact), joins a wide reporting table, runs the
declared data-quality checks and answers the dashboard's reporting queries.
Every step is a DataFrame function built from Spark's own expressions, so
Catalyst plans it and the work scales with the cluster.
"""

__version__ = "0.1.0"
