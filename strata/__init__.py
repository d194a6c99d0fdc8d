"""strata: Spark-native jobs for exact statistics, a game-event stream and a CRM star warehouse.

Every operator is a plain function over DataFrames built from Spark's own expressions,
so Catalyst can push filters into scans, prune columns and keep work inside
whole-stage code generation. Jobs that read a folder of Parquet inputs take the
folder as an argument and return a DataFrame.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
