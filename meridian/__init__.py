"""meridian: retail-warehouse, catalogue, trip, quality, telemetry and price-stream analytics on Spark.

Every job is a function from DataFrames (or table paths) to a DataFrame, planned by Catalyst.
Thresholds, column names and the analysis instant (``as_of``) are parameters.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
