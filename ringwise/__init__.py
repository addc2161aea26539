"""ringwise: identity-graph analytics on Spark.

The package turns API request logs and a large identity graph into per-merchant,
pseudonymised identity graphs with ring labels, and runs the maintenance and
feature jobs around them.  Every function takes and returns DataFrames; the
heavy lifting is left to Spark's optimizer and shuffle machinery.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
