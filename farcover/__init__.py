"""farcover: k-center clustering with outliers on Spark DataFrames.

Given a table of numeric points, the library summarises each hash shard as a
small weighted coreset (farthest-first picks weighted by the points they
represent), solves weighted k-center with z outliers on the coreset by a
doubling radius search with greedy covering, and scores the chosen centers
exactly against every point.  All building blocks are DataFrame-in,
DataFrame-out operators.
"""

__version__ = "0.1.0"
