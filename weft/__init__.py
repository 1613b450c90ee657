"""weft: batch and streaming analytics jobs on Spark DataFrames.

The library covers five domains: title word statistics, link-graph analysis, keyed
column-family tables, 1-gram counts and flight connections, plus hop distances over
small route graphs. Every job is a composition of Spark's built-in DataFrame
operators, so Catalyst plans it and it scales with the cluster.
"""

__version__ = "0.1.0"
