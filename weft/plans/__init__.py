"""Query plans: one function per job, taking a session and the folder that holds the tables.

Each function reads ``<data_dir>/<table>.parquet`` and returns a DataFrame. Jobs whose
output is a file also write it; they then return the data read back from that output.
SQL constants beside a plan state the same result for DuckDB over views named after the
tables, and are used to test the plans.
"""
