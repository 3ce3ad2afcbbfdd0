"""Named end-to-end jobs.

Each job takes a ``SparkSession`` and the folder holding the shop's tables (one
``<name>.parquet`` per table) and returns a DataFrame.  Jobs that must leave state
behind (a new users table, replayed carts) also write it below the session's
checkpoint folder.
"""
