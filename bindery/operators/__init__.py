"""The shop's data work as DataFrame transformations.

Each function takes DataFrames (the shop tables, logs, or outputs of other operators)
and returns a DataFrame.  Nothing is collected to the driver; joins, aggregations and
windows are left to Catalyst and adaptive execution.
"""
