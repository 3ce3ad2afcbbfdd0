"""bindery: batch and streaming data jobs for an online bookshop, written for Apache Spark.

The shop keeps a catalog (``books``), accounts (``users``), one cart per user
(``carts``) and the lines of those carts (``cart_items``).  Requests reach it as
ordered logs: typed cart commands, account events and raw web requests.

Every job here is a function from DataFrames to DataFrames.  Where the shop
handles one request for one user at a time, a job handles a whole log for all
users at once, with the same outcome the shop would have produced.

Subpackages:

* ``sources``   - reading the shop tables and logs, and writing versioned state.
* ``functions`` - column expressions shared by the jobs (number parsing, money, time).
* ``operators`` - the jobs themselves, as DataFrame transformations.
* ``plans``     - named end-to-end jobs that read a folder of tables and run operators.
* ``streaming`` - Structured Streaming versions of the log-driven jobs.
"""

__version__ = "0.1.0"
