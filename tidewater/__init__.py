"""tidewater: batch analytics over mixed-format operational tables, on Spark.

The package reads raw tables (CSV rows kept as text, JSON product snapshots,
ordered change logs, ``key::value`` block files and pickled uploads), cleans and
combines them, replays change logs, and produces frequency, statistics and
top-k reports. Every job is a chain of DataFrame transformations that Catalyst
plans and executors run; nothing is pulled whole through the driver.

Layout:

* ``tidewater.sources``   readers and writers (tables, CSV, JSON, block text, pickles)
* ``tidewater.functions`` column expressions (number parsing, text splitting, dates)
* ``tidewater.operators`` reusable DataFrame operators (cleaning, top-k, replay, ...)
* ``tidewater.plans``     the reports and jobs of each domain
* ``tidewater.streaming`` streaming variants of the jobs

``python -m tidewater job|report NAME TABLES_DIR OUT_DIR`` runs a job or writes
one report from the command line.
"""

__version__ = "0.1.0"
