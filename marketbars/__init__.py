"""marketbars: a daily equity-price warehouse built as Spark DataFrame jobs.

The package turns landed security-master downloads, company profile pages and
vendor price bars into a validated daily price table with traded value, moving
means and returns; publishes latest-price, monthly, yearly, all-time and
industry reports; stages and loads tables through CSV, Parquet and JDBC; keeps
the table current incrementally or from a stream; and adjusts prices for splits
and dividends.

Layout:
    sources/    readers for landed tables, CSV, Parquet snapshots and JDBC
    sinks/      staging writers (CSV, Parquet, partitioned snapshots, JDBC)
    functions/  column expressions and the profile-page parser
    operators/  DataFrame -> DataFrame building blocks
    plans/      the named jobs and reports composed from the operators
    streaming/  Structured Streaming versions of the incremental jobs
    runs        one entry point per job that reads the landed tables from a folder
"""

__version__ = "0.1.0"
