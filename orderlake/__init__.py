"""orderlake: retail order-line analytics on Apache Spark.

The package cleans raw order extracts, loads fact and segment-summary tables,
answers the business reports and builds the dashboard datasets, all as
DataFrame-in, DataFrame-out functions that Catalyst can plan as a whole.

Layout:
    functions/  column expressions shared by every job (rounding, margins,
                date parsing, missing-value tests, text formatting)
    sources/    readers and writers (warehouse tables, CSV, drop files, JDBC)
    operators/  the data-quality gate, transformations, reports, dashboard
                datasets, profiles and distributed building blocks
    plans/      jobs that chain operators with their reads and writes
    streaming/  Structured Streaming loads of arriving drop files
"""

__version__ = "0.1.0"
