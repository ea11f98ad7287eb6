"""ledgerflow: change-data-capture and sales analytics on Apache Spark.

The package turns change topics of a shop database (products, orders and order
items) into typed tables, reduces append-only version tables to current state,
checks the operational table rules, and computes daily and hourly sales figures
in batch and with Structured Streaming.

Layout:
    functions/  Column expressions (money, times, JSON fields, dates).
    sources/    Readers for stored tables and change topics.
    operators/  DataFrame -> DataFrame transformations shared by batch and streams.
    sinks/      Table writers (append, partition replacement, dead letters).
    streaming/  Long-lived streaming jobs and their bounded runners.
    plans/      Entry points that read a tables folder and return results.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
