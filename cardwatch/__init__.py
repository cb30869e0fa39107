"""cardwatch: a Spark-native loader and fraud detector for a bank card warehouse.

The package keeps a card warehouse of type-2 dimensions (clients, accounts,
cards, terminals) and append-only facts (transactions, passport blacklist),
fed from dated landing files and full bank extracts, and reports four kinds of
suspicious card use.  Every operator is a function from DataFrames to a
DataFrame so Catalyst can plan, prune and push down across the whole job.

Sub-packages:

* ``functions``  column expressions (key trimming, amount cleaning, dates)
* ``sources``    readers for raw tables, delimited files, workbooks, JDBC
* ``operators``  batching, staging, SCD2 history, fact loads, enrichment,
                 sequences and data-quality checks
* ``plans``      the warehouse build, the fraud rules, the daily job and the
                 named jobs a user runs
* ``streaming``  file-arrival driven ingestion with checkpoints
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
