"""startrail: keyed-record history and growth analytics on Spark.

The library turns repeated snapshots of keyed records (software repositories
returned by daily searches) into deduplicated, fingerprinted tables, keeps
their full history as Type 2 slowly changing dimensions, labels records with
weighted keyword rules, and reports star growth, top movers and category and
language breakdowns.  Every operator is a function over Spark DataFrames; I/O
lives in ``startrail.sources`` and the streaming jobs in ``startrail.streaming``.
"""

__version__ = "0.1.0"
