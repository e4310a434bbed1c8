"""tapeline: trade and discussion-sentiment analytics on Apache Spark.

The package turns a market feed and polled discussion posts into keyed
tables (trades, submissions, comments), tags posts with the tickers they
mention, scores their sentiment against a lexicon table, and answers
per-ticker questions over those tables, in batch and with Structured
Streaming.

Layout:

* ``sources``   -- reading the raw tables, feed frames and the message log
* ``functions`` -- column expressions (time conversions, text patterns) and
                   the small record codec used inside tasks
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``plans``     -- named jobs that read tables from a folder and compose
                   operators into one result
* ``streaming`` -- the streaming ingest job and streaming aggregates
"""

__version__ = "0.1.0"
