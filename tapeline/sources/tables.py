"""Reading the raw and stored tables.

Every table is Parquet, one dataset per name below a folder, or a published
table of that name, which jobs that rewrite tables leave there.  Reads are lazy:
Catalyst prunes the columns a job uses and pushes its filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.session import prepare
from tapeline.sources.writers import current_version

#: Tables this package reads.
TABLES = (
    "ticker_names",
    "lexicon",
    "trade_frames",
    "topic_messages",
    "submission_feed",
    "comment_feed",
    "stored_trades",
    "stored_comments",
)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` below ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``.

    That is the newest version published under ``<folder>/<name>``, or else
    ``<folder>/<name>.parquet``.
    """
    prepare(spark)
    return spark.read.parquet(current_version(spark, os.path.join(folder, name)) or table_path(folder, name))


#: Up to so many tasks, Spark's shuffle passes rows on as they are read; beyond, it holds and sorts them first.
PASSED_ON = 200


def dealt(df: DataFrame, least: int = 1) -> DataFrame:
    """``df``, read from files, dealt evenly to as many tasks as its size asks for.

    A task that reads files gets whole row groups, however large their writer
    made them, while other tasks get none.  Whatever sorts or shuffles rows
    with texts would hold a row group at once.
    """
    parts = max(least, min(df.rdd.getNumPartitions(), PASSED_ON))
    return df.repartition(parts) if parts > 1 else df


def load_tickers(spark: SparkSession, path: str) -> DataFrame:
    """The company dictionary as ``name, ticker`` pairs, unchanged.

    ``path`` may be a Parquet dataset or a CSV file with a ``name,ticker``
    header; a byte-order mark and CRLF line ends are tolerated.
    """
    prepare(spark)
    if path.endswith(".csv"):
        df = spark.read.csv(path, header=True, schema="name string, ticker string", encoding="UTF-8")
        # A UTF-8 byte-order mark, if present, sticks to the first header
        # cell only, so the schema-by-position read above already skips it.
        return df.select(F.col("name"), F.col("ticker"))
    return spark.read.parquet(path).select("name", "ticker")


def load_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Sentiment lexicon ``token, valence, kind``.

    Parquet with those columns, or a tab-separated file of ``token`` and
    ``valence`` (kind ``word``) as the lexicons of the VADER method ship.
    """
    prepare(spark)
    if path.endswith(".txt") or path.endswith(".tsv"):
        raw = spark.read.csv(path, sep="\t", schema="token string, valence double")
        return raw.select("token", "valence", F.lit("word").alias("kind"))
    return spark.read.parquet(path).select("token", "valence", "kind")
