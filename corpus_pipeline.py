"""From crawled documents to packed training sequences.

Each stage takes what the one before it kept: poor and toxic documents go,
then all but one of each group of near-duplicates, then benchmark passages,
and what is left is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapeline.llm.decontaminate import find_passages, remove_passages
from tapeline.llm.near_duplicates import without_duplicates
from tapeline.llm.packing import pack, tokenizer_file
from tapeline.llm.quality import good_documents
from tapeline.session import new_work_dir
from tapeline.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are probably poor or toxic, by the label table's grades."""
    return good_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_duplicates(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out benchmark passages; documents that mostly consist of them go."""
    return remove_passages(find_passages(docs, read_table(spark, sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into sequences of at most 4,096 tokens."""
    return pack(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_duplicates),
    ("benchmark decontamination", drop_benchmark),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each writes a table that the next one reads."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
