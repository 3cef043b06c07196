"""The corpus pipeline: from raw documents to packed training sequences.

``run`` applies the stages in order. Each reads what its predecessor kept, written as Parquet
under the shared checkpoint folder, so a lost executor repeats only its own stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.llm import lines, packing, personal_data, quality, simhash
from prepkit.session import read_table, write_through


def drop_low_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the base rules and the rules learned from ``labels``."""
    return quality.keep_good(docs, read_table(spark, base_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without lines that repeat a similar earlier line."""
    return _recount(lines.drop_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group with close fingerprints."""
    return simhash.keep_first(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with personal data and credentials replaced by marks."""
    return _recount(personal_data.mask_personal_data(docs, personal_data.credential_examples(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The pieces of each training sequence."""
    return packing.pack_documents(docs)


def _recount(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = write_through(stage(spark, docs, base_dir), name)
    return docs
