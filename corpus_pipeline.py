"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, documents, folder of the tables) and works on all
that the stage before it kept. Its result is written as Parquet and read
again for the next one. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm import mixing, near_duplicates, packing, quality, secret_scan
from fleetlens.llm.tables import read, stage


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a text rule or are outliers in their language and source."""
    return quality.keep_good(docs)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group whose fingerprints link."""
    return near_duplicates.keep_one_of_each(docs)


def secret_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets within the texts; all documents stay."""
    return secret_scan.redact(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some of them repeatedly, so that sources reach their target sizes."""
    return mixing.mix(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and give every piece its place in a training sequence."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("SimHash near-duplicate removal", near_duplicate_removal),
    ("secret removal", secret_removal),
    ("source mixing", source_mixing),
    ("best-fit packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; the packed pieces of the last."""
    docs = read(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), "corpus-" + name.lower().replace(" ", "-"))
    return docs
