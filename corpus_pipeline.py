"""From raw documents to token ids: filter, de-duplicate, mix and encode.

Each stage takes the session, the documents that its predecessor kept, and the
folder of the tables.  All but the last return rows of the documents' columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bramble.llm import exact_duplicates, mixing, near_duplicates, quality, subwords
from bramble.llm.tables import read
from bramble.session import stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, read(spark, sf_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_duplicates.deduplicate(docs)


def different_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its target asks."""
    return mixing.mix(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text by its token ids."""
    return subwords.encode_texts(docs, subwords.load_codec()).drop("text_key")


STAGES = [
    ("quality classifier", good_documents),
    ("exact de-duplication", distinct_documents),
    ("near-duplicate removal", different_documents),
    ("source mixing", mixed_documents),
    ("encoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each stored and read again by the next."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
