"""Prepare a corpus for training: grade, remove near copies, hide personal values, mix sources, pack.

Every stage takes ``(spark, docs, folder)`` and works on all documents the stage before kept.
``folder`` holds the corpus tables; only the ratings are read from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.llm import grading, mixing, packing, pseudonyms, similar
from cartwheel.llm.common import read_table, stored
from cartwheel.llm.queries import EXAMPLE_KEY


def keep_well_graded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model fitted on the rated ones finds toxic or poor."""
    return grading.keep_graded(docs, grading.learn_grades(docs, grading.ratings(read_table(spark, folder, "labels"))))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    return similar.keep_one_of_each(docs)


def hide_private_values(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal values by pseudonyms of the same format."""
    return pseudonyms.pseudonymise(docs, EXAMPLE_KEY)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents until every source has its target share; some are taken twice."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut documents into tokens and lay the pieces out in sequences of at most 2,048."""
    return packing.pack_documents(docs)


STAGES = [
    ("grade", keep_well_graded),
    ("near_copies", keep_one_of_near_copies),
    ("private_values", hide_private_values),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each reads what the one before has written."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
