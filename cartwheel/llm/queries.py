"""Jobs over a folder of corpus tables: each reads its whole table and returns one row per unit asked for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.llm import alignment, archives, exact, grading, mixing, neighbours, packing, passages, pseudonyms, quality, similar, substrings
from cartwheel.llm.common import read_table
from cartwheel.session import work_dir

# Key of the pseudonyms made by ``private_values``. A production run passes its own secret.
EXAMPLE_KEY = "example-key"


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    return quality.keep_documents(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces, packed into sequences of at most 2,048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    return mixing.mix_report(read_table(spark, folder, "documents"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, by a model fitted on the rated ones."""
    docs = read_table(spark, folder, "documents")
    model = grading.learn_grades(docs, grading.ratings(read_table(spark, folder, "labels")))
    return grading.grade_documents(docs, model)


def private_values(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal values replaced by pseudonyms of the same format."""
    return pseudonyms.pseudonymise(read_table(spark, folder, "documents"), EXAMPLE_KEY)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, read these back, and index their records."""
    path = work_dir(spark, "archives")
    archives.write_archives(read_table(spark, folder, "pages"), path)
    return archives.page_index(archives.read_archives(spark, path, with_data=False))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"))


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without stretches of 100 bytes that occurred before."""
    return substrings.remove_repeats(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 50-word passages of documents before it."""
    return passages.remove_passages(read_table(spark, folder, "documents"))


def similar_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return similar.similar_documents(read_table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers lie on each other in every document."""
    return alignment.align_documents(read_table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of all that are equal but for white space."""
    return exact.deduplicate_halves(read_table(spark, folder, "documents"))
