"""From raw documents to packed training sequences.

Each stage gets the documents that the one before it kept, does its work on
all of them, and is written before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.llm import decontamination, packing, quality, simhash, templates
from tallyloom.llm.queries import GOOD, held_out, tokenizer_file
from tallyloom.llm.storage import stored, table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose most similar labelled documents are good ones."""
    labels = table(spark, sf_dir, "labels").where(~held_out())
    return quality.keep_good(docs, quality.fit_voters(docs, labels), GOOD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier document has as well."""
    return templates.drop_recurring_lines(docs).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontamination.drop_leaks(docs, table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each piece of each document and its place in a training sequence."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality", keep_good_texts),
    ("lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
