"""The corpus operators applied to the corpus tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm import decontamination, licenses, packing, quality, secrets, shards, simhash, templates, urls, vectors
from tallyloom.llm.storage import table

URL_RULES = [
    urls.Rule("org", "/", "allow"),
    urls.Rule("example.org", "/es/", "block"),
    urls.Rule("example.org", "/en/1", "block"),
    urls.Rule("com", "/fr/", "allow"),
    urls.Rule("com", "/de/", "block"),
]
GOOD = 0.7


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """Licences named in each document, and where their notices stand."""
    return licenses.scan_licenses(table(spark, base, "documents"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a benchmark item, and where."""
    return decontamination.leaked_items(table(spark, base, "documents"), table(spark, base, "benchmark")).drop("text_hash")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """The quarter of documents whose labels no model sees."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 4 == 2


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of each document, learnt without the held-out quarter."""
    docs, labels = table(spark, base, "documents"), table(spark, base, "labels")
    scores = quality.quality_scores(docs, quality.fit_voters(docs, labels.where(~held_out())))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def recurring_lines_dropped(spark: SparkSession, base: str) -> DataFrame:
    """Documents without the lines that earlier documents have."""
    return templates.drop_recurring_lines(table(spark, base, "documents")).select("doc_id", "n_lines", "n_dropped", "text")


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Each piece of each document and its place in a training sequence."""
    return packing.pack_documents(table(spark, base, "documents"), tokenizer_file())


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Each document's fingerprint and group of near duplicates."""
    found = simhash.near_duplicates(table(spark, base, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's URL is allowed."""
    return urls.judge_urls(table(spark, base, "pages"), URL_RULES)


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Each document's shard of forty nearly equal ones, and place in it."""
    plan = shards.shard_by_curve(table(spark, base, "documents"), 40)
    return plan.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Credentials in each document, with live-looking and copied ones."""
    return secrets.find_secrets(table(spark, base, "documents"))


def similar_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Each embedding's near duplicates and their group."""
    return vectors.similar_vectors(table(spark, base, "embeddings"))
