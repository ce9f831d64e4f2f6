"""From raw documents to a training mixture, in five stored stages.

Toxic documents go first, then near duplicates, passages that an earlier
document holds, documents taken from a benchmark; the rest is mixed to set
shares of domains, languages and sources.  Each stage takes ``(spark, docs,
table_folder)`` and works on everything the one before it kept.  All but the
last return the columns of ``docs``, whatever they are called.

Rows without a text or an id are neither toxic nor contaminated.  Texts without
words are all alike, so the near-duplicate stage keeps one of them.  A row is
told from others with its id by its text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.decontaminate import benchmark_overlap
from tallyloom.llm.jobs import contaminated, learned_toxicity, mixed_documents
from tallyloom.llm.repeated_text import without_repeats
from tallyloom.llm.simhash import near_duplicate_groups
from tallyloom.llm.toxicity import with_toxicity
from tallyloom.session import new_work_dir

TOXIC_FROM = 0.5


def _rows_of(docs: DataFrame, chosen: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` that have (or lack) their id and text in ``chosen``."""
    chosen = chosen.select(F.col("doc_id").alias("__doc"), F.col("text_key").alias("__key"))
    return docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["__doc"]) & (F.xxhash64(docs["text"]) == chosen["__key"]), how)


def drop_toxic(spark: SparkSession, docs: DataFrame, table_folder: str) -> DataFrame:
    """Drop documents that are likelier toxic than not."""
    labels = spark.read.parquet(os.path.join(table_folder, "labels.parquet"))
    scored = with_toxicity(docs, learned_toxicity(docs, labels), output="__toxicity")
    return scored.where(F.col("__toxicity") < TOXIC_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, table_folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id."""
    groups = near_duplicate_groups(docs).where("representative")
    kept = _rows_of(docs, groups, "left_semi")
    repeated = groups.groupBy("doc_id", "text_key").count().where("count > 1").limit(1).count()
    return kept.dropDuplicates(["doc_id", "text"]) if repeated else kept


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, table_folder: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document with nothing
    left goes."""
    cut = without_repeats(docs, kept="__kept", runs="__runs", as_text=True).where("__runs = 0 or trim(__kept) <> ''")
    text = F.when(F.col("__runs") > 0, F.col("__kept")).otherwise(F.col("text"))
    size = {"n_chars": F.when(F.col("__runs") > 0, F.length("__kept")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
            } if "n_chars" in docs.columns else {}
    return cut.withColumns({"text": text, **size}).select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, table_folder: str) -> DataFrame:
    """Drop documents of which benchmark items cover one word in twenty or more."""
    items = spark.read.parquet(os.path.join(table_folder, "benchmark.parquet"))
    return _rows_of(docs, benchmark_overlap(docs, items).where(contaminated()), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, table_folder: str) -> DataFrame:
    """The mixture: ``docs`` with their domain and the epoch that uses them."""
    return mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark text", drop_benchmark_text),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, table_folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored and read again."""
    docs = spark.read.parquet(os.path.join(table_folder, "documents.parquet"))
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, table_folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
