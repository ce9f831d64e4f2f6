"""Named jobs: each applies one operator of this package to the tables of a folder.

Every job reads its whole tables and takes ``(spark, table_folder)``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.chat_format import render_chats
from tallyloom.llm.decontaminate import benchmark_overlap
from tallyloom.llm.importance import importance_sample
from tallyloom.llm.language_id import fit_languages, with_language
from tallyloom.llm.mixing import mixed_epochs, token_estimate
from tallyloom.llm.personal_data import with_personal_data
from tallyloom.llm.repeated_text import without_repeats
from tallyloom.llm.simhash import near_duplicate_groups
from tallyloom.llm.token_counts import with_token_counts
from tallyloom.llm.toxicity import ToxicityModel, fit_toxicity, with_toxicity
from tallyloom.llm.vector_search import top_inner_products
from tallyloom.llm.warc import read_warc, with_revisits, write_warc
from tallyloom.llm.whitening import whitened_vectors
from tallyloom.session import new_work_dir

TOKEN_LIMIT = 1024
TOKENIZER_FILE = "byte_bpe_50k.json"
MOST_LABELS = 1_000_000          # labelled documents used at most; all of them below that
MIXTURE_LEVELS = ["domain", "lang", "source"]
SAMPLE_PERCENT = 10
SAMPLE_SEED = 2024
CERTAIN_KINDS = ["email", "ip", "card", "phone"]     # personal data that needs no words nearby
MIXTURE_WEIGHTS = {"domain": {"crawl": 1.0, "collected": 3.0}, "lang": {"en": 3.0}}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def held_out() -> Column:
    """Every fifth document by the checksum of its id, never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document that an earlier one repeats, and a digest of the rest."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return without_repeats(docs).select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
        F.col("removed_runs").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def grid_vectors(spark: SparkSession, folder: str, steps: int) -> DataFrame:
    """Embeddings rounded down to whole numbers of 1/``steps``; those with a
    null or non-finite component are left out."""
    vectors = _table(spark, folder, "embeddings").where(
        "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < float('infinity'))")
    grid = F.transform("embedding", lambda x: F.floor(F.lit(float(steps)) * x.cast("double")))
    return vectors.select("vec_id", grid.alias("vector"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector, on a grid of 1/64."""
    return top_inner_products(grid_vectors(spark, folder, 64), F.col("vec_id") % 20 == 0, 20)


def rendered_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation that no longer one continues, as training text."""
    return render_chats(_table(spark, folder, "conversations"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of each document, by 64-bit fingerprints."""
    return near_duplicate_groups(_table(spark, folder, "documents")).select("doc_id", "fingerprint", "component_id")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that a benchmark item covers, and a digest of the items."""
    found = benchmark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    names = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return found.select(
        "doc_id", "n_words", F.col("n_hit").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), contaminated().alias("contaminated"))


def contaminated() -> Column:
    """At least one word in twenty comes from the benchmark."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, with the tokenizer in ``TOKENIZER_DIR``."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    counted = with_token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def with_domain(docs: DataFrame) -> DataFrame:
    """The largest source is the open crawl; all others were collected."""
    return docs.withColumn("domain", F.when(F.col("source") == "src0", "crawl").otherwise("collected"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as a mixture with set shares, of as many words as there are."""
    docs = with_domain(docs)
    words = docs.agg(F.sum(token_estimate())).first()[0] or 0
    return mixed_epochs(docs, MIXTURE_LEVELS, MIXTURE_WEIGHTS, words)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the training mixture, once for each epoch that uses them."""
    return mixed_documents(_table(spark, folder, "documents")).select(*MIXTURE_LEVELS, "doc_id", "epoch", token_estimate().alias("words"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, equal payloads once, and list what they hold."""
    pages = with_revisits(_table(spark, folder, "pages").select("page_id", "url", "html"), "page_id", "html")
    path = new_work_dir(spark, "warc")
    write_warc(pages.select(
        F.concat(F.lit("urn:page:"), F.col("page_id")).alias("record_id"), F.col("url").alias("target_uri"),
        F.concat(F.lit("urn:page:"), F.col("refers_to")).alias("refers_to"),
        F.col("html").cast("binary").alias("payload")), path)
    number = lambda name: F.substring_index(name, ":", -1).cast("long")
    return read_warc(spark, path).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"))


def learned_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the labels of documents that are not held out.

    Only a bounded number of labels, those of the smallest id hashes, is sent to
    the tasks; the texts themselves are read where they lie.
    """
    taught = (labels.where(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .where("doc_id is not null and toxic is not null")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELS))
    return fit_toxicity(docs.select("doc_id", "text").join(F.broadcast(taught), "doc_id", "left"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document, learned from the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = with_toxicity(docs, learned_toxicity(docs, _table(spark, folder, "labels")), output="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from those that state one."""
    docs = _table(spark, folder, "documents")
    model = fit_languages(docs.where(~held_out()))
    return with_language(docs.select("doc_id", "text"), model, score="score").select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four strongest components of each embedding, on a grid of 1/256."""
    return whitened_vectors(grid_vectors(spark, folder, 256))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn to use the benchmark's words, and what all weigh."""
    sample = importance_sample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"),
                               SAMPLE_PERCENT, most_words=1, seed=SAMPLE_SEED)
    return sample.select("doc_id", "n_features", "weight", "score", "rank")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document names people's addresses, numbers and accounts."""
    found = with_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    certain = F.filter("spans", lambda s: s["kind"].isin(CERTAIN_KINDS))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, CERTAIN_KINDS), F.sha2(places(certain), 256).alias("base_sha256"),
                        places(F.col("spans")).alias("spans"))
