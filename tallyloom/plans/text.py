"""Text jobs over ``corpus_lines``: counts, tokens, grep, samples, sketches.

Tokens are maximal runs of characters other than space, tab, newline,
carriage return and form feed; they keep case, punctuation and accents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.text import tokens
from tallyloom.operators.aggregates import (
    approx_distinct, heavy_hitters, tokenize, top_words as top_k_words, word_count as count_words,
    word_count_by_initial)
from tallyloom.operators.filters import grep, sample_keyed, sample_percent
from tallyloom.sources import read_table
from tallyloom.sources.sinks import delimited_line, write_delimited, write_routed_sorted
from tallyloom.sources.text import read_folder_lines

# Pattern used by the line filter jobs unless another is given: a capital
# letter first and sentence punctuation last.
SENTENCE_PATTERN = "[A-Z].*[.!?]"


def corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "corpus_lines").select("line")


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every case-sensitive token."""
    return count_words(corpus(spark, base_dir))


def write_word_counts(counts: DataFrame, path: str) -> None:
    """Tab-separated ``word, count`` lines."""
    write_delimited(counts.select("word", "count"), path, sep="\t")


def word_count_m_to_q(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of tokens whose case-folded initial is m to q, with the output
    bucket of the initial (m, n, o, p -> 0..3, q -> 4)."""
    return word_count_by_initial(corpus(spark, base_dir))


def write_bucketed_word_counts(counts: DataFrame, path: str) -> None:
    """Five outputs ``route=0..4``, one per bucket, each sorted by word;
    a bucket's part files are in word order, so a large bucket is
    written by several tasks."""
    write_routed_sorted(counts, path, route=F.col("bucket"), order_by=["word"],
                        text=delimited_line(["word", "count"], "\t"))


def tokenize_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per token occurrence."""
    return tokenize(corpus(spark, base_dir), "line", "token")


def top_words(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens with count and rank (ties by code points)."""
    return top_k_words(count_words(corpus(spark, base_dir)), k)


def grep_lines(spark: SparkSession, base_dir: str, pattern: str = SENTENCE_PATTERN) -> DataFrame:
    """Lines whose entire text matches ``pattern``."""
    return grep(corpus(spark, base_dir), pattern)


def sample_lines(spark: SparkSession, base_dir: str, percent: float = 10,
                 seed: int = 42) -> DataFrame:
    """Each line kept independently with probability percent / 100."""
    return sample_percent(corpus(spark, base_dir), percent, seed)


def sample_lines_keyed(spark: SparkSession, base_dir: str, percent: float = 10,
                       seed: int = 42) -> DataFrame:
    """Lines whose keyed MD5 hash falls below percent / 100 of the range."""
    return sample_keyed(corpus(spark, base_dir), percent, seed)


def distinct_words_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct tokens."""
    return approx_distinct(tokenize(corpus(spark, base_dir), "line", "token"), "token",
                           "distinct_words_estimate", rsd=0.01)


def heavy_hitter_words_approx(spark: SparkSession, base_dir: str,
                              share: float = 0.005) -> DataFrame:
    """Tokens making up at least ``share`` of all occurrences, with counts.

    Counts are exact (partial aggregation bounds the shuffle to distinct
    tokens per task), which is within any approximation allowance.
    """
    return heavy_hitters(count_words(corpus(spark, base_dir)), share)


def text_file_word_index(spark: SparkSession, paths) -> DataFrame:
    """Inverted index of folders of text files, plain or compressed.

    One row per token: its ``count`` over all files, and ``postings``, the
    folders that hold it in order of name with its count in each.  Counts are
    taken per folder first, so a list is never longer than there are folders.
    """
    words = read_folder_lines(spark, paths).select("folder", F.explode(tokens("line")).alias("word"))
    per_folder = words.groupBy("word", "folder").agg(F.count("*").alias("count"))
    postings = F.array_sort(F.collect_list(F.struct("folder", "count")))
    return per_folder.groupBy("word").agg(F.sum("count").alias("count"), postings.alias("postings"))
