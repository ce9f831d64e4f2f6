"""Jobs that connect forum records: whole threads and users' authority.

Records are decoded and typed as by the ingest jobs, and of several lines with
one id only the greatest counts, so records exported again change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.graph import authority
from tallyloom.plans.forum import comment_lines, post_lines
from tallyloom.sources.xml_rows import COMMENT_FIELDS, POST_FIELDS, latest_exports, typed_rows

QUESTION, ANSWER = 1, 2         # post types


def current_posts(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """The named columns of each post."""
    return typed_rows(latest_exports(post_lines(spark, base_dir)), [f for f in POST_FIELDS if f[1] in columns])


def current_comments(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """The named columns of each comment."""
    return typed_rows(latest_exports(comment_lines(spark, base_dir)), [f for f in COMMENT_FIELDS if f[1] in columns])


def nested(rows: DataFrame, key: str, fields: list[str], name: str) -> DataFrame:
    """One row per non-null ``key`` with the list ``name`` of its rows, ordered
    by the first of the ``fields``."""
    items = F.array_sort(F.collect_list(F.struct(*fields)))
    return rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("__key")).agg(items.alias(name))


def with_nested(rows: DataFrame, key: str, lists: DataFrame, name: str) -> DataFrame:
    """``rows`` with their list from :func:`nested`, empty if they have none."""
    joined = rows.join(lists, rows[key] == lists["__key"], "left").drop("__key")
    return joined.withColumn(name, F.coalesce(F.col(name), F.array().cast(lists.schema[name].dataType)))


def question_threads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each question with its comments and answers, each answer with its comments.

    Lists are complete and in order of id.  A thread is one row, so it has to
    fit in a task; threads are independent of each other.
    """
    posts = current_posts(spark, base_dir, "id", "post_type_id", "parent_id", "title", "body", "tags", "score", "owner_user_id")
    comments = nested(current_comments(spark, base_dir, "id", "post_id", "user_id", "score", "text"),
                      "post_id", ["id", "user_id", "score", "text"], "comments")
    commented = with_nested(posts, "id", comments, "comments")
    answers = nested(commented.where(F.col("post_type_id") == ANSWER), "parent_id",
                     ["id", "owner_user_id", "score", "body", "comments"], "answers")
    questions = with_nested(commented.where(F.col("post_type_id") == QUESTION), "id", answers, "answers")
    return questions.select(F.col("id").alias("question_id"), "title", "body", "tags", "score", "owner_user_id", "comments", "answers")


def answer_votes(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(voter, target, votes)``: how many of the voter's questions the target
    answered.  Nobody votes for themselves."""
    posts = current_posts(spark, base_dir, "id", "post_type_id", "parent_id", "owner_user_id").where("owner_user_id is not null")
    questions = posts.where(F.col("post_type_id") == QUESTION).select(F.col("id").alias("question"), F.col("owner_user_id").alias("voter"))
    answers = posts.where(F.col("post_type_id") == ANSWER).select("parent_id", F.col("owner_user_id").alias("target"))
    return (answers.join(questions, F.col("parent_id") == F.col("question")).where("voter <> target")
            .groupBy("voter", "target").agg(F.count("*").alias("votes")))


def answer_authority_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, the votes received and the authority that voters pass on."""
    votes = answer_votes(spark, base_dir)
    return authority(votes, "voter", "target", "votes").select(F.col("node").alias("user_id"), F.col("received").alias("votes"), "authority")
