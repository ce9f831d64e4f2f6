"""Reports over a whole forum dump: broken references and returning members.

Every line counts here, also those exported more than once: a reference is
sound if any line fits it, and activity is counted by person and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.plans.forum import comment_lines, post_lines, user_lines
from tallyloom.plans.threads import ANSWER, QUESTION
from tallyloom.session import materialized
from tallyloom.sources.xml_rows import COMMENT_FIELDS, POST_FIELDS, USER_FIELDS, typed_rows


def _columns(lines: DataFrame, fields, *names: str) -> DataFrame:
    return typed_rows(lines, [f for f in fields if f[1] in names])


def _reference(field: str, needs: str, parent: Column | None = None) -> Column:
    """``field`` of a record leads to a record of the kind ``needs``."""
    return F.struct(F.lit(field).alias("field"), F.col(field).alias("target_id"), F.lit(needs).alias("needs"),
                    (F.lit(0) if parent is None else parent).cast("long").alias("parent"))


def _records(rows: DataFrame, kind: str, parent: str = "0") -> DataFrame:
    return rows.selectExpr(f"'{kind}' as kind", "id as known_id", f"cast({parent} as long) as known_parent").where("known_id is not null")


def forum_broken_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """References in posts and comments that lead to no record, or to a post of
    the wrong kind.

    An owner or commenter must be a user, a comment's post any post, an answer's
    parent a question, and an accepted answer an answer to that very question.
    ``reason`` is ``missing`` if nothing has the id, else ``wrong_post``.
    Only ids are joined.  References to one popular user or post can be split
    over tasks, since what they are looked up in is distinct.
    """
    posts = materialized(spark, _columns(post_lines(spark, base_dir), POST_FIELDS, "id", "post_type_id", "parent_id",
                                         "accepted_answer_id", "owner_user_id").distinct())
    comments = _columns(comment_lines(spark, base_dir), COMMENT_FIELDS, "id", "post_id", "user_id")
    users = _columns(user_lines(spark, base_dir), USER_FIELDS, "id")
    made = posts.select(F.lit("posts").alias("source"), "id", F.inline(F.array(
        _reference("owner_user_id", "user"), _reference("parent_id", "question"),
        _reference("accepted_answer_id", "answer", F.col("id")))))
    made = made.union(comments.select(F.lit("comments"), "id", F.inline(F.array(
        _reference("post_id", "post"), _reference("user_id", "user")))))
    anything = _records(users, "user").union(_records(posts, "post")).distinct()
    fitting = (anything.union(_records(posts.where(F.col("post_type_id") == QUESTION), "question").distinct())
               .union(_records(posts.where(F.col("post_type_id") == ANSWER), "answer", "parent_id").distinct()))
    broken = (made.where("target_id is not null")
              .join(fitting, (F.col("needs") == F.col("kind")) & (F.col("target_id") == F.col("known_id"))
                    & (F.col("parent") == F.col("known_parent")), "left_anti").distinct())
    table = F.when(F.col("needs") == "user", "user").otherwise("post")
    return (broken.join(anything, (table == F.col("kind")) & (F.col("target_id") == F.col("known_id")), "left")
            .select("source", "id", "field", "target_id",
                    F.when(F.col("known_id").isNull(), "missing").otherwise("wrong_post").alias("reason")))


def _month(date: str) -> Column:
    """Calendar months since year 0, in UTC."""
    utc = F.to_utc_timestamp(date, F.current_timezone())
    return F.year(utc) * 12 + F.month(utc) - 1


def user_retention_by_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the users who joined in a month, how many post or comment in that month
    and in each later one, up to the last month with any activity.

    Months without activity have a row too.  Activity is reduced to one row per
    person and month before it meets the users.
    """
    posts = _columns(post_lines(spark, base_dir), POST_FIELDS, "owner_user_id", "creation_date")
    comments = _columns(comment_lines(spark, base_dir), COMMENT_FIELDS, "user_id", "creation_date")
    active = materialized(spark, posts.select(F.col("owner_user_id").alias("person"), _month("creation_date").alias("month"))
                          .union(comments.select("user_id", _month("creation_date")))
                          .where("month is not null").distinct())
    last = active.agg(F.max("month")).first()[0]
    joined = materialized(spark, _columns(user_lines(spark, base_dir), USER_FIELDS, "id", "creation_date")
                          .where("id is not null").groupBy("id").agg(F.min(_month("creation_date")).alias("joined"))
                          .where(F.col("joined") <= F.lit(last).cast("int")))
    steps = F.sequence(F.lit(0), F.lit(last).cast("int") - F.col("joined"))
    cohorts = joined.groupBy("joined").agg(F.count("*").alias("users")).select("joined", "users", F.explode(steps).alias("month_number"))
    returned = (active.join(joined, F.col("person") == F.col("id")).groupBy("joined", (F.col("month") - F.col("joined")).alias("month_number"))
                .agg(F.count("*").alias("active")))
    count = F.coalesce("active", F.lit(0).cast("long"))
    first_day = F.make_date(F.floor(F.col("joined") / 12).cast("int"), F.col("joined") % 12 + 1, F.lit(1))
    return cohorts.join(returned, ["joined", "month_number"], "left").select(
        first_day.alias("cohort"), "month_number", "users", count.alias("active"), (count / F.col("users")).alias("active_share"))
