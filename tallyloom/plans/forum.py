"""Forum dump jobs: ingest, joins, lookups, top-k, labels, bins, anonymizing.

Inputs are the ``user_rows``, ``comment_rows`` and ``post_rows`` text
tables (one XML element per line).  Unless a job says it decodes, keys and
values are compared as the still-escaped attribute text, so '7' and '07'
are different ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.parsing import parse_iso_timestamp
from tallyloom.functions.states import state_label
from tallyloom.functions.xml import (ATTRIBUTE, attribute, attribute_map, bracketed_items,
                                     xml_unescape)
from tallyloom.operators.aggregates import approx_distinct, count_by, distinct_values
from tallyloom.operators.joins import equi_join, latest_per_key, lookup_join, union_tagged
from tallyloom.operators.ordering import shuffle_rows, top_k, top_k_distinct
from tallyloom.sources import read_table
from tallyloom.sources.sinks import write_bins, write_delimited, write_lines, xml_row_text
from tallyloom.sources.xml_rows import (
    COMMENT_FIELDS, POST_FIELDS, USER_FIELDS, row_lines, typed_rows)

# The bins of the post router: tags matched whole and case-blind, and the
# word searched for in bodies.
BIN_TAGS = ("hadoop", "pig", "hive", "hbase")
BODY_WORD = "hadoop"


def user_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return row_lines(read_table(spark, base_dir, "user_rows"))


def comment_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return row_lines(read_table(spark, base_dir, "comment_rows"))


def post_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return row_lines(read_table(spark, base_dir, "post_rows"))


def _keyed_users(spark, base_dir) -> DataFrame:
    return user_lines(spark, base_dir).select(
        F.col("line").alias("user_line"), attribute("line", "Id").alias("user_key"))


def _keyed_comments(spark, base_dir) -> DataFrame:
    return comment_lines(spark, base_dir).select(
        F.col("line").alias("comment_line"), attribute("line", "UserId").alias("comment_key"))


def _current_users(spark, base_dir, *extra: str) -> DataFrame:
    """Users with an Id and the snapshot ordering (LastAccessDate, line)."""
    users = user_lines(spark, base_dir).select(
        F.col("line").alias("user_line"), attribute("line", "Id").alias("user_key"),
        attribute("line", "LastAccessDate").alias("last_access"),
        *[attribute("line", name).alias(name.lower()) for name in extra])
    return users


# ---------------------------------------------------------------------------
# Ingest
# ---------------------------------------------------------------------------

def ingest_user_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded, typed users: one row per user data line."""
    return typed_rows(user_lines(spark, base_dir), USER_FIELDS)


def ingest_comment_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded, typed comments: one row per comment data line."""
    return typed_rows(comment_lines(spark, base_dir), COMMENT_FIELDS)


def ingest_post_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded, typed posts, tags as a list: one row per post data line."""
    return typed_rows(post_lines(spark, base_dir), POST_FIELDS)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store an ingested table as Parquet."""
    df.write.mode(mode).parquet(path)


def xml_row_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every data line of the three dumps with its source and attribute map."""
    tagged = union_tagged(users=user_lines(spark, base_dir),
                          comments=comment_lines(spark, base_dir),
                          posts=post_lines(spark, base_dir))
    return tagged.select("source", "line", attribute_map("line").alias("attributes"))


# ---------------------------------------------------------------------------
# Joins and lookups
# ---------------------------------------------------------------------------

def user_comment_join(spark: SparkSession, base_dir: str, how: str) -> DataFrame:
    """User lines joined to comment lines on Id = UserId (as text).

    ``how`` is inner, left, right, full or anti (both sides' unmatched
    lines).  Lines lacking their key never appear.
    """
    joined = equi_join(_keyed_users(spark, base_dir), _keyed_comments(spark, base_dir),
                       "user_key", "comment_key", how)
    return joined.select("user_line", "comment_line")


def user_comment_join_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (user line, comment line) pair of one user."""
    return user_comment_join(spark, base_dir, "inner")


def user_comment_join_left(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs plus users without comments."""
    return user_comment_join(spark, base_dir, "left")


def user_comment_join_right(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs plus comments whose user has no record."""
    return user_comment_join(spark, base_dir, "right")


def user_comment_join_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs plus the unmatched lines of both sides."""
    return user_comment_join(spark, base_dir, "full")


def user_comment_join_anti(spark: SparkSession, base_dir: str) -> DataFrame:
    """Only the unmatched lines of both sides."""
    return user_comment_join(spark, base_dir, "anti")


def write_joined_lines(df: DataFrame, path: str) -> None:
    """Tab-separated line pairs, a missing side written empty."""
    write_delimited(df, path, sep="\t")


def comment_user_lookup(spark: SparkSession, base_dir: str, how: str) -> DataFrame:
    """Each comment line with its author's current user line.

    The current line of a user id is the one with the greatest
    LastAccessDate text (missing lowest), then the greatest line text.
    """
    joined = lookup_join(_keyed_comments(spark, base_dir), _current_users(spark, base_dir),
                         "comment_key", "user_key", ["last_access", "user_line"], how)
    return joined.select("comment_line", "user_line")


def comment_user_lookup_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comments with a known author, each with that author's current line."""
    return comment_user_lookup(spark, base_dir, "inner")


def comment_user_lookup_left(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every comment with a UserId, user_line null when the author is unknown."""
    return comment_user_lookup(spark, base_dir, "left")


def tagged_user_comment_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """User lines (key Id) and comment lines (key UserId) stacked and tagged."""
    users = _keyed_users(spark, base_dir).select(
        F.col("user_key").alias("join_key"), F.col("user_line").alias("line"))
    comments = _keyed_comments(spark, base_dir).select(
        F.col("comment_key").alias("join_key"), F.col("comment_line").alias("line"))
    stacked = union_tagged(users=users.where(F.col("join_key").isNotNull()),
                           comments=comments.where(F.col("join_key").isNotNull()))
    return stacked.select("join_key", "source", "line")


def latest_user_per_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current snapshot of every user id."""
    return current_user_table(_current_users(spark, base_dir, "Reputation"))


def current_user_table(users: DataFrame) -> DataFrame:
    """Reduce keyed user snapshots to one row per id (latest wins)."""
    latest = latest_per_key(users, "user_key", ["last_access", "user_line"])
    return latest.select(F.col("user_key").alias("id"),
                         F.col("reputation").try_cast("int").alias("reputation"),
                         F.col("last_access").alias("last_access_date"),
                         F.col("user_line").alias("line"))


def merge_user_snapshots(current: DataFrame | None, new_lines: DataFrame) -> DataFrame:
    """Merge new user lines into a current users table keyed by id.

    ``current`` has the columns of :func:`latest_user_per_id` (or is None
    for the first load); ``new_lines`` is a text table of user dump lines.
    Older snapshots are replaced: per id the greatest (LastAccessDate,
    line) survives.  Write the result to a new location, then switch
    readers to it.
    """
    fresh = row_lines(new_lines).select(
        F.col("line").alias("user_line"), attribute("line", "Id").alias("user_key"),
        attribute("line", "LastAccessDate").alias("last_access"),
        attribute("line", "Reputation").alias("reputation"))
    if current is not None:
        old = current.select(F.col("line").alias("user_line"), F.col("id").alias("user_key"),
                             F.col("last_access_date").alias("last_access"),
                             F.col("reputation").cast("string").alias("reputation"))
        fresh = old.unionByName(fresh)
    return current_user_table(fresh)


# ---------------------------------------------------------------------------
# Counts, top-k, labels
# ---------------------------------------------------------------------------

def top_ten_commenters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten UserIds with the most comments (ties: smaller id first)."""
    counts = (_keyed_comments(spark, base_dir).where(F.col("comment_key").isNotNull())
              .groupBy(F.col("comment_key").alias("user_id"))
              .agg(F.count("*").alias("comments")))
    numeric = F.col("user_id").try_cast("decimal(38,0)")
    ranked = top_k(counts, 10, [-F.col("comments"), numeric.isNull(), numeric, F.col("user_id")])
    return ranked.select("rank", "user_id", "comments")


def top_ten_users_by_reputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """One user line for each of the ten highest distinct reputations:
    the greatest Id (as an integer), then the greatest line."""
    users = user_lines(spark, base_dir).select(
        attribute("line", "Id").alias("id"),
        attribute("line", "Reputation").try_cast("int").alias("reputation"),
        F.col("line"))
    users = users.where(F.col("id").isNotNull())
    top = top_k_distinct(users, "reputation", 10,
                         pick=[F.col("id").try_cast("decimal(38,0)"), F.col("line")])
    return top.select("rank", "reputation", "id", "line")


def user_state_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user line's Id, Location text and derived state label."""
    users = user_lines(spark, base_dir).select(
        attribute("line", "Id").alias("id"), attribute("line", "Location").alias("location"))
    return users.withColumn("label", state_label("location"))


def users_per_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """User lines per state label, fallback labels included."""
    return count_by(user_state_labels(spark, base_dir), "label", "users")


def comments_per_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comments per state label of their author's current user line.

    Comments are counted per author first, so only one row per author
    meets the user table in the join.
    """
    per_author = (_keyed_comments(spark, base_dir).where(F.col("comment_key").isNotNull())
                  .groupBy("comment_key").agg(F.count("*").alias("n")))
    current = latest_per_key(_current_users(spark, base_dir, "Location"), "user_key",
                             ["last_access", "user_line"])
    joined = per_author.join(current, per_author["comment_key"] == current["user_key"], "inner")
    return (joined.groupBy(state_label("location").alias("label"))
            .agg(F.sum("n").cast("long").alias("comments")))


def distinct_commenters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct UserId texts of comments."""
    ids = comment_lines(spark, base_dir).select(attribute("line", "UserId").alias("user_id"))
    return distinct_values(ids, "user_id")


def distinct_commenter_count_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct commenting UserIds."""
    ids = comment_lines(spark, base_dir).select(attribute("line", "UserId").alias("user_id"))
    return approx_distinct(ids, "user_id", "estimate", rsd=0.01)


def comment_activity_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comments per calendar month (UTC) of their CreationDate; comments
    without a readable date form one row with null year and month."""
    created = parse_iso_timestamp(attribute("line", "CreationDate"))
    dated = comment_lines(spark, base_dir).select(
        F.year(created).alias("year"), F.month(created).alias("month"))
    return dated.groupBy("year", "month").agg(F.count("*").alias("comments"))


# ---------------------------------------------------------------------------
# Anonymizing, shuffling, binning
# ---------------------------------------------------------------------------

# Attributes removed by the anonymizer, and the date attribute cut at 'T'.
IDENTIFYING_ATTRIBUTES = ("Id", "UserId")
DATE_ATTRIBUTE = "CreationDate"


def anonymized_line(attrs, drop=IDENTIFYING_ATTRIBUTES, date_attr=DATE_ATTRIBUTE):
    """'<row Name="value" ... />' without identifying attributes, the date
    cut at 'T', attributes sorted by name, values written as they were."""
    kept = F.map_filter(attrs, lambda k, v: ~k.isin(list(drop)))
    cut = F.transform_values(kept, lambda k, v: F.when(k == date_attr, F.substring_index(v, "T", 1))
                             .otherwise(v))
    return xml_row_text(cut)


def anonymized_comment_outputs(spark: SparkSession, base_dir: str, outputs: int = 10,
                               seed: int = 0) -> DataFrame:
    """Anonymized comment lines in random order, each with its ``output``."""
    # A line has a non-empty attribute map exactly when the attribute pattern
    # occurs in it; testing that is one regex search instead of a second parse.
    with_attrs = comment_lines(spark, base_dir).where(F.col("line").rlike(ATTRIBUTE))
    lines = with_attrs.select(anonymized_line(attribute_map("line")).alias("line"))
    return shuffle_rows(lines, seed, outputs)


def anonymize_comments(spark: SparkSession, base_dir: str, outputs: int = 10,
                       seed: int = 0) -> DataFrame:
    """Comment lines without Id and UserId, dates cut to the day, in random order."""
    return anonymized_comment_outputs(spark, base_dir, outputs, seed).drop("output")


def shuffled_comment_outputs(spark: SparkSession, base_dir: str, outputs: int = 10,
                             seed: int = 0) -> DataFrame:
    """Every comment dump line in a seeded random order, each with its ``output``."""
    lines = read_table(spark, base_dir, "comment_rows").select("line")
    return shuffle_rows(lines, seed, outputs)


def shuffle_comment_rows(spark: SparkSession, base_dir: str, outputs: int = 10,
                         seed: int = 0) -> DataFrame:
    """Every comment dump line, unchanged, in a seeded random order."""
    return shuffled_comment_outputs(spark, base_dir, outputs, seed).drop("output")


def write_shuffled_lines(df: DataFrame, path: str) -> None:
    """Lines as text; with an ``output`` column one folder per output."""
    if "output" in df.columns:
        df.select("output", F.col("line").alias("value")).write.mode("errorifexists") \
            .partitionBy("output").text(path)
    else:
        write_lines(df, path)


def post_bins(posts: DataFrame, tags=BIN_TAGS, body_word=BODY_WORD) -> DataFrame:
    """(bin, line) emissions of tagged posts.

    Each decoded tag equal to one of ``tags`` (case-blind) emits
    '<tag>-tag', a repeated tag twice; a body containing ``body_word``
    (case-blind, anywhere) emits '<word>-post'.  Posts without Tags emit
    nothing.
    """
    raw_tags = attribute("line", "Tags")
    body = attribute("line", "Body")
    listed = bracketed_items(xml_unescape(raw_tags))
    wanted = F.array(*[F.lit(t) for t in tags])
    tag_bins = F.transform(F.filter(listed, lambda t: F.array_contains(wanted, F.lower(t))),
                           lambda t: F.concat(F.lower(t), F.lit("-tag")))
    body_bin = F.when(body.isNotNull() & F.lower(body).contains(body_word),
                      F.array(F.lit(f"{body_word}-post"))).otherwise(F.array().cast("array<string>"))
    return (posts.where(raw_tags.isNotNull())
            .select(F.explode(F.concat(tag_bins, body_bin)).alias("bin"), "line"))


def bin_posts_by_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tagged posts routed to the hadoop, pig, hive, hbase and hadoop-post bins."""
    return post_bins(post_lines(spark, base_dir))


def write_post_bins(bins: DataFrame, path: str) -> None:
    """One output folder per bin, all written in one pass."""
    write_bins(bins, path)


def post_bin_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Emissions per bin."""
    return count_by(bin_posts_by_tag(spark, base_dir), "bin", "rows")
