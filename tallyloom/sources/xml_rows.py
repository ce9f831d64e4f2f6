"""Line-oriented XML dumps (users, comments, posts) as DataFrames.

A dump is a text table with one ``<row Name="value" ... />`` element per
line, framed by a declaration and root tags.  :func:`row_lines` keeps the
data lines and :func:`typed_rows` decodes and types their attributes for the
ingest tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.parsing import parse_int, parse_iso_timestamp, parse_long
from tallyloom.functions.xml import (
    attribute, attribute_map, bracketed_items, is_row_line, xml_unescape)

# Attributes of each dump: attribute name, column name and type.  "tags"
# is a decoded '<a><b>' list turned into array<string>.
USER_FIELDS = (
    ("Id", "id", "long"), ("Reputation", "reputation", "int"),
    ("CreationDate", "creation_date", "timestamp"), ("DisplayName", "display_name", "string"),
    ("LastAccessDate", "last_access_date", "timestamp"), ("WebsiteUrl", "website_url", "string"),
    ("Location", "location", "string"), ("AboutMe", "about_me", "string"),
    ("Views", "views", "int"), ("UpVotes", "up_votes", "int"),
    ("DownVotes", "down_votes", "int"), ("AccountId", "account_id", "long"),
)
COMMENT_FIELDS = (
    ("Id", "id", "long"), ("PostId", "post_id", "long"), ("Score", "score", "int"),
    ("Text", "text", "string"), ("CreationDate", "creation_date", "timestamp"),
    ("UserId", "user_id", "long"), ("UserDisplayName", "user_display_name", "string"),
)
POST_FIELDS = (
    ("Id", "id", "long"), ("PostTypeId", "post_type_id", "int"),
    ("ParentId", "parent_id", "long"), ("AcceptedAnswerId", "accepted_answer_id", "long"),
    ("CreationDate", "creation_date", "timestamp"), ("Score", "score", "int"),
    ("ViewCount", "view_count", "int"), ("Body", "body", "string"),
    ("OwnerUserId", "owner_user_id", "long"), ("Title", "title", "string"),
    ("Tags", "tags", "tags"), ("AnswerCount", "answer_count", "int"),
    ("CommentCount", "comment_count", "int"),
)


def read_xml_rows(spark, paths, fields=None) -> DataFrame:
    """Read dump files (plain or compressed text) as data lines with their
    attribute map, or, given ``fields``, as decoded typed columns."""
    lines = spark.read.text(paths).withColumnRenamed("value", "line")
    rows = row_lines(lines)
    if fields is not None:
        return typed_rows(rows, fields)
    return rows.select("line", attribute_map("line").alias("attributes"))


def row_lines(dump: DataFrame, line: str = "line") -> DataFrame:
    """Only the data lines of a dump."""
    return dump.where(is_row_line(line))


_PARSERS = {"long": parse_long, "int": parse_int, "timestamp": parse_iso_timestamp,
            "tags": bracketed_items, "string": lambda text: text}


def latest_exports(rows: DataFrame, line: str = "line") -> DataFrame:
    """One line for each ``Id`` of a dump: of several, as left by repeated
    exports, the greatest text.  Lines without a readable Id are left out."""
    keyed = rows.select(parse_long(xml_unescape(attribute(line, "Id"))).alias("__id"), line)
    return keyed.where("__id is not null").groupBy("__id").agg(F.max(line).alias(line)).select(line)


def typed_rows(rows: DataFrame, fields, line: str = "line") -> DataFrame:
    """Decoded, typed columns for every data line (absent attributes null).

    The attribute map is built once per line.  Each value is decoded once and
    then parsed, so ``&#49;2`` is the number 12.
    """
    attrs = rows.select(attribute_map(line).alias("__attrs"))
    return attrs.select(*[_PARSERS[kind](xml_unescape(F.col("__attrs")[attr])).alias(col)
                          for attr, col, kind in fields])
