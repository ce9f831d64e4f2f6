"""Output writers: delimited text, routed and binned outputs, ordered groups.

Formatting happens only here, at the edge; the jobs keep typed columns.
Every writer refuses a path that already exists unless the caller passes
``mode="overwrite"`` (or "append"), so no job deletes data it was pointed
at by mistake.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions import as_col


def delimited_line(cols, sep: str = "\t") -> Column:
    """Join columns as text; a null becomes an empty field.

    ``array_join`` with a null replacement keeps every field in place,
    unlike ``concat_ws`` which would skip nulls and shift later fields.
    """
    return F.array_join(F.array(*[as_col(c).cast("string") for c in cols]), sep, "")


def write_delimited(df: DataFrame, path: str, sep: str = "\t", cols=None,
                    mode: str = "errorifexists", compression: str | None = None) -> None:
    """Write unquoted delimited text, one row per line, nulls as empty fields."""
    cols = cols or df.columns
    writer = df.select(delimited_line(cols, sep).alias("value")).write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def write_lines(df: DataFrame, path: str, col="line", mode: str = "errorifexists") -> None:
    """Write one text column as lines."""
    df.select(as_col(col).alias("value")).write.mode(mode).text(path)


def write_bins(df: DataFrame, path: str, bin_col: str = "bin", line_col: str = "line",
               mode: str = "errorifexists") -> None:
    """One named output folder per bin (``bin=<name>/``), written in one pass."""
    df.select(bin_col, line_col).write.mode(mode).partitionBy(bin_col).text(path)


def write_routed_sorted(df: DataFrame, path: str, route: Column, order_by: list,
                        text: Column | None = None, partitions: int | None = None,
                        mode: str = "errorifexists") -> None:
    """Route rows to named outputs (``route=<r>/``), each sorted by ``order_by``.

    Rows are range-partitioned on (route, order keys), so a large route is
    spread over several tasks and written as several part files whose
    names follow the sort order; reading an output's part files in name
    order yields its rows in order.  A route therefore never has to fit in
    one task.
    """
    from tallyloom.operators.ordering import secondary_sort
    ordered = secondary_sort(df.withColumn("route", route), ["route"], order_by, n=partitions)
    if text is not None:
        ordered.select("route", text.alias("value")).write.mode(mode) \
            .partitionBy("route").text(path)
    else:
        ordered.write.mode(mode).partitionBy("route").parquet(path)


def write_grouped_sorted(df: DataFrame, path: str, group: str, order_by: list,
                         spread: Column | None = None, partitions: int | None = None,
                         mode: str = "errorifexists", fmt: str = "parquet") -> None:
    """Write each group's rows together (``<group>=<g>/``), ordered by ``order_by``.

    A secondary sort: range partitioning on (group, order keys, spread)
    keeps each group in one output folder, in order across the folder's
    part files, while a hot group is still split over many tasks.
    """
    from tallyloom.operators.ordering import secondary_sort
    ordered = secondary_sort(df, [group], order_by, spread=spread, n=partitions)
    ordered.write.mode(mode).partitionBy(group).format(fmt).save(path)


def xml_row_text(attrs: Column) -> Column:
    """'<row Name="value" ... />' from a map of already escaped values,
    attributes in name order, each followed by one space."""
    entries = F.array_sort(F.map_entries(attrs))
    body = F.array_join(F.transform(entries, lambda e: F.concat(
        e["key"], F.lit('="'), e["value"], F.lit('" '))), "")
    return F.concat(F.lit("<row "), body, F.lit("/>"))


def write_xml_rows(df: DataFrame, path: str, attributes: str = "attributes",
                   mode: str = "errorifexists") -> None:
    """Write one XML row element per line from a map column of escaped values."""
    df.select(xml_row_text(F.col(attributes)).alias("value")).write.mode(mode).text(path)


def write_single_row(df: DataFrame, path: str, sep: str = "\t", mode: str = "errorifexists") -> None:
    """Write a small, already aggregated result as one text file."""
    df.coalesce(1).select(delimited_line(df.columns, sep).alias("value")) \
        .write.mode(mode).text(path)
