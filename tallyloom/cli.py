"""Run one job end to end: read a folder of tables, write the job's outputs.

    spark-submit --py-files tallyloom.zip -m tallyloom.cli <job> <tables> <out>
    python -m tallyloom <job> <tables> <out>

Each job is its builder (a function of the session and the table folder)
and its writer, which stores the result in the form the job calls for:
delimited text, routed or grouped sorted outputs, bins, SequenceFiles or
Parquet tables.  ``python -m tallyloom --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import json
import os
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans import dump_reports, flights, forecast, forum, records, text, threads, weather
from tallyloom.session import path_kind
from tallyloom.sources.sequence import RECORD_TYPES
from tallyloom.sources.sinks import write_delimited, write_lines
from tallyloom.streaming import jobs as streaming


def _parquet(df: DataFrame, out: str) -> None:
    df.write.mode("errorifexists").parquet(out)


def _tab_text(df: DataFrame, out: str) -> None:
    write_delimited(df, out, sep="\t")


def _connections(spark, tables, out):
    return flights.write_connection_report(flights.ord_jfk_connections(spark, tables), out)


def _connections_1988(spark, tables, out):
    return flights.write_connection_report(flights.ord_jfk_connections_1988(spark, tables), out)


def _strict(spark, tables, out):
    return flights.write_strict_connections(spark, tables, out)


def _integer(spark, tables, out):
    return flights.write_strict_connections(spark, tables, out, integer_average=True)


def _merge_users(spark, tables, out):
    """Merge the user dump into the users table at ``out/current`` (if any),
    writing the new version to ``out/next``."""
    current_path = os.path.join(out, "current")
    current = spark.read.parquet(current_path) if path_kind(spark, current_path) else None
    lines = spark.read.parquet(os.path.join(tables, "user_rows.parquet"))
    _parquet(forum.merge_user_snapshots(current, lines), os.path.join(out, "next"))


def _sort_record_file(spark, source, out, key_type="binary", value_type="binary", outputs=records.OUTPUTS):
    records.sort_record_file(spark, source, out, key_type, value_type, outputs)


_sort_record_file.settings = ("key_type", "value_type", "outputs")


def _write(builder: Callable, writer: Callable, *settings: str) -> Callable:
    """A job whose builder also takes the named command-line ``settings``."""
    def run(spark: SparkSession, tables: str, out: str, **given):
        return writer(builder(spark, tables, **given), out)
    run.settings = settings
    return run


# Job name -> function (spark, tables, out) that builds and writes the result.
JOBS: dict[str, Callable] = {
    "ord_jfk_connections": _connections,
    "ord_jfk_connections_1988": _connections_1988,
    "strict_connections_dec_jan": _strict,
    "connections_integer_average": _integer,
    "ord_jfk_connection_average": _write(flights.ord_jfk_connection_average, _tab_text),
    "connection_delay_by_hub": _write(flights.connection_delay_by_hub, _tab_text),
    "connection_delay_by_month": _write(flights.connection_delay_by_month, _tab_text),
    "flight_record_quarantine": lambda s, t, o: flights.write_flight_quarantine(s, t, o),
    "ingest_flight_records": _write(flights.ingest_flight_records, flights.write_flight_table),
    # <tables> is here a folder (or glob) of quoted 55-column flight CSV files
    "ingest_flight_csv": _write(flights.ingest_flight_csv, flights.write_flight_table),
    "airline_monthly_delay_profile": _write(flights.airline_monthly_delay_profile,
                                            flights.write_airline_profiles),
    "airline_monthly_average_delay": _write(flights.airline_monthly_average_delay, _tab_text),
    "airline_monthly_profile_wide": _write(flights.airline_monthly_profile_wide, _tab_text),
    "flights_by_airline_sorted": _write(flights.flights_by_airline_sorted,
                                        flights.write_flights_by_airline),
    "airline_monthly_delay_by_year": _write(flights.airline_monthly_delay_by_year, _tab_text),
    "missed_connections_by_hub": _write(flights.missed_connections_by_hub, _tab_text),
    "route_reliability_report": _write(flights.route_reliability_report, _tab_text),
    "arrival_delay_forecast": _write(forecast.arrival_delay_forecast, _parquet),
    "question_threads": _write(threads.question_threads, _parquet),
    "answer_authority_rank": _write(threads.answer_authority_rank, _tab_text),
    "forum_broken_references": _write(dump_reports.forum_broken_references, _tab_text),
    "user_retention_by_cohort": _write(dump_reports.user_retention_by_cohort, _tab_text),
    "ingest_user_rows": _write(forum.ingest_user_rows, _parquet),
    "ingest_comment_rows": _write(forum.ingest_comment_rows, _parquet),
    "ingest_post_rows": _write(forum.ingest_post_rows, _parquet),
    "user_comment_join_inner": _write(forum.user_comment_join_inner, forum.write_joined_lines),
    "user_comment_join_left": _write(forum.user_comment_join_left, forum.write_joined_lines),
    "user_comment_join_right": _write(forum.user_comment_join_right, forum.write_joined_lines),
    "user_comment_join_full": _write(forum.user_comment_join_full, forum.write_joined_lines),
    "user_comment_join_anti": _write(forum.user_comment_join_anti, forum.write_joined_lines),
    "comment_user_lookup_inner": _write(forum.comment_user_lookup_inner, forum.write_joined_lines),
    "comment_user_lookup_left": _write(forum.comment_user_lookup_left, forum.write_joined_lines),
    "top_ten_commenters": _write(forum.top_ten_commenters, _tab_text),
    "top_ten_users_by_reputation": _write(forum.top_ten_users_by_reputation, _tab_text),
    "users_per_state": _write(forum.users_per_state, _tab_text),
    "comments_per_state": _write(forum.comments_per_state, _tab_text),
    "distinct_commenters": _write(forum.distinct_commenters, _tab_text),
    "anonymize_comments": _write(forum.anonymized_comment_outputs, forum.write_shuffled_lines,
                                 "outputs", "seed"),
    "shuffle_comment_rows": _write(forum.shuffled_comment_outputs, forum.write_shuffled_lines,
                                   "outputs", "seed"),
    "bin_posts_by_tag": _write(forum.bin_posts_by_tag, forum.write_post_bins),
    "post_bin_counts": _write(forum.post_bin_counts, _tab_text),
    "latest_user_per_id": _merge_users,
    "comment_activity_by_month": _write(forum.comment_activity_by_month, _tab_text),
    "word_count": _write(text.word_count, text.write_word_counts),
    "word_count_m_to_q": _write(text.word_count_m_to_q, text.write_bucketed_word_counts),
    # <tables> is here a folder that holds folders of text files
    "text_file_word_index": lambda s, t, o: _parquet(text.text_file_word_index(s, os.path.join(t, "*")), o),
    "top_words": _write(text.top_words, _tab_text),
    "grep_lines": _write(text.grep_lines, write_lines, "pattern"),
    "sample_lines": _write(text.sample_lines, write_lines, "percent", "seed"),
    "sample_lines_keyed": _write(text.sample_lines_keyed, write_lines, "percent", "seed"),
    "heavy_hitter_words_approx": _write(text.heavy_hitter_words_approx, _tab_text),
    "max_temperature_per_year": _write(weather.max_temperature_per_year,
                                       weather.write_yearly_maxima),
    "hottest_reading_per_year": _write(weather.hottest_reading_per_year,
                                       weather.write_hottest_by_year),
    "parse_weather_readings": _write(weather.parse_weather_readings, weather.write_weather_table),
    "weather_by_year_sorted": _write(weather.weather_by_year_sorted, weather.write_weather_by_year),
    "weather_monthly_extremes": _write(weather.weather_monthly_extremes, _tab_text),
    "total_sort_records": _write(records.total_sort_outputs, records.write_records),
    "sort_records_within_partitions": _write(records.partitioned_sort_outputs,
                                             records.write_records),
    # <tables> is here a folder of SequenceFiles
    "sort_record_file": _sort_record_file,
}


def _streaming_job(runner: Callable, source_table: str, *keys: str) -> Callable:
    def run(spark, tables, out):
        return runner(spark, os.path.join(tables, f"{source_table}.parquet"),
                      os.path.join(out, "result"), os.path.join(out, "checkpoint"), *keys)
    return run


STREAMING_JOBS: dict[str, Callable] = {
    "word_count_streaming": _streaming_job(streaming.run_word_count, "corpus_lines"),
    "grep_streaming": _streaming_job(streaming.run_grep, "corpus_lines", text.SENTENCE_PATTERN),
    "max_temperature_streaming": _streaming_job(streaming.run_max_temperature, "weather_lines"),
    "airline_monthly_average_streaming": _streaming_job(streaming.run_airline_monthly_average,
                                                        "flights"),
    "flight_ingest_streaming": lambda s, t, o: streaming.run_flight_ingest(
        s, os.path.join(t, "flights.parquet"), os.path.join(o, "table"),
        os.path.join(o, "quarantine"), os.path.join(o, "checkpoint")),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallyloom", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables", nargs="?",
                        help="folder of input Parquet tables (CSV files for ingest_flight_csv)")
    parser.add_argument("out", nargs="?", help="output folder")
    parser.add_argument("--pattern", help="regular expression a whole line must match (grep_lines)")
    parser.add_argument("--percent", type=float, help="share of lines to keep (sample_lines, sample_lines_keyed)")
    parser.add_argument("--seed", type=int, help="seed of a sampling or shuffling job")
    parser.add_argument("--outputs", type=int, help="number of output folders of a shuffling job or sort_record_file")
    parser.add_argument("--key-type", help="type of the keys (sort_record_file): " + ", ".join(RECORD_TYPES))
    parser.add_argument("--value-type", help="type of the values (sort_record_file)")
    parser.add_argument("--list", action="store_true", help="print the job names")
    args = parser.parse_args(argv)
    names = sorted({**JOBS, **STREAMING_JOBS})
    if args.list or not args.job:
        print("\n".join(names))
        return 0
    if args.job not in names or not args.tables or not args.out:
        parser.error(f"give a job ({', '.join(names)}), a table folder and an output folder")
    run = JOBS.get(args.job) or STREAMING_JOBS[args.job]
    given = {name: value for name in ("pattern", "percent", "seed", "outputs", "key_type", "value_type")
             if (value := getattr(args, name)) is not None}
    unknown = set(given) - set(getattr(run, "settings", ()))
    if unknown:
        parser.error(f"{args.job} takes no --{', --'.join(sorted(unknown)).replace('_', '-')}")
    from tallyloom.session import build_session
    spark = build_session(app_name=f"tallyloom-{args.job}")
    result = run(spark, args.tables, args.out, **given)
    if isinstance(result, dict):
        print(json.dumps(result, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
