"""tallyloom: batch analytics jobs on Spark DataFrames.

The library covers five families of work:

* flights   - on-time flight records: typed ingest, validation, same-day
              two-leg connections and per-airline monthly delay profiles;
* forum     - line-oriented XML dumps of users, comments and posts: typed
              ingest, joins, lookups, top-k, distinct values, labels, bins,
              anonymizing and shuffling;
* text      - word counts, tokenizing, whole-line grep, sampling, top words
              and sketches over free text lines;
* weather   - fixed-width weather records: parsing, validity rules, yearly
              maxima and sorted yearly outputs;
* records   - binary key/value records: partitioned, total and secondary
              sorts and key/value container files.

Operators are ``DataFrame -> DataFrame`` functions (``tallyloom.operators``)
built from Spark's own column expressions, so Catalyst plans and optimizes
the whole job.  ``tallyloom.plans`` assembles them into named jobs that read
a folder of Parquet tables, and ``tallyloom.streaming`` holds the
restartable Structured Streaming versions.
"""

__version__ = "0.1.0"
