"""Reference SQL (DuckDB dialect) for the record jobs: each returns every
input record unchanged, so the multiset of (key, value) is the table's."""

ALL_RECORDS = "SELECT key, value FROM sort_records"

TOTAL_SORT_RECORDS = ALL_RECORDS
SORT_RECORDS_WITHIN_PARTITIONS = ALL_RECORDS
SORT_RECORDS_FILE_ROUNDTRIP = ALL_RECORDS
