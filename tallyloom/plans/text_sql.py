"""Reference SQL (DuckDB dialect) stating what the text jobs return.

The view ``corpus_lines`` holds the raw lines.  The tests compare these
with the jobs of :mod:`tallyloom.plans.text`.
"""

_TOKENS = "SELECT unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS token FROM corpus_lines"

WORD_COUNT = f"SELECT token AS word, count(*)::BIGINT AS count FROM ({_TOKENS}) GROUP BY token"

TOKENIZE_LINES = _TOKENS

WORD_COUNT_M_TO_Q = f"""
SELECT word, count, CASE lower(substr(word, 1, 1)) WHEN 'm' THEN 0 WHEN 'n' THEN 1
         WHEN 'o' THEN 2 WHEN 'p' THEN 3 WHEN 'q' THEN 4 END::INTEGER AS bucket
FROM ({WORD_COUNT})
WHERE lower(substr(word, 1, 1)) IN ('m', 'n', 'o', 'p', 'q')"""

TOP_WORDS = f"""
SELECT word, count, row_number() OVER (ORDER BY count DESC, word ASC)::INTEGER AS rank
FROM ({WORD_COUNT}) ORDER BY rank LIMIT 100"""

# The sentence pattern '[A-Z].*[.!?]' matched against the whole line, with
# '.' spelled out as "any character but a line terminator".
GREP_LINES = """
SELECT line FROM corpus_lines
WHERE regexp_full_match(line, '[A-Z][^\\n\\r\\x{85}\\x{2028}\\x{2029}]*[.!?]')"""

SAMPLE_LINES_KEYED = """
SELECT line FROM corpus_lines
WHERE CAST(('0x' || substr(md5('42:' || line), 1, 16)) AS UBIGINT)::HUGEINT * 100
      < 10::HUGEINT * 18446744073709551616::HUGEINT"""
