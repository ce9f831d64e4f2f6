"""Reference SQL (DuckDB dialect) stating what the forum jobs return.

Views ``user_rows``, ``comment_rows`` and ``post_rows`` hold the raw dump
lines.  The tests compare these with the jobs of
:mod:`tallyloom.plans.forum`.
"""

from tallyloom.functions.states import STATE_CODES

_DATA = "regexp_matches(line, '^\\s*<row ')"


def _attr(name: str, line: str = "line") -> str:
    """Still-escaped attribute value, null when absent."""
    return (f"CASE WHEN regexp_matches({line}, '\\s{name}=\"[^\"]*\"') "
            f"THEN regexp_extract({line}, '\\s{name}=\"([^\"]*)\"', 1) END")


_USERS = f"SELECT line AS user_line, {_attr('Id')} AS user_key FROM user_rows WHERE {_DATA}"
_COMMENTS = (f"SELECT line AS comment_line, {_attr('UserId')} AS comment_key "
             f"FROM comment_rows WHERE {_DATA}")
_KEYED = f"""u AS (SELECT * FROM ({_USERS}) WHERE user_key IS NOT NULL),
c AS (SELECT * FROM ({_COMMENTS}) WHERE comment_key IS NOT NULL)"""

USER_COMMENT_JOIN_INNER = f"""WITH {_KEYED}
SELECT user_line, comment_line FROM u JOIN c ON user_key = comment_key"""

USER_COMMENT_JOIN_LEFT = f"""WITH {_KEYED}
SELECT user_line, comment_line FROM u LEFT JOIN c ON user_key = comment_key"""

USER_COMMENT_JOIN_RIGHT = f"""WITH {_KEYED}
SELECT user_line, comment_line FROM u RIGHT JOIN c ON user_key = comment_key"""

USER_COMMENT_JOIN_FULL = f"""WITH {_KEYED}
SELECT user_line, comment_line FROM u FULL JOIN c ON user_key = comment_key"""

USER_COMMENT_JOIN_ANTI = f"""WITH {_KEYED}
SELECT user_line, NULL::VARCHAR AS comment_line FROM u
WHERE user_key NOT IN (SELECT comment_key FROM c)
UNION ALL
SELECT NULL::VARCHAR AS user_line, comment_line FROM c
WHERE comment_key NOT IN (SELECT user_key FROM u)"""

_CURRENT = f"""cur AS (
  SELECT user_key, user_line, location, reputation, last_access FROM (
    SELECT *, row_number() OVER (PARTITION BY user_key
             ORDER BY last_access DESC NULLS LAST, user_line DESC) AS rn
    FROM (SELECT line AS user_line, {_attr('Id')} AS user_key,
                 {_attr('LastAccessDate')} AS last_access,
                 {_attr('Location')} AS location, {_attr('Reputation')} AS reputation
          FROM user_rows WHERE {_DATA})
    WHERE user_key IS NOT NULL)
  WHERE rn = 1)"""

COMMENT_USER_LOOKUP_INNER = f"""WITH {_KEYED}, {_CURRENT}
SELECT comment_line, user_line FROM c JOIN cur ON comment_key = cur.user_key"""

COMMENT_USER_LOOKUP_LEFT = f"""WITH {_KEYED}, {_CURRENT}
SELECT comment_line, user_line FROM c LEFT JOIN cur ON comment_key = cur.user_key"""

LATEST_USER_PER_ID = f"""WITH {_CURRENT}
SELECT user_key AS id, TRY_CAST(reputation AS INTEGER) AS reputation,
       last_access AS last_access_date, user_line AS line FROM cur"""

TAGGED_USER_COMMENT_UNION = f"""WITH {_KEYED}
SELECT user_key AS join_key, 'users' AS source, user_line AS line FROM u
UNION ALL
SELECT comment_key AS join_key, 'comments' AS source, comment_line AS line FROM c"""

TOP_TEN_COMMENTERS = f"""WITH {_KEYED}
SELECT row_number() OVER (ORDER BY comments DESC,
         TRY_CAST(user_id AS DECIMAL(38,0)) ASC NULLS LAST, user_id)::INTEGER AS rank,
       user_id, comments
FROM (SELECT comment_key AS user_id, count(*)::BIGINT AS comments FROM c GROUP BY 1)
ORDER BY rank LIMIT 10"""

_LABEL = ("CASE WHEN {loc} IS NULL OR {loc} = '' THEN 'NullOrEmpty' ELSE coalesce("
          "list_filter(string_split_regex(upper({loc}), '\\s'), lambda x: list_contains(["
          + ", ".join(f"'{c}'" for c in STATE_CODES) + "], x))[1], 'Unknown') END")

USER_STATE_LABELS = f"""SELECT id, location, {_LABEL.format(loc='location')} AS label
FROM (SELECT {_attr('Id')} AS id, {_attr('Location')} AS location FROM user_rows WHERE {_DATA})"""

USERS_PER_STATE = f"""SELECT label, count(*)::BIGINT AS users FROM ({USER_STATE_LABELS}) GROUP BY label"""

COMMENTS_PER_STATE = f"""WITH {_KEYED}, {_CURRENT}
SELECT {_LABEL.format(loc='cur.location')} AS label, count(*)::BIGINT AS comments
FROM c JOIN cur ON comment_key = cur.user_key GROUP BY 1"""

TOP_TEN_USERS_BY_REPUTATION = f"""
SELECT row_number() OVER (ORDER BY reputation DESC)::INTEGER AS rank, reputation, id, line
FROM (
  SELECT reputation, id, line, row_number() OVER (PARTITION BY reputation
           ORDER BY TRY_CAST(id AS DECIMAL(38,0)) DESC NULLS LAST, line DESC) AS rn
  FROM (SELECT {_attr('Id')} AS id, TRY_CAST({_attr('Reputation')} AS INTEGER) AS reputation, line
        FROM user_rows WHERE {_DATA})
  WHERE id IS NOT NULL AND reputation IS NOT NULL)
WHERE rn = 1 ORDER BY reputation DESC LIMIT 10"""

DISTINCT_COMMENTERS = f"""SELECT DISTINCT {_attr('UserId')} AS user_id FROM comment_rows
WHERE {_DATA} AND {_attr('UserId')} IS NOT NULL"""

_POST_TAGS = f"""posts AS (
  SELECT line, {_attr('Tags')} AS tags, {_attr('Body')} AS body FROM post_rows WHERE {_DATA}
)"""

# Tags hold no numeric references in these dumps' tag lists; the four named
# entities and &amp; (last) decode them.
_DECODED_TAGS = ("replace(replace(replace(replace(replace(tags, '&lt;', '<'), '&gt;', '>'), "
                 "'&quot;', '\"'), '&apos;', ''''), '&amp;', '&')")

BIN_POSTS_BY_TAG = f"""WITH {_POST_TAGS},
tagged AS (SELECT line, body, unnest(regexp_extract_all({_DECODED_TAGS}, '<([^<>]*)>', 1)) AS tag
           FROM posts WHERE tags IS NOT NULL)
SELECT lower(tag) || '-tag' AS bin, line FROM tagged
WHERE lower(tag) IN ('hadoop', 'pig', 'hive', 'hbase')
UNION ALL
SELECT 'hadoop-post' AS bin, line FROM posts
WHERE tags IS NOT NULL AND body IS NOT NULL AND contains(lower(body), 'hadoop')"""

POST_BIN_COUNTS = f"SELECT bin, count(*)::BIGINT AS rows FROM ({BIN_POSTS_BY_TAG}) GROUP BY bin"

_CREATED = _attr("CreationDate")
COMMENT_ACTIVITY_BY_MONTH = f"""
SELECT year(ts)::INTEGER AS year, month(ts)::INTEGER AS month, count(*)::BIGINT AS comments
FROM (SELECT CASE WHEN regexp_full_match({_CREATED},
                     '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,9}})?')
                  THEN TRY_CAST({_CREATED} AS TIMESTAMP) END AS ts
      FROM comment_rows WHERE {_DATA})
GROUP BY 1, 2"""
