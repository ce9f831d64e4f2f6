"""Reference SQL (DuckDB dialect) stating what the flight jobs return.

Each constant is a complete query over a view named ``flights`` holding the
raw text table.  The tests run them in DuckDB and compare the results with
the Spark jobs of the same name in :mod:`tallyloom.plans.flights`.
"""

# Text-to-type rules shared by every query: integers are whole decimal
# text, flags are numbers cut to their integer part, dates are yyyy-MM-dd.
_INT = "CASE WHEN regexp_full_match({c}, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim({c}) AS {t}) END"
_FLAG = "TRY_CAST(trunc(TRY_CAST({c} AS DOUBLE)) AS INTEGER)"
_DATE = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
         "THEN TRY_CAST({c} AS DATE) END")


def _int(c, t="INTEGER"):
    return _INT.format(c=c, t=t)


_PARSED_LEGS = f"""
parsed AS (
  SELECT flight_num,
         {_int('year')} AS year,
         {_int('month')} AS month,
         @origin@ AS origin,
         @dest@ AS dest,
         {_DATE.format(c='flight_date')} AS flight_date,
         {_int('arr_time', 'BIGINT')} AS arr_time,
         {_int('dep_time', 'BIGINT')} AS dep_time,
         {_FLAG.format(c='cancelled')} AS cancelled,
         {_FLAG.format(c='diverted')} AS diverted,
         TRY_CAST(arr_delay_minutes AS DOUBLE) AS arr_delay_minutes,
         @airline@ AS airline_id
  FROM flights
),
legs AS (
  SELECT * FROM parsed
  WHERE year * 100 + month BETWEEN @start@ AND @end@
    AND cancelled IS NOT NULL AND diverted IS NOT NULL
    AND cancelled <> 1 AND diverted <> 1 @extra@
)"""

_LEG_FIELDS = ("flight_num", "year", "month", "origin", "dest", "flight_date",
               "arr_time", "dep_time", "cancelled", "diverted", "arr_delay_minutes")


def _legs(start, end, fold_case=False, require_values=False):
    origin = "upper(origin)" if fold_case else "origin"
    dest = "upper(dest)" if fold_case else "dest"
    extra = ("AND dep_time IS NOT NULL AND arr_time IS NOT NULL "
             "AND arr_delay_minutes IS NOT NULL") if require_values else ""
    text = _PARSED_LEGS
    for key, value in (("origin", origin), ("dest", dest), ("start", start), ("end", end),
                       ("extra", extra), ("airline", _int("airline_id", "BIGINT"))):
        text = text.replace(f"@{key}@", str(value))
    return text


def _pairs(strict=False, total=True):
    cols = [f"a.{c} AS leg1_{c}" for c in _LEG_FIELDS] + [f"b.{c} AS leg2_{c}" for c in _LEG_FIELDS]
    if total:
        cols.append("a.arr_delay_minutes + b.arr_delay_minutes AS total_delay")
    strict_terms = "AND a.dest <> 'JFK' AND b.origin <> 'ORD'" if strict else ""
    return f"""
pairs AS (
  SELECT {', '.join(cols)}
  FROM legs a JOIN legs b
    ON a.flight_date = b.flight_date AND a.dest = b.origin AND a.arr_time < b.dep_time
  WHERE a.origin = 'ORD' AND b.dest = 'JFK' {strict_terms}
)"""


ORD_JFK_CONNECTIONS = f"WITH {_legs(200706, 200805)}, {_pairs()} SELECT * FROM pairs"

ORD_JFK_CONNECTION_AVERAGE = f"""WITH {_legs(200706, 200805)}, {_pairs()}
SELECT count(*)::BIGINT AS pairs, sum(total_delay)::DOUBLE AS delay_sum,
       avg(total_delay)::DOUBLE AS average_delay
FROM pairs"""

CONNECTION_DELAY_BY_HUB = f"""WITH {_legs(200706, 200805)}, {_pairs()}
SELECT leg1_dest AS hub, count(*)::BIGINT AS pairs, sum(total_delay)::DOUBLE AS delay_sum,
       avg(total_delay)::DOUBLE AS average_delay
FROM pairs GROUP BY leg1_dest"""

CONNECTION_DELAY_BY_AIRLINE = f"""WITH {_legs(200706, 200805)}
SELECT b.airline_id, count(*)::BIGINT AS pairs,
       sum(a.arr_delay_minutes + b.arr_delay_minutes)::DOUBLE AS delay_sum,
       avg(a.arr_delay_minutes + b.arr_delay_minutes)::DOUBLE AS average_delay
FROM legs a JOIN legs b ON a.flight_date = b.flight_date AND a.dest = b.origin AND a.arr_time < b.dep_time
WHERE a.origin = 'ORD' AND b.dest = 'JFK' GROUP BY 1"""

CONNECTION_DELAY_BY_MONTH = f"""WITH {_legs(200706, 200805)}, {_pairs()}
SELECT year(leg1_flight_date)::INTEGER AS year, month(leg1_flight_date)::INTEGER AS month,
       count(*)::BIGINT AS pairs, sum(total_delay)::DOUBLE AS delay_sum,
       avg(total_delay)::DOUBLE AS average_delay
FROM pairs GROUP BY 1, 2"""

ORD_JFK_CONNECTIONS_1988 = f"WITH {_legs(198804, 198812)}, {_pairs(total=False)} SELECT * FROM pairs"

STRICT_CONNECTIONS_DEC_JAN = (f"WITH {_legs(200712, 200801, fold_case=True, require_values=True)}, "
                              f"{_pairs(strict=True)} SELECT * FROM pairs")

CONNECTIONS_INTEGER_PAIRS = (f"WITH {_legs(200706, 200805, fold_case=True, require_values=True)}, "
                             f"{_pairs()} SELECT * FROM pairs")

STRICT_CONNECTION_SUMMARY = f"""WITH {_legs(200712, 200801, fold_case=True, require_values=True)},
{_pairs(strict=True)}
SELECT count(*)::BIGINT AS pairs, sum(trunc(total_delay)::BIGINT)::BIGINT AS delay_sum,
       CASE WHEN count(*) > 0 THEN sum(trunc(total_delay)::BIGINT)::DOUBLE / count(*) END
         AS average_delay
FROM pairs"""

CONNECTIONS_INTEGER_AVERAGE = f"""WITH {_legs(200706, 200805, fold_case=True, require_values=True)},
{_pairs()}
SELECT count(*)::BIGINT AS pairs, sum(trunc(total_delay)::BIGINT)::BIGINT AS delay_sum,
       CASE WHEN count(*) > 0
            THEN trunc(sum(trunc(total_delay)::BIGINT)::DOUBLE / count(*))::BIGINT END
         AS average_delay
FROM pairs"""

COMPLETED_FLIGHT_LEGS = f"WITH {_legs(200706, 200805)} SELECT {', '.join(_LEG_FIELDS)} FROM legs"

FLIGHTS_ON_ROUTE = f"""WITH {_legs(200706, 200805)}
SELECT {', '.join(_LEG_FIELDS)}, origin = 'ORD' AS from_origin, dest = 'JFK' AS to_dest
FROM legs WHERE origin = 'ORD' OR dest = 'JFK'"""

# Rows valid for the 2008 monthly jobs.
_VALID_2008 = f"""
valid AS (
  SELECT {_int('airline_id', 'BIGINT')} AS airline_id,
         {_int('month')} AS month,
         TRY_CAST(arr_delay_minutes AS DOUBLE) AS arr_delay_minutes
  FROM flights
  WHERE {_int('year')} = 2008
    AND {_FLAG.format(c='cancelled')} <> 1 AND {_FLAG.format(c='diverted')} <> 1
    AND {_int('airline_id', 'BIGINT')} IS NOT NULL AND {_int('month')} IS NOT NULL
    AND {_int('dep_time', 'BIGINT')} IS NOT NULL
    AND TRY_CAST(arr_delay_minutes AS DOUBLE) IS NOT NULL
),
monthly AS (
  SELECT airline_id, month, floor(avg(arr_delay_minutes) + 0.5)::INTEGER AS avg_delay
  FROM valid WHERE month BETWEEN 1 AND 12 GROUP BY airline_id, month
)"""

AIRLINE_MONTHLY_AVERAGE_DELAY = f"WITH {_VALID_2008} SELECT * FROM monthly"

FLIGHTS_BY_AIRLINE_SORTED = f"WITH {_VALID_2008} SELECT * FROM valid"

AIRLINE_MONTHLY_PROFILE_WIDE = f"""WITH {_VALID_2008}
SELECT airline_id,
{', '.join(f"coalesce(max(avg_delay) FILTER (WHERE month = {m}), 0)::INTEGER AS m{m:02d}" for m in range(1, 13))}
FROM monthly GROUP BY airline_id"""

AIRLINE_MONTHLY_DELAY_PROFILE = f"""WITH {_VALID_2008}
SELECT airline_id,
       {' || '.join(f"'({m}, ' || coalesce(max(avg_delay) FILTER (WHERE month = {m}), 0) || '), '" for m in range(1, 13))}
         AS profile
FROM monthly GROUP BY airline_id"""

_RAW_COLUMNS = (
    "year", "quarter", "month", "day_of_month", "day_of_week", "flight_date",
    "unique_carrier", "airline_id", "carrier", "tail_num", "flight_num", "origin",
    "origin_city_name", "origin_state", "origin_state_fips", "origin_state_name",
    "origin_wac", "dest", "dest_city_name", "dest_state", "dest_state_fips",
    "dest_state_name", "dest_wac", "crs_dep_time", "dep_time", "dep_delay",
    "dep_delay_minutes", "dep_del15", "departure_delay_groups", "dep_time_blk",
    "taxi_out", "wheels_off", "wheels_on", "taxi_in", "crs_arr_time", "arr_time",
    "arr_delay", "arr_delay_minutes", "arr_del15", "arrival_delay_groups",
    "arr_time_blk", "cancelled", "cancellation_code", "diverted", "crs_elapsed_time",
    "actual_elapsed_time", "air_time", "flights", "distance", "distance_group",
    "carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay",
)

FLIGHT_RECORD_QUARANTINE = f"""
SELECT * FROM (
  SELECT {', '.join(_RAW_COLUMNS)},
    CASE
      WHEN {_int('year')} IS NULL OR {_int('month')} IS NULL
           OR {_DATE.format(c='flight_date')} IS NULL THEN 'unparsable_key'
      WHEN {_FLAG.format(c='cancelled')} IS NULL OR {_FLAG.format(c='diverted')} IS NULL
           THEN 'unparsable_flag'
      WHEN {_FLAG.format(c='cancelled')} <> 1 AND {_FLAG.format(c='diverted')} <> 1
           AND ({_int('dep_time', 'BIGINT')} IS NULL OR {_int('arr_time', 'BIGINT')} IS NULL)
           THEN 'missing_time'
      WHEN {_FLAG.format(c='cancelled')} <> 1 AND {_FLAG.format(c='diverted')} <> 1
           AND TRY_CAST(arr_delay_minutes AS DOUBLE) IS NULL THEN 'missing_delay'
    END AS reason
  FROM flights
) WHERE reason IS NOT NULL"""

AIRLINE_MONTHLY_DELAY_BY_YEAR = f"""
SELECT airline_id, year, month, floor(avg(arr_delay_minutes) + 0.5)::INTEGER AS avg_delay
FROM (
  SELECT {_int('airline_id', 'BIGINT')} AS airline_id, {_int('year')} AS year,
         {_int('month')} AS month, TRY_CAST(arr_delay_minutes AS DOUBLE) AS arr_delay_minutes
  FROM flights
  WHERE {_int('year')} IS NOT NULL
    AND {_FLAG.format(c='cancelled')} <> 1 AND {_FLAG.format(c='diverted')} <> 1
    AND {_int('airline_id', 'BIGINT')} IS NOT NULL AND {_int('month')} IS NOT NULL
    AND {_int('dep_time', 'BIGINT')} IS NOT NULL
    AND TRY_CAST(arr_delay_minutes AS DOUBLE) IS NOT NULL)
WHERE month BETWEEN 1 AND 12
GROUP BY airline_id, year, month"""

MISSED_CONNECTIONS_BY_HUB = f"""WITH planned AS (
  SELECT {_DATE.format(c='flight_date')} AS flight_date, upper(origin) AS origin, upper(dest) AS dest,
         {_int('crs_dep_time')} AS crs_dep, {_int('crs_arr_time')} AS crs_arr,
         {_int('dep_time', 'BIGINT')} AS dep_time, {_int('arr_time', 'BIGINT')} AS arr_time,
         {_FLAG.format(c='cancelled')} AS cancelled, {_FLAG.format(c='diverted')} AS diverted
  FROM flights),
legs AS (SELECT *, cancelled <> 1 AND diverted <> 1 AS ran FROM planned
         WHERE flight_date IS NOT NULL AND crs_dep IS NOT NULL AND crs_arr IS NOT NULL
           AND cancelled IS NOT NULL AND diverted IS NOT NULL),
pairs AS (
  SELECT year(a.flight_date)::INTEGER AS year, a.dest AS hub,
         coalesce(a.ran AND b.ran AND a.arr_time < b.dep_time, FALSE) AS held
  FROM legs a JOIN legs b ON a.flight_date = b.flight_date AND a.dest = b.origin
   AND a.origin <> b.dest AND a.crs_arr < b.crs_dep)
SELECT year, hub, count(*)::BIGINT AS planned, count(*) FILTER (NOT held)::BIGINT AS missed,
       count(*) FILTER (NOT held) / count(*)::DOUBLE AS missed_share
FROM pairs GROUP BY 1, 2"""

ROUTE_RELIABILITY_REPORT = f"""WITH typed AS (
  SELECT {_int('year')} AS year, upper(origin) AS origin, upper(dest) AS dest,
         {_FLAG.format(c='cancelled')} AS c, {_FLAG.format(c='diverted')} AS d,
         TRY_CAST(arr_delay_minutes AS DOUBLE) AS delay,
         TRY_CAST(carrier_delay AS DOUBLE) AS carrier, TRY_CAST(weather_delay AS DOUBLE) AS weather,
         {_int('nas_delay', 'BIGINT')} AS nas, {_int('security_delay', 'BIGINT')} AS security,
         {_int('late_aircraft_delay', 'BIGINT')} AS late_aircraft
  FROM flights
  WHERE {_int('year')} IS NOT NULL AND {_int('month')} IS NOT NULL AND {_DATE.format(c='flight_date')} IS NOT NULL),
flagged AS (SELECT *, coalesce(c <> 1 AND d <> 1, FALSE) AS done FROM typed)
SELECT year, origin, dest, count(*)::BIGINT AS flights, count(*) FILTER (c = 1)::BIGINT AS cancelled,
       count(*) FILTER (d = 1)::BIGINT AS diverted, count(*) FILTER (done)::BIGINT AS completed,
       count(*) FILTER (done AND delay >= 15)::BIGINT AS late, avg(delay) FILTER (done) AS mean_delay,
       coalesce(sum(carrier) FILTER (done), 0)::DOUBLE AS carrier_minutes,
       coalesce(sum(weather) FILTER (done), 0)::DOUBLE AS weather_minutes,
       coalesce(sum(nas) FILTER (done), 0)::BIGINT AS nas_minutes,
       coalesce(sum(security) FILTER (done), 0)::BIGINT AS security_minutes,
       coalesce(sum(late_aircraft) FILTER (done), 0)::BIGINT AS late_aircraft_minutes
FROM flagged GROUP BY 1, 2, 3"""
