"""Reference SQL (DuckDB dialect) stating what the weather jobs return.

The view ``weather_lines`` holds the raw lines; positions below are
1-based as SQL ``substr`` counts them.
"""

_READINGS = """SELECT substr(line, 5, 6) AS station, substr(line, 11, 5) AS wban,
       TRY_CAST(substr(line, 16, 4) || '-' || substr(line, 20, 2) || '-' || substr(line, 22, 2)
                AS DATE) AS observation_date,
       TRY_CAST(substr(line, 16, 4) AS INTEGER) AS year,
       TRY_CAST(substr(line, 88, 5) AS INTEGER) AS air_temperature,
       substr(line, 93, 1) AS quality, line
FROM weather_lines"""

_VALID = f"""SELECT * FROM ({_READINGS})
WHERE air_temperature <> 9999 AND quality IN ('0', '1', '4', '5', '9')"""

PARSE_WEATHER_READINGS = f"""SELECT station, wban, observation_date, year, air_temperature, quality
FROM ({_READINGS})"""

VALID_WEATHER_READINGS = f"SELECT year, air_temperature, quality FROM ({_VALID})"

MAX_TEMPERATURE_PER_YEAR = f"""SELECT year, max(air_temperature) AS max_temperature
FROM ({_VALID}) GROUP BY year"""

WEATHER_BY_YEAR_SORTED = f"SELECT year, air_temperature FROM ({_VALID})"

# Which line represents a tie is open; the job keeps the greatest line.
HOTTEST_READING_PER_YEAR = f"""SELECT year, air_temperature, line FROM (
  SELECT year, air_temperature, line,
         row_number() OVER (PARTITION BY year ORDER BY air_temperature DESC, line DESC) AS rn
  FROM ({_VALID}))
WHERE rn = 1"""

WEATHER_MONTHLY_EXTREMES = f"""SELECT station, year, month(observation_date)::INTEGER AS month,
       max(air_temperature) AS max_temperature, min(air_temperature) AS min_temperature,
       count(*)::BIGINT AS readings
FROM ({_VALID}) GROUP BY 1, 2, 3"""
