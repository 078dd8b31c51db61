"""DuckDB reference queries for the deterministic ridership jobs. Tests compare the job outputs against them."""

CALENDAR_FEATURES_SQL = """
SELECT record_id, ride_date, strftime(ride_date, '%a') AS dow, strftime(ride_date, '%b') AS month,
       year(ride_date)::INT AS year, (strftime(ride_date, '%m-%d') = '01-01')::INT AS new_years_day,
       (strftime(ride_date, '%b %a') = 'Sep Mon' AND day(ride_date) <= 7)::INT AS labor_day,
       (strftime(ride_date, '%m-%d') = '12-25')::INT AS christmas_day
FROM station_days
"""

TIME_SPLIT_SQL = """
SELECT record_id, ride_date, row_number() OVER (ORDER BY ride_date, record_id) AS position,
       IF(max(ride_date) OVER () - ride_date < 14, 'test', 'train') AS part
FROM station_days
"""

SLIDING_WINDOWS_SQL = """
WITH dated AS (
    SELECT 'monthly' AS scheme, 168 AS lookback, 1 AS horizon, ride_date,
           12 * year(ride_date) + month(ride_date) AS period
    FROM station_days
    UNION ALL
    SELECT 'weekly', 780, 2, ride_date, floor((ride_date - DATE '1970-01-01') / 7)::BIGINT
    FROM station_days WHERE ride_date <= (SELECT max(ride_date) - 14 FROM station_days)
), anchors AS (
    SELECT scheme, lookback, horizon,
           unnest(generate_series(min(period) + lookback, max(period) - horizon, horizon)) AS anchor
    FROM dated GROUP BY scheme, lookback, horizon
), parts AS (
    SELECT scheme, row_number() OVER (PARTITION BY scheme ORDER BY anchor)::INT AS window_no,
           unnest(['analysis', 'assessment']) AS part,
           unnest([anchor - lookback, anchor + 1]) AS low, unnest([anchor, anchor + horizon]) AS high
    FROM anchors
)
SELECT parts.scheme, window_no, part, count(ride_date) AS n_rows, min(ride_date) AS first_date,
       max(ride_date) AS last_date
FROM parts LEFT JOIN dated ON dated.scheme = parts.scheme AND period BETWEEN low AND high
GROUP BY ALL
"""
