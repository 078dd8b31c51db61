"""DuckDB reference queries for the deterministic passenger jobs. Tests compare the job outputs against them."""

_CLEAN_CTES = r"""
stacked AS (
    SELECT 'labeled' AS source, * FROM passengers
    UNION ALL BY NAME SELECT 'holdout' AS source, * FROM holdout_passengers
), titled AS (
    SELECT * REPLACE (IF(isfinite(age), age, NULL) AS age, IF(isfinite(fare), fare, NULL) AS fare),
           nullif(regexp_extract(full_name, '[A-Za-z]+\.'), '') AS written
    FROM stacked
), frequent AS (
    SELECT written FROM titled WHERE source = 'labeled' AND written IS NOT NULL
    GROUP BY written QUALIFY rank() OVER (ORDER BY count(*) DESC) <= 4
), lumped AS (SELECT *, IF(written IS NULL OR written IN (FROM frequent), written, 'Other') AS title FROM titled),
filled AS (
    SELECT * REPLACE (coalesce(age, median(IF(source = 'labeled', age, NULL)) OVER (PARTITION BY title)) AS age)
    FROM lumped
), clean AS (
    SELECT source, passenger_id, CASE WHEN survived = 1 THEN 'yes' WHEN survived != 1 THEN 'no' END AS survived,
           CASE pclass WHEN 1 THEN 'first' WHEN 2 THEN 'second' WHEN 3 THEN 'third' END AS travel_class,
           sex AS gender, age, CASE sib_sp + parch = 0 WHEN TRUE THEN 'yes' WHEN FALSE THEN 'no' END AS alone,
           coalesce(embarked, (SELECT embarked FROM passengers WHERE embarked IS NOT NULL
                               GROUP BY embarked ORDER BY count(*) DESC, min(passenger_id) LIMIT 1)) AS port,
           title, fare / IF(ticket IS NULL, 1, count(*) OVER (PARTITION BY source, ticket)) AS fare_adjusted,
           sib_sp + parch + 1 + age / 70 AS family_age
    FROM filled
), labeled AS (FROM clean WHERE source = 'labeled'),
known AS (FROM labeled WHERE survived IS NOT NULL)"""

_RATE_AGGREGATES = "count(*) AS n_rows, count(*) FILTER (survived = 'yes') AS n_survived, n_survived / n_rows AS rate"
_UNPIVOT_NUMERIC_SQL = "unnest(['age', 'fare_adjusted', 'family_age']) AS name, unnest([age, fare_adjusted, family_age]) AS x"

CLEANED_SQL = f"WITH {_CLEAN_CTES} SELECT * FROM clean"

CSV_ROUND_TRIP_SQL = """
SELECT * REPLACE (
    IF(isfinite(age), age, NULL) AS age, IF(isfinite(fare), fare, NULL) AS fare,
    nullif(nullif(full_name, ''), 'NA') AS full_name, nullif(nullif(sex, ''), 'NA') AS sex,
    nullif(nullif(ticket, ''), 'NA') AS ticket, nullif(nullif(cabin, ''), 'NA') AS cabin,
    nullif(nullif(embarked, ''), 'NA') AS embarked
)
FROM passengers
"""


def _missing_counts_sql(source: str, stage: str, table: str) -> str:
    return f"""
    SELECT '{source}' AS source, '{stage}' AS stage, column_name, count(*) AS n_rows,
           count(*) FILTER (cell IS NULL OR (column_name IN ('age', 'fare') AND cell SIMILAR TO '-?(nan|inf)'))
               AS n_missing
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {table}) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name"""


MISSING_SUMMARY_SQL = f"""
WITH {_CLEAN_CTES},
holdout AS (SELECT * EXCLUDE (source, passenger_id, survived) FROM clean WHERE source = 'holdout'),
gaps AS (
    {_missing_counts_sql("labeled", "raw", "passengers")}
    UNION ALL {_missing_counts_sql("holdout", "raw", "holdout_passengers")}
    UNION ALL {_missing_counts_sql("labeled", "clean", "(SELECT * EXCLUDE (source, passenger_id) FROM labeled)")}
    UNION ALL {_missing_counts_sql("holdout", "clean", "holdout")}
)
SELECT *, 100 * n_missing / n_rows AS pct_missing,
       row_number() OVER (PARTITION BY source, stage ORDER BY n_missing DESC, column_name)::INT AS rank
FROM gaps
"""

COLUMN_PROFILE_SQL = f"""
WITH {_CLEAN_CTES},
levels AS (
    SELECT name, level, count(*) AS n, count(level) AS present
    FROM labeled UNPIVOT INCLUDE NULLS (level FOR name IN (survived, travel_class, gender, alone, port, title))
    GROUP BY ALL
)
SELECT name AS column_name, 'numeric' AS kind, count(*) - count(x) AS n_missing, count(x) / count(*) AS complete_rate,
       avg(x) AS mean, stddev_samp(x) AS sd, min(x) AS p0, quantile_cont(x, 0.25) AS p25, median(x) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS p100
FROM (SELECT {_UNPIVOT_NUMERIC_SQL} FROM labeled) GROUP BY name
UNION ALL BY NAME
SELECT name AS column_name, 'category' AS kind, sum(n - present)::BIGINT AS n_missing,
       sum(present) / sum(n) AS complete_rate, count(level) AS n_levels,
       first(level ORDER BY present DESC, level) AS top_level, nullif(max(present), 0) AS top_count
FROM levels GROUP BY name
"""

SURVIVAL_RATES_SQL = f"""
WITH {_CLEAN_CTES},
rates AS (
    SELECT 'class_gender' AS breakdown, travel_class, gender, NULL AS title, {_RATE_AGGREGATES} FROM known GROUP BY 2, 3
    UNION ALL SELECT 'gender', NULL, gender, NULL, {_RATE_AGGREGATES} FROM known GROUP BY gender
    UNION ALL SELECT 'title', NULL, NULL, title, {_RATE_AGGREGATES} FROM known GROUP BY title
    UNION ALL SELECT 'overall', NULL, NULL, NULL, {_RATE_AGGREGATES} FROM known
)
SELECT *, rank() OVER (PARTITION BY breakdown ORDER BY rate DESC)::INT AS rank FROM rates
"""

AGE_BAND_SURVIVAL_SQL = f"""
WITH {_CLEAN_CTES},
rates AS (
    SELECT IF(age > 0 AND age <= 80, ['(0,20]', '(20,40]', '(40,60]', '(60,80]'][ceil(age / 20)::INT], NULL)
               AS age_band,
           gender, {_RATE_AGGREGATES}
    FROM known GROUP BY 1, 2
), bands AS (
    SELECT age_band, row_number() OVER (ORDER BY median(rate), age_band)::INT AS band_order
    FROM rates WHERE age_band IS NOT NULL GROUP BY age_band
)
SELECT * FROM rates LEFT JOIN bands USING (age_band)
"""

OUTCOME_HISTOGRAMS_SQL = f"""
WITH {_CLEAN_CTES},
found AS (SELECT survived, variable, x FROM known UNPIVOT (x FOR variable IN (fare_adjusted, family_age))),
ranges AS (
    SELECT variable, min(x) AS low, max(x) - min(x) AS span, unnest(['yes', 'no']) AS survived FROM found GROUP BY 1
),
binned AS (
    SELECT variable, survived, x, IF(span = 0, 1, least(1 + floor(30 * (x - low) / span + 1e-9), 30))::INT AS bin
    FROM found JOIN ranges USING (variable, survived)
)
SELECT variable, survived, bin, low + (bin - 1) * span / 30 AS bin_low, low + bin * span / 30 AS bin_high,
       count(x) AS n_rows
FROM (SELECT *, unnest(range(1, 31))::INT AS bin FROM ranges) LEFT JOIN binned USING (variable, survived, bin)
GROUP BY ALL
"""

MODEL_FEATURES_SQL = f"""
WITH {_CLEAN_CTES},
marked AS (SELECT *, (survived || travel_class || gender || alone || port || title) IS NOT NULL AS fits FROM clean),
numbers AS (
    SELECT source, passenger_id, fits, name, coalesce(x, median(IF(fits, x, NULL)) OVER (PARTITION BY name)) AS x
    FROM (SELECT *, {_UNPIVOT_NUMERIC_SQL} FROM marked)
), scales AS (
    SELECT name, avg(x) AS mean, coalesce(nullif(stddev_samp(x), 0), 1) AS sd FROM numbers WHERE fits GROUP BY 1
),
categories AS (FROM marked UNPIVOT INCLUDE NULLS (level FOR name IN (travel_class, gender, alone, port, title))),
seen AS (SELECT name, list(DISTINCT level ORDER BY level) AS levels FROM categories WHERE fits GROUP BY name)
SELECT source, passenger_id, name AS feature, (x - mean) / sd AS value FROM numbers JOIN scales USING (name)
UNION ALL
SELECT source, passenger_id, name || '_' || coded, IF(list_contains(levels, level), (level = coded)::DOUBLE, NULL)
FROM (SELECT *, unnest(levels[2:]) AS coded FROM categories JOIN seen USING (name))
"""
