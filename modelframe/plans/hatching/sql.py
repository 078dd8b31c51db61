"""DuckDB reference queries for the hatching jobs with exact results. Tests compare job output against them."""

ERRORS_BY_REFLEX_SQL = """
WITH scored AS (
    SELECT reflex, latency, regr_intercept(latency, age) OVER () + regr_slope(latency, age) OVER () * age AS pred
    FROM frog_embryos WHERE isfinite(latency) AND isfinite(age)
)
SELECT reflex, unnest(['rmse', 'mae', 'msd', 'rsq']) AS metric, count(*) AS n_rows,
       unnest([sqrt(avg((latency - pred) ** 2)), avg(abs(latency - pred)), avg(latency - pred),
               IF(count(DISTINCT latency) > 1 AND count(DISTINCT pred) > 1, corr(latency, pred) ** 2, NULL)])
           AS estimate
FROM scored GROUP BY reflex
"""

LATENCY_BOX_STATS_SQL = """
WITH members AS (
    SELECT unnest(['treatment', 'reflex']) AS variable, unnest([treatment, reflex]) AS level, latency
    FROM frog_embryos WHERE isfinite(latency)
), fenced AS (
    SELECT *, quantile_cont(latency, [0.25, 0.5, 0.75]) OVER (PARTITION BY variable, level) AS q,
           latency BETWEEN q[1] - 1.5 * (q[3] - q[1]) - 1e-9 AND q[3] + 1.5 * (q[3] - q[1]) + 1e-9 AS inside
    FROM members
)
SELECT variable, level, count(*) AS n_rows, q[1] AS q1, q[2] AS median, q[3] AS q3,
       min(latency) FILTER (inside) AS whisker_low, max(latency) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers
FROM fenced GROUP BY variable, level, q
"""

LATENCY_HISTOGRAM_SQL = """
WITH timed AS (SELECT latency AS x FROM frog_embryos WHERE isfinite(latency)),
bins AS (SELECT min(x) AS low, max(x) - min(x) AS span, unnest(range(1, 21))::INT AS bin FROM timed)
SELECT bin, low + (bin - 1) * span / 20 AS bin_low, low + bin * span / 20 AS bin_high, count(x) AS n_rows
FROM bins LEFT JOIN timed ON bin = least(1 + floor(20 * (x - low) / span + 1e-9), 20)
GROUP BY ALL
"""
