"""DuckDB reference queries for the homes jobs with exact results. Tests compare job output against them."""

_SALES_CTE = "sales AS (SELECT *, log10(sale_price) AS y FROM homes WHERE sale_price > 0 AND isfinite(sale_price))"

# Least-squares fit of log price on longitude (a) and latitude (b), computed from centered sums.
_LOCATION_FIT_CTES = f"""{_SALES_CTE},
located AS (SELECT longitude AS a, latitude AS b, y FROM sales WHERE isfinite(longitude) AND isfinite(latitude)),
plane AS (
    SELECT count(*) AS n, avg(a) AS ma, avg(b) AS mb, var_pop(a) AS aa, var_pop(b) AS bb, covar_pop(a, b) AS ab,
           aa * bb - ab * ab AS det,
           (bb * covar_pop(a, y) - ab * covar_pop(b, y)) / det AS slope_a,
           (aa * covar_pop(b, y) - ab * covar_pop(a, y)) / det AS slope_b,
           avg(y) - slope_a * ma - slope_b * mb AS intercept,
           var_pop(y) - slope_a * covar_pop(a, y) - slope_b * covar_pop(b, y) AS mse
    FROM located
)"""

COEFFICIENT_COVARIANCE_SQL = f"""
WITH {_LOCATION_FIT_CTES},
slopes AS (
    SELECT *, mse / (n - 3) AS unit, unit * bb / det AS va, unit * aa / det AS vb, -unit * ab / det AS c FROM plane
),
entries AS (SELECT *, -(ma * va + mb * c) AS ia, -(ma * c + mb * vb) AS ib, unit - ma * ia - mb * ib AS vi FROM slopes)
SELECT ['intercept', 'longitude', 'latitude'][place // 3 + 1] AS term_a,
       ['intercept', 'longitude', 'latitude'][place % 3 + 1] AS term_b, covariance
FROM (SELECT unnest(range(9)) AS place, unnest([vi, ia, ib, ia, va, c, ib, c, vb]) AS covariance FROM entries)
"""

OBSERVED_VS_PREDICTED_SQL = f"""
WITH {_LOCATION_FIT_CTES},
scored AS (SELECT y, (SELECT intercept + slope_a * a + slope_b * b FROM plane) AS pred FROM located),
ranged AS (SELECT *, min(pred) OVER () AS low, max(pred) OVER () AS high FROM scored)
SELECT least(1 + floor(20 * (pred - low) / (high - low)), 20)::INT AS bin, count(*) AS n_rows,
       avg(pred) AS mean_pred, avg(y) AS mean_observed
FROM ranged GROUP BY 1
"""

LOCATION_MODEL_SET_SQL = f"""
WITH {_LOCATION_FIT_CTES},
lines AS (
    SELECT name, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope, count(*) AS n,
           var_pop(y) * (1 - regr_r2(y, x)) AS mse
    FROM (SELECT y, unnest(['longitude', 'latitude']) AS name, unnest([longitude, latitude]) AS x FROM sales)
    WHERE isfinite(x) GROUP BY name
), areas AS (
    SELECT neighborhood, count(*) AS n, avg(y) AS mean, var_pop(y) AS mse,
           neighborhood = min(neighborhood) OVER () AS is_first
    FROM sales WHERE neighborhood IS NOT NULL GROUP BY neighborhood
)
SELECT name || '_lm' AS wflow_id, unnest(['intercept', name]) AS term, unnest([intercept, slope]) AS estimate,
       n AS n_rows, sqrt(mse) AS rmse
FROM lines
UNION ALL
SELECT 'coords_lm', unnest(['intercept', 'longitude', 'latitude']), unnest([intercept, slope_a, slope_b]), n, sqrt(mse)
FROM plane
UNION ALL
SELECT 'neighborhood_lm', IF(is_first, 'intercept', 'neighborhood_' || neighborhood),
       mean - IF(is_first, 0, first(mean) OVER (ORDER BY neighborhood)),
       sum(n) OVER ()::BIGINT, sqrt(sum(n * mse) OVER () / sum(n) OVER ())
FROM areas
"""

PRICE_HISTOGRAM_SQL = f"""
WITH {_SALES_CTE},
prices AS (
    SELECT 'linear' AS scale, sale_price AS x FROM homes WHERE isfinite(sale_price)
    UNION ALL SELECT 'log10', y FROM sales
), bins AS (
    SELECT scale, min(x) AS low, max(x) - min(x) AS span, unnest(range(1, 51))::INT AS bin FROM prices GROUP BY scale
)
SELECT bins.scale, bin, low + (bin - 1) * span / 50 AS bin_low, low + bin * span / 50 AS bin_high, count(x) AS n_rows
FROM bins LEFT JOIN prices
  ON prices.scale = bins.scale AND bin = IF(span = 0, 1, least(1 + floor(50 * (x - low) / span + 1e-9), 50))
GROUP BY ALL
"""

TREND_BY_TYPE_SQL = f"""
WITH {_SALES_CTE}
SELECT bldg_type, count(*) AS n_rows,
       IF(count(DISTINCT gr_liv_area) > 1, regr_intercept(y, log10(gr_liv_area)), NULL) AS intercept,
       IF(count(DISTINCT gr_liv_area) > 1, regr_slope(y, log10(gr_liv_area)), NULL) AS slope,
       min(gr_liv_area) AS area_min, max(gr_liv_area) AS area_max
FROM sales WHERE gr_liv_area > 0 AND isfinite(gr_liv_area) GROUP BY bldg_type
"""

TRAINING_ONLY_FILTER_SQL = """
SELECT home_id, IF(sale_price > 0 AND isfinite(sale_price), 'train', 'new') AS part,
       bedroom_abv_gr / nullif(full_bath, 0) AS bed_bath_ratio
FROM homes WHERE part = 'new' OR (bedroom_abv_gr IS NOT NULL AND full_bath > 0)
"""

DESIGN_MATRIX_SQL = """
WITH used AS (
    SELECT *, log10(gr_liv_area) AS log_area, coalesce(sale_price > 0 AND isfinite(sale_price), FALSE) AS sold
    FROM homes
    WHERE neighborhood IS NOT NULL AND bldg_type IS NOT NULL AND year_built IS NOT NULL
      AND gr_liv_area > 0 AND isfinite(gr_liv_area)
), pooled AS (
    SELECT *, IF(100 * sum(sold::INT) OVER (PARTITION BY neighborhood) >= sum(sold::INT) OVER (), neighborhood, 'other')
              AS area
    FROM used
), areas AS (SELECT DISTINCT area FROM pooled WHERE sold ORDER BY area OFFSET 1),
types AS (SELECT DISTINCT bldg_type FROM pooled WHERE sold ORDER BY bldg_type OFFSET 1),
entries AS (
    SELECT home_id, unnest(['intercept', 'year_built', 'log_area']) AS term, unnest([1, year_built, log_area]) AS value
    FROM pooled
    UNION ALL SELECT home_id, 'neighborhood_' || area, 1 FROM pooled JOIN areas USING (area)
    UNION ALL SELECT home_id, unnest(['bldg_type_', 'log_area_x_bldg_type_']) || bldg_type, unnest([1, log_area])
    FROM pooled JOIN types USING (bldg_type)
)
SELECT * FROM entries WHERE value != 0
"""

COLUMN_ROLES_SQL = """
WITH described AS (
    SELECT column_name, row_number() OVER ()::INT AS position,
           IF(column_type = 'VARCHAR', 'nominal', 'numeric') AS kind,
           CASE WHEN column_name IN ('home_id', 'address') THEN 'id'
                WHEN column_name = 'sale_price' THEN 'outcome' ELSE 'predictor' END AS role
    FROM (DESCRIBE homes)
), cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM homes) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), cleaned AS (
    SELECT *, IF(kind = 'numeric' AND cell IN ('nan', '-nan', 'inf', '-inf'), NULL, cell) AS value
    FROM cells JOIN described USING (column_name)
)
SELECT column_name, position, kind, role, role = 'predictor' AND kind = 'numeric' AS is_numeric_predictor,
       role = 'predictor' AND regexp_matches(column_name, '_sf$|gr_liv') AS is_size,
       role = 'predictor' AND column_name LIKE '%tude' AS is_location,
       count(*) AS n_rows, count(*) - count(value) AS n_missing, count(DISTINCT value) AS n_distinct
FROM cleaned GROUP BY ALL
"""
