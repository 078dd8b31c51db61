"""DuckDB reference queries for the deterministic hockey shot jobs. Tests compare the job outputs against them."""

_SHOTS_CTES = "once AS (SELECT DISTINCT * FROM shots), reviewed AS (FROM once WHERE on_goal IN ('yes', 'no'))"

GEOMETRY_FEATURES_SQL = f"""
WITH {_SHOTS_CTES},
places AS (
    SELECT shot_id, IF(isfinite(coord_x), coord_x, NULL) AS x, IF(isfinite(coord_y), coord_y, NULL) AS y FROM once
)
SELECT shot_id, degrees(atan2(abs(y), 89 - x)) AS angle, (x <= -25.5)::INT AS defensive_zone,
       (x >= 89)::INT AS behind_goal_line
FROM places
"""

LEVEL_CODES_SQL = f"""
WITH {_SHOTS_CTES},
levels AS (
    SELECT variable, level, count(*) AS n_shots, min(shot_id) AS seen, median(coord_x) FILTER (isfinite(coord_x)) AS x
    FROM once UNPIVOT (level FOR variable IN (shooter, goaltender, shooter_type, strength, on_goal))
    GROUP BY ALL
)
SELECT variable, level, n_shots, n_shots / sum(n_shots) OVER (PARTITION BY variable) AS share,
       row_number() OVER (PARTITION BY variable ORDER BY (variable, level) != ('on_goal', 'yes'), level) AS sorted_code,
       row_number() OVER (PARTITION BY variable ORDER BY seen) AS seen_code,
       row_number() OVER (PARTITION BY variable ORDER BY x NULLS LAST, level) AS median_code
FROM levels
"""

POOL_RARE_SHOOTERS_SQL = f"""
WITH {_SHOTS_CTES},
kept AS (
    SELECT shooter AS name FROM reviewed GROUP BY shooter
    HAVING 1000 * count(*) >= (SELECT count(shooter) FROM reviewed)
)
SELECT shot_id, IF(shooter IS NULL, NULL, coalesce(name, 'other')) AS shooter_level,
       shooter IS NOT NULL AND name IS NULL AS pooled
FROM once LEFT JOIN kept ON shooter = name
"""

UNKNOWN_NOVEL_LEVELS_SQL = f"""
WITH {_SHOTS_CTES}
SELECT shot_id,
       CASE WHEN shooter IS NULL THEN 'unknown'
            WHEN shooter IN (SELECT shooter FROM reviewed) THEN shooter ELSE 'new' END AS shooter_level,
       CASE WHEN goaltender IS NULL THEN 'unknown'
            WHEN goaltender IN (SELECT goaltender FROM reviewed) THEN goaltender ELSE 'new' END AS goaltender_level
FROM once
"""
