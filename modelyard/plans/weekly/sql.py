"""DuckDB reference queries that the tests use to verify the weekly jobs' results."""

from modelyard.plans.weekly.panel import CORE_MEASURES
from modelyard.sources.tables import MEASURES


def _format_per_measure(template: str, measures=MEASURES, separator: str = ", ") -> str:
    return separator.join(template.format(m=measure) for measure in measures)


_WEEK_WINDOW = "PARTITION BY city ORDER BY week_start_date, year, weekofyear"
_LAGS = ", ".join(
    f"lag({m}, {k}) OVER weeks AS {m}_lag{k}" for m in CORE_MEASURES for k in (1, 2, 3)
)

WEEKS = f"""
weather AS (
    SELECT DISTINCT city, year, weekofyear, week_start_date,
        {_format_per_measure("CASE WHEN isfinite({m}) THEN {m} END AS {m}")}
    FROM weekly_weather
), cases AS (
    SELECT DISTINCT city, year, weekofyear, split,
        CASE WHEN split = 'train' AND total_cases >= 0 THEN total_cases END AS total_cases
    FROM weekly_cases
), filled AS (
    SELECT city, year, weekofyear, week_start_date,
        {_format_per_measure("last_value({m} IGNORE NULLS) OVER so_far AS {m}")}
    FROM weather WINDOW so_far AS ({_WEEK_WINDOW} ROWS UNBOUNDED PRECEDING)
)"""

GAP_FILLED_PANEL = f"""
WITH {WEEKS}
SELECT city, year, weekofyear, week_start_date, {_format_per_measure("{m}", CORE_MEASURES)}, split, total_cases
FROM filled LEFT JOIN cases USING (city, year, weekofyear)
"""

LAGGED_PANEL = f"""
WITH {WEEKS}
SELECT city, year, weekofyear, week_start_date, {_format_per_measure("{m}", CORE_MEASURES)},
    {_LAGS}, split, total_cases
FROM filled LEFT JOIN cases USING (city, year, weekofyear)
WINDOW weeks AS ({_WEEK_WINDOW})
QUALIFY row_number() OVER weeks > 3
"""

TRAINING_SUMMARY = f"""
WITH {WEEKS}, variables AS (
    SELECT city, unnest([{_format_per_measure("'{m}'")}, 'total_cases']) AS variable,
        unnest([{_format_per_measure("{m}")}, total_cases]) AS value
    FROM filled JOIN cases USING (city, year, weekofyear) WHERE split = 'train'
)
SELECT city, variable, count(value) AS n, avg(value) AS mean,
    stddev_samp(value) * (min(value) < max(value))::INT AS std, min(value) AS minimum,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2,
    quantile_cont(value, 0.75) AS q3, max(value) AS maximum
FROM variables GROUP BY city, variable
"""

STANDARD_SCORES = f"""
WITH {WEEKS}, entries AS (
    SELECT city, year, weekofyear, split, unnest(range({1 + len(MEASURES)})) AS place,
        unnest([weekofyear, {_format_per_measure("{m}")}]) AS value
    FROM weather LEFT JOIN cases USING (city, year, weekofyear)
), scaler AS (
    SELECT city, place, avg(value) AS mean, stddev_pop(value) AS std
    FROM entries WHERE split = 'train' GROUP BY city, place HAVING min(value) < max(value)
), scores AS (
    SELECT *, (value - mean) / std AS z FROM entries LEFT JOIN scaler USING (city, place)
)
SELECT city, year, weekofyear,
    list(CASE WHEN abs(z) >= 1e-9 THEN z ELSE 0 END ORDER BY place) AS features
FROM scores GROUP BY city, year, weekofyear
"""

VALIDATION_FOLDS = f"""
WITH {WEEKS}
SELECT city, year, weekofyear, (row_number() OVER weeks)::INT AS week_no,
    (ntile(12) OVER weeks - 1)::INT AS fold_of_12, (ntile(6) OVER weeks - 1)::INT AS fold_of_6,
    row_number() OVER weeks > (9 * count(*) OVER (PARTITION BY city)) // 10 AS in_tail
FROM weather JOIN cases USING (city, year, weekofyear) WHERE total_cases IS NOT NULL
WINDOW weeks AS ({_WEEK_WINDOW})
"""
