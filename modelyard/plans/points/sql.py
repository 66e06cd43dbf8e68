"""Brute-force DuckDB reference queries that produce the expected results for the point set tests."""

_POINTS = """
points AS (
    SELECT point_id, set_id, vec::DOUBLE[] AS vec FROM set_points
    WHERE len(vec) = 100 AND len([v FOR v IN vec IF isfinite(v)]) = 100
)"""

_NEIGHBOURS = f"""{_POINTS}, distances AS (
    SELECT own.point_id, own.set_id, other.point_id AS neighbour_id,
        list_distance(own.vec, other.vec) AS distance
    FROM points AS own JOIN points AS other ON own.set_id = other.set_id
    WHERE own.point_id <> other.point_id
), neighbours AS (
    SELECT point_id,
        (row_number() OVER (PARTITION BY point_id ORDER BY distance, neighbour_id))::INT AS place,
        set_id, neighbour_id, distance
    FROM distances QUALIFY place <= 5
)"""

_SPREADS = f"""{_NEIGHBOURS}, reaches AS (
    SELECT set_id, k, avg(distance) AS reach FROM neighbours, (VALUES (1), (5)) AS sizes(k)
    WHERE place <= k GROUP BY set_id, k, point_id HAVING count(*) = k
), spreads AS (
    SELECT set_id, k, count(*) AS n_points, avg(reach) AS distance_mean,
        stddev_pop(reach) AS distance_std
    FROM reaches GROUP BY set_id, k
)"""

KEPT_POINTS = f"""
WITH {_POINTS}
SELECT set_id, count(*) AS n_rows,
    count(*) FILTER (len(set_points.vec) IS DISTINCT FROM 100) AS n_bad_width,
    count(*) FILTER (len(set_points.vec) = 100 AND points.vec IS NULL) AS n_not_finite,
    count(points.vec) AS n_points, count(DISTINCT points.vec) AS n_distinct
FROM set_points LEFT JOIN points USING (point_id, set_id) GROUP BY set_id
"""

CENTERED_POINTS = f"""
WITH {_POINTS}, entries AS (
    SELECT point_id, set_id, unnest(vec) AS value, unnest(range(100)) AS axis FROM points
), offsets AS (
    SELECT *, value - avg(value) OVER (PARTITION BY set_id, axis) AS gap FROM entries
)
SELECT point_id, set_id,
    list(CASE WHEN abs(gap) < 1e-9 THEN 0 ELSE gap END ORDER BY axis) AS centered
FROM offsets GROUP BY point_id, set_id
"""

NEAREST_NEIGHBOURS = f"WITH {_NEIGHBOURS} SELECT * FROM neighbours"

DISTANCE_SPREADS = f"WITH {_SPREADS} SELECT * FROM spreads"

DIMENSIONS_BY_SPREAD = f"""
WITH {_SPREADS}
SELECT set_id, n_points, spreads.distance_std, calibration_id, true_dim AS dim,
    ln(true_dim) AS log_dim
FROM spreads LEFT JOIN calibration_sets AS known ON true_dim >= 1 AND isfinite(known.distance_std)
WHERE k = 1
QUALIFY row_number() OVER (
    PARTITION BY set_id ORDER BY abs(spreads.distance_std - known.distance_std), calibration_id
) = 1
"""
