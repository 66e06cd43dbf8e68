"""DuckDB reference queries that produce the expected results for the image job tests."""

from modelyard.plans.images.pixels import FILTER_BANK

_IMAGES = """
split_rows AS (
    SELECT *, [try_cast(v AS INT) FOR v IN string_split(pixels, ' ') IF v <> ''] AS greys
    FROM pixel_rows
), images AS (
    SELECT image_id, split, label, CASE
        WHEN regexp_full_match(pixels, '[0-9 ]*') AND len(greys) = 2304
            AND list_count(greys) = 2304 AND list_max(greys) <= 255
        THEN greys END AS pixels
    FROM split_rows
)"""


def _response(kernel: tuple[int, ...]) -> str:
    """Build the SQL expression for the ReLU activation at position p of the 46x46 feature map."""
    top_left = "p // 46 * 48 + p % 46 + 1"
    terms = (
        f"{w} * pixels[{top_left} + {i // 3 * 48 + i % 3}]"
        for i, w in enumerate(kernel)
        if w
    )
    return f"greatest({' + '.join(terms)}, 0)"


_MAPS = " UNION ALL ".join(
    f"SELECT image_id, {filter_no} AS filter_no, [{_response(kernel)} FOR p IN range(2116)] AS map "
    "FROM images WHERE pixels IS NOT NULL"
    for filter_no, kernel in enumerate(FILTER_BANK)
)

_FILES = """
files AS (
    SELECT *, regexp_matches(file_name, '^[A-J]0[0-9]') AS is_face,
        split_part(file_name, '.', 1) = 'hand' AS is_frame,
        coalesce(height > 0 AND width > 0 AND len(pixels) = height::BIGINT * width
            AND list_count(pixels) = len(pixels), false) AS is_whole
    FROM image_files
)"""

LABELLED_SCORES = """
latest AS (
    SELECT * FROM validation_scores
    QUALIFY score_id = max(score_id) OVER (PARTITION BY run_name, epoch, image_id)
), labelled AS (
    SELECT run_name, epoch, label, scores, list_position(scores, list_max(scores)) - 1 AS predicted
    FROM latest JOIN pixel_rows USING (image_id)
    WHERE label BETWEEN 0 AND 6 AND len(scores) = 7 AND len([s FOR s IN scores IF isfinite(s)]) = 7
)"""

PARSED_IMAGES = f"""
WITH {_IMAGES}
SELECT image_id, split, CASE
        WHEN pixels IS NULL THEN 'bad_pixels'
        WHEN split = 'train' AND coalesce(label NOT BETWEEN 0 AND 6, true) THEN 'bad_label'
        ELSE 'ok' END AS status,
    CASE WHEN status = 'ok' AND split = 'train' THEN label END AS label, pixels
FROM images
"""

NORMALIZED_IMAGES = f"""
WITH {_IMAGES}, measured AS (
    SELECT *, sqrt(list_avg([p * p FOR p IN pixels])) AS rms FROM images WHERE pixels IS NOT NULL
)
SELECT image_id, rms, [(p / (rms + 1e-7))::FLOAT FOR p IN pixels] AS features,
    CASE WHEN split = 'train' AND label BETWEEN 0 AND 6
        THEN [(label = c)::INT FOR c IN range(7)] END AS target
FROM measured
"""

POOLED_RESPONSES = f"""
WITH {_IMAGES}, maps AS ({_MAPS})
SELECT image_id, filter_no, list_avg(map) AS mean_activation, [
    greatest(map[c], map[c + 1], map[c + 46], map[c + 47])
    FOR c IN [b // 23 * 92 + b % 23 * 2 + 1 FOR b IN range(529)]
] AS pooled
FROM maps
"""

STRONGEST_ACTIVATIONS = f"""
WITH {_IMAGES}, maps AS ({_MAPS})
SELECT filter_no,
    (row_number() OVER (PARTITION BY filter_no ORDER BY list_sum(map) DESC, image_id))::INT
        AS place,
    image_id, list_avg(map) AS mean_activation
FROM maps QUALIFY place <= 10
"""

VALIDATION_CURVES = f"""
WITH {LABELLED_SCORES}, figures AS (
    SELECT run_name, epoch, count(*) AS n_images, avg((predicted = label)::INT) AS accuracy,
        avg(-ln(least(greatest(scores[label + 1], 1e-7), 1 - 1e-7))) AS log_loss
    FROM labelled GROUP BY run_name, epoch
)
SELECT *,
    row_number() OVER (PARTITION BY run_name ORDER BY round(log_loss, 9), epoch) = 1 AS is_best
FROM figures
"""

CONFUSION_MATRIX = f"""
WITH {LABELLED_SCORES}, grid AS (
    SELECT run_name, epoch, label::INT AS label, predicted::INT AS predicted
    FROM (SELECT run_name, max(epoch) AS epoch FROM labelled GROUP BY run_name),
        range(7) AS labels(label), range(7) AS predictions(predicted)
)
SELECT run_name, label AS true_class, predicted AS predicted_class, epoch, count(scores) AS n,
    count(scores) / nullif(sum(count(scores)) OVER (PARTITION BY run_name, label), 0) AS share
FROM grid LEFT JOIN labelled USING (run_name, epoch, label, predicted)
GROUP BY run_name, label, predicted, epoch
"""

SELECTED_FILES = f"""
WITH {_FILES}
SELECT file_id, folder, CASE WHEN is_face THEN 'face' ELSE 'frame' END AS kind,
    CASE WHEN is_face THEN file_name[1] END AS subject,
    CASE WHEN is_face THEN file_name[3]::INT END AS shot,
    is_whole AND (is_frame OR (height = 64 AND width = 64)) AS intact
FROM files WHERE is_face OR is_frame
"""

THUMBNAILS = f"""
WITH {_FILES}, spots AS (
    SELECT file_id, width, pixels, [{{
        'y': least(greatest((p // 10 + 0.5::DOUBLE) * height / 10 - 0.5, 0), height - 1),
        'x': least(greatest((p % 10 + 0.5::DOUBLE) * width / 10 - 0.5, 0), width - 1)
    }} FOR p IN range(100)] AS grid
    FROM files WHERE is_whole
)
SELECT file_id, [
    (1 - s.y % 1) * (1 - s.x % 1) * pixels[(floor(s.y) * width + floor(s.x))::INT + 1]
    + (1 - s.y % 1) * (s.x % 1) * pixels[(floor(s.y) * width + ceil(s.x))::INT + 1]
    + (s.y % 1) * (1 - s.x % 1) * pixels[(ceil(s.y) * width + floor(s.x))::INT + 1]
    + (s.y % 1) * (s.x % 1) * pixels[(ceil(s.y) * width + ceil(s.x))::INT + 1]
    FOR s IN grid
] AS features
FROM spots
"""

MEAN_FACE = f"""
WITH {_FILES}, greys AS (
    SELECT unnest(pixels) AS grey, unnest(range(4096))::INT AS place
    FROM files WHERE is_face AND is_whole AND height = 64 AND width = 64
)
SELECT place // 64 AS pixel_row, place % 64 AS pixel_column, count(*) AS n_faces,
    avg(grey) AS mean_value
FROM greys GROUP BY place
"""
