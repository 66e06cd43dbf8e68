"""DuckDB reference queries that produce the expected results for the rating job tests."""

TRAINING_RATINGS = (
    "known AS (SELECT * FROM ratings WHERE split = 'train' AND rating BETWEEN 1 AND 5)"
)

# Requires the tables `fitted` (training rows) and `asked` (rows to score).
BIAS_PREDICTIONS = """
overall AS (
    SELECT coalesce(avg(rating), 3) AS mean FROM fitted
), movie_biases AS (
    SELECT movie_id, avg(rating - mean) AS movie_bias FROM fitted, overall GROUP BY movie_id
), user_biases AS (
    SELECT user_id, avg(rating - mean - movie_bias) AS user_bias
    FROM fitted JOIN movie_biases USING (movie_id), overall GROUP BY user_id
), predictions AS (
    SELECT rating_id, user_id, movie_id, rating,
        least(greatest(mean + coalesce(movie_bias, 0) + coalesce(user_bias, 0), 1), 5) AS predicted,
        movie_bias IS NULL OR user_bias IS NULL AS cold_start
    FROM asked LEFT JOIN movie_biases USING (movie_id) LEFT JOIN user_biases USING (user_id),
        overall
)"""

_VIEWERS = """
viewer_vectors AS (
    SELECT user_id,
        [
            (gender IS NOT DISTINCT FROM 'M')::DOUBLE,
            coalesce((age - avg(age) OVER ()) / nullif(stddev_pop(age) OVER (), 0), 0)
        ] || [(occupation IS NOT DISTINCT FROM code)::DOUBLE FOR code IN range(21)] AS features
    FROM viewers
)"""

_MOVIES = """
named AS (
    SELECT movie_id,
        list_sort(list_distinct([g FOR g IN string_split(coalesce(genres, ''), '|') IF g <> '']))
            AS genre_names
    FROM movies
), vocabulary AS (
    SELECT coalesce(list_sort(list_distinct(flatten(list(genre_names)))), []) AS labels FROM named
), movie_vectors AS (
    SELECT movie_id, genre_names, [list_contains(genre_names, g)::INT FOR g IN labels] AS features
    FROM named, vocabulary
)"""

MATRIX_EXTENT = f"""
WITH {TRAINING_RATINGS}, flagged AS (
    SELECT *, user_id NOT IN (SELECT user_id FROM viewers) AS no_viewer,
        movie_id NOT IN (SELECT movie_id FROM movies) AS no_movie,
        user_id NOT IN (SELECT user_id FROM known) AS new_user,
        movie_id NOT IN (SELECT movie_id FROM known) AS new_movie
    FROM ratings
)
SELECT split, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
    count(DISTINCT movie_id) AS n_movies, count(DISTINCT (user_id, movie_id)) AS n_pairs,
    max(user_id) AS max_user_id, max(movie_id) AS max_movie_id,
    count(DISTINCT user_id) FILTER (no_viewer) AS users_without_profile,
    count(DISTINCT movie_id) FILTER (no_movie) AS movies_without_profile,
    count(DISTINCT user_id) FILTER (new_user) AS unseen_users,
    count(DISTINCT movie_id) FILTER (new_movie) AS unseen_movies
FROM flagged GROUP BY split
"""

STANDARD_SCORES = f"""
WITH {TRAINING_RATINGS}, scaler AS (
    SELECT avg(rating) AS rating_mean, stddev_pop(rating) AS rating_std FROM known
)
SELECT rating_id, coalesce((rating - rating_mean) / nullif(rating_std, 0), 0) AS z,
    rating_mean, rating_std
FROM known, scaler
"""

VIEWER_VECTORS = f"WITH {_VIEWERS} SELECT * FROM viewer_vectors"

MOVIE_VECTORS = f"WITH {_MOVIES} SELECT * FROM movie_vectors"

SIDE_FEATURES = f"""
WITH {_VIEWERS}, {_MOVIES}
SELECT rating_id, user_id, movie_id,
    coalesce(viewer_vectors.features, [0::DOUBLE FOR place IN range(23)]) AS user_features,
    coalesce(movie_vectors.features, [0 FOR label IN labels]) AS movie_features
FROM ratings LEFT JOIN viewer_vectors USING (user_id) LEFT JOIN movie_vectors USING (movie_id),
    vocabulary
"""

BASELINE_ERROR_BY_GENRE = f"""
WITH {TRAINING_RATINGS}, {_MOVIES}, fitted AS (
    SELECT * FROM known
    QUALIFY row_number() OVER (ORDER BY rating_id) <= (9 * count(*) OVER ()) // 10
), asked AS (
    SELECT * FROM known ANTI JOIN fitted USING (rating_id)
), {BIAS_PREDICTIONS}, errors AS (
    SELECT unnest(CASE WHEN len(genre_names) > 0 THEN genre_names ELSE [''] END) AS genre,
        rating - predicted AS miss
    FROM predictions LEFT JOIN named USING (movie_id)
)
SELECT genre, count(*) AS n_ratings, avg(abs(miss)) AS mae, avg(miss * miss) AS mse,
    sqrt(avg(miss * miss)) AS rmse
FROM errors GROUP BY genre
"""
