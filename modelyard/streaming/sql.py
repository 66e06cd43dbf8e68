"""DuckDB reference queries that the tests compare with the streaming jobs' final tables."""

from modelyard.plans.images.sql import LABELLED_SCORES
from modelyard.plans.ratings.sql import BIAS_PREDICTIONS, TRAINING_RATINGS
from modelyard.plans.text.sql import DOCUMENTS
from modelyard.plans.weekly.panel import CORE_MEASURES
from modelyard.plans.weekly.sql import WEEKS

_FILLED = ", ".join(f"filled.{measure}" for measure in CORE_MEASURES)
_OBSERVED = ", ".join(f"weather.{measure}" for measure in CORE_MEASURES)

FILLED_WEATHER = f"""
WITH {WEEKS}
SELECT city, year, weekofyear, filled.week_start_date, {_FILLED},
    (list_count([{_FILLED}]) - list_count([{_OBSERVED}]))::INT AS n_filled
FROM filled JOIN weather USING (city, year, weekofyear)
"""

MOVIE_STATISTICS = f"""
WITH {TRAINING_RATINGS}
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS rating_mean,
    stddev_pop(rating) AS rating_std, max(rating_id) AS last_rating_id
FROM known GROUP BY movie_id
"""

SCORED_PAIRS = f"""
WITH {TRAINING_RATINGS}, fitted AS (FROM known), asked AS (FROM ratings WHERE split = 'test'),
{BIAS_PREDICTIONS}
SELECT * EXCLUDE (rating) FROM predictions
"""

CLASS_ACCURACY = f"""
WITH {LABELLED_SCORES}
SELECT run_name, epoch, label, count(*) AS n_images,
    count(*) FILTER (predicted = label) AS n_correct, n_correct / n_images AS accuracy
FROM labelled GROUP BY run_name, epoch, label
"""

ENCODED_DOCUMENTS = f"""
WITH {DOCUMENTS}, words AS (
    SELECT word, row_number() OVER (ORDER BY count(*) DESC, min([line_id, place])) AS word_no
    FROM occurrences WHERE split = 'train' GROUP BY word
), encoded AS (
    SELECT line_id, list(word_no ORDER BY place) AS numbers
    FROM occurrences JOIN words USING (word) GROUP BY line_id
)
SELECT line_id, (len(tokens) - coalesce(len(numbers), 0))::INT AS n_unknown,
    list_concat([0::BIGINT FOR i IN range(306)], numbers)[-306:] AS word_nos
FROM documents LEFT JOIN encoded USING (line_id) WHERE split = 'test'
"""
