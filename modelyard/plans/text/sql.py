"""DuckDB reference queries that the tests use to verify the text jobs' results."""

DOCUMENTS = r"""
starts AS (
    SELECT *,
        regexp_extract(line, CASE split WHEN 'train' THEN '^[0-9]+,"[^"]*",' ELSE '^[0-9]+,' END)
        AS opening
    FROM text_lines WHERE split IN ('train', 'test')
), parsed AS (
    SELECT line_id, split, coalesce(opening <> '', false) AS accepted,
        CASE WHEN accepted AND split = 'train'
            THEN [t FOR t IN string_split(split_part(opening, '"', 2), ' ') IF t <> ''] END AS tags,
        CASE WHEN accepted THEN substr(line, length(opening) + 1) END AS text
    FROM starts
), documents AS (
    SELECT line_id, split, tags,
        regexp_extract_all(lower(text), '[^\t\n -&(-/:-@\[-`{-~]+') AS tokens
    FROM parsed WHERE accepted
), occurrences AS (
    SELECT line_id, split, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place
    FROM documents
)"""

_WORDS = f"""{DOCUMENTS}, words AS (
    SELECT word, row_number() OVER (ORDER BY count(*) DESC, min([line_id, place])) AS word_no,
        count(*) AS n
    FROM occurrences GROUP BY word
)"""

_TAGS = f"""{DOCUMENTS}, mentions AS (
    SELECT line_id, unnest(tags) AS tag, generate_subscripts(tags, 1) AS place FROM documents
), vocabulary AS (
    SELECT tag, (row_number() OVER (ORDER BY min([line_id, place])) - 1)::INT AS tag_index,
        count(*) AS n_occurrences, count(DISTINCT line_id) AS n_documents
    FROM mentions GROUP BY tag
)"""

_VECTORS = r"""
numbers AS (
    SELECT word, line_no, [
        CASE WHEN regexp_full_match(v, '[-+.0-9eE]+') THEN try_cast(v AS DOUBLE) END
        FOR v IN string_split(coefs, ' ') IF v <> ''
    ] AS vec
    FROM pretrained_words
), vectors AS (
    SELECT word, max(line_no) AS line_no, count(*) AS n_versions, arg_max(vec, line_no) AS vec
    FROM numbers WHERE len(vec) = 200 AND len([v FOR v IN vec IF abs(v) < 3.4028235e38]) = 200
    GROUP BY word
)"""

_SCORES = f"""{DOCUMENTS}, latest AS (
    SELECT * FROM validation_scores
    QUALIFY score_id = max(score_id) OVER (PARTITION BY run_name, epoch, line_id)
), used AS (
    SELECT * FROM latest JOIN documents USING (line_id)
    WHERE split = 'train' AND len(scores) = len(tag_names) AND list_count(tag_names) = len(scores)
        AND len([s FOR s IN scores IF isfinite(s)]) = len(scores)
), cells AS (
    SELECT *, list_contains(tags, name) AS is_true FROM (
        SELECT run_name, epoch, line_id, tags, unnest(tag_names) AS name, unnest(scores) AS score,
            generate_subscripts(scores, 1) AS place
        FROM used
    )
)"""

_EPOCH_F1 = f"""{_SCORES}, rates AS (
    SELECT run_name, epoch, count(*) FILTER (is_true AND score > 0.55) AS hits,
        hits / (count(*) FILTER (score > 0.55) + 1e-7) AS p,
        hits / (count(*) FILTER (is_true) + 1e-7) AS r
    FROM cells GROUP BY run_name, epoch, line_id
), means AS (
    SELECT run_name, epoch, count(*) AS n_documents, avg(2 * p * r / (p + r + 1e-7)) AS mean_f1
    FROM rates GROUP BY run_name, epoch
), epochs AS (
    SELECT *, row_number() OVER (PARTITION BY run_name ORDER BY round(mean_f1, 9) DESC, epoch) = 1
        AS is_best
    FROM means
)"""

PARSED_SUMMARIES = f"WITH {DOCUMENTS} SELECT * FROM parsed"

TAGGED_LINE_CHECKS = f"""
WITH {_TAGS}, train AS (SELECT * FROM parsed WHERE split = 'train')
SELECT 'malformed' AS check_name, count(*) AS observed, count(*) = 0 AS passed,
    min(line_id) AS first_line_id
FROM train WHERE NOT accepted
UNION ALL SELECT 'no_tags', count(*), count(*) = 0, min(line_id) FROM train WHERE len(tags) = 0
UNION ALL SELECT 'too_many_tags', count(*), count(*) = 0, min(line_id)
FROM train WHERE len(tags) > 8
UNION ALL SELECT 'vocabulary_size', count(*), count(*) = 38, NULL FROM vocabulary
"""

TAG_COUNT_HISTOGRAM = f"""
WITH {DOCUMENTS}, bins AS (
    SELECT unnest(generate_series(1, greatest(max(len(tags)), 8)))::INT AS n_tags FROM documents
)
SELECT n_tags, count(line_id) AS n_documents
FROM bins LEFT JOIN documents ON len(tags) = n_tags GROUP BY n_tags
"""

TAG_VOCABULARY = f"WITH {_TAGS} SELECT * FROM vocabulary"

TAG_TARGETS = f"""
WITH {_TAGS}
SELECT line_id, len(list_distinct(tags))::INT AS n_tags,
    [list_contains(tags, t)::INT FOR t IN labels] AS target
FROM documents, (SELECT list(tag ORDER BY tag_index) AS labels FROM vocabulary) WHERE len(tags) > 0
"""

WORD_INDEX = f"WITH {_WORDS} SELECT * FROM words"

CORPUS_STATISTICS = f"""
WITH {DOCUMENTS}
SELECT scope, count(line_id) AS n_documents, count(*) FILTER (len(tokens) = 0) AS n_empty,
    coalesce(sum(len(tokens)), 0)::BIGINT AS n_tokens,
    len(list_distinct(flatten(list(tokens)))) AS n_words,
    coalesce(max(len(tokens)), 0)::INT AS max_length
FROM (VALUES ('train'), ('test'), ('all')) AS scopes(scope)
LEFT JOIN documents ON scope IN (split, 'all') GROUP BY scope
"""

PADDED_SEQUENCES = f"""
WITH {_WORDS}, encoded AS (
    SELECT line_id, list(word_no ORDER BY place) AS numbers
    FROM occurrences JOIN words USING (word) GROUP BY line_id
)
SELECT line_id, split, len(tokens)::INT AS n_tokens,
    list_concat([0::BIGINT FOR i IN range(306)], numbers)[-306:] AS word_nos
FROM documents LEFT JOIN encoded USING (line_id)
"""

WORD_VECTORS = f"WITH {_VECTORS} SELECT * REPLACE (vec::FLOAT[] AS vec) FROM vectors"

EMBEDDING_TABLE = f"""
WITH {_WORDS}, {_VECTORS}
SELECT word_no, word, vec IS NOT NULL AS found,
    coalesce(vec, [0 FOR i IN range(200)])::FLOAT[] AS vec
FROM (SELECT word_no, word FROM words UNION ALL SELECT 0, NULL) LEFT JOIN vectors USING (word)
"""

DOCUMENT_VECTORS = f"""
WITH {DOCUMENTS}, {_VECTORS}, entries AS (
    SELECT line_id, unnest(vec) AS value, unnest(range(200)) AS axis
    FROM occurrences JOIN vectors USING (word)
), sums AS (
    SELECT line_id, axis, sum(value) AS total, count(*) AS n FROM entries GROUP BY line_id, axis
), gathered AS (
    SELECT line_id, list(total ORDER BY axis) AS totals, max(n) AS n FROM sums GROUP BY line_id
)
SELECT line_id, len(tokens)::INT AS n_tokens, coalesce(n, 0)::INT AS n_known, coalesce(
    [CASE WHEN abs(t / len(tokens)) < 1e-7 THEN 0 ELSE t / len(tokens) END FOR t IN totals],
    [0 FOR i IN range(200)]
) AS vec
FROM documents LEFT JOIN gathered USING (line_id)
"""

COMMONEST_WORDS = r"""
WITH counts AS (
    SELECT word, count(*) AS n FROM (
        SELECT unnest(regexp_extract_all(line, '[^ \t\n\v\f\r]+')) AS word
        FROM text_lines WHERE split = 'corpus'
    ) GROUP BY word HAVING n >= 10
)
SELECT word, (row_number() OVER (ORDER BY n DESC, word))::INT AS place, n,
    regexp_matches(word, '^\p{Lu}') AND length(word) > 1 AND NOT regexp_matches(word, '[,.:;!?’“”]')
        AND lower(word)
            IN (SELECT word FROM pretrained_words WHERE pos IN ('JJ', 'NNP', 'NN', 'NNS'))
        AS selected
FROM counts QUALIFY place <= 1000
"""

MICRO_SCORES = f"""
WITH {_SCORES}
SELECT run_name, epoch, count(*) FILTER (is_true) AS n_true,
    count(*) FILTER (score > 0.5) AS n_predicted,
    count(*) FILTER (is_true AND score > 0.5) AS n_correct,
    n_correct / (n_predicted + 1e-7) AS micro_precision,
    n_correct / (n_true + 1e-7) AS micro_recall,
    2 * micro_precision * micro_recall / (micro_precision + micro_recall + 1e-7) AS micro_f1,
    avg(-ln(abs((NOT is_true)::INT - least(greatest(score, 1e-7), 1 - 1e-7)))) AS log_loss
FROM cells GROUP BY run_name, epoch
"""

DOCUMENT_F1 = f"WITH {_EPOCH_F1} SELECT * FROM epochs"

BEST_THRESHOLDS = f"""
WITH {_SCORES}, trials AS (
    SELECT run_name, epoch, t, coalesce(2 * count(*) FILTER (is_true AND score > t / 100)
        / nullif(count(*) FILTER (score > t / 100) + count(*) FILTER (is_true), 0), 0) AS f1
    FROM cells, range(1, 100) AS percents(t) GROUP BY run_name, epoch, t
)
SELECT run_name, epoch, first(t ORDER BY f1 DESC, t)::INT AS best_percent, max(f1) AS best_f1,
    max(f1) FILTER (t = 53) AS default_f1
FROM trials GROUP BY run_name, epoch
"""

BEST_EPOCH_TAGS = f"""
WITH {_EPOCH_F1}
SELECT run_name, line_id, epoch,
    row_number() OVER (PARTITION BY run_name ORDER BY line_id) - 1 AS answer_id,
    coalesce(string_agg(name, ' ' ORDER BY place) FILTER (score > 0.53), '') AS tags
FROM cells JOIN epochs USING (run_name, epoch) WHERE is_best GROUP BY run_name, line_id, epoch
"""
