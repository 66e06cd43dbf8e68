"""Test jobs on small synthetic inputs against hand-computed values."""

import math

import numpy as np
import pytest

from modelyard.catalog import JOBS
from tests.support import write_tables

TAGGED_LINES = [
    (1, "train", '0,"A B",Sea, sky; SEA'),
    (2, "train", '1,"C",don\'t sky-high'),
]

# Line 1 is tagged A and B, line 2 is tagged C. Row 1 is superseded by row 2, and row 6 is invalid.
TAG_LOG = [
    (1, "run", 1, None, 1, list("ABC"), [0.0, 0.0, 1.0]),
    (2, "run", 1, None, 1, list("ABC"), [0.9, 0.5, 0.52]),
    (3, "run", 1, None, 2, list("ABC"), [0.6, 0.1, 0.55]),
    (4, "run", 2, None, 1, list("ABC"), [0.8, 0.7, 0.2]),
    (6, "run", 2, None, 2, list("ABC"), [0.8, 0.7]),
]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name, **tables):
        return sorted(
            map(
                tuple, JOBS[job_name](spark, write_tables(tmp_path, **tables)).collect()
            )
        )

    return run_job


def approx(*values):
    return pytest.approx(values, abs=1e-6)


def serialize_pixels(image):
    return " ".join(map(str, image.ravel()))


def test_tagged_text_validation(run):
    invalid_lines = [
        None,
        "id,tags,text",
        '5," ",untagged',
        '6,"A A A A A A A A a",nine',
    ]
    lines = [
        *TAGGED_LINES,
        *((n, "train", line) for n, line in enumerate(invalid_lines, 3)),
        (9, "test", ""),
    ]
    assert run("validate_tagged_text", text_lines=lines) == [
        ("malformed", 2, False, 3),
        ("no_tags", 1, False, 5),
        ("too_many_tags", 1, False, 6),
        ("vocabulary_size", 4, False, None),
    ]


def test_word_index(run):
    lines = [*TAGGED_LINES, (0, "test", "7,HIGH"), (3, "corpus", "sky sky")]
    expected = [("don't", 4, 1), ("high", 1, 2), ("sea", 2, 2), ("sky", 3, 2)]
    assert run("word_index", text_lines=lines) == expected


def test_embedding_table(run):
    words = [
        ("sky", "1 " * 200),
        ("sky", "2 " * 200),
        ("sky", "3"),
        ("Sea", "4 " * 200),
    ]
    pretrained = [(n, word, coefs, None) for n, (word, coefs) in enumerate(words)]
    assert run(
        "embedding_table", text_lines=TAGGED_LINES[:1], pretrained_words=pretrained
    ) == [
        (0, None, False, [0] * 200),
        (1, "sea", False, [0] * 200),
        (2, "sky", True, [2] * 200),
    ]


def test_confusion_matrix(run):
    images = [(n, "train", label, None) for n, label in enumerate([0, 0, 0, 6, 7])]
    predictions = [
        (1, 0, [0, 0, 1]),
        (2, 0, [1, 1, 0]),
        (2, 1, [0, 1, 0]),
        (2, 2, [0, 1, 1]),
    ]
    predictions += [(2, 3, [0, 0, 1]), (3, 4, [1, 0, 0])]
    score_rows = [
        (n, "run", *pred[:2], None, None, pred[2] + [0] * 4)
        for n, pred in enumerate(predictions)
    ]
    cells = run(
        "image_confusion_matrix", pixel_rows=images, validation_scores=score_rows
    )
    assert [cell[1:] for cell in cells if cell[4]] == [
        (0, 0, 2, 1, 1 / 3),
        (0, 1, 2, 2, 2 / 3),
        (6, 2, 2, 1, 1),
    ]
    assert [cell[5] is None for cell in cells] == [False] * 7 + [True] * 35 + [
        False
    ] * 7


def test_filter_responses_to_one_bright_pixel(run):
    image = np.zeros((48, 48), int)
    image[2, 2] = 10
    rows = run(
        "image_filter_responses",
        pixel_rows=[(1, "test", None, serialize_pixels(image))],
    )
    corners = [np.reshape(pooled, (23, 23))[:2, :2].tolist() for *_, pooled in rows]
    assert corners == [
        [[20, 0], [10, 0]],
        [[20, 10], [0, 0]],
        [[40, 0], [0, 0]],
        [[20, 0], [0, 20]],
    ]
    assert [row[2] * 46**2 for row in rows] == approx(40, 40, 40, 60)


def test_normalized_images(run):
    images = [
        (1, "train", 2, "0 0 0 200 " * 576),
        (2, "test", 2, "0 " * 2304),
        (3, "train", 0, "1"),
    ]
    striped, black = run("normalize_images", pixel_rows=images)
    assert striped == (1, 100, [0, 0, 0, 2] * 576, [0, 0, 1, 0, 0, 0, 0])
    assert black == (2, 0, [0] * 2304, None)


def test_baseline_error(run):
    # The global mean is 3, movie 1 has a bias of +1, and user 1 has a bias of +0.5.
    train_rows = [(1, 1, 5), (2, 1, 3), (1, 2, 2), (2, 2, 2), *[(3, 3, 3)] * 14]
    ratings = [
        (n, "train", *row) for n, row in enumerate([*train_rows, (1, 1, 2), (9, 9, 4)])
    ]
    movies = [(1, None, "War|Drama|War|")]
    assert run("rating_baseline_error", ratings=ratings, movies=movies) == [
        ("", 1, 1, 1, 1),
        ("Drama", 1, 2.5, 6.25, 2.5),
        ("War", 1, 2.5, 6.25, 2.5),
    ]


def test_distance_spread(run):
    coords = [(1, 0), (1, 0), (1, 1), (1, 3), (1, 6), (1, 10), (2, 0), (2, 5), (3, 0)]
    points = [
        (n, set_id, [0.0] * 99 + [coord]) for n, (set_id, coord) in enumerate(coords)
    ]
    set1_k1, set1_k5, set2_k1 = run("neighbour_distance_spread", set_points=points)
    assert set1_k1 == approx(1, 1, 6, 10 / 6, np.std([0, 0, 1, 2, 3, 4]))
    assert set1_k5 == approx(1, 5, 6, 140 / 30, np.std([20, 20, 18, 18, 24, 40]) / 5)
    assert set2_k1 == (2, 1, 2, 5, 0)
