"""Edge-case rows for every input table. All data, including the corrupted text, is synthetic."""

from datetime import date, timedelta

import numpy as np

from modelyard.sources.tables import MEASURES
from tests.support import INF, NAN

LARGE_ID = 2**40

# Number of (labelled, template) weeks per city.
CITY_WEEK_COUNTS = {
    "sj": (70, 9),
    "iq": (55, 5),
    "stuck": (40, 3),
    "quiet": (30, 2),
    "new": (3, 4),
    "one": (1, 1),
}


def _generate_weekly_rows():
    for city, (n_labelled, n_future) in CITY_WEEK_COUNTS.items():
        for week_index in range(n_labelled + n_future):
            start = date(2010, 1, 1) + timedelta(weeks=week_index)
            # 2010 starts in ISO week 53, so key order differs from date order.
            yield (
                city,
                start.year,
                start.isocalendar().week,
            ), start, week_index, week_index < n_labelled


def weekly_weather():
    rng, rows = np.random.default_rng(1), []
    for key, start, week_index, _ in _generate_weekly_rows():
        values = (
            (20 + np.sin(week_index / 5) + rng.normal(0, 0.5, len(MEASURES)))
            .round(2)
            .tolist()
        )
        for i in rng.choice(len(MEASURES), 2):
            values[i] = rng.choice([None, NAN, INF, -INF]) if week_index else values[i]
        if key[0] == "stuck":
            values[MEASURES.index("station_avg_temp_c")] = 26.1
        if key[0] == "iq" and week_index < 2 or key[0] == "new":
            values[
                MEASURES.index("station_min_temp_c" if key[0] == "iq" else "ndvi_se")
            ] = None
        if week_index not in (17, 73):
            rows += [(*key, start, *values)] * (3 if week_index % 11 == 0 else 1)
    rows.append(("unreported", 2010, 5, date(2010, 2, 1), *[1.0] * len(MEASURES)))
    return rows[::-1]


def weekly_cases():
    rng, rows = np.random.default_rng(2), []
    for key, _, week_index, is_labelled in _generate_weekly_rows():
        count = (
            0
            if key[0] == "quiet"
            else int(rng.poisson(12 * np.exp(np.sin(week_index / 5))))
        )
        count = {8: None, 21: -1}.get(week_index, count)
        if week_index != 30:
            row = (*key, count, "train") if is_labelled else (*key, 0, "test")
            rows += [row] * (2 if week_index % 7 == 0 else 1)
    return [*rows, ("unseen", 2010, 1, 4, "train"), ("unseen", 2010, 2, 0, "test")]


def pixel_rows():
    rng = np.random.default_rng(3)

    def make_image(*prefix, count=2304):
        return " ".join([*prefix, *map(str, rng.integers(0, 256, count - len(prefix)))])

    duplicate = make_image()
    pixels = [
        duplicate,
        duplicate,
        " ".join(["0"] * 2304),
        " ".join(["255"] * 2304),
        f"  {make_image('007')}  ",
    ]
    pixels += [
        make_image(invalid)
        for invalid in ("256", "-1", "+1", "1.0", "?", "٣", "99999999999", "1\t2")
    ]
    pixels += [
        make_image(count=2303),
        make_image(count=4608),
        make_image() + "\n",
        "",
        " ",
        None,
    ]
    rows = [
        (n, "test" if n % 5 == 1 else "train", n % 7, text)
        for n, text in enumerate(pixels)
    ]
    labels = [None, -1, 7, 0, 1, 2, 3, 4, 5, 6]
    return rows + [
        (LARGE_ID + n, "train", label, make_image()) for n, label in enumerate(labels)
    ]


def image_files():
    rng = np.random.default_rng(4)

    def make_image(height, width):
        return height, width, rng.integers(0, 256, height * width).tolist()

    duplicate = make_image(64, 64)
    null_pixel_image = (64, 64, [None, *[1] * 4095])
    files = [
        ("A00.bmp", duplicate),
        ("A00.bmp", duplicate),
        ("J09", make_image(64, 64)),
        ("B011.x", make_image(64, 64)),
    ]
    files += [
        ("C03.bmp", make_image(64, 64)),
        ("C04.bmp", null_pixel_image),
        ("C05.bmp", make_image(32, 128)),
    ]
    files += [
        (name, make_image(64, 64))
        for name in ("K00.bmp", "a00.bmp", "A10.bmp", "Á00.bmp")
    ]
    files += [
        ("D00.txt", (None, None, None)),
        ("D01.bmp", (64, 64, [1, 2])),
        ("E00", (0, 0, [])),
    ]
    files += [
        ("dot", make_image(1, 1)),
        ("ten", make_image(10, 10)),
        ("minus", (1, 2, [-1, None])),
    ]
    files += [
        ("signed", (1, 2, [-1, 5])),
        ("huge", (2**16, 2**16, [])),
        ("back", (-1, -2, [1, 2])),
    ]
    rows = [("album", name, *content) for name, content in files]
    rows += [("clip", f"hand.{n}.png", *make_image(7, 23)) for n in range(9)]
    rows += [
        ("clip", name, *make_image(7, 23))
        for name in ("hand", "Hand.1.png", "handy.png")
    ]
    rows += [("still", f"hand.{n}.png", 2, 2, [9, 9, 9, 9]) for n in range(3)]
    return [(LARGE_ID + i, *row) for i, row in enumerate(rows)]


def set_points():
    rng = np.random.default_rng(5)

    def sample_subspace(count, dimension):
        points = rng.normal(size=(count, dimension)) @ rng.normal(size=(dimension, 100))
        return points.tolist()

    point_sets = {
        0: sample_subspace(1, 1),
        1: sample_subspace(1, 1) * 2,
        2: np.eye(100)[:12].tolist() + [[0.0] * 100, [-0.0] * 100],
        3: sample_subspace(40, 3) + sample_subspace(1, 3) * 9,
        4: [None, [1.0] * 99, [NAN] * 100, [None] + [1.0] * 99, [INF] + [1.0] * 99, []],
        LARGE_ID: sample_subspace(5, 2) + [None],
    }
    rows = [(set_id, vec) for set_id, vectors in point_sets.items() for vec in vectors]
    return [(LARGE_ID - 3 * i, *row) for i, row in enumerate(rows)]


def calibration_sets():
    rows = [
        (d % 12 + 1, np.exp(-np.arange(100) / (d % 12 + 1 + d / 50)).tolist(), d / 8)
        for d in range(30)
    ]
    rows += [
        rows[0],
        (None, [1.0] * 100, 0.01),
        (0, [1.0], 0.0),
        (3, [NAN] * 100, NAN),
        (4, None, None),
    ]
    return [(100 - i, *row) for i, row in enumerate(rows)]


def text_lines():
    train = [
        "1,\"B A\",Don't stop, re-run! Don't.",
        '2,"A",Émile’s ЖАР\tжар—x y [a]\\b_c~d',
        '3,"",no tags',
        '4,"A  A a",7,"B",looks like a start',
        '5,"C",',
        '6,"C",?! ...',
        '7,"T1 T2 T3 T4 T5 T6 T7 T8 T9 T1",two\nlines\r',
        '8,"B",' + " ".join(f"w{n % 40}" for n in range(400)),
        "1,\"B A\",Don't stop, re-run! Don't.",
        *(
            "id,tags,text",
            '9,"cut',
            '٣,"A",other digits',
            ' 1,"A",indented',
            '1,"A"',
            "",
            None,
        ),
    ]
    test = ["0,stop, unheard words", "1,", '2,"A",quoted', "id,text", "3", None]
    test.append("4," + " ".join(f"w{n % 50}" for n in range(500)))
    corpus = ["Stop Stop, É Émile x\tЖар\x0bRun\fA run “Run”"] * 10 + ["rare", "", None]
    rows = [
        (split, line)
        for split, lines in (("train", train), ("test", test), ("corpus", corpus))
        for line in lines
    ]
    return [(LARGE_ID * i, *row) for i, row in enumerate(rows)][::-1]


def pretrained_words():
    def make_coefs(first, count=200):
        return " ".join(
            [first, *(f"{np.sin(n * len(first)):.3f}" for n in range(1, count))]
        )

    rows = [
        ("stop", make_coefs("1"), "VB"),
        ("stop", make_coefs("2.5e-1") + " ", "NN"),
        ("stop", make_coefs("n/a"), None),
    ]
    rows += [
        ("run", make_coefs("-.5"), "NNS"),
        ("Re", make_coefs("+3."), "NN"),
        ("жар", None, "JJ"),
        ("a", make_coefs("0"), "NN"),
    ]
    rows += [
        ("w1", make_coefs(invalid), "NN")
        for invalid in ("NaN", "Infinity", "1e999", "1f", "0x1p3")
    ]
    rows += [
        ("w2", make_coefs("1", 199), "NN"),
        ("w2", make_coefs("1", 201), "NN"),
        ("w3", "", "NN"),
    ]
    return [(i, *row) for i, row in enumerate(rows)]


def validation_scores():
    rng, tags, rows = np.random.default_rng(6), ["A", "B", "C", "Z"], []
    for run, epoch in (("first", 1), ("first", 2), ("se/cond run", 1), ("first", 2)):
        for image_id in (0, 2, 3, 18, LARGE_ID, LARGE_ID + 2, LARGE_ID + 4, 999):
            rows.append(
                (
                    run,
                    epoch,
                    image_id,
                    None,
                    None,
                    rng.dirichlet([1] * 7).round(1).tolist(),
                )
            )
        for line_index in (0, 1, 2, 3, 9, 16):
            scores = rng.choice(
                [-0.2, 0, 0.07, 0.29, 0.5, 0.53, 0.54, 0.55, 0.57, 1, 1.4], 4
            )
            rows.append(
                (
                    f"tags {run}",
                    epoch,
                    None,
                    LARGE_ID * line_index,
                    tags,
                    scores.tolist(),
                )
            )
    rows += [("first", 2, 0, None, None, None), ("first", 2, 2, None, None, [0.5] * 6)]
    rows += [
        ("first", 3, 0, None, None, [NAN] * 7),
        ("lost", 1, 3, None, None, [None] * 7),
    ]
    rows += [
        ("tags first", 1, None, 0, tags, [0.9]),
        ("tags first", 1, None, LARGE_ID, [None], [0.9]),
    ]
    rows += [
        ("tags first", 3, None, 0, [], []),
        ("tags first", 3, None, LARGE_ID, ["A"], [INF]),
    ]
    rows += [
        ("tags blank", epoch, None, 2 * LARGE_ID, ["A"], [0.0]) for epoch in (1, 2)
    ]
    return [(i, *row) for i, row in enumerate(rows)][::-1]


def ratings():
    rng = np.random.default_rng(7)
    user_ids = rng.choice([1, 1, 1, 2, 3, 4, 5, 6, LARGE_ID], 150)
    movie_ids = rng.choice([1, 1, 2, 3, 4, 5, 6, 7, 8, LARGE_ID], 150)
    rows = [
        ("train", int(u), int(m), float(rng.integers(1, 6)))
        for u, m in zip(user_ids, movie_ids)
    ]
    rows += [
        ("train", 70, 70, invalid) for invalid in (None, NAN, -1.0, 0.0, 10.0, INF)
    ]
    rows += [
        ("test", user, movie, None)
        for user, movie in ((1, 1), (1, 1), (70, 2), (2, 70), (0, 71))
    ]
    rows += [
        ("test", 3, 3, 5.0),
        ("train", 80, 80, 4.5),
        ("train", 2, 5, 1.0),
        ("spare", 1, 1, 3.0),
    ]
    return [(LARGE_ID * (i % 2) + 3 * i, *row) for i, row in enumerate(rows)]


def viewers():
    return [
        (1, "M", 25, 0),
        (2, "m", 120, 20),
        (3, "M ", None, 21),
        (4, None, 0, -1),
        (LARGE_ID, "F", 1, None),
    ]


def movies():
    genres = [
        "Drama|Comedy",
        "Comedy|Drama|Comedy|",
        None,
        "",
        " Drama|drama|Épique|𝒜|ﬁlm",
        "|",
    ]
    titles = [
        '"Quoted", with commas ',
        "Cut::Here",
        None,
        "Ends with:",
        "Two\r\nlines",
        "Été\\",
    ]
    return [(i, *row) for i, row in enumerate(zip(titles, genres), 1)]
