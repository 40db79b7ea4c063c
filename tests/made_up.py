"""Small input tables for tests. All content, including the corrupted text, is synthetic."""

import random

import numpy as np

NAN, INF = float("nan"), float("inf")
BUSY_USER, BUSY_MOVIE = 5_000_000_007, 2**40
USERS = [BUSY_USER, -3, 0, *range(1, 80, 3), 2**50]
MOVIES = [BUSY_MOVIE, 0, *range(2, 50, 3)]

BAD_DATA_LINES = [
    *(None, "", "1 2 3", "1 2 3 4 5", "1\t2 3 4", "1 2 3 4 ", " 1 2 3 4", "1  2 3 4"),
    *(
        "1 2 3 4.0",
        "1 2 3 -4",
        "1 2 3 ٤",
        "1\u00a02 3 4",
        "1 2 3 4\u2028",
        "1 2 3 4\u0085",
    ),
    *("1" * 19 + " 2 3 4", "9" * 3000),
]
BAD_NUMBERS = [
    None,
    "",
    "nan",
    "inf",
    "3,5",
    "3.13.2",
    " 3.5",
    "3.",
    ".5",
    "1e0",
    "+3",
    "3\u0085",
]


def make_edge_case_tables():
    """Build all twelve tables with large IDs, gaps, nulls, duplicates and user and movie skew."""
    rng = random.Random(7)
    ratings = _ratings(rng)
    data_lines, index_lines = _make_delivery_lines(rng)
    tables = {
        "ratings": ratings,
        "dta_lines": data_lines,
        "idx_lines": index_lines,
        "csv_lines": _make_csv_lines(rng),
        "triple_lines": _make_triple_lines(rng),
        "pred_lines": _make_pred_lines(rng, ratings),
        "mm_lines": _make_mm_lines(rng, ratings),
        "predictions": _make_predictions(rng, ratings),
        "user_params": _make_user_params(rng),
        "movie_params": _make_movie_params(rng),
        "visible_vectors": _make_vectors(),
        "rbm_weights": _make_rbm_weights(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def make_synthetic_ratings(n_users=300, n_movies=60, n_rows=9000):
    """Generate ratings from user and movie biases, per-user drift, two latent factors and noise."""
    rng = np.random.default_rng(3)
    user = rng.integers(n_users, size=n_rows)
    movie = rng.integers(n_movies, size=n_rows)
    day = rng.integers(1, 2244, size=n_rows)
    user_factors = rng.normal(0, 0.7, (n_users, 2))
    movie_factors = rng.normal(0, 0.7, (n_movies, 2))
    raw_rating = (
        3.2
        + rng.normal(0, 0.4, n_users)[user]
        + rng.normal(0, 0.5, n_movies)[movie]
        + rng.normal(0, 0.3, n_users)[user] * (day / 1122 - 1)
        + (user_factors[user] * movie_factors[movie]).sum(axis=1)
        + rng.normal(0, 0.2, n_rows)
    )
    idx = rng.choice([1, 2, 3, 4, 5], n_rows, p=[0.75, 0.06, 0.04, 0.1, 0.05])
    rating = np.where(idx == 5, 0, raw_rating.round().clip(1, 5)).astype(int)
    columns = (np.arange(1, n_rows + 1), user + 1, movie + 1, day, rating, idx)
    return [tuple(row) for row in np.column_stack(columns).tolist()]


def make_stroke_images(count):
    """Generate flattened, noisy 8x8 images with one horizontal and one vertical stroke each."""
    rng = np.random.default_rng(5)
    images = rng.uniform(0, 0.1, (count, 8, 8))
    images[np.arange(count), rng.integers(8, size=count), :] = 0.95
    images[np.arange(count), :, rng.integers(8, size=count)] = 0.95
    return images.reshape(count, 64).astype(np.float32)


def _sample_ids_with_gaps(rng, count):
    return sorted(rng.sample(range(2**33, 2**33 + 3 * count), count))


def _sample_user_movie_pair(rng):
    user = BUSY_USER if rng.random() < 0.33 else rng.choice(USERS)
    return user, BUSY_MOVIE if rng.random() < 0.33 else rng.choice(MOVIES)


def _sample_day(rng):
    edge_case_days = [None, -1, 0, 1, 300, 1122, 2243, 2244, 2**31 - 1, -(2**31)]
    return (
        rng.choice(edge_case_days)
        if rng.random() < 0.15
        else rng.randrange(1, 2244, 150)
    )


def _ratings(rng):
    rows = []
    for _ in range(640):
        idx = rng.choice([1, 1, 1, 1, 2, 3, 4, 4, 5])
        rating = (
            rng.choice([None, -1, 0, 6]) if rng.random() < 0.07 else rng.randint(1, 5)
        )
        rows.append(
            (
                *_sample_user_movie_pair(rng),
                _sample_day(rng),
                rating if idx < 5 else rng.choice([0, None]),
                idx,
            )
        )
    rows += rows[:30] + [(BUSY_USER, BUSY_MOVIE, 751, 4, 1)] * 40
    rows += [
        (901, 2, 5, 3, 4),
        (1, 902, 5, 3, 4),
        (903, 904, None, 0, 5),
        (905, 906, 77, 2, 1),
    ]
    rows += [(907, 908, 9, 4, 2), (4, 5, 9, 4, 7)]
    return [
        (row_id, *row)
        for row_id, row in zip(_sample_ids_with_gaps(rng, len(rows)), rows, strict=True)
    ]


def _make_delivery_lines(rng):
    lines = [
        " ".join(
            map(
                str,
                (
                    *map(abs, _sample_user_movie_pair(rng)),
                    rng.randrange(1, 2500, 150),
                    rng.randint(0, 6),
                ),
            )
        )
        for _ in range(250)
    ]
    lines += [*BAD_DATA_LINES, "007 02 0301 05", "1 2 " + "9" * 18 + " " + "9" * 18] * 2
    rng.shuffle(lines)
    line_numbers = _sample_ids_with_gaps(rng, len(lines))
    index_values = [*"1112345" * 6, None, "", "0", "6", "1 ", "01", "١", "1 "]
    index_lines = [
        (line_no, rng.choice(index_values)) for line_no in [1, 2, *line_numbers[5:]]
    ]
    return list(zip(line_numbers, lines, strict=True)), index_lines


def _make_csv_lines(rng):
    header = "User Number,Movie Number,Date Number,Rating"
    files = {
        "plain.csv": [
            *(
                header,
                "1,2,3,4",
                "1,2,3,4",
                " +5\t,-6,,-",
                "1,2,3",
                "1,2,3,4,",
                None,
                "",
            ),
            *(
                '"1",2,3,4',
                "1.0,2,3,4",
                "١,2,3,4",
                "1 1,2,3,4",
                "\u00a01,2,3,4",
                "1,2,3,4\u0085",
            ),
            *(
                f"{2**63 - 1},{-(2**63)},{'0' * 40}7,1",
                f"{2**63},1,1,1",
                "--1,2,3,4",
                ",,,",
            ),
        ],
        "mixed up+1.csv": [
            ", Rating\t,note,Date Number,note,Movie Number,User Number",
            *(f"{i},{i % 5},é中,{i + 9},x,{i * 2},{i * 3}" for i in range(60)),
        ],
        "doubled.csv": [header + ",Rating", "1,2,3,4,5"],
        "doubled_and_missing.csv": ["Rating,Rating", "1,2"],
        "lower.csv": [header.lower(), "1,2,3,4"],
        "null_header.csv": [None, header, "1,2,3,4"],
        "header_only.csv": [header],
    }
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in zip(
            _sample_ids_with_gaps(rng, len(lines)), lines, strict=True
        )
    ]


def _make_triple_lines(rng):
    def make_triples(count):
        well_formed = [
            f"{rng.randint(0, 11)} {rng.randint(1, 9)} {rng.randint(1, 5)}"
            for _ in range(count)
        ]
        edge_cases = [
            "1 2 -3.5 0.25",
            "1 2 3 4 5",
            None,
            "",
            "1 2",
            "1  2 3",
            "1 2 3 ",
            "1 2 1e3",
            "01 2 3.",
        ]
        return rng.sample(well_formed + edge_cases, count + len(edge_cases))

    folders = {
        "whole": {
            "meta": ["10 8", "49 a", "14 b"],
            "a": make_triples(40),
            "b": make_triples(5),
            "c": ["1 1 1"],
        },
        "same_file": {"meta": ["10 9", "12 a", "99 a", "1 b"], "a": make_triples(20)},
        "no_test": {"meta": ["10 9", "12 a"], "a": make_triples(3)},
        "no_meta": {"a": make_triples(3)},
        "bad_size": {"meta": ["10  9", "12 a"], "a": make_triples(3)},
        "bad_train": {"meta": ["10 9", "12 a b", "12 a"], "a": make_triples(3)},
        "absent_file": {"meta": ["10 9", "5 gone", "0 a"], "a": make_triples(3)},
    }
    return [
        (folder, name, line_no, line)
        for folder, files in folders.items()
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def _sample_prediction(rng, rating):
    return (rating or 3) * 0.6 + 1.2 + rng.gauss(0, 0.9)


def _make_pred_lines(rng, ratings):
    line_count_deltas = {("knn", 5): -20, ("pmf", 5): -2, ("rbm", 4): 3}
    rows = [("svd", 9, 1, "3.0")]
    for model in ("svd", "svdpp", "rbm", "pmf", "knn"):
        for idx in (4, 5):
            split_ratings = sorted(
                (r for r in ratings if r[5] == idx), key=lambda r: (r[1], r[2], r[0])
            )
            count = len(split_ratings) + line_count_deltas.get((model, idx), 0)
            for position, line_no in enumerate(_sample_ids_with_gaps(rng, count)):
                line = f"{_sample_prediction(rng, split_ratings[position % len(split_ratings)][4]):.3f}"
                is_malformed = position == 4 or rng.random() < 0.05
                rows.append(
                    (
                        model,
                        idx,
                        line_no,
                        rng.choice(BAD_NUMBERS) if is_malformed else line,
                    )
                )
    return rows


def _make_mm_lines(rng, ratings):
    lines = [
        f"{row[1]} {row[2]}   {_sample_prediction(rng, row[4]):.5f}"
        for row in ratings
        if row[5] in (4, 5)
    ]
    lines[3:12] = [
        None,
        "",
        " a\t \tb  -0.5\t",
        "1 2",
        "1 2 3 4",
        "1 2 nan",
        "1 2 3\u0085",
        "1\u00a02 3",
        "1 2 7",
    ]
    lines = [None, "1 2 3.5", "9 9 9", *lines]
    return list(zip(_sample_ids_with_gaps(rng, len(lines)), lines, strict=True))


def _make_predictions(rng, ratings):
    edge_cases = [
        None,
        NAN,
        INF,
        -INF,
        -0.0,
        -0.0002,
        2.0625,
        2.1875,
        1.0005,
        2.0005,
        4.9996,
    ]
    rows = [(1, "factor", 3.0), (ratings[0][0], "silent", None)]
    for row in ratings:
        for model in ("baseline", "factor", "neighbour", "network", "Z/é 1.0"):
            if rng.random() < (0.95 if row[5] in (4, 5) else 0.02):
                pred = (
                    rng.choice(edge_cases)
                    if rng.random() < 0.08
                    else _sample_prediction(rng, row[4])
                )
                rows.append((row[0], model, pred))
        if row[5] == 4 and row[4]:
            rows.append((row[0], "steady", row[4] + 0.25))
    return rows + rows[::9] + rows[5:6] * 50


def _sample_value(rng, stddev):
    return (
        rng.choice([None, NAN, INF])
        if rng.random() < 0.05
        else round(rng.gauss(0, stddev), 2)
    )


def _sample_array(rng, width, stddev):
    return (
        None
        if rng.random() < 0.12
        else [_sample_value(rng, stddev) for _ in range(width)]
    )


def _make_user_params(rng):
    def sample_day_biases():
        entries = [
            {"day_no": _sample_day(rng), "bias": _sample_value(rng, 0.2)}
            for _ in range(20)
        ]
        return rng.choice([None, [], entries, [None, *entries]])

    return [
        (
            *(
                user,
                _sample_value(rng, 0.4),
                _sample_value(rng, 0.02),
                sample_day_biases(),
            ),
            *(
                _sample_array(rng, 8, 0.4),
                _sample_array(rng, 8, 0.02),
                _sample_array(rng, 10, 0.8),
            ),
        )
        for user in [*USERS[:-5], 777]
    ]


def _make_movie_params(rng):
    rows = [
        (
            *(movie, _sample_value(rng, 0.4), _sample_array(rng, 30, 0.1)),
            *(
                _sample_array(rng, 8, 0.4),
                _sample_array(rng, 8, 0.1),
                _sample_array(rng, 10, 0.8),
            ),
        )
        for movie in [*MOVIES[:-2], *range(770, 775)]
    ]
    return rows + [(row[0] + 1000, *row[1:]) for row in rows[-4:]]


def _make_vectors():
    images = make_stroke_images(120).tolist()
    first = images[0]
    images += [
        first,
        [0.0] * 64,
        [1.0] * 64,
        [0.5] * 64,
        None,
        [],
        first[:63],
        [*first, 0.0],
    ]
    images += [
        [invalid_pixel, *first[1:]] for invalid_pixel in (None, NAN, 255.0, -0.1)
    ]
    return [(2**35 + 3 * i, i % 7 == 0, pixels) for i, pixels in enumerate(images)]


def _make_rbm_weights(rng):
    cells = [(i, j) for i in range(66) for j in range(18) if rng.random() < 0.97]
    return [
        (
            i,
            j,
            rng.choice([NAN, INF, 40.0]) if rng.random() < 0.01 else rng.gauss(0, 0.6),
        )
        for i, j in cells
    ]
