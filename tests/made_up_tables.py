"""Small synthetic test tables that cover edge cases.

IDs span the full 64-bit range, one user accounts for a third of each table, and one row is heavily duplicated.
Flags, ratings, scores and vectors include nulls, NaN and out-of-range values.
"""

import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
BULK_USER = 2**40 + 1
USERS = [-(2**63), -5, 0, 7, 2**63 - 1, *range(100, 130)]
BOOKS = [-(2**63), -5, 0, 7, 2**63 - 1, *range(2**33, 2**33 + 6400, 10)]

_FLAGS = [1, 1, 1, 1, 0, 0, None, -1, 2]
_RATINGS = [
    1.0,
    2.0,
    3.0,
    3.3,
    4.0,
    4.0,
    4.5,
    5.0,
    5.0,
    0.0,
    0.0,
    None,
    NAN,
    -1.0,
    0.5,
    6.0,
    INF,
]

_INTERACTION_TYPES = {
    "user_id": pa.int64(),
    "book_id": pa.int64(),
    "is_read": pa.int32(),
    "rating": pa.float64(),
    "is_reviewed": pa.int32(),
}
_UTC_TIMESTAMP = pa.timestamp("us", "UTC")

# Synthetic CSV lines, many deliberately malformed, each paired with its expected status.
CSV_LINES = [
    ("user_id,book_id,is_read,rating,is_reviewed", "skipped"),
    (' "user_id" ,anything', "skipped"),
    ("user_id\r", "skipped"),
    ("", "skipped"),
    ("   \r", "skipped"),
    ("1,2,1,4.5,0", "good"),
    ("1,2,1,4.5,0", "good"),
    ("1,2,1,5,0\r", "good"),
    (' "1" , 2 ,"", -0.5 ,', "good"),
    (",,,,", "good"),
    ("0" * 40 + "7,-9223372036854775808,2147483647,10,-2147483648", "good"),
    ("9223372036854775807,2,1," + "9" * 308 + ",0", "good"),
    ("9223372036854775808,2,1,4,0", "rejected"),
    ("1,2,2147483648,4,0", "rejected"),
    ("1,2,1," + "9" * 309 + ",0", "rejected"),
    ("1,2,1,4", "rejected"),
    ("1,2,1,4,0,", "rejected"),
    ("1;2;1;4;0", "rejected"),
    ("1.0,2,1,4,0", "rejected"),
    ("1,2,1,4.,0", "rejected"),
    ("1,2,1,.5,0", "rejected"),
    ("1,2,1,NaN,0", "rejected"),
    ("1,2,1,1e3,0", "rejected"),
    ("+1,2,1,4,0", "rejected"),
    ("-,2,1,4,0", "rejected"),
    ("1,２,1,4,0", "rejected"),
    ('1," 2",1,4,0', "rejected"),
    ('1,""2"",1,4,0', "rejected"),
    ('1,",1,4,0', "rejected"),
    ("1,2 3,1,4,0", "rejected"),
    ("1,\t2,1,4,0", "rejected"),
    ("1,2,1,4,0\r\r", "rejected"),
    ("1,2,1,4,0\u2028", "rejected"),
    ("USER_ID,book_id,is_read,rating,is_reviewed", "rejected"),
    ("user_id;book_id", "rejected"),
    (" " * 50_000 + "x", "rejected"),
]


def make_edge_case_tables():
    """Return all input tables, keyed by name."""
    rng = random.Random(5)
    return {
        "interactions": _to_arrow_table(
            _make_interactions(rng, USERS, 1500), _INTERACTION_TYPES
        ),
        "train": _to_arrow_table(
            _make_interactions(rng, USERS[:22], 1500), _INTERACTION_TYPES
        ),
        "validation_observed": _to_arrow_table(
            _make_interactions(rng, USERS[20:27], 300), _INTERACTION_TYPES
        ),
        "validation_heldout": _to_arrow_table(
            _make_interactions(rng, USERS[21:28], 300), _INTERACTION_TYPES
        ),
        "test_observed": _to_arrow_table(
            _make_interactions(rng, USERS[:3] + USERS[27:], 300)
            + _make_edge_case_histories(),
            _INTERACTION_TYPES,
        ),
        "test_heldout": _to_arrow_table(
            _make_interactions(rng, USERS[:4] + USERS[28:], 2400), _INTERACTION_TYPES
        ),
        "interaction_lines": _make_csv_lines(),
        "interaction_events": _make_events(rng),
        "user_factors": _make_factors(rng, "user_id", [*USERS[:-2], BULK_USER]),
        "book_factors": _make_factors(rng, "book_id", BOOKS[:-20]),
        "candidate_lists": _candidates(rng),
        "run_lists": _make_run_lists(rng),
    }


def write_tables(tables, output_dir):
    """Write each table to ``<output_dir>/<name>.parquet`` and return the directory path."""
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _to_arrow_table(rows, column_types):
    return pa.table(dict(zip(column_types, zip(*rows))), schema=pa.schema(column_types))


def _make_interactions(rng, users, n):
    def make_row(user, book):
        return (
            user,
            book,
            rng.choice(_FLAGS),
            rng.choice(_RATINGS),
            rng.choice(_FLAGS[3:]),
        )

    rows = [make_row(BULK_USER, rng.choice(BOOKS)) for _ in range(n // 2)]
    rows += [
        make_row(rng.choice(users), BOOKS[int(len(BOOKS) * rng.random() ** 4)])
        for _ in range(n)
    ]
    rows += [
        make_row(None, 7),
        make_row(7, None),
        make_row(None, None),
        make_row(None, 99),
        (99, None, 1, 5.0, 1),
    ]
    rows += [(users[-1], 7, 1, 4.0, 0)] * 200
    rng.shuffle(rows)
    return rows


def _make_edge_case_histories():
    """Return interactions for three users: one with every book, one with most books and one with a null book ID."""
    shelved_pairs = [(USERS[29], book) for book in BOOKS] + [
        (USERS[30], book) for book in BOOKS[60:]
    ]
    return [(*pair, 0, 0.0, 0) for pair in [*shelved_pairs, (USERS[3], None)]]


def _make_csv_lines():
    file_names = ["a.csv", "A.csv", "ä, b.csv"]
    rows = [
        (i - 3, file_names[i % 3], line) for i, (line, _) in enumerate(CSV_LINES)
    ] + [(99, "fine.csv", "1,,,,")]
    return _to_arrow_table(
        rows, {"line_id": pa.int64(), "file_name": pa.string(), "line": pa.string()}
    )


def _make_events(rng):
    start_time = datetime(2024, 12, 28, tzinfo=UTC)
    rows = []
    for event_id, row in enumerate(
        _make_interactions(rng, USERS, 600) + _make_edge_case_histories()[:100]
    ):
        event_time = start_time + timedelta(
            hours=6 * rng.randrange(60), microseconds=rng.choice([0, -1])
        )
        rows.append(
            (
                event_id,
                *row,
                event_time,
                event_time + timedelta(days=rng.choice([0, 0, 0, 400])),
            )
        )
    column_types = {
        "event_id": pa.int64(),
        **_INTERACTION_TYPES,
        "event_time": _UTC_TIMESTAMP,
        "arrived_at": _UTC_TIMESTAMP,
    }
    return _to_arrow_table(rows + rows[:60], column_types)


def _make_factors(rng, id_column, ids):
    """Build a factor table. Components are multiples of 0.25, so dot products are exact and often tie."""
    vectors = [[rng.randrange(-3, 6) / 4 for _ in range(10)] for _ in ids]
    vectors[1] = [0.0] * 10
    vectors[2] = vectors[0]
    invalid_vectors = [
        [],
        [1.0] * 9,
        [1.0] * 11,
        [NAN] + [1.0] * 9,
        [1.0] * 9 + [None],
        [-INF] + [1.0] * 9,
    ]
    vectors[8 : 8 + len(invalid_vectors)] = invalid_vectors
    return _to_arrow_table(
        list(zip(ids, vectors)),
        {id_column: pa.int64(), "features": pa.list_(pa.float32())},
    )


def _candidates(rng):
    def make_entries(books, n):
        scores = [None, NAN, INF, -INF, -0.0, *(step / 2 for step in range(-4, 20))]
        return [
            None,
            (None, 9.0),
            *((rng.choice(books), rng.choice(scores)) for _ in range(n)),
        ]

    rows = [
        (user, make_entries(BOOKS, rng.choice([30, 150, 1500])))
        for user in [BULK_USER, *USERS[:4], *USERS[30:]]
    ]
    rows += [
        (USERS[27], None),
        (USERS[28], []),
        (USERS[29], make_entries(BOOKS, 50)),
        (USERS[10], [(BOOKS[0], 1.0)]),
    ]
    entry_type = pa.struct({"book_id": pa.int64(), "rating": pa.float32()})
    return _to_arrow_table(
        rows, {"user_id": pa.int64(), "recommendations": pa.list_(entry_type)}
    )


def _make_run_lists(rng):
    rows = [(3, USERS[1], book, 1.0, rank) for rank, book in enumerate(BOOKS[:100], 1)]
    rows += [(9, 555, 7, None, 1), (9, 555, 7, NAN, 1), (9, 555, 7, 2.0, 1)]
    for run_id, users in ((-1, USERS[8:]), (2**50, USERS[:5] + USERS[30:])):
        for user in [*users, BULK_USER]:
            length = 900 if user == BULK_USER else rng.choice([3, 60, 130])
            books = rng.choices(BOOKS[:400], k=length)
            rows += [
                (
                    run_id,
                    user,
                    book,
                    rng.choice([None, NAN, 0.1]),
                    rng.randrange(-2, 140),
                )
                for book in books
            ]
    rows += [(-1, -77, 7, 1.0, 101), *rows[100:160]]
    id_types = {"run_id": pa.int64(), "user_id": pa.int64(), "book_id": pa.int64()}
    return _to_arrow_table(
        rows, {**id_types, "predicted_rating": pa.float32(), "rank_order": pa.int32()}
    )
