"""A small hand-made session set and catalog covering the edge cases.

All rows are made up for the tests. Catalog durations 2, 4 and 8 are the
positive ones, so the imputation median is 4. Hours are multiples of 1/2, so
every sum is exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from bookpulse import schema as S

CATALOG_ROWS = [
    # id, type, name, duration, genre text, author
    ("A", "Audiobook", "a", 2.0, "'Audio', 'Kids'", "x"),  # tied genres
    ("B", "Book", "b", 4.0, "'Fiction', 'Fiction'", "x"),  # repeated token
    ("C", "Comicbook", "c", None, "", "x"),  # imputed, no genre
    ("D", "Book", "d", 0.0, None, "x"),  # imputed, no genre list
    ("E", "Book", "e", 8.0, "'Crime, true'", "x"),  # comma inside quotes
    ("F", "Book", "f", -1.0, "'Audio'", "x"),  # negative, no sessions
]

SESSION_ROWS = [
    # id, user, platform, date, app, adult, hours, long, kids, title, geo, index
    (1, "u1", "web", "2024-11-25", None, False, 1.0, 1.0, True, "A", "g1", 0),
    (2, "u1", "web", "2024-11-27", None, True, 1.0, 0.0, True, "A", "g1", 0),
    (3, "u1", "ios", "2024-11-27", "1.0", False, 0.5, 0.0, False, "B", "g2", 0),
    (4, "u2", "ios", "2024-11-30", None, True, 1.0, 1.0, False, "C", None, 0),
    (5, "u2", "web", "2024-12-01", None, None, 1.0, 1.0, None, "D", "g1", 0),
    (6, "u3", None, "2024-11-26", None, False, 24.0, 24.0, False, "E", "g2", 0),
    (7, "u3", "web", "2024-11-26", None, False, 24.5, 1.0, False, "A", "g2", 0),
    (8, "u3", "web", "2024-11-26", None, False, None, 1.0, False, "A", "g2", 0),
    (9, "u3", "web", "2024-11-26", None, False, 1.0, -1.0, False, "A", "g2", 0),
    (9, "u4", "web", "2024-11-26", "", False, 0.0, 0.0, False, "Z", "g1", 0),
    (10, None, "web", "2024-11-26", None, False, 1.0, 1.0, False, "A", "g1", 0),
]


def catalog_df(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(rows if rows is not None else CATALOG_ROWS, S.CATALOG_SCHEMA)


def sessions_df(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(rows if rows is not None else SESSION_ROWS, S.SESSIONS_SCHEMA)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


EXPECTED_USER_CONTENT = {
    ("u1", "A"): (2.0, 2, 1.0, 1, d("2024-11-27"), 3, 1.0),
    ("u1", "B"): (0.5, 1, 0.125, 0, d("2024-11-27"), 1, 0.5),
    ("u2", "C"): (1.0, 1, 0.25, 0, d("2024-11-30"), 1, 1.0),
    ("u2", "D"): (1.0, 1, 0.25, 0, d("2024-12-01"), 1, 1.0),
    ("u3", "E"): (24.0, 1, 1.0, 1, d("2024-11-26"), 1, 24.0),
    (None, "A"): (1.0, 1, 0.5, 0, d("2024-11-26"), 1, 1.0),
}

EXPECTED_USER_GENRE = {
    ("u1", "Audio"): (2.0, 2, 1, 1, 1, 1),
    ("u1", "Kids"): (2.0, 2, 1, 2, 1, 1),
    ("u1", "Fiction"): (1.0, 2, 0, 3, 0, 0),
    ("u3", "Crime"): (24.0, 1, 1, 1, 0, 0),
    ("u3", "true"): (24.0, 1, 1, 2, 0, 0),
}

EXPECTED_USER = {
    "u1": (2.5, 2, 2, 3, 0.5625, "Audio", "Audiobook", "web", d("2024-11-27"), 1, 1),
    "u2": (2.0, 2, 2, None, 0.25, None, "Book", "ios", d("2024-12-01"), 1, 0),
    "u3": (24.0, 1, 1, 2, 1.0, "Crime", "Book", None, d("2024-11-26"), 0, 0),
    None: (1.0, 1, 1, None, None, None, None, None, d("2024-11-26"), 0, 0),
}

EXPECTED_CONTENT = {
    "A": (1, 3.0, 75.0, 1, 0.25),
    "B": (1, 0.5, 12.5, 1, 0.25),
    "C": (1, 1.0, 25.0, 1, 0.25),
    "D": (1, 1.0, 25.0, 1, 0.25),
    "E": (1, 24.0, 100.0, 0, 0.25),
}

EXPECTED_DAILY = {
    ("u1", d("2024-11-25")): ("понедельник", 1, 1.0, 1),
    ("u1", d("2024-11-27")): ("среда", 2, 1.5, 2),
    ("u2", d("2024-11-30")): ("суббота", 1, 1.0, 1),
    ("u2", d("2024-12-01")): ("воскресенье", 1, 1.0, 1),
    ("u3", d("2024-11-26")): ("вторник", 1, 24.0, 1),
    (None, d("2024-11-26")): ("вторник", 1, 1.0, 1),
}
