from datetime import datetime

import pytest

from reelmine.operators import trends as tr
from tests.helpers import RATINGS_SCHEMA, rows

ON_TIME, LATE = datetime(2006, 12, 31, 23, 59), datetime(2007, 1, 1)
RATED = 1112489921  # April 2005


def test_a_late_rating_overturns_a_winner(spark):
    ratings = [
        (1, 10, 4.0, RATED, ON_TIME),
        (1, 20, 3.0, RATED, ON_TIME),
        (2, 20, 5.0, RATED, LATE),
        (3, 20, 5.0, RATED, LATE),
        (1, 30, 2.0, RATED, ON_TIME),
        (2, 30, 1.0, RATED, LATE),
        (1, 40, 2.0, RATED, LATE),
        (1, 10, None, RATED, ON_TIME),
    ]
    r = spark.createDataFrame(ratings, RATINGS_SCHEMA)
    g = spark.createDataFrame([(10, ["A", "A"]), (20, ["A"]), (30, ["B"]), (40, ["C", None]), (50, ["D"])], "movie_id long, genres array<string>")
    t = spark.createDataFrame([(i, f"t{i}") for i in (10, 20, 30, 40)], "movie_id long, title string")
    got = rows(tr.winner_revisions(r, g, t))
    assert got == [
        ("A", 2004, 10, 4.0, 20, pytest.approx(13 / 3), True),
        ("B", 2004, 30, 2.0, 30, 1.5, False),
        ("C", 2004, None, None, 40, 2.0, True),
    ]
    final = rows(tr.top_rated_by_genre_period(r, g, t).select("genre", "period", "movie_id", "avg_rating"))
    assert [(x[0], x[1], x[4], x[5]) for x in got] == final
