import random

import numpy as np
import pytest

from reelmine.operators.backtest import popular_unrated
from tests.helpers import rows


def test_popular_movies_a_user_has_not_rated(spark):
    rng = random.Random(2)
    rated = {u: set(rng.sample(range(30), rng.randint(1, 28))) for u in range(50)}
    raters = {m: sum(m in r for r in rated.values()) for m in range(30)}
    order = sorted((m for m in raters if raters[m]), key=lambda m: (-raters[m], m))
    want = [(u, m, i) for u in range(0, 50, 3) for i, m in enumerate([m for m in order if m not in rated[u]][:4], 1)]
    df = spark.createDataFrame([(u, m) for u, r in rated.items() for m in r], "user_id long, movie_id long")
    users = spark.createDataFrame([(u,) for u in range(0, 50, 3)], "user_id long")
    assert rows(popular_unrated(df, users, 4)) == sorted(want)
