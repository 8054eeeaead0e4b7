import random
from itertools import permutations

from reelmine.operators.patterns import first_times, rating_order_patterns


def test_equals_brute_force(spark):
    rng = random.Random(3)
    data = [(u, m, rng.randint(0, 4) + m) for u in range(25) for m in range(6) for _ in range(rng.randint(0, 2))]
    data += [(1, None, 5), (2, 3, None)]
    times = {}
    for u, m, t in data:
        if m is not None and t is not None:
            times.setdefault(u, {})[m] = min(t, times.get(u, {}).get(m, t))
    want = {}
    for k in range(2, 7):
        for p in permutations(range(6), k):
            raters = [t for t in times.values() if all(m in t for m in p)]
            n = sum(all(t[a] < t[b] for a, b in zip(p, p[1:])) for t in raters)
            if n >= 3:
                want[p] = (k, n, len(raters))
    df = spark.createDataFrame(data, "user_id long, movie_id long, rated_epoch long").repartition(3)
    got = {tuple(r.movie_ids): (r.size, r.n_users, r.n_raters) for r in rating_order_patterns(first_times(df), 3).collect()}
    assert got == want and max(map(len, want)) > 3
    assert rating_order_patterns(first_times(df), 26).count() == 0 == rating_order_patterns(first_times(df.limit(0)), 1).count()
