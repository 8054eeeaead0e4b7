import itertools
import os
import random
from itertools import combinations

import numpy as np
import pytest

from reelmine.operators import baskets as bk
from reelmine.operators import itemsets as its
from reelmine.sources.text import read_baskets
from tests.helpers import most_rows, rows

BASKETS = [("1", ["1", "2", "4"]), ("3", ["1", "2", "3", "4"]), ("2", ["1", "5", "6"])]


def _baskets(spark, data=BASKETS):
    return spark.createDataFrame(data, "basket_id string, items array<string>")


def _state(tmp_out, name="state"):
    return os.path.join(tmp_out, name)


def test_user_baskets_sets_and_repeats(spark):
    r = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (3, 2), (3, None)], "user_id bigint, movie_id bigint")
    assert rows(bk.user_baskets(r)) == [(1, [1, 2], 2), (3, [2], 1)]
    assert rows(bk.user_baskets(r, distinct=False)) == [(1, [1, 2, 2], 3), (3, [2], 1)]


def test_levels_saved_outputs(spark, tmp_out):
    got = rows(its.mine_levels(_baskets(spark), 2, 2, _state(tmp_out)))
    assert got == [(1, ["1"], 3), (1, ["2"], 2), (1, ["4"], 2), (2, ["1", "2"], 2), (2, ["1", "4"], 2), (2, ["2", "4"], 2)]


def test_level_three_and_stop(spark, tmp_out):
    got = rows(its.mine_levels(_baskets(spark), 2, 4, _state(tmp_out)))
    assert (3, ["1", "2", "4"], 2) in got and max(r[0] for r in got) == 3


def test_thresholds_below_one_act_as_one(spark, tmp_out):
    got = rows(its.mine_levels(_baskets(spark), 0, 0, _state(tmp_out)))
    assert got == [(1, [x], n) for x, n in [("1", 3), ("2", 2), ("3", 1), ("4", 2), ("5", 1), ("6", 1)]]


def test_inclusive_threshold(spark):
    data = [(str(i), ["x"] if i < 7 else ["y"]) for i in range(25)]
    assert rows(bk.frequent_items(_baskets(spark, data), 7)) == [("x", 7), ("y", 18)]


def test_items_sort_as_text(spark, tmp_out):
    got = rows(its.mine_levels(_baskets(spark, [("1", ["260", "1196"])]), 1, 2, _state(tmp_out)))
    assert (2, ["1196", "260"], 1) in got


def test_basket_pairs_positions(spark):
    b = spark.createDataFrame([(1, ["a", "b", "a"]), (2, [])], "line_id bigint, items array<string>")
    assert rows(bk.basket_pairs(b)) == [(1, 1, 2, "a", "b"), (1, 1, 3, "a", "a"), (1, 2, 3, "b", "a")]
    assert rows(bk.basket_size_histogram(b)) == [(0, 1, 0), (2, 1, 1)]


def test_candidates_and_pruning(spark):
    given = spark.createDataFrame([([1, 2],), ([1, 3],)], "itemset array<bigint>")
    cands = its.candidate_itemsets(given)
    assert rows(cands) == [([1, 2, 3],)]
    assert its.prune_candidates(cands, given).count() == 0
    given3 = spark.createDataFrame([([1, 2],), ([1, 3],), ([2, 3],)], "itemset array<bigint>")
    assert rows(its.prune_candidates(its.candidate_itemsets(given3), given3)) == [([1, 2, 3],)]


def test_candidates_of_popular_items_are_the_same_in_blocks(spark):
    sets = [[i] for i in range(30)]
    given = spark.createDataFrame([(s,) for s in sets], "itemset array<bigint>")
    assert rows(its.candidate_itemsets(given, block=4)) == [([a, b],) for a in range(30) for b in range(a + 1, 30)]
    pairs = [[0, i] for i in range(1, 25)] + [[i, i + 1] for i in range(1, 9)]
    given = spark.createDataFrame([(s,) for s in pairs], "itemset array<bigint>")
    expected = {tuple(sorted({*a, *b})) for a in pairs for b in pairs if len({*a, *b}) == 3}
    assert [tuple(r[0]) for r in rows(its.candidate_itemsets(given, block=5))] == sorted(expected)


def test_itemset_support(spark):
    r = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (3, 3)], "user_id bigint, movie_id bigint")
    b = spark.createDataFrame([(10, [2, 1, 1]), (11, [3, 9]), (12, []), (13, None), (14, [3])], "bundle_id bigint, movie_ids array<bigint>")
    assert rows(its.itemset_support(b, r)) == [(10, 2, 2), (11, 2, 0), (14, 1, 2)]


def test_support_by_period_leaves_out_sets_without_movies(spark):
    r = spark.createDataFrame([(1, 1, 0), (1, 2, 0), (2, 1, 10**9), (2, 2, 0)], "user_id bigint, movie_id bigint, rated_epoch bigint")
    b = spark.createDataFrame([(1, [2, None, 1]), (2, [None]), (3, [])], "bundle_id bigint, movie_ids array<bigint>")
    assert rows(its.itemset_support_by_period(b, r)) == [(1, 1968, 2, 1), (1, 2001, 2, 0)]


def test_support_of_common_and_rare_items_in_groups(spark, monkeypatch):
    monkeypatch.setattr(its, "GROUP_MEMBERSHIPS", 700)
    monkeypatch.setattr(its, "GROUP_SETS", 20)
    rnd = random.Random(3)
    rated = {(u, y, m) for u in range(600) for y in (1, 2) for m in range(40) if rnd.random() < (0.8 if m < 4 else 0.01 if m < 30 else 0.002)}
    sets = {i: rnd.sample(range(6 if i % 2 else 41), rnd.randint(1, 3)) for i in range(60)} | {60: [0, 1], 61: [1, 0]}
    r = spark.createDataFrame(list(rated), "user_id bigint, period int, item bigint")
    b = spark.createDataFrame(list(sets.items()), "set_id int, itemset array<bigint>")
    want = [(i, y, len(s), sum(all((u, y, m) in rated for m in s) for u in range(600))) for i, s in sets.items() for y in (1, 2)]
    assert rows(its.containing_baskets(r, b, by="period")) == sorted(want)


def test_support_lists_no_audience(spark):
    r = spark.range(3000).selectExpr("id AS user_id", "explode(array(1L, 2L)) AS movie_id")
    b = spark.range(200).selectExpr("id AS bundle_id", "array(1L, 2L) AS movie_ids")
    support = its.itemset_support(b, r)
    assert {x[1:] for x in rows(support)} == {(2, 3000)}
    assert most_rows(support) < 30_000  # 200 sets with 3000 users each


def test_resume_after_stop_and_half_written_level(spark, tmp_out):
    b = _baskets(spark)
    state = _state(tmp_out)
    its.mine_levels(b, 2, 1, state)  # stopped after level 1
    os.makedirs(os.path.join(state, "level_2", "halfwritten", "itemsets"))  # no commit marker
    resumed = rows(its.mine_levels(b, 2, 3, state))
    fresh = rows(its.mine_levels(b, 2, 3, _state(tmp_out, "fresh")))
    assert resumed == fresh and len(resumed) == len(set(map(str, resumed)))


def test_random_baskets_match_brute_force(spark, tmp_out):
    # Seeded random baskets (made up for the test), compared with enumeration.
    rnd = random.Random(5)
    data = [(str(i), [str(rnd.randrange(12)) for _ in range(rnd.randrange(0, 8))]) for i in range(60)]
    s, k = 3, 4
    counts = {}
    for _, items in data:
        u = sorted(set(items))
        for n in range(1, k + 1):
            for c in itertools.combinations(u, n):
                counts[c] = counts.get(c, 0) + 1
    expect = sorted((len(c), list(c), n) for c, n in counts.items() if n >= s)
    got = rows(its.mine_levels(_baskets(spark, data), s, k, _state(tmp_out)))
    assert got == expect
    for size, itemset, sup in got:
        for sub in itertools.combinations(itemset, size - 1):
            if sub:
                assert counts[sub] >= sup


def test_containing_baskets_generic(spark):
    b = _baskets(spark)
    sets = spark.createDataFrame([(1, ["1", "2"]), (2, ["4", "1", "1"]), (3, ["9"]), (4, ["1"])], "set_id int, itemset array<string>")
    got = rows(its.containing_baskets(its.basket_memberships(b), sets))
    assert got == [(1, 2, 2), (2, 2, 2), (3, 1, 0), (4, 1, 3)]


def test_large_baskets_are_paired_in_chunks(spark):
    big = [f"{i:03}" for i in range(150)]
    b = spark.createDataFrame([(1, big), (2, ["a", "b"]), (3, []), (4, ["a"])], "line_id bigint, items array<string>")
    got = rows(bk.position_tails(b, keep=["line_id"]))
    want = [(k, i, x, items[i + 1 :]) for k, items in ((1, big), (2, ["a", "b"]), (4, ["a"])) for i, x in enumerate(items)]
    assert got == want


def test_mining_reuses_saved_levels(spark, tmp_out):
    b = _baskets(spark)
    state = _state(tmp_out)
    first = rows(its.mine_levels(b, 2, 1, state))
    # A second run without any baskets still has the saved level, and only that.
    assert rows(its.mine_levels(b.limit(0), 2, 3, state)) == first


def test_saved_levels_keep_to_their_settings(spark, tmp_out):
    b = _baskets(spark)
    state = _state(tmp_out)
    whole = rows(its.mine_levels(b, 2, 3, state))
    assert rows(its.mine_levels(b, 2, 1, state)) == [r for r in whole if r[0] == 1]
    with pytest.raises(ValueError, match="support 2"):
        its.mine_levels(b, 1, 3, state)


@pytest.mark.parametrize("stopped", ["itemsets", "commit"])
def test_mining_resumes_after_a_stop_during_a_write(spark, tmp_out, stopped):
    b = _baskets(spark)
    whole = rows(its.mine_levels(b, 2, 3, _state(tmp_out, "whole")))
    state = _state(tmp_out)
    its.mine_levels(b, 2, 1, state)
    # What a stop leaves of the second level: a folder without its success marker.
    left = f"{state}/level_2/stopped/itemsets" if stopped == "itemsets" else f"{state}/commit_2/stopped"
    os.makedirs(left)
    open(f"{left}/part-00000.parquet", "w").close()
    assert rows(its.mine_levels(b, 2, 3, state)) == whole


def test_frequent_itemsets_operator(spark):
    b = _baskets(spark)
    assert rows(its.frequent_itemsets(b, 2, 4)) == rows(its.frequent_itemsets(b, 2, None))


def test_shared_pairs_in_blocks(monkeypatch):
    rng = np.random.default_rng(3)
    lists = [rng.permutation(40)[: rng.integers(0, 25)] * 7 for _ in range(30)]
    want = {}
    for x in lists:
        for b, c in combinations(sorted(x.tolist()), 2):
            want[b, c] = want.get((b, c), 0) + 1
    for baskets, items in ((4000, 2000), (7, 9)):
        monkeypatch.setattr(its, "BLOCK_BASKETS", baskets)
        monkeypatch.setattr(its, "BLOCK_ITEMS", items)
        for least in (1, 3, 99):
            got = {(b, c): n for b, c, n in zip(*(x.tolist() for x in its.shared_pairs(lists, least)))}
            assert got == {p: n for p, n in want.items() if n >= least}


def test_third_level_is_the_same_as_last_and_as_middle_level(spark, tmp_out, monkeypatch):
    rng = random.Random(8)
    data = [(i, [str(x) for x in rng.sample(range(5, 17), rng.randint(0, 9))]) for i in range(60)]
    df = spark.createDataFrame(data, "basket_id long, items array<string>")
    deep = rows(its.mine_levels(df, 4, 4, f"{tmp_out}/deep").filter("size <= 3"))
    assert rows(its.mine_levels(df, 4, 3, f"{tmp_out}/last")) == deep and any(r[0] == 3 for r in deep)
    monkeypatch.setattr(its, "GROUP_BASKETS", 5)
    assert rows(its.mine_levels(df, 4, 3, f"{tmp_out}/split")) == deep
