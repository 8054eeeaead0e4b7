"""Jobs without a SQL statement of their result, checked against exact
versions, round trips or their stated bounds."""

import bisect
import math
import os
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from reelmine.functions.text import _java_double
from reelmine.operators import baskets as bk
from reelmine.operators import itemsets as its
from reelmine.operators import joins
from reelmine.operators import models as mo
from reelmine.operators import trends as tr
from reelmine.plans import baskets as bp
from reelmine.plans.common import exported_lines
from reelmine.plans import trends as tp
from reelmine.sources import tables as tb
from reelmine.sources.sinks import in_order
from tests.helpers import rows, write_tables


def _utf16(s: str) -> bytes:
    return s.encode("utf-16-be")


def _ratings(spark, d):
    return tb.ratings(spark, d, "user_id", "movie_id", "rating", "rated_epoch")


def test_winner_lines_round_trip(spark, small_dir):
    lines = [r.line for r in tp.export_winner_lines(spark, small_dir).collect()]
    win = tr.top_rated_by_genre_period(_ratings(spark, small_dir), tb.movie_genres(spark, small_dir), tb.movie_titles(spark, small_dir))
    want = sorted(
        f"{w.period},{w.genre},{_java_double(w.avg_rating)},{w.movie_id},{w.title}" for w in win.collect()
    )
    assert sorted(lines) == want


def test_rule_lines_return_pair_by_pair_from_several_files(spark, small_dir):
    df = bp.export_rule_lines(spark, small_dir)
    pairs = [line.rsplit(",", 1)[0].split("->") for line in (r.line for r in df.collect())]
    assert pairs == sorted(pairs, key=lambda p: ("_".join(sorted(p)), p[0] > p[1])) and len(pairs) > 100
    small = spark.createDataFrame([(i, f"{i:03}") for i in range(300)], "k int, line string").repartition(5)
    lines = exported_lines(spark, small, "ordered_lines", [F.col("k")])
    assert [r.line for r in lines.collect()] == [f"{i:03}" for i in range(300)]


def test_rule_lines_are_put_in_order_as_pairs(spark, tmp_out, monkeypatch):
    # Made-up items: two pairs have the same text "1_2_3", and UTF-16 order differs from that of UTF-8.
    baskets = [["1_2", "3"], ["1", "2_3"], ["\uff5e", "\U0001f600", "10", "9"], ["9", "\uff5e"], ["7"]]
    lines = [(i, f"b{i}," + ",".join(x)) for i, x in enumerate(baskets * 2 + [["9"]])]
    d = write_tables(spark, f"{tmp_out}/in", basket_lines=spark.createDataFrame(lines, "line_id bigint, line string").withColumn("file_name", F.lit("f")))
    monkeypatch.setattr(bp, "new_run_dir", lambda *_: f"{tmp_out}/run")
    got = [tuple(r.line.rsplit(",", 1)[0].split("->")) for r in bp.export_rule_lines(spark, d).collect()]
    held = {tuple(sorted(p, key=_utf16)) for x in baskets for p in combinations(x, 2)}
    assert {tuple(sorted(p, key=_utf16)) for p in got} == held and len(got) == 2 * len(held) == 16
    assert all(back == there[::-1] and _utf16(there[0]) < _utf16(there[1]) for there, back in zip(got[::2], got[1::2]))
    assert [_utf16("_".join(p)) for p in got[::2]] == sorted(_utf16("_".join(p)) for p in held)
    assert spark.read.parquet(f"{tmp_out}/run/pairs").count() == len(held)


def test_keys_of_ordered_rows_are_not_shuffled(spark):
    df = in_order(spark.range(0, 500, 1, 5), F.reverse(F.col("id").cast("string")))
    assert [r.id for r in df.collect()] == sorted(range(500), key=lambda i: str(i)[::-1])
    final = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    above, shuffled = final.split("Exchange rangepartitioning")
    assert "_key" in above and "_key" not in shuffled


def test_ordered_lines_are_sorted_once_and_may_be_compressed(spark, tmp_out):
    df = spark.createDataFrame([(i, f"{i:03}") for i in range(300)], "k int, line string").repartition(5)
    out = os.path.join(tmp_out, "lines")
    lines = exported_lines(spark, df, "test", [F.col("k")], path=out, compression="gzip")
    assert [r.line for r in lines.collect()] == [f"{i:03}" for i in range(300)]
    assert "Exchange" not in lines._jdf.queryExecution().toString()
    assert all(name.endswith(".txt.gz") for name in os.listdir(out) if name.startswith("part-"))


def test_rules_are_written_as_compressed_lines(spark, small_dir, tmp_out, monkeypatch):
    monkeypatch.setattr(bp, "new_run_dir", lambda *_: tmp_out)
    n = bp.association_rules(spark, small_dir).count()
    assert spark.read.text(f"{tmp_out}/rule_lines").filter("value like '%->%,%'").count() == n > 0
    assert all(name.endswith(".txt.gz") for name in os.listdir(f"{tmp_out}/rule_lines") if name.startswith("part-"))


def test_genre_lines_are_written_in_key_order(spark, small_dir, tmp_out):
    counts = tr.genre_period_counts(_ratings(spark, small_dir), tb.movie_genres(spark, small_dir))
    lines = counts.select(
        F.concat_ws(",", "genre", F.col("period").cast("string"), F.col("n_ratings").cast("string")).alias("line"),
        F.encode(F.concat_ws("_", "genre", F.col("period").cast("string")), "UTF-16BE").alias("_key"),
    )
    out = os.path.join(tmp_out, "lines")
    exported_lines(spark, lines, "test", [F.col("_key")], path=out)
    text = []
    for name in sorted(os.listdir(out)):
        if name.startswith("part-"):
            with open(os.path.join(out, name)) as f:
                text += f.read().splitlines()
    keys = [_utf16(line.rsplit(",", 2)[0] + "_" + line.rsplit(",", 2)[1]) for line in text]
    assert len(text) == counts.count() and keys == sorted(keys)


def test_itemset_levels_read_back(spark, small_dir):
    written = bp.write_itemset_levels(spark, small_dir, min_support=2, max_size=3)
    mined = its.frequent_itemsets(bp.line_baskets(spark, small_dir).select("line_id", "items"), 2, 3)
    got = sorted((r.size, r.line) for r in written.collect())
    want = sorted((r.size, ",".join(r.itemset) + f",{r.support}") for r in mined.collect())
    assert got == want


def test_more_ratings_go_to_more_tasks(spark, monkeypatch):
    # Made-up ratings, and tasks of ten of them.
    monkeypatch.setattr(joins, "TASK_ROWS", 10)
    data = [(u, m, float(1 + (u + m) % 5), u + m) for u in range(40) for m in range(10)]
    train, test = mo.holdout_split(spark.createDataFrame(data, "user_id bigint, movie_id bigint, rating double, rated_epoch bigint").withColumn("received_at", F.current_timestamp()), 40)
    last = mo.last_pair_ratings(train)
    assert last.rdd.getNumPartitions() >= train.count() / 10 > 30
    assert last.count() == train.count() == sum(e < 40 for *_, e in data) and test.count() == sum(e >= 40 for *_, e in data)


def test_taste_clusters_part_users_by_what_they_rate(spark):
    # Made-up ratings: two groups of users without a movie in common.
    data = [(u, m + 10 * (u % 2), 4.0) for u in range(80) for m in range(5) if (u // 2 + m) % 5]
    out = mo.taste_clusters(spark.createDataFrame(data, "user_id bigint, movie_id bigint, rating double"), 10, 2)
    assert {(r.user_id % 2, r.cluster) for r in out.collect()} in ({(0, 0), (1, 1)}, {(0, 1), (1, 0)})


def test_user_baskets_lines_match_table(spark, small_dir):
    saved = bp.user_baskets(spark, small_dir)
    assert rows(saved) == rows(bk.user_baskets(tb.ratings(spark, small_dir, "user_id", "movie_id")))
