import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmine.llm.mixing import measured, rake, sample_mix, sampling_chances, train_topics
from reelmine.llm.sharding import assign_shards, write_shards


def test_raking_meets_all_margins():
    tokens = np.random.default_rng(3).uniform(50, 100, (3, 4, 2))
    targets = [np.array([0.3, 0.4, 0.3]), np.array([0.3, 0.2, 0.25, 0.25]), np.array([0.45, 0.55])]
    kept = tokens * rake(tokens, targets, 0.4)
    assert kept.sum() == pytest.approx(0.4 * tokens.sum(), rel=1e-3)
    for axis, share in enumerate(targets):
        rest = tuple(i for i in range(3) if i != axis)
        assert kept.sum(axis=rest) / kept.sum() == pytest.approx(share, abs=1e-3)
    assert rake(np.zeros((1, 1, 1)), [np.ones(1)] * 3, 0.5).shape == (1, 1, 1)


def test_a_dominant_source_is_cut_back(spark):
    rows = [(i, "big" if i % 10 else ("small" if i % 20 else None), "en", "0", 10) for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, topic string, n_words bigint")
    got = sample_mix(docs, {"source": {"big": 0.8, "small": 0.1, "(none)": 0.1}}, keep=0.5).collect()
    share = {s: sum(r.source == s for r in got) / len(got) for s in ("big", "small", None)}
    assert 3700 < len(got) < 4300
    assert share["big"] == pytest.approx(0.8, abs=0.03) and share["small"] == pytest.approx(0.1, abs=0.02)
    assert sample_mix(docs.limit(0)).count() == 0


def test_each_of_many_sources_is_balanced(spark):
    rows = [(i, f"s{i % 300}", "en", str(i % 2), 10) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, topic string, n_words bigint")
    chances = [r.probability for r in sampling_chances(docs)[0].collect()]
    assert len(chances) == 300 and chances == pytest.approx([0.5] * 300, abs=1e-3)
    assert 2800 < sample_mix(docs).count() < 3200


@pytest.mark.parametrize("targets", [None, {"lang": {"en": 0.7, "xx": 0.1}, "topic": {"0": 0.5, "1": 0.2, "2": 0.3}}])
def test_cells_raked_in_spark_get_the_same_chances(spark, targets):
    rows = [(i, f"s{i * i % 7}" if i % 11 else None, ("en", "de", "fr")[i % 5 % 3], str(i % 3), i % 13) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, topic string, n_words bigint")
    small, large = ({r[:3]: r.probability for r in sampling_chances(docs, targets, driver_cells=n)[0].collect()} for n in (1000, 0))
    assert len(small) >= 30 and large == pytest.approx(small, abs=1e-5)
    assert sampling_chances(docs.withColumn("n_words", F.lit(0)), targets, driver_cells=0)[0].agg(F.max("probability")).first()[0] == 0.5


def test_topics_follow_the_whole_corpus(make_docs):
    texts = ["sun moon star"] * 30 + ["bread salt oil"] * 30 + ["goal ball team"] * 30 + [None]
    model = train_topics(make_docs(texts), topics=3, first_rows=40)
    assert model.centres.shape == (3, 512) and np.linalg.norm(model.centres, axis=1) == pytest.approx([1] * 3)
    # A word's rarity comes from all 91 texts, of which 30 hold it.
    assert np.unique(model.rarity.round(6)).tolist() == pytest.approx([np.log(92 / 31) + 0.1, np.log(92) + 0.1], abs=1e-6)


def test_measures_of_odd_texts(make_docs):
    got = {r.doc_id: r for r in measured(make_docs([None, "", "one two", "word " * 9000, "one two"], extra=True).selectExpr("*", "1 AS topic", "2 AS n_words")).collect()}
    assert [got[i].n_words for i in range(5)] == [0, 0, 2, 9000, 2] and got[2].topic == got[4].topic
    assert measured(make_docs([])).count() == 0


@pytest.mark.parametrize("limit", [300, 2000, 10**6])
def test_shards_fit_and_split_only_when_needed(make_docs, limit):
    docs = make_docs(["x" * (i % 97) for i in range(500)] + ["y" * 1500, None, ""], extra=True)
    rows = assign_shards(docs, limit).collect()
    assert len(rows) == 503
    size, count = {}, {}
    for r in rows:
        size[r.shard] = size.get(r.shard, 0) + len(r.text or "")
        count[r.shard] = count.get(r.shard, 0) + 1
    assert all(n <= limit or count[s] == 1 for s, n in size.items())
    shards = sorted(size)
    assert not any(b.startswith(a) for a, b in zip(shards, shards[1:]))
    # A bucket was split because it was over the limit.
    assert all(sum(n for s, n in size.items() if s.startswith(p[:-1])) > limit for p in shards if p)


@pytest.mark.parametrize("huge", [0, 200_000])
def test_shards_equal_a_directory_split_one_bit_at_a_time(make_docs, huge):
    docs = make_docs(["x" * 50] * 300 + ["y" * huge]).selectExpr("*", "1 AS shard", "2 AS bucket", "3 AS cell", "4 AS size")
    codes = {r.doc_id: (f"{r.h % 2**64:064b}"[:63], len(r.text)) for r in docs.selectExpr("doc_id", "text", "xxhash64(doc_id) AS h").collect()}

    def split(bits, members):
        if sum(n for _, n in members.values()) <= 1500 or len(bits) == 63:
            return {i: bits for i in members}
        return {i: s for b in "01" for i, s in split(bits + b, {i: m for i, m in members.items() if m[0][len(bits)] == b}).items()}

    got = assign_shards(docs, 1500)
    assert got.columns == docs.columns and {r.doc_id: r.shard for r in got.collect()} == split("", codes)


def test_repeated_ids_and_written_shards(spark, make_docs, tmp_out):
    docs = make_docs([(1, "a" * 50)] * 5 + [(i, "b" * 50) for i in range(2, 30)] + [(None, "c")])
    sharded = assign_shards(docs, 200)
    assert sharded.where("doc_id = 1").select("shard").distinct().count() == 1
    write_shards(sharded, f"{tmp_out}/shards")
    back = spark.read.option("recursiveFileLookup", "true").parquet(f"{tmp_out}/shards")
    assert sorted(map(str, back.select("doc_id", "text").collect())) == sorted(map(str, docs.select("doc_id", "text").collect()))
    assert assign_shards(make_docs([]), 100).count() == 0
