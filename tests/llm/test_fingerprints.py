import random

from pyspark.sql import functions as F

from reelmine.llm.fingerprints import BITS, as_text, distance, fingerprints, likeness, with_neighbours, within_radius


def prints(df):
    return {r.doc_id: r.p for r in fingerprints(df, ["doc_id"]).select("doc_id", as_text(F.col("high"), F.col("low")).alias("p")).collect()}


def test_equal_near_and_odd_texts(make_docs):
    random.seed(4)
    words = ["".join(random.choice("abcdefgh") for _ in range(random.randint(2, 9))) for _ in range(800)]
    base, other = " ".join(words[:400]), " ".join(words[400:])
    near = base.replace(words[7], "changed", 1)
    got = prints(make_docs([base, base.upper().replace(" ", "\n"), near, other, None, "", " ", "word", base * 20], extra=True))
    assert len(got) == 9 and all(len(p) == BITS // 4 for p in got.values())
    bits = lambda a, b: bin(int(got[a], 16) ^ int(got[b], 16)).count("1")
    assert got[0] == got[1]
    assert bits(0, 2) < 12 < 40 < bits(0, 3)
    assert got[4] == got[5] == got[6] == "0" * 32 != got[7]
    assert fingerprints(make_docs([]), ["doc_id"]).count() == 0


def test_radius_search_equals_brute_force(spark):
    random.seed(9)
    centres = [random.getrandbits(BITS) for _ in range(6)]
    numbers = [c for centre in centres for c in [centre] + [centre ^ sum(1 << b for b in random.sample(range(BITS), k)) for k in (1, 3, 5, 6, 7, 9)]]
    numbers += numbers[:5]  # repeated fingerprints count once
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    halves = lambda x: (signed(x >> 64), signed(x & (1 << 64) - 1))
    df = spark.createDataFrame([halves(x) for x in numbers] + [(None, 1)], "high bigint, low bigint")
    got = {tuple(r) for r in within_radius(df, df, 6).collect()}
    apart = lambda a, b: bin(a ^ b).count("1")
    assert got == {(*halves(a), *halves(b), apart(a, b)) for a in numbers for b in numbers if apart(a, b) <= 6}


def test_neighbours_count_every_row(spark):
    df = spark.createDataFrame([(1, 0, 0), (2, 0, 0), (3, 0, 7), (4, 0, 127), (5, 0, 255), (6, -1, -1), (7, None, None)], "n_near int, high bigint, low bigint")
    asked = df.selectExpr("n_near AS id", "n_near", "high", "low")
    got = {r.id: r.n_near for r in with_neighbours(asked, df, 6).collect()}
    assert got == {1: 3, 2: 3, 3: 5, 4: 3, 5: 3, 6: 1, 7: 0}


def test_neighbours_pass_no_table_through_the_driver(spark):
    df = spark.range(50).selectExpr("id", "id AS high", "id AS low")
    near = with_neighbours(df, df)
    assert near.count() == 50
    near.collect()
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()


def test_likeness(spark):
    one = [F.lit(x) for x in (0, 0, 3, -1)]
    assert spark.range(1).select(distance(*one), likeness(*one)).first()[:] == (66, 1 - 66 / 128)
