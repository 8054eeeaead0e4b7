from pyspark.sql import Window
from pyspark.sql import functions as F

from reelmine.operators import trends as tr
from reelmine.operators.ranking import ranked
from reelmine.sources.text import parse_genre_lines, parse_rating_lines, parse_title_lines
from tests.helpers import lines_df, rows

RATINGS_A = ["1,1,3.0,1112489921", "1,2,4.0,1112480123", "1,4,2.5,1112480980", "3,2,3.5,1112413219"]
RATINGS_B = ["1,1,3.0,1112489921", "1,2,4.0,1112480123", "1,2,2.5,1112480980", "3,2,3.5,1112413219"]
GENRES = ["1,Romance,Comedy", "2,Horror", "3,Action"]
TITLES = ['1,Toy Story,"', "2,Jumanji Grumpier", "3,Old Men"]


def _parse(spark, ratings, genres, titles=None):
    r = parse_rating_lines(lines_df(spark, ratings))
    g = parse_genre_lines(lines_df(spark, genres))
    t = parse_title_lines(lines_df(spark, titles)) if titles else None
    return r, g, t


def test_genre_period_counts_saved_output(spark):
    r, g, _ = _parse(spark, RATINGS_A, GENRES)
    assert rows(tr.genre_period_counts(r, g)) == [("Comedy", 2004, 1), ("Horror", 2004, 2), ("Romance", 2004, 1)]


def test_item_genre_stats_and_winners_saved_output(spark):
    r, g, t = _parse(spark, RATINGS_B, GENRES, TITLES)
    stats = tr.item_genre_period_stats(r, g, t)
    assert rows(stats.select("genre", "period", "movie_id", "rating_sum", "n_ratings")) == [
        ("Comedy", 2004, "1", 3.0, 1), ("Horror", 2004, "2", 10.0, 3), ("Romance", 2004, "1", 3.0, 1)
    ]
    win = tr.top_rated(stats)
    assert rows(win) == [
        (2004, "Comedy", 3.0, "1", 'Toy Story,"'),
        (2004, "Horror", 3.3333333333333335, "2", "Jumanji Grumpier"),
        (2004, "Romance", 3.0, "1", 'Toy Story,"'),
    ]


def test_ties_break_by_utf16_title_then_id(spark):
    ratings = ["1,7,4.0,1112489921", "1,8,4.0,1112489921", "1,9,3.0,1112489921", "1,10,3.0,1112489921"]
    genres = ["7,A", "8,A", "9,B", "10,B"]
    titles = ["7,Alpha", '8,"Zeta, The"', "9,Same", "10,Same"]
    r, g, t = _parse(spark, ratings, genres, titles)
    win = {x.genre: x.movie_id for x in tr.top_rated(tr.item_genre_period_stats(r, g, t)).collect()}
    assert win == {"A": "8", "B": "9"}


def test_repeated_label_counts_twice(spark):
    r, g, t = _parse(spark, ["1,1,4.0,1112489921"], ["1,Drama,Drama"], ["1,X"])
    assert rows(tr.genre_period_counts(r, g)) == [("Drama", 2004, 2)]
    assert rows(tr.item_genre_period_stats(r, g, t).select("rating_sum", "n_ratings")) == [(8.0, 2)]
    assert tr.with_genres(tr.item_period_stats(r), g).count() == 2
    ranked = tr.ranked_movies(tr.item_genre_period_stats(r, g, t))
    assert rows(ranked.select("avg_rating", "rank")) == [(4.0, 1)]


def test_a_label_listed_often_leaves_the_mean_exact(spark):
    ratings = [f"{u},1,{x},1112489921" for u, x in enumerate(("3.333", "0.1", "0.7"))]
    r, g, t = _parse(spark, ratings, ["1,A,A,A,B"], ["1,X"])
    means = {x.genre: x.avg_rating for x in tr.top_rated(tr.item_genre_period_stats(r, g, t)).collect()}
    assert means["A"] == means["B"]


def test_title_choice_and_untitled_movies(spark):
    r, g, t = _parse(spark, ["1,1,4.0,1112489921", "1,2,5.0,1112489921"], ["1,X", "2,X"], ["1,B", "1,A", "2,"])
    assert rows(tr.resolve_titles(t)) == [("1", "A")]
    assert rows(tr.genre_period_counts(r, g)) == [("X", 2004, 2)]
    assert rows(tr.top_rated(tr.item_genre_period_stats(r, g, t)).select("movie_id", "title")) == [("1", "A")]


def test_odd_values_are_kept(spark):
    r, g, t = _parse(spark, ["1,1,-1.0,1112489921"], ["1,3D"], ["1,a_b"])
    assert rows(tr.top_rated(tr.item_genre_period_stats(r, g, t))) == [(2004, "3D", -1.0, "1", "a_b")]


def test_user_genre_counts(spark):
    r, g, _ = _parse(spark, RATINGS_B, GENRES)
    r = r.withColumn("movie_id", F.col("movie_id"))
    assert rows(tr.user_genre_counts(r, g)) == [("1", "Comedy", 1), ("1", "Horror", 2), ("1", "Romance", 1), ("3", "Horror", 1)]


def test_top_rated_operator(spark):
    r, g, t = _parse(spark, RATINGS_B, GENRES, TITLES)
    assert rows(tr.top_rated_by_genre_period(r, g, t)) == rows(tr.top_rated(tr.item_genre_period_stats(r, g, t)))


def test_ranks_span_partitions(spark):
    data = [(g, None if i % 50 == 0 else i % 7, i) for g in ("a", None) for i in range(300)]
    df = spark.createDataFrame(data, "g string, v int, i int")
    got = rows(ranked(df, ["g"], [F.col("v").desc(), F.col("i")]))
    w = Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("i"))
    assert got == rows(df.withColumn("rank", F.row_number().over(w)))
    assert ranked(df.limit(0), ["g"], [F.col("i")]).count() == 0
