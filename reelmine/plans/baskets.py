"""Basket, itemset and rule jobs over a folder of tables.

Baskets come either from the raw basket export (``basket_lines``: one basket
per non-blank line, items as exact text) or from the ratings (one basket per
user: the distinct movies they rated). Jobs take ``(spark, data_dir)`` plus
keyword parameters; the ``*_SQL`` constants state the results in DuckDB SQL.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.functions.text import java_double_text, utf16_key
from reelmine.operators import baskets as bk
from reelmine.operators import closed
from reelmine.operators import itemsets as its
from reelmine.operators import patterns
from reelmine.operators import rules as ru
from reelmine.operators import sessions
from reelmine.operators.joins import lookup_join
from reelmine.plans.common import SQL_BASKETS, SQL_PERIOD, SQL_USER_MOVIES, exported_lines, saved_table
from reelmine.session import new_run_dir
from reelmine.sources import tables as tb
from reelmine.sources.sinks import in_order, itemset_line, write_levels, write_lines
from reelmine.sources.text import parse_basket_lines


def line_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed basket lines: line_id, basket_id, items."""
    return parse_basket_lines(tb.basket_lines(spark, data_dir).select("line_id", "line"))


def _mining_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_baskets(spark, data_dir).select("line_id", "items")


def rating_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user baskets of distinct rated movies: user_id, items."""
    return bk.as_baskets(bk.user_baskets(tb.ratings(spark, data_dir, "user_id", "movie_id")))


def _saved_items(baskets: DataFrame, job: str, min_support: int, count: str = "baskets", path: str | None = None) -> DataFrame:
    """Frequent items (item, support, code), written first: the size check and the job read the saved table."""
    items = bk.frequent_items(baskets, min_support, count).withColumn("code", F.monotonically_increasing_id())
    return saved_table(baskets.sparkSession, items, job, path)


# ---------------------------------------------------------------- baskets


def user_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rated movies per user, saved and written as basket lines."""
    run = new_run_dir(spark, "user_baskets")
    saved = saved_table(spark, bk.user_baskets(tb.ratings(spark, data_dir, "user_id", "movie_id")), path=f"{run}/table")
    line = F.concat_ws(",", F.col("user_id").cast("string"), F.array_join("movie_ids", ","))
    write_lines(saved, f"{run}/lines", line)
    return saved


USER_BASKETS_SQL = """
SELECT user_id, list_sort(list(DISTINCT movie_id)) AS movie_ids,
       CAST(count(DISTINCT movie_id) AS INTEGER) AS n_items
FROM ratings WHERE movie_id IS NOT NULL GROUP BY user_id
"""


def user_baskets_with_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies per user with every rating row's movie, repeats kept."""
    return bk.user_baskets(tb.ratings(spark, data_dir, "user_id", "movie_id"), distinct=False)


USER_BASKETS_WITH_REPEATS_SQL = """
SELECT user_id, list_sort(list(movie_id)) AS movie_ids, CAST(count(*) AS INTEGER) AS n_items
FROM ratings WHERE movie_id IS NOT NULL GROUP BY user_id
"""


def rating_sessions(spark: SparkSession, data_dir: str, gap_days: float = 7) -> DataFrame:
    """One basket of movies per session: a user's ratings without a pause of more than ``gap_days``."""
    return sessions.rating_sessions(tb.ratings(spark, data_dir, "user_id", "movie_id", "rated_epoch"), gap_days)


RATING_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT user_id, rated_epoch, movie_id FROM ratings WHERE movie_id IS NOT NULL AND rated_epoch IS NOT NULL),
     p AS (SELECT *, coalesce(rated_epoch - lag(rated_epoch) OVER (PARTITION BY user_id ORDER BY rated_epoch) > 7 * 86400, true) AS fresh FROM e),
     s AS (SELECT *, sum(CAST(fresh AS INTEGER)) OVER (PARTITION BY user_id ORDER BY rated_epoch, NOT fresh, movie_id ROWS UNBOUNDED PRECEDING) AS session FROM p)
SELECT user_id, min(rated_epoch) AS started, max(rated_epoch) AS ended, list_sort(list(DISTINCT movie_id)) AS movie_ids,
       CAST(count(DISTINCT movie_id) AS INTEGER) AS n_items
FROM s GROUP BY user_id, session
"""


def _share_of(share: float, n: int) -> int:
    """The least whole number that is at least ``share`` of ``n``, the share taken as the decimal it is written as."""
    return math.ceil(Fraction(str(share)) * n)


def rating_order_patterns(spark: SparkSession, data_dir: str, min_share: float = 0.005) -> DataFrame:
    """Movies that users tend to rate one after another, as patterns of any length.

    A pattern counts if at least two users and ``min_share`` of all follow it.
    """
    times = saved_table(spark, patterns.first_times(tb.ratings(spark, data_dir, "user_id", "movie_id", "rated_epoch")), "rating_order_patterns")
    n = times.select("user_id").distinct().count()
    return patterns.rating_order_patterns(times, max(2, _share_of(min_share, n)))


def read_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket lines parsed into line_id, basket_id and items."""
    return line_baskets(spark, data_dir)


READ_BASKETS_SQL = SQL_BASKETS


def explode_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per basket line and item position."""
    return bk.explode_baskets(line_baskets(spark, data_dir))


EXPLODE_BASKETS_SQL = f"""
WITH b AS ({SQL_BASKETS}),
     p AS (SELECT line_id, basket_id, items, unnest(range(1, len(items) + 1)) AS pos FROM b)
SELECT line_id, basket_id, CAST(pos AS INTEGER) AS pos, items[pos] AS item FROM p
"""


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of item positions i < j of every basket, unfiltered."""
    return bk.basket_pairs(_mining_baskets(spark, data_dir))


BASKET_PAIRS_SQL = f"""
WITH b AS ({SQL_BASKETS}),
     p AS (SELECT line_id, items, unnest(range(1, len(items) + 1)) AS i FROM b),
     q AS (SELECT line_id, items, i, unnest(range(i + 1, len(items) + 1)) AS j FROM p)
SELECT line_id, CAST(i AS INTEGER) AS pos_a, CAST(j AS INTEGER) AS pos_b, items[i] AS item_a, items[j] AS item_b
FROM q
"""


def basket_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets per number of distinct items."""
    return bk.basket_size_histogram(_mining_baskets(spark, data_dir))


BASKET_SIZE_HISTOGRAM_SQL = f"""
SELECT CAST(n AS INTEGER) AS n_items, CAST(count(*) AS BIGINT) AS n_baskets,
       CAST(count(*) * n * (n - 1) / 2 AS BIGINT) AS n_pairs
FROM (SELECT len(list_distinct(items)) AS n FROM ({SQL_BASKETS})) GROUP BY n
"""


def prune_baskets(spark: SparkSession, data_dir: str, min_support: int = 2) -> DataFrame:
    """Each basket cut to its frequent items, as a sorted distinct set."""
    b = line_baskets(spark, data_dir)
    return bk.prune_baskets(b, _saved_items(b, "prune_baskets", min_support)).select("line_id", "basket_id", "items")


_FREQUENT_CTE = f"""
WITH b AS ({SQL_BASKETS}),
     e AS (SELECT DISTINCT line_id, basket_id, unnest(items) AS item FROM b),
     f AS (SELECT item, CAST(count(*) AS BIGINT) AS support FROM e GROUP BY item HAVING count(*) >= 2),
     pe AS (SELECT e.* FROM e JOIN f USING (item)),
     pairs AS (SELECT x.item AS item_a, y.item AS item_b, CAST(count(*) AS BIGINT) AS support
               FROM pe x JOIN pe y ON x.line_id = y.line_id AND x.item < y.item
               GROUP BY x.item, y.item HAVING count(*) >= 2)
"""

PRUNE_BASKETS_SQL = _FREQUENT_CTE + """
SELECT line_id, basket_id, list_sort(list(item)) AS items FROM pe GROUP BY line_id, basket_id
"""


def frequent_items(spark: SparkSession, data_dir: str, min_support: int = 2) -> DataFrame:
    """Items held by at least ``min_support`` baskets."""
    return bk.frequent_items(_mining_baskets(spark, data_dir), min_support)


FREQUENT_ITEMS_SQL = _FREQUENT_CTE + "SELECT item, support FROM f"


def frequent_items_by_occurrence(spark: SparkSession, data_dir: str, min_support: int = 2) -> DataFrame:
    """Item supports counted by occurrences, repeats within a basket included."""
    return bk.frequent_items(_mining_baskets(spark, data_dir), min_support, count="occurrences")


FREQUENT_ITEMS_BY_OCCURRENCE_SQL = f"""
SELECT item, CAST(count(*) AS BIGINT) AS support
FROM (SELECT unnest(items) AS item FROM ({SQL_BASKETS})) GROUP BY item HAVING count(*) >= 2
"""


def frequent_pairs(spark: SparkSession, data_dir: str, min_support: int = 2) -> DataFrame:
    """Unordered item pairs held together by at least ``min_support`` baskets."""
    b = _mining_baskets(spark, data_dir)
    return its.frequent_pairs(b, min_support, _saved_items(b, "frequent_pairs", min_support))


FREQUENT_PAIRS_SQL = _FREQUENT_CTE + "SELECT item_a, item_b, support FROM pairs"


# ---------------------------------------------------------------- itemsets


def _mine(baskets: DataFrame, job: str, min_support: int, max_size: int | None, state_dir: str | None) -> DataFrame:
    spark = baskets.sparkSession
    run = new_run_dir(spark, job)
    mined = its.mine_levels(baskets, min_support, max_size, state_dir or f"{run}/state")
    write_levels(mined, f"{run}/levels/size_")
    return mined


def frequent_itemsets(
    spark: SparkSession, data_dir: str, min_support: int = 2, max_size: int = 2
) -> DataFrame:
    """Itemsets of 1..``max_size`` items in at least ``min_support`` baskets.

    Each level is written as text lines to its own folder ``.../size_<n>``.
    """
    return _mine(_mining_baskets(spark, data_dir), "frequent_itemsets", min_support, max_size, None)


FREQUENT_ITEMSETS_SQL = _FREQUENT_CTE + """
SELECT 1 AS size, [item] AS itemset, support FROM f
UNION ALL SELECT 2, [item_a, item_b], support FROM pairs
"""


def frequent_itemsets_resume(
    spark: SparkSession,
    data_dir: str,
    min_support: int = 2,
    max_size: int = 2,
    state_dir: str | None = None,
) -> DataFrame:
    """Level-wise mining that continues from the levels saved in ``state_dir``.

    Run it again with the same ``state_dir`` after a stop: committed levels
    are kept and mining goes on from the next one. Without ``state_dir`` the
    first level is mined and saved by itself, as by a run that stopped there,
    and a second run continues from it.
    """
    if state_dir is None:
        state_dir = new_run_dir(spark, "frequent_itemsets_state")
        its.mine_levels(_mining_baskets(spark, data_dir), min_support, 1, state_dir)
    return _mine(_mining_baskets(spark, data_dir), "frequent_itemsets_resume", min_support, max_size, state_dir)


FREQUENT_ITEMSETS_RESUME_SQL = FREQUENT_ITEMSETS_SQL


def write_itemset_levels(
    spark: SparkSession, data_dir: str, min_support: int = 2, max_size: int = 3
) -> DataFrame:
    """Mined itemsets written as ``item,...,item,support`` lines, one folder per size.

    Returns one row per written line: size and line.
    """
    run = new_run_dir(spark, "write_itemset_levels")
    mined = its.mine_levels(_mining_baskets(spark, data_dir), min_support, max_size, f"{run}/state")
    sizes = [int(p.rsplit("_", 1)[1]) for p in write_levels(mined, f"{run}/itemsets_")]
    if not sizes:
        return mined.select("size", itemset_line().alias("line"))
    return spark.read.text([f"{run}/itemsets_{n}" for n in sizes]).select(
        (F.size(F.split("value", ",")) - 1).cast("int").alias("size"), F.col("value").alias("line")
    )


def all_frequent_itemsets(spark: SparkSession, data_dir: str, min_support: int = 3) -> DataFrame:
    """Every frequent itemset of any size, in short: the largest of those found in the same baskets stands for all.

    A set is frequent if one of the rows contains it; its support is the highest among them.
    """
    return closed.closed_itemsets(_mining_baskets(spark, data_dir), min_support)


def frequent_itemsets_from_ratings(
    spark: SparkSession, data_dir: str, min_support: int = 2, max_size: int = 2
) -> DataFrame:
    """Frequent movie sets of per-user baskets, from ratings to itemsets.

    The baskets are saved first, then mined level by level; each level is
    written to its own folder.
    """
    run = new_run_dir(spark, "frequent_itemsets_from_ratings")
    baskets = saved_table(spark, rating_baskets(spark, data_dir), path=f"{run}/baskets")
    mined = its.mine_levels(baskets, min_support, max_size, f"{run}/state")
    write_levels(mined, f"{run}/levels/size_")
    return mined


_RATING_FREQUENT_CTE = f"""
WITH um AS ({SQL_USER_MOVIES}),
     f AS (SELECT movie_id AS item, CAST(count(*) AS BIGINT) AS support FROM um GROUP BY movie_id HAVING count(*) >= 2),
     pe AS (SELECT um.* FROM um JOIN f ON um.movie_id = f.item),
     pairs AS (SELECT x.movie_id AS item_a, y.movie_id AS item_b, CAST(count(*) AS BIGINT) AS support
               FROM pe x JOIN pe y ON x.user_id = y.user_id AND x.movie_id < y.movie_id
               GROUP BY x.movie_id, y.movie_id HAVING count(*) >= 2)
"""

FREQUENT_ITEMSETS_FROM_RATINGS_SQL = _RATING_FREQUENT_CTE + """
SELECT 1 AS size, [item] AS itemset, support FROM f
UNION ALL SELECT 2, [item_a, item_b], support FROM pairs
"""


def candidate_itemsets(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Unions of two curated n-movie bundles that have n+1 movies."""
    return its.candidate_itemsets(bundle_sets(spark, data_dir, n))


def bundle_sets(spark: SparkSession, data_dir: str, n: int) -> DataFrame:
    """Distinct movie sets of the bundles with exactly ``n`` distinct movies."""
    sets = tb.bundles(spark, data_dir).select(
        F.sort_array(F.array_distinct(F.filter("movie_ids", lambda x: x.isNotNull()))).alias("itemset")
    )
    return sets.filter(F.size("itemset") == n).distinct()


_BUNDLE_SETS_CTE = """
WITH g AS (SELECT DISTINCT list_sort(list_distinct(list_filter(movie_ids, lambda x: x IS NOT NULL))) AS s
           FROM bundles WHERE len(list_distinct(list_filter(movie_ids, lambda x: x IS NOT NULL))) = 2),
     cand AS (SELECT DISTINCT list_sort(list_distinct(list_concat(a.s, b.s))) AS itemset
              FROM g a JOIN g b ON a.s < b.s
              WHERE len(list_distinct(list_concat(a.s, b.s))) = 3)
"""

CANDIDATE_ITEMSETS_SQL = _BUNDLE_SETS_CTE + "SELECT itemset FROM cand"


def prune_candidates(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Candidate (n+1)-sets whose every n-subset is a curated bundle."""
    given = bundle_sets(spark, data_dir, n)
    return its.prune_candidates(its.candidate_itemsets(given), given)


PRUNE_CANDIDATES_SQL = _BUNDLE_SETS_CTE + """
SELECT c.itemset FROM cand c JOIN g ON list_has_all(c.itemset, g.s)
GROUP BY c.itemset HAVING count(*) = len(c.itemset)
"""


def itemset_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each curated bundle, the users who rated every movie in it."""
    return its.itemset_support(
        tb.bundles(spark, data_dir).select("bundle_id", "movie_ids"),
        tb.ratings(spark, data_dir, "user_id", "movie_id"),
    )


ITEMSET_SUPPORT_SQL = f"""
WITH bs AS (SELECT bundle_id, list_distinct(list_filter(movie_ids, lambda x: x IS NOT NULL)) AS s
            FROM bundles WHERE movie_ids IS NOT NULL AND len(movie_ids) > 0),
     e AS (SELECT bundle_id, unnest(s) AS movie_id FROM bs),
     um AS ({SQL_USER_MOVIES}),
     hits AS (SELECT bundle_id, user_id, count(*) AS k FROM e JOIN um USING (movie_id) GROUP BY bundle_id, user_id)
SELECT bs.bundle_id, CAST(len(bs.s) AS INTEGER) AS n_items,
       CAST(count(h.user_id) FILTER (WHERE h.k = len(bs.s)) AS BIGINT) AS support
FROM bs LEFT JOIN hits h USING (bundle_id) GROUP BY bs.bundle_id, bs.s
"""


def itemset_support_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each curated bundle and 3-year period, the users who rated every movie in it then."""
    return its.itemset_support_by_period(
        tb.bundles(spark, data_dir).select("bundle_id", "movie_ids"),
        tb.ratings(spark, data_dir, "user_id", "movie_id", "rated_epoch"),
    )


ITEMSET_SUPPORT_BY_PERIOD_SQL = f"""
WITH bs AS (SELECT bundle_id, list_distinct(list_filter(movie_ids, lambda x: x IS NOT NULL)) AS s FROM bundles),
     e AS (SELECT bundle_id, len(s) AS n, unnest(s) AS movie_id FROM bs),
     um AS (SELECT DISTINCT user_id, movie_id, {SQL_PERIOD} AS period FROM ratings
            WHERE movie_id IS NOT NULL AND rated_epoch IS NOT NULL),
     hits AS (SELECT bundle_id, period, user_id FROM e JOIN um USING (movie_id)
              GROUP BY bundle_id, period, user_id, n HAVING count(*) = n)
SELECT bs.bundle_id, p.period, CAST(len(bs.s) AS INTEGER) AS n_items, CAST(count(h.user_id) AS BIGINT) AS support
FROM bs CROSS JOIN (SELECT DISTINCT period FROM um) p LEFT JOIN hits h ON h.bundle_id = bs.bundle_id AND h.period = p.period
WHERE len(bs.s) > 0 GROUP BY bs.bundle_id, p.period, bs.s
"""


# ---------------------------------------------------------------- rules


def association_rules(spark: SparkSession, data_dir: str, min_support: int = 2) -> DataFrame:
    """Both single-item rules of every frequent pair of the basket lines.

    Frequent items are written first; the rules are saved and written as
    ``a->b,confidence`` lines, in gzip files.
    """
    run = new_run_dir(spark, "association_rules")
    baskets = _mining_baskets(spark, data_dir)
    items = _saved_items(baskets, "association_rules", min_support, path=f"{run}/frequent_items")
    rules = saved_table(spark, ru.association_rules(baskets, min_support, supports=items), path=f"{run}/rules")
    write_lines(rules, f"{run}/rule_lines", _rule_line(), compression="gzip")
    return rules


def _rule_line():
    return F.concat(
        F.col("antecedent").cast("string"),
        F.lit("->"),
        F.col("consequent").cast("string"),
        F.lit(","),
        java_double_text("confidence"),
    )


ASSOCIATION_RULES_SQL = _FREQUENT_CTE + """
SELECT r.antecedent, r.consequent, r.support, r.support / f.support AS confidence
FROM (SELECT item_a AS antecedent, item_b AS consequent, support FROM pairs
      UNION ALL SELECT item_b, item_a, support FROM pairs) r
JOIN f ON f.item = r.antecedent
"""


def association_rules_by_occurrence(spark: SparkSession, data_dir: str, min_support: int = 2) -> DataFrame:
    """Pair rules whose antecedent support counts occurrences within baskets."""
    b = _mining_baskets(spark, data_dir)
    items = _saved_items(b, "association_rules_by_occurrence", min_support, "occurrences")
    return ru.association_rules(b, min_support, "occurrences", items)


ASSOCIATION_RULES_BY_OCCURRENCE_SQL = _FREQUENT_CTE + f"""
, occ AS (SELECT item, count(*) AS n FROM (SELECT unnest(items) AS item FROM b) GROUP BY item HAVING count(*) >= 2)
SELECT r.antecedent, r.consequent, r.support, r.support / occ.n AS confidence
FROM (SELECT item_a AS antecedent, item_b AS consequent, support FROM pairs
      UNION ALL SELECT item_b, item_a, support FROM pairs) r
JOIN occ ON occ.item = r.antecedent
"""


def association_rules_from_ratings(spark: SparkSession, data_dir: str, min_support: int = 2) -> DataFrame:
    """Single-movie rules of per-user baskets, from ratings to rules."""
    run = new_run_dir(spark, "association_rules_from_ratings")
    b = saved_table(spark, rating_baskets(spark, data_dir), path=f"{run}/baskets")
    return ru.association_rules(b, min_support, supports=_saved_items(b, "association_rules_from_ratings", min_support, path=f"{run}/items"))


ASSOCIATION_RULES_FROM_RATINGS_SQL = _RATING_FREQUENT_CTE + """
SELECT r.antecedent, r.consequent, r.support, r.support / f.support AS confidence
FROM (SELECT item_a AS antecedent, item_b AS consequent, support FROM pairs
      UNION ALL SELECT item_b, item_a, support FROM pairs) r
JOIN f ON f.item = r.antecedent
"""


def multi_item_rules(spark: SparkSession, data_dir: str, min_share: float = 0.01, max_size: int = 3) -> DataFrame:
    """Rules with up to ``max_size`` - 1 items on the left, with confidence and lift.

    Itemsets count as frequent from ``min_share`` of all baskets on, those
    without items included. The share is taken as the decimal it is written as.
    """
    run = new_run_dir(spark, "multi_item_rules")
    baskets = _mining_baskets(spark, data_dir)
    n = baskets.count()
    mined = its.mine_levels(baskets, _share_of(min_share, n), max_size, f"{run}/state")
    return saved_table(spark, ru.multi_item_rules(mined, n), path=f"{run}/rules")


MULTI_ITEM_RULES_SQL = f"""
WITH b AS ({SQL_BASKETS}),
     n AS (SELECT count(*) AS n FROM b),
     e AS (SELECT DISTINCT line_id, unnest(items) AS item FROM b),
     f AS (SELECT item, count(*) AS support FROM e GROUP BY item HAVING count(*) * 100 >= (SELECT n FROM n)),
     pe AS (SELECT e.* FROM e JOIN f USING (item)),
     sets AS (SELECT [item] AS s, support FROM f
              UNION ALL
              SELECT [x.item, y.item], count(*) FROM pe x JOIN pe y ON x.line_id = y.line_id AND x.item < y.item
              GROUP BY x.item, y.item HAVING count(*) * 100 >= (SELECT n FROM n)
              UNION ALL
              SELECT [x.item, y.item, z.item], count(*) FROM pe x JOIN pe y ON x.line_id = y.line_id AND x.item < y.item
              JOIN pe z ON x.line_id = z.line_id AND y.item < z.item
              GROUP BY x.item, y.item, z.item HAVING count(*) * 100 >= (SELECT n FROM n)),
     r AS (SELECT s, support, unnest(s) AS y FROM sets WHERE len(s) > 1)
SELECT l.s AS antecedent, r.y AS consequent, CAST(r.support AS BIGINT) AS support,
       r.support / l.support AS confidence, r.support / l.support * n.n / f.support AS lift
FROM r JOIN sets l ON l.s = list_filter(r.s, lambda i: i <> r.y) JOIN f ON f.item = r.y CROSS JOIN n
"""


def export_rule_lines(spark: SparkSession, data_dir: str, min_support: int = 2) -> DataFrame:
    """Rules of the basket lines written as ``a->b,confidence`` lines, both rules of a pair side by side.

    Pairs come in text order of ``a_b``, the smaller item first; ``a->b`` precedes ``b->a``.
    The files are compressed with gzip.
    """
    run = new_run_dir(spark, "export_rule_lines")
    b = _mining_baskets(spark, data_dir)
    items = _saved_items(b, "export_rule_lines", min_support, path=f"{run}/items")
    rules = ru.association_rules(b, min_support, supports=items)
    # Only the rule from the smaller item is put in order; the other one has the same support.
    smaller, larger = (F.struct(utf16_key(F.col(c).cast("string")).alias("key"), F.col(c).alias("item")) for c in ("antecedent", "consequent"))
    known = items.select(F.col("item").alias("consequent"), F.col("support").alias("items"))
    pairs = lookup_join(rules.filter(smaller < larger), known, "consequent").select(
        "antecedent", "consequent", "confidence", (F.col("support") / F.col("items")).alias("back")
    )
    pairs = in_order(saved_table(spark, pairs, path=f"{run}/pairs"), utf16_key(F.concat_ws("_", "antecedent", "consequent")))
    both = F.array(
        F.struct("antecedent", "consequent", "confidence"),
        F.struct(F.col("consequent").alias("antecedent"), F.col("antecedent").alias("consequent"), F.col("back").alias("confidence")),
    )
    lines = pairs.select(F.inline(both)).select(_rule_line().alias("line"))
    return exported_lines(spark, lines, "export_rule_lines", path=f"{run}/lines", compression="gzip", ordered=True)


def cooccurrence_share(spark: SparkSession, data_dir: str, min_support: int = 2) -> DataFrame:
    """Draft co-occurrence score from ratings with repeats."""
    return ru.cooccurrence_share(tb.ratings(spark, data_dir, "user_id", "movie_id"), min_support)


COOCCURRENCE_SHARE_SQL = """
WITH m AS (SELECT user_id, movie_id, count(*) AS c FROM ratings WHERE movie_id IS NOT NULL GROUP BY user_id, movie_id),
     l AS (SELECT user_id, sum(c) AS len FROM m GROUP BY user_id),
     tot AS (SELECT movie_id AS item, sum(c * (len - 1)) AS total FROM m JOIN l USING (user_id) GROUP BY movie_id),
     n AS (SELECT a.movie_id AS item, b.movie_id AS other,
                  sum(CASE WHEN a.movie_id = b.movie_id THEN a.c * (a.c - 1) ELSE a.c * b.c END) AS n_pairs
           FROM m a JOIN m b USING (user_id) GROUP BY a.movie_id, b.movie_id)
SELECT item, other, CAST(n_pairs AS BIGINT) AS n_pairs, n_pairs / total * 2.0 AS score
FROM n JOIN tot USING (item) WHERE n_pairs >= 2
"""


def top_corated_movies(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For each movie, the ``n`` movies most often rated by the same users."""
    return ru.top_corated(tb.ratings(spark, data_dir, "user_id", "movie_id"), n)


TOP_CORATED_MOVIES_SQL = f"""
WITH um AS ({SQL_USER_MOVIES}),
     p AS (SELECT a.movie_id, b.movie_id AS other_id, CAST(count(*) AS BIGINT) AS n_users
           FROM um a JOIN um b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
           GROUP BY a.movie_id, b.movie_id),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY n_users DESC, other_id) AS INTEGER) AS rank FROM p)
SELECT movie_id, other_id, n_users, rank FROM r WHERE rank <= 10
"""


def recommend_from_rules(spark: SparkSession, data_dir: str, min_support: int = 2, n: int = 10) -> DataFrame:
    """Up to ``n`` unrated movies per user, suggested by rules from rated movies."""
    ratings = tb.ratings(spark, data_dir, "user_id", "movie_id")
    rules = saved_table(spark, association_rules_from_ratings(spark, data_dir, min_support), "recommend_from_rules")
    user_movies = ratings.filter(F.col("movie_id").isNotNull()).select("user_id", "movie_id").distinct()
    return ru.recommend_from_rules(user_movies, rules, n)


RECOMMEND_FROM_RULES_SQL = _RATING_FREQUENT_CTE + """
, rules AS (SELECT r.antecedent, r.consequent, r.support / f.support AS confidence
            FROM (SELECT item_a AS antecedent, item_b AS consequent, support FROM pairs
                  UNION ALL SELECT item_b, item_a, support FROM pairs) r
            JOIN f ON f.item = r.antecedent),
  s AS (SELECT um.user_id, rules.consequent AS movie_id, max(rules.confidence) AS score
        FROM um JOIN rules ON um.movie_id = rules.antecedent
        WHERE NOT EXISTS (SELECT 1 FROM um u2 WHERE u2.user_id = um.user_id AND u2.movie_id = rules.consequent)
        GROUP BY um.user_id, rules.consequent),
  r AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS INTEGER) AS rank FROM s)
SELECT user_id, movie_id, score, rank FROM r WHERE rank <= 10
"""
