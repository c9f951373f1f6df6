"""Groups of complaints that say nearly the same thing.

Two texts are alike when the words they share make up a given share of all words in the two
(Jaccard similarity of their word sets). Texts with equal word sets are merged first, so a
complaint sent a million times costs one comparison.

Pairs are found through their rarest words. If two different sets are alike, the first two
words that they share, in order of frequency, lie among the first few of both; each such
pair of words is a key. All sets with a key are first compared with a few of them only, which
links most of a large group at the cost of its size. Only sets that are still in different
groups are then compared with each other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtally.functions.text import letter_words
from voxtally.functions.timeutil import ts_lit
from voxtally.operators.anomalies import recent_cut
from voxtally.operators.components import connected_components
from voxtally.sources.storage import materialize

FREQUENT_SHARE = 1000
"""Words in more than one of this many sets are ordered by frequency, so they come last."""
LONG_SET = 64
"""Sets with more words have rare ones among the first; single words are keys enough for them."""
CENTERS = 4
"""Sets of each key that all its other sets are compared with first."""


def _rarest_first(sets: DataFrame) -> DataFrame:
    """Reorder ``words`` of every set, words of many sets last.

    There are at most ``FREQUENT_SHARE`` x (mean words per set) frequent words, however large
    the table is, so their counts can be broadcast; all other words count as equally rare.
    """
    words = sets.select("set", F.explode("words").alias("word"))
    least = sets.count() / FREQUENT_SHARE
    frequent = words.groupBy("word").agg(F.count("*").alias("sets")).where(F.col("sets") > least)
    ranked = words.join(F.broadcast(frequent), "word", "left").select("set", F.struct(F.coalesce("sets", F.lit(0)).alias("sets"), "word").alias("word"))
    ordered = ranked.groupBy("set").agg(F.array_sort(F.collect_list("word")).alias("words"))
    return ordered.select("set", F.transform("words", lambda w: w["word"]).alias("words"), F.size("words").alias("n"))


def _keys(sets: DataFrame, percent: int) -> DataFrame:
    """(key, set, n, most): pairs of a set's first words, and single ones where long sets take part.

    If a key's words are the first that two sets share, all others they share come after them.
    So few are left that only a set of at most ``most`` words can be alike.
    """
    differing = F.col("n") - F.ceil(F.col("n") * percent / 100).cast("int")
    first = F.slice("words", 1, differing + 2)
    # with each key, how many words of the set can be common: its own and those after it
    pairs = F.flatten(
        F.transform(
            first,
            lambda x, i: F.transform(
                F.slice(first, i + 2, F.size(first)), lambda y, j: F.struct(F.concat_ws(" ", x, y).alias("key"), (F.col("n") - i - j).alias("common"))
            ),
        )
    )
    single = F.transform(F.slice("words", 1, differing + 1), lambda x, i: F.struct(x.alias("key"), (F.col("n") - i).alias("common")))
    none = F.array().cast("array<struct<key: string, common: int>>")
    keys = F.concat(F.when(F.col("n") <= LONG_SET, pairs).otherwise(none), F.when(F.col("n") * 100 > LONG_SET * percent, single).otherwise(none))
    most = F.floor(F.col("key.common") * (100 + percent) / percent).cast("int") - F.col("n")
    return sets.select(F.explode(keys).alias("key"), "set", "n").select("key.key", "set", "n", most.alias("most"))


def _fits(percent: int) -> Column:
    """Whether the sizes of ``x`` and ``y`` allow the similarity, given the key that they share."""
    return F.expr(f"100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n) AND x.n <= y.most AND y.n <= x.most")


def _alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose word sets reach the similarity."""
    left = sets.select(F.col("set").alias("a"), F.col("words").alias("left"))
    right = sets.select(F.col("set").alias("b"), F.col("words").alias("right"))
    both = pairs.distinct().join(left, "a").join(right, "b")
    common = both.select("a", "b", F.size(F.array_intersect("left", "right")).alias("common"), (F.size("left") + F.size("right")).alias("total"))
    return common.where(100 * F.col("common") >= percent * (F.col("total") - F.col("common"))).select("a", "b")


def linked_sets(sets: DataFrame, percent: int = 70) -> DataFrame:
    """Group word sets (``set``, its name, and ``words``, distinct and not empty) by chains of alike ones.

    Returns ``node`` and ``component``, the smallest name of the group, for every set that is
    like another one. A similarity of exactly ``percent`` / 100 counts; it must be over 60.
    """
    if not 60 < percent <= 100:
        raise ValueError("percent must be over 60, so that different sets that are alike share two words")
    sets = materialize(_rarest_first(sets), "word-sets")
    keys = materialize(_keys(sets, percent), "set-keys")

    centers = [F.min_by(F.struct("set", "n", "most"), F.xxhash64("set", F.lit(turn))) for turn in range(CENTERS)]
    first = keys.groupBy("key").agg(F.array(*centers).alias("centers"), F.count("*").alias("sets")).where("sets > 1")
    met = keys.select("key", F.struct("set", "n", "most").alias("x")).join(first, "key").select("x", F.explode("centers").alias("y"))
    met = met.where(F.expr("x.set <> y.set") & _fits(percent))
    links = materialize(_alike(met.select(F.col("y.set").alias("a"), F.col("x.set").alias("b")), sets, percent), "alike-sets")
    groups = connected_components(links)

    grouped = keys.join(groups, F.col("set") == F.col("node"), "left").select("key", "set", "n", "most", F.coalesce("component", "set").alias("group"))
    grouped = materialize(grouped, "grouped-keys")
    apart = grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high").select("key")
    grouped = grouped.join(apart, "key", "left_semi")
    # the smaller set of a pair needs room for one of its own size, which few have where a common wording varies
    smaller = grouped.where("most >= n").alias("x")
    ordered = F.expr("x.key = y.key AND x.group <> y.group AND (x.n < y.n OR x.n = y.n AND x.set < y.set)")
    met = smaller.join(grouped.alias("y"), ordered & _fits(percent))
    more = _alike(met.select(F.col("x.set").alias("a"), F.col("y.set").alias("b")), sets, percent)
    of_set = grouped.select("set", "group").distinct()
    more = more.join(of_set.select(F.col("set").alias("a"), F.col("group").alias("x")), "a").join(of_set.select(F.col("set").alias("b"), F.col("group").alias("y")), "b")
    more = connected_components(more.select(F.col("x").alias("a"), F.col("y").alias("b")))

    # a group that joined others takes their name; a set on its own may have joined one
    joined = more.select(F.col("node").alias("old"), F.col("component").alias("new"))
    renamed = groups.join(joined, F.col("component") == F.col("old"), "left").select("node", F.coalesce("new", "component").alias("component"))
    single = more.join(groups.select("node"), "node", "left_anti")
    return renamed.unionByName(single)


def complaint_clusters(enriched: DataFrame, as_of: str | dt.datetime, hours: int = 48, percent: int = 70) -> DataFrame:
    """Clusters of negative feedback linked by chains of alike texts, whatever the tagged cause.

    One row per cluster: ``cluster_id`` (its smallest review id), ``n`` complaints,
    ``n_last_48h`` of them written in the last ``hours`` before ``as_of`` or later, and
    ``first_seen``. Texts without words are left out.
    """
    words = enriched.where(F.col("sentiment") == "negative").select("review_id", "created_at", letter_words(F.col("raw_text")).alias("words"))
    recent = F.count_if(F.col("created_at") >= ts_lit(recent_cut(as_of, hours)))
    sets = words.where(F.size("words") > 0).groupBy("words").agg(
        F.min("review_id").alias("set"), F.count("*").alias("n"), recent.alias("recent"), F.min("created_at").alias("first_seen")
    )
    sets = materialize(sets, "complaint-sets")
    groups = linked_sets(sets.select("set", "words"), percent)
    placed = sets.join(groups, F.col("set") == F.col("node"), "left")
    return placed.groupBy(F.coalesce("component", "set").alias("cluster_id")).agg(
        F.sum("n").alias("n"), F.sum("recent").alias("n_last_48h"), F.min("first_seen").alias("first_seen")
    )
