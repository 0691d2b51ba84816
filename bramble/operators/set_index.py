"""The closest sets by shared members, found through an index of subsets instead of all pairs.

The score of two sets depends on their sizes and on how many members they
share, and more shared members never make it worse.  The index has an entry for
every subset of a set and every set size, holding the n + 1 smallest ids.  A set
looks up its own subsets.  What two sets share is a subset of both, so they meet
in that entry, unless n + 1 smaller ids fill it.  Those share at least as much,
have the same size and win ties, so they come first anyway.  The empty subset
does the same for sets that share nothing.

A set of k members has 2^k subsets, so a member that every set has costs no more
than a rare one.  Sets of more than ``longest`` members are compared with the
sets that share a member with them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bramble.operators.ranking import top_k_per_key

#: Subsets of at most one member are looked up by very many sets, so their entries have this many copies.
COPIES = 16


def subsets(members: Column, longest: int) -> Column:
    """All subsets of an array, in its order; only the empty one if it has more than ``longest`` members."""
    last = F.when(F.size(members) <= longest, F.pow(F.lit(2), F.size(members)).cast("long") - 1).otherwise(0)
    return F.transform(F.sequence(F.lit(0).cast("long"), last),
                       lambda mask: F.filter(members, lambda _, i: F.getbit(mask, i) == 1))


def closest_sets(sets: DataFrame, n: int, score: Callable[[Column, Column, Column], Column], descending: bool,
                 longest: int = 10) -> DataFrame:
    """Per id, the n best other ids: (id, rank, other_id, score), ties by smaller other id.

    ``sets`` holds a unique ``id`` and ``members``, an array without nulls or
    repeats.  ``score`` takes the number of shared members and both sizes, and is
    best when largest if ``descending``, else when smallest.
    """
    best = F.max if descending else F.min
    order = [F.col("score").desc() if descending else F.col("score").asc(), F.col("other_id")]
    sets = sets.select("id", F.array_sort("members").alias("members"))
    few = top_k_per_key(sets, ["members"], [F.col("id")], n + 1).select("id", "members", F.size("members").alias("size"))
    distinct = sets.select("members").distinct().withColumn("size", F.size("members"))

    entries = few.select("id", "size", F.explode(subsets(F.col("members"), longest)).alias("part"))
    entries = top_k_per_key(entries, ["part", "size"], [F.col("id")], n + 1)
    common = F.size("part") <= 1
    copies = F.sequence(F.lit(0), F.when(common, COPIES - 1).otherwise(0))
    entries = entries.select("part", F.explode(copies).alias("copy"), F.col("size").alias("other_size"),
                             F.col("id").alias("other_id"))
    asked = distinct.withColumn("part", F.explode(subsets(F.col("members"), longest))).withColumn(
        "copy", F.when(common, F.pmod(F.hash("members"), F.lit(COPIES))).otherwise(0))
    found = asked.join(entries, ["part", "copy"]).select(
        "members", "other_id", score(F.size("part"), F.col("size"), F.col("other_size")).alias("score"))
    found = found.unionByName(_meetings_of_long_sets(distinct, few, score, longest))

    found = found.groupBy("members", "other_id").agg(best("score").alias("score"))
    found = top_k_per_key(found, ["members"], order, n + 1).drop("rank")
    others = sets.join(found, "members").where(F.col("id") != F.col("other_id"))
    return top_k_per_key(others, ["id"], order, n).select("id", "rank", "other_id", "score")


def _meetings_of_long_sets(distinct: DataFrame, few: DataFrame, score, longest: int) -> DataFrame:
    """Scores of all pairs that share a member and have a set of more than ``longest`` members."""
    single = distinct.select("members", "size", F.explode("members").alias("member"))
    other = single.select(F.col("members").alias("other"), F.col("size").alias("other_size"), "member")
    pairs = (single.where(F.col("size") > longest).join(other, "member")
             .groupBy("members", "size", "other", "other_size").agg(F.count(F.lit(1)).cast("int").alias("shared")))
    back = pairs.where(F.col("other_size") <= longest).select(
        F.col("other").alias("members"), F.col("other_size").alias("size"), F.col("members").alias("other"),
        F.col("size").alias("other_size"), "shared")
    ids = few.select(F.col("members").alias("other"), F.col("id").alias("other_id"))
    return pairs.unionByName(back).join(ids, "other").select(
        "members", "other_id", score(F.col("shared"), F.col("size"), F.col("other_size")).alias("score"))
