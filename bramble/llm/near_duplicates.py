"""Near-duplicate groups of texts: ProbMinHash signatures, banding and exact verification.

A text is the set of its five-word shingles, each weighted by how many
different words it holds.  Every shingle sends a Poisson process of arrivals
into the registers of the signature, at a rate equal to its weight; a register
keeps its earliest arrival.  Two texts agree in a register with the probability
of their weighted Jaccard similarity.  A shingle stops as soon as its next
arrival comes later than every register, so long texts cost little more than
one arrival per shingle.

Texts that agree in a whole band of registers are candidates, and those of one
bucket are verified on their full shingle sets, but not pair by pair.  Every text
is reduced to its deviations: the shingles by which it differs from what most
texts of the bucket hold.  Two texts differ in as many shingles as their
deviations do, so a text whose deviations are few is compared with all others at
once.  Any other two texts can only be similar if they share deviations.  They
meet again in smaller buckets, one for each of their rarer deviations, with at
most half the texts, until a bucket has so few that their pairs are compared.
No link between groups is lost, and the work follows the number of texts rather
than that of pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bramble.llm.tables import read, whole_text
from bramble.llm.word_hashes import hashed_words, mix, shingles
from bramble.operators.ranking import top_k_per_key
from bramble.session import stored

#: 25 bands of 5 registers miss a pair of similarity 0.8 once in 20,000 times.
BANDS, ROWS = 25, 5
SIMILARITY = 0.8
#: Texts of a bucket up to which its pairs are compared one by one.
FEW_TEXTS = 256


def signatures(hashes: np.ndarray, weights: np.ndarray, bounds: np.ndarray, registers: int) -> np.ndarray:
    """Earliest arrivals per text and register; texts without shingles keep infinity."""
    texts = len(bounds) - 1
    owner = np.repeat(np.arange(texts), np.diff(bounds))
    earliest = np.full(texts * registers, np.inf)
    time, turn, points = np.zeros(len(hashes)), 0, 1
    while len(hashes):
        numbers = np.arange(turn + 1, turn + points + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)
        random = mix(hashes[:, None] + numbers)
        gaps = -np.log(((random >> np.uint64(11)).astype(float) + 0.5) / 2**53) / weights[:, None]
        times = time[:, None] + np.cumsum(gaps, axis=1)
        register = (mix(random) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(earliest, (owner[:, None] * registers + register).ravel(), times.ravel())
        time = times[:, -1]
        latest = earliest.reshape(texts, registers).max(axis=1)
        going = time < latest[owner]
        hashes, weights, owner, time = hashes[going], weights[going], owner[going], time[going]
        turn, points = turn + points, int(np.clip(20_000 // max(1, len(hashes)), 1, 64))
    return earliest.reshape(texts, registers)


def _band_batch(texts: pa.Array) -> pa.Array:
    out = []
    for _, words, offsets in hashed_words(texts):
        hashes, weights, bounds = shingles(words, offsets)
        arrivals = signatures(hashes, weights, bounds, BANDS * ROWS).view(np.uint64).reshape(-1, BANDS, ROWS)
        keys = np.arange(BANDS, dtype=np.uint64) + np.zeros((len(arrivals), 1), np.uint64)
        for row in range(ROWS):
            keys = mix(keys * np.uint64(0x2545F4914F6CDD1D) + arrivals[:, :, row])
        out += list(keys.view(np.int64))
    return pa.array(out, pa.list_(pa.int64()))


def _shingle_batch(texts: pa.Array) -> pa.Array:
    out = []
    for _, words, offsets in hashed_words(texts):
        hashes, _, bounds = shingles(words, offsets)
        out += [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(bounds, bounds[1:])]
    return pa.array(out, pa.list_(pa.int64()))


def band_keys(text: Column) -> Column:
    """One key per band; texts that share a key are candidates."""
    return F.arrow_udf(_band_batch, "array<long>")(text)


def shingle_set(text: Column) -> Column:
    """The distinct shingle hashes of a text."""
    return F.arrow_udf(_shingle_batch, "array<long>")(text)


def compared_with_leaders(members: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Similar pairs (``a``, ``b``) of a bucket's leader and another text, and the buckets that hold more texts.

    The text with the largest ``weight`` leads.  Buckets with one leader are
    merged.  Their texts come with ``size``, the number of their shingles, their
    ``deviations`` from the leader, and ``root``: the leader for similar texts,
    and the text itself for others.
    """
    heads = top_k_per_key(members, ["bucket"], [F.desc("weight"), F.col("text_key")], 1).select("bucket", F.col("text_key").alias("a"))
    asked = members.join(heads, "bucket").groupBy("a", F.col("text_key").alias("b")).agg(F.max("n").alias("n"))
    left = sets.select(F.col("text_key").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("text_key").alias("b"), F.col("shingles").alias("of_b"))
    compared = stored(asked.join(right, "b").join(left, "a").select(
        "a", "b", "n", F.size("of_a").alias("size_a"), F.size("of_b").alias("size"),
        F.array_union(F.array_except("of_a", "of_b"), F.array_except("of_b", "of_a")).alias("deviations")).withColumn(
        "near", F.size("deviations") <= allowed(F.col("size_a") + F.col("size"))), "near-compared")
    return compared.where("near and a != b").select("a", "b"), unsettled(compared, "a").where("n > 2").select(
        F.xxhash64("a").alias("bucket"), F.col("b").alias("text_key"), "size", "deviations", F.when(F.col("near"), F.col("a")).otherwise(F.col("b")).alias("root"))


def unsettled(tested: DataFrame, key: str) -> DataFrame:
    """The rows of those buckets in which not all texts are ``near`` the one they were compared with."""
    return tested.join(tested.where("not near").select(key).distinct(), key, "left_semi")


def allowed(sizes: Column) -> Column:
    """In how many shingles two similar texts can differ, given the sum of their sizes."""
    return (1 - SIMILARITY) / (1 + SIMILARITY) * sizes + 1e-6


def split_buckets(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Similar pairs (``a``, ``b``) around the most central text of each bucket, and smaller buckets for the others.

    ``excess`` is how far a text's deviations exceed its part of the allowed
    ones.  Two similar texts share deviations for half the sum of their
    excesses at least, so in a common order, rarest first, they share one of the
    first few.  Only the texts unlike the central one need to meet any other.
    """
    held = members.select("bucket", F.explode("deviations").alias("shingle")).groupBy("bucket", "shingle").agg(F.count(F.lit(1)).alias("f"))
    held = stored(held.join(members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")), "bucket"), "near-deviations")
    usual = held.where("2 * f > n").groupBy("bucket").agg(F.collect_list("shingle").alias("usual"))
    own, usual_or_none = F.col("deviations"), F.coalesce("usual", F.array().cast("array<bigint>"))
    centred = members.join(usual, "bucket", "left").select(
        "bucket", "text_key", "size", F.array_union(F.array_except(own, usual_or_none), F.array_except(usual_or_none, own)).alias("deviations"))
    centred = stored(centred.withColumn("excess", F.size("deviations") - allowed(F.col("size"))), "near-centred")

    central = centred.groupBy("bucket").agg(F.min(F.struct("excess", "text_key", "size", "deviations")).alias("central"))
    apart = F.size("deviations") + F.size("central.deviations") - 2 * F.size(F.array_intersect("deviations", "central.deviations"))
    tested = stored(centred.join(central, "bucket").select(
        centred["*"], F.col("central.text_key").alias("a"), F.col("central.excess").alias("least"),
        (apart <= allowed(F.col("size") + F.col("central.size"))).alias("near")), "near-tested")

    shared = F.ceil(F.greatest(F.lit(1.0), (F.col("excess") + F.when(F.col("near"), -F.col("least")).otherwise(F.col("least"))) / 2) - 1e-3)
    rarity = held.select("bucket", "shingle", F.when(F.expr("2 * f > n"), F.expr("n - f")).otherwise(F.col("f")).alias("f")).where("f > 1")
    text = Window.partitionBy("bucket", "text_key")
    root = F.when(F.col("near"), F.col("a")).otherwise(F.col("text_key")).alias("root")
    meeting = (unsettled(tested, "bucket").where(shared <= F.size("deviations"))
               .select("bucket", "text_key", root, (shared - 1).alias("last"), F.explode("deviations").alias("shingle"))
               .join(rarity, ["bucket", "shingle"])  # without the deviations that a text has alone, its first ones
               .withColumn("place", F.row_number().over(text.orderBy(F.desc("f"), F.desc("shingle")))).where("place > last"))
    smaller = stored(meeting.select(F.xxhash64("bucket", "shingle").alias("bucket"), F.col("bucket").alias("outer"), "text_key", "root"), "near-smaller")
    # Buckets with the same texts do the same work, and those whose texts are in one group have none left.
    told = smaller.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count(F.lit(1)).alias("n"),
                                         F.bit_xor(F.xxhash64("text_key")).alias("texts")).where("low < high")
    open_ = smaller.join(told.groupBy("texts", "n").agg(F.min("bucket").alias("bucket")), "bucket", "left_semi").join(
        tested.select(F.col("bucket").alias("outer"), "text_key", "size", "deviations"), ["outer", "text_key"]).drop("outer")
    return tested.where(F.col("near") & (F.col("a") != F.col("text_key"))).select("a", F.col("text_key").alias("b")), open_


def pairs_of_few(members: DataFrame) -> DataFrame:
    """Similar pairs (``a``, ``b``) in buckets of bounded size, but for texts that have a ``root`` in common."""
    a, b = members.alias("x"), members.alias("y")
    apart = F.size("x.deviations") + F.size("y.deviations") - 2 * F.size(F.array_intersect("x.deviations", "y.deviations"))
    alike = (F.col("x.text_key") < F.col("y.text_key")) & (F.col("x.root") != F.col("y.root")) & (apart <= allowed(F.col("x.size") + F.col("y.size")))
    return a.join(b, (F.col("x.bucket") == F.col("y.bucket")) & alike).select(F.col("x.text_key").alias("a"), F.col("y.text_key").alias("b"))


def settled(members: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Similar pairs found in the buckets of ``members``, and the smaller buckets that are left, if any."""
    counted = stored(members.join(members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")), "bucket"), "near-open")
    links = stored(pairs_of_few(counted.where(F.col("n") <= FEW_TEXTS)), "near-links")
    many = counted.where(F.col("n") > FEW_TEXTS).drop("n")
    if many.isEmpty():
        return links, None
    more, smaller = split_buckets(many)
    return links.unionByName(more), smaller


def connected(links: DataFrame) -> DataFrame:
    """The smallest member (``root``) of each linked ``node``'s group.

    Every node takes the smallest root among its neighbours, then its root's
    root, until nothing changes; chains shrink by half or more in each round.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = stored(edges.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("root")), "roots")
    while True:
        near = (edges.join(roots.select(F.col("node").alias("b"), "root"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near")))
        lower = roots.join(near, "node").select("node", "root", F.least("root", "near").alias("new"))
        above = lower.select(F.col("node").alias("new"), F.col("new").alias("top"))
        moved = stored(lower.join(above, "new").select("node", F.col("root").alias("old"), F.col("top").alias("root")), "roots")
        roots = moved.select("node", "root")
        if moved.where(F.col("old") != F.col("root")).isEmpty():
            return roots


def text_digest() -> Column:
    return F.unhex(F.md5(F.encode(whole_text(), "UTF-8")))


def find_groups(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` and ``group_id`` of every row: the smallest id among its near-duplicates.

    Equal texts are one node.  Texts without a word resemble only each other;
    null counts as empty.  A group without any id has a null ``group_id``.
    """
    key = text_digest()
    rows = stored(documents.select("doc_id", key.alias("text_key"), band_keys(F.col("text")).alias("bands")), "near-rows")
    nodes = rows.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"), F.any_value("bands").alias("bands"))
    keyed = nodes.select("text_key", "doc_id", F.explode("bands").alias("bucket"))
    shared = keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(keyed.join(shared, "bucket"), "near-buckets")

    wanted = members.select(F.col("text_key").alias("_key"), F.col("doc_id").alias("_id")).distinct()
    texts = documents.select("doc_id", "text", key.alias("text_key")).join(
        wanted, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left_semi")
    sets = stored(texts.select("text_key", shingle_set(F.col("text")).alias("shingles")).dropDuplicates(["text_key"]), "near-sets")

    weights = members.groupBy("text_key").agg(F.sum("n").alias("weight"))
    links, open_ = compared_with_leaders(members.join(weights, "text_key"), sets)
    while open_ is not None:
        more, open_ = settled(open_)
        links = links.unionByName(more)

    ids = rows.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"))
    joined = ids.join(connected(links).withColumnRenamed("node", "text_key"), "text_key", "left").select(
        "text_key", "doc_id", F.coalesce("root", "text_key").alias("root"))
    named = joined.join(joined.groupBy("root").agg(F.min("doc_id").alias("group_id")), "root").select("text_key", "group_id")
    return rows.select("doc_id", "text_key").join(named, "text_key")


def keep_one(documents: DataFrame) -> DataFrame:
    """``documents`` with one row per near-duplicate group: the one with the smallest id.

    Rows of a group without any id all stay.  Repeated rows of the kept id stay too.
    """
    dropped = find_groups(documents).where(~F.col("doc_id").eqNullSafe(F.col("group_id"))).select(
        F.col("doc_id").alias("_dropped"), F.col("text_key").alias("_key")).distinct()
    return documents.join(dropped, F.col("doc_id").eqNullSafe(F.col("_dropped")) & (text_digest() == F.col("_key")), "left_anti")


def group_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document of the ``documents`` table: its near-duplicate group and whether it is the one to keep."""
    found = find_groups(read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "group_id", F.col("doc_id").eqNullSafe(F.col("group_id")).alias("kept"))
