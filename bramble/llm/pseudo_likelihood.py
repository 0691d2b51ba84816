"""Language-model scores by masked pseudo-likelihood.

A small network predicts each word from the two words before and after it.  The
score of a text is the sum of these conditional log-probabilities.  The most
frequent words of the corpus have ids of their own, more of them the more
distinct words there are.  All others share hashed ids.  The probability of a
shared id is divided among its words by their counts, so every distinct word of
the corpus has a probability of its own and a rare string is as unlikely as it
is rare.

Word counts and training both cover every word of the corpus.  Training starts from
the counts.  Each task then follows the gradient over its own texts, and Spark
averages the tasks' weights by the number of words that each predicted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.llm.tables import read
from bramble.llm.word_hashes import hashed_words
from bramble.session import stored

#: Ids: the frequent words (at least so many), then the shared ids; one more id stands outside a text.
FREQUENT, SHARED, WIDTH = 384, 128, 16
OFFSETS = (-2, -1, 1, 2)
#: Words whose probabilities are computed at once, and words between two changes of the context tables.
_SCORED, _LEARNT = 8192, 4096
#: The most targets whose full changes a context vector takes at once; more of them are averaged.
_NEAR = 64


def id_sizes(distinct: int) -> tuple[int, int]:
    """How many frequent words have an id of their own, and how many ids a class has.

    The first follows the square root of the corpus's ``distinct`` words.
    Classes grow with the ids, so that a prediction's two steps stay alike: the
    number of ids in a class is the power of two nearest to the number of classes.
    """
    frequent, members = max(FREQUENT, isqrt(distinct)), 32
    while members < SHARED and 2 * members ** 2 < frequent + SHARED:
        members *= 2
    return -(-frequent // members) * members, members


def _sorting(ids: np.ndarray) -> np.ndarray:
    """The stable order of ``ids``; small ones as 16-bit numbers, which numpy sorts in linear time."""
    return np.argsort(ids.astype(np.uint16) if ids.max(initial=0) < 1 << 16 else ids, kind="stable")


@dataclass
class WindowNetwork:
    """Context tables per offset, and output layers with their bias as the last row.

    An id is predicted in two steps: its class, then its place in the class.
    ``words`` holds the sorted hashes of the frequent words, and ``pooled`` the
    log of one more than the number of words behind each shared id.
    """

    words: np.ndarray
    pooled: np.ndarray
    context: np.ndarray
    classes: np.ndarray
    members: np.ndarray

    @property
    def layers(self) -> list[np.ndarray]:
        return [self.context, self.classes, self.members]

    @property
    def outside(self) -> int:
        """The id that stands beyond the ends of a text."""
        return self.context.shape[1] - 1

    @property
    def first_shared(self) -> int:
        return self.outside - SHARED

    def by_class(self, targets: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
        """An order that puts the targets of each class together, and (class, start, stop) of those that occur."""
        order = _sorting(targets)
        cuts = np.searchsorted(targets[order], np.arange(0, self.outside + 1, self.members.shape[2])).tolist()
        return order, [(c, a, b) for c, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        shared = self.first_shared + (hashes % np.uint64(SHARED)).astype(np.int64)
        if not len(self.words):
            return shared
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, shared)

    def hidden(self, windows: np.ndarray) -> np.ndarray:
        total = sum(table.take(ids, axis=0) for table, ids in zip(self.context, windows.T))
        return np.concatenate([np.tanh(total), np.ones((len(total), 1), np.float32)], axis=1)

    def log_probability(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Of each target, given the ids around it."""
        def chosen(hidden: np.ndarray, layer: np.ndarray, at: np.ndarray) -> np.ndarray:
            logits = hidden @ layer
            own = logits[np.arange(len(at)), at]
            return own - np.log(np.exp(logits, out=logits) @ np.ones(logits.shape[1], np.float32))

        out, members = np.empty(len(targets)), self.members.shape[2]
        for a in range(0, len(targets), _SCORED):
            hidden, target = self.hidden(windows[a:a + _SCORED]), targets[a:a + _SCORED]
            order, classes = self.by_class(target)
            hidden, target = hidden[order], target[order]
            part = chosen(hidden, self.classes, target // members)
            for c, i, j in classes:
                part[i:j] += chosen(hidden[i:j], self.members[c], target[i:j] % members)
            out[a + order] = part
        return out

    def learn(self, windows: np.ndarray, targets: np.ndarray, rate: float = 4.0, size: int = 512) -> None:
        """One pass of gradient steps over all targets.

        A step of an output layer covers at most ``size`` targets.  The context
        tables follow after every ``_LEARNT`` targets, so that most classes
        have enough of them for one product.
        """
        pace, members = np.float32(rate / size), self.members.shape[2]

        def steps(hidden: np.ndarray, layer: np.ndarray, at: np.ndarray, back: np.ndarray) -> None:
            """Correct ``layer``, and add to ``back`` what each hidden value should change by."""
            for a in range(0, len(at), size):
                here = hidden[a:a + size]
                wrong = here @ layer
                total = np.exp(wrong, out=wrong) @ np.ones(wrong.shape[1], np.float32)
                wrong[np.arange(len(here)), at[a:a + size]] -= total
                share = (pace / total)[:, None]
                back[a:a + size] += share * (wrong @ layer[:-1].T)
                layer -= (wrong.T @ (share * here)).T

        for a in range(0, len(targets), _LEARNT):
            near, target = windows[a:a + _LEARNT], targets[a:a + _LEARNT]
            hidden, back = self.hidden(near), np.zeros((len(target), WIDTH), np.float32)
            steps(hidden, self.classes, target // members, back)
            order, classes = self.by_class(target)
            sorted_hidden, part, place = hidden.take(order, axis=0), back.take(order, axis=0), target[order] % members
            for c, i, j in classes:
                steps(sorted_hidden[i:j], self.members[c], place[i:j], part[i:j])
            change = (part * (1 - sorted_hidden[:, :-1] ** 2)).T.astype(float)
            for table, ids in zip(self.context, near.take(order, axis=0).T.copy()):
                share = np.minimum(1, _NEAR / np.maximum(np.bincount(ids, minlength=len(table)), 1))
                table -= (share * [np.bincount(ids, values, len(table)) for values in change]).T


def untrained(words: np.ndarray, counts: np.ndarray, size: int) -> WindowNetwork:
    """A network that knows how often each id occurs and nothing of contexts yet; ``size`` ids make a class."""
    share = (counts / counts.sum()).reshape(-1, size)
    classes = np.zeros((WIDTH + 1, len(share)), np.float32)
    members = np.zeros((len(share), WIDTH + 1, size), np.float32)
    classes[-1], members[:, -1] = np.log(share.sum(axis=1)), np.log(share / share.sum(axis=1, keepdims=True))
    context = np.random.default_rng(5).normal(0, 0.3, (len(OFFSETS), len(counts) + 1, WIDTH)).astype(np.float32)
    return WindowNetwork(words, np.log(counts[-SHARED:]), context, classes, members)


def windows(ids: np.ndarray, offsets: np.ndarray, outside: int) -> np.ndarray:
    """The ids around every word; beyond the ends of a text stands ``outside``."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    out = np.full((len(ids), len(OFFSETS)), outside)
    for column, shift in enumerate(OFFSETS):
        near, here = (slice(0, shift), slice(-shift, None)) if shift < 0 else (slice(shift, None), slice(0, -shift))
        out[here, column] = np.where(owner[near] == owner[here], ids[near], outside)
    return out


def count_words(documents: DataFrame) -> DataFrame:
    """``word`` (hash) and ``count`` over all texts."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashes, _ in hashed_words(batch.column(0)):
                words, counts = np.unique(hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "count"])

    return documents.select("text").mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def start(counts: DataFrame) -> WindowNetwork:
    """The untrained network of a corpus, from its word counts."""
    own, size = id_sizes(counts.count())
    frequent = {r["word"]: r["count"] for r in counts.orderBy(F.desc("count"), "word").limit(own).collect()}
    words = np.array(list(frequent), np.int64).view(np.uint64)
    total, order = np.ones(own + SHARED), np.argsort(words)
    total[:len(words)] += np.array(list(frequent.values()), float)[order]
    rest = counts.where(~F.col("word").isin(list(frequent))) if frequent else counts
    for row in rest.groupBy(F.col("word").bitwiseAND(SHARED - 1).alias("shared")).agg(F.sum("count").alias("n")).collect():
        total[own + row["shared"]] += row["n"]
    return untrained(words[order], total, size)


def train(documents: DataFrame, network: WindowNetwork) -> WindowNetwork:
    """The average of the networks that the tasks reach from ``network`` over their own texts."""
    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = WindowNetwork(network.words, network.pooled, *[layer.copy() for layer in network.layers])
        seen = 0
        for batch in batches:
            for _, hashes, offsets in hashed_words(batch.column(0)):
                ids = own.ids(hashes)
                own.learn(windows(ids, offsets, own.outside), ids)
                seen += len(ids)
        if seen:
            values = np.concatenate([layer.ravel() for layer in own.layers]).astype(float)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values * seen), pa.array(np.full(len(values), seen))],
                                             ["at", "value", "seen"])

    parts = documents.select("text").mapInArrow(learn, "at long, value double, seen long")
    mean = parts.groupBy("at").agg((F.sum("value") / F.sum("seen")).alias("value")).toPandas().sort_values("at")["value"]
    if mean.empty:
        return network
    parts = np.split(mean.to_numpy(np.float32), np.cumsum([layer.size for layer in network.layers])[:-1])
    return WindowNetwork(network.words, network.pooled, *[part.reshape(layer.shape) for part, layer in zip(parts, network.layers)])


def score(text: Column, network: WindowNetwork) -> Column:
    """``n_words``, ``log_probability`` (the sum over all words) and ``rare`` of each text; 0, 0 and none for a null or empty one.

    ``rare`` lists the words with a shared id.  Each counts as if the corpus had
    it once, which is also the share of a word that the corpus lacks;
    ``score_texts`` adds what the real counts make of it.
    """
    def run(texts: pa.Array) -> pa.Array:
        counts, sums, rare, ends = [], [], [], [np.zeros(1, int)]
        for _, hashes, offsets in hashed_words(texts):
            ids = network.ids(hashes)
            shared = ids >= network.first_shared
            each = network.log_probability(windows(ids, offsets, network.outside), ids)
            each[shared] -= network.pooled[ids[shared] - network.first_shared]
            total = np.r_[0, np.cumsum(each)]
            counts.append(np.diff(offsets))
            sums.append(total[offsets[1:]] - total[offsets[:-1]])
            rare.append(hashes[shared].view(np.int64))
            ends.append(ends[-1][-1] + np.r_[0, np.cumsum(shared)][offsets[1:]])
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()), pa.array(np.concatenate([np.zeros(0, int), *rare])))
        return pa.StructArray.from_arrays([pa.array(np.concatenate([np.zeros(0, int), *counts])), pa.array(np.concatenate([np.zeros(0), *sums])), lists],
                                          ["n_words", "log_probability", "rare"])

    return F.arrow_udf(run, "n_words long, log_probability double, rare array<long>")(text)


def score_texts(documents: DataFrame, network: WindowNetwork, counts: DataFrame) -> DataFrame:
    """``documents`` without ``text``, with ``n_words`` and ``log_probability`` by the word ``counts`` of the corpus."""
    keep = [c for c in documents.columns if c != "text"]
    scored = stored(documents.select(*keep, F.monotonically_increasing_id().alias("_row"), score(F.col("text"), network).alias("_score")), "scores")
    repeated = counts.where("count > 1").select("word", F.log("count").alias("gain"))
    gains = (scored.select("_row", F.explode("_score.rare").alias("word")).join(repeated, "word")
             .groupBy("_row").agg(F.sum("gain").alias("_gain")))
    return scored.join(gains, "_row", "left").select(
        *keep, "_score.n_words", (F.col("_score.log_probability") + F.coalesce("_gain", F.lit(0.0))).alias("log_probability"))


def fit(documents: DataFrame, counts: DataFrame | None = None) -> WindowNetwork:
    """Train over all of ``documents``, from their word ``counts``."""
    return train(documents, start(stored(count_words(documents), "word-counts") if counts is None else counts))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document of the ``documents`` table under a model of that table."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    counts = stored(count_words(documents), "word-counts")
    scored = score_texts(documents, fit(documents, counts), counts)
    return scored.withColumn("mean_log_probability", F.when(F.col("n_words") > 0, F.col("log_probability") / F.col("n_words")).otherwise(0.0))
