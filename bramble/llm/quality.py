"""Quality classifier: regularised quadratic discriminant over document statistics.

Each text becomes a short vector of transformed statistics.  Both classes get a
normal density whose covariance is shrunk towards the pooled one and its
diagonal.  The score is the posterior of the good class, from the difference of
the Mahalanobis log-densities; the Cholesky factors are computed once per fit.

The fit needs sums only, so Spark adds them up over all labelled rows and the
driver sees a fixed number of values.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.llm.tables import read
from bramble.session import stored

STATISTICS = ("words", "bytes_per_word", "symbols", "bars", "exclamations", "upper_case", "digits",
              "adjacent_repeats", "distinct_words", "words_per_line", "repeated_lines")

_UPPER, _LOWER = bytes(range(65, 91)), bytes(range(97, 123))


def _statistics(text: str) -> list[float]:
    raw = text.encode()
    words, lines = raw.split(), raw.split(b"\n")
    n, size = len(words) + 1, len(raw) + 1

    def share(characters: bytes) -> float:
        return (len(raw) - len(raw.translate(None, characters))) / size

    upper, lower = share(_UPPER), share(_LOWER)
    rates = [share(b"#*$%&<>{}[]^~=\\"), raw.count(b"|") / n, raw.count(b"!") / n, upper / (upper + lower + 0.01),
             share(b"0123456789"), sum(map(eq, words, words[1:])) / n]
    return [np.log(n), np.log(size / n), *np.log(0.01 + np.array(rates)), np.log(len(set(words)) + 1) / np.log(n + 1),
            np.log(n / len(lines)), np.log(0.01 + 1 - len(set(lines)) / len(lines))]


def _statistics_batch(texts: pa.Array) -> pa.Array:
    return pa.array([_statistics(x.as_py() or "") for x in texts], pa.list_(pa.float64()))


def text_statistics(text: str) -> Column:
    """The transformed statistics of each text; a null text counts as empty."""
    return F.arrow_udf(_statistics_batch, "array<double>")(text)


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Class means, inverse Cholesky factors and log-offsets, for class 0 and class 1."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def posterior(self, x: np.ndarray) -> np.ndarray:
        density = [b - 0.5 * np.square((x - m) @ f.T).sum(axis=1)
                   for m, f, b in zip(self.means, self.factors, self.offsets)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))

    def score(self, statistics: Column) -> Column:
        """Probability of class 1 for a column of statistics."""
        def posterior(rows: pa.Array) -> pa.Array:
            values = rows.flatten().to_numpy().reshape(len(rows), -1)
            return pa.array(self.posterior(values) if len(values) else [], pa.float64())

        return F.arrow_udf(posterior, "double")(statistics)


def fit(labelled: DataFrame, pooled: float = 0.2, diagonal: float = 0.1) -> QuadraticDiscriminant:
    """Fit on rows of ``statistics`` and ``label`` (0 or 1; others are ignored).

    ``pooled`` is the weight of the pooled covariance in each class's own, and
    ``diagonal`` the weight of the diagonal in the result.  A class without
    rows takes the other's density, so that only the class shares decide.
    """
    p = len(STATISTICS)
    x = [F.col("statistics")[i] for i in range(p)]
    sums = {r["label"]: np.array(r[1:], float) for r in labelled.where("label in (0, 1)").groupBy("label").agg(
        F.count(F.lit(1)), *[F.sum(a) for a in x], *[F.sum(x[i] * x[j]) for i in range(p) for j in range(p)]).collect()}
    n = np.array([sums[k][0] if k in sums else 0.0 for k in (0, 1)])
    some = sums[max(sums, key=lambda k: sums[k][0])] if sums else np.r_[1.0, np.zeros(p), np.eye(p).ravel()]
    moments = [sums.get(k, some) for k in (0, 1)]
    means = np.array([m[1:p + 1] / m[0] for m in moments])
    own = np.array([m[p + 1:].reshape(p, p) / m[0] - np.outer(a, a) for m, a in zip(moments, means)])
    together = np.average(own, axis=0, weights=n + 1)
    shrunk = (1 - pooled) * own + pooled * together
    shrunk = (1 - diagonal) * shrunk + diagonal * np.array([np.diag(np.diag(s)) for s in shrunk]) + 1e-4 * np.eye(p)
    lower = np.linalg.cholesky(shrunk)
    offsets = np.log((n + 1) / (n.sum() + 2)) - np.log(np.diagonal(lower, axis1=1, axis2=2)).sum(axis=1)
    return QuadraticDiscriminant(means, np.linalg.inv(lower), offsets)


def held_out(doc_id: Column) -> Column:
    """Whether a row belongs to the fifth of the ids that no fit may see."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def fit_documents(statistics: DataFrame, labels: DataFrame) -> QuadraticDiscriminant:
    """Fit on the labelled, not held-out rows of ``statistics`` (``doc_id``, ``statistics``)."""
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    return fit(statistics.join(known, "doc_id"))


def keep_good(documents: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The rows of ``documents`` that score ``least`` or more.  Without labels, all rows stay."""
    model = fit_documents(documents.select("doc_id", text_statistics("text").alias("statistics")), labels)
    return documents.where(model.score(text_statistics("text")) >= least)


def score_documents(spark: SparkSession, data_dir: str, least: float = 0.3) -> DataFrame:
    """Quality score of every document of the ``documents`` table, empty and null texts included."""
    statistics = stored(read(spark, data_dir, "documents").select(
        "doc_id", text_statistics("text").alias("statistics")), "text-statistics")
    model = fit_documents(statistics, read(spark, data_dir, "labels"))
    scored = statistics.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                               model.score(F.col("statistics")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))
