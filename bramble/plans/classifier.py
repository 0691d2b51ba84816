"""Margin classifiers on signup points: should this signup be approved?

Linear soft-margin classifiers separate 'approved' (target 1) from the rest
on (length, width), one model per dataset and penalty C.  The fit itself is
:func:`bramble.operators.margin.fit_linear_margin`; everything around it —
labels, scores, margin geometry, support vectors, what-if grids, the lifted
ring classifier and sensitivity of the fit — is column arithmetic joined to
the small table of fitted coefficients (one row per model, broadcast).
Grids are generated per model with ``explode(sequence(...))`` over bounds
taken from the data, so no cross join is planned.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.operators.margin import fit_linear_margin
from bramble.operators.ranking import top_k_per_key
from bramble.sources.tables import read_table

# Class names of the signup targets 0, 1 and 2.
CLASS_NAMES = ["rejected", "approved", "other"]

MODEL_COLUMNS = ["dataset", "C", "w_length", "w_width", "b", "objective", "n_obs"]


def class_name(target) -> F.Column:
    return (F.when(target == 0, F.lit(CLASS_NAMES[0])).when(target == 1, F.lit(CLASS_NAMES[1]))
            .otherwise(F.lit(CLASS_NAMES[2])))


def signup_binary_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest (rejected against the rest) and one-vs-one (approved against other) labels."""
    pts = read_table(spark, data_dir, "signup_points")
    t = F.col("target")
    cls = class_name(t)
    return pts.select(
        "point_id", "dataset", "target",
        F.when(t == 0, 1).otherwise(0).alias("label_vs_rest"),
        F.when(t == 1, 1).when(t == 2, 0).alias("label_vs_one"),
        cls.alias("class_name"),
        (~F.col("name").eqNullSafe(cls)).alias("name_mismatch"))


def labelled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points with both features present and y = +1 for approved, −1 otherwise."""
    pts = read_table(spark, data_dir, "signup_points").where(F.col("length").isNotNull() & F.col("width").isNotNull())
    return pts.withColumn("y", F.when(F.col("target") == 1, 1.0).otherwise(-1.0))


def fit_models(points: DataFrame, c_values: Sequence[float]) -> DataFrame:
    """One row per (dataset, C): coefficients, minimised objective and n_obs."""
    fits = fit_linear_margin(points, ["dataset"], ["length", "width"], "y", c_values)
    fits = fits.rename(columns={"t0": "w_length", "t1": "w_width", "t2": "b"})
    fits["n_obs"] = fits["n_obs"].astype("int64")
    return points.sparkSession.createDataFrame(
        fits[MODEL_COLUMNS], "dataset string, C double, w_length double, w_width double, b double, "
                             "objective double, n_obs bigint")


def svm_linear_fit(spark: SparkSession, data_dir: str, c_values: Sequence[float] = (1000.0, 10.0)) -> DataFrame:
    return fit_models(labelled_points(spark, data_dir), c_values)


def score_points(points: DataFrame, models: DataFrame) -> DataFrame:
    """Every point under every model of its dataset: score, predicted sign and y·score."""
    scored = points.join(F.broadcast(models), "dataset")
    s = F.col("w_length") * F.col("length") + F.col("w_width") * F.col("width") + F.col("b")
    return scored.select("*", s.alias("score")).select(
        "*", F.signum("score").cast("int").alias("predicted"), (F.col("y") * F.col("score")).alias("y_score"))


def svm_decision_scores(spark: SparkSession, data_dir: str, c_values: Sequence[float] = (1000.0, 10.0)) -> DataFrame:
    pts = labelled_points(spark, data_dir)
    scored = score_points(pts, fit_models(pts, c_values))
    return scored.select("point_id", "C", "score", "predicted", (F.col("y_score") >= 1).alias("margin_ok"))


def margin_geometry(models: DataFrame) -> DataFrame:
    """Boundary line width = slope·length + intercept, margin 1/|w| and the parallels' vertical offset."""
    ww = F.col("w_width")
    slope = F.when(ww != 0, -F.col("w_length") / ww)
    margin = 1 / F.sqrt(F.col("w_length") ** 2 + ww ** 2)
    return models.select(
        "dataset", "C", slope.alias("slope"), F.when(ww != 0, -F.col("b") / ww).alias("intercept"),
        margin.alias("margin"), F.when(ww != 0, F.sqrt(1 + slope * slope) * margin).alias("offset"))


def svm_margin_geometry(spark: SparkSession, data_dir: str, c_values: Sequence[float] = (1000.0, 10.0)) -> DataFrame:
    return margin_geometry(svm_linear_fit(spark, data_dir, c_values))


def support_vectors(spark: SparkSession, data_dir: str, c_values: Sequence[float] = (1000.0, 10.0),
                    tol: float = 1e-3) -> DataFrame:
    """Points with y·score ≤ 1 + tol: on the margin, inside it, or misclassified.

    The fit is exact up to a smoothing gap, so points within ``tol`` of the
    margin count as on it.
    """
    pts = labelled_points(spark, data_dir)
    scored = score_points(pts, fit_models(pts, c_values))
    ys = F.col("y_score")
    kind = (F.when(F.abs(ys - 1) <= tol, F.lit("on_margin")).when(ys > 0, F.lit("inside_margin"))
            .otherwise(F.lit("misclassified")))
    return (scored.where(ys <= 1 + tol)
            .select("dataset", "C", "point_id", "length", "width", "y", "score", ys.alias("y_score"),
                    kind.alias("kind")))


def grid_axis(lo, hi, step: float) -> F.Column:
    """Grid values lo, lo + step, ... below hi, as an array column."""
    n = F.ceil((hi - lo) / F.lit(step) - 1e-9).cast("int")
    return F.transform(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))), lambda i: F.round(lo + i * F.lit(step), 10))


def decision_regions(spark: SparkSession, data_dir: str, c_values: Sequence[float] = (1000.0, 10.0),
                     step: float = 0.1, clip: float = 0.01) -> DataFrame:
    """Class region (−1, 0 or 1) of every point of a what-if grid under each model.

    The grid spans each dataset's observed bounds, widened to whole units,
    at ``step``; the region is ``round(clip(score, ±clip) / clip)``, so 0
    marks cells within ``clip`` of the boundary.
    """
    pts = labelled_points(spark, data_dir)
    models = fit_models(pts, c_values)
    bounds = pts.groupBy("dataset").agg(
        F.floor(F.min("length")).alias("x_lo"), F.ceil(F.max("length")).alias("x_hi"),
        F.floor(F.min("width")).alias("y_lo"), F.ceil(F.max("width")).alias("y_hi"))
    grid = (models.join(bounds, "dataset")
            .select("*", F.explode(grid_axis(F.col("x_lo"), F.col("x_hi"), step)).alias("length"))
            .select("*", F.explode(grid_axis(F.col("y_lo"), F.col("y_hi"), step)).alias("width")))
    score = F.col("w_length") * F.col("length") + F.col("w_width") * F.col("width") + F.col("b")
    clipped = F.least(F.greatest(score, F.lit(-clip)), F.lit(clip))
    return grid.select("dataset", "C", "length", "width", score.alias("score"),
                       F.bround(clipped / F.lit(clip), 0).cast("int").alias("region"))


def lifted_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ring points with x = length, y = width and z = x² + y²."""
    pts = labelled_points(spark, data_dir).where(F.col("dataset") == "rings")
    return pts.select("point_id", "dataset", F.col("length").alias("x"), F.col("width").alias("y_coord"),
                      (F.col("length") ** 2 + F.col("width") ** 2).alias("z"), "y")


def fit_lifted(spark: SparkSession, data_dir: str, c: float = 1.0) -> tuple[pd.DataFrame, DataFrame]:
    pts = lifted_points(spark, data_dir)
    fits = fit_linear_margin(pts, ["dataset"], ["x", "y_coord", "z"], "y", [c])
    return fits, pts


def svm_quadratic_lift(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """Linear classifier on (x, y, x² + y²) of the ring points, with training accuracy."""
    fits, pts = fit_lifted(spark, data_dir, c)
    r = fits.iloc[0]
    score = F.lit(r.t0) * F.col("x") + F.lit(r.t1) * F.col("y_coord") + F.lit(r.t2) * F.col("z") + F.lit(r.t3)
    acc = pts.agg(F.avg(F.when(F.signum(score) == F.col("y"), 1.0).otherwise(0.0)).alias("train_accuracy"))
    return acc.select(F.lit(float(r.t0)).alias("w_x"), F.lit(float(r.t1)).alias("w_y"),
                      F.lit(float(r.t2)).alias("w_z"), F.lit(float(r.t3)).alias("b"),
                      F.lit(float(r.objective)).alias("objective"), F.lit(int(r.n_obs)).cast("bigint").alias("n_obs"),
                      "train_accuracy")


def classifier_formulas(spark: SparkSession, data_dir: str, c_values: Sequence[float] = (1000.0, 10.0),
                        lifted_c: float = 1.0) -> DataFrame:
    """Each fitted classifier as text, ``y = b + w_x1*x1 + w_x2*x2``, beside its coefficients.

    x1 is length, x2 is width and x3, in the lifted model only, the squared radius.
    """
    plain = svm_linear_fit(spark, data_dir, c_values).select(
        "dataset", "C", F.lit(False).alias("lifted"), "b", F.col("w_length").alias("w_x1"),
        F.col("w_width").alias("w_x2"), F.lit(None).cast("double").alias("w_x3"))
    lifted = svm_quadratic_lift(spark, data_dir, lifted_c).select(
        F.lit("rings").alias("dataset"), F.lit(float(lifted_c)).alias("C"), F.lit(True).alias("lifted"), "b",
        F.col("w_x").alias("w_x1"), F.col("w_y").alias("w_x2"), F.col("w_z").alias("w_x3"))
    flat = F.format_string("y = %.2f + %.2f*x1 + %.2f*x2", "b", "w_x1", "w_x2")
    third = F.when(F.col("lifted"), F.format_string(" + %.2f*x3", "w_x3")).otherwise("")
    return plain.unionByName(lifted).withColumn("formula", F.concat(flat, third))


def lifted_boundary(spark: SparkSession, data_dir: str, c: float = 1.0, resolution: int = 1000,
                    digits: int = 2) -> DataFrame:
    """Grid points where the fitted plane's height equals x² + y² at ``digits`` decimals.

    The grid has ``resolution`` evenly spaced values per axis over the ring
    points' bounds widened to whole units; the kept points trace the
    boundary of the lifted classifier back in two dimensions.
    """
    fits, pts = fit_lifted(spark, data_dir, c)
    r = fits.iloc[0]
    if r.t2 == 0:
        return spark.createDataFrame([], "x double, y double, z double, z_plane double")
    b = pts.agg(F.floor(F.least(F.min("x"), F.min("y_coord"))).alias("lo"),
                F.ceil(F.greatest(F.max("x"), F.max("y_coord"))).alias("hi"))
    axis = F.transform(F.sequence(F.lit(0), F.lit(resolution - 1)),
                       lambda i: F.col("lo") + i * (F.col("hi") - F.col("lo")) / F.lit(resolution - 1))
    grid = (b.select("*", F.explode(axis).alias("x")).select("*", F.explode(axis).alias("y")))
    z = F.col("x") ** 2 + F.col("y") ** 2
    plane = (F.lit(-float(r.t3)) - F.lit(float(r.t0)) * F.col("x") - F.lit(float(r.t1)) * F.col("y")) / F.lit(float(r.t2))
    return (grid.select("x", "y", z.alias("z"), plane.alias("z_plane"))
            .where(F.bround("z", digits) == F.bround("z_plane", digits)))


def svm_sensitivity(spark: SparkSession, data_dir: str, c: float = 10.0, lower_c: float = 0.1,
                    shift: float = -0.5, tol: float = 1e-3) -> DataFrame:
    """How the fit moves after shifting one support vector and after lowering C.

    Per dataset: the base model at ``c``; the model refitted after moving the
    on-margin support vector with the smallest point_id by ``shift`` in
    width; and the model at ``lower_c``.  Each variant reports its
    coefficients, the change of |w| and b against the base, and how many
    points change predicted class.
    """
    pts = labelled_points(spark, data_dir).cache()
    base = fit_models(pts, [c, lower_c])
    scored = score_points(pts, base.where(F.col("C") == c))
    moved_ids = (scored.where(F.abs(F.col("y_score") - 1) <= tol)
                 .groupBy("dataset").agg(F.min("point_id").alias("moved_point_id")))
    moved_pts = (pts.join(F.broadcast(moved_ids), "dataset", "left")
                 .withColumn("width", F.when(F.col("point_id") == F.col("moved_point_id"), F.col("width") + shift)
                             .otherwise(F.col("width"))))
    moved = fit_models(moved_pts.drop("moved_point_id"), [c])
    variants = (base.withColumn("variant", F.when(F.col("C") == c, "base").otherwise("lower_C"))
                .unionByName(moved.withColumn("variant", F.lit("moved_point"))))
    ref = base.where(F.col("C") == c).select("dataset", *[F.col(k).alias(f"base_{k}") for k in
                                                            ("w_length", "w_width", "b")])
    per_point = moved_pts.join(F.broadcast(variants), "dataset").join(F.broadcast(ref), "dataset")
    orig_width = F.when(F.col("point_id") == F.col("moved_point_id"), F.col("width") - shift).otherwise(F.col("width"))
    width = F.when(F.col("variant") == "moved_point", F.col("width")).otherwise(orig_width)
    new_pred = F.signum(F.col("w_length") * F.col("length") + F.col("w_width") * width + F.col("b"))
    old_pred = F.signum(F.col("base_w_length") * F.col("length") + F.col("base_w_width") * width + F.col("base_b"))
    changes = per_point.groupBy("dataset", "variant").agg(F.count_if(new_pred != old_pred).alias("n_changed"))
    out = (variants.join(changes, ["dataset", "variant"]).join(F.broadcast(ref), "dataset")
           .join(F.broadcast(moved_ids), "dataset", "left"))
    norm = F.sqrt(F.col("w_length") ** 2 + F.col("w_width") ** 2)
    base_norm = F.sqrt(F.col("base_w_length") ** 2 + F.col("base_w_width") ** 2)
    return out.select(
        "dataset", "variant", "C", "w_length", "w_width", "b", "objective", "n_obs",
        F.when(F.col("variant") == "moved_point", F.col("moved_point_id")).alias("moved_point_id"),
        (1 / norm - 1 / base_norm).alias("margin_change"), (F.col("b") - F.col("base_b")).alias("b_change"),
        "n_changed")


def sample_points(spark: SparkSession, data_dir: str, n: int = 40, seed: int = 42) -> DataFrame:
    """Exactly min(n, size) points per dataset without replacement.

    Rows are ranked per dataset by a seeded hash of point_id, so the draw
    depends only on the seed and the data, never on partitioning; the rank
    filter is planned as a per-partition group limit before the shuffle.
    """
    pts = read_table(spark, data_dir, "signup_points")
    ranked = top_k_per_key(pts, ["dataset"], [F.xxhash64(F.lit(seed), "point_id"), F.col("point_id")], n, "_r")
    return ranked.select("point_id", "dataset", "length", "width", "target", "name")


SIGNUP_BINARY_LABELS_SQL = """
SELECT point_id, dataset, target,
       CASE WHEN target = 0 THEN 1 ELSE 0 END AS label_vs_rest,
       CASE WHEN target = 1 THEN 1 WHEN target = 2 THEN 0 END AS label_vs_one,
       CASE WHEN target = 0 THEN 'rejected' WHEN target = 1 THEN 'approved' ELSE 'other' END AS class_name,
       name IS DISTINCT FROM (CASE WHEN target = 0 THEN 'rejected' WHEN target = 1 THEN 'approved' ELSE 'other' END)
         AS name_mismatch
FROM signup_points
"""
