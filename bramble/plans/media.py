"""Media response: how much extra sales does a level of radio advertising buy?

Per market, daily sales are regressed on radio GRP (raw, in four closed
intervals, or through a logistic S-curve) plus six weekday indicators.
All fits share one aggregation pass over the days (a Gram matrix of every
design term per market); only those sums reach the solver.  Fitted values
and residual diagnostics join the small per-market coefficient rows back to
the days.  The radio plan jobs turn sparse plan revisions into a daily
calendar and compare it with the recorded series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bramble.functions.media import (GRP_BINS, STORED_DUMMIES, WEEKDAYS, interval_indicator, s_curve,
                                     weekday_indicator, weekday_name, weekday_number)
from bramble.operators.regression import coefficient_rows, gram_by_group, linear_predictor, solve_ols
from bramble.session import scratch_path
from bramble.sources.tables import read_table

# S-curve parameters of the fitted media model (scale, steepness, midpoint).
MODEL_CURVE = {"L": 9.75, "k": 1.4, "x0": 5.0}
# S-curve parameters of the plain transform.
TRANSFORM_CURVE = {"L": 10.0, "k": 1.25, "x0": 5.0}

BIN_NAMES = [b[0] for b in GRP_BINS]
LINEAR_TERMS = ["const", "radio_grp", *STORED_DUMMIES]
BINNED_TERMS = ["const", *BIN_NAMES, *STORED_DUMMIES]
S_CURVE_TERMS = ["const", "s_curve", *STORED_DUMMIES]
ALL_TERMS = ["const", "radio_grp", "s_curve", *BIN_NAMES, *STORED_DUMMIES]
MODELS = {"linear": LINEAR_TERMS, "binned": BINNED_TERMS, "s_curve": S_CURVE_TERMS}


def media_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Media days with exact repeats dropped."""
    return read_table(spark, data_dir, "media_days").distinct()


def usable_days(days: DataFrame) -> DataFrame:
    return days.where(F.col("sales").isNotNull() & F.col("radio_grp").isNotNull())


def design_terms(curve: dict = MODEL_CURVE) -> dict:
    grp = F.col("radio_grp")
    terms = {"const": F.lit(1.0), "radio_grp": grp, "s_curve": s_curve(grp, **curve)}
    for name, lo, hi in GRP_BINS:
        terms[name] = interval_indicator(grp, lo, hi)
    for name in STORED_DUMMIES:
        terms[name] = F.col(name)
    return terms


def _fits(days: DataFrame, response=None, curve: dict = MODEL_CURVE) -> dict[str, DataFrame]:
    gram = gram_by_group(days, ["market_id"], design_terms(curve), response if response is not None else F.col("sales"))
    return {m: solve_ols(gram, ["market_id"], ALL_TERMS, terms) for m, terms in MODELS.items()}


def _model_rows(spark, data_dir, model: str, curve: dict = MODEL_CURVE) -> DataFrame:
    fits = _fits(usable_days(media_days(spark, data_dir)), curve=curve)
    return coefficient_rows(fits[model], ["market_id"], MODELS[model])


def media_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales on radio GRP and six weekday indicators, per market."""
    return _model_rows(spark, data_dir, "linear")


def media_binned_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales on four closed GRP intervals and weekday indicators; bin estimates are uplifts."""
    return _model_rows(spark, data_dir, "binned")


def media_s_curve_model(spark: SparkSession, data_dir: str, L: float = 9.75, k: float = 1.4,
                        x0: float = 5.0) -> DataFrame:
    """Sales on S-curve-transformed GRP and weekday indicators."""
    return _model_rows(spark, data_dir, "s_curve", {"L": L, "k": k, "x0": x0})


def media_spend_response(spark: SparkSession, data_dir: str, levels: int = 110) -> DataFrame:
    """Extra sales that the S-curve model predicts at GRP 0.0, 0.1, ..., per market; weekday effects are left out."""
    scale = media_s_curve_model(spark, data_dir).where(F.col("term") == "s_curve").select("market_id", "estimate")
    grid = scale.select("*", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("tenth"))
    grid = grid.select("market_id", "estimate", (F.col("tenth") / 10).alias("radio_grp"))
    return grid.select("market_id", "radio_grp",
                       (F.col("estimate") * s_curve(F.col("radio_grp"), **MODEL_CURVE)).alias("extra_sales"))


def media_log_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """log(1 + sales) on radio GRP and weekday indicators; negative sales left out."""
    days = usable_days(media_days(spark, data_dir)).where(F.col("sales") >= 0)
    gram = gram_by_group(days, ["market_id"], design_terms(), F.log1p(F.col("sales")))
    return coefficient_rows(solve_ols(gram, ["market_id"], ALL_TERMS, LINEAR_TERMS), ["market_id"], LINEAR_TERMS)


def _coefficients_wide(fits: dict[str, DataFrame]) -> DataFrame:
    """One row per market with each model's coefficient array (null where not fitted)."""
    wide = None
    for model, fit in fits.items():
        part = fit.select("market_id", F.col("estimate").alias(f"coef_{model}"))
        wide = part if wide is None else wide.join(part, "market_id", "full")
    return wide


def media_fitted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market and day, fitted sales of the linear, binned and S-curve models."""
    days = usable_days(media_days(spark, data_dir))
    wide = _coefficients_wide(_fits(days))
    terms = design_terms()
    joined = days.join(wide, "market_id", "left")
    fitted = {m: linear_predictor(F.col(f"coef_{m}"), [terms[t] for t in MODELS[m]]) for m in MODELS}
    return joined.select(
        "market_id", "datetime_nl", "sales", "radio_grp",
        fitted["linear"].alias("fitted_linear"), fitted["binned"].alias("fitted_binned"),
        fitted["s_curve"].alias("fitted_s_curve"),
        (F.col("sales") - fitted["linear"]).alias("residual_linear"))


def media_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted R² and AIC of the three media models side by side, per market."""
    fits = _fits(usable_days(media_days(spark, data_dir)))
    parts = [fit.select("market_id", "n_obs", F.col("adj_r2").alias(f"adj_r2_{m}"), F.col("aic").alias(f"aic_{m}"))
             for m, fit in fits.items()]
    both = parts[0].join(parts[1].drop("n_obs"), "market_id").join(parts[2].drop("n_obs"), "market_id")
    best = (F.when((F.col("adj_r2_linear") >= F.col("adj_r2_binned")) & (F.col("adj_r2_linear") >= F.col("adj_r2_s_curve")),
                   F.lit("linear"))
            .when(F.col("adj_r2_binned") >= F.col("adj_r2_s_curve"), F.lit("binned"))
            .otherwise(F.lit("s_curve")))
    return both.select("market_id", "n_obs", "adj_r2_linear", "adj_r2_binned", "adj_r2_s_curve",
                       "aic_linear", "aic_binned", "aic_s_curve", best.alias("best_model"))


def residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skew, kurtosis, Jarque-Bera, Durbin-Watson and condition number of the linear model.

    The Durbin-Watson lag runs per market over its days, which the calendar
    bounds, so no window grows with the number of markets.
    """
    days = usable_days(media_days(spark, data_dir))
    fit = _fits(days)["linear"]
    terms = design_terms()
    resid = (days.join(fit.select("market_id", "estimate"), "market_id")
             .select("market_id", "datetime_nl", "sales", "radio_grp",
                     (F.col("sales") - linear_predictor(F.col("estimate"), [terms[t] for t in LINEAR_TERMS])).alias("e")))
    w = Window.partitionBy("market_id").orderBy("datetime_nl", "sales", "radio_grp")
    resid = resid.withColumn("_d", F.col("e") - F.lag("e").over(w))
    stats = resid.groupBy("market_id").agg(
        F.count(F.lit(1)).alias("n"), F.skewness("e").alias("skew"), (F.kurtosis("e") + 3.0).alias("kurtosis"),
        F.sum(F.col("_d") * F.col("_d")).alias("_dd"), F.sum(F.col("e") * F.col("e")).alias("_ee"))
    return (stats.join(fit.select("market_id", "condition_number"), "market_id")
            .select("market_id", "skew", "kurtosis",
                    (F.col("n") / 6.0 * (F.col("skew") ** 2 + (F.col("kurtosis") - 3.0) ** 2 / 4.0)).alias("jarque_bera"),
                    (F.col("_dd") / F.col("_ee")).alias("durbin_watson"), "condition_number"))


def s_curve_calibration(spark: SparkSession, data_dir: str,
                        ks=(0.75, 1.0, 1.25, 1.5, 1.75), x0s=(4.0, 4.5, 5.0, 5.5, 6.0)) -> DataFrame:
    """Grid search of S-curve steepness and midpoint per market.

    For each grid pair, sales are regressed on s = 1/(1+exp(-k(grp-x0))); the
    slope is the scale L.  All grid pairs are summed in one aggregation pass
    (three sums per pair), so the days are read once and never multiplied.
    """
    days = usable_days(media_days(spark, data_dir))
    grid = [(k, x0) for k in ks for x0 in x0s]
    y = F.col("sales")
    aggs = [F.count(F.lit(1)).cast("double").alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")]
    for i, (k, x0) in enumerate(grid):
        s = s_curve(F.col("radio_grp"), 1.0, k, x0)
        aggs += [F.sum(s).alias(f"s{i}"), F.sum(s * s).alias(f"ss{i}"), F.sum(s * y).alias(f"sy{i}")]
    sums = days.groupBy("market_id").agg(*aggs)
    rows = sums.select("market_id", "n", "sy", "syy", F.explode(F.array(*[
        F.struct(F.lit(k).alias("k"), F.lit(x0).alias("x0"), F.col(f"s{i}").alias("s"), F.col(f"ss{i}").alias("ss"),
                 F.col(f"sy{i}").alias("sxy")) for i, (k, x0) in enumerate(grid)])).alias("g"))
    sxx = F.col("n") * F.col("g.ss") - F.col("g.s") * F.col("g.s")
    sxy = F.col("n") * F.col("g.sxy") - F.col("g.s") * F.col("sy")
    syy = F.col("n") * F.col("syy") - F.col("sy") * F.col("sy")
    fitted = rows.select("market_id", F.col("g.k").alias("k"), F.col("g.x0").alias("x0"),
                         (sxy / sxx).alias("L"), ((F.col("sy") - sxy / sxx * F.col("g.s")) / F.col("n")).alias("intercept"),
                         (sxy * sxy / (sxx * syy)).alias("r2"),
                         (sxx > 1e-9 * F.col("n") * F.col("g.ss")).alias("_ok"), (syy > 0).alias("_oky"))
    fitted = fitted.where(F.col("_ok") & F.col("_oky"))
    best = fitted.groupBy("market_id").agg(F.max(F.struct("r2", (-F.col("k")).alias("nk"), (-F.col("x0")).alias("nx"),
                                                          "k", "x0", "L", "intercept")).alias("b"))
    return best.select("market_id", "b.k", "b.x0", "b.L", "b.intercept", "b.r2")


# ---- media day features ----

def weekday_features(spark: SparkSession, data_dir: str, baseline: str = "Wednesday") -> DataFrame:
    """Weekday name, number (Sunday 0) and indicators derived from the date."""
    days = read_table(spark, data_dir, "media_days").select("market_id", "datetime_nl").distinct()
    d = F.col("datetime_nl")
    return days.select("market_id", "datetime_nl", weekday_name(d).alias("weekday"),
                       weekday_number(d).alias("weekday_num"),
                       *[weekday_indicator(d, w, baseline).alias(f"seasonality_{w.lower()}") for w in WEEKDAYS])


def grp_interval_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    grp = F.col("radio_grp")
    bins = [interval_indicator(grp, lo, hi).alias(name) for name, lo, hi in GRP_BINS]
    out = media_days(spark, data_dir).select("market_id", "datetime_nl", "radio_grp", *bins)
    return out.withColumn("n_bins", sum((F.col(n) for n in BIN_NAMES), F.lit(0)).cast("int"))


def s_curve_transform(spark: SparkSession, data_dir: str, L: float = 10.0, k: float = 1.25,
                      x0: float = 5.0) -> DataFrame:
    grp = F.col("radio_grp")
    return media_days(spark, data_dir).select(
        "market_id", "datetime_nl", "radio_grp", s_curve(grp, L, k, x0).alias("s_curve"),
        s_curve(grp, L, k, x0, zero_at_zero=True).alias("s_curve_zero"))


def weekday_dummy_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of the stored weekday indicators, six rows per day."""
    days = media_days(spark, data_dir)
    return days.unpivot(["market_id", "datetime_nl", "sales", "radio_grp", "sales_unused", "day_of_the_week"],
                        STORED_DUMMIES, "variable", "value").select("market_id", "datetime_nl", "variable", "value")


# ---- ingest and plans ----

def split_media_days(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean days, quarantined days with a reason)."""
    rows = raw.distinct()
    n_per_day = F.count(F.lit(1)).over(Window.partitionBy("market_id", "datetime_nl"))
    reason = (F.when(F.col("_n") > 1, F.lit("conflicting rows for the day"))
              .when(F.col("sales").isNull(), F.lit("sales is null"))
              .when(F.col("radio_grp").isNull(), F.lit("radio_grp is null"))
              .when(F.col("radio_grp") < 0, F.lit("radio_grp is negative"))
              .when(F.col("day_of_the_week") != weekday_name(F.col("datetime_nl")),
                    F.lit("day_of_the_week disagrees with the date")))
    checked = rows.withColumn("_n", n_per_day).withColumn("reason", reason).drop("_n")
    clean = checked.where(F.col("reason").isNull()).select("market_id", "datetime_nl", "day_of_the_week", "sales",
                                                           "radio_grp")
    return clean, checked.where(F.col("reason").isNotNull())


def media_days_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_media_days(read_table(spark, data_dir, "media_days"))[0]


def run_media_days_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or scratch_path(spark, "media-days-ingest")
    clean, quarantine = split_media_days(read_table(spark, data_dir, "media_days"))
    clean.write.mode("overwrite").parquet(f"{out}/media_days")
    quarantine.write.mode("overwrite").parquet(f"{out}/media_days_quarantine")
    return spark.read.parquet(f"{out}/media_days")


def merge_plan_revisions(revisions: DataFrame, plan: DataFrame | None = None) -> DataFrame:
    """The plan table after ``revisions``: per (market, air date) the current row and every version seen.

    Current is the highest version, then the latest write, then the greater GRP.
    Both columns combine in any order, so revisions can arrive in any order or
    batch split, and a revision that is delivered again changes nothing.
    """
    slots = revisions.select("market_id", "air_date", F.struct("plan_version", "updated_at", "grp").alias("current"),
                             F.array("plan_version").alias("versions"))
    known = slots if plan is None else slots.unionByName(plan)
    return known.groupBy("market_id", "air_date").agg(
        F.max("current").alias("current"), F.array_distinct(F.flatten(F.collect_set("versions"))).alias("versions"))


def current_plan(plan: DataFrame) -> DataFrame:
    """The current row of every slot of a plan table, and how many versions it has had."""
    return plan.select("market_id", "air_date", "current.grp", "current.plan_version", "current.updated_at",
                       F.size("versions").cast("long").alias("n_versions"))


def radio_plan_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_plan(merge_plan_revisions(read_table(spark, data_dir, "radio_plan")))


def run_radio_plan_merge(spark: SparkSession, data_dir: str, plan_dir: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Merge the ``radio_plan`` revisions into the plan table at ``plan_dir`` and return its current rows.

    The merged table is written to ``out_dir``, a new folder, so a job that
    stops halfway leaves the earlier plan whole.  Without ``plan_dir`` the
    revisions start a new plan.
    """
    out = out_dir or scratch_path(spark, "radio-plan")
    plan = spark.read.parquet(plan_dir) if plan_dir else None
    merge_plan_revisions(read_table(spark, data_dir, "radio_plan"), plan).write.parquet(out)
    return current_plan(spark.read.parquet(out))


def media_calendar_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily calendar per market over its planned span, 0 GRP on unplanned days."""
    latest = radio_plan_latest(spark, data_dir)
    span = latest.groupBy("market_id").agg(F.min("air_date").alias("lo"), F.max("air_date").alias("hi"))
    calendar = span.select("market_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    plan = latest.select("market_id", F.col("air_date").alias("day"), "grp", F.lit(True).alias("_has"))
    return (calendar.join(plan, ["market_id", "day"], "left")
            .select("market_id", "day", F.coalesce(F.col("grp"), F.lit(0.0)).alias("planned_grp"),
                    F.coalesce(F.col("_has"), F.lit(False)).alias("has_plan")))


def plan_vs_actual_grp(spark: SparkSession, data_dir: str) -> DataFrame:
    overlay = media_calendar_overlay(spark, data_dir)
    actual = media_days(spark, data_dir).select("market_id", F.col("datetime_nl").alias("day"),
                                                F.col("radio_grp").alias("recorded_grp"))
    both = overlay.join(actual, ["market_id", "day"], "full")
    return both.select("market_id", "day", "planned_grp", "recorded_grp",
                       (F.col("recorded_grp") - F.col("planned_grp")).alias("diff"))


# ---- DuckDB statements of the same results, over views named after the tables ----

WEEKDAY_FEATURES_SQL = """
SELECT market_id, datetime_nl, dayname(datetime_nl) AS weekday, CAST(dayofweek(datetime_nl) AS INTEGER) AS weekday_num,
  CAST(dayname(datetime_nl) = 'Monday' AS INTEGER) AS seasonality_monday,
  CAST(dayname(datetime_nl) = 'Tuesday' AS INTEGER) AS seasonality_tuesday,
  0 AS seasonality_wednesday,
  CAST(dayname(datetime_nl) = 'Thursday' AS INTEGER) AS seasonality_thursday,
  CAST(dayname(datetime_nl) = 'Friday' AS INTEGER) AS seasonality_friday,
  CAST(dayname(datetime_nl) = 'Saturday' AS INTEGER) AS seasonality_saturday,
  CAST(dayname(datetime_nl) = 'Sunday' AS INTEGER) AS seasonality_sunday
FROM (SELECT DISTINCT market_id, datetime_nl FROM media_days)
"""

GRP_INTERVAL_DUMMIES_SQL = """
SELECT market_id, datetime_nl, radio_grp,
  CAST(radio_grp BETWEEN 0.1 AND 2.5 AS INTEGER) AS bin_0_1_2_5, CAST(radio_grp BETWEEN 2.5 AND 5 AS INTEGER) AS bin_2_5_5,
  CAST(radio_grp BETWEEN 5 AND 7.5 AS INTEGER) AS bin_5_7_5, CAST(radio_grp BETWEEN 7.5 AND 10 AS INTEGER) AS bin_7_5_10,
  CAST(radio_grp BETWEEN 0.1 AND 2.5 AS INTEGER) + CAST(radio_grp BETWEEN 2.5 AND 5 AS INTEGER)
  + CAST(radio_grp BETWEEN 5 AND 7.5 AS INTEGER) + CAST(radio_grp BETWEEN 7.5 AND 10 AS INTEGER) AS n_bins
FROM (SELECT DISTINCT * FROM media_days)
"""

S_CURVE_TRANSFORM_SQL = """
SELECT market_id, datetime_nl, radio_grp, 10.0 / (1 + exp(-1.25 * (radio_grp - 5))) AS s_curve,
  CASE WHEN radio_grp <= 0 THEN 0.0 ELSE 10.0 / (1 + exp(-1.25 * (radio_grp - 5))) END AS s_curve_zero
FROM (SELECT DISTINCT * FROM media_days)
"""

WEEKDAY_DUMMY_UNPIVOT_SQL = """
SELECT market_id, datetime_nl, variable, value FROM (
UNPIVOT (SELECT market_id, datetime_nl, seasonality_monday, seasonality_tuesday, seasonality_thursday,
                seasonality_friday, seasonality_saturday, seasonality_sunday,
                row_number() OVER () AS _r FROM (SELECT DISTINCT * FROM media_days))
ON seasonality_monday, seasonality_tuesday, seasonality_thursday, seasonality_friday, seasonality_saturday,
   seasonality_sunday INTO NAME variable VALUE value)
"""

MEDIA_DAYS_INGEST_SQL = """
WITH d AS (SELECT DISTINCT * FROM media_days),
c AS (SELECT *, count(*) OVER (PARTITION BY market_id, datetime_nl) AS n FROM d)
SELECT market_id, datetime_nl, day_of_the_week, sales, radio_grp FROM c
WHERE n = 1 AND sales IS NOT NULL AND radio_grp IS NOT NULL AND radio_grp >= 0
  AND day_of_the_week = dayname(datetime_nl)
"""

RADIO_PLAN_LATEST_SQL = """
SELECT market_id, air_date, arg_max(grp, (plan_version, updated_at, coalesce(grp, -1e308))) AS grp,
       max(plan_version) AS plan_version,
       arg_max(updated_at, (plan_version, updated_at)) AS updated_at,
       count(DISTINCT plan_version) AS n_versions
FROM radio_plan GROUP BY market_id, air_date
"""

MEDIA_CALENDAR_OVERLAY_SQL = """
WITH l AS (""" + RADIO_PLAN_LATEST_SQL + """),
s AS (SELECT market_id, min(air_date) lo, max(air_date) hi FROM l GROUP BY 1),
c AS (SELECT market_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM s)
SELECT c.market_id, c.day, coalesce(l.grp, 0.0) AS planned_grp, l.air_date IS NOT NULL AS has_plan
FROM c LEFT JOIN l ON c.market_id = l.market_id AND c.day = l.air_date
"""

PLAN_VS_ACTUAL_GRP_SQL = """
WITH o AS (""" + MEDIA_CALENDAR_OVERLAY_SQL + """),
a AS (SELECT market_id, datetime_nl AS day, radio_grp AS recorded_grp FROM (SELECT DISTINCT * FROM media_days))
SELECT coalesce(o.market_id, a.market_id) AS market_id, coalesce(o.day, a.day) AS day, o.planned_grp, a.recorded_grp,
       a.recorded_grp - o.planned_grp AS diff
FROM o FULL JOIN a ON o.market_id = a.market_id AND o.day = a.day
"""

S_CURVE_CALIBRATION_SQL = """
WITH d AS (SELECT * FROM (SELECT DISTINCT * FROM media_days) WHERE sales IS NOT NULL AND radio_grp IS NOT NULL),
g AS (SELECT k, x0 FROM (VALUES (0.75), (1.0), (1.25), (1.5), (1.75)) a(k), (VALUES (4.0), (4.5), (5.0), (5.5), (6.0)) b(x0)),
f AS (SELECT market_id, k, x0, regr_slope(sales, s) AS L, regr_intercept(sales, s) AS intercept, regr_r2(sales, s) AS r2,
             var_pop(s) AS vs
      FROM (SELECT d.market_id, d.sales, g.k, g.x0, 1.0 / (1 + exp(-g.k * (d.radio_grp - g.x0))) AS s FROM d, g)
      GROUP BY 1, 2, 3)
SELECT market_id, CAST(k AS DOUBLE) AS k, CAST(x0 AS DOUBLE) AS x0, L, intercept, r2 FROM (
  SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY r2 DESC, k, x0) AS rn FROM f WHERE vs > 0) WHERE rn = 1
"""
