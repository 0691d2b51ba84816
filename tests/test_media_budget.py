"""The improved radio plan against every spread on a fine grid, and the reported sales against the written plan."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from bramble.plans import media, media_budget
from tests.oracle import duck


def response(x, k, x0):
    return 9.75 / (1 + np.exp(-k * (np.asarray(x, float) - x0)))


@pytest.mark.parametrize("k, x0", [(1.4, 5.0), (0.3, 5.0), (1.4, 0.5), (1.0, -1.0)])
def test_no_spread_on_a_grid_is_better(spark, k, x0):
    curve = {"L": 9.75, "k": k, "x0": x0}
    totals = [0.0, 0.6, 3.0, 6.6, 9.0, 10.2, 12.0, 15.0, 21.0, 48.0]
    plan = spark.createDataFrame([(m, d, t if d == 2 else 0.0) for m, t in enumerate(totals) for d in range(1, 5)], "market_id long, d int, grp double")
    plan = plan.select("market_id", F.date_add(F.lit("2024-01-01").cast("date"), F.col("d")).alias("air_date"), "grp")
    got = media_budget.improved_plan(plan, curve).toPandas()
    for market, total in enumerate(totals):
        new = got[got.market_id == market].new_grp.to_numpy()
        assert len(new) == 4 and (new >= 0).all() and abs(new.sum() - total) < 1e-9
        steps = 60
        grid = max(response(np.diff([0, *cuts, steps]) * total / steps, k, x0).sum()
                   for cuts in itertools.combinations_with_replacement(range(steps + 1), 3))
        best = response(new, k, x0).sum()
        assert grid - 1e-9 <= best <= grid * 1.01


def test_written_plan_and_report(spark, sf001, tmp_path):
    out = str(tmp_path / "plan")
    got = media_budget.run_plan_optimum(spark, sf001, out).toPandas().set_index("market_id")
    plan = spark.read.parquet(out).toPandas()
    latest = duck(sf001).execute(f"SELECT * FROM ({media.RADIO_PLAN_LATEST_SQL}) WHERE grp >= 0").df()
    effect = media.media_s_curve_model(spark, sf001).where("term = 's_curve'").toPandas().set_index("market_id").estimate
    assert set(got.index) == {m for m in latest.market_id if effect.get(m, 0) > 0} and len(got)
    for market, rows in plan.groupby("market_id"):
        r, now = got.loc[market], latest[latest.market_id == market]
        assert r.n_dates == len(now) == len(rows) and np.isclose(r.total_grp, now.grp.sum())
        assert np.isclose(rows.new_grp.sum(), r.total_grp)
        assert np.isclose(r.planned_extra_sales, effect[market] * response(now.grp, 1.4, 5).sum())
        assert np.isclose(r.best_extra_sales, effect[market] * response(rows.new_grp, 1.4, 5).sum())
        assert r.best_extra_sales >= r.planned_extra_sales


def test_odd_rows(spark, odd):
    assert media_budget.run_plan_optimum(spark, odd).where("best_extra_sales < planned_extra_sales or total_grp is null").count() == 0
