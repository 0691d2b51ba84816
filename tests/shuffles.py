"""How much a plan moves between tasks."""

from __future__ import annotations


def exchanged_rows(df):
    """Rows that the written shuffles of ``df`` held, by Spark's own counts."""
    df.collect()
    found, plans = {}, [df._jdf.queryExecution().executedPlan()]
    while plans:
        plan = plans.pop()
        name = plan.getClass().getSimpleName()
        if name == "ShuffleExchangeExec":
            found[plan.id()] = plan.metrics().apply("shuffleRecordsWritten").value()
        if name == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
        elif name.endswith("QueryStageExec"):
            plans.append(plan.plan())
        else:
            plans += [plan.children().apply(i) for i in range(plan.children().size())]
    return sum(found.values())
