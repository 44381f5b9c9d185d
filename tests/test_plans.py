"""Physical plans: pushed filters, no Cartesian products, no single-task exchanges, Python only where needed."""

import datetime as dt
import os

import pytest

from vitrine import jobs
from vitrine.plans import customers, facts, reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def fact(spark):
    s = jobs._staging(spark, base())
    return facts.transaction_fact(s.read("stg_transacoes"), s.read("d_contratos"), s.read("d_userid"))


def test_purchase_cutoff_reaches_the_scan(spark):
    plan = plan_of(fact(spark))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "stg_transacoes" in line][0]
    assert "PushedFilters: [IsNotNull(data), GreaterThanOrEqual(data,2017-01-01T00:00)" in scan
    assert "carregado_em" not in scan.split("ReadSchema")[1]


def test_survivor_selection_limits_before_the_shuffle(spark):
    plan = plan_of(fact(spark))
    assert "WindowGroupLimit" in plan and "Partial" in plan


PLANS = {
    "transaction_fact": lambda spark: fact(spark),
    "customer_dimension": lambda spark: customers.customer_dimension(
        jobs._staging(spark, base()).read("stg_clientes"), jobs._staging(spark, base()).read("d_userid"),
        jobs._staging(spark, base()).read("lexico_nomes"), dt.date(2027, 1, 1)),
    "spend_by_value_band": lambda spark: reports.spend_by_value_band(fact(spark)),
    "top_customers_by_spend": lambda spark: reports.top_customers_by_spend(fact(spark)),
    "wifi_visit_metrics": lambda spark: jobs.wifi_visit_metrics(spark, base()),
    "signup_cohort_retention": lambda spark: jobs.signup_cohort_retention(spark, base()),
    "cross_channel_customers": lambda spark: jobs.cross_channel_customers(spark, base()),
    "wifi_occupancy_15min": lambda spark: jobs.wifi_occupancy_15min(spark, base()),
}


@pytest.mark.parametrize("name", sorted(PLANS))
def test_plan_has_no_cartesian_single_partition_or_python(spark, name):
    plan = plan_of(PLANS[name](spark))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition", "ArrowEvalPython",
                "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert bad not in plan, (name, bad)
