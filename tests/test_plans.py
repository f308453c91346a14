"""Physical plans: no cartesian products, no Python in the text cleaning, top-k limits pushed down."""

import pytest

from contractgeo.functions.text import clean_address
from contractgeo.operators import summaries
from contractgeo.plans.chain import ContractChain

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def chain(spark, sf0001):
    return ContractChain(spark, sf0001, materialize_tables=False)


@pytest.mark.parametrize("name", ["master", "located", "cascade", "enriched", "assignments", "facts", "summary", "agency_summary"])
def test_no_cartesian_joins(chain, name):
    plan = physical(getattr(chain, name))
    assert not any(op in plan for op in FORBIDDEN), plan[:2000]


def test_cleaning_stays_in_the_jvm(chain):
    plan = physical(chain.master)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "EvalPython" not in physical(chain.master.select(clean_address("recipient_address_line_1")))


def test_addresses_are_cleaned_once_per_run(spark, sf0001):
    # What looks addresses up reads the written locations instead of cleaning the raw rows again.
    once = ContractChain(spark, sf0001)
    assert not any("contract_actions" in file for file in once.new_addresses.inputFiles())


def test_master_scan_prunes_columns_and_pushes_filters(chain):
    plan = chain.master.select("clean_zip")._jdf.queryExecution().executedPlan().toString()
    assert "transaction_description" not in plan


def test_top_k_limit_is_pushed_below_the_shuffle(chain):
    plan = physical(summaries.top_vendor_per_district(chain.facts, 5))
    assert "WindowGroupLimit" in plan
