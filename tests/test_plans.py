"""Plan checks: no Python UDF, no Cartesian product, scans read only what they need,
and no single-partition window except over bounded inputs (months, range slices)."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from emporium.plans import questions as Q
from emporium.plans.loads import current_run
from emporium.plans.warehouse import stored_layer
from emporium.sources.store import warehouse_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")
ALL = {**Q.QUESTIONS, **Q.DASHBOARD_MEASURES, **Q.EXTRA_QUESTIONS,
       "approx_buyers_by_state": Q.approx_buyers_by_state}


@pytest.fixture(scope="module")
def gold(spark, small_dir):
    return stored_layer(spark, current_run(spark, small_dir, warehouse_root(spark)), "gold")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def top_level_lists(arguments: str) -> list[str]:
    parts, depth, start = [], 0, None
    for i, ch in enumerate(arguments):
        if ch == "[":
            if depth == 0:
                start = i
            depth += 1
        elif ch == "]":
            depth -= 1
            if depth == 0:
                parts.append(arguments[start:i + 1])
    return parts


def unpartitioned_windows(text: str) -> list[str]:
    found = []
    for match in re.finditer(r"\(\d+\) Window\n(?:Input[^\n]*\n)?Arguments: (.*)", text):
        lists = top_level_lists(match.group(1))
        if len(lists) < 3:
            found.append(match.group(1))
    return found


@pytest.mark.parametrize("name", sorted(ALL))
def test_question_plan_is_jvm_only_and_distributed(gold, name):
    text = plan_text(ALL[name](gold))
    assert not any(node in text for node in PYTHON_NODES), name
    assert "CartesianProduct" not in text, name
    for window in unpartitioned_windows(text):
        # windows over range slices see one row per slice; months are a few dozen
        over_slices = re.search(r"windowspecdefinition\(_slice#\d+ ASC", window) is not None
        bounded = over_slices or name == "revenue_growth_mom"
        assert bounded, f"{name}: single-partition window {window[:200]}"


def test_scans_are_pruned_to_the_needed_columns(gold):
    text = plan_text(Q.monthly_revenue(gold))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert "struct<order_purchase_time_key:int,price:decimal(10,2)>" in schemas
    assert all("customer_key" not in s for s in schemas)


def test_the_window_check_sees_single_partition_windows(gold):
    assert unpartitioned_windows(plan_text(Q.revenue_growth_mom(gold)))
    assert not unpartitioned_windows(plan_text(Q.revenue_mtd(gold)))
