"""Full refresh: equal results on a rerun, an audit per table, restart after a failure,
and publication only of complete runs."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from emporium.plans import loads
from emporium.plans.loads import full_refresh, published_root, run_audit
from emporium.plans.warehouse import layer_location, stored_layer
from emporium.sources.store import write_table


@pytest.fixture()
def warehouse():
    return tempfile.mkdtemp(prefix="emporium-wh-")


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_two_runs_give_the_same_tables_and_keys(spark, small_dir, warehouse):
    run1, counts1 = full_refresh(spark, small_dir, warehouse)
    run2, counts2 = full_refresh(spark, small_dir, warehouse)
    assert rows_of(counts1) == rows_of(counts2)
    layers = {r.layer for r in counts1.collect()}
    assert layers == {"bronze", "silver", "gold"}
    for name in ["dim_customer", "fact_sales", "dim_geolocation"]:
        a = stored_layer(spark, f"{warehouse}/runs/{run1}", "gold")[name]
        b = stored_layer(spark, f"{warehouse}/runs/{run2}", "gold")[name]
        assert rows_of(a) == rows_of(b)
    assert published_root(spark, warehouse).endswith(run2)
    audit = run_audit(spark, warehouse, run1)
    assert audit.filter(F.col("status") != "ok").count() == 0
    assert audit.filter(F.col("seconds") < 0).count() == 0


def fail_when_writing(monkeypatch, layer, name, message):
    """Make the load stop at one table, as a full disk would."""
    def write(df, root, to_layer, to_name):
        if (to_layer, to_name) == (layer, name):
            raise OSError(message)
        return write_table(df, root, to_layer, to_name)
    monkeypatch.setattr(loads, "write_table", write)


def test_a_failed_run_is_audited_not_published_and_resumes(spark, small_dir, warehouse, monkeypatch):
    message = "forced failure " + "x" * 5000
    with monkeypatch.context() as patch, pytest.raises(OSError):
        fail_when_writing(patch, "silver", "customers", message)
        full_refresh(spark, small_dir, warehouse)
    assert published_root(spark, warehouse) is None
    r1 = loads.latest_run(spark, small_dir, warehouse)
    first = run_audit(spark, warehouse, r1).collect()
    failed = [r for r in first if r.status == "failed"]
    assert [(r.layer, r.table_name) for r in failed] == [("silver", "customers")]
    assert failed[0].error == message
    assert all(r.layer == "bronze" or r.table_name != "geolocation" for r in first)

    # A stop while the completion marker is written leaves an unfinished folder behind.
    os.makedirs(f"{warehouse}/runs/{r1}/_completed/silver/_temporary/0")
    resumed, counts = full_refresh(spark, small_dir, warehouse)
    assert resumed == r1 and published_root(spark, warehouse).endswith(r1)
    second = run_audit(spark, warehouse, r1).collect()
    rewritten = [r for r in second if r not in first]
    assert rewritten and not any(r.layer == "bronze" for r in rewritten)
    assert len({(r.layer, r.table_name) for r in second}) == len(second)
    assert all(r.status == "ok" for r in second)

    _, clean = full_refresh(spark, small_dir, tempfile.mkdtemp(prefix="emporium-wh-"))
    assert rows_of(counts) == rows_of(clean)
    assert stored_layer(spark, f"{warehouse}/runs/{r1}", "gold")["fact_sales"].count() > 0
    assert len(os.listdir(f"{warehouse}/runs/{r1}/attempts")) == 2


def test_files_that_change_never_count_as_loaded(spark, small_dir, warehouse, monkeypatch):
    raw_dir = shutil.copytree(small_dir, tempfile.mkdtemp(prefix="emporium-raw-") + "/export")
    orders = f"{raw_dir}/mp_orders.parquet"
    os.chmod(orders, 0o644)

    def deliver_again(df, root, layer, name):
        if (layer, name) == ("bronze", "customers"):
            os.utime(orders, (1, 1))
        return write_table(df, root, layer, name)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="changed"):
        patch.setattr(loads, "write_table", deliver_again)
        full_refresh(spark, raw_dir, warehouse, run_id="r1")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        fail_when_writing(patch, "silver", "products", "stop")
        full_refresh(spark, raw_dir, warehouse, run_id="r1")
    os.utime(orders, (2, 2))  # delivered again between the stop and the restart
    full_refresh(spark, raw_dir, warehouse, run_id="r1")
    assert len(os.listdir(f"{warehouse}/runs/r1/_completed/bronze")) > 0
    locations = {layer: layer_location(spark, f"{warehouse}/runs/r1", layer) for layer in loads.LAYERS}
    assert len(set(locations.values())) == 1


def test_a_csv_export_loads_like_its_parquet_copy(spark, small_dir, warehouse):
    """Write the raw tables as CSV files (quoted, with line breaks kept), load the
    warehouse from them and from the Parquet copies, and compare every question."""
    from emporium.plans import questions
    from emporium.sources.raw import EXPORT_NAMES, read_raw_tables

    csv_dir = tempfile.mkdtemp(prefix="emporium-csv-export-")
    for table, df in read_raw_tables(spark, small_dir).items():
        (df.coalesce(1).write.mode("overwrite").option("header", True).option("quote", '"')
         .option("escape", '"').option("quoteAll", True)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(f"{csv_dir}/{EXPORT_NAMES[table]}.csv"))
    run_csv, counts_csv = full_refresh(spark, csv_dir, warehouse, raw_format="csv")
    run_pq, counts_pq = full_refresh(spark, small_dir, warehouse)
    assert rows_of(counts_csv) == rows_of(counts_pq)
    gold_csv = stored_layer(spark, f"{warehouse}/runs/{run_csv}", "gold")
    gold_pq = stored_layer(spark, f"{warehouse}/runs/{run_pq}", "gold")
    for name, question in {**questions.QUESTIONS, **questions.DASHBOARD_MEASURES}.items():
        assert rows_of(question(gold_csv)) == rows_of(question(gold_pq)), name


def test_report_stores_every_answer_with_the_rows_of_its_question(spark, small_dir):
    from emporium.plans import jobs
    from emporium.plans import questions

    report = {r.question: r.rows for r in jobs.business_questions_report(spark, small_dir).collect()}
    names = {**questions.QUESTIONS, **questions.DASHBOARD_MEASURES}
    assert set(report) == set(names)
    for name in names:
        assert report[name] == getattr(jobs, name)(spark, small_dir).count(), name


def test_strict_mode_fails_the_load_on_a_repeated_key(spark, warehouse):
    """A made-up export whose order o1 arrives twice with different statuses."""
    from helpers import item, order, product, raw_tables

    from emporium.plans.quality import IntegrityError
    from emporium.sources.raw import EXPORT_NAMES

    raw_dir = tempfile.mkdtemp(prefix="emporium-raw-")
    tables = raw_tables(spark, orders=[order("o1"), order('"o1"', status="shipped")],
                        order_items=[item("o1", 1, "p1")], products=[product("p1")])
    for name, df in tables.items():
        df.write.parquet(f"{raw_dir}/{EXPORT_NAMES[name]}.parquet")
    with pytest.raises(IntegrityError):
        full_refresh(spark, raw_dir, warehouse, run_id="strict", strict=True)
    assert published_root(spark, warehouse) is None
    _, counts = full_refresh(spark, raw_dir, warehouse, run_id="lenient")
    assert {(r.layer, r.table_name): r.rows for r in counts.collect()}[("silver", "orders")] == 2
