"""Jobs on a cluster whose session names a shared checkpoint folder but no warehouse folder."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest

from conftest import assert_same_rows
from emporium.plans import jobs, loads
from emporium.sources.store import WAREHOUSE_CONF, warehouse_root

STORING_JOBS = [
    "approx_buyers_by_state",
    "average_ticket",
    "bronze_category_names",
    "bronze_customers",
    "bronze_order_reviews",
    "bronze_orders",
    "bronze_geolocation",
    "bronze_sellers",
    "bronze_products",
    "bronze_order_payments",
    "bronze_order_items",
    "business_questions_report",
    "check_foreign_keys",
    "cancellations_by_payment",
    "check_primary_keys",
    "city_pareto",
    "complaint_words",
    "city_spellings",
    "customer_address_history",
    "customer_cohorts",
    "customers_by_state",
    "customer_rfm_scores",
    "customer_loyalty",
    "dead_inventory",
]


class ClusterSession:
    """The test session, with the settings that a cluster's session would show."""

    def __init__(self, session, checkpoints: str, **settings: str):
        shown = {WAREHOUSE_CONF: None, "spark.sql.warehouse.dir": f"file:{os.path.abspath('spark-warehouse')}",
                 **settings}
        self._session = session
        self.conf = SimpleNamespace(
            get=lambda key, *default: shown[key] if key in shown else session.conf.get(key, *default))
        self.sparkContext = SimpleNamespace(
            master="spark://cluster:7077", getConf=lambda: {"spark.checkpoint.dir": checkpoints},
            getCheckpointDir=lambda: f"{checkpoints}/application")

    def __getattr__(self, name):
        return getattr(self._session, name)


@pytest.fixture(scope="module")
def cluster(spark, tmp_path_factory):
    return ClusterSession(spark, str(tmp_path_factory.mktemp("shared")))


def test_runs_are_stored_beside_the_checkpoints_unless_a_folder_is_named(spark):
    assert warehouse_root(ClusterSession(spark, "hdfs://store/kept/")) == "hdfs://store/kept/emporium"
    named = ClusterSession(spark, "hdfs://store/kept", **{"spark.sql.warehouse.dir": "hdfs://store/tables"})
    assert warehouse_root(named) == "hdfs://store/tables/emporium"


def test_runs_stay_beside_the_checkpoints_when_the_program_changes_its_folder(spark, tmp_path, monkeypatch):
    cluster = ClusterSession(spark, "hdfs://store/kept")
    monkeypatch.chdir(tmp_path)
    assert warehouse_root(cluster) == "hdfs://store/kept/emporium"


@pytest.mark.parametrize("name", STORING_JOBS)
def test_job_runs_without_a_named_warehouse_folder(spark, cluster, small_dir, name):
    stored = getattr(jobs, name)(cluster, small_dir)
    usual = getattr(jobs, name)(spark, small_dir)
    assert stored.columns == usual.columns
    assert_same_rows(stored.collect(), usual.collect(), name)
    assert os.listdir(warehouse_root(cluster))


def test_a_load_whose_folder_was_cleared_is_run_again(spark, small_dir, tmp_path, monkeypatch):
    warehouse = str(tmp_path / "cleared")
    monkeypatch.setitem(loads._CURRENT, (warehouse, loads.source_fingerprint(spark, small_dir)), "gone")
    monkeypatch.setattr(loads, "full_refresh", lambda spark, raw_dir, warehouse: ("again", None))
    assert loads.current_run(spark, small_dir, warehouse) == f"{warehouse}/runs/again"
