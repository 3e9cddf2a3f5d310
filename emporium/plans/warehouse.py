"""The layers of the warehouse as lazy plans, from raw tables or stored tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from emporium.plans.bronze import bronze_tables
from emporium.plans.gold import GOLD_TABLES, GoldModel, build_gold
from emporium.plans.silver import silver_tables
from emporium.sources.raw import RAW_COLUMNS, read_raw_tables
from emporium.sources.store import exists, read_table, table_path

BRONZE_TABLES = list(RAW_COLUMNS) + ["order_reviews_raw"]
SILVER_TABLES = ["products", "orders", "order_items", "product_category_name_translation",
                 "sellers", "order_payments", "customers", "geolocation", "order_reviews"]


@dataclass
class Layers:
    raw: dict[str, DataFrame]
    bronze: dict[str, DataFrame]
    silver: dict[str, DataFrame]
    gold: GoldModel


def layers_from_raw(spark: SparkSession, raw_dir: str) -> Layers:
    """Every layer planned straight from the raw export; nothing runs until an action."""
    raw = read_raw_tables(spark, raw_dir)
    bronze = bronze_tables(raw)
    silver = silver_tables(bronze)
    return Layers(raw, bronze, silver, build_gold(silver))


MARKER_SCHEMA = ("layer string, table_name string, rows bigint, location string, fingerprint string, "
                 "completed_at timestamp_ntz")

# Where a completed layer lives, as far as this process knows.
_LOCATIONS: dict[tuple[str, str], str] = {}


def mark_complete(spark: SparkSession, root: str, layer: str, counts: dict[str, int], location: str,
                  fingerprint: str) -> None:
    """Record that a layer of a run is complete: its tables' rows, its folder and the raw files behind it.

    The marker is one file, so a stop while it is written leaves none, and the next attempt adds its own."""
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    rows = [(layer, name, int(n), location, fingerprint, now) for name, n in counts.items()]
    (spark.createDataFrame(rows, MARKER_SCHEMA).coalesce(1)
     .write.mode("append").parquet(table_path(root, "_completed", layer)))
    _LOCATIONS[(root, layer)] = location


def completed_tables(spark: SparkSession, root: str, layer: str, fingerprint: str | None = None) -> list:
    """The latest marker's rows of a layer, one per table (none if the layer is not complete), built from
    the raw files that `fingerprint` names, if given."""
    path = table_path(root, "_completed", layer)
    if not exists(spark, path):
        return []
    rows = spark.read.schema(MARKER_SCHEMA).parquet(path).collect()
    rows = [r for r in rows if fingerprint in (None, r["fingerprint"])]
    latest = max(((r["completed_at"], r["location"]) for r in rows), default=None)
    return [r for r in rows if (r["completed_at"], r["location"]) == latest]


def layer_location(spark: SparkSession, root: str, layer: str) -> str:
    """The folder holding a layer's tables: the one its completion marker names, or
    `root` itself for a run written without markers."""
    if (root, layer) in _LOCATIONS:
        return _LOCATIONS[(root, layer)]
    if rows := completed_tables(spark, root, layer):
        _LOCATIONS[(root, layer)] = rows[0]["location"]
        return rows[0]["location"]
    return root


def stored_layer(spark: SparkSession, root: str, layer: str) -> dict[str, DataFrame]:
    """The tables of one stored layer of a warehouse run."""
    names = {"bronze": BRONZE_TABLES, "silver": SILVER_TABLES, "gold": GOLD_TABLES}[layer]
    location = layer_location(spark, root, layer)
    return {n: read_table(spark, location, layer, n) for n in names}


def stored_table(spark: SparkSession, root: str, layer: str, name: str,
                 folder: str | None = None) -> DataFrame:
    """One stored table of a run's layer; `folder="quality"` reads a report written
    with that layer (key reports, rejects)."""
    return read_table(spark, layer_location(spark, root, layer), folder or layer, name)
