"""Loading the warehouse: bronze, silver and gold as full refreshes, with an audit.

Every table is written once, into a folder of its own run that did not exist
before, so a rerun or a restart can never load a table twice into one result
and never replaces what another run wrote. A full refresh writes its run to a
fresh folder, resumes after the last layer it completed, and is published to
readers only when all three layers have succeeded.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.plans.bronze import bronze_tables
from emporium.plans.gold import LOAD_ORDER, build_gold
from emporium.plans.quality import check_foreign_keys, check_primary_keys
from emporium.plans.silver import silver_tables
from emporium.plans.warehouse import SILVER_TABLES, completed_tables, mark_complete, stored_layer
from emporium.sources.raw import EXPORT_NAMES, read_raw_tables
from emporium.sources.store import exists, keeper, read_table, write_table

LAYERS = ["bronze", "silver", "gold"]
AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("seconds", T.DoubleType()), T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()), T.StructField("recorded_at", T.TimestampNTZType()),
])
# Raise this when the rules of a layer change: loads made by earlier rules are then not current any more.
RULES_VERSION = 3
STARTED_SCHEMA = "run_id string, started_at timestamp_ntz, fingerprint string"
COUNTS_SCHEMA = "layer string, table_name string, rows bigint"
PUBLISHED_SCHEMA = ("run_id string, root string, published_at timestamp_ntz, raw_dir string, "
                    "fingerprint string")


@dataclass
class LoadAudit:
    """Rows written and seconds spent per table of one run; a failure is recorded
    with its message, and the run stops there."""
    run_id: str
    entries: list[tuple] = field(default_factory=list)

    def write(self, df: DataFrame, root: str, layer: str, name: str) -> int:
        start = time.monotonic()
        try:
            rows = write_table(df, root, layer, name)
        except Exception as exc:
            self._add(layer, name, None, time.monotonic() - start, "failed", str(exc))
            raise
        self._add(layer, name, rows, time.monotonic() - start, "ok", None)
        return rows

    def _add(self, layer, name, rows, seconds, status, error) -> None:
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        self.entries.append((self.run_id, layer, name, rows, max(seconds, 0.0), status, error, now))

    def to_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.entries, AUDIT_SCHEMA)

    def append_to(self, spark: SparkSession, path: str) -> None:
        """Append this run's rows to the stored audit table, keeping earlier runs."""
        if self.entries:
            self.to_df(spark).coalesce(1).write.mode("append").parquet(path)


def load_bronze(spark: SparkSession, raw: dict[str, DataFrame], root: str,
                audit: LoadAudit) -> dict[str, int]:
    """Write the nine typed bronze tables and the unchanged raw reviews."""
    return {name: audit.write(df, root, "bronze", name) for name, df in bronze_tables(raw).items()}


def load_silver(spark: SparkSession, bronze: dict[str, DataFrame], root: str,
                audit: LoadAudit, strict: bool = False) -> dict[str, int]:
    """Write the nine silver tables, then the report of NULL or repeated silver keys."""
    silver = silver_tables(bronze)
    counts = {name: audit.write(silver[name], root, "silver", name) for name in SILVER_TABLES}
    stored = stored_layer(spark, root, "silver")
    audit.write(check_primary_keys(silver=stored), root, "quality", "silver_primary_keys")
    if strict:
        check_primary_keys(silver=stored, strict=True)
    return counts


# The column that readers limit a table by. Files sorted by it let a scan skip the pages outside the limits.
SCANNED_BY = {"fact_sales": "order_purchase_time_key"}


def load_gold(spark: SparkSession, silver: dict[str, DataFrame], root: str,
              audit: LoadAudit, strict: bool = False) -> dict[str, int]:
    """Write the ten gold tables with every repair applied, the rejects, and the
    primary and foreign key reports."""
    model = build_gold(silver, keep=keeper(root))
    counts = {}
    for name in LOAD_ORDER:
        table = model.tables[name]
        if name in SCANNED_BY:
            table = table.sortWithinPartitions(SCANNED_BY[name])
        counts[name] = audit.write(table, root, "gold", name)
        model.pin(name, read_table(spark, root, "gold", name))
    audit.write(model.rejects, root, "quality", "gold_rejects")
    stored = stored_layer(spark, root, "gold")
    audit.write(check_primary_keys(gold=stored), root, "quality", "gold_primary_keys")
    audit.write(check_foreign_keys(stored), root, "quality", "gold_foreign_keys")
    if strict:
        check_primary_keys(gold=stored, strict=True)
        check_foreign_keys(stored, strict=True)
    return counts


def published_log(warehouse: str) -> str:
    return f"{warehouse.rstrip('/')}/published"


def audit_log(warehouse: str) -> str:
    return f"{warehouse.rstrip('/')}/audit"


def started_log(warehouse: str) -> str:
    return f"{warehouse.rstrip('/')}/started"


def source_fingerprint(spark: SparkSession, raw_dir: str) -> str:
    """A digest of the raw export files (paths, sizes and modification times) and of
    the rules' version. File metadata is listed by Spark without reading contents,
    and combined into one value by an aggregate, however many files there are."""
    names = "|".join(EXPORT_NAMES.values())
    # matches '<name>.parquet' and '<name>.csv', whether a file or a folder of parts
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(raw_dir).select("path", "modificationTime", "length")
             .filter(F.col("path").rlike(f"/({names})[^/]*(/|$)")))
    row = files.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64("path", "modificationTime", "length") % (1 << 40)).alias("h")
                    ).first()
    return f"{RULES_VERSION}-{row['n']}-{row['h']}"


# Published runs never change, so a run found for a fingerprint stays valid as long as
# the warehouse folder is kept; the fingerprint itself is recomputed on every call.
_CURRENT: dict[tuple[str, str], str] = {}


def current_run(spark: SparkSession, raw_dir: str, warehouse: str) -> str:
    """The folder of a published run built from exactly these raw files by this code;
    a full refresh is run and published first when there is none."""
    fingerprint = source_fingerprint(spark, raw_dir)
    log = published_log(warehouse)
    if exists(spark, log):
        known = _CURRENT.get((warehouse, fingerprint))
        if known:
            return known
        match = (spark.read.schema(PUBLISHED_SCHEMA).parquet(log)
                 .filter(F.col("fingerprint") == fingerprint)
                 .orderBy(F.desc("published_at"), F.desc("run_id")).limit(1).collect())
        if match:
            _CURRENT[(warehouse, fingerprint)] = match[0]["root"]
            return match[0]["root"]
    run_id, _ = full_refresh(spark, raw_dir, warehouse)
    return f"{warehouse.rstrip('/')}/runs/{run_id}"


def unfinished_run(spark: SparkSession, warehouse: str, fingerprint: str) -> str | None:
    """The latest run over these raw files that was started and never published."""
    if not exists(spark, started_log(warehouse)):
        return None
    runs = spark.read.schema(STARTED_SCHEMA).parquet(started_log(warehouse)).filter(
        F.col("fingerprint") == fingerprint)
    if exists(spark, published_log(warehouse)):
        done = spark.read.schema(PUBLISHED_SCHEMA).parquet(published_log(warehouse))
        runs = runs.join(done, "run_id", "left_anti")
    latest = runs.orderBy(F.desc("started_at"), F.desc("run_id")).first()
    return latest["run_id"] if latest else None


def full_refresh(spark: SparkSession, raw_dir: str, warehouse: str, run_id: str | None = None,
                 strict: bool = False, raw_format: str = "parquet") -> tuple[str, DataFrame]:
    """Run raw to bronze to silver to gold as one full refresh.

    The run lives in `<warehouse>/runs/<run_id>`; each call writes its layers into
    a fresh attempt folder there, so a restart never replaces or deletes what an
    earlier attempt wrote. After each layer, its table counts and folder are
    stored as a completion marker. Without a `run_id`, the latest unfinished run over
    the same raw files is resumed after its last completed layer, or a new run starts.

    The raw files are fingerprinted before they are read. Layers built from other
    files are built again, and files that change while bronze is read fail the load.
    Only when all layers succeed is the run appended to `<warehouse>/published`, so
    readers (see `published_root`) see the previous or the new complete run,
    never a mix. Every table written appends an audit row.

    `raw_format` is "parquet" (copies of the export) or "csv" (the export files).

    Returns the run id and one row per written table: layer, table_name, rows.
    """
    fingerprint = source_fingerprint(spark, raw_dir)
    started = datetime.now(timezone.utc).replace(tzinfo=None)
    run_id = (run_id or unfinished_run(spark, warehouse, fingerprint)
              or started.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8])
    root = f"{warehouse.rstrip('/')}/runs/{run_id}"
    attempt = f"{root}/attempts/{uuid.uuid4().hex[:12]}"
    (spark.createDataFrame([(run_id, started, fingerprint)], STARTED_SCHEMA).coalesce(1)
     .write.mode("append").parquet(started_log(warehouse)))
    audit = LoadAudit(run_id)
    try:
        for layer in LAYERS:
            if completed_tables(spark, root, layer, fingerprint):
                continue
            if layer == "bronze":
                counts = load_bronze(spark, read_raw_tables(spark, raw_dir, fmt=raw_format), attempt, audit)
                if source_fingerprint(spark, raw_dir) != fingerprint:
                    raise RuntimeError(f"files in {raw_dir} changed while they were loaded; load them again")
            elif layer == "silver":
                counts = load_silver(spark, stored_layer(spark, root, "bronze"), attempt, audit, strict)
            else:
                counts = load_gold(spark, stored_layer(spark, root, "silver"), attempt, audit, strict)
            mark_complete(spark, root, layer, counts, attempt, fingerprint)
    finally:
        audit.append_to(spark, audit_log(warehouse))
    published = spark.createDataFrame(
        [(run_id, root, datetime.now(timezone.utc).replace(tzinfo=None), raw_dir, fingerprint)],
        PUBLISHED_SCHEMA)
    published.coalesce(1).write.mode("append").parquet(published_log(warehouse))
    rows = [(r["layer"], r["table_name"], r["rows"]) for layer in LAYERS
            for r in completed_tables(spark, root, layer, fingerprint)]
    return run_id, spark.createDataFrame(rows, COUNTS_SCHEMA)


def published_root(spark: SparkSession, warehouse: str) -> str | None:
    """The folder of the latest published run, or None before the first."""
    log = published_log(warehouse)
    if not exists(spark, log):
        return None
    latest = (spark.read.schema(PUBLISHED_SCHEMA).parquet(log)
              .orderBy(F.desc("published_at"), F.desc("run_id")).limit(1))
    rows = latest.collect()
    return rows[0]["root"] if rows else None


def latest_run(spark: SparkSession, raw_dir: str, warehouse: str) -> str | None:
    """The id of the latest run started over these raw files, published or not."""
    if not exists(spark, started_log(warehouse)):
        return None
    runs = spark.read.schema(STARTED_SCHEMA).parquet(started_log(warehouse))
    latest = (runs.filter(F.col("fingerprint") == source_fingerprint(spark, raw_dir))
                  .orderBy(F.desc("started_at"), F.desc("run_id")).first())
    return latest["run_id"] if latest else None


def run_audit(spark: SparkSession, warehouse: str, run_id: str) -> DataFrame:
    """The stored audit of one run: for each table, the last time that it was written or failed."""
    last = F.max_by(F.struct("rows", "seconds", "status", "error"), "recorded_at").alias("last")
    return (spark.read.schema(AUDIT_SCHEMA).parquet(audit_log(warehouse)).filter(F.col("run_id") == run_id)
            .groupBy("layer", "table_name").agg(last).select("layer", "table_name", "last.*"))
