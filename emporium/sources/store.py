"""Where warehouse tables live and how they are written.

A warehouse root holds one folder per layer and one Parquet table per name:
`<root>/<layer>/<table>`. A full refresh writes a new run; no table is rewritten in place.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from emporium.session import ensure_checkpoint_dir

WAREHOUSE_CONF = "spark.emporium.warehouse.dir"


def table_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def write_table(df: DataFrame, root: str, layer: str, name: str) -> int:
    """Write one table to a path that must not exist yet, and return its rows.

    Every job writes into a folder of its own run, so nothing is ever replaced or
    deleted; a second write to the same path fails instead. The count is read
    back from the committed files, whose Parquet footers hold the row counts."""
    path = table_path(root, layer, name)
    df.write.mode("errorifexists").parquet(path)
    return int(df.sparkSession.read.parquet(path).count())


def read_table(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, layer, name))


def keeper(root: str) -> Callable[[str, DataFrame], DataFrame]:
    """A function that stores an intermediate result under `root` by name and returns the stored copy."""
    def keep(name: str, df: DataFrame) -> DataFrame:
        path = table_path(root, "intermediate", name)
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
    return keep


def exists(spark: SparkSession, path: str) -> bool:
    """True when a readable Parquet table is stored at `path`."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def warehouse_root(spark: SparkSession) -> str:
    """The folder for warehouse runs: the session's `spark.emporium.warehouse.dir`,
    else a folder under the session's SQL warehouse directory.

    Spark's own default for that is a folder of the driver's machine, which only a
    local session can use. On a cluster the runs then go beside the checkpoints,
    whose folder all machines share."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    default = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    # relative to where the session was started; the program may have changed its folder since
    started_in = spark._jvm.java.lang.System.getProperty("user.dir")
    own_folder = default.removeprefix("file:") == os.path.join(started_in, "spark-warehouse")
    if own_folder and not re.match(r"local(\[|$)", spark.sparkContext.master):
        # the named folder, not the one of this application in it: later sessions find the runs there
        named = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        default = (named or ensure_checkpoint_dir(spark)).rstrip("/")
    return default + "/emporium"


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder, never used before, for one run of a job."""
    return f"{warehouse_root(spark)}/{purpose}/run-{uuid.uuid4().hex}"
