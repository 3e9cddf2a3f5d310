"""Surrogate keys that are given once and kept for good."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.operators.keys import with_surrogate_key

REGISTER = "member string, copy int, key long, created_at timestamp_ntz"


class KeyRegister:
    """The key and the first load of every member that any load has seen, one growing table per kind of key.

    It is called like `with_surrogate_key`, by one column of text: known members get the key that they have, new
    ones get keys greater than all given before and are added at once. Members that an export no longer
    holds stay, and get their key back if they return. A load that stops after adding members does no harm:
    the next one finds them known. One load at a time may add members.

    Rows that share a member are numbered in the order of their other columns, so each has a key of its own."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, f"{root.rstrip('/')}/keys"
        self.now = datetime.now(timezone.utc).replace(tzinfo=None)

    def read(self, name: str) -> DataFrame:
        # an empty append creates the folder, so that the first load finds a table to read
        self.spark.createDataFrame([], REGISTER).write.mode("ignore").parquet(f"{self.root}/{name}")
        return self.spark.read.schema(REGISTER).parquet(f"{self.root}/{name}")

    def __call__(self, members: DataFrame, name: str, order_by: Sequence[str]) -> DataFrame:
        (member,) = order_by
        others = [F.col(c).asc_nulls_first() for c in members.columns if c != member]
        same = Window.partitionBy(member).orderBy(*others or [F.lit(0)])
        numbered = members.withColumn("copy", F.row_number().over(same)).withColumnRenamed(member, "member")
        known = self.read(name)
        greatest = known.agg(F.max("key")).first()[0] or 0
        new = numbered.select("member", "copy").join(known, ["member", "copy"], "left_anti")
        (with_surrogate_key(new, "key", ["member"], offset=greatest).withColumn("created_at", F.lit(self.now))
         .select("member", "copy", "key", "created_at").write.mode("append").parquet(f"{self.root}/{name}"))
        keys = self.read(name).select("member", "copy", F.col("key").alias(name))
        return (numbered.join(keys, ["member", "copy"]).withColumnRenamed("member", member)
                .select(name, *members.columns))
