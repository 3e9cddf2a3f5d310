"""Raw CSV reading, table storage and audit columns."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from emporium.operators.audit import with_audit_columns
from emporium.plans.bronze import bronze_order_reviews
from emporium.sources.raw import read_raw_csv
from emporium.sources.store import exists, read_table, write_table


def test_review_csv_keeps_commas_quotes_and_line_breaks(spark):
    folder = tempfile.mkdtemp(prefix="emporium-csv-")
    path = os.path.join(folder, "reviews.csv")
    # a made-up review whose message holds a comma, a doubled quote and a line break
    with open(path, "w", encoding="utf-8") as f:
        f.write("review_id,order_id,review_score,review_comment_title,review_comment_message,"
                "review_creation_date,review_answer_timestamp\n")
        f.write('r1,o1,5,,"good, ""really""\nfast",2018-01-01 00:00:00,2018-01-02 10:00:00\n')
        f.write('r2,o2, 4 ,,,2018-01-03 00:00:00,2018-01-04 10:00:00\n')
    raw = read_raw_csv(spark, path, "order_reviews")
    rows = bronze_order_reviews(raw).orderBy("review_id").collect()
    assert len(rows) == 2
    assert rows[0].review_comment_message == 'good, "really"\nfast'
    assert rows[1].review_score == 4


def test_write_table_counts_rows_and_never_replaces(spark):
    root = tempfile.mkdtemp(prefix="emporium-store-")
    assert write_table(spark.range(12), root, "bronze", "t") == 12
    with pytest.raises(Exception):
        write_table(spark.range(3), root, "bronze", "t")
    assert read_table(spark, root, "bronze", "t").count() == 12
    assert exists(spark, f"{root}/bronze/t") and not exists(spark, f"{root}/bronze/none")


def test_audit_columns(spark):
    at = dt.datetime(2018, 1, 1, 12, 0)
    plain = with_audit_columns(spark.range(2), at).collect()
    assert {r.dwh_create_date for r in plain} == {at}
    versioned = with_audit_columns(spark.range(1), at, versioned=True).first()
    assert versioned.dwh_start_date == at and versioned.is_current is True


def test_written_rows_are_counted(spark, tmp_path):
    tables = {"some": spark.range(77).repartition(3), "none": spark.range(5).filter("id > 9"),
              "grouped": spark.range(90).groupBy((F.col("id") % 4).alias("k")).count()}
    counts = {name: write_table(df, str(tmp_path), "silver", name) for name, df in tables.items()}
    assert counts == {"some": 77, "none": 0, "grouped": 4}
    assert read_table(spark, str(tmp_path), "silver", "some").count() == 77
