"""Build small raw tables by hand and run them through the layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.plans.bronze import bronze_tables
from emporium.plans.gold import build_gold
from emporium.plans.silver import silver_tables
from emporium.sources.raw import RAW_COLUMNS, text_schema


def raw_table(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """A raw (all text) table from dicts; absent columns are NULL."""
    cols = RAW_COLUMNS[table]
    data = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, text_schema(cols))


def raw_tables(spark: SparkSession, **tables: list[dict]) -> dict[str, DataFrame]:
    """All nine raw tables; those not given are empty."""
    return {t: raw_table(spark, t, tables.get(t, [])) for t in RAW_COLUMNS}


def layers(spark: SparkSession, **tables: list[dict]):
    raw = raw_tables(spark, **tables)
    bronze = bronze_tables(raw)
    silver = silver_tables(bronze)
    return raw, bronze, silver, build_gold(silver)


def order(k: str, purchase: str = "2018-03-10 10:00:00", customer: str | None = None,
          status: str = "delivered", estimate: str = "2018-03-30 00:00:00", **extra) -> dict:
    row = {"order_id": k, "customer_id": customer or f"c{k}", "order_status": status,
           "order_purchase_timestamp": purchase, "order_estimated_delivery_date": estimate}
    row.update(extra)
    return row


def item(k: str, n: int, product: str, price: str = "10.00", freight: str = "1.00",
         seller: str = "s1") -> dict:
    return {"order_id": k, "order_item_id": str(n), "product_id": product, "seller_id": seller,
            "shipping_limit_date": "2018-03-12 00:00:00", "price": price, "freight_value": freight}


def product(pid: str, category: str | None = "cat", **measures) -> dict:
    row = {"product_id": pid, "product_category_name": category}
    row.update({k: v for k, v in measures.items()})
    return row


def customer(cid: str, person: str, city: str | None = "rio", state: str | None = "rj",
             zip_code: str | None = "01000") -> dict:
    return {"customer_id": cid, "customer_unique_id": person, "customer_zip_code_prefix": zip_code,
            "customer_city": city, "customer_state": state}
