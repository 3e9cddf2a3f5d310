"""Rules that rows must meet before they enter a table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Contract:
    """`required` maps the name of each value that must not be NULL to its column; `widths` maps text
    columns to the most characters they may have."""
    required: Mapping[str, str] = field(default_factory=dict)
    widths: Mapping[str, int] = field(default_factory=dict)


def broken_rules(contract: Contract) -> Column:
    """Sorted names of the values that break the contract; empty for a good row."""
    names = [F.when(F.col(c).isNull(), F.lit(name)) for name, c in contract.required.items()]
    names += [F.when(F.length(c) > width, F.lit(c)) for c, width in contract.widths.items()]
    return F.array_sort(F.array_compact(F.array(*names, F.lit(None).cast("string"))))


def check_contract(df: DataFrame, contract: Contract) -> tuple[DataFrame, DataFrame]:
    """The rows that meet the contract, and those that break it with their `reasons`."""
    tagged = df.withColumn("reasons", broken_rules(contract))
    return tagged.filter(F.size("reasons") == 0).drop("reasons"), tagged.filter(F.size("reasons") > 0)
