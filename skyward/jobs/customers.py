"""Dominance among customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyward.operators.count import dominance_count
from skyward.sources.tables import read_table


def customer_value_dominance(spark: SparkSession, base: str) -> DataFrame:
    """How many customers of the same market segment are at least as recent, as frequent and as high in spend,
    and better on one. Prices are summed exactly after rounding to cents; customers without a segment form one."""
    price = F.col("o_totalprice").cast("double")
    usable = F.col("o_orderdate").isNotNull() & price.isNotNull() & ~F.isnan(price) & (F.abs(price) != float("inf"))
    spent = read_table(spark, base, "orders").where(usable).groupBy(F.col("o_custkey").alias("c_custkey")).agg(
        F.max("o_orderdate").alias("last_order"), F.count("*").alias("orders"),
        F.sum(F.round("o_totalprice", 2).cast("decimal(28,2)")).alias("spend"),
    )
    customers = read_table(spark, base, "customer").select("c_custkey", "c_mktsegment").join(spent, "c_custkey")
    return dominance_count(customers, ["last_order", "orders", "spend"], group_by=["c_mktsegment"])
