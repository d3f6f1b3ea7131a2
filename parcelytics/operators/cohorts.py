"""Cohort analyses: price per m² per sale quarter for building-age, size and price cohorts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelytics.functions.bands import band
from parcelytics.functions.lookups import (
    COHORT_AGE_TARGETS,
    COHORT_PRICE_CUTS,
    COHORT_PRICE_LABELS,
    COHORT_SIZE_CUTS,
    COHORT_SIZE_LABELS,
    CONDO,
)
from parcelytics.functions.stats import group_stats
from parcelytics.operators.filters import SaleFilter, valid_price

KEYS = ["transaction_year", "transaction_quarter", "cohort"]


def age_cohort(targets: Sequence[int] = COHORT_AGE_TARGETS) -> Column:
    """Smallest target within two years of the age at sale, labelled like ``10yr``."""
    age = F.col("transaction_year") - F.col("building_year")
    expr = None
    for t in sorted(targets):
        test = F.abs(age - F.lit(t)) <= 2
        expr = F.when(test, F.lit(f"{t}yr")) if expr is None else expr.when(test, F.lit(f"{t}yr"))
    return expr


def size_cohort() -> Column:
    """Floor-area cohort, upper edge included; above 9999 m² no cohort."""
    return band("area_m2", COHORT_SIZE_CUTS, COHORT_SIZE_LABELS, upper_inclusive=True)


def price_cohort() -> Column:
    """Total-price cohort in millions, upper edge included; above 9999 million no cohort."""
    return band("trade_price", [c * 1_000_000 for c in COHORT_PRICE_CUTS], COHORT_PRICE_LABELS, upper_inclusive=True)


def cohort_rows(
    sales: DataFrame,
    kind: str = "age",
    prefecture: str | None = "13",
    municipalities: Sequence[str] = ("13103",),
    types: Sequence[str] = (CONDO,),
    years: tuple[int, int] = (2005, 2025),
    targets: Sequence[int] = COHORT_AGE_TARGETS,
    more: SaleFilter | None = None,
    shown: Sequence[str] = (),
) -> DataFrame:
    """Selected sales labelled with their cohort; rows without a cohort or quarter dropped.

    ``more`` adds any other dashboard conditions, and ``shown`` keeps only the named cohorts.
    """
    cond = valid_price() & F.col("transaction_year").between(*years)
    if prefecture:
        cond = cond & (F.col("prefecture_code") == prefecture)
    if municipalities:
        cond = cond & F.col("municipality_code").isin(list(municipalities))
    if types:
        cond = cond & F.col("property_type_raw").isin(list(types))
    if more:
        cond = cond & more.condition()
    if kind == "age":
        cond, label = cond & F.col("building_year").isNotNull(), age_cohort(targets)
    elif kind == "size":
        label = size_cohort()
    elif kind == "price":
        label = price_cohort()
    else:
        raise ValueError(f"unknown cohort kind {kind!r}")
    return (
        sales.where(cond)
        .withColumn("cohort", label)
        .where(F.col("cohort").isNotNull() & F.col("transaction_quarter").isNotNull())
        .where(F.col("cohort").isin(list(shown)) if shown else F.lit(True))
    )


def cohort_stats(rows: DataFrame, min_count: int = 5) -> DataFrame:
    """Per sale quarter and cohort with enough sales: median, unrounded mean and count."""
    st = group_stats(rows, KEYS).where(F.col("n") >= min_count)
    return st.select(
        *KEYS,
        F.col("median").alias("median_price"),
        F.col("mean").alias("avg_price"),
        F.col("n").alias("count"),
    ).orderBy(*KEYS)


def cohort_volume(rows: DataFrame, low_volume: int = 50) -> DataFrame:
    """Sales per quarter and cohort before any size cut, with the cohort's total."""
    counts = rows.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy("cohort"))
    return (
        counts.withColumn("cohort_total", total.cast("long"))
        .withColumn("low_volume", F.col("cohort_total") < low_volume)
        .orderBy(*KEYS)
    )


def cohort_summary(stats: DataFrame) -> DataFrame:
    """Per cohort after the size cut: mean of medians and means, total sales, mean-median gap."""
    agg = stats.groupBy("cohort").agg(
        F.avg("median_price").alias("avg_median"),
        F.avg("avg_price").alias("avg_mean"),
        F.sum("count").cast("long").alias("total_n"),
    )
    gap = F.when(
        F.col("avg_median") != 0,
        F.bround((F.col("avg_mean") - F.col("avg_median")) / F.col("avg_median") * 100, 1),
    )
    return agg.withColumn("gap_pct", gap).orderBy("cohort")
