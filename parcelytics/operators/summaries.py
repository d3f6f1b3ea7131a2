"""Stored summary tables: pre-aggregated trends, ward statistics, filter choices, year ranges.

Medians do not roll up, so each summary is only valid at its own grain. The trend summary is
written partitioned by sale year with dynamic partition overwrite, so a refresh replaces only
the years it covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelytics.functions.stats import group_stats, round_half_away, round_half_even
from parcelytics.operators.facets import list_prefectures
from parcelytics.operators.filters import valid_price

TREND_KEYS = ["prefecture_code", "municipality_code", "property_type_raw", "transaction_year", "transaction_quarter"]
WARD_KEYS = ["municipality_code", "prefecture_code", "property_type_raw", "transaction_year"]


def summary_price_trends(sales: DataFrame) -> DataFrame:
    """Per place, type label and sale quarter: count, mean and median price per m², mean price."""
    st = group_stats(sales.where(valid_price()), TREND_KEYS, extra_means={"avg_price": "trade_price"})
    return st.select(
        *TREND_KEYS,
        F.col("n").alias("transaction_count"),
        round_half_away("mean").alias("avg_price_m2"),
        round_half_even("median").alias("median_price_m2"),
        round_half_away("avg_price").alias("avg_price"),
    )


def summary_ward_stats(sales: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Per known municipality, sale prefecture, type label and year: name, count, mean, median."""
    known = F.broadcast(municipalities.select(F.col("code").alias("municipality_code"), F.col("name_en").alias("ward")))
    sel = sales.where(valid_price()).join(known.select("municipality_code"), "municipality_code", "left_semi")
    st = group_stats(sel, WARD_KEYS)
    return st.join(known, "municipality_code", "inner").select(
        *WARD_KEYS,
        "ward",
        F.col("n").alias("transactions"),
        round_half_away("mean").alias("avg_price_m2"),
        round_half_even("median").alias("median_price_m2"),
    )


def summary_filter_options(sales: DataFrame, prefectures: DataFrame) -> DataFrame:
    """(filter_type, code, name) for used prefectures, type labels, structures, floor plans.

    Unlike the menu lists, an empty type label is kept.
    """
    prefs = list_prefectures(prefectures, sales).select(
        F.lit("prefecture").alias("filter_type"), "code", F.col("name_en").alias("name")
    )
    pairs = F.array(
        F.struct(F.lit("property_type").alias("filter_type"), F.col("property_type_raw").alias("name")),
        F.struct(F.lit("structure").alias("filter_type"), F.col("structure").alias("name")),
        F.struct(F.lit("floor_plan").alias("filter_type"), F.col("floor_plan").alias("name")),
    )
    values = (
        sales.select(F.inline(pairs))
        .where(
            F.col("name").isNotNull()
            & ((F.col("filter_type") == "property_type") | (F.col("name") != ""))
        )
        .distinct()
        .select("filter_type", F.lit(None).cast("string").alias("code"), "name")
    )
    return prefs.unionByName(values)


def summary_year_ranges(sales: DataFrame) -> DataFrame:
    """One row: sale-year and build-year ranges (build years after 1900)."""
    later = F.when(F.col("building_year") > 1900, F.col("building_year"))
    return sales.agg(
        F.min("transaction_year").alias("min_transaction_year"),
        F.max("transaction_year").alias("max_transaction_year"),
        F.min(later).alias("min_building_year"),
        F.max(later).alias("max_building_year"),
    )
