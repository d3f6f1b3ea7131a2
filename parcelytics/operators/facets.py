"""Filter menu choices: places, districts, stations, attribute values and year ranges.

Each "that has sales" test is a semi join against the distinct codes of the sales, which
Spark computes with a map-side partial aggregate, so only a handful of codes are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelytics.operators.market import display_name


def _non_empty(col: str):
    return F.col(col).isNotNull() & (F.col(col) != "")


def list_prefectures(prefectures: DataFrame, sales: DataFrame) -> DataFrame:
    """Prefectures with at least one stored sale, by code."""
    used = sales.select(F.col("prefecture_code").alias("code")).distinct()
    return prefectures.join(used, "code", "left_semi").select("code", "name_en").orderBy("code")


def list_municipalities(municipalities: DataFrame, sales: DataFrame, prefecture: str = "13") -> DataFrame:
    """A prefecture's municipalities that have stored sales, with a display name."""
    used = sales.where(F.col("municipality_code").isNotNull()).select(
        F.col("municipality_code").alias("code")
    ).distinct()
    return (
        municipalities.where(F.col("prefecture_code") == prefecture)
        .join(used, "code", "left_semi")
        .select("code", display_name().alias("name"))
        .orderBy("name", "code")
    )


def list_districts(sales: DataFrame, municipalities: Sequence[str] = ("13103", "13104")) -> DataFrame:
    """Distinct non-empty district names of the chosen municipalities (none chosen: no rows)."""
    if not municipalities:
        return sales.where(F.lit(False)).select("district_name")
    return (
        sales.where(F.col("municipality_code").isin(list(municipalities)) & _non_empty("district_name"))
        .select("district_name")
        .distinct()
        .orderBy("district_name")
    )


def list_unassigned_districts(sales: DataFrame, prefecture: str = "01", limit: int = 500) -> DataFrame:
    """The first ``limit`` district names, in code-point order, of sales without a municipality code."""
    return (
        sales.where(
            (F.col("prefecture_code") == prefecture)
            & F.col("municipality_code").isNull()
            & _non_empty("district_name")
        )
        .select("district_name")
        .distinct()
        .orderBy("district_name")
        .limit(limit)
    )


def search_districts(sales: DataFrame, prefecture: str = "13", term: str = "kita", limit: int = 50) -> DataFrame:
    """Districts of a prefecture containing ``term`` (case ignored), busiest first.

    ``%`` and ``_`` in the term act as wildcards; terms under two characters find nothing.
    """
    if term is None or len(term) < 2:
        return sales.where(F.lit(False)).select("district_name", F.lit(0).cast("long").alias("n"))
    return (
        sales.where(
            (F.col("prefecture_code") == prefecture)
            & _non_empty("district_name")
            & F.col("district_name").ilike(f"%{term}%")
        )
        .groupBy("district_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "district_name")
        .limit(limit)
    )


def list_attribute_values(sales: DataFrame) -> DataFrame:
    """Sorted distinct non-empty property types, structures and floor plans, in one scan."""
    pairs = F.array(
        *[
            F.struct(F.lit(kind).alias("kind"), F.col(col).alias("value"))
            for kind, col in (("property_type", "property_type_raw"), ("structure", "structure"), ("floor_plan", "floor_plan"))
        ]
    )
    return (
        sales.select(F.inline(pairs))
        .where(_non_empty("value"))
        .distinct()
        .orderBy("kind", "value")
    )


def year_bounds(sales: DataFrame) -> DataFrame:
    """One row: sale-year range and build-year range (build years after 1900)."""
    later = F.when(F.col("building_year") > 1900, F.col("building_year"))
    return sales.agg(
        F.min("transaction_year").alias("min_year"),
        F.max("transaction_year").alias("max_year"),
        F.min(later).alias("min_building_year"),
        F.max(later).alias("max_building_year"),
    )


def list_stations(
    stations: DataFrame, municipalities: DataFrame, sales: DataFrame, prefecture: str = "13", limit: int = 500
) -> DataFrame:
    """Up to ``limit`` stations of a prefecture that some sale names as nearest, by name."""
    in_pref = municipalities.where(F.col("prefecture_code") == prefecture).select(
        F.col("code").alias("municipality_code")
    )
    used = sales.where(F.col("nearest_station_code").isNotNull()).select(
        F.col("nearest_station_code").alias("code")
    ).distinct()
    return (
        stations.join(F.broadcast(in_pref), "municipality_code", "left_semi")
        .join(used, "code", "left_semi")
        .select("code", display_name().alias("name"))
        .orderBy("name", "code")
        .limit(limit)
    )
