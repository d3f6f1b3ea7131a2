"""Sale selection: the dashboard filter set and the quality modes.

A :class:`SaleFilter` turns into one boolean ``Column`` so Catalyst can push every
condition into the Parquet scan. Quality modes are semi/anti joins against the stored flag
table, applied *after* the cheap column filters so only the selected sales are joined.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelytics.functions.lookups import CONDO, CRITICAL_CODES, PRICE_CAP, QUALITY_MODES

Range = tuple[float | None, float | None] | None


def valid_price(col: str = "unit_price", cap: bool = True) -> Column:
    """``0 < unit_price < cap``; without ``cap`` only the lower bound."""
    c = F.col(col)
    return (c > 0) & (c < PRICE_CAP) if cap else (c > 0)


def _between(col: str, rng: Range, scale: float = 1) -> Column | None:
    if not rng:
        return None
    lo, hi = rng
    conds = []
    if lo is not None:
        conds.append(F.col(col) >= F.lit(lo * scale))
    if hi is not None:
        conds.append(F.col(col) <= F.lit(hi * scale))
    return reduce(lambda a, b: a & b, conds) if conds else None


@dataclass(frozen=True)
class SaleFilter:
    """The dashboard's filter set. Empty or ``None`` values add no condition.

    Lists match exactly (case and spaces count); ranges are inclusive. ``price_range`` is in
    millions of yen and ``price_m2_range`` in units of 10,000 yen per m².
    """

    prefecture: str | None = "13"
    municipalities: tuple[str, ...] = ("13103",)
    no_municipality_data: bool = False
    districts: tuple[str, ...] = ()
    stations: tuple[str, ...] = ()
    types: tuple[str, ...] = (CONDO,)
    structures: tuple[str, ...] = ()
    floor_plans: tuple[str, ...] = ()
    year_range: Range = None
    building_year_range: Range = None
    price_range: Range = None
    price_m2_range: Range = None
    area_range: Range = None
    quality: str = "exclude_critical"
    price_cap: bool = True

    def with_(self, **changes) -> "SaleFilter":
        return replace(self, **changes)

    def condition(self) -> Column:
        """All column conditions as one predicate (quality mode excluded)."""
        conds: list[Column | None] = [valid_price(cap=self.price_cap)]
        if self.prefecture:
            conds.append(F.col("prefecture_code") == self.prefecture)
        if self.municipalities:
            conds.append(F.col("municipality_code").isin(list(self.municipalities)))
        elif self.no_municipality_data:
            conds.append(F.col("municipality_code").isNull())
        for col, values in (
            ("district_name", self.districts),
            ("nearest_station_code", self.stations),
            ("property_type_raw", self.types),
            ("structure", self.structures),
            ("floor_plan", self.floor_plans),
        ):
            if values:
                conds.append(F.col(col).isin(list(values)))
        conds += [
            _between("transaction_year", self.year_range),
            _between("building_year", self.building_year_range),
            _between("trade_price", self.price_range, 1_000_000),
            _between("unit_price", self.price_m2_range, 10_000),
            _between("area_m2", self.area_range),
        ]
        return reduce(lambda a, b: a & b, [c for c in conds if c is not None])


def critical_flags(flags: DataFrame) -> DataFrame:
    """Ids of sales carrying a stored critical flag."""
    return flags.where(F.col("issue_code").isin(list(CRITICAL_CODES))).select(
        F.col("transaction_id").alias("id")
    )


# So many ids take some 100 MB in each executor. More are joined by a shuffle.
MOST_SENT_IDS = 5_000_000


def critical_sales(sales: DataFrame, flags: DataFrame) -> DataFrame:
    """The stored sales behind critical flags: a small part of all sales.

    The flags are counted first. Unless there are very many, their ids are sent to the sales, which
    then stay where they are.
    """
    ids = critical_flags(flags)
    return sales.join(F.broadcast(ids) if ids.count() <= MOST_SENT_IDS else ids, "id", "left_semi")


def less_critical(sales: DataFrame, critical: DataFrame, condition: Column) -> DataFrame:
    """Sales meeting ``condition``, to be counted by ``weight``, without those in ``critical``.

    Every selected sale weighs 1, and the same sale in ``critical`` takes it back with -1. Sums of
    ``weight`` are then exact, and the sales need not be shuffled by id to find the flagged ones.
    """
    return sales.where(condition).withColumn("weight", F.lit(1)).unionByName(
        critical.where(condition).withColumn("weight", F.lit(-1)))


def apply_quality(sales: DataFrame, flags: DataFrame, mode: str = "exclude_critical") -> DataFrame:
    """Quality mode over stored flags: drop critical (default), keep only flagged, or all.

    Unknown modes behave like ``all``. The flag table grows with the data, so the join
    carries no broadcast hint; adaptive execution broadcasts it at runtime when it is small.
    """
    if mode == "exclude_critical":
        return sales.join(critical_flags(flags), "id", "left_anti")
    if mode == "only_suspicious":
        return sales.join(flags.select(F.col("transaction_id").alias("id")), "id", "left_semi")
    if mode not in QUALITY_MODES:
        return sales
    return sales


def filter_sales(sales: DataFrame, flags: DataFrame, f: SaleFilter = SaleFilter()) -> DataFrame:
    """Sales matching ``f``: column conditions first, then the quality mode."""
    return apply_quality(sales.where(f.condition()), flags, f.quality)


FILTERED_COLUMNS = (
    "id", "prefecture_code", "municipality_code", "district_name", "property_type_raw",
    "transaction_year", "transaction_quarter", "unit_price", "trade_price", "area_m2",
)


def filter_transactions(sales: DataFrame, flags: DataFrame, f: SaleFilter = SaleFilter()) -> DataFrame:
    """The selected sales with the columns a listing needs."""
    return filter_sales(sales, flags, f).select(*FILTERED_COLUMNS)


def regression_extract(sales: DataFrame, municipality: str = "13103") -> DataFrame:
    """Recent condominium sales of one municipality for a depreciation regression.

    Type id 1, sale year from 2020, stored age 0..50 and price per m² 0.5..3 million.
    """
    return sales.where(
        (F.col("municipality_code") == municipality)
        & (F.col("property_type_id") == 1)
        & (F.col("transaction_year") >= 2020)
        & F.col("building_age").between(0, 50)
        & F.col("unit_price").between(500_000, 3_000_000)
    ).select("id", "building_age", "unit_price", "area_m2", "floor_number")
