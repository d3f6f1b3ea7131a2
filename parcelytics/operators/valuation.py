"""Valuation of a whole table of subject properties from comparable stored sales.

Matching subjects to sales is a band join: same municipality and type, area within
0.7..1.3 times the subject's. A plain equi-join on (municipality, type) would pair every
subject with every sale of a busy municipality. Instead sales are bucketed by the logarithm
of their area, with buckets as wide as the whole area band, so each subject probes at most
three buckets; the exact decimal band test runs after that equi-join. Subjects that share
every matching attribute are valued once and fanned back out at the end.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from parcelytics.functions.lookups import CONDO, VERDICT_CUTS, VERDICT_LABELS
from parcelytics.functions.stats import exact_median, null_safe_join, range_medians, real_medians, round_half_even
from parcelytics.operators.filters import valid_price
from parcelytics.operators.market import equal_width_bins

AREA_LOW, AREA_HIGH = Decimal("0.7"), Decimal("1.3")
# Log-area bucket width: one bucket spans the whole 0.7..1.3 band.
_BUCKET_WIDTH = math.log(float(AREA_HIGH) / float(AREA_LOW))
_NON_POSITIVE = -(1 << 30)


def area_bucket(area: Column) -> Column:
    """Log-area bucket of a sale; areas of zero or less share one bucket."""
    return F.when(area > 0, F.floor(F.log(area.cast("double")) / F.lit(_BUCKET_WIDTH))).otherwise(
        F.lit(_NON_POSITIVE)
    ).cast("long")


def probe_buckets(area: Column, low: float = float(AREA_LOW), high: float = float(AREA_HIGH)) -> Column:
    """Buckets a subject's 0.7..1.3 area band can touch, widened slightly against rounding."""
    a = area.cast("double")
    lo = F.floor(F.log(a * low * (1 - 1e-9)) / F.lit(_BUCKET_WIDTH)).cast("long")
    hi = F.floor(F.log(a * high * (1 + 1e-9)) / F.lit(_BUCKET_WIDTH)).cast("long")
    return F.when(area > 0, F.sequence(lo, hi)).otherwise(F.array(F.lit(_NON_POSITIVE).cast("long")))


def in_area_band(sale_area: Column, subject_area: Column) -> Column:
    """Exact decimal test ``0.7 * subject <= sale <= 1.3 * subject``."""
    return sale_area.between(subject_area * F.lit(AREA_LOW), subject_area * F.lit(AREA_HIGH))


def _given(c: Column) -> Column:
    return c.isNotNull() & (c != "")


PROFILE_COLUMNS = ("municipality_code", "property_type_raw", "area_m2", "building_year", "floor_plan", "district")


def _profile_key(cols) -> Column:
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


def _comparable(end_year: int) -> Column:
    """Whether a sale is comparable to a profile that shares its municipality, type and area bucket."""
    subject_age = F.lit(end_year) - F.col("s_building_year")
    sale_age = F.col("transaction_year") - F.col("building_year")
    age_ok = F.col("s_building_year").isNull() | (
        F.col("building_year").isNotNull()
        & sale_age.between(F.greatest(F.lit(0), subject_age - 10), subject_age + 10)
    )
    plan_ok = ~_given(F.col("s_floor_plan")) | (F.col("floor_plan") == F.col("s_floor_plan"))
    district_ok = ~_given(F.col("s_district")) | F.coalesce(
        F.lower(F.col("district_name")).contains(F.lower(F.col("s_district"))), F.lit(False)
    )
    return in_area_band(F.col("area_m2"), F.col("s_area_m2")) & age_ok & plan_ok & district_ok


# What sales and profiles must share before their other attributes are compared.
MARKET = {"municipality_code": "s_municipality_code", "property_type_raw": "s_property_type_raw", "_ab": "s_ab"}
# How many of a market's newest sales the first passes look at; the last pass looks at all older ones.
PASSES = (1024, 32768)


def _newest_first(sales: DataFrame, probes: DataFrame, comparable: Column, limit: int) -> DataFrame:
    """Matches of each profile, at least its newest ``limit`` in each market that it probes.

    Only profiles that lack matches go on to a market's older sales: few, since most find enough
    among the newest, and rare ones have few matches anywhere.
    """
    newest = Window.partitionBy(*MARKET).orderBy(F.desc("_when"), "id")
    left = probes.withColumns({"_found": F.lit(0), "_last_when": F.lit(None).cast("int"), "_last_id": F.lit(None).cast("long")})
    found = []
    for size in (*PASSES, None):
        markets = left.select(*[F.col(s).alias(c) for c, s in MARKET.items()], "_last_when", "_last_id").distinct()
        older = F.col("_last_when").isNull() | (F.col("_when") < F.col("_last_when")) | (
            (F.col("_when") == F.col("_last_when")) & (F.col("id") > F.col("_last_id")))
        pool = sales.join(markets, list(MARKET)).where(older).drop("_last_when", "_last_id")
        if size:
            pool = pool.withColumn("_place", F.row_number().over(newest)).where(F.col("_place") <= size).checkpoint()
        on = [pool[c] == left[s] for c, s in MARKET.items()]
        matches = pool.join(left, on).where(comparable)
        found.append(matches.select("_profile", "id", "unit_price", "transaction_year", "transaction_quarter"))
        if not size:
            break
        last = pool.where(F.col("_place") == size).select(*[F.col(c).alias(s) for c, s in MARKET.items()], F.col("_when").alias("_last_when"), F.col("id").alias("_last_id"))
        if last.isEmpty():
            break
        counts = matches.groupBy("_profile", "s_ab").agg(F.count(F.lit(1)).alias("_n"))
        left = left.drop("_last_when", "_last_id").join(last, list(MARKET.values())).join(counts, ["_profile", "s_ab"], "left").withColumn(
            "_found", F.col("_found") + F.coalesce(F.col("_n"), F.lit(0))).where(F.col("_found") < limit).drop("_n").checkpoint()
    return reduce(DataFrame.union, found)


def find_comparables(subjects: DataFrame, sales: DataFrame, end_year: int = 2025, limit: int = 100) -> DataFrame:
    """Per subject, its newest ``limit`` comparable sales with their rank and price per m².

    Comparable: same municipality and type label, valid price, sold from ``end_year - 3``,
    area within 0.7..1.3 times the subject's; if the subject gives a build year, an age at
    sale within ten years of the subject's age (floored at 0); if it gives a floor plan, the
    same plan; if it gives a district, a district name containing it (case ignored).

    Sales are looked at newest first, a bounded number of each market at a time, and a profile that
    has enough meets no older ones. So a profile meets no more sales when its market grows.
    """
    keyed = subjects.withColumn("_profile", _profile_key(PROFILE_COLUMNS))
    profiles = keyed.select("_profile", *[F.col(c).alias(f"s_{c}") for c in PROFILE_COLUMNS]).dropDuplicates(["_profile"])
    probes = profiles.withColumn("s_ab", F.explode(probe_buckets(F.col("s_area_m2"))))

    cand = sales.where(
        valid_price()
        & (F.col("transaction_year") >= end_year - 3)
        & F.col("municipality_code").isNotNull()
        & F.col("property_type_raw").isNotNull()
        & F.col("area_m2").isNotNull()
    ).select(
        "id", "municipality_code", "property_type_raw", "area_m2", "transaction_year", "transaction_quarter",
        "building_year", "floor_plan", "district_name", "unit_price",
        area_bucket(F.col("area_m2")).alias("_ab"),
        # Later quarters are larger; an unknown quarter comes before the first.
        (F.col("transaction_year") * 5 + F.coalesce(F.col("transaction_quarter"), F.lit(0))).alias("_when"),
    )
    matched = _newest_first(cand, probes, _comparable(end_year), limit)
    order = Window.partitionBy("_profile").orderBy(
        F.desc("transaction_year"), F.desc_nulls_last("transaction_quarter"), F.asc("id")
    )
    ranked = (
        matched.select("_profile", "id", "unit_price", "transaction_year", "transaction_quarter")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= limit)
    )
    return keyed.select("subject_id", "_profile").join(ranked, "_profile", "inner").select(
        "subject_id", "id", F.col("rank").cast("int").alias("rank"), "unit_price"
    )


def comparable_stats(comparables: DataFrame) -> DataFrame:
    """Per subject: comparable count, exact median and sample deviation (at most ``limit`` rows each)."""
    return comparables.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("comparables"),
        exact_median("unit_price").alias("median_unit_price"),
        F.stddev_samp("unit_price").alias("stddev"),
    )


def estimate_value(subjects: DataFrame, comparables: DataFrame, min_comparables: int = 3) -> DataFrame:
    """Every subject's value from its comparables' median per m², with a one-deviation range."""
    st = subjects.select("subject_id", "area_m2").join(comparable_stats(comparables), "subject_id", "left")
    ok = F.coalesce(F.col("comparables"), F.lit(0)) >= min_comparables
    area = F.col("area_m2").cast("double")

    def when_ok(c: Column) -> Column:
        return F.when(ok, c)

    return st.select(
        "subject_id",
        F.coalesce(F.col("comparables"), F.lit(0)).cast("long").alias("comparables"),
        when_ok(F.col("median_unit_price")).alias("median_unit_price"),
        when_ok(F.col("stddev")).alias("stddev"),
        when_ok(F.col("median_unit_price") * area).alias("estimate"),
        when_ok(F.greatest(F.lit(0.0), (F.col("median_unit_price") - F.col("stddev")) * area)).alias("low"),
        when_ok((F.col("median_unit_price") + F.col("stddev")) * area).alias("high"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("insufficient")).alias("status"),
    ).orderBy("subject_id")


def verdict(diff_pct: Column) -> Column:
    expr = None
    for cut, label in zip(VERDICT_CUTS, VERDICT_LABELS):
        expr = F.when(diff_pct < cut, F.lit(label)) if expr is None else expr.when(diff_pct < cut, F.lit(label))
    return expr.otherwise(F.lit(VERDICT_LABELS[-1]))


def check_listing(subjects: DataFrame, comparables: DataFrame, min_comparables: int = 3) -> DataFrame:
    """Asking price against comparables: gap, verdict, class and share of cheaper comparables.

    A subject without area has no fair value to compare with: its gap in percent, verdict and
    class are NULL.
    """
    listed = subjects.where(F.col("listing_price").isNotNull()).select("subject_id", "listing_price", "area_m2")
    per = comparables.join(listed, "subject_id", "inner")
    cheaper = F.col("unit_price").cast("decimal(20,2)") * F.col("area_m2") < F.col("listing_price")
    st = per.groupBy("subject_id", "listing_price", "area_m2").agg(
        F.count(F.lit(1)).alias("_n"),
        exact_median("unit_price").alias("_median"),
        F.count_if(cheaper).alias("_cheaper"),
    ).where(F.col("_n") >= min_comparables)
    fair = F.col("_median") * F.col("area_m2").cast("double")
    diff = F.col("listing_price").cast("double") - F.col("fair_value")
    pct = F.try_divide("diff", "fair_value") * 100
    known = F.col("diff_pct").isNotNull()
    return (
        st.withColumn("fair_value", fair)
        .withColumn("diff", diff)
        .withColumn("diff_pct", pct)
        .select(
            "subject_id", "fair_value", "diff", "diff_pct",
            F.when(known, verdict(F.col("diff_pct"))).alias("verdict"),
            F.when(F.col("diff_pct") < -5, F.lit("good"))
            .when(F.col("diff_pct") > 15, F.lit("high"))
            .when(known, F.lit("fair"))
            .alias("price_class"),
            (100.0 * F.col("_cheaper") / F.col("_n")).alias("percentile"),
        )
        .orderBy("subject_id")
    )


def comparables_histogram(comparables: DataFrame, bins: int = 20) -> DataFrame:
    """Per subject, an equal-width histogram of its comparables' price per m²."""
    return equal_width_bins(comparables, "unit_price", bins, keys=["subject_id"])


# Ages that any sale has, and that no sale has.
_ANY_AGE, _NO_AGE = (-(1 << 40), 1 << 40), -(1 << 41)


def band_medians(asked: DataFrame, sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each row of ``asked`` and sale year, the number ``n`` and exact ``median`` price of similar sales.

    Similar sales share ``keys`` and lie within the row's area band and its ages ``_youngest`` to
    ``_oldest``. ``sales`` has the columns ``keys``, ``year``, ``area_m2``, ``_age`` and ``unit_price``.
    A row without any sale around it comes back once, with ``n`` 0. Each sale goes to the two or three
    area buckets whose rows may ask for it, and a task holds the sales of one bucket at a time.
    """
    # Ten-thousandths of a square metre keep the bounds of the band whole numbers.
    asked = asked.where(F.col("area_m2").isNotNull()).withColumns({
        "_ab": area_bucket(F.col("area_m2")),
        "_low": (F.col("area_m2") * F.lit(AREA_LOW) * 10_000).cast("long"),
        "_high": (F.col("area_m2") * F.lit(AREA_HIGH) * 10_000).cast("long"),
    }).drop("area_m2")
    sold = sales.select(
        *[F.col(k).alias(f"_sold_{k}") for k in keys], F.explode(probe_buckets(F.col("area_m2"), 1 / float(AREA_HIGH), 1 / float(AREA_LOW))).alias("_sold_ab"),
        F.col("year").cast("int").alias("year"), (F.col("area_m2") * 10_000).cast("long").alias("_area"),
        F.coalesce(F.col("_age").cast("long"), F.lit(_NO_AGE)).alias("_age"), F.col("unit_price").cast("long").alias("_price")
    ).where("year is not null")
    kept = [c for c in asked.columns if c not in ("_ab", "_low", "_high", "_youngest", "_oldest")]

    def medians(asked: pa.Table, sold: pa.Table) -> pa.Table:
        if not len(asked) or not len(sold):
            rows, years, n, median = np.arange(len(asked)), np.zeros(len(asked), np.int32), np.zeros(len(asked), np.int64), np.full(len(asked), np.nan)
        else:
            year, area, age, price = (sold[c].to_numpy() for c in ("year", "_area", "_age", "_price"))
            low, high, youngest, oldest = (asked[c].to_numpy() for c in ("_low", "_high", "_youngest", "_oldest"))
            # The sales of each range of ages one after the other, by year and area: what a row asks for lies side by side.
            ages, which = np.unique(np.stack([youngest, oldest], 1), axis=0, return_inverse=True)
            periods, at = np.unique(year, return_inverse=True)
            order = np.lexsort((area, year))
            area, age, price, at = area[order], age[order], price[order], at[order]
            fits = [np.flatnonzero((age >= a) & (age <= b) | ((a, b) == _ANY_AGE)) for a, b in ages.tolist()]
            every, width = np.concatenate(fits), int(max(area.max(), high.max())) + 2
            places = (np.repeat(np.arange(len(fits)), [len(f) for f in fits]) * len(periods) + at[every]) * width + area[every] + 1
            rows, years = np.repeat(np.arange(len(asked)), len(periods)), np.tile(periods, len(asked))
            line = (which.ravel()[:, None] * len(periods) + np.arange(len(periods))).ravel() * width + 1
            start, end = np.searchsorted(places, line + low[rows]), np.searchsorted(places, line + high[rows], "right")
            n, median = np.maximum(end - start, 0), np.full(len(rows), np.nan)
            median[n > 0] = range_medians(price[every], start[n > 0], end[n > 0])
        out = asked.select(kept).take(pa.array(rows))
        return out.append_column("year", pa.array(years, pa.int32())).append_column("n", pa.array(n)).append_column("median", pa.array(median, from_pandas=True))

    schema = StructType([*(asked.schema[c] for c in kept), StructField("year", IntegerType()), StructField("n", LongType()), StructField("median", DoubleType())])
    return asked.groupBy(*keys, "_ab").cogroup(sold.groupBy(*[f"_sold_{k}" for k in keys], "_sold_ab")).applyInArrow(medians, schema)


def similar_property_index(subjects: DataFrame, sales: DataFrame, min_count: int = 5) -> DataFrame:
    """Per subject and sale year: median per m² of similar-size condominiums in its municipality."""
    prices = sales.where(
        (F.col("property_type_raw") == CONDO)
        & valid_price()
        & F.col("building_year").isNotNull()
        & F.col("area_m2").isNotNull()
        & F.col("municipality_code").isNotNull()
    ).select("municipality_code", F.col("transaction_year").alias("year"), "area_m2", F.lit(0).alias("_age"), "unit_price")
    asked = subjects.select(
        "subject_id", "municipality_code", "area_m2", F.lit(_ANY_AGE[0]).alias("_youngest"), F.lit(_ANY_AGE[1]).alias("_oldest"))
    return band_medians(asked, prices, ["municipality_code"]).where(F.col("n") >= min_count).select(
        "subject_id", F.col("year").alias("transaction_year"), round_half_even("median").alias("median_price_m2"), F.col("n").alias("count")
    ).orderBy("subject_id", "transaction_year")


def valuation_backtest(sales: DataFrame, year: int = 2024, min_comparables: int = 3) -> DataFrame:
    """Value the sales of ``year`` from earlier comparable ones and report how far off that is.

    Every sale with a valid price, a municipality and an area is tested. It is compared with sales of
    the three years before, of the same municipality and type label, with 0.7 to 1.3 times its area
    and, if its build year is known, an age at sale within ten years of its own. The estimate is
    their median price per m². Per prefecture and type: sales tested and valued (with at least
    ``min_comparables``), medians of the relative error and of its size, and the share within 20%.
    """
    usable = sales.where(valid_price() & F.col("municipality_code").isNotNull() & F.col("area_m2").isNotNull())
    keys = ["prefecture_code", "property_type_raw"]
    age = F.lit(year) - F.col("building_year")
    asked = usable.where(F.col("transaction_year") == year).select(
        *keys, "municipality_code", "area_m2", F.col("unit_price").alias("price"),
        F.when(age.isNull(), _ANY_AGE[0]).otherwise(F.greatest(F.lit(0), age - 10)).cast("long").alias("_youngest"),
        F.when(age.isNull(), _ANY_AGE[1]).otherwise(age + 10).cast("long").alias("_oldest"))
    earlier = usable.where(F.col("transaction_year").between(year - 3, year - 1) & F.col("property_type_raw").isNotNull()).select(
        "municipality_code", "property_type_raw", F.lit(0).alias("year"), "area_m2",
        (F.col("transaction_year") - F.col("building_year")).alias("_age"), "unit_price")
    valued = band_medians(asked, earlier, ["municipality_code", "property_type_raw"])
    estimate = F.when(F.col("n") >= min_comparables, F.col("median"))
    errors = valued.select(*keys, ((estimate - F.col("price")) / F.col("price")).alias("error")).checkpoint()
    counts = errors.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("tested"), F.count("error").alias("valued"), F.avg((F.abs("error") <= 0.2).cast("int")).alias("share_within_20"))
    # Both medians in one go: each error counts as it is and by its size.
    kinds = errors.select(*keys, F.explode(F.create_map(F.lit("median_error"), "error", F.lit("median_abs_error"), F.abs("error"))).alias("_kind", "error"))
    medians = real_medians(kinds, [*keys, "_kind"], "error")
    wide = medians.groupBy(*keys).agg(*[F.max(F.when(F.col("_kind") == k, F.col("median"))).alias(k) for k in ("median_error", "median_abs_error")])
    return null_safe_join(counts, wide, keys, how="left").select(
        *keys, "tested", "valued", "median_error", "median_abs_error", "share_within_20").orderBy(*keys)


def track_value(subjects: DataFrame, index: DataFrame, sales: DataFrame, min_rows: int = 2) -> DataFrame:
    """Current value of owned subjects from the index at purchase year and in the newest sale year."""
    now = sales.agg(F.max("transaction_year")).scalar()
    owned = subjects.where(F.col("purchase_year").isNotNull() & F.col("purchase_price").isNotNull()).select(
        "subject_id", "purchase_year", "purchase_price", "building_year"
    )
    rows = index.join(owned, "subject_id", "inner").withColumn("now_year", now)
    year, median = F.col("transaction_year"), F.col("median_price_m2").cast("double")
    per = rows.groupBy("subject_id", "purchase_year", "purchase_price", "building_year", "now_year").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.when(year == F.col("purchase_year"), median)).alias("_p"),
        F.max(F.when(year == F.col("now_year"), median)).alias("_c"),
    )
    change = (F.col("_c") - F.col("_p")) / F.col("_p")
    value = F.col("purchase_price") * (1 + change)
    return (
        per.where((F.col("_rows") >= min_rows) & F.col("_p").isNotNull() & F.col("_c").isNotNull())
        .select(
            "subject_id",
            (change * 100).alias("market_change_pct"),
            value.alias("estimated_value"),
            (value - F.col("purchase_price")).alias("value_change"),
            (F.col("now_year") - F.col("purchase_year")).cast("int").alias("years_held"),
            (F.col("purchase_year") - F.col("building_year")).cast("int").alias("age_at_purchase"),
            (F.col("now_year") - F.col("building_year")).cast("int").alias("age_now"),
        )
        .orderBy("subject_id")
    )
