"""Market insights: fixed analyses of premiums, discounts, seasonality and regional trends.

Each one selects sales, takes those with a stored critical flag out of the counts, labels a
segment and takes exact medians per segment through :func:`group_stats`. ``critical`` holds the
sales behind critical flags, as :func:`filters.critical_sales` finds them. Follow-up steps
(baselines, year-on-year change, top-k) run over the small aggregated result, never over raw sales.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelytics.functions.bands import band
from parcelytics.functions.lookups import (
    CAPITAL_PREFECTURE,
    CAPITAL_SEGMENT,
    CITY_CODE_RANGES,
    CONDO,
    DEAL_TYPE_DEFAULT,
    DEAL_TYPE_RULES,
    FAR_CUTS,
    FAR_LABELS,
    LAND,
    LAND_BUILDING,
    MAIN_TYPES,
    PRICE_BRACKET_CUTS,
    PRICE_BRACKET_LABELS,
    REST_SEGMENT,
    ROAD_WIDTH_CUTS,
    ROAD_WIDTH_LABELS,
    SAPPORO_EXCLUDED_NAMES,
    SAPPORO_EXCLUDED_PREFIX,
    SAPPORO_PATTERNS,
    SAPPORO_PREFECTURE,
)
from parcelytics.functions.stats import group_stats, round_half_even
from parcelytics.operators.filters import less_critical, valid_price


def insight_rows(
    sales: DataFrame,
    critical: DataFrame,
    cond: Column | None = None,
    *,
    cap: bool = True,
    prefecture: str | None = None,
    municipalities: Sequence[str] = (),
) -> DataFrame:
    """Sales meeting ``cond`` with a valid price, weighted so that critical ones cancel out."""
    c = valid_price(cap=cap)
    if cond is not None:
        c = c & cond
    if prefecture:
        c = c & (F.col("prefecture_code") == prefecture)
        if municipalities:
            c = c & F.col("municipality_code").isin(list(municipalities))
    return less_critical(sales, critical, c)


def median_table(rows: DataFrame, keys: Sequence[str], min_count: int) -> DataFrame:
    """Per group with at least ``min_count`` sales: ``n`` and the median rounded to an integer."""
    st = group_stats(rows, keys, weight="weight" if "weight" in rows.columns else None).where(F.col("n") >= min_count)
    return st.select(*keys, "n", round_half_even("median").alias("median_price"))


def renovation_premium(
    sales: DataFrame, critical: DataFrame, prefecture: str | None = None, municipalities: Sequence[str] = (),
    min_count: int = 50,
) -> DataFrame:
    """Condominium median per m² by renovation status and five-year age bucket."""
    rows = insight_rows(
        sales, critical,
        (F.col("property_type_raw") == CONDO)
        & F.col("renovation").isin("Done", "Not yet")
        & F.col("building_age").between(0, 55),
        prefecture=prefecture, municipalities=municipalities,
    ).withColumn("age_bucket", (F.expr("building_age div 5") * 5).cast("int"))
    return median_table(rows, ["renovation", "age_bucket"], min_count).orderBy("renovation", "age_bucket")


def volume_price_history(
    sales: DataFrame, critical: DataFrame, prefecture: str | None = None, municipalities: Sequence[str] = (),
    since: int = 2010,
) -> DataFrame:
    """Per year: condominium count and median per m²; years with only other types stay."""
    rows = insight_rows(
        sales, critical, F.col("transaction_year") >= since, prefecture=prefecture, municipalities=municipalities
    )
    is_condo = F.col("property_type_raw") == CONDO
    years = rows.groupBy("transaction_year").agg(
        F.sum(F.when(is_condo, F.col("weight")).otherwise(0)).alias("condo_count"), F.sum("weight").alias("_all")
    ).where("_all > 0").drop("_all")
    condo = group_stats(rows.where(is_condo), ["transaction_year"], weight="weight").select(
        "transaction_year", round_half_even("median").alias("median_price")
    )
    return years.join(condo, "transaction_year", "left").orderBy("transaction_year")


def depreciation_curve(
    sales: DataFrame, critical: DataFrame, prefecture: str | None = None, municipalities: Sequence[str] = (),
    since: int = 2022, min_count: int = 20,
) -> DataFrame:
    """Condominium median per m² for each building age 0..55."""
    rows = insight_rows(
        sales, critical,
        (F.col("property_type_raw") == CONDO)
        & (F.col("transaction_year") >= since)
        & F.col("building_age").between(0, 55),
        prefecture=prefecture, municipalities=municipalities,
    )
    return median_table(rows, ["building_age"], min_count).orderBy("building_age")


def structure_premium(
    sales: DataFrame, critical: DataFrame, prefecture: str | None = None, municipalities: Sequence[str] = (),
    since: int = 2010, min_count: int = 30,
) -> DataFrame:
    """Land-and-building median per m² per year and structure group (RC and SRC merged)."""
    rows = insight_rows(
        sales, critical,
        (F.col("property_type_raw") == LAND_BUILDING)
        & F.col("structure").isin("W", "RC", "SRC", "S", "LS")
        & (F.col("transaction_year") >= since),
        prefecture=prefecture, municipalities=municipalities,
    ).withColumn(
        "structure_group", F.when(F.col("structure").isin("RC", "SRC"), F.lit("RC/SRC")).otherwise(F.col("structure"))
    )
    return median_table(rows, ["transaction_year", "structure_group"], min_count).orderBy(
        "transaction_year", "structure_group"
    )


def seasonality(sales: DataFrame, critical: DataFrame, since: int = 2015) -> DataFrame:
    """Per sale quarter: median per m², count, and deviation from the year's mean of quarterly medians."""
    rows = insight_rows(sales, critical, F.col("transaction_year") >= since)
    q = median_table(rows, ["transaction_year", "transaction_quarter"], 1)
    baseline = F.avg("median_price").over(Window.partitionBy("transaction_year"))
    return (
        q.withColumn("annual_baseline", baseline)
        .withColumn(
            "deviation_pct",
            (F.col("median_price") - F.col("annual_baseline")) / F.col("annual_baseline") * 100,
        )
        .select("transaction_year", "transaction_quarter", "median_price", "n", "annual_baseline", "deviation_pct")
        .orderBy("transaction_year", "transaction_quarter")
    )


def deal_type(remarks: Column | str = "remarks") -> Column:
    """Deal type from the first keyword found in the remarks, case ignored."""
    r = F.lower(F.col(remarks) if isinstance(remarks, str) else remarks)
    expr = None
    for words, label in DEAL_TYPE_RULES:
        test = None
        for w in words:
            t = F.coalesce(r.contains(w), F.lit(False))
            test = t if test is None else (test | t)
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr.otherwise(F.lit(DEAL_TYPE_DEFAULT))


def deal_type_discount(
    sales: DataFrame, critical: DataFrame, prefecture: str | None = None, municipalities: Sequence[str] = (),
    min_count: int = 50,
) -> DataFrame:
    """Median per m² by deal type read from remarks, for condominiums and land with building."""
    rows = insight_rows(
        sales, critical, F.col("property_type_raw").isin(CONDO, LAND_BUILDING),
        prefecture=prefecture, municipalities=municipalities,
    ).withColumn("deal_type", deal_type())
    return median_table(rows, ["deal_type", "property_type_raw"], min_count).orderBy("deal_type", "property_type_raw")


def land_shape_prices(
    sales: DataFrame, critical: DataFrame, prefecture: str | None = None, municipalities: Sequence[str] = (),
    since: int = 2020, min_count: int = 100,
) -> DataFrame:
    """Land median per m² by plot shape, dearest first."""
    rows = insight_rows(
        sales, critical,
        (F.col("property_type_raw") == LAND)
        & F.col("land_shape").isNotNull() & (F.col("land_shape") != "")
        & (F.col("transaction_year") >= since),
        prefecture=prefecture, municipalities=municipalities,
    )
    return median_table(rows, ["land_shape"], min_count).select("land_shape", "n", "median_price").orderBy(
        F.desc("median_price"), "land_shape"
    )


def road_width_prices(
    sales: DataFrame, critical: DataFrame, prefecture: str | None = None, municipalities: Sequence[str] = (),
    since: int = 2020, min_count: int = 100,
) -> DataFrame:
    """Land median per m² by width band of the fronting road."""
    rows = insight_rows(
        sales, critical,
        (F.col("property_type_raw") == LAND) & F.col("road_width_m").isNotNull() & (F.col("transaction_year") >= since),
        prefecture=prefecture, municipalities=municipalities,
    ).withColumn("road_band", band("road_width_m", ROAD_WIDTH_CUTS, ROAD_WIDTH_LABELS))
    return median_table(rows, ["road_band"], min_count).orderBy("road_band")


def zoning_density_prices(
    sales: DataFrame, critical: DataFrame, prefecture: str | None = None, municipalities: Sequence[str] = (),
    since: int = 2020, min_count: int = 100,
) -> DataFrame:
    """Land median per m² by floor-area-ratio band (upper edge included)."""
    rows = insight_rows(
        sales, critical,
        (F.col("property_type_raw") == LAND)
        & F.col("floor_area_ratio").isNotNull()
        & (F.col("transaction_year") >= since),
        prefecture=prefecture, municipalities=municipalities,
    ).withColumn("far_band", band("floor_area_ratio", FAR_CUTS, FAR_LABELS, upper_inclusive=True))
    return median_table(rows, ["far_band"], min_count).orderBy("far_band")


def top_ward_trends(
    sales: DataFrame, critical: DataFrame, municipalities: DataFrame, since: int = 2010, min_count: int = 20,
    top: int = 10,
) -> DataFrame:
    """Capital-ward condominium medians per year, full history of the dearest wards of the newest year."""
    wards = F.broadcast(
        municipalities.where(F.col("name_en").contains("Ward")).select(
            F.col("code").alias("municipality_code"), F.col("name_en").alias("ward")
        )
    )
    rows = insight_rows(
        sales, critical,
        (F.col("prefecture_code") == CAPITAL_PREFECTURE)
        & (F.col("property_type_raw") == CONDO)
        & (F.col("transaction_year") >= since),
    ).join(wards, "municipality_code", "inner")
    groups = median_table(rows, ["transaction_year", "ward"], min_count)
    # At most one row for each ward and year reaches these windows.
    newest = F.max("transaction_year").over(Window.partitionBy())
    place = F.row_number().over(Window.partitionBy("transaction_year").orderBy(F.desc("median_price"), "ward"))
    leads = F.max((F.col("transaction_year") == F.col("_newest")) & (F.col("_place") <= top)).over(Window.partitionBy("ward"))
    return (
        groups.withColumn("_newest", newest).withColumn("_place", place).withColumn("_leads", leads)
        .where("_leads")
        .select("transaction_year", "ward", "median_price", "n")
        .orderBy("ward", "transaction_year")
    )


def price_bracket_shares(
    sales: DataFrame, critical: DataFrame, prefecture: str | None = None, municipalities: Sequence[str] = (),
    since: int = 2010,
) -> DataFrame:
    """Per year: count and percent share of sales in each total-price bracket, long form."""
    rows = insight_rows(
        sales, critical,
        F.col("trade_price").isNotNull() & (F.col("transaction_year") >= since),
        prefecture=prefecture, municipalities=municipalities,
    ).withColumn("bracket", band("trade_price", PRICE_BRACKET_CUTS, PRICE_BRACKET_LABELS))
    wide = rows.groupBy("transaction_year").agg(
        F.sum("weight").alias("_total"),
        *[F.sum(F.when(F.col("bracket") == lbl, F.col("weight")).otherwise(0)).alias(f"_b{i}")
          for i, lbl in enumerate(PRICE_BRACKET_LABELS)],
    ).where("_total > 0")
    long = wide.select(
        "transaction_year",
        "_total",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(lbl).alias("bracket"), F.col(f"_b{i}").alias("count"))
                    for i, lbl in enumerate(PRICE_BRACKET_LABELS)
                ]
            )
        ),
    )
    return long.select(
        "transaction_year", "bracket", "count", (100.0 * F.col("count") / F.col("_total")).alias("share_pct")
    ).orderBy("transaction_year", "bracket")


def regional_yoy(
    sales: DataFrame, critical: DataFrame, prefectures: DataFrame, years: tuple[int, int] = (2016, 2024),
    min_count: int = 30, group_col: str = "prefecture",
) -> DataFrame:
    """Per prefecture and year: median per m² and percent change on the year before.

    The change is NULL unless the previous year's row exists (gaps are not bridged).
    """
    names = F.broadcast(prefectures.select(F.col("code").alias("prefecture_code"), F.col("name_en").alias("prefecture")))
    rows = insight_rows(sales, critical, F.col("transaction_year").between(*years), cap=False).join(
        names, "prefecture_code", "inner"
    )
    st = median_table(rows.withColumnRenamed("transaction_year", "year"), [group_col, "year"], min_count)
    return year_on_year(st, group_col).select(group_col, "year", "median_price", "yoy_pct").orderBy(group_col, "year")


def year_on_year(medians: DataFrame, group_col: str) -> DataFrame:
    """Add ``yoy_pct``: percent change of ``median_price`` on the same group's previous year.

    NULL unless the previous year's row exists; gaps are not bridged.
    """
    w = Window.partitionBy(group_col).orderBy("year")
    prev_year, prev = F.lag("year").over(w), F.lag("median_price").over(w)
    change = F.when(prev_year == F.col("year") - 1, (F.col("median_price") - prev) / prev * 100)
    return medians.withColumn("yoy_pct", change.cast("double"))


def district_yoy(
    sales: DataFrame,
    prefecture: str = "13",
    municipalities: Sequence[str] = ("13104",),
    types: Sequence[str] = (CONDO,),
    years: tuple[int, int] = (2016, 2024),
    min_count: int = 3,
) -> DataFrame:
    """Per district and sale year: median price per m² and percent change on the year before."""
    cond = (
        valid_price()
        & F.col("district_name").isNotNull()
        & (F.col("district_name") != "")
        & F.col("transaction_year").between(*years)
        & (F.col("prefecture_code") == prefecture)
    )
    if municipalities:
        cond = cond & F.col("municipality_code").isin(list(municipalities))
    if types:
        cond = cond & F.col("property_type_raw").isin(list(types))
    rows = sales.where(cond).select("district_name", F.col("transaction_year").alias("year"), "unit_price")
    st = median_table(rows, ["district_name", "year"], min_count)
    return year_on_year(st, "district_name").select("district_name", "year", "n", "median_price", "yoy_pct").orderBy(
        "district_name", "year"
    )


def city(code: Column | str = "municipality_code") -> Column:
    """Major city of a sale by code range, or Sapporo by district-name pattern; else NULL."""
    c = F.col(code) if isinstance(code, str) else code
    expr = None
    for name, lo, hi in CITY_CODE_RANGES:
        t = c.between(lo, hi)
        expr = F.when(t, F.lit(name)) if expr is None else expr.when(t, F.lit(name))
    d = F.col("district_name")
    patterns = None
    for p in SAPPORO_PATTERNS:
        patterns = d.ilike(p) if patterns is None else (patterns | d.ilike(p))
    sapporo = (
        (F.col("prefecture_code") == SAPPORO_PREFECTURE)
        & patterns
        & ~d.ilike(SAPPORO_EXCLUDED_PREFIX)
        & ~d.isin(*SAPPORO_EXCLUDED_NAMES)
    )
    return expr.when(sapporo, F.lit("Sapporo"))


def city_comparison(sales: DataFrame, critical: DataFrame, min_count: int = 20) -> DataFrame:
    """Condominium median per m² per year of six major cities."""
    rows = insight_rows(sales, critical, F.col("property_type_raw") == CONDO, cap=False).withColumn("city", city())
    rows = rows.where(F.col("city").isNotNull()).withColumnRenamed("transaction_year", "year")
    return median_table(rows, ["city", "year"], min_count).select("city", "year", "median_price").orderBy("city", "year")


def capital_premium(sales: DataFrame, critical: DataFrame, min_count: int = 100) -> DataFrame:
    """Per year: capital and rest-of-country medians per m² and their ratio."""
    rows = insight_rows(sales, critical, cap=False).withColumn(
        "segment",
        F.when(F.col("prefecture_code") == CAPITAL_PREFECTURE, F.lit(CAPITAL_SEGMENT)).otherwise(F.lit(REST_SEGMENT)),
    )
    seg = median_table(rows, ["transaction_year", "segment"], min_count)
    wide = seg.groupBy("transaction_year").agg(
        F.max(F.when(F.col("segment") == CAPITAL_SEGMENT, F.col("median_price"))).alias("tokyo_median"),
        F.max(F.when(F.col("segment") == REST_SEGMENT, F.col("median_price"))).alias("national_median"),
    )
    return wide.withColumn(
        "premium", F.col("tokyo_median").cast("double") / F.col("national_median").cast("double")
    ).orderBy("transaction_year")


def property_type_trends(
    sales: DataFrame, critical: DataFrame, prefecture: str = "13", municipalities: Sequence[str] = (),
    years: tuple[int, int] = (2016, 2024), min_count: int = 10, min_years: int = 3, min_types: int = 2,
) -> DataFrame:
    """Yearly medians of the four main types; a type needs ``min_years`` years, the chart ``min_types`` types."""
    cond = F.col("property_type_raw").isin(*MAIN_TYPES) & F.col("transaction_year").between(*years)
    if municipalities:
        cond = cond & F.col("municipality_code").isin(list(municipalities))
    rows = insight_rows(sales, critical, cond & (F.col("prefecture_code") == prefecture), cap=False)
    st = median_table(
        rows.select(F.col("property_type_raw").alias("property_type"), F.col("transaction_year").alias("year"), "unit_price", "weight"),
        ["property_type", "year"], min_count,
    )
    kept = st.withColumn("_years", F.count(F.lit(1)).over(Window.partitionBy("property_type"))).where(
        F.col("_years") >= min_years
    )
    types = F.size(F.collect_set("property_type").over(Window.partitionBy()))
    return (
        kept.withColumn("_types", types).where(F.col("_types") >= min_types)
        .select("property_type", "year", "median_price")
        .orderBy("property_type", "year")
    )
