"""Market statistics: trends, rankings, distributions and listings of selected sales.

Every function takes the sales (and, where needed, flags or dimensions) as DataFrames and
returns a lazy DataFrame. Dimensions (municipalities, stations) are bounded lists of places,
so they are broadcast; flags grow with the sales and are left to adaptive execution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelytics.functions.bands import band
from parcelytics.functions.lookups import CONDO, MATRIX_SIZE_CUTS, MATRIX_SIZE_LABELS
from parcelytics.functions.stats import group_stats, round_half_away, round_half_even, whole_median
from parcelytics.operators.filters import SaleFilter, filter_sales, valid_price

YEAR_QUARTER = ["transaction_year", "transaction_quarter"]


def _place_type_year(
    prefecture: str | None,
    types: Sequence[str],
    years: tuple[int, int] | None,
    municipalities: Sequence[str] = (),
) -> Column:
    conds = [F.lit(True)]
    if prefecture:
        conds.append(F.col("prefecture_code") == prefecture)
    if municipalities:
        conds.append(F.col("municipality_code").isin(list(municipalities)))
    if types:
        conds.append(F.col("property_type_raw").isin(list(types)))
    if years:
        conds.append(F.col("transaction_year").between(years[0], years[1]))
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def display_name(en: str = "name_en", ja: str = "name_ja") -> Column:
    """English name, else the Japanese one."""
    return F.coalesce(F.col(en), F.col(ja))


# -- headline numbers ----------------------------------------------------------------------


def market_summary(sales: DataFrame, flags: DataFrame, f: SaleFilter = SaleFilter()) -> DataFrame:
    """One row: number of selected sales and their exact median price per m²."""
    return whole_median(filter_sales(sales, flags, f), "unit_price").select(
        "n", F.col("median").alias("median_price_m2")
    )


def latest_median(
    sales: DataFrame,
    prefecture: str | None = "13",
    municipalities: Sequence[str] = ("13103",),
    types: Sequence[str] = (CONDO,),
    years: tuple[int, int] = (2005, 2025),
    districts: Sequence[str] = (),
    stations: Sequence[str] = (),
) -> DataFrame:
    """Median price per m² of the newest quarter with priced sales, else of the whole range.

    The newest quarter is found among sales with a positive price (no cap); its median and
    the fallback use capped prices. One row with ``fallback`` telling which was used. Only the
    median that is shown gets computed.
    """
    base = sales.where(_place_type_year(prefecture, types, years, municipalities))
    if districts:
        base = base.where(F.col("district_name").isin(list(districts)))
    if stations:
        base = base.where(F.col("nearest_station_code").isin(list(stations)))
    quarter_key = F.when(F.col("transaction_quarter").isNotNull(), F.struct(*YEAR_QUARTER))
    newest = base.agg(
        F.max(F.when(valid_price(cap=False), quarter_key)).alias("yq"),
        F.max(F.when(valid_price(), quarter_key)).alias("capped"),
    )
    # The newest quarter may hold nothing but prices above the cap.
    use_latest = F.coalesce(F.col("yq") == F.col("capped"), F.lit(False))
    chosen = newest.select(F.when(use_latest, F.col("yq.transaction_year") * 10 + F.col("yq.transaction_quarter"))).scalar()
    own = F.col("transaction_year") * 10 + F.col("transaction_quarter")
    shown = base.where(valid_price() & (chosen.isNull() | (own == chosen)))
    median = whole_median(shown, "unit_price").select("median").scalar()
    year = F.when(use_latest, F.col("yq.transaction_year")).otherwise(F.lit(years[1]))
    quarter = F.when(use_latest, F.col("yq.transaction_quarter")).otherwise(F.lit(4))
    return (
        newest.select(
            year.cast("int").alias("year"),
            quarter.cast("int").alias("quarter"),
            F.format_string("%d Q%d", year, quarter).alias("period"),
            median.alias("median_price_m2"),
            (~use_latest).alias("fallback"),
        )
    )


# -- trends ---------------------------------------------------------------------------------


def _trends(sel: DataFrame, keys: list[str]) -> DataFrame:
    st = group_stats(sel, keys, extra_means={"avg_price": "trade_price"})
    return st.select(
        *keys,
        F.col("n").alias("transaction_count"),
        round_half_away("mean").alias("avg_price_m2"),
        F.col("median").alias("median_price_m2"),
        round_half_away("avg_price").alias("avg_price"),
    ).orderBy(*keys)


def price_trends_quarterly(sales: DataFrame, flags: DataFrame, f: SaleFilter = SaleFilter()) -> DataFrame:
    """Per sale quarter: count, mean and median price per m², mean total price."""
    return _trends(filter_sales(sales, flags, f), YEAR_QUARTER)


def price_trends_yearly(sales: DataFrame, flags: DataFrame, f: SaleFilter = SaleFilter()) -> DataFrame:
    """Per sale year: count, mean and median price per m², mean total price."""
    return _trends(filter_sales(sales, flags, f), ["transaction_year"])


def approx_price_trends(
    sales: DataFrame,
    flags: DataFrame,
    f: SaleFilter = SaleFilter(prefecture=None, municipalities=(), types=()),
    accuracy: int = 10_000,
) -> DataFrame:
    """Yearly trends for very large selections: exact count and mean, approximate median.

    ``percentile_approx`` keeps a fixed-size quantile sketch per group, merged map-side, so
    memory does not grow with the group; its rank error is at most ``n / accuracy``.
    """
    sel = filter_sales(sales, flags, f)
    return (
        sel.groupBy("transaction_year")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            round_half_away(F.avg("unit_price")).alias("avg_price_m2"),
            F.percentile_approx("unit_price", 0.5, accuracy).cast("int").alias("approx_median_price_m2"),
        )
        .orderBy("transaction_year")
    )


def municipality_type_trend(sales: DataFrame, municipality: str = "13103", type_id: int = 1) -> DataFrame:
    """Per sale quarter of one municipality and type id: count, mean and rounded median.

    Only sales without a price are left out; zero and very high prices stay.
    """
    sel = sales.where((F.col("municipality_code") == municipality) & (F.col("property_type_id") == type_id))
    st = group_stats(sel, YEAR_QUARTER)
    return st.select(
        *YEAR_QUARTER,
        F.col("n").alias("transactions"),
        round_half_away("mean").alias("avg_price_per_m2"),
        round_half_even("median", "long").alias("median"),
    ).orderBy(*YEAR_QUARTER)


# -- places -----------------------------------------------------------------------------------


def municipality_prices(
    sales: DataFrame,
    municipalities: DataFrame,
    prefecture: str = "13",
    types: Sequence[str] = (CONDO,),
    years: tuple[int, int] = (2005, 2025),
    latest_only: bool = False,
    min_count: int = 5,
) -> DataFrame:
    """Per known municipality of a prefecture: sales, mean and median price per m², dearest first."""
    if latest_only:
        years = (years[1], years[1])
    sel = sales.where(_place_type_year(prefecture, types, years) & valid_price())
    st = group_stats(sel, ["municipality_code"]).where(F.col("n") >= min_count)
    names = F.broadcast(municipalities.select(F.col("code").alias("municipality_code"), display_name().alias("name")))
    return (
        st.join(names, "municipality_code", "inner")
        .select(
            "municipality_code", "name", "n",
            round_half_away("mean").alias("avg_price_m2"),
            round_half_even("median").alias("median_price_m2"),
        )
        .orderBy(F.desc("median_price_m2"), "municipality_code")
    )


def ward_comparison(
    sales: DataFrame,
    municipalities: DataFrame,
    prefecture: str = "13",
    types: Sequence[str] = (CONDO,),
    years: tuple[int, int] = (2005, 2025),
    min_count: int = 11,
) -> DataFrame:
    """Per municipality English name (NULL is one group): sales, mean and median price per m²."""
    sel = sales.where(_place_type_year(prefecture, types, years) & valid_price())
    names = F.broadcast(municipalities.select(F.col("code").alias("municipality_code"), F.col("name_en").alias("ward")))
    named = sel.join(names, "municipality_code", "left")
    st = group_stats(named, ["ward"]).where(F.col("n") >= min_count)
    return st.select(
        "ward", "n", round_half_away("mean").alias("avg_price_m2"), F.col("median").alias("median_price_m2")
    ).orderBy(F.desc("avg_price_m2"), "ward")


def ward_average_prices(
    sales: DataFrame,
    municipalities: DataFrame,
    prefecture: str = "13",
    year: int = 2023,
    type_id: int = 1,
) -> DataFrame:
    """One prefecture, year and type id, per ward name: sales, mean price per m², mean price in millions."""
    sel = sales.where(
        (F.col("prefecture_code") == prefecture)
        & (F.col("transaction_year") == year)
        & (F.col("property_type_id") == type_id)
    )
    names = F.broadcast(municipalities.select(F.col("code").alias("municipality_code"), F.col("name_en").alias("ward")))
    return (
        sel.join(names, "municipality_code", "inner")
        .groupBy("ward")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            round_half_away(F.avg("unit_price")).alias("avg_price_m2"),
            F.round(F.avg("trade_price") / 1_000_000, 1).alias("avg_price_million"),
        )
        .orderBy(F.desc("avg_price_m2"), "ward")
    )


def district_rankings(
    sales: DataFrame,
    prefecture: str = "13",
    municipalities: Sequence[str] = (),
    types: Sequence[str] = (CONDO,),
    years: tuple[int, int] = (2005, 2025),
    limit: int = 50,
    min_count: int = 5,
) -> DataFrame:
    """The ``limit`` districts with the highest median price per m²."""
    sel = sales.where(
        _place_type_year(prefecture, types, years, municipalities)
        & valid_price()
        & F.col("district_name").isNotNull()
        & (F.col("district_name") != "")
    )
    st = group_stats(sel, ["district_name"]).where(F.col("n") >= min_count)
    return (
        st.select(
            "district_name", "n",
            round_half_away("mean").alias("avg_price_m2"),
            round_half_even("median").alias("median_price_m2"),
        )
        .orderBy(F.desc("median_price_m2"), "district_name")
        .limit(limit)
    )


def district_trends(
    sales: DataFrame,
    prefecture: str = "13",
    municipalities: Sequence[str] = ("13104",),
    districts: Sequence[str] | None = None,
    types: Sequence[str] = (CONDO,),
    years: tuple[int, int] = (2005, 2025),
    frequency: str = "quarterly",
    min_count: int = 3,
) -> DataFrame:
    """Per chosen district and sale period: sales, mean and median price per m².

    ``districts=None`` takes every non-empty district of the selection; an empty list gives
    no rows.
    """
    cond = _place_type_year(prefecture, types, years, municipalities) & valid_price()
    if districts is None:
        cond = cond & F.col("district_name").isNotNull() & (F.col("district_name") != "")
    else:
        cond = cond & F.col("district_name").isin(list(districts))
    period = YEAR_QUARTER if frequency == "quarterly" else ["transaction_year"]
    st = group_stats(sales.where(cond), ["district_name", *period]).where(F.col("n") >= min_count)
    quarter = F.col("transaction_quarter") if frequency == "quarterly" else F.lit(None).cast("int")
    return st.select(
        "district_name", "transaction_year", quarter.alias("transaction_quarter"), "n",
        round_half_away("mean").alias("avg_price_m2"), F.col("median").alias("median_price_m2"),
    ).orderBy("district_name", *YEAR_QUARTER)


def district_summary(trends: DataFrame) -> DataFrame:
    """Per district over its trend rows: mean of period medians, total sales, number of periods."""
    return trends.groupBy("district_name").agg(
        F.avg("median_price_m2").alias("mean_median_price_m2"),
        F.sum("n").cast("long").alias("total_n"),
        F.count(F.lit(1)).alias("periods"),
    ).orderBy("district_name")


def station_trends(
    sales: DataFrame,
    stations: DataFrame,
    prefecture: str = "13",
    station_codes: Sequence[str] | None = None,
    types: Sequence[str] = (CONDO,),
    years: tuple[int, int] = (2005, 2025),
    min_count: int = 3,
) -> DataFrame:
    """Per chosen station and sale quarter: sales, mean and median price per m².

    ``station_codes=None`` takes every station of the stations table; an empty list gives no rows.
    """
    cond = _place_type_year(prefecture, types, years) & valid_price()
    if station_codes is not None:
        cond = cond & F.col("nearest_station_code").isin(list(station_codes))
    known = F.broadcast(stations.select(F.col("code").alias("station_code"), display_name().alias("station_name")))
    sel = sales.where(cond).withColumnRenamed("nearest_station_code", "station_code")
    sel = sel.join(known.select("station_code"), "station_code", "left_semi")
    st = group_stats(sel, ["station_code", *YEAR_QUARTER]).where(F.col("n") >= min_count)
    return (
        st.join(known, "station_code", "inner")
        .select(
            "station_code", "station_name", *YEAR_QUARTER, "n",
            round_half_away("mean").alias("avg_price_m2"), F.col("median").alias("median_price_m2"),
        )
        .orderBy("station_code", *YEAR_QUARTER)
    )


def station_rankings(
    sales: DataFrame,
    stations: DataFrame,
    prefecture: str = "13",
    types: Sequence[str] = (CONDO,),
    years: tuple[int, int] = (2005, 2025),
    limit: int = 50,
    min_count: int = 10,
) -> DataFrame:
    """The ``limit`` stations with the highest median price per m²."""
    known = F.broadcast(stations.select(F.col("code").alias("station_code"), display_name().alias("station_name")))
    sel = sales.where(_place_type_year(prefecture, types, years) & valid_price())
    sel = sel.withColumnRenamed("nearest_station_code", "station_code").join(
        known.select("station_code"), "station_code", "left_semi"
    )
    st = group_stats(sel, ["station_code"]).where(F.col("n") >= min_count)
    return (
        st.join(known, "station_code", "inner")
        .select(
            "station_code", "station_name", "n",
            round_half_away("mean").alias("avg_price_m2"), round_half_even("median").alias("median_price_m2"),
        )
        .orderBy(F.desc("median_price_m2"), "station_code")
        .limit(limit)
    )


# -- distributions ---------------------------------------------------------------------------


def age_size_matrix(
    sales: DataFrame, flags: DataFrame, f: SaleFilter = SaleFilter(), min_count: int = 5
) -> DataFrame:
    """Mean price per m² by building age at sale and size band (NULL area counts as XL)."""
    sel = filter_sales(sales, flags, f).where(F.col("building_year").isNotNull())
    size = F.coalesce(band("area_m2", MATRIX_SIZE_CUTS, MATRIX_SIZE_LABELS), F.lit(MATRIX_SIZE_LABELS[-1]))
    return (
        sel.groupBy(
            (F.col("transaction_year") - F.col("building_year")).alias("building_age"), size.alias("size_band")
        )
        .agg(round_half_away(F.avg("unit_price")).alias("avg_price_m2"), F.count(F.lit(1)).alias("count"))
        .where(F.col("count") >= min_count)
        .orderBy("building_age", "size_band")
    )


def equal_width_bins(df: DataFrame, value: str, bins: int, keys: Sequence[str] = ()) -> DataFrame:
    """Equal-width histogram of ``value`` per group of ``keys``: bin, bin_low, bin_high, n.

    Bin of x is ``floor((x - lo) / (hi - lo) * bins) + 1``; the maximum falls in the last bin
    and a group whose values are all equal has one bin. Bounds come from a per-group
    min/max aggregate joined back, so no group is collected anywhere.
    """
    keys = list(keys)
    rows = df.where(F.col(value).isNotNull())
    if keys:
        bounds = rows.groupBy(*keys).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
        with_bounds = rows.join(bounds, keys, "inner")
    else:
        bounds = rows.agg(F.struct(F.min(value).alias("lo"), F.max(value).alias("hi"))).scalar()
        with_bounds = rows.withColumns({"_lo": bounds["lo"], "_hi": bounds["hi"]})
    lo, hi, x = (F.col(c).cast("double") for c in ("_lo", "_hi", value))
    raw = F.floor((x - lo) / (hi - lo) * F.lit(float(bins))) + 1
    binned = F.when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(bins))).cast("int")
    width = (F.col("_hi").cast("double") - F.col("_lo").cast("double")) / F.lit(float(bins))
    return (
        with_bounds.groupBy(*keys, binned.alias("bin"), "_lo", "_hi")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            *keys, "bin",
            (F.col("_lo").cast("double") + (F.col("bin") - 1) * width).alias("bin_low"),
            (F.col("_lo").cast("double") + F.col("bin") * width).alias("bin_high"),
            "n",
        )
        .orderBy(*keys, "bin")
    )


def price_histogram(sales: DataFrame, flags: DataFrame, f: SaleFilter = SaleFilter(), bins: int = 50) -> DataFrame:
    """Equal-width histogram of price per m² over every selected sale."""
    return equal_width_bins(filter_sales(sales, flags, f), "unit_price", bins)


def price_distribution_stats(sales: DataFrame, flags: DataFrame, f: SaleFilter = SaleFilter()) -> DataFrame:
    """One row: count, exact median, mean and sample standard deviation of price per m²."""
    sel = filter_sales(sales, flags, f)
    moments = sel.agg(
        F.struct(F.avg("unit_price").alias("mean"), F.stddev_samp("unit_price").alias("stddev"))
    ).scalar()
    return whole_median(sel, "unit_price").select(
        "n", "median", moments["mean"].alias("mean"), moments["stddev"].alias("stddev")
    )


def regression_x(name: str) -> Column:
    """Explanatory variable of the price regression: age at sale, area, build year or sale year."""
    if name == "age":
        return F.col("transaction_year") - F.col("building_year")
    if name in ("area_m2", "building_year", "transaction_year"):
        return F.col(name)
    raise ValueError(f"unknown regression variable {name!r}")


def price_regression(
    sales: DataFrame,
    flags: DataFrame,
    f: SaleFilter = SaleFilter(),
    x: str = "age",
    y: str = "unit_price",
    overall_min: int = 11,
) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` per structure and over all kept sales.

    One aggregation over ``rollup(structure)`` yields both scopes; ``grouping_id`` tells them
    apart. A line needs at least two points and a non-constant ``x``.
    """
    xs = regression_x(x).cast("double")
    rows = filter_sales(sales, flags, f).select("structure", xs.alias("x"), F.col(y).cast("double").alias("y"))
    rows = rows.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    if x == "age":
        rows = rows.where(F.col("x").between(0, 60))
    lines = rows.rollup("structure").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("n"),
        F.min("x").alias("_xmin"),
        F.max("x").alias("_xmax"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("r2"),
    )
    overall = F.col("_g") == 1
    keep = (F.col("_xmin") < F.col("_xmax")) & F.when(overall, F.col("n") >= overall_min).otherwise(F.col("n") >= 2)
    return lines.where(keep).select(
        F.when(overall, F.lit("overall")).otherwise(F.lit("structure")).alias("scope"),
        F.when(overall, F.lit(None).cast("string")).otherwise(F.col("structure")).alias("structure"),
        "n", "slope", "intercept", "r2",
    ).orderBy("scope", "structure")


# -- listings ----------------------------------------------------------------------------------

RECENT_COLUMNS = (
    "id", "transaction_year", "transaction_quarter", "municipality_code", "district_name",
    "property_type_raw", "trade_price", "unit_price", "area_m2", "building_year", "floor_plan", "structure",
)


def recent_transactions(
    sales: DataFrame,
    flags: DataFrame,
    rates: DataFrame,
    f: SaleFilter = SaleFilter(),
    currency: str = "JPY",
    tsubo: bool = False,
    limit: int = 100,
) -> DataFrame:
    """The newest ``limit`` selected sales, prices shown at each sale's own quarter rate."""
    from parcelytics.operators.currency import convert_at_quarter_rate

    newest = (
        filter_sales(sales, flags, f)
        .select(*RECENT_COLUMNS)
        .orderBy(F.desc("transaction_year"), F.desc_nulls_last("transaction_quarter"), "id")
        .limit(limit)
    )
    shown = convert_at_quarter_rate(
        newest, rates, currency,
        {"display_trade_price": "trade_price", "display_unit_price": "unit_price"},
        per_tsubo=("display_unit_price",) if tsubo else (),
    )
    return shown.select(*RECENT_COLUMNS, "display_trade_price", "display_unit_price").orderBy(
        F.desc("transaction_year"), F.desc_nulls_last("transaction_quarter"), "id"
    )


def sample_transactions(
    sales: DataFrame, flags: DataFrame, f: SaleFilter = SaleFilter(), size: int = 5000, seed: int = 0
) -> DataFrame:
    """A uniform random sample of up to ``size`` selected sales, repeatable for a seed.

    Rows are ranked by a seeded 64-bit hash of the id, so the pick does not depend on the
    partitioning, and the ``size`` smallest hashes are kept. Counts per leading bits of the
    hash first show in which slice the last of them lies, so only rows up to that slice are
    sorted.
    """
    sel = filter_sales(sales, flags, f)
    age = F.col("transaction_year") - F.col("building_year")
    rank = F.xxhash64(F.lit(seed), F.col("id"))
    piece = F.shiftright(rank, 48)
    counts = sel.groupBy(piece.alias("slice")).agg(F.count(F.lit(1)).alias("n"))
    up_to = counts.select("slice", F.sum("n").over(Window.orderBy("slice")).alias("n"))
    last = up_to.where(F.col("n") >= size).agg(F.min("slice")).scalar()
    return (
        sel.where(piece <= F.coalesce(last, F.lit(1 << 15)))
        .orderBy(rank, "id")
        .limit(size)
        .select(
            "id", "transaction_year", "unit_price", "trade_price", "area_m2", "building_year",
            age.cast("int").alias("building_age"), "floor_plan", "municipality_code", "structure",
        )
    )
