"""Ready-to-run analyses over a dataset folder, with the dashboard's default parameters.

Each function takes a session and the folder holding the tables (``<folder>/<table>.parquet``)
and returns a lazy DataFrame. Parameters other than the defaults are reached through the
operator functions these call.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelytics.functions.lookups import COHORT_SIZE_LABELS
from parcelytics.operators import (
    cohorts,
    currency,
    facets,
    filters,
    ingest,
    insights,
    integrity,
    market,
    price_index,
    quality,
    raw_feed,
    revisions,
    valuation,
)
from parcelytics.sources.schemas import TABLES
from parcelytics.sources.store import TableStore, new_run_dir


class _Tables:
    def __init__(self, spark: SparkSession, base_dir: str):
        self._store = TableStore(spark, base_dir)

    def __getattr__(self, name: str) -> DataFrame:
        return self._store.read(name)


def tables(spark: SparkSession, base_dir: str) -> _Tables:
    """Attribute access to the dataset's tables, e.g. ``tables(spark, d).transactions``."""
    return _Tables(spark, base_dir)


_CRITICAL_SALES: dict[tuple, str] = {}


def critical_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sales behind critical flags, found once and read from storage by all later analyses.

    They are stored in the session's shared folder, and anew after a change of the sales or flags.
    """
    store = TableStore(spark, base_dir)
    key = (spark.sparkContext.applicationId, store.state("transactions", "data_quality_flags"))
    if key not in _CRITICAL_SALES:
        path = f"{new_run_dir(spark, 'critical_sales')}/critical_sales"
        filters.critical_sales(store.read("transactions"), store.read("data_quality_flags")).write.parquet(path)
        _CRITICAL_SALES[key] = path
    return spark.read.schema(TABLES["transactions"]).parquet(_CRITICAL_SALES[key])


# -- selection and headline numbers ---------------------------------------------------------------


def filter_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return filters.filter_transactions(t.transactions, t.data_quality_flags)


def regression_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return filters.regression_extract(tables(spark, base_dir).transactions)


def market_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return market.market_summary(t.transactions, t.data_quality_flags)


def latest_median(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.latest_median(tables(spark, base_dir).transactions)


def price_trends_quarterly(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return market.price_trends_quarterly(t.transactions, t.data_quality_flags)


def price_trends_yearly(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return market.price_trends_yearly(t.transactions, t.data_quality_flags)


def approx_price_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return market.approx_price_trends(t.transactions, t.data_quality_flags)


def municipality_type_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.municipality_type_trend(tables(spark, base_dir).transactions)


def municipality_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return market.municipality_prices(t.transactions, t.municipalities)


def ward_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return market.ward_comparison(t.transactions, t.municipalities)


def ward_average_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return market.ward_average_prices(t.transactions, t.municipalities)


def district_rankings(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.district_rankings(tables(spark, base_dir).transactions)


def district_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.district_trends(tables(spark, base_dir).transactions)


def district_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.district_summary(district_trends(spark, base_dir))


def station_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return market.station_trends(t.transactions, t.stations)


def station_rankings(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return market.station_rankings(t.transactions, t.stations)


def age_size_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return market.age_size_matrix(t.transactions, t.data_quality_flags)


def price_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return market.price_histogram(t.transactions, t.data_quality_flags)


def price_distribution_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return market.price_distribution_stats(t.transactions, t.data_quality_flags)


def price_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return market.price_regression(t.transactions, t.data_quality_flags)


def recent_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return market.recent_transactions(t.transactions, t.data_quality_flags, t.fx_rates)


def sample_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return market.sample_transactions(t.transactions, t.data_quality_flags)


# -- currency and units ----------------------------------------------------------------------------


def convert_currency_historical(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return currency.convert_currency_historical(t.transactions, t.fx_rates)


def convert_currency_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return currency.convert_currency_latest(municipality_prices(spark, base_dir), t.fx_rates)


def convert_tsubo(spark: SparkSession, base_dir: str) -> DataFrame:
    return currency.convert_tsubo(tables(spark, base_dir).transactions)


def price_trends_converted(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return currency.price_trends_converted(price_trends_quarterly(spark, base_dir), t.fx_rates)


# -- filter menus ------------------------------------------------------------------------------------


def list_prefectures(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return facets.list_prefectures(t.prefectures, t.transactions)


def list_municipalities(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return facets.list_municipalities(t.municipalities, t.transactions)


def list_districts(spark: SparkSession, base_dir: str) -> DataFrame:
    return facets.list_districts(tables(spark, base_dir).transactions)


def list_unassigned_districts(spark: SparkSession, base_dir: str) -> DataFrame:
    return facets.list_unassigned_districts(tables(spark, base_dir).transactions)


def search_districts(spark: SparkSession, base_dir: str) -> DataFrame:
    return facets.search_districts(tables(spark, base_dir).transactions)


def list_attribute_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return facets.list_attribute_values(tables(spark, base_dir).transactions)


def year_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return facets.year_bounds(tables(spark, base_dir).transactions)


def list_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return facets.list_stations(t.stations, t.municipalities, t.transactions)


# -- cohorts ----------------------------------------------------------------------------------------


def cohort_by_age(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.cohort_stats(cohorts.cohort_rows(tables(spark, base_dir).transactions, "age"))


def cohort_by_size(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.cohort_stats(cohorts.cohort_rows(tables(spark, base_dir).transactions, "size"))


def cohort_by_price(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.cohort_stats(cohorts.cohort_rows(tables(spark, base_dir).transactions, "price"))


def cohort_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.cohort_volume(cohorts.cohort_rows(tables(spark, base_dir).transactions, "age"))


def cohort_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.cohort_summary(cohort_by_age(spark, base_dir))


# -- insights ---------------------------------------------------------------------------------------


def _insight(fn):
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        return fn(tables(spark, base_dir).transactions, critical_sales(spark, base_dir))

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


renovation_premium = _insight(insights.renovation_premium)
volume_price_history = _insight(insights.volume_price_history)
depreciation_curve = _insight(insights.depreciation_curve)
structure_premium = _insight(insights.structure_premium)
seasonality = _insight(insights.seasonality)
deal_type_discount = _insight(insights.deal_type_discount)
land_shape_prices = _insight(insights.land_shape_prices)
road_width_prices = _insight(insights.road_width_prices)
price_bracket_shares = _insight(insights.price_bracket_shares)
zoning_density_prices = _insight(insights.zoning_density_prices)
city_comparison = _insight(insights.city_comparison)
capital_premium = _insight(insights.capital_premium)
property_type_trends = _insight(insights.property_type_trends)


def top_ward_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return insights.top_ward_trends(t.transactions, critical_sales(spark, base_dir), t.municipalities)


def regional_yoy(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return insights.regional_yoy(t.transactions, critical_sales(spark, base_dir), t.prefectures)


# -- data quality -------------------------------------------------------------------------------------


def detect_quality_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.detect_quality_issues(tables(spark, base_dir).transactions)


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return quality.quality_report(t.transactions, t.data_quality_flags)


def quality_by_issue(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return quality.quality_by_issue(t.transactions, t.data_quality_flags)


def multi_issue_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.multi_issue_records(tables(spark, base_dir).transactions)


def suspicious_records(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return quality.suspicious_records(t.transactions, t.data_quality_flags)


def location_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return quality.location_completeness(t.transactions, t.data_quality_flags)


# -- valuation ---------------------------------------------------------------------------------------


def find_comparables(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return valuation.find_comparables(t.subjects, t.transactions)


def valuation_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far values from comparables are off for the sales of 2024."""
    return valuation.valuation_backtest(tables(spark, base_dir).transactions)


def estimate_value(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return valuation.estimate_value(t.subjects, valuation.find_comparables(t.subjects, t.transactions))


def check_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return valuation.check_listing(t.subjects, valuation.find_comparables(t.subjects, t.transactions))


def comparables_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return valuation.comparables_histogram(valuation.find_comparables(t.subjects, t.transactions))


def similar_property_index(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return valuation.similar_property_index(t.subjects, t.transactions)


def track_value(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    index = valuation.similar_property_index(t.subjects, t.transactions)
    return valuation.track_value(t.subjects, index, t.transactions)


# -- feed typing (read-only) ---------------------------------------------------------------------------


def _typed_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return ingest.derive_fields(ingest.normalize_records(ingest.landed_records(t.feed_records, t.feed_responses)))


def normalize_records(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    landed = ingest.landed_records(t.feed_records, t.feed_responses)
    return ingest.normalize_records(landed).select(*ingest.NORMALIZED_COLUMNS)


def derive_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return _typed_feed(spark, base_dir).select(*ingest.DERIVED_COLUMNS)


def checked_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every typed feed record with the reasons for which it cannot be stored."""
    return ingest.validation_reasons(_typed_feed(spark, base_dir), tables(spark, base_dir).prefectures)


def load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.load_audit(tables(spark, base_dir).transactions)



# -- further analyses ----------------------------------------------------------------------------------


def district_yoy(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.district_yoy(tables(spark, base_dir).transactions)


def read_raw_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw records of all landed response files."""
    return raw_feed.read_raw_feed(tables(spark, base_dir).landed_files)


def check_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Broken references and repeated keys of the stored tables."""
    return integrity.check_constraints(TableStore(spark, base_dir).read)


def price_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales priced far from similar ones nearby."""
    t = tables(spark, base_dir)
    return quality.price_outliers(t.transactions, t.data_quality_flags)


def sale_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Descriptive fields that the publisher has revised since a sale was stored."""
    t = tables(spark, base_dir)
    return revisions.sale_revisions(t.transactions, t.feed_records, t.feed_responses)


def withdrawn_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored sales that the publisher has withdrawn or replaced."""
    t = tables(spark, base_dir)
    return revisions.withdrawn_sales(t.transactions, t.feed_records, t.feed_responses)


def quality_adjusted_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly condominium price index of each prefecture, adjusted for the mix of sales."""
    t = tables(spark, base_dir)
    return price_index.quality_adjusted_index(t.transactions, t.data_quality_flags)


def latest_available_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    from parcelytics.plans.loading import latest_published_quarter

    return latest_published_quarter(tables(spark, base_dir).feed_responses, dt.date(2026, 1, 9))


def price_trends_yearly_converted(spark: SparkSession, base_dir: str) -> DataFrame:
    return currency.yearly_trends_converted(price_trends_yearly(spark, base_dir), tables(spark, base_dir).fx_rates)


def rejection_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    checked = ingest.validation_reasons(_typed_feed(spark, base_dir), tables(spark, base_dir).prefectures)
    return ingest.rejection_summary(checked)


# The dashboard's filters as a user sets them for a cohort chart of newer concrete condominiums.
COHORT_CHART = filters.SaleFilter(
    municipalities=(), structures=("RC", "SRC"), year_range=(2010, 2025), building_year_range=(1975, 2025),
    price_range=(5, 300), price_m2_range=(10, 400), area_range=(20, 150),
)


def cohort_trends_converted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size cohorts of a filtered selection, only the chosen bands, in US dollars per tsubo."""
    t = tables(spark, base_dir)
    rows = cohorts.cohort_rows(t.transactions, "size", municipalities=(), years=(2010, 2025), more=COHORT_CHART, shown=COHORT_SIZE_LABELS[1:4])
    return currency.cohort_trends_converted(cohorts.cohort_stats(rows), t.fx_rates)


def district_trends_converted(spark: SparkSession, base_dir: str) -> DataFrame:
    """District trends in US dollars per tsubo."""
    return currency.district_trends_converted(district_trends(spark, base_dir), tables(spark, base_dir).fx_rates)


def quality_flags_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flags per issue code and month of creation, archived ones included."""
    t = tables(spark, base_dir)
    return quality.flags_history(t.data_quality_flags, t.archived_flags)
