"""Explicit schemas of the stored tables and of the raw feed.

Every read in the library passes one of these, so a missing or re-typed column fails at
the scan instead of producing silently different numbers downstream.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


S, I, L = StringType(), IntegerType(), LongType()

TRANSACTIONS = _struct(
    ("id", L, False),
    ("source_hash", S, True),
    ("price_classification", S, True),
    ("prefecture_code", S, False),
    ("municipality_code", S, True),
    ("district_name", S, True),
    ("nearest_station_code", S, True),
    ("property_type_id", I, True),
    ("property_type_raw", S, True),
    ("trade_price", L, True),
    ("unit_price", I, True),
    ("price_per_tsubo", I, True),
    ("area_m2", DecimalType(10, 2), True),
    ("total_floor_area_m2", DecimalType(10, 2), True),
    ("balcony_area_m2", DecimalType(8, 2), True),
    ("floor_plan", S, True),
    ("building_year", I, True),
    ("building_age", I, True),
    ("floor_number", I, True),
    ("structure", S, True),
    ("land_shape", S, True),
    ("frontage_m", DecimalType(6, 2), True),
    ("road_direction", S, True),
    ("road_type", S, True),
    ("road_width_m", DecimalType(5, 2), True),
    ("city_planning", S, True),
    ("coverage_ratio", I, True),
    ("floor_area_ratio", I, True),
    ("transaction_year", I, False),
    ("transaction_quarter", I, True),
    ("transaction_period", S, True),
    ("renovation", S, True),
    ("remarks", S, True),
    ("price_category", S, True),
    ("size_category", S, True),
    ("age_category", S, True),
    ("created_at", TimestampType(), True),
    ("updated_at", TimestampType(), True),
)

FEED_RESPONSES = _struct(
    ("response_id", L, False),
    ("file_path", S, False),
    ("prefecture_code", S, False),
    ("request_year", I, False),
    ("request_quarter", I, False),
    ("landed_at", TimestampType(), False),
    ("http_status", I, False),
)

# The 23 raw fields of one feed record, all read as text.
RAW_FIELDS = (
    "Type", "MunicipalityCode", "Municipality", "DistrictName", "TradePrice", "UnitPrice",
    "Area", "TotalFloorArea", "BuildingYear", "Period", "PriceCategory", "FloorPlan",
    "Structure", "LandShape", "Frontage", "Direction", "Classification", "Breadth",
    "CityPlanning", "CoverageRatio", "FloorAreaRatio", "Renovation", "Remarks",
)

RAW_RECORD = StructType([StructField(f, S, True) for f in RAW_FIELDS])

FEED_RECORDS = StructType(
    [StructField("response_id", L, False), StructField("record_pos", I, False)]
    + list(RAW_RECORD.fields)
)

DATA_QUALITY_FLAGS = _struct(
    ("id", L, False),
    ("transaction_id", L, False),
    ("issue_code", S, False),
    ("issue_description", S, True),
    ("notes", S, True),
    ("reviewed", BooleanType(), True),
    ("created_at", TimestampType(), True),
)

SUBJECTS = _struct(
    ("subject_id", L, False),
    ("listing_price", L, True),
    ("purchase_price", L, True),
    ("municipality_code", S, False),
    ("property_type_raw", S, False),
    ("district", S, True),
    ("floor_plan", S, True),
    ("area_m2", DecimalType(10, 2), False),
    ("building_year", I, True),
    ("purchase_year", I, True),
)

PREFECTURES = _struct(("code", S, False), ("name_ja", S, False), ("name_en", S, False))

MUNICIPALITIES = _struct(
    ("code", S, False), ("prefecture_code", S, False), ("name_ja", S, False), ("name_en", S, True)
)

STATIONS = _struct(
    ("code", S, False),
    ("name_ja", S, False),
    ("name_en", S, True),
    ("municipality_code", S, True),
    ("latitude", DecimalType(9, 6), True),
    ("longitude", DecimalType(9, 6), True),
)

PROPERTY_TYPES = _struct(("id", I, False), ("name_ja", S, False), ("name_en", S, False), ("category", S, True))

FX_RATES = _struct(
    ("currency", S, False),
    ("year", I, False),
    ("quarter", I, False),
    ("rate", DecimalType(12, 8), False),
    ("rate_date", DateType(), True),
    ("updated_at", TimestampType(), True),
)

FX_DAILY = _struct(("currency", S, False), ("day", DateType(), False), ("rate", DecimalType(12, 8), False))

ARCHIVED_FLAGS = _struct(
    ("id", L, False),
    ("transaction_id", L, False),
    ("issue_code", S, False),
    ("reviewed", BooleanType(), True),
    ("created_at", TimestampType(), True),
    ("archived_at", TimestampType(), True),
)

LANDED_FILES = _struct(("file_id", L, False), ("path", S, False), ("landed_at", TimestampType(), False), ("body", S, True))

TABLES: dict[str, StructType] = {
    "transactions": TRANSACTIONS,
    "landed_files": LANDED_FILES,
    "feed_responses": FEED_RESPONSES,
    "feed_records": FEED_RECORDS,
    "data_quality_flags": DATA_QUALITY_FLAGS,
    "archived_flags": ARCHIVED_FLAGS,
    "subjects": SUBJECTS,
    "prefectures": PREFECTURES,
    "municipalities": MUNICIPALITIES,
    "stations": STATIONS,
    "property_types": PROPERTY_TYPES,
    "fx_rates": FX_RATES,
    "fx_daily": FX_DAILY,
}
