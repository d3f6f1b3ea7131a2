"""The dashboard filter set, one option at a time, against the same predicate in DuckDB."""

from __future__ import annotations

import pytest

from compare import diff, duckdb_rows, spark_rows
from parcelytics.operators.filters import SaleFilter, filter_transactions
from parcelytics.plans import analyses

COLUMNS = ("id, prefecture_code, municipality_code, district_name, property_type_raw, transaction_year, "
           "transaction_quarter, unit_price, trade_price, area_m2")
CRITICAL = ("'sentinel_area_9999', 'sentinel_area_8888', 'sentinel_price_extreme_low', 'missing_both_location'")
EXCLUDE = f"id NOT IN (SELECT transaction_id FROM data_quality_flags WHERE issue_code IN ({CRITICAL}))"
CAP = "unit_price > 0 AND unit_price < 50000000"

CASES = {
    "no_municipality_data": (
        SaleFilter(prefecture="01", municipalities=(), no_municipality_data=True, types=()),
        f"prefecture_code = '01' AND municipality_code IS NULL AND {EXCLUDE}",
    ),
    "ranges": (
        SaleFilter(prefecture="13", municipalities=(), year_range=(2015, 2020), building_year_range=(1990, 2010),
                   price_range=(10, 60), price_m2_range=(30, 150), area_range=(40, 90)),
        "prefecture_code = '13' AND property_type_raw = 'Pre-owned Condominiums, etc.' "
        "AND transaction_year BETWEEN 2015 AND 2020 AND building_year BETWEEN 1990 AND 2010 "
        "AND trade_price BETWEEN 10000000 AND 60000000 AND unit_price BETWEEN 300000 AND 1500000 "
        f"AND area_m2 BETWEEN 40 AND 90 AND {EXCLUDE}",
    ),
    "lists": (
        SaleFilter(prefecture="13", municipalities=("13103", "13104", "13113"), types=(),
                   structures=("RC", "SRC"), floor_plans=("2LDK", "3LDK"), quality="all"),
        "prefecture_code = '13' AND municipality_code IN ('13103', '13104', '13113') "
        "AND structure IN ('RC', 'SRC') AND floor_plan IN ('2LDK', '3LDK')",
    ),
    "stations_and_districts": (
        SaleFilter(prefecture=None, municipalities=(), types=(), quality="all",
                   stations=("13103S001", "13104S002"), districts=("Akasaka", "Roppongi")),
        "(nearest_station_code IN ('13103S001', '13104S002') AND district_name IN ('Akasaka', 'Roppongi'))",
    ),
    "only_suspicious": (
        SaleFilter(prefecture=None, municipalities=(), types=(), quality="only_suspicious"),
        "id IN (SELECT transaction_id FROM data_quality_flags)",
    ),
    "all_nationwide": (
        SaleFilter(prefecture=None, municipalities=(), types=(), quality="all"),
        "TRUE",
    ),
    "unknown_mode_filters_nothing": (
        SaleFilter(prefecture="27", municipalities=(), types=(), quality="no-such-mode"),
        "prefecture_code = '27'",
    ),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("case", sorted(CASES))
def test_filter_option(spark, data_root, case, scale):
    base = str(data_root / scale)
    f, where = CASES[case]
    t = analyses.tables(spark, base)
    sql = f"SELECT {COLUMNS} FROM transactions WHERE {CAP} AND {where}"
    got = spark_rows(filter_transactions(t.transactions, t.data_quality_flags, f))
    assert diff(got, duckdb_rows(base, sql)) is None
    assert case == "stations_and_districts" or got[1], "the case should select some rows"
