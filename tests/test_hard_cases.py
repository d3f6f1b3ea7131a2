"""Rows worked out by hand: records at the edge of their types, samples, medians and cohorts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from tables import rows, sale

from parcelytics.operators import cohorts, market, valuation
from parcelytics.operators.filters import SaleFilter
from parcelytics.plans import loading
from parcelytics.sources.store import TableStore


def test_a_load_stores_good_records_beside_bad_ones(spark, data_root, tmp_path):
    base = tmp_path / "data"
    for table in ("prefectures", "municipalities", "transactions"):
        spark.read.parquet(str(data_root / "sf0.001" / f"{table}.parquet")).write.parquet(str(base / f"{table}.parquet"))
    rows(spark, "feed_responses", {
        "response_id": 1, "file_path": "a.json", "prefecture_code": "13", "request_year": 2024, "request_quarter": 0,
        "landed_at": dt.datetime(2024, 5, 1), "http_status": 200,
    }).write.parquet(str(base / "feed_responses.parquet"))
    # Made up for the test: each record but the first has one value that is hard to store.
    record = {"response_id": 1, "MunicipalityCode": "13103", "Type": "Residential Land", "TradePrice": "5000000", "Area": "50", "Period": "1st quarter 2024"}
    hard = [{}, {"CoverageRatio": "9999999999"}, {"BuildingYear": "Heisei 9223372036854775807"}, {"TradePrice": "9007199254740993"}, {"Area": "99999999.999"}, {"UnitPrice": "1e19"}, {"UnitPrice": "-99999999999999999999999"}]
    rows(spark, "feed_records", *(record | h | {"record_pos": i, "DistrictName": f"Hard {i}"} for i, h in enumerate(hard))).write.parquet(str(base / "feed_records.parquet"))

    store = TableStore(spark, str(base), str(tmp_path / "warehouse"))
    assert [r["new"] for r in loading.load_partition(store).collect()] == [2]
    stored = {r["district_name"]: r for r in store.read("transactions").where("district_name like 'Hard %'").collect()}
    assert set(stored) == {"Hard 0", "Hard 1"}
    assert stored["Hard 1"]["coverage_ratio"] is None
    reasons = {r["record_pos"]: r for r in spark.read.parquet(*store.keyed_paths("quarantine")).collect()}
    assert reasons[2]["reasons"] == ["out_of_range_building_age", "out_of_range_building_year"]
    assert (reasons[3]["reasons"], reasons[3]["trade_price"]) == (["out_of_range_unit_price"], 9007199254740993)
    assert reasons[4]["reasons"] == ["out_of_range_area_m2"]
    assert reasons[5]["reasons"] == reasons[6]["reasons"] == ["out_of_range_unit_price"]


@pytest.mark.parametrize(("matching", "flagged", "size", "expected"), [(0, 0, 5, 0), (4, 4, 5, 0), (3, 0, 5, 3), (40, 10, 5, 5), (40, 10, 30, 30)])
def test_sample_size(spark, matching, flagged, size, expected):
    sales = rows(spark, "transactions", sale(-1, prefecture_code="01"), *(sale(i) for i in range(matching)))
    flags = rows(spark, "data_quality_flags", *({"id": i, "transaction_id": i, "issue_code": "sentinel_area_9999"} for i in range(flagged)))
    found = [r["id"] for r in market.sample_transactions(sales, flags, SaleFilter(types=()), size).collect()]
    assert len(found) == len(set(found)) == expected
    assert all(i >= flagged for i in found)


def test_latest_median_picks_the_quarter_and_falls_back(spark):
    old = [sale(1, transaction_year=2023, unit_price=100), sale(2, transaction_year=2023, unit_price=300)]
    newest = [sale(3, unit_price=500, district_name="A"), sale(4, unit_price=900, nearest_station_code="S")]
    capped = sale(5, transaction_quarter=2, unit_price=60_000_000)

    def shown(*sales, **options):
        return tuple(market.latest_median(rows(spark, "transactions", *sales), types=(), **options).first())[2:]

    assert shown(*old, *newest) == ("2024 Q1", 700.0, False)
    assert shown(*old, *newest, districts=("A",)) == ("2024 Q1", 500.0, False)
    assert shown(*old, *newest, stations=("S",)) == ("2024 Q1", 900.0, False)
    assert shown(*old, *newest, capped) == ("2025 Q4", 400.0, True)


def test_cohorts_take_every_filter_and_chosen_bands(spark):
    sales = rows(spark, "transactions", sale(1, structure="RC"), sale(2, structure="W"), sale(3, structure="RC", building_year=2004))
    chosen = SaleFilter(municipalities=(), types=(), structures=("RC",))
    assert {r["id"]: r["cohort"] for r in cohorts.cohort_rows(sales, types=(), more=chosen).collect()} == {1: "10yr", 3: "20yr"}
    assert [r["id"] for r in cohorts.cohort_rows(sales, types=(), more=chosen, shown=("20yr",)).collect()] == [3]


def test_a_subject_without_area_gets_no_verdict(spark):
    place = {"municipality_code": "13103", "property_type_raw": "Residential Land", "listing_price": 100}
    subjects = rows(spark, "subjects", place | {"subject_id": 1, "area_m2": Decimal(0)}, place | {"subject_id": 2, "area_m2": Decimal(10)})
    comparables = spark.createDataFrame([(s, 10) for s in (1, 2) for _ in range(3)], "subject_id long, unit_price int")
    found = {r["subject_id"]: r for r in valuation.check_listing(subjects, comparables).collect()}
    assert (found[1]["diff_pct"], found[1]["verdict"], found[1]["price_class"]) == (None, None, None)
    assert found[2]["diff_pct"] == 0
