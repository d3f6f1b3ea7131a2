"""Revised, withdrawn and newly added sales, and the index that follows them, worked out by hand.

All records are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import Decimal

import numpy as np
import pytest
from tables import dataset, rows, sale
from parcelytics.operators import price_index
from parcelytics.plans import loading, maintenance, monthly
from parcelytics.sources.store import TableStore

DAY = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
CONDO = "Pre-owned Condominiums, etc."


def response(i, day=0, **values):
    return {"response_id": i, "file_path": f"{i}.json", "prefecture_code": "13", "request_year": 2024, "request_quarter": 0,
            "landed_at": DAY + dt.timedelta(days=day), "http_status": 200} | values


def record(response_id, pos, district, **values):
    return {"response_id": response_id, "record_pos": pos, "MunicipalityCode": "13103", "Type": CONDO, "DistrictName": district,
            "TradePrice": "5000000", "Area": "50", "Period": "1st quarter 2024", "BuildingYear": "2014"} | values


def condos(municipality, year, n, level, first, **values):
    """Sales whose price follows size and age exactly, times ``level``."""
    out = []
    for i in range(n):
        area, age = 30 + 7 * (i % 9), 3 + 5 * (i % 7)
        price = level * math.exp(13 - 0.2 * math.log(area) - 0.01 * age + 0.0001 * age * age)
        out.append(sale(first + i, property_type_id=1, municipality_code=municipality, transaction_year=year, area_m2=Decimal(area), building_year=year - age, unit_price=round(price)) | values)
    return out


def test_index_follows_prices_and_not_the_mix(spark):
    # The dear municipality sells more each year, while prices rise by a tenth.
    sales = [*condos("13101", 2020, 60, 1.0, 0), *condos("13103", 2020, 10, 3.0, 100), *condos("13101", 2021, 10, 1.1, 200), *condos("13103", 2021, 60, 3.3, 300)]
    sales += condos("13999", 2023, 30, 1.0, 400)  # sold nowhere else, in no other year
    sales += condos("27101", 2020, 20, 1.0, 500, prefecture_code="27")  # too few
    flagged = condos("13101", 2021, 5, 0.001, 900)
    flags = rows(spark, "data_quality_flags", *({"id": s["id"], "transaction_id": s["id"], "issue_code": "sentinel_price_extreme_low"} for s in flagged))
    found = price_index.quality_adjusted_index(rows(spark, "transactions", *sales, *flagged), flags, min_sales=100).collect()
    assert [tuple(r)[:3] for r in found] == [("13", 2020, 70), ("13", 2021, 70), ("13", 2023, 30)]
    assert [r["adjusted_index"] for r in found] == [pytest.approx(100), pytest.approx(110, rel=1e-4), None]
    middle = [np.median([s["unit_price"] for s in sales if s["prefecture_code"] == "13" and s["transaction_year"] == y]) for y in (2020, 2021, 2023)]
    assert [r["median_index"] for r in found] == pytest.approx([100 * m / middle[0] for m in middle])


def test_index_needs_build_years_that_vary(spark):
    # With one build year for all, age and year can't be told apart.
    sales = [s | {"building_year": 2000} for y in (2020, 2021, 2022, 2023, 2024) for s in condos("13101", y, 30, 1.0, y * 100)]
    found = price_index.quality_adjusted_index(rows(spark, "transactions", *sales), rows(spark, "data_quality_flags"), min_sales=1).collect()
    assert [r["adjusted_index"] for r in found] == [pytest.approx(100), None, None, None, None]


def monthly_dataset(spark, folder):
    fields = {"Type": CONDO, "MunicipalityCode": "13103", "Area": "50", "Period": "1st quarter 2024"}
    new = [fields | {"DistrictName": str(i), "TradePrice": str(50 * price)} for i, price in enumerate((100, 300, 19))]  # the last is flagged
    path = "landing/prefecture_code=13/request_year=2024/request_quarter=0/a.json"
    files = [{"file_id": 1, "path": path, "landed_at": DAY, "body": json.dumps({"data": new})},
             {"file_id": 2, "path": path.replace("2024", "2012"), "landed_at": DAY, "body": json.dumps({"data": [fields | {"TradePrice": "500", "DistrictName": "x"}]})}]
    stored = [sale(1, unit_price=500), sale(2, unit_price=700), sale(3, unit_price=1, trade_price=5), sale(4, unit_price=9, transaction_year=2019)]
    return dataset(spark, folder, transactions=stored, landed_files=files, prefectures=[{"code": "13", "name_ja": "東京都", "name_en": "Tokyo"}],
                   fx_daily=[{"currency": "EUR", "day": dt.date(2024, 2, 14), "rate": Decimal("0.006")}])


# Sale 3 gets a flag in this run, so neither median counts it.
REPORT = [("13", 2012, 0, 1, 1, None, None), ("13", 2024, 3, 3, 1, 600.0, 400.0)]


def test_monthly_update_reports_changes_once(spark, tmp_path):
    store = TableStore(spark, monthly_dataset(spark, tmp_path / "data"), str(tmp_path / "warehouse"))
    assert [tuple(r) for r in monthly.monthly_update(store).collect()] == REPORT
    assert sorted(r["issue_code"] for r in store.read("data_quality_flags").collect()) == ["sentinel_price_extreme_low"] * 3
    assert store.read("fx_rates").count() == 9  # quarters from that day on
    assert monthly.monthly_update(store).count() == 0
    assert (store.read("transactions").count(), store.read("data_quality_flags").count(), store.read("fx_rates").count()) == (8, 3, 9)


@pytest.mark.parametrize("step", [(loading, "refresh_fx_rates"), (monthly, "flag_new_issues"), (maintenance, "write_summaries")])
def test_a_stopped_update_is_completed_by_the_next(spark, tmp_path, monkeypatch, step):
    store = TableStore(spark, monthly_dataset(spark, tmp_path / "data"), str(tmp_path / "warehouse"))

    def stop(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as broken:
        broken.setattr(*step, stop)
        with pytest.raises(KeyboardInterrupt):
            monthly.monthly_update(store)
    monthly.monthly_update(store)
    assert (store.read("transactions").count(), store.read("data_quality_flags").count(), store.read("fx_rates").count()) == (8, 3, 9)
    assert spark.read.parquet(*store.current_paths("summary_year_ranges")).first()["min_transaction_year"] == 2012
