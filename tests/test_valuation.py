"""Valuation against rows worked out by hand and against every pair of sale and subject."""

from __future__ import annotations

import random
from decimal import Decimal
from statistics import median

import numpy as np
from tables import rows, sale

from parcelytics.functions.stats import matched_medians, range_medians, real_medians
from parcelytics.operators import valuation


def test_profiles_look_back_until_they_have_enough(spark, monkeypatch):
    monkeypatch.setattr(valuation, "PASSES", (7, 30))
    rng = random.Random(0)
    sales = [
        sale(i, area_m2=Decimal(rng.randint(20, 90)), transaction_year=rng.randint(2022, 2025), transaction_quarter=rng.choice([1, 2, 3, 4, None]),
             building_year=rng.choice([None, 1990, 2012, 2015]), floor_plan="1K" if i % 40 == 0 else "2LDK")
        for i in range(400)]
    wanted = {"municipality_code": "13103", "property_type_raw": "Pre-owned Condominiums, etc."}
    subjects = [wanted | {"subject_id": i, "area_m2": Decimal(a), "building_year": b, "floor_plan": p}
                for i, (a, b, p) in enumerate([(50, None, None), (50, 2010, None), (25, 2010, None), (60, None, "1K"), (60, 1960, None), (500, None, None)])]
    found: dict[int, list] = {}
    for r in valuation.find_comparables(rows(spark, "subjects", *subjects), rows(spark, "transactions", *sales), limit=9).orderBy("subject_id", "rank").collect():
        found.setdefault(r["subject_id"], []).append(r["id"])
    for s in subjects:
        age = s["building_year"] and 2025 - s["building_year"]
        fits = [
            t for t in sales
            if Decimal("0.7") * s["area_m2"] <= t["area_m2"] <= Decimal("1.3") * s["area_m2"]
            and (age is None or t["building_year"] and max(0, age - 10) <= t["transaction_year"] - t["building_year"] <= age + 10)
            and s["floor_plan"] in (None, t["floor_plan"])]
        fits.sort(key=lambda t: (-t["transaction_year"], -(t["transaction_quarter"] or 0), t["id"]))
        assert found.get(s["subject_id"], []) == [t["id"] for t in fits[:9]]


def test_matched_medians_equal_those_of_all_pairs(spark):
    rng = random.Random(1)
    values = [(rng.choice([None, 2020, 2021]), rng.randint(0, 40), rng.choice([5, 70_000, rng.randint(0, 300_000)])) for _ in range(600)]
    profiles = [(f"p{i}", i, i + rng.randint(0, 9)) for i in range(0, 45, 4)]
    table = spark.createDataFrame(values, "year int, area int, _v long")
    asked = spark.createDataFrame(profiles, "_profile string, low int, high int")

    def match(counts, to):
        return counts["area"].between(to["low"], to["high"])

    expected = {}
    for name, low, high in profiles:
        for year in (None, 2020, 2021):
            inside = [v for y, a, v in values if low <= a <= high and y == year]
            if inside:
                expected[name, year] = (len(inside), median(inside))
    assert {(r["_profile"], r["year"]): (r["n"], r["median"]) for r in matched_medians(table, asked, match, ["year"]).collect()} == expected


def test_real_medians_with_ties_and_null_groups(spark):
    values = [("a", x) for x in (0.5, 0.5, 0.5, -3.25)] + [(None, 2**-40), (None, 2**-41), ("b", -1.0), ("b", 7.5), ("c", None)]
    found = real_medians(spark.createDataFrame(values, "k string, x double"), ["k"], "x").collect()
    assert {r["k"]: (r["n"], r["median"]) for r in found} == {"a": (4, 0.5), None: (2, 1.5 * 2**-41), "b": (2, 3.25)}


def test_range_medians_equal_those_of_each_range():
    rng = np.random.default_rng(0)
    values, start = rng.choice([0, 7, 300, *rng.integers(0, 50_000_000, 40)], 500), rng.integers(0, 499, 200)
    end = rng.integers(start + 1, 501)
    assert range_medians(values, start, end).tolist() == [median(values[a:b].tolist()) for a, b in zip(start, end, strict=True)]


def test_backtest_by_hand(spark):
    area = {"area_m2": Decimal(50)}
    earlier = [sale(i, transaction_year=y, unit_price=p, **area) for i, (y, p) in enumerate([(2021, 100), (2022, 200), (2023, 400), (2020, 9), (2024, 9)])]
    earlier += [sale(10, transaction_year=2023, unit_price=9, area_m2=Decimal("65.01")), sale(11, transaction_year=2023, unit_price=9, building_year=1980, **area)]
    tested = [
        sale(20, unit_price=250, **area),  # estimated at 200
        sale(21, unit_price=100, **area),  # estimated at 200
        sale(22, unit_price=104, building_year=None, **area),  # meets the old building too: (100 + 200) / 2
        sale(23, unit_price=100, area_m2=Decimal(500)),  # nothing alike
        sale(24, unit_price=100, property_type_raw=None, **area),
        sale(25, unit_price=100, municipality_code=None, **area), sale(26, unit_price=60_000_000, **area),
    ]
    found = valuation.valuation_backtest(rows(spark, "transactions", *earlier, *tested)).collect()
    # The sale of 2024 among the earlier ones is tested as well: (200 - 9) / 9.
    errors = [-0.2, 1.0, 46 / 104, 191 / 9]
    assert [tuple(r) for r in found] == [
        ("13", None, 1, 0, None, None, None),
        ("13", "Pre-owned Condominiums, etc.", 5, 4, median(errors), median(map(abs, errors)), 0.25),
    ]


def test_similar_property_index_counts_the_edges_of_the_area_band(spark):
    areas = ["35", "65", "34.99", "65.01", "50", "50", "50"]
    sales = rows(spark, "transactions", *(sale(i, area_m2=Decimal(a), unit_price=10 * (i + 1)) for i, a in enumerate(areas)))
    subject = {"subject_id": 1, "municipality_code": "13103", "property_type_raw": "x", "area_m2": Decimal(50)}
    found = valuation.similar_property_index(rows(spark, "subjects", subject), sales)
    assert [tuple(r) for r in found.collect()] == [(1, 2024, 50, 5)]


def test_tracked_values_meet_no_pair_of_subject_and_price(spark):
    sales = rows(spark, "transactions", *(sale(i, area_m2=Decimal(50), transaction_year=2020 + i % 2, unit_price=100 + 100 * (i % 2)) for i in range(10)))
    owned = {"municipality_code": "13103", "property_type_raw": "x", "area_m2": Decimal(50), "purchase_year": 2020, "purchase_price": 1000}
    subjects = rows(spark, "subjects", *(owned | {"subject_id": i} for i in (1, 2)))
    index = valuation.similar_property_index(subjects, sales)
    # Each side is sent on once by its market; no join multiplies subjects by prices.
    assert "Join" not in index._jdf.queryExecution().optimizedPlan().toString()
    assert [(r["subject_id"], r["market_change_pct"], r["estimated_value"]) for r in valuation.track_value(subjects, index, sales).collect()] == [(1, 100.0, 2000.0), (2, 100.0, 2000.0)]
