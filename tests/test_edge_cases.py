"""Hand-worked edge cases of the domain rules, on small rows built here (some deliberately odd)."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from parcelytics.functions.lookups import CONDO, LAND
from parcelytics.functions.stats import group_stats, round_half_even
from parcelytics.operators import cohorts, insights, valuation
from parcelytics.operators.filters import valid_price
from parcelytics.sources.schemas import  SUBJECTS, TRANSACTIONS


def sales(spark, rows: list[dict]):
    """Transactions rows with every unspecified column NULL (id, prefecture and year defaulted)."""
    full = []
    for i, r in enumerate(rows):
        base = {"id": i + 1, "prefecture_code": "13", "transaction_year": 2024}
        base.update(r)
        full.append(tuple(base.get(f.name) for f in TRANSACTIONS.fields))
    return spark.createDataFrame(full, TRANSACTIONS)


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def _landed(spark, records: list[dict], quarter: int = 0):
    from parcelytics.sources.schemas import RAW_FIELDS

    rows = []
    for pos, rec in enumerate(records):
        rows.append(
            (1, pos, *[rec.get(f) for f in RAW_FIELDS], "landing/a.json", "13", 2024, quarter,
             dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc))
        )
    schema = ("response_id long, record_pos int, " + ", ".join(f"{f} string" for f in RAW_FIELDS)
              + ", file_path string, prefecture_code string, request_year int, request_quarter int, landed_at timestamp")
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("method", ["histogram", "percentile"])
def test_integer_median_rounds_half_to_even(spark, method):
    df = spark.createDataFrame([("a", 2), ("a", 3), ("b", 3), ("b", 4)], "k string, unit_price int")
    got = group_stats(df, ["k"], method=method).select("k", round_half_even("median").alias("m")).collect()
    assert dict((r["k"], r["m"]) for r in got) == {"a": 2, "b": 4}


def test_valid_price_bounds(spark):
    df = sales(spark, [{"unit_price": v} for v in (None, 0, 50_000_000, 1, 49_999_999)])
    assert sorted(r["unit_price"] for r in df.where(valid_price()).collect()) == [1, 49_999_999]


def test_age_cohorts(spark):
    df = sales(spark, [{"building_year": 2024 - a} for a in (8, 12, 13, 17, 18)])
    got = [r[0] for r in df.orderBy("id").select(cohorts.age_cohort([10, 20])).collect()]
    assert got == ["10yr", "10yr", None, None, "20yr"]


def test_deal_types(spark):
    df = sales(spark, [{"remarks": r} for r in ("Related party, AUCTION", "unrelated", None, "Adjacent land")])
    got = [r[0] for r in df.orderBy("id").select(insights.deal_type()).collect()]
    assert got == ["Auction/Court", "Related Party", "Arms-length", "Adjacent Land"]


def test_road_and_density_band_edges(spark):
    df = sales(spark, [{"road_width_m": Decimal("3"), "floor_area_ratio": 80, "property_type_raw": LAND}])
    row = df.select(
        insights.band("road_width_m", insights.ROAD_WIDTH_CUTS, insights.ROAD_WIDTH_LABELS).alias("r"),
        insights.band("floor_area_ratio", insights.FAR_CUTS, insights.FAR_LABELS, upper_inclusive=True).alias("f"),
    ).first()
    assert row["r"] == "2. 3-5m" and row["f"] == "1. ≤80% FAR"


def test_sapporo_district_rules(spark):
    names = ["Kita1jonishi", "Kitago2jo", "Chuo1jo", "Niseko", "ODORINISHI"]
    df = sales(spark, [{"prefecture_code": "01", "district_name": n} for n in names])
    got = [r[0] for r in df.orderBy("id").select(insights.city()).collect()]
    assert got == ["Sapporo", None, None, None, "Sapporo"]


def _comparables(spark, prices):
    return spark.createDataFrame([(1, i, i + 1, p) for i, p in enumerate(prices)],
                                 "subject_id long, id long, rank int, unit_price int")


def _subject(spark, listing=None, area="10"):
    return spark.createDataFrame(
        [(1, listing, None, "13103", CONDO, None, None, Decimal(area), None, None)], SUBJECTS
    )


def test_estimate_value(spark):
    est = valuation.estimate_value(_subject(spark), _comparables(spark, [100, 200, 300])).first()
    assert (est["estimate"], est["low"], est["high"], est["status"]) == (2000.0, 1000.0, 3000.0, "ok")
    few = valuation.estimate_value(_subject(spark), _comparables(spark, [100, 200])).first()
    assert few["status"] == "insufficient" and few["estimate"] is None and few["comparables"] == 2


@pytest.mark.parametrize(
    "asking, verdict, klass",
    [(1700, "good value", "good"), (1900, "fair", "fair"), (2100, "above market", "fair"),
     (2300, "overpriced", "fair"), (1600, "underpriced", "good"), (2400, "overpriced", "high")],
)
def test_check_listing(spark, asking, verdict, klass):
    row = valuation.check_listing(_subject(spark, asking), _comparables(spark, [100, 200, 300])).first()
    assert (row["verdict"], row["price_class"]) == (verdict, klass)


def test_listing_percentile_counts_strictly_cheaper(spark):
    row = valuation.check_listing(_subject(spark, 2000), _comparables(spark, [100, 200, 300])).first()
    assert row["diff_pct"] == 0 and row["percentile"] == pytest.approx(100 / 3)


def test_track_value(spark):
    subjects = spark.createDataFrame(
        [(1, None, 50_000_000, "13103", CONDO, None, None, Decimal("50"), 2000, 2019),
         (2, None, 50_000_000, "13103", CONDO, None, None, Decimal("50"), 2000, 2018)],
        SUBJECTS,
    )
    index = spark.createDataFrame([(1, 2019, 500, 9), (1, 2024, 600, 9), (2, 2019, 500, 9), (2, 2024, 600, 9)],
                                  "subject_id long, transaction_year int, median_price_m2 int, count long")
    now = sales(spark, [{"transaction_year": 2024}])
    rows = valuation.track_value(subjects, index, now).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["subject_id"], r["estimated_value"], r["years_held"], r["age_now"]) == (1, 60_000_000.0, 5, 24)
