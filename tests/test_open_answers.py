"""Queries whose exact rows are open, checked by brute force, round trips or distribution."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from parcelytics import cli
from parcelytics.operators import market
from parcelytics.operators.filters import SaleFilter, filter_sales
from parcelytics.plans import analyses, maintenance
from parcelytics.sources.store import open_store


def test_approximate_median_rank_error_is_within_one_percent(spark, data_root):
    base = str(data_root / "sf0.1")
    t = analyses.tables(spark, base)
    approx = {r["transaction_year"]: r for r in analyses.approx_price_trends(spark, base).collect()}
    f = SaleFilter(prefecture=None, municipalities=(), types=())
    prices = filter_sales(t.transactions, t.data_quality_flags, f).select("transaction_year", "unit_price")
    exact = prices.groupBy("transaction_year").agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("unit_price")).alias("v")
    ).collect()
    assert exact
    for row in exact:
        got = approx[row["transaction_year"]]
        n, values = row["n"], row["v"]
        assert got["transaction_count"] == n
        middle = math.ceil(n / 2)
        tolerance = max(1, math.ceil(0.01 * n))
        ranks = [i + 1 for i, v in enumerate(values) if v == got["approx_median_price_m2"]]
        assert ranks and min(abs(r - middle) for r in ranks) <= tolerance


def test_sample_picks_every_row_about_equally_often(spark):
    # Made-up sales: 20 rows, samples of 5 under 400 seeds.
    rows = [(i, "13", 2024, 100 + i) for i in range(20)]
    sales = spark.createDataFrame(rows, "id long, prefecture_code string, transaction_year int, unit_price int")
    for c in ("municipality_code", "district_name", "property_type_raw", "nearest_station_code", "structure",
              "floor_plan"):
        sales = sales.withColumn(c, F.lit(None).cast("string"))
    for c in ("transaction_quarter", "building_year"):
        sales = sales.withColumn(c, F.lit(None).cast("int"))
    sales = sales.withColumn("trade_price", F.lit(None).cast("long")).withColumn(
        "area_m2", F.lit(None).cast("decimal(10,2)")
    )
    flags = spark.createDataFrame([], "transaction_id long, issue_code string")
    f = SaleFilter(prefecture=None, municipalities=(), types=(), quality="all")
    counts: Counter = Counter()
    for seed in range(400):
        picked = [r["id"] for r in market.sample_transactions(sales, flags, f, size=5, seed=seed).collect()]
        assert len(picked) == len(set(picked)) == 5
        counts.update(picked)
    expected = 400 * 5 / 20
    chi2 = sum((counts[i] - expected) ** 2 / expected for i in range(20))
    assert chi2 < 50  # 19 degrees of freedom; 50 is far in the tail for a fair sampler


def test_refreshed_summaries_round_trip(spark, data_root):
    base = str(data_root / "sf0.01")
    store = open_store(spark, base, "test_summaries")
    folders = maintenance.write_summaries(store)
    for name, path in folders.items():
        query = getattr(maintenance, name)(spark, base)
        written = spark.read.parquet(path).select(*query.columns)
        assert written.exceptAll(query).count() == 0 and query.exceptAll(written).count() == 0, name
    again = maintenance.write_summaries(store)
    assert spark.read.parquet(again["summary_price_trends"]).count() == maintenance.summary_price_trends(spark, base).count()


def test_csv_export_round_trips_each_listing(spark, data_root):
    base = str(data_root / "sf0.01")
    for which in ("municipality_prices", "recent_transactions", "suspicious_records"):
        back = maintenance.csv_export(spark, base, which)
        source = maintenance.EXPORTS[which](spark, base)
        assert back.schema == source.schema
        assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0


def test_command_line_year_load_then_rerun(spark, data_root, tmp_path, capsys):
    args = ["--data", str(data_root / "sf0.001"), "--warehouse", str(tmp_path / "wh")]
    assert cli.main(args + ["load", "--mode", "year", "--prefecture", "13", "--year", "2024"]) == 0
    assert cli.main(args + ["load", "--mode", "year", "--prefecture", "13", "--year", "2024"]) == 0
    out = capsys.readouterr().out
    assert "|13             |2024        |" in out
    assert out.count("warehouse:") == 2
