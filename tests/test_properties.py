"""Properties that must hold whatever the data: repeatable loads, partition independence,
exact medians, shares that add up, batch valuation equal to one-at-a-time, and plan shape."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parcelytics.functions.stats import group_stats
from parcelytics.operators import filters, market, valuation
from parcelytics.operators.filters import SaleFilter
from parcelytics.plans import analyses, loading
from parcelytics.sources.store import TableStore, open_store


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from([1, 2, None]),
                  st.integers(min_value=-(2**31), max_value=2**31 - 1)),
        min_size=1, max_size=60,
    )
)
def test_histogram_median_equals_percentile(spark, rows):
    df = spark.createDataFrame(rows, "k string, q int, unit_price int").repartition(3)
    hist = group_stats(df, ["k", "q"], method="histogram", bucket_bits=4)
    perc = group_stats(df, ["k", "q"], method="percentile")
    a = sorted(((r["k"], r["q"], r["n"], r["median"]) for r in hist.collect()), key=lambda t: (t[0] or "", t[1] or 0))
    b = sorted(((r["k"], r["q"], r["n"], r["median"]) for r in perc.collect()), key=lambda t: (t[0] or "", t[1] or 0))
    assert a == b


@pytest.mark.parametrize("method", ["histogram", "percentile"])
def test_weights_take_rows_back_out(spark, method):
    rows = [("a", 10, 1), ("a", 20, 1), ("a", 20, 1), ("a", 90, 1), ("a", 90, -1), ("b", 5, 1), ("b", 5, -1), (None, 7, 3), (None, 9, 1)]
    stats = group_stats(spark.createDataFrame(rows, "k string, unit_price int, w int"), ["k"], method=method, weight="w")
    assert {tuple(r) for r in stats.select("k", "n", "mean", "median").collect()} == {("a", 3, 50 / 3, 20.0), (None, 4, 7.5, 7.0)}


def test_skewed_group_median_is_exact(spark):
    rng = random.Random(7)
    hot = [("hot", rng.randint(1, 5_000_000)) for _ in range(20_000)]
    cold = [(f"c{i}", rng.randint(1, 5_000_000)) for i in range(200)]
    df = spark.createDataFrame(hot + cold, "k string, unit_price int")
    got = {r["k"]: r["median"] for r in group_stats(df, ["k"], method="histogram").collect()}
    values = sorted(v for _, v in hot)
    assert got["hot"] == (values[9_999] + values[10_000]) / 2


def test_sample_is_repeatable_across_partitionings(spark, data_root):
    t = analyses.tables(spark, str(data_root / "sf0.01"))
    f = SaleFilter(prefecture=None, municipalities=(), types=())
    a = market.sample_transactions(t.transactions, t.data_quality_flags, f, size=500, seed=3)
    b = market.sample_transactions(t.transactions.repartition(13), t.data_quality_flags, f, size=500, seed=3)
    ids_a, ids_b = [r["id"] for r in a.collect()], [r["id"] for r in b.collect()]
    assert len(ids_a) == 500 == len(set(ids_a)) and sorted(ids_a) == sorted(ids_b)
    other = market.sample_transactions(t.transactions, t.data_quality_flags, f, size=500, seed=4)
    assert sorted(ids_a) != sorted(r["id"] for r in other.collect())


def test_results_survive_repartitioning(spark, data_root):
    t = analyses.tables(spark, str(data_root / "sf0.01"))
    a = market.price_trends_quarterly(t.transactions, t.data_quality_flags).collect()
    b = market.price_trends_quarterly(t.transactions.repartition(17, "id"), t.data_quality_flags).collect()
    assert a == b


def test_bracket_shares_add_up(spark, data_root):
    df = analyses.price_bracket_shares(spark, str(data_root / "sf0.01"))
    sums = df.groupBy("transaction_year").agg(F.sum("share_pct").alias("s"), F.count(F.lit(1)).alias("k")).collect()
    assert sums and all(abs(r["s"] - 100) < 1e-9 and r["k"] == 4 for r in sums)


def test_valuing_a_table_equals_valuing_each_subject(spark, data_root):
    t = analyses.tables(spark, str(data_root / "sf0.01"))
    subjects, tx = t.subjects, t.transactions
    whole = {r["subject_id"]: r for r in valuation.estimate_value(subjects, valuation.find_comparables(subjects, tx)).collect()}
    for sid in [r["subject_id"] for r in subjects.orderBy("subject_id").limit(6).collect()]:
        one = subjects.where(F.col("subject_id") == sid)
        alone = valuation.estimate_value(one, valuation.find_comparables(one, tx)).first()
        assert alone == whole[sid]


def test_comparables_respect_bounds_and_limit(spark, data_root):
    t = analyses.tables(spark, str(data_root / "sf0.1"))
    comps = valuation.find_comparables(t.subjects, t.transactions)
    counts = comps.groupBy("subject_id").agg(F.count(F.lit(1)).alias("c"), F.max("rank").alias("r")).collect()
    assert counts and all(r["c"] <= 100 and r["c"] == r["r"] for r in counts)
    joined = comps.join(t.transactions.select("id", "area_m2", "municipality_code"), "id").join(
        t.subjects.select("subject_id", F.col("area_m2").alias("s_area"), F.col("municipality_code").alias("s_m")),
        "subject_id",
    )
    bad = joined.where(
        (F.col("municipality_code") != F.col("s_m"))
        | (F.col("area_m2") < F.col("s_area") * 0.7)
        | (F.col("area_m2") > F.col("s_area") * 1.3)
    )
    assert bad.count() == 0


def _sum_new(report) -> int:
    return report.agg(F.coalesce(F.sum("new"), F.lit(0))).first()[0]


def test_loading_twice_adds_nothing(spark, data_root):
    store = open_store(spark, str(data_root / "sf0.01"), "test_load_twice")
    first = loading.load_history(store).collect()
    stored_after_first = store.read("transactions").count()
    second = loading.load_history(store)
    assert sum(r["new"] for r in first) > 0
    assert _sum_new(second) == 0
    assert store.read("transactions").count() == stored_after_first
    hashes = store.read("transactions").where(F.col("source_hash").isNotNull())
    assert hashes.count() == hashes.select("source_hash").distinct().count()


def test_partition_loads_then_history_equal_history(spark, data_root):
    base = str(data_root / "sf0.01")
    whole = open_store(spark, base, "test_history")
    loading.load_history(whole)
    parts = open_store(spark, base, "test_parts")
    loading.load_partition(parts, "13", 2024)
    loading.load_partition(parts, "13", 2024, [1, 2])
    loading.load_history(parts)
    key = ["source_hash"]
    a = whole.read("transactions").select(*key).exceptAll(parts.read("transactions").select(*key)).count()
    b = parts.read("transactions").select(*key).exceptAll(whole.read("transactions").select(*key)).count()
    assert a == 0 and b == 0


@pytest.mark.parametrize("name", ["seasonality", "volume_price_history", "capital_premium"])
def test_quality_filter_never_shuffles_sales_by_id(spark, data_root, name):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = getattr(analyses, name)(spark, str(data_root / "sf0.01"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning(transaction_year" in plan and "hashpartitioning(id" not in plan


def test_critical_sales_are_found_where_they_lie(spark, data_root, monkeypatch):
    t = analyses.tables(spark, str(data_root / "sf0.01"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = filters.critical_sales(t.transactions, t.data_quality_flags)
        assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
        monkeypatch.setattr(filters, "MOST_SENT_IDS", 0)
        shuffled = filters.critical_sales(t.transactions, t.data_quality_flags)
        assert "Exchange hashpartitioning(id" in shuffled._jdf.queryExecution().executedPlan().toString()
        assert found.count() == shuffled.count() > 0 == found.exceptAll(shuffled).count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_a_file_added_inside_a_partition_changes_the_state(spark, tmp_path):
    rows = spark.range(4).withColumn("transaction_year", F.lit(2024))
    rows.write.partitionBy("transaction_year").parquet(str(tmp_path / "transactions.parquet"))
    store = TableStore(spark, str(tmp_path))
    before = store.state("transactions")
    rows.drop("transaction_year").write.mode("append").parquet(str(tmp_path / "transactions.parquet" / "transaction_year=2024"))
    assert store.state("transactions") != before == before


def test_analysis_plans_push_filters_and_use_no_python(spark, data_root):
    t = analyses.tables(spark, str(data_root / "sf0.01"))
    plan = market.price_trends_quarterly(t.transactions, t.data_quality_flags)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [" in plan and "municipality_code" in plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "ReadSchema" in plan and "remarks" not in plan.split("ReadSchema:", 1)[1].split("\n", 1)[0]
    for name in ("municipality_prices", "seasonality", "find_comparables", "top_ward_trends"):
        text = getattr(analyses, name)(spark, str(data_root / "sf0.01"))._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    dims = analyses.municipality_prices(spark, str(data_root / "sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in dims or "BroadcastExchange" in dims


def test_store_reads_only_committed_folders(spark, tmp_path, data_root):
    store = TableStore(spark, str(data_root / "sf0.001"), str(tmp_path / "wh"))
    before = store.read("prefectures").count()
    (tmp_path / "wh" / "prefectures" / "versions" / "v000009").mkdir(parents=True)
    assert store.read("prefectures").count() == before
    store.write_version("prefectures", store.read("prefectures").limit(3))
    assert store.read("prefectures").count() == 3


def test_compaction_keeps_rows_and_reruns_stay_no_ops(spark, data_root):
    store = open_store(spark, str(data_root / "sf0.01"), "test_compact")
    loading.load_partition(store, "13", 2024)
    loading.load_history(store)
    before = store.read("transactions")
    rows_before = before.count()
    assert len(store.append_paths("transactions")) == 2
    assert store.compact_appends("transactions") is not None
    assert len(store.append_paths("transactions")) == 1
    after = store.read("transactions")
    assert after.count() == rows_before
    assert after.select("id", "source_hash").exceptAll(before.select("id", "source_hash")).count() == 0
    assert _sum_new(loading.load_history(store)) == 0
    assert store.compact_appends("transactions") is None
