"""The scheduled monthly update: one job that can be stopped anywhere and run again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelytics.functions.stats import group_stats
from parcelytics.operators import quality
from parcelytics.operators.filters import apply_quality, critical_flags, valid_price
from parcelytics.plans import loading, maintenance
from parcelytics.sources.store import TableStore, open_store

KEYS = ["prefecture_code", "transaction_year"]


def flag_new_issues(store: TableStore, run_at: dt.datetime | None = None) -> DataFrame:
    """Flag stored sales that match a quality rule and have no flag; returns the flags added."""
    flags = store.read("data_quality_flags")
    added = quality.new_flags(store.read("transactions"), flags, run_at or dt.datetime.now(dt.timezone.utc)).checkpoint()
    if not added.isEmpty():
        store.write_version("data_quality_flags", quality.flag_table_after_cleanup(flags, added))
    return added


def changes(before: DataFrame, added: DataFrame, flags: DataFrame) -> DataFrame:
    """How sales ``added`` changed each prefecture and year: counts, and the median price before and after.

    Both medians leave out sales with a critical flag and prices out of range.
    """
    touched = added.select(*KEYS).distinct()
    columns = [*KEYS, "id", "unit_price"]
    old = before.select(*columns).join(touched, KEYS, "left_semi").withColumn("added", F.lit(0))
    sales = old.unionByName(added.select(*columns).withColumn("added", F.lit(1)))
    counts = sales.groupBy(*KEYS).agg((F.count(F.lit(1)) - F.sum("added")).alias("sales_before"), F.sum("added").alias("sales_added"))
    critical = added.join(critical_flags(flags), "id", "left_semi").groupBy(*KEYS).agg(F.count(F.lit(1)).alias("critical_added"))
    # A sale stored before counts for both medians.
    times = F.explode(F.when(F.col("added") == 1, F.array(F.lit("after"))).otherwise(F.array(F.lit("before"), F.lit("after"))))
    medians = group_stats(apply_quality(sales.where(valid_price()), flags).withColumn("_time", times), [*KEYS, "_time"])
    wide = medians.groupBy(*KEYS).agg(*[F.max(F.when(F.col("_time") == t, F.col("median"))).alias(f"median_{t}") for t in ("before", "after")])
    return counts.join(critical, KEYS, "left").join(wide, KEYS, "left").select(
        *KEYS, "sales_before", "sales_added", F.coalesce("critical_added", F.lit(0)).cast("long").alias("critical_added"), "median_before", "median_after",
    ).orderBy(*KEYS)


def monthly_update(store: TableStore, files: DataFrame | None = None) -> DataFrame:
    """Load landed files, fill missing rates, flag bad sales, refresh the summaries and report the changes.

    Every step takes up what is committed and adds only what is missing, so after a stop the job
    is run again from the start. The report covers the sales that this run appended.
    """
    before, known = store.read("transactions"), set(store.append_paths("transactions"))
    loading.load_landed_files(store, files)
    flag_new_issues(store)
    maintenance.write_summaries(store)
    new = [path for path in store.append_paths("transactions") if path not in known]
    added = store.read_appends("transactions", new) if new else before.limit(0)
    return changes(before, added, store.read("data_quality_flags"))


def run_monthly_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """One monthly update over a dataset folder."""
    return monthly_update(open_store(spark, base_dir, "monthly_update"))
