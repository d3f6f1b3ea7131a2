"""Jobs that write: loads, refreshes, the cleanup run, flag review and CSV export.

Each ``(spark, base_dir)`` function opens a fresh run folder under the session's shared
folder (``spark.checkpoint.dir``), treats ``base_dir`` as the read-only current state, runs
the job with its default parameters and returns a DataFrame read back from what it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelytics.operators import ingest, quality, summaries
from parcelytics.plans import analyses, loading
from parcelytics.sources.store import TableStore, open_store


def load_partition(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-year load of prefecture 13, 2024, whole-year responses."""
    return loading.load_partition(open_store(spark, base_dir, "load_partition"))


def load_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full load of every landed response since 2005."""
    return loading.load_history(open_store(spark, base_dir, "load_history"))


def load_landed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every raw response file, whatever its state, and report what became of its records."""
    return loading.load_landed_files(open_store(spark, base_dir, "load_landed_files"))


def load_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly load of the newest published quarter, then the rate refresh."""
    return loading.load_incremental(open_store(spark, base_dir, "load_incremental"))


def refresh_fx_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rates-only run: fill missing quarterly rates from daily rates; returns the filled rows."""
    return loading.refresh_fx_rates(open_store(spark, base_dir, "refresh_fx_rates"))


def flag_transactions(spark: SparkSession, base_dir: str, run_at: dt.datetime | None = None) -> DataFrame:
    """Cleanup scan: add first-rule flags to unflagged sales and write the new flag table."""
    store = open_store(spark, base_dir, "flag_transactions")
    sales, flags = store.read("transactions"), store.read("data_quality_flags")
    added = quality.new_flags(sales, flags, run_at or dt.datetime.now(dt.timezone.utc)).checkpoint()
    store.write_version("data_quality_flags", quality.flag_table_after_cleanup(flags, added))
    return quality.flag_transactions(flags, added)


def review_flags(spark: SparkSession, base_dir: str, code: str = "sentinel_area_9999") -> DataFrame:
    """Mark every flag of ``code`` reviewed (new flag-table version); list flags still open."""
    store = open_store(spark, base_dir, "review_flags")
    store.write_version("data_quality_flags", quality.mark_reviewed(store.read("data_quality_flags"), code))
    return quality.unreviewed_flags(store.read("data_quality_flags"))


EXPORTS = {
    "municipality_prices": analyses.municipality_prices,
    "recent_transactions": analyses.recent_transactions,
    "suspicious_records": analyses.suspicious_records,
}


CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    # Names can end in spaces; keep them byte for byte.
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` as a CSV folder with a header line and read it back with the same types.

    NULL is written as an empty field and an empty string as ``""``, so both survive the trip.
    """
    rows.write.mode("errorifexists").options(**CSV_OPTIONS).csv(folder)
    # An unquoted empty field is NULL; a quoted one ("") is the empty string. The reader's null
    # marker is set to a control character so the two do not collapse into NULL.
    reader = rows.sparkSession.read.schema(rows.schema).options(**CSV_OPTIONS).option("nullValue", "\u0000")
    return reader.csv(folder)


def csv_export(spark: SparkSession, base_dir: str, which: str = "municipality_prices") -> DataFrame:
    """Export the municipality ranking (default), recent sales or suspicious records as CSV."""
    store = open_store(spark, base_dir, "csv_export")
    return export_csv(EXPORTS[which](spark, base_dir), f"{store.warehouse}/exports/{which}")


SUMMARY_TABLES = ("summary_price_trends", "summary_ward_stats", "summary_filter_options", "summary_year_ranges")


def write_summary(store: TableStore, name: str) -> str:
    """Recompute one summary table and commit it as a new version; returns its folder.

    Readers keep the version before until the new one is complete.
    """
    sales = store.read("transactions")
    if name == "summary_price_trends":
        rows = summaries.summary_price_trends(sales)
    elif name == "summary_ward_stats":
        rows = summaries.summary_ward_stats(sales, store.read("municipalities"))
    elif name == "summary_filter_options":
        rows = summaries.summary_filter_options(sales, store.read("prefectures"))
    elif name == "summary_year_ranges":
        rows = summaries.summary_year_ranges(sales)
    else:
        raise ValueError(f"unknown summary {name!r}")
    return store.write_version(name, rows)


def write_summaries(store: TableStore) -> dict[str, str]:
    """Recompute the four summary tables into the store's warehouse; returns their folders."""
    return {name: write_summary(store, name) for name in SUMMARY_TABLES}


def _stored_summary(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(write_summary(open_store(spark, base_dir, name), name))


def summary_price_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the trend summary and read it back."""
    return _stored_summary(spark, base_dir, "summary_price_trends")


def summary_ward_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the ward summary and read it back."""
    return _stored_summary(spark, base_dir, "summary_ward_stats")


def summary_filter_options(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the filter choices and read them back."""
    return _stored_summary(spark, base_dir, "summary_filter_options")


def summary_year_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the year ranges and read them back."""
    return _stored_summary(spark, base_dir, "summary_year_ranges")


def validate_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the feed records that the sales table cannot hold to quarantine, and list them."""
    store = open_store(spark, base_dir, "validate_records")
    _, rejected = ingest.split_valid(analyses.checked_feed(spark, base_dir))
    return spark.read.parquet(store.write_keyed("quarantine", "feed", rejected)).select("response_id", "record_pos", "reasons")


def refresh_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recompute the summary tables; one row per table with its folder and row count."""
    store = open_store(spark, base_dir, "refresh_summaries")
    folders = write_summaries(store)
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("summary"), F.lit(path).alias("path"), "rows"
        )
        for name, path in folders.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
