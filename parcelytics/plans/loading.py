"""Load jobs: landed feed responses into the stored sales, and the exchange-rate refresh.

Each job reads the current tables from a :class:`TableStore`, writes only into the store's
warehouse and commits in an order that makes a rerun safe:

1. quarantine of rejected records (rewritten under a key, so a rerun replaces it);
2. new prefecture and municipality rows (a new version of each small table);
3. the new sales, appended last as one committed folder.

A job that dies before step 3 leaves no sales behind, and rerunning it recomputes "new"
against what is committed, so nothing is ever appended twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelytics.operators import currency, ingest, raw_feed
from parcelytics.sources.store import TableStore


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


class BatchResult(NamedTuple):
    """What a batch load did: every typed batch record (with ``reasons``) and the new sales."""

    checked: DataFrame
    appended: DataFrame


def load_batch(
    store: TableStore,
    landed: DataFrame,
    job_key: str,
    loaded_at: dt.datetime | None = None,
    provenance: bool = False,
) -> BatchResult:
    """Type, check, deduplicate and append one batch of landed records.

    ``appended`` holds the new sales (read back from the committed folder) with the batch
    columns ``response_id``, ``record_pos`` and ``request_year`` kept for reporting; ``checked``
    adds the reasons to the stored typed batch, so reports never read the feed a second time. With
    ``provenance`` the record behind each new sale is also written under ``job_key`` before
    the append, so a replayed batch (which finds nothing new) keeps the earlier record.
    """
    loaded_at = loaded_at or _now()
    spark = store.spark
    # Stored before anything else looks at it, so that landed files are parsed once.
    typed = ingest.derive_fields(ingest.normalize_records(landed)).withColumn(
        "request_year", F.col("transaction_year")
    ).checkpoint()
    prefectures = store.read("prefectures")
    new_prefs = ingest.unseen_prefectures(typed, prefectures)
    if not new_prefs.isEmpty():
        store.write_version("prefectures", prefectures.unionByName(new_prefs))
        prefectures = store.read("prefectures")

    checked = ingest.validation_reasons(typed, prefectures)
    valid, rejected = ingest.split_valid(checked)
    store.write_keyed("quarantine", job_key, rejected)

    municipalities = store.read("municipalities")
    new_munis = ingest.unseen_municipalities(valid, municipalities)
    if not new_munis.isEmpty():
        store.write_version("municipalities", municipalities.unionByName(new_munis))

    stored = store.read("transactions")
    first = ingest.first_per_fingerprint(valid).checkpoint()
    # Fixed before the append, so the rows written and the rows reported are the same.
    new = ingest.unseen(first, stored).checkpoint()
    start = (stored.agg(F.max("id").alias("_max")).first()["_max"] or 0) + 1
    rows = ingest.as_transactions(new, F.lit(start), loaded_at)
    keep = new.select(F.col("source_hash").alias("_h"), "response_id", "record_pos", "request_year")
    written = rows
    if not new.isEmpty():
        if provenance:
            store.write_keyed("provenance", job_key, new.select("source_hash", "response_id", "record_pos"))
        # Written partitioned by sale year and clustered by place inside each year, so year
        # filters prune partitions and place filters prune row groups in later scans. Sorting
        # within tasks (no shuffle) keeps one open file per task and no year in a single task.
        clustered = rows.sortWithinPartitions("transaction_year", "prefecture_code", "municipality_code")
        written = store.read_appends("transactions", [store.append("transactions", clustered)])
    appended = written.join(keep, written["source_hash"] == keep["_h"], "inner").drop("_h")
    return BatchResult(checked, appended)


def _report(result: BatchResult, keys: Sequence[str]) -> DataFrame:
    fetched = result.checked.groupBy(*keys).agg(F.count(F.lit(1)).alias("fetched"))
    new = result.appended.groupBy(*keys).agg(F.count(F.lit(1)).alias("new"))
    return fetched.join(new, list(keys), "left").select(
        *keys, "fetched", F.coalesce(F.col("new"), F.lit(0)).cast("long").alias("new")
    )


def load_partition(
    store: TableStore, prefecture: str | None = "13", year: int = 2024, quarters: Sequence[int] | None = None
) -> DataFrame:
    """Load one prefecture-year (whole-year responses, or the given quarters) and report counts.

    Without a prefecture, the year is loaded for all of them.
    """
    responses = store.read("feed_responses").where(F.col("request_year") == year)
    if prefecture:
        responses = responses.where(F.col("prefecture_code") == prefecture)
    responses = (
        responses.where(F.col("request_quarter").isin(list(quarters)))
        if quarters
        else responses.where(F.col("request_quarter") == 0)
    )
    landed = ingest.landed_records(store.read("feed_records"), responses)
    key = f"partition-{prefecture or 'all'}-{year}-{'-'.join(map(str, quarters or [0]))}"
    report = _report(load_batch(store, landed, key), ["prefecture_code", "request_year"])
    if not prefecture:
        return report.orderBy("prefecture_code")
    one = store.spark.createDataFrame([(prefecture, year)], "prefecture_code string, request_year int")
    return one.join(report, ["prefecture_code", "request_year"], "left").select(
        "prefecture_code", "request_year",
        F.coalesce(F.col("fetched"), F.lit(0)).cast("long").alias("fetched"),
        F.coalesce(F.col("new"), F.lit(0)).cast("long").alias("new"),
    )


def load_history(store: TableStore, start_year: int = 2005, prefectures: Sequence[str] | None = None) -> DataFrame:
    """Load every landed response from ``start_year`` in one job; counts per prefecture-year."""
    responses = store.read("feed_responses").where(F.col("request_year") >= start_year)
    if prefectures:
        responses = responses.where(F.col("prefecture_code").isin(list(prefectures)))
    landed = ingest.landed_records(store.read("feed_records"), responses)
    result = load_batch(store, landed, f"history-{start_year}-{'-'.join(prefectures or ['all'])}")
    return _report(result, ["prefecture_code", "request_year"]).orderBy("prefecture_code", "request_year")


def load_landed_files(store: TableStore, files: DataFrame | None = None, prefecture: str | None = None, year: int | None = None) -> DataFrame:
    """Load raw response files into the stored sales, then fill missing exchange rates; one row for each file.

    ``files`` are the rows of ``landed_files``, or files read with ``raw_feed.landed_texts``. With
    a prefecture or year, only files requested for it count. Each file's records are counted as
    fetched; every one of them was rejected, known (stored before, or in an earlier record) or
    new. Broken and empty files are reported and stop nothing.
    """
    parsed = raw_feed.parsed_files(store.read("landed_files") if files is None else files)
    for column, value in (("prefecture_code", prefecture), ("request_year", year)):
        if value is not None:
            parsed = parsed.where(F.col(column) == value)
    parsed = parsed.checkpoint()
    result = load_batch(store, raw_feed.as_landed(parsed), f"files-{prefecture or 'all'}-{year or 'all'}")
    seen = result.checked.groupBy(F.col("response_id").alias("file_id")).agg(
        F.count(F.lit(1)).alias("fetched"), F.count_if(F.size("reasons") > 0).alias("rejected"))
    new = result.appended.groupBy(F.col("response_id").alias("file_id")).agg(F.count(F.lit(1)).alias("new"))
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("fetched", "rejected", "new")]
    report = parsed.select("file_id", "path", "state").join(seen, "file_id", "left").join(new, "file_id", "left").select(
        "file_id", "path", "state", *counts)
    report = report.select(
        "file_id", "path", "state", "fetched", "rejected", (F.col("fetched") - F.col("rejected") - F.col("new")).alias("known"), "new").checkpoint()
    refresh_fx_rates(store)
    return report


def latest_published_quarter(responses: DataFrame, as_of: dt.date, probe_prefecture: str = "13") -> DataFrame:
    """One row (year, quarter) or none: the newest of the four quarters before ``as_of``'s
    quarter for which the probe prefecture has a published response."""
    current = as_of.year * 4 + (as_of.month - 1) // 3
    idx = F.col("request_year") * 4 + F.col("request_quarter") - 1
    return (
        responses.where(
            (F.col("prefecture_code") == probe_prefecture)
            & (F.col("http_status") == 200)
            & (F.col("request_quarter").between(1, 4))
            & idx.between(current - 4, current - 1)
        )
        .agg(F.max(F.struct("request_year", "request_quarter")).alias("yq"))
        .where(F.col("yq").isNotNull())
        .select(F.col("yq.request_year").alias("year"), F.col("yq.request_quarter").alias("quarter"))
    )


def load_incremental(store: TableStore, as_of: dt.date = dt.date(2026, 1, 9)) -> DataFrame:
    """Load the newest published quarter for every prefecture, then refresh exchange rates."""
    responses = store.read("feed_responses")
    latest = latest_published_quarter(responses, as_of)
    picked = responses.join(
        F.broadcast(latest),
        (F.col("request_year") == F.col("year")) & (F.col("request_quarter") == F.col("quarter")),
        "inner",
    ).where(F.col("http_status") == 200)
    landed = ingest.landed_records(store.read("feed_records"), picked.drop("year", "quarter"))
    result = load_batch(store, landed, f"incremental-{as_of.isoformat()}")
    fetched = result.checked.groupBy("prefecture_code").agg(F.count(F.lit(1)).alias("fetched"))
    new = result.appended.groupBy("prefecture_code").agg(F.count(F.lit(1)).alias("new"))
    report = (
        picked.select("prefecture_code", "year", "quarter").distinct()
        .join(fetched, "prefecture_code", "left")
        .join(new, "prefecture_code", "left")
        .select(
            "prefecture_code", F.col("year").cast("int").alias("year"), F.col("quarter").cast("int").alias("quarter"),
            F.coalesce(F.col("fetched"), F.lit(0)).cast("long").alias("fetched"),
            F.coalesce(F.col("new"), F.lit(0)).cast("long").alias("new"),
        )
        .orderBy("prefecture_code")
    )
    # Materialise the report before the rate refresh changes the store it reads.
    result = report.checkpoint()
    refresh_fx_rates(store, as_of=as_of)
    return result


def refresh_fx_rates(
    store: TableStore, start_year: int = 2005, as_of: dt.date = dt.date(2026, 1, 9), written_at: dt.datetime | None = None
) -> DataFrame:
    """Fill missing quarterly rates from daily rates and write a new rate-table version.

    Returns the filled rows; a rerun finds nothing left to fill.
    """
    rates = store.read("fx_rates")
    filled = currency.fill_fx_rates(rates, store.read("fx_daily"), start_year, as_of).checkpoint()
    if not filled.isEmpty():
        store.write_version("fx_rates", currency.upsert_fx_rates(rates, filled, written_at or _now()))
    return filled
