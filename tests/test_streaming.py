"""The streaming load over response files landed in waves, with a restart in between.

The feed records written here are made up for the test.
"""

from __future__ import annotations

import json
import os
import time

from pyspark.sql import functions as F

from parcelytics.sources.store import open_store
from parcelytics.streaming.ingest import start_stream_ingest, streamed_sales

CONDO = "Pre-owned Condominiums, etc."


def _record(code, district, price, area="60", period="1st quarter 2024", year="2010", plan="2LDK"):
    return {"Type": CONDO, "MunicipalityCode": code, "Municipality": "Test Ward", "DistrictName": district,
            "TradePrice": price, "Area": area, "Period": period, "BuildingYear": year, "FloorPlan": plan}


def _land(root, pref, year, quarter, rid, records, mtime):
    folder = os.path.join(root, f"prefecture_code={pref}", f"request_year={year}", f"request_quarter={quarter}",
                          f"response_id={rid}")
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, "data.json")
    with open(path, "w", encoding="utf-8") as fh:
        json.dump({"data": records}, fh, ensure_ascii=False)
    os.utime(path, (mtime, mtime))


def test_stream_appends_unseen_sales_across_restarts(spark, data_root):
    store = open_store(spark, str(data_root / "sf0.001"), "test_stream")
    landing = f"{store.warehouse}/landing"
    now = time.time()
    _land(landing, "13", 2024, 1, 1, [_record("13103", "Alpha", "50000000"),
                                      _record("13103", "Beta", "1,200", area="2")], now - 300)
    _land(landing, "13", 2024, 0, 2, [_record("13103", "Alpha", "50000000", plan="3LDK"),  # same sale, later revision
                                      _record("99999", "Gamma", "100", year="Heisei 10 (1998)")], now - 200)
    with open(f"{landing}/prefecture_code=13/request_year=2024/cut_off.json", "w") as fh:
        fh.write(json.dumps({"data": [_record("13103", "Omega", "70000000")]})[:-2])
    start_stream_ingest(store, landing).awaitTermination()
    first = {r["source_hash"]: r for r in streamed_sales(store).collect()}
    assert len(first) == 2
    assert {r["response_id"] for r in first.values()} == {1}

    # Second wave: an old quarter arrives late, plus a replay of the first file's sales.
    _land(landing, "13", 2019, 3, 3, [_record("13104", "Delta", "30000000", period="3rd quarter 2019")], now - 100)
    _land(landing, "13", 2024, 1, 4, [_record("13103", "Alpha", "50000000"), _record("13103", "Beta", "1,200", area="2")],
          now - 50)
    start_stream_ingest(store, landing).awaitTermination()
    rows = streamed_sales(store).collect()
    assert len(rows) == 3
    late = [r for r in rows if r["transaction_year"] == 2019]
    assert len(late) == 1 and late[0]["transaction_quarter"] == 3 and late[0]["trade_price"] == 30_000_000
    quarantined = spark.read.parquet(*store.keyed_paths("quarantine")).where(F.size("reasons") > 0)
    assert quarantined.count() == 1
    hashes = store.read("transactions").select("source_hash").where(F.col("source_hash").isNotNull())
    assert hashes.count() == hashes.distinct().count()
