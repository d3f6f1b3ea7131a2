"""Raw response files: what is read from them, and what loading them reports and stores.

All file bodies are made up for the test, the broken ones too.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal
from tables import rows
from parcelytics.operators import raw_feed
from parcelytics.plans import loading

FOLDER = "landing/prefecture_code=13/request_year=2024/request_quarter=0"
LANDED = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)


def file(i, body, folder=FOLDER):
    return {"file_id": i, "path": f"{folder}/{i}.json", "landed_at": LANDED + dt.timedelta(hours=i), "body": body}


def record(district, **fields):
    return {"Type": "Residential Land", "MunicipalityCode": "13103", "Municipality": "Minato Ward", "DistrictName": district,
            "TradePrice": "5000000", "Area": "50", "Period": "1st quarter 2024"} | fields


def body(*records, **layout):
    return json.dumps({"status": "OK", "data": records}, **layout)


def read(spark, text):
    found = raw_feed.read_raw_feed(rows(spark, "landed_files", file(1, text))).orderBy("record_pos")
    return [(r["record_pos"], r["Type"], r["Area"]) for r in found.collect()]


def test_fields_are_read_as_written(spark):
    text = r'''{"data": [{"Type": 1.10, "Area": 100000000000000000000, "Other": 5}, {"Type": -1e3, "Area": null}, 7, null,
        {"Type": " 新 \"2.50: 3\\", "Area": ""}, {}, {"Type": true, "area": "x"}]}'''
    assert read(spark, text) == [
        (0, "1.10", "100000000000000000000"), (1, "-1e3", None), (4, ' 新 "2.50: 3\\', ""), (5, None, None), (6, "true", None)]


def test_a_body_counts_only_as_a_whole(spark):
    good = body(record("A"), record("B"))
    assert len(read(spark, good)) == len(read(spark, f" \n{good}\n")) == 2
    for text in [good[:n] for n in range(0, len(good), 7)] + [good + "x", good + good, f"[{good}]", good[:-2] + ",]}", None, "null", "<html>", '{"data": [{"Area": 007}]}']:
        assert read(spark, text) == []


def test_damaged_bodies_are_told_from_whole_ones(spark):
    rng = random.Random(5)
    whole = ['{"s":"a \\"5, b\\\\","data":[{"Type":1}, 5, {"Type":[1, 2.50]}]}', '{"data":[{"Type":-1.50e3},{"Area":"\\u3042 1: 2"}]}', '{"data":null,"k":1}', '{"data":[]}']
    texts = list(whole)
    for _ in range(1500):
        letters = list(rng.choice(whole))
        for _ in range(rng.choice((1, 1, 2))):
            at = rng.randrange(len(letters))
            letters[at:at + rng.randint(0, 1)] = rng.choice(["", *'{}[]",:\\ 15.e-n'])
        texts.append("".join(letters))

    def refuse(_):
        raise ValueError

    def state(text):
        try:
            found = json.loads(text, parse_constant=refuse)
        except ValueError:
            return "unreadable"
        if not isinstance(found, dict):
            return "unreadable"
        data = found.get("data")
        return "loaded" if isinstance(data, list) and any(isinstance(x, dict) for x in data) else "empty"

    files = rows(spark, "landed_files", *(file(i, t) for i, t in enumerate(texts)))
    found = {r["file_id"]: r["state"] for r in raw_feed.parsed_files(files).select("file_id", "state").collect()}
    assert {i: s for i, s in found.items() if s != state(texts[i])} == {}
    assert raw_feed.unreadable_files(files).count() == sum(s == "unreadable" for s in found.values())


def test_request_values_come_from_the_folders(spark):
    text = body({"prefecture_code": "99"})
    files = rows(spark, "landed_files", file(1, text), file(2, text, "x/prefecture_code=01/request_year=abc"))
    found = raw_feed.read_raw_feed(files).select("file_id", "prefecture_code", "request_year", "request_quarter").orderBy("file_id").collect()
    assert [tuple(r) for r in found] == [(1, "13", 2024, 0), (2, "01", None, None)]


REPORT = {
    1: ("loaded", 4, 1, 2, 1), 2: ("loaded", 2, 0, 1, 1), 3: ("unreadable", 0, 0, 0, 0), 4: ("empty", 0, 0, 0, 0), 5: ("unreadable", 0, 0, 0, 0),
    6: ("empty", 0, 0, 0, 0), 7: ("loaded", 1, 0, 0, 1), 8: ("loaded", 1, 1, 0, 0),
}


def report(found):
    return {r["file_id"]: (r["state"], r["fetched"], r["rejected"], r["known"], r["new"]) for r in found.collect()}
