"""Broken references, repeated keys and odd prices, worked out by hand."""

from __future__ import annotations

from tables import rows, sale

from parcelytics.operators import integrity


def test_values_that_break_a_rule_are_listed_with_their_rows(spark):
    town = {"prefecture_code": "13", "name_ja": "中央", "name_en": "Chuo"}
    tables = {
        "prefectures": [{"code": "13", "name_ja": "東京都", "name_en": "Tokyo"}],
        "municipalities": [town | {"code": "13103"}, town | {"code": "13104"}, town | {"code": "27101", "prefecture_code": "27"}],
        "stations": [{"code": "S1", "name_ja": "a", "name_en": "a", "municipality_code": None}],
        "property_types": [{"id": 1, "name_ja": "a", "name_en": "A"}, {"id": 1, "name_ja": "b", "name_en": "A "}],
        "transactions": [
            sale(1, source_hash="x", property_type_id=1, nearest_station_code="S1"), sale(2, source_hash="x", prefecture_code="13 "),
            sale(3, municipality_code="99999"), sale(4, municipality_code="99999"), sale(4, municipality_code=None, nearest_station_code="s1")],
        "data_quality_flags": [{"id": 1, "transaction_id": 1, "issue_code": "a"}, {"id": 2, "transaction_id": 1, "issue_code": "b"}, {"id": 3, "transaction_id": 77, "issue_code": "a"}],
    }
    found = integrity.check_constraints(lambda name: rows(spark, name, *tables[name]))
    assert sorted(map(tuple, found.collect())) == [
        ("data_quality_flags.transaction_id missing", "77", 1), ("data_quality_flags.transaction_id repeated", "1", 2),
        ("municipalities.name_ja repeated", "13|中央", 2), ("municipalities.prefecture_code missing", "27", 1),
        ("property_types.id repeated", "1", 2), ("transactions.id repeated", "4", 2), ("transactions.municipality_code missing", "99999", 2),
        ("transactions.nearest_station_code missing", "s1", 1), ("transactions.prefecture_code missing", "13 ", 1), ("transactions.source_hash repeated", "x", 2)]


def test_keys_of_large_tables_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(integrity, "ROWS_A_TASK", 10)
    sales = [sale(i % 95, source_hash=str(i), municipality_code=None) for i in range(100)]
    tables = {"transactions": sales, "prefectures": [{"code": "13", "name_ja": "東京都", "name_en": "Tokyo"}],
              "data_quality_flags": [{"id": 1, "transaction_id": 99, "issue_code": "a"}, {"id": 2, "transaction_id": 5, "issue_code": "a"}]}
    found = integrity.check_constraints(lambda name: rows(spark, name, *tables.get(name, ())))
    assert "10), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [("data_quality_flags.transaction_id missing", "99", 1), *(("transactions.id repeated", str(i), 2) for i in range(5))]
