"""Small tables for tests, with their stored schemas."""

from __future__ import annotations

from parcelytics.sources.schemas import TABLES


def rows(spark, table, *values):
    """A table of its stored schema; fields not given are NULL."""
    names = TABLES[table].fieldNames()
    return spark.createDataFrame([tuple(v.get(n) for n in names) for v in values], TABLES[table])


def sale(i, **values):
    return {"id": i, "prefecture_code": "13", "municipality_code": "13103", "property_type_raw": "Pre-owned Condominiums, etc.",
            "transaction_year": 2024, "transaction_quarter": 1, "unit_price": 1_000_000, "trade_price": 50_000_000,
            "building_year": 2014} | values


def dataset(spark, folder, **tables):
    """Write tables as a dataset folder; those not given that jobs read are written empty."""
    for name in {"transactions", "prefectures", "municipalities", "stations", "fx_rates", "fx_daily", "data_quality_flags", "property_types"} | set(tables):
        rows(spark, name, *tables.get(name, ())).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
