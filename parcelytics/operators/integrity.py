"""Rules that a database would enforce and plain files don't: references and unique keys."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (table, column) -> the column that its values must occur in.
REFERENCES = {
    ("transactions", "prefecture_code"): ("prefectures", "code"),
    ("transactions", "municipality_code"): ("municipalities", "code"),
    ("transactions", "nearest_station_code"): ("stations", "code"),
    ("transactions", "property_type_id"): ("property_types", "id"),
    ("municipalities", "prefecture_code"): ("prefectures", "code"),
    ("stations", "municipality_code"): ("municipalities", "code"),
    ("data_quality_flags", "transaction_id"): ("transactions", "id"),
}
UNIQUE = [
    ("transactions", "id"), ("transactions", "source_hash"), ("data_quality_flags", "id"), ("data_quality_flags", "transaction_id"),
    ("prefectures", "code"), ("municipalities", "code"), ("stations", "code"), ("property_types", "id"), ("property_types", "name_en"),
]

# Larger tasks need more memory the more distinct keys they hold.
ROWS_A_TASK = 250_000


def check_constraints(read: Callable[[str], DataFrame]) -> DataFrame:
    """Every value that breaks a rule, with the number of rows that hold it; NULL breaks none.

    ``read`` gives a table by its name. Values are counted before they meet the table they refer to,
    so a value that very many rows share is one row there. Keys are as many as the rows, so those of
    large tables are dealt out to tasks of ``ROWS_A_TASK``.
    """
    tasks = {table: -(-read(table).count() // ROWS_A_TASK) for table, _ in UNIQUE}

    def dealt(rows: DataFrame, table: str) -> DataFrame:
        return rows.repartition(tasks[table], "value") if tasks[table] > 1 else rows

    def held(table: str, value: F.Column) -> DataFrame:
        return counted(read(table).select(value.alias("value")).where("value is not null"))

    def counted(rows: DataFrame) -> DataFrame:
        return rows.groupBy("value").agg(F.count(F.lit(1)).alias("row_count"))

    broken = []
    for (table, column), (other, key) in REFERENCES.items():
        keys = dealt(read(other).select(F.col(key).alias("value")), other)
        missing = dealt(held(table, F.col(column)), other).join(keys, "value", "left_anti")
        broken.append((f"{table}.{column} missing", missing))
    for table, column in UNIQUE:
        values = dealt(read(table).select(F.col(column).alias("value")).where("value is not null"), table)
        broken.append((f"{table}.{column} repeated", counted(values).where("row_count > 1")))
    # A name may occur once in each prefecture.
    names = held("municipalities", F.concat("prefecture_code", F.lit("|"), "name_ja"))
    broken.append(("municipalities.name_ja repeated", names.where("row_count > 1")))
    return reduce(DataFrame.union, [rows.select(F.lit(rule).alias("rule"), F.col("value").cast("string").alias("value"), "row_count") for rule, rows in broken])
