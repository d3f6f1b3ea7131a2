"""Helpers that several corpus operators use."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelytics.sources.store import new_run_dir

# Upper-case ASCII letters to lower case; everything that is no letter, and no part of a longer character, to a space.
LETTERS_ONLY = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the session's Python workers, once for each application."""
    context = spark.sparkContext
    if context.applicationId not in _SHIPPED:
        root = Path(__file__).resolve().parents[2]
        context.addPyFile(shutil.make_archive(f"{tempfile.mkdtemp(prefix='parcelytics-')}/parcelytics", "zip", root, "parcelytics"))
        _SHIPPED.add(context.applicationId)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that later steps never compute it again."""
    path = f"{new_run_dir(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_remainder(column: str, modulus: int) -> F.Column:
    """crc32 of an id written as text, modulo ``modulus``: splits rows for training and testing."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % modulus


def texts(df: DataFrame, *columns: str) -> DataFrame:
    """The given columns and ``text`` as UTF-8 bytes."""
    return df.select(*columns, F.col("text").cast("binary").alias("text"))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by ``key``, so that no key's rows are split between two tables."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1], side="left"))
        if last:
            yield pa.Table.from_batches([*waiting, batch.slice(0, last)])
            waiting = [batch.slice(last)]
        elif waiting and waiting[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(waiting)
            waiting = [batch]
        else:
            waiting.append(batch)
    if waiting:
        yield pa.Table.from_batches(waiting)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (a, b: long) with the smallest node they can reach: (node, component).

    Alternates two steps that hang every node on the smallest neighbour known so far, until
    nothing changes. Only sums over the edges reach the driver, and a node with very many
    neighbours is handled by aggregates and joins, which split it over tasks.
    """

    def hooked(pairs: DataFrame, downwards: bool) -> DataFrame:
        both = pairs.union(pairs.select("b", "a")).toDF("a", "b") if not downwards else pairs.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        near = both.join(lowest, "a")
        if downwards:
            moved = near.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.toDF("a", "b"))
        else:
            moved = near.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        return moved.where("a != b").distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    pairs = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "edges")
    before = state(pairs)
    while before[0]:
        pairs = stored(hooked(hooked(pairs, downwards=False), downwards=True), "edges")
        after = state(pairs)
        if after == before:
            break
        before = after
    return pairs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
