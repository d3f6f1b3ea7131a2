"""Prepare a corpus for training: from raw documents to token files.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is all that the stage before it kept
and ``sf_dir`` the folder with the other tables. All but the last return the columns of
``documents``. Findings name a document by a hash of its id and text, so documents without an id, or
different ones that share an id, are judged each on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelytics.llm.decontamination import leaks
from parcelytics.llm.language_id import UNKNOWN, identify, train
from parcelytics.llm.shared import read, ship_package, stored
from parcelytics.llm.simhash import near_duplicates
from parcelytics.llm.source_mixing import mix_by_source
from parcelytics.llm.token_output import tokenized_corpus


def key() -> F.Column:
    return F.xxhash64("doc_id", "text")


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_batches(spark: SparkSession) -> None:
    """Hand fewer texts at a time to Python, which keeps the memory that executors need beside their heap small."""
    spark.conf.set(BATCH_ROWS, min(1000, int(spark.conf.get(BATCH_ROWS))))


def keyed(docs: DataFrame) -> DataFrame:
    """The documents with their keys as ids."""
    small_batches(docs.sparkSession)
    return docs.withColumn("doc_id", key())


def without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Leave out the documents whose keys are in ``found``, a small table beside the texts."""
    return docs.join(stored(found.select(F.col("doc_id").alias("found_key")).distinct(), "left_out"), key() == F.col("found_key"), "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be recognised."""
    return without(docs, identify(keyed(docs), train(docs)).where(F.col("lang_pred") == UNKNOWN))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest key; of repeated rows, one."""
    groups = near_duplicates(keyed(docs), shingle=4, distance=4)
    kept = without(docs, groups.where("doc_id != component_id"))
    repeated = stored(kept.groupBy(key().alias("repeated_key")).count().where("count > 1").select("repeated_key"), "repeated")
    same = key() == F.col("repeated_key")
    return kept.join(repeated, same, "left_anti").union(kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return without(docs, leaks(keyed(docs), read(spark, sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights: a document appears as often as the mix takes it."""
    mixed = mix_by_source(docs.select("doc_id", "text", "source", F.struct("*").alias("document"))).where("copies > 0")
    return mixed.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and list every document's place in them."""
    small_batches(spark)
    return tokenized_corpus(docs, frugal=True)


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_sources),
    ("token-ID output", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written before the next stage reads it."""
    ship_package(spark)
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "_"))
    return docs
