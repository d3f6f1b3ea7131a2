"""Where tables live: read-only dataset files plus the versions and appends jobs write.

A dataset directory holds one Parquet file or folder per table (``<base>/<name>.parquet``).
Jobs never write there. They write into a *warehouse* directory instead:

* ``<warehouse>/<name>/appends/<batch>/`` - rows appended to a growing table (the sales),
  partitioned by its partition column (sale year); the table is the dataset file plus every
  committed append, read as a union so year filters prune the appended partitions.
* ``<warehouse>/<name>/versions/v<NNNNNN>/`` - a full new version of a small table that is
  rewritten as a whole (flags, rates, dimensions); the newest committed version wins.

A folder counts only once Spark has written its ``_SUCCESS`` marker, so a job that dies
half-way leaves nothing a reader sees, and rerunning it recomputes against committed data.

Compaction folds many appends into one: it first writes a manifest naming the appends it
replaces (``<name>/retired/<new append>/``), then the new append. The manifest takes effect
only once that append is committed, so readers see either the old folders or the new one.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from parcelytics.sources.schemas import TABLES

# Partition column of appends to growing tables.
APPEND_PARTITIONS = {"transactions": "transaction_year"}

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir`` for checkpoints and job output.

    Only a local session without the setting gets a private folder, so tests run unchanged;
    a cluster session must name a shared folder.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF)
    if not configured:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        configured = jdir.get() if jdir.isDefined() else None
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="parcelytics-")
    # Later calls find the folder through the context's checkpoint directory.
    spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


class _Fs:
    """Small Hadoop FileSystem wrapper, so paths work on local disk, HDFS or object stores."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._conf = spark._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._path(path)
        return bool(fs.exists(p))

    def state(self, path: str) -> tuple[int, int, int]:
        """Time of the last change of a file or folder, and the number and length of all files below it."""
        p, fs = self._path(path)
        inside = fs.getContentSummary(p)
        return fs.getFileStatus(p).getModificationTime(), inside.getFileCount(), inside.getLength()

    def children(self, path: str) -> list[str]:
        p, fs = self._path(path)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


class TableStore:
    """Reads the current state of each table and records new appends and versions."""

    def __init__(self, spark: SparkSession, base_dir: str, warehouse: str | None = None):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")
        self.warehouse = warehouse.rstrip("/") if warehouse else None
        self._fs = _Fs(spark)

    # -- paths -------------------------------------------------------------------------
    def base_path(self, name: str) -> str:
        return f"{self.base_dir}/{name}.parquet"

    def _table_dir(self, name: str) -> str:
        if self.warehouse is None:
            raise ValueError("this store has no warehouse to write into")
        return f"{self.warehouse}/{name}"

    def _committed(self, parent: str) -> list[str]:
        return [
            f"{parent}/{child}"
            for child in self._fs.children(parent)
            if self._fs.exists(f"{parent}/{child}/_SUCCESS")
        ]

    def current_paths(self, name: str) -> list[str]:
        """Folders and files that make up the table now (base or newest version, then appends)."""
        return self._whole_paths(name) + self.append_paths(name)

    def _whole_paths(self, name: str) -> list[str]:
        if self.warehouse is None:
            return [self.base_path(name)]
        versions = self._committed(f"{self._table_dir(name)}/versions")
        if versions:
            return [versions[-1]]
        return [self.base_path(name)] if self._fs.exists(self.base_path(name)) else []

    def append_paths(self, name: str) -> list[str]:
        """Committed appends of ``name`` made through this warehouse, less compacted ones."""
        if not self.warehouse:
            return []
        committed = self._committed(f"{self._table_dir(name)}/appends")
        live = {p.rsplit("/", 1)[1] for p in committed}
        retired: set[str] = set()
        for manifest in self._committed(f"{self._table_dir(name)}/retired"):
            if manifest.rsplit("/", 1)[1] in live:
                retired |= {r["append"] for r in self.spark.read.parquet(manifest).collect()}
        return [p for p in committed if p.rsplit("/", 1)[1] not in retired]

    def compact_appends(self, name: str) -> str | None:
        """Fold every live append of ``name`` into one new append; returns it (None if < 2)."""
        folders = self.append_paths(name)
        if len(folders) < 2:
            return None
        new_id = uuid.uuid4().hex
        names = [(f.rsplit("/", 1)[1],) for f in folders]
        self.spark.createDataFrame(names, "append string").coalesce(1).write.mode("overwrite").parquet(
            f"{self._table_dir(name)}/retired/{new_id}"
        )
        rows = self.read_appends(name, folders)
        part = APPEND_PARTITIONS.get(name)
        if part:
            rows = rows.sortWithinPartitions(part)
        return self.append(name, rows, new_id)

    def keyed_paths(self, area: str) -> list[str]:
        """Committed side outputs written with :meth:`write_keyed` under ``area``."""
        return self._committed(f"{self.warehouse}/{area}") if self.warehouse else []

    def state(self, *names: str) -> tuple:
        """What the named tables are made of now; differs once a job or a publisher changes one."""
        return tuple((p, *self._fs.state(p)) for name in names for p in self.current_paths(name))

    # -- reads -------------------------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        schema = TABLES[name]
        whole, appends = self._whole_paths(name), self.append_paths(name)
        parts = []
        if whole:
            parts.append(self.spark.read.schema(schema).parquet(*whole))
        if appends:
            parts.append(self.read_appends(name, appends))
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read_appends(self, name: str, folders: list[str]) -> DataFrame:
        """Committed append folders of ``name``, partition column taken from the folder names.

        Each folder is its own partitioned dataset, so each is read on its own and the scans
        are unioned (one read over several roots would mix their partition layouts).
        """
        schema = TABLES[name]
        scans = [self.spark.read.schema(schema).parquet(f).select(*schema.fieldNames()) for f in folders]
        out = scans[0]
        for scan in scans[1:]:
            out = out.unionByName(scan)
        return out

    # -- writes ------------------------------------------------------------------------
    def append(self, name: str, rows: DataFrame, append_id: str | None = None) -> str:
        """Commit ``rows`` as a new append of ``name``; returns the folder written."""
        target = f"{self._table_dir(name)}/appends/{append_id or uuid.uuid4().hex}"
        writer = rows.select(*TABLES[name].fieldNames()).write.mode("errorifexists")
        if name in APPEND_PARTITIONS:
            writer = writer.partitionBy(APPEND_PARTITIONS[name])
        writer.parquet(target)
        return target

    def write_version(self, name: str, rows: DataFrame) -> str:
        """Commit ``rows`` as the next full version of ``name``; returns the folder written.

        Tables without a fixed schema, such as summaries, keep the columns of ``rows``.
        """
        parent = f"{self._table_dir(name)}/versions"
        numbers = [int(m.group(1)) for c in self._fs.children(parent) if (m := re.fullmatch(r"v(\d+)", c))]
        target = f"{parent}/v{(max(numbers) + 1) if numbers else 1:06d}"
        columns = TABLES[name].fieldNames() if name in TABLES else rows.columns
        rows.select(*columns).write.mode("errorifexists").parquet(target)
        return target

    def write_keyed(self, area: str, key: str, rows: DataFrame) -> str:
        """Write side output (quarantine, exports) under a key; a rerun replaces it."""
        target = f"{self.warehouse}/{area}/{key}"
        rows.write.mode("overwrite").parquet(target)
        return target


def open_store(spark: SparkSession, base_dir: str, job: str) -> TableStore:
    """A store over ``base_dir`` whose writes go to a fresh run folder of ``job``."""
    return TableStore(spark, base_dir, new_run_dir(spark, job))
