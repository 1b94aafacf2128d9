"""Layered Parquet tables (raw, staging, core, ...) under one shared root folder.

Plain Parquet has no transactions, so a table is published atomically: each write
goes to a fresh version folder, and only after the Spark job has committed is a
one-row record appended to the table's commit log. Readers take the newest
committed version, so they never see a half-written table, a restart simply
writes a new version, and two runs' outputs never mix.

Batch appends that must survive restarts are append-only: each commit writes a
new folder, and a ledger maps every committed batch to the commit holding it.
Readers take only ledger-listed batches, so a half-written commit is invisible,
committed data is never rewritten, and a restart skips recorded batches.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Version of the folder layout below the shared root; a layout change gets a new
# folder instead of misreading an old one.
LAYOUT = "ledgerlint-layout-4"

_COMMITS = "_commits"
_LEDGER = "_ledger"
_RUNS = "_runs"


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Written tables and streaming checkpoints live beneath it, so they survive the
    loss of any executor. The setting cannot change on a running session, so when
    it is unset the session's warehouse folder (also named by the cluster) is used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/ledgerlint-shared"
    return root.rstrip("/")


def workspace_for(spark: SparkSession, source_dir: str, job: str = "ledgerlint") -> str:
    """A folder of its own for one job over one set of input tables."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/{LAYOUT}/{job}/{digest}"


def _new_version() -> str:
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    """Tables addressed by (namespace, name) under a root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def location(self, namespace: str, name: str) -> str:
        return f"{self.root}/{namespace}/{name}"

    # -- whole-table publish ---------------------------------------------------------

    def replace(self, df: DataFrame, namespace: str, name: str, partition_by: Iterable[str] = ()) -> dict:
        """Write ``df`` as a new version of the table and commit it; returns rows and seconds.

        The row count is observed while writing, so it costs no second pass.
        """
        loc = self.location(namespace, name)
        version = _new_version()
        obs = Observation(f"rows_{name}_{version[-8:]}")
        started = dt.datetime.now(dt.timezone.utc)
        parts = list(partition_by)
        if parts:
            # Each task writes whole partitions; an explicit count keeps the writers
            # parallel (adaptive coalescing would leave one task writing every folder).
            n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            df = df.repartition(n, *parts)
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(f"{loc}/v={version}")
        rows = int(obs.get["rows"])
        seconds = (dt.datetime.now(dt.timezone.utc) - started).total_seconds()
        commit = self.spark.createDataFrame(
            [(version, rows, seconds, started.replace(tzinfo=None))],
            "version string, rows bigint, seconds double, committed_at timestamp_ntz",
        )
        commit.coalesce(1).write.mode("append").parquet(f"{loc}/{_COMMITS}")
        return {"version": version, "rows": rows, "seconds": seconds}

    def replace_all(self, tables: list[tuple[DataFrame, str, str]], max_parallel: int = 4) -> list[dict]:
        """Publish independent tables together: each is its own Spark job, submitted
        from its own driver thread, so small jobs share the cluster instead of queueing.
        Returns each table's ``replace`` result, in the given order."""
        if len(tables) <= 1 or max_parallel <= 1:
            return [self.replace(df, ns, name) for df, ns, name in tables]
        with ThreadPoolExecutor(max_workers=min(max_parallel, len(tables))) as pool:
            futures = [pool.submit(self.replace, df, ns, name) for df, ns, name in tables]
            return [f.result() for f in futures]

    def materialize(self, df: DataFrame, namespace: str, name: str, kind: str = "table") -> DataFrame:
        """Store a model as a published table, or register it as a session view
        ``namespace__name``; returns what readers will see."""
        if kind == "view":
            df.createOrReplaceTempView(f"{namespace}__{name}")
            return df
        if kind != "table":
            raise ValueError(f"kind must be 'table' or 'view', not {kind!r}")
        return self.read_version(namespace, name, self.replace(df, namespace, name)["version"])

    def latest_version(self, namespace: str, name: str) -> str | None:
        loc = self.location(namespace, name)
        try:
            commits = self.spark.read.parquet(f"{loc}/{_COMMITS}")
        except Exception as exc:  # the table has never been committed
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise
        row = commits.agg(F.max("version").alias("v")).first()
        return row["v"] if row else None

    def read(self, namespace: str, name: str) -> DataFrame:
        """The newest committed version of a table."""
        version = self.latest_version(namespace, name)
        if version is None:
            raise FileNotFoundError(f"table {namespace}.{name} has no committed version under {self.root}")
        return self.spark.read.parquet(f"{self.location(namespace, name)}/v={version}")

    # -- batch appends ---------------------------------------------------------------

    def committed_batches(self, namespace: str, name: str) -> DataFrame | None:
        """The ledger of committed batches (batch key, commit, rows, ...), or None if empty."""
        try:
            return self.spark.read.parquet(f"{self.location(namespace, name)}/{_LEDGER}")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise

    def append_commit(
        self, df: DataFrame, namespace: str, name: str, commit: str | None = None, partition_by: Iterable[str] = ()
    ) -> str:
        """Append rows as one new commit folder of a table; returns the commit id.

        Nothing becomes visible to ``read_committed`` until the commit's batches are
        recorded in the ledger, so a stopped write leaves no trace for readers, and
        committed data is never rewritten.
        """
        commit = commit or _new_version()
        writer = df.write.mode("errorifexists").partitionBy(*partition_by)
        writer.parquet(f"{self.location(namespace, name)}/data/commit={commit}")
        return commit

    def record_batches(self, ledger_rows: DataFrame, namespace: str, name: str) -> None:
        """Append committed batches (with the ``commit`` holding each) to the ledger, after their data."""
        ledger_rows.coalesce(1).write.mode("append").parquet(f"{self.location(namespace, name)}/{_LEDGER}")

    def read_committed(
        self, namespace: str, name: str, batch_col: str, ledger_of: str | None = None, merge_columns: bool = False
    ) -> DataFrame:
        """Rows of every committed batch, each batch from the first commit that recorded it.

        ``ledger_of`` names the table whose ledger lists the batches (default: this one).
        The ledger holds one row per batch, so the semi join broadcasts it. With
        ``merge_columns`` the result has the columns of all commits.
        """
        ledger = self.committed_batches(namespace, ledger_of or name)
        data = self.spark.read.option("mergeSchema", merge_columns).parquet(f"{self.location(namespace, name)}/data")
        if ledger is None:
            return data.where(F.lit(False)).drop("commit")
        first = ledger.groupBy(batch_col).agg(F.min("commit").alias("commit"))
        return data.join(first, [batch_col, "commit"], "left_semi").drop("commit")

    def read_recorded(self, namespace: str, name: str, ledger_of: str | None = None) -> DataFrame:
        """Rows of every commit in the ledger, for tables whose commits never repeat a row.

        ``ledger_of`` names the table whose ledger lists the commits (default: this one).
        """
        commits = self.committed_batches(namespace, ledger_of or name).select("commit").distinct()
        data = self.spark.read.parquet(f"{self.location(namespace, name)}/data")
        return data.join(commits, "commit", "left_semi").drop("commit")

    # -- runs: a set of tables published together ---------------------------------------

    def read_version(self, namespace: str, name: str, version: str) -> DataFrame:
        """One committed version of a table."""
        return self.spark.read.parquet(f"{self.location(namespace, name)}/v={version}")

    def record_run_table(self, run_key: str, namespace: str, name: str, version: str) -> None:
        """Note that a run has published a table version (appended after the table's commit)."""
        row = self.spark.createDataFrame(
            [(run_key, namespace, name, version)], "run_key string, namespace string, name string, version string"
        )
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/{_RUNS}")

    def run_tables(self, run_key: str) -> dict[tuple[str, str], str]:
        """Table versions a run has already published: {(namespace, name): version}."""
        try:
            runs = self.spark.read.parquet(f"{self.root}/{_RUNS}")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return {}
            raise
        rows = runs.where(F.col("run_key") == F.lit(run_key)).groupBy("namespace", "name").agg(
            F.max("version").alias("version")
        )
        return {(r["namespace"], r["name"]): r["version"] for r in rows.collect()}


def input_snapshot_key(*dfs: DataFrame) -> str:
    """A key naming the exact input files (path, size, modification time) of file-based DataFrames.

    Two runs over unchanged inputs get the same key, so a restarted run can find
    what it already published; any rewritten input file changes the key.
    """
    spark = dfs[0].sparkSession
    files = sorted({unquote(f) for df in dfs for f in df.inputFiles()})
    # Only the listing is read, not the files.
    listed = spark.read.format("binaryFile").load(files).select("path", "length", "modificationTime")
    return hashlib.sha1("\n".join(sorted("|".join(map(str, r)) for r in listed.collect())).encode()).hexdigest()
