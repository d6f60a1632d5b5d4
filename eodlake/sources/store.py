"""Parquet storage of derived tables on a shared file system.

* Keyed tables (calendar, instruments, events, factors, validation, readiness)
  are rewritten whole by a merge. Each rewrite goes to a new version folder; the
  version becomes current only once Spark's committer has written ``_SUCCESS``,
  so a reader never sees a half-written table and a merge never overwrites the
  folder its own plan is reading.
* Daily series (raw bars, index bars, adjusted bars) and snapshots are Hive-style
  partitioned folders written with dynamic partition overwrite, so writing a date
  replaces exactly that date.
* The run ledger is append-only.

A store starts from the tables it is given (the landed stored tables) and only
ever writes below its own root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eodlake.functions.parse import strip_ws
from eodlake.session import new_work_folder

class Store:
    def __init__(self, spark: SparkSession, root: str | None = None, base: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = (root or new_work_folder(spark, "store")).rstrip("/")
        self.base = dict(base or {})
        self._next_run_id: int | None = None
        self._run_batches: int | None = None

    # -- file system -----------------------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        p, fs = self._fs_path(path)
        return bool(fs.exists(p))

    def _children(self, path: str) -> list[str]:
        p, fs = self._fs_path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- versioned keyed tables ----------------------------------------------------------
    def _current_version(self, name: str) -> str | None:
        versions = sorted(v for v in self._children(self.path(name)) if v.startswith("v"))
        for version in reversed(versions):
            if self.exists(f"{self.path(name)}/{version}/_SUCCESS"):
                return version
        return None

    def has(self, name: str) -> bool:
        return self._current_version(name) is not None or name in self.base

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame | None:
        """The current version of a keyed table, else the given base table, else None."""
        version = self._current_version(name)
        if version is None:
            return self.base.get(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(f"{self.path(name)}/{version}")

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version of a keyed table and return it read back."""
        version = self._current_version(name)
        number = int(version[1:]) + 1 if version else 1
        target = f"{self.path(name)}/v{number:06d}"
        df.write.mode("errorifexists").parquet(target)
        return self.spark.read.schema(df.schema).parquet(target)

    # -- partitioned series and snapshots ------------------------------------------------
    def write_partitions(self, name: str, df: DataFrame, partition_cols: list[str], replace_keys: DataFrame | None = None) -> None:
        """Dynamic-overwrite write: partitions present in ``df`` are replaced, others kept.

        Stored partitions with the values in ``replace_keys`` are replaced too if ``df`` has no rows for them: they
        keep one row without values, which reading leaves out. So a rebuild without rows takes effect whoever
        wrote the partition.

        The rebalance hint lets adaptive execution split a hot partition value into
        several files and merge small ones, so one hot symbol or date does not
        become one huge task.
        """
        target = self.path(name)
        if replace_keys is not None and self.exists(target):
            stored = self.spark.read.schema(df.schema).option("basePath", target).parquet(target).select(*partition_cols).distinct()
            emptied = (stored.join(replace_keys, replace_keys.columns, "left_semi")
                       .join(df.select(*partition_cols).distinct(), partition_cols, "left_anti"))
            df = df.unionByName(emptied, allowMissingColumns=True)
        key = "spark.sql.adaptive.coalescePartitions.enabled"
        previous = self.spark.conf.get(key)
        # Coalescing would fold a small write into one task that writes every folder in turn.
        self.spark.conf.set(key, "false")
        try:
            (df.hint("rebalance", *partition_cols)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*partition_cols).parquet(target))
        finally:
            self.spark.conf.set(key, previous)

    def write_series(self, name: str, df: DataFrame, partition_cols: list[str], partitioned: bool = True,
                     replace_keys: DataFrame | None = None) -> None:
        """Replace the partitions of ``df`` (and those listed in ``replace_keys``), keep the rest.

        Partitioned mode writes Hive-style folders with dynamic overwrite. Flat
        mode keeps the same replace-by-partition semantics in one unpartitioned
        versioned table (kept rows of the previous version plus the new rows),
        which suits small or intermediate tables that would otherwise be spread
        over thousands of tiny files.
        """
        if partitioned:
            self.write_partitions(name, df, partition_cols, replace_keys)
            return
        current = self.read(name)
        if current is None:
            self.replace(name, df)
            return
        dropped = df.select(*partition_cols).distinct()
        if replace_keys is not None:
            cols = replace_keys.columns
            current = current.join(replace_keys.distinct(), cols, "left_anti")
        kept = current.join(dropped, partition_cols, "left_anti")
        self.replace(name, kept.unionByName(df.select(*current.columns)))

    def read_series(self, name: str, schema: StructType | str) -> DataFrame | None:
        if self._current_version(name) is not None:
            return self.read(name).select(*(schema if isinstance(schema, StructType) else StructType.fromDDL(schema)).names)
        return self.read_partitions(name, schema)

    def read_partitions(self, name: str, schema: StructType | str) -> DataFrame | None:
        """The rows of a partitioned table. The first column of the schema is NULL in no row that was stored with values."""
        target = self.path(name)
        if not self.exists(target):
            return None
        rows = self.spark.read.schema(schema).option("basePath", target).parquet(target)
        return rows.where(F.col(rows.columns[0]).isNotNull())

    # -- run ledger -----------------------------------------------------------------------
    LEDGER_SCHEMA = ("ingest_run_id long, job_name string, data_domain string, target_date date, "
                     "status string, attempt_no int, started_at timestamp, finished_at timestamp, "
                     "row_count long, error_message string")

    def ledger(self) -> DataFrame:
        appended = self.read_partitions("run_ledger_appends", self.LEDGER_SCHEMA)
        base = self.base.get("run_ledger")
        parts = [d for d in (base, appended) if d is not None]
        if not parts:
            return self.spark.createDataFrame([], self.LEDGER_SCHEMA)
        out = parts[0].select(*[c.strip().split(" ")[0] for c in self.LEDGER_SCHEMA.split(",")])
        for extra in parts[1:]:
            out = out.unionByName(extra.select(*out.columns))
        return out

    def append_runs(self, runs: DataFrame, run_ts) -> DataFrame:
        """Append run rows (job_name, data_domain, target_date, status, row_count, order_no).

        New ids continue after the ledger's maximum, numbered in (target_date,
        order_no) order. Run rows are one per date and stage, so the numbering
        window is small.
        """
        if self._next_run_id is None:
            self._next_run_id = self.ledger().agg(
                F.coalesce(F.max("ingest_run_id"), F.lit(0)).alias("m")).first()["m"]
        top = self._next_run_id
        order = Window.orderBy(F.col("target_date").asc_nulls_first(), "order_no", "job_name")
        rows = (runs.withColumn("ingest_run_id", F.lit(top) + F.row_number().over(order))
                .select("ingest_run_id", "job_name", "data_domain", "target_date", "status",
                        F.lit(1).alias("attempt_no"), F.lit(run_ts).cast("timestamp").alias("started_at"),
                        F.lit(run_ts).cast("timestamp").alias("finished_at"),
                        F.col("row_count").cast("long").alias("row_count"),
                        F.lit(None).cast("string").alias("error_message")))
        target = self.path("run_ledger_appends")
        if self._run_batches is None:  # a store that is opened again goes on after its last batch
            stored = [int(name.removeprefix("batch=")) for name in self._children(target) if name.startswith("batch=")]
            self._run_batches = max(stored, default=-1) + 1
        batch = f"{target}/batch={self._run_batches:06d}"
        rows.coalesce(1).write.mode("errorifexists").parquet(batch)
        self._run_batches += 1
        written = self.spark.read.parquet(batch)
        self._next_run_id = written.agg(F.coalesce(F.max("ingest_run_id"), F.lit(top))).first()[0]
        return written


def partition_text(col):
    """Partition folder value: trimmed, characters outside A-Za-z0-9_- replaced by '_'."""
    return F.regexp_replace(strip_ws(col), "[^A-Za-z0-9_-]", "_")
