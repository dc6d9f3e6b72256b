"""A folder of written tables: the sink of every job that stores a result.

Writing a table also cuts the lineage of what follows: later steps read the
stored files instead of recomputing the plan, and a lost executor only costs
the tasks of the current stage.  Tables are Parquet folders below one root in
the shared folder named by ``spark.checkpoint.dir``.

Tables are versioned: replacing a table writes a new version folder
(``<root>/<name>/v000002``) and readers take the newest committed one (the
one holding Spark's ``_SUCCESS`` marker).  Nothing is deleted, so a reader
never sees a half-replaced table, and a write that dies midway leaves an
uncommitted folder that readers ignore.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import shared_dir

VERSION = re.compile(r"^v(\d{6})$")
COMMITTED = "_SUCCESS"


class KeyViolation(RuntimeError):
    """A written table holds duplicate or null keys."""


class Workspace:
    """Named, versioned Parquet tables below ``root``.

    ``root`` defaults to a fresh folder below the shared folder, so concurrent
    runs never touch each other; pass the same root again to continue the
    work of an earlier run (incremental merges, restarts).
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        if root is None:
            root = f"{shared_dir(spark)}/marketframe-{uuid.uuid4().hex[:12]}"
        self.root = root.rstrip("/")
        self._made: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- file-system helpers through the Hadoop API, so any cluster store works
    def fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def list_dir(self, path: str) -> list[str]:
        p, fs = self.fs_path(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p))

    def is_committed(self, path: str) -> bool:
        p, fs = self.fs_path(f"{path}/{COMMITTED}")
        return bool(fs.exists(p))

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file; an existing file is never replaced."""
        p, fs = self.fs_path(path)
        out = fs.create(p, False)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        self._made.add(path)

    def read_text(self, path: str) -> str:
        p, fs = self.fs_path(path)
        stream = fs.open(p)
        jvm = self.spark.sparkContext._jvm
        try:
            data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
        finally:
            stream.close()
        return bytes(data).decode("utf-8")

    # -- versions
    def _numbers(self, name: str, committed_only: bool) -> list[int]:
        out = []
        for entry in self.list_dir(self.path(name)):
            m = VERSION.match(entry)
            if m and (not committed_only or self.is_committed(f"{self.path(name)}/{entry}")):
                out.append(int(m.group(1)))
        return sorted(out)

    def current_path(self, name: str) -> str | None:
        """Folder of the newest committed version of ``name``, or None."""
        numbers = self._numbers(name, committed_only=True)
        return f"{self.path(name)}/v{numbers[-1]:06d}" if numbers else None

    def new_version_path(self, name: str) -> str:
        """A fresh folder for the next version of ``name`` (output or table)."""
        numbers = self._numbers(name, committed_only=False)
        path = f"{self.path(name)}/v{(numbers[-1] + 1 if numbers else 1):06d}"
        self._made.add(path)
        return path

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(self.path(name))
        return self.spark.read.parquet(path)

    def write(self, df: DataFrame, name: str, *, mode: str = "overwrite",
              partition_by: Sequence[str] | None = None,
              sort_by: Sequence[str] | None = None,
              key: Sequence[str] | None = None) -> DataFrame:
        """Store ``df`` as table ``name`` and return a DataFrame over the stored files.

        ``mode="overwrite"`` replaces the table as a whole by a new version;
        ``"append"`` adds files to the current version.  ``sort_by`` orders
        rows inside each file, which keeps Parquet min/max statistics tight
        for later key lookups.  With ``key`` the rows are stored aside and checked
        for duplicate or null keys before they become part of the table, so a
        failed check leaves the table as it was.
        """
        if mode not in ("overwrite", "append"):
            raise ValueError("mode must be 'overwrite' or 'append'")
        if sort_by:
            df = df.sortWithinPartitions(*sort_by)
        target = self.current_path(name) if mode == "append" else None
        if target is None:
            target = self.new_version_path(name)
            # Readers don't take an unchecked folder for a version of the table.
            first = f"{self.path(name)}/unchecked-{uuid.uuid4().hex[:12]}" if key else target
            writer = df.write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(first)
            if key:
                check_key(self.spark.read.parquet(first), key, name)
                source, fs = self.fs_path(first)
                if not fs.rename(source, self.fs_path(target)[0]):
                    raise OSError(f"could not move {first} to {target}")
            return self.spark.read.parquet(target)
        if key:
            check_key(self.spark.read.parquet(target).select(*key).unionByName(df.select(*key)), key, name)
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return self.spark.read.parquet(target)

    def create(self, name: str, schema: T.StructType) -> DataFrame:
        """Declare an empty table with ``schema`` (a new version if it exists)."""
        return self.write(self.spark.createDataFrame([], schema), name)

    def insert(self, df: DataFrame, name: str, by: str = "name") -> DataFrame:
        """Append rows to an existing table, matching columns by ``name`` or by ``position``."""
        target = self.read(name)
        if by == "position":
            if len(df.columns) != len(target.columns):
                raise ValueError(f"{name}: {len(target.columns)} columns, got {len(df.columns)}")
            df = df.toDF(*target.columns)
        elif by != "name":
            raise ValueError("by must be 'name' or 'position'")
        fields = {f.name: f.dataType for f in target.schema.fields}
        rows = df.select(*[df[c].cast(fields[c]).alias(c) for c in target.columns])
        return self.write(rows, name, mode="append")

    def truncate(self, name: str) -> DataFrame:
        """Empty a table, keeping its schema (as a new, empty version)."""
        return self.write(self.read(name).limit(0), name)

    def drop(self, name: str) -> None:
        """Remove the versions of ``name`` this workspace wrote in this run.

        Versions written by other runs, and any path not written here, are
        left alone; if none remain the table no longer exists.
        """
        mine = [p for p in self._made if p.startswith(self.path(name) + "/")]
        if not mine:
            raise PermissionError(f"{name} was not written by this workspace in this run")
        for path in mine:
            p, fs = self.fs_path(path)
            fs.delete(p, True)
            self._made.discard(path)


def check_key(df: DataFrame, key: Sequence[str], name: str = "table") -> None:
    """Raise ``KeyViolation`` if ``key`` repeats or is null anywhere in ``df``.

    Only the key columns are read, and rows are counted before the shuffle.
    """
    missing = F.lit(False)
    for column in key:
        missing = missing | F.col(column).isNull()
    bad = df.groupBy(*key).agg(F.count("*").alias("n_rows")).filter(missing | (F.col("n_rows") > 1)).limit(1).collect()
    if bad:
        raise KeyViolation(f"{name}: key {tuple(key)} violated, e.g. {bad[0].asDict()}")
