"""Snapshot tables on shared storage.

A table is a folder of immutable snapshots.  Writing a table writes a new
snapshot folder (never over the one being read), then publishes it by
creating a numbered commit marker.  Readers follow the marker with the
greatest number, so they see either the old or the new snapshot, never a half
written one.  A write with the run id of an earlier one finds its marker and
skips the table, which makes an interrupted run resumable; without a run id
every write is a run of its own.  Nothing is ever deleted.

Paths go through Hadoop's FileSystem, so the same code works on HDFS,
object stores and local disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and stream checkpoints.

    Uses the cluster's ``spark.checkpoint.dir``.  Where it is unset, a session
    on a single machine takes a folder under its warehouse directory, and any
    other fails: its executors would write to disks of their own.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        # spark.checkpoint.dir cannot be changed on a running session; the
        # context's checkpoint folder can, and that is what checkpoint() uses
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_wardflow_work"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


class _Fs:
    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def fs(self, p):
        return p.getFileSystem(self._conf)

    def exists(self, p: str) -> bool:
        jp = self.path(p)
        return bool(self.fs(jp).exists(jp))

    def write_text(self, p: str, text: str) -> None:
        """Create ``p`` with ``text`` atomically: write a hidden file, then rename."""
        final = self.path(p)
        tmp = self.path(f"{final.getParent().toString()}/.tmp-{uuid.uuid4().hex}")
        fs = self.fs(final)
        fs.mkdirs(final.getParent())
        out = fs.create(tmp, False)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        if not fs.rename(tmp, final) and not fs.exists(final):
            raise OSError(f"could not publish {p}")

    def read_text(self, p: str) -> str:
        jp = self.path(p)
        stream = self.fs(jp).open(jp)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def list_names(self, p: str) -> list[str]:
        jp = self.path(p)
        fs = self.fs(jp)
        if not fs.exists(jp):
            return []
        return [s.getPath().getName() for s in fs.listStatus(jp)]


class TableStore:
    """Named snapshot tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _Fs(spark)

    def _commits(self, name: str) -> list[str]:
        """Commit markers of ``name``, ``<number>-<run id>``, in order of publication."""
        return sorted(n for n in self._fs.list_names(f"{self.root}/{name}/{COMMITS}")
                      if not n.startswith("."))

    def _target(self, name: str, commit: str) -> str:
        return self._fs.read_text(f"{self.root}/{name}/{COMMITS}/{commit}")

    def exists(self, name: str) -> bool:
        """Whether any snapshot of ``name`` has been published."""
        return bool(self._commits(name))

    def committed(self, name: str, run_id: str) -> bool:
        return any(c.partition("-")[2] == run_id for c in self._commits(name))

    def write(self, name: str, df: DataFrame, run_id: str | None = None, fmt: str = "parquet",
              **options) -> str:
        """Write ``df`` as the newest snapshot of ``name`` and return its folder.

        If ``run_id`` has published the table before, nothing is written and that
        snapshot's folder is returned.
        """
        for commit in self._commits(name) if run_id else ():
            if commit.partition("-")[2] == run_id:
                return self._target(name, commit)
        run_id = run_id or uuid.uuid4().hex[:12]
        target = f"{self.root}/{name}/run={run_id}/attempt={uuid.uuid4().hex[:12]}"
        df.write.format(fmt).options(**options).save(target)
        number = int(self._commits(name)[-1].partition("-")[0]) + 1 if self._commits(name) else 0
        self._fs.write_text(f"{self.root}/{name}/{COMMITS}/{number:012d}-{run_id}", target)
        return target

    def _newest(self, name: str) -> str:
        commits = self._commits(name)
        if not commits:
            raise FileNotFoundError(f"table {name!r} has no published snapshot in {self.root}")
        return commits[-1]

    def current_run(self, name: str) -> str:
        """Run id of the newest published snapshot of ``name``."""
        return self._newest(name).partition("-")[2]

    def current_path(self, name: str) -> str:
        return self._target(name, self._newest(name))

    def read(self, name: str, fmt: str = "parquet", schema=None, path: str | None = None,
             **options) -> DataFrame:
        """The newest snapshot of ``name``, or the one in ``path``, as :meth:`write` returned it."""
        reader = self.spark.read.format(fmt).options(**options)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(path or self.current_path(name))

    def stored(self, name: str, df: DataFrame, run_id: str | None = None, **options) -> DataFrame:
        """Write ``df`` and return the rows of the snapshot just written."""
        return self.read(name, schema=df.schema, path=self.write(name, df, run_id, **options))
