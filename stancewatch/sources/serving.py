"""The serving table: the published summary, replaced as a whole.

A publish first checks that no key repeats (and writes nothing if one does),
then writes the new content to a fresh version folder.  Spark's committer
writes ``_SUCCESS`` only after every file of the version is in place, and
readers take the newest version that has it, so they see either the old
table or the new one, never a half-written one; nothing is ever deleted or
renamed in place.  The key column is declared in a sidecar file next to the
versions, since Parquet itself has no key constraint, and every successful
run appends its time to a small run log.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancewatch.operators.approval import check_summary_keys
from stancewatch.session import checkpoint_dir

KEY_FILE = "_KEY"
RUN_LOG = "_runs"
VERSION_PREFIX = "v="


class DuplicateKeys(RuntimeError):
    """The summary repeats a key; publishing must stop."""


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop(spark, path)
    return fs.exists(p)


class VersionedTable:
    """A table at ``path`` made of complete versions; the newest is current.

    Each write goes to a new version folder; a version counts once Spark's
    committer has written its ``_SUCCESS`` marker."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[str]:
        p, fs = _hadoop(self.spark, self.path)
        if not fs.exists(p):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
        complete = [n for n in names if n.startswith(VERSION_PREFIX) and _exists(self.spark, f"{self.path}/{n}/_SUCCESS")]
        return sorted(complete)

    def current_version(self) -> str | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self) -> DataFrame:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"{self.path} has not been written yet")
        return self.spark.read.parquet(f"{self.path}/{version}")

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the new current version and return it as stored."""
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        version = f"{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(f"{self.path}/{version}")
        return self.spark.read.parquet(f"{self.path}/{version}")


class ServingTable(VersionedTable):
    """The published table: versions of the summary, keyed by ``key``."""

    def __init__(self, spark: SparkSession, path: str, key: str = "pk"):
        super().__init__(spark, path)
        self.key = key

    def _declare_key(self) -> None:
        target = f"{self.path}/{KEY_FILE}"
        if _exists(self.spark, target):
            return
        p, fs = _hadoop(self.spark, target)
        out = fs.create(p, False)
        out.write(bytearray(json.dumps({"primary_key": [self.key]}).encode("utf-8")))
        out.close()

    def publish(self, summary: DataFrame) -> DataFrame:
        """Replace the served content with ``summary`` and return the rows
        now served.  Raises :class:`DuplicateKeys`, writing nothing, when a
        key repeats."""
        checkpoint_dir(self.spark)
        summary = summary.checkpoint(eager=True)
        if check_summary_keys(summary).limit(1).count():
            raise DuplicateKeys(f"summary repeats keys; {self.path} left unchanged")
        served = self.write(summary)
        self._declare_key()
        return served

    def record_success(self) -> None:
        """Append the time of this successful run to the run log."""
        now = dt.datetime.now(dt.timezone.utc)
        self.spark.createDataFrame([(now,)], "finished_at timestamp").write.mode("append").parquet(
            f"{self.path}/{RUN_LOG}"
        )

    def last_success(self):
        if not _exists(self.spark, f"{self.path}/{RUN_LOG}"):
            return None
        return self.spark.read.parquet(f"{self.path}/{RUN_LOG}").agg(F.max("finished_at")).first()[0]

    def declared_key(self) -> list[str]:
        target = f"{self.path}/{KEY_FILE}"
        if not _exists(self.spark, target):
            return []
        p, fs = _hadoop(self.spark, target)
        jio = self.spark.sparkContext._jvm.java.io
        reader = jio.BufferedReader(jio.InputStreamReader(fs.open(p), "UTF-8"))
        try:
            return json.loads(reader.readLine())["primary_key"]
        finally:
            reader.close()
