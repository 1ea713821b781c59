"""Session-level helpers: time zone, shared work folders and checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest size that a side may have to be hinted for broadcast.
BROADCAST_BYTES = 64 << 20


def use_utc(spark: SparkSession) -> None:
    """All stored times are UTC; calendar buckets and key texts assume it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster the setting must be present: stores, stream checkpoints and
    lineage cuts live there so that a lost executor never loses them.  A local
    session without it (tests, notebooks) gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    configured = (
        sc.getCheckpointDir()
        or spark.conf.get("spark.checkpoint.dir", None)
        or sc.getConf().get("spark.checkpoint.dir", None)
    )
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster"
        )
    folder = tempfile.mkdtemp(prefix="stancewatch-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the checkpoint folder for one run of a job."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def measured_bytes(df: DataFrame) -> int:
    """The size of ``df`` from its own values: texts and binaries by their
    bytes, lists and nested values by their JSON form, all else by 8 bytes."""
    size = F.lit(8)
    for field in df.schema.fields:
        column = F.col(f"`{field.name}`")
        if field.dataType.typeName() in ("array", "map", "struct"):
            column = F.to_json(F.struct(column))
        elif field.dataType.typeName() not in ("string", "binary"):
            size += 8
            continue
        size += 16 + F.coalesce(F.octet_length(column), F.lit(0))
    return df.agg(F.sum(size.cast("long"))).first()[0] or 0


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Hint ``df`` for broadcast only when its measured size is within ``limit``
    bytes; a larger side is left to Catalyst, which plans a shuffle join."""
    return F.broadcast(df) if measured_bytes(df) <= limit else df


def small_lookup(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Materialize a small derived lookup table once (a reliable checkpoint in
    the shared folder) and hint it for broadcast when its measured size is within
    ``limit`` bytes.  Joining it several times then re-reads a few stored rows
    instead of recomputing the aggregation that produced it."""
    checkpoint_dir(df.sparkSession)
    stored = df.checkpoint(eager=True)
    return broadcast_if_small(stored, limit)
