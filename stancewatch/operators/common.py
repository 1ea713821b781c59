"""Small building blocks shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stancewatch.session import broadcast_if_small, checkpoint_dir


def keep_first(df: DataFrame, partition_by: list[str], order_by: list[Column], n: int = 1, rank_col: str | None = None) -> DataFrame:
    """Rows ranked 1..n per group in a stated order.

    A ``row_number`` filter is planned by Spark as a window group limit: each
    task keeps its own top ``n`` per group before the shuffle, so a hot group
    sends at most ``n`` rows per task across the network.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    name = rank_col or "_rank"
    ranked = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
    return ranked if rank_col else ranked.drop(name)


def distinct_in_order(df: DataFrame, order_by: list[Column], keep: list[str], name: str = "pos") -> DataFrame:
    """The distinct rows of ``df`` in a total order over all its columns, as the
    columns in ``keep`` and their 1-based position, without funnelling the table
    through one task.

    Rows are shuffled once, by range: equal rows meet in one partition, where they are
    dropped and the rest is sorted.  Only the kept columns are stored; a row's position
    is its place in its partition plus the rows in the partitions before it."""
    checkpoint_dir(df.sparkSession)
    rows = df.repartitionByRange(*order_by).distinct().sortWithinPartitions(*order_by)
    rows = rows.withColumn("_row", F.monotonically_increasing_id()).select(*keep, "_row").checkpoint(eager=True)
    # The partition is in the bits above these.
    part = F.shiftright("_row", 33)
    parts = rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("_part", "_first", F.coalesce(before, F.lit(0)).alias("_before"))
    position = F.col("_before") + F.col("_row") - F.col("_first") + 1
    return rows.join(F.broadcast(parts), part == F.col("_part")).select(position.alias(name), *keep)


def with_total(df: DataFrame, value: str, total_name: str) -> DataFrame:
    """Attach the table-wide sum of ``value`` to every row.

    The sum is a one-row aggregate joined back on a constant key, so the rows
    never meet in a single task (an unpartitioned window would put them all
    in one).
    """
    return attach_row(df, df.agg(F.sum(value).alias(total_name)))


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row table (a global aggregate) to every
    row of ``df`` through a broadcast equi-join on a constant key."""
    left = df.withColumn("_one", F.lit(1))
    right = one_row.withColumn("_one", F.lit(1))
    return left.join(F.broadcast(right), "_one").drop("_one")


def _key_match(left: str, right: str, keys: list[str], null_safe: bool) -> Column:
    cond = F.lit(True)
    for k in keys:
        a, b = F.col(f"{left}.{k}"), F.col(f"{right}.{k}")
        cond = cond & (a.eqNullSafe(b) if null_safe else a == b)
    return cond


def stored_matches(table: DataFrame, batch: DataFrame, keys: list[str], null_safe: bool = True) -> DataFrame:
    """Rows of a large ``table`` whose keys occur in a small ``batch``; keys
    compare null-safely unless they can never be null (plain keys let
    partition pruning see a partition column).

    The batch's keys are broadcast (after a size check) and the table's rows
    stream past them in a semi join, so the table is scanned but never
    shuffled; dynamic partition pruning can skip partitions the batch lacks.
    """
    probe = broadcast_if_small(batch.select(*keys)).alias("_probe")
    return table.alias("_table").join(probe, _key_match("_table", "_probe", keys, null_safe), "left_semi")


def absent_from(batch: DataFrame, table: DataFrame, keys: list[str], null_safe: bool = True) -> DataFrame:
    """Rows of ``batch`` whose keys do not occur in ``table``: the insert-once
    test.  The few stored matches are found
    with :func:`stored_matches`, stored, and anti-joined.  ``batch``
    is read twice, so pass a materialized one."""
    found = stored_matches(table.select(*keys), batch, keys, null_safe).checkpoint(eager=True)
    hits = broadcast_if_small(found).alias("_hits")
    return batch.alias("_batch").join(hits, _key_match("_batch", "_hits", keys, null_safe), "left_anti").select(*batch.columns)
