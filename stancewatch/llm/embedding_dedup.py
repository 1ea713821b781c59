"""Near copies among embeddings, by a refined neighbour graph (NN-descent).

1. Vectors whose signs on random projections agree are compared in blocks; each
   keeps its best neighbours.
2. In every round, the neighbours of a vector are compared with each other: who
   is near the same vector may be near each other.  Better neighbours replace
   worse ones until few change.
3. A list is saturated when all of it is similar enough: there may be more.  Such
   vectors are compared with those of other groups, wherever the groups lie near
   enough for a link, and the links within each group are counted block by block.
4. The recall against a full comparison is measured on a bounded sample of
   vectors; if it is too low, another graph is refined with longer lists, and in
   the end every vector is compared with all others.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stancewatch.llm.common import connected_components, materialize

THRESHOLD = 0.9
NEIGHBOURS = 10
TABLES = 4
LEAF = 128
ROUNDS = 4
# Rounds end early when fewer than this share of the lists changed.
SETTLED = 0.002
BLOCK = 1024
# Balls whose centres are compared at once.
CENTRES = 2048
# Angles are taken to be this much smaller than computed, in radians.
SLACK = 1e-6
AUDIT_VECTORS = 1024
AUDIT_GROUP = 4
RECALL = 0.98
MAX_GRAPHS = 3


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """(id, vector) of length 1 in double precision.  Vectors that are null, zero
    or hold null or non-finite components are left out."""
    doubles = F.transform("embedding", lambda x: x.cast("double"))
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    largest = F.array_max(F.transform("embedding", lambda x: F.abs(x.cast("double"))))
    scaled = F.transform(doubles, lambda x: x / F.col("largest"))
    length = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda a, x: a + x * x))
    return (
        vectors.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & whole)
        .withColumn("largest", largest)
        .where("largest > 0")
        .withColumn("scaled", scaled)
        .withColumn("length", length)
        .select(F.col("vec_id").alias("id"), F.transform("scaled", lambda x: x / F.col("length")).alias("vector"))
        .dropDuplicates(["id"])
    )


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list())


def _best_pairs(ids: np.ndarray, cosines: np.ndarray, least: np.ndarray, k: int) -> pd.DataFrame:
    """For each row, the columns with the ``k`` highest cosines above ``least``,
    and the smallest id among those that are similar enough."""
    np.fill_diagonal(cosines, -2.0)
    k = min(k, len(ids) - 1)
    if k < 1:
        return pd.DataFrame({"a": [], "b": [], "cosine": []})
    chosen = np.zeros(cosines.shape, bool)
    np.put_along_axis(chosen, np.argpartition(-cosines, k - 1, axis=1)[:, :k], True, axis=1)
    chosen &= cosines > least[:, None]
    similar = cosines >= THRESHOLD
    anchor = np.where(similar, ids[None, :], np.iinfo(np.int64).max).argmin(axis=1)
    rows = np.flatnonzero(similar.any(axis=1))
    chosen[rows, anchor[rows]] = True
    a, b = np.nonzero(chosen)
    return pd.DataFrame({"a": ids[a], "b": ids[b], "cosine": cosines[a, b]})


def _keep_best(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` best neighbours of each vector, and its link to the smallest
    similar id, which ties large groups together."""
    best = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    first = Window.partitionBy("a").orderBy(F.desc(F.col("cosine") >= THRESHOLD), "b")
    pairs = pairs.groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
    ranked = pairs.withColumn("rank", F.row_number().over(best)).withColumn("order", F.row_number().over(first))
    kept = ranked.where((F.col("rank") <= k) | ((F.col("order") == 1) & (F.col("cosine") >= THRESHOLD)))
    return kept.select("a", "b", "cosine", "rank")


def first_neighbours(vectors: DataFrame, count: int, k: int, seed: int) -> DataFrame:
    """Neighbours among the vectors with the same signs on random projections."""
    bits = max(0, math.ceil(math.log2(max(1, count) / LEAF)))

    @F.pandas_udf("array<long>")
    def codes(column: pd.Series) -> pd.Series:
        found = []
        for length, own in column.groupby(column.map(len)):
            planes = np.random.default_rng(seed).standard_normal((length, TABLES, bits))
            signs = np.einsum("nd,dtb->ntb", _matrix(own), planes) > 0
            values = (signs * (1 << np.arange(bits))).sum(axis=2) if bits else np.zeros((len(own), TABLES), int)
            found.append(pd.Series(list(values.astype(np.int64)), index=own.index))
        return pd.concat(found).reindex(column.index) if found else pd.Series([], dtype=object)

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        matrix = _matrix(block.vector)
        return _best_pairs(block.id.to_numpy(), matrix @ matrix.T, np.full(len(block), -2.0), k)

    # A crowded leaf is split by a hash, so that no block outgrows a task.
    leaves = vectors.select("id", "vector", F.posexplode(codes("vector")).alias("table", "code")).withColumn("dims", F.size("vector"))
    crowds = leaves.groupBy("table", "code", "dims").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    return (
        leaves.join(crowds, ["table", "code", "dims"])
        .withColumn("part", F.pmod(F.xxhash64("id", "table"), F.col("parts")))
        .groupBy("table", "code", "dims", "part")
        .applyInPandas(compare, "a long, b long, cosine double")
    )


def refine(vectors: DataFrame, graph: DataFrame, k: int) -> DataFrame:
    """Compare the neighbours of every vector with each other."""
    near = graph.where(F.col("rank") <= k)
    worst = near.groupBy("a").agg(F.min("cosine").alias("worst"), F.count("*").alias("n"))
    worst = worst.select(F.col("a").alias("id"), F.when(F.col("n") >= k, F.col("worst")).otherwise(-2.0).alias("least"))
    back = Window.partitionBy("b").orderBy(F.desc("cosine"), "a")
    reverse = near.withColumn("place", F.row_number().over(back)).where(F.col("place") <= k)
    members = (
        near.select(F.col("a").alias("centre"), F.col("b").alias("id"))
        .unionAll(reverse.select(F.col("b").alias("centre"), F.col("a").alias("id")))
        .distinct()
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        matrix = _matrix(group.vector)
        return _best_pairs(group.id.to_numpy(), matrix @ matrix.T, group.least.to_numpy(), k)

    floats = vectors.join(worst, "id", "left").select("id", F.coalesce("least", F.lit(-2.0)).alias("least"), "vector")
    return members.join(floats, "id").groupBy("centre").applyInPandas(compare, "a long, b long, cosine double")


def neighbour_graph(vectors: DataFrame, count: int, k: int, seed: int) -> DataFrame:
    """The refined graph (a, b, cosine, rank) with about ``k`` neighbours each."""
    graph = materialize(_keep_best(first_neighbours(vectors, count, k, seed), k))
    for _ in range(ROUNDS):
        better = refine(vectors, graph, k).unionAll(graph.select("a", "b", "cosine"))
        new = materialize(_keep_best(better, k))
        changed = new.join(graph, ["a", "b"], "left_anti").count()
        graph = new
        if changed <= SETTLED * k * count:
            break
    return graph


def bridges(members: DataFrame) -> DataFrame:
    """(a, b): a link between every two components that any link joins.

    ``members`` has id, vector and component.  Each component is held by balls of
    at most about ``BLOCK`` vectors.  Balls whose centres are further apart than
    their radii and the widest link together cannot be linked; the vectors of all
    others are compared, so no link between components is missed.
    """
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    placed = members.join(sizes, "component").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts"))).drop("parts")

    def enclose(group: pd.DataFrame) -> pd.DataFrame:
        matrix = _matrix(group.vector)
        centre = matrix.sum(axis=0)
        length = np.linalg.norm(centre)
        centre = centre / length if length > SLACK else matrix[0]
        radius = np.arccos(np.clip(matrix @ centre, -1, 1)).max()
        return pd.DataFrame({"component": group.component[:1], "part": group.part[:1], "centre": [centre], "radius": [radius]})

    balls = materialize(
        placed.groupBy("component", "part").applyInPandas(enclose, "component long, part long, centre array<double>, radius double")
    )
    blocks = max(1, math.ceil(balls.count() / CENTRES))
    own = F.pmod(F.xxhash64("component", "part"), F.lit(blocks))
    meets = F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda k: F.struct(F.least(own, k).alias("i"), F.greatest(own, k).alias("j")))

    def near(group: pd.DataFrame) -> pd.DataFrame:
        at = group["at"].iloc[0]
        first, second = group[group.block == at["i"]], group[group.block == at["j"]]
        if first.empty or second.empty:
            return pd.DataFrame({"a": [], "a_part": [], "b": [], "b_part": []})
        reach = first.radius.to_numpy()[:, None] + second.radius.to_numpy() + math.acos(THRESHOLD) + SLACK
        meet = _matrix(first.centre) @ _matrix(second.centre).T >= np.cos(np.minimum(reach, math.pi)) - SLACK**2
        a, b = first.component.to_numpy(), second.component.to_numpy()
        meet &= a[:, None] < b if at["i"] == at["j"] else a[:, None] != b
        i, j = np.nonzero(meet)
        return pd.DataFrame({"a": a[i], "a_part": first.part.to_numpy()[i], "b": b[j], "b_part": second.part.to_numpy()[j]})

    pairs = materialize(
        balls.select("*", own.alias("block"), F.explode(meets).alias("at"))
        .groupBy(F.size("centre"), "at")
        .applyInPandas(near, "a long, a_part long, b long, b_part long")
    )

    def link(group: pd.DataFrame) -> pd.DataFrame:
        first, second = group[group.is_first], group[~group.is_first]
        cosines = _matrix(first.vector) @ _matrix(second.vector).T
        i, j = np.unravel_index(cosines.argmax(), cosines.shape)
        found = slice(0, int(cosines[i, j] >= THRESHOLD))
        return pd.DataFrame({"a": [first.id.iloc[i]][found], "b": [second.id.iloc[j]][found]})

    sides = pairs.select("*", F.col("a").alias("component"), F.col("a_part").alias("part"), F.lit(True).alias("is_first")).unionAll(
        pairs.select("*", "b", "b_part", F.lit(False))
    )
    return sides.join(placed, ["component", "part"]).groupBy("a", "a_part", "b", "b_part").applyInPandas(link, "a long, b long")


def _join_groups(members: DataFrame, groups: DataFrame, similar: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``groups`` and ``similar`` with the links between groups that ``members``
    (id, vector) have."""
    own = F.coalesce("component", "id").alias("component")
    found = materialize(bridges(materialize(members.join(groups, "id", "left").select("id", "vector", own))))
    if found.isEmpty():
        return groups, similar
    similar = similar.unionAll(found)
    return _groups(similar), similar


def _groups(similar: DataFrame) -> DataFrame:
    return materialize(connected_components(similar, "a", "b").withColumnRenamed("node", "id"))


def _count_links(vectors: DataFrame, groups: DataFrame) -> DataFrame:
    """(id, n_links) within each group of ``groups`` (id, component): every block
    of a group against every other, counted and not listed."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(own, k).alias("i"), F.greatest(own, k).alias("j")))

    def count(group: pd.DataFrame) -> pd.DataFrame:
        ids, block, matrix = group.id.to_numpy(), group.block.to_numpy(), _matrix(group.vector)
        similar = matrix @ matrix.T >= THRESHOLD
        np.fill_diagonal(similar, False)
        if group["at"].iloc[0]["i"] != group["at"].iloc[0]["j"]:
            similar &= block[:, None] != block
        return pd.DataFrame({"id": ids, "n_links": similar.sum(axis=1)})

    members = groups.join(sizes, "component").select("id", "component", own.alias("block"), F.explode(meets).alias("at"))
    return (
        members.join(vectors, "id")
        .groupBy("component", "at")
        .applyInPandas(count, "id long, n_links long")
        .groupBy("id")
        .agg(F.sum("n_links").alias("n_links"))
    )


def recall(vectors: DataFrame, groups: DataFrame) -> float:
    """The share of vectors with links that have all of them within their group
    of ``groups`` (id, component), measured by comparing a sample with every vector.

    Grouped and single vectors are sampled apart, so that the sample has links
    even where few vectors have any.  A group adds ``AUDIT_GROUP`` vectors at
    most, so that large groups don't hide what small ones miss.  Without any
    link nothing is known, and the share is 0.
    """
    labelled = materialize(vectors.join(groups, "id", "left").withColumn("group", F.coalesce("component", "id")))
    turn = Window.partitionBy("component").orderBy(F.xxhash64("id"), "id")
    grouped = labelled.where("component is not null").select("id", "component", F.row_number().over(turn).alias("turn"))
    strata = [grouped.where(F.col("turn") <= AUDIT_GROUP).select("id"), labelled.where("component is null").select("id")]
    parts = []
    for ids in strata:
        chosen = ids.orderBy(F.xxhash64("id"), "id").limit(AUDIT_VECTORS)
        part = labelled.join(F.broadcast(chosen), "id").select("id", "group", "vector").toPandas()
        parts.append(part.assign(weight=ids.count() / max(1, len(part))))
    sample = pd.concat(parts, ignore_index=True)
    shared = vectors.sparkSession.sparkContext.broadcast((sample.id.to_numpy(), sample.group.to_numpy(), sample.vector.to_list()))

    def compare(batches):
        ids, group, asked = shared.value
        lengths = np.array([len(v) for v in asked])
        every, missed = np.zeros((2, len(ids)), np.int64)
        for batch in batches:
            for length, own in batch.groupby(batch.vector.map(len)):
                fits = np.flatnonzero(lengths == length)
                if len(fits):
                    similar = np.stack([asked[i] for i in fits]) @ _matrix(own.vector).T >= THRESHOLD
                    similar &= ids[fits][:, None] != own.id.to_numpy()
                    every[fits] += similar.sum(axis=1)
                    missed[fits] += (similar & (group[fits][:, None] != own.group.to_numpy())).sum(axis=1)
        yield pd.DataFrame({"id": ids, "every": every, "missed": missed})

    counted = labelled.select("id", "group", "vector").mapInPandas(compare, "id long, every long, missed long")
    found = counted.groupBy("id").agg(F.sum("every").alias("every"), F.sum("missed").alias("missed")).toPandas()
    linked = found[found.every > 0].merge(sample[["id", "weight"]], on="id")
    return float(linked.weight[linked.missed == 0].sum() / linked.weight.sum()) if len(linked) else 0.0


def near_copies(vectors: DataFrame) -> DataFrame:
    """Link vectors with a cosine of at least 0.9: vec_id, n_links, component_id
    and kept, for each row.

    ``vectors`` has vec_id (long) and embedding.  ``component_id`` is the smallest
    id that links reach, and ``kept`` marks it.  Vectors that are null, zero or
    hold null or non-finite components link with nothing, nor do vectors of
    different lengths.  Rows that share a vec_id are one vector.
    """
    units = materialize(unit_vectors(vectors))
    count, similar, k = units.count(), None, NEIGHBOURS
    for seed in range(MAX_GRAPHS):
        graph = neighbour_graph(units, count, k, seed).where(F.col("cosine") >= THRESHOLD)
        links = graph.select("a", "b")
        similar = links if similar is None else similar.unionAll(links)
        saturated = graph.where(F.col("rank") == k).select(F.col("a").alias("id"))
        groups, similar = _join_groups(units.join(saturated, "id", "left_semi"), _groups(similar), similar)
        if recall(units, groups) >= RECALL:
            break
        k *= 2
    else:
        groups, _ = _join_groups(units, groups, similar)
    links = _count_links(units, groups)
    component = F.coalesce("component", "vec_id")
    return (
        vectors.select("vec_id")
        .join(groups.join(links, "id"), F.col("vec_id") == F.col("id"), "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
    )
