"""Join of documents whose sets of word n-grams overlap (Jaccard similarity).

Every link is found, whatever the corpus looks like:

* Equal sets form a class, and one document stands for it.
* A document's n-grams are put in one order for the whole corpus, the most
  frequent last.  Two sets with similarity t share one of their first
  ``n - ceil(t * n) + 1`` n-grams, so only documents that meet there share a tile.
  Large tiles are divided by bands of size, as similar sets have similar sizes.
* In a tile every document is compared with the first one.  A hashed bitmap
  that grows with the set bounds the overlap from above; what it lets pass is
  intersected exactly.
* In tiles that this leaves unconnected, shorter bitmaps of all documents are
  compared, block by block.  First only as many of the promising pairs are
  intersected as would connect them; where one of these fails, all the others.
  Documents that are connected already are not compared again, so a large group
  of near copies costs few intersections.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stancewatch.llm.common import Scratch, bounded_batches, connected_components, release_shuffles, stored
from stancewatch.session import broadcast_if_small

WORDS = 5
PERCENT = 80
# The long bitmap has at least so many bits for each n-gram of its set.
BITS_PER_SHINGLE = 4
# An n-gram counts as frequent if one batch holds it this often.  Which ones
# are frequent only changes the order, never the result.
FREQUENT_IN_BATCH = 4
FREQUENT_KEPT = 1_000_000
TILE_DOCS = 400
# A block of a tile holds about so many documents and n-grams at most.  Each block
# meets all others, so small ones would copy a large tile's bitmaps more often.
BLOCK_DOCS = 2000
BLOCK_SHINGLES = 4_000_000
# Bands are wider than similar sizes can be apart by this factor, so rounding
# never puts two similar sizes more than one band apart.
BAND = 1.007


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct n-grams of a text.

    Words end at ASCII white space, and A to Z count as lower case.  A shorter
    text is one n-gram; without words there is none.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.zeros(0, np.int64)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, found)), np.uint64)
    size = min(words, len(hashes))
    grams = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        grams = (grams ^ hashes[k : len(hashes) - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(32)
    grams = np.sort(grams.view(np.int64))
    return grams[np.diff(grams, prepend=grams[0] - 1) != 0]


def bitmap(grams: np.ndarray, words: int = 32) -> bytes:
    """Bits at hashed positions of a set.  ``words`` is a power of two."""
    bits = np.zeros(words * 64, np.uint8)
    bits[grams & (words * 64 - 1)] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def long_bitmap(grams: np.ndarray) -> bytes:
    """A bitmap that grows with the set, so that large sets do not fill it."""
    return bitmap(grams, 1 << (BITS_PER_SHINGLE * len(grams) // 64).bit_length())


def short_bitmap(grams: np.ndarray) -> bytes:
    """The bitmap that tiles compare.  Every tile holds copies of it, so that of a large
    set has a quarter of the long one's bits: enough to tell unlike sets apart."""
    words = 1 << (BITS_PER_SHINGLE * len(grams) // 64).bit_length()
    return bitmap(grams, max(min(words, 8), words // 4))


def fold(bits: bytes, words: int) -> np.ndarray:
    """The bitmap that the same set would have with only so many 64-bit words."""
    return np.bitwise_or.reduce(np.frombuffer(bits, np.uint64).reshape(-1, words), axis=0)


def differing_bits(a: bytes, b: bytes) -> int:
    """How many bits differ.  The longer bitmap is folded to the shorter's length."""
    words = min(len(a), len(b)) // 8
    return int(np.bitwise_count(fold(a, words) ^ fold(b, words)).sum())


def _texts(batch: pa.RecordBatch, words: int) -> list[np.ndarray]:
    return [shingles(text, words) for text in batch.column("text").to_pylist()]


def frequent_shingles(docs: DataFrame, words: int = WORDS) -> pd.DataFrame:
    """The most frequent n-grams of all texts, rarest first.  Bounded in number."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = np.concatenate([np.zeros(0, np.int64), *_texts(batch, words)])
            grams.sort()
            first = np.flatnonzero(np.diff(grams, prepend=grams[:1] - 1))
            n = np.diff(first, append=len(grams))
            often = n >= FREQUENT_IN_BATCH
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams[first[often]]), pa.array(n[often])], names=["gram", "n"]
            )

    counted = docs.select("text").mapInArrow(run, "gram long, n long").groupBy("gram")
    top = counted.agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "gram").limit(FREQUENT_KEPT)
    return top.toPandas().iloc[::-1]


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *arrays]))
    )


def _signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Size, digest, leading n-grams and bitmaps of every document's set."""
    often = frequent_shingles(docs, words).gram.to_numpy(np.int64)
    order = np.argsort(often)
    shared = docs.sparkSession.sparkContext.broadcast((often[order], order))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ranks = shared.value
        for batch in batches:
            sets = _texts(batch, words)
            ends = np.cumsum([0, *map(len, sets)])
            flat = np.concatenate([np.zeros(0, np.int64), *sets])
            frequent = np.zeros(len(flat), bool)
            if len(known):
                at = np.minimum(np.searchsorted(known, flat), len(known) - 1)
                frequent = known[at] == flat
            rare, common = [], []
            for own, start, end in zip(sets, ends, ends[1:]):
                late = frequent[start:end]
                take = len(own) - (percent * len(own) + 99) // 100 + 1 if len(own) else 0
                rare.append(own[~late][:take])
                rest = own[late] if len(rare[-1]) < take else own[:0]
                if len(rest):
                    rest = rest[np.argsort(ranks[at[start:end][late]])][: take - len(rare[-1])]
                common.append(rest)
            digests = [xxhash.xxh3_128_digest(own.tobytes()) if len(own) else None for own in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(own) for own in sets], pa.int64()),
                    pa.array(digests, pa.binary()),
                    _lists(rare),
                    _lists(common),
                    pa.array(map(short_bitmap, sets), pa.binary()),
                    pa.array(map(long_bitmap, sets), pa.binary()),
                ],
                names=["doc_id", "n_shingles", "digest", "rare", "common", "bits", "long_bits"],
            )

    schema = (
        "doc_id long, n_shingles long, digest binary, rare array<long>, common array<long>, "
        "bits binary, long_bits binary"
    )
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _meetings(signed: DataFrame) -> DataFrame:
    """The leading n-grams that several documents share: gram, doc and size of each
    entry, with the number of the n-gram's entries and its lowest and highest doc.

    Nearly all leading n-grams occur once.  The rare ones are shuffled a single time:
    no batch of texts holds one often, so all its entries can meet in one task.  Those
    of a frequent n-gram are counted where they are and joined with their number.
    """

    def entries(name: str) -> DataFrame:
        return signed.select(F.explode(name).alias("gram"), F.col("doc_id").alias("doc"), F.col("n_shingles").alias("size"))

    counts = {"n": F.count("*"), "low": F.min("doc"), "high": F.max("doc")}
    same = Window.partitionBy("gram")
    rare = entries("rare").withColumns({name: count.over(same) for name, count in counts.items()}).where("low < high")
    common = entries("common")
    met = common.groupBy("gram").agg(*(count.alias(name) for name, count in counts.items())).where("low < high")
    return rare.unionByName(common.join(met, "gram"))


def _sets(docs: DataFrame, wanted: DataFrame, words: int, scratch: Scratch) -> DataFrame:
    """The whole sets (doc, grams) of the documents in ``wanted`` (doc)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array(_texts(batch, words), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc"), sets], names=["doc", "grams"])

    texts = docs.select(F.col("doc_id").alias("doc"), "text")
    chosen = texts.join(broadcast_if_small(wanted.distinct()), "doc", "left_semi")
    return scratch.keep(chosen.mapInArrow(run, "doc long, grams array<long>"))


def _more_links(labels: DataFrame, links: DataFrame, scratch: Scratch) -> DataFrame:
    """The labels (doc, component) after further links (a, b): only the groups that the
    links touch are connected anew."""
    if links.isEmpty():
        return labels

    def group(name: str) -> Column:
        return F.coalesce(f"{name}_group", name).alias(name)

    sides = [labels.select(F.col("doc").alias(name), F.col("component").alias(f"{name}_group")) for name in ("a", "b")]
    groups = links.join(sides[0], "a", "left").join(sides[1], "b", "left").select(group("a"), group("b"))
    joined = scratch.keep(connected_components(groups, "a", "b", keep=scratch.keep).withColumnRenamed("component", "joined"))
    known = labels.join(joined, F.col("component") == F.col("node"), "left")
    new = joined.join(labels, F.col("node") == F.col("doc"), "left_anti")
    return scratch.keep(
        known.select("doc", F.coalesce("joined", "component").alias("component")).unionAll(new.select("node", "joined"))
    )


def _fits(a: Column, b: Column, percent: int) -> Column:
    """Whether sets of these sizes can be similar enough."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _promising(pairs: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose long bitmaps allow them to be similar enough, with the sum
    of their sizes."""
    paired = pairs.select(F.col("a").alias("doc")).unionAll(pairs.select("b")).distinct()
    known = known.join(broadcast_if_small(paired), "doc", "left_semi")

    def side(name: str) -> DataFrame:
        return known.select(
            F.col("doc").alias(name), F.col("size").alias(f"size_{name}"), F.col("long_bits").alias(f"bits_{name}")
        )

    @F.pandas_udf("long")
    def differing(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(map(differing_bits, a, b), dtype="int64")

    total = F.col("size_a") + F.col("size_b")
    # Each differing bit stems from an n-gram that only one of the sets has.
    return (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .where((100 + percent) * (total - differing("bits_a", "bits_b")) >= 2 * percent * total)
        .select("a", "b", total.alias("total"))
    )


def _linked(docs: DataFrame, promising: DataFrame, words: int, percent: int, scratch: Scratch) -> DataFrame:
    """The pairs (a, b) that are similar enough, as a table of ``scratch``.  ``promising``
    has the sum of their sizes, too."""
    wanted = promising.select(F.col("a").alias("doc")).unionAll(promising.select("b"))
    compared = Scratch(docs.sparkSession, "ngram-sets")
    sets = _sets(docs, wanted, words, compared)

    @F.pandas_udf("long")
    def common(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(a, b)], dtype="int64")

    links = scratch.keep(
        promising.join(sets.select(F.col("doc").alias("a"), F.col("grams").alias("grams_a")), "a")
        .join(sets.select(F.col("doc").alias("b"), F.col("grams").alias("grams_b")), "b")
        .select("a", "b", "total", common("grams_a", "grams_b").alias("common"))
        .where((100 + percent) * F.col("common") >= percent * F.col("total"))
        .select("a", "b")
    )
    compared.remove()
    return links


def _partners(tile: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of rows of a tile that bitmaps and sizes allow to be similar and
    that are neither connected nor left to another part of the tile."""
    tile = tile.append_column("row", pa.array(np.arange(len(tile)))).sort_by("size")
    row, labels, block, sizes = (tile.column(c).to_numpy() for c in ("row", "label", "block", "size"))
    maps = tile.column("bits").to_pylist()
    lengths = np.array([len(bits) // 8 for bits in maps])
    apart = len(tile) > 1 and block.min() != block.max()
    # Rows are in the order of size, so similar ones follow within reach.
    reach = np.searchsorted(sizes, 100 * sizes // percent, "right")
    found = []
    for words in np.unique(lengths):
        first, last = np.searchsorted(lengths, [words, words + 1])
        bits = np.stack([fold(own, words) for own in maps[first : reach[last - 1]]])
        step = max(1, 2_000_000 // bits.size)
        for start in range(first, last, step):
            end = min(start + step, last)
            own, others = slice(start, end), slice(start, reach[end - 1])
            total = sizes[own, None] + sizes[others]
            unlike = bits[start - first : end - first, None] ^ bits[start - first : reach[end - 1] - first]
            differing = np.bitwise_count(unlike).sum(axis=2, dtype=np.int64)
            fits = (100 + percent) * (total - differing) >= 2 * percent * total
            fits &= 100 * sizes[own, None] >= percent * sizes[others]
            fits &= labels[own, None] != labels[others]
            if apart:
                fits &= block[own, None] != block[others]
            a, b = np.nonzero(np.triu(fits, 1))
            found.append((a + start, b + start))
    a, b = (np.concatenate(side) for side in zip(*found))
    return row[a], row[b]


def _pairs(percent: int, forest: bool):
    """Such pairs of a tile: all, or as few as connect the same documents."""

    def run(tile: pa.Table) -> pa.Table:
        docs, labels = tile.column("doc").to_numpy(), tile.column("label").to_numpy().copy()
        a, b = _partners(tile, percent)
        if forest:
            kept = []
            for k, (i, j) in enumerate(zip(a, b)):
                if labels[i] != labels[j]:
                    labels[labels == labels[j]] = labels[i]
                    kept.append(k)
            a, b = a[kept], b[kept]
        low, high = np.minimum(docs[a], docs[b]), np.maximum(docs[a], docs[b])
        tiles = tile.select(["gram", "band", "at"]).take(np.zeros(len(a), np.int64))
        return tiles.append_column("a", pa.array(low)).append_column("b", pa.array(high))

    return run


def jaccard_join(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Group the documents that links of at least ``percent`` similarity connect.

    ``docs`` has doc_id (long) and text.  Returns doc_id, n_shingles and
    component_id, the smallest doc_id that links reach, for each row.  Texts
    without words link with nothing.  Rows with the same doc_id are one
    document; those without doc_id take no part and have no component.
    """
    docs = bounded_batches(docs)
    scratch = Scratch(docs.sparkSession, "ngram-join")
    signatures = Scratch(docs.sparkSession, "ngram-signatures")
    signed = signatures.keep(_signatures(docs, words, percent))
    thin = signed.select("doc_id", "n_shingles", "digest")
    known = thin.where("doc_id is not null and digest is not null")
    classes = known.groupBy("digest").agg(F.min("doc_id").alias("first"))
    standing = scratch.keep(thin.join(classes, "digest", "left"))
    copies = standing.where("doc_id <> first").select("doc_id").distinct()

    standing_sets = signed.where("doc_id is not null").join(broadcast_if_small(copies), "doc_id", "left_anti")
    met = scratch.keep(_meetings(standing_sets))
    release_shuffles(docs.sparkSession)
    band = F.floor(F.log(F.col("size")) / F.log(F.lit(BAND * 100 / percent)))
    bands = F.when(F.col("n") > TILE_DOCS, F.array(band, band + 1)).otherwise(F.array(F.lit(0).cast("long")))
    tiles = scratch.keep(met.where("n > 2").select("gram", "doc", "size", F.explode(bands).alias("band")))
    heads = tiles.groupBy("gram", "band").agg(F.min_by(F.struct("doc", "size"), "doc").alias("head"))
    heads = scratch.keep(heads)
    pairs = scratch.keep(
        tiles.join(heads, ["gram", "band"])
        .where(F.col("head.doc") < F.col("doc"))
        .where(_fits(F.col("head.size"), F.col("size"), percent))
        .select(F.col("head.doc").alias("a"), F.col("doc").alias("b"))
        .unionAll(met.where("n = 2").select("low", "high"))
        .distinct()
    )
    met_docs = scratch.keep(tiles.select("doc").unionAll(pairs.select("a")).unionAll(pairs.select("b")).distinct())
    known = scratch.keep(
        signed.select(F.col("doc_id").alias("doc"), F.col("n_shingles").alias("size"), "bits", "long_bits").join(
            broadcast_if_small(met_docs), "doc", "left_semi"
        )
    )
    signatures.remove()

    def linked(pairs: DataFrame) -> DataFrame:
        return _linked(docs, scratch.keep(_promising(pairs, known, percent)), words, percent, scratch)

    links = linked(pairs)
    nothing = links.select(F.col("a").alias("doc"), F.col("a").alias("component")).limit(0)
    labels = _more_links(nothing, links, scratch)

    rest = (
        tiles.join(heads, ["gram", "band"])
        .where(F.col("head.doc") < F.col("doc"))
        .join(labels, "doc", "left")
        .select("gram", "band", "doc", "size", F.coalesce("component", "doc").alias("label"))
    )
    open_tiles = scratch.keep(
        rest.groupBy("gram", "band")
        .agg(
            F.min("label").alias("low"),
            F.max("label").alias("high"),
            F.count("*").alias("n"),
            F.sum("size").alias("shingles"),
            F.sum(F.xxhash64("doc").cast("decimal(38,0)")).alias("members"),
        )
        .where("low < high")
        .groupBy("n", "members")
        .agg(F.min(F.struct("gram", "band", "shingles")).alias("tile"))
        .select(
            "tile.gram",
            "tile.band",
            F.ceil(F.greatest(F.col("n") / BLOCK_DOCS, F.col("tile.shingles") / BLOCK_SHINGLES)).alias("blocks"),
        )
    )
    own = F.pmod(F.xxhash64("doc"), F.col("blocks"))
    meets = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other),
    )
    members = (
        rest.join(open_tiles, ["gram", "band"])
        .select("gram", "band", "doc", "label", own.alias("block"), F.explode(meets).alias("at"))
        .join(known.drop("long_bits"), "doc")
    )
    members = scratch.keep(members)
    tile = ["gram", "band", "at"]
    schema = "gram long, band long, at long, a long, b long"
    tried = scratch.keep(members.groupBy(tile).applyInArrow(_pairs(percent, forest=True), schema))
    more = linked(scratch.keep(tried.select("a", "b").distinct()))
    labels = _more_links(labels, more, scratch)

    # Where a promising pair was none, all others of its tile count.
    doubtful = tried.join(more, ["a", "b"], "left_anti").select(tile).distinct()
    others = (
        members.drop("label")
        .join(scratch.keep(doubtful), tile, "left_semi")
        .join(labels, "doc", "left")
        .withColumn("label", F.coalesce("component", "doc"))
        .groupBy(tile)
        .applyInArrow(_pairs(percent, forest=False), schema)
    )
    untried = scratch.keep(others.select("a", "b").distinct())
    if not untried.isEmpty():
        labels = _more_links(labels, linked(untried), scratch)
    grouped = standing.join(labels, F.col("first") == F.col("doc"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id")
    )
    grouped = stored(grouped, "ngram-groups")
    scratch.remove()
    return grouped
