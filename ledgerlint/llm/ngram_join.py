"""Documents whose sets of word n-grams nearly agree, joined exactly.

Sets of equal content stand for one another. A set of at most U n-grams differs from a similar one in
at most d of them, so if hashing deals the n-grams to more than d parts, one part is the same in both:
sets that share no part are never compared. Groups are compared in tiles of bounded size, cut by bands of
set sizes so that only bands of similar size meet, and twice: the sets that share a part by
bitmaps of hashed n-grams, which bound the overlap from above, then the sets that this leaves connected
by intersecting sorted arrays. A passage that many texts share thus connects none of them.

A group of more than one tile is first dealt to tiles at random, twice. That connects nearly all of a large
group of near copies, in a number of tiles that grows with its size only; what it connects is not compared
again, and only the sets that it leaves apart meet all others.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlint.llm.components import connected_components
from ledgerlint.llm.text import hashed_words, mix, runs_hash, slices, written
from ledgerlint.sources.exports import workers_can_import_package
from ledgerlint.sources.tables import read_table

NGRAM = 4
SIMILAR_PERCENT = 85

# Sets in one side of a tile, and n-grams of all of them, which bound its memory.
TILE_SETS = 2000
TILE_GRAMS = 4_000_000

# Texts whose number fits into the 12 bits beside a 52-bit hash.
_NUMBERED = 1 << 12

# Parts counted apart as the most frequent ones, and the counters that find them.
_FREQUENT = 1000
_COUNTED = 1 << 16

_BAND_GROWTH = 1.7
_BLOCK_GROWTH = 1.2
_LINKS = "a bigint, b bigint"


def ngram_sets(texts: pa.Array, n: int = NGRAM) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word n-grams of each text as sorted 52-bit hashes, and the n + 1 bounds of the sets.

    A text of fewer words has its whole word sequence as its only n-gram, a text without words none.
    """
    if len(texts) > _NUMBERED:
        some = [ngram_sets(texts.slice(i, _NUMBERED), n) for i in range(0, len(texts), _NUMBERED)]
        sizes = np.concatenate([np.diff(bounds) for _, bounds in some])
        return np.concatenate([grams for grams, _ in some]), np.append(0, np.cumsum(sizes))
    words = hashed_words(texts, lower=True)
    counts = np.diff(words.bounds)
    grams = runs_hash(words.ids, n)
    doc = np.repeat(np.arange(len(counts)), counts)
    inside = np.flatnonzero(doc[: len(grams)] == doc[n - 1 :]) if len(grams) else np.zeros(0, np.int64)
    short = np.flatnonzero((counts > 0) & (counts < n))
    whole = [mix(runs_hash(words.ids[words.bounds[i] : words.bounds[i + 1]], counts[i]) + counts[i].astype(np.uint64))[0] for i in short]
    owner = np.concatenate([doc[inside], short]).astype(np.uint64)
    grams = np.concatenate([grams[inside], np.array(whole, dtype=np.uint64)])
    keys = np.unique((owner << np.uint64(52)) | (grams >> np.uint64(12)))
    return keys & np.uint64((1 << 52) - 1), np.searchsorted(keys >> np.uint64(52), np.arange(len(counts) + 1))


def _part_signatures(grams: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the parts of each set, for its own size band and, if larger partners may lie there, the next."""
    sizes = np.diff(bounds)
    own = np.floor(np.log(np.maximum(sizes, 1)) / np.log(_BAND_GROWTH)).astype(np.int64)
    reach = np.floor(np.log(np.maximum(sizes, 1) * 100 / percent) / np.log(_BAND_GROWTH) + 1e-9).astype(np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    spread = mix(grams)
    found, found_owner = [], []
    for band, members in ((own, sizes > 0), (own + 1, (sizes > 0) & (reach > own))):
        largest = np.ceil(_BAND_GROWTH ** (band + 1))
        differ = np.floor(largest * 2 * (100 - percent) / (100 + percent)).astype(np.int64)
        parts = np.where(members, differ + 1 + -(-differ // 8), 0)
        first = np.cumsum(parts) - parts
        use = members[owner]
        doc = owner[use]
        at = first[doc] + ((spread[use] >> np.uint64(20)) % parts[doc].astype(np.uint64)).astype(np.int64)
        total, filled = np.zeros(parts.sum(), np.uint64), np.bincount(at, minlength=parts.sum())
        np.add.at(total, at, spread[use])
        part_owner = np.repeat(np.arange(len(sizes)), parts)
        number = np.arange(len(total)) - first[part_owner]
        used = np.bincount(part_owner[filled > 0], minlength=len(sizes))
        # Two sets with too few filled parts may agree in an empty one only, so such sets name these too.
        keep = (filled > 0) | (used <= differ)[part_owner]
        name = (band[part_owner] * (1 << 40) + number).astype(np.uint64)
        found.append(mix(total + mix(name + np.uint64(1)))[keep])
        found_owner.append(part_owner[keep])
    order = np.argsort(np.concatenate(found_owner), kind="stable")
    return np.concatenate(found)[order], np.searchsorted(np.concatenate(found_owner)[order], np.arange(len(sizes) + 1))


def _bitmap(grams: np.ndarray) -> bytes:
    """One bit for each hashed n-gram, in a power of two of at least twice as many bits."""
    width = max(64, 1 << (2 * len(grams) - 1).bit_length())
    bits = np.zeros(width, dtype=np.uint8)
    bits[(grams & np.uint64(width - 1)).astype(np.int64)] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def _links(
    keys: np.ndarray, sides: np.ndarray, sizes: np.ndarray, bitmaps: list[bytes], percent: int, sets: list[np.ndarray] | None = None
) -> list[tuple[int, int]]:
    """Links that connect a tile as all of its similar pairs would; only sets of different sides meet if it has two.

    Without ``sets``, a pair counts as similar if its bitmaps allow it.
    """
    words = min(map(len, bitmaps)) // 8
    maps = np.stack([np.bitwise_or.reduce(np.frombuffer(b, np.uint64).reshape(-1, words), axis=0) for b in bitmaps])
    groups, out = np.arange(len(keys)), []
    two_sided = sides.min() != sides.max()
    for i in range(len(keys) - 1):
        rest = np.flatnonzero(groups[i + 1 :] != groups[i]) + i + 1
        if two_sided:
            rest = rest[sides[rest] != sides[i]]
        least = -(-percent * (sizes[i] + sizes[rest]) // (100 + percent))
        only_i = np.bitwise_count(maps[i] & ~maps[rest]).sum(axis=1)
        only_rest = np.bitwise_count(maps[rest] & ~maps[i]).sum(axis=1)
        most = np.minimum(sizes[i] - only_i.astype(np.int64), sizes[rest] - only_rest.astype(np.int64))
        for j in rest[most >= least]:
            if groups[j] == groups[i]:
                continue
            if sets is not None:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common < percent * (sizes[i] + sizes[j] - common):
                    continue
            groups[groups == groups[j]] = groups[i]
            out.append((keys[i], keys[j]))
    return out


def _groups(shared: DataFrame, parts: DataFrame) -> DataFrame:
    """Groups of sets that have a part in common: (group, content, size), each group of sets once.

    ``parts`` are all parts there are. The most frequent ones are counted before rows move, since one may
    lie in a third of all sets; the rows of any other part fit into one task.
    """
    name = lambda mixed, n: F.xxhash64(mixed, n)
    own, most = F.xxhash64("content"), F.expr(f"approx_top_k(part, {_FREQUENT}, {_COUNTED})")
    frequent = [x["item"] for x in parts.agg(most).first()[0] or [] if x["count"] > TILE_SETS]
    frequent = shared.sparkSession.createDataFrame([(x,) for x in frequent], "part bigint")
    alike = Window.partitionBy("part")
    rare = shared.join(F.broadcast(frequent), "part", "left_anti").select(
        "content",
        "size",
        name(F.bit_xor(own).over(alike), F.count("*").over(alike)).alias("group"),
        (F.min("content").over(alike) != F.max("content").over(alike)).alias("several"),
    )
    common = shared.join(F.broadcast(frequent), "part")
    held = common.groupBy("part").agg(
        name(F.bit_xor(own), F.count("*")).alias("group"), (F.min("content") != F.max("content")).alias("several")
    )
    common = common.join(F.broadcast(held.filter("several")), "part")
    return rare.filter("several").select("group", "content", "size").unionByName(common.select("group", "content", "size")).distinct()


def _in_blocks(members: DataFrame) -> DataFrame:
    """Adds ``block`` to the sets of each group (group, settled, content, size), and ``blocks``, how many it has at least.

    Blocks follow from counts by band of size and from a hash of the set, so no task sees a whole group.
    """
    group = ["group", "settled"]
    members = members.withColumn("band", F.floor(F.log("size") / math.log(_BLOCK_GROWTH)))
    needed = lambda n, grams: F.ceil(F.greatest(n / TILE_SETS, grams / TILE_GRAMS))
    bands = members.groupBy(*group, "band").agg(F.count("*").alias("n"), F.sum("size").alias("grams"))
    whole = Window.partitionBy(*group)
    blocks = needed(F.sum("n").over(whole), F.sum("grams").over(whole))
    large = bands.select(*group, "band", needed(F.col("n"), F.col("grams")).alias("parts"), blocks.alias("blocks")).filter("blocks > 1")
    block = F.xxhash64("settled", "band", F.pmod(F.xxhash64("content"), "parts"))
    block = F.when(F.col("blocks") > 1, block).otherwise(F.xxhash64("settled")).alias("block")
    blocks = F.coalesce("blocks", F.lit(1)).alias("blocks")
    return members.join(large, [*group, "band"], "left").select(*group, "content", "size", block, blocks)


def _meetings(members: DataFrame, percent: int) -> DataFrame:
    """Deals blocks to tiles so that all sets that may be similar meet, but for those already settled.

    Returns tile, side and content. A tile holds one block of a group, or two as its sides.
    """
    blocks = members.groupBy("group", "settled", "block").agg(F.min("size").alias("low"), F.max("size").alias("high"))
    one, other = blocks.alias("s"), blocks.alias("l")
    meet = (F.col("s.block") <= F.col("l.block")) & ~(F.col("s.settled") & F.col("l.settled"))
    for x, y in ("sl", "ls"):
        meet &= 100 * F.col(f"{x}.high") >= percent * F.col(f"{y}.low")
    tiles = one.join(other, (F.col("s.group") == F.col("l.group")) & meet).select(
        F.col("s.group"), F.xxhash64("s.group", "s.block", "l.block").alias("tile"), F.array("s.block", "l.block").alias("blocks")
    )
    sides = tiles.select("group", "tile", F.explode(F.array_distinct("blocks")).alias("block"))
    return members.drop("blocks").join(sides, ["group", "block"]).select("tile", F.col("block").alias("side"), "content")


def _connected(members: DataFrame, percent: int, links: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Components that similar sets of one group (group, content, size) form; ``links`` compares the sets of tiles."""
    members = written(_in_blocks(members.withColumn("settled", F.lit(False))), "members")
    large = members.filter("blocks > 1")
    if large.isEmpty():
        return connected_components(links(_meetings(members, percent)))
    mixed = F.xxhash64("group", F.lit("mixed"), F.pmod(F.xxhash64("content", F.lit(1)), "blocks"))
    tiles = large.select(F.explode(F.array(F.xxhash64("group", "block"), mixed)).alias("tile"), F.lit(0).cast("long").alias("side"), "content")
    early = written(links(tiles), "early-links")
    known = large.join(connected_components(early), F.col("content") == F.col("node"), "left")
    known = written(known.select("group", "content", "size", F.coalesce("component", "content").alias("component")), "known")
    counts = known.groupBy("group", "component").agg(F.count("*").alias("n"))
    main = counts.groupBy("group").agg(F.max(F.struct("n", "component"))["component"].alias("main"))
    left = known.join(main, "group").select("group", (F.col("component") == F.col("main")).alias("settled"), "content", "size")
    left = written(_in_blocks(left).unionByName(members.filter("blocks = 1")), "members")
    return connected_components(early.unionByName(links(_meetings(left, percent))))


def _by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each tile, from batches in which the rows of a tile follow one another."""
    held, key = [], None
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        for first, last in pairwise([0, *(np.flatnonzero(np.diff(tiles)) + 1), len(tiles)] if len(tiles) else []):
            if held and tiles[first] != key:
                yield pa.Table.from_batches(held)
                held = []
            key = tiles[first]
            held.append(batch.slice(first, last - first))
    if held:
        yield pa.Table.from_batches(held)


def _link_rows(links: list[tuple[int, int]]) -> pa.RecordBatch:
    columns = [pa.array([link[side] for link in links], pa.int64()) for side in (0, 1)]
    return pa.RecordBatch.from_arrays(columns, ["a", "b"])


def similar_documents(documents: DataFrame, percent: int = SIMILAR_PERCENT, n: int = NGRAM) -> DataFrame:
    """For each document the size of its n-gram set and the group that links of similar sets connect.

    Returns doc_id, n_shingles and component_id, the smallest doc_id of the group. Two documents are
    linked when their sets share at least ``percent`` of all n-grams in either. Without words, or
    with a null text, a document is alone. Null ids count as larger than any other. Only doc_id and
    text are read; an empty table gives no rows.
    """
    return grouped_documents(documents, percent, n).select("doc_id", "n_shingles", "component_id")


def one_of_each_group(documents: DataFrame, percent: int = SIMILAR_PERCENT, n: int = NGRAM) -> DataFrame:
    """The documents, with all their columns, without those similar to another: one row of each group stays.

    It is the one with the smallest doc_id, rows without one coming last; rows alike in doc_id and text count
    as one, and any of them stays. Documents without words are in no group and all stay.
    """
    rows = written(grouped_documents(documents, percent, n).filter("group_id IS NOT NULL").drop("n_shingles"), "groups")
    named = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    first = rows.groupBy("group_id").agg(F.min(named).alias("first"), F.count("*").alias("n")).filter("n > 1")
    members = rows.join(first, "group_id").select("doc_id", "text_hash", (named == F.col("first")).alias("stays"))
    members = written(members.groupBy("doc_id", "text_hash", "stays").agg(F.count("*").alias("n")), "members")

    def those(keys: DataFrame, table: DataFrame, how: str) -> DataFrame:
        same = table["doc_id"].cast("long").eqNullSafe(keys["doc_id"]) & (F.xxhash64(table["text"]) == keys["text_hash"])
        return table.join(keys, same, how)

    left = those(members.filter("NOT stays"), documents, "left_anti")
    repeated = members.filter("stays AND n > 1")
    if repeated.isEmpty():
        return left
    return those(repeated, left, "left_anti").unionByName(those(repeated, left, "left_semi").dropDuplicates(["doc_id", "text"]))


def grouped_documents(documents: DataFrame, percent: int, n: int) -> DataFrame:
    """See ``similar_documents``; also text_hash, and in ``group_id`` a number for the group, null without words."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch):
                grams, bounds = ngram_sets(some["text"], n)
                sums = np.append(np.uint64(0), np.cumsum(mix(grams + np.uint64(1)), dtype=np.uint64))
                sizes = np.diff(bounds)
                content = mix(sums[bounds[1:]] - sums[bounds[:-1]] + sizes.astype(np.uint64)).view(np.int64)
                parts, part_bounds = _part_signatures(grams, bounds, percent)
                lists = pa.ListArray.from_arrays(pa.array(part_bounds, pa.int32()), pa.array(parts.view(np.int64)))
                bitmaps = pa.array([_bitmap(grams[x:y]) for x, y in pairwise(bounds)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"], some["text_hash"], pa.array(sizes), pa.array(content), lists, bitmaps],
                    ["doc_id", "text_hash", "n_shingles", "content", "parts", "bitmap"],
                )

    def may_link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _by_tile(batches):
            keys, sides, sizes = (tile[c].to_numpy() for c in ("content", "side", "size"))
            yield _link_rows(_links(keys, sides, sizes, tile["bitmap"].to_pylist(), percent))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _by_tile(batches):
            sets = []
            for batch in tile.select(["text"]).to_batches():
                for some in slices(batch):
                    grams, bounds = ngram_sets(some["text"], n)
                    sets += [grams[x:y] for x, y in pairwise(bounds)]
            keys, first = np.unique(tile["content"].to_numpy(), return_index=True)  # repeated rows count once
            sets = [sets[i] for i in first]
            sizes = np.array([len(s) for s in sets])
            yield _link_rows(_links(keys, tile["side"].to_numpy()[first], sizes, [_bitmap(s) for s in sets], percent, sets))

    texts = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    layout = "doc_id bigint, text_hash bigint, n_shingles bigint, content bigint, parts array<bigint>, bitmap binary"
    workers_can_import_package(texts.sparkSession)
    rows = written(texts.mapInArrow(measured, layout), "ngram-sets")
    # Each distinct set, with the document that it is read from.
    source = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("source")
    sets = rows.filter("n_shingles > 0").groupBy("content")
    sets = sets.agg(source, F.first("n_shingles").alias("size"), F.first("bitmap").alias("bitmap"))
    sets = written(sets.select("content", "source.doc_id", "source.text_hash", "size", "bitmap"), "sets")

    # Parts that the same sets share make one group.
    same_text = F.col("s.doc_id").eqNullSafe(F.col("t.doc_id")) & (F.col("s.text_hash") == F.col("t.text_hash"))
    shared = rows.alias("t").join(sets.drop("bitmap").alias("s"), same_text)
    shared = shared.select("s.content", "s.size", F.explode("t.parts").alias("part"))
    members = _groups(shared, rows.select(F.explode("parts").alias("part")))

    def by_bitmap(tiles: DataFrame) -> DataFrame:
        tiles = tiles.join(sets.select("content", "size", "bitmap"), "content")
        return tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(may_link, _LINKS)

    def by_text(tiles: DataFrame) -> DataFrame:
        tiles = tiles.join(sets.select("content", "doc_id", "text_hash"), "content")
        found = tiles.alias("s").join(texts.alias("t"), same_text).select("tile", "side", "content", "t.text")
        return found.repartition("tile").sortWithinPartitions("tile").mapInArrow(link, _LINKS)

    clusters = _connected(members, percent, by_bitmap)
    members = sets.join(clusters, sets.content == clusters.node).select(F.col("component").alias("group"), "content", "size")
    groups = _connected(members, percent, by_text).withColumnRenamed("node", "content")
    names = groups.join(sets, "content").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = groups.join(names, "component")
    named = sets.join(named, "content", "left").select(
        "content", F.coalesce("component", "content").alias("group"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
    return rows.join(named, "content", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.col("group").alias("group_id")
    )


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return similar_documents(read_table(spark, sf_dir, "documents"))
