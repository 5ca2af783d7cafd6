"""Documents whose word-shingle sets have a high Jaccard similarity, found exactly.

The shingle universe is hashed into segments.  Two sets that are similar enough differ in
so few shingles that some segments must hold the same shingles in both, so equal segments
propose the pairs (a pigeonhole argument).  The number of segments follows the larger
set's size band: a document offers the segments of its own band, and those of the next one
if a partner there could still be similar.

Documents with one set are one class and are joined once.  What a segment may cost is
limited by its number of classes:

* rare segments propose all their pairs, and a pair is verified only if it shares as many
  segments as its sizes demand;
* common segments first link their classes to a few centres, which settles groups of near
  copies; what is still apart is compared with the rest of the group while that is few;
* documents left with too few rare segments to be certain of their partners are compared
  with one another by single shingles, and those for which that isn't enough either offer one-deletion
  neighbourhoods, where segments that differ by one shingle also meet, without a limit.

Every proposed pair is verified on the whole sets, so results are exact up to collisions
of 56-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.store import buckets
from tessera.llm.words import Scanner, blocks, mix, sorted_groups
from tessera.operators.graph import components
from tessera.sources.steps import Versions, stored

#: Classes of a segment up to which all pairs are proposed.
RARE = 32
#: Classes of a common segment that its other classes are compared with first.
CENTRES = 6
LOW = np.uint64(0xFFFFFFFF)
HALF = np.uint64(32)


def shingle_sets(scanner: Scanner, texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of up to 256 texts: (first, values), text ``i`` owning
    ``values[first[i]:first[i + 1]]`` in rising order.  A text of fewer words than
    ``length`` has its whole word sequence as its only shingle, one without words none."""
    words = scanner.words(texts)
    value, whole = scanner.runs(words, length)
    count = np.diff(words.first)
    whole[words.first[:-1][(count > 0) & (count < length)]] = True
    key = np.sort((words.owner()[whole].astype(np.uint64) << np.uint64(56)) | (value[whole] >> np.uint64(8)))
    if len(key):
        key = key[np.r_[True, key[1:] != key[:-1]]]
    first = np.searchsorted(key >> np.uint64(56), np.arange(len(count) + 1, dtype=np.uint64))
    return first, key & np.uint64((1 << 56) - 1)


def keys_of(first: np.ndarray, values: np.ndarray) -> np.ndarray:
    """One 64-bit key for each whole set; equal sets have equal keys."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mix(values), out=total[1:])
    return mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


class Bands:
    """Size bands (each up to twice the size of the one before) and their segments."""

    def __init__(self, percent: int, single: bool = False):
        self.percent, self.single = percent, single

    def of(self, size: np.ndarray) -> np.ndarray:
        return np.ceil(np.log2(np.maximum(size, 1))).astype(np.int64)

    def reaches_next(self, size: np.ndarray) -> np.ndarray:
        """Whether a set of the next band can be similar to one of this size."""
        return 100 * size >= self.percent * ((1 << self.of(size)) + 1)

    def segments(self, band: int) -> int:
        """More than the differences that a similar pair of this band can have, with room
        for empty and for common segments."""
        top = 1 << band
        return max(top * 14 * (100 - self.percent) // (5 * (100 + self.percent)), min(top * 16, 64))

    def differences(self, a, b):
        """The most shingles that a similar pair of these sizes may have in only one set."""
        return ((a + b) * (100 - self.percent)) // (100 + self.percent)


def segment_values(bands: Bands, first: np.ndarray, values: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each band: (band, sets, segment of each set, hash of its shingles), over all
    segments that hold a shingle.  With ``single`` bands each shingle is a segment."""
    size = np.diff(first)
    if bands.single:
        yield 0, np.repeat(np.arange(len(size)), size), np.zeros(len(values), np.int64), mix(values)
        return
    own = bands.of(size)
    for shift in (0, 1):
        for band in np.unique(own[size > 0] + shift):
            member = (size > 2) & (own == band - shift) & (bands.reaches_next(size) if shift else True)
            if not member.any():
                continue
            n, m = int(member.sum()), bands.segments(int(band))
            taken = np.repeat(member, size)
            shingle = values[taken]
            cell = np.repeat(np.arange(n), size[member]) * m + segment_of(shingle, int(band), m)
            spread = mix(shingle + np.uint64(1))
            total = [np.bincount(cell, part.astype(np.float64), n * m) for part in (spread & LOW, spread >> HALF)]
            full = np.flatnonzero(total[0] + total[1])
            low, high = (t[full].astype(np.uint64) for t in total)
            yield int(band), np.flatnonzero(member)[full // m], full % m, low + (high << HALF)


def segment_of(shingle: np.ndarray, band: int, m: int) -> np.ndarray:
    return ((mix(shingle ^ np.uint64(band << 57)) >> HALF) % np.uint64(m)).astype(np.int64)


def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of at most 256 texts."""
    for block in blocks(batches):
        for at in range(0, block.num_rows, 256):
            yield block.slice(at, 256)


def set_sizes(docs: DataFrame, length: int, percent: int, single: bool = False) -> DataFrame:
    """``doc_id, n_shingles, key, size_band, held, held_next`` per row of ``docs``: the
    set's size and key (null for an empty set), its band, and its number of filled segments
    in this band and in the next one."""

    def sizes(batches):
        scanner, bands = Scanner(lower=True), Bands(percent, single)
        for block in rows(batches):
            first, values = shingle_sets(scanner, block.column("text"), length)
            size, held = np.diff(first), np.zeros((2, block.num_rows), np.int64)
            own = bands.of(size) * (not single)
            for band, owner, _, _ in segment_values(bands, first, values):
                np.add.at(held, ((own[owner] != band).astype(np.int64), owner), 1)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(size), pa.array(keys_of(first, values), mask=size == 0), pa.array(own), pa.array(held[0]), pa.array(held[1])],
                ["doc_id", "n_shingles", "key", "size_band", "held", "held_next"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sizes, "doc_id long, n_shingles long, key long, size_band long, held long, held_next long")


def packed_segments(docs: DataFrame, length: int, percent: int, single: bool, n_buckets: int) -> DataFrame:
    """Segment hashes dealt to buckets: per row of ``bucket``, runs of 32-bit hashes
    (their last five bits hold the band) with the key of the set that each run is of."""

    def pack(found):
        value, key = (np.concatenate(x) for x in zip(*found))
        bucket = ((value >> HALF) % np.uint64(n_buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        bucket, value, key = bucket[order], value[order].astype(np.uint32), key[order]
        new = np.r_[True, (bucket[1:] != bucket[:-1]) | (key[1:] != key[:-1])]
        start = np.flatnonzero(new)
        run = np.diff(np.r_[start, len(key)]).astype(np.uint32)
        ids, at = np.unique(bucket[start], return_index=True)
        to = np.r_[at[1:], len(start)]
        cut = np.r_[start, len(key)]
        return pa.RecordBatch.from_arrays([
            pa.array(ids.astype(np.int32)),
            pa.array([key[start[a:b]].tobytes() for a, b in zip(at, to)], pa.binary()),
            pa.array([run[a:b].tobytes() for a, b in zip(at, to)], pa.binary()),
            pa.array([value[cut[a]:cut[b]].tobytes() for a, b in zip(at, to)], pa.binary())],
            ["bucket", "keys", "runs", "hashes"])

    def segments(batches):
        scanner, bands, found, held = Scanner(lower=True), Bands(percent, single), [], 0
        for block in rows(batches):
            first, values = shingle_sets(scanner, block.column("text"), length)
            keys = keys_of(first, values)
            for band, owner, segment, value in segment_values(bands, first, values):
                value = mix(value + (segment.astype(np.uint64) << np.uint64(5)) + np.uint64(band))
                found.append(((value & ~np.uint64(31)) | np.uint64(band), keys[owner]))
                held += len(value)
            if held > 1_500_000:
                yield pack(found)
                found, held = [], 0
        if found:
            yield pack(found)

    return docs.select(F.col("text").cast("string")).mapInArrow(segments, "bucket int, keys binary, runs binary, hashes binary")


def shared_segments(table: pa.Table) -> pa.Table:
    """Of one bucket: pairs ``a, b`` with the number of rare segments that they share, how
    many rare segments each ``a`` shares with any other (``b`` null), and the members
    ``a`` of each common segment ``grp``."""
    read = lambda name, kind: np.concatenate([np.frombuffer(x, kind) for x in table.column(name).to_pylist()])
    value, key = read("hashes", np.uint32), np.repeat(read("keys", np.int64), read("runs", np.uint32))
    order, start = sorted_groups(value, key)
    value, key = value[order][start], key[order][start]
    start = np.flatnonzero(np.r_[True, value[1:] != value[:-1]])
    size = np.diff(np.r_[start, len(value)])
    out = []
    for n in range(2, RARE + 1):
        at = start[size == n]
        if len(at):
            i, j = np.triu_indices(n, 1)
            out.append([x.ravel() for x in (key[at[:, None] + i], key[at[:, None] + j], np.repeat(value[at] & 31, len(i)))])
    empty = np.zeros(0, np.int64)
    a, b, band = (np.concatenate(x).astype(np.int64) for x in zip(*out)) if out else (empty,) * 3
    order, first = sorted_groups(a, b, band)
    count = np.diff(np.r_[first, len(a)])
    a, b, band = a[order][first], b[order][first], band[order][first]
    common = np.repeat(size > RARE, size)
    rare = np.repeat((size > 1) & (size <= RARE), size)
    order, at = sorted_groups(key[rare], value[rare] & 31)
    own, own_band, own_count = key[rare][order][at], value[rare][order][at] & 31, np.diff(np.r_[at, len(order)])
    group = (np.int64(table.column("bucket")[0].as_py()) << 32) + value[common].astype(np.int64)
    parts = [(a, b, band, count, None), (own, None, own_band, own_count, None), (key[common], None, value[common] & 31, np.ones(common.sum()), group)]
    kinds = [("a", 0), ("b", 1), ("band", 2), ("shared", 3), ("grp", 4)]
    return pa.concat_tables([pa.table({name: pa.nulls(len(p[0]), pa.int64()) if p[i] is None else pa.array(p[i].astype(np.int64))
                                       for name, i in kinds}) for p in parts])


def verified(docs: DataFrame, classes: DataFrame, pairs: DataFrame, length: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b: keys) whose whole sets are similar enough, written to a new table."""

    def sets(batches):
        scanner = Scanner(lower=True)
        for block in rows(batches):
            first, values = shingle_sets(scanner, block.column("text"), length)
            yield pa.RecordBatch.from_arrays([pa.array(keys_of(first, values)), pa.array(
                [values[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())], ["key", "members"])

    def similar(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("left"), batch.column("right")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (a, b))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    wanted = classes.join(wanted, "key", "left_semi").select("doc_id")
    table = Versions("sets")
    held = table.next(with_text(docs, wanted).select("text").mapInArrow(sets, "key long, members binary").dropDuplicates(["key"]))
    links = (pairs.select("a", "b").join(held.select(F.col("key").alias("a"), F.col("members").alias("left")), "a")
             .join(held.select(F.col("key").alias("b"), F.col("members").alias("right")), "b")
             .mapInArrow(similar, "a long, b long"))
    links = stored(links, "links")
    table.drop()
    return links


def apart(pairs: DataFrame, label: DataFrame) -> DataFrame:
    """Pairs whose keys are not in one component yet."""
    for side in ("a", "b"):
        pairs = pairs.join(label.select(F.col("node").alias(side), F.col("component").alias(f"of_{side}")), side, "left")
    return pairs.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).drop("of_a", "of_b")


def enough(pairs: DataFrame, classes: DataFrame, common: DataFrame, percent: int) -> DataFrame:
    """Pairs that share as many segments as a similar pair of their sizes must: the filled
    ones less the largest number of differences.

    ``pairs`` come with the number of rare segments that they share.  For most that is too
    few whatever they have in common segments; for the others the common ones that both
    have are counted.
    """
    size = classes.select("key", "n_shingles", "size_band", F.explode(F.map_from_arrays(
        F.array(F.lit(0), F.lit(1)), F.array("held", "held_next"))).alias("shift", "filled"))
    size = (size.withColumn("band", F.col("size_band") + F.col("shift"))
            .join(common.groupBy(F.col("a").alias("key"), "band").agg(F.count("*").alias("common")), ["key", "band"], "left")
            .select("key", "band", "n_shingles", "filled", (F.col("filled") - F.coalesce("common", F.lit(0))).alias("rare")))
    for side in ("a", "b"):
        pairs = pairs.join(size.select(F.col("key").alias(side), "band", *(F.col(c).alias(f"{c}_{side}") for c in ("n_shingles", "filled", "rare"))), [side, "band"])
    n_a, n_b = F.col("n_shingles_a"), F.col("n_shingles_b")
    fewer = F.col("shared") + F.floor((n_a + n_b) * (100 - percent) / (100 + percent))
    pairs = pairs.where((fewer >= F.greatest("rare_a", "rare_b")) & (100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b)))
    pairs = pairs.select("a", "b", "band", (F.greatest("filled_a", "filled_b") - fewer).alias("missing"))
    groups = common.groupBy("a", "band").agg(F.collect_list("grp").alias("groups"))
    for side in ("a", "b"):
        pairs = pairs.join(groups.select(F.col("a").alias(side), "band", F.col("groups").alias(f"groups_{side}")), [side, "band"], "left")
    return pairs.where("missing <= 0 or missing <= size(array_intersect(groups_a, groups_b))").select("a", "b").distinct()


def uncertain(classes: DataFrame, common: DataFrame, percent: int, single: bool) -> DataFrame:
    """Classes that have no more rare segments than a similar pair may differ in."""
    if single:
        counts = common.groupBy(F.col("a").alias("key")).agg(F.count("*").alias("common"))
        n = F.col("n_shingles")
        return (classes.join(counts, "key").where(n - F.col("common") <= F.floor((n + F.floor(n * 100 / percent)) * (100 - percent) / (100 + percent)))
                .where((100 + percent) * (n - F.col("lone")) >= percent * (n + F.ceil(n * percent / 100))).select("doc_id"))
    n, held = F.col("n_shingles"), F.col("filled") - F.coalesce("common", F.lit(0))
    band = F.col("size_band")
    largest = lambda top: F.floor((n + F.least(top, F.floor(n * 100 / percent))) * (100 - percent) / (100 + percent))
    counts = common.groupBy(F.col("a").alias("key"), "band").agg(F.count("*").alias("common"))
    ways = [classes.where(reach).select("doc_id", "key", "n_shingles", (band + shift).alias("band"), F.col(filled).alias("filled"))
            for shift, filled, reach in ((0, "held", n > 2), (1, "held_next", (n > 2) & (100 * n >= percent * (F.pow(F.lit(2.0), band) + 1))))]
    found = ways[0].union(ways[1]).join(counts, ["key", "band"], "left")
    return found.where(held <= largest(F.pow(F.lit(2.0), F.col("band")).cast("long"))).select("doc_id").distinct()


def neighbourhood_pairs(docs: DataFrame, which: DataFrame, classes: DataFrame, label: DataFrame, length: int, percent: int) -> DataFrame:
    """Pairs among the documents ``which`` that have a segment with at most one shingle
    more on either side: each segment is offered whole and with every shingle left out.

    Shingles that no other document has bound the intersection, and so the size of a
    possible partner; pairs beyond that or in one component already are left out.  To keep
    a pair apart in a segment takes two differences, or one if the segment has only one
    shingle.  So a document looks for partners only in as many segments as a similar one
    can't all miss, those that the fewest others meet in.
    """

    def offers(batches):
        scanner, bands = Scanner(lower=True), Bands(percent)
        for block in rows(batches):
            first, values = shingle_sets(scanner, block.column("text"), length)
            keys, size, owner = keys_of(first, values), np.diff(first), np.repeat(np.arange(block.num_rows), np.diff(first))
            meant = keys == block.column("key").to_numpy()
            for band, sets, segment, total in segment_values(bands, first, values):
                m = bands.segments(band)
                cells = sets * m + segment
                taken = np.isin(owner, sets)
                cell = owner[taken] * m + segment_of(values[taken], band, m)
                at = np.searchsorted(cells, cell)
                less = total[at] - mix(values[taken] + np.uint64(1))
                row, place, value = np.r_[sets, owner[taken]], np.r_[segment, segment[at]], np.r_[total, less]
                some = (value != 0) & meant[row]
                value = mix(value[some] + (place[some].astype(np.uint64) << np.uint64(5)) + np.uint64(band))
                yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), pa.array(np.full(len(value), band)), pa.array(place[some].astype(np.int64)),
                                                  *(block.column(c).take(pa.array(row[some])) for c in known)], ["value", "band", "place", *known])

    known = ["key", "n", "most", "component"]
    n, rest = F.col("n_shingles"), F.col("n_shingles") - F.col("lone")
    own = (classes.join(which, "doc_id", "left_semi").join(label.withColumnRenamed("node", "key"), "key", "left")
           .select("doc_id", "key", n.alias("n"), (F.floor(rest * (100 + percent) / percent) - n).alias("most"), F.coalesce("component", "key").alias("component")))
    # An id may stand for several texts, so each text is told by its key as well.
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(own, "doc_id").select("text", *known)
    offered = stored(texts.mapInArrow(offers, "value long, band long, place long, key long, n long, most long, component long").distinct(), "neighbourhoods")
    met = offered.withColumn("others", F.count("*").over(Window.partitionBy("value")) - 1)
    segments = met.groupBy("band", "place", *known).agg(F.sum("others").alias("others"), F.collect_list("value").alias("values"))
    segments = segments.withColumn("apart", F.when(F.size("values") > 1, 2).otherwise(1))
    before = Window.partitionBy("key", "band").orderBy(F.col("others") / F.col("apart"), "place").rowsBetween(Window.unboundedPreceding, -1)
    largest = F.expr(f"floor((n + least(shiftleft(1L, cast(band as int)), floor(n * 100 / {percent}))) * {100 - percent} / {100 + percent})")
    looked = segments.withColumn("missed", F.coalesce(F.sum("apart").over(before), F.lit(0))).where((F.col("missed") <= largest) & (F.col("others") > 0))
    looked = stored(looked.select(F.explode("values").alias("value"), *known), "looked-up")
    side = lambda x, rows: rows.select("value", *(F.col(c).alias(f"{c}_{x}") for c in known))
    return (side("a", looked).join(side("b", offered), "value").where("key_a < key_b and component_a <> component_b and n_a <= most_b and n_b <= most_a")
            .select(F.col("key_a").alias("a"), F.col("key_b").alias("b")).distinct())


def to_centres(common: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs that join the members of common segments to a few shared centres.

    The centres of a segment are its members with the fewest segments of their own: of
    edited copies, those nearest to what all were copied from.  Pairs that share few
    segments are left to the later steps.
    """
    own = common.join(classes.select(F.col("key").alias("a"), "lone"), "a")
    order = Window.partitionBy("grp").orderBy("lone", "a")
    chosen = own.withColumn("place", F.row_number().over(order)).where(F.col("place") <= CENTRES).select("grp", F.col("a").alias("b"))
    # Most texts have too few common segments to share enough with any centre.
    many = common.groupBy("a").agg(F.count("*").alias("n")).join(classes.select(F.col("key").alias("a"), "held"), "a").where("10 * n >= held")
    pairs = (common.join(many.select("a", "held"), "a").join(chosen, "grp").where("a <> b")
             .groupBy("a", "b", "held").agg(F.count("*").alias("n"), F.max("band").alias("band")).where("10 * n >= held"))
    best = Window.partitionBy("a").orderBy(F.desc("n"), "b")
    return pairs.withColumn("place", F.row_number().over(best)).where(F.col("place") <= CENTRES).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "band").distinct()


def across_common(common: DataFrame, label: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Common segments seen by component: pairs ``a, b`` between the few classes outside a
    segment's largest component and all its classes, with the number of such segments that
    they share, and the segments where too many are outside."""
    member = common.join(label.select(F.col("node").alias("a"), "component"), "a", "left").withColumn("component", F.coalesce("component", "a"))
    parts = member.groupBy("grp", "component").agg(F.count("*").alias("n"))
    main = parts.groupBy("grp").agg(F.max_by("component", F.struct("n", "component")).alias("main"), (F.sum("n") - F.max("n")).alias("outside"))
    member = stored(member.join(main, "grp").where("outside > 0"), "common")
    few = member.where(F.col("outside") <= RARE)
    pairs = (few.where("component <> main").select("grp", "band", "main", F.col("a").alias("x"), F.col("component").alias("cx"))
             .join(few.select("grp", F.col("a").alias("y"), F.col("component").alias("cy")), "grp").where("cx <> cy and (cy = main or x < y)")
             .groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), "band").agg(F.count("*").alias("shared")))
    return pairs, member.where(F.col("outside") > RARE).select("a", "band", "grp")


def with_text(docs: DataFrame, which: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), "text").join(which, "doc_id", "left_semi")


def class_table(sizes: DataFrame) -> DataFrame:
    """One row for each different set, with the smallest ``doc_id`` that has it."""
    return sizes.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("doc_id"), *(
        F.first(c).alias(c) for c in ("n_shingles", "size_band", "held", "held_next")))


def linked(docs: DataFrame, classes: DataFrame, links: DataFrame | None, length: int, percent: int, single: bool) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Links between the classes of ``docs`` beside the given ones, as far as components
    need them; the documents whose partners may not all have been proposed; and the
    classes with ``lone``, their number of segments that no other class has."""
    met = stored(packed_segments(docs, length, percent, single, buckets(docs)).groupBy("bucket").applyInArrow(
        shared_segments, "a long, b long, band long, shared long, grp long"), "shared-segments")
    pairs = stored(met.where("b is not null").groupBy("a", "b", "band").agg(F.sum("shared").alias("shared")), "sharing")
    common = met.where("grp is not null").select("a", "band", "grp")
    shared = met.where("b is null").groupBy(F.col("a").alias("key"), F.col("band").alias("size_band")).agg(F.sum("shared").alias("met"))
    classes = stored(classes.join(shared, ["key", "size_band"], "left").withColumn("lone", F.col("held") - F.coalesce("met", F.lit(0))).drop("met"), "classes")
    first = pairs.union(to_centres(common, classes).withColumn("shared", F.lit(0).cast("long")))
    first = enough(first.groupBy("a", "b", "band").agg(F.sum("shared").alias("shared")), classes, common, percent)
    first = stored(apart(first, stored(components(links), "components")) if links else first, "pairs")
    found = verified(docs, classes, first, length, percent)
    links = links.union(found) if links else found
    label = stored(components(links), "components")
    more, still_common = across_common(common, label)
    still_common = stored(still_common, "common-segments")
    more = pairs.union(more).groupBy("a", "b", "band").agg(F.sum("shared").alias("shared"))
    more = apart(enough(more, classes, still_common, percent), label)
    more = stored(more.join(first, ["a", "b"], "left_anti"), "pairs")
    return (links.union(verified(docs, classes, more, length, percent)),
            stored(uncertain(classes, still_common, percent, single), "uncertain"), classes)


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (columns ``doc_id``
    and ``text``).

    A document's set holds its distinct runs of ``length`` words, with A-Z in lower case.
    Two documents are linked when 100 times the size of their sets' intersection is at
    least ``percent`` times that of the union.  ``component_id`` is the smallest
    ``doc_id`` that can be reached over links, the row's own included.  Null and empty
    texts have an empty set and no link.  A row without a ``doc_id`` has a component only
    if another row has the same set.  Repeated rows are returned as often as they occur.
    """
    every = stored(set_sizes(docs, length, percent), "set-sizes")
    classes = class_table(every)
    links, unsure, classes = linked(docs, classes, None, length, percent, False)
    if not unsure.isEmpty():
        few = stored(with_text(docs, unsure), "uncertain-texts")
        links, unsure, among = linked(few, class_table(set_sizes(few, length, percent, True)), links, length, percent, True)
        if not unsure.isEmpty():
            more = neighbourhood_pairs(few, unsure, among, stored(components(links), "components"), length, percent)
            links = links.union(verified(few, among, stored(more, "pairs"), length, percent))
    label = components(links).withColumnRenamed("node", "key")
    label = stored(classes.select("key", "doc_id").join(label, "key"), "members")
    least = label.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    label = label.join(least, "component").select("key", "component_id")
    own = classes.select("key", F.col("doc_id").alias("own"))
    return (every.join(own.join(label, "key", "left").select("key", F.coalesce("component_id", "own").alias("component_id")), "key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
