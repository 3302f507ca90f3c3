"""Group documents whose sets of word shingles are alike.

Jaccard distance is a metric, so documents can be sorted around pivots: two
documents closer than the radius differ by at most the radius in their
distance to any pivot.

1. Texts with equal shingle sets form a class; only its first document goes on.
2. Two linked documents share one of their rarest shingles.  The smallest
   document of each such shingle becomes a pivot, and its region holds every
   document sharing the shingle.  Documents that share none lie at a distance
   where no link is possible.
3. A region picks pivots of its own.  Each pivot's Voronoi cell, widened by
   twice the radius, is joined recursively.  Where cells overlap too much to
   help, documents are compared exactly, without pairs that are already
   connected, that the triangle inequality rules out or that share no rare
   shingle.  Small regions first compare profiles, counts of shingles by hash
   range, and fetch texts only for documents that may have a link there.
4. A region too large for one task is dealt over blocks that all hold its
   pivot.  If it falls into several groups there, a second and last round
   brings the documents outside the largest group together with all others,
   part by part, one task for each two parts.
"""

from __future__ import annotations

import math
import zlib
from itertools import combinations, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from creditflow.llm.common import hash128, hinted, read_documents, stored, window_hashes
from creditflow.llm.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
#: Shingle counts are kept for 2 ** 21 hash ranges.  They only order shingles
#: from rare to frequent; results do not depend on them.
SKETCH_BITS = 21
SKETCH_PART = 1 << 14
#: Shingles that one task compares at once; larger regions are dealt over several tasks.
BLOCK_SHINGLES = 2_000_000
CELL_PIVOTS = 6
SMALLEST_CELL = 24
#: Cells are joined one by one only if together they hold at most so many times
#: the documents of their region.
MOST_OVERLAP = 1.5
#: Regions of at most so many documents compare profiles before texts.  Larger
#: ones are few; they fetch all their texts.
PROFILED_MEMBERS = 64


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; a shorter text is one shingle."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    return np.unique(window_hashes(hashes, min(SHINGLE_WORDS, len(words)) or 1))


def profile(shingles: np.ndarray) -> bytes:
    """How many shingles of a set fall into each hash range, four to eight on average."""
    bits = max(4, len(shingles).bit_length() - 3)
    counts = np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def may_link(size: int, counts: np.ndarray, other_size: int, other: np.ndarray, percent: int) -> bool:
    """Whether two profiles leave room for a link: two sets differ in at least
    as many shingles as their profiles do."""
    ranges = min(len(counts), len(other))
    difference = int(np.abs(counts.reshape(ranges, -1).sum(axis=1) - other.reshape(ranges, -1).sum(axis=1)).sum())
    both = size + other_size
    return 100 * (both - difference) >= percent * (both + difference)


def count_levels(counts: np.ndarray) -> np.ndarray:
    """Counts on a logarithmic scale, four steps to a doubling."""
    return np.minimum(np.ceil(4 * np.log2(1 + counts)), 255).astype(np.uint8)


def shingle_counts(documents: DataFrame) -> np.ndarray:
    """How many shingles fall into each hash range, on a logarithmic scale.

    Each task sends its counts as packed levels, part by part; the parts are
    added up as they arrive."""
    names, schema = ["part", "levels"], "part int, levels binary"

    def packed(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
        levels = [zlib.compress(count_levels(counts).tobytes(), 1) for counts in parts.values()]
        return pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int32()), pa.array(levels, pa.binary())], names)

    def count(batches):
        counts = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                np.add.at(counts, (shingle_set(text) >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), 1)
        if counts.any():
            yield packed(dict(enumerate(counts.reshape(-1, SKETCH_PART))))

    def add(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, levels in zip(*(column.to_pylist() for column in batch.columns)):
                counts = np.exp2(np.frombuffer(zlib.decompress(levels), np.uint8) / 4) - 1
                totals[part] = totals[part] + counts if part in totals else counts
        if totals:
            yield packed(totals)

    summed = documents.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema)
    levels = np.zeros(1 << SKETCH_BITS, np.uint8)
    for part, found in summed.collect():
        levels[part * SKETCH_PART : (part + 1) * SKETCH_PART] = np.frombuffer(zlib.decompress(found), np.uint8)
    return levels


def rarest_shingles(documents: DataFrame, levels: np.ndarray, percent: int) -> DataFrame:
    """``doc_id, n_shingles, high, low, profile, rarest``: each document's set
    size, the hash of its set (null if empty), its profile and so many of its
    rarest shingles that any linked document shares one."""
    shared = documents.sparkSession.sparkContext.broadcast(levels)

    def run(batches):
        order = shared.value
        for batch in batches:
            sizes, highs, lows, profiles, rarest = [], [], [], [], []
            for text in batch.column(1).to_pylist():
                found = shingle_set(text)
                high, low = hash128(found.tobytes()) if len(found) else (None, None)
                by_count = np.argsort(order[(found >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)], kind="stable")
                needed = -(-len(found) * percent // 100)
                sizes.append(len(found))
                highs.append(high)
                lows.append(low)
                profiles.append(profile(found))
                rarest.append(found[by_count[: len(found) - needed + 1]].view(np.int64))
            columns = [batch.column(0), *[pa.array(column, pa.int64()) for column in (sizes, highs, lows)]]
            columns += [pa.array(profiles, pa.binary()), pa.array(rarest, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "high", "low", "profile", "rarest"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, high long, low long, profile binary, rarest array<long>"
    )


def possible_partners(described: DataFrame, percent: int) -> DataFrame:
    """``shingle, doc_id, n_shingles``: the rarest shingles that a document
    shares with another one of a like size.

    Set sizes fall into steps so wide that linked documents are at most one
    step apart.  A shingle keeps one bit per step found.  If it has as many
    holders as steps, each step has one holder, which needs a neighbour."""
    width = max(math.log(100 / percent), 0.25) + 1e-9
    rare = described.select(
        "doc_id", "n_shingles", F.explode("rarest").alias("shingle"), F.expr(f"int(least(62, ln(n_shingles) / {width}))").alias("step")
    )
    shared = (
        rare.groupBy("shingle")
        .agg(F.count(F.lit(1)).alias("holders"), F.expr("bit_or(shiftleft(1L, step))").alias("steps"))
        .where("holders > 1 and (holders > bit_count(steps) or steps & shiftleft(steps, 1) <> 0)")
    )
    near = "steps & (shiftleft(2L, step) | shiftright(shiftleft(1L, step), 1)) <> 0"
    return (
        rare.join(shared, "shingle")
        .where(f"holders > bit_count(steps) or {near}")
        .select("shingle", "doc_id", "n_shingles")
        .distinct()
    )


class Region:
    """Documents of one region, joined by distance around pivots."""

    def __init__(self, ids: np.ndarray, sets: list[np.ndarray], percent: int, groups: np.ndarray | None = None):
        """``groups`` numbers what is connected already; by default, nothing is."""
        self.ids, self.percent, self.radius = ids, percent, 1 - percent / 100
        self.sizes = np.array([len(one) for one in sets])
        flat, codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.codes = np.split(codes, np.cumsum(self.sizes)[:-1])
        self.holders = np.repeat(np.arange(len(ids)), self.sizes)[np.argsort(codes, kind="stable")]
        self.counts = np.bincount(codes)
        self.starts = np.concatenate([[0], np.cumsum(self.counts)])
        self.mark = np.zeros(len(flat), bool)
        self.component = np.arange(len(ids)) if groups is None else np.unique(groups, return_inverse=True)[1]
        self.links: list[tuple[int, int]] = []

    def distances(self, pivot: int, others: np.ndarray) -> np.ndarray:
        """Jaccard distances from a pivot; documents within the radius get linked to it."""
        self.mark[self.codes[pivot]] = True
        starts = np.concatenate([[0], np.cumsum(self.sizes[others])[:-1]])
        common = np.add.reduceat(self.mark[np.concatenate([self.codes[o] for o in others])], starts, dtype=np.int64)
        self.mark[self.codes[pivot]] = False
        union = self.sizes[others] + self.sizes[pivot] - common
        for other in others[100 * common >= self.percent * union]:
            if self.component[other] != self.component[pivot]:
                self.component[self.component == self.component[other]] = self.component[pivot]
                self.links.append((self.ids[pivot], self.ids[other]))
        return 1 - common / union

    def join(self, members: np.ndarray) -> None:
        """Connect all members that are linked, directly or through others."""
        if self.connected(members):
            return
        pivots, away, nearest = [], [], np.full(len(members), np.inf)
        while len(pivots) < min(CELL_PIVOTS, len(members)) and nearest.max() > self.radius:
            pivots.append(int(members[nearest.argmax()]))
            away.append(self.distances(pivots[-1], members))
            nearest = np.minimum(nearest, away[-1])
        away = np.array(away)
        cells = away <= nearest + 2 * self.radius + 1e-9
        if len(members) > SMALLEST_CELL and np.count_nonzero(cells) <= MOST_OVERLAP * len(members) and not cells.all(axis=1).any():
            for cell in cells:
                self.join(members[cell])
        else:
            self.compare(members, away)

    def sharing(self, pivot: int) -> np.ndarray:
        """Marks the documents that may link with the pivot: those holding one of
        its rarest shingles, taken so many that a linked document cannot miss all."""
        own = self.codes[pivot]
        needed = -(-len(own) * self.percent // 100)
        rarest = own[np.argsort(self.counts[own], kind="stable")[: len(own) - needed + 1]]
        marked = np.zeros(len(self.ids), bool)
        for code in rarest[self.counts[rarest] > 1]:
            marked[self.holders[self.starts[code] : self.starts[code + 1]]] = True
        return marked

    def compare(self, members: np.ndarray, away: np.ndarray) -> None:
        for at, pivot in enumerate(members[:-1]):
            if self.connected(members):
                return
            rest = members[at + 1 :]
            small, large = np.minimum(self.sizes[rest], self.sizes[pivot]), np.maximum(self.sizes[rest], self.sizes[pivot])
            possible = (self.component[rest] != self.component[pivot]) & (100 * small >= self.percent * large)
            possible &= self.sharing(pivot)[rest]
            possible &= (np.abs(away[:, at + 1 :] - away[:, at : at + 1]) <= self.radius + 1e-9).all(axis=0)
            if possible.any():
                self.distances(pivot, rest[possible])

    def connected(self, members: np.ndarray) -> bool:
        return bool((self.component[members] == self.component[members[0]]).all())


def blocks_of(batches):
    """Rows of one block of a region after another, from rows sorted by pivot and block."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, key=itemgetter(0, 1))


def linkable_members(percent: int):
    """Leaves the documents of each block whose profile allows a link with another one's."""

    def run(batches):
        for (pivot, block), members in blocks_of(batches):
            groups, profiles, kept = {}, [], set()
            for _, _, doc_id, group, size, counts in members:
                groups[doc_id] = group
                profiles.append((doc_id, size, np.frombuffer(counts, np.uint8).astype(np.int64)))
            for (a, *one), (b, *other) in combinations(profiles, 2):
                if groups[a] != groups[b] and not {a, b} <= kept and may_link(*one, *other, percent):
                    kept |= {a, b}
            if kept:
                kept = sorted(kept)
                columns = [pa.array(column, pa.int64()) for column in ([pivot] * len(kept), [block] * len(kept), kept, map(groups.get, kept))]
                yield pa.RecordBatch.from_arrays(columns, ["pivot", "block", "doc_id", "grouped"])

    return run


def region_links(percent: int):
    """Joins regions that arrive one after another, sorted by pivot and block."""

    def run(batches):
        for _, members in blocks_of(batches):
            texts = {doc_id: (text, group) for _, _, doc_id, text, group in members}
            sets = [shingle_set(text) for text, _ in texts.values()]
            region = Region(np.array(list(texts)), sets, percent, np.array([group for _, group in texts.values()]))
            region.join(np.arange(len(texts)))
            if region.links:
                ends = [pa.array(end, pa.int64()) for end in zip(*region.links)]
                yield pa.RecordBatch.from_arrays(ends, ["a", "b"])

    return run


def compare_blocks(documents: DataFrame, profiles: DataFrame, dealt: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between documents dealt to the same block of a region.

    ``dealt`` has ``pivot, block, doc_id, grouped, members``: the group that a
    document is known to belong to, and the size of its region."""
    dealt = stored(dealt, "dealt-members")
    small = F.col("members") <= PROFILED_MEMBERS
    linkable = (
        profiles.join(hinted(dealt.where(small)), "doc_id")
        .select("pivot", "block", "doc_id", "grouped", "n_shingles", "profile")
        .repartition("pivot", "block")
        .sortWithinPartitions("pivot", "block")
        .mapInArrow(linkable_members(percent), "pivot long, block long, doc_id long, grouped long")
        .unionByName(dealt.where(~small).select("pivot", "block", "doc_id", "grouped"))
    )
    return (
        documents.select("doc_id", "text").join(hinted(stored(linkable, "linkable-members")), "doc_id")
        .select("pivot", "block", "doc_id", "text", "grouped")
        .repartition("pivot", "block")
        .sortWithinPartitions("pivot", "block")
        .mapInArrow(region_links(percent), "a long, b long")
    )


def deal_to_pairs(members: DataFrame, block_shingles: int) -> DataFrame:
    """Deals each region (``pivot, doc_id, n_shingles, grouped``) so that any two
    documents of different groups meet in a block.

    The largest group and the others are cut into parts of half a block.  Every
    two parts get a block, but for two of the largest group: it is connected."""
    weights = members.groupBy("pivot", "grouped").agg(F.sum("n_shingles").alias("weight"), F.count(F.lit(1)).alias("size"))
    half = block_shingles / 2
    regions = (
        weights.groupBy("pivot")
        .agg(
            F.max_by("grouped", F.struct("weight", "grouped")).alias("main"),
            F.max("weight").alias("main_weight"),
            F.sum("weight").alias("weight"),
            F.sum("size").alias("members"),
            F.count(F.lit(1)).alias("groups"),
        )
        .where("groups > 1")
        .selectExpr(
            "pivot", "main", "members",
            f"bigint(ceil(main_weight / {half})) AS main_parts",
            f"bigint(ceil((weight - main_weight) / {half})) AS other_parts",
        )
    )
    in_main = "grouped = main"
    dealt = members.join(regions, "pivot").withColumn(
        "part", F.expr(f"pmod(xxhash64(doc_id), if({in_main}, main_parts, other_parts)) + if({in_main}, 0L, main_parts)")
    )
    first = f"if({in_main}, main_parts, 0L)"
    partners = f"filter(sequence({first}, main_parts + other_parts - 1), other -> other <> part)"
    block = f"transform({partners}, other -> least(part, other) * (main_parts + other_parts) + greatest(part, other))"
    return dealt.select("pivot", F.explode(F.expr(block)).alias("block"), "doc_id", "grouped", "members")


def find_links(documents: DataFrame, profiles: DataFrame, candidates: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """Links that connect what is connected, among ``candidates``
    (``shingle, doc_id, n_shingles``); returns ``node, component``.

    ``profiles`` (``doc_id, n_shingles, profile``) has every candidate.  There
    are two rounds at most, however many documents a region holds."""
    pivots = candidates.groupBy("shingle").agg(F.min("doc_id").alias("pivot"))
    regions = stored(candidates.join(pivots, "shingle").select("pivot", "doc_id", "n_shingles").distinct(), "region-members")
    blocks = stored(
        regions.groupBy("pivot")
        .agg(F.sum("n_shingles").alias("weight"), F.count(F.lit(1)).alias("members"))
        .where("members > 1")
        .selectExpr("pivot", "members", f"int(greatest(1, ceil(weight / {block_shingles}))) as blocks"),
        "region-blocks",
    )
    own_block = "if(doc_id = pivot, sequence(0L, blocks - 1L), array(pmod(xxhash64(doc_id), bigint(blocks))))"
    dealt = regions.join(blocks, "pivot").select(
        "pivot", F.explode(F.expr(own_block)).alias("block"), "doc_id", F.col("doc_id").alias("grouped"), "members"
    )
    links = stored(compare_blocks(documents, profiles, dealt, percent), "links")
    groups = connected_components(links)
    split = blocks.where("blocks > 1").select("pivot")
    if split.isEmpty():
        return groups
    members = (
        regions.join(split, "pivot").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("pivot", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("grouped"))
    )
    more = compare_blocks(documents, profiles, deal_to_pairs(stored(members, "split-regions"), block_shingles), percent)
    return connected_components(stored(links.unionByName(more), "links"))


def group_near_copies(
    documents: DataFrame, percent: int = SIMILARITY_PERCENT, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Documents link when their shingle sets have a Jaccard similarity of at
    least ``percent``; ``component_id`` is the smallest id reachable by links.
    Null, empty and white-space texts have no shingles and link with nothing.
    Repeated rows give repeated rows of the result.
    """
    levels = shingle_counts(documents)
    described = stored(rarest_shingles(documents, levels, percent), "shingle-prefixes")
    classes = described.where("high is not null").groupBy("high", "low").agg(F.min("doc_id").alias("first_id"))
    classes = stored(classes, "shingle-classes")
    copies = stored(
        described.join(classes, ["high", "low"]).where("doc_id > first_id").select("doc_id").distinct(), "exact-copies"
    )
    distinct = described.join(hinted(copies), "doc_id", "left_anti")
    candidates = stored(possible_partners(distinct, percent), "shared-shingles")
    groups = find_links(documents, described.select("doc_id", "n_shingles", "profile"), candidates, percent, block_shingles)
    return (
        described.select("doc_id", "n_shingles", "high", "low")
        .join(classes, ["high", "low"], "left")
        .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
    )


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents without near copies: the smallest id of each group stays.
    Rows without an id stay."""
    extra = group_near_copies(documents).where("component_id < doc_id").select("doc_id")
    return documents.join(extra, "doc_id", "left_anti").select(*[F.col(f"`{name}`") for name in documents.columns])


def near_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set size and group of near copies of every document."""
    return group_near_copies(read_documents(spark, data_dir).select("doc_id", "text"))
