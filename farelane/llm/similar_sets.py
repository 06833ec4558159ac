"""Near-duplicate documents: a Jaccard join of word shingle sets by signature trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.llm.components import connected_components
from farelane.llm.forest import Forest
from farelane.llm.words import mix, shingle_set, whitespace_words
from farelane.session import checkpoint_root, free_shuffles, new_workspace, remove_workspace
from farelane.sources.tables import read_table

# Sets compared in one task; larger clusters are dealt out as pairs of such chunks.
CHUNK = 1024
# Shingles of a chunk, where its sets are large.
CHUNK_SHINGLES = 2_000_000
# Parts in which keys are compared, one after the other.
KEY_PARTS = 4
# Children of a tree node.
FANOUT = 8
# 64-bit words of node bitmaps held at once while pairs of nodes are compared.
FRONTIER_WORDS = 1 << 21


def size_bands(percent: int) -> np.ndarray:
    """Least set size of each band; sets that can link lie in one band or in neighbouring ones."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(starts[-1] * 100 // percent + 1)
    return np.array(starts)


def segment_keys(shingles: np.ndarray, percent: int, bands: np.ndarray) -> np.ndarray:
    """Block keys of one set; two sets that link have at least one key in common.

    Sets a and b that link differ in at most D = (|a| + |b|)(100 - p)/(100 + p)
    shingles. Dealt into more than D segments by hash, at least one segment is
    then the same in both, so a key hashes a whole segment. A few segments more
    than D + 1 guarantee a common segment that isn't empty; only sets with
    very many empty segments add keys for those.
    """
    size = len(shingles)
    if not size:
        return np.empty(0, np.uint64)
    band = int(np.searchsorted(bands, size, "right")) - 1
    spread = mix(shingles)
    keys = []
    for upper in (band, band + 1):
        if not upper:
            continue
        # The largest set of the lower band and the largest that it can link to.
        low = int(bands[upper]) - 1
        high = min(int(bands[upper + 1]) - 1, low * 100 // percent)
        differ = (low + high) * (100 - percent) // (100 + percent)
        segments = 1 if not differ else differ + 3 + differ // 8
        place = ((spread >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
        sums = np.zeros(segments, np.uint64)
        np.add.at(sums, place, spread)
        filled = np.bincount(place, minlength=segments) > 0
        if segments - np.count_nonzero(filled) >= segments - differ:
            filled[:] = True
        at = np.flatnonzero(filled).astype(np.uint64)
        keys.append(mix(sums[filled] ^ mix(at * np.uint64(1024) + np.uint64(upper))))
    return np.unique(np.concatenate(keys))


def _signatures(shingle: int, percent: int):
    """Per text: set size, 128-bit fingerprint, keys met first here, and nodes met here before it.

    Keys that several texts of a batch share leave the batch once; the other
    texts name the one that carries the key. A passage or text copied any
    number of times thus sends few rows with the same key to the shuffle.
    """
    bands = size_bands(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            n = len(texts)
            sizes, prints = np.zeros(n, np.int64), np.zeros((n, 2), np.int64)
            keys = []
            seen = set()
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for i, text in enumerate(texts):
                found = shingle_set(whitespace_words(text or b""), shingle)
                sizes[i] = len(found)
                if not len(found):
                    prints[i] = ids[i], 0
                    keys.append(np.empty(0, np.uint64))
                    continue
                prints[i] = _fingerprint(found)
                known = (prints[i, 0].item(), prints[i, 1].item())
                keys.append(np.empty(0, np.uint64) if known in seen else segment_keys(found, percent, bands))
                seen.add(known)
            counts = np.fromiter(map(len, keys), np.int64, n)
            flat = np.concatenate(keys) if n else np.empty(0, np.uint64)
            owner = np.repeat(np.arange(n), counts)
            _, first, which = np.unique(flat, return_index=True, return_inverse=True)
            carrier = owner[first][which]
            carried = carrier == owner
            linked = np.unique(np.stack([owner[~carried], carrier[~carried]], axis=1), axis=0)
            nodes = np.ascontiguousarray(prints[:, 0])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes),
                    pa.array((np.searchsorted(bands, sizes, "right") - 1).astype(np.int32)),
                    pa.array(nodes),
                    pa.array(np.ascontiguousarray(prints[:, 1])),
                    _lists(flat[carried].view(np.int64), owner[carried], n),
                    _lists(nodes[linked[:, 1]], linked[:, 0], n),
                ],
                ["id", "size", "band", "node", "check", "keys", "near"],
            )

    return run


def _fingerprint(shingles: np.ndarray) -> np.ndarray:
    """Two 64-bit sums that tell sets apart."""
    return np.array([mix(shingles).sum(), mix(shingles ^ np.uint64(len(shingles))).sum()]).view(np.int64)


def _lists(values: np.ndarray, owner: np.ndarray, n: int) -> pa.ListArray:
    """``values`` as one list per row; ``owner`` is ascending."""
    ends = np.cumsum(np.bincount(owner, minlength=n))
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(values))


def _shingled(shingle: int):
    """Replace the text column by the sorted shingle hashes, where they match the row's fingerprint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, keep = [], []
            checks = batch.column("check").to_pylist()
            for i, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                found = shingle_set(whitespace_words(text or b""), shingle)
                if _fingerprint(found)[1] == checks[i]:
                    keep.append(i)
                    sets.append(found.view(np.int64))
            kept = batch.take(pa.array(keep, pa.int64()))
            lengths = np.fromiter(map(len, sets), np.int64, len(sets))
            column = _lists(
                np.concatenate(sets) if sets else np.empty(0, np.int64),
                np.repeat(np.arange(len(sets)), lengths),
                len(sets),
            )
            names = ["id", "copies", "cluster", "chunk", "chunks", "band", "below", "above"]
            yield pa.RecordBatch.from_arrays([*(kept.column(c) for c in names), column], [*names, "shingles"])

    return run


class SignatureTree:
    """Sets under nodes that hold the OR of their token bitmaps and their range of sizes."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        lead = np.fromiter((s[0] for s in sets), np.uint64, len(sets))
        self.order = np.lexsort((lead, sizes))  # neighbours under a node are alike
        words = 8
        while words < 512 and words * 8 < sizes.max():
            words *= 2
        bits = np.zeros((len(sets), words), np.uint64)
        for row, at in enumerate(self.order):
            bit = sets[at] & np.uint64(words * 64 - 1)
            np.bitwise_or.at(bits[row], (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
        sizes = sizes[self.order]
        # Tokens that share a bit with another of their set: an overlap can exceed the common bits by so many.
        hidden = sizes - np.bitwise_count(bits).sum(axis=1)
        self.levels = [(bits, sizes, sizes, hidden)]
        while len(bits) > FANOUT:
            starts = np.arange(0, len(bits), FANOUT)
            low, high, hidden = self.levels[-1][1:]
            bits = np.bitwise_or.reduceat(bits, starts, axis=0)
            self.levels.append(
                (bits, np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts), np.maximum.reduceat(hidden, starts))
            )

    def candidates(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of sets whose greatest possible overlap reaches the threshold, by dual traversal."""
        top = len(self.levels[-1][0])
        left, right = np.triu_indices(top)
        for depth in range(len(self.levels) - 1, -1, -1):
            if depth < len(self.levels) - 1:
                left, right = self._children(left, right, len(self.levels[depth][0]))
            if depth == 0:
                apart = left < right
                left, right = left[apart], right[apart]
            step = max(1, FRONTIER_WORDS // self.levels[depth][0].shape[1])
            keep = [self._possible(depth, left[i : i + step], right[i : i + step]) for i in range(0, len(left), step)]
            if keep:
                keep = np.concatenate(keep)
                left, right = left[keep], right[keep]
        return self.order[left], self.order[right]

    def _children(self, left: np.ndarray, right: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        step = np.arange(FANOUT)
        a = np.repeat(left[:, None] * FANOUT + step, FANOUT, axis=1).ravel()
        b = np.tile(right[:, None] * FANOUT + step, (1, FANOUT)).ravel()
        real = (a < size) & (b < size) & (a <= b)
        return a[real], b[real]

    def _possible(self, depth: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        bits, low, high, hidden = self.levels[depth]
        common = np.bitwise_count(bits[a] & bits[b]).sum(axis=1) + np.minimum(hidden[a], hidden[b])
        most = np.minimum(common, np.minimum(high[a], high[b]))
        # The overlap of two sets that link is at least p / (100 + p) of their summed sizes.
        fits = (high[a] * 100 >= low[b] * self.percent) & (high[b] * 100 >= low[a] * self.percent)
        return fits & (most * (100 + self.percent) >= self.percent * (low[a] + low[b]))


def linked_pairs(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of ``sets`` (sorted, distinct, not empty) with a Jaccard similarity of ``percent`` or more."""
    if len(sets) < 2:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    if len(sets) <= FANOUT:  # a single node
        left, right = np.triu_indices(len(sets), 1)
    else:
        left, right = SignatureTree(sets, percent).candidates()
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    codes = np.split(codes, ends[:-1])
    marked = np.zeros(int(max(c.max() for c in codes)) + 1, bool)
    order = np.argsort(left, kind="stable")
    left, right = left[order], right[order]
    keep = np.zeros(len(left), bool)
    rows, starts = np.unique(left, return_index=True)
    for row, start, end in zip(rows, starts, [*starts[1:], len(left)]):
        others = right[start:end]
        marked[codes[row]] = True
        lengths = sizes[others]
        shared = np.add.reduceat(
            marked[np.concatenate([codes[o] for o in others])].astype(np.int64), np.cumsum(lengths) - lengths
        )
        marked[codes[row]] = False
        keep[start:end] = 100 * shared >= percent * (sizes[row] + lengths - shared)
    return left[keep], right[keep]


def _join_units(percent: int):
    """Join the sets of each unit; rows arrive sorted by unit. Returns groups and link counts, not pairs."""

    def joined(unit: tuple, ids: list, copies: list, side: list, sets: list) -> tuple[np.ndarray, ...]:
        ids, copies, side = np.array(ids), np.array(copies), np.array(side)
        a, b = linked_pairs(sets, percent)
        if unit[1] != unit[2]:  # two chunks: pairs within either of them belong to other units
            across = side[a] != side[b]
            a, b = a[across], b[across]
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        order = np.argsort(ids, kind="stable")
        rank = np.empty(len(ids), np.int64)
        rank[order] = np.arange(len(ids))
        forest = Forest(len(ids))
        forest.link(rank[a], rank[b])
        return ids, ids[order][forest.groups()[rank]], links.astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, rows = None, ([], [], [], [])
        out: list[tuple[np.ndarray, ...]] = []

        def batch_of(found):
            columns = [np.concatenate(c) if c else np.empty(0, np.int64) for c in zip(*found)]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "low", "links"])

        for batch in batches:
            units = list(zip(*(batch.column(c).to_pylist() for c in ("cluster", "part", "other"))))
            ids, copies, side = (batch.column(c).to_pylist() for c in ("id", "copies", "side"))
            shingles = batch.column("shingles")
            values = shingles.values.to_numpy().view(np.uint64)
            ends = shingles.offsets.to_numpy()
            for i, now in enumerate(units):
                if now != unit:
                    if unit is not None:
                        out.append(joined(unit, *rows))
                    unit, rows = now, ([], [], [], [])
                if rows[0] and rows[0][-1] == ids[i]:
                    continue  # a repeated row
                for column, value in zip(rows, (ids[i], copies[i], side[i], values[ends[i] : ends[i + 1]].copy())):
                    column.append(value)
            if out:
                yield batch_of(out)
                out = []
        if unit is not None:
            yield batch_of([joined(unit, *rows)])

    return run


def similar_documents(
    documents: DataFrame,
    shingle: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents whose word shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per row of ``documents``: the id, ``n_shingles`` (set
    size), ``component_id`` (smallest id reachable by links, itself included)
    and ``n_links`` (other documents linked directly).

    Words are separated by ASCII white space and compared with A-Z in lower
    case. A text with fewer words than a shingle is one shingle; a NULL, empty
    or blank text has none and links with nothing. Equal sets link. Repeated
    ids count as one document. Rows without an id come back with a NULL
    component and no links. Other columns are ignored; an empty table gives an
    empty result.

    1. Every set gives keys of which two sets that link share at least one.
       Sets connected through keys form clusters, small but for large groups
       of copies; no link leaves a cluster.
    2. Each cluster is joined by a signature tree. A cluster of more than
       ``CHUNK`` sets is dealt into chunks by size band, joined in pairs in
       tasks of their own; bands too far apart to link never meet.
    3. Tasks return each set's group and number of links, never pairs; groups
       that meet in several tasks are connected at the end.
    """
    checkpoint_root(documents.sparkSession)
    source = documents.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")
    )
    keyed = source.where("id IS NOT NULL")
    signed, clusters = _clusters(keyed, shingle, percent)

    sets = (
        signed.groupBy("node", "check")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("size").alias("size"), F.first("band").alias("band"))
        .checkpoint()
    )
    members = sets.join(clusters, "node")
    units = _units(members, keyed, shingle)
    joined = (
        units.mapInArrow(_join_units(percent), "id long, low long, links long")
        .checkpoint()
    )
    components = connected_components(joined.select(F.col("id").alias("a"), F.col("low").alias("b")))
    links = joined.groupBy("id").agg(F.sum("links").alias("links"))
    labels = (
        sets.select("node", "check", F.col("first_id").alias("id"), "copies")
        .join(links, "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "node",
            "check",
            F.coalesce("component", "id").alias("component_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    found = signed.select("id", "size", "node", "check").join(labels, ["node", "check"])
    nameless = source.where("id IS NULL").select(
        "id", F.lit(None).cast("long").alias("n_shingles"), F.lit(None).cast("long").alias("component_id"), F.lit(0).cast("long").alias("n_links")
    )
    return (
        found.select("id", F.col("size").alias("n_shingles"), "component_id", "n_links")
        .unionByName(nameless)
        .withColumnRenamed("id", id_column)
    )


def _clusters(keyed: DataFrame, shingle: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """What is known of each set, and the cluster of each set that shares a key with another.

    The keys take more room than the sets. They are compared in ``KEY_PARTS``
    parts, so that only one part is in a shuffle at a time, and are removed as
    soon as the clusters are known.
    """
    spark = keyed.sparkSession
    free_shuffles(spark)
    folder = new_workspace(spark, "signatures")
    schema = "id long, size long, band int, node long, check long, keys array<long>, near array<long>"
    # Hashes gain nothing from a dictionary, and small row groups keep few of them in memory.
    plain = {"parquet.block.size": 16 << 20, "parquet.enable.dictionary": "false"}
    keyed.mapInArrow(_signatures(shingle, percent), schema).write.options(**plain).parquet(folder)
    found = spark.read.schema(schema).parquet(folder)
    signed = found.drop("keys", "near").checkpoint()
    carried = found.select("node", F.explode("keys").alias("key"))
    lowest = F.min("node").over(Window.partitionBy("key"))
    edges = found.select(F.col("node").alias("a"), F.explode("near").alias("b"))
    for part in range(KEY_PARTS):
        some = carried.where(F.pmod("key", F.lit(KEY_PARTS)) == part)
        edges = edges.unionByName(some.select(F.col("node").alias("a"), lowest.alias("b")).where("a <> b").checkpoint())
        free_shuffles(spark)
    clusters = connected_components(edges).withColumnRenamed("component", "cluster")
    del found, carried, some, edges
    remove_workspace(spark, folder)
    free_shuffles(spark)
    return signed, clusters


def _units(members: DataFrame, keyed: DataFrame, shingle: int) -> DataFrame:
    """Deal clusters out to units of at most two chunks, sorted by unit.

    A cluster of up to ``CHUNK`` sets is one unit. In a larger one, every pair
    of chunks of the same or of neighbouring size bands is a unit.
    """
    need = F.greatest(F.count("*") / CHUNK, F.sum("size") / CHUNK_SHINGLES)
    by_band = members.groupBy("cluster", "band").agg(need.alias("need"))
    total = by_band.groupBy("cluster").agg(
        F.sum("need").alias("total"), F.map_from_entries(F.collect_list(F.struct("band", "need"))).alias("needs")
    )
    chunks = lambda at: F.coalesce(F.ceil(F.col("needs")[at]), F.lit(0)).cast("int")
    small = F.col("total") <= 1
    placed = members.join(total, "cluster").select(
        F.col("first_id").alias("id"),
        "check",
        "copies",
        "cluster",
        F.when(small, F.lit(0)).otherwise(F.col("band")).alias("band"),
        F.when(small, F.lit(1)).otherwise(chunks(F.col("band"))).alias("chunks"),
        F.when(small, F.lit(0)).otherwise(chunks(F.col("band") - 1)).alias("below"),
        F.when(small, F.lit(0)).otherwise(chunks(F.col("band") + 1)).alias("above"),
    ).withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int"))
    sets = placed.join(keyed, "id").mapInArrow(
        _shingled(shingle),
        "id long, copies long, cluster long, chunk int, chunks int, band int, below int, above int, shingles array<long>",
    )
    name = lambda band, chunk: F.struct(band.alias("band"), chunk.alias("chunk"))
    own = name(F.col("band"), F.col("chunk"))
    range_of = lambda n: F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    pair = lambda part, other, side: F.struct(part.alias("part"), other.alias("other"), F.lit(side).alias("side"))
    same_band = F.transform(
        range_of(F.col("chunks")),
        lambda c: F.when(c < F.col("chunk"), pair(name(F.col("band"), c), own, 1)).otherwise(
            pair(own, name(F.col("band"), c), 0)
        ),
    )
    up = F.transform(range_of(F.col("above")), lambda c: pair(own, name(F.col("band") + 1, c), 0))
    down = F.transform(range_of(F.col("below")), lambda c: pair(name(F.col("band") - 1, c), own, 1))
    dealt = sets.withColumn("unit", F.explode(F.concat(same_band, up, down))).select(
        "id", "copies", "cluster", "shingles", F.to_json("unit.part").alias("part"), F.to_json("unit.other").alias("other"), "unit.side"
    )
    return dealt.repartition("cluster", "part", "other").sortWithinPartitions("cluster", "part", "other", "id")


def near_duplicates_at_90(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by a similarity of 0.9 or more of their 3-word shingle sets."""
    return similar_documents(read_table(spark, tables_dir, "documents"), shingle=3, percent=90)
