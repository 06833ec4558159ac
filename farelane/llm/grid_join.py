"""Near-duplicate embeddings: an epsilon grid order join on leading principal dimensions."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.components import connected_components
from farelane.llm.forest import Forest
from farelane.operators.ids import assign_ordered_ids
from farelane.session import checkpoint_root
from farelane.sources.tables import read_table

# Numbers in the vectors of a block of the grid order, and vectors of an interval that is compared in full.
BLOCK_VALUES = 1 << 20
LEAF = 512
# Principal dimensions that order the grid; blocks are bounded in all dimensions.
GRID_DIMENSIONS = 4
# Room for rounding when distances are only used to skip.
SLACK = 1e-6


def _unit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scale vectors to length 1 in double precision; those without a direction drop out."""
    for batch in batches:
        ids, vectors = [], []
        for vec_id, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            vector = np.array([math.nan if v is None else v for v in values or []], np.float64)
            top = np.abs(vector).max(initial=0)
            if top > 0 and np.isfinite(top):
                vector = vector / top  # very large and very small lengths don't overflow
                ids.append(vec_id)
                vectors.append((vector / np.sqrt(vector @ vector)).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(vectors, pa.binary())], ["id", "unit"])


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task and width of vector: the sum of outer products."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        by_width: dict[int, list] = {}
        for unit in batch.column(0).to_pylist():
            by_width.setdefault(len(unit) // 8, []).append(unit)
        for width, units in by_width.items():
            rows = np.frombuffer(b"".join(units)).reshape(-1, width)
            sums[width] = sums.get(width, 0) + rows.T @ rows
    yield pa.RecordBatch.from_arrays(
        [pa.array(sums, pa.int32()), pa.array([m.tobytes() for m in sums.values()], pa.binary())], ["width", "moment"]
    )


def principal_axes(units: DataFrame) -> dict[int, np.ndarray]:
    """Axes of each width of vector, widest spread first, from all rows; a few KB per task reach the driver."""
    moments: dict[int, np.ndarray] = {}
    for width, moment in units.select("unit").mapInArrow(_moments, "width int, moment binary").toLocalIterator():
        moments[width] = moments.get(width, 0) + np.frombuffer(moment).reshape(width, width)
    return {width: np.linalg.eigh(m)[1][:, ::-1] for width, m in moments.items()}


def _rotated(axes: dict[int, np.ndarray], reach: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, rows = [], []
            for unit in batch.column("unit").to_pylist():
                vector = np.frombuffer(unit) @ axes[len(unit) // 8]
                rows.append(vector.tobytes())
                cells.append(np.floor(vector[:GRID_DIMENSIONS] / reach).astype(int).tolist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("copies"), pa.array([len(r) // 8 for r in rows], pa.int32()), pa.array(cells, pa.list_(pa.int32())), pa.array(rows, pa.binary())],
                ["id", "copies", "width", "cell", "vector"],
            )

    return run


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the vectors of each block together, with their bounds; rows arrive in grid order."""

    def block(name, ids, copies, vectors):
        rows = np.frombuffer(b"".join(vectors)).reshape(len(ids), -1)
        columns = [[name], [rows.shape[1]], [rows.min(axis=0).tolist()], [rows.max(axis=0).tolist()]]
        columns += [[np.array(ids, np.int64).tobytes()], [np.array(copies, np.int64).tobytes()], [rows.tobytes()]]
        types = [pa.int64(), pa.int32(), pa.list_(pa.float64()), pa.list_(pa.float64()), pa.binary(), pa.binary(), pa.binary()]
        names = ["block", "width", "low", "high", "ids", "copies", "vectors"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    own, name, held = None, 0, ([], [], [])
    for batch in batches:
        for number, place, *row in zip(*(batch.column(c).to_pylist() for c in ("block", "place", "id", "copies", "vector"))):
            if own != (number, len(row[2])):  # a block holds vectors of one width
                if held[0]:
                    yield block(name, *held)
                own, name, held = (number, len(row[2])), place, ([], [], [])
            for column, value in zip(held, row):
                column.append(value)
    if held[0]:
        yield block(name, *held)


def near(a: np.ndarray, b: np.ndarray, same: bool, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked pairs between two runs of the grid order, by halving intervals that may hold any.

    Two intervals are skipped when their bounding boxes are further apart
    than vectors with that cosine can be.
    """
    reach = 2 - 2 * cosine + SLACK
    bounds: dict[tuple, tuple[np.ndarray, np.ndarray]] = {}

    def box(rows: np.ndarray, side: int, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        if (side, start, end) not in bounds:
            bounds[side, start, end] = rows[start:end].min(axis=0), rows[start:end].max(axis=0)
        return bounds[side, start, end]

    stack = [(0, len(a), 0, len(b))]
    while stack:
        a0, a1, b0, b1 = stack.pop()
        if a0 >= a1 or b0 >= b1 or same and b1 <= a0:
            continue
        (low_a, high_a), (low_b, high_b) = box(a, 0, a0, a1), box(b, 1, b0, b1)
        gap = np.maximum(0, np.maximum(low_a - high_b, low_b - high_a))
        if gap @ gap > reach:
            continue
        if max(a1 - a0, b1 - b0) > LEAF:
            mid_a = (a0 + a1) // 2 if a1 - a0 > LEAF else a1
            mid_b = (b0 + b1) // 2 if b1 - b0 > LEAF else b1
            stack += [(a0, mid_a, b0, mid_b), (a0, mid_a, mid_b, b1), (mid_a, a1, b0, mid_b), (mid_a, a1, mid_b, b1)]
            continue
        i, j = np.nonzero(a[a0:a1] @ b[b0:b1].T >= cosine)
        i, j = i + a0, j + b0
        yield (i[i < j], j[i < j]) if same else (i, j)


def _join_blocks(cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                width = batch.column("width")[row].as_py()
                read = lambda name, kind: np.frombuffer(batch.column(name)[row].as_py(), kind)
                same = batch.column("block")[row] == batch.column("other")[row]
                a, b = (read(c, np.float64).reshape(-1, width) for c in ("vectors", "other_vectors"))
                ids = np.concatenate([read("ids", np.int64), *([] if same else [read("other_ids", np.int64)])])
                copies = np.concatenate([read("copies", np.int64), *([] if same else [read("other_copies", np.int64)])])
                order = np.argsort(ids, kind="stable")
                rank = np.empty(len(ids), np.int64)
                rank[order] = np.arange(len(ids))
                forest, links = Forest(len(ids)), np.zeros(len(ids), np.int64)
                for i, j in near(a, b, same, cosine):
                    j = j if same else j + len(a)
                    links += np.bincount(i, copies[j], len(ids)).astype(np.int64)
                    links += np.bincount(j, copies[i], len(ids)).astype(np.int64)
                    forest.link(rank[i], rank[j])
                found = links > 0
                low = ids[order][forest.groups()[rank]]
                yield pa.RecordBatch.from_arrays([pa.array(c[found]) for c in (ids, low, links)], ["id", "low", "links"])

    return run


def similar_vectors(
    embeddings: DataFrame, cosine: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Group vectors linked by a cosine similarity of ``cosine`` or more, in double precision.

    Returns per row: the id, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable by links, itself included) and
    ``kept`` (whether that is the row itself). A vector that is NULL, empty or
    zero or has a NULL or non-finite component links with nothing, and neither
    do vectors of different widths. Equal vectors link. Rows without an id
    have a NULL component and aren't kept. Other columns are ignored.

    Distinct vectors are sorted by grid cells as wide as linked vectors can be
    apart, along the leading principal dimensions of all rows, and cut into
    blocks. Pairs of blocks whose bounds are close enough are joined in tasks
    of their own, which return groups and numbers of links, never pairs.
    """
    checkpoint_root(embeddings.sparkSession)
    reach = math.sqrt(2 - 2 * cosine + SLACK)
    source = embeddings.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    units = source.where("id IS NOT NULL").mapInArrow(_unit_rows, "id long, unit binary").checkpoint()
    axes = principal_axes(units)
    distinct = units.groupBy("unit").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    rotated = distinct.mapInArrow(
        _rotated(axes, reach), "id long, copies long, width int, cell array<int>, vector binary"
    ).checkpoint()
    block_schema = "block long, width int, low array<double>, high array<double>, ids binary, copies binary, vectors binary"
    # Blocks are cut by place in the whole order, so that their number follows from the vectors alone.
    size = max(LEAF, BLOCK_VALUES // max(axes, default=1))
    placed = assign_ordered_ids(rotated, ["width", "cell", "id"], "place").withColumn("block", F.floor(F.col("place") / size))
    ordered = placed.repartition("block").sortWithinPartitions("block", "place")
    grid = ordered.select("block", "place", "id", "copies", "vector").mapInArrow(_blocks, block_schema).checkpoint()

    # Blocks meet by the grid cells of the first dimension that they span, once per pair.
    cell = lambda bound: F.floor(F.col(bound)[0] / reach)
    spans = grid.select("block", "width", "low", "high", F.explode(F.sequence(cell("low"), cell("high"))).alias("cell"))
    other = spans.select(
        "width",
        F.col("block").alias("other"),
        F.col("low").alias("other_low"),
        F.col("high").alias("other_high"),
        F.explode(F.array(F.col("cell") - 1, F.col("cell"), F.col("cell") + 1)).alias("cell"),
    )
    apart = F.expr(
        "aggregate(zip_with(zip_with(low, other_high, (a, b) -> a - b), zip_with(other_low, high, (a, b) -> a - b),"
        " (a, b) -> greatest(a, b, 0D)), 0D, (s, d) -> s + d * d)"
    )
    pairs = (
        spans.join(other, ["width", "cell"])
        .where((F.col("block") <= F.col("other")) & (apart <= reach * reach))
        .select("block", "other")
        .distinct()
    )
    left = grid.select("block", "width", "ids", "copies", "vectors")
    right = grid.select(
        F.col("block").alias("other"), F.col("ids").alias("other_ids"), F.col("copies").alias("other_copies"), F.col("vectors").alias("other_vectors")
    )
    joined = (
        pairs.join(left, "block").join(right, "other").mapInArrow(_join_blocks(cosine), "id long, low long, links long").checkpoint()
    )
    components = connected_components(joined.select(F.col("id").alias("a"), F.col("low").alias("b")))
    labels = (
        distinct.select("unit", "id", "copies")
        .join(joined.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "unit",
            F.coalesce("component", "id").alias("component_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    found = units.join(labels, "unit").select("id", "component_id", "n_links").distinct()
    return (
        source.select("id")
        .join(found, "id", "left")
        .select(
            F.col("id").alias(id_column),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
            F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(False)).alias("kept"),
        )
    )


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings grouped by a cosine similarity of 0.95 or more."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"))
