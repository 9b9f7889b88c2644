"""Near-duplicate vectors by an epsilon grid order join.

Vectors of length one are projected on their leading principal directions and
sorted by the cells of a grid there, whose width is the distance that the wanted
cosine allows. The sorted sequence is cut into blocks with known bounds. Pairs of
intervals of the sequence are split again and again, first into smaller
intervals of blocks, then into halves of blocks; pairs further apart than a
cell's width can't hold a link and are skipped. Only what is left is compared.

Equal vectors are compared once. A pair of blocks yields each vector's number of
links and enough links to keep together what they connect, never all its links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from connwatch.llm.components import connected_components
from connwatch.llm.tables import staged
from connwatch.llm.vectors import matrices, usable

AXES = 4
BLOCK, LEAF = 1024, 256
BRANCHES = 16
FIT_VECTORS = 10_000


def principal_axes(sample: pa.Array) -> dict[int, np.ndarray]:
    """For each vector length, the directions in which the sample varies most."""
    axes = {}
    for _, matrix in matrices(sample):
        unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        axes[matrix.shape[1]] = np.linalg.svd(unit - unit.mean(0), full_matrices=False)[2][:AXES].T
    return axes


def _along(unit: np.ndarray, axes: dict[int, np.ndarray]) -> np.ndarray:
    """The projections of unit vectors; lengths that the sample lacked go by their first components."""
    found = unit @ axes.get(unit.shape[1], np.eye(unit.shape[1])[:, :AXES])
    return np.pad(found, ((0, 0), (0, AXES - found.shape[1])))


def _placed(axes: dict[int, np.ndarray], width: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row with its cell on every axis."""
    for batch in batches:
        cells = np.zeros((len(batch), AXES), np.int32)
        for rows, matrix in matrices(batch.column(2)):
            unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
            cells[rows] = np.floor(_along(unit, axes) / width)
        yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, cells.T)], [*batch.schema.names, *(f"c{i}" for i in range(AXES))])


_BLOCKS = "label string, length int, block long, ids binary, copies binary, units binary, low array<double>, high array<double>"


def _blocks(axes: dict[int, np.ndarray], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of up to ``BLOCK`` rows of equal label and length, with the bounds of their projections."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        labels, lengths = batch.column(0).dictionary_encode(), batch.column(2).value_lengths().to_numpy()
        codes = labels.indices.to_numpy()
        edges = np.flatnonzero(np.diff(codes, prepend=-1) | np.diff(lengths, prepend=-1))
        for low, high in zip(edges, np.append(edges[1:], len(batch))):
            for start in range(low, high, BLOCK):
                part = batch.slice(start, min(BLOCK, high - start))
                _, matrix = next(matrices(part.column(2)))
                unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
                along = _along(unit, axes)
                yield pa.RecordBatch.from_arrays([
                    part.column(0).slice(0, 1), pa.array([matrix.shape[1]], pa.int32()), pa.array([number], pa.int64()),
                    *(pa.array([x.tobytes()], pa.binary()) for x in (part.column(1).to_numpy(), part.column(3).to_numpy(), unit)),
                    pa.array([along.min(0)]), pa.array([along.max(0)])], [x.split()[0] for x in _BLOCKS.split(", ")])
                number += 1


def _apart(one: str, two: str) -> Column:
    """The squared distance between the bounds of two intervals."""
    gap = F.zip_with(f"{one}.low", f"{two}.high", lambda a, b: a - b), F.zip_with(f"{two}.low", f"{one}.high", lambda a, b: a - b)
    return F.aggregate(F.zip_with(*gap, lambda a, b: F.greatest(a, b, F.lit(0.0))), F.lit(0.0), lambda n, x: n + x * x)


def close_blocks(blocks: DataFrame, width: float) -> DataFrame:
    """Pairs ``a`` <= ``b`` of blocks near enough to hold a link, found level by level from the whole sequence down."""
    key = ["label", "length"]
    level = blocks.select(*key, F.struct("low", "high", F.col("block").alias("first")).alias("box"), F.row_number().over(
        Window.partitionBy(*key).orderBy("block")).alias("place")).withColumn("place", F.col("place") - 1)
    levels = [staged(level, "intervals")]
    most = levels[0].agg(F.max("place")).first()[0] or 0
    while len(levels) < 2 or most:
        most //= BRANCHES
        ends = [F.array(*(fold(F.col("box")[side][i]) for i in range(AXES))) for side, fold in (("low", F.min), ("high", F.max))]
        upper = levels[-1].groupBy(*key, F.floor(F.col("place") / BRANCHES).alias("place")).agg(
            F.struct(ends[0].alias("low"), ends[1].alias("high"), F.min("box.first").alias("first")).alias("box"))
        levels.append(staged(upper.select(*key, "box", "place"), "intervals"))
    pairs = levels.pop().select(*key, F.col("place").alias("one"), F.col("place").alias("two"))
    near = F.lit(width * width * (1 + 1e-9))
    while levels:
        level = levels.pop().withColumn("above", F.floor(F.col("place") / BRANCHES))
        one, two = (level.select(*key, F.col("above").alias(up), F.col("place").alias(f"{up}_next"), F.col("box").alias(f"{up}_box"))
                    for up in ("one", "two"))
        pairs = pairs.join(one, [*key, "one"]).join(two, [*key, "two"]).where(
            (F.col("one_next") <= F.col("two_next")) & (_apart("one_box", "two_box") <= near))
        last = pairs.select(F.col("one_box.first").alias("a"), F.col("two_box.first").alias("b"))
        pairs = pairs.select(*key, F.col("one_next").alias("one"), F.col("two_next").alias("two"))
    return last


def _join(a: np.ndarray, b: np.ndarray, along_a: np.ndarray, along_b: np.ndarray, width: float, cosine: float,
          same: bool, found: np.ndarray) -> None:
    """Mark the links of two intervals in ``found``, splitting them while they are long and not provably distant."""
    gap = np.maximum(np.maximum(along_a.min(0) - along_b.max(0), along_b.min(0) - along_a.max(0)), 0)
    if gap @ gap > width * width * (1 + 1e-9):
        return
    if max(len(a), len(b)) <= LEAF:
        found[:] = a @ b.T >= cosine
        return
    i, j = (len(a) + 1) // 2, (len(b) + 1) // 2
    for x in (slice(0, i), slice(i, None)):
        for y in (slice(0, j), slice(j, None)):
            if len(a[x]) and len(b[y]) and not (same and x.start > y.start):
                _join(a[x], b[y], along_a[x], along_b[y], width, cosine, same and x == y, found[x, y])


def _links(axes: dict[int, np.ndarray], width: float, cosine: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, leader, n): how many vectors each vector links with in a pair of blocks, and one that all connected share."""
    for batch in batches:
        for row in zip(*batch.columns):
            length, same = row[0].as_py(), row[1].as_py()
            ids_a, copies_a, a, ids_b, copies_b, b = (x.as_buffer() for x in row[2:])
            ids_a, copies_a, ids_b, copies_b = (np.frombuffer(x, np.int64) for x in (ids_a, copies_a, ids_b, copies_b))
            a, b = (np.frombuffer(x).reshape(-1, length) for x in (a, b))
            found = np.zeros((len(a), len(b)), bool)
            _join(a, b, _along(a, axes), _along(b, axes), width, cosine, same, found)
            if same:
                found = np.triu(found, 1)
                found |= found.T
            i, j = np.flatnonzero(found.any(1)), np.flatnonzero(found.any(0))
            if not len(i):
                continue
            found = found[np.ix_(i, j)]
            counts = found @ copies_b[j], copies_a[i] @ found
            if same:
                np.fill_diagonal(found, True)  # a vector also passes on what it hears
            leader, before = ids_a[i], None
            while before is None or (leader != before).any():
                before = leader
                across = np.where(found, leader[:, None], np.iinfo(np.int64).max).min(0)
                leader = np.minimum(leader, np.where(found, across, np.iinfo(np.int64).max).min(1))
            parts = [(ids_a[i], leader, counts[0])]
            if not same:
                parts.append((ids_b[j], across, counts[1]))
            for part in parts:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, part)), ["id", "leader", "n"])


def linked_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """For each row of ``vectors`` (``vec_id``, ``embedding``, ``label``): vec_id, n_links, component_id, kept.

    Vectors of one label are linked if their cosine is ``cosine`` or more.
    n_links counts the other rows linked directly, component_id is the smallest
    vec_id reachable, and kept tells whether that is the row's own. Rows link with
    nothing if label or vec_id is null, or if the vector is null, empty or zero or
    has null or non-finite components. Vectors of different lengths don't link.
    The grid's axes are fitted on ``FIT_VECTORS`` vectors picked by a hash; they
    decide how much is skipped, not what is found.
    """
    width = float(np.sqrt(2 - 2 * cosine)) + 1e-9
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                          F.col("embedding").cast("array<double>").alias("embedding"))
    fit = usable("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    texts = staged(rows.where(fit).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    sample = texts.orderBy(F.xxhash64("id")).limit(FIT_VECTORS).select("embedding").toArrow()["embedding"].combine_chunks()
    axes = principal_axes(sample)

    cells = [f"c{i}" for i in range(AXES)]
    placed = texts.select("label", "id", "embedding", "copies").mapInArrow(
        partial(_placed, axes, width), "label string, id long, embedding array<double>, copies long, " + ", ".join(f"{c} int" for c in cells))
    order = ["label", F.size("embedding"), *cells, "id"]
    blocks = staged(placed.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "label", "id", "embedding", "copies").mapInArrow(partial(_blocks, axes), _BLOCKS), "blocks")
    one, two = (blocks.select(F.col("block").alias(end), *(F.col(x).alias(f"{x}_{end}") for x in ("ids", "copies", "units")),
                              *(["length"] if end == "a" else [])) for end in "ab")
    near = staged(close_blocks(blocks, width), "pairs")
    work = near.join(one, "a").join(two, "b").select(
        "length", F.col("a") == F.col("b"), "ids_a", "copies_a", "units_a", "ids_b", "copies_b", "units_b")
    found = staged(work.mapInArrow(partial(_links, axes, width, cosine), "id long, leader long, n long"), "links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("leader").alias("b")))
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    known = texts.join(counts, "id", "left").join(groups, "id", "left").select(
        F.col("label").alias("_label"), F.col("embedding").alias("_embedding"), F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    same = (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding")) & fit
    component = F.coalesce("component_id", "vec_id")
    return rows.join(known, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
