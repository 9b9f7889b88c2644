"""k-means with very many centres, as undersampling a large class needs.

Where there are about as many centres as rows, comparing each row with each centre
takes the square of the input. Here the centres are dealt over cells of
neighbours, cut at medians like a k-d tree, and a row only visits the cells whose
bounding box is no farther away than its present centre. No nearer centre can lie in
another cell, so the assignments are those of a full comparison. A row that is its
centre's only one can't move and rests. Neither rows nor centres are ever held as a whole
in one place: a task has a few cells at a time, the driver has the boxes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from connwatch.session import new_work_dir

# Centres that stop moving by more than this have settled.
TOLERANCE = 1e-4
# Cells are cut, and their boxes measured, along the slots that vary most.
BOX_SLOTS = 12
# Rows that a cell and a task should hold at most, and the centres from which each cell is cut.
CELL_ROWS, TASK_ROWS, CELL_SAMPLE = 5_000, 20_000, 16

# A point with its centre and the squared distance to it; or, without ``point``, a centre and how far it moved.
# ``x`` has the slots that aren't 0, ``along`` the values by which cells are cut.
_ROW = ["cell", "centre", "point", "x", "along", "weight", "near"]
_SCHEMA = "cell int, centre bigint, point bigint, x binary, along array<double>, weight double, near double"
_SLOT = np.dtype([("slot", "<i4"), ("value", "<f8")])


def _whole(rows: pa.Table | pa.RecordBatch, name: str) -> pa.Array:
    column = rows.column(name)
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def _matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _lists(x: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], x.ravel())


def _packed(x: np.ndarray) -> pa.Array:
    rows, slots = np.nonzero(x)
    flat = np.empty(len(rows), _SLOT)
    flat["slot"], flat["value"] = slots, x[rows, slots]
    ends = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(x)))]) * _SLOT.itemsize
    return pa.Array.from_buffers(pa.binary(), len(x), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(flat.tobytes())])


def _unpacked(packed: pa.Array, width: int) -> np.ndarray:
    x = np.zeros((len(packed), width))
    if len(packed):
        ends = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset:packed.offset + len(packed) + 1]
        flat = np.frombuffer(packed.buffers()[2], _SLOT, (ends[-1] - ends[0]) // _SLOT.itemsize, ends[0]) if ends[-1] > ends[0] else np.empty(0, _SLOT)
        x[np.repeat(np.arange(len(x)), np.diff(ends) // _SLOT.itemsize), flat["slot"]] = flat["value"]
    return x


def _parted(rows: pa.Table) -> tuple[pa.Table, pa.Table]:
    """The centres and the points among ``rows``."""
    is_centre = pc.is_null(rows["point"])
    return rows.filter(is_centre), rows.filter(pc.invert(is_centre))


def _cuts(sample: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """The slot and value at which each node of a binary tree parts the sample into halves, level by level."""
    slots, values, parts = np.zeros(2**levels - 1, int), np.zeros(2**levels - 1), [sample]
    for node in range(len(slots)):
        part = parts[node]
        if len(part):
            low, high = np.quantile(part, [0.1, 0.9], axis=0)
            slots[node] = ((high - low) if (high > low).any() else np.ptp(part, axis=0)).argmax()
            along = part[:, slots[node]]
            value = np.median(along)
            values[node] = along[along < value].max() if value == along.max() > along.min() else value
        right = part[:, slots[node]] > values[node]
        parts += [part[~right], part[right]]
    return slots, values


def _with_cells(points: DataFrame, along: list[int], slots: np.ndarray, values: np.ndarray) -> DataFrame:
    """The points as rows of ``_ROW`` have them, with the cell in which each lies."""
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x, node = _matrix(batch.column("x")), np.zeros(len(batch), int)
                near = x[:, along]
                while node[0] < len(slots):
                    node = 2 * node + 1 + (near[np.arange(len(x)), slots[node]] > values[node])
                yield pa.RecordBatch.from_arrays(
                    [pa.array((node - len(slots)).astype(np.int32)), batch.column("point"), batch.column("lot"), _packed(x), _lists(near), batch.column("weight")],
                    ["cell", "point", "lot", "x", "along", "weight"])

    return points.mapInArrow(route, "cell int, point bigint, lot bigint, x binary, along array<double>, weight double")


def _visits(points: DataFrame, cells: np.ndarray, low: np.ndarray, high: np.ndarray) -> DataFrame:
    """Each point once for every cell (``visit``) that may hold a centre nearer than its own."""
    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                x, away = _matrix(part.column("along")), np.zeros((len(part), len(cells)))
                for s in range(x.shape[1]):
                    away += np.maximum(np.maximum(low[:, s] - x[:, s, None], x[:, s, None] - high[:, s]), 0) ** 2
                # A little more than the distance, as both are rounded.
                within = away <= part.column("near").to_numpy(zero_copy_only=False)[:, None] * (1 + 1e-9)
                within |= part.column("cell").to_numpy(zero_copy_only=False)[:, None] == cells
                row, cell = np.nonzero(within)
                yield part.take(pa.array(row)).append_column("visit", pa.array(cells[cell].astype(np.int32)))

    return points.select(_ROW).mapInArrow(reach, f"{_SCHEMA}, visit int")


def _nearest(rows: pa.Table, width: int) -> pa.Table:
    """The points that visit a cell with its nearest centre, if that is nearer than theirs; those at home there in any case."""
    centres, points = _parted(rows)
    cell, near = points["cell"].to_numpy().copy(), points["near"].to_numpy().copy()
    centre = pc.fill_null(points["centre"], -1).to_numpy().copy()
    visit, nearer = rows["visit"][0].as_py(), np.zeros(len(points), bool)
    if len(centres) and len(points):
        c, x, ids = _unpacked(_whole(centres, "x"), width), _unpacked(_whole(points, "x"), width), centres["centre"].to_numpy()
        from_here = c - c[0]  # large numbers would hide small distances
        length = (from_here * from_here).sum(axis=1)
        for rows_now in np.array_split(np.arange(len(x)), math.ceil(len(x) * len(c) / 4e6)):
            best = (length - 2 * (x[rows_now] - c[0]) @ from_here.T).argmin(axis=1)
            found = ((x[rows_now] - c[best]) ** 2).sum(axis=1)
            better = found < near[rows_now]
            at = rows_now[better]
            near[at], centre[at], cell[at], nearer[at] = found[better], ids[best[better]], visit, True
    found = {"cell": pa.array(cell, pa.int32()), "centre": pa.array(centre, pa.int64()), "near": pa.array(near)}
    out = pa.table({name: found.get(name, points[name]) for name in _ROW})
    return out.filter(pa.array(nearer | (points["cell"].to_numpy() == visit)))


def _settled(rows: pa.Table, width: int, along: list[int]) -> pa.Table:
    """A cell's centres moved to the mean of their points; one without points stays."""
    centres, points = _parted(rows)
    centres, points = centres.sort_by("centre"), points.sort_by([("centre", "ascending"), ("point", "ascending")])
    c = _unpacked(_whole(centres, "x"), width)
    before, moved = c.copy(), np.zeros(len(c))
    if len(points):
        x, weight = _unpacked(_whole(points, "x"), width), points["weight"].to_numpy()
        own = np.searchsorted(centres["centre"].to_numpy(), points["centre"].to_numpy())
        used, starts, count = np.unique(own, return_index=True, return_counts=True)
        means = np.add.reduceat(x * weight[:, None], starts, axis=0) / np.add.reduceat(weight, starts)[:, None]
        c[used] = np.where(count[:, None] == 1, x[starts], means)
        points = points.set_column(_ROW.index("near"), "near", pa.array(((x - c[own]) ** 2).sum(axis=1)))
        moved = np.sqrt(((c - before) ** 2).sum(axis=1))
    changed = {"x": _packed(c), "along": _lists(c[:, along]), "near": pa.array(moved)}
    centres = pa.table({name: changed.get(name, centres[name]) for name in _ROW})
    return pa.concat_tables([centres.cast(points.schema), points])


def _up_to(points: DataFrame, k: int) -> Column:
    """Whether a row is among the first ``k`` in the order of ``lot``."""
    place = F.struct("lot", "point")
    share = F.shiftright("lot", 50)  # few enough for the driver, each with a small part of the rows
    before = 0
    for part, rows in sorted(points.groupBy(share).count().collect()):
        if before + rows >= k:
            break
        before += rows
    last = points.where(share == part).orderBy("lot", "point").limit(k - before).agg(F.max(place)).first()[0]
    return place <= F.struct(*(F.lit(v).cast("bigint") for v in last))


def many_centres(points: DataFrame, k: int, seed: int, max_iter: int) -> DataFrame:
    """The centres of k-means over distinct ``points`` (x array<double>, weight double): centroid_id from 0, features.

    It starts at ``k`` random points (all, if there are fewer) and ends when no centre moves any more, or after
    ``max_iter`` rounds.
    """
    spark, folder = points.sparkSession, new_work_dir(points.sparkSession, "clustering")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    points = kept(points.select("x", "weight", F.monotonically_increasing_id().alias("point"), F.xxhash64(F.lit(seed), "x").alias("lot")), "points")
    found = points.agg(F.count("*").alias("n"), Summarizer.variance(array_to_vector("x")).alias("v")).first()
    if not found["n"]:
        return spark.createDataFrame([], "centroid_id int, features array<double>")
    k, tasks = min(k, found["n"]), max(min(16, math.ceil(found["n"] / 1000)), math.ceil(found["n"] / TASK_ROWS))
    chosen = _up_to(points, k)
    levels = math.ceil(math.log2(max(1, math.sqrt(k), min(found["n"] / CELL_ROWS, k / 4))))
    width, along = found["v"].size, np.argsort(-found["v"].toArray(), kind="stable")[:BOX_SLOTS].tolist()
    some = points.where(chosen & (F.pmod("lot", F.lit(max(1, k // (CELL_SAMPLE * 2**levels)))) == 0))
    sample = some.select(F.array(*(F.element_at("x", s + 1) for s in along)).alias("x")).toArrow()

    def by_cell(rows: DataFrame, cell: str, work) -> DataFrame:
        return rows.repartition(tasks, cell).groupBy(cell).applyInArrow(work, _SCHEMA)

    placed = kept(_with_cells(points, along, *_cuts(_matrix(_whole(sample, "x")), levels)).withColumn("chosen", chosen), "placed")
    centres = placed.where("chosen").selectExpr("cell", "point AS centre", "CAST(NULL AS bigint) AS point", "x", "along", "0D AS weight", "0D AS near")
    resting = placed.where("chosen").selectExpr("cell", "point AS centre", "point", "x", "along", "weight", "0D AS near")
    others = placed.where("NOT chosen").selectExpr("cell", "CAST(NULL AS bigint) AS centre", "point", "x", "along", "weight", "double('Infinity') AS near")
    first = by_cell(others.union(centres).withColumn("visit", F.col("cell")), "visit", lambda rows: _nearest(rows, width))
    state = kept(first.union(resting).union(centres), "start")
    for turn in range(max_iter + 1):
        centres, members = state.where("point IS NULL"), state.where("point IS NOT NULL")
        ends = [f(F.element_at("along", s + 1)) for f in (F.min, F.max) for s in range(len(along))]
        boxes = centres.groupBy("cell").agg(F.array(*ends).alias("ends"), F.max("near").alias("moved")).collect()
        if turn == max_iter or turn and max(b["moved"] for b in boxes) <= TOLERANCE:
            break
        low, high = np.split(np.array([b["ends"] for b in boxes]), 2, axis=1)
        visits = _visits(members.where("near > 0"), np.array([b["cell"] for b in boxes]), low, high)
        candidates = by_cell(visits.union(centres.withColumn("visit", F.col("cell"))), "visit", lambda rows: _nearest(rows, width))
        best = candidates.repartition(tasks, "point").groupBy("point").agg(
            F.min_by(F.struct("cell", "centre", "x", "along", "weight", "near"), F.struct("near", "centre")).alias("b"))
        state = kept(by_cell(best.select("b.*", "point").select(_ROW).union(members.where("near = 0")).union(centres),
                             "cell", lambda rows: _settled(rows, width, along)), f"turn-{turn}")
    earlier = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)  # one row for each cell
    starts = centres.groupBy("cell").count().select("cell", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("cell").orderBy("centre")) - 1
    numbered = centres.withColumn("place", place).join(F.broadcast(starts), "cell").select((F.col("start") + F.col("place")).cast("int").alias("id"), "x")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("id"), _lists(_unpacked(batch.column("x"), width))], ["centroid_id", "features"])

    return numbered.mapInArrow(read, "centroid_id int, features array<double>")
