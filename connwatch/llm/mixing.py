"""Mixing sources to target weights by pivotal dependent rounding.

Each source has a target number of words, so each of its documents should be
taken ``target / size of the source`` times. Whole copies are taken as they are.
The fractions left over are rounded in pairs: one document's chance passes words
to the other's, the direction drawn at random, until one of the two is 0 or 1.
The words expected from the pair stay the same, and the other document goes on to
the next pair. Blocks of documents are rounded side by side; what each leaves
open meets in a tree of further blocks, until one document a source remains.

Draws come from hashes of doc_ids, so a rerun gives the same mix.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from connwatch.llm.tables import staged, with_computed
from connwatch.llm.words import mix, word_counts

BLOCK = 4096
BRANCHES = 256
WEIGHTS = (5.0, 2.0, 1.0)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """``source``, ``source_size``, ``target`` and number of ``documents`` over ``source`` and ``size``.

    Sources in order of code points, null last, take ``weights`` in turn and
    share ``share`` times all sizes. No target exceeds ``most`` times its
    source's size; what is over goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    sources = sources.withColumns({
        "weight": F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")),
        "limit": most * F.col("source_size")})
    by_room = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    full = F.coalesce(F.sum("limit").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("rate", (share * F.sum("source_size").over(Window.partitionBy()) - full) / open_weight)
    reached = F.when(F.col("limit") > F.col("rate") * F.col("weight"), F.col("rate"))
    rate = F.first(reached, ignorenulls=True).over(by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.coalesce(F.least("limit", rate * F.col("weight")), "limit")
    return sources.select("source", "source_size", "documents", target.alias("target"))


def settle(ids: np.ndarray, sizes: np.ndarray, chances: np.ndarray, last: bool) -> np.ndarray:
    """The chances after pairing, all 0 or 1 but one at most; ``last`` rounds that one to the nearer of both."""
    chances = chances.copy()
    order = np.lexsort([ids, -sizes])
    draws = (mix(ids.astype(np.int64).view(np.uint64) ^ np.uint64(0xA5A5A5A5)) >> np.uint64(11)) / 2**53
    held = -1
    for i in order.tolist():
        if not 0 < chances[i] < 1:
            continue
        if sizes[i] == 0:
            chances[i] = float(draws[i] < chances[i])
        elif held < 0:
            held = i
        else:
            words = chances[held] * sizes[held] + chances[i] * sizes[i]
            high = min(1.0, words / sizes[held])
            low = max(0.0, (words - sizes[i]) / sizes[held])
            rises = draws[i] * (high - low) < chances[held] - low
            if rises:
                held_chance, other = high, 0.0 if high < 1 else (words - sizes[held]) / sizes[i]
            else:
                held_chance, other = low, 1.0 if low > 0 else words / sizes[i]
            chances[held], chances[i] = (x if 1e-9 < x < 1 - 1e-9 else round(x) for x in (held_chance, other))
            if 0 < chances[i] < 1:
                held = i
            elif not 0 < chances[held] < 1:
                held = -1
    if last and held >= 0:
        chances[held] = round(chances[held])
    return chances


def _settled(units: DataFrame, last: bool) -> DataFrame:
    """``units`` with the chances of each source's blocks settled."""
    def block(rows: pa.Table) -> pa.Table:
        ids = rows["doc_id"].fill_null(-1).to_numpy()
        chances = settle(ids, rows["size"].to_numpy(), rows["chance"].to_numpy(), last)
        return rows.set_column(rows.schema.get_field_index("chance"), "chance", pa.array(chances))

    return units.groupBy("source", "block").applyInArrow(block, units.schema)


def _counts(texts: pa.Array) -> list[pa.Array]:
    return [pa.array(word_counts(texts), pa.int64())]


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often each row of ``docs`` is taken, from its ``doc_id``, ``source`` and whole ``text``.

    Columns: doc_id, source, size (words; null text has none), source_size,
    target, copies, taken (copies times size). A source misses its target by half
    of one document at most. Rows equal in doc_id and source share one decision.
    """
    sizes = staged(with_computed(docs, "text", _counts, [T.StructField("size", T.LongType())], ["doc_id", "source"]), "sizes")
    units = sizes.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    targets = staged(source_targets(units, weights, share, most), "targets")
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    own = targets.withColumnRenamed("source", "_source")
    units = units.join(own, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", F.floor(times).alias("whole"), (times - F.floor(times)).alias("chance"),
        F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("documents") / BLOCK)).alias("block"))
    blocks = math.ceil((targets.agg(F.max("documents")).first()[0] or 0) / BLOCK)
    level = staged(_settled(units, False), "rounded")
    settled = [level.where("chance IN (0, 1)")]
    while True:
        blocks = math.ceil(blocks / BRANCHES)
        still_open = level.where("chance NOT IN (0, 1)").withColumn("block", F.floor(F.col("block") / BRANCHES))
        level = _settled(still_open, blocks <= 1)
        if blocks <= 1:
            break
        level = staged(level, "rounded")
        settled.append(level.where("chance IN (0, 1)"))
    decided = level
    for part in settled:
        decided = decided.union(part)
    decided = decided.select(F.col("doc_id").alias("_doc"), F.col("source").alias("_unit_source"),
                             (F.col("whole") + F.col("chance")).cast("long").alias("copies"))
    return (
        sizes.join(decided, F.col("doc_id").eqNullSafe(F.col("_doc")) & F.col("source").eqNullSafe(F.col("_unit_source")))
        .join(own, F.col("source").eqNullSafe(F.col("_source")))
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def mixed(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``docs`` with each row as often as the mix takes it."""
    copies = mix_sources(docs, weights, share, most).where("copies > 0").groupBy(
        F.col("doc_id").alias("_doc"), F.col("source").alias("_source")).agg(F.first("copies").alias("_copies"))
    taken = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_doc")) & F.col("source").eqNullSafe(F.col("_source")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).select(docs.columns)
