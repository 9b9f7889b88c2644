"""Near-duplicate documents by an LSH forest, confirmed on their full shingle sets.

Each text's set of five-word shingles gets a MinHash signature. The forest is
several sorted orders of all signatures, each beginning at another place of the
signature. Two texts are candidates where they stand next to each other and
share the first four values: the more texts begin alike, the more values their
neighbours share, so that the depth follows the density of each region. A
region's best-connected text is paired with all its others too, which holds
together large groups of copies of one original. Candidates with similar
signatures are confirmed on the full sets.

In a family of texts from one template the forest can't tell a link from a pair
just below it. So the groups that its links leave within a family, texts held
together by similar signatures, are compared with each other in full, block by
block. Members of one group aren't compared again. Texts with equal sets are
handled as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from connwatch.llm.components import connected_components
from connwatch.llm.tables import FILTER_FIRST, settings, staged, with_computed
from connwatch.llm.words import mix, shingle_sets

ORDERS = 32
DEPTH = 4  # 16-bit signature values in each long
VALUES = ORDERS * DEPTH
SLACK = 0.17  # over four standard deviations of the estimated similarity
BLOCK = 2 << 20  # bytes of sets compared at a time with as many others
COLUMNS = 4096

_draw = np.random.default_rng(29)
_TURN = _draw.integers(0, 2**32, (VALUES, 1), np.uint64).astype(np.uint32)
_SCALE = _draw.integers(0, 2**32, (VALUES, 1), np.uint64).astype(np.uint32) | np.uint32(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The MinHash signature of a set of hashes, 16 bits a value, packed into ``ORDERS`` longs."""
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(VALUES, 2**32 - 1, np.uint32)
    for low in range(0, len(folded), 512):
        np.minimum(least, ((folded[None, low:low + 512] ^ _TURN) * _SCALE).min(1), out=least)
    short = (mix(least.astype(np.uint64)) >> np.uint64(48)).astype(">u2")
    return short.view(">i8").astype(np.int64)


def _prints(size: int, texts: pa.Array) -> list[pa.Array]:
    counts, digests, signatures = [], [], []
    for shingles in shingle_sets(texts, size):
        counts.append(len(shingles))
        digests.append(None if not len(shingles) else np.array([
            mix(shingles).sum(dtype=np.uint64), mix(shingles ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64)]).tobytes())
        signatures.append(signature(shingles) if len(shingles) else None)
    return [pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.list_(pa.int64()))]


def _sets(size: int, texts: pa.Array) -> list[pa.Array]:
    return [pa.array([s.tobytes() for s in shingle_sets(texts, size)], pa.binary())]


def candidate_pairs(signatures: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of neighbours in the forest over ``id`` and ``signature``."""
    branches = signatures.select("id", F.posexplode("signature").alias("tree", "head"), "signature").select(
        "id", "tree", "head", F.element_at("signature", (F.col("tree") + 1) % ORDERS + 1).alias("rest"))
    region = Window.partitionBy("tree", "head")
    in_order = region.orderBy("rest", "id")
    shared = staged(
        branches.select("id", "tree", "head", F.lag("id").over(in_order).alias("before"),
                        F.count("*").over(region).alias("size")).where("size > 1"), "forest")
    weight = shared.groupBy("id").agg(F.sum(F.log2("size")).alias("weight"))
    hubs = shared.join(weight, "id").groupBy("tree", "head").agg(
        F.max_by("id", F.struct("weight", -F.col("id"))).alias("hub"))
    pairs = shared.select("id", F.col("before").alias("other")).union(
        shared.join(hubs, ["tree", "head"]).select("id", F.col("hub").alias("other")))
    return pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).where(
        "other IS NOT NULL AND id <> other").distinct()


def _alike(least: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (np.asarray(batch.column(i).flatten()).view(np.uint16).reshape(-1, VALUES) for i in (2, 3))
        yield batch.select([0, 1]).filter(pa.array((a == b).mean(1) >= least))


def _confirmed(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for a, b in zip(batch.column(2), batch.column(3)):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            both = 0
            if min(len(a), len(b)) * 100 >= percent * max(len(a), len(b)):
                both = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
            linked.append(100 * both >= percent * (len(a) + len(b) - both))
        yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))


def _shared(a: np.ndarray, sizes_a: np.ndarray, b: np.ndarray, sizes_b: np.ndarray) -> np.ndarray:
    """The sizes of all intersections of two lists of sets, each given as its members in a row and its sets' sizes."""
    rows, places, counts = [], [], []
    vocabulary = np.intersect1d(a, b)
    for values, sizes in ((a, sizes_a), (b, sizes_b)):
        place = np.searchsorted(vocabulary, values)
        known = np.flatnonzero(np.append(vocabulary, 0)[place] == values) if len(vocabulary) else np.zeros(0, np.int64)
        known = known[place[known] < len(vocabulary)]
        known = known[np.argsort(place[known], kind="stable")]
        rows.append(np.repeat(np.arange(len(sizes)), sizes)[known])
        places.append(place[known])
        counts.append(np.bincount(place[known], minlength=len(vocabulary)))
    # Frequent members are counted by matrix products, the others pair by pair.
    frequent = counts[0] * counts[1] * 64 > len(sizes_a) * len(sizes_b)
    column = np.cumsum(frequent) - 1
    both = np.zeros((len(sizes_a), len(sizes_b)), np.float32)
    for low in range(0, int(frequent.sum()), COLUMNS):
        sides = []
        for row, place, sizes in zip(rows, places, (sizes_a, sizes_b)):
            own = frequent[place] & (column[place] >= low) & (column[place] < low + COLUMNS)
            side = np.zeros((len(sizes), COLUMNS), np.float32)
            side[row[own], column[place[own]] - low] = 1
            sides.append(side)
        both += sides[0] @ sides[1].T
    rare = np.flatnonzero(~frequent[places[0]])
    partners = counts[1][places[0][rare]]
    first = (np.cumsum(counts[1]) - counts[1])[places[0][rare]]
    other = np.arange(partners.sum()) + np.repeat(first - np.cumsum(partners) + partners, partners)
    pair = np.repeat(rows[0][rare], partners) * len(sizes_b) + rows[1][other]
    return both.astype(np.int64) + np.bincount(pair, minlength=both.size).reshape(both.shape)


def _between_groups(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each pair of blocks, links (``a``, ``b``) that join the same groups as all links between their texts."""
    for batch in batches:
        for blocks in zip(*batch.columns):
            groups, values, sizes = [], [], []
            for block in blocks:
                groups.append(block.values.field("component").to_numpy())
                sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in block.values.field("set")]
                sizes.append(np.array([len(x) for x in sets]))
                values.append(np.concatenate(sets))
            both = _shared(values[0], sizes[0], values[1], sizes[1])
            linked = 100 * both >= percent * (sizes[0][:, None] + sizes[1] - both)
            a, b = np.nonzero(linked & (groups[0][:, None] != groups[1]))
            above: dict[int, int] = {}
            joined = []
            for pair in np.unique(np.stack([groups[0][a], groups[1][b]], 1), axis=0).tolist():
                ends = []
                for end in pair:
                    while end in above:
                        above[end] = end = above.get(above[end], above[end])
                    ends.append(end)
                if ends[0] != ends[1]:
                    above[max(ends)] = min(ends)
                    joined.append(pair)
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in joined], pa.int64()) for i in (0, 1)], ["a", "b"])


def links_between_groups(pairs: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between ``groups`` whose texts are of one family; families of which ``pairs`` has all pairs are left out."""
    families = staged(connected_components(pairs).withColumnRenamed("component_id", "family").join(groups, "id", "left").select(
        "id", "family", F.coalesce("component_id", "id").alias("component")), "families")
    compared = pairs.join(families, F.col("a") == F.col("id")).groupBy("family").agg(F.count("*").alias("compared"))
    open_families = families.groupBy("family").agg(
        F.count("*").alias("n"), F.min("component").alias("least"), F.max("component").alias("most")).where(
        "least < most").join(compared, "family").where("n * (n - 1) / 2 > compared").select("family")

    members = staged(families.join(open_families, "family").join(sets.withColumnRenamed("doc_id", "id"), "id"), "members")
    # A large group has blocks of its own, which needn't be compared with each other.
    large = members.groupBy("family", "component").agg(F.sum(F.length("set")).alias("bytes"))
    large = large.select("family", "component", (F.col("bytes") > BLOCK).alias("large"), "bytes")
    part = [F.col("family"), F.col("large"), F.when(F.col("large"), F.col("component")).otherwise(F.col("family")).alias("part")]
    slices = large.groupBy(*part).agg(F.ceil(F.sum("bytes") / BLOCK).alias("slices"))
    block = F.struct("large", "part", F.pmod(F.xxhash64("id"), F.col("slices")).alias("slice"))
    placed = members.join(large.drop("bytes"), ["family", "component"]).select("id", "component", "set", *part).join(
        slices, ["family", "large", "part"]).select("family", block.alias("block"), "component", "set")
    blocks = staged(placed.groupBy("family", "block").agg(F.collect_list(F.struct("component", "set")).alias("texts")), "blocks")
    one, two = (blocks.select("family", F.col("block").alias(f"block_{end}")) for end in "ab")
    meetings = one.join(two, "family").where(
        "block_a <= block_b AND NOT (block_a.large AND block_b.large AND block_a.part = block_b.part)")
    one, two = (blocks.select("family", F.col("block").alias(f"block_{end}"), F.col("texts").alias(f"texts_{end}")) for end in "ab")
    return meetings.join(one, ["family", "block_a"]).join(two, ["family", "block_b"]).select("texts_a", "texts_b").mapInArrow(
        partial(_between_groups, percent), "a long, b long")


def near_copies(docs: DataFrame, percent: int = 75, shingle: int = 5) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are linked if their sets' intersection is ``percent`` or more of their
    union. ``component_id`` is the smallest doc_id reachable by links, and only
    the document of that id is kept. Texts without words (null or empty) link
    with nothing. Rows of equal doc_id are one document. Rows without doc_id
    link with nothing, have no component and are kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    prints = staged(with_computed(docs, "text", partial(_prints, shingle), [
        T.StructField("n_shingles", T.LongType()), T.StructField("digest", T.BinaryType()),
        T.StructField("signature", T.ArrayType(T.LongType()))], ["doc_id"]), "prints")
    known = prints.where("doc_id IS NOT NULL AND digest IS NOT NULL")
    texts = known.groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature"))
    texts = staged(texts, "texts")

    one, two = (texts.select(F.col("id").alias(end), F.col("signature").alias(f"signature_{end}")) for end in "ab")
    pairs = candidate_pairs(texts).join(one, "a").join(two, "b").select("a", "b", "signature_a", "signature_b")
    pairs = staged(pairs.mapInArrow(partial(_alike, percent / 100 - SLACK), "a long, b long"), "pairs")

    ends = staged(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).groupBy("doc_id").agg(
        F.count("*").alias("partners")), "ends").where("partners > 0")
    with settings(docs.sparkSession, FILTER_FIRST):
        sets = staged(with_computed(docs.join(ends, "doc_id", "left_semi"), "text", partial(_sets, shingle),
                                    [T.StructField("set", T.BinaryType())], ["doc_id"]), "sets")
    one, two = (sets.select(F.col("doc_id").alias(end), F.col("set").alias(f"set_{end}")) for end in "ab")
    links = pairs.join(one, "a").join(two, "b").select("a", "b", "set_a", "set_b").mapInArrow(
        partial(_confirmed, percent), "a long, b long")

    copies = known.join(texts.select("digest", "id"), "digest").where("doc_id <> id").select(
        F.col("doc_id").alias("a"), F.col("id").alias("b"))
    groups = connected_components(links.union(copies))
    further = staged(links_between_groups(pairs, groups, sets, percent), "further-links")
    if not further.isEmpty():
        groups = connected_components(groups.select(F.col("component_id").alias("a"), F.col("id").alias("b")).union(further))
    component = F.coalesce("component_id", "doc_id")
    return prints.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def without_near_copies(docs: DataFrame, percent: int = 75, shingle: int = 5) -> DataFrame:
    """``docs`` with one document of each group of near copies; of rows with equal doc_id one stays."""
    kept = near_copies(docs, percent, shingle).where("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    row = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.xxhash64("text")))
    named = docs.join(kept, "doc_id", "left_semi").withColumn("_row", row).where("_row = 1").drop("_row")
    return named.select(docs.columns).union(docs.where("doc_id IS NULL"))
