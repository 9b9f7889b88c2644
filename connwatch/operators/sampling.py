"""Class balancing by centroid undersampling.

The normal (label 0) training rows are replaced by k cluster centres, k being
the number of attack rows, so the majority class stops dominating. Two ways
to get the centres:

* ``centroid_undersample``: k-means over all normal rows (squared
  Euclidean distance, random initial centres, at most 30 iterations, fixed
  seed); k = 1 is the mean. Few centres are MLlib's ``KMeans``, which compares each
  row with each centre; for many, ``clustering.many_centres`` compares only neighbours.
* ``sharded_undersample``: the normal rows are split into shards; each shard gets
  a share of k proportional to its size (largest remainder, shares summing to k)
  and is clustered alone inside one task with NumPy. Cost is rows x k / shards and
  no shard needs the others, so it scales out. It approximates one global
  clustering and is labelled as such by its ``shard`` column. Shards are drawn by a
  hash of ``record_id``, or, closer to one global clustering, hold neighbouring
  rows. If there are many rows for each centre, shards of bounded size are first
  summed up as weighted centres, and those are clustered.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connwatch.operators.clustering import many_centres
from connwatch.session import new_work_dir

KMEANS_MAX_ITER = 30
# With more centres than this, comparing each row with each of them takes too long.
FEW_CENTRES = 2000
# Rows x centres that a shard should stay within.
SHARD_COST = 5_000_000
# Rows that one task clusters at most, and the centres that stand in for so many rows where k is small.
SHARD_ROWS, SUMMARY = 50_000, 256
# Neighbours are found by the order of the slots that vary most; they decide most of a squared distance.
ORDER_SLOTS = 4


def centroid_undersample(normal: DataFrame, k: int, seed: int = 42, features: str = "features") -> DataFrame:
    """Centres of k-means over ``normal`` vectors: (centroid_id, features array, label 0)."""
    spark = normal.sparkSession
    schema = "centroid_id int, features array<double>, label double"
    if k <= 0:
        return spark.createDataFrame([], schema)
    if k == 1:
        mean = normal.select(Summarizer.mean(F.col(features)).alias("m"))
        return mean.select(
            F.lit(0).alias("centroid_id"), vector_to_array("m").alias("features"), F.lit(0.0).alias("label")
        ).where(F.col("features").isNotNull())
    # Random initial centres: k-means|| can hand back fewer than k candidates
    # when k is close to the number of rows, and k here is the attack count.
    # Equal rows count by weight, so that no two centres start at the same point.
    points = normal.groupBy(vector_to_array(features).alias("point")).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    if k > FEW_CENTRES:
        centres = many_centres(points.withColumnRenamed("point", "x"), k, seed, KMEANS_MAX_ITER)
        return centres.withColumn("label", F.lit(0.0))
    model = KMeans(k=k, maxIter=KMEANS_MAX_ITER, seed=seed, featuresCol=features, weightCol="weight",
                   distanceMeasure="euclidean", initMode="random").fit(points.select(array_to_vector("point").alias(features), "weight"))
    # The fitted centres are part of the model (at most k vectors); they go back out as rows.
    rows = [(i, [float(x) for x in c], 0.0) for i, c in enumerate(model.clusterCenters())]
    return spark.createDataFrame(rows, schema)


def _shard_shares(counts: dict[int, int], k: int) -> dict[int, int]:
    """Split k over shards in proportion to their rows, by largest remainder; one centre each at least."""
    total = sum(counts.values())
    if total == 0:
        return {s: 0 for s in counts}
    exact = {s: 1 + (k - len(counts)) * n / total for s, n in counts.items()}
    shares = {s: min(counts[s], int(math.floor(v))) for s, v in exact.items()}
    left = k - sum(shares.values())
    order = sorted(counts, key=lambda s: (-(exact[s] - math.floor(exact[s])), s))
    while left > 0:
        moved = False
        for s in order:
            if left == 0:
                break
            if shares[s] < counts[s]:
                shares[s] += 1
                left -= 1
                moved = True
        if not moved:
            break
    return shares


def _shares_by_spread(shards: dict[int, tuple[int, float]], k: int) -> dict[int, int]:
    """Split k over shards of (rows, sum of squares around their mean), so that the few far-off rows get centres too.

    The cube root is the best split where rows differ mostly along one line, as byte counts make them.
    """
    shares, order = {}, sorted(shards, key=lambda s: (-shards[s][1], s))
    weight = sum(x ** (1 / 3) for _, x in shards.values())
    for i, s in enumerate(order):
        rows, own = shards[s][0], shards[s][1] ** (1 / 3)
        later = len(order) - i - 1
        wanted = round(k * own / weight) if weight > 0 else k // (later + 1)
        shares[s] = min(rows, max(1, min(wanted, k - later)))
        k, weight = k - shares[s], weight - own
    return shares


def _kmeans_numpy(x: np.ndarray, weight: np.ndarray, k: int, seed: int, max_iter: int) -> tuple[np.ndarray, np.ndarray]:
    """Lloyd's k-means over weighted rows with k-means++ seeding; returns (centres, assignment)."""
    n = x.shape[0]
    rng = np.random.default_rng(seed)
    uniq = np.unique(x, axis=0)
    k = min(k, uniq.shape[0])
    sq = (x * x).sum(axis=1)

    def from_row(i: int) -> np.ndarray:
        return np.maximum(sq + sq[i] - 2.0 * (x @ x[i]), 0.0) * weight

    centres = [int(rng.choice(n, p=weight / weight.sum()))]
    d2 = from_row(centres[0])
    for _ in range(1, k):
        up_to = np.cumsum(d2)
        if up_to[-1] <= 0:
            break
        centres.append(min(n - 1, int(np.searchsorted(up_to, rng.random() * up_to[-1], side="right"))))
        d2 = np.minimum(d2, from_row(centres[-1]))
    c = x[centres]

    def nearest(rows: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest of the centres ``among`` for each of ``rows``, and its squared distance."""
        d = np.maximum(sq[rows, None] + (c[among] * c[among]).sum(axis=1)[None, :] - 2.0 * x[rows] @ c[among].T, 0.0)
        best = np.argmin(d, axis=1)
        return among[best], d[np.arange(len(rows)), best]

    everything = np.arange(c.shape[0])
    assign, near = nearest(np.arange(n), everything)
    for _ in range(max_iter):
        order = np.argsort(assign, kind="stable")
        used, starts = np.unique(assign[order], return_index=True)
        sums = np.add.reduceat(x[order] * weight[order, None], starts, axis=0)
        before = c.copy()
        c[used] = sums / np.add.reduceat(weight[order], starts)[:, None]
        moved = (c != before).any(axis=1)
        if not moved.any():
            break
        # Most centres soon stay where they are; rows of such a centre can only leave it for one that moved.
        lost, stay = np.flatnonzero(moved[assign]), np.flatnonzero(~moved[assign])
        assign[lost], near[lost] = nearest(lost, everything)
        other, d = nearest(stay, np.flatnonzero(moved))
        closer = (d < near[stay]) | ((d == near[stay]) & (other < assign[stay]))
        assign[stay[closer]], near[stay[closer]] = other[closer], d[closer]
    return c, assign


def _clustered(rows: DataFrame, shards: int, seed: int) -> DataFrame:
    """(shard, local_id, features, members): the centres of each shard of ``rows`` (shard, k, x, weight)."""
    def cluster(pdf: pd.DataFrame) -> pd.DataFrame:
        shard = int(pdf["shard"].iloc[0])
        x, weight = np.vstack(pdf["x"].to_numpy()).astype(float), pdf["weight"].to_numpy(float)
        centres, assign = _kmeans_numpy(x, weight, int(pdf["k"].iloc[0]), seed + shard, KMEANS_MAX_ITER)
        members = np.bincount(assign, weight, minlength=centres.shape[0])
        keep = members > 0
        return pd.DataFrame({"shard": shard, "local_id": np.arange(int(keep.sum())), "features": [list(map(float, c)) for c in centres[keep]],
                             "members": members[keep].round().astype("int64")})

    # One task per shard: an explicit range repartition keeps adaptive execution
    # from merging the (small) shards into one task that would cluster them in turn.
    return rows.repartitionByRange(shards, "shard").groupBy("shard").applyInPandas(
        cluster, "shard int, local_id int, features array<double>, members bigint")


def _kept(df: DataFrame, purpose: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _by_neighbours(rows: DataFrame, shards: int) -> DataFrame:
    """``rows`` with a ``shard`` that holds rows near each other, about equally many in each."""
    spread = rows.select(Summarizer.variance(array_to_vector("x")).alias("v")).first()["v"].toArray()
    slots = np.argsort(-spread, kind="stable")[:ORDER_SLOTS].tolist()
    ordered = rows.repartitionByRange(shards, *(F.element_at("x", i + 1) for i in slots), F.xxhash64("rid"))
    return _kept(ordered.withColumn("shard", F.spark_partition_id()), "neighbours")


def sharded_undersample(normal: DataFrame, k: int, shards: int | None = None, seed: int = 42,
                        id_col: str = "record_id", features: str = "features", neighbours: bool = False) -> DataFrame:
    """Approximate centroid undersampling: cluster shards of ``normal`` separately.

    Output: centroid_id, shard, features (array), label 0, members (rows of the
    shard nearest that centre). Centre ids are numbered shard by shard. Shards
    are drawn by a hash or, with ``neighbours``, hold rows that are near each other.
    """
    spark = normal.sparkSession
    rows = normal.select(
        F.col(id_col).cast("string").alias("rid"), vector_to_array(F.col(features)).alias("x"), F.lit(1).cast("bigint").alias("weight"))
    n_total = rows.count()
    if k <= 0 or n_total == 0:
        return spark.createDataFrame([], "centroid_id int, shard int, features array<double>, label double, members bigint")

    def drawn(count: int) -> DataFrame:
        return rows.withColumn("shard", F.pmod(F.xxhash64("rid"), F.lit(count)).cast("int"))

    while n_total > SHARD_ROWS * k:
        parts = math.ceil(1.1 * n_total / SHARD_ROWS)  # drawn shards differ a little in size
        centres = _clustered(drawn(parts).withColumn("k", F.lit(SUMMARY)), parts, seed)
        rows = _kept(centres.select(F.concat_ws("-", "shard", "local_id").alias("rid"), F.col("features").alias("x"),
                                    F.col("members").alias("weight")), "centres")
        n_total = rows.count()
    if shards is None:
        shards = max(4, math.ceil(n_total / SHARD_ROWS), shards_for(n_total, k))
        if neighbours:  # one of which may get as many centres as it has rows
            shards = max(shards, math.ceil(n_total / math.sqrt(SHARD_COST)))
    shards = min(shards, k)  # every shard keeps its rows in at least one centre
    rows = _by_neighbours(rows, shards) if neighbours and shards > 1 else drawn(shards)
    # One small row per shard reaches the driver to split k.
    if neighbours:
        spread = F.aggregate(vector_to_array("v"), F.lit(0.0), lambda total, x: total + x) * F.col("n")
        found = rows.groupBy("shard").agg(Summarizer.variance(array_to_vector("x"), F.col("weight").cast("double")).alias("v"), F.count("*").alias("n"))
        shares = _shares_by_spread({r["shard"]: (r["n"], max(0.0, r["s"])) for r in found.select("shard", "n", spread.alias("s")).collect()}, min(k, n_total))
    else:
        counts = {r["shard"]: r["n"] for r in rows.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()}
        shares = _shard_shares(counts, min(k, n_total))
    share_df = spark.createDataFrame(sorted(shares.items()), "shard int, k int")
    out = _clustered(rows.join(F.broadcast(share_df), "shard"), shards, seed)
    # Ids are unique without a global ranking: shard * (largest share) + position in the shard.
    stride = max(1, max(shares.values(), default=1))
    return out.select(
        (F.col("shard") * F.lit(stride) + F.col("local_id")).cast("int").alias("centroid_id"),
        "shard",
        "features",
        F.lit(0.0).alias("label"),
        "members",
    )


def shards_for(rows: int, k: int, budget: int = SHARD_COST) -> int:
    """Shards needed so that each shard's rows x centres stays within ``budget``.

    With S shards each holds about rows / S rows and k / S centres, so the
    per-shard cost is rows x k / S^2.
    """
    return max(1, math.ceil(math.sqrt(rows * k / budget)))


def balance_classes(train: DataFrame, k: int | None = None, method: str = "exact", seed: int = 42,
                    label: str = "label", features: str = "features", id_col: str = "record_id",
                    shards: int | None = None) -> DataFrame:
    """Keep every attack row; stand k centres (label 0) in for the normal rows.

    k defaults to the number of attack rows. If there are no attack rows, or
    normal rows are not the majority, ``train`` is returned unchanged. The
    output has ``id_col`` (null for centres), ``label`` and ``features``
    (a vector). ``method`` is "exact" (one k-means over all normal rows) or "sharded", which
    takes less time and clusters shards of neighbouring rows.
    """
    counts = {
        r["is_attack"]: r["n"]
        for r in train.groupBy((F.col(label) != 0).alias("is_attack")).agg(F.count(F.lit(1)).alias("n")).collect()
    }
    attacks, normals = counts.get(True, 0), counts.get(False, 0)
    cols = [F.col(id_col).alias(id_col), F.col(label).alias("label"), F.col(features).alias("features")]
    if attacks == 0 or normals <= attacks:
        return train.select(*cols)
    k = attacks if k is None else k
    normal = train.where(F.col(label) == 0)
    if method == "sharded":
        centres = sharded_undersample(normal, k, shards, seed, id_col, features, neighbours=True)
    else:
        centres = centroid_undersample(normal, k, seed, features)
    centre_rows = centres.select(
        F.lit(None).cast(train.schema[id_col].dataType).alias(id_col),
        F.lit(0.0).alias("label"),
        array_to_vector("features").alias("features"),
    )
    return train.where(F.col(label) != 0).select(*cols).unionByName(centre_rows)
