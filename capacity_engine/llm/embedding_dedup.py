"""Near-duplicate embeddings, found in sorted projections.

Each pass hashes every vector by the sides of random planes it lies on, sorts the
vectors by these bits, and compares each with its next neighbours. Vectors at a small
angle share long prefixes, so they are close in many orders; the more vectors there
are, the more passes are made. Where more vectors than a window share a prefix, as in
a dense topic, all of them are compared with each other in blocks. Passes carry rounded
vectors, and only pairs that rounding leaves undecided are compared in full. The verified
pairs are put together to groups, and the links within a group are counted by comparing
its members in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_engine.llm.components import connected_components, in_blocks
from capacity_engine.session import checkpoint_root

COSINE = 0.95
WINDOW = 64  # next neighbours in a pass
MISSED = 1e-5  # share of the pairs at the least cosine that no pass brings together
BLOCK = 256  # vectors in a part of a group
DENSE_BLOCK = 1024  # vectors in a part of those that share a prefix
SCALE = 32767  # of the components of rounded unit vectors


def prefix_bits(vectors: int, window: int) -> int:
    """Sides after which a quarter to half a window of vectors agree on average, so that few prefixes have more."""
    return max(0, math.ceil(math.log2(max(1, vectors) / window)) + 1)


def passes_for(bits: int, cosine: float) -> int:
    """Passes after which a pair at the least cosine has shared a prefix of so many bits, but for ``MISSED`` of them.

    Two vectors lie on the same side of a random plane with a probability of one less
    their angle over pi.
    """
    same = (1 - math.acos(cosine) / math.pi) ** bits
    return math.ceil(math.log(MISSED) / math.log(1 - same)) if same < 1 else 1


def rounded(column: pa.Array) -> tuple[np.ndarray, float]:
    """The rounded unit vectors of one length, and how far rounding can move the cosine of two of them."""
    matrix = np.frombuffer(b"".join(column.to_pylist()), "<i2").reshape(len(column), -1) / SCALE
    error = math.sqrt(matrix.shape[1]) / (2 * SCALE)  # of a vector's length
    return matrix, error * (2 + error) + 1e-12


def pair_rows(ids: np.ndarray, found: list[tuple[int, int, bool]]) -> dict[str, pa.Array]:
    """Pairs of places in ``ids`` as columns, the larger id first."""
    one, two, sure = np.array(found, np.int64).reshape(-1, 3).T
    return {"a": pa.array(np.maximum(ids[one], ids[two])), "b": pa.array(np.minimum(ids[one], ids[two])), "sure": pa.array(sure == 1)}


def linked_vectors(vectors: DataFrame, cosine: float = COSINE, window: int = WINDOW) -> DataFrame:
    """Vectors that point nearly the same way, and the groups that such links connect.

    Takes ``vec_id`` and ``embedding``; other columns are ignored. Cosines are taken in
    double precision. A vector that is null, empty, zero or holds a null or non-finite
    component has no links, nor have vectors of different lengths with each other. Equal
    vectors are compared once and linked with one another, however many there are. Rows
    without an id are left out. Returns ``vec_id``, ``n_links``, ``component_id`` (the
    smallest id that links reach) and ``kept``.
    """
    checkpoint_root(vectors.sparkSession)
    vectors = vectors.where("vec_id IS NOT NULL").select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    distinct = (vectors.where(usable).groupBy("embedding")
                .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")).checkpoint())
    size = distinct.count()
    depth = prefix_bits(size, window)
    passes = passes_for(depth, cosine)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch["embedding"].value_lengths().to_numpy()
            for length in np.unique(size).tolist():
                part = batch.filter(pa.array(size == length))
                matrix = unit(part["embedding"].flatten().to_numpy().reshape(-1, length))
                raw = np.rint(matrix * SCALE).astype("<i2").tobytes()
                sketch = pa.array([raw[k:k + 2 * length] for k in range(0, len(raw), 2 * length)], pa.binary())
                for k in range(passes):
                    planes = np.random.default_rng([k, length]).standard_normal((length, 63))
                    bits = matrix @ planes > 0
                    key = bits @ (1 << np.arange(62, -1, -1, dtype=np.int64))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(part), k * 2**20 + length)), pa.array(key), part["first"], sketch],
                        ["pass", "key", "first", "sketch"])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None
        for batch in batches:
            rows = pa.Table.from_batches([batch] if tail is None else [tail, batch]).combine_chunks()
            ids, passed = rows["first"].to_numpy(), rows["pass"].to_numpy()
            for part in np.unique(passed):
                here = np.flatnonzero(passed == part)
                matrix, error = rounded(rows["sketch"].chunk(0).slice(here[0], len(here)))
                # Links that join what others have joined are left out, so dense groups don't give all of their pairs.
                group, found = np.arange(len(here)), []
                for step in range(1, min(window, len(here) - 1) + 1):
                    value = np.einsum("ij,ij->i", matrix[:-step], matrix[step:])
                    near = np.flatnonzero(value >= cosine - error)
                    for x in near[group[near] != group[near + step]]:
                        if group[x] != group[x + step]:
                            sure = value[x] >= cosine + error
                            found.append((x, x + step, sure))
                            if sure:
                                group[group == group[x + step]] = group[x]
                yield pa.RecordBatch.from_pydict(pair_rows(ids[here], found))
            tail = rows.slice(max(0, len(rows) - window)).to_batches()[0]

    def join_dense(block: pa.Table) -> pa.Table:
        ids = block["first"].to_numpy()
        matrix, error = rounded(block["sketch"].combine_chunks())
        value = matrix @ matrix.T
        near = value >= cosine + error
        left, root = np.ones(len(ids), bool), np.arange(len(ids))
        for k in range(len(ids)):
            if left[k]:
                left[k] = False
                reached = near[k] & left
                while reached.any():
                    left &= ~reached
                    root[reached] = k
                    reached = near[reached].any(0) & left
        found = [(k, root[k], True) for k in np.flatnonzero(root != np.arange(len(ids)))]
        one, two = np.nonzero(np.triu((value >= cosine - error) & ~near, 1))
        open_pairs = root[one] != root[two]
        found += [(x, y, False) for x, y in zip(one[open_pairs], two[open_pairs])]
        return pa.table(pair_rows(ids, found))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch["embedding"].value_lengths().to_numpy()
            for length in np.unique(size).tolist():
                part = batch.filter(pa.array(size == length))
                one, two = (unit(part[name].flatten().to_numpy().reshape(-1, length)) for name in ("embedding", "other"))
                yield part.select(["a", "b"]).filter(pa.array(np.einsum("ij,ij->i", one, two) >= cosine))

    projected = (distinct.mapInArrow(project, "pass long, key long, first long, sketch binary")
                 .withColumn("prefix", F.shiftright("key", 63 - depth) if depth else F.lit(0).cast("long")))
    crowds = projected.groupBy("pass", "prefix").agg(F.count("*").alias("crowd")).where(F.col("crowd") > window).checkpoint()
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A prefix stays in one partition, so a window reaches all that share it.
    sparse = (projected.join(crowds, ["pass", "prefix"], "left_anti").repartitionByRange(parts, "pass", "prefix")
              .sortWithinPartitions("pass", "key", "first").select("pass", "key", "first", "sketch")
              .mapInArrow(neighbours, "a long, b long, sure boolean"))
    dense = (in_blocks(projected.join(crowds, ["pass", "prefix"]), "first", F.ceil(F.col("crowd") / DENSE_BLOCK))
             .select("pass", "prefix", "one", "two", "first", "sketch").groupBy("pass", "prefix", "one", "two")
             .applyInArrow(join_dense, "a long, b long, sure boolean"))
    pairs = sparse.union(dense).distinct().checkpoint()
    full = distinct.select("first", "embedding")
    compared = (pairs.where("NOT sure").join(full, F.col("a") == F.col("first")).select("a", "b", "embedding")
                .join(full.withColumnRenamed("embedding", "other"), F.col("b") == F.col("first")).select("a", "b", "embedding", "other")
                .mapInArrow(compare, "a long, b long"))
    groups = connected_components(pairs.where("sure").select("a", "b").union(compared)).withColumnRenamed("node", "first")
    members = distinct.join(groups, "first")
    sizes = members.groupBy("component").agg(F.count("*").alias("members"))
    blocks = in_blocks(members.join(sizes, "component"), "first", F.ceil(F.col("members") / BLOCK))

    def count_links(block: pa.Table) -> pa.Table:
        part, copies = block["part"].to_numpy(), block["copies"].to_numpy()
        matrix = unit(block["embedding"].combine_chunks().flatten().to_numpy().reshape(len(part), -1))
        near = matrix @ matrix.T >= cosine
        if block["one"][0] != block["two"][0]:
            near &= part[:, None] != part
        np.fill_diagonal(near, False)
        return pa.table({"first": block["first"], "near": pa.array(near @ copies)})

    links = (blocks.select("component", "one", "two", "part", "first", "copies", "embedding").groupBy("component", "one", "two")
             .applyInArrow(count_links, "first long, near long").groupBy("first").agg(F.sum("near").alias("others")))
    classes = (distinct.join(links, "first", "left").join(groups, "first", "left")
               .select(F.col("embedding").alias("same"), (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "first").alias("component_id")))
    linked = vectors.where(usable).join(classes, F.col("embedding") == F.col("same"))
    alone = vectors.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (linked.select("vec_id", "n_links", "component_id").union(alone)
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def unit(matrix: np.ndarray) -> np.ndarray:
    """The rows at length one. The largest component is divided out first, so no square overflows."""
    matrix = matrix / np.abs(matrix).max(1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates and their component."""
    return linked_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
