"""Near-duplicate vectors by lattice hashing.

In each of several tables a vector is projected at random to blocks of eight
numbers, and each block is decoded to its nearest point of the E8 lattice. The
points together name a cell. A vector also probes the cells next to its own,
and vectors that meet in a cell are compared by cosine. Links found this way
give the groups; the links inside each group are then counted exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlescope.llm.components import connected_components, local_forest
from idlescope.session import checkpoint_root

_BLOCK = 256


def _nearest_even_sum(x: np.ndarray) -> np.ndarray:
    """Nearest whole-number points with an even sum: where it is odd, the worst coordinate is rounded the other way."""
    point = np.rint(x)
    gap = x - point
    worst = np.abs(gap).argmax(axis=-1)[..., None]
    other_way = np.where(np.take_along_axis(gap, worst, -1) >= 0, 1.0, -1.0) * (point.sum(axis=-1, keepdims=True) % 2)
    np.put_along_axis(point, worst, np.take_along_axis(point, worst, -1) + other_way, -1)
    return point


def nearest_lattice_point(x: np.ndarray) -> np.ndarray:
    """Nearest points of E8: whole numbers with an even sum, or the same shifted by a half everywhere."""
    whole, half = _nearest_even_sum(x), _nearest_even_sum(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=-1) <= ((x - half) ** 2).sum(axis=-1)
    return np.where(nearer[..., None], whole, half)


def cells(vectors: np.ndarray, tables: int, blocks: int, scale: float) -> np.ndarray:
    """Cell numbers of unit vectors, shape (vectors, tables, 1 + blocks): the own cell, then a neighbour through each block.

    `scale` holds for vectors of any length: how far apart two of them are projected depends on their distance alone.
    """
    random = np.random.default_rng(8)
    names = random.integers(1, 2**63, (tables, blocks, 8), np.uint64) | np.uint64(1)
    found = np.empty((len(vectors), tables, 1 + blocks), np.uint64)
    for table in range(tables):
        x = vectors @ (random.normal(size=(vectors.shape[1], blocks * 8)) * scale) + random.random(blocks * 8)
        x = x.reshape(len(x), blocks, 8)
        own = nearest_lattice_point(x)
        beside = nearest_lattice_point(x + 1.5 * (x - own))
        part = [((2 * p).astype(np.int64).view(np.uint64) * names[table]).sum(axis=-1) for p in (own, beside)]
        found[:, table, 0] = part[0].sum(axis=1) + np.uint64(table)
        found[:, table, 1:] = found[:, table, :1] - part[0] + part[1]
    return found


def near_pairs(task: np.ndarray, own: np.ndarray, across: np.ndarray, unit: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows (a, b) of the same task with a cosine of `cosine` or more, each pair once. Where `across` holds, only rows of different blocks pair."""
    order = np.argsort(task, kind="stable")
    task, own, across, unit = task[order], own[order], across[order], unit[order]
    at, step = np.arange(len(task)), 0
    while len(at):
        step += 1
        at = at[at < len(task) - step]
        at = at[task[at] == task[at + step]]
        for i in range(0, len(at), 20_000):
            a = at[i:i + 20_000]
            a = a[~across[a] | (own[a] != own[a + step])]
            a = a[np.einsum("ij,ij->i", unit[a], unit[a + step]) >= cosine]
            yield order[a], order[a + step]


def _in_blocks(members: DataFrame, group: str, vectors: DataFrame, cosine: float, per_bucket: int,
               found: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """Runs `found` on the near pairs among the members of each group.

    `members` has `group`, `node` and `n`, the size of the group. Large groups
    are cut into blocks, and each two blocks are one task. Buckets hold many
    small tasks, about `per_bucket` rows in all.
    """
    members = members.checkpoint()
    blocks = F.ceil(F.col("n") / _BLOCK).cast("int")
    rows = members.agg(F.sum(blocks)).first()[0] or 0
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    dealt = members.select(group, "node", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    task = F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other"))
    dealt = dealt.select("node", "own", task.alias("task"), (F.col("own") != F.col("other")).alias("across"),
                         F.pmod(task, F.lit(1 + rows // per_bucket)).alias("bucket"))

    def run(group: pa.Table) -> pa.Table:
        unit = group["unit"].combine_chunks()
        unit = unit.flatten().to_numpy().reshape(len(group), -1)
        columns = [group[c].to_numpy() for c in ("task", "own", "across")]
        pairs = list(near_pairs(*columns, unit, cosine)) or [(np.zeros(0, int),) * 2]
        return found(group, *(np.concatenate(side) for side in zip(*pairs, strict=True)))

    return dealt.join(vectors.withColumn("length", F.size("unit")), "node").groupBy("length", "bucket").applyInArrow(run, schema)


def near_vectors(vectors: DataFrame, cosine: float = 0.9, tables: int = 24, blocks: int = 2, scale: float = 0.4375,
                 per_bucket: int = 10_000) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id (smallest vec_id reachable) and kept.

    Vectors link at a cosine of `cosine` or more, in double precision. A vector
    that is null, empty, zero, or holds null or non-finite components links
    with nothing, and vectors link only with those of the same length. Equal
    vectors are compared once and counted in full. Rows that repeat a vec_id
    count as further vectors. A null vec_id is never a group's smallest unless
    the group has no other; then all its rows are kept. Other columns are
    ignored, and an empty table gives no rows.
    """
    checkpoint_root(vectors.sparkSession)
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = F.expr("size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
                    " and exists(embedding, x -> x <> 0)")
    largest = F.array_max(F.transform("embedding", F.abs))  # taken out first, so that squares neither vanish nor overflow
    distinct = (vectors.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("smallest"), F.count("*").alias("copies"))
                .withColumn("unit", F.transform("embedding", lambda x: x / largest)))
    norm = F.sqrt(F.aggregate("unit", F.lit(0.0), lambda total, x: total + x * x))
    # Each distinct vector gets a number of its own, as ids can be null or repeat. The checkpoint keeps the numbers.
    distinct = distinct.select(F.monotonically_increasing_id().alias("node"), "smallest", "copies", "embedding",
                               F.transform("unit", lambda x: x / norm).alias("unit")).checkpoint()
    units = distinct.select("node", "copies", "unit")

    def hash_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, lists = batch["node"].to_numpy(), batch["unit"].to_numpy(zero_copy_only=False)
            lengths = np.array([len(x) for x in lists])
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                found = cells(np.stack(lists[at]), tables, blocks, scale)
                own = np.zeros(found.shape, bool)
                own[..., 0] = True
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(nodes[at], found[0].size)), pa.array((found + np.uint64(length)).ravel().view(np.int64)),
                     pa.array(own.ravel())], ["node", "cell", "own"])

    def link(rows: pa.Table, a: np.ndarray, b: np.ndarray) -> pa.Table:
        nodes = rows["node"].to_numpy()
        a, b = local_forest(nodes[a], nodes[b])
        return pa.table({"a": a, "b": b})

    def count(rows: pa.Table, a: np.ndarray, b: np.ndarray) -> pa.Table:
        copies = rows["copies"].to_numpy()
        n = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
        return pa.table({"node": rows["node"], "n": n.astype(np.int64)})

    met = units.select("node", "unit").mapInArrow(hash_cells, "node long, cell long, own boolean").distinct()
    shared = met.groupBy("cell").agg(F.count("*").alias("n"), F.max("own").alias("met")).where("n > 1 and met").drop("met")
    links = _in_blocks(met.join(shared, "cell"), "cell", units, cosine, per_bucket, link, "a long, b long")

    moved = connected_components(links)
    groups = moved.unionByName(moved.select(F.col("component").alias("node"), "component").distinct())
    sizes = groups.groupBy("component").agg(F.count("*").alias("n"))
    linked = (_in_blocks(groups.join(sizes, "component"), "component", units, cosine, per_bucket, count, "node long, n long")
              .groupBy("node").agg(F.sum("n").alias("others")))
    named = groups.join(distinct.select("node", "smallest"), "node").groupBy("component").agg(F.min("smallest").alias("component_id"))
    found = (distinct.drop("unit").join(linked, "node", "left").join(groups.join(named, "component"), "node", "left")
             .select("embedding", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component_id", "smallest").alias("component_id")))
    alone = vectors.where(~F.coalesce(usable, F.lit(False))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (vectors.where(usable).join(found, "embedding").select("vec_id", "n_links", "component_id").unionByName(alone)
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
