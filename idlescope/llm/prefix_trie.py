"""A trie of the turns that conversations have in common.

Each node is a beginning that some conversations share, down to single whole
conversations. Conversations are sorted by their turns, and consecutive ones
form a block with a tree of its own. Only the nodes on the first and the last
path of a block can go on in its neighbours. These are merged afterwards, a few
hundred blocks at a time, until none is left open. So a beginning that very
many conversations share is never gathered in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlescope.session import new_work_dir

_ID_BYTES = 16
_IDS_PER_PART = 65_536
_SALTS = 64
_NO_ENDS = hashlib.sha256(b"").hexdigest()
_NODE = ("key binary, parent_key binary, depth long, words long, n_convs long, conv_id long, parent_conv_id long, n_children long, "
         "n_leaves long, saved_tokens long, ends_sha256 string, place long, first boolean, last boolean, open boolean")
_NODE_COLUMNS = [column.split()[0] for column in _NODE.split(", ")]
_ARROW = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
_NODE_SCHEMA = pa.schema([(name, _ARROW[kind]) for name, kind in map(str.split, _NODE.split(", "))])


class TurnTree:
    """Ternary search tree over numbered turns. A node is made after the one it continues, and node 0 is the start."""

    def __init__(self):
        self.turn, self.parent, self.depth = [-1], [-1], [0]
        self.below, self.less, self.more = [-1], [-1], [-1]

    def _add(self, turn: int, parent: int) -> int:
        self.turn.append(turn)
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1)
        for links in (self.below, self.less, self.more):
            links.append(-1)
        return len(self.turn) - 1

    def insert(self, turns: Iterable[int]) -> list[int]:
        """The nodes along a sequence of turns, made where they are missing."""
        node, path = 0, [0]
        for turn in turns:
            links, at = self.below, node
            while (child := links[at]) >= 0 and self.turn[child] != turn:
                links, at = self.less if turn < self.turn[child] else self.more, child
            if child < 0:
                child = links[at] = self._add(turn, node)
            node = child
            path.append(node)
        return path


def medians_first(n: int) -> Iterator[int]:
    """0 to n-1, the middle first, then the middles of both halves and so on. Sorted keys inserted so give a balanced tree."""
    ranges = [(0, n)]
    for low, high in ranges:  # grows while it is read
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


def _close(nodes: dict[str, list], parent: list[int], place: int) -> pa.Table:
    """Finishes the nodes that aren't open, children before parents, and returns all.

    n_convs and conv_id cover all members already; the other sums of a node
    hold what its finished children gave it.
    """
    is_open = nodes["open"]
    children, leaves, saved = nodes["n_children"], nodes["n_leaves"], nodes["saved_tokens"]
    for node in range(len(parent) - 1, -1, -1):
        if is_open[node]:
            continue
        leaves[node] = leaves[node] or 1
        saved[node] += (nodes["n_convs"][node] - 1) * nodes["words"][node]
        if (above := parent[node]) >= 0:
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]
    known = [above >= 0 and not is_open[above] for above in parent]
    nodes["parent_conv_id"] = [nodes["conv_id"][above] if k else None for above, k in zip(parent, known, strict=True)]
    nodes["parent_key"] = [None if k else key for key, k in zip(nodes["parent_key"], known, strict=True)]
    nodes["place"] = [place] * len(parent)
    return pa.Table.from_pydict({name: nodes[name] for name in _NODE_COLUMNS}, _NODE_SCHEMA)


def _block_nodes(rows: list[tuple], place: int) -> pa.Table:
    """Nodes of consecutive distinct sequences (path, words, n_convs, conv_id, ends_sha256)."""
    paths, words, counts, lowest, ends = zip(*rows, strict=True)
    digests, turns = np.unique(np.frombuffer(b"".join(paths), f"S{_ID_BYTES}"), return_inverse=True)
    turns, stops = turns.tolist(), np.cumsum([len(w) for w in words]).tolist()
    tree = TurnTree()
    order, ways = list(medians_first(len(rows))), {}
    for i in order:
        way = tree.insert(turns[stops[i] - len(words[i]):stops[i]])
        ways[i] = way if i in (0, len(rows) - 1) else way[-1:]
    size = len(tree.turn)
    nodes = {"depth": tree.depth, "words": [0] * size, "n_convs": [0] * size, "conv_id": [None] * size, "ends_sha256": [None] * size,
             "key": [None] * size, "parent_key": [None] * size} | {name: [0] * size for name in ("n_children", "n_leaves", "saved_tokens")}
    length = dict(zip(turns, (w for counts_of_one in words for w in counts_of_one), strict=True))
    nodes["words"] = [length.get(turn, 0) for turn in tree.turn]
    for i, way in ways.items():
        nodes["n_convs"][way[-1]], nodes["conv_id"][way[-1]], nodes["ends_sha256"][way[-1]] = counts[i], lowest[i], ends[i]
    for node in range(size - 1, 0, -1):
        above = tree.parent[node]
        nodes["n_convs"][above] += nodes["n_convs"][node]
        low = nodes["conv_id"][above]
        nodes["conv_id"][above] = nodes["conv_id"][node] if low is None else min(low, nodes["conv_id"][node])
    first, last = set(ways[0]), set(ways[len(rows) - 1])
    nodes["first"], nodes["last"] = [node in first for node in range(size)], [node in last for node in range(size)]
    nodes["open"] = [a or b for a, b in zip(nodes["first"], nodes["last"], strict=True)]
    for node, above in enumerate(tree.parent):
        if nodes["open"][node]:  # so is the one above, and it comes first
            digest = bytes(digests[tree.turn[node]]).ljust(_ID_BYTES, b"\0") if node else b""
            nodes["key"][node] = hashlib.sha256((nodes["key"][above] if node else b"") + digest).digest()[:_ID_BYTES]
        if node:
            nodes["parent_key"][node] = nodes["key"][above]
    return _close(nodes, tree.parent, place)


def _merge_blocks(nodes: pa.Table, place: int, is_last: bool) -> pa.Table:
    """Merges the open nodes of neighbouring blocks. Those at the outer edges stay open, unless nothing lies beyond them."""
    rows = sorted(nodes.select(_NODE_COLUMNS).to_pylist(), key=lambda row: (row["depth"], row["key"]))
    places = [row["place"] for row in rows]
    start, end = min(places), max(places)
    merged = []
    for _, same in groupby(rows, key=lambda row: row["key"]):
        same = list(same)
        node = dict(same[0])
        for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
            node[name] = sum(row[name] for row in same)
        node["conv_id"] = min(row["conv_id"] for row in same)
        node["ends_sha256"] = next((row["ends_sha256"] for row in same if row["ends_sha256"]), None)
        node["first"] = any(row["first"] and row["place"] == start for row in same)
        node["last"] = any(row["last"] and row["place"] == end for row in same)
        node["open"] = not is_last and (node["first"] or node["last"])
        merged.append(node)
    number = {node["key"]: i for i, node in enumerate(merged)}
    parent = [number[node["parent_key"]] if node["parent_key"] is not None else -1 for node in merged]
    return _close({name: [node[name] for node in merged] for name in _NODE_COLUMNS}, parent, place)


def _merger(is_last: bool):
    return lambda key, nodes: _merge_blocks(nodes, key[0].as_py(), is_last)


def _distinct_sequences(conversations: DataFrame) -> DataFrame:
    """(path, words, n_convs, conv_id, ends_sha256) for each distinct sequence of turns.

    The digest over all ids of equal conversations has to take them in order.
    They are joined to texts of neighbouring ids first, so that few rows are left of a very common conversation.
    """
    role, text = (lambda turn: F.coalesce(turn["role"], F.lit(""))), (lambda turn: F.coalesce(turn["text"], F.lit("")))

    def turn_id(turn: Column) -> Column:
        return F.substring(F.sha2(F.concat(F.char_length(role(turn)).cast("string"), F.lit(" "), role(turn), text(turn)), 256), 1, 2 * _ID_BYTES)

    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    keyed = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.unhex(F.array_join(F.transform(turns, turn_id), "")).alias("path"),
        F.transform(turns, lambda turn: F.regexp_count(text(turn), F.lit(r"[^\x20\x09-\x0D]+"))).alias("words"))
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    parts = keyed.groupBy("path", F.floor(F.col("conv_id") / _IDS_PER_PART).alias("part")).agg(
        F.any_value("words").alias("words"), F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.array_join(ids, ",").alias("ids"))

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                yield from zip(*(batch[name].to_pylist() for name in ("path", "words", "n_convs", "conv_id", "ids")), strict=True)

        def sequences():
            for path, same in groupby(rows(), key=lambda row: row[0]):
                digest, total, lowest = hashlib.sha256(), 0, None
                for _, words, n_convs, conv_id, ids in same:
                    digest.update((ids if lowest is None else "," + ids).encode())
                    total, lowest = total + n_convs, conv_id if lowest is None else lowest
                yield path, words, total, lowest, digest.hexdigest()

        schema = pa.schema([("path", pa.binary()), ("words", pa.list_(pa.int32())), ("n_convs", pa.int64()),
                            ("conv_id", pa.int64()), ("ends_sha256", pa.string())])
        yield from _in_batches(sequences(), schema)

    return (parts.repartition("path").sortWithinPartitions("path", "part")
            .mapInArrow(join_ids, "path binary, words array<int>, n_convs long, conv_id long, ends_sha256 string"))


def _in_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    kept = []
    for row in rows:
        kept.append(row)
        if len(kept) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*kept, strict=True), schema.types, strict=True)], schema=schema)
            kept = []
    if kept:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*kept, strict=True), schema.types, strict=True)], schema=schema)


def prefix_trie(conversations: DataFrame, turns_per_block: int = 200_000, blocks_per_merge: int = 256) -> DataFrame:
    """One row per distinct beginning of conversations (conv_id, turns: array of role and text).

    conv_id is the smallest of its members, `depth` the number of turns, and
    parent_conv_id the conv_id of the beginning that is one turn shorter, null
    for the start. Then come n_convs (members), n_children, n_leaves (childless
    nodes from here on), saved_tokens (words that need no second reading if each
    shared turn is read once) and ends_sha256 (digest of the ids that end here,
    in order and joined by commas).

    A null role or text counts as empty, null turns as none. Rows without a
    conv_id are left out, repeated ones each count, other columns are ignored,
    and an empty table gives no rows.
    """
    spark = conversations.sparkSession
    folder = new_work_dir(spark, "prefix-trie")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, turns, block = [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                rows.append(row)
                turns += len(row[1])
                if turns >= turns_per_block:
                    yield from _block_nodes(rows, block).to_batches(50_000)
                    rows, turns, block = [], 0, block + 1
        if rows:
            yield from _block_nodes(rows, block).to_batches(50_000)

    sequences = _distinct_sequences(conversations)
    (sequences.repartitionByRange("path").sortWithinPartitions("path").select("path", "words", "n_convs", "conv_id", "ends_sha256")
     .mapInArrow(build, _NODE).write.parquet(f"{folder}/0"))
    levels = [spark.read.schema(_NODE).parquet(f"{folder}/0")]
    task, block = F.shiftright("place", 32), F.col("place").bitwiseAND((1 << 32) - 1)
    last_task, last_block = levels[0].where("open").agg(F.max(task), F.max(block)).first()
    if last_task is None:
        return _result(levels[0])
    place, places = task * (last_block + 1) + block, (last_task + 1) * (last_block + 1)
    while places:
        places = 0 if places <= blocks_per_merge else -(-places // blocks_per_merge)
        opened = levels[-1].where("open").withColumn("place", place)
        group = F.floor(F.col("place") / blocks_per_merge)
        opened.groupBy(group.alias("group")).applyInArrow(_merger(is_last=not places), _NODE).write.parquet(f"{folder}/{len(levels)}")
        levels.append(spark.read.schema(_NODE).parquet(f"{folder}/{len(levels)}"))
        place = F.col("place")
    nodes = levels[0]
    for level in levels[1:]:
        nodes = nodes.unionByName(level)
    return _result(nodes.where("NOT open"))


def _result(nodes: DataFrame) -> DataFrame:
    """Nodes with the conv_id of parents that were finished after them."""
    salts = F.explode(F.array(*map(F.lit, range(_SALTS))))
    late = nodes.where("key IS NOT NULL").select(F.col("key").alias("parent_key"), F.col("conv_id").alias("late_conv_id"), salts.alias("salt"))
    waiting = nodes.where("parent_key IS NOT NULL").withColumn("salt", F.pmod(F.hash("conv_id", "depth"), F.lit(_SALTS)))
    joined = waiting.join(late, ["parent_key", "salt"]).withColumn("parent_conv_id", F.col("late_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
               F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256")]
    return nodes.where("parent_key IS NULL").select(columns).unionByName(joined.select(columns))
