import hashlib
import random
import re
from collections import defaultdict

import pytest

from idlescope.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, key string, place long"


def plain_trie(conversations):
    """The same nodes from dictionaries of whole beginnings."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations:
        path = tuple((role or "", text or "") for role, text in turns or [])
        ends[path].append(conv_id)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
            if depth:
                children[path[:depth - 1]].add(path[:depth])

    def sums(path):
        below = [sums(child) for child in children[path]]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        return sum(b[0] for b in below) or 1, sum(b[1] for b in below) + (len(members[path]) - 1) * words

    return {(min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), len(children[path]), *sums(path),
             hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()) for path, ids in members.items()}


def made_up(n, seed):
    """Invented chats that often begin or are alike, with null and empty parts."""
    pick = random.Random(seed)
    turns = [("user", "one two"), ("assistant", "three"), (None, "four five six"), ("user", None), ("system", ""), ("user", "one  two")]
    return [(pick.randrange(10**6), pick.choice([None, [], *[[pick.choice(turns) for _ in range(pick.randint(1, 6))] for _ in range(9)]])) for _ in range(n)]


@pytest.mark.parametrize("block, merge", [(200_000, 256), (7, 3), (1, 2)])
def test_equals_a_plain_trie_however_blocks_are_cut(spark, block, merge):
    rows = made_up(400, block) + [(5, [("user", "hot")] * 3)] * 150
    frame = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).repartition(5)
    result = [tuple(row) for row in prefix_trie(frame, turns_per_block=block, blocks_per_merge=merge).collect()]
    assert len(result) == len(set(result))
    assert set(result) == plain_trie(rows)


def test_ids_far_apart_are_digested_in_numerical_order(spark):
    rows = [(i * 50_000, [("user", "same")]) for i in range(40)] + [(-3, [("user", "same")])]
    result = prefix_trie(spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA))
    assert {tuple(row) for row in result.collect()} == plain_trie(rows)


def test_no_rows_and_rows_without_turns_or_id(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    frame = spark.createDataFrame([(1, None, "x", 1), (2, [], "x", 1), (None, [("user", "a")], "x", 1)], SCHEMA)
    assert {tuple(row) for row in prefix_trie(frame).collect()} == plain_trie([(1, None), (2, [])])


def test_a_very_long_conversation(spark):
    rows = [(1, [("user", f"word {i % 7}") for i in range(5000)]), (2, [("user", f"word {i % 7}") for i in range(4990)])]
    result = prefix_trie(spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA), turns_per_block=100).collect()
    assert len(result) == 5001
    assert {row["saved_tokens"] for row in result if row["depth"] == 0} == {2 * 4990}
