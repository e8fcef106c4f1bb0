"""The trie of small conversations made up for the test, against one of nested dictionaries."""

import hashlib
import random

import pytest

from trendhouse.llm.conversation_trie import STRETCH, conversation_trie

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, depth int, path string"


def by_prefixes(conversations):
    """Expected rows: every opening with the conversations that have it."""
    members = {}
    for conv_id, turns in conversations:
        turns = tuple((turn or (None, None)) for turn in turns or [])
        turns = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append((conv_id, len(turns)))
    children = {opening: [] for opening in members}
    for opening in members:
        if opening:
            children[opening[:-1]].append(opening)
    leaves, saved = {}, {}
    for opening in sorted(members, key=len, reverse=True):
        leaves[opening] = sum(leaves[child] for child in children[opening]) or 1
        own = (len(members[opening]) - 1) * len(opening[-1][1]) if opening else 0
        saved[opening] = own + sum(saved[child] for child in children[opening])
    for opening, some in members.items():
        ends = ",".join(map(str, sorted(conv_id for conv_id, length in some if length == len(opening))))
        yield (min(some)[0], len(opening), min(members[opening[:-1]])[0] if opening else None, len(some),
               len(children[opening]), leaves[opening], saved[opening], hashlib.sha256(ends.encode()).hexdigest())


def trie(spark, conversations, ranges=4, stretch=STRETCH):
    rows = spark.createDataFrame([(*row, 1, "clash") for row in conversations], SCHEMA)
    names = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")
    earlier = {name: spark.conf.get(name) for name in names}
    for name, value in zip(names, (ranges, "false")):
        spark.conf.set(name, value)
    try:
        return sorted(map(tuple, conversation_trie(rows, stretch).collect()), key=repr)
    finally:
        for name, value in earlier.items():
            spark.conf.set(name, value)


def conversations():
    rng = random.Random(4)
    rows = []
    for conv_id in rng.sample(range(10_000), 400):
        length = rng.choice([0, 1, 2, 3, 5, 9])
        rows.append((conv_id, [(rng.choice(["user", "assistant"]), rng.choice(["hi", "yes", "a longer text"])) for _ in range(length)]))
    rows += [(20_000 + i, [("user", "hot"), ("assistant", "hot answer")]) for i in range(200)]
    deep = [("user", f"turn {i}") for i in range(300)]
    rows += [(30_000 + i, deep[: 300 - 7 * i]) for i in range(20)] + [(30_100 + i, [*deep[:150], ("user", f"{i}")]) for i in range(5)]
    # Odd ones: nulls at each level, texts that could be taken for a role, ids that repeat.
    return rows + [(1, None), (2, []), (3, [None]), (4, [(None, None)]), (5, [("", "")]), (6, [("a", "b:c")]), (7, [("ab", ":c")]),
                   (8, [("user", "😀é" * 100_000)]), (8, [("user", "hot")]), (8, [("user", "hot")])]


@pytest.mark.parametrize("ranges, stretch", [(1, STRETCH), (5, STRETCH), (40, 60), (1, 3)])
def test_trie_equals_that_of_all_prefixes(spark, ranges, stretch):
    """Short stretches make nearly every node one that goes on in the next stretch."""
    rows = conversations()
    assert trie(spark, rows, ranges, stretch) == sorted(by_prefixes(rows), key=repr)


def test_rows_without_id_and_no_rows(spark):
    assert trie(spark, []) == []
    assert trie(spark, [(None, [("user", "x")]), (1, [])]) == sorted(by_prefixes([(1, [])]), key=repr)
