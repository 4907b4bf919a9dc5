import hashlib
import random
import re
from collections import defaultdict

import pytest

from loomwork.llm.prefix_trie import prefix_trie, roll_up

TURNS = "conv_id long, turn long, role string, text string"


def expected_nodes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """The trie by plain loops over all beginnings."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id in sorted(conversations):
        path = tuple(conversations[conv_id])
        ends[path].append(conv_id)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
            if depth:
                children[path[: depth - 1]].add(path[:depth])
    below = defaultdict(lambda: [0, 0])
    for node, ids in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            below[node[:depth]][0] += node not in children
            below[node[:depth]][1] += (len(ids) - 1) * words
    return {
        (
            ids[0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(ids),
            len(children[node]) if node in children else 0,
            *below[node],
            hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest(),
        )
        for node, ids in members.items()
    }


def as_rows(conversations):
    return [(c, k, *turn) for c, turns in conversations.items() for k, turn in enumerate(turns)]


@pytest.fixture(scope="module")
def conversations():
    """Chat turns made up for these tests: short ones with few contents, one long one, and
    many that are the same."""
    rng = random.Random(4)
    contents = [("user", "a b"), ("user", "a  b c"), ("bot", ""), ("bot", "one\ttwo three")]
    made = {3 * i - 40: rng.choices(contents, k=rng.randint(1, 7)) for i in range(150)}
    made |= {10_000 + i: [("user", "same"), ("bot", "same here")] for i in range(700)}
    return made | {-500: [("user", f"turn {i}") for i in range(900)]}


@pytest.mark.parametrize("part_turns", [10, 300, 10_000_000])
def test_nodes_match_a_plain_trie(spark, conversations, part_turns):
    turns = spark.createDataFrame(as_rows(conversations), TURNS).repartition(5)
    without_turns = spark.createDataFrame([(7_777,), (8_888,), (-40,), (None,)], "conv_id int")
    found = prefix_trie(turns, without_turns, part_turns).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == expected_nodes(conversations | {7_777: [], 8_888: []})


def test_odd_rows(spark):
    rows = [
        (1, None, "user", "first", 0),
        (1, 5, None, None, 0),
        (1, 5, None, None, 0),  # a repeated row is a turn of its own
        (2, 1, "user", "first", 0),
        (None, 1, "user", "nobody's", 0),
    ]
    turns = spark.createDataFrame(rows, TURNS + ", prefix int")
    expected = expected_nodes({1: [("user", "first"), ("", ""), ("", "")], 2: [("user", "first")]})
    assert set(map(tuple, prefix_trie(turns).collect())) == expected
    assert prefix_trie(turns.limit(0)).count() == 0


def test_roll_up_of_chains_stars_and_forests():
    rng = random.Random(6)
    for shape in ("chain", "star", "random", "forest"):
        n = 3000
        parents = [-1]
        for node in range(1, n):
            choices = {"chain": node - 1, "star": 0, "random": rng.randrange(node)}
            parents.append(choices.get(shape, rng.randrange(-1, node)))
        values = [(rng.randrange(9), 1) for _ in parents]
        expected = [list(value) for value in values]
        for node in reversed(range(n)):
            if parents[node] >= 0:
                for k in (0, 1):
                    expected[parents[node]][k] += expected[node][k]
        sizes = [size for _, size in expected]
        assert roll_up(parents, sizes, values) == expected
