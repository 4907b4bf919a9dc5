"""Small documents for these tests, made up here, with the odd rows real tables hold."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_texts(seed: int = 3) -> list[str | None]:
    rng = random.Random(seed)
    words = [a + b for a in "ka lo mi tu re san vel".split() for b in "na po di ter gu".split()]
    base = [" ".join(rng.choices(words, k=rng.randint(8, 60))) for _ in range(25)]
    near = []
    for text in base[:8]:
        for _ in range(4):
            parts = text.split()
            parts[rng.randrange(len(parts))] = "Changed"
            near.append(" ".join(parts))
    lines = [f"{a}\n  Shared LINE here\t\n{b}\n\n" for a, b in zip(base, base[1:])]
    odd = [None, "", " ", "\n\n", "a", "A b", "12 % 3", "x" * 30_000, "é日本 ▁ \x00\x1c<|endoftext|>"]
    spaced = [text.replace(" ", "  \t") for text in base[:5]]
    return base + near + lines + odd + spaced + base[:6] + ["word " * 9000]


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    return {7 * i + 1: text for i, text in enumerate(make_texts())}


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, "xx", "s", len(t or "")) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer() -> str:
    from loomwork.llm.byte_ids import read_tokenizer

    return read_tokenizer()


def components(nodes, edges) -> dict:
    """Smallest member reachable from each node, by plain search."""
    near = {n: set() for n in nodes}
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return found
