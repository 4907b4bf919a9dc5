import hashlib
import random
import re

import pytest

from loomwork.llm.middle_filling import (
    digest_outputs,
    frame_texts,
    move_middles,
    read_outputs,
    unit_starts,
)

UNIT = re.compile("[A-Za-z]+|[^A-Za-z]", re.DOTALL)


def expected_row(doc_id, text):
    """The rule applied to the list of units."""
    units = UNIT.findall(text or "")
    n = len(units)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return n, "plain", None, None, text or ""
    first, second = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:first], units[first:second], units[second:]))
    if h4 % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def odd_texts(texts):
    """Documents of all kinds with letters and signs mixed, made up for these tests."""
    rng = random.Random(5)
    signs = ["ab", "Z", " ", "\n", "é", "日", "\U0001f600", "<", "P", ">", "<S", "K", "\x00"]
    mixed = ["".join(rng.choices(signs, k=rng.randint(1, 60))) for _ in range(300)]
    marked = ["a <P> b", "<S>", "<M", "x<M>"]
    return texts | {10_000 + i: text for i, text in enumerate(mixed + marked)}


@pytest.mark.parametrize("frame_chars", [7, 1 << 16])
def test_texts_are_cut_and_restored(spark, odd_texts, frame_chars):
    few = {i: t for i, t in odd_texts.items() if frame_chars > 7 or len(t or "") < 2000}
    docs = spark.createDataFrame([*few.items()], "doc_id long, text string").repartition(3)
    moved = move_middles(frame_texts(docs, frame_chars)).cache()
    results = {r.doc_id: r.text for r in read_outputs(moved).collect()}
    digests = {r.doc_id: r for r in digest_outputs(moved).collect()}
    assert results.keys() == digests.keys() == few.keys()
    for doc_id, text in few.items():
        *columns, output = expected_row(doc_id, text)
        row = digests[doc_id]
        assert [row.n, row.form, row.prefix_chars, row.middle_chars] == columns
        assert results[doc_id] == output
        assert row.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert {row.form for row in digests.values()} == {"plain", "psm", "spm"}


def test_only_a_run_of_letters_is_one_unit():
    assert unit_starts("ab1cKé d").tolist() == [True, False, True, True, False, True, True, True]
    assert unit_starts("ab", joined=True).tolist() == [False, False]


def test_repeated_rows_null_ids_and_other_columns(spark, no_docs):
    rows = [(1, "one two", "x"), (1, "one two", "x"), (None, "three four", None), (2, None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, frames string")
    found = digest_outputs(move_middles(frame_texts(docs))).collect()
    assert sorted(r.doc_id or 0 for r in found) == [0, 1, 1, 2]
    texts = {hashlib.sha256((text or "").encode()).hexdigest() for _, text, _ in rows}
    assert {r.restored_sha256 for r in found} == texts
    assert digest_outputs(move_middles(frame_texts(no_docs))).count() == 0


def test_another_seed_cuts_elsewhere(docs):
    stored = frame_texts(docs)
    first, second = (
        {r.doc_id: r.prefix_chars for r in move_middles(stored, seed=seed).collect()} for seed in (1, 2)
    )
    assert first != second
