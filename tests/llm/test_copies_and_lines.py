import hashlib
from collections import Counter, defaultdict

import pytest

from loomwork.llm import staging
from loomwork.llm.exact_copies import exact_copy_groups
from loomwork.llm.repeated_lines import drop_repeated_lines
from loomwork.llm.staging import lookup, table_bytes

SPACE = " \t\n\x0b\x0c\r"


@pytest.mark.parametrize("first_digit", [2, 64])
def test_exact_copies_match_plain_grouping(docs, texts, first_digit):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        bare = "".join(c for c in text or "" if c not in SPACE)
        groups[bare].append((-len(text or ""), doc_id))
    expected = {}
    for bare, own in groups.items():
        keep = min(own)[1]
        digest = hashlib.sha256(bare.encode()).hexdigest()
        expected |= {i: (i, keep, len(own), i == keep, digest) for _, i in own}
    clashing = docs.withColumnRenamed("n_chars", "digit").withColumnRenamed("lang", "rest")
    found = exact_copy_groups(clashing, first_digit).collect()
    assert {r.doc_id: tuple(r) for r in found} == expected


def test_exact_copies_of_nothing(no_docs):
    assert exact_copy_groups(no_docs).count() == 0


@pytest.mark.parametrize("least", [2, 10])
def test_repeated_lines_match_plain_counting(docs, texts, least):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(SPACE).translate(lower)
    seen = Counter(k for t in texts.values() for k in {key(x) for x in (t or "").split("\n")})
    clashing = docs.withColumnRenamed("lang", "key").withColumnRenamed("source", "line")
    rows = {r.doc_id: r for r in drop_repeated_lines(clashing, least).collect()}
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (key(x) and seen[key(x)] >= least)]
        r = rows[doc_id]
        assert (r.n_lines, r.n_dropped, r.text) == (
            len(lines), len(lines) - len(kept), "\n".join(kept)
        )
        assert r.key == "xx"


def test_repeated_rows_count_as_one_document(spark):
    rows = [(1, "same\na"), (1, "same\na"), (2, "same\nb"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert drop_repeated_lines(docs, 3).where("n_dropped > 0").count() == 0
    assert sorted(r.text for r in drop_repeated_lines(docs, 2).collect()) == ["", "a", "a", "b"]
    assert drop_repeated_lines(docs.limit(0), 2).count() == 0


def test_a_long_document_of_repeated_lines_takes_one_pass(spark):
    rows = [(k, "common line\nown\n" * (100_000 if k < 2 else 1), k, k) for k in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_hash int, dropped_lines int")
    found = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    assert found[0].n_dropped == 200_000 and found[0].text == ""
    assert {(r.text_hash, r.dropped_lines) for r in found.values()} == {(k, k) for k in range(12)}


def test_wide_lookup_tables_are_not_broadcast(spark, monkeypatch):
    wide = spark.range(100).selectExpr("id", "repeat('x', 5000) AS value", "sequence(0, 99) AS numbers")
    assert 100 * 5800 <= table_bytes(wide) <= 100 * 5900
    monkeypatch.setattr(staging, "BROADCAST_BYTES", 100 * 5000)
    big = spark.range(1000)
    assert "ResolvedHint" not in lookup(big, wide, "id")._jdf.queryExecution().analyzed().toString()
    assert "ResolvedHint" in lookup(big, wide.select("id"), "id")._jdf.queryExecution().analyzed().toString()
