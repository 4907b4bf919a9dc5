"""Credentials in texts, told apart by who else has them.

A key that turns up with many owners was copied from a manual or a template; one that only its
owner has may open a door. Every candidate is therefore counted over the whole corpus, by the
hash of its value: how many repositories and how many owners hold it.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomwork.llm.staging import lookup
from loomwork.session import stage

#: Kinds with a fixed pattern, then kinds that only count while a few owners have the value.
PATTERN_KINDS = ("assign", "access", "hex")
OWNED_KINDS = ("short", "login", "random", "private_key")
KINDS = PATTERN_KINDS + OWNED_KINDS

_ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_LOGIN = re.compile(r"://[^\s/:@]*:([^\s/@]+)@")
_PRIVATE_KEY = re.compile(r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----([^-]+)-----END ")

#: Long runs, which are searched for the two patterns below or are keys themselves.
_RUN = re.compile("[A-Za-z0-9+/_=-]{16,}")
_ACCESS = re.compile("AKIA[A-Z0-9]{14,}")
_HEX = re.compile("[0-9a-f]{16,}")

#: What people write where a secret belongs.
_PLACEHOLDER = re.compile(r"example|sample|dummy|change_?me|your|test|xxx|\*\*\*|1234567|abcdef", re.I)


def looks_random(value: str) -> bool:
    """Whether capitals, small letters and digits alternate as in generated keys, not in words."""
    kinds = [0 if c.isdigit() else 1 if c.isupper() else 2 if c.islower() else 3 for c in value]
    changes = sum(a != b for a, b in pairwise(kinds))
    return {0, 1, 2} <= set(kinds) and 3 * changes >= len(value)


def looks_live(value: str) -> bool:
    """Whether a value could be in use: no placeholder, and not a few characters repeated."""
    return len(set(value)) >= 6 and not _PLACEHOLDER.search(value)


def find_candidates(text: str) -> list[tuple[int, int, int, str]]:
    """Start, number of the kind, end and value of every candidate, in this order.

    Candidates of the first kinds may overlap. One of the others is left out where it overlaps
    those or an earlier one.
    """
    fixed, owned = [], []
    if "=" in text or ":" in text:
        for match in _ASSIGNED.finditer(text):
            value = match[2]
            if len(value) >= 12:
                fixed.append((match.start(), 0, match.end(), value))
            elif len(value) >= 8 and re.search("[0-9]", value) and re.search("[A-Za-z]", value):
                owned.append((match.start(), 3, match.end(), value))
        owned += [(m.start(), 4, m.end(), m[1]) for m in _LOGIN.finditer(text)]
    for run in _RUN.finditer(text):
        start, end = run.span()
        fixed += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text, start, end)]
        fixed += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text, start, end)]
        if 20 <= end - start <= 200 and looks_random(run[0]):
            owned.append((start, 5, end, run[0]))
    owned += [(m.start(), 6, m.end(), m[1]) for m in _PRIVATE_KEY.finditer(text)]
    fixed.sort()
    starts = [start for start, *_ in fixed]
    reach = list(accumulate((end for _, _, end, _ in fixed), max))
    kept, free_from = [], 0
    for candidate in sorted(owned):
        start, _, end, _ = candidate
        before = bisect_left(starts, end)
        if start >= free_from and (not before or reach[before - 1] <= start):
            kept.append(candidate)
            free_from = end
    return sorted(fixed + kept)


_SPAN = pa.struct(
    [
        ("start", pa.int64()),
        ("kind", pa.int32()),
        ("end", pa.int64()),
        ("value", pa.string()),
        ("plausible", pa.bool_()),
    ]
)


def _scanned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, whole.num_rows, 1000):
            batch = whole.slice(start, 1000)
            # Values leave the texts as hashes only.
            spans = [
                [
                    (first, kind, end, hashlib.sha256(value.encode()).hexdigest()[:32], looks_live(value))
                    for first, kind, end, value in find_candidates(text.as_py() or "")
                ]
                for text in batch.column("text")
            ]
            columns = [batch.column(name) for name in ("doc_id", "repository", "owner")]
            rows = [[dict(zip(_SPAN.names, span)) for span in found] for found in spans]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(rows, pa.list_(_SPAN))], ["doc_id", "repository", "owner", "spans"]
            )


def find_secrets(
    docs: DataFrame, repository: str = "doc_id", owner: str = "source", copied_by: int = 3
) -> DataFrame:
    """Every candidate for a credential in every whole ``text``, with who else has its value.

    ``docs`` needs ``doc_id``, ``text`` and the columns named by ``repository`` and ``owner``;
    other columns are left out. Returns one row per input row, repeated ones too: doc_id and
    ``spans``, an array in the order of start and kind with

    - start and end (code points, end exclusive) and kind, one of ``KINDS``;
    - n_repositories and n_owners that hold the same value, counted over the whole table;
    - status: ``copied`` if at least ``copied_by`` owners have it, as they do examples;
      ``placeholder`` if it doesn't look like a value in use; otherwise ``live``.

    Null text counts as empty. A null repository or owner counts as one of its own. An empty
    table gives an empty table.
    """
    wanted = docs.select(
        "doc_id", F.col(repository).alias("repository"), F.col(owner).alias("owner"), "text"
    )
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in wanted.schema.fields[:3])
    span = "struct<start: bigint, kind: int, end: bigint, value: string, plausible: boolean>"
    scanned = wanted.mapInArrow(_scanned, f"{kept}, spans array<{span}>")
    scanned = stage(scanned.withColumn("row_id", F.monotonically_increasing_id()), "secret-candidates")
    candidates = scanned.select("row_id", "doc_id", "repository", "owner", F.inline("spans"))
    # Copies of a common example are combined before each shuffle, and no key holds them all.
    holders = candidates.select("value", "owner", "repository").distinct()
    holders = holders.groupBy("value", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    holders = stage(
        holders.groupBy("value").agg(
            F.sum("repositories").alias("n_repositories"), F.count(F.lit(1)).alias("n_owners")
        ),
        "secret-holders",
    )
    status = (
        F.when(F.col("n_owners") >= copied_by, "copied")
        .when(F.col("plausible"), "live")
        .otherwise("placeholder")
    )
    numbered = F.struct(
        "start", F.col("kind").alias("kind_no"), "end", "n_repositories", "n_owners", status.alias("status")
    )
    judged = (
        lookup(candidates, holders, "value")
        .groupBy("row_id", "doc_id")
        .agg(F.sort_array(F.collect_list(numbered)).alias("spans"))
    )
    names = F.array(*map(F.lit, KINDS))

    def named(found: Column) -> Column:
        rest = [found[name].alias(name) for name in ("start", "end", "n_repositories", "n_owners", "status")]
        return F.struct(names[found["kind_no"]].alias("kind"), *rest)

    judged = judged.select("doc_id", F.transform("spans", named).alias("spans"))
    nothing = F.array().cast(judged.schema["spans"].dataType)
    clean = scanned.where(F.size("spans") == 0).select("doc_id", nothing.alias("spans"))
    return clean.unionByName(judged)
