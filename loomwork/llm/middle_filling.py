"""Fill-in-the-middle training texts, cut from a store of seekable compressed frames.

A text is stored as independent zstandard frames, each with the numbers of units and code
points before it. To cut a text, only the frames that hold a cut are decompressed; all others
move to their new place as they are. The frames of a result, one after another, are a valid
zstandard stream.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

#: What stands before the three parts of a text.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Rows handled at a time within an Arrow batch.
_ROWS = 500

_FRAME = pa.struct(
    {"units": pa.int64(), "chars": pa.int64(), "joined": pa.bool_(), "data": pa.binary()}.items()
)

#: Types of the columns behind doc_id, for Spark and for Arrow.
_TYPES = {
    "n": ("bigint", pa.int64()),
    "marked": ("boolean", pa.bool_()),
    "frames": (
        "array<struct<units: bigint, chars: bigint, joined: boolean, data: binary>>",
        pa.list_(_FRAME),
    ),
    "form": ("string", pa.string()),
    "prefix_chars": ("bigint", pa.int64()),
    "middle_chars": ("bigint", pa.int64()),
    "output": ("array<binary>", pa.list_(pa.binary())),
    "text": ("string", pa.string()),
    "output_sha256": ("string", pa.string()),
    "restored_sha256": ("string", pa.string()),
}


def unit_starts(text: str, joined: bool = False) -> np.ndarray:
    """Which code points begin a unit: a run of the letters A-Z and a-z, or any other one.

    ``joined`` says that the text goes on behind a letter.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    letter = (codes | 32) - 97 < 26
    before = np.concatenate([[joined], letter[:-1]])
    return ~(letter & before)


def pack_text(text: str, frame_chars: int, compress) -> tuple[int, list[dict]]:
    """Number of units in ``text``, and its frames of up to ``frame_chars`` code points."""
    units, frames, joined = 0, [], False
    for start in range(0, len(text), frame_chars):
        part = text[start : start + frame_chars]
        data = compress(part.encode())
        frames.append({"units": units, "chars": start, "joined": joined, "data": data})
        units += int(np.count_nonzero(unit_starts(part, joined)))
        joined = part[-1].isascii() and part[-1].isalpha()
    return units, frames


def frame_texts(docs: DataFrame, frame_chars: int = 1 << 16) -> DataFrame:
    """Store every whole ``text`` as compressed frames.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out. Returns one row per
    input row, repeated ones too: doc_id, ``n`` (units in the text), ``marked`` (the text
    itself holds a mark of a part) and ``frames``. Null text counts as empty, which has no
    frames. An empty table gives an empty table.
    """

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor().compress
        for whole in batches:
            for start in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(start, _ROWS)
                counts, marked, stored = [], [], []
                for value in batch.column(1):
                    text = value.as_py() or ""
                    n, frames = pack_text(text, frame_chars, compress)
                    counts.append(n)
                    marked.append(any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)))
                    stored.append(frames)
                yield _batch(batch.column(0), names, counts, marked, stored)

    names = "n marked frames"
    return docs.select("doc_id", "text").mapInArrow(packed, _schema(docs, names))


def _schema(df: DataFrame, names: str) -> str:
    kind = df.schema["doc_id"].dataType.simpleString()
    return ", ".join([f"doc_id {kind}", *(f"{name} {_TYPES[name][0]}" for name in names.split())])


def _batch(ids: pa.Array, names: str, *columns: list) -> pa.RecordBatch:
    """Rows of doc_id, given as it came, and the named columns."""
    arrays = [pa.array(values, _TYPES[name][1]) for name, values in zip(names.split(), columns)]
    return pa.RecordBatch.from_arrays([ids, *arrays], ["doc_id", *names.split()])


def cut_frames(frames: list[dict], n: int, cuts: tuple[int, int], compress, decompress):
    """Cut a text behind the given numbers of units.

    Returns the frames of the three parts and the numbers of code points before the cuts.
    """
    firsts = [frame["units"] for frame in frames]
    opened: dict[int, str] = {}
    places = []
    for units in cuts:
        # The last frame with as many units before it; the frames before that one hold no
        # further start of a unit.
        at = bisect_right(firsts, units) - 1
        if at not in opened:
            opened[at] = decompress(frames[at]["data"]).decode()
        if units == n:
            places.append((at, len(opened[at])))
        else:
            starts = np.flatnonzero(unit_starts(opened[at], frames[at]["joined"]))
            places.append((at, int(starts[units - firsts[at]])))
    parts: list[list[bytes]] = [[], [], []]
    part = 0
    for at, frame in enumerate(frames):
        offsets = [offset for index, offset in places if index == at]
        if not offsets:
            parts[part].append(frame["data"])
            continue
        text = opened[at]
        edges = [0, *offsets, len(text)]
        for k, (start, stop) in enumerate(zip(edges, edges[1:])):
            if k:
                part += 1
            if stop > start:
                whole = stop - start == len(text)
                parts[part].append(frame["data"] if whole else compress(text[start:stop].encode()))
    return parts, [frames[at]["chars"] + offset for at, offset in places]


def move_middles(
    stored: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20
) -> DataFrame:
    """Cut stored texts in three and put the middle last.

    ``stored`` comes from ``frame_texts``. Both cuts follow from a SHA-256 hash of ``seed``
    and doc_id, so a run can be repeated, and another seed gives other cuts. So does the form:

    - ``plain``: the text as it is, for ``plain_percent`` of the documents, empty texts and
      those that hold a mark themselves;
    - ``spm``: suffix, prefix, middle, for ``suffix_first_percent`` of the others;
    - ``psm``: prefix, suffix, middle, for the rest.

    Returns one row per input row: doc_id, n, form, prefix_chars and middle_chars (code
    points; null if plain) and ``output``, the result's frames in order. A mark has a frame of
    its own. A null doc_id is hashed as empty text.
    """

    def moved(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor().compress
        decompress = zstandard.ZstdDecompressor().decompress
        marks = [compress(mark.encode()) for mark in (PREFIX, SUFFIX, MIDDLE)]
        for whole in batches:
            for start in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(start, _ROWS)
                rows = []
                for doc_id, n, marked, frames in zip(*(c.to_pylist() for c in batch.columns)):
                    name = f"{seed}:{'' if doc_id is None else doc_id}"
                    digest = hashlib.sha256(name.encode()).hexdigest()
                    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
                    if not n or marked or h3 % 100 >= 100 - plain_percent:
                        rows.append((n, "plain", None, None, [f["data"] for f in frames]))
                        continue
                    cuts = sorted((h1 % (n + 1), h2 % (n + 1)))
                    parts, (first, second) = cut_frames(frames, n, cuts, compress, decompress)
                    prefix, middle, suffix = parts
                    prefix, suffix = [marks[0], *prefix], [marks[1], *suffix]
                    form = "spm" if h4 % 100 < suffix_first_percent else "psm"
                    head = suffix + prefix if form == "spm" else prefix + suffix
                    rows.append((n, form, first, second - first, [*head, marks[2], *middle]))
                yield _batch(batch.column(0), names, *map(list, zip(*rows)))

    names = "n form prefix_chars middle_chars output"
    return stored.select("doc_id", "n", "marked", "frames").mapInArrow(moved, _schema(stored, names))


def restored_order(form: str, output: list[bytes], decompress) -> list[bytes]:
    """The frames of a result in the order of the original text, without the marks."""
    if form == "plain":
        return output
    parts: dict[str, list[bytes]] = {}
    for frame in output:
        if zstandard.frame_content_size(frame) == len(PREFIX):
            content = decompress(frame).decode("utf-8", "replace")
            if content in (PREFIX, SUFFIX, MIDDLE):
                part = parts[content] = []
                continue
        part.append(frame)
    return parts[PREFIX] + parts[MIDDLE] + parts[SUFFIX]


def read_outputs(moved: DataFrame) -> DataFrame:
    """The results of ``move_middles`` as plain text: doc_id, form, text."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        for whole in batches:
            for start in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(start, _ROWS)
                texts = [
                    b"".join(map(decompress, frames)).decode() for frames in batch.column(2).to_pylist()
                ]
                yield _batch(batch.column(0), names, batch.column(1).to_pylist(), texts)

    names = "form text"
    return moved.select("doc_id", "form", "output").mapInArrow(read, _schema(moved, names))


def digest_outputs(moved: DataFrame) -> DataFrame:
    """SHA-256 of each result of ``move_middles`` and of the text put together again from it.

    Frames are decompressed one at a time, so no text is held as a whole. Returns the columns
    of ``moved`` with ``output_sha256`` and ``restored_sha256`` in place of ``output``.
    """

    def digested(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress

        def digest(frames: list[bytes]) -> str:
            found = hashlib.sha256()
            for frame in frames:
                found.update(decompress(frame))
            return found.hexdigest()

        for whole in batches:
            for start in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(start, _ROWS)
                *kept, outputs = (column.to_pylist() for column in batch.columns[1:])
                texts = [restored_order(form, out, decompress) for form, out in zip(kept[1], outputs)]
                digests = [*map(digest, outputs)], [*map(digest, texts)]
                yield _batch(batch.column(0), names, *kept, *digests)

    kept_names = "n form prefix_chars middle_chars"
    names = f"{kept_names} output_sha256 restored_sha256"
    columns = moved.select("doc_id", *kept_names.split(), "output")
    return columns.mapInArrow(digested, _schema(moved, names))
