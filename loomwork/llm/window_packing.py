"""Packing of documents into training windows by minimum bin slack.

Whole windows are cut from long documents first. The remainders fill further windows, each
begun with the longest one: a subset-sum table over the others' lengths, kept as the bits of
one integer, finds the multiset that comes closest to the rest of the window, and
backtracking recovers how often each length is used.
Whatever slack is left is closed by cutting one more remainder.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from loomwork.llm.byte_ids import segment_encoder

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long"
)


def closest_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How often to use each length (at most ``counts`` times) to come closest to ``room``
    from below; longer lengths are preferred."""
    reach, mask, layers = 1, (1 << (room + 1)) - 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left > 0 and not reach >> room & 1:
            copies = min(copies, left)
            layers.append((length, copies, reach))
            reach |= reach << length * copies & mask
            left -= copies
            copies *= 2
        if reach >> room & 1:
            break
    target, used = reach.bit_length() - 1, defaultdict(int)
    for length, copies, before in reversed(layers):
        if not before >> target & 1:
            used[length] += copies
            target -= length * copies
    return dict(used)


class Packer:
    """Packs pieces ``(doc_id, start, ids as bytes, doc_tokens)``, holding few of them."""

    def __init__(self, size: int, first_sequence: int):
        self.size, self.sequence = size, first_sequence
        self.pool: dict[int, list[tuple]] = defaultdict(list)
        self.waiting = 0  # ids in the pool
        self.rows: list[tuple] = []

    def add(self, doc_id: int, ids: bytes) -> None:
        total = len(ids) // 4
        whole = total - total % self.size
        for start in range(0, whole, self.size):
            self._emit([(doc_id, start, ids[4 * start : 4 * (start + self.size)], total)])
        if whole < total:
            self._keep((doc_id, whole, ids[4 * whole :], total))

    def _keep(self, piece: tuple) -> None:
        self.pool[len(piece[2]) // 4].append(piece)
        self.waiting += len(piece[2]) // 4

    def _take(self, length: int) -> tuple:
        same = self.pool[length]
        piece = same.pop()
        if not same:
            del self.pool[length]
        self.waiting -= length
        return piece

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            length = len(ids) // 4
            self.rows.append(
                (doc_id, start, length, zlib.crc32(ids), total, self.sequence, offset)
            )
            offset += length
        self.sequence += 1

    def _fill(self, room: int) -> None:
        """Emit one sequence of exactly ``room`` ids from the pool, which holds enough: the
        longest remainder that fits, then those that come closest to filling the rest."""
        longest = max((length for length in self.pool if length <= room), default=0)
        pieces = [self._take(longest)] if longest else []
        rest = room - longest
        used = closest_fill({k: len(v) for k, v in self.pool.items() if k <= rest}, rest)
        pieces += [self._take(length) for length, n in used.items() for _ in range(n)]
        slack = room - sum(len(p[2]) // 4 for p in pieces)
        while slack:
            doc_id, start, ids, total = self._take(max(self.pool))
            pieces.append((doc_id, start, ids[: 4 * slack], total))
            if len(ids) > 4 * slack:
                self._keep((doc_id, start + slack, ids[4 * slack :], total))
            slack = room - sum(len(p[2]) // 4 for p in pieces)
        self._emit(pieces)

    def pack(self, leave: int = 0) -> None:
        """Emit full windows until at most ``leave`` ids (or less than a window) wait."""
        while self.waiting >= max(self.size, leave):
            self._fill(self.size)

    def finish(self) -> None:
        """Emit all that waits; the last, shorter sequences have powers of two as lengths,
        which need no padding."""
        self.pack()
        while self.waiting:
            self._fill(1 << self.waiting.bit_length() - 1)


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048, pool_windows: int = 1024
) -> DataFrame:
    """Pack every whole ``text`` into sequences of ``size`` ids; returns one row per piece.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Each document is
    followed by ``end_id``; null text counts as empty. Every id lies in exactly one piece:
    ``start`` and ``length`` place it in its document, ``sequence_id`` and ``offset`` in its
    sequence. Each task packs what it reads, with up to ``2 * pool_windows`` windows of
    remainders waiting, so nothing is shuffled. Sequence ids are unique, not consecutive.
    Repeated rows are packed like any others; an empty table gives no rows.
    """

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = segment_encoder(tokenizer), end_id.to_bytes(4, "little")
        packer = Packer(size, TaskContext.get().partitionId() << 40)
        names = [field.split()[0] for field in PIECES.split(", ")]

        def rows() -> pa.RecordBatch:
            columns = list(zip(*packer.rows)) or [[]] * len(names)
            packer.rows = []
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc_id, encoder.encode(text.as_py()) + end)
                if packer.waiting >= 2 * pool_windows * size:
                    packer.pack(leave=pool_windows * size)
                    yield rows()
            yield rows()
        packer.finish()
        yield rows()

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECES)
