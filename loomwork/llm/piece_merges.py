"""Encoding and decoding with merge-type SentencePiece vocabularies."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loomwork.llm.byte_ids import LETTERS, first_half

SPACE = "▁"
#: A word of Latin letters with the space before it, or spaces with all up to the next space;
#: spaces alone, or a line end.
_SEGMENT = re.compile(
    rf"{SPACE}?[{LETTERS}]++(?![^\W_])|{SPACE}*+[^{SPACE}\n]+|{SPACE}+|\n"
)
#: Pieces that would reach across the end of a segment.
_CROSSING = re.compile(rf"[^{SPACE}]{SPACE}|.\n|\n.|[{LETTERS}][\W_]", re.S)
#: Segments up to this length keep their agenda in a plain list.
_SHORT = 50
_NEVER = float("inf")


class PieceEncoder:
    """Merges adjacent symbols in order of the merged piece's score, leftmost first.

    ``model`` is the content of a SentencePiece model file with a BPE vocabulary, identity
    normalisation and byte fallback. Texts are cut where no piece can reach across, each
    distinct segment is merged once, and the library has to agree on it.
    """

    def __init__(self, model: bytes, remembered: int = 800_000):
        import sentencepiece

        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        plain = [i for i in ids if not (library.is_control(i) or library.is_byte(i) or library.is_unknown(i))]
        self._pieces = {library.id_to_piece(i): i for i in plain}
        self._scores = {piece: -library.get_score(i) for piece, i in self._pieces.items()}
        self._bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(map(_CROSSING.search, self._pieces)):
            raise ValueError("the vocabulary has pieces that span words or lines")
        self._known: dict[str, bytes] = {}
        self._remembered = remembered

    def merge(self, segment: str) -> list[int]:
        """Ids of one segment, from an agenda of adjacent pairs ordered by score."""
        symbols = self._merge_short(segment) if len(segment) <= _SHORT else self._merge_long(segment)
        ids: list[int] = []
        for symbol in symbols:
            piece = self._pieces.get(symbol)
            if piece is None:
                ids.extend(self._bytes[b] for b in symbol.encode())
            else:
                ids.append(piece)
        return ids

    def _merge_short(self, segment: str) -> list[str]:
        """The agenda lists the rank of every pair in text order: for few pairs, looking for
        the best one costs less than keeping a heap."""
        score = self._scores.get
        symbols = list(segment)
        agenda = [score(pair, _NEVER) for pair in map(str.__add__, symbols, symbols[1:])]
        while agenda and (best := min(agenda)) < _NEVER:
            at = agenda.index(best)
            symbols[at] += symbols.pop(at + 1)
            del agenda[at]
            if at < len(agenda):
                agenda[at] = score(symbols[at] + symbols[at + 1], _NEVER)
            if at:
                agenda[at - 1] = score(symbols[at - 1] + symbols[at], _NEVER)
        return symbols

    def _merge_long(self, segment: str) -> list[str]:
        """The agenda is a heap, so that the work hardly grows faster than the segment."""
        score = self._scores.get
        symbols: list[str] = list(segment)
        end = len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        agenda = []
        for i, pair in enumerate(map(str.__add__, symbols, symbols[1:])):
            if (rank := score(pair)) is not None:
                agenda.append((rank, i, pair))
        heapify(agenda)
        while agenda:
            _, left, pair = heappop(agenda)
            right = after[left]
            if right == end or not symbols[left] or symbols[left] + symbols[right] != pair:
                continue  # one of the two has been merged elsewhere meanwhile
            symbols[left], symbols[right] = pair, ""
            after[left] = follower = after[right]
            if follower < end:
                before[follower] = left
                if (rank := score(wider := pair + symbols[follower])) is not None:
                    heappush(agenda, (rank, left, wider))
            leader = before[left]
            if leader >= 0 and (rank := score(wider := symbols[leader] + pair)) is not None:
                heappush(agenda, (rank, leader, wider))
        return list(filter(None, symbols))

    def _learn(self, segments: list[str]) -> None:
        if len(self._known) > self._remembered:
            self._known = first_half(self._known)
        line_end = self.merge("\n")
        checked = self.merge(SPACE)  # the library puts a space in front of a text
        new = [s for s in dict.fromkeys(segments) if s not in self._known]
        for segment in new:
            ids = self.merge(segment)
            self._known[segment] = array("i", ids).tobytes()
            checked += line_end
            checked += ids
        # One call checks all new segments: nothing merges across the line ends between them.
        if new and checked != self.library.encode("\n" + "\n".join(new)):
            raise ValueError("the sentencepiece library encodes one of these differently", new)

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as 32-bit integers."""
        if not text:
            return b""
        segments = _SEGMENT.findall(SPACE + text.replace(" ", SPACE))
        try:
            return b"".join(map(self._known.__getitem__, segments))
        except KeyError:
            self._learn(segments)
            return b"".join(map(self._known.__getitem__, segments))


@lru_cache(maxsize=1)
def piece_encoder(model: bytes) -> PieceEncoder:
    """An encoder that the tasks of one Python worker share, with what it remembers."""
    return PieceEncoder(model)


def encode_pieces(docs: DataFrame, model: bytes, end_id: int) -> DataFrame:
    """Piece ids of every whole ``text``, with ``end_id`` behind them, and the text they decode to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null text counts as
    empty. Returns doc_id, ids (array of int) and decoded, one row per input row.
    """

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        decode, end = encoder.library.decode, array("i", [end_id]).tobytes()
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                ids, stops, decoded = [], [0], []
                for text in batch.column(1):
                    own = np.frombuffer(encoder.encode(text.as_py()) + end, np.int32)
                    decoded.append(decode(own.tolist()))
                    ids.append(own)
                    stops.append(stops[-1] + len(own))
                values = np.concatenate(ids) if ids else np.zeros(0, np.int32)
                lists = pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array(values))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), lists, pa.array(decoded, pa.string())],
                    ["doc_id", "ids", "decoded"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encoded, f"doc_id {kind}, ids array<int>, decoded string"
    )
