"""Token ids of whole texts under a byte-level BPE tokenizer, one library call per new word."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from itertools import islice

#: Latin letters, for a character class.
LETTERS = "a-zA-ZÀ-ÖØ-öø-ÿ"

#: A word of Latin letters with the space before it, or white space with all up to the next
#: white space. Byte-level BPE never joins a token across the end of such a part, so encoding
#: these segments one by one gives the ids of the text.
_SEGMENT = re.compile(rf" ?[{LETTERS}]++(?![^\W_])|\s*+\S+|\s+")

#: Python counts these separators as white space and the tokenizer doesn't, so texts that
#: hold one are encoded in one piece.
_SEPARATORS = re.compile("[\x1c-\x1f]")

#: Byte-level vocabularies write each byte as a visible letter: printable ones as they are,
#: the others as the letters from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_HIDDEN = [byte for byte in range(256) if byte not in _PRINTABLE]
_BYTE_LETTERS = {byte: 0x100 + k for k, byte in enumerate(_HIDDEN)}
_SPACE = chr(_BYTE_LETTERS[0x20])


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer's definition as text; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def first_half(known: dict) -> dict:
    """The older half of a memory that is full: common words turn up early."""
    return dict(islice(known.items(), len(known) // 2))


class _Segments(dict):
    """The ids of segments as little-endian 32-bit integers, found when first asked for.

    A full memory becomes the older one, from which segments that turn up again are taken
    over. So frequent ones stay, and rare ones are forgotten.
    """

    def __init__(self, tokenizer, remembered: int):
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._half = remembered // 2
        self._older: dict[str, bytes] = {}

    def __missing__(self, segment: str) -> bytes:
        found = self._older.get(segment)
        if found is None:
            found = array("I", self._ids(segment)).tobytes()
        self[segment] = found
        return found

    def _ids(self, segment: str) -> list[int]:
        if not segment.removeprefix(" ").isalpha():
            return self._tokenizer.encode(segment, add_special_tokens=False).ids
        # One unit for the library's merge rules.
        if segment.isascii():
            letters = segment.replace(" ", _SPACE)
        else:
            letters = segment.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return [token.id for token in self._merge(letters)]

    def make_room(self) -> None:
        if len(self) > self._half:
            self._older = dict(self)
            self.clear()


class SegmentEncoder:
    """Encodes whole texts to little-endian 32-bit ids and remembers recent segments.

    Spark keeps Python workers between tasks, and with them what an encoder remembers: about
    60 MB for the default number of segments.
    """

    def __init__(self, definition: str, remembered: int = 300_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._known = _Segments(Tokenizer.from_str(definition), remembered)

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        segments = [text] if _SEPARATORS.search(text) else _SEGMENT.findall(text)
        self._known.make_room()
        return b"".join(map(self._known.__getitem__, segments))


@lru_cache(maxsize=1)
def segment_encoder(definition: str) -> SegmentEncoder:
    """An encoder that the tasks of one Python worker share, with what it remembers."""
    return SegmentEncoder(definition)
