"""Lossless compression of token-id streams: context mixing with a range coder, in NumPy.

A block cuts its ids into equally long lanes that advance together, one id per lane and
step, and share one adaptive model. The model has three predictors: the id that last
followed the previous two ids (order 2), the one that last followed the previous id
(order 1), and the frequencies of the remaining ids (order 0). Counts of how often each
predictor was right, kept per pair of confidences, mix them into one distribution, which
drives a range coder per lane. Every block starts from an empty model and carries a
checksum, so blocks are decoded independently and damage is noticed.

Layout of a block, little-endian: magic ``LWT1``, then 32-bit CRC of all that follows,
id count, lane count and steps, then the digits used by each lane (uint32) and the lanes'
16-bit digits.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"LWT1"
_HEAD = struct.Struct("<III")
#: Ids below this can be coded; 16-bit ids are what the tokenizers here produce.
ID_LIMIT = 1 << 16

_MIX_BITS, _ID_BITS = 10, 18
_LOW = np.uint64((1 << 32) - 1)
_FULL = np.uint64(1 << 32)
_DIGIT = np.uint64(16)
_FAR_BITS = 18


class _Model:
    """Adaptive id predictions shared by all lanes of one block."""

    def __init__(self):
        self.near = np.zeros(ID_LIMIT, np.int32)  # predicted id * 8 + confidence
        self.far = np.zeros(1 << _FAR_BITS, np.int32)
        self.counts = np.zeros(ID_LIMIT, np.int64)
        self.right = np.tile(np.array([4, 2, 8], np.int64), (64, 1))
        self.pending: list[tuple[np.ndarray, np.ndarray]] = []
        self.step = 0
        self._refresh()

    def _refresh(self) -> None:
        for choices, ids in self.pending:
            self.right += np.bincount(choices, minlength=192).reshape(64, 3)
            self.counts += np.bincount(ids, minlength=ID_LIMIT)
        self.pending = []
        free = (1 << _MIX_BITS) - 3
        share = self.right * free // self.right.sum(axis=1, keepdims=True) + 1
        share[:, 2] += (1 << _MIX_BITS) - share.sum(axis=1)
        self.share = share.astype(np.uint64).ravel()
        self.share_from = (np.cumsum(share, axis=1) - share).astype(np.uint64).ravel()
        free = (1 << _ID_BITS) - ID_LIMIT
        width = self.counts * free // max(int(self.counts.sum()), 1) + 1
        width[0] += (1 << _ID_BITS) - width.sum()
        self.width = width.astype(np.uint64)
        self.width_from = (np.cumsum(width) - width).astype(np.uint64)
        self.id_at = np.repeat(np.arange(ID_LIMIT, dtype=np.uint16), width)

    def predict(self, before: np.ndarray, last: np.ndarray) -> None:
        self.last = last
        self.slot = ((before * 40503 + last) * 2654435761 >> 7) & ((1 << _FAR_BITS) - 1)
        self.far_seen, self.near_seen = self.far[self.slot], self.near[last]
        self.far_id, self.near_id = self.far_seen >> 3, self.near_seen >> 3
        trust = np.where(self.far_id == self.near_id, 0, self.near_seen & 7)
        self.context = ((self.far_seen & 7) * 8 + trust) * 3

    def learn(self, ids: np.ndarray, choice: np.ndarray, rest: np.ndarray) -> None:
        fresh = ids * 8 + 1
        for table, at, seen, guess in (
            (self.far, self.slot, self.far_seen, self.far_id),
            (self.near, self.last, self.near_seen, self.near_id),
        ):
            trust = seen & 7
            table[at] = np.where(
                (guess == ids) & (trust > 0),
                seen + (trust < 7),
                np.where(trust > 1, seen - 1, fresh),
            )
        self.pending.append((self.context + choice, rest))
        self.step += 1
        if self.step % 16 == 0 or self.step in (1, 2, 4, 8):
            self._refresh()


def encode_block(ids: np.ndarray, lane_steps: int = 256) -> bytes:
    """Compress ``ids`` (each below ``ID_LIMIT``) into one self-contained block."""
    n = len(ids)
    if n and int(ids.max()) >= ID_LIMIT:
        raise ValueError(f"ids must be below {ID_LIMIT}")
    lanes = max(1, min(4096, n // lane_steps))
    steps = -(-n // lanes)
    grid = np.zeros(lanes * steps, np.int64)
    grid[:n] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    model = _Model()
    low = np.zeros(lanes, np.uint64)
    span = np.full(lanes, 1 << 48, np.uint64)
    digits = np.zeros((2 * steps + 4, lanes), np.uint32)
    used = np.zeros(lanes, np.int64)
    before = last = np.zeros(lanes, np.int64)
    for now in grid:
        model.predict(before, last)
        far = (model.far_id == now) & (model.far_seen > 0)
        near = (model.near_id == now) & (model.near_seen > 0)
        choice = np.where(far, 0, np.where(near, 1, 2))
        at = model.context + choice
        unit = span >> np.uint64(_MIX_BITS)
        low += unit * model.share_from[at]
        span = unit * model.share[at]
        rest = np.flatnonzero(choice == 2)
        spelled = now[rest]
        unit = span[rest] >> np.uint64(_ID_BITS)
        low[rest] += unit * model.width_from[spelled]
        span[rest] = unit * model.width[spelled]
        while len(small := np.flatnonzero(span < _FULL)):
            digits[used[small], small] = low[small] >> np.uint64(32)
            used[small] += 1
            low[small] = (low[small] & _LOW) << _DIGIT
            span[small] <<= _DIGIT
        model.learn(now, choice, spelled)
        before, last = last, now
    for _ in range(3):
        digits[used, np.arange(lanes)] = low >> np.uint64(32)
        used += 1
        low = (low & _LOW) << _DIGIT
    for row in range(len(digits) - 1, 0, -1):  # carries move to the digit before
        digits[row - 1] += digits[row] >> 16
    held = np.arange(len(digits))[:, None] < used
    payload = digits.astype(np.uint16).T[held.T]
    body = _HEAD.pack(n, lanes, steps) + used.astype("<u4").tobytes() + payload.astype("<u2").tobytes()
    return MAGIC + struct.pack("<I", zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block; raises ValueError when it is damaged."""
    if block[:4] != MAGIC or struct.unpack("<I", block[4:8])[0] != zlib.crc32(block[8:]):
        raise ValueError("damaged token block")
    n, lanes, steps = _HEAD.unpack_from(block, 8)
    used = np.frombuffer(block, "<u4", lanes, 8 + _HEAD.size).astype(np.int64)
    # Lanes read three digits ahead at most, into the lane after them, without effect.
    payload = np.frombuffer(block, "<u2", -1, 8 + _HEAD.size + 4 * lanes)
    payload = np.concatenate([payload, np.zeros(8, "<u2")]).astype(np.uint64)
    at = np.cumsum(used) - used
    code = payload[at] << np.uint64(32) | payload[at + 1] << _DIGIT | payload[at + 2]
    at += 3
    span = np.full(lanes, 1 << 48, np.uint64)
    model = _Model()
    grid = np.empty((steps, lanes), np.int64)
    before = last = np.zeros(lanes, np.int64)
    top = np.uint64((1 << _ID_BITS) - 1)
    for step in range(steps):
        model.predict(before, last)
        unit = span >> np.uint64(_MIX_BITS)
        context = model.context
        choice = (code >= unit * model.share_from[context + 1]).astype(np.int64)
        choice += code >= unit * model.share_from[context + 2]
        picked = context + choice
        code -= unit * model.share_from[picked]
        span = unit * model.share[picked]
        now = np.where(choice == 0, model.far_id, model.near_id).astype(np.int64)
        rest = np.flatnonzero(choice == 2)
        unit = span[rest] >> np.uint64(_ID_BITS)
        spelled = model.id_at[np.minimum(code[rest] // unit, top)].astype(np.int64)
        code[rest] -= unit * model.width_from[spelled]
        span[rest] = unit * model.width[spelled]
        now[rest] = spelled
        while len(small := np.flatnonzero(span < _FULL)):
            code[small] = code[small] << _DIGIT | payload[at[small]]
            at[small] += 1
            span[small] <<= _DIGIT
        model.learn(now, choice, spelled)
        grid[step] = now
        before, last = last, now
    return grid.T.ravel()[:n]
