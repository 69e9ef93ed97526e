"""Range coding of token ids with mixed order-0 to order-2 predictions.

Ids are cut into blocks. Each block starts from the same empty model, has its own checksum, and can be
decoded alone. The model predicts one id from the last two ids and one from the last id, and keeps how
often ids have either byte. How often the two predictions have held, at each confidence, sets the share
of the coding range that goes to them; the rest goes to the byte frequencies. All blocks of a call are
coded in step with each other, one id of each block at a time, which keeps the arithmetic in arrays.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 2_048
MAGIC = b"IDR1"
_SLOTS = 1_024  # remembered contexts of either order in a block
_TOTAL = 12  # bits of the byte frequencies
_REFRESH = {16 << k for k in range(8)}  # ids of a block after which its byte frequencies are set anew
_CONFIDENCE = np.array([0, 1, 0, 2, 1, 3, 2, 3])  # next one, by the present one and whether it was right
_U = np.uint64


class _Model:
    """Predictions and shares for a number of blocks, all at the same id."""

    def __init__(self, blocks: int):
        self.lane = np.arange(blocks)
        self.guess = np.zeros((2, blocks * _SLOTS), np.uint32)  # id, and confidence 0 to 3 above it
        self.held = np.full((2, blocks * 4), 1 << 12, np.int64)  # chance in 1 / 65536, by confidence
        self.seen = np.zeros((2, blocks, 256), np.uint16)
        self.last, self.before = np.zeros(blocks, np.int64), np.zeros(blocks, np.int64)
        self.refresh()

    def refresh(self) -> None:
        counts = np.cumsum(self.seen, axis=2, dtype=np.int64)
        room = (1 << _TOTAL) - 256
        scaled = counts * room // np.maximum(counts[:, :, -1:], 1) + np.arange(1, 257)
        scaled[counts[:, :, -1] == 0] = np.arange(1, 257) * (1 << _TOTAL) // 256
        self.ends = np.concatenate([np.zeros((*scaled.shape[:2], 1), np.int64), scaled], axis=2)
        self.ends[:, :, -1] = 1 << _TOTAL
        self.flat = self.ends.reshape(2, -1)
        self.symbol = None

    def find(self, byte: int, place: np.ndarray) -> np.ndarray:
        """The byte value whose frequency range holds place, for each block."""
        if self.symbol is None:
            values = np.tile(np.arange(256, dtype=np.uint8), len(self.ends[0]))
            self.symbol = [np.repeat(values, np.diff(e, axis=1).ravel()) for e in self.ends]
        return self.symbol[byte][(self.lane << _TOTAL) + place].astype(np.int64)

    def predict(self):
        """Both predicted ids, and the ends of their shares in 65536."""
        one = self.lane * _SLOTS + ((self.last * 40_503 & 0xFFFF) >> 6)
        two = self.lane * _SLOTS + (((self.last * 40_503 + self.before * 30_011) & 0xFFFF) >> 6)
        self.at = two, one
        entries = self.guess[0][two], self.guess[1][one]
        self.ids = [(e & 0xFFFF).astype(np.int64) for e in entries]
        self.sure = [(e >> 16).astype(np.int64) for e in entries]
        self.state = [(self.lane << 2) + s for s in self.sure]
        first = self.held[0][self.state[0]]
        second = first + np.where(self.ids[0] == self.ids[1], 0, (65_536 - first) * self.held[1][self.state[1]] >> 16)
        return self.ids[0], self.ids[1], first, np.minimum(second, 61_440)

    def learn(self, ids: np.ndarray) -> None:
        for k in (0, 1):
            right = (self.ids[k] == ids).astype(np.int64)
            chance = self.held[k][self.state[k]]
            self.held[k][self.state[k]] = chance + ((right * 59_936 + 64 - chance) >> 5)
            # a prediction gives way to the new id once it has lost all confidence
            lost = (self.sure[k] | right) == 0
            sure = _CONFIDENCE[self.sure[k] * 2 + right]
            self.guess[k][self.at[k]] = (self.ids[k] + (ids - self.ids[k]) * lost) | sure << 16
        self.seen[0].reshape(-1)[self.lane * 256 + (ids >> 8)] += 1
        self.seen[1].reshape(-1)[self.lane * 256 + (ids & 255)] += 1
        self.last, self.before = ids, self.last

    def shrink(self, blocks: int) -> None:
        """Keeps the first blocks only."""
        self.lane, self.last, self.before = self.lane[:blocks], self.last[:blocks], self.before[:blocks]


class _Writer:
    """Range coders side by side. Digits may exceed 16 bits until the carries are settled at the end."""

    def __init__(self, blocks: int, steps: int):
        self.low, self.range = np.zeros(blocks, _U), np.full(blocks, (1 << 48) - 1, _U)
        self.digits, self.used = np.zeros((blocks, steps + 3), np.uint32), np.zeros(blocks, np.int64)

    def put(self, start: np.ndarray, size: np.ndarray, bits: int, n: int) -> None:
        """Narrows the first n ranges to size parts from start, of 1 << bits."""
        low, span = self.low[:n], self.range[:n]
        unit = span >> _U(bits)
        low += unit * start.astype(_U)
        span[:] = unit * size.astype(_U)
        full = np.flatnonzero(span < _U(1 << 32))
        self.digits[full, self.used[full]] = low[full] >> _U(32)
        self.used[full] += 1
        low[full] = (low[full] & _U(0xFFFFFFFF)) << _U(16)
        span[full] <<= _U(16)

    def close(self) -> list[bytes]:
        every = np.arange(len(self.low))
        for shift in (32, 16, 0):
            self.digits[every, self.used] = (self.low >> _U(shift)) & _U(0xFFFF if shift < 32 else 0xFFFFFFFF)
            self.used += 1
        while (over := self.digits >> np.uint32(16)).any():
            self.digits &= np.uint32(0xFFFF)
            self.digits[:, :-1] += over[:, 1:]
        digits = self.digits.astype(">u2")
        return [row[:n].tobytes() for row, n in zip(digits, self.used)]


class _Reader:
    def __init__(self, coded: list[bytes]):
        longest = max(map(len, coded)) // 2
        self.digits = np.zeros((len(coded), longest + 4), np.uint64)
        for row, data in zip(self.digits, coded):
            row[:len(data) // 2] = np.frombuffer(data, ">u2")
        self.value = self.digits[:, 0] << _U(32) | self.digits[:, 1] << _U(16) | self.digits[:, 2]
        self.range, self.used = np.full(len(coded), (1 << 48) - 1, _U), np.full(len(coded), 3)

    def place(self, bits: int, n: int) -> np.ndarray:
        return np.minimum(self.value[:n] // (self.range[:n] >> _U(bits)), _U((1 << bits) - 1)).astype(np.int64)

    def take(self, start: np.ndarray, size: np.ndarray, bits: int, n: int) -> None:
        value, span = self.value[:n], self.range[:n]
        unit = span >> _U(bits)
        value -= unit * start.astype(_U)
        span[:] = unit * size.astype(_U)
        full = np.flatnonzero(span < _U(1 << 32))
        value[full] = value[full] << _U(16) | self.digits[full, np.minimum(self.used[full], self.digits.shape[1] - 1)]
        self.used[full] += 1
        span[full] <<= _U(16)


def _code(lengths: np.ndarray, coder: _Writer | _Reader, ids: np.ndarray) -> None:
    """Codes ids (block, position) with a writer, or fills them from a reader. Blocks go from long to short."""
    model, writes, n = _Model(len(lengths)), isinstance(coder, _Writer), len(lengths)
    for i in range(int(lengths[0]) if n else 0):
        while lengths[n - 1] <= i:
            n -= 1
        if n < len(model.lane):
            model.shrink(n)
        if i in _REFRESH:
            model.refresh()
        first_id, second_id, first, second = model.predict()
        rest, base = 65_536 - second, model.lane * 257
        if writes:
            now = ids[:n, i]
            by_first = now == first_id
            by_second = (now == second_id) & ~by_first & (second > first)
            high = now >> 8
        else:
            place = coder.place(16, n)
            by_first = place < first
            by_second = ~by_first & (place < second)
            left = np.maximum(place - second, 0)
            high = model.find(0, np.minimum(((left + 1 << _TOTAL) - 1) // rest, (1 << _TOTAL) - 1))
        guessed = by_first | by_second
        at = base + high
        begin = second + (model.flat[0][at] * rest >> _TOTAL)
        end = second + (model.flat[0][at + 1] * rest >> _TOTAL)
        begin[by_first], end[by_first] = 0, first[by_first]
        begin[by_second], end[by_second] = first[by_second], second[by_second]
        (coder.put if writes else coder.take)(begin, end - begin, 16, n)
        low = now & 255 if writes else model.find(1, coder.place(_TOTAL, n))
        at = base + low
        begin, end = model.flat[1][at], model.flat[1][at + 1]
        begin[guessed], end[guessed] = 0, 1 << _TOTAL
        (coder.put if writes else coder.take)(begin, end - begin, _TOTAL, n)
        if not writes:
            now = ids[:n, i] = np.where(by_first, first_id, np.where(by_second, second_id, high << 8 | low))
        model.learn(now)


def encode(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> bytes:
    """Ids from 0 to 65535 as bytes: a header, each block's id count, coded size and checksum, then the blocks."""
    if len(ids) and (ids.min() < 0 or ids.max() > 0xFFFF):
        raise ValueError("ids must lie between 0 and 65535")
    blocks = -(-len(ids) // block_ids)
    padded = np.zeros(blocks * block_ids, np.int64)
    padded[:len(ids)] = ids
    padded = padded.reshape(blocks, block_ids)
    lengths = np.minimum(block_ids, len(ids) - np.arange(blocks) * block_ids)
    writer = _Writer(blocks, 2 * block_ids)
    _code(lengths, writer, padded)
    coded = writer.close() if blocks else []
    table = np.array([(n, len(data), zlib.crc32(row[:n].astype("<u2").tobytes())) for n, data, row in zip(lengths, coded, padded)], "<u4")
    return MAGIC + struct.pack("<I", blocks) + table.tobytes() + b"".join(coded)


def decode(data: bytes) -> np.ndarray:
    """The ids that encode() wrote. A damaged block raises an error that names it."""
    if data[:4] != MAGIC:
        raise ValueError("not a block file of token ids")
    blocks = struct.unpack_from("<I", data, 4)[0]
    if not blocks:
        return np.empty(0, np.int64)
    lengths, sizes, sums = np.frombuffer(data, "<u4", 3 * blocks, 8).reshape(-1, 3).astype(np.int64).T
    ends = 8 + 12 * blocks + np.cumsum(sizes)
    ids = np.zeros((blocks, lengths.max()), np.int64)
    _code(lengths, _Reader([data[e - n:e] for e, n in zip(ends, sizes)]), ids)
    for i, (row, n, known) in enumerate(zip(ids, lengths, sums)):
        if zlib.crc32(row[:n].astype("<u2").tobytes()) != known:
            raise ValueError(f"block {i} is damaged")
    return np.concatenate([row[:n] for row, n in zip(ids, lengths)])
