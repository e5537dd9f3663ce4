"""An adaptive context-mixing range coder for token ids below 65,536.

Ids are coded in blocks that each start from a fresh model and carry a checksum, so any block can
be read alone. Within a block each id is first one of sixteen symbols: the id that last followed
the two ids before it (order 2), the id that last followed the one before it (order 1), or else
the size class of a new id. Two adaptive distributions of these symbols are mixed, one without context
and one for each previous symbol. A new id's next four bits have an adaptive order-0 distribution per
size class; any bits below those are stored as they are.

Coding is sequential within a block, so many blocks are coded side by side, as the lanes of NumPy
arrays; the result of a block doesn't depend on its neighbours.
"""

from __future__ import annotations

import zlib

import numpy as np

SYMBOLS = 16
SIZE = 1 << 14  # an adaptive distribution's cumulative counts end here
LANES = 2_048  # blocks coded side by side, at most
CONTEXTS = 1_024  # order-1 and order-2 contexts remembered in a block, each
_LEAST = np.uint64(1 << 48)  # the range is kept at or above this
_WORD, _TOP = np.uint64(16), np.uint64(48)
#: Row s: the cumulative distribution that is all but certain of symbol s.
_CERTAIN = np.array([[i if i <= s else SIZE - SYMBOLS + i for i in range(SYMBOLS)] for s in range(SYMBOLS)], np.int16)
_EVEN = (np.arange(SYMBOLS) * (SIZE // SYMBOLS)).astype(np.int16)
#: The size class of each id, which is its symbol when it is new; ids under 32 share the first.
_CLASS = np.maximum(5, np.array([i.bit_length() for i in range(1 << 16)])) - 3
_FIRST = np.array([0, 0, 0, *(1 << (c + 2) for c in range(3, SYMBOLS))])  # smallest id of a class
_BELOW = np.array([0, 0, 1, *(c - 2 for c in range(3, SYMBOLS))])  # bits of an id below its next four


class _Distributions:
    """Adaptive cumulative distributions of sixteen symbols, one per row.

    A row begins with 0, so the entry after a row's last is 0 too, which is 2 ** 16 in 16 bits.
    """

    def __init__(self, rows: int, rate: int):
        self.table, self.rate = np.tile(_EVEN, (rows, 1)), rate
        self.whole_rows = self.table.view("V32").ravel()  # for writing a row as one item

    def rows(self, at: np.ndarray) -> np.ndarray:
        return self.table.take(at, axis=0, mode="clip")

    def learn(self, at: np.ndarray, rows: np.ndarray, certain: np.ndarray) -> None:
        certain = certain - rows
        certain >>= self.rate
        certain += rows
        self.whole_rows[at] = certain.view("V32").ravel()


def _certain(symbol: np.ndarray) -> np.ndarray:
    return _CERTAIN.take(symbol, axis=0, mode="clip")


def _share(flat: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a symbol's share begins and its size, out of 2 ** 16; ``place`` is its place in ``flat``."""
    begin = flat.take(place, mode="clip")
    share = flat.take(place + 1, mode="wrap") - begin
    return begin.astype(np.uint64), share.astype(np.uint64)


def _find(distribution: np.ndarray, value: np.ndarray) -> np.ndarray:
    """The symbol whose share holds ``value``, in each row: how many shares begin up to it, less one."""
    begun = (distribution.ravel() <= value.repeat(SYMBOLS)).view(np.uint64)  # eight flags a number
    return (((begun[::2] + begun[1::2]) * np.uint64(0x0101010101010101)) >> np.uint64(56)).astype(np.int64) - 1


class _Model:
    """The state of every lane: distributions, and the ids last seen after a context."""

    def __init__(self, lanes: int):
        self.lane, self.place = np.arange(lanes), np.arange(lanes) * SYMBOLS
        self.plain = np.tile(_EVEN, (lanes, 1))
        self.after_symbol = _Distributions(lanes * SYMBOLS, 5)
        self.next_four = _Distributions(lanes * SYMBOLS, 4)
        self.order_1 = np.zeros(lanes * CONTEXTS, np.int64)
        self.order_2 = np.zeros(lanes * CONTEXTS, np.int64)
        self.symbol = np.zeros(lanes, np.int64)

    def mixture(self, n: int) -> np.ndarray:
        """The mixed distribution of the next symbol in the first ``n`` lanes, out of 2 ** 16."""
        self.at = self.place[:n] + self.symbol[:n]
        self.row = self.after_symbol.rows(self.at)
        mixed = self.row + self.row
        mixed += self.row
        mixed += self.plain[:n]
        return mixed.view(np.uint16)

    def learn(self, n: int, symbol: np.ndarray) -> None:
        certain = _certain(symbol)
        self.after_symbol.learn(self.at, self.row, certain)
        certain -= self.plain[:n]
        certain >>= 6
        self.plain[:n] += certain
        self.symbol[:n] = symbol


def _contexts(lane: np.ndarray, last: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the order-1 and order-2 context in the tables of ids."""
    spread = last * 40_503
    base = lane * CONTEXTS
    return base + ((spread >> 4) & (CONTEXTS - 1)), base + (((spread + before * 30_011) >> 3) & (CONTEXTS - 1))


def _in_lanes(lengths: list[int]):
    """Groups of block numbers of similar length, longest first."""
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    return [order[i:i + LANES] for i in range(0, len(order), LANES)]


def encode_blocks(blocks: list[np.ndarray]) -> list[bytes]:
    """One payload per block of ids; a payload holds the block's length and checksum."""
    out: list[bytes] = [b""] * len(blocks)
    for group in _in_lanes([len(b) for b in blocks]):
        for i, words in zip(group, _encode_lanes([blocks[i] for i in group]), strict=True):
            ids = np.ascontiguousarray(blocks[i], dtype="<u4")
            out[i] = np.array([len(ids), zlib.crc32(ids)], dtype="<u4").tobytes() + words
    return out


def _encode_lanes(blocks: list[np.ndarray]) -> list[bytes]:
    lengths = [len(b) for b in blocks]
    steps, lanes = max(lengths), len(blocks)
    ids_at = np.zeros((steps + 2, lanes), dtype=np.int64)  # two rows of zeros come before the first id
    for lane, block in enumerate(blocks):
        ids_at[2:len(block) + 2, lane] = block
    if ids_at.max() >= 1 << 16:
        raise ValueError("token ids must be below 65,536")
    model = _Model(lanes)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
    words, at = np.zeros((steps * 3 + 8, lanes), np.uint32), np.zeros(lanes, np.int64)

    active = lanes
    for step in range(steps):
        while lengths[active - 1] <= step:
            active -= 1
        ids = ids_at[step + 2, :active]
        at_1, at_2 = _contexts(model.lane[:active], ids_at[step + 1, :active], ids_at[step, :active])
        symbol = _CLASS[ids]
        symbol[ids == model.order_1[at_1]] = 1
        symbol[ids == model.order_2[at_2]] = 0
        model.order_1[at_1] = ids
        model.order_2[at_2] = ids
        begin, share = _share(model.mixture(active).ravel(), model.place[:active] + symbol)
        part = span[:active] >> _WORD
        begin *= part
        begin += low[:active]
        carried = (begin < low[:active]).nonzero()[0]
        part *= share
        new = (symbol > 1).nonzero()[0]
        if len(new):
            kind, fresh = symbol[new], ids[new]
            below, rows = _BELOW[kind], new * SYMBOLS + kind
            rest = fresh - _FIRST[kind]
            four = rest >> below
            known = model.next_four.rows(rows)
            more, share = _share((known << 2).view(np.uint16).ravel(), model.place[:len(new)] + four)
            piece = part[new] >> _WORD
            more *= piece
            piece *= share
            piece >>= below.astype(np.uint64)
            more += piece * (rest - (four << below)).astype(np.uint64)
            part[new] = piece
            start = begin[new]
            more += start
            begin[new] = more
            over = (more < start).nonzero()[0]
            if len(over):
                carried = np.concatenate([carried, new[over]])
            model.next_four.learn(rows, known, _certain(four))
        if len(carried):  # at most once a lane: the range never exceeds what is left above it
            words[at[carried] - 1, carried] += 1
        model.learn(active, symbol)
        low[:active], span[:active] = begin, part
        short = (part < _LEAST).nonzero()[0]
        while len(short):
            begin, part, row = low[short], span[short], at[short]
            words[row, short] = begin >> _TOP
            at[short] = row + 1
            low[short] = begin << _WORD
            part <<= _WORD
            span[short] = part
            short = short[part < _LEAST]
    for shift in (48, 32, 16, 0):
        words[at, np.arange(lanes)] = (low >> np.uint64(shift)) & np.uint64(0xFFFF)
        at += 1
    used = int(at.max())
    for i in range(used - 1, 0, -1):
        words[i - 1] += words[i] >> 16
    packed = np.ascontiguousarray(words[:used].T).astype("<u2")
    return [packed[lane, :at[lane]].tobytes() for lane in range(lanes)]


def decode_blocks(payloads: list[bytes]) -> list[np.ndarray]:
    """The ids of each payload; ValueError if one doesn't match its checksum."""
    heads = [np.frombuffer(p[:8], dtype="<u4") for p in payloads]
    out: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(payloads)
    for group in _in_lanes([int(h[0]) for h in heads]):
        decoded = _decode_lanes([payloads[i][8:] for i in group], [int(heads[i][0]) for i in group])
        for i, ids in zip(group, decoded, strict=True):
            if zlib.crc32(ids) != heads[i][1]:
                raise ValueError("a block of token ids is damaged: its checksum doesn't match")
            out[i] = ids
    return out


def _decode_lanes(payloads: list[bytes], lengths: list[int]) -> list[np.ndarray]:
    steps, lanes = max(lengths), len(payloads)
    size = max(map(len, payloads)) // 2 + 8
    words = np.zeros((lanes, size), np.uint16)
    for lane, payload in enumerate(payloads):
        found = np.frombuffer(payload[:len(payload) // 2 * 2], dtype="<u2")
        words[lane, :len(found)] = found
    words = words.ravel()
    model, at = _Model(lanes), np.arange(lanes) * size + 4
    code = np.zeros(lanes, np.uint64)
    for i in range(4):
        code = (code << _WORD) | words[at - 4 + i]
    span, out = np.full(lanes, ~np.uint64(0)), np.zeros((steps + 2, lanes), dtype=np.int64)
    most = np.uint64(65_535)

    active = lanes
    for step in range(steps):
        while lengths[active - 1] <= step:
            active -= 1
        at_1, at_2 = _contexts(model.lane[:active], out[step + 1, :active], out[step, :active])
        mixture = model.mixture(active)
        left, part = code[:active], span[:active] >> _WORD
        symbol = _find(mixture, np.minimum(left // part, most).astype(np.uint16))
        begin, share = _share(mixture.ravel(), model.place[:active] + symbol)
        begin *= part
        left -= begin  # in place: also in ``code``
        part *= share
        ids = model.order_1[at_1]
        first = (symbol == 0).nonzero()[0]
        ids[first] = model.order_2[at_2[first]]
        new = (symbol > 1).nonzero()[0]
        if len(new):
            kind = symbol[new]
            below, rows = _BELOW[kind], new * SYMBOLS + kind
            known = model.next_four.rows(rows)
            scaled = (known << 2).view(np.uint16)
            piece, value = part[new] >> _WORD, left[new]
            four = _find(scaled, np.minimum(value // piece, most).astype(np.uint16))
            begin, share = _share(scaled.ravel(), model.place[:len(new)] + four)
            value -= piece * begin
            piece *= share
            piece >>= below.astype(np.uint64)
            rest = np.minimum((value // piece).astype(np.int64), (1 << below) - 1)
            left[new] = value - piece * rest.astype(np.uint64)
            part[new] = piece
            ids[new] = _FIRST[kind] + (four << below) + rest
            model.next_four.learn(rows, known, _certain(four))
        model.order_1[at_1] = ids
        model.order_2[at_2] = ids
        model.learn(active, symbol)
        out[step + 2, :active] = ids
        span[:active] = part
        short = (part < _LEAST).nonzero()[0]
        while len(short):
            row, part = at[short], span[short]
            code[short] = (code[short] << _WORD) | words.take(row, mode="clip")
            at[short] = row + 1
            part <<= _WORD
            span[short] = part
            short = short[part < _LEAST]
    columns = np.ascontiguousarray(out[2:].T).astype("<u4")
    return [columns[lane, :n] for lane, n in enumerate(lengths)]
