"""Byte-level BPE encoding by prefix dynamic programming, and decoding.

Merging byte pairs by rank gives every byte string one encoding, and the encoding of each of its
prefixes ends in one certain token. So it is enough to store that last token per prefix: prefix
i ends in token t when t is a suffix of it and t may follow the last token of the prefix before
t. Walking back from the end reads off the encoding. Appending bytes leaves earlier entries as
they are, and after an edit only entries near it are worked out again.
"""

from __future__ import annotations

import base64
import hashlib
import os
from functools import lru_cache
from itertools import chain

import ahocorasick
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from stockyard.llm.batches import map_texts
from stockyard.sources.files import load_table

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
KEPT_CHARS = 4_000_000  # characters of pieces whose encodings a worker remembers before it starts afresh


class BytePairs:
    """A rank table as the lines ``base64(token) rank`` of a .tiktoken file."""

    def __init__(self, ranks_file: bytes):
        self.tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
        self.bytes_of = {rank: token for token, rank in self.tokens.items()}
        self.longest = max(map(len, self.tokens))
        self.suffixes = ahocorasick.Automaton()
        for token, rank in self.tokens.items():
            if self._merged(token) == [rank]:  # others stand for a whole piece only
                self.suffixes.add_word(token.decode("latin-1"), (len(token), rank))
        self.suffixes.make_automaton()
        self._follows: dict[tuple[int, int], bool] = {}

    def _merged(self, data: bytes) -> list[int]:
        """Encode a few bytes by the definition: merge the pair of lowest rank, leftmost first."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while True:
            ranks = [(self.tokens[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.tokens]
            if not ranks:
                return [self.tokens[p] for p in parts]
            _, i = min(ranks)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def follows(self, left: int, right: int) -> bool:
        """Whether an encoding may hold ``right`` directly after ``left``."""
        known = self._follows.get((left, right))
        if known is None:
            if len(self._follows) > 4_000_000:
                self._follows.clear()
            known = self._merged(self.bytes_of[left] + self.bytes_of[right]) == [left, right]
            self._follows[left, right] = known
        return known

    def extend(self, last: list[int], data: bytes, until=None) -> list[int]:
        """Complete ``last``, whose entry i is the last token of ``data[:i + 1]``, to all of ``data``.

        ``until(i)`` may end the walk early, after entry i is known.
        """
        begin = max(0, len(last) - self.longest)
        for at, (length, token) in self.suffixes.iter(data[begin:].decode("latin-1")):
            at += begin
            if at < len(last):
                continue
            if at == length - 1 or self.follows(last[at - length], token):
                last.append(token)
                if until and until(at):
                    break
        return last

    def edit(self, last: list[int], old: bytes, start: int, end: int, new: bytes) -> tuple[bytes, list[int]]:
        """Replace ``old[start:end]`` by ``new``; give the new bytes and their last tokens.

        Once as many entries in a row as the longest token has bytes agree with the old ones,
        all later ones do, and are copied.
        """
        data = old[:start] + new + old[end:]
        shift, agreed = len(data) - len(old), 0

        def settled(at):
            nonlocal agreed
            same = at >= start + len(new) and fresh[at] == last[at - shift]
            agreed = agreed + 1 if same else 0
            return agreed >= self.longest

        fresh = last[:start]
        self.extend(fresh, data, settled)
        return data, fresh + last[len(fresh) - shift:]

    def read_back(self, last: list[int]) -> list[int]:
        """The encoding that the last tokens of all prefixes stand for."""
        ids, at = [], len(last)
        while at:
            ids.append(last[at - 1])
            at -= len(self.bytes_of[ids[-1]])
        return ids[::-1]

    def encode_piece(self, piece: bytes) -> list[int]:
        whole = self.tokens.get(piece)
        return [whole] if whole is not None else self.read_back(self.extend([], piece))

    def decode(self, ids) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


def newer_letters() -> frozenset[str]:
    """Letters and numbers that the regex package knows and tiktoken's older Unicode tables do not."""
    letters = "".join(regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))))
    single = tiktoken.Encoding("letters", pat_str=r"[\p{L}\p{N}]", mergeable_ranks={bytes([i]): i for i in range(256)},
                               special_tokens={})
    return frozenset(letters).difference(single.decode(single.encode_ordinary(letters)))


class TextEncoder:
    """Encodes whole texts, piece by piece of the split pattern."""

    def __init__(self, pairs: BytePairs, pattern: str = SPLIT):
        self.pairs = pairs
        self.pattern = regex.compile(pattern)
        self.newer = newer_letters()
        self.known: dict[str, list[int]] = {}
        self.held = 0  # characters in ``known``

    def split(self, text: str) -> list[str]:
        """The pieces that tiktoken splits a text into: letters too new for it count as symbols."""
        if text.isascii() or self.newer.isdisjoint(text):
            return self.pattern.findall(text)
        plain = text.translate(dict.fromkeys(map(ord, self.newer), "\ue000"))
        return [text[m.start():m.end()] for m in self.pattern.finditer(plain)]

    def encode(self, text: str | None) -> list[int]:
        pieces = self.split(text or "")
        known = self.known
        if self.held > KEPT_CHARS:
            known.clear()
            self.held = 0
        for piece in {*pieces}.difference(known):
            known[piece] = self.pairs.encode_piece(piece.encode("utf-8"))
            self.held += len(piece)
        return list(chain.from_iterable(map(known.__getitem__, pieces)))


@lru_cache(maxsize=2)
def text_encoder(ranks_file: bytes, pattern: str = SPLIT) -> TextEncoder:
    """One encoder per worker process and rank table."""
    return TextEncoder(BytePairs(ranks_file), pattern)


def read_ranks(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """The rank table's file, from ``folder`` or else the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, ranks_file: bytes, pattern: str = SPLIT) -> DataFrame:
    """(doc_id, ids, decoded) per row of ``docs``: its token ids and the bytes they decode to.

    Null and empty texts give no ids; repeated rows are encoded each; an empty table gives no rows.
    """
    held = docs.sparkSession.sparkContext.broadcast(ranks_file)

    def work(columns):
        encoder = text_encoder(held.value, pattern)
        ids = [encoder.encode(text) for text in columns[1]]
        return [columns[0], ids, [encoder.pairs.decode(i) for i in ids]]

    return map_texts(docs, ["doc_id", "text"], "doc_id bigint, ids array<int>, decoded binary", work)


def encoding_digests(docs: DataFrame, ranks_file: bytes, pattern: str = SPLIT) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) per row of ``docs``, made where it is encoded.

    The digests are those of the decimal ids joined by commas and of the decoded bytes.
    """
    held = docs.sparkSession.sparkContext.broadcast(ranks_file)

    def work(columns):
        encoder = text_encoder(held.value, pattern)
        out = ([], [], [])
        for text in columns[1]:
            ids = encoder.encode(text)
            out[0].append(len(ids))
            out[1].append(hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
            out[2].append(hashlib.sha256(encoder.pairs.decode(ids)).hexdigest())
        return [columns[0], *out]

    return map_texts(docs, ["doc_id", "text"],
                     "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string", work)


def encoding_digests_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and digest both."""
    return encoding_digests(load_table(spark, tables_dir, "documents"), read_ranks())
