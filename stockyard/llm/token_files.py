"""Files of token ids: whole documents in ascending order of id, in compressed blocks.

The documents are dealt out by ranges of doc_id, so each task writes one stretch of the order.
A file is a Parquet table; each row holds a run of whole documents: the stretch they belong to, where
the run begins in it, the documents' ids and numbers of tokens, and the token ids in blocks that
``id_coder`` compresses each on its own. Spark commits the files, so a lost executor leaves no
half-written run, and a run is read without any other.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockyard.llm.id_coder import LANES, decode_blocks, encode_blocks
from stockyard.session import new_work_dir
from stockyard.sources.files import load_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0  # appended to every document
BLOCK_IDS = 4_096  # token ids in a block; the last of a run has fewer
RUN_IDS = 16 * BLOCK_IDS  # a run ends with the document with which it reaches this many
KEPT_CHARS = 8_000_000  # characters of words whose encodings a worker remembers before it starts afresh
RUN_SCHEMA = "part int, start bigint, doc_ids array<bigint>, n_tokens array<int>, blocks array<binary>"
#: Single spaces between other characters. The byte-level tokenizer never joins what lies on both
#: sides of such a space, and keeps the space with what follows.
_SEAMS = re.compile(r"(?<=\S) (?=\S)")


class WordEncoder:
    """Encodes texts with a ``tokenizers`` tokenizer, each distinct word once."""

    def __init__(self, tokenizer_json: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one worker a core
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.known: dict[str, bytes] = {}  # with the space before the word
        self.held = 0  # characters in ``known``
        space = self._ids(" ")[0]
        lead = self.tokenizer.id_to_token(int(space))
        self.opens = np.zeros(self.tokenizer.get_vocab_size(), bool)  # tokens that begin with a space
        self.opens[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith(lead)]] = True

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def _learn(self, words: list[str]) -> None:
        """Encode words together, which costs a third, and part them at the tokens that open one."""
        plain = [w for w in words if w.split() == [w]]
        if plain:
            ids = self._ids(" " + " ".join(plain))
            starts = np.flatnonzero(self.opens[ids]).tolist()
            data = ids.tobytes()
            self.known.update((w, data[4 * a:4 * b]) for w, a, b in zip(plain, starts, [*starts[1:], len(ids)], strict=True))
        for word in words:
            if word not in self.known:  # holds white space of its own
                self.known[word] = self._ids(" " + word).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        first, *later = _SEAMS.split(text or "")
        if self.held > KEPT_CHARS:
            self.known.clear()
            self.held = 0
        if fresh := [*{*later}.difference(self.known)]:
            self.held += sum(map(len, fresh))
            self._learn(fresh)
        return np.frombuffer(self._ids(first).tobytes() + b"".join(map(self.known.__getitem__, later)), dtype="<u4")


@lru_cache(maxsize=2)
def _word_encoder(tokenizer_json: bytes) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def _run_rows(part: int, documents):
    """Rows of ``RUN_SCHEMA``, as many at a time as fill the lanes of the coder."""
    start, size, doc_ids, counts, tokens = 0, 0, [], [], []
    waiting, lanes = [], 0

    def coded():
        blocks = iter(encode_blocks([ids[at:at + BLOCK_IDS] for *_, ids in waiting for at in range(0, len(ids), BLOCK_IDS)]))
        return [(part, *run, [next(blocks) for _ in range(0, len(ids), BLOCK_IDS)]) for *run, ids in waiting]

    for doc_id, ids in documents:
        doc_ids.append(doc_id)
        counts.append(len(ids))
        tokens.append(ids)
        size += len(ids)
        if size >= RUN_IDS:
            waiting.append((start, doc_ids, counts, np.concatenate(tokens)))
            lanes += -(-size // BLOCK_IDS)
            start, size, doc_ids, counts, tokens = start + size, 0, [], [], []
            if lanes >= LANES - RUN_IDS // BLOCK_IDS:
                yield coded()
                waiting, lanes = [], 0
    if doc_ids:
        waiting.append((start, doc_ids, counts, np.concatenate(tokens)))
    if waiting:
        yield coded()


def write_token_files(docs: DataFrame, tokenizer_json: bytes, folder: str, end_id: int = END_ID) -> None:
    """Write the ids of every row of ``docs`` (doc_id, text) to ``folder``, which must not exist.

    Each document ends with ``end_id``, so null and empty texts have one id. Rows that share a doc_id
    are all written, ordered by text; an empty table gives a table without rows.
    """
    held = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    arrow = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                       ("n_tokens", pa.list_(pa.int32())), ("blocks", pa.list_(pa.binary()))])

    def run(batches):
        encoder, end = _word_encoder(held.value), np.array([end_id], dtype="<u4")
        documents = ((doc_id, np.concatenate([encoder.encode(text), end])) for batch in batches
                     for at in range(0, batch.num_rows, 500)
                     for doc_id, text in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns), strict=True))
        for rows in _run_rows(TaskContext.get().partitionId(), documents):
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), type=f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, RUN_SCHEMA).write.option("compression", "none").parquet(folder)


def read_token_files(spark: SparkSession, folder: str, finish, schema: str) -> DataFrame:
    """``finish(ids)`` of each document's ids, beside doc_id, start and n_tokens.

    ``start`` counts the ids of all documents before it. ``finish`` returns the values of
    ``schema``; a block that fails its checksum fails the job.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    runs = spark.read.schema(RUN_SCHEMA).parquet(folder)
    # one row a written partition
    sizes = runs.groupBy("part").agg(F.sum(F.aggregate(
        "n_tokens", F.lit(0).cast("bigint"), lambda total, n: total + n)).alias("size")).orderBy("part").collect()
    before, total = {}, 0
    for row in sizes:
        before[row["part"]], total = total, total + row["size"]
    full = f"doc_id bigint, start bigint, n_tokens bigint, {schema}"
    arrow = to_arrow_schema(StructType.fromDDL(full))

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, LANES * BLOCK_IDS // RUN_IDS):
                rows = batch.slice(at, LANES * BLOCK_IDS // RUN_IDS).to_pylist()
                out, decoded = [], iter(decode_blocks([block for r in rows for block in r["blocks"]]))
                for row in rows:
                    ids = np.concatenate([next(decoded) for _ in row["blocks"]])
                    start = before[row["part"]] + row["start"]
                    for doc_id, n in zip(row["doc_ids"], row["n_tokens"], strict=True):
                        own, ids = ids[:n], ids[n:]
                        out.append((doc_id, start, n, *finish(own)))
                        start += n
                yield pa.RecordBatch.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(
                    zip(*out, strict=True), arrow, strict=True)], schema=arrow)

    return runs.mapInArrow(run, full)


def token_file_checksums(docs: DataFrame, tokenizer_json: bytes, folder: str) -> DataFrame:
    """Write ``docs`` to token files and give (doc_id, start, n_tokens, ids_crc32) as read from them."""
    write_token_files(docs, tokenizer_json, folder)
    return read_token_files(docs.sparkSession, folder, lambda ids: (zlib.crc32(np.ascontiguousarray(ids)),),
                            "ids_crc32 bigint")


def token_file_checksums_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to files, read them back, and give each document's checksum."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "rb") as file:
        tokenizer_json = file.read()
    return token_file_checksums(load_table(spark, tables_dir, "documents"), tokenizer_json,
                                new_work_dir(spark, "token-files"))
