"""Token ids of a corpus as raw binary files with constant-time access by document.

A data set is a folder of shards in ascending doc_id order. Each shard is one
file of ids (little-endian, the end id after each document) and one index file.
The index is a minimal perfect hash over the shard's document keys: a few bit
arrays send every key to a slot of its own, and the slot holds the key's
fingerprint, its offset and its length. Keys themselves aren't stored, and a
lookup costs the same however many documents a shard has.

Index file, little-endian: uint32 number of levels, uint32 documents, per level
uint32 bits and the packed bits, then the slots.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import map_stream, stored, texts
from eventide.llm.words import ByteLevelCoder, Remembered, load_tokenizer, split_words
from eventide.session import job_folder

SLOT = np.dtype([("fingerprint", "<u4"), ("start", "<u8"), ("n", "<u4")])
#: Words whose ids a worker remembers; when full it starts afresh.
WORDS_KEPT = 1_500_000


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder that Spark names with or without a scheme."""
    return fs.FileSystem.from_uri(uri if "://" in uri else f"file://{os.path.abspath(uri.removeprefix('file:'))}")


class WordEncoder:
    """Ids of whole texts as bytes, each distinct word encoded once.

    A text that holds a special token's string is encoded whole, as the
    tokenizer gives that string an id of its own.
    """

    def __init__(self, tokenizer: str, dtype: str):
        known = load_tokenizer(tokenizer)
        self.special = [t.content for t in known.get_added_tokens_decoder().values()]
        self.coder = ByteLevelCoder(known)
        kind = np.dtype(dtype)
        self.pack = lambda ids: struct.pack(f"<{len(ids)}{kind.char}", *ids)
        self.words = Remembered(lambda word: self.pack(self.coder(" " + word)), WORDS_KEPT)

    def __call__(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return self.pack(self.coder.whole(text))
        first, *words = split_words(text)
        return self.pack(self.coder(first)) + b"".join(map(self.words.__getitem__, words))


@cache
def word_encoder(tokenizer: str, dtype: str) -> WordEncoder:
    """One encoder for all tasks of a worker."""
    return WordEncoder(tokenizer, dtype)


def _key_hashes(keys: list[str]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(k) for k in keys], np.uint64)


def _spread(hashes: np.ndarray, level: int, bits: int) -> np.ndarray:
    h = (hashes ^ np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ h >> np.uint64(32)) % np.uint64(bits)


def build_index(keys: list[str], starts: list[int], sizes: list[int]) -> bytes:
    """Index file of distinct keys: each level keeps the keys that have a bit of their own, the rest go on."""
    hashes = _key_hashes(keys)
    slots = np.zeros(len(keys), SLOT)
    left, levels, done = np.arange(len(keys)), [], 0
    while len(left):
        bits = 2 * len(left) + 1
        at = _spread(hashes[left], len(levels), bits)
        count = np.bincount(at, minlength=bits)
        alone = count[at] == 1
        placed = left[alone][np.argsort(at[alone])]
        slots[done: done + len(placed)] = list(zip(hashes[placed] >> np.uint64(32), np.take(starts, placed), np.take(sizes, placed), strict=True))
        done += len(placed)
        levels.append(np.uint32(bits).tobytes() + np.packbits(count == 1).tobytes())
        left = left[~alone]
    return np.array([len(levels), len(keys)], "<u4").tobytes() + b"".join(levels) + slots.tobytes()


class Index:
    """Lookups in one index file."""

    def __init__(self, data: bytes):
        n_levels, n = np.frombuffer(data, "<u4", 2)
        at, self.levels, before = 8, [], 0
        for _ in range(n_levels):
            bits = int(np.frombuffer(data, "<u4", 1, at)[0])
            size = -(-bits // 8)
            used = np.unpackbits(np.frombuffer(data, np.uint8, size, at + 4), count=bits)
            rank = np.cumsum(used, dtype=np.int64) - 1 + before
            self.levels.append((bits, used, rank))
            before, at = rank[-1] + 1, at + 4 + size
        self.slots = np.frombuffer(data, SLOT, n, at)

    def find(self, keys: list[str]) -> np.ndarray:
        """Slot of each key, -1 for keys that aren't in the shard."""
        hashes = _key_hashes(keys)
        slot = np.full(len(keys), -1)
        left = np.arange(len(keys))
        for k, (bits, used, rank) in enumerate(self.levels):
            at = _spread(hashes[left], k, bits)
            hit = used[at] == 1
            slot[left[hit]] = rank[at[hit]]
            left = left[~hit]
        known = slot >= 0
        known[known] = self.slots["fingerprint"][slot[known]] == (hashes[known] >> np.uint64(32)).astype(np.uint32)
        return np.where(known, slot, -1)


def _keys(ids: list) -> list[str]:
    """Keys of rows sorted by id: the id, and for a repeated one its turn."""
    turn = accumulate(range(1, len(ids)), lambda n, i: n + 1 if ids[i] == ids[i - 1] else 0, initial=0)
    return [f"{i}#{t}" for i, t in zip(ids, turn)]


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int, dtype: str = "<u2") -> DataFrame:
    """Encode all texts into shards below `folder`; returns one row per shard, in order.

    `tokenizer` is the content of a tokenizers JSON file of the byte-level BPE
    kind. A shard holds one partition of a range partitioning by doc_id, with
    null ids first; every attempt of a task writes files of its own, and only
    those of successful attempts are listed. Memory is bounded by one document
    and 40 bytes per document of a shard.
    """
    def write(parts: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encode, end = word_encoder(tokenizer, dtype), np.array([end_id], dtype).tobytes()
        store, path = open_folder(folder)
        store.create_dir(path)
        name = f"{path}/{uuid.uuid4().hex}"
        ids, sizes = [], []
        with store.open_output_stream(f"{name}.ids") as out:
            for part in parts:
                ids += part["doc_id"].to_pylist()
                for data in map(encode, part["text"].to_pylist()):
                    out.write(data + end)
                    sizes.append(len(data + end) // np.dtype(dtype).itemsize)
        if ids:
            with store.open_output_stream(f"{name}.index") as out:
                out.write(build_index(_keys(ids), list(accumulate(sizes, initial=0))[:-1], sizes))
            yield {"shard": [name.rpartition("/")[2]], "first": [ids[0]], "last": [ids[-1]], "n_docs": [len(ids)], "n_tokens": [sum(sizes)]}

    ordered = texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(map_stream(ordered, write, "shard string, first long, last long, n_docs long, n_tokens long"), "shards").orderBy("first")


def read_token_files(keys: DataFrame, shards: DataFrame, folder: str, end_id: int, dtype: str = "<u2") -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every key, looked up in the shards.

    `keys` has a doc_id per document. start counts the ids of all documents
    before it; ids_crc32 covers the ids as little-endian unsigned 32-bit
    integers. The list of shards (40 bytes each) goes to every task.
    """
    listed = shards.collect()
    firsts = [s["first"] for s in listed]
    before = list(accumulate((s["n_tokens"] for s in listed), initial=0))

    def look_up(parts: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        store, path = open_folder(folder)
        shard, index, ids = None, None, None
        for part in parts:
            docs, turns = part["doc_id"].to_pylist(), part["turn"].to_pylist()
            of = np.array([0 if d is None else bisect_right(firsts, d, lo=1) - 1 for d in docs])
            out: dict = {"doc_id": docs, "start": [], "n_tokens": [], "ids_crc32": []}
            cuts = [0, *(np.flatnonzero(np.diff(of)) + 1).tolist(), len(of)]
            for a, b in zip(cuts, cuts[1:]):
                if of[a] != shard:
                    shard = of[a]
                    name = f"{path}/{listed[shard]['shard']}"
                    with store.open_input_stream(f"{name}.index") as file:
                        index = Index(file.read())
                    ids = store.open_input_file(f"{name}.ids")
                slots = index.slots[index.find([f"{d}#{t}" for d, t in zip(docs[a:b], turns[a:b], strict=True)])]
                for start, n in zip(slots["start"].tolist(), slots["n"].tolist(), strict=True):
                    size = np.dtype(dtype).itemsize
                    data = np.frombuffer(ids.read_at(n * size, start * size), dtype)
                    if len(data) != n or data[-1] != end_id:
                        raise ValueError(f"shard {listed[shard]['shard']} is damaged at {start}")
                    out["start"].append(before[shard] + start)
                    out["n_tokens"].append(n)
                    out["ids_crc32"].append(zlib.crc32(data.astype("<u4").tobytes()))
            yield out

    turns = keys.groupBy("doc_id").count().select("doc_id", F.explode(F.sequence(F.lit(0), F.col("count").cast("int") - 1)).alias("turn"))
    # The keys are small, the files behind them aren't: as many tasks as there are shards.
    placed = turns.repartitionByRange(max(1, len(listed)), "doc_id").sortWithinPartitions("doc_id", "turn")
    return map_stream(placed, look_up, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenize_to_files(docs: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Write all texts as token files in the shared folder, and report each document from them."""
    folder = job_folder(docs.sparkSession, "tokens")
    shards = write_token_files(docs, tokenizer, folder, end_id)
    return read_token_files(docs.select(F.col("doc_id").cast("long").alias("doc_id")), shards, folder, end_id)
