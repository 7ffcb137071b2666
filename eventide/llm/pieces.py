"""SentencePiece encoding and decoding with a relational lattice.

All words of the corpus are encoded in Spark. Texts are cut wherever no piece of
the model holds both neighbouring characters, since no merge can cross such a
place. Every substring of a part, up to the longest piece, is joined to the table
of pieces; the matches are the edges of the part's lattice, and a fold over them
keeps the path that the model's merges take. Merging is greedy, so the fold goes
through the edges in the order of the merges, which each piece knows from its own
merging, and takes those that join two parts of the path so far.

Documents are dealt into shares of bounded size. Each share asks for the ids of
its distinct parts, each distinct part gets one lattice, and the ids go back to
the shares that asked. Texts and ids travel as compressed tables. Unknown
characters are written as bytes. Only runs of over `LONGEST_WORD` characters
without any cut are left to the sentencepiece library.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import BATCH_ROWS, map_batches, map_stream, texts
from eventide.llm.words import Remembered

SPACE = "▁"
#: Characters of the longest part that is given a lattice; the fold has one bit for each.
LONGEST_WORD = 64
#: Up to this many lattice tasks, each share brings eight, so that a task holds few edges; later shares have fewer new parts and bring two.
LATTICE_TASKS = 256
#: Characters of the texts that share one list of distinct parts.
SHARE_CHARS = 32_000_000
#: Bytes of a partition's rows that are packed at once.
PACK_BYTES = 16_000_000
#: Bytes of the texts that are cut into parts at once.
SLICE_BYTES = 1_000_000
#: Parts without a lattice whose ids a worker remembers; when full it starts afresh.
OTHERS_KEPT = 100_000
IDS = pa.list_(pa.int32())


@cache
def load_model(data: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=data)


@cache
def plain_pieces(data: bytes) -> dict[str, int]:
    """Pieces that stand for text, with their ids."""
    known = load_model(data)
    return {known.id_to_piece(i): i for i in range(known.get_piece_size()) if not (known.is_control(i) or known.is_byte(i) or known.is_unknown(i))}


@cache
def neighbours(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A number for each character, and for each two numbers whether some piece holds them side by side."""
    pairs = {pair for piece in plain_pieces(data) for pair in pairwise(map(ord, piece))}
    chars = sorted({c for pair in pairs for c in pair})
    number = np.zeros(sys.maxunicode + 1, np.int32)
    number[chars] = np.arange(1, len(chars) + 1)
    joined = np.zeros((len(chars) + 1, len(chars) + 1), bool)
    for a, b in pairs:
        joined[number[a], number[b]] = True
    return number, joined


def marked(text: str) -> str:
    """A text as the model sees it: with a space before it, and space marks for spaces."""
    return SPACE + text.replace(" ", SPACE) if text else ""


def cut(texts: list[str], model: bytes) -> tuple[pa.StringArray, np.ndarray]:
    """The texts' parts that no merge can cross, all in a row, and the places in that row where texts begin and end."""
    number, joined = neighbours(model)
    seen = list(map(marked, texts))
    ends, whole = np.cumsum([0, *map(len, seen)]), "".join(seen)
    chars = number[np.frombuffer(whole.encode("utf-32-le"), np.uint32)]
    borders = np.ones(len(chars) + 1, bool)
    borders[1:-1] = ~joined.ravel()[chars[:-1] * len(joined) + chars[1:]]
    borders[ends] = True
    at = np.flatnonzero(borders)
    data = np.frombuffer(whole.encode(), np.uint8)
    first_bytes = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    parts = pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(first_bytes[at].astype(np.int32)), pa.py_buffer(data))
    return parts, np.searchsorted(at, ends)


def _merging(piece: str, score: dict[str, float], rank: dict[float, int]) -> tuple[int, list[int]] | None:
    """Where the piece's last merge joins it, and its turn among all merges.

    The best-ranking merge comes first, of equal ones the leftmost. A merge waits
    for the last of those inside its piece and then comes at once if it goes
    before that one. The turn lists these waits, each as rank and place in one
    number; turns compare like words in a dictionary.
    """
    parts, waits, size = list(piece), [], 0
    while len(parts) > 1:
        merged = [score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
        k = int(np.argmax(merged))
        if merged[k] == -np.inf:
            return None  # the merges never lead to this piece
        wait = rank[merged[k]] * LONGEST_WORD + sum(map(len, parts[:k]))
        while waits and waits[-1] < wait:
            waits.pop()
        waits.append(wait)
        size = len(parts[k])
        parts[k: k + 2] = [parts[k] + parts[k + 1]]
    return size, waits


def piece_table(spark: SparkSession, model: bytes) -> DataFrame:
    """The model's mergeable pieces: piece, id, turn, and the borders that its merge needs, one bit each."""
    known, ids = load_model(model), plain_pieces(model)
    score = {p: known.get_score(i) for p, i in ids.items()}
    rank = {s: r for r, s in enumerate(sorted(set(score.values()), reverse=True), 1)}
    rows = []
    for piece, i in ids.items():
        if merging := _merging(piece, score, rank):
            size, turn = merging
            ends = 1 | 1 << len(piece)
            rows.append((piece, i, turn[0] if turn else 0, turn[1:] or None, (2 << len(piece)) - 1, ends, ends | 1 << size if size else 0))
    return spark.createDataFrame(rows, "piece string, id int, turn long, later array<long>, span long, ends long, joins long")


def encode_words(words: DataFrame, pieces: DataFrame) -> DataFrame:
    """The rows of distinct words of up to `LONGEST_WORD` characters that pieces can cover, with their ids."""
    others = [c for c in words.columns if c != "word"]
    longest = pieces.agg(F.max(F.length("piece"))).first()[0]
    starts = words.select("*", F.explode(F.sequence(F.lit(0), F.length("word") - 1)).alias("at"))
    parts = starts.select("*", F.explode(F.sequence(F.lit(1), F.least(F.lit(longest), F.length("word") - F.col("at")))).alias("size"))
    parts = parts.withColumn("piece", F.substring("word", F.col("at") + 1, F.col("size")))
    # The border before the first character always stands and has no bit.
    placed = lambda c: F.when(F.col("at") == 0, F.shiftright(c, 1)).otherwise(F.call_function("shiftleft", F.col(c), F.col("at") - 1)).alias(c)
    later = F.transform("later", lambda t: t + F.col("at")).alias("later")
    edge = F.struct((F.col("turn") + F.col("at")).alias("turn"), later, "at", "id", placed("span"), placed("ends"), placed("joins")).alias("edge")
    edges = parts.join(F.broadcast(pieces), "piece").select("word", edge, (F.col("size") == 1).cast("int").alias("known"), *others)
    lattice = edges.groupBy("word").agg(F.sort_array(F.collect_list("edge")).alias("edges"), F.sum("known").alias("known"), *[F.first(c).alias(c) for c in others])

    def step(borders, edge):
        """Take the edge if it joins two neighbouring parts of the path: their common border goes."""
        return F.when(borders.bitwiseAND(edge["span"]) == edge["joins"], borders.bitwiseXOR(edge["joins"].bitwiseXOR(edge["ends"]))).otherwise(borders)

    def pieces_between(borders):
        """The edges that run from one remaining border to the next, in order."""
        taken = F.filter("edges", lambda e: borders.bitwiseAND(e["span"]) == e["ends"])
        return F.sort_array(F.transform(taken, lambda e: F.struct(e["at"].alias("at"), e["id"].alias("id"))))

    path = F.aggregate("edges", F.lit(-1).cast("long"), step, pieces_between)
    return lattice.where(F.col("known") == F.length("word")).select("word", path["id"].alias("ids"), *others)


def frequent_words(docs: DataFrame, n: int) -> DataFrame:
    """The n most frequent space-separated words of the texts, each with its leading space mark."""
    split = texts(docs).select(F.explode(F.split("text", " ")).alias("word")).where(F.length("word").between(1, LONGEST_WORD))
    return split.groupBy("word").count().orderBy(F.desc("count"), "word").limit(n).select(F.concat(F.lit(SPACE), "word").alias("word"))


class PieceEncoder:
    """Ids of whole texts from the ids of their parts.

    `parts` has the columns word and ids of the parts that have a lattice, or nothing.
    """

    def __init__(self, model: bytes, parts: dict[str, pa.Array]):
        self.model, self.known = model, load_model(model)
        self.words, self.ids = parts.get("word", pa.array([], pa.string())), parts.get("ids", pa.array([], IDS)).cast(IDS)
        self.others = Remembered(self._other, OTHERS_KEPT)

    def _other(self, part: str) -> list[int]:
        if len(part) == 1 and self.known.piece_to_id(part) == self.known.unk_id():
            return [self.known.piece_to_id(f"<0x{b:02X}>") for b in part.encode()]
        return self.known.encode("\n" + part)[2:]  # the line end keeps the model from putting a space before the part

    def encode(self, texts: list[str]) -> pa.ListArray:
        parts, ends = cut(texts, self.model)
        parts = parts.dictionary_encode()
        found = pc.index_in(parts.dictionary, value_set=self.words)
        others = [self.others[p] for p in parts.dictionary.filter(found.is_null()).to_pylist()]
        place = found.fill_null(-1).to_numpy().copy()
        place[place < 0] = np.arange(len(self.ids), len(self.ids) + len(others))
        ids = pa.concat_arrays([self.ids, pa.array(others, IDS)]).take(pa.array(place[parts.indices.to_numpy()]))
        return pa.ListArray.from_arrays(ids.offsets.take(pa.array(ends)), ids.values)

    def __call__(self, text: str) -> np.ndarray:
        return self.encode([text]).values.to_numpy()


class PieceDecoder:
    """Texts of id sequences: pieces joined, space marks as spaces, the first one dropped."""

    def __init__(self, model: bytes):
        known = load_model(model)
        byte = lambda i: bytes([int(known.id_to_piece(i)[3:5], 16)])
        self.bytes = [byte(i) if known.is_byte(i) else b"" if known.is_control(i) else known.id_to_piece(i).replace(SPACE, " ").encode()
                      for i in range(known.get_piece_size())]
        self.pieces = pa.array(self.bytes, pa.binary())

    def __call__(self, ids: pa.ListArray) -> list[str]:
        """One text for each sequence; a null one gives an empty text."""
        pieces = self.pieces.take(ids.flatten())
        ends = np.cumsum([0, *ids.value_lengths().fill_null(0).to_numpy()])
        at = np.cumsum([0, *pc.binary_length(pieces).to_numpy()])[ends].tolist()
        data = memoryview(pieces.buffers()[2] or b"")
        return [str(data[a:b], "utf-8", "replace").removeprefix(" ") for a, b in pairwise(at)]


def gathered(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The batches in order, joined to tables of about `size` bytes."""
    kept, held = [], 0
    for batch in batches:
        kept.append(batch)
        held += batch.nbytes
        if held >= size:
            # Nothing is held here while the caller works on the table.
            kept, held = [pa.Table.from_batches(kept).combine_chunks()], 0
            del batch
            yield kept.pop()
    if kept:
        yield pa.Table.from_batches(kept).combine_chunks()


def packed(rows: DataFrame) -> DataFrame:
    """The rows as compressed tables, each with rows of one share: they take far less room on their way than single rows."""
    def pack(table: pa.Table) -> dict:
        table = table.sort_by("share")
        shares, starts = np.unique(table["share"].to_numpy(), return_index=True)
        table, data = table.drop_columns("share"), []
        for a, b in pairwise([*starts.tolist(), len(table)]):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as out:
                out.write_table(table.slice(a, b - a), rows_at_once)
            data.append(sink.getvalue().to_pybytes())
        return {"share": shares, "data": data}

    # Texts can be megabytes long, so they are read back some at a time.
    rows_at_once = BATCH_ROWS if "text" in rows.columns else None
    return map_stream(rows, lambda batches: map(pack, gathered(batches, PACK_BYTES)), "share int, data binary")


def unpacked(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    for data in rows["data"]:
        yield from pa.ipc.open_stream(data.as_buffer())


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, ids, and whether decoding the ids gives the text again, for every row.

    An empty text has no ids. The model writes the character ▁ as a space, so
    texts that hold it don't come back unchanged.
    """
    spark, rows = docs.sparkSession, texts(docs)
    shares = 1 + (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // SHARE_CHARS
    share = F.pmod(F.xxhash64("doc_id", "text"), F.lit(shares)).cast("int")
    # Few rows but much work in each: spread them whatever their size in bytes.
    dealt = packed(rows.withColumn("share", share)).repartition(4 * shares, "share")
    shared = spark.sparkContext.broadcast(model)

    def parts_of(texts: pa.Table) -> pa.Table:
        """The share's distinct parts."""
        found = [cut(part["text"].to_pylist(), shared.value)[0].unique() for part in gathered(unpacked(texts), SLICE_BYTES)]
        parts = pa.concat_arrays(found).unique()
        parts = parts.filter(pc.less_equal(pc.utf8_length(parts), LONGEST_WORD))
        return pa.table({"word": parts, "share": pa.repeat(texts["share"][0], len(parts))})

    def encoded(texts: pa.Table, parts: pa.Table) -> pa.Table:
        known = pa.Table.from_batches(unpacked(parts)) if len(parts) else pa.table({})
        encoder = PieceEncoder(shared.value, {c: known[c].combine_chunks() for c in known.column_names})
        decode, done = PieceDecoder(shared.value), []
        for part in gathered(unpacked(texts), SLICE_BYTES):
            source = part["text"].to_pylist()
            ids = encoder.encode(source)
            same = [a == b for a, b in zip(decode(ids), source, strict=True)]
            done.append(pa.table({"doc_id": part["doc_id"], "ids": ids, "same_text": pa.array(same, pa.bool_())}))
        return pa.concat_tables(done)

    asked = dealt.groupBy("share").applyInArrow(parts_of, "word string, share int")
    words = asked.repartition(max(2 * shares, min(8 * shares, LATTICE_TASKS)), "word").groupBy("word").agg(F.collect_list("share").alias("shares"))
    answers = packed(encode_words(words, piece_table(spark, model)).select("word", "ids", F.explode("shares").alias("share")))
    return dealt.groupBy("share").cogroup(answers.groupBy("share")).applyInArrow(encoded, "doc_id long, ids array<int>, same_text boolean")


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """doc_id and text from doc_id and ids; null ids give an empty text."""
    def run(part: pa.RecordBatch) -> dict:
        decode = PieceDecoder(model)
        return {"doc_id": part["doc_id"], "text": decode(part["ids"])}

    return map_batches(encoded.select("doc_id", "ids"), run, "doc_id long, text string")
