"""Removal of byte passages that already occur earlier in the corpus.

A passage is a string of `LENGTH` bytes. The work is a suffix sort of the
corpus, thinned so that only suffixes that can matter are moved:

1. Every window of `LENGTH` bytes is named after the least hash among its
   `GRAM`-byte strings. Neighbouring windows mostly share that string, so a
   text falls into runs of about 35 windows, and equal windows always get
   equal names wherever they occur. Runs are range-partitioned by name with
   sampled splitters and sorted; a run equal to its predecessor is repeated
   as a whole. Runs that share a name but not their content remain.
2. The bytes of the remaining runs are range-partitioned and sorted by name;
   each bucket sorts its suffixes and compares neighbours.
3. A name that spans several buckets is settled by comparing what the buckets
   kept of it.

Splitters cut inside a frequent name too (document and position are part of
the sort key), so no passage, however common, has to fit into one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import map_batches, map_stream, stored, texts

LENGTH = 100
GRAM = 32
#: Bytes of text and windows of suffixes that a task looks at together.
BLOCK_BYTES = 2_000_000
BLOCK_WINDOWS = 200_000

_BYTE_HASH = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
#: Odd multipliers of the rolling hash.
_STEPS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)
_BASE = 0x9FB21C651E98DF25


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the GRAM bytes from each position on, by doubling the length five times."""
    h, width = _BYTE_HASH[data], 1
    for step in _STEPS:
        h = h[:-width] * np.uint64(step) + h[width:]
        width *= 2
    h ^= h >> np.uint64(31)
    h *= np.uint64(0xE7037ED1A0B428DB)
    return h ^ (h >> np.uint64(29))


def _sliding_min(h: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        h = np.minimum(h[:-span], h[span:])
        span *= 2
    return np.minimum(h[: len(h) - (width - span)], h[width - span:])


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def _runs(pieces: list[tuple[int, int, bytes]], powers: tuple[np.ndarray, np.ndarray]) -> dict:
    """Runs of windows with one name in (doc, offset, bytes) pieces of at least LENGTH bytes.

    n is the number of windows, negative if the run may repeat a window itself.
    """
    sizes = np.array([len(p[2]) for p in pieces])
    ends = np.cumsum(sizes)
    h = _gram_hashes(np.frombuffer(b"".join(p[2] for p in pieces), np.uint8))
    width = LENGTH - GRAM + 1
    name = _sliding_min(h, width)
    piece = np.repeat(np.arange(len(pieces)), sizes)[: len(name)]
    inside = np.arange(len(name)) + LENGTH <= ends[piece]
    cut = np.ones(len(name), bool)
    cut[1:] = (name[1:] != name[:-1]) | (inside[1:] != inside[:-1]) | (piece[1:] != piece[:-1])
    cuts = np.flatnonzero(cut)
    stops = np.append(cuts[1:], len(name))
    first, last = cuts[inside[cuts]], stops[inside[cuts]]
    total = np.concatenate([[np.uint64(0)], np.cumsum(h * powers[0][: len(h)], dtype=np.uint64)])
    content = (total[last + width - 1] - total[first]) * powers[1][first]
    # Text with a short period can repeat a window inside one run; its name then occurs there twice.
    reach = np.lib.stride_tricks.sliding_window_view(np.append(h, np.zeros(2 * width, np.uint64)), 2 * width - 1)
    loops = np.concatenate([(reach[first[k: k + 4096]] == name[first[k: k + 4096], None]).sum(axis=1) > 1
                            for k in range(0, len(first), 4096)] or [np.zeros(0, bool)])
    of = piece[first]
    return {"name": name[first].view(np.int64), "content": content.view(np.int64),
            "doc": np.array([p[0] for p in pieces])[of],
            "at": first - (ends - sizes)[of] + np.array([p[1] for p in pieces])[of], "n": np.where(loops, first - last, last - first)}


def _text_runs(parts: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    powers = _powers(2 * BLOCK_BYTES + LENGTH)
    pieces: list[tuple[int, int, bytes]] = []
    held = 0
    for part in parts:
        for doc, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True):
            data = text.encode()
            for at in range(0, len(data) - LENGTH + 1, BLOCK_BYTES):
                pieces.append((doc, at, data[at: at + BLOCK_BYTES + LENGTH - 1]))
                held += len(pieces[-1][2])
                if held >= BLOCK_BYTES:
                    yield _runs(pieces, powers)
                    pieces, held = [], 0
    if pieces:
        yield _runs(pieces, powers)


def _sort_runs(parts: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Of runs sorted by (name, content, doc, at): repeated ones, and those to compare in detail.

    The first run of each content is to be compared if its name has other
    contents too, or may have some in the neighbouring partition.
    """
    keys = ("name", "content", "doc", "at", "n")
    before = held = None  # the last row so far; the only content so far of the last name
    for part in parts:
        rows = np.stack([part[k].to_numpy() for k in keys])
        if not rows.shape[1]:
            continue
        loops, rows[4] = rows[4] < 0, np.abs(rows[4])
        last = np.column_stack([before if before is not None else rows[:, 0] - 1, rows[:, :-1]])
        new_name = rows[0] != last[0]
        new = new_name | (rows[1] != last[1])
        again = ~new & ((rows[2] != last[2]) | (rows[3] != last[3]))
        group = np.cumsum(new_name)
        contents = np.bincount(group, weights=new, minlength=group[-1] + 1)
        open_name = contents > 1
        if before is None:
            open_name[group[0]] = True
        elif held is None or contents[0]:
            open_name[0] = True
        compare = new & (open_name[group] | loops)
        out = [rows[:, again], rows[:, compare]]
        if held is not None and contents[0]:
            out.append(held[:, None])
        if group[-1] or before is None:  # a new last name
            only = np.flatnonzero(new)[-1]
            held = None if open_name[group[-1]] or loops[only] else rows[:, only]
        elif contents[0]:
            held = None
        before = rows[:, -1]
        found = np.concatenate(out, axis=1)
        yield dict(zip(keys, found, strict=True)) | {"whole": np.arange(found.shape[1]) < again.sum()}
    if held is not None:
        yield dict(zip(keys, held[:, None], strict=True)) | {"whole": [False]}


def _cut_suffixes(part: pa.RecordBatch) -> dict:
    out: dict = {"name": [], "doc": [], "at": [], "bytes": []}
    for doc, text, runs in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), part["runs"].to_pylist(), strict=True):
        data = text.encode()
        for run in runs:
            out["name"].append(run["name"])
            out["doc"].append(doc)
            out["at"].append(run["at"])
            out["bytes"].append(data[run["at"]: run["at"] + run["n"] + LENGTH - 1])
    return out


def _compare(units: list[tuple[int, int, int, bytes]], border: set[int]) -> Iterator[dict]:
    """Sort all suffixes of the units, given by (doc, at), and mark those equal to the one before.

    Names in `border` may go on in a neighbouring bucket: the first suffix of
    each content is handed on for them.
    """
    sizes = np.array([len(u[3]) - LENGTH + 1 for u in units])
    data = np.frombuffer(b"".join(u[3] for u in units), np.uint8)
    starts = np.cumsum([0] + [len(u[3]) for u in units[:-1]])
    unit = np.repeat(np.arange(len(units)), sizes)
    step = np.arange(len(unit)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    every = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
    place = starts[unit] + step
    doc = np.array([u[1] for u in units])[unit]
    at = np.array([u[2] for u in units])[unit] + step
    at_border = np.array([u[0] in border for u in units])[unit]
    passes = -(-len(unit) // BLOCK_WINDOWS)
    share = _gram_hashes(data)[place] % np.uint64(passes) if passes > 1 else None
    for k in range(passes):
        own = np.arange(len(unit)) if share is None else np.flatnonzero(share == k)
        if not len(own):
            continue
        suffix = np.ascontiguousarray(every[place[own]]).view(f"S{LENGTH}").ravel()
        order = np.argsort(suffix, kind="stable")
        own, suffix = own[order], suffix[order]
        equal = np.zeros(len(own), bool)
        equal[1:] = suffix[1:] == suffix[:-1]
        # A document that is given twice holds the same window twice, which repeats nothing.
        first = own[np.maximum.accumulate(np.where(equal, 0, np.arange(len(own))))]
        again = equal & ((doc[own] != doc[first]) | (at[own] != at[first]))
        hit = np.sort(own[again])
        kept = own[~equal & at_border[own]]
        if len(hit):
            new = np.ones(len(hit), bool)
            new[1:] = (hit[1:] != hit[:-1] + 1) | (unit[hit[1:]] != unit[hit[:-1]])
            begin = np.flatnonzero(new)
            last = np.append(begin[1:], len(hit)) - 1
            yield {"doc": doc[hit[begin]], "at": at[hit[begin]], "end": at[hit[last]] + LENGTH, "suffix": [None] * len(begin)}
        if len(kept):
            yield {"doc": doc[kept], "at": at[kept], "end": at[kept] + LENGTH, "suffix": [x.tobytes() for x in every[place[kept]]]}


def _sort_suffixes(parts: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Units arrive sorted by (name, doc, at); whole names are compared together."""
    units: list[tuple[int, int, int, bytes]] = []
    windows, first = 0, None
    for part in parts:
        for row in zip(*(part[k].to_pylist() for k in ("name", "doc", "at", "bytes")), strict=True):
            first = row[0] if first is None else first
            if windows >= BLOCK_WINDOWS and row[0] != units[-1][0]:
                yield from _compare(units, {first})
                units, windows = [], 0
            units.append(row)
            windows += len(row[3]) - LENGTH + 1
    if units:
        yield from _compare(units, {first, units[-1][0]})


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Byte ranges (doc, at, end) covered by a passage that starts earlier in the corpus.

    Documents come in doc_id order. Ranges may overlap or touch. Rows that
    repeat a doc_id and its text count as one document.
    """
    docs = texts(docs).where("doc_id is not null")
    runs = map_stream(docs, _text_runs, "name long, content long, doc long, at long, n long")
    runs = runs.repartitionByRange("name", "content", "doc", "at").sortWithinPartitions("name", "content", "doc", "at")
    runs = stored(map_stream(runs, _sort_runs, "name long, content long, doc long, at long, n long, whole boolean").drop("content"), "runs")
    listed = runs.where("not whole").groupBy(F.col("doc").alias("doc_id")).agg(F.collect_list(F.struct("name", "at", "n")).alias("runs"))
    units = map_batches(docs.join(listed, "doc_id"), _cut_suffixes, "name long, doc long, at long, bytes binary")
    units = units.repartitionByRange("name", "doc", "at").sortWithinPartitions("name", "doc", "at")
    found = stored(map_stream(units, _sort_suffixes, "doc long, at long, end long, suffix binary"), "suffixes")
    # Each bucket hands on a suffix once at most, so these groups are no larger than the number of buckets.
    border = found.where("suffix is not null")
    first = border.groupBy("suffix").agg(F.min(F.struct("doc", "at")).alias("first"), F.count("*").alias("buckets")).where("buckets > 1")
    later = border.join(first, "suffix").where(F.struct("doc", "at") > F.col("first"))
    return (runs.where("whole").select("doc", "at", (F.col("at") + F.col("n") + LENGTH - 1).alias("end"))
            .unionByName(found.where("suffix is null").drop("suffix"))
            .unionByName(later.select("doc", "at", "end")))


def merge_spans(spans: list[tuple[int, int]]) -> list[list[int]]:
    """Overlapping and touching ranges as maximal ones, in order."""
    out: list[list[int]] = []
    for at, end in sorted(spans):
        if out and at <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([at, end])
    return out


def _remove(part: pa.RecordBatch) -> dict:
    out: dict = {k: [] for k in ("doc_id", "n_bytes", "n_removed", "n_spans", "kept")}
    for doc, text, spans in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), part["spans"].to_pylist(), strict=True):
        data = text.encode()
        runs = merge_spans([(s["at"], s["end"]) for s in spans or []])
        cuts = [0, *(x for run in runs for x in run), len(data)]
        kept = b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True))
        out["doc_id"].append(doc)
        out["n_bytes"].append(len(data))
        out["n_removed"].append(len(data) - len(kept))
        out["n_spans"].append(len(runs))
        out["kept"].append(kept)
    return out


def _digest(part: pa.RecordBatch) -> dict:
    out = _remove(part)
    return out | {"kept_sha256": [hashlib.sha256(x).hexdigest() for x in out.pop("kept")]}


def with_spans(docs: DataFrame) -> DataFrame:
    """doc_id, text and the list of its repeated ranges."""
    docs = texts(docs)
    spans = repeated_spans(docs).groupBy(F.col("doc").alias("doc_id")).agg(F.collect_list(F.struct("at", "end")).alias("spans"))
    return docs.join(spans, "doc_id", "left")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Documents without the bytes covered by earlier passages.

    Returns doc_id, n_bytes, n_removed, n_spans and kept (binary: a cut can
    fall inside a character). A document without an id is returned unchanged.
    """
    return map_batches(with_spans(docs), _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passage_report(docs: DataFrame) -> DataFrame:
    """As remove_repeated_passages, with the SHA-256 of the kept bytes instead of the bytes."""
    return map_batches(with_spans(docs), _digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
