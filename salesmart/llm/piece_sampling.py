"""Sampled subword segmentations from a SentencePiece vocabulary.

A text has many segmentations into pieces. One is drawn by forward filtering
and backward sampling: a forward pass sums the weights of all ways to reach
every character, and the pieces are then drawn from the end backwards in
proportion. The draws follow from the row's key alone, so reruns agree, and
whatever is drawn decodes to the very text.
"""

from __future__ import annotations

import os
import re
from array import array
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, functions as F

from .tables import read

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# Above 1, long frequent pieces are drawn more often; near 0 all segmentations are alike.
SHARPNESS = 1.0
UNITS_AT_ONCE = 250_000
# Characters that stand for the 256 bytes of text that has no piece.
BYTES = 0xF0000
_ESCAPED = re.compile(f"[{SPACE}{chr(BYTES)}-{chr(BYTES + 255)}]")
# No piece holds a space but at its start, so units are segmented on their own.
_UNIT = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
RESCALE = 1e150
# A piece's hash is the sum of its characters, from the last, times these.
FACTORS = np.random.default_rng(3).integers(1, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
FILTER_SHIFT = 42


class Vocabulary(NamedTuple):
    hashes: np.ndarray  # of the pieces, sorted
    ids: np.ndarray  # in order of hashes
    whole: np.ndarray  # whether a hash that starts with these bits may be a piece's
    tails: np.ndarray  # whether it may be the hash of the last characters of a piece
    weights: np.ndarray  # by id
    texts: list[bytes]  # by id
    longest: int
    unknown: re.Pattern


def load_vocabulary(path: str, sharpness: float = SHARPNESS) -> Vocabulary:
    """Read a SentencePiece model with byte fallback; a piece weighs less the later it stands in the vocabulary."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids, texts = {}, []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            ids[chr(BYTES + int(piece[1:-1], 16))] = i
            texts.append(bytes([int(piece[1:-1], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            texts.append(b"")
        else:
            ids[piece] = i
            texts.append(piece.replace(SPACE, " ").encode())
    known = "".join(re.escape(p) for p in ids if len(p) == 1)
    tails = [list(accumulate((ord(c) * int(f) for c, f in zip(reversed(p), FACTORS)))) for p in ids]
    hashes = np.array([t[-1] % 2**64 for t in tails], np.uint64)
    order = np.argsort(hashes)
    return Vocabulary(
        hashes[order], np.array(list(ids.values()), np.int32)[order], _starts(hashes),
        _starts(np.array([h % 2**64 for t in tails for h in t], np.uint64)),
        np.arange(1.0, len(texts) + 1) ** -sharpness, texts, max(map(len, ids)), re.compile(f"[^{known}]"),
    )


def _starts(hashes: np.ndarray) -> np.ndarray:
    out = np.zeros(1 << (64 - FILTER_SHIFT), bool)
    out[hashes >> np.uint64(FILTER_SHIFT)] = True
    return out


def _as_bytes(match: re.Match) -> str:
    return "".join(chr(BYTES + b) for b in match[0].encode())


class Lattice(NamedTuple):
    """The ways into every character of some units; a way is a piece that ends there.

    Characters are numbered through all units; the ways into one stand together.
    """

    first: np.ndarray  # each character's first way
    share: np.ndarray
    length: np.ndarray
    piece: np.ndarray
    ends: np.ndarray  # the last character of each unit
    sizes: np.ndarray


def build_lattice(units: list[str], vocabulary: Vocabulary) -> Lattice:
    """Forward filtering: the share of each piece among all segmentations that end with it."""
    units = [vocabulary.unknown.sub(_as_bytes, u) for u in units]
    points = np.frombuffer("".join(units).encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, units), np.int64, len(units))
    ends = np.cumsum(sizes) - 1
    depth = np.arange(len(points)) - np.repeat(ends - sizes + 1, sizes)

    at, hashes, found = np.arange(len(points)), np.zeros(len(points), np.uint64), []
    for n in range(1, vocabulary.longest + 1):
        inside = depth[at] >= n - 1
        at, hashes = at[inside], hashes[inside]
        hashes = hashes + points[at - n + 1] * FACTORS[n - 1]
        begin = hashes >> np.uint64(FILTER_SHIFT)
        open_ = vocabulary.tails[begin]
        at, hashes, begin = at[open_], hashes[open_], begin[open_]
        maybe = np.flatnonzero(vocabulary.whole[begin])
        row = np.minimum(np.searchsorted(vocabulary.hashes, hashes[maybe]), len(vocabulary.hashes) - 1)
        hit = vocabulary.hashes[row] == hashes[maybe]
        found.append((at[maybe[hit]], np.full(hit.sum(), n, np.int32), vocabulary.ids[row[hit]]))
    end, length, piece = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(end, kind="stable")
    end, length, piece = end[order], length[order], piece[order]
    first = np.concatenate([[0], np.cumsum(np.bincount(end, minlength=len(points)))])

    unit, start_reach = np.repeat(np.arange(len(units)), sizes), np.ones(len(units))
    reach, share = np.zeros(len(points)), np.empty(len(end), np.float32)
    small = depth.max() < 2**16
    by_depth = np.argsort(depth[end].astype(np.uint16) if small else depth[end], kind="stable")
    cuts = np.searchsorted(depth[end[by_depth]], np.arange(depth.max() + 2))
    for d, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        ways = by_depth[a:b]
        here, size = end[ways], length[ways]
        # A piece as long as all that precedes and includes its end starts the unit.
        before = np.where(size > d, start_reach[unit[here]], reach[here - size])
        weight = before * vocabulary.weights[piece[ways]]
        new = np.flatnonzero(np.append(True, here[1:] != here[:-1]))
        total = np.add.reduceat(weight, new)
        share[ways] = weight / np.repeat(total, np.diff(np.append(new, b - a)))
        reach[here[new]] = total
        for low in here[new[total < 1 / RESCALE]]:  # only ratios within a piece's length matter
            reach[max(low - d, low - vocabulary.longest + 1):low + 1] *= RESCALE
            if d < vocabulary.longest:
                start_reach[unit[low]] *= RESCALE
    return Lattice(first, share, length, piece, ends, sizes)


def _uniform(keys: np.ndarray, counters: np.ndarray) -> np.ndarray:
    """Numbers in [0, 1) that follow from a key and a counter."""
    x = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + counters.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(np.float64) / 2**53


def segment(texts: list[str | None], keys: list[int], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The drawn pieces of all texts in a row, and where each text's begin."""
    numbers: dict[str, int] = {}
    units, per_text = array("q"), []
    for text in texts:
        found = _UNIT.findall(SPACE + _ESCAPED.sub(_as_bytes, text).replace(" ", SPACE)) if text else []
        units.extend([numbers.setdefault(u, len(numbers)) for u in found])
        per_text.append(len(found))
    units, per_text = np.array(units, np.int64), np.array(per_text, np.int64)
    first = np.concatenate([[0], np.cumsum(per_text)])
    if not len(units):
        return np.empty(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    key = np.repeat(np.array(keys, np.int64), per_text)
    place = np.arange(len(units)) - np.repeat(first[:-1], per_text)

    lattice = build_lattice(list(numbers), vocabulary)
    open_, at, left = np.arange(len(units)), lattice.ends[units], lattice.sizes[units]
    drawn, count = [], np.zeros(len(units), np.int64)
    step = 0
    while len(open_):
        u = _uniform(key[open_], (place[open_] << 20) + step)
        way, last = lattice.first[at], lattice.first[at + 1] - 1
        beyond = np.arange(len(open_))
        while len(beyond):
            u[beyond] -= lattice.share[way[beyond]]
            beyond = beyond[(u[beyond] >= 0) & (way[beyond] < last[beyond])]
            way[beyond] += 1
        drawn.append((open_, lattice.piece[way]))
        count[open_] += 1
        at, left = at - lattice.length[way], left - lattice.length[way]
        keep = left > 0
        open_, at, left, step = open_[keep], at[keep], left[keep], step + 1
    starts = np.concatenate([[0], np.cumsum(count)])
    out = np.empty(starts[-1], np.int32)
    for step, (which, pieces) in enumerate(drawn):
        out[starts[which + 1] - 1 - step] = pieces
    return out, starts[first]


def joined(ids: list[int], vocabulary: Vocabulary) -> str:
    """The text that pieces stand for."""
    return b"".join(map(vocabulary.texts.__getitem__, ids))[1:].decode()


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, ident: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the drawn ``pieces`` of every row, each checked to decode to its text.

    Null texts have null pieces and empty texts none. Rows with the same key
    and text get the same pieces. Other columns are ignored.
    """
    def encoded(batches):
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            begin = size = 0
            for end in range(1, len(texts) + 1):
                size += (texts[end - 1] or "").count(" ") + 1
                if size >= UNITS_AT_ONCE or end == len(texts):
                    yield rows(ids[begin:end], texts[begin:end])
                    begin, size = end, 0

    def rows(ids, texts):
        pieces, starts = segment(texts, [i or 0 for i in ids], vocabulary)
        for i, t in enumerate(texts):
            if joined(pieces[starts[i]:starts[i + 1]].tolist(), vocabulary) != (t or ""):
                raise ValueError(f"the pieces of {ids[i]} don't decode to its text")
        offsets = pa.array(starts.astype(np.int32), pa.int32())
        null = pa.array([t is None for t in texts])
        lists = pa.ListArray.from_arrays(offsets, pa.array(pieces, pa.int32()), mask=null)
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), lists], ["doc_id", "pieces"])

    rows_in = docs.select(F.col(ident).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows_in.mapInArrow(encoded, "doc_id long, pieces array<int>")


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id`` and the ``text`` of every row of pieces; null pieces give a null text."""
    def decoded(batches):
        for batch in batches:
            texts = [None if p is None else joined(p, vocabulary) for p in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(decoded, "doc_id long, text string")


def default_model() -> str:
    """The model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """One sampled segmentation of every document, with its number of pieces."""
    encoded = encode_texts(read(spark, root, "documents"), load_vocabulary(default_model()))
    return encoded.select("doc_id", F.coalesce(F.size("pieces"), F.lit(0)).alias("n_pieces"), "pieces")
