"""Language-model scores from an n-gram model spread over the cluster.

The model holds the counts of all training words and word pairs, so it grows
with the corpus and no machine holds it whole. Documents are read in chunks.
A chunk sends each distinct word and pair once, with its training count, to
the shard that its hash names. A shard sums the counts, builds an Elias-Fano
trie from them and looks up what every chunk asked for. The answers return to
the chunk, which scores its documents. Frequent words and pairs thus cost a
shard one entry per chunk, however often they occur.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from salesmart.session import stored

from .succinct import Monotone, PairTrie, mapped
from .tables import read

CHUNK_BYTES = 8_000_000
# A stored chunk is a row group of its own, so that a reader holds one at a time.
ONE_CHUNK = {"parquet.block.row.count.limit": 1}
WORDS, PAIRS = 0, 1
SUCCESSOR_BITS = 44
BASE = 0.1
# The weight of the word's own probability against the counts after its context.
PRIOR = 20.0
# Pair counts are kept in a byte: exact up to 127, then in steps of an eighth.
EXACT_COUNTS = 127
CODEBOOK = np.concatenate([np.arange(EXACT_COUNTS + 1.0), np.round(EXACT_COUNTS * 1.125 ** np.arange(1, 129))])


class Grams(NamedTuple):
    """The words and pairs of some texts; each text ends with an end token, which also precedes its first word."""

    lengths: np.ndarray  # tokens per text
    words: np.ndarray  # distinct hashes, sorted by shard
    pairs: np.ndarray
    word_of: np.ndarray  # the place in ``words`` of every token
    pair_of: np.ndarray  # the place in ``pairs`` of every token and the one before


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    return (hashes & np.uint64(0xFFFFFFFF)) % np.uint64(shards)


def grams(texts: list[bytes | None], shards: int) -> Grams:
    numbers: dict[bytes, int] = {b"\n": 0}  # no word holds a line break, so it marks the end
    tokens, lengths = [], []
    for text in texts:
        words = (text or b"").lower().split()
        tokens.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int32, len(words)))
        lengths.append(len(words) + 1)
    ends = np.cumsum(lengths)
    token = np.zeros(ends[-1] if lengths else 0, np.int64)
    token[np.setdiff1d(np.arange(len(token)), ends - 1, assume_unique=True)] = np.concatenate([*tokens, np.empty(0, np.int32)])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))
    words, word_of = _by_shard(hashes, shards)

    before = np.concatenate([[0], token[:-1]]) if len(token) else token
    distinct, pair = np.unique(before * len(numbers) + token, return_inverse=True)
    context, word = hashes[distinct // len(numbers)], hashes[distinct % len(numbers)]
    both = _mixed(_mixed(context) + word)
    keys = (context >> np.uint64(SUCCESSOR_BITS) << np.uint64(SUCCESSOR_BITS)) | (both & np.uint64((1 << SUCCESSOR_BITS) - 1))
    pairs, pair_of = _by_shard(keys, shards)
    return Grams(np.array(lengths, np.int64), words, pairs, word_of[token], pair_of[pair])


def _by_shard(hashes: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes in order of shard and value, and where each went."""
    order = np.lexsort((hashes, shard_of(hashes, shards)))
    place = np.empty(len(hashes), np.int64)
    place[order] = np.arange(len(hashes))
    return hashes[order], place


def _chunks(docs: DataFrame) -> DataFrame:
    """The documents in rows of about CHUNK_BYTES of text, each with a number of its own.

    They are stored: where a table is cut when it is read depends on the cores
    at hand, and a chunk must stay the same until its answers return.
    """
    def packed(batches):
        number, ids, train, texts, size = TaskContext.get().partitionId() << 32, [], [], [], 0
        for batch in batches:
            for i, t, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids.append(i)
                train.append(t)
                texts.append(text)
                size += len(text or b"")
                if size >= CHUNK_BYTES:
                    yield row(number, ids, train, texts)
                    number, ids, train, texts, size = number + 1, [], [], [], 0
        if ids:
            yield row(number, ids, train, texts)

    def row(number, ids, train, texts):
        return pa.RecordBatch.from_arrays([
            pa.array([number]), pa.array([ids], pa.list_(pa.int64())), pa.array([train], pa.list_(pa.bool_())), pa.array([texts], pa.list_(pa.binary())),
        ], ["chunk", "ids", "train", "texts"])

    chunks = docs.mapInArrow(packed, "chunk long, ids array<long>, train array<boolean>, texts array<binary>")
    return stored(chunks, **ONE_CHUNK)


def _answers(chunks: DataFrame, shards: int) -> DataFrame:
    """What each shard knows of the words and pairs of each chunk, in the chunk's own order."""
    def counted(batches):
        for batch in batches:
            for chunk, train, texts in zip(*(batch.column(c).to_pylist() for c in ("chunk", "train", "texts"))):
                g = grams(texts, shards)
                learned = np.repeat(np.array(train, bool), g.lengths)
                for kind, keys, place in ((WORDS, g.words, g.word_of), (PAIRS, g.pairs, g.pair_of)):
                    counts = np.bincount(place[learned], minlength=len(keys)).astype(np.uint32)
                    cuts = np.searchsorted(shard_of(keys, shards), np.arange(shards + 1, dtype=np.uint64))
                    blobs = [(s, keys[a:b].tobytes(), counts[a:b].tobytes()) for s, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([s * 2 + kind for s, _, _ in blobs], pa.int32()), pa.array([chunk] * len(blobs), pa.int64()),
                        pa.array([k for _, k, _ in blobs], pa.binary()), pa.array([c for _, _, c in blobs], pa.binary()),
                    ], ["shard", "chunk", "keys", "counts"])

    def answered(table: pa.Table) -> pa.Table:
        kind = table["shard"][0].as_py() % 2
        asked = [np.frombuffer(k.as_py(), np.uint64) for k in table["keys"]]
        keys, counts = np.concatenate(asked), np.concatenate([np.frombuffer(c.as_py(), np.uint32) for c in table["counts"]])
        seen = counts > 0
        keys, place = np.unique(keys[seen], return_inverse=True)
        counts = np.bincount(place, counts[seen], len(keys)).astype(np.int64)
        if kind == WORDS:
            level, values = Monotone(keys), np.append(counts, 0)
            answers = [values[level.find(k)] for k in asked]  # the place of a missing word is -1, the added 0
        else:
            codes = np.searchsorted(CODEBOOK, counts * (1 + 1e-9), side="right") - 1
            trie = PairTrie(keys, codes.astype(np.uint8), SUCCESSOR_BITS)
            answers = [trie.lookup(k) for k in asked]
        words = kind == WORDS
        first = np.arange(len(asked)) == 0
        return pa.table({
            "chunk": table["chunk"], "shard": table["shard"], "answer": pa.array([a.tobytes() for a in answers], pa.binary()),
            "distinct": pa.array(first * len(keys) * words, pa.int64()), "tokens": pa.array(first * counts.sum() * words, pa.int64()),
        })

    grouped = chunks.mapInArrow(counted, "shard int, chunk long, keys binary, counts binary").groupBy("shard")
    return stored(grouped.applyInArrow(answered, "chunk long, shard int, answer binary, distinct long, tokens long"))


def score_texts(docs: DataFrame, train: Column, ident: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text with a model learned from the rows where ``train`` holds.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` from single words, and ``score``, where each word's
    probability is that after the word before, smoothed by its own. A null
    text is empty and has one token, its end. Rows that repeat an id are each
    scored. With nothing to learn from, all tokens are unknown.

    The number of shards is that of shuffle partitions.
    """
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chunks = _chunks(docs.select(
        F.col(ident).cast("long").alias("doc_id"), F.coalesce(train, F.lit(False)).alias("train"), F.encode(F.col(text), "UTF-8").alias("text")
    ))
    answers = _answers(chunks, shards)
    distinct, tokens = answers.agg(F.coalesce(F.sum("distinct"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()

    def scored(rows: pa.Table, replies: pa.Table) -> pa.Table:
        ids, texts = rows["ids"][0].as_py(), rows["texts"][0].as_py()
        g = grams(texts, shards)
        replies = sorted(zip(replies["shard"].to_pylist(), replies["answer"].to_pylist()))
        known = np.frombuffer(b"".join(a for s, a in replies if s % 2 == WORDS), np.int64)
        codes = np.frombuffer(b"".join(a for s, a in replies if s % 2 == PAIRS), np.uint8)
        count = known[g.word_of].astype(np.float64)
        base = (count + BASE) / (tokens + BASE * (distinct + 1))
        starts = np.concatenate([[0], np.cumsum(g.lengths)[:-1]])
        # The end token, which every text has, precedes the first word.
        context = np.concatenate([[known[g.word_of[-1]]], count[:-1]])
        after = (CODEBOOK[codes[g.pair_of]] + PRIOR * base) / (np.maximum(context, CODEBOOK[codes[g.pair_of]]) + PRIOR)
        return pa.table({
            "doc_id": pa.array(ids, pa.int64()), "n_tokens": g.lengths, "n_known": np.add.reduceat((count > 0).astype(np.int64), starts),
            "train_tokens": np.full(len(ids), tokens, np.int64),
            "base_score": np.add.reduceat(np.log10(base), starts), "score": np.add.reduceat(np.log10(after), starts),
        })

    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        scored, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def held_out(ident: str = "doc_id") -> Column:
    """A tenth of all ids, never learned from."""
    return F.crc32(F.col(ident).cast("string").cast("binary")) % 10 == 0


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents, a tenth of which are held out from learning."""
    return score_texts(read(spark, root, "documents"), ~held_out()).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
