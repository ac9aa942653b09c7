"""Near duplicates by word shingles, found with a multi-index Hamming join of MinHash signatures.

A document's signature holds 16 bits of each of 40 minima, cut into eight
chunks of five. By the pigeonhole principle, two signatures that differ in at
most 15 values have a chunk with at most one differing value. Every chunk is
therefore looked up five times, each time with another value left out, and
documents that share such a key are candidates. A pair at a similarity of 0.85
differs in six values on average, and is missed only if all eight chunks have
two or more: once in two million times.

A group of thousands of near copies has millions of pairs. So candidates are
first compared only with the most central document of each key, which joins
nearly all of a group. What is left between different groups must share one of
its rarest shingles to be similar enough, and is compared where it does. Every
link is confirmed on the full sets of shingles.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from salesmart.session import stored

from .components import connected_components
from .tables import read

SHINGLE_WORDS = 3
PERCENT = 85
CHUNKS = 8
CHUNK_VALUES = 5
PIECE_BYTES = 1 << 20
HASHES_AT_ONCE = 2048

_random = np.random.default_rng(42)
_BYTE_CODES = _random.integers(0, 2**64, 256, dtype=np.uint64)
_MULTIPLIERS = _random.integers(0, 2**63, CHUNKS * CHUNK_VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _pieces(text: bytes) -> Iterator[bytes]:
    """Cut a text at white space, so that a very long one is never unpacked as a whole."""
    start = 0
    while start < len(text):
        space = _SPACE.search(text, start + PIECE_BYTES)
        end = space.end() if space else len(text)
        yield text[start:end]
        start = end


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _BASE
    return hashes ^ (hashes >> np.uint64(29))


def _word_hashes(piece: bytes) -> np.ndarray:
    """A 64-bit hash of every word, with upper-case ASCII letters as lower-case."""
    letters = np.frombuffer(piece.lower(), np.uint8)
    inside = ~_IS_SPACE[letters]
    edges = np.diff(np.concatenate(([False], inside, [False])).astype(np.int8))
    lengths = np.flatnonzero(edges == -1) - np.flatnonzero(edges == 1)
    if not len(lengths):
        return np.zeros(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    powers = np.multiply.accumulate(np.full(lengths.max(), _BASE))
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    return _mixed(np.add.reduceat(_BYTE_CODES[letters[inside]] * powers[place], first))


def shingle_set(text: bytes | None, shingle: int) -> np.ndarray:
    """The sorted distinct hashes of a text's word shingles; all words make one if they are fewer."""
    parts = [_word_hashes(piece) for piece in _pieces(text or b"")]
    words = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    if not len(words):
        return words
    width = min(shingle, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = _mixed(total + words[i:len(words) - width + 1 + i])
    return np.unique(total)


def signature(shingles: np.ndarray) -> np.ndarray:
    """16 bits of the least hash of a set under each of 40 hash functions."""
    least = np.full(len(_MULTIPLIERS), 2**64 - 1, np.uint64)
    for i in range(0, len(shingles), HASHES_AT_ONCE):
        hashes = np.multiply.outer(shingles[i:i + HASHES_AT_ONCE], _MULTIPLIERS)
        least = np.minimum(least, hashes.min(axis=0))
    return (least >> np.uint64(24)) & np.uint64(0xFFFF)


def chunk_keys(values: np.ndarray) -> np.ndarray:
    """The keys of a signature: each chunk with each of its values left out in turn."""
    chunks = values.reshape(CHUNKS, CHUNK_VALUES)
    places = np.uint64(16) * np.arange(CHUNK_VALUES - 1, dtype=np.uint64)
    keys = [(np.delete(chunks, out, axis=1) << places).sum(axis=1, dtype=np.uint64) for out in range(CHUNK_VALUES)]
    return np.concatenate(keys).view(np.int64)


def _set_id(shingles: np.ndarray) -> bytes:
    return hashlib.md5(shingles.tobytes()).digest()


def signatures(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles``, the ``node`` that equal sets share, and ``keys``, null without words."""
    def signed(batches):
        for batch in batches:
            sizes, nodes, keys = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), shingle)
                sizes.append(len(shingles))
                nodes.append(_set_id(shingles) if len(shingles) else None)
                keys.append(chunk_keys(signature(shingles)) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()),
                 pa.array(nodes, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "n_shingles", "node", "keys"],
            )

    ident = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {ident}, text_hash long, n_shingles long, node binary, keys array<long>"
    return docs.mapInArrow(signed, schema)


def _full_sets(docs: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """``node`` and ``shingles`` of the documents that ``wanted`` names by ``doc_id`` and ``text_hash``."""
    def unpacked(batches):
        for batch in batches:
            sets = [shingle_set(text.as_py(), shingle) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_set_id(s) for s in sets], pa.binary()),
                 pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["node", "shingles"],
            )

    wanted = wanted.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    texts = docs.join(wanted, (F.col("text_hash") == F.col("_hash")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    # Rows that repeat both the id and the text name one set.
    return texts.select("text").mapInArrow(unpacked, "node binary, shingles array<long>").dropDuplicates(["node"])


def _similar(common: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether sets of sizes ``a`` and ``b`` with ``common`` shingles are similar enough."""
    return F.lit(100) * common >= F.lit(percent) * (a + b - common)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    return (
        pairs.join(left, "a").join(right, "b")
        .where(_similar(common, F.size("left"), F.size("right"), percent)).select("a", "b")
    )


def _candidates(nodes: DataFrame) -> DataFrame:
    """``probe``, ``key``, ``node`` and the number of nodes that share the key, where it is over one."""
    probes = nodes.select("node", F.posexplode("keys").alias("probe", "key"))
    shared = stored(probes.groupBy("probe", "key").agg(F.count(F.lit(1)).alias("together")).where("together > 1"))
    return stored(probes.join(shared, ["probe", "key"]))


def _linkable(candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``node``, ``n`` and ``shared``: how many of its shingles others have too, where that is enough for a link."""
    shingles = sets.select("node", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    alone = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("times"), F.min("node").alias("node")).where("times = 1")
    alone = alone.groupBy("node").agg(F.count(F.lit(1)).alias("alone"))
    shared = F.col("n") - F.coalesce("alone", F.lit(0))
    return (
        sets.select("node", F.size("shingles").alias("n")).join(alone, "node", "left")
        .select("node", "n", shared.alias("shared")).where(F.lit(100) * F.col("shared") >= F.lit(percent) * F.col("n"))
    )


def _central_pairs(candidates: DataFrame, linkable: DataFrame) -> DataFrame:
    """Each candidate with the most central one of each of its keys, the one that shares its keys most often."""
    weight = candidates.groupBy("node").agg(F.sum("together").alias("weight"))
    ranked = stored(candidates.join(linkable, "node").join(weight, "node").select("probe", "key", "node", "weight"))
    centres = stored(ranked.groupBy("probe", "key").agg(F.max(F.struct("weight", "node"))["node"].alias("centre")))
    return (
        ranked.join(centres, ["probe", "key"]).where("node <> centre")
        .select(F.greatest("node", "centre").alias("a"), F.least("node", "centre").alias("b")).distinct()
    )


def _rare_pairs(grouped: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of different groups that may be similar enough, by the rarest shingles of their sets.

    With each set sorted from its rarest shingle on, two similar sets have
    their first common one so early that enough others can follow it.
    """
    apart = sets.join(grouped, "node")
    shingles = stored(apart.select("node", "group", "shared", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")))
    times = stored(shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("times")))
    order = Window.partitionBy("node").orderBy("times", "shingle")
    allowed = F.floor(F.col("n") * F.lit(100 - percent) / F.lit(100)) + 1
    rare = stored(
        shingles.join(times, "shingle").withColumn("place", F.row_number().over(order))
        .where((F.col("place") <= allowed) & (F.col("times") > 1)).drop("times")
    )
    one, two = rare.alias("one"), rare.alias("two")
    follow = F.least(F.col("one.n") - F.col("one.place"), F.col("two.n") - F.col("two.place")) + 1
    most = F.least(follow, F.col("one.shared"), F.col("two.shared"))
    return (
        one.join(two, (F.col("one.shingle") == F.col("two.shingle")) & (F.col("one.node") > F.col("two.node")))
        .where(F.col("one.group") != F.col("two.group"))
        .where(_similar(most, F.col("one.n"), F.col("two.n"), percent))
        .select(F.col("one.node").alias("a"), F.col("two.node").alias("b")).distinct()
    )


def near_links(docs: DataFrame, nodes: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect all similar nodes, directly or through others."""
    candidates = _candidates(nodes)
    wanted = nodes.join(candidates.select("node").distinct(), "node", "left_semi")
    sets = stored(_full_sets(docs, wanted, shingle))
    linkable = stored(_linkable(candidates, sets, percent))
    links = stored(_confirmed(stored(_central_pairs(candidates, linkable)), sets, percent))

    groups = connected_components(links, "a", "b").withColumnRenamed("component", "group")
    grouped = stored(linkable.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node")))
    mixed = (
        candidates.join(grouped, "node").groupBy("probe", "key")
        .agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
    )
    apart = candidates.join(mixed, ["probe", "key"], "left_semi").select("node").distinct()
    pairs = stored(_rare_pairs(stored(grouped.join(apart, "node", "left_semi")), sets, percent))
    return links.unionByName(stored(_confirmed(pairs, sets, percent)))


def minhash_groups(docs: DataFrame, ident: str = "doc_id", text: str = "text",
                   shingle: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of distinct shingles have at least
    ``percent`` of a hundred of their union in common; ``component_id`` is the
    smallest id reachable over links, and the document that has it is kept. A
    text with fewer words than a shingle is one shingle. Null texts and texts
    without words have an empty set and are linked with nothing. Rows that
    repeat an id are all returned; rows without an id come last in a group.
    Other columns are ignored; an empty table gives an empty result.
    """
    docs = docs.select(F.col(ident).alias("doc_id"), F.encode(F.col(text), "UTF-8").alias("text"))
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    signed = stored(signatures(docs, shingle))
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")).alias("first")
    nodes = stored(
        signed.where("node IS NOT NULL").groupBy("node").agg(first, F.first("keys").alias("keys"))
        .select("node", "first", "first.doc_id", "first.text_hash", "keys")
    )
    linked = stored(connected_components(near_links(docs, nodes, shingle, percent), "a", "b"))
    labelled = stored(
        nodes.select("node", "first").join(linked, "node", "left")
        .select("node", "first", F.coalesce("component", "node").alias("component"))
    )
    least = stored(labelled.groupBy("component").agg(F.min("first")["doc_id"].alias("least")))
    classes = stored(labelled.join(least, "component").select("node", "least"))
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("least"))
    return (
        signed.select("doc_id", "n_shingles", "node").join(classes, "node", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of all documents that share 85% of their three-word shingles."""
    return minhash_groups(read(spark, root, "documents"))
