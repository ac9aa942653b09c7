"""Near duplicates by SimHash fingerprints that differ in a few bits.

The search follows the generalised pigeonhole principle. The 64 bits are
grouped into parts that hold correlated bits together, and every part gets a
threshold of its own, chosen by dynamic programming on the candidates it is
expected to give. Two fingerprints within the allowed distance agree within
the threshold of at least one part, so only fingerprints that share a part's
signature with another one are compared.

Signatures held by few fingerprints are compared pair by pair. In crowded
ones, such as those of a template copied thousands of times, all pairs would
be too many: there a fingerprint names every value within half the distance,
and two fingerprints are linked exactly when they name a value in common.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from salesmart.session import stored

from .components import connected_components
from .tables import read

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 2
# A signature shared by more fingerprints than this is crowded.
CROWDED = 32
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The SimHash of a text's word shingles, signed; 0 for a text without words.

    A bit is set if it is set in over half of the shingles' hashes.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[shingle - 1:].tolist() or [len(line)]
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(ends), HASHES_AT_ONCE):
        spans = zip(starts[i:i + HASHES_AT_ONCE], ends[i:i + HASHES_AT_ONCE])
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in spans], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(ends)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, ident: str, text: str, shingle: int) -> DataFrame:
    """``doc_id``, of the type of ``ident``, and ``fp`` of every row; upper-case ASCII letters count as lower-case."""
    def hashed(batches):
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fp"])

    docs = docs.select(F.col(ident).alias("doc_id"), F.encode(F.col(text), "UTF-8").alias("text"))
    return docs.mapInArrow(hashed, StructType([docs.schema["doc_id"], StructField("fp", LongType())]))


def bit_statistics(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many have each pair of bits set, over all of them."""
    def products(batches):
        total, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            fps = batch.column(0).to_numpy(zero_copy_only=False).astype(">i8")
            bits = np.unpackbits(fps.view(np.uint8).reshape(-1, 8), axis=1)[:, ::-1].astype(np.float64)
            total, rows = total + bits.T @ bits, rows + len(bits)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(BITS * BITS + 1), pa.int32()), pa.array([*total.ravel(), float(rows)])], ["cell", "n"]
        )

    cells = distinct.select("fp").mapInArrow(products, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    values = np.zeros(BITS * BITS + 1)
    for cell, n in cells.collect():  # 4,097 cells at any size of input
        values[cell] = n
    return int(values[-1]), values[:-1].reshape(BITS, BITS)


def correlated_parts(rows: int, together: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into parts of near-equal size; each part takes the bits most correlated with its own."""
    p = np.diag(together) / max(rows, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    link = np.abs(together / max(rows, 1) - np.outer(p, p)) / np.outer(spread, spread)
    np.fill_diagonal(link, 0)
    free, out = list(range(BITS)), []
    for size in [len(x) for x in np.array_split(np.arange(BITS), parts)]:
        part = [max(free, key=lambda b: (link[b, free].max(), -b))]
        free.remove(part[0])
        while len(part) < size:
            part.append(max(free, key=lambda b: (link[b, part].sum(), -b)))
            free.remove(part[-1])
        out.append(sorted(part))
    return out


def allocate_thresholds(rows: int, together: np.ndarray, parts: list[list[int]], max_bits: int) -> list[int]:
    """A threshold per part, -1 for a part that isn't probed, with the fewest expected candidates.

    The thresholds add up to ``max_bits - len(parts) + 1``, which is enough for
    every pair to agree within the threshold of some part.
    """
    p = np.diag(together) / max(rows, 1)
    candidates = []
    for part in parts:
        at = np.zeros(max_bits + 1)  # the chance that two fingerprints differ in so many bits of the part
        at[0] = 1
        for q in 2 * p[part] * (1 - p[part]):
            at = at * (1 - q) + np.append(0, at[:-1]) * q
        candidates.append([0.0, *(np.cumsum(at) * rows * rows / 2)])
    best = {0: (0.0, [])}
    for cost in candidates:
        step: dict[int, tuple[float, list[int]]] = {}
        for (spent, (total, chosen)), t in product(best.items(), range(-1, max_bits + 1)):
            key, new = spent + t + 1, (total + cost[t + 1], [*chosen, t])
            if key <= max_bits + 1 and (key not in step or new < step[key]):
                step[key] = new
        best = step
    return best[max_bits + 1][1]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _signatures(parts: list[list[int]], thresholds: list[int]) -> Column:
    """The signatures of ``fp``: each probed part's bits, with as many of them blanked as may differ."""
    masks = [
        sum(1 << b for b in part if b not in blank)
        for part, t in zip(parts, thresholds) if t >= 0
        for blank in combinations(part, t)
    ]
    return F.array(*[
        F.struct(F.lit(i).alias("probe"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("bits"))
        for i, m in enumerate(masks)
    ])


def near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints within ``max_bits``, directly or through others.

    ``distinct`` is a stored table of distinct fingerprints ``fp``.
    """
    if max_bits < 2 or max_bits % 2:
        raise ValueError("max_bits must be an even number from 2")
    rows, together = bit_statistics(distinct)
    parts = correlated_parts(rows, together, max_bits + 1)
    thresholds = allocate_thresholds(rows, together, parts, max_bits)
    probes = distinct.select("fp", F.inline(_signatures(parts, thresholds)))
    shared = stored(probes.groupBy("probe", "bits").agg(F.count(F.lit(1)).alias("size")).where("size > 1"))
    probed = stored(probes.join(shared, ["probe", "bits"]))

    few = probed.where(F.col("size") <= CROWDED)
    other = few.select("probe", "bits", F.col("fp").alias("b"))
    pairs = (
        few.select("probe", "bits", F.col("fp").alias("a")).join(other, ["probe", "bits"])
        .where((F.col("a") > F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
        .select("a", "b")
    )

    flips = [
        _signed(sum(1 << b for b in bits))
        for n in range(max_bits // 2 + 1) for bits in combinations(range(BITS), n)
    ]
    named = (
        probed.where(F.col("size") > CROWDED).select("fp").distinct()
        .select("fp", F.explode(F.array(*[F.lit(m) for m in flips])).alias("flip"))
        .select(F.col("fp").bitwiseXOR(F.col("flip")).alias("value"), "fp")
    )
    # At most len(flips) fingerprints name one value.
    together = named.groupBy("value").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)
    hubs = together.select(F.array_min("fps").alias("b"), F.explode("fps").alias("a")).where("a > b").select("a", "b")
    return pairs.unionByName(hubs)


def simhash_groups(docs: DataFrame, ident: str = "doc_id", text: str = "text",
                   shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``fp`` and ``component_id``, the smallest id reachable over links.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits. Null and empty texts have fingerprint 0 and are linked
    like any other; a text shorter than a shingle is one shingle. Rows that
    repeat an id are all returned. Other columns are ignored.
    """
    hashed = stored(fingerprints(docs, ident, text, shingle))
    distinct = stored(hashed.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    linked = stored(connected_components(near_links(distinct, max_bits), "a", "b"))
    labelled = stored(
        distinct.join(linked, F.col("fp") == F.col("node"), "left")
        .select("fp", "first_id", F.coalesce("component", "fp").alias("component"))
    )
    first = stored(labelled.groupBy("component").agg(F.min("first_id").alias("component_id")))
    classes = stored(labelled.join(first, "component").select("fp", "component_id"))
    return hashed.join(classes, "fp").select("doc_id", "fp", "component_id")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most two differing bits."""
    groups = simhash_groups(read(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
