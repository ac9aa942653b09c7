"""Mixing sources to target weights by Sainte-Laguë apportionment.

A source's documents, in a seeded random order, form a stream of words that is
cut into blocks of equal size. Blocks are allotted one by one to the source
with the highest quotient of target and odd divisor, which fills the shards of
the mix in turn with whole numbers of blocks per source. Sources that a block
is too coarse for, and those repeated as often as allowed, are taken to the
word instead. A source with more words than it is to give is sampled; one with
fewer is repeated.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, functions as F

from salesmart.session import stored

from .tables import read, with_start

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
SHARDS = 100
BLOCKS_PER_SHARD = 1000
SEED = 11
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: dict[str | None, int], weights: dict[str | None, float], repeats: int = MOST_REPEATS) -> dict[str | None, float]:
    """Share the words of all sources by weight; what exceeds ``repeats`` times a source's size goes to the others."""
    targets: dict[str | None, float] = {}
    free = set(sizes)
    while free:
        left, weight = sum(sizes.values()) - sum(targets.values()), sum(weights[s] for s in free)
        full = {s for s in free if left * weights[s] / weight > repeats * sizes[s]}
        targets |= {s: float(repeats * sizes[s]) for s in full} if full else {s: left * weights[s] / weight for s in free}
        free = free - full if full else set()
    return targets


def allot_blocks(targets: dict[str | None, float], most: dict[str | None, int], blocks: int, shards: int) -> list[dict[str | None, int]]:
    """For each shard, how many blocks each source gives it; ``most`` is the number a source can give in all.

    The blocks are dealt in turn, so earlier shards may hold one more than later ones.
    """
    given = dict.fromkeys(targets, 0)
    order = sorted(targets, key=lambda s: (s is None, s or ""))
    heap = [(-targets[s], i) for i, s in enumerate(order) if targets[s] > 0 and most[s] > 0]
    heapq.heapify(heap)
    quotas = []
    for shard in range(shards):
        quota = dict.fromkeys(targets, 0)
        for _ in range((blocks + shards - 1 - shard) // shards):
            if not heap:
                break
            _, i = heap[0]
            s = order[i]
            quota[s] += 1
            given[s] += 1
            if given[s] < most[s]:
                heapq.heapreplace(heap, (-targets[s] / (2 * given[s] + 1), i))
            else:
                heapq.heappop(heap)
        quotas.append(quota)
    return quotas


def deal_words(sizes: dict[str | None, int], targets: dict[str | None, float]) -> dict[str | None, int]:
    """How many words each source gives to the mix, repeats included.

    Blocks are dealt among the sources that get at least one for each shard.
    The others, and those at the limit of repeats, give their target itself.
    """
    block = max(1, sum(sizes.values()) // (SHARDS * BLOCKS_PER_SHARD))
    dealt = {s: t for s, t in targets.items() if SHARDS * block <= t < MOST_REPEATS * sizes[s]}
    most = {s: MOST_REPEATS * sizes[s] // block for s in dealt}
    quotas = allot_blocks(dealt, most, round(sum(dealt.values()) / block), SHARDS)
    return {s: block * sum(q[s] for q in quotas) if s in dealt else round(t) for s, t in targets.items()}


def mix_sources(docs: DataFrame, ident: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[float, ...] = WEIGHTS, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` of every document.

    Sizes count words. Sources weigh ``weights``, repeated, in order of their
    code points with null last. ``taken`` counts the words the mix takes,
    repeats included: the whole document ``taken div size`` times and its
    first ``taken % size`` words once more. Null texts have no
    words. A document that repeats an id counts for itself. The plan over the
    sources, one row for each, is made on the driver, as the weights are.
    """
    spark = docs.sparkSession
    sized = stored(docs.select(
        F.col(ident).alias("doc_id"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("key"),
    ))
    sizes = {r["source"]: r["words"] for r in sized.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = source_targets(sizes, {s: weights[i % len(weights)] for i, s in enumerate(order)})
    plan = []
    for s, words in deal_words(sizes, targets).items():
        repeats, more = divmod(words, max(1, sizes[s]))
        plan.append(("" if s is None else f"={s}", sizes[s], targets[s], repeats, more))
    plan = spark.createDataFrame(plan, "key string, source_size long, target double, repeats long, once_more long")
    placed = with_start(sized, "key", "doc_id", F.col("size"), seed).join(plan, "key")
    more = F.greatest(F.lit(0), F.least(F.col("size"), F.col("once_more") - F.col("start")))
    return placed.select("doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size") + more).alias("taken"))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all documents: how many words of each the sources' targets take."""
    return mix_sources(read(spark, root, "documents"))
