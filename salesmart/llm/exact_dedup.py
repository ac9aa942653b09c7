"""Exact duplicates of texts by progressive refinement.

Rows are grouped by the length of their normalised text, then by a hash of
its first characters. Only rows that still share a group have their full
text hashed, and only equal full hashes make duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from salesmart.session import stored

from .tables import read

WHITESPACE = r"[\x20\x09-\x0D]+"
PREFIX_CHARS = 64
# Bits of the filter that tells which rows still share a group: 2**23 bits are
# 1 MB at any size of input. A full filter costs more hashing, never a result.
FILTER_BITS = 23


def without_whitespace(text: Column) -> Column:
    """The text with every ASCII white-space character deleted; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITESPACE, "")


def _group_filter(groups: DataFrame) -> DataFrame:
    """A bitmap of the groups' hashes, in rows of 4 KB; its size is fixed by FILTER_BITS."""
    return groups.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )


def _bit_is_set(bits: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))


def exact_duplicates(docs: DataFrame, ident: str = "doc_id", text: str = "text", hash_all: bool = False) -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical without white space; null counts
    as empty. Of equal texts the longest original stays, then the smallest id,
    null last.
    ``text_sha256`` is null where the full text needed no hashing, unless
    ``hash_all`` asks for the hash of every text. Rows that repeat an id count
    in ``group_size`` and share its verdict. Other columns are ignored; an
    empty table gives an empty result.
    """
    bare = without_whitespace(F.col(text))
    docs = (
        docs.select(
            F.col(ident).alias("doc_id"),
            bare.alias("bare"),
            F.char_length(F.coalesce(F.col(text), F.lit(""))).alias("chars"),
        )
        .withColumn("length", F.octet_length("bare"))
        .withColumn("prefix_hash", F.xxhash64(F.left("bare", F.lit(PREFIX_CHARS))))
        .withColumn("slot", F.pmod(F.xxhash64("length", "prefix_hash"), F.lit(2**FILTER_BITS)))
    )
    shared = docs.groupBy("length", "prefix_hash", "slot").count().where("count > 1")
    bitmap = stored(_group_filter(shared))

    survives = _bit_is_set(F.col("bits"), F.bitmap_bit_position("slot"))
    hashed = stored(
        docs.join(F.broadcast(bitmap), F.bitmap_bucket_number("slot") == F.col("bucket"), "left")
        .select("doc_id", "chars", "bare", survives.alias("survives"))
        .select(
            "doc_id", "chars", "survives",
            F.when(F.col("survives") | F.lit(hash_all), F.sha2("bare", 256)).alias("text_sha256"),
        )
    )

    groups = stored(
        hashed.where("survives").groupBy("text_sha256")
        .agg(
            F.count(F.lit(1)).alias("group_size"),
            F.min(F.struct((-F.col("chars")).alias("shorter"), F.isnull("doc_id").alias("unnamed"), "doc_id"))["doc_id"].alias("keep_id"),
        )
        .where("group_size > 1")
        .withColumnRenamed("text_sha256", "key")
    )
    # A text that was never hashed is a group of its own, under its own key.
    key = F.coalesce("text_sha256", F.col("doc_id").cast("string"))
    return (
        hashed.withColumn("key", key).join(groups, "key", "left")
        .select(
            "doc_id",
            F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            (F.col("group_size").isNull() | F.col("keep_id").eqNullSafe(F.col("doc_id"))).alias("kept"),
            "text_sha256",
        )
    )


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicate groups of all documents, with the hash of every normalised text."""
    return exact_duplicates(read(spark, root, "documents"), hash_all=True)


# The same groups stated over whole texts at once.
DUPLICATE_DOCUMENTS_SQL = r"""
WITH bare AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY bare ORDER BY chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size,
       doc_id IS NOT DISTINCT FROM first_value(doc_id) OVER (PARTITION BY bare ORDER BY chars DESC, doc_id) AS kept,
       sha256(bare) AS text_sha256
FROM bare
"""
