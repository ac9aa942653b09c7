"""Turns a table of documents into training data for a language model.

Each stage reads what the one before has kept. Texts in no known language go,
then exact and near copies; the rest is mixed to the sources' target weights
and encoded into subword pieces. A stage's result is written before the next
one starts, so a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from salesmart.llm import exact_dedup, language_id, mixing, piece_sampling, simhash
from salesmart.llm.tables import read
from salesmart.session import stored

# Labelled documents that it takes to tell how probable a clean text's language is at least.
LEAST_LABELLED = 100


def _keyed(docs: DataFrame) -> DataFrame:
    """Add ``_row``, which tells rows apart whose id is null or repeated; it sorts by id, null last.

    It is made from the row's own values, so it is the same each time, and only
    rows that are the same in every column share it.
    """
    values = [v for c in docs.columns for v in (F.col(c), F.isnull(c))]
    return docs.withColumn("_row", F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", F.xxhash64(*values).alias("hash")))


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs``, which are keyed, without the rows that ``doc_id`` names by their key."""
    rows = stored(rows.select(F.col("doc_id").alias("_row")).distinct())
    return docs.join(rows, "_row", "left_anti").drop("_row")


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in no language that was learned: without text or letters, or less probable than any labelled one.

    The labelled documents, a third of which are held out from learning, show
    how low the probability of a clean text can be, so each of them stays. Too
    few of them set no limit.
    """
    keyed = _keyed(docs)
    asked = keyed.withColumn("_asked", F.struct("_row", F.isnotnull("lang").alias("labelled")))
    languages = stored(
        language_id.predict(asked, language_id.learn_languages(docs), "_asked")
        .select(F.col("doc_id._row").alias("doc_id"), "doc_id.labelled", "lang_pred", "score")
    )
    unknown = F.col("lang_pred") == language_id.UNKNOWN
    clean = languages.where(F.col("labelled") & ~unknown).agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least")).first()
    least = clean["least"] if clean["n"] >= LEAST_LABELLED else 0.0
    return _without(keyed, languages.where(unknown | (F.col("score") < least)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the longest of equal texts, and one of rows that are the same in every column."""
    keyed = _keyed(docs)
    verdicts = stored(exact_dedup.exact_duplicates(keyed, "_row"))
    kept = _without(keyed, verdicts.where(~F.col("kept")))
    repeated = verdicts.groupBy("doc_id").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates()


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    keyed = _keyed(docs)
    groups = simhash.simhash_groups(keyed, "_row", shingle=simhash.SHINGLE_WORDS, max_bits=simhash.MAX_BITS)
    return _without(keyed, groups.where("doc_id <> component_id"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat, keep or drop whole documents as their source's target asks.

    Where a source's share ends inside a document, that one is given once more
    or not, whichever is nearer to the target. No two rows may be the same in
    every column.
    """
    keyed = _keyed(docs)
    # The plan has a row per document, so it is never broadcast.
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    plan = stored(mixing.mix_sources(keyed, "_row").where("taken > 0").select(F.col("doc_id").alias("_row"), copies.alias("_copies")))
    mixed = keyed.join(plan.where("_copies > 0").hint("merge"), "_row")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """A sampled segmentation of every text into subword pieces: ``doc_id``, ``n_pieces``, ``pieces``."""
    encoded = piece_sampling.encode_texts(docs, piece_sampling.load_vocabulary(piece_sampling.default_model()))
    return encoded.select("doc_id", F.coalesce(F.size("pieces"), F.lit(0)).alias("n_pieces"), "pieces")


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing", mix_to_targets),
    ("SentencePiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
