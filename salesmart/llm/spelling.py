"""Spelling variants of a corpus' words, found with permuterm rotations.

A word is marked with a terminator and rotated at every place. The rotation
that ends in a letter, less that letter, is a prefix which skips it: words that
differ in one replaced letter have such a prefix in common, and a word with one
letter less has it as a whole rotation. Sorting all rotations therefore brings
every word's neighbours together, and one scan of each group finds them. A
group holds at most one word for each letter of the alphabet and one without.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from salesmart.session import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LENGTH = 5
LEAST_TIMES = 3
# Ends a word; it is no letter and may not occur in words.
TERMINATOR = "\x00"


def words_of(text: Column) -> Column:
    """The runs of letters in a text, with A to Z in lower case; none for null."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(LETTERS), F.lit(0))
    return F.transform(runs, lambda run: F.translate(run, UPPER, LOWER))


def count_words(docs: DataFrame, text: str = "text", least_length: int = LEAST_LENGTH,
                least_times: int = LEAST_TIMES) -> DataFrame:
    """``word`` and ``n``, how often it occurs in all texts, of words that are long and frequent enough."""
    return (
        docs.select(F.explode(words_of(F.col(text))).alias("word"))
        .where(F.char_length("word") >= least_length)
        .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_times)
    )


def _rotations(words: DataFrame) -> DataFrame:
    """``prefix``, ``whole`` and ``again`` for every rotation of every word.

    ``whole`` marks a full rotation; the others skip a letter. ``again`` marks
    those that skip a letter equal to the one before it: without it the word
    reads the same as without that earlier one.
    """
    length = F.char_length("word")
    skipped = words.select("word", "n", F.explode(F.sequence(F.lit(1), length)).alias("at")).select(
        "word", "n",
        F.concat(F.expr("substring(word, at + 1)"), F.lit(TERMINATOR), F.expr("left(word, at - 1)")).alias("prefix"),
        F.lit(False).alias("whole"),
        (F.expr("at > 1 AND substring(word, at, 1) = substring(word, at - 1, 1)")).alias("again"),
    )
    full = words.select("word", "n", F.explode(F.sequence(F.lit(0), length)).alias("at")).select(
        "word", "n",
        F.concat(F.expr("substring(word, at + 1)"), F.lit(TERMINATOR), F.expr("left(word, at)")).alias("prefix"),
        F.lit(True).alias("whole"), F.lit(False).alias("again"),
    )
    return skipped.unionByName(full)


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``best``, the most frequent of its near words, for words that have any.

    Near words differ by exactly one inserted, deleted or replaced letter. Of
    equally frequent ones the first in code-point order is the best.
    """
    group = Window.partitionBy("prefix")
    ranked = group.orderBy(F.desc("n"), "word")
    rank = F.row_number().over(ranked)
    entry = F.struct((-F.col("n")).alias("order"), "word")
    found = _rotations(words).select(
        "word", "whole", "again",
        F.count(F.lit(1)).over(group).alias("size"),
        F.bool_or("whole").over(group).alias("any_whole"),
        F.bool_or("again").over(group).alias("any_again"),
        F.when(rank == 1, F.lead(entry).over(ranked)).otherwise(F.first(entry).over(ranked)).alias("best"),
    ).where("size > 1")
    # A word and itself with a letter doubled meet at both places of that letter, and count at the first.
    met_before = (F.col("whole") & F.col("any_again")) | (F.col("again") & F.col("any_whole"))
    return (
        found.groupBy("word")
        .agg(F.sum(F.col("size") - 1 - met_before.cast("int")).alias("n_near"), F.min("best").alias("best"))
        .select("word", "n_near", F.col("best.word").alias("best"), (-F.col("best.order")).alias("best_n"))
    )


def _roots(forms: DataFrame, most: int, ratio: int) -> DataFrame:
    """``word`` and ``root``, where following ``form`` ends; every step is at least ``ratio`` times as frequent."""
    links = stored(forms.select("word", F.col("form").alias("root")))
    steps = math.log(max(most, ratio), ratio)
    for _ in range(math.ceil(math.log2(steps + 1))):
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        jumped = stored(links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        links = jumped.select("word", "root")
        if jumped.where("next IS NOT NULL").isEmpty():
            break
    return links


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """One row per word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``words`` holds distinct words ``word`` and their counts ``n``. A word's
    ``form`` is the most frequent of its near words, if that is at least
    ``ratio`` times (two or more) as frequent as the word itself, else null.
    ``root`` is where following the forms ends: the word itself if it has none.
    Rows with a null word or count are ignored.
    """
    words = stored(words.select("word", F.col("n").cast("long").alias("n")).where("word IS NOT NULL AND n IS NOT NULL"))
    is_form = F.col("best_n") >= F.lit(ratio) * F.col("n")
    variants = stored(
        words.join(near_words(words), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("best")).alias("form"), F.when(is_form, F.col("best_n")).alias("form_n"),
        )
    )
    most = words.agg(F.max("n")).first()[0] or 1
    roots = _roots(variants.where("form IS NOT NULL"), most, ratio)
    return variants.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def document_spellings(docs: DataFrame) -> DataFrame:
    """Spelling variants of all words of five letters or more that occur three times or more in ``docs``."""
    return spelling_variants(count_words(docs))
