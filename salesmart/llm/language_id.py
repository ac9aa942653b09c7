"""Language identification by sparse logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed character n-grams. A multinomial
logistic regression is trained on them with follow-the-regularised-leader
updates under an elastic-net penalty, which leaves most weights at zero, and a
temperature fitted on rows kept aside turns its scores into probabilities.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from .tables import read

FEATURES = 1 << 15
LONGEST_GRAM = 3
POINTS_AT_ONCE = 1 << 20
UNKNOWN = "und"
# The classifier is fitted on about this many labelled rows of each language.
ROWS_PER_LANGUAGE = 1000
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.01
# One of so many sampled rows is kept aside for the temperature.
ASIDE = 5


class Model(NamedTuple):
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # a row per feature, then one for the bias
    temperature: float


IS_LETTER = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The hashed 1- to 3-grams of a text and their counts; none if it has no letter.

    Letters count in lower case, and every run of other characters as one space.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32)
    letter = IS_LETTER[points]
    if not letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    points = np.where(letter, points, 32)
    points = np.concatenate([[32], points[letter | np.append(True, letter[:-1])], [32]]).astype(np.uint32)
    counts = np.zeros(FEATURES, np.int64)
    for n in range(1, LONGEST_GRAM + 1):
        for i in range(0, len(points) - n + 1, POINTS_AT_ONCE):
            part = points[i:i + POINTS_AT_ONCE + n - 1]
            grams = np.full(len(part) - n + 1, n, np.uint32)
            for k in range(n):
                grams = (grams ^ part[k:len(part) - n + 1 + k]) * np.uint32(0x9E3779B1)
            counts += np.bincount(grams >> np.uint32(17), minlength=FEATURES)
    found = np.flatnonzero(counts)
    return found, counts[found]


def _weighted(found: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = counts * idf[found]
    return values / max(np.sqrt(values @ values), 1e-12)


def _probabilities(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many of all texts each feature occurs."""
    def counted(batches):
        total = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total[gram_counts(text.as_py())[0]] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES), pa.int32()), pa.array(total)], ["feature", "n"])

    out = np.zeros(FEATURES)
    rows = texts.mapInArrow(counted, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    for feature, n in rows.collect():  # FEATURES rows at any size of input
        out[feature] = n
    return out


def fit_weights(rows: list[tuple[int, np.ndarray, np.ndarray]], classes: int, seed: int = 1) -> np.ndarray:
    """FTRL-proximal updates over rows of (class, features, values); returns the weights."""
    z, n = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))

    def weights(z, n):
        return np.where(np.abs(z) <= L1, 0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    order = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            label, found, values = rows[i]
            found, values = np.append(found, FEATURES), np.append(values, 1.0)
            zs, ns = z[found], n[found]
            w = weights(zs, ns)
            error = _probabilities(values @ w)
            error[label] -= 1
            g = np.outer(values, error)
            z[found] = zs + g - (np.sqrt(ns + g * g) - np.sqrt(ns)) / ALPHA * w
            n[found] = ns + g * g
    return weights(z, n)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the labels are most likely."""
    if not len(labels):
        return 1.0
    steps = np.exp(np.linspace(np.log(0.05), np.log(20), 121))
    at = np.arange(len(labels))
    return float(min(steps, key=lambda t: -np.log(_probabilities(logits / t)[at, labels] + 1e-12).sum()))


def fit(labelled: DataFrame) -> Model:
    """Learn from rows of ``doc_id``, ``text`` and a non-null ``lang``.

    Document frequencies cover every row. The weights are fitted on all rows of
    a language up to about ROWS_PER_LANGUAGE, and beyond that on a fixed random
    choice of as many. A null id counts as 0.
    """
    languages = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    names = sorted(languages)
    if not names:
        return Model([], np.ones(FEATURES), np.zeros((FEATURES + 1, 0)), 1.0)
    idf = np.log((sum(languages.values()) + 1) / (document_frequencies(labelled.select("text")) + 1)) + 1

    share = F.create_map(*[F.lit(x) for n in names for x in (n, min(1.0, ROWS_PER_LANGUAGE / languages[n]))])
    drawn = F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)

    def vectors(batches):
        for batch in batches:
            out = [gram_counts(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(2), pa.array([f.astype(np.int32).tobytes() for f, _ in out], pa.binary()),
                pa.array([c.astype(np.int32).tobytes() for _, c in out], pa.binary()),
            ], ["doc_id", "lang", "found", "counts"])

    ident = F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id")
    sample = labelled.where(drawn).select(ident, "text", "lang").mapInArrow(
        vectors, "doc_id long, lang string, found binary, counts binary"
    )
    rows, aside = [], []
    for r in sorted(sample.collect()):
        found = np.frombuffer(r["found"], np.int32)
        if len(found):
            row = (names.index(r["lang"]), found, _weighted(found, np.frombuffer(r["counts"], np.int32), idf))
            (rows if r["doc_id"] // 3 % ASIDE else aside).append(row)
    weights = fit_weights(rows, len(names))
    logits = np.array([v @ weights[f] + weights[-1] for _, f, v in aside]).reshape(-1, len(names))
    return Model(names, idf, weights.astype(np.float32), fit_temperature(logits, np.array([y for y, _, _ in aside], int)))


def predict(docs: DataFrame, model: Model, ident: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the probability of that language, of every row.

    Texts that are null or have no letter are ``und`` with score 0, as is
    everything if nothing was learned. The whole text counts; other columns
    are ignored.
    """
    def predicted(batches):
        for batch in batches:
            names, scores = [], []
            for t in batch.column(1):
                found, counts = gram_counts(t.as_py())
                if not len(found) or not model.languages:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                logits = _weighted(found, counts, model.idf) @ model.weights[found] + model.weights[-1]
                p = _probabilities(logits / model.temperature)
                names.append(model.languages[int(p.argmax())])
                scores.append(float(p.max()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"]
            )

    rows = docs.select(F.col(ident).alias("doc_id"), F.col(text).alias("text"))
    out = [rows.schema["doc_id"], StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return rows.mapInArrow(predicted, StructType(out))


def held_out(ident: str = "doc_id") -> Column:
    """A third of all ids, never learned from."""
    return F.crc32(F.col(ident).cast("string").cast("binary")) % 3 == 1


def learn_languages(docs: DataFrame) -> Model:
    """Fit on the labelled documents that aren't held out."""
    return fit(docs.where(~held_out() & F.col("lang").isNotNull()).select("doc_id", "text", "lang"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of all documents, a third of which are held out from learning."""
    docs = read(spark, root, "documents")
    return predict(docs, learn_languages(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
