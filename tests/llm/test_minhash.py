"""Near duplicates by shingles against all pairs, on made-up texts."""

import random
from collections import Counter

import numpy as np
import pytest

from salesmart.llm import minhash
from salesmart.session import stored

SCHEMA = "doc_id long, text string, node string, percent int"


def shingles(text):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).split()
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def groups_of_all_pairs(texts, percent=85):
    sets = {i: shingles(t) for i, t in texts.items()}
    label = {i: i for i in texts}

    def top(i):
        while label[i] != i:
            i = label[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * max(1, len(sets[a] | sets[b])):
                x, y = top(a), top(b)
                label[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), top(i), top(i) == i) for i in texts}


def result(spark, texts, **options):
    # Columns that clash with names used inside are ignored.
    table = stored(spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], SCHEMA))
    return {r[0]: tuple(r)[1:] for r in minhash.minhash_groups(table, **options).collect()}


def test_groups_match_all_pairs(spark):
    pick = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    template = pick.choices(words, k=150)
    texts = [None, "", " \n\t", "one", "ONE ", "one two", "one\ttwo", "two one", "x" * 40_000, "É É É", "é é é"]
    # A cloud of copies of one text, some with few changed words and some with too many.
    for _ in range(250):
        copy = list(template)
        for at in pick.sample(range(150), pick.choice([0, 1, 2, 3, 4, 6, 9])):
            copy[at] = pick.choice(words)
        texts.append(" ".join(copy))
    # Different texts that share a long passage.
    texts += [" ".join(template[:60] + pick.choices(words, k=60)) for _ in range(60)]
    texts = dict(enumerate(texts))
    for percent in (85, 70):
        assert result(spark, texts, percent=percent) == groups_of_all_pairs(texts, percent)


def test_null_and_repeated_ids_and_empty_table(spark):
    text = " ".join(f"a{i}" for i in range(50))
    rows = [(None, text), (None, text), (4, text + " end"), (4, text), (4, "other words here"), (None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter((r["doc_id"], r["component_id"], r["kept"]) for r in minhash.minhash_groups(table).collect())
    assert got == {(None, 4, False): 2, (4, 4, True): 3, (None, None, True): 1}
    assert minhash.minhash_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    text = " ".join(f"word{i % 700}" for i in range(5000)).encode()
    whole = minhash.shingle_set(text, 3)
    monkeypatch.setattr(minhash, "PIECE_BYTES", 100)
    assert np.array_equal(minhash.shingle_set(text, 3), whole) and len(whole) == 700


@pytest.mark.parametrize("changed", [0, 7, 15])
def test_signatures_within_the_distance_share_a_key(changed):
    pick = np.random.default_rng(changed)
    for _ in range(200):
        values = pick.integers(0, 2**16, (2, 40), dtype=np.uint64)
        other = values[0].copy()
        at = pick.choice(40, changed, replace=False)
        other[at] = values[1][at]
        assert np.any(minhash.chunk_keys(values[0]) == minhash.chunk_keys(other))
