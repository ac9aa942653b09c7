"""Spelling variants against every possible edit, on made-up words."""

import random

from salesmart.llm import spelling


def variants_by_edits(counts):
    letters = {c for w in counts for c in w}
    near = {}
    for w in counts:
        cuts = {w[:i] + w[i + 1:] for i in range(len(w))}
        longer = {w[:i] + c + w[i:] for i in range(len(w) + 1) for c in letters}
        other = {w[:i] + c + w[i + 1:] for i in range(len(w)) for c in letters}
        near[w] = ((cuts | longer | other) & counts.keys()) - {w}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 2 * n else None

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_match_every_edit(spark):
    pick = random.Random(1)
    # Few letters give repeated letters, chains of forms and ties.
    words = {"".join(pick.choices("abé", k=pick.randint(1, 7))) for _ in range(900)} | {"a" * 6, "a" * 7, "zzzzz"}
    counts = {w: 2 ** pick.randint(0, 12) for w in sorted(words)}
    rows = [*counts.items(), (None, 5), ("nocount", None)]
    got = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long")).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == variants_by_edits(counts)


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Hello, HELLO hello1hello", None, "", "Éclair éclair Éclair ÉCLAIR Éclair", "abcd " * 5, "tails " * 20_000]
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    assert dict(map(tuple, spelling.count_words(docs).collect())) == {"hello": 4, "Éclair": 4, "tails": 20_000}
    assert spelling.document_spellings(docs.where("false")).count() == 0
