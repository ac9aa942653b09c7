"""Each operator against a brute-force version or an exact round trip, on small made-up rows."""

import gzip
import math
import os
import random
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import (
    exact_dedup, language_id, language_model, mixing, piece_sampling, sharding, simhash, succinct, url_filter,
    vector_search, warc,
)
from salesmart.session import stored

# Made-up texts: nulls, empty and white-space texts, copies, near copies, a very long one.
WORDS = [f"w{i}" for i in range(40)]
TEXTS = [None, "", " \t\n", "Ab c", "A b\nc ", "①②③ 123", "x" * 30_000, "one", "ONE", "one two"]
TEXTS += [" ".join(random.Random(i // 3).choices(WORDS, k=60)) + (" end" if i % 3 == 2 else "") for i in range(60)]
SCHEMA = "doc_id long, text string, lang string, source string, size int, shard string, key string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, ["a", "b", None][i % 3], 0, "x", None) for i, t in enumerate(TEXTS)]
    return stored(spark.createDataFrame(rows, SCHEMA))


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _duck_rows(table, df, sql, key=None):
    con = duckdb.connect()
    con.register(table, df.toArrow())
    return sorted(con.execute(sql).fetchall(), key=key)


def test_exact_duplicates_match_whole_texts(docs, empty):
    got = exact_dedup.exact_duplicates(docs, hash_all=True).collect()
    assert sorted(map(tuple, got)) == _duck_rows("documents", docs, exact_dedup.DUPLICATE_DOCUMENTS_SQL)
    lazy = exact_dedup.exact_duplicates(docs)
    assert sorted(r[:4] for r in map(tuple, lazy.collect())) == sorted(r[:4] for r in map(tuple, got))
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_copies_without_an_id_get_a_verdict(spark):
    # Made-up rows: the longest copy of "a b" has no id, and of "c" an id goes before none.
    rows = [(None, "a  b"), (1, "a b"), (2, "ab"), (None, "c"), (5, "c"), (None, "d")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = exact_dedup.exact_duplicates(table, hash_all=True).collect()
    assert Counter(map(tuple, got)) == Counter(_duck_rows("documents", table, exact_dedup.DUPLICATE_DOCUMENTS_SQL, key=str))
    assert Counter((r["doc_id"], r["kept"]) for r in got) == {(None, True): 2, (1, False): 1, (2, False): 1, (None, False): 1, (5, True): 1}


def test_shards_are_stable_and_slots_gapless(spark, docs, empty):
    rows = sharding.assign_shards(docs.select("doc_id", "text"), "doc_id", 7).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 7)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    many = spark.range(20_000).select(sharding.jump_shard(F.col("id"), 100).alias("s")).groupBy("s").count().collect()
    assert len(many) == 100 and max(r["count"] for r in many) < 300
    assert sharding.assign_shards(empty.select("doc_id"), "doc_id", 7).count() == 0


def _components(ids, linked):
    label = {i: i for i in ids}

    def top(i):
        while label[i] != i:
            i = label[i]
        return i

    for a, b in linked:
        a, b = top(a), top(b)
        label[max(a, b)] = min(a, b)
    return {i: top(i) for i in ids}


def test_simhash_groups_match_all_pairs(docs, empty):
    rows = simhash.simhash_groups(docs).collect()
    fps = {r["doc_id"]: r["fp"] for r in rows}
    near = [(a, b) for a in fps for b in fps if a < b and ((fps[a] ^ fps[b]) & (2**64 - 1)).bit_count() <= 2]
    assert {r["doc_id"]: r["component_id"] for r in rows} == _components(fps, near)
    assert fps[0] == fps[1] == 0 and fps[7] == fps[8]
    assert simhash.simhash_groups(empty).count() == 0


def test_crowded_fingerprints_are_linked_exactly(spark):
    pick = random.Random(3)
    fps = {0}
    for _ in range(600):
        near = pick.choice(sorted(fps))
        fps.add(near ^ (1 << pick.randrange(30)) ^ (1 << pick.randrange(30)) ^ (pick.random() < .1 and 7 << 40))
    table = stored(spark.createDataFrame([(f,) for f in fps], "fp long"))
    edges = [tuple(r) for r in simhash.near_links(table, 2).collect()]
    near = [(a, b) for a in fps for b in fps if a < b and (a ^ b).bit_count() <= 2]
    assert _components(fps, edges) == _components(fps, near)


def test_thresholds_cover_every_pair():
    rows, together = 1000, np.full((64, 64), 250.0) + 250 * np.eye(64)
    parts = simhash.correlated_parts(rows, together, 3)
    assert sorted(sum(parts, [])) == list(range(64))
    assert sum(simhash.allocate_thresholds(rows, together, parts, 2)) == 2 - 3 + 1


def test_aliases_share_decisions(spark):
    # Made-up pages: a page without a rule takes that of its aliases, allow before block.
    link = '<link rel="canonical" href="%s">'
    pages = spark.createDataFrame([
        (1, "http://a.net/x", link % "https://m.com/de/1"), (2, "http://b.net/y#top", link % "/z"),
        (3, "http://b.net/z", '<meta http-equiv="refresh" content="0; url=http://a.net/x">'),
        (4, "http://c.net/", link % "http://m.com/fr/2"), (5, "http://c.net/q", link % "http://c.net/"),
        (6, "http://m.com/de/7", link % "http://c.net/"), (7, None, None), (8, "nothing", ""), (9, "http://ORG/a", None),
    ], "page_id long, url string, html string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.judge_pages(pages, url_filter.page_links(pages), url_filter.RULES).collect()}
    assert got == {
        1: (None, "block"), 2: (None, "block"), 3: (None, "block"), 4: (None, "allow"), 5: (None, "allow"),
        6: ("com/de/", "block"), 7: (None, "allow"), 8: (None, "allow"), 9: ("org/", "allow"),
    }


def test_archives_round_trip(spark, scratch_dir):
    # Made-up pages: long, null, empty, repeated, and one that looks like an archive.
    html = ["<p>é</p>" * 9000, None, "", "same", "same", "WARC/1.1\r\n\r\n\r\nWARC-Type: response\r\n\r\n", "a\r\n0\r\n\r\n"]
    pages = spark.createDataFrame([(i, None if i == 3 else "http://é.org/ x\n", h, "z") for i, h in enumerate(html)], "page_id long, url string, html string, hash string")
    path = f"{scratch_dir}/archives"
    warc.write_archives(pages, path, segment_bytes=1000)
    rows = {int(r["record_id"].split(":")[2].rstrip(">")): r for r in warc.read_archives(spark, path).collect()}
    for i, h in enumerate(html):
        payload = (h or "").encode()
        assert (rows[i]["payload_bytes"], rows[i]["payload_digest"]) == (len(payload), warc.payload_digest(payload))
        first = {2: 1, 4: 3}.get(i)
        assert rows[i]["refers_to"] == (first and rows[first]["record_id"])
        assert i in (2, 4) or bytes(rows[i]["payload"]) == payload


def test_repeated_pages_are_each_archived(spark, scratch_dir):
    # Made-up pages in several segments: a repeated row, an id with two payloads, and rows without an id.
    long = "<p>é</p>" * 500
    pages = [(1, "u", long), (1, "u", long), (1, "u", long + "x"), (2, "u", long), (None, None, long), (None, None, None)]
    path = f"{scratch_dir}/repeated"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path, segment_bytes=1000)
    got = Counter(
        (r["record_id"].split(":")[2], r["record_type"], r["payload_bytes"]) for r in warc.read_archives(spark, path, payloads=False).collect()
    )
    assert got == {
        ("1", "response", 4500): 2, ("1", "response", 4501): 1, ("2", "revisit", 4500): 1,
        ("None", "response", 4500): 1, ("None", "response", 0): 1,
    }


def test_missing_segment_fails(spark, scratch_dir):
    records = warc.page_records(1, None, b"x" * 5000, None, 1000)
    os.makedirs(path := f"{scratch_dir}/broken")
    with gzip.open(f"{path}/a.gz", "wb") as f:
        f.write(b"".join(r + b"\r\n\r\n" for r in records[:2] + records[3:]))
    with pytest.raises(Exception, match="a segment is missing"):
        warc.read_archives(spark, path).collect()


def test_mix_meets_its_targets(docs, empty):
    rows = mixing.mix_sources(docs).collect()
    size = Counter()
    for r in rows:
        assert r["size"] == len((TEXTS[r["doc_id"]] or "").split()) and 0 <= r["taken"] <= 3 * r["size"]
        size[r["target"]] += r["taken"]
    assert len(size) == 3 and all(abs(n - target) <= 3 for target, n in size.items())
    assert sorted(rows) == sorted(mixing.mix_sources(docs).collect())
    assert mixing.mix_sources(empty).count() == 0


def test_small_sources_meet_their_targets_beside_a_large_one(spark):
    # Made-up texts: five million words in "a", so a block holds 50; "b" to "d" hold less than half a block or little more than one.
    sizes = [("a", 50_000)] * 100 + [("b", 5), ("b", 3), ("c", 60), ("d", 20)]
    rows = spark.createDataFrame([(i, s, n) for i, (s, n) in enumerate(sizes)], "doc_id long, source string, n int")
    mixed = mixing.mix_sources(rows.withColumn("text", F.expr("repeat('w ', n)")), weights=(1, 1, 1, 1e-6)).collect()
    assert all(r["taken"] == 3 * r["size"] for r in mixed if r["doc_id"] in (100, 101, 102))
    assert [(round(r["target"]), r["taken"]) for r in mixed if r["doc_id"] == 103] == [(5, 5)]
    assert sum(r["taken"] for r in mixed if r["doc_id"] < 100) == pytest.approx(5_000_000 - 141, abs=50)


def test_blocks_go_to_the_highest_quotient():
    assert mixing.source_targets({"a": 10, "b": 90}, {"a": 9, "b": 1}) == {"a": 30.0, "b": 70.0}
    quotas = mixing.allot_blocks({"a": 53.0, "b": 24.0, "c": 23.0}, dict.fromkeys("abc", 99), 7, 1)
    assert quotas == [{"a": 3, "b": 2, "c": 2}]


def test_pieces_decode_to_the_text(docs, empty):
    vocabulary = piece_sampling.load_vocabulary(piece_sampling.default_model())
    encoded = stored(piece_sampling.encode_texts(docs, vocabulary))
    assert {r["doc_id"]: r["text"] for r in piece_sampling.decode_pieces(encoded, vocabulary).collect()} == dict(enumerate(TEXTS))
    assert sorted(encoded.collect()) == sorted(piece_sampling.encode_texts(docs.repartition(5), vocabulary).collect())
    assert piece_sampling.encode_texts(empty, vocabulary).count() == 0


def test_draws_follow_the_weights():
    vocabulary = piece_sampling.load_vocabulary(piece_sampling.default_model())
    pieces, starts = piece_sampling.segment(["the"] * 20_000, list(range(20_000)), vocabulary)
    drawn = Counter(tuple(pieces[a:b].tolist()) for a, b in zip(starts, starts[1:]))
    weight = {way: math.prod(vocabulary.weights[list(way)]) for way in drawn}
    for way, n in drawn.most_common(3):
        assert n / 20_000 == pytest.approx(weight[way] / sum(weight.values()), abs=0.02)


def test_scores_match_plain_counts(docs, empty):
    rows = {r["doc_id"]: r for r in language_model.score_texts(docs, F.col("doc_id") % 4 != 0).collect()}
    tokens = [(t or "").encode().lower().split() + [b"\n"] for t in TEXTS]
    learned = [t for i, t in enumerate(tokens) if i % 4]
    one, two = Counter(w for t in learned for w in t), Counter(p for t in learned for p in zip([b"\n", *t], t))
    total = one.total()
    for i, text in enumerate(tokens):
        base = [(one[w] + 0.1) / (total + 0.1 * (len(one) + 1)) for w in text]
        after = [(two[p] + language_model.PRIOR * b) / (one[p[0]] + language_model.PRIOR) for p, b in zip(zip([b"\n", *text], text), base)]
        assert (rows[i]["n_tokens"], rows[i]["n_known"], rows[i]["train_tokens"]) == (len(text), sum(one[w] > 0 for w in text), total)
        assert rows[i]["base_score"] == pytest.approx(sum(map(math.log10, base)))
        assert rows[i]["score"] == pytest.approx(sum(map(math.log10, after)))
    assert language_model.score_texts(empty, F.lit(True)).count() == 0


def test_scores_do_not_depend_on_how_a_table_is_cut(spark, docs, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 2000)
    scored = language_model.score_texts(docs, F.lit(True))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")  # as after a change of the cluster's cores
    try:
        cut = {r["doc_id"]: r["score"] for r in scored.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert cut == pytest.approx({r["doc_id"]: r["score"] for r in language_model.score_texts(docs, F.lit(True)).collect()})


@pytest.mark.parametrize("top", [1, 50, 2**20, 2**64 - 1])
def test_monotone_coding_finds_what_it_holds(top):
    pick = np.random.default_rng(1)
    held = np.unique(pick.integers(0, top, 3000, np.uint64, endpoint=True))
    coded = succinct.Monotone(held)
    asked = np.append(held, pick.integers(0, top, 3000, np.uint64, endpoint=True))
    assert (coded.value(np.arange(len(held))) == held).all()
    assert (coded.find(asked) == np.where(np.isin(asked, held), np.searchsorted(held, asked), -1)).all()


def test_top_matches_equal_all_scores(spark):
    pick = random.Random(5)
    rows = [(i, [pick.uniform(-1, 1) for _ in range(8)], 1) for i in range(700)]
    rows += [(700, None, 1), (701, [float("nan")] * 8, 1), (702, [None] * 8, 1), (703, rows[0][1], 1), (704, rows[0][1], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    vectors = vector_search.integer_vectors(table)
    got = vector_search.top_matches(vectors.where("vec_id % 50 = 0"), vectors, 5).collect()
    assert sorted(map(tuple, got)) == _duck_rows("embeddings", table, vector_search.NEAREST_EMBEDDINGS_SQL)
    assert vector_search.top_matches(vectors.where("false"), vectors, 5).count() == 0


def test_rows_without_an_id(spark):
    # Made-up rows: what lacks an id is no search candidate, but is learned from, predicted and scored.
    vectors = vector_search.integer_vectors(spark.createDataFrame([(None, [9.0]), (0, [1.0]), (3, [2.0])], "vec_id long, embedding array<float>"))
    assert [tuple(r) for r in vector_search.top_matches(vectors.where("vec_id = 0"), vectors, 5).collect()] == [(0, 1, 3, 256 * 512)]
    texts = spark.createDataFrame([(None, "hello", "en"), (None, "hello", "en"), (1, "bonjour", "fr"), (2, None, "fr")], "doc_id long, text string, lang string")
    assert language_id.predict(texts, language_id.fit(texts)).where("doc_id IS NULL").count() == 2
    assert language_model.score_texts(texts, F.lit(True)).where("doc_id IS NULL").count() == 2


def test_many_queries_are_searched_in_groups(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 16)
    pick = random.Random(8)
    table = spark.createDataFrame([(i, [pick.uniform(-1, 1) for _ in range(4)]) for i in range(900)], "vec_id long, embedding array<float>")
    vectors = vector_search.integer_vectors(table)
    held = {r["vec_id"]: r["vector"] for r in vectors.collect()}
    got = vector_search.top_matches(vectors.where("vec_id % 2 = 0"), vectors, 3).collect()
    assert len(got) == 450 * 3
    for q in range(0, 900, 90):
        scores = sorted((-sum(a * b for a, b in zip(held[q], v)), i) for i, v in held.items() if i != q)[:3]
        assert sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == q) == [(n, i, -s) for n, (s, i) in enumerate(scores, 1)]


def test_languages_of_held_out_documents(spark, empty):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    known = spark.read.parquet(f"{root}/documents.parquet").where("lang IS NOT NULL").select("doc_id", "lang")
    rows = language_id.document_languages(spark, root).join(known, "doc_id").where("held_out").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) / len(rows) > 0.97
    nothing = language_id.predict(spark.createDataFrame([(1, None), (2, "12 #"), (3, "word")], "doc_id long, text string"), language_id.fit(empty.select("doc_id", "text", "lang")))
    assert {tuple(r) for r in nothing.collect()} == {(1, "und", 0.0), (2, "und", 0.0), (3, "und", 0.0)}
