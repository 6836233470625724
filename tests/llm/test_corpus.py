"""The corpus operators on small tables that the tests build, odd rows included."""

from __future__ import annotations

import json
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orbitflow.llm import binary_codes, common, components, mixing, packing, quality, scoring, simhash, token_files, tool_calls, top_scores, toxicity
from orbitflow.llm.tokens import default_tokenizer

DOCS = "doc_id long, text string, lang string, source string, n_chars int, copy int, stats string"
LONG = " ".join(f"word{k % 977} of, a long text." for k in range(3000))
TEXTS = ["It's a plain text. It has two lines.\nAnd it's short.", "", None, "   \n\t ", LONG, LONG + " end", "È già tardi, n'est-ce pas?", "x", "x"]


def documents(spark, texts=TEXTS):
    return spark.createDataFrame([(k, t, "en", None if k % 3 == 0 else f"s{k % 3}", 1, 9, "mine") for k, t in enumerate(texts)], DOCS)


def labels(spark, n):
    return spark.createDataFrame([(k, int(k % 2 == 0), int(k % 3 == 0)) for k in range(n)], "doc_id long, quality int, toxic int")


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(n, linked):
    root = list(range(n))
    for _ in range(n):
        for a in range(n):
            for b in range(n):
                if a != b and linked(a, b):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(50, 90)] + [(1, 1), (None, 3), (90, 7), (7, 50)]
    found = {r.node: r.component_id for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 100 for k in range(100, 141)} | {k: 7 for k in [7, *range(50, 91)]}


def test_covering_masks_miss_no_pair():
    rng = np.random.default_rng(1)
    for radius in (1, 2, 3):
        masks = simhash.covering_masks(radius)
        for _ in range(2000):
            change = sum(1 << int(b) for b in rng.choice(64, radius, replace=False))
            assert any(change & m == 0 for m in masks)


def test_simhash_groups_match_brute_force(spark):
    texts = [*TEXTS, *(LONG + f" tail {k}" for k in range(6))]
    prints = [plain_fingerprint(t) for t in texts]
    root = plain_components(len(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert [rows[k].fingerprint for k in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [rows[k].component_id for k in range(len(texts))] == root
    kept = simhash.drop_near_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root))
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_different_texts_with_one_id_or_none_all_stay(spark):
    words = np.random.default_rng(6).integers(0, 10**6, (12, 40)).astype(str)
    texts = [" ".join(w) for w in words]
    rows = [(None, t) for t in texts[:5]] + [(7, t) for t in texts[5:10]] + [(8, texts[5]), (None, texts[10]), (9, texts[10]), (7, texts[11])]
    docs = spark.createDataFrame(rows + rows[:7], "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in simhash.drop_near_duplicates(docs).collect()]
    expected = [*rows[:10], (9, texts[10]), (7, texts[11])]
    assert sorted(kept, key=repr) == sorted(expected, key=repr)


def test_token_files_round_trip(spark, scratch):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in TEXTS]
    folder = f"file://{scratch}/tokens"
    token_files.write_token_files(documents(spark), folder, default_tokenizer())
    rows = sorted(token_files.read_token_files(spark, folder).collect())
    assert [r.ids for r in rows] == expected
    assert [r.start for r in rows] == [sum(map(len, expected[:k])) for k in range(len(expected))]
    assert [r.ids_crc32 for r in rows] == [zlib.crc32(np.array(e, "<u4").tobytes()) for e in expected]
    assert token_files.read_document(spark, folder, 6).tolist() == expected[6]
    with pytest.raises(KeyError):
        token_files.read_document(spark, folder, 99)
    token_files.write_token_files(documents(spark).limit(0), f"file://{scratch}/none", default_tokenizer())
    assert token_files.read_token_files(spark, f"file://{scratch}/none").count() == 0


def test_packing_places_every_token_once(spark):
    docs = documents(spark)
    rows = packing.pack_documents(docs.union(docs), default_tokenizer(), length=512, keep_ids=True).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    pieces, sequences = {}, {}
    for r in rows:
        assert len(r.ids) == r.length <= 512
        pieces.setdefault((r.doc_id, r.piece), []).append(r.ids)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for k, text in enumerate(TEXTS):
        parts = [pieces[d, p] for d, p in sorted(pieces) if d == k]
        assert all(len(p) == 2 and p[0] == p[1] for p in parts)
        assert [i for p in parts for i in p[0]] == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for places in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)])]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 512
    assert len(sequences) <= 1.02 * sum(r.length for r in rows) / 512 + 1
    assert packing.pack_documents(docs.limit(0), default_tokenizer()).count() == 0


def test_mix_reaches_the_weights_and_repeats(spark):
    docs = spark.range(20000).selectExpr("id AS doc_id", "'same text' AS text", "IF(id % 10 = 0, 'small', IF(id % 10 = 1, NULL, 'large')) AS source", "7 AS rate")
    weights = {"small": 0.5, None: 0.3, "large": 0.2}
    mixed = mixing.mix_sources(docs, weights)
    share = {r.source: r["count"] / 20000 for r in mixed.groupBy("source").count().collect()}
    assert all(abs(share[s] - w) < 0.03 for s, w in weights.items())
    digest = lambda df: df.agg(F.sum(F.xxhash64("doc_id", "copy").cast("decimal(38,0)"))).first()[0]
    assert digest(mixed) == digest(mixing.mix_sources(docs.repartition(5), weights))
    assert mixing.mix_sources(docs, copy=None).columns == docs.columns
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_rows_without_their_own_id_are_drawn_and_placed_apart(spark):
    docs = spark.range(6000).selectExpr("IF(id % 2 = 0, NULL, 5L) AS doc_id", "concat('text ', id) AS text", "'one' AS source")
    mixed = mixing.mix_sources(docs)
    counts = mixed.groupBy("text").count().toPandas()["count"]
    assert abs(len(counts) / 6000 - (1 - np.exp(-1))) < 0.03 and abs(counts.sum() / 6000 - 1) < 0.06
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = mixing.mix_sources(docs).groupBy(F.spark_partition_id()).count().toPandas()["count"]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sizes) == 8 and sizes.max() < 1.3 * sizes.mean()


def test_poisson_draws_have_the_right_spread(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "'t' AS text", "IF(id < 40, 'rare', 'other') AS source")
    counts = mixing.mix_sources(docs, {"rare": 1.0}).groupBy("doc_id").count().toPandas()["count"]
    assert len(counts) == 40 and abs(counts.mean() - 100) < 8 and 40 < counts.var() < 200


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(6, 16))
    x = np.vstack([base[k % 6] + rng.normal(size=16) * 0.03 for k in range(60)])
    rows = [(k, v.tolist(), k % 2) for k, v in enumerate(x)] + [(k, rows, 0) for k, rows in enumerate([None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None]], 60)]
    rows += [(65, x[0].tolist(), None), (66, x[0].tolist(), 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    full = np.vstack([x, np.zeros((6, 16)), x[:1]])
    sizes = np.maximum(np.linalg.norm(full, axis=1), 1e-9)
    group = [r[2] if r[0] < 60 or r[0] == 66 else None for r in rows]
    linked = lambda a, b: group[a] is not None and group[a] == group[b] and full[a] @ full[b] / sizes[a] / sizes[b] >= 0.98
    found = {r.vec_id: r for r in binary_codes.near_duplicate_vectors(table.union(table)).collect()}
    assert [found[k].n_links for k in range(67)] == [sum(linked(a, b) for b in range(67) if b != a) for a in range(67)]
    assert [found[k].component_id for k in range(67)] == plain_components(67, linked)
    assert binary_codes.near_duplicate_vectors(table.limit(0)).count() == 0


def test_top_scores_match_brute_force(spark):
    rng = np.random.default_rng(4)
    x = np.round(rng.normal(size=(300, 12)), 1)
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(300, None), (350, [float("inf")] * 12)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = np.floor(256 * x).astype(int)
    found = top_scores.top_scores(table.union(table), F.col("vec_id") % 50 == 0).collect()
    for q in range(0, 300, 50):
        best = sorted((-(whole[q] @ whole[k]), k) for k in range(300) if k != q)[:5]
        assert [(r.rank, r.vec_id, r.score) for r in sorted(found) if r.query_id == q] == [(i + 1, k, -s) for i, (s, k) in enumerate(best)]
    assert len(found) == 30 and top_scores.top_scores(table.limit(0), F.col("vec_id") == 0).count() == 0


@pytest.mark.parametrize(("largest", "n"), [(3, 400), (2**27, 400), (3, 4)])
def test_best_matches_are_exact(largest, n):
    """With many ties, with scores that doubles can't hold, and with few vectors."""
    rng = np.random.default_rng(6)
    vectors, ids = rng.integers(-largest, largest, (n, 12)), rng.permutation(n)
    asks = np.arange(0, n, 2)
    found = top_scores.best_matches(vectors[asks].astype(float), ids[asks], vectors.astype(float), ids, 5)
    for q, (best, scores) in zip(asks, found, strict=True):
        wanted = sorted((-int(vectors[q] @ vectors[k]), ids[k]) for k in range(n) if k != q)[:5]
        assert [*zip((-scores).tolist(), best, strict=True)] == wanted


def test_text_scores_match_plain_counts(spark):
    docs = documents(spark)
    rows = {r.doc_id: r for r in scoring.score_texts(docs).collect()}
    tokens = [[*(t or "").lower().encode().split(), b"<end>"] for t in TEXTS]
    learned = [w for k, t in enumerate(tokens) if zlib.crc32(str(k).encode()) % 7 != 2 for w in t]
    for k, t in enumerate(tokens):
        base = sum(np.log10((learned.count(w) + 1) / (len(learned) + len(set(learned)) + 1)) for w in t)
        assert (rows[k].n_tokens, rows[k].n_known, rows[k].train_tokens) == (len(t), sum(w in learned for w in t), len(learned))
        assert rows[k].base_score == pytest.approx(base) and rows[k].score < 0 < rows[k].bits_per_byte
    assert scoring.score_texts(docs.limit(0)).count() == 0


def test_a_repeated_word_keeps_the_chance_of_its_spelling(spark):
    rng = np.random.default_rng(5)
    often, once = "a" * 12, "a" * 11 + "b"
    # Made up for the test: random letters, mostly an a.
    words = {"".join(w) for w in rng.choice(list("abcde"), (6000, 12), p=[0.8, 0.05, 0.05, 0.05, 0.05])} - {often, once}
    held_out = [k for k in range(100) if zlib.crc32(str(k).encode()) % 7 == 2][:2]
    texts = [" ".join(sorted(words)[k::100]) for k in range(100)]
    texts[held_out[0]], texts[held_out[1]] = often, once
    learned = [k for k in range(100) if zlib.crc32(str(k).encode()) % 7 != 2]
    for k, word in zip(learned, (often, often, once), strict=False):
        texts[k] += f" {word}"
    scores = {r.doc_id: r.score for r in scoring.score_texts(documents(spark, texts)).collect()}
    assert scores[held_out[0]] > scores[held_out[1]]


def test_classifiers_learn_and_survive_odd_input(spark):
    good = "The council met on Tuesday, and its members agreed on a plan for the old harbour number {}."
    # Made up for the test.
    texts = [good.format(k) if k % 2 == 0 else "BUY!! NOW!! " * 20 + str(k) for k in range(200)]
    docs = documents(spark, texts)
    rows = quality.score_quality(docs, labels(spark, 200)).collect()
    assert all(r.predicted == (r.doc_id % 2 == 0) and 0 <= r.score <= 1 for r in rows)
    assert {r.doc_id for r in rows if r.held_out} == {k for k in range(200) if zlib.crc32(str(k).encode()) % 5 == 0}
    kept = quality.keep_good(docs, labels(spark, 200))
    assert kept.columns == docs.columns and kept.count() == 100
    # Made up for the test.
    docs = documents(spark, [good.format(k) + (" You stupid idiot, you worthless moron." if k % 3 == 0 else "") for k in range(200)])
    rows = toxicity.score_toxicity(docs, labels(spark, 200)).collect()
    assert all(r.predicted == (r.doc_id % 3 == 0) and 0 <= r.score <= 1 for r in rows)
    assert toxicity.drop_toxic(docs, labels(spark, 200)).count() == 133
    for score in (quality.score_quality, toxicity.score_toxicity):
        assert len(score(documents(spark), labels(spark, 0)).collect()) == len(TEXTS)
        assert score(docs.limit(0), labels(spark, 5)).count() == 0


def test_tool_calls_are_linked_and_checked(spark):
    schemas = {"add": {"type": "object", "properties": {"a": {"type": "integer"}}, "required": ["a"]}}
    # Made up for the test.
    calls = [
        (1, "c1", 1, "add", '{"b": 1.0, "a": 2}', None), (1, "c2", 3, "add", '{"a": "x"}', "c1"), (1, "c3", 5, "add", "{", "c2"),
        (1, "c4", 7, "gone", "{}", "none"), (2, "x", 1, "add", '{"a":1}', "y"), (2, "y", 2, "add", '{"a":1}', "x"), (2, None, 3, "add", "{}", None),
    ]
    results = [(1, "c1", 2, "3"), (1, "c1", 2, "3"), (1, "c2", 4, None), (1, "lost", 9, "?")]
    calls = spark.createDataFrame(calls, "conv_id long, call_id string, turn int, name string, arguments string, parent_id string")
    results = spark.createDataFrame(results, "conv_id long, call_id string, turn int, content string")
    rows = {r.call_id: r for r in tool_calls.link_tool_calls(calls, results, schemas).collect()}
    assert json.loads(rows["c1"].call_json)["arguments"] == {"a": 2, "b": 1} and '{"a":2,"b":1}' in rows["c1"].call_json
    assert {k: (r.depth, r.errors) for k, r in rows.items()} == {
        "c1": (0, []),
        "c2": (1, ["arguments.a is not of type integer"]),
        "c3": (2, ["call without result", "arguments are not JSON"]),
        "c4": (0, ["call without result", "unknown parent", "unknown tool"]),
        "x": (None, ["call without result", "circle of parents"]),
        "y": (None, ["call without result", "circle of parents"]),
        "lost": (None, ["result without call"]),
        None: (None, ["no conversation or identifier", "arguments.a is missing"]),
    }
    assert tool_calls.link_tool_calls(calls.limit(0), results.limit(0), schemas).count() == 0


def test_tool_calls_whose_identifiers_start_anew_all_stay(spark):
    # Made up for the test.
    calls = [(1, "c", 1, "f", '"a"', None), (1, "c", 3, "f", '"b"', "c"), (1, "c", 5, "f", '"c"', "c"), (1, "c", 5, "f", '"d"', None), (None, "c", 1, "f", '"e"', None)]
    results = [(1, "c", 2, "A"), (1, "c", 6, "C"), (1, "c", 6, "D"), (1, "c", 7, "again"), (None, "c", 2, "E"), (1, None, 2, "F")]
    calls = spark.createDataFrame(calls, "conv_id long, call_id string, turn int, name string, arguments string, parent_id string")
    results = spark.createDataFrame(results, "conv_id long, call_id string, turn int, content string")
    rows = tool_calls.link_tool_calls(calls, results, {"f": {}}).collect()
    value = lambda text, name: json.loads(text)[name] if text else None
    used, alone = "call identifier used again", "no conversation or identifier"
    assert {(value(r.call_json, "arguments"), value(r.result_json, "content"), r.depth, *r.errors) for r in rows} == {
        ("a", "A", 0), ("b", None, 1, "call without result", used), ("c", "C", 2, used), ("d", "D", 0, used),
        (None, "again", None, "answered again"), ("e", None, None, alone), (None, "E", None, alone), (None, "F", None, alone),
    }
    assert len(rows) == 8


def test_large_tables_of_near_duplicates_are_not_sent_to_every_task(spark, monkeypatch):
    docs = documents(spark)
    found = [sorted(r.doc_id for r in simhash.drop_near_duplicates(docs).collect())]
    monkeypatch.setattr(common, "SENT_ROWS", 1)
    for job in (simhash.drop_near_duplicates, simhash.near_duplicates):
        rows = job(docs)
        found.append(sorted(r.doc_id for r in rows.collect()))
        assert "BroadcastHashJoin" not in rows._jdf.queryExecution().executedPlan().toString()
    assert found[0] == found[1] and found[2] == list(range(len(TEXTS)))
