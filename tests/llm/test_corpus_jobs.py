"""Corpus jobs against brute force, exact round trips and odd rows.  All texts are made up for the tests."""

import hashlib
import os
import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from quarry.llm import (
    byte_bpe,
    components,
    exact_dedup,
    mixing,
    near_dedup,
    quality,
    secret_scan,
    url_filter,
    vector_search,
)
from quarry.llm.queries import rank_file
from quarry.llm.words import hashed_words

SCHEMA = "doc_id long, text string, source string, rank string, copies string, n_chars long"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te") for b in ("n", "sto", "vel", "dra", "pim", "x")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def edited(text: str, every: int) -> str:
    return " ".join("changed" if i % every == every - 1 else w for i, w in enumerate(text.split(" ")))


@pytest.fixture(scope="module")
def rows():
    base, long = prose(1, 200), prose(2, 40_000)
    texts = [base, base.upper(), edited(base, 60), edited(base, 12), base + " ÀÉ", None, "", " \n\t", "one", "One", "two words", long, long, "\x00 \U0001f600 'll"]
    return [(i, t, "b" if i % 3 else None, "r", "c", 0) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_exact_duplicates(spark, docs, rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(lower(text), []).append(doc_id)
    expected = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_dedup.duplicate_groups(docs).collect()} == expected
    stays = exact_dedup.without_duplicates(docs)
    assert stays.columns == docs.columns and {r.doc_id for r in stays.collect()} == {max(g) for g in groups.values()}
    assert exact_dedup.duplicate_groups(docs.limit(0)).count() == 0


def test_every_scan_lower_cases_its_texts_once(docs, tmp_path):
    docs.write.parquet(str(tmp_path / "docs"))
    groups = exact_dedup.duplicate_groups(docs.sparkSession.read.parquet(str(tmp_path / "docs")))
    plan = groups._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == plan.count("FileScan parquet") == 2


def test_different_texts_with_one_digest_never_merge(docs):
    with pytest.raises(Exception, match="different texts share a digest"):
        exact_dedup.duplicate_groups(docs, digest=lambda text: F.lit("same")).collect()


def near_by_brute_force(rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    return {(i, len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_near_duplicates(spark, docs, rows):
    assert {tuple(r) for r in near_dedup.near_duplicates(docs).collect()} == near_by_brute_force(rows)
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_linked_only_through_others(spark):
    text = prose(3, 120).split(" ")
    steps = [" ".join(["changed"] * 3 * i + text[3 * i :]) for i in range(12)]  # only neighbours are similar enough
    rows = [(20 - i, t) for i, t in enumerate(steps)]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in found.collect()} == near_by_brute_force(rows)


def test_sketch_estimates_similarity():
    numbers = np.random.default_rng(1).integers(0, 1 << 63, 1300, dtype=np.uint64)
    for a, b, similarity in ((numbers[:1000], numbers[:1000], 1.0), (numbers[:1000], numbers[150:1150], 850 / 1150), (numbers[:3], numbers[:4], 0.75)):
        x, y = (np.frombuffer(near_dedup.sketch(s), "<u2") for s in (a, b))
        assert abs((x == y).mean() - similarity) < near_dedup.ESTIMATE_MARGIN


def test_words_hash_alike_wherever_they_stand():
    texts = [None, "", *(prose(i, i % 50) for i in range(900)), " A\tb\n", "a", "b", "\x00", prose(2, 90_000), "", "é É"]
    ids = {}
    for source in (pa.array(texts), pa.array(["x", *texts])[1:]):
        found = list(hashed_words(source))
        assert [i for i, _ in found] == list(range(len(texts)))
        for text, (_, hashes) in zip(texts, found, strict=True):
            words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
            assert len(hashes) == len(words) and all(ids.setdefault(w, h) == h for w, h in zip(words, hashes, strict=True))
    assert len(set(ids.values())) == len(ids)


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)]
    found = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_bytes_are_encoded_as_the_tokenizer_library_does(monkeypatch):
    with open(rank_file(), "rb") as file:
        vocabulary = byte_bpe.Vocabulary(file.read())
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={})
    monkeypatch.setattr(byte_bpe, "LEAF_CHARS", 8)
    pick = random.Random(5)
    parts = ["a", "ing", "the", " ", "  ", "\n", "'", "'ll", "l", "s", "é", "漢", "😀", "12", "!", "\x1c", "\x85", "\xa0", "<|endoftext|>"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 50))) for _ in range(1500)]
    texts += ["".join(pick.choices("etaoins", k=3000)), "=" * 999, " " * 500 + "x", ""]
    for text in texts:
        packed = vocabulary.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == library.encode_ordinary(text)
        assert vocabulary.decode(packed) == text.encode()


def test_encoding_and_decoding_columns(spark, docs, rows):
    coder = byte_bpe.ByteBPE(spark, rank_file())
    found = docs.select("doc_id", coder.encode(F.col("text")).alias("t")).select("doc_id", coder.decode(F.col("t")).alias("b"))
    texts = {r[0]: r[1] if r[1] is None else r[1].encode() for r in rows}
    assert {r.doc_id: r.b and bytes(r.b) for r in found.collect()} == texts
    both = docs.select("doc_id", coder.encode_and_decode(F.coalesce("text", F.lit(""))).alias("c"))
    plan = both.select("doc_id", F.sha2("c.tokens", 256), F.sha2("c.decoded", 256))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("converted(") == 1
    assert {r.doc_id: bytes(r.c.decoded) for r in both.collect()} == {i: t or b"" for i, t in texts.items()}
    assert both.limit(0).count() == 0


def test_mix_meets_its_targets(spark):
    pick = random.Random(2)
    rows = [(i, "w " * pick.randint(0, 60), pick.choice(["a", "a", "a", "a", "b", "Z", None])) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    sizes = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    taken = mixing.with_copies(sizes, mixing.mixing_plan(sizes)).collect()
    own = Counter()
    for _, text, source in rows:
        own[source] += len(text.split())
    weights = dict(zip(["Z", "a", "b", None], [1, 2, 3, 1], strict=True))  # code point order, null last
    target, open_sources, left = {}, set(own), sum(own.values())
    while full := {s for s in open_sources if left * weights[s] / sum(weights[o] for o in open_sources) > 3 * own[s]}:
        target |= {s: 3 * own[s] for s in full}
        open_sources -= full
        left -= sum(3 * own[s] for s in full)
    target |= {s: left * weights[s] / sum(weights[o] for o in open_sources) for s in open_sources}
    words = Counter()
    for r in taken:
        words[r.source] += r.copies * r.size
        assert r.target == pytest.approx(target[r.source]) and 0 <= r.copies <= 3 and r.source_size == own[r.source]
    assert all(abs(words[s] - target[s]) <= 60 for s in own)
    mixed = mixing.mixed(docs.withColumn("rows", F.lit("x")))
    assert mixed.columns == ["doc_id", "text", "source", "rows"]
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: r.copies for r in taken if r.copies})


def test_mix_fills_the_room_that_a_long_document_leaves(spark):
    for seed in range(3):
        rows = [(i, "a", 400) for i in range(5000)] + [(5000 + i, "a", 900_000) for i in range(2)] + [(6000, "b", 2_000_000)]
        sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
        taken = mixing.with_copies(sizes, mixing.mixing_plan(sizes, (1.0, 1.6), seed=seed), seed=seed).where("source = 'a'")
        words, target = taken.agg(F.sum(F.col("copies") * F.col("size")), F.first("target")).first()
        assert target - 400 <= words <= target


def test_sampling_follows_the_odds_of_documents(spark):
    # One source of two lengths, of which half the words are wanted; its mean size is 250 words.
    rows = [(i, s, size) for i, (s, size) in enumerate([("a", 100), ("a", 400)] * 10_000 + [("b", 2_500_000)])]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long").repartition(4)
    taken = mixing.with_copies(sizes, mixing.mixing_plan(sizes, (1.0, 2.0), cap=3.0)).where("source = 'a'")
    share = {r["size"]: r["n"] % 1 for r in taken.groupBy("size").agg(F.avg("copies").alias("n")).collect()}
    words, target = taken.agg(F.sum(F.col("copies") * F.col("size")), F.first("target")).first()
    assert target - 400 <= words <= target and 0 < share[100] < share[400] < 1
    odds = {size: p / (1 - p) for size, p in share.items()}
    assert odds[400] / odds[100] == pytest.approx(2, rel=0.1)  # the root of 400 / 100


def test_mix_of_nothing(spark, docs):
    assert mixing.mixed(docs.limit(0)).count() == 0
    assert mixing.mixed(docs.where("text is null")).count() == 0


def test_word_count(docs, rows):
    found = dict(docs.select("doc_id", mixing.word_count(F.col("text"))).collect())
    assert found == {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}


def test_quality_ranking_separates_repeated_junk(spark):
    good = [(i, prose(i, 40 + i), 1) for i in range(150)]
    bad = [(200 + i, " ".join(w for w in prose(i, 12 + i % 9).split() for _ in range(8)), 0) for i in range(50)]
    docs = spark.createDataFrame(good + bad + [(900, None, 1), (901, "", None)], "doc_id long, text string, quality int")
    learned = docs.where("doc_id % 3 > 0").select("doc_id", "quality")
    scored = docs.withColumn("score", quality.fit_quality(docs, learned).score(F.col("text"))).collect()
    held_out = [r for r in scored if r.doc_id % 3 == 0 and r.doc_id < 900]
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in held_out) >= 0.97 * len(held_out)
    assert all(0 <= r.score <= 1 for r in scored)
    assert quality.fit_quality(docs, learned.limit(0)).threshold == 0


def test_quality_ranking_weighs_every_pair_of_labels(spark):
    texts = [prose(i, 20 + i) + " 12 !!" * (i % 4) for i in range(160)]
    docs = spark.createDataFrame([(i, t, int(i % 4 < 2 or i % 7 == 0)) for i, t in enumerate(texts)], "doc_id long, text string, quality int")
    weights = np.array(quality.fit_quality(docs, docs.select("doc_id", "quality")).weights)
    x, good = np.array([quality.text_features(t) for t in texts]), np.array([i % 4 < 2 or i % 7 == 0 for i in range(160)])
    pairs = (x[good][:, None] - x[~good][None, :]).reshape(-1, x.shape[1])
    scale = pairs.std(axis=0) + 1e-9
    slope = ((1 / (1 + np.exp(pairs @ weights)))[:, None] * pairs).mean(axis=0) / scale - 1e-4 * weights * scale
    assert np.abs(slope).max() < 1e-4  # no other weights fit all pairs better


def test_urls_are_judged_by_the_longest_rule(spark):
    urls = ["http://a.net/x", "https://WWW.Example.NET/en/1?q#f", "http://example.net", "http://notexample.com/de/", "http://example.com/de/x",
            "x://b.org/fr/://c.net/", "nothing", "", None, "http://?a/", "http://a..net/#/", "http://example.com/de"]
    expected = []
    for url in urls:
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [(h + p, v) for h, p, v in url_filter.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        expected.append((host, path, *max(fits, key=lambda f: len(f[0]), default=(None, "allow"))))
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = url_filter.judge_urls(pages, url_filter.rules_table(spark)).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == expected


def test_cascade_is_exact_for_every_known_key(spark):
    universe = spark.range(30_000).select(F.col("id").cast("string").alias("key"))
    listed = universe.where("cast(key as int) % 37 = 0")
    cascade = url_filter.Cascade("listed", listed, universe)
    assert len(cascade.levels) > 1
    answers = cascade.attach(universe).select("key", cascade.contains(F.col("key")).alias("hit"))
    assert answers.where("hit <> (cast(key as int) % 37 = 0)").count() == 0


# Credentials made up for the test.
def test_secrets(spark):
    key = "q7Gd0PzX4sLm9TbV2nRk8WcY5hJf"
    texts = ["secret:token:abcdefg", "token=abc é password='longer1'", "AKIA" + "Z9" * 8, "x " + "0a" * 12, f"see {key} there", "a" * 40, "word-" * 12 + "end",
             "123e4567-e89b-12d3-a456-426614174000", None, "", "API_KEY = ======"]
    found = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    spans = [[(s.kind, (t or "")[s.start : s.end]) for s in r.secrets] for r, t in zip(found, texts, strict=True)]
    assert spans == [[], [("assign", "password='longer1")], [("access", texts[2])], [("hex", "0a" * 12)], [("entropy", key)], [("hex", "a" * 40)], [], [], [], [],
                     [("assign", "API_KEY = ======")]]


# Keys made up for the test.
def test_random_letters_and_digits_are_secrets(spark):
    pick = random.Random(4)
    alphabets = [string.ascii_lowercase, string.ascii_uppercase, string.ascii_letters, string.digits]
    keys = ["".join(pick.choices(a, k=k)) for a in alphabets for k in (20, 22) for _ in range(50)]
    words = ["internationalization", "getElementsByTagNameFromDocument", "Donaudampfschifffahrtsgesellschaft", "anticonstitutionnellement", "MAXIMUM_CONNECTION_TIMEOUT",
             string.ascii_letters, string.ascii_uppercase, "01234567890123456789", "0" * 20, "state-of-the-art-2024-methods"]
    texts = [f"see {x} there" for x in keys + words]
    found = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    hits = [[(s.kind, s.value) for s in r.secrets] for r in found]
    for i in range(0, len(keys), 100):
        assert sum(h == [("entropy", k)] for h, k in zip(hits[i : i + 100], keys[i : i + 100], strict=True)) >= 97
    assert hits[len(keys) :] == [[]] * len(words)


def test_sliding_entropy(spark):
    value = "abcabcabcabcabcabcabcq7Gd0PzX4sLm9TbV2nRkaaaaaaaaaaaaaaaaaaaaaaa"
    windows = [Counter(value[i : i + 20]) for i in range(len(value) - 19)]
    expected = max(-sum(c / 20 * np.log2(c / 20) for c in w.values()) for w in windows)
    assert spark.range(1).select(secret_scan.peak_entropy(F.lit(value))).first()[0] == pytest.approx(expected)


def test_nearest_neighbours_are_found(spark):
    random_rows = np.random.default_rng(3).normal(size=(3000, 24)).astype(np.float32).astype(float)
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [None] * 24), (5004, [1.0]), (5005, random_rows[1].tolist())]
    vectors = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(random_rows)] + odd, "vec_id long, embedding array<double>")
    found = vector_search.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0 or vec_id = 1")).collect()
    table = np.vstack([random_rows, random_rows[1]])
    ids, hits = [*range(3000), 5005], 0
    for query in {r.query_id for r in found}:
        distance = np.sqrt(((table - table[query]) ** 2).sum(axis=1))
        best = {ids[i] for i in np.argsort(distance)[:11]} - {query}
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        hits += len({v for _, v, _ in own} & best)
        assert [s for *_, s in own] == sorted(s for *_, s in own) and len(own) == 10
    assert {r.query_id for r in found} == {1, *range(0, 3000, 100)} and hits >= 0.9 * 310
    assert vector_search.nearest_neighbours(vectors.limit(0), vectors).count() == 0


def test_neighbours_are_found_beside_a_dense_group_of_small_ids(spark):
    random_rows = np.random.default_rng(4).normal(size=(4000, 24))
    random_rows[:1000] = random_rows[0] + random_rows[:1000] / 1e6
    vectors = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(random_rows)], "vec_id long, embedding array<double>")
    found = vector_search.nearest_neighbours(vectors, vectors.where("vec_id >= 1000 and vec_id % 50 = 0")).collect()
    hits = 0
    for query in range(1000, 4000, 50):
        distance = ((random_rows - random_rows[query]) ** 2).sum(axis=1)
        hits += len({r.vec_id for r in found if r.query_id == query} & set(np.argsort(distance)[1:11].tolist()))
    assert hits >= 0.9 * 600


def test_pipeline_keeps_clean_documents(spark, data_dir):
    import corpus_pipeline

    result = corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001"))
    assert result.where("not decodes").count() == 0 and result.count() > 100
