"""The text, web and embedding operators against brute force, round trips and held-out rows."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tripflow.llm import bpe_automaton, decontaminate, language_id, license_scan, ngram_join, quality, token_records, url_filter, vector_dedup, warc_bundles
from tripflow.llm.tables import BATCH_BYTES
from tripflow.session import fresh_work_dir

WORDS = [f"w{i}" for i in range(400)]

# Made up for the tests: null, empty, blank, repeated, multilingual and special-token texts.
ODD_TEXTS = [None, "", "   ", "one", "a  b \n c", "été über 😀 ½", "x <|endoftext|> y  <|endoftext|>", "it's  they'll", "same text here", "same text here", "long word " * 3000]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "clash") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, label string")


@pytest.fixture(scope="module")
def vocabulary():
    return bpe_automaton.vocabulary_text()


@pytest.fixture(scope="module")
def library_ids(vocabulary):
    encoded = Tokenizer.from_str(vocabulary).encode_batch([t or "" for t in ODD_TEXTS], add_special_tokens=False)
    return [e.ids for e in encoded]


def test_token_ids_equal_the_library_and_decode_back(odd, vocabulary, library_ids):
    encoded = bpe_automaton.with_token_ids(odd, vocabulary)
    rows = bpe_automaton.with_decoded_text(encoded, vocabulary).orderBy("doc_id").collect()
    assert [r.token_ids for r in rows] == library_ids
    assert [r.decoded for r in rows] == [t or "" for t in ODD_TEXTS]


def test_encoding_and_decoding_do_not_keep_two_python_workers_in_a_task(odd, vocabulary, library_ids):
    digests = bpe_automaton.token_digests(odd, vocabulary)
    assert digests._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert [r.token_ids for r in digests.orderBy("doc_id").collect()] == library_ids


def test_a_word_that_texts_share_is_encoded_once_and_then_forgotten(vocabulary, monkeypatch):
    automaton, encoded = bpe_automaton.BpeAutomaton(vocabulary), []
    monkeypatch.setattr(automaton, "encode_word", lambda word, own=automaton.encode_word: encoded.append(word) or own(word))
    texts = [f"{i} shared words, shared" for i in range(50)] * 2
    ids = automaton.encode(texts)
    assert [np.frombuffer(x, np.int32).tolist() for x in ids] == [e.ids for e in Tokenizer.from_str(vocabulary).encode_batch(texts)]
    assert sorted(encoded) == sorted([*map(str, range(50)), " shared", " words", ","])
    automaton.forget()
    assert not any(known.cache_info().currsize for known in (automaton.spaced_word, automaton.piece, automaton.has_arc))


def test_token_records_round_trip_in_document_order(spark, odd, vocabulary, library_ids):
    shards = token_records.write_token_records(odd, vocabulary, fresh_work_dir(spark, "records"))
    rows = token_records.read_token_records(shards).orderBy("doc_id").collect()
    counts = [len(ids) + 1 for ids in library_ids]
    assert [r.n_tokens for r in rows] == counts
    assert [r.start for r in rows] == [sum(counts[:i]) for i in range(len(counts))]
    assert [r.ids_crc32 for r in rows] == [zlib.crc32(np.array([*ids, 2], "<u4").tobytes()) for ids in library_ids]


def test_a_damaged_record_is_noticed():
    data = bytearray(token_records.frame(b"abcd"))
    assert token_records.unframe(bytes(data)) == b"abcd"
    data[13] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        token_records.unframe(bytes(data))


def brute_force_groups(texts, width, percent):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        n = min(width, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set())
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    return [len(s) for s in sets], group


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_near_duplicate_groups_equal_brute_force(spark, width, percent):
    rng = np.random.default_rng(width)
    texts = list(ODD_TEXTS)
    for _ in range(12):
        base = rng.choice(WORDS, int(rng.integers(8, 150))).tolist()
        for _ in range(8):
            copy = [w if rng.random() > 0.02 else str(rng.choice(WORDS)) for w in base]
            texts.append(" ".join(copy))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = ngram_join.near_duplicate_groups(frame, width, percent).orderBy("doc_id").collect()
    assert ([r.n_shingles for r in rows], [r.component_id for r in rows]) == brute_force_groups(texts, width, percent)


def test_embedding_links_reach_nearly_all_of_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((60, 16))
    vectors = [(c + 0.03 * rng.standard_normal(16)).tolist() for c in centres for _ in range(6)]
    odd_vectors = [None, [0.0] * 16, [float("nan")] * 16, [1.0, None] + [0.0] * 14]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(1000 + i, v, 0) for i, v in enumerate(odd_vectors)] + [(2000, vectors[0], None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in vector_dedup.link_vectors(frame).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    alike = (unit @ unit.T >= 0.98) & (np.arange(len(unit))[:, None] % 2 == np.arange(len(unit)) % 2)
    expected = alike.sum(axis=1) - 1
    counts = np.array([found[i].n_links for i in range(len(unit))])
    assert (counts <= expected).all() and counts.sum() >= 0.9 * expected.sum()
    assert all(found[i].n_links == 0 and found[i].kept for i in (1000, 1001, 1002, 1003, 2000))


def test_links_inside_a_large_group_of_near_copies_are_found(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "SHARD_ROWS", 30)  # so that few vectors have many centres
    rng = np.random.default_rng(8)
    group = rng.standard_normal(32) + 0.06 * rng.standard_normal((1_000, 32))
    small = np.repeat(rng.standard_normal((350, 32)), 6, axis=0) + 0.06 * rng.standard_normal((2_100, 32))
    unit = np.concatenate([group, small])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    frame = spark.createDataFrame([(i, v, 0) for i, v in enumerate(unit.tolist())], "vec_id long, embedding array<double>, label int")
    rows = vector_dedup.link_vectors(frame).orderBy("vec_id").collect()
    expected = (unit @ unit.T >= vector_dedup.MIN_COSINE).sum(axis=1) - 1
    counts = np.array([r.n_links for r in rows])
    assert (counts <= expected).all()
    assert counts[:1_000].sum() >= 0.95 * expected[:1_000].sum()
    assert counts[1_000:].sum() >= 0.9 * expected[1_000:].sum()


def test_equal_vectors_are_searched_once(spark):
    rng = np.random.default_rng(4)
    middle = rng.standard_normal(16)
    near = middle + 0.02 * rng.standard_normal((3, 16))
    rows = [(i, middle.tolist(), 1) for i in range(5, 20_005)] + [(i, v, 1) for i, v in enumerate(near.tolist())]
    rows += [(30_000, (-middle).tolist(), 1), (30_001, (-middle).tolist(), 2), rows[7]]  # the last row is a repeated one
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = [tuple(r) for r in vector_dedup.link_vectors(frame).collect()]
    assert len(found) == len(rows)
    assert set(found) == {(i, 20_002, 0, i == 0) for i, _, label in rows if i < 30_000} | {(30_000, 0, 30_000, True), (30_001, 0, 30_001, True)}
    assert vector_dedup.link_vectors(frame.limit(0)).count() == 0


def test_archives_hold_every_page_and_revisit_repeats(spark):
    html = ["<p>a</p>", None, "", "<p>a</p>", "é" * 5000]
    pages = spark.createDataFrame([(i, f"http://x/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    rows = warc_bundles.read_bundles(warc_bundles.write_bundles(pages, fresh_work_dir(spark, "warc"))).orderBy("page_id").collect()
    assert [r.payload_bytes for r in rows] == [len((h or "").encode()) for h in html]
    assert [r.payload_digest for r in rows] == [warc_bundles.payload_digest((h or "").encode()) for h in html]
    assert [r.refers_to for r in rows] == [3, 2, None, None, None]


def test_a_damaged_payload_is_noticed():
    # Made up for the test: one byte of the stored page is changed, then the page is cut.
    record = warc_bundles.warc_record(1, "http://x/1", b"<p>a</p>", None, "1970-01-01T00:00:00Z")
    fields, payload = warc_bundles.parse_record(record)
    assert warc_bundles.payload_facts(fields, payload) == (8, warc_bundles.payload_digest(b"<p>a</p>"))
    for damaged in (b"<p>b</p>", b"<p>a"):
        with pytest.raises(ValueError, match="damaged"):
            warc_bundles.payload_facts(fields, damaged)


def test_relative_links_start_from_their_page(spark):
    refresh, canonical = '<meta http-equiv="refresh" content="0; url={}">', '<link rel="canonical" href="{}">'
    pages = [
        ("http://example.com/de/a", "", "block"),
        ("http://example.com/1", refresh.format("/de/a"), "block"),
        ("http://other.org/2", canonical.format("//example.com/de/a"), "block"),
        ("http://example.com/en/3", refresh.format("../de/./a?x=1"), "block"),
        ("http://example.com", canonical.format("de/a.html"), "block"),
        ("http://other.org/5", '<base href="//example.com/de/">' + refresh.format("a"), "block"),
        ("http://other.org/6", refresh.format("/de/a"), "allow"),
        ("http://other.org/7", refresh.format("/in?next=http://example.com/de/a"), "allow"),
        ("http://other.org/8", refresh.format("#top"), "allow"),
    ]
    frame = spark.createDataFrame([(i, url, html) for i, (url, html, _) in enumerate(pages)], "page_id long, url string, html string")
    rows = url_filter.judge_pages(frame, {"example.com/de/": "block", "allowed.org/": "allow"}).orderBy("page_id").collect()
    assert [r.verdict for r in rows] == [verdict for _, _, verdict in pages]


def test_blocks_reach_aliases_unless_allowed(spark):
    link = '<link rel="canonical" href="http://bad.net/x">'
    pages = [(1, "http://bad.net/x", ""), (2, "http://other.com/y", link), (3, "http://a.ORG/fr/z?q", link), (4, None, None), (5, "no host", "")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    rules = {"net/": "block", "org/fr/": "allow"}
    verdicts = {r.page_id: r.verdict for r in url_filter.judge_pages(frame.where("page_id <> 3"), rules).collect()}
    assert verdicts == {1: "block", 2: "block", 4: "allow", 5: "allow"}
    rows = {r.page_id: r for r in url_filter.judge_pages(frame, rules).collect()}
    assert (rows[3].host, rows[3].path, rows[3].rule) == ("a.org", "/fr/z", "org/fr/")
    assert {i: r.verdict for i, r in rows.items()} == {1: "block", 2: "allow", 3: "allow", 4: "allow", 5: "allow"}


def test_blocks_come_from_targets_that_are_not_pages_and_keep_queries_apart(spark):
    refresh = '<meta http-equiv="refresh" content="0; url={}">'
    pages = [
        (1, "http://a.com/one", refresh.format("http://bad.net/x")),
        (2, "http://a.com/watch?v=1&utm_source=z", refresh.format("//bad.net/y")),
        (3, "http://a.com/watch?v=2", ""),
        (4, "http://www.a.com/watch?v=1#top", ""),
        (5, "http://a.com/two", refresh.format("http://good.org/fr/x")),
        (6, "http://bad.net/z", refresh.format("http://good.org/fr/x")),
    ]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    verdicts = {r.page_id: r.verdict for r in url_filter.judge_pages(frame, {"net/": "block", "org/fr/": "allow"}).collect()}
    assert verdicts == {1: "block", 2: "block", 3: "allow", 4: "block", 5: "allow", 6: "block"}
    assert url_filter.judge_pages(frame.limit(0)).count() == 0


def test_records_and_archives_are_read_by_several_tasks(spark, vocabulary):
    texts = spark.range(200).selectExpr("id AS doc_id", "repeat(concat('text ', id, ' '), 50) AS text").repartition(4)
    shards = token_records.write_token_records(texts, vocabulary, fresh_work_dir(spark, "token-records"))
    several = shards.union(token_records.write_token_records(texts, vocabulary, fresh_work_dir(spark, "token-records")))
    assert token_records.read_token_records(several).rdd.getNumPartitions() == several.count() > 1
    frames = spark.range(100).selectExpr("id AS page_id", "'b' AS bundle", "CAST(id AS INT) AS frame", "0L AS start", "0L AS packed", "0L AS offset", "0L AS length")
    assert warc_bundles.read_bundles(frames).rdd.getNumPartitions() == 7


def test_license_phrases_are_counted_by_word(spark):
    texts = ["see MIT-License, mit license", "licensed under the Apache License 2.0", "CC BY-SA", None, "", "kmit license"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = license_scan.license_report(frame).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows] == [
        (5, 2, 1, 3, "mit"), (7, 1, 3, 3, "apache"), (3, 1, 0, 0, "cc-by"), (0, 0, None, None, ""), (0, 0, None, None, ""), (2, 0, None, None, "")
    ]
    assert rows[2].labels == "cc-by,cc-by-sa"


def examples(pattern):
    """Texts that a license pattern matches: every choice of its groups, without other optional parts."""
    group = re.search(r"\(([^()]*)\)([?*]?)", pattern)
    if group is None:
        return {re.sub(r"\[(.)[^]]*\]", r"\1", re.sub(r".\?", "", pattern)).replace(r"\d", "2").strip()}
    choices = group[1].split("|") + [""] * bool(group[2])
    return {e for c in choices for e in examples(pattern[: group.start()] + c + pattern[group.end() :])}


def test_every_license_name_is_found(spark):
    rules = [r for r in license_scan.signature_rules() if r.priority in (1, 4, 6)]
    texts = [(r.label, e) for r in rules for e in sorted(examples(r.pattern))]
    texts += [("gpl", "Released under the GNU GPL v3"), ("mit", "Expat License"), ("lgpl", "GNU Library General Public License")]
    frame = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.labels.split(",") for r in license_scan.license_report(frame).collect()}
    assert [t for i, t in enumerate(texts) if t[0] not in found[i]] == []


def test_license_texts_are_told_apart_from_parts_of_them(spark):
    rules = [r for r in license_scan.signature_rules() if r.priority == 6]
    texts = [(r.label, e) for r in rules for e in sorted(examples(r.pattern))]
    cut = [e.rsplit(" ", 1)[0] for _, e in texts]
    frame = spark.createDataFrame(list(enumerate([e.replace(" ", "\n * ").upper() for _, e in texts] + cut)), "doc_id long, text string")
    _, found = license_scan.scan_licenses(frame, rules, base_phrases={})
    labels = {(r.doc_id, r.label) for r in found.collect()}
    assert labels >= {(i, label) for i, (label, _) in enumerate(texts)}
    shorter = {i for i, e in enumerate(cut) if any(re.search(rf"\b{r.pattern}\b", e) for r in rules)}
    assert {i - len(texts) for i, _ in labels if i >= len(texts)} == shorter and len(shorter) < 5


def test_planted_benchmark_items_are_found(spark):
    rng = np.random.default_rng(9)
    items = [" ".join(rng.choice(WORDS, 30)) for _ in range(6)]
    texts = [" ".join(rng.choice(WORDS, 200)) for _ in range(60)]
    for i, item in enumerate(items):
        words = item.split()
        words[7] = "changed"
        texts[i] = f"{texts[i]} {' '.join(words)} {texts[i + 20]}"
    documents = spark.createDataFrame([*enumerate(texts), (900, None), (901, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (77, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_matches(documents, benchmark).collect()}
    assert found == {(i, i) for i in range(6)}


@pytest.mark.parametrize("length", [0, 1, 47, 48, 49, 63, 64, 100])
def test_passages_cover_whole_benchmark_items(length):
    words = np.arange(length, dtype=np.uint32)
    passages = decontaminate.item_passages(words)
    assert {w for p in passages for w in p.tolist()} == set(words.tolist())
    assert all(min(length, decontaminate.STEP_WORDS) <= len(p) <= decontaminate.PASSAGE_WORDS for p in passages)


def test_items_in_words_of_a_single_document_are_found_in_a_large_collection(spark):
    rng = np.random.default_rng(3)
    texts = [" ".join(words) for words in rng.choice(WORDS, (12_000, 25))]
    items = [" ".join(f"rare{i}x{k}" for k in range(30)) for i in range(8)]
    documents = spark.createDataFrame(list(enumerate(items + texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_matches(documents, benchmark).collect()}
    assert found == {(i, i) for i in range(8)}


def test_models_are_right_on_held_out_documents(spark, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "sf0.01")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    languages = language_id.identify_documents(spark, folder).where("held_out").join(documents.select("doc_id", "lang"), "doc_id")
    assert languages.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality IS NOT NULL")
    scores = quality.score_documents(spark, folder).where("held_out").join(labels, "doc_id")
    assert scores.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9


def test_models_score_odd_texts(odd):
    named = language_id.with_language(odd, language_id.LanguageModel([], np.zeros((0, language_id.DIMENSIONS)))).collect()
    assert {(r.lang_pred, r.lang_score) for r in named} == {("und", 0.0)}
    assert {r.quality_score for r in quality.with_quality(odd, None).collect()} == {0.5}


def test_only_texts_in_a_known_language_stay(spark, small_dir):
    folder = f"{os.path.dirname(small_dir)}/sf0.01"
    good = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").select("doc_id")
    labelled = spark.read.parquet(f"{folder}/documents.parquet").where("lang IS NOT NULL").join(good, "doc_id", "left_semi").select("doc_id", "text", "lang")
    # Made up for the test: words of random letters, in no language.
    rng = np.random.default_rng(4)
    junk = [(-1 - i, " ".join("".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 6)) for _ in range(80)), None) for i in range(30)]
    documents = labelled.union(spark.createDataFrame(junk, labelled.schema))
    kept = corpus_pipeline.known_language(spark, documents, "")
    assert kept.where("doc_id < 0").count() == 0
    assert kept.where("doc_id >= 0").count() == labelled.count() > 100


def test_texts_with_letters_stay_when_no_language_is_labelled(spark):
    documents = spark.createDataFrame([(1, "a clean text", None), (2, "12 34", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.known_language(spark, documents, "").collect()] == [1]


def test_filtering_stages_keep_columns_named_like_their_own(spark):
    documents = spark.createDataFrame([(1, "a clean text", None, 5, 6, 7)], "doc_id long, text string, lang string, language int, Known int, _known int")
    assert corpus_pipeline.known_language(spark, documents, "").collect() == documents.collect()


def test_the_pipeline_ends_with_token_ids(spark, odd, library_ids):
    assert [r.token_ids for r in corpus_pipeline.token_ids(spark, odd, "").orderBy("doc_id").collect()] == library_ids


def test_stages_pass_long_texts_to_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})

    def stage(spark, docs, sf_dir):
        return docs.mapInArrow(sizes, "bytes long")

    documents = spark.range(0, 400, 1, 1).selectExpr("id AS doc_id", "repeat('long text ', 10000) AS text")
    try:
        found = corpus_pipeline.in_small_batches(stage)(spark, documents, "").collect()
    finally:
        spark.conf.unset(BATCH_BYTES)
    assert sum(r.bytes for r in found) > 40_000_000
    assert max(r.bytes for r in found) < 5_000_000
