"""Secret scans with a ledger, on texts and credentials made up for the test."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from tripflow.llm import secret_ledger
from tripflow.llm.secret_ledger import RULES, Rule, find_secrets, read_ledger

KEY = "AKIA" + "Z9" * 8
DIGEST = "0123456789abcdef" * 2
TEXTS = [
    (1, f"é token = '{DIGEST}' end", ["assign:2:43", "hex:11:43"]),
    (2, f"\U0001f511 {KEY} and api_key:short", ["access:2:22"]),
    (3, "PassWord=secret:abcdefgh", []),  # the first match fails and is dropped with all it covers
    (4, None, []),
    (5, "", []),
    (6, "ghp_" + "q1" * 18 + " xoxb-0000000000", ["repository_token:0:40", "chat_token:41:56"]),
    (7, f"é token = '{DIGEST}' end", ["assign:2:43", "hex:11:43"]),
    (8, "x" * 300_000 + " " + KEY, ["access:300001:300021"]),
    (None, "secret: 12345678", ["assign:0:16"]),
    (9, "-----BEGIN RSA PRIVATE KEY-----", ["private_key:0:31"]),
]


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, "x") for i, t, *_ in rows], "doc_id long, text string, spans string")


def _found(frame):
    spans = frame.select("doc_id", F.col("spans").alias("s")).collect()
    return sorted(((r.doc_id, [f"{s.kind}:{s.start}:{s.end}" for s in r.s]) for r in spans), key=str)


def test_spans_of_every_document(spark, scratch_dir):
    got = find_secrets(_documents(spark, TEXTS), f"{scratch_dir}/ledger")
    assert _found(got) == sorted(((i, s) for i, _, s in TEXTS), key=str)


def test_only_new_contents_and_rule_versions_are_read(spark, scratch_dir, monkeypatch):
    ledger, read = f"{scratch_dir}/ledger", []
    search = secret_ledger.search_texts

    def counted(texts, rules):
        read.append(sorted(map(len, (r.missing for r in texts.collect()))))
        return search(texts, rules)

    monkeypatch.setattr(secret_ledger, "search_texts", counted)
    every = len(RULES)
    first = _documents(spark, TEXTS)
    find_secrets(first, ledger)
    assert read.pop() == [every] * 8  # ten documents, of which two copies and a null beside an empty text
    again = find_secrets(first.union(first), ledger)
    assert read.pop() == [] and again.count() == 20

    version = _documents(spark, [(1, "token: changed-to-this"), (2, TEXTS[1][1])])
    assert (1, ["assign:0:22"]) in _found(find_secrets(first.union(version), ledger))
    assert read.pop() == [every]  # a new version of document 1

    stricter = [replace(RULES[0], least=33, version=2), *RULES[1:]]
    got = dict(_found(find_secrets(first, ledger, stricter)))
    assert read.pop() == [1] * 8
    assert got[1] == ["hex:11:43"]
    assert read_ledger(spark, ledger).select("blob").distinct().count() == 9


def test_no_documents(spark, scratch_dir):
    assert find_secrets(_documents(spark, TEXTS).limit(0), f"{scratch_dir}/ledger").count() == 0


def test_keywords_only_skip_texts_without_matches():
    for rule in RULES:
        assert isinstance(rule, Rule) and all(w == w.lower() for w in rule.words)
    for _, text, spans in TEXTS:
        kinds = {s.split(":")[0] for s in spans}
        unfiltered = {r.kind for r in (replace(r, words=()) for r in RULES) if r.spans(text or "", "")}
        assert unfiltered == kinds
