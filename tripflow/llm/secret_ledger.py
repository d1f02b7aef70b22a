"""Secret scans that read each text once: a ledger of scanned contents.

Every version of a document is addressed by the digest of its content.  The
ledger keeps, per content, which rules have searched it and what they found.  A
scan reads only contents that the ledger lacks, and only with the rules (in the
version) that have not searched them yet.  The findings are then joined back to
every document that holds the content, copies and old versions included.

Ledger rows speak for themselves, so a scan that stopped midway costs nothing
but its unfinished contents: the next one searches what is still missing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.tables import read_table, small_parts, small_side, stored
from tripflow.session import fresh_work_dir


@dataclass(frozen=True)
class Rule:
    """One kind of secret; raise ``version`` with every change, so that known contents are searched again."""

    kind: str
    pattern: str
    words: tuple[str, ...] = ()  # a text without any of them, in either case, cannot match
    least: int = 0  # matches whose ``measured`` group is shorter are dropped
    measured: int = 0
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"

    @cached_property
    def search(self) -> re.Pattern[str]:
        return re.compile(self.pattern, re.ASCII)

    def spans(self, text: str, lowered: str) -> list[tuple[int, int]]:
        """Leftmost matches that do not overlap, in code points."""
        if self.words and not any(w in lowered for w in self.words):
            return []
        return [m.span() for m in self.search.finditer(text) if len(m[self.measured]) >= self.least]


# The first three are reported by count as well.
COUNTED = ("assign", "access", "hex")
RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        ("passw", "secret", "token", "apikey", "api_key"),
        least=8,
        measured=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}", ("akia",)),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]{2,10} ){0,2}PRIVATE KEY(?: BLOCK)?-----", ("private key",)),
    Rule("repository_token", r"\b(?:gh[opsur]_[A-Za-z0-9]{36,255}|glpat-[A-Za-z0-9_-]{20,64})", ("gho_", "ghp_", "ghs_", "ghu_", "ghr_", "glpat-")),
    Rule("chat_token", r"\bxox[abeoprs]-[A-Za-z0-9-]{10,255}", ("xox",)),
    Rule("payment_key", r"\b[rs]k_live_[A-Za-z0-9]{16,255}", ("k_live_",)),
    Rule("maps_key", r"\bAIza[A-Za-z0-9_-]{35}", ("aiza",)),
    Rule("signed_token", r"\beyJ[A-Za-z0-9_-]{8,4096}\.eyJ[A-Za-z0-9_-]{8,4096}\.[A-Za-z0-9_-]{8,4096}", (".eyj",)),
    Rule("url_login", r"\b[a-z][a-z0-9+.-]{1,15}://[^\s/:@]{1,64}:[^\s/:@]{1,128}@", ("://",)),
)

_LEDGER = "blob binary, rules array<string>, spans array<struct<kind:string,start:int,end:int>>"


def content_address(text: Column) -> Column:
    """SHA-256 of the whole text; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """All that was scanned so far; empty if ``folder`` does not exist yet."""
    try:
        return spark.read.schema(_LEDGER).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LEDGER)


def search_texts(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Ledger rows for ``texts`` (blob, text, missing): what the rules named in ``missing`` find."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_parts(batches):
            found = []
            for text, missing in zip(part["text"].to_pylist(), part["missing"].to_pylist(), strict=True):
                text, wanted = text or "", set(missing)
                lowered = text.lower()
                spans = ((r.kind, span) for r in rules if r.key in wanted for span in r.spans(text, lowered))
                found.append([{"kind": kind, "start": start, "end": end} for kind, (start, end) in spans])
            kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([part["blob"], part["missing"], pa.array(found, kinds)], ["blob", "rules", "spans"])

    return texts.mapInArrow(search, _LEDGER)


def scan_new_contents(documents: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Search what the ledger in ``ledger`` lacks, add it there, and return (doc_id, blob) of all documents.

    One document stands for all that share a content.  Texts are picked by the
    shorter of two lists: the documents to read, or those to pass over.
    """
    spark, keys = documents.sparkSession, F.array(*[F.lit(r.key) for r in rules])
    addressed = stored(documents.select("doc_id", content_address(F.col("text")).alias("blob")), "contents")
    known = read_ledger(spark, ledger).select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("done"))
    blobs = addressed.groupBy("blob").agg(F.min("doc_id").alias("reader"), F.count("*").alias("copies"))
    missing = F.array_except(keys, F.coalesce("done", F.array().cast("array<string>")))
    plan = stored(blobs.join(known, "blob", "left").select("blob", "reader", "copies", missing.alias("missing")), "scan-plan")

    texts = documents.select("doc_id", "text", content_address(F.col("text")).alias("blob"))
    usual = (F.size("missing") == len(rules)) & (F.col("copies") == 1)
    if 2 * plan.where(usual).count() > plan.count():  # most contents are new and occur once
        others = small_side(stored(plan.where(~usual), "unusual-contents"))
        picked = texts.join(others, "blob", "left").where("copies IS NULL OR doc_id <=> reader").withColumn("missing", F.coalesce("missing", keys))
    else:
        open_contents = small_side(stored(plan.where(F.size("missing") > 0), "open-contents"))
        picked = texts.join(open_contents, "blob").where("doc_id <=> reader")
    search_texts(picked.where(F.size("missing") > 0).select("blob", "text", "missing"), rules).write.mode("append").parquet(ledger)
    return addressed


def find_secrets(documents: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """(doc_id, blob, spans) for every row of ``documents``, with the help of the ledger in a shared folder.

    ``spans`` lists kind, start and end of each secret by start and then in the
    order of ``rules``; offsets are code points and ends exclusive.  Null and
    empty texts have none.  Rows that share an id are versions of one document
    and are all reported.  Other columns are ignored.
    """
    addressed = scan_new_contents(documents, ledger, rules)
    current = F.array(*[F.lit(r.key) for r in rules])
    order = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)])
    ledger_rows = read_ledger(documents.sparkSession, ledger).where(F.size("spans") > 0)
    kinds = F.transform(F.array_intersect("rules", current), lambda r: F.substring_index(r, "@", 1))
    spans = ledger_rows.select("blob", kinds.alias("kinds"), F.explode("spans").alias("s")).where(F.array_contains("kinds", F.col("s.kind")))
    placed = F.struct(F.col("s.start").alias("start"), order[F.col("s.kind")].alias("rank"), F.col("s.end").alias("end"), F.col("s.kind").alias("kind"))
    found = stored(spans.groupBy("blob").agg(F.array_sort(F.collect_set(placed)).alias("spans")), "secrets")
    none = F.array().cast(found.schema["spans"].dataType)
    return addressed.join(small_side(found), "blob", "left").select("doc_id", "blob", F.coalesce("spans", none).alias("spans"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def report_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, scanned with a new ledger."""
    found = find_secrets(read_table(spark, data_dir, "documents"), fresh_work_dir(spark, "secret-ledger"))
    counted = F.filter("spans", lambda s: s["kind"].isin(*COUNTED))
    kinds = F.col("spans")["kind"]
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in COUNTED]
    return found.select("doc_id", *counts, F.sha2(span_text(counted).cast("binary"), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))
