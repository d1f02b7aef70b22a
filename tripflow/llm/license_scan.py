"""License mentions in whole texts, by ordered signature rules and built-in functions only.

Texts are searched as lower-case words.  A cheap test on the raw text finds
the few that can match any rule at all; keywords in those select the rules
worth trying.  Where detections overlap, one that lies inside another is
dropped, and of equal places the higher priority stays.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.license_rules import BASE_PHRASES, Rule, signature_rules, text_sign
from tripflow.llm.tables import read_table, stored

_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_BETWEEN_RAW = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_words(text: Column) -> Column:
    """Lower-case words, each with a space before it and one after the last, behind a bar."""
    words = F.trim(F.regexp_replace(F.translate(text, _UPPER, _LOWER), _BETWEEN, " "))
    return F.concat(F.lit("| "), words, F.lit(" "))


def _words_in(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" ")))


def _places(rules: DataFrame) -> DataFrame:
    """One row per place where a row's ``pattern`` stands in its ``words``: start and end word."""
    ahead = F.concat(F.lit("(?= (?:"), "pattern", F.lit(") )"))
    pieces = rules.withColumn("pieces", F.split("words", ahead)).where(F.size("pieces") > 1)
    begins = F.aggregate(
        "pieces",
        F.struct(F.lit(0).alias("at"), F.expr("array()").cast("array<int>").alias("all")),
        lambda done, piece: F.struct((done.at + _words_in(piece)).alias("at"), F.concat(done["all"], F.array(done.at)).alias("all")),
        lambda done: done["all"],
    )
    pairs = F.slice(F.arrays_zip(begins.alias("begin"), F.col("pieces").alias("piece")), F.lit(2), F.size("pieces"))
    found = pieces.select("doc_id", "label", "priority", "confidence", "base", "pattern", F.explode(pairs).alias("place"))
    # The piece lost its closing space if the next match begins there.
    match = F.regexp_substr(F.concat("place.piece", F.lit(" ")), F.concat(F.lit("^ (?:"), "pattern", F.lit(")(?= )")))
    return found.select("doc_id", "label", "priority", "confidence", "base", F.col("place.begin").alias("start"), (F.col("place.begin") + _words_in(match)).alias("end"))


def scan_licenses(
    documents: DataFrame, rules: Iterable[Rule] | None = None, base_phrases: Mapping[str, str] = BASE_PHRASES
) -> tuple[DataFrame, DataFrame]:
    """The words of each document, and every license mention that stands.

    The first frame has (doc_id, n_words), the second (doc_id, label, start,
    end, base, confidence) with word positions from 0.  Null texts are empty.
    """
    spark = documents.sparkSession
    rules = signature_rules() if rules is None else list(rules)
    table = [(r.keyword, r.label, r.pattern, r.priority, r.confidence, False) for r in rules]
    table += [(phrase, label, phrase, 5, 1.0, True) for phrase, label in base_phrases.items()]
    known = spark.createDataFrame(table, "keyword string, label string, pattern string, priority int, confidence double, base boolean")
    signs = {r.sign or r.keyword for r in rules} | {text_sign(phrase, phrase) for phrase in base_phrases}
    mention = "(?i)" + "|".join(sorted(signs)).replace(" ", _BETWEEN_RAW)

    text = F.coalesce("text", F.lit(""))
    counted = documents.select("doc_id", F.regexp_count(text, F.lit(_WORD)).cast("long").alias("n_words"))
    likely = stored(documents.where(F.col("text").rlike(mention)).select("doc_id", plain_words(text).alias("words")), "license-texts")
    keywords = F.array(*(F.lit(k) for k in sorted({row[0] for row in table})))
    present = F.filter(keywords, lambda k: F.contains(F.col("words"), F.concat(F.lit(" "), k, F.lit(" "))))
    tried = likely.select("doc_id", "words", F.explode(present).alias("keyword")).join(F.broadcast(known), "keyword")  # a few hundred rules
    places = stored(_places(tried), "license-places")

    # Sorted so, whatever holds a detection comes before it.
    before = Window.partitionBy("doc_id").orderBy("start", F.desc("end"), F.desc("priority"), "label").rowsBetween(Window.unboundedPreceding, -1)
    own = places.where("NOT base").withColumn("covered", F.max("end").over(before)).where("covered IS NULL OR covered < end").drop("covered")
    return counted, places.where("base").union(own).drop("priority")


def license_report(documents: DataFrame) -> DataFrame:
    """One row per document: its words, base phrases, and all labels with a confidence."""
    counted, found = scan_licenses(documents)
    base = F.col("base")

    def labels(kept: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(kept)), ",")

    report = found.groupBy("doc_id").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        labels(F.when(base, F.col("label"))).alias("base_labels"),
        labels(F.col("label")).alias("labels"),
        F.max("confidence").alias("score"),
    )
    return counted.join(report, "doc_id", "left").fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def report_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """License report over all documents."""
    return license_report(read_table(spark, data_dir, "documents").select("doc_id", "text"))
