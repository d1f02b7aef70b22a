"""Cleaning a document collection for language-model training, stage by stage."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.bpe_automaton import token_digests, vocabulary_text
from tripflow.llm.decontaminate import benchmark_matches
from tripflow.llm.language_id import fit_languages, with_language, with_levels
from tripflow.llm.ngram_join import near_duplicate_groups
from tripflow.llm.quality import KEEP_SCORE, fit_quality, with_quality
from tripflow.llm.tables import keep_batches_small, read_table, small_side, stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def new_column(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as set it apart from the columns of ``docs``."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def in_small_batches(stage: Stage) -> Stage:
    """``stage`` with texts passed to Python a few megabytes at a time."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        keep_batches_small(spark)
        return stage(spark, docs, sf_dir)

    return run_stage


@in_small_batches
def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier scores as good as labelled good ones."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    if model is None:
        return docs
    score = new_column(docs, "quality")
    return with_quality(docs, model, score).where(F.col(score) >= KEEP_SCORE).drop(score)


@in_small_batches
def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language of the labelled ones; all that have letters, if none are labelled."""
    model = with_levels(docs, fit_languages(docs))
    names = [new_column(docs, name) for name in ("language", "clear", "known")]
    return with_language(docs, model, *names).where(F.col(names[-1])).drop(*names)


@in_small_batches
def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates."""
    groups = near_duplicate_groups(docs)
    dropped = stored(groups.where("component_id <> doc_id").select("doc_id"), "near-duplicates")
    return docs.join(small_side(dropped), "doc_id", "left_anti").select(docs.columns)


@in_small_batches
def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = stored(benchmark_matches(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct(), "leaks")
    return docs.join(small_side(leaks), "doc_id", "left_anti").select(docs.columns)


@in_small_batches
def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document, with their count and digests."""
    return token_digests(docs.select("doc_id", "text"), vocabulary_text())


STAGES = [
    ("quality classifier", good_quality),
    ("language identification", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("token encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is stored for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
