"""Language identification with hyperdimensional letter n-gram profiles.

Every letter has a random vector of +1 and -1.  A letter trigram is the
product of its letters' vectors, each rotated by its place; the profile of a
text is the sum of its trigrams' vectors.  Languages are prototypes made the
same way from labelled texts, and a text gets the language whose prototype
has the largest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.tables import bounded_sample, held_out, read_table

TRAINING_ROWS = 20_000
DIMENSIONS = 512
SHARPNESS = 12.0
UNDETERMINED = "und"

LEVEL_ROWS = 20  # labelled texts of about the same length that a level needs

_BITS = 21  # of a code point
_TABLE_ROWS = 16_384


class ProfileEncoder:
    """Turns texts into profiles; keeps the vectors of trigrams seen lately."""

    def __init__(self) -> None:
        self.letters: dict[int, np.ndarray] = {}
        self.rows: dict[int, int] = {}
        self.table = np.empty((_TABLE_ROWS, DIMENSIONS), np.float32)
        self.is_letter = np.zeros(0x110000, bool)
        self.known = np.zeros(0x110000, bool)

    def _letter(self, code: int) -> np.ndarray:
        if code not in self.letters:
            self.letters[code] = np.random.default_rng(code).choice(np.array([-1, 1], np.float32), DIMENSIONS)
        return self.letters[code]

    def _letters_of(self, text: str) -> np.ndarray:
        """Lower-case code points, every run of other characters as one 0."""
        codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        new = codes[~self.known[codes]]
        if len(new):
            new = np.unique(new)
            self.is_letter[new] = [chr(c).isalpha() for c in new.tolist()]
            self.known[new] = True
        codes = np.where(self.is_letter[codes], codes, 0)
        codes = np.concatenate([[0], codes, [0]])
        return codes[(codes != 0) | np.append(True, codes[:-1] != 0)].astype(np.int64)

    def _row(self, trigram: int) -> int:
        if trigram not in self.rows:
            mask = (1 << _BITS) - 1
            first, second, third = (self._letter(trigram >> shift & mask) for shift in (2 * _BITS, _BITS, 0))
            self.table[len(self.rows)] = np.roll(first, 2) * np.roll(second, 1) * third
            self.rows[trigram] = len(self.rows)
        return self.rows[trigram]

    def profile(self, text: str | None) -> np.ndarray | None:
        """Sum of the trigram vectors of a whole text; None without letters."""
        return self.sized_profile(text)[1]

    def sized_profile(self, text: str | None) -> tuple[int, np.ndarray | None]:
        """The number of a text's trigrams, in bits, and its profile."""
        codes = self._letters_of(text) if text else np.zeros(1, np.int64)
        if len(codes) < 3:  # a letter stands between two boundaries
            return 0, None
        trigrams, counts = np.unique(codes[:-2] << 2 * _BITS | codes[1:-1] << _BITS | codes[2:], return_counts=True)
        total = np.zeros(DIMENSIONS)
        for start in range(0, len(trigrams), _TABLE_ROWS // 2):
            part = trigrams[start : start + _TABLE_ROWS // 2]
            if len(self.rows) + len(part) > _TABLE_ROWS:
                self.rows.clear()
            rows = [self._row(t) for t in part.tolist()]
            total += counts[start : start + len(part)].astype(np.float32) @ self.table[rows]
        return (len(codes) - 2).bit_length(), total


@dataclass(frozen=True)
class LanguageModel:
    """One prototype of unit length per language.

    ``sizes`` are the lengths of the sums that the prototypes were scaled
    from.  A text whose trigrams number k bits is in a known language if its
    best cosine is at least ``levels[k]``; without levels, every text is.
    """

    languages: list[str]
    prototypes: np.ndarray
    sizes: np.ndarray | None = None
    levels: np.ndarray | None = None


def fit_languages(documents: DataFrame, max_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Prototypes from about ``max_rows`` labelled documents outside the held-out quarter.

    Rows without a language or without letters teach nothing.  Each task sums
    its own profiles per language; only those sums are brought together.
    """
    labelled = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))

    def bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sums = ProfileEncoder(), {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                profile = encoder.profile(text)
                if profile is not None:
                    sums[lang] = sums.get(lang, 0) + profile / np.linalg.norm(profile)
        for lang, total in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang] * DIMENSIONS, "place": range(DIMENSIONS), "total": total})

    sums = (
        bounded_sample(labelled.select("doc_id", "lang", "text"), "doc_id", max_rows)
        .select("lang", "text")
        .mapInArrow(bundles, "lang string, place long, total double")
        .groupBy("lang", "place")
        .agg(F.sum("total").alias("total"))
        .toPandas()  # one vector per language
    )
    table = sums.pivot(index="lang", columns="place", values="total").sort_index()
    vectors = table.to_numpy(float).reshape(-1, DIMENSIONS)
    sizes = np.linalg.norm(vectors, axis=1)
    return LanguageModel(list(table.index), vectors / sizes[:, None], sizes)


def with_levels(documents: DataFrame, model: LanguageModel, max_rows: int = TRAINING_ROWS) -> LanguageModel:
    """``model`` with the cosines that a text needs to count as a known language.

    A level is half the cosine that 99 % of the labelled texts of about the
    same length reach, each compared with prototypes that lack it.  Lengths
    with few labelled texts take the level of the next shorter ones.
    """
    if not model.languages:
        return model
    labelled = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ProfileEncoder()
        for batch in batches:
            found = []
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                bits, profile = encoder.sized_profile(text)
                if profile is None or lang not in model.languages:
                    continue
                profile /= max(np.linalg.norm(profile), 1e-12)
                own, cosines = model.languages.index(lang), model.prototypes @ profile
                others = model.sizes[own] * model.prototypes[own] - profile
                cosines[own] = others @ profile / max(np.linalg.norm(others), 1e-6)
                found.append({"bits": bits, "cosine": float(cosines.max())})
            yield pa.RecordBatch.from_pylist(found, schema=pa.schema([("bits", pa.int32()), ("cosine", pa.float64())]))

    sample = bounded_sample(labelled.select("doc_id", "lang", "text"), "doc_id", max_rows).select("lang", "text")
    reached = sample.mapInArrow(compare, "bits int, cosine double").groupBy("bits").agg(F.count("*").alias("n"), F.percentile("cosine", F.lit(0.01)).alias("low"))
    lows = {r.bits: r.low for r in reached.where(F.col("n") >= LEVEL_ROWS).collect()}  # one row per power of two
    levels = np.full(64, -1.0)
    for bits in range(1, len(levels)):
        levels[bits] = lows[bits] / 2 if bits in lows else levels[bits - 1]
    return replace(model, levels=levels)


def with_language(
    documents: DataFrame, model: LanguageModel, language: str = "lang_pred", score: str = "lang_score", known: str | None = None
) -> DataFrame:
    """Add the most similar language of every whole text and how clearly it wins (0 to 1).

    Texts that are null or have no letters, and all texts when no language
    was learnt, are ``und`` with score 0.  Ties go to the first language in
    alphabetical order.  Columns named like the new ones are replaced.
    Column ``known``, if named, tells whether a text has letters and is as
    close to a language as the model's levels ask.
    """

    @F.pandas_udf("language string, score double, known boolean")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = ProfileEncoder()
        for texts in batches:
            found = []
            for text in texts:
                bits, profile = encoder.sized_profile(text)
                if profile is None or not model.languages:
                    found.append((UNDETERMINED, 0.0, profile is not None))
                    continue
                cosines = model.prototypes @ profile / max(np.linalg.norm(profile), 1e-12)
                odds = np.exp(SHARPNESS * (cosines - cosines.max()))
                found.append((model.languages[int(cosines.argmax())], float(1 / odds.sum()), model.levels is None or bool(cosines.max() >= model.levels[bits])))
            yield pd.DataFrame(found, columns=["language", "score", "known"])

    named = (
        documents.withColumn("_identified", identify("text"))
        .withColumn(language, F.col("_identified.language"))
        .withColumn(score, F.col("_identified.score"))
    )
    return (named.withColumn(known, F.col("_identified.known")) if known else named).drop("_identified")


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt outside the held-out quarter."""
    documents = read_table(spark, data_dir, "documents")
    found = with_language(documents.select("doc_id", "text"), fit_languages(documents), "lang_pred", "score")
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
