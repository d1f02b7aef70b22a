"""Benchmark decontamination: find benchmark passages and their paraphrases in documents.

Passages are compared as TF-IDF vectors in a latent space, whose directions
come from a randomised singular value decomposition.  Every passage of every
document whose cosine with a benchmark passage is high enough is then checked
word by word: the longest common subsequence must cover enough of the
benchmark passage, and so must its rarest words, which carry its answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.tables import read_table, small_parts, stored

PASSAGE_WORDS, STEP_WORDS = 48, 16
SHORT_WORDS, SHORT_STEP = 20, 10  # so that short items are not lost in long passages
BUCKETS = 1 << 15
LATENT = 64
SLICES = 64  # of the buckets, when the tasks' sums are added
SUMMED_AT_ONCE = 8
MIN_COSINE, MIN_COMMON, MIN_ANSWER = 0.38, 0.5, 0.5
ITEMS_AT_ONCE = 5_000

_SEED = 29


def word_hashes(texts: pa.Array) -> pa.ListArray:
    """Words of each text as 32-bit hashes, without case and closing punctuation; null has none."""
    words = pc.utf8_split_whitespace(pc.fill_null(texts, ""))
    coded = words.flatten().dictionary_encode()
    distinct, places = coded.dictionary, coded.indices.to_numpy()
    plain = pc.utf8_trim(pc.utf8_lower(distinct), ".,;:!?\"'()[]*|-")
    plain = pc.if_else(pc.equal(plain, ""), distinct, plain)
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, plain.to_numpy(zero_copy_only=False)), np.uint32, len(plain))
    filled = pc.not_equal(distinct, "").to_numpy(zero_copy_only=False)[places]  # white space at an end leaves an empty word
    ends = np.append(0, np.cumsum(filled))[words.offsets.to_numpy()]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes.view(np.int32)[places[filled]]))


def word_arrays(lists: pa.ListArray) -> Iterator[np.ndarray]:
    """The word hashes of each text."""
    ends, flat = lists.offsets.to_numpy(), lists.values.to_numpy().view(np.uint32)
    return (flat[start:end] for start, end in pairwise(ends.tolist()))


def passage_bounds(n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last word of overlapping long and short passages that cover a text."""
    long = np.arange(0, max(1, n_words - PASSAGE_WORDS + STEP_WORDS), STEP_WORDS)
    short = np.arange(0, max(1, n_words - SHORT_WORDS + SHORT_STEP), SHORT_STEP)
    return np.concatenate([long, short]), np.minimum(np.concatenate([long + PASSAGE_WORDS, short + SHORT_WORDS]), n_words)


def item_passages(words: np.ndarray) -> list[np.ndarray]:
    """Passages that cover a benchmark item; a short rest is taken with the words before it."""
    starts = range(0, len(words), PASSAGE_WORDS)
    return [words[s if len(words) - s >= STEP_WORDS else max(0, len(words) - PASSAGE_WORDS) :][:PASSAGE_WORDS] for s in starts]


@dataclass(frozen=True)
class LatentSpace:
    """Inverse document frequencies and the latent direction of every word bucket."""

    idf: np.ndarray
    directions: np.ndarray

    def sums(self, words: np.ndarray) -> np.ndarray:
        """Running totals of the words' latent vectors after every second word, from zero."""
        buckets, pairs = words % BUCKETS, len(words) // 2
        sums = np.zeros((len(words) - pairs + 1, self.directions.shape[1]), np.float32)
        self.directions.take(buckets[::2], axis=0, out=sums[1:], mode="clip")
        sums[1 : pairs + 1] += self.directions.take(buckets[1::2], axis=0, mode="clip")
        return np.cumsum(sums, axis=0, out=sums)

    def passage(self, words: np.ndarray) -> np.ndarray:
        """Unit vector of a single passage."""
        return unit(self.sums(words)[-1:])[0]


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; zero rows stay zero."""
    return vectors / np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-9)[:, None]


def common_words(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit per word of ``item``."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = row = (1 << len(item)) - 1
    for word in text.tolist():
        match = row & places.get(word, 0)
        row = (row + match | row - match) & full
    return len(item) - row.bit_count()


def hashed_documents(documents: DataFrame) -> DataFrame:
    """(doc_id, words): the word hashes of every whole text, stored for the passes that follow."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_parts(batches):
            yield pa.RecordBatch.from_arrays([part["doc_id"].cast(pa.int64()), word_hashes(part["text"])], ["doc_id", "words"])

    return stored(documents.select("doc_id", "text").mapInArrow(hashed, "doc_id long, words array<int>"), "word-hashes")


def document_frequencies(hashed: DataFrame) -> np.ndarray:
    """In how many of all documents each word bucket occurs; the last entry counts documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, np.int64)
        for part in small_parts(batches):
            for words in word_arrays(part["words"]):
                total[np.unique(words % BUCKETS)] += 1
            total[BUCKETS] += len(part)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": filled, "n": total[filled]})

    table = hashed.select("words").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()  # one row per bucket
    found = np.zeros(BUCKETS + 1)
    found[table["bucket"]] = table["n"]
    return found


def segment_sums(rows: np.ndarray, places: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``rows[places]`` between each two ``ends``, no segment being empty; the last row must be zero.

    Sums up to ``SUMMED_AT_ONCE`` rows at a time until one is left per segment.
    """
    width, size = SUMMED_AT_ONCE, np.diff(ends)
    parts = -(-size // width)
    cuts = np.append(0, np.cumsum(parts))
    grid = (np.repeat(ends[:-1] - width * cuts[:-1], parts) + width * np.arange(cuts[-1]))[:, None] + np.arange(width)
    inside = grid < np.repeat(ends[1:], parts)[:, None]
    taken = np.where(inside, places[np.minimum(grid, len(places) - 1)], len(rows) - 1)
    sums = np.zeros((len(taken) + 1, rows.shape[1]), np.float32)
    room = np.empty((min(len(taken), 256) * width, rows.shape[1]), np.float32)  # small enough for the cache
    for start in range(0, len(taken), 256):
        part = taken[start : start + 256]
        rows.take(part.ravel(), axis=0, out=room[: part.size], mode="clip")
        room[: part.size].reshape(*part.shape, -1).sum(axis=1, out=sums[start : start + len(part)])
    long = np.flatnonzero(parts > 1)
    if len(long):
        own = np.repeat(parts > 1, parts)
        firsts = sums[cuts[:-1]]
        firsts[long] = segment_sums(sums, np.flatnonzero(own), np.append(0, np.cumsum(parts[long])))
        return firsts
    return sums[:-1]


def multiply_passages(words: pa.ListArray, idf: np.ndarray, weighted: np.ndarray, total: np.ndarray) -> None:
    """Add A'(A basis) to ``total``, where A holds the texts' passages as unit TF-IDF rows.

    ``weighted`` is the basis times ``idf``, with a zero row at its end;
    ``total`` still lacks its factor ``idf``.
    """
    ends = words.offsets.to_numpy().astype(np.int64)
    buckets = words.values.to_numpy().view(np.uint32)[ends[0] : ends[-1]] % BUCKETS
    if not len(buckets):
        return
    ends -= ends[0]
    passages = -(-np.diff(ends) // PASSAGE_WORDS)
    starts = np.repeat(ends[:-1] - PASSAGE_WORDS * (np.cumsum(passages) - passages), passages) + PASSAGE_WORDS * np.arange(passages.sum())
    cuts = np.append(starts, len(buckets))
    norms = np.maximum(np.add.reduceat(idf[buckets] ** 2, starts), 1e-9)
    images = np.zeros((len(starts) + 1, weighted.shape[1]), np.float32)
    images[:-1] = segment_sums(weighted, buckets, cuts) / norms[:, None]
    order = np.argsort(buckets.astype(np.uint16), kind="stable")
    ordered = buckets[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    total[ordered[first]] += segment_sums(images, np.repeat(np.arange(len(starts)), np.diff(cuts))[order], np.append(first, len(buckets)))


def fit_latent_space(hashed: DataFrame) -> LatentSpace:
    """Word statistics and latent directions over all passages of all documents.

    Randomised decomposition: tasks multiply their passages' TF-IDF matrix A
    with a random test matrix.  Their sums A'(A x) have a fixed size and are
    added slice by slice, so no machine holds those of all tasks.
    Two rounds bring the test matrix close to the leading singular vectors,
    which are then scaled to equal variance.
    """
    counts = document_frequencies(hashed)
    idf = np.log((1 + counts[BUCKETS]) / (1 + counts[:BUCKETS])).astype(np.float32)

    def multiplied(basis: np.ndarray) -> np.ndarray:
        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(basis)
            weighted = np.vstack([idf[:, None] * basis, np.zeros((1, LATENT), np.float32)])
            for part in small_parts(batches):
                multiply_passages(part["words"], idf, weighted, total)
            for k, rows in enumerate(np.split(total, SLICES)):
                own = np.flatnonzero(rows.any(axis=1))
                if len(own):
                    yield pa.RecordBatch.from_pydict({"slice": [k], "rows": [own], "sums": [rows[own].tobytes()]}, schema=_SUMS)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((BUCKETS // SLICES, LATENT))
            for batch in batches:
                for part in batch.to_pylist():
                    k = part["slice"]
                    total[part["rows"]] += np.frombuffer(part["sums"], np.float32).reshape(-1, LATENT)
            own = np.arange(len(total))
            yield pa.RecordBatch.from_pydict({"slice": [k], "rows": [own], "sums": [total.astype(np.float32).tobytes()]}, schema=_SUMS)

        kind = "slice int, rows array<int>, sums binary"
        image = np.zeros_like(basis)
        for part in hashed.select("words").mapInArrow(multiply, kind).groupBy("slice").applyInArrow(add, kind).collect():  # as large as ``basis``
            image.reshape(SLICES, -1, LATENT)[part["slice"]] = np.frombuffer(part["sums"], np.float32).reshape(-1, LATENT)
        return idf[:, None] * image

    basis = np.random.default_rng(_SEED).standard_normal((BUCKETS, LATENT)).astype(np.float32)
    basis = np.linalg.qr(multiplied(basis))[0].astype(np.float32)
    image = multiplied(basis)
    values, turn = np.linalg.eigh((basis.T @ image + image.T @ basis).astype(float) / 2)
    scale = 1 / np.sqrt(np.maximum(values, max(values.max(), 1e-9) * 1e-6))
    return LatentSpace(idf, (idf[:, None] * (basis @ (turn * scale))).astype(np.float32))


_SUMS = pa.schema([("slice", pa.int32()), ("rows", pa.list_(pa.int32())), ("sums", pa.binary())])


def benchmark_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, cosine, common, first_word) for each document that holds a benchmark item.

    ``common`` is the share of the item's passage found in order in the
    document, near word ``first_word``.  Each pair of document and item has
    one row, for its best passage.  Null and empty texts on either side match
    nothing; repeated document rows give repeated results.  A benchmark is
    small by nature; its items are taken in blocks of ``ITEMS_AT_ONCE``.
    """
    items = benchmark.select("item_id", "text").where("text IS NOT NULL")
    hashed = hashed_documents(documents)
    space = fit_latent_space(hashed)
    passages: list[tuple[int, np.ndarray]] = []
    for item in items.toLocalIterator():
        hashes = next(word_arrays(word_hashes(pa.array([item.text]))))
        passages += [(item.item_id, part) for part in item_passages(hashes)]
    blocks = [passages[k : k + ITEMS_AT_ONCE] for k in range(0, len(passages), ITEMS_AT_ONCE)] or [[]]
    found = [_search(hashed, block, space) for block in blocks]
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def _search(hashed: DataFrame, passages: list[tuple[int, np.ndarray]], space: LatentSpace) -> DataFrame:
    vectors = np.array([space.passage(p) for _, p in passages], np.float32).reshape(len(passages), LATENT)
    answers = [set(p[np.argsort(-space.idf[p % BUCKETS], kind="stable")[: max(1, len(p) // 3)]].tolist()) for _, p in passages]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_parts(batches):
            rows = []
            for doc, hashes in zip(part["doc_id"].to_pylist(), word_arrays(part["words"]), strict=True):
                if not len(hashes) or not passages:
                    continue
                begins, ends = passage_bounds(len(hashes))
                sums, best = space.sums(hashes), {}
                cosines = unit(sums[(ends + 1) // 2] - sums[begins // 2]) @ vectors.T  # only a text's end can be odd
                close = cosines >= MIN_COSINE
                present = set(hashes.tolist())
                answered = [i for i in np.flatnonzero(close.any(axis=0)).tolist() if len(answers[i] & present) >= MIN_ANSWER * len(answers[i])]
                for k, i in ((k, i) for i in answered for k in np.flatnonzero(close[:, i]).tolist()):
                    item, own = passages[i]
                    start = max(0, int(begins[k]) - STEP_WORDS)
                    near = hashes[start : start + PASSAGE_WORDS + 2 * STEP_WORDS]
                    if len(answers[i].intersection(near.tolist())) < MIN_ANSWER * len(answers[i]):
                        continue
                    common = common_words(own, near) / len(own)
                    if common >= MIN_COMMON and common > best.get(item, (0.0,))[0]:
                        best[item] = common, float(cosines[k, i]), start
                rows += [(doc, item, cosine, common, start) for item, (common, cosine, start) in best.items()]
            yield pa.RecordBatch.from_pylist([dict(zip(_MATCH.names, r, strict=True)) for r in rows], schema=_MATCH)

    return hashed.mapInArrow(search, "doc_id long, item_id long, cosine double, common double, first_word long")


_MATCH = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("cosine", pa.float64()), ("common", pa.float64()), ("first_word", pa.int64())])


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark table, with the items found."""
    return benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
