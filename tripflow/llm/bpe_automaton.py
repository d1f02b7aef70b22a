"""Byte-pair encoding and decoding with an automaton compiled from the merges.

The automaton reads tokens.  It starts as one state that accepts every byte.
Each merge (u, v) -> w then adds a gadget: v may no longer follow u, and w
may stand wherever u could, leaving the automaton where v would.  What the
merges leave is an automaton with a single path for each text, which is the
byte-pair encoding of that text.  A state is therefore named by the token
that led into it, and its arcs are unrolled from the gadgets when a text
first needs them, then kept in a table.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tripflow.llm.tables import read_table, small_parts, stored, with_column

VOCABULARY = "byte_bpe_50k.json"

#: Pieces that no merge may cross: contractions, words, numbers, symbols, white space.
PIECES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

_KEPT_WORDS = 400_000
_KEPT_PIECES = 300_000
_KEPT_ARCS = 300_000


def vocabulary_text(folder: str | None = None, name: str = VOCABULARY) -> str:
    """Content of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def arc_labels(spec: dict) -> dict[int, bytes]:
    """The bytes that each token id of a vocabulary file stands for."""
    letters = byte_letters()
    labels = {i: bytes(letters[c] for c in t) for t, i in spec["model"]["vocab"].items() if all(c in letters for c in t)}
    return labels | {t["id"]: t["content"].encode() for t in spec.get("added_tokens", [])}


class WordwiseEncoder:
    """Looks up the distinct words of many texts together, by the two methods that subclasses add.

    A single space before a character that is not white space always starts a
    new piece, so most texts can be encoded word by word.  Texts with other
    white space after a space, or with special tokens, are encoded whole.
    """

    def __init__(self, special: Iterable[str]) -> None:
        self.whole = re.compile("|".join([r" \s", " $", *map(re.escape, special)]))

    def text_ids(self, text: str) -> bytes:
        """Ids of a text."""
        raise NotImplementedError

    def word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words, each after a space."""
        raise NotImplementedError

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of every whole text; null is empty."""
        firsts, rests = [], []
        for text in texts:
            first, space, rest = (text or "").partition(" ")
            if space and self.whole.search(text):
                first, space = text, ""
            firsts.append(self.text_ids(first))
            rests.append(rest if space else None)
        words = pc.split_pattern(pa.array(rests, pa.string()), " ")
        coded = words.flatten().dictionary_encode()
        ids = pa.array(self.word_ids(coded.dictionary.to_pylist()), pa.binary()).take(coded.indices)
        joined = pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")
        return [first + (rest or b"") for first, rest in zip(firsts, joined.to_pylist(), strict=True)]


class BpeAutomaton(WordwiseEncoder):
    """Encodes and decodes text with the vocabulary and merges of a byte-level BPE file."""

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        if spec.get("normalizer") or spec["model"]["type"] != "BPE" or spec["pre_tokenizer"].get("add_prefix_space"):
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        letters, ids = byte_letters(), spec["model"]["vocab"]
        self.labels = arc_labels(spec)
        self.merges: dict[tuple[int, int], int] = {}  # pair -> its place in the order of merges
        self.halves: dict[int, tuple[int, int, int]] = {}  # token -> place of its merge, left, right
        for place, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = (ids[left], ids[right])
            self.merges[pair] = place
            self.halves.setdefault(ids[left + right], (place, *pair))
        self.tokens = {self.labels[i]: i for i in chain(self.halves, (ids[c] for c in letters if c in ids))}
        self.reach: dict[bytes, int] = {}  # longest token that begins with these four bytes
        for label in self.tokens:
            if len(label) > 3:
                self.reach[label[:4]] = max(len(label), self.reach.get(label[:4], 0))
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        super().__init__(special)
        self.special = special
        self.around = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.pieces = regex.compile(PIECES)
        self.has_arc = lru_cache(_KEPT_ARCS)(self._unroll)
        self.piece = lru_cache(_KEPT_PIECES)(lambda piece: array("i", self.encode_word(piece)).tobytes())
        self.spaced_word = lru_cache(_KEPT_WORDS)(lambda word: self._plain(f" {word}"))

    def _unroll(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow ``state``, found by undoing the later gadget first."""
        a, b, before = state, token, len(self.merges)
        while True:
            if self.merges.get((a, b), before) < before:
                return False
            made_a, made_b = self.halves.get(a), self.halves.get(b)
            if made_a is None and made_b is None:
                return True
            if made_b is None or (made_a is not None and made_a[0] > made_b[0]):
                before, a = min(before, made_a[0]), made_a[2]
            elif made_a is None or made_b[0] > made_a[0]:
                before, b = min(before, made_b[0] + 1), made_b[1]
            else:
                before, a, b = min(before, made_a[0]), made_a[2], made_b[1]

    def encode_word(self, word: str) -> list[int]:
        """Tokens on the automaton's path for one piece of text.

        Takes the longest token that an arc allows and steps back from dead
        ends.  A prefix has one path only, so a dead end is never tried twice.
        """
        raw = word.encode("utf-8", "surrogatepass")
        tokens, reach, has_arc = self.tokens.get, self.reach.get, self.has_arc
        path: list[int] = []
        at, size, dead = 0, len(raw), set()
        while at < size:
            end = min(size, at + (reach(raw[at : at + 4]) or 3))
            while end > at:
                token = tokens(raw[at:end])
                if token is not None and (not path or has_arc(path[-1], token)) and end not in dead:
                    path.append(token)
                    at = end
                    break
                end -= 1
            else:
                dead.add(at)
                at -= len(self.labels[path.pop()])
        return path

    def text_ids(self, text: str) -> bytes:
        if self.around is None or not self.around.search(text):
            return self._plain(text)
        return b"".join(array("i", [self.special[p]]).tobytes() if p in self.special else self._plain(p) for p in self.around.split(text))

    def word_ids(self, words: list[str]) -> list[bytes]:
        return list(map(self.spaced_word, words))

    def forget(self) -> None:
        """Free the memory that known words and arcs take; the vocabulary stays."""
        for known in (self.spaced_word, self.piece, self.has_arc):
            known.cache_clear()

    def _plain(self, text: str) -> bytes:
        return b"".join(map(self.piece, self.pieces.findall(text)))


@lru_cache(maxsize=1)
def shared_automaton(vocabulary: str) -> BpeAutomaton:
    """One automaton for all tasks that a Python worker runs in turn."""
    return BpeAutomaton(vocabulary)


def with_token_ids(documents: DataFrame, vocabulary: str, column: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole text; null and empty texts get an empty list.

    A column named like the new one is replaced.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared_automaton(vocabulary)
        for part in small_parts(batches):
            ids = automaton.encode(part["text"].to_pylist())
            flat = np.frombuffer(b"".join(ids), np.int32)
            ends = np.cumsum([0, *map(len, ids)]) // flat.itemsize
            yield with_column(part, column, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)))
        automaton.forget()  # or every idle worker would hold as much

    kept = documents.drop(column)
    return kept.mapInArrow(encode, StructType([*kept.schema, StructField(column, ArrayType(IntegerType()))]))


def with_decoded_text(encoded: DataFrame, vocabulary: str, ids: str = "token_ids", column: str = "decoded") -> DataFrame:
    """Add the text that the token ids stand for; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = arc_labels(json.loads(vocabulary))
        labels = pa.array(map(known.get, range(max(known) + 1)), pa.binary())
        for part in small_parts(batches):
            ends = np.cumsum([0, *pc.list_value_length(part[ids]).fill_null(0).to_pylist()])
            arcs = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), labels.take(part[ids].flatten()))
            yield with_column(part, column, pa.array([x.decode("utf-8", "replace") for x in pc.binary_join(arcs, b"").to_pylist()], pa.string()))

    kept = encoded.drop(column)
    return kept.mapInArrow(decode, StructType([*kept.schema, StructField(column, StringType())]))


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return token_digests(documents, vocabulary_text(tokenizer_dir)).drop("token_ids")


def token_digests(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every text, with their count and fingerprints of them and of the text decoded from them.

    The ids are stored before they are decoded: in one stage, every task would
    need two Python workers, which keep their memory for as long as they idle.
    """
    encoded = stored(with_token_ids(documents, vocabulary).drop("text"), "token-ids")
    decoded = with_decoded_text(encoded, vocabulary)
    return decoded.select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
