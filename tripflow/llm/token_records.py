"""Token ids as length-delimited binary records with a separate offset index.

A record is the payload's length (8 bytes), a masked checksum of the length
(4), the payload, and a masked checksum of the payload (4); numbers are
little-endian and checksums are CRC-32, rotated and offset so that data which
itself holds checksums stays safe.  The payload is one document's ids, two
bytes each where the vocabulary allows it.  Beside each record file lies an
Arrow file with the document id, byte offset and id count of every record,
which is all that a shuffled reader needs.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripflow.llm.bpe_automaton import WordwiseEncoder, byte_letters, vocabulary_text
from tripflow.llm.shared_files import new_file, open_file
from tripflow.llm.tables import read_table, small_parts, stored
from tripflow.session import fresh_work_dir

END_ID = 2
SHARDS = "records string, index string, width int, first_doc long, n_ids long"

_INDEX = pa.schema([("doc_id", pa.int64()), ("offset", pa.int64()), ("n_tokens", pa.int64())])
_KEPT_WORDS = 600_000


def masked(checksum: int) -> int:
    """A CRC-32 rotated right by 15 bits plus a constant."""
    return ((checksum >> 15 | checksum << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One length-delimited record."""
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked(zlib.crc32(length))), payload, struct.pack("<I", masked(zlib.crc32(payload)))))


def unframe(data: bytes) -> bytes:
    """The payload of a record; fails if a checksum does not match."""
    length = struct.unpack_from("<Q", data)[0]
    payload = data[12 : 12 + length]
    sums = struct.unpack_from("<I", data, 8)[0], struct.unpack_from("<I", data, 12 + length)[0]
    if sums != (masked(zlib.crc32(data[:8])), masked(zlib.crc32(payload))):
        raise ValueError("a token record is damaged")
    return payload


class WordEncoder(WordwiseEncoder):
    """The tokenizers library, asked only for words that no recent text held.

    Ids are kept as little-endian numbers of ``width`` bytes.
    """

    def __init__(self, vocabulary: str, width: int) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already share the cores
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.width = width
        tokens = self.tokenizer.get_vocab()
        space = next(letter for letter, byte in byte_letters().items() if byte == ord(" "))
        self.begins_word = np.zeros(max(tokens.values()) + 1, bool)
        self.begins_word[[i for token, i in tokens.items() if token.startswith(space)]] = True
        super().__init__(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        (found,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)  # leaves out the places in the text
        return np.array(found.ids, f"<u{self.width}")

    def text_ids(self, text: str) -> bytes:
        return self._ids(text).tobytes()

    def word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words, each after a space; new ones are encoded as one text and cut apart."""
        new = [word for word in words if word not in self.known]
        if new:
            ids = self._ids(" " + " ".join(new))
            cuts = np.append(np.flatnonzero(self.begins_word[ids]), len(ids)) * self.width
            data = ids.tobytes()
            self.known.update(zip(new, (data[a:b] for a, b in pairwise(cuts.tolist())), strict=True))
        found = [self.known[word] for word in words]
        if len(self.known) > _KEPT_WORDS:
            self.known = dict(zip(words, found, strict=True))  # the latest texts hold most frequent words
        return found


@lru_cache(maxsize=1)
def shared_encoder(vocabulary: str, width: int) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs in turn."""
    return WordEncoder(vocabulary, width)


def write_token_records(documents: DataFrame, vocabulary: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Write every text's ids, closed by ``end_id``, in ascending ``doc_id`` order.

    Returns one row per record file (:data:`SHARDS`), in whose order of
    ``first_doc`` the files follow each other.  Null and empty texts give a
    record with the end id alone; documents without an id come first.
    """
    width = 2 if Tokenizer.from_str(vocabulary).get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out, offset, total, first = None, None, 0, 0, None
        for batch in small_parts(batches):
            if out is None:
                encoder, first = shared_encoder(vocabulary, width), batch["doc_id"][0].as_py()
                records, out = new_file(folder, ".records")
                index, index_file = new_file(folder, ".index")
                writer = pa.ipc.new_file(index_file, _INDEX)
            offsets, counts = [], []
            for ids in encoder.encode(batch["text"].to_pylist()):
                payload = ids + end_id.to_bytes(width, "little")
                data = frame(payload)
                out.write(data)
                offsets.append(offset)
                counts.append(len(payload) // width)
                offset += len(data)
            total += sum(counts)
            writer.write(pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(offsets), pa.array(counts)], schema=_INDEX))
        if out is not None:
            for stream in (out, writer, index_file):
                stream.close()
            yield pa.RecordBatch.from_pydict(
                {"records": [records], "index": [index], "width": pa.array([width], pa.int32()), "first_doc": pa.array([first], pa.int64()), "n_ids": [total]}
            )

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, SHARDS), "token-shards")


def read_token_records(shards: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every record, read from the files.

    ``start`` counts the ids of all records before it, over all files.
    """
    before = Window.orderBy(F.col("first_doc").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = shards.withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(b.to_pylist() for b in batches):
            start = shard["base"]
            with open_file(shard["records"]) as records, open_file(shard["index"]) as index_file:
                index = pa.ipc.open_file(index_file)
                for k in range(index.num_record_batches):
                    part = index.get_batch(k)
                    counts = np.asarray(part["n_tokens"])
                    sums = []
                    for n in counts.tolist():  # records follow each other, so this reads the file once
                        payload = unframe(records.read(16 + n * shard["width"]))
                        sums.append(zlib.crc32(np.frombuffer(payload, f"<u{shard['width']}").astype("<u4").tobytes()))
                    starts = start + np.cumsum(counts) - counts
                    start += int(counts.sum())
                    yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "start": starts, "n_tokens": counts, "ids_crc32": pa.array(sums, pa.int64())})

    spread = placed.repartition(max(1, shards.count()), "records")  # a fixed number, or few bytes of paths would become one task
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def record_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token records and list what the files hold."""
    documents = read_table(spark, data_dir, "documents")
    shards = write_token_records(documents, vocabulary_text(tokenizer_dir), fresh_work_dir(spark, "token-records"))
    return read_token_records(shards)
