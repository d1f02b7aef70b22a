"""WARC archives as seekable Zstandard bundles.

Records are grouped into independent frames, and a seek table with the sizes
of all frames closes the file, in a skippable frame that plain decompressors
ignore.  The record index maps record identifiers to a bundle, a frame and an
offset inside that frame, so one record costs one small read.  A payload that
occurs more than once is stored once; the other records revisit it.
"""

from __future__ import annotations

import math
import base64
import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.shared_files import new_file, open_file
from tripflow.llm.tables import read_table, small_parts, stored
from tripflow.session import fresh_work_dir

RESPONSE, REVISIT = "response", "revisit"
FRAME_BYTES = 1 << 20
FRAMES_PER_TASK = 16  # when archives are read back
INDEX = "page_id long, bundle string, frame int, frame_start long, frame_bytes long, offset long, length long"

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 of the SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, crawled: str) -> bytes:
    """One WARC/1.1 record; a revisit keeps the full payload's digest and size but not its bytes."""
    kind = RESPONSE if refers_to is None else REVISIT
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": crawled,
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "X-Payload-Length": len(payload),
    }
    if kind == REVISIT:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _IDENTICAL}
        payload = b""
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v != "")
    return f"WARC/1.1\r\n{head}Content-Length: {len(payload)}\r\n\r\n".encode("utf-8", "replace") + payload + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and stored block of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])]


def payload_facts(fields: dict[str, str], block: bytes) -> tuple[int, str]:
    """Size and digest of a record's payload, checked against its stored bytes unless it is a revisit."""
    named = int(fields["X-Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == RESPONSE and (len(block), payload_digest(block)) != named:
        raise ValueError(f"the payload of record {fields.get('WARC-Record-ID')} is damaged")
    return named


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing skippable frame: compressed and plain size of every frame."""
    body = b"".join(struct.pack("<II", *sizes) for sizes in frames) + struct.pack("<IBI", len(frames), 0, _SEEKABLE)
    return struct.pack("<II", _SKIPPABLE, len(body)) + body


def read_seek_table(file: pa.NativeFile) -> list[tuple[int, int, int]]:
    """(start, compressed size, plain size) of every frame of an open bundle."""
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEKABLE:
        raise ValueError("the bundle has no seek table")
    file.seek(size - 9 - 8 * count)
    sizes = np.frombuffer(file.read(8 * count), "<u4").reshape(-1, 2).astype(int)
    starts = np.cumsum(sizes[:, 0]) - sizes[:, 0]
    return list(zip(starts.tolist(), sizes[:, 0].tolist(), sizes[:, 1].tolist(), strict=True))


def first_copies(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """(page_id, refers_to) for pages that repeat the payload of a larger ``page_id``.

    Payloads under ``min_bytes`` are never shared.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    marks = stored(
        pages.where("page_id IS NOT NULL").where(F.length(payload) >= min_bytes).select("page_id", F.sha2(payload, 256).alias("mark")), "payload-marks"
    )
    last = marks.groupBy("mark").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    return marks.join(last, "mark").where("page_id <> refers_to").select("page_id", "refers_to").distinct()


def write_bundles(pages: DataFrame, folder: str, crawled: str = "1970-01-01T00:00:00Z", min_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) and return the record index.

    Null html is an empty payload.  Repeated rows give repeated records.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, file, frames, block, rows = None, None, [], [], []
        packer, start, size = zstandard.ZstdCompressor(level=3), 0, 0

        def close_frame() -> pa.RecordBatch:
            nonlocal start, size
            data = packer.compress(b"".join(block))
            file.write(data)
            table = [(page, bundle, len(frames), start, len(data), offset, length) for page, offset, length in rows]
            frames.append((len(data), size))
            start, size = start + len(data), 0
            block.clear()
            rows.clear()
            names = [field.split()[0] for field in INDEX.split(", ")]
            kinds = [pa.int64(), pa.string(), pa.int32(), *[pa.int64()] * 4]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*table, strict=True), kinds, strict=True)], names)

        for part in small_parts(batches):
            if file is None:
                bundle, file = new_file(folder, ".warc.zst")
            for page in part.to_pylist():
                data = warc_record(page["page_id"], page["url"], (page["html"] or "").encode("utf-8", "replace"), page["refers_to"], crawled)
                rows.append((page["page_id"], size, len(data)))
                block.append(data)
                size += len(data)
                if size >= FRAME_BYTES:
                    yield close_frame()
        if file is not None:
            if block:
                yield close_frame()
            file.write(seek_table(frames))
            file.close()

    joined = pages.select("page_id", "url", "html").join(first_copies(pages, min_bytes), "page_id", "left")
    return stored(joined.mapInArrow(write, INDEX), "record-index")


def read_bundles(index: DataFrame) -> DataFrame:
    """One row per record of the indexed bundles, read frame by frame."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                with open_file(row["bundle"]) as file:
                    start, packed, _ = read_seek_table(file)[row["frame"]]
                    file.seek(start)
                    block = zstandard.ZstdDecompressor().decompressobj().decompress(file.read(packed))
                for place in row["places"]:
                    fields, payload = parse_record(block[place["offset"] : place["offset"] + place["length"]])
                    size, digest = payload_facts(fields, payload)
                    page, target = (fields.get(k, "").removeprefix("<urn:page:").removesuffix(">") for k in ("WARC-Record-ID", "WARC-Refers-To"))
                    found.append(
                        {
                            "page_id": int(page) if page else None,
                            "payload_bytes": size,
                            "payload_digest": digest,
                            "record_type": fields["WARC-Type"],
                            "refers_to": int(target) if target else None,
                        }
                    )
            yield pa.RecordBatch.from_pylist(found, schema=_ROWS)

    frames = index.groupBy("bundle", "frame").agg(F.collect_list(F.struct("offset", "length")).alias("places"))  # a frame is at most a few MB
    tasks = math.ceil(index.select("bundle", "frame").distinct().count() / FRAMES_PER_TASK)
    return frames.repartition(max(1, tasks), "bundle", "frame").mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


_ROWS = pa.schema(
    [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list what the archives hold."""
    return read_bundles(write_bundles(read_table(spark, data_dir, "pages"), fresh_work_dir(spark, "warc")))
