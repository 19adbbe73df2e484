"""WARC archives compressed with Zstandard: one frame per record, and a shared dictionary up front.

The first frame of an archive is a skippable one that holds the dictionary (itself compressed or plain);
each record is a frame of its own. The reader decodes one frame at a time and checks that it is one whole
record: version line, header fields, and a length that matches the block.

Archives are written by Spark's text sink and read by its binary file source, so they can lie in any
storage that Spark reaches. The sink ends every row with a separator; an empty skippable frame, whose eight
bytes are plain ASCII, serves as one, and decoders pass over it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.common import sized_groups

ZSTD_MAGIC = 0xFD2FB528
DICTIONARY_MAGIC = 0x184D2A5D  # the skippable frame that carries the dictionary
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0).decode("ascii")

DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 1 << 20  # of records that a dictionary is trained on
ARCHIVE_BYTES = 32 << 20  # of payload per archive, about

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REQUIRED = ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length")
ID_SPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the standard namespace of URLs


class ArchiveError(ValueError):
    """An archive or record that breaks the format."""


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def record_id(key: object) -> str:
    """The record's URN, the same for the same key."""
    return f"<urn:uuid:{uuid.uuid5(ID_SPACE, f'record:{key}')}>"


def _field(value: object) -> str:
    """A header value on one line."""
    return re.sub(r"[\r\n]+", " ", str(value))


def response_record(key: object, url: str | None, payload: bytes, date: str, first: object = None,
                    revisit: bool = False) -> bytes:
    """A response record; or a revisit record, which names the record with the same payload instead."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode("ascii") + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": record_id(key), "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "X-Record-Key": "" if key is None else key,
        "Content-Type": "application/http;msgtype=response", "Content-Length": len(block),
    }
    if url is not None:
        fields["WARC-Target-URI"] = url
    if revisit:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": record_id(first),
                   "X-Refers-To-Key": "" if first is None else first}
    head = "".join(f"{name}: {_field(value)}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and block of one record, checked for version, required fields and length."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    if not gap or not re.fullmatch(r"WARC/1\.[01]", version):
        raise ArchiveError("the record does not start with a WARC header")
    fields: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon:
            raise ArchiveError(f"a header line without a colon: {line[:80]}")
        fields[name.strip().lower()] = value.strip()
    if missing := [name for name in REQUIRED if name.lower() not in fields]:
        raise ArchiveError(f"the record lacks {', '.join(missing)}")
    length = fields["content-length"]
    if not length.isascii() or not length.isdigit() or rest[int(length):] != b"\r\n\r\n":
        raise ArchiveError(f"the block does not have the {length[:20]} bytes that the header names")
    return fields, rest[:int(length)]


def dictionary_frame(samples: list[bytes]) -> tuple[bytes, zstandard.ZstdCompressionDict | None]:
    """A skippable frame with a dictionary trained on samples; an empty frame if they are too few."""
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        return EMPTY_FRAME.encode("ascii"), None
    packed = zstandard.ZstdCompressor().compress(trained.as_bytes())
    return struct.pack("<II", DICTIONARY_MAGIC, len(packed)) + packed, trained


def archive_frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """The frames of one archive: the dictionary, then one frame per record."""
    held, size = [], 0
    for record in records:
        held.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    if not held:
        return
    frame, trained = dictionary_frame([x[:DICTIONARY_BYTES] for x in held])
    yield frame
    packer = zstandard.ZstdCompressor(dict_data=trained, write_checksum=True)
    while held:
        yield packer.compress(held.pop(0))
    for record in records:
        yield packer.compress(record)


def archive_records(archive: bytes) -> Iterator[bytes]:
    """The records of an archive, one decoded frame at a time."""
    view, at, unpacker = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        if at + 8 > len(view):
            raise ArchiveError("the archive ends within a frame")
        magic, size = struct.unpack_from("<II", view, at)
        if magic in SKIPPABLE:
            if at + 8 + size > len(view):
                raise ArchiveError("the archive ends within a skippable frame")
            if magic == DICTIONARY_MAGIC and at == 0:
                content = bytes(view[8:8 + size])
                if content[:4] == struct.pack("<I", ZSTD_MAGIC):
                    content = zstandard.ZstdDecompressor().decompress(content)
                unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            at += 8 + size
        elif magic == ZSTD_MAGIC:
            frame, parts = unpacker.decompressobj(), []
            while not frame.eof:
                if at >= len(view):
                    raise ArchiveError("the archive ends within a record")
                step = view[at:at + (1 << 20)]
                try:
                    parts.append(frame.decompress(step))
                except zstandard.ZstdError as error:
                    raise ArchiveError(f"a damaged frame: {error}") from error
                at += len(step)
            at -= len(frame.unused_data)
            yield b"".join(parts)
        else:
            raise ArchiveError(f"no Zstandard frame at byte {at}")


def _first_keys(pages: DataFrame) -> DataFrame:
    """(id, digest, first, several): the smallest key with each row's payload, and whether rows share id and payload.

    Only keys and hashes are compared, so no payload moves for it.
    """
    rows = pages.groupBy("id", "digest").agg(F.first("key").alias("key"), F.count("*").alias("rows"))
    place = F.struct(F.col("key").isNull().alias("none"), "key")
    first = rows.groupBy("digest").agg(F.min(place)["key"].alias("first"))
    return rows.join(first, "digest").select("id", "digest", "first", (F.col("rows") > 1).alias("several"))


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", payload: str = "html", url: str = "url",
                   date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0,
                   archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write one record per row of pages to archives in folder.

    Rows with equal payloads of min_revisit_bytes or more become one response (smallest key, NULL last) and
    revisits of it. A NULL payload counts as empty; repeated rows get a record each; an empty table gives a folder
    without records.
    """
    content = F.coalesce(F.col(payload), F.lit(""))
    known = F.coalesce(F.concat(F.lit("="), F.col(key).cast("string")), F.lit(""))
    rows = pages.select(known.alias("id"), F.sha2(content, 256).alias("digest"), F.col(key).alias("key"), F.col(url).alias("url"),
                        content.alias("payload"))
    total = pages.agg(F.sum(F.octet_length(content))).first()[0] or 0

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[bytes]:
        answered = set()  # rows with one key and payload lie in one task; the first of them is the response
        for batch in batches:
            for x in batch.itertuples():
                own, first = (None if pd.isna(k) else int(k) for k in (x.key, x.first))
                content = x.payload.encode("utf-8", "replace")
                revisit = len(content) >= min_revisit_bytes and (own != first or (x.id, x.digest) in answered)
                if x.several:
                    answered.add((x.id, x.digest))
                yield response_record(own, x.url, content, date, first, revisit)

    def frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in sized_groups(archive_frames(records(batches)), len):
            yield pd.DataFrame({"frame": group})

    # The payloads move once, to the tasks that archive them; the join then finds them in place.
    dealt = rows.repartition(max(1, round(total / archive_bytes)), "id", "digest")
    (dealt.join(_first_keys(rows.drop("payload", "url")).hint("shuffle_hash"), ["id", "digest"])
     .mapInPandas(frames, "frame binary").select(F.col("frame").cast("string"))
     .write.option("lineSep", EMPTY_FRAME).text(folder))


#: What the reader can return of a record.
RECORD_COLUMNS = {
    "record_key": "string", "record_type": "string", "payload_bytes": "long", "payload_digest": "string",
    "refers_to_key": "string", "url": "string", "headers": "map<string, string>", "payload": "binary",
}


def read_archives(spark: SparkSession, folder: str, columns: tuple[str, ...] = tuple(RECORD_COLUMNS)) -> DataFrame:
    """One row per record of the archives in folder, with the chosen ones of RECORD_COLUMNS.

    Every record is decoded and checked, whatever the columns. An archive that breaks the format stops the
    job with the file's name.
    """
    def rows(path: str, content: bytes) -> Iterator[tuple]:
        try:
            for record in archive_records(content):
                yield _row(*parse_record(record))
        except ArchiveError as error:
            raise ArchiveError(f"{path}: {error}") from error

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                for group in sized_groups(rows(path, content), lambda row: 200 + len(row[-1])):
                    yield pd.DataFrame(group, columns=list(RECORD_COLUMNS))[list(columns)]

    schema = ", ".join(f"{name} {RECORD_COLUMNS[name]}" for name in columns)
    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInPandas(records, schema)


def _row(fields: dict[str, str], block: bytes) -> tuple:
    """The record's columns; a response's payload must match its length and digest."""
    http, _, payload = block.partition(b"\r\n\r\n")
    length = re.search(rb"(?i)^Content-Length:\s*(\d+)\s*$", http, re.M)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    kind = fields["warc-type"]
    if kind == "response" and (length and int(length[1]) != len(payload) or digest and digest != payload_digest(payload)):
        raise ArchiveError(f"the payload of {fields['warc-record-id']} does not match its length and digest")
    size = int(length[1]) if length else len(payload)
    return (fields.get("x-record-key") or None, kind, size, digest or None, fields.get("x-refers-to-key") or None,
            fields.get("warc-target-uri"), fields, payload)
