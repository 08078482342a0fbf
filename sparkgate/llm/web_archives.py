"""Web pages as WARC archives, compressed record by record with a shared dictionary.

Every task writes one archive (``.warc.zst``):

    dictionary  a skippable frame (0x184D2A5D, length) holding a Zstandard dictionary
                that was built from the archive's first records
    records     one Zstandard frame each, compressed with that dictionary

Pages resemble each other, so the dictionary makes single records almost as small as one
long stream, and still any of them can be read on its own.  The index, a Parquet table,
says where.  A page whose payload another page has too is written as a ``revisit``, which
names the record holding the payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkgate.llm.common import map_batches, read_table, stored
from sparkgate.session import new_location

DICTIONARY_FRAME = 0x184D2A5D
#: Bytes of a dictionary, of the records it is built from, and of each of those at most.
DICTIONARY, SAMPLES, SAMPLE = 1 << 16, 1 << 22, 1 << 16
#: Bytes of records that a task hands over at once.
BATCH = 1 << 23
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "page_id long, file string, position long, bytes long"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
)


def record_id(collection: int, page_id: int | None) -> str:
    """A version 8 UUID made of a 48-bit collection number and the page's id."""
    number = 1 << 73 if page_id is None else page_id % 2**64
    high, low = divmod(number, 1 << 62)
    return f"<urn:uuid:{uuid.UUID(int=collection << 80 | 8 << 76 | high << 64 | 2 << 62 | low)}>"


def page_of(record: str) -> int | None:
    """The page's id in a record's id."""
    number = uuid.UUID(record.strip("<>")).int
    if number >> 75 & 1:
        return None
    page_id = (number >> 64 & 3) << 62 | number & (1 << 62) - 1
    return page_id - 2**64 if page_id >> 63 else page_id


def warc_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """A record with its named fields, those without a value left out."""
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def parsed_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """The fields of a record, by lower-case name, and its block."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    length = int(fields["content-length"])
    if not head.startswith(b"WARC/1.") or rest[length:] != b"\r\n\r\n":
        raise ValueError("damaged archive record")
    return fields, rest[:length]


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}


def first_pages(pages: DataFrame, smallest: int) -> DataFrame:
    """(page_id, digest, refers_to) of the pages whose payload a page with a smaller id has.

    Only digests are grouped, and equal ones are counted before they are shuffled.
    """
    digests = stored(
        pages.select("page_id", F.octet_length("payload").alias("size"), "digest").where(F.col("size") >= smallest),
        "page-digests",
    )
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    later = digests.join(firsts, "digest").where("page_id is null or page_id > refers_to").where("refers_to is not null")
    return stored(later.select("page_id", "digest", "refers_to").distinct(), "revisits")


def write_archives(pages: DataFrame, folder: str, smallest: int = 0) -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) to archives below ``folder``; returns their index.

    A null html is an empty payload.  Of pages with equal payloads of at least ``smallest``
    bytes, the one with the smallest id holds it.  Rows that repeat that id and payload hold
    it as well; rows without an id come last.  A retried task writes a new archive, and the
    index names only archives of tasks that finished.  Other columns are ignored.
    """
    spark = pages.sparkSession
    collection, date = uuid.uuid4().int >> 80, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn(
        "digest", F.sha1("payload")
    )
    revisits = first_pages(pages, smallest).toDF("later", "same", "refers_to")
    later = F.col("page_id").eqNullSafe(F.col("later")) & (F.col("digest") == F.col("same"))
    fated = pages.join(revisits, later, "left").select(
        "page_id", "url", "digest", "refers_to", F.octet_length("payload").cast("long").alias("size"),
        F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
    )

    def record(page_id: int | None, url: str | None, digest: str, refers_to: int | None, size: int, payload: bytes | None) -> bytes:
        revisit = refers_to is not None
        fields = {
            "WARC-Type": "revisit" if revisit else "response",
            "WARC-Record-ID": record_id(collection, page_id),
            "WARC-Date": date,
            "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7F]", lambda m: f"%{ord(m[0]):02X}", url),
            "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
            "WARC-Profile": SAME_PAYLOAD if revisit else None,
            "WARC-Refers-To": record_id(collection, refers_to) if revisit else None,
            "Content-Type": "application/http; msgtype=response",
        }
        head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
        return warc_record(fields, head.encode() + (payload or b""))

    def write(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        from pyarrow.fs import FileSystem

        file = f"{uuid.uuid4().hex}.warc.zst"
        store, path = FileSystem.from_uri(folder)
        store.create_dir(f"{path}/archives")
        records = (
            (row[0], record(*row)) for batch in batches
            for row in zip(*(batch[c] for c in ("page_id", "url", "digest", "refers_to", "size", "payload")))
        )
        first, held = [], 0
        for row in records:
            first.append(row)
            held += len(row[1])
            if held >= SAMPLES:
                break
        if not first:
            return
        shared = built_dictionary([data[:SAMPLE] for _, data in first])
        compressor = zstandard.ZstdCompressor(dict_data=shared)

        def written() -> Iterator[dict]:
            leading = struct.pack("<II", DICTIONARY_FRAME, len(shared)) + shared.as_bytes() if shared else b""
            out.write(leading)
            position = len(leading)
            for page_id, data in chain(first, records):
                compressed = compressor.compress(data)
                out.write(compressed)
                yield {"page_id": page_id, "file": file, "position": position, "bytes": len(compressed)}
                position += len(compressed)

        with store.open_output_stream(f"{path}/archives/{file}", compression=None) as out:
            yield from in_batches(written())

    map_batches(fated, write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def in_batches(rows: Iterator[dict]) -> Iterator[dict[str, list]]:
    """Rows as columns, in batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 200 + len(row.get("payload") or b"")
        if size >= BATCH:
            yield {name: [r[name] for r in held] for name in row}
            held, size = [], 0
    if held:
        yield {name: [r[name] for r in held] for name in held[0]}


def built_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary of what the samples share; None if they are too few or too short."""
    try:
        return zstandard.train_dictionary(DICTIONARY, samples, k=1024, d=8)
    except zstandard.ZstdError:
        return None


def stored_dictionary(source) -> zstandard.ZstdCompressionDict | None:
    """The dictionary in an archive's leading skippable frame, if it has one."""
    head = source.read_at(8, 0)
    magic, size = struct.unpack("<II", head) if len(head) == 8 else (0, 0)
    return zstandard.ZstdCompressionDict(source.read_at(size, 8)) if magic == DICTIONARY_FRAME else None


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Read the indexed records back, in whatever order and split the index has.

    A revisit has the size and the digest of the payload that it refers to, and a null
    ``payload``.  Damaged records raise ``ValueError``.
    """

    def records(batches: Iterator[dict[str, list]]) -> Iterator[dict]:
        from pyarrow.fs import FileSystem

        store, path = FileSystem.from_uri(folder)
        name = source = reader = None
        places = (place for batch in batches for place in zip(batch["file"], batch["position"], batch["bytes"]))
        for file, position, size in places:
            if file != name:
                if source:
                    source.close()
                name, source = file, store.open_input_file(f"{path}/archives/{file}")
                reader = zstandard.ZstdDecompressor(dict_data=stored_dictionary(source))
            fields, block = parsed_record(reader.decompress(source.read_at(size, position)))
            head, _, payload = block.partition(b"\r\n\r\n")
            digest = fields["warc-payload-digest"].removeprefix("sha1:")
            revisit = fields["warc-type"] == "revisit"
            if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                raise ValueError("damaged archive payload")
            yield {
                "page_id": page_of(fields["warc-record-id"]),
                "url": fields.get("warc-target-uri"),
                "record_type": fields["warc-type"],
                "refers_to": page_of(fields["warc-refers-to"]) if revisit else None,
                "payload_bytes": int(_fields(head)["content-length"]),
                "payload_digest": digest,
                "payload": None if revisit else payload,
            }
        if source:
            source.close()

    def read(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        return in_batches(records(batches))

    return map_batches(index.select("file", "position", "bytes"), read, RECORD_SCHEMA)


def web_archives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report what each page's record holds."""
    folder = new_location(spark, "web-archives")
    index = write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
