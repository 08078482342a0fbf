"""Token ids as length-delimited binary records with a separate offset index.

Each document becomes one record, in ascending ``doc_id`` order over the files:

    length    unsigned 64-bit, bytes of the payload
    checksum  unsigned 32-bit, masked CRC-32 of the length field
    payload   flag (1 byte: doc_id present), doc_id (signed 64-bit), tokens of
              earlier documents in the file (unsigned 64-bit), bytes per id
              (1 byte: 2 or 4), then the ids; all little-endian
    checksum  unsigned 32-bit, masked CRC-32 of the payload

The mask (rotate by 15 bits, add a constant) keeps a checksum that is itself
part of checksummed data from looking valid.  The index is a Parquet table with
one row per record, so a training job can read records in any order.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkgate.llm.common import map_batches, read_table
from sparkgate.llm.tokens import default_tokenizer, text_encoder
from sparkgate.session import new_location

END_OF_DOCUMENT = 2
LENGTH, CHECKSUM, HEAD = "<Q", "<I", "<?qQB"
INDEX_SCHEMA = "part int, file string, position long, bytes long, doc_id long, n_tokens long"


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack(LENGTH, len(payload))
    return b"".join((
        length, struct.pack(CHECKSUM, masked_checksum(length)), payload, struct.pack(CHECKSUM, masked_checksum(payload)),
    ))


def unframe(record: bytes) -> bytes:
    """The payload of a framed record; damaged records raise ``ValueError``."""
    length, payload = record[:8], record[12:-4]
    if (
        len(record) < 16
        or struct.unpack(LENGTH, length)[0] != len(payload)
        or struct.unpack(CHECKSUM, record[8:12])[0] != masked_checksum(length)
        or struct.unpack(CHECKSUM, record[-4:])[0] != masked_checksum(payload)
    ):
        raise ValueError("damaged token record")
    return payload


def _file_system(path: str):
    """The store and the path in it; executors reach the same shared store."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(path)


def write_token_records(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_OF_DOCUMENT
) -> DataFrame:
    """Encode every document and write record files and their index below ``folder``.

    Null and empty texts give a record holding only ``end_id``.  Null ids come
    first; rows that repeat an id give one record each.  A retried task writes a
    new file, and the index names only files of tasks that finished.  Returns the
    index.
    """
    spark = docs.sparkSession

    def write(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        encoder = text_encoder(tokenizer_path)
        width = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4
        part = TaskContext.get().partitionId()
        file = f"part-{part:06d}-{uuid.uuid4().hex}.records"
        store, path = _file_system(folder)
        store.create_dir(f"{path}/records")
        position = before = 0
        with store.open_output_stream(f"{path}/records/{file}") as out:
            for batch in batches:
                index: dict[str, list] = {k: [] for k in ("position", "bytes", "n_tokens")}
                for doc_id, text in zip(batch["doc_id"], batch["text"]):
                    ids = np.append(np.frombuffer(encoder.encode(text), "<u4"), end_id)
                    record = frame(
                        struct.pack(HEAD, doc_id is not None, doc_id or 0, before, width)
                        + ids.astype(f"<u{width}").tobytes()
                    )
                    out.write(record)
                    index["position"].append(position)
                    index["bytes"].append(len(record))
                    index["n_tokens"].append(len(ids))
                    position += len(record)
                    before += len(ids)
                n = len(batch["doc_id"])
                yield index | {"part": [part] * n, "file": [file] * n, "doc_id": batch["doc_id"]}

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_batches(ordered, write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_token_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the indexed records back, in whatever order and split the index has.

    Returns part, doc_id, first (tokens of earlier documents in the same file)
    and ids (little-endian unsigned 32-bit).
    """

    def read(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        store, path = _file_system(folder)
        name = source = None
        for batch in batches:
            out: dict[str, list] = {"part": batch["part"], "doc_id": [], "first": [], "ids": []}
            for file, position, size in zip(batch["file"], batch["position"], batch["bytes"]):
                if file != name:
                    if source:
                        source.close()
                    name, source = file, store.open_input_file(f"{path}/records/{file}")
                payload = unframe(source.read_at(size, position))
                present, doc_id, first, width = struct.unpack_from(HEAD, payload)
                out["doc_id"].append(doc_id if present else None)
                out["first"].append(first)
                out["ids"].append(np.frombuffer(payload, f"<u{width}", offset=struct.calcsize(HEAD)).astype("<u4").tobytes())
            yield out
        if source:
            source.close()

    return map_batches(
        index.select("part", "file", "position", "bytes"), read, "part int, doc_id long, first long, ids binary"
    )


def with_corpus_start(records: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``start``: the tokens of all documents before each one, over all files.

    Only the per-file totals are summed in order: one row per file.
    """
    totals = index.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base"))
    return records.join(bases, "part").withColumn("start", F.col("base") + F.col("first"))


def token_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records, read them back and report each one's
    place in the corpus, its length and the checksum of its ids."""
    folder = new_location(spark, "token-records")
    index = write_token_records(
        read_table(spark, data_dir, "documents"), folder, default_tokenizer("word_bpe_49k.json")
    )
    records = read_token_records(index, folder).select(
        "part", "doc_id", "first",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
    return with_corpus_start(records, index).select("doc_id", "start", "n_tokens", "ids_crc32")
