"""Token ids as length-delimited binary records, in files sorted by document id.

A file holds one record after the other, each framed as

    length of the data    8 bytes
    masked checksum of the length    4 bytes
    data
    masked checksum of the data    4 bytes

with all numbers little-endian. The data is the document id (8 bytes, and one
that says whether there is an id), the bytes an id takes (1), and the token
ids. The checksum is CRC-32, masked as ``rotate right by 15, add 0xA282EAD8``,
so that a checksum of data that holds checksums stays sound. Beside each file
lies an index of 8-byte record offsets, by which records can be read in any
order.

Each task writes files under names of its own. The returned table lists those
of the tasks that succeeded, so a repeated task leaves nothing wrong behind.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalstat.llm.pieces import tokenizer_encoder
from pedalstat.llm.runtime import read_table, ship_package, stored
from pedalstat.llm.words import blocks
from pedalstat.session import new_work_dir

HEAD, ID, CHECK = struct.Struct("<Q"), struct.Struct("<q?B"), struct.Struct("<I")
#: Records are returned in batches of about so many bytes.
BATCH_BYTES = 8 << 20

_FILES = "part int, records string, offsets string, n_records long, n_tokens long"
_RECORDS = "doc_id long, start long, token_ids binary"


def arrow_uri(path: str) -> str:
    """The path with ``s3://`` for the scheme that Spark has for the same store."""
    return "s3://" + path[6:] if path.startswith(("s3a://", "s3n://")) else path


def masked(data: bytes) -> int:
    check = zlib.crc32(data)
    return ((check >> 15 | check << 17) + 0xA282EAD8) & 0xFFFFFFFF


def write_token_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                        id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write each document's tokens and ``end_id`` to files in ``folder``; returns the list of files.

    Files and their records are in ascending order of ids, null ids first. A
    null text counts as empty. ``folder`` is a path or URI that all executors
    can write to, and ``tokenizer`` a JSON file that they can read.
    """
    ship_package(docs.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = tokenizer_encoder(tokenizer), np.array([end_id], dtype="<u4").tobytes()
        part = TaskContext.get().partitionId()
        files, root = fs.FileSystem.from_uri(arrow_uri(folder))
        name = f"{root}/{part:06d}-{uuid.uuid4().hex}"
        offsets, tokens = [0], 0
        files.create_dir(root, recursive=True)
        with files.open_output_stream(f"{name}.records") as out:
            for batch in blocks(batches, "text"):
                for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                    packed = encode(text or "") + end
                    record = framed(doc, np.frombuffer(packed, "<u4"))
                    out.write(record)
                    offsets.append(offsets[-1] + len(record))
                    tokens += len(packed) // 4
        with files.open_output_stream(f"{name}.offsets") as out:
            out.write(np.array(offsets[:-1], dtype="<u8").tobytes())
        yield pa.RecordBatch.from_pylist([{"part": part, "records": f"{name}.records", "offsets": f"{name}.offsets",
                                           "n_records": len(offsets) - 1, "n_tokens": tokens}],
                                         pa.schema([("part", pa.int32()), ("records", pa.string()), ("offsets", pa.string()),
                                                    ("n_records", pa.int64()), ("n_tokens", pa.int64())]))

    ordered = (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    return stored(ordered.mapInArrow(write, _FILES), "token-files")


def framed(doc: int | None, tokens: np.ndarray) -> bytes:
    """A record of a document's tokens, with 2 bytes for each if all fit."""
    size = 2 if tokens.max(initial=0) < 1 << 16 else 4
    data = ID.pack(doc or 0, doc is not None, size) + tokens.astype(f"<u{size}").tobytes()
    length = HEAD.pack(len(data))
    return length + CHECK.pack(masked(length)) + data + CHECK.pack(masked(data))


def read_record(stream) -> tuple[int | None, np.ndarray]:
    """The document id and tokens of the record at the stream's place."""
    head = stream.read(HEAD.size + CHECK.size)
    length = head[:HEAD.size]
    if CHECK.unpack(head[HEAD.size:])[0] != masked(length):
        raise ValueError("a record's length is damaged")
    data = stream.read(HEAD.unpack(length)[0])
    if CHECK.unpack(stream.read(CHECK.size))[0] != masked(data):
        raise ValueError("a record's data is damaged")
    doc, known, size = ID.unpack_from(data)
    return doc if known else None, np.frombuffer(data, f"<u{size}", offset=ID.size).astype("<u4")


def read_token_records(files: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, token_ids`` of every record in the listed files of ``folder``.

    ``start`` counts the ids of all records before it, over all files.
    ``token_ids`` are little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    listed = files.withColumn("first", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(arrow_uri(folder))
        for batch in batches:
            for file in batch.to_pylist():
                start, rows, held = file["first"], [], 0
                with system.open_input_stream(file["records"]) as stream:
                    for _ in range(file["n_records"]):
                        doc, tokens = read_record(stream)
                        rows.append((doc, start, tokens.tobytes()))
                        start += len(tokens)
                        held += 4 * len(tokens)
                        if held >= BATCH_BYTES:
                            yield _batch(rows)
                            rows, held = [], 0
                yield _batch(rows)

    return listed.repartition(max(1, files.count())).mapInArrow(read, _RECORDS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    docs, starts, tokens = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(starts, pa.int64()),
                                       pa.array(tokens, pa.binary())], names=["doc_id", "start", "token_ids"])


def token_stream_index(spark: SparkSession, data_dir: str, end_id: int = 2) -> DataFrame:
    """Write all documents as token records, read them back and say where each one lies."""
    folder = new_work_dir(spark, "token-records")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = write_token_records(read_table(spark, data_dir, "documents"), folder, tokenizer, end_id)
    return read_token_records(files, folder).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"))
