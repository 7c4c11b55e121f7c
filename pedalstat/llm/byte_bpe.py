"""Encode texts as byte-level BPE tokens and decode them.

A text is taken in overlapping chunks, each cut into pieces without knowledge
of the others. A chunk's first pieces can be wrong, as it may begin inside one.
Neighbours are stitched at the first place in their overlap where both have a
boundary: from there on they agree. The pieces are then encoded. Decoding puts
the bytes of the tokens together, so it is exact for any text.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstat.llm.pieces import PIECE, rank_pieces, token_bytes
from pedalstat.llm.runtime import read_table, ship_package

#: Characters in a chunk, and those that it shares with the next.
CHUNK = 65_536
OVERLAP = 1_024


def chunked_pieces(text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> list[str]:
    """The pieces of a text, equal to those of the whole text cut in one go.

    Where an overlap has no common boundary (a run of over ``overlap``
    characters without one), the next chunk starts at the last sure one.
    """
    if len(text) <= chunk + overlap:
        return PIECE.findall(text)
    pieces: list[str] = []
    done = 0  # everything before this place is in ``pieces``
    for begin in range(0, len(text), chunk):
        end = min(begin + chunk + overlap, len(text))
        if end <= done:
            continue
        own = PIECE.findall(text[begin:end])
        at, k = begin, 0
        while k < len(own) and at < done:
            at += len(own[k])
            k += 1
        if at != done:  # out of step with what is done: go on from there instead
            own, k = PIECE.findall(text[done:end]), 0
        if end < len(text):
            own = own[:-1]  # the last piece may go on after the chunk
        pieces += own[k:]
        done += sum(map(len, own[k:]))
    return pieces


def encode_text(text: Column, ranks: str) -> Column:
    """A text's token ids as little-endian unsigned 32-bit integers; none for a null or empty one.

    ``ranks`` is the path of a file of base64 tokens and ranks, which each
    executor can read.
    """

    def encode(texts: pa.Array) -> pa.Array:
        ids = rank_pieces(ranks)
        return pa.array([b"".join(map(ids.__getitem__, chunked_pieces(t or ""))) for t in texts.to_pylist()], pa.binary())

    return F.arrow_udf(encode, "binary")(text)


def decode_ids(ids: Column, ranks: str) -> Column:
    """The bytes that packed token ids stand for."""

    def decode(packed: pa.Array) -> pa.Array:
        token = token_bytes(ranks)
        return pa.array([None if x is None else b"".join(map(token.__getitem__, memoryview(x).cast("I")))
                         for x in packed.to_pylist()], pa.binary())

    return F.arrow_udf(decode, "binary")(ids)


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoded_documents(docs: DataFrame, ranks: str | None = None, text_column: str = "text") -> DataFrame:
    """``docs`` with packed ``token_ids`` and ``n_tokens``, which replace columns of those names."""
    ship_package(docs.sparkSession)
    return (docs.withColumn("token_ids", encode_text(F.col(text_column), ranks or default_ranks()))
            .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long")))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's tokens and of the text that they decode to."""
    encoded = encoded_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(decode_ids(F.col("token_ids"), default_ranks()), 256).alias("decoded_sha256"))
