"""Byte-level BPE encoding and decoding with a local rank file."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from weft.llm.batches import replace_column

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 1 << 16
# No match of the split pattern runs from a letter or digit into a following space.
SAFE_BOUNDARY = regex.compile(r"(?<=[\p{L}\p{N}])(?= )")
LONG_BLANK = regex.compile(r"\p{White_Space}{10000,}+")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


def pieces(text: str, size: int = PIECE_CHARS):
    """Cut a long text where the split pattern always cuts too, so pieces encode as the whole does.

    Pieces have about ``size`` characters; a stretch without a safe boundary stays whole.
    """
    start = 0
    while len(text) - start > size:
        found = SAFE_BOUNDARY.search(text, start + size)
        if not found:
            break
        yield text[start:found.start()]
        start = found.start()
    yield text[start:]


def encode(encoding: tiktoken.Encoding, text: str | None) -> list[int]:
    """Token ids of a text without special tokens; a null text has none."""
    text = text or ""
    ids: list[int] = []
    start = 0
    # The pattern takes white space before a word as one match, but for its last character. Its
    # search fails on very long stretches, so these are encoded as that match directly.
    for blank in LONG_BLANK.finditer(text):
        for piece in pieces(text[start:blank.start()]):
            ids += encoding.encode_ordinary(piece)
        start = blank.end() - (blank.end() < len(text))
        ids += encoding._encode_single_piece(text[blank.start():start])
    for piece in pieces(text[start:]):
        ids += encoding.encode_ordinary(piece)
    return ids


def with_tokens(docs: DataFrame, text: str, rank_file: str, keep_ids: bool = True) -> DataFrame:
    """Replace the column ``text`` by its tokens and by checksums of an encode and decode round trip.

    Adds ``ids array<int>`` (only if ``keep_ids``), ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256`` (of the bytes that the ids
    decode to). Null texts count as empty. The rank file is read once, where the job starts, and
    sent to the tasks; its size does not depend on the data.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(rank_file))

    def prepare():
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={})

        def compute(texts):
            rows = []
            for value in texts:
                ids = encode(encoding, value)
                row = (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                       hashlib.sha256(encoding.decode_bytes(ids)).hexdigest())
                rows.append((ids, *row) if keep_ids else row)
            return [list(column) for column in zip(*rows)]

        return compute

    fields = [T.StructField("ids", T.ArrayType(T.IntegerType()))] if keep_ids else []
    fields += [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
               T.StructField("decoded_sha256", T.StringType())]
    return replace_column(docs, text, fields, prepare)
