"""Blocks of texts that learn corpus-wide totals for the keys they hold.

Texts are stored once in blocks of a few megabytes, bucketed by block, so that later passes read
them without a shuffle. In a pass each block sends its distinct 64-bit keys, cut into ranges, with
a count for each; every range adds up the counts of all blocks and answers each block about its own
keys only. A key that is everywhere arrives at most once from each block, and no task ever holds
the keys of the whole corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from weft.session import scratch_path

BLOCK_BYTES = 4 << 20
MESSAGE = "part int, block long, keys binary, counts binary"
ANSWER = "block long, part int, answers binary"


def store_blocks(docs: DataFrame, text: str = "text") -> DataFrame:
    """Write ``docs`` with a ``block`` number added and read them back, bucketed by block.

    Neighbouring rows of an input partition share a block until its texts reach ``BLOCK_BYTES``;
    a longer text has a block of its own.
    """
    schema = T.StructType([*docs.schema.fields, T.StructField("block", T.LongType())])

    def number(batches):
        arrow = to_arrow_schema(schema)
        first, size = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
            upto = size + np.cumsum(lengths, dtype=np.int64)
            size = int(upto[-1]) if len(upto) else size
            columns = [batch.column(f.name).cast(arrow.field(f.name).type) for f in schema.fields[:-1]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(first + upto // BLOCK_BYTES)], schema=arrow)

    spark = docs.sparkSession
    name = f"text_blocks_{uuid.uuid4().hex}"
    (docs.mapInArrow(number, schema).write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block")
     .option("path", scratch_path(spark, "text-blocks")).option("compression", "zstd").format("parquet").saveAsTable(name))
    return spark.table(name)


def range_bits(spark: SparkSession) -> int:
    """How many leading bits of a key name its range, so that ranges are no fewer than shuffle partitions."""
    return max(8, (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())


def messages(block: int, keys: np.ndarray, counts: np.ndarray, bits: int) -> pa.Table:
    """What a block sends: its sorted distinct ``uint64`` keys and their counts, a row for each range.

    A range holds the keys with the same ``bits`` leading bits, 8 at least. The highest byte of a key follows from its range and is not sent; the other bytes are sent one place
    after the other, which lets the shuffle compress the slowly changing ones.
    """
    parts, starts = np.unique(keys >> np.uint64(64 - bits), return_index=True)
    rows = [(part, block, np.ascontiguousarray(keys[a:b].view(np.uint8).reshape(-1, 8)[:, :7].T).tobytes(), counts[a:b].tobytes())
            for part, a, b in zip(parts.tolist(), starts.tolist(), [*starts[1:].tolist(), len(keys)])]
    part, blocks, sent, n = zip(*rows) if rows else ((), (), (), ())
    return pa.table({"part": pa.array(part, pa.int32()), "block": pa.array(blocks, pa.int64()),
                     "keys": pa.array(sent, pa.binary()), "counts": pa.array(n, pa.binary())})


def unpack_keys(data: bytes, part: int, bits: int) -> np.ndarray:
    """The keys of a message."""
    places = np.frombuffer(data, np.uint8).reshape(7, -1)
    keys = np.full((places.shape[1], 8), part >> (bits - 8), np.uint8)
    keys[:, :7] = places.T
    return keys.reshape(-1).view("<u8")


def answer(sent: DataFrame, bits: int, count_type: str, reply: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Answer every block about its keys.

    ``reply(which, sums, first)`` gets, for each key sent to a range, its index among the distinct
    keys, and for each distinct key the summed count and the position of its first sender; it
    returns an array with one entry for each key sent.
    """
    def run(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        order = np.argsort(table.column("block").to_numpy(), kind="stable")
        keys = [unpack_keys(table.column("keys")[int(i)].as_py(), part, bits) for i in order]
        counts = np.concatenate([np.frombuffer(table.column("counts")[int(i)].as_py(), count_type) for i in order])
        _, first, which = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        answers = reply(which, np.bincount(which, counts, len(first)), first)
        cuts = np.cumsum([0] + [len(k) for k in keys])
        return pa.table({"block": table.column("block").take(pa.array(order)), "part": pa.array([part] * len(order), pa.int32()),
                         "answers": pa.array([answers[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())})

    return sent.groupBy("part").applyInArrow(run, ANSWER)


def in_key_order(table: pa.Table, dtype) -> np.ndarray:
    """The answers to one block, in the order of its sorted keys."""
    order = np.argsort(table.column("part").to_numpy(), kind="stable")
    return np.frombuffer(b"".join(table.column("answers")[int(i)].as_py() for i in order), dtype)
