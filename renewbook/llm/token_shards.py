"""Token ids in training order, in binary shards of fixed-size records.

The texts' token ids form one long stream, cut into sequences of equal length.
A keyed permutation gives each sequence a slot in training order, without any
sort over the whole corpus: a Feistel network permutes the next larger power of
four, and a number that falls outside walks on until it falls inside.  A shard holds a
range of slots, one record after another, so a reader goes through it in
sequence and resumes at any record.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from renewbook.llm.arrays import mix64
from renewbook.session import staged

FEISTEL_ROUNDS = 4


def training_slots(numbers: np.ndarray, n: int, key: int) -> np.ndarray:
    """A permutation of 0 to n - 1, the same for the same key."""
    half = np.uint64(max(1, (max(2, n) - 1).bit_length() + 1 >> 1))
    mask = np.uint64((1 << int(half)) - 1)
    slots = numbers.astype(np.uint64).copy()
    walking = np.arange(len(slots))
    while len(walking):
        left, right = slots[walking] >> half, slots[walking] & mask
        for turn in range(FEISTEL_ROUNDS):
            left, right = right, left ^ (mix64(right + np.uint64((key * FEISTEL_ROUNDS + turn) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) & mask)
        slots[walking] = left << half | right
        walking = walking[slots[walking] >= n]
    return slots.astype(np.int64)


def byte_tokens(text: Column) -> Column:
    """Ids of a byte-level model, one byte each: the text in UTF-8 and a 0 at its end."""
    return F.concat(F.encode(F.coalesce(text, F.lit("")), "UTF-8"), F.lit(b"\0"))


def full_address(spark: SparkSession, folder: str) -> str:
    """The folder with its file system, as Spark resolves it, so that executors do not take it for a local one."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    full = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return full.replace("file:/", "file:///", 1) if full.startswith("file:/") and not full.startswith("file://") else full


def running_starts(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Where each row of a partition begins in the stream: after all rows before it."""
    passed, total = 0, 0
    for sizes, before, totals in batches:
        ends = passed + np.cumsum(np.asarray(sizes, np.int64))
        if len(ends):
            passed, total = int(ends[-1]), totals[0].as_py()
        yield pa.array(np.asarray(before, np.int64) + ends - np.asarray(sizes, np.int64))
    if passed != total:
        raise RuntimeError("the partitions changed between two reads of the documents; write them to storage first")


def write_token_shards(
    documents: DataFrame, tokens: Column, folder: str, key: str = "doc_id", record_bytes: int = 2048, shard_records: int = 8192, seed: int = 17
) -> DataFrame:
    """Write the shards and return where each document's tokens went.

    ``tokens`` is binary, with ids of one fixed width that divides ``record_bytes``.  ``folder`` is
    shared storage that the executors write to.  Files are named by the shard's
    number; a record's place in its file is its slot modulo ``shard_records``, times
    ``record_bytes``.  The last sequence of the stream is filled up with zeros.

    The result has a row for each piece of a document that lies in one sequence:
    ``key``, ``piece`` (from 0), ``slot``, ``shard``, ``position`` (byte in the shard's file),
    ``n_bytes``, and the ``file``'s ``sha256``.  Documents follow each other as they are
    stored; the permutation mixes their sequences.  Repeated rows are each written.  An empty table writes nothing.

    Only the cut pieces are moved, once.  So ``documents`` must come from files or a checkpoint, whose
    partitions give the same rows in the same order at every read; a change between two reads is an error.

    A shard is written under a name of its own and then renamed, so a task that
    runs again replaces it with the same bytes and no reader sees half a file.
    """
    folder = full_address(documents.sparkSession, folder)
    rows = documents.select(F.col(key).alias("key"), tokens.alias("tokens"), F.spark_partition_id().alias("part"))
    rows = rows.withColumn("size", F.length("tokens").cast("long"))
    # Where every partition begins in the stream.  One row a partition, from a pass that reads sizes only.
    before = F.coalesce(F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = staged(rows.groupBy("part").agg(F.sum("size").alias("total")).select("part", "total", before.alias("before")), "stream_parts")
    total = parts.agg(F.sum("total")).first()[0] or 0
    records = -(-total // record_bytes)
    start = F.arrow_udf(running_starts, "long").asNondeterministic()
    placed = rows.join(F.broadcast(parts), "part").withColumn("start", start("size", "before", "total"))
    first, last = F.floor(F.col("start") / record_bytes), F.floor((F.col("start") + F.col("size") - 1) / record_bytes)
    pieces = placed.where("size > 0").select("key", "tokens", "start", "size", F.posexplode(F.sequence(first, last)).alias("piece", "sequence"))
    begin = F.greatest(F.col("sequence") * record_bytes, F.col("start"))
    end = F.least((F.col("sequence") + 1) * record_bytes, F.col("start") + F.col("size"))
    n_bytes = (end - begin).cast("int")

    def slot(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(training_slots(np.asarray(batch), records, seed))

    cut = pieces.select(
        "key", "piece", F.arrow_udf(slot, "long")("sequence").alias("slot"), (begin % record_bytes).alias("at"),
        F.concat(
            F.substring("tokens", (begin - F.col("start") + 1).cast("int"), n_bytes),
            F.when(end == total, F.lit(bytes(-total % record_bytes))).otherwise(F.lit(b"")),  # fills the stream's last record
        ).alias("bytes"),
        n_bytes.cast("long").alias("n_bytes"),
    ).withColumn("shard", F.floor(F.col("slot") / shard_records))
    shards = max(1, -(-records // shard_records))
    dealt = cut.repartition(shards, "shard").sortWithinPartitions("shard", "slot", "at")
    key_type = documents.schema[key].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        shard, out, digest, filled, held, temporary = None, None, hashlib.sha256(), 0, [], ""

        def put(data: bytes) -> None:
            out.write(data)
            digest.update(data)

        def finish() -> Iterator[pa.RecordBatch]:
            out.close()
            store.move(temporary, f"{root}/shard-{shard:08d}.bin")
            table = pa.Table.from_batches(held)
            for name, value in (("file", f"{folder}/shard-{shard:08d}.bin"), ("sha256", digest.hexdigest())):
                table = table.append_column(name, pa.array([value] * len(table), pa.string()))
            yield from table.to_batches()

        store.create_dir(root, recursive=True)
        for batch in batches:
            numbers = np.asarray(batch.column("shard"))
            edges = np.flatnonzero(np.r_[True, numbers[1:] != numbers[:-1]]) if len(numbers) else []
            for a, b in zip(edges, [*edges[1:], len(numbers)], strict=True):
                if numbers[a] != shard:
                    if out:
                        yield from finish()
                    shard, digest, filled, held = int(numbers[a]), hashlib.sha256(), 0, []
                    temporary = f"{root}/.{uuid.uuid4().hex}"
                    out = store.open_output_stream(temporary)
                some = batch.slice(int(a), int(b - a))
                data = some.column("bytes").to_pylist()
                put(b"".join(data))
                sizes = np.array([len(d) for d in data])
                position = filled + np.cumsum(sizes) - sizes
                filled += int(sizes.sum())
                held.append(pa.RecordBatch.from_arrays(
                    [some.column("key"), some.column("piece"), some.column("slot"), some.column("shard"), pa.array(position, pa.int64()), some.column("n_bytes")],
                    ["key", "piece", "slot", "shard", "position", "n_bytes"],
                ))
        if out:
            yield from finish()

    columns = f"key {key_type}, piece int, slot long, shard long, position long, n_bytes long, file string, sha256 string"
    return staged(dealt.mapInArrow(write, columns).withColumnRenamed("key", key), "shard_index")
