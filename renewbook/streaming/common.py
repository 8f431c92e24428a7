"""Stream sources and exactly-once state snapshots for streaming aggregations.

A streaming aggregation keeps its state in Spark's checkpointed state
store.  Each micro-batch writes the new full value of every key it changed
(never a delta) into ``<output>/batch_id=<n>/attempt=<uuid>``.  A batch
replayed after a restart writes the same values again, so reading the
newest value per key gives the same answer however often a batch ran.

After every :data:`MERGE_AFTER` batches the newest values are written once as
``<output>/_merged/<last batch>_<uuid>``.  Readers start from the latest such
table, so what a run reads grows with the keys and not with the stream's age.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from renewbook.session import standing_folder

MERGE_AFTER = 10


def _fs_path(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _fs_path(spark, path)
    return bool(fs.exists(jpath))


def stream_folder(spark: SparkSession, purpose: str, location: str) -> str:
    """Where a stream over ``location`` keeps its checkpoint and output, so a later run goes on from there.

    A location that is one file is a finished input: replaced by another file,
    it starts a stream of its own.
    """
    jpath, fs = _fs_path(spark, location)
    status = fs.getFileStatus(jpath)
    version = f"@{status.getModificationTime()}-{status.getLen()}" if status.isFile() else ""
    return standing_folder(spark, purpose, location + version)


def read_stream(spark: SparkSession, location: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a folder, or one Parquet file, with a declared schema."""
    jpath, fs = _fs_path(spark, location)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        folder, name = location.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(location)


def snapshot_writer(output: str):
    """foreachBatch function writing a batch's updated key values under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{output}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")

    return write


def run_update_aggregation(aggregated: DataFrame, checkpoint: str, output: str, write=None) -> None:
    """Run a streaming aggregation to the end of its input, snapshotting updates (or passing them to ``write``)."""
    query = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write or snapshot_writer(output))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _latest_merge(spark: SparkSession, output: str) -> tuple[int, str | None]:
    """The last batch that a completely written merged table covers, and the table's folder; (-1, None) without one."""
    folder, fs = _fs_path(spark, f"{output}/_merged")
    if not fs.exists(folder):
        return -1, None
    names = [s.getPath().getName() for s in fs.listStatus(folder)]
    whole = [(int(n.split("_")[0]), f"{output}/_merged/{n}") for n in names if path_exists(spark, f"{output}/_merged/{n}/_SUCCESS")]
    return max(whole, default=(-1, None))


def latest_values(spark: SparkSession, output: str, keys: list[str], values: list[str], schema: T.StructType) -> DataFrame:
    """The newest snapshot value of every key (a partially aggregated max_by)."""
    if not path_exists(spark, output):
        return spark.createDataFrame([], schema)
    covered, merged = _latest_merge(spark, output)
    folder, fs = _fs_path(spark, output)
    names = [s.getPath().getName() for s in fs.listStatus(folder)]
    newer = sorted(b for b in (int(n.split("=")[1]) for n in names if n.startswith("batch_id=")) if b > covered)
    if not newer and not merged:
        return spark.createDataFrame([], schema)
    columns = [*keys, *values, "batch_id"]
    snaps = spark.read.parquet(merged).select(columns) if merged else None
    if newer:
        added = spark.read.option("basePath", output).parquet(*[f"{output}/batch_id={b}" for b in newer]).select(columns)
        snaps = snaps.unionByName(added) if snaps else added
    latest = snaps.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"), F.max("batch_id").alias("batch_id"))
    latest = latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values], "batch_id")
    if len(newer) >= MERGE_AFTER:
        path = f"{output}/_merged/{newer[-1]}_{uuid.uuid4().hex}"
        latest.write.parquet(path)
        latest = spark.read.parquet(path)
    return latest.drop("batch_id")
