"""Deliveries as file streams, processed micro-batch by micro-batch.

A job's ``foreachBatch`` step writes what the micro-batch changed under a name made from its id.
Deliveries arrive in the order of their number: a file stream follows the files' times, so landing
sets these in that order. Spark may replay a micro-batch after a failure; the replay overwrites the same files, so the
effect happens once. Restarting from the checkpoint resumes after the last committed micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The time given to the first delivery's file, in milliseconds; the next ones follow 10 apart.
FIRST_DELIVERY = 1_000_000_000_000

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PARTITIONS = "spark.sql.shuffle.partitions"

#: A commit stores what changed, not the whole state, and the rows in the state aren't counted, which would read each before its change.
LEAN_STATE = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

#: Deliveries may be many and small, and every micro-batch has its fixed costs: one takes deliveries up to this size together.
MICRO_BATCH_BYTES = 128 << 20

#: Every micro-batch opens and commits every state partition, so there are few: one per so many landed bytes.
PARTITION_BYTES = 64 << 20
FEWEST_PARTITIONS = 4


def land_deliveries(df: DataFrame, path: str, by: str, together: bool = False) -> str:
    """Write ``df`` as delivery files for a file stream, one folder per value of ``by``.

    With ``together`` a file holds many small deliveries, one after the other, and a large delivery has several files.
    """
    if together:
        df.repartitionByRange(by, F.xxhash64(*df.columns)).write.mode("overwrite").parquet(path)
    else:  # a delivery is one file, or a few where it is large
        df.hint("rebalance", by).write.mode("overwrite").partitionBy(by).parquet(path)
    jvm, conf = df.sparkSession._jvm, df.sparkSession._jsc.hadoopConfiguration()
    for place, row in enumerate(delivery_files(df.sparkSession, path, by).orderBy(by, "file").toLocalIterator()):
        file = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(row.file))
        file.getFileSystem(conf).setTimes(file, FIRST_DELIVERY + 10 * place, -1)
    return path


def delivery_files(spark: SparkSession, path: str, by: str) -> DataFrame:
    """The files of landed deliveries, with the value of ``by`` that each begins with."""
    return spark.read.parquet(path).groupBy(F.input_file_name().alias("file")).agg(F.min(by).alias(by))


def read_deliveries(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """The landed deliveries as a stream, ``files_per_trigger`` files per micro-batch, or as many as ``MICRO_BATCH_BYTES`` hold."""
    size = {"maxBytesPerTrigger": MICRO_BATCH_BYTES} if files_per_trigger is None else {"maxFilesPerTrigger": files_per_trigger}
    return spark.readStream.schema(schema).options(basePath=path, **size).parquet(path)


def state_partitions(spark: SparkSession, landing: str) -> int:
    """How many partitions a stream's state needs for the landed deliveries, at most as many as the session's shuffles have."""
    path = spark._jvm.org.apache.hadoop.fs.Path(landing)
    landed = path.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(path).getLength()
    return min(int(spark.conf.get(PARTITIONS)), max(FEWEST_PARTITIONS, -(-landed // PARTITION_BYTES)))


def run_until_done(stream: DataFrame, landing: str, checkpoint: str, step: Callable[[DataFrame, int], None],
                   output_mode: str = "append") -> None:
    """Process everything available now in ``landing`` with ``step`` per micro-batch, then stop.

    State is kept on the executors' disks, not in their memory, in as many partitions as the deliveries
    need; a restarted stream keeps the number it began with. The settings apply to this stream alone.
    """
    spark = stream.sparkSession
    settings = {**LEAN_STATE, STATE_STORE: ROCKSDB, PARTITIONS: str(state_partitions(spark, landing))}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        q = (stream.writeStream.outputMode(output_mode).foreachBatch(step).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
