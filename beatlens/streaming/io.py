"""Stream sources, epoch-keyed sinks and running a stream to completion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

EPOCH = "epoch"


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table, one file or a folder of part files, as a stream.

    A micro-batch takes ``max_files_per_trigger`` files, by default a few for
    each core of the cluster. The schema is taken from the files once."""
    files = max_files_per_trigger or 4 * spark.sparkContext.defaultParallelism
    # A stream takes a plain path for a folder; a pattern, here of one possible name, may also be a file.
    name = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", files).parquet(name)


def epoch_writer(out_dir: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each micro-batch to ``out_dir/epoch=N``.

    A replayed batch has the same id and the same input, so it replaces the
    folder its own earlier attempt wrote (never anything else): output is
    written exactly once.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/{EPOCH}={epoch_id}")

    return write


def run_until_caught_up(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str, state_partitions: int | None = None
) -> None:
    """Process everything available now, then stop (restartable later from
    the same checkpoint).

    ``state_partitions`` sets the number of state-store partitions of a
    stream started on a new checkpoint (a restarted stream keeps the number
    stored in its checkpoint). Stateful streams get no adaptive coalescing,
    so this is sized to the cluster rather than left at a generic default.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    if state_partitions is not None:
        spark.conf.set(key, str(state_partitions))
    try:
        query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    finally:
        spark.conf.set(key, before)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest_epoch(spark: SparkSession, out_dir: str) -> DataFrame:
    """The output of the last written epoch (complete-mode results)."""
    all_epochs = spark.read.parquet(out_dir)
    last = all_epochs.agg(F.max(EPOCH)).scalar()
    return all_epochs.where(F.col(EPOCH) == last).drop(EPOCH)


def all_epochs(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every epoch's output appended (append and update-mode results)."""
    return spark.read.parquet(out_dir)
