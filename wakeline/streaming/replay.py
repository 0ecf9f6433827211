"""Replay a stored table as a stream to backfill a new streaming job from an archive."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.files import Files
from wakeline.workspace import SMALL_SPLIT_BYTES, allocate_unique_path

DEFAULT_NUM_BATCHES = 3


def compute_batch_boundaries(
    df: DataFrame, order_by: Column, num_batches: int = DEFAULT_NUM_BATCHES
) -> list[float]:
    """Return values of the numeric ``order_by`` column that split ``df`` into ``num_batches`` roughly equal batches."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    return df.select(order_by.alias("order")).approxQuantile(
        "order", quantiles, 0.05 / num_batches
    )


def replay(
    df: DataFrame, order_by: Column, boundaries: Sequence[float], replay_dir: str
) -> Iterator[DataFrame]:
    """Replay ``df`` unchanged in batches of ascending ``order_by``, yielding the stream after adding each batch.

    File sources do not order rows within a table, so rows are staged in ``replay_dir`` with a new partition
    starting at each boundary. Each partition becomes one micro-batch. Replaying into the same directory
    resumes where the previous run stopped.
    """
    spark = df.sparkSession
    staging_dir = f"{replay_dir}/staged"
    input_dir = f"{replay_dir}/inbox"
    files = Files(spark, replay_dir)
    if not files.exists(staging_dir):
        temp_dir = allocate_unique_path(replay_dir, "_staging")
        batch_number = sum(
            ((order_by >= boundary).cast("int") for boundary in boundaries), F.lit(0)
        )
        # A task reads whole row groups, so they must be no larger than the stream's splits.
        writer = df.withColumn("delivery", batch_number).write.option(
            "parquet.block.size", SMALL_SPLIT_BYTES
        )
        writer.parquet(temp_dir, partitionBy="delivery")
        if not files.names(temp_dir):
            df.write.parquet(f"{temp_dir}/delivery=0")
        files.rename(temp_dir, staging_dir)
    files.make_folder(input_dir)
    stream = (
        spark.readStream.schema(df.schema)
        .option("recursiveFileLookup", True)
        .parquet(input_dir)
    )
    if files.names(input_dir):
        yield stream
    for partition_dir in sorted(
        files.names(staging_dir), key=lambda name: int(name.partition("=")[2])
    ):
        files.rename(f"{staging_dir}/{partition_dir}", f"{input_dir}/{partition_dir}")
        yield stream
