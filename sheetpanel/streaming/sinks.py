"""Helpers for writing streams to the warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from sheetpanel.operators.groups import estimate_num_partitions
from sheetpanel.session import ROCKSDB_STATE_CONF
from sheetpanel.sources.warehouse import Warehouse

# Messages expand to about 50 times their on-disk size in the partial aggregation before the shuffle.
MESSAGE_SPLIT_BYTES = 4 << 20


def build_state_store_conf(spark: SparkSession, num_messages: int) -> dict[str, str]:
    """Build the Spark config for aggregating `num_messages` messages in small tasks with on-disk state.

    State store settings already on the session take precedence. A stream's first run fixes its state
    store provider and partition count for all later runs.
    """
    state_store_conf = {
        name: spark.conf.get(name, value) for name, value in ROCKSDB_STATE_CONF.items()
    }
    num_partitions = max(
        estimate_num_partitions(spark, num_messages),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return state_store_conf | {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.files.maxPartitionBytes": str(MESSAGE_SPLIT_BYTES),
    }


def create_batch_writer(
    stream: DataFrame,
    write_batch: Callable[[DataFrame], object],
    warehouse: Warehouse,
    table: str,
) -> DataStreamWriter:
    """Create a writer that passes each batch's new or updated rows to `write_batch` and checkpoints under `table`."""
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/{table}/progress")
        .foreachBatch(lambda batch, _: write_batch(batch))
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data and block until the query terminates."""
    writer.trigger(availableNow=True).start().awaitTermination()
