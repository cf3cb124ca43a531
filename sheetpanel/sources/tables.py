"""Input table readers. Each table is a file or directory named `<name>.parquet` in the data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from sheetpanel.sources.schemas import SCHEMAS

# Input splits are only a few megabytes each as long as there are fewer splits than cores.
MAX_SPREAD = 16


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Wide tables use schema inference, as their columns vary."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_stream(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 64 << 30
) -> DataFrame:
    """Read an input table as a file stream, processing any backlog in micro-batches of `batch_bytes`."""
    # The file source rejects a path to a single file, but accepts a glob pattern that matches one.
    pattern = table_path(data_dir, "{" + name + "}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(pattern)
    )


def repartition_if_small(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a scan by `keys` only if it has too few partitions to keep the cores busy.

    Compressed cells and workbooks take far more work per byte than Spark assumes when it sizes
    splits. Key skew is negligible in a small input, and downstream steps that group by `keys`
    reuse this shuffle. A large input keeps its splits, so those steps aggregate before they shuffle.
    """
    num_partitions = min(df.sparkSession.sparkContext.defaultParallelism, MAX_SPREAD)
    return (
        df.repartition(num_partitions, *keys)
        if 0 < 2 * df.rdd.getNumPartitions() <= num_partitions
        else df
    )


def fingerprint_tables(spark: SparkSession, data_dir: str, names: Sequence[str]) -> str:
    """Hash the tables' file paths, sizes and modification times for change detection."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load([table_path(data_dir, name) for name in names])
    return str(
        files.select(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
    )
