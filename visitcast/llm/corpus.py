"""Helpers for reading corpus tables from a data directory, and defaults shared by the built-in corpus pipelines."""

from pyspark.sql import DataFrame, SparkSession

from visitcast.llm.packing import PackingConfig
from visitcast.operators.batches import partition_count
from visitcast.session import apply_defaults
from visitcast.sources.tables import get_table_path

VOCABULARY_FILE = "word_bpe_49k.json"
DEFAULT_PACKING = PackingConfig(end_id=1, capacity=2048)

_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: documents, labels, pages or embeddings."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def prepare_for_text_processing(documents_df: DataFrame) -> DataFrame:
    """Prepare the documents for CPU-bound processing.

    Repartitions to one partition per core if there are fewer partitions than cores. Also sets a small Arrow batch size
    unless the session already configures one, since each task holds several copies of a batch in off-heap memory.
    """
    spark = documents_df.sparkSession
    apply_defaults(spark, _SMALL_BATCH_CONF)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        documents_df.repartition(num_cores)
        if partition_count(documents_df) < num_cores
        else documents_df
    )
