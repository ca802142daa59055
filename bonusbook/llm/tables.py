"""Read corpus tables from a data directory using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from bonusbook.plans.sizing import estimated_bytes
from bonusbook.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# A Parquet file up to this size often has a single row group, which only one task can read.
_ROW_GROUP_BYTES = 2**27


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents, repartitioning a single small file to parallelize costly text processing."""
    docs = read_table(spark, data_dir, "documents")
    if len(docs.inputFiles()) == 1 and estimated_bytes(docs) <= _ROW_GROUP_BYTES:
        return docs.repartition(spark.sparkContext.defaultParallelism)
    return docs
