"""Warehouse Parquet tables, registered in the session catalog with explicit schemas."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from bonusbook.functions.money import MONEY_TYPE, RATE_TYPE
from bonusbook.sources import filesystem
from bonusbook.sources.datasets import DATASETS, Dataset
from bonusbook.sources.inputs import Inputs

INCENTIVES_TABLE = "incentives"


def quarantine_table_name(dataset: Dataset) -> str:
    """Return the name of the table for a dataset's rows that violate a constraint."""
    return f"{dataset.name}_quarantine"


TABLES = {
    **{dataset.name: dataset.schema for dataset in DATASETS},
    **{
        quarantine_table_name(dataset): f"{dataset.schema}, outcome string"
        for dataset in DATASETS
    },
    INCENTIVES_TABLE: (
        f"incentive_id bigint, emp_id string, month string, sales {MONEY_TYPE}, target {MONEY_TYPE}, "
        f"bonus_pct {RATE_TYPE}, payout {MONEY_TYPE}"
    ),
}
# A dataset's main and quarantine tables are partitions of one directory, so one write loads both.
_TABLE_DIRS = {
    **{dataset.name: f"{dataset.name}/is_loaded=true" for dataset in DATASETS},
    **{
        quarantine_table_name(dataset): f"{dataset.name}/is_loaded=false"
        for dataset in DATASETS
    },
}


@dataclass(frozen=True)
class Warehouse:
    """A database of external tables under ``folder``, so data persists across sessions."""

    spark: SparkSession
    folder: str
    database: str

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, database: str | None = None
    ) -> Warehouse:
        """Create the database and tables if missing. The default name derives from ``folder``."""
        # Spark would resolve a relative location against its own warehouse directory.
        folder = filesystem.qualify_path(spark, folder)
        name = (
            database or f"bonusbook_{hashlib.sha256(folder.encode()).hexdigest()[:12]}"
        )
        warehouse = cls(spark, folder, name)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION {sql_literal(folder)}"
        )
        location = spark.catalog.getDatabase(f"`{name}`").locationUri
        if filesystem.qualify_path(spark, location) != folder:
            raise ValueError(
                f"The database {name} already lies at {location}, not at {folder}."
            )
        for table, schema in TABLES.items():
            path = f"{folder}/{_TABLE_DIRS.get(table, table)}"
            filesystem.make_folder(spark, path)
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {warehouse.name_of(table)} ({schema}) "
                f"USING parquet LOCATION {sql_literal(path)}"
            )
        return warehouse

    def name_of(self, table: str) -> str:
        """Return the database-qualified table name."""
        return f"`{self.database}`.{table}"

    def read(self, table: str) -> DataFrame:
        """Read a table's current contents."""
        return self.spark.table(self.name_of(table))

    def inputs(self) -> Inputs:
        """Return the loaded rows, which meet every constraint, as inputs for any job or view."""
        return Inputs(*(self.read(dataset.name) for dataset in DATASETS))

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite a table with ``df``, matching columns by name."""
        df.select(*self.read(table).columns).write.insertInto(
            self.name_of(table), overwrite=True
        )

    def load(self, dataset: Dataset, outcomes_df: DataFrame, is_loaded: Column) -> None:
        """Overwrite a dataset's main and quarantine tables in one pass over ``outcomes_df``."""
        columns = (dataset.row_id, *dataset.columns, "outcome")
        output_df = outcomes_df.select(*columns, is_loaded.alias("is_loaded"))
        writer = output_df.write.options(
            partitionOverwriteMode="static", compression="zstd"
        )
        writer.parquet(
            f"{self.folder}/{dataset.name}", mode="overwrite", partitionBy="is_loaded"
        )
        for table in (dataset.name, quarantine_table_name(dataset)):
            filesystem.make_folder(self.spark, f"{self.folder}/{_TABLE_DIRS[table]}")
            self.spark.catalog.refreshTable(self.name_of(table))

    def define_view(self, view: str, query: str) -> None:
        """Create or replace a view in the warehouse database."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name_of(view)} AS {query}")


def sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
