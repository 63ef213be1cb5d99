"""Read and write Parquet tables."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from roadrisk import schemas


def get_input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table in a data directory."""
    return posixpath.join(str(data_dir), f"{table_name}.parquet")


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema. Timezone-naive timestamps are read as UTC."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[table_name]).parquet(
        get_input_path(data_dir, table_name)
    )


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by `write_stage`."""
    return spark.read.parquet(path)


def write_stage(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
