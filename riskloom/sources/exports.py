"""Reader for a full export of the five text sources, stored in ``export_files`` or as a folder of files."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.frames import union_all
from riskloom.sources.catalog import EXPORT_FILES, Table
from riskloom.sources.readers import read_table
from riskloom.sources.uploads import FILE_FORMATS, UPLOADED_TABLES, partition_by_dataset
from riskloom.storage import files


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported files into the same columns as uploads. For files in a folder, ``file_id`` is the path."""
    if files.exists(spark, f"{data_dir}/{EXPORT_FILES.name}.parquet"):
        export_df = partition_by_dataset(read_table(spark, data_dir, EXPORT_FILES))
    else:
        export_df = union_all(
            _read_whole_files(spark, data_dir, table) for table in UPLOADED_TABLES
        )
    return export_df.selectExpr("*", "timestamp(NULL) AS sent_at")


def _read_whole_files(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    text_df = spark.read.text(
        f"{data_dir}/{table.name}.{FILE_FORMATS[table.name]}", wholetext=True
    )
    return text_df.selectExpr(
        "_metadata.file_path AS file_id",
        f"'{table.name}' AS dataset",
        "value AS file_text",
    )
