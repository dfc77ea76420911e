"""Readers for a folder of tables named ``<table>.parquet``, ``.csv``, ``.jsonl`` or ``.xml``.

Each table may be a single file or a folder of files. Sources are cast to their declared types regardless of
format. Declared columns missing from the files are omitted, as are the features that depend on them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructField, StructType

from riskloom.functions import parsing
from riskloom.functions.sql import quote
from riskloom.session import (
    map_in_parallel,
    configure_for_wide_tables,
    collect_summary_records,
)
from riskloom.sources.catalog import (
    EXPORT_NAMES,
    FEATURE_LISTS,
    TRAINING_SOURCES,
    Table,
)
from riskloom.storage import files

XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "excludeAttribute": "true"}
XML_ROW_TAG = "customer"
QUOTED_CSV_FIELD = r'"((?:[^"]++|"")*+)"?'

_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "escape": '"',
    "multiLine": True,
}


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a Parquet table with its full declared schema."""
    configure_for_wide_tables(spark)
    return spark.read.schema(table.schema).parquet(f"{data_dir}/{table.name}.parquet")


def read_source(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a source with its declared column names, without cleaning."""
    configure_for_wide_tables(spark)
    path = find_source_path(spark, data_dir, table)
    if path is None:
        raise FileNotFoundError(
            f"{data_dir} holds no {table.name} as {', '.join(_READERS)}"
        )
    return _conform_to_schema(
        _READERS[path.rpartition(".")[2]](spark, path, table), table
    )


def read_sources(
    spark: SparkSession, data_dir: str, tables: Sequence[Table] = TRAINING_SOURCES
) -> dict[str, DataFrame]:
    """Read several sources with their declared column names, keyed by table name."""
    source_dfs = map_in_parallel(
        spark, lambda table: read_source(spark, data_dir, table), tables
    )
    return {table.name: source_df for table, source_df in zip(tables, source_dfs)}


def read_keyed_source(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a source and rename its customer key to ``customer_id``."""
    return with_customer_id(read_source(spark, data_dir, table), table)


def read_keyed_sources(
    spark: SparkSession, data_dir: str, tables: Sequence[Table] = TRAINING_SOURCES
) -> dict[str, DataFrame]:
    """Read several sources, keyed by table name, and rename each customer key to ``customer_id``."""
    source_dfs = read_sources(spark, data_dir, tables)
    return {
        table.name: with_customer_id(source_dfs[table.name], table) for table in tables
    }


def with_customer_id(source_df: DataFrame, table: Table) -> DataFrame:
    """Rename the table's customer key column to ``customer_id``."""
    return source_df.withColumnRenamed(
        table.key_among(source_df.columns), "customer_id"
    )


def find_source_path(spark: SparkSession, data_dir: str, table: Table) -> str | None:
    """Return the path of a source in ``data_dir``, or ``None`` if it is not found."""
    paths = (f"{data_dir}/{table.name}.{extension}" for extension in _READERS)
    return next((path for path in paths if files.exists(spark, path)), None)


def get_source_fingerprints(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Return a fingerprint of each training source's files, keyed by path, for detecting stale outputs."""
    paths = (find_source_path(spark, data_dir, table) for table in TRAINING_SOURCES)
    return {path: files.get_fingerprint(spark, path) for path in paths if path}


def read_feature_lists(spark: SparkSession, data_dir: str) -> dict[str, list[str]]:
    """Read the manually maintained feature lists, trimming names, dropping blanks and deduplicating in line order."""
    if not files.exists(spark, f"{data_dir}/{FEATURE_LISTS.name}.parquet"):
        raise FileNotFoundError(f"{data_dir} holds no {FEATURE_LISTS.name}")
    feature_lists: dict[str, list[str]] = {}
    records = collect_summary_records(read_table(spark, data_dir, FEATURE_LISTS))
    for record in sorted(records, key=lambda record: record["line_no"]):
        names = feature_lists.setdefault(record["feature_set"], [])
        name = record["feature_name"].strip(parsing.WHITESPACE_CHARS)
        if name and name not in names:
            names.append(name)
    return feature_lists


def rejected_records(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the records of each CSV training source that were rejected for having more fields than the header."""
    paths = {
        table.name: find_source_path(spark, data_dir, table) or ""
        for table in TRAINING_SOURCES
    }
    csv_dfs = {
        name: _scan_csv(spark, path)
        for name, path in paths.items()
        if path.endswith(".csv")
    }
    columns = (
        "_metadata.file_path AS file_id",
        "_rejected AS rejected_text",
        "to_json(struct(*)) AS fields",
    )
    return {
        name: df.where("_rejected IS NOT NULL").selectExpr(*columns)
        for name, df in csv_dfs.items()
    }


def csv_fields_expr(record: str) -> str:
    """Build a SQL expression that splits a CSV record into fields, preserving their quotes."""
    return f"regexp_extract_all(concat(',', {record}), r',((?:{QUOTED_CSV_FIELD})?+[^,]*+)', 1)"


def cast_text_expr(value: str, data_type: str) -> str:
    """Build a SQL expression that casts a string field to ``data_type``."""
    if data_type == "bigint":
        return parsing.whole_number(value)
    if data_type == "double":
        return parsing.number(value)
    return f"try_cast({value} AS {data_type})"


def _conform_to_schema(raw_df: DataFrame, table: Table) -> DataFrame:
    raw_types = dict(raw_df.dtypes)
    columns = []
    for name, data_type in table.columns.items():
        raw_name = name if name in raw_types else EXPORT_NAMES.get(name)
        if raw_name in raw_types:
            value_expr = quote(raw_name)
            if raw_types[raw_name] != data_type:
                value_expr = cast_text_expr(f"CAST({value_expr} AS STRING)", data_type)
            columns.append(f"{value_expr} AS {name}")
    return raw_df.selectExpr(*columns)


def _build_string_schema(table: Table) -> StructType:
    export_names = [
        EXPORT_NAMES[name] for name in table.columns if name in EXPORT_NAMES
    ]
    return StructType(
        [StructField(name, StringType()) for name in [*table.columns, *export_names]]
    )


def _read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    raw_df = spark.read.parquet(path)
    matches_schema = set(table.columns.items()) <= set(raw_df.dtypes)
    return spark.read.schema(table.schema).parquet(path) if matches_schema else raw_df


def _scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV fields as strings, capturing records with extra fields in ``_rejected``. Supports multiline fields."""
    header = spark.read.options(**_CSV_OPTIONS).csv(path).columns
    # Each file's header is validated against these names, so an unnamed column can't keep Spark's placeholder name.
    names = ["" if name == "_c0" else name for name in [*header, "_rejected"]]
    reader = spark.read.options(**_CSV_OPTIONS, columnNameOfCorruptRecord="_rejected")
    df = reader.csv(
        path, StructType([StructField(name, StringType()) for name in names])
    )
    return df.withColumn(
        "_rejected",
        expr(
            f"IF(size({csv_fields_expr('_rejected')}) > {len(header)}, _rejected, NULL)"
        ),
    )


def _read_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    return _scan_csv(spark, path).where("_rejected IS NULL")


def _read_json_lines(spark: SparkSession, path: str, table: Table) -> DataFrame:
    return spark.read.json(path, _build_string_schema(table), mode="FAILFAST")


def _read_xml(spark: SparkSession, path: str, table: Table) -> DataFrame:
    reader = spark.read.options(rowTag=XML_ROW_TAG, mode="FAILFAST", **XML_OPTIONS)
    return reader.load(path, "xml", _build_string_schema(table)).replace("", None)


_READERS = {
    "parquet": _read_parquet,
    "csv": _read_csv,
    "jsonl": _read_json_lines,
    "xml": _read_xml,
}
