"""Parsers for files uploaded by branches, stored as one file per row in ``intake_files``.

Each parser returns one row per valid record or rejection, so no input is silently dropped. ``rejected_text``
is null for valid records and otherwise contains the line or file that failed to parse.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from riskloom.functions import parsing
from riskloom.operators.frames import aggregate, repartition_small_scan, union_all
from riskloom.sources import catalog
from riskloom.sources.catalog import Table
from riskloom.sources.readers import (
    QUOTED_CSV_FIELD,
    XML_OPTIONS,
    XML_ROW_TAG,
    csv_fields_expr,
    cast_text_expr,
)
from riskloom.storage.scratch import materialize

LINEAGE_COLUMNS = ("file_id", "sent_at", "line_no")

FILE_FORMATS = {
    catalog.APPLICATIONS.name: "csv",
    catalog.DEMOGRAPHICS.name: "csv",
    catalog.FINANCIAL_RATIOS.name: "jsonl",
    catalog.GEOGRAPHIC_DATA.name: "xml",
    catalog.LOAN_DETAILS.name: "csv",
}
UPLOADED_TABLES = tuple(
    table for table in catalog.TRAINING_SOURCES if table.name in FILE_FORMATS
)

_FILE_COLUMNS = ("file_id", "sent_at")
_EXCLUDED_COLUMNS = ("row_no", "previous_zip_code")
_LINE_END = r"\r?\n|\r\z"
_BYTE_ORDER_MARK = "CAST(X'efbbbf' AS STRING)"

_CSV_FIELD = rf"(?:{QUOTED_CSV_FIELD})?+(?:[^,\r\n]++|\r(?!\n|\z))*+"
_CSV_RECORD = rf"({_CSV_FIELD}(?:,{_CSV_FIELD})*+)(?:{_LINE_END}|\z)"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_JSON_FRACTION = r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?+(?:[eE][+-]?\d++)?+"

_XML_PROLOG = r"(?s)\A(?:\s++|<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^>\[]*+(?:\[.*?]\s*)?>)*+"


def partition_by_dataset(uploads_df: DataFrame) -> DataFrame:
    """Materialize uploads of known datasets, partitioned by dataset so that each parser scans only its partition."""
    supported_df = uploads_df.where(
        f"dataset IN ({', '.join(map(repr, FILE_FORMATS))})"
    )
    return materialize(supported_df, partition_by=["dataset"])


def parse_uploads(
    uploads_df: DataFrame, table: Table, *, line_breaks: bool = False
) -> DataFrame:
    """Parse all files of one dataset into typed records and rejections, with the key renamed to ``customer_id``.

    With ``line_breaks``, quoted CSV fields may span lines, and ``line_no`` counts a multiline record as one line.
    """
    files = repartition_small_scan(uploads_df).where(f"dataset = '{table.name}'")
    text_df = files.selectExpr(
        *_FILE_COLUMNS,
        f"IF(startswith(file_text, {_BYTE_ORDER_MARK}), substr(file_text, 2), file_text) AS file_text",
    )
    value_exprs = (
        f"{_cast_field_expr(name, table.columns[name])} AS {name}"
        for name in _get_value_columns(table)
    )
    key_expr = f"{parsing.whole_number('customer_id')} AS customer_id"
    parsers = {
        "csv": partial(_parse_csv, line_breaks=line_breaks),
        "jsonl": _parse_json_lines,
        "xml": _parse_xml,
    }
    return parsers[FILE_FORMATS[table.name]](text_df, table).selectExpr(
        *LINEAGE_COLUMNS, key_expr, *value_exprs, "rejected_text"
    )


def get_loaded_records(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed records."""
    return parsed_df.where("rejected_text IS NULL").drop("rejected_text")


def get_rejections(parsed_df: DataFrame, table: Table) -> DataFrame:
    """Return the rejected lines and files with their dataset and lineage columns."""
    rejected_df = parsed_df.where("rejected_text IS NOT NULL")
    return rejected_df.selectExpr(
        f"'{table.name}' AS dataset", *LINEAGE_COLUMNS, "rejected_text"
    )


def compute_load_counts(
    uploads_df: DataFrame,
    record_dfs: dict[str, DataFrame],
    rejected_df: DataFrame,
    group_by: Sequence[str],
    **extra_aggs: str,
) -> DataFrame:
    """Count files, records, null keys and rejections by ``dataset`` and optionally the UTC ``sent_date``."""
    datasets = ", ".join(map(repr, record_dfs))
    event_dfs = [
        uploads_df.where(f"dataset IN ({datasets})").selectExpr(
            "*", "'file' AS kind", "NULL AS customer_id"
        ),
        rejected_df.selectExpr("*", "'rejection' AS kind", "NULL AS customer_id"),
        *(
            df.selectExpr("*", "'record' AS kind", f"'{name}' AS dataset")
            for name, df in record_dfs.items()
        ),
    ]
    sent_date_expr = (
        "date_from_unix_date(int(floor(unix_seconds(sent_at) / 86400))) AS sent_date"
    )
    return aggregate(
        union_all(
            df.selectExpr("dataset", sent_date_expr, "kind", "customer_id")
            for df in event_dfs
        ),
        group_by,
        file_count="count_if(kind = 'file')",
        record_count="count_if(kind = 'record')",
        null_key_count="count_if(kind = 'record' AND customer_id IS NULL)",
        **extra_aggs,
        rejected_count="count_if(kind = 'rejection')",
    )


def _get_value_columns(table: Table) -> list[str]:
    return [
        name
        for name in table.columns
        if name not in (table.keys[0], *_EXCLUDED_COLUMNS)
    ]


def _cast_field_expr(name: str, data_type: str) -> str:
    if name in catalog.MONEY_COLUMNS:
        return parsing.money(name)
    return cast_text_expr(
        name, "double" if name in catalog.REGIONAL_METRICS else data_type
    )


def _build_string_ddl(table: Table) -> str:
    return ", ".join(
        f"{name} STRING" for name in (table.keys[0], *_get_value_columns(table))
    )


def _record_field_exprs(table: Table) -> list[str]:
    return [
        f"record.{table.keys[0]} AS customer_id",
        *(f"record.{name}" for name in _get_value_columns(table)),
    ]


def _explode_lines(
    files: DataFrame, extra_columns: Sequence[str] = (), *, csv_records: bool = False
) -> DataFrame:
    split_expr = (
        f"regexp_extract_all(file_text, r'{_CSV_RECORD}')"
        if csv_records
        else f"split(file_text, r'{_LINE_END}')"
    )
    lines_df = files.selectExpr(
        *_FILE_COLUMNS, *extra_columns, f"posexplode({split_expr}) AS (index, line)"
    )
    return lines_df.where(f"NOT {parsing.is_blank('line')}").selectExpr(
        "*", "index + 1 AS line_no"
    )


def _unquote_expr(field: str) -> str:
    unquoted = (
        f"""replace(regexp_replace({field}, r'^{QUOTED_CSV_FIELD}', '$1'), '""', '"')"""
    )
    return f"""CASE WHEN {field} IN ('', '""') THEN NULL WHEN {field} LIKE '"%' THEN {unquoted} ELSE {field} END"""


def _parse_csv(files: DataFrame, table: Table, line_breaks: bool) -> DataFrame:
    """Parse CSV using each file's header to find column positions, as ``from_csv`` needs one schema for all rows."""
    columns = ["customer_id", *_get_value_columns(table)]
    blank_lines_pattern = r"\A(?:[\h\r]*+\n)*+"
    header_expr = rf"regexp_extract(file_text, r'{blank_lines_pattern}([^\r\n]*+)', 1)"
    with_header_df = files.selectExpr(
        "*",
        rf"regexp_count(regexp_extract(file_text, r'{blank_lines_pattern}', 0), r'\n') + 1 AS header_line",
        f"transform({csv_fields_expr(header_expr)}, field -> {_unquote_expr('field')}) AS header",
    )
    key_positions = ", ".join(
        f"nullif(array_position(header, '{key}'), 0)" for key in table.keys
    )
    value_positions = [
        f"array_position(header, '{catalog.EXPORT_NAMES.get(name, name)}')"
        for name in columns[1:]
    ]
    with_positions_df = with_header_df.selectExpr(
        "*",
        "size(header) AS width",
        f"array(coalesce({key_positions}, 0), {', '.join(value_positions)}) AS places",
    )
    lines_df = _explode_lines(
        with_positions_df, ["header_line", "width", "places"], csv_records=line_breaks
    ).where("line_no > header_line")
    fields_df = lines_df.selectExpr(
        "*", f"{csv_fields_expr('line')} AS fields"
    ).selectExpr(
        *LINEAGE_COLUMNS,
        *(
            f"get(fields, int(places[{index}]) - 1) AS {name}"
            for index, name in enumerate(columns)
        ),
        "IF(size(fields) > width, line, NULL) AS rejected_text",
    )
    return fields_df.selectExpr(
        *LINEAGE_COLUMNS,
        *(f"{_unquote_expr(name)} AS {name}" for name in columns),
        "rejected_text",
    )


def _parse_json_lines(files: DataFrame, table: Table) -> DataFrame:
    """Parse JSON Lines, reading fields as strings so that a type mismatch in one doesn't affect the others.

    ``from_json`` ignores content after the first value, so each line is wrapped in an array and followed by a
    sentinel it can't forge: its own hash. Keys in decimal or exponent notation are quoted first to avoid
    floating-point rounding.
    """
    line_with_quoted_key = rf"""regexp_replace(line, r'("{table.keys[0]}"\s*:\s*)({_JSON_FRACTION})', '$1"$2"')"""
    envelope = (
        f"""concat('[', {line_with_quoted_key}, ',{{"_marker":"', md5(line), '"}}]')"""
    )
    schema = f"ARRAY<STRUCT<{_build_string_ddl(table)}, _marker STRING>>"
    parsed_df = _explode_lines(files).selectExpr(
        "*", f"from_json({envelope}, '{schema}', {_STRICT_JSON_OPTIONS}) AS parsed"
    )
    record_expr = (
        "IF(get(parsed, 1)._marker = md5(line), get(parsed, 0), NULL) AS record"
    )
    rejected_expr = "IF(record IS NULL, line, NULL) AS rejected_text"
    return parsed_df.selectExpr("*", record_expr).selectExpr(
        *LINEAGE_COLUMNS, *_record_field_exprs(table), rejected_expr
    )


def _parse_xml(files: DataFrame, table: Table) -> DataFrame:
    """Parse XML, rejecting malformed documents entirely. ``line_no`` is the record's position in its file."""
    records = f"{XML_ROW_TAG} ARRAY<STRUCT<{_build_string_ddl(table)}>>"
    masked_xml = _mask_case_mismatched_tags(
        "file_text", [XML_ROW_TAG, table.keys[0], *_get_value_columns(table)]
    )
    # ``from_xml`` stops at the end of the root element. Wrap the document in an outer one to detect trailing content.
    body = f"regexp_replace(file_text, r'{_XML_PROLOG}', '')"
    wrapper_tag = "'_', md5(file_text), '>'"
    wrapped_expr = _from_xml_expr(
        f"concat('<', {wrapper_tag}, {body}, '</', {wrapper_tag})",
        "_VALUE ARRAY<STRING>, xs_any ARRAY<STRING>",
    )
    parsed_df = files.selectExpr(
        "*",
        f"{_from_xml_expr(masked_xml, records)} AS parsed",
        f"{wrapped_expr} AS around",
    )
    has_single_root = "array_size(around.xs_any) <=> 1 AND concat_ws('', around._VALUE) NOT RLIKE r'\\S'"
    is_malformed = f"coalesce(parsed._malformed, around._malformed) IS NOT NULL OR NOT ({has_single_root})"
    validated_df = parsed_df.selectExpr(
        "*", f"IF({is_malformed}, file_text, NULL) AS rejected_text"
    )
    records = validated_df.selectExpr(
        *_FILE_COLUMNS,
        "rejected_text",
        f"posexplode(IF(rejected_text IS NULL, parsed.{XML_ROW_TAG}, array(NULL))) AS (index, record)",
    )
    flattened_df = records.selectExpr(
        *_FILE_COLUMNS,
        "index + 1 AS line_no",
        *_record_field_exprs(table),
        "rejected_text",
    )
    return flattened_df.replace("", None, _get_value_columns(table))


def _from_xml_expr(xml_expr: str, schema: str) -> str:
    options = {**XML_OPTIONS, "columnNameOfCorruptRecord": "_malformed"}
    option_map = ", ".join(f"'{name}', '{value}'" for name, value in options.items())
    return f"from_xml({xml_expr}, '{schema}, _malformed STRING', map({option_map}))"


def _mask_case_mismatched_tags(xml_expr: str, tag_names: Sequence[str]) -> str:
    """Prefix tags that differ from ``tag_names`` only in case, so the case-insensitive ``from_xml`` ignores them."""
    tag_pattern = rf"(?:{'|'.join(tag_names)})[\s/>]"
    case_mismatch_pattern = rf"(?!{tag_pattern})(?i:{tag_pattern})"
    skip_pattern = (
        rf"(?:[^<]++|<!\[CDATA\[.*?]]>|<!--.*?-->|<(?!/?{case_mismatch_pattern}))*+"
    )
    return rf"regexp_replace({xml_expr}, r'(?s)\G({skip_pattern}</?)', '$1_')"
