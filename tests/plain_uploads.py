"""Reference upload parsers built on Python's CSV, JSON and XML modules, used to verify the Spark parsers."""

import csv
import io
import json
import re
from xml.etree import ElementTree

from riskloom.sources import catalog
from riskloom.sources.uploads import UPLOADED_TABLES
from tests.plain_numbers import plain_money, plain_number, plain_whole_number

TABLES_BY_NAME = {table.name: table for table in UPLOADED_TABLES}


def read_upload(upload: dict, *, line_breaks: bool = False) -> list[dict | None]:
    """Parse an uploaded file into typed records in file order, with None for each rejected record."""
    table = TABLES_BY_NAME[upload["dataset"]]
    parser = {
        "financial_ratios": _parse_json_records,
        "geographic_data": _parse_xml_records,
    }.get(table.name)
    text = upload["file_text"].removeprefix("\ufeff")
    raw_records = parser(text) if parser else _parse_csv_records(text, line_breaks)
    return [
        (
            None
            if fields is None
            else _cast_record(fields, table) | {"file_id": upload["file_id"]}
        )
        for fields in raw_records
    ]


def _cast_record(fields: dict, table: catalog.Table) -> dict:
    record = {}
    for name, data_type in table.columns.items():
        text = fields.get(catalog.EXPORT_NAMES.get(name, name))
        parse = {"bigint": plain_whole_number, "double": plain_number}.get(
            data_type, str
        )
        if name in catalog.MONEY_COLUMNS:
            parse = plain_money
        elif name in catalog.REGIONAL_METRICS:
            parse = plain_number
        record[name] = parse(text) if isinstance(text, str) and text else None
    return record | {
        "customer_id": next((record[key] for key in table.keys if key in fields), None)
    }


def _split_lines(text: str) -> list[str]:
    return [line for line in re.split(r"\r?\n", text) if line.strip()]


def _parse_csv_records(text: str, line_breaks: bool):
    if line_breaks:
        rows = [
            row
            for row in csv.reader(io.StringIO(text, newline=""))
            if ",".join(row).strip()
        ]
    else:
        rows = [next(csv.reader([line])) for line in _split_lines(text)]
    header, *data_rows = rows or [[]]
    for fields in data_rows:
        yield (
            None
            if len(fields) > len(header)
            else dict.fromkeys(header) | dict(zip(header, fields))
        )


def _parse_json_records(text: str):
    for line in _split_lines(text):
        try:
            value = json.loads(line, parse_int=str, parse_float=str, parse_constant=int)
        except ValueError:
            value = None
        yield value if isinstance(value, dict) else None


def _parse_xml_records(text: str):
    try:
        customers = ElementTree.fromstring(text).findall("customer")
    except ElementTree.ParseError:
        return [None]
    return [{child.tag: child.text for child in customer} for customer in customers]
