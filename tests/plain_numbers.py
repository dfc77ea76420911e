"""Pure-Python reference parsers for numeric and currency strings, used to verify the SQL expressions."""

import math
import re
from fractions import Fraction

NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def plain_number(text):
    text = text.strip()
    return (
        float(text)
        if NUMBER_PATTERN.fullmatch(text) and math.isfinite(float(text))
        else None
    )


def plain_money(text):
    cleaned = re.sub(r"""[$,'"()\s]""", "", text)
    value = plain_number(cleaned.removeprefix("-"))
    return -value if value is not None and cleaned.startswith("-") else value


def plain_whole_number(text):
    if plain_number(text) is None:
        return None
    if not plain_number(text):
        return None if re.search("[1-9]", re.split("[eE]", text)[0]) else 0
    value = Fraction(text.strip())
    return int(value) if value.denominator == 1 and -(2**63) <= value < 2**63 else None
