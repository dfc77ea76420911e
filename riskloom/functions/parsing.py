"""Parse numbers, currency amounts and keys from raw strings. Malformed input yields null and never fails the job."""

from riskloom.functions import sql

# Unicode whitespace, as literal characters and as the body of a regex character class.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_REGEX = r"\h\v"

# Formatting characters to strip from amounts: dollar sign, comma, single and double quotes, parentheses, whitespace.
_CURRENCY_FORMATTING_REGEX = rf"[$,\x27\x22(){WHITESPACE_REGEX}]"
_UNSIGNED_NUMBER_REGEX = r"(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def trim(value: str) -> str:
    """Strip leading and trailing whitespace, including tabs and non-breaking spaces."""
    return f"btrim({value}, {sql.text(WHITESPACE_CHARS)})"


def is_blank(value: str) -> str:
    """Check whether the string is empty or contains only whitespace."""
    return rf"({value} RLIKE r'^[{WHITESPACE_REGEX}]*+\z')"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null, so that null is the only representation of a missing value.

    Relies on infinity times zero being NaN. Unlike a conditional, this form lets Spark evaluate ``value`` once.
    """
    return f"nanvl(({value}) + ({value}) * 0D, NULL)"


def number(value: str) -> str:
    """Parse a double: an optional sign, ASCII digits with at most one decimal point, and an optional exponent."""
    return finite_or_null(f"CAST({_extract_number_string(value)} AS DOUBLE)")


def money(value: str) -> str:
    """Parse a currency amount such as ``$1,234.50``. A leading minus negates the amount; parentheses do not."""
    stripped = f"regexp_replace({value}, r'{_CURRENCY_FORMATTING_REGEX}', '')"
    validated = rf"nullif(regexp_extract({stripped}, r'^-?[+-]?{_UNSIGNED_NUMBER_REGEX}\z', 0), '')"
    return finite_or_null(
        f"CAST(replace(replace({validated}, '--', ''), '-+', '-') AS DOUBLE)"
    )


def whole_number(value: str) -> str:
    """Parse a numeric string as a bigint if it is an integer in range, so ``12.0`` and `` 012 `` both yield 12.

    Keys are cast via decimal because a double loses precision above 2**53. A bigint has at most 19
    significant digits, and within that limit the decimal cast cannot round a fraction to an integer.
    """
    validated = _extract_number_string(value)
    significant_digits = (
        f"length(btrim(regexp_replace({validated}, '[eE].*|[+.-]', ''), '0'))"
    )
    as_decimal = f"try_cast({validated} AS DECIMAL(38, 19))"
    return rf"""CASE
        WHEN {value} RLIKE r'^\d{{1,18}}\z' THEN CAST({value} AS BIGINT)
        WHEN {significant_digits} = 0 THEN 0L
        WHEN {significant_digits} <= 19 AND abs(CAST({validated} AS DOUBLE)) BETWEEN 1 AND 1e19
            THEN IF({as_decimal} % 1 = 0, try_cast({as_decimal} AS BIGINT), NULL)
    END"""


def _extract_number_string(value: str) -> str:
    pattern = rf"^[{WHITESPACE_REGEX}]*+([+-]?{_UNSIGNED_NUMBER_REGEX})[{WHITESPACE_REGEX}]*+\z"
    return f"nullif(regexp_extract({value}, r'{pattern}', 1), '')"
