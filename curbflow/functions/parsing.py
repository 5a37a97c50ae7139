"""Parse source values as timestamps and numbers. Invalid values become null instead of raising an error.

Each parser takes a column's name and type and returns Spark SQL for ``selectExpr``. Strings are validated
against a regex first, because Spark's casts also accept formats such as ``2023-1-5``, ``12f`` or
``0x1p3``. Columns that already hold timestamps or numbers are converted without a round trip through strings.
"""

NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")

_DATE = r"\d{4}-\d\d-\d\d"
_TIME = r"[ T]\d\d(?::\d\d(?::\d\d(?:\.\d+)?)?)?"
_OFFSET = r" ?(?:Z|[+-]\d\d(?::?\d\d)?)"

ISO_TIMESTAMP_PATTERN = rf"\A{_DATE}(?:{_TIME}(?:{_OFFSET})?)? *\z"
LOCAL_TIMESTAMP_PATTERN = rf"\A{_DATE}(?:{_TIME})?"
DECIMAL_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def as_text(name: str, kind: str) -> str:
    """Cast a column to string. Time-zone-aware timestamps are formatted in UTC regardless of the session time zone."""
    value_expr = quoted(name)
    if kind == "timestamp":
        value_expr = f"timestampadd(MICROSECOND, unix_micros({value_expr}), TIMESTAMP_NTZ'1970-01-01')"
    return f"CAST({value_expr} AS STRING)"


def as_time(name: str, kind: str) -> str:
    """Parse an ISO date or datetime as ``timestamp_ntz``, ignoring any UTC offset."""
    if kind == "timestamp_ntz":
        return quoted(name)
    text = as_text(name, kind)
    return f"""try_cast(
        CASE WHEN {_has_standard_timestamp_format(text)} THEN {text}
             WHEN {text} RLIKE r'{ISO_TIMESTAMP_PATTERN}' THEN regexp_extract({text}, r'{LOCAL_TIMESTAMP_PATTERN}', 0)
        END AS TIMESTAMP_NTZ)"""


def as_whole_number(name: str, kind: str) -> str:
    """Parse a number and truncate it toward zero, so that ``41``, ``41.0`` and ``4.1e1`` yield the same integer."""
    return _null_unless_numeric(
        name, kind, f"try_cast(try_cast({quoted(name)} AS DOUBLE) AS INT)"
    )


def as_amount(name: str, kind: str) -> str:
    """Parse a number as the nearest 32-bit float; NaN, infinities and overflows become null.

    ``x % inf`` is ``x`` for finite values and NaN otherwise, so the string only needs to be parsed once.
    """
    return _null_unless_numeric(
        name,
        kind,
        f"nanvl(try_cast({quoted(name)} AS FLOAT) % float('inf'), float(NULL))",
    )


def _has_standard_timestamp_format(text: str) -> str:
    """Return a fast-path SQL check for ``yyyy-MM-dd HH:mm:ss``, the format of nearly all timestamps.

    Checking separator positions is cheaper than a regex match. With the separators in place and no room for a
    trailing time zone or space, the cast accepts only digits between them.
    """
    return f"""octet_length({text}) = 19
        AND instr({text}, '-') = 5 AND instr({text}, ':') = 14 AND locate(':', {text}, 15) = 17
        AND contains('0123456789', substr({text}, 19, 1))"""


def _null_unless_numeric(name: str, kind: str, value_expr: str) -> str:
    if kind in NUMERIC_TYPES:
        return value_expr
    return f"IF({as_text(name, kind)} RLIKE r'{DECIMAL_PATTERN}', {value_expr}, NULL)"
