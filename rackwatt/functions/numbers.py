"""Numeric SQL expressions. Malformed and non-finite values become null instead of failing the job."""

from rackwatt.functions.text import full_match

_DECIMAL = r"[+-]?(?>\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
_INTEGER = r"[+-]?\d+"


def double(value: float) -> str:
    """Format ``value`` as a SQL double literal. Spark would parse a bare ``0.01`` as a decimal."""
    return f"{float(value)!r}D"


def is_finite(value: str) -> str:
    """Check whether ``value`` is finite. NaN also fails the check, because Spark orders it above infinity."""
    return f"abs({value}) < double('inf')"


def finite(value: str) -> str:
    """Return ``value`` if it is finite, otherwise null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def parse_number(text: str) -> str:
    """Parse a decimal literal as a finite double, or return null. Whitespace and decimal commas are invalid."""
    value = f"try_cast({text} AS DOUBLE)"
    return f"IF({full_match(text, _DECIMAL)}, {finite(value)}, NULL)"


def parse_integer(text: str) -> str:
    """Parse ``text`` as a 64-bit integer, or return null if it is invalid."""
    return f"IF({full_match(text, _INTEGER)}, try_cast({text} AS BIGINT), NULL)"


def floor_div(value: str, divisor: int) -> str:
    """Divide integers, rounding towards negative infinity. Exact for all 64-bit values."""
    return f"(({value}) DIV {divisor} - IF(({value}) % {divisor} < 0, 1, 0))"


def numeric_fields(fields: str = "fields") -> str:
    """Filter a map of doubles to the entries with finite values."""
    return f"map_filter({fields}, (_key, _number) -> {is_finite('_number')})"
