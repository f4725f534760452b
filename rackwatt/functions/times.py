"""Event-time expressions. Times are 64-bit epoch nanoseconds, which lose precision as doubles. Dates are UTC."""

from rackwatt.functions.numbers import floor_div
from rackwatt.functions.text import quote

NS_PER_SECOND = 1_000_000_000
MINUTE = 60
HOUR = 3600
DAY = 86400

_ISO_TIME = (
    r"\A([0-9]{4})-?([0-9]{2})-?([0-9]{2})T([0-9]{2}):?([0-9]{2})(?::?([0-9]{2})(?:[.,][0-9]+)?)?"
    r"(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?\z"
)


def seconds_to_ns(seconds: str) -> str:
    """Convert epoch seconds to nanoseconds, returning null on overflow."""
    return f"try_multiply(bigint({seconds}), {NS_PER_SECOND})"


def millis_to_ns(millis: str) -> str:
    """Convert epoch milliseconds to nanoseconds, returning null on overflow."""
    return f"try_multiply(bigint({millis}), 1000000)"


def timestamp_to_ns(timestamp: str) -> str:
    """Convert a timestamp to epoch nanoseconds, returning null on overflow."""
    return f"try_multiply(unix_micros({timestamp}), 1000)"


def event_time(ts_ns: str = "ts_ns") -> str:
    """Convert ``ts_ns`` to a timestamp, floored to microseconds."""
    return f"timestamp_micros({floor_div(ts_ns, 1000)})"


def epoch_seconds(ts_ns: str = "ts_ns") -> str:
    """Convert ``ts_ns`` to epoch seconds, rounding down."""
    return floor_div(ts_ns, NS_PER_SECOND)


def round_to_precision(ts_ns: str = "ts_ns", precision_ns: int = NS_PER_SECOND) -> str:
    """Round half up to the nearest multiple of ``precision_ns``, returning null on overflow."""
    remainder = f"pmod({ts_ns}, {precision_ns})"
    return f"try_add({ts_ns}, IF({remainder} * 2 >= {precision_ns}, {precision_ns}, 0) - {remainder})"


def window_start(width_s: int, ts_ns: str = "ts_ns") -> str:
    """Return the start timestamp of the epoch-aligned tumbling window that contains ``ts_ns``."""
    return f"timestamp_seconds({floor_div(ts_ns, width_s * NS_PER_SECOND)} * {width_s})"


def is_on_the_hour(ts_ns: str = "ts_ns") -> str:
    """Check whether ``ts_ns`` falls exactly on an hour boundary."""
    return f"{ts_ns} % {HOUR * NS_PER_SECOND} = 0"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({floor_div(f'unix_seconds({timestamp})', DAY)}))"


def elapsed_seconds(start_ns: str = "prev_ts_ns", end_ns: str = "ts_ns") -> str:
    """Return the time from ``start_ns`` to ``end_ns`` in fractional seconds."""
    return f"(coalesce(try_subtract({end_ns}, {start_ns}), double({end_ns}) - {start_ns}) / {NS_PER_SECOND})"


def whole_seconds(start_ns: str = "prev_ts_ns", end_ns: str = "ts_ns") -> str:
    """Count the second boundaries crossed between two times. For example, 0.9 s to 1.1 s crosses one."""
    return f"({epoch_seconds(end_ns)} - {epoch_seconds(start_ns)})"


def arrived_within(
    max_delay_s: int, received_at: str = "received_at", ts_ns: str = "ts_ns"
) -> str:
    """Check whether a row was received at most ``max_delay_s`` seconds after its event time."""
    return f"unix_micros({received_at}) <= {floor_div(ts_ns, 1000)} + {max_delay_s * 1_000_000}"


def time_zone_or_utc(zone: str) -> str:
    """Return ``zone`` if it is a valid time zone, otherwise UTC."""
    return f"IF(try_make_timestamp(2000, 1, 1, 0, 0, 0, {zone}) IS NULL, 'UTC', {zone})"


def local_millis_to_ns(millis: str, zone: str) -> str:
    """Convert local epoch milliseconds to UTC nanoseconds, using the offset of ``zone`` at the unadjusted instant."""
    offset = f"unix_millis(from_utc_timestamp(timestamp_millis({millis}), {zone})) - {millis}"
    return f"IF({millis_to_ns(millis)} IS NULL, NULL, {millis_to_ns(f'{millis} - ({offset})')})"


def iso_to_ns(text: str) -> str:
    """Parse an ISO 8601 datetime (default UTC) to epoch nanoseconds truncated to seconds, or null if invalid."""
    pattern = quote(_ISO_TIME)
    normalized = (
        f"concat(regexp_replace({text}, {pattern}, '$1-$2-$3T$4:$5:'), "
        f"lpad(regexp_extract({text}, {pattern}, 6), 2, '0'), "
        f"' UTC', replace(regexp_extract({text}, {pattern}, 7), 'Z'))"
    )
    return seconds_to_ns(
        f"IF({text} RLIKE {pattern}, unix_seconds(try_cast({normalized} AS TIMESTAMP)), NULL)"
    )
