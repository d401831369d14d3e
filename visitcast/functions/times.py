"""SQL expressions for epoch times and shard dates. All use UTC regardless of the session time zone."""

from datetime import date

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def shard_name(day: date) -> str:
    """Format a date as the export's yyyyMMdd shard name."""
    return day.strftime("%Y%m%d")


def parse_shard_date(text: str) -> str:
    """Parse a yyyyMMdd string as a date."""
    return f"to_date({text}, 'yyyyMMdd')"


def days_between(start: str, end: str) -> str:
    """Return the number of days from `start` to `end`, both yyyyMMdd strings."""
    return f"bigint(datediff({parse_shard_date(end)}, {parse_shard_date(start)}))"


def floor_divide(dividend: str, divisor: int) -> str:
    """Divide integers, rounding down even for negative values such as epoch times before 1970."""
    return f"(({dividend} - pmod({dividend}, {divisor})) div {divisor})"


def epoch_micros(timestamp: str, is_naive: bool) -> str:
    """Convert a timestamp to epoch microseconds. Naive timestamps are treated as UTC."""
    if not is_naive:
        return f"unix_micros({timestamp})"
    return f"bigint(({timestamp} - TIMESTAMP_NTZ '1970-01-01 00:00:00')::decimal(20, 6) * 1000000)"


def format_utc_date(seconds: str) -> str:
    """Format epoch seconds as yyyy-MM-dd."""
    return f"string(date_from_unix_date(int({floor_divide(seconds, SECONDS_PER_DAY)})))"


def format_utc_timestamp(millis: str) -> str:
    """Format epoch milliseconds as yyyy-MM-dd HH:mm:ss.SSS."""

    def format_part(period_ms: int, unit_ms: int, width: int) -> str:
        return f"lpad(string(pmod({millis}, {period_ms}) div {unit_ms}), {width}, '0')"

    return (
        f"concat({format_utc_date(floor_divide(millis, 1_000))}, ' ', {format_part(86_400_000, 3_600_000, 2)}, ':', "
        f"{format_part(3_600_000, 60_000, 2)}, ':', {format_part(60_000, 1_000, 2)}, '.', {format_part(1_000, 1, 3)})"
    )


def divide_half_up(numerator: str, denominator: str) -> str:
    """Divide two non-negative integers and round half up, using only integer arithmetic."""
    return f"((2 * ({numerator}) + ({denominator})) div (2 * ({denominator})))"


def time_of_day_hundredths(seconds: str) -> str:
    """Return the time of day, truncated to the minute, in hundredths of an hour: 14:30:59 becomes 1450."""
    return divide_half_up(f"100 * (pmod({seconds}, {SECONDS_PER_DAY}) div 60)", "60")
