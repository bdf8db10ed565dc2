"""Timestamp conversions and date parts, independent of the system and session time zones."""

HOUR_MILLIS = 3_600_000
DAY_MILLIS = 24 * HOUR_MILLIS

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_to_timestamp_ntz(epoch: str, unit: str = "MILLISECOND") -> str:
    """Convert an epoch value in ``unit``, interpreted as UTC, to TIMESTAMP_NTZ."""
    return f"timestampadd({unit}, {epoch}, {_EPOCH})"


def to_epoch_millis(timestamp: str) -> str:
    """Convert a TIMESTAMP_NTZ to epoch milliseconds. Inverse of :func:`epoch_to_timestamp_ntz`."""
    return f"CAST(CAST({timestamp} - {_EPOCH} AS DECIMAL(18, 6)) * 1000 AS BIGINT)"


def floor_to(millis: str, step: int) -> str:
    """Round ``millis`` down to a multiple of ``step``, including for negative (pre-1970) values."""
    return f"({millis} - pmod({millis}, {step}))"


def hour_of_day(millis: str) -> str:
    """Return the hour of the day, from 0 to 23."""
    return f"CAST(pmod({millis}, {DAY_MILLIS}) div {HOUR_MILLIS} AS INT)"


def millis_to_date(millis: str) -> str:
    return f"date_from_unix_date(CAST({floor_to(millis, DAY_MILLIS)} div {DAY_MILLIS} AS INT))"


def day_of_week(millis: str) -> str:
    """Return the day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return f"dayofweek({millis_to_date(millis)})"


def month_of_year(millis: str) -> str:
    return f"month({millis_to_date(millis)})"


def quarter_of_year(millis: str) -> str:
    return f"quarter({millis_to_date(millis)})"


def cyclical_encode(value: str, period: float) -> tuple[str, str]:
    """Encode ``value`` as sine and cosine features with the given ``period``.

    Both are rounded to 9 decimal places so that a full period gives exactly 0 and 1.
    """
    angle = f"2 * pi() * {value} / {float(period)!r}D"
    return (
        f"rint(sin({angle}) * 1e9) / 1e9 + 0D",
        f"rint(cos({angle}) * 1e9) / 1e9 + 0D",
    )
