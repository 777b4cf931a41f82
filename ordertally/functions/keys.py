"""Column expressions for keys: time buckets, region-hour keys, request keys,
topic routing and addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordertally.functions.lines import SIGNED_INTEGER

DAY_PATTERN = "yyyyMMdd"
HOUR_PATTERN = "yyyyMMddHH"
MINUTE_PATTERN = "yyyyMMddHHmm"


def event_time(ts_ms: Column) -> Column:
    """Epoch milliseconds as a TIMESTAMP."""
    return F.timestamp_millis(ts_ms)


def wall_clock(ts_ms: Column, tz: str = "UTC") -> Column:
    """Wall-clock time of epoch milliseconds in ``tz``, as TIMESTAMP_NTZ.

    Built without the session time zone, so keys never depend on the host.
    """
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    utc = F.timestamp_add("MILLISECOND", ts_ms, epoch)
    if tz.upper() in ("UTC", "Z", "GMT", "+00:00"):
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def _padded(value: Column, width: int) -> Column:
    return F.lpad(value.cast("string"), width, "0")


def time_key(ts_ms: Column, pattern: str, tz: str = "UTC") -> Column:
    """Epoch milliseconds as ``yyyyMMdd``, ``yyyyMMddHH`` or ``yyyyMMddHHmm`` in ``tz``.

    The fields are read from the zone-free wall clock and padded, never
    formatted through the session time zone, so no session setting (or a
    daylight-saving gap in it) can move a key.
    """
    wall = wall_clock(ts_ms, tz)
    parts = [_padded(F.year(wall), 4), _padded(F.month(wall), 2), _padded(F.dayofmonth(wall), 2)]
    if pattern in (HOUR_PATTERN, MINUTE_PATTERN):
        parts.append(_padded(F.hour(wall), 2))
    if pattern == MINUTE_PATTERN:
        parts.append(_padded(F.minute(wall), 2))
    if pattern not in (DAY_PATTERN, HOUR_PATTERN, MINUTE_PATTERN):
        raise ValueError(f"unsupported key pattern {pattern}")
    return F.concat(*parts)


def day_key(ts_ms: Column, tz: str = "UTC") -> Column:
    return time_key(ts_ms, DAY_PATTERN, tz)


def hour_key(ts_ms: Column, tz: str = "UTC") -> Column:
    return time_key(ts_ms, HOUR_PATTERN, tz)


def minute_key(ts_ms: Column, tz: str = "UTC") -> Column:
    return time_key(ts_ms, MINUTE_PATTERN, tz)


def utc_day(ts: Column) -> Column:
    """UTC yyyyMMdd of a TIMESTAMP column."""
    return day_key(F.unix_millis(ts))


def region_hour_key(city: Column, province: Column, country: Column, hour: Column) -> Column:
    """``city_province_country_hour`` joined by '_' without escaping.

    Parts may themselves hold '_', so the key cannot be split back and two
    different groups can share it.
    """
    return F.concat_ws("_", city, province, country, hour)


def request_keys(args: Column) -> Column:
    """Keys of a lookup call's argument string, as an array.

    Trailing spaces are removed, then the text is split at every space; empty
    tokens in between are keys. Null args and args of only spaces give no keys,
    while the empty string gives one empty key.
    """
    trimmed = F.rtrim(args)
    only_spaces = (trimmed == "") & (args != "")
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(F.split(trimmed, " "))


def route_by_key_suffix(key: Column, partitions: int) -> Column:
    """Topic partition from the integer after the key's last dot.

    0 when the key has no dot after its first character; otherwise the text
    after the last dot read as a 32-bit signed base-10 integer modulo
    ``partitions``; null when that text is not such an integer or is negative,
    and null for a null key.
    """
    suffix = F.substring_index(key, ".", -1)
    number = suffix.try_cast("int")
    routed = F.when(suffix.rlike(SIGNED_INTEGER) & (number >= 0),
                    F.pmod(number, F.lit(partitions)))
    has_suffix = F.locate(".", key, 2) > 0
    return F.when(key.isNull(), F.lit(None).cast("int")).when(has_suffix, routed).otherwise(F.lit(0))


def address_parts(address: Column) -> dict[str, Column]:
    """Country, province and city: the first three comma-separated parts.

    Missing parts are null, later parts are ignored, nothing is trimmed.
    """
    parts = F.split(address, ",")
    return {
        "country": F.get(parts, 0),
        "province": F.get(parts, 1),
        "city": F.get(parts, 2),
        "address_parts": F.size(parts),
    }
