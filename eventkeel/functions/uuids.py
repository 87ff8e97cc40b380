"""UUID columns: random (version 4), name-derived, and time-based (version 1).

A version-1 UUID packs a 60-bit count of 100-nanosecond ticks since 1582-10-15 UTC into the
fields ``time_low-time_mid-1time_hi-clock_seq-node``. Spark has no UUID type, so UUIDs are
lower-case strings built and decoded with bit arithmetic, all inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 100-ns ticks between the UUID epoch (1582-10-15 00:00 UTC) and the Unix epoch.
GREGORIAN_OFFSET_TICKS = 122192928000000000

TIME_UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _hex(value: Column, width: int) -> Column:
    return F.lpad(F.lower(F.hex(value)), width, "0")


def random_uuid() -> Column:
    """A fresh random version-4 UUID per row; a new query draws new values."""
    return F.expr("uuid()")


def hyphenate(hex32: str | Column) -> Column:
    """32 hex digits as 8-4-4-4-12 UUID text."""
    h = _col(hex32)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)
    )


def md5_uuid(value: str | Column) -> Column:
    """A repeatable id: the md5 of the value's text, hyphenated like a UUID."""
    return hyphenate(F.md5(_col(value).cast("string")))


def time_uuid(instant: str | Column, clock_seq: str | Column, node: str | Column) -> Column:
    """Version-1 UUID text for a timestamp, with the given 14-bit clock sequence and 48-bit node.

    Distinct (instant, clock_seq, node) triples give distinct UUIDs, so callers pass a row
    identity (for example topic partition and offset) as clock sequence and node.
    """
    ticks = F.unix_micros(_col(instant)) * F.lit(10) + F.lit(GREGORIAN_OFFSET_TICKS)
    low = ticks.bitwiseAND(F.lit(0xFFFFFFFF))
    mid = F.shiftright(ticks, 32).bitwiseAND(F.lit(0xFFFF))
    high = F.shiftright(ticks, 48).bitwiseAND(F.lit(0x0FFF)).bitwiseOR(F.lit(0x1000))
    seq = _col(clock_seq).cast("bigint").bitwiseAND(F.lit(0x3FFF)).bitwiseOR(F.lit(0x8000))
    nod = _col(node).cast("bigint").bitwiseAND(F.lit(0xFFFFFFFFFFFF))
    return F.concat_ws("-", _hex(low, 8), _hex(mid, 4), _hex(high, 4), _hex(seq, 4), _hex(nod, 12))


def row_time_uuid(instant: str | Column, batch: str | Column | int = 0) -> Column:
    """A version-1 UUID for rows with no identity of their own (text lines).

    The 62 clock-sequence and node bits hold ``monotonically_increasing_id()`` (partition
    index and row number) and the low decimal digit of the ticks holds the batch number,
    so rows of one batch never collide and batches stamped in the same microsecond do not either.
    """
    row = F.monotonically_increasing_id()
    batch_col = F.lit(batch) if isinstance(batch, int) else _col(batch)
    ticks = (
        F.unix_micros(_col(instant)) * F.lit(10)
        + F.pmod(batch_col.cast("bigint"), F.lit(10))
        + F.lit(GREGORIAN_OFFSET_TICKS)
    )
    low = ticks.bitwiseAND(F.lit(0xFFFFFFFF))
    mid = F.shiftright(ticks, 32).bitwiseAND(F.lit(0xFFFF))
    high = F.shiftright(ticks, 48).bitwiseAND(F.lit(0x0FFF)).bitwiseOR(F.lit(0x1000))
    seq = F.shiftright(row, 48).bitwiseAND(F.lit(0x3FFF)).bitwiseOR(F.lit(0x8000))
    nod = row.bitwiseAND(F.lit(0xFFFFFFFFFFFF))
    return F.concat_ws("-", _hex(low, 8), _hex(mid, 4), _hex(high, 4), _hex(seq, 4), _hex(nod, 12))


def is_time_uuid(text: str | Column) -> Column:
    """True for 8-4-4-4-12 hex text whose version digit is 1."""
    return _col(text).rlike(TIME_UUID_PATTERN)


def time_uuid_ticks(text: str | Column) -> Column:
    """The 60-bit tick count of version-1 UUID text, as a bigint (time order)."""
    u = F.lower(_col(text))

    def part(start: int, length: int) -> Column:
        return F.conv(F.substring(u, start, length), 16, 10).cast("bigint")

    return F.shiftleft(part(16, 3), 48).bitwiseOR(F.shiftleft(part(10, 4), 32)).bitwiseOR(part(1, 8))


def time_uuid_instant(text: str | Column) -> Column:
    """The instant a version-1 UUID embeds, at microsecond precision."""
    ticks = time_uuid_ticks(text)
    # Decimal division keeps all digits; "/" on bigints would round through a double.
    since_epoch = (ticks - F.lit(GREGORIAN_OFFSET_TICKS)).cast("decimal(20,0)")
    return F.timestamp_micros(F.floor(since_epoch / F.lit(10)).cast("bigint"))
