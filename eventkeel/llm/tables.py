"""Intermediate tables: written once to the shared folder, so a lost executor costs no more than its tasks."""

from __future__ import annotations

import numpy as np
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkeel.session import run_folder

FILTER_BITS = 1 << 27
WORD = r"[^\x20\x09-\x0D]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a new folder under the shared folder and return the table read from there."""
    path = run_folder(rows.sparkSession, label)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as it takes to differ from every column."""
    used = {c.lower() for c in rows.columns}
    while name in used:
        name += "_"
    return name


def with_row_keys(rows: DataFrame, id_col: str) -> tuple[DataFrame, str]:
    """Add a column with a number that no two rows share and that stays the same in every later read; also returns its name.

    That is the id if every row has one of its own, which is counted first. Otherwise the rows
    are stored with new numbers, so that decisions find their way back to rows that repeat an id
    or have none.
    """
    number, key = F.col(id_col).cast("bigint"), free_name(rows, "_row_key")
    count, ids = rows.agg(F.count(F.lit(1)), F.count_distinct(number)).first()
    if count == ids:
        return rows.withColumn(key, number), key
    return stored(rows.withColumn(key, F.monotonically_increasing_id()), "row-keys"), key


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, _UPPER, _LOWER)


def shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def bit_filter(spots: DataFrame) -> np.ndarray:
    """A bit array with the bits set whose numbers, below FILTER_BITS, stand in the only column.

    It says quickly, and sometimes wrongly, that a value may be among many others. Its size is
    fixed: at most 16 MB travel to the driver and to each task however many values there are.
    With more values it lets more rows pass, and only saves less work.
    """
    spot = F.col(spots.columns[0])
    found = spots.groupBy(F.shiftright(spot, 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), spot.bitwiseAND(63).cast("int"))).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS >> 6, np.uint64)
    bits[found.column(0).to_numpy().astype(np.int64)] = found.column(1).to_numpy().astype(np.int64).view(np.uint64)
    return bits


class Packed:
    """Pickles an array as compressed bytes; what is read back is the array itself."""

    def __init__(self, array: np.ndarray) -> None:
        self.array = array

    def __reduce__(self) -> tuple:
        return _unpacked, (zstandard.ZstdCompressor().compress(self.array.tobytes()), self.array.dtype.str)


def _unpacked(packed: bytes, dtype: str) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), dtype)


def shared(rows: DataFrame, bits: np.ndarray) -> Broadcast:
    """Give every task a bit array. Each executor keeps a copy on its disk, which is small while few bits are set."""
    return rows.sparkSession.sparkContext.broadcast(Packed(bits))


def may_hold(bits: np.ndarray, spots: np.ndarray) -> np.ndarray:
    """Whether each spot's bit is set."""
    spots = spots.astype(np.int64, copy=False)
    return (bits[spots >> 6] >> (spots & 63).astype(np.uint64)) & np.uint64(1) == 1
