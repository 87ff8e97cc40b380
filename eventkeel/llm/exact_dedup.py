"""Exact deduplication by sorting whole texts.

Texts are range-partitioned between sampled splitters and sorted inside each partition, so
equal texts stand next to each other and a comparison with the neighbour finds them. The
sort key is the text's first bytes, its digest and the row id: the id lets the splitters cut
a text that a third of all rows share into many partitions. Only the first and last group of
a partition can go on in the next one; these few are put together in a second, small step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from eventkeel.llm.tables import ascii_lower, stored

PREFIX_CHARS = 32
_GROUPS = "id bigint, digest binary, keep bigint, members bigint, edge boolean, part int"


def mark_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each sorted text with the one before it and describe the groups of equal texts.

    A group's rows are given out when the group ends. What is held meanwhile is one text and
    the ids of one group's rows inside one partition.
    """
    part = TaskContext.get().partitionId() if TaskContext.get() else 0
    text, digest, group, first = None, None, [], True
    done: list[tuple[bytes, list, bool]] = []

    def rows() -> pa.RecordBatch:
        columns = [[] for _ in range(5)]
        for key, members, edge in done:
            known = [i for i in members if i is not None]
            size = len(members)
            for column, values in zip(columns, (members, [key] * size, [max(known, default=None)] * size,
                                                [size] * size, [edge] * size)):
                column.extend(values)
        done.clear()
        kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.bool_())
        arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds)]
        return pa.record_batch([*arrays, pa.array([part] * len(columns[0]), pa.int32())],
                               ["id", "digest", "keep", "members", "edge", "part"])

    for batch in batches:
        for i, row_digest, row_text in zip(*(batch.column(c).to_pylist() for c in ("id", "digest", "content"))):
            if group and row_digest == digest and row_text == text:
                group.append(i)
                continue
            if group:
                done.append((digest, group, first))
                first = False
            text, digest, group = row_text, row_digest, [i]
        if done:
            yield rows()
    if group:
        done.append((digest, group, True))
        yield rows()


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """Group rows with equal texts, A-Z lower-cased, and name the row of each group that stays.

    Returns one row per input row: ``id``, ``keep_id`` (the ``keep`` id of the group, "smallest"
    or "largest"), ``group_size``, ``kept`` and ``text_sha256`` of the lower-cased text. A null
    text counts as empty. A null id never wins against another id; a group of null ids only has
    a null ``keep_id`` and keeps its rows. Rows that repeat an id share its fate. Other columns
    are not read. An empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep!r}")
    sign = 1 if keep == "largest" else -1
    rows = docs.select((sign * F.col(id_col).cast("bigint")).alias("id"),
                       ascii_lower(F.coalesce(F.col(text_col), F.lit(""))).alias("content"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("content", 256)))
    order = [F.substring("content", 1, PREFIX_CHARS), F.col("digest"), F.col("id")]
    groups = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .select("id", "digest", "content").mapInArrow(mark_groups, _GROUPS), "exact-groups")

    # At most two groups of each partition: as many rows as twice the partitions, whatever the data.
    pieces = groups.where("edge").groupBy("digest", "part").agg(F.max("keep").alias("keep"), F.max("members").alias("members"))
    whole = pieces.groupBy("digest").agg(F.max("keep").alias("all_keep"), F.sum("members").alias("all_members"))
    joined = groups.join(F.broadcast(whole), "digest", "left")
    keep_id = F.when(F.col("edge"), F.col("all_keep")).otherwise(F.col("keep"))
    return joined.select(
        (sign * F.col("id")).alias("id"),
        (sign * keep_id).alias("keep_id"),
        F.when(F.col("edge"), F.col("all_members")).otherwise(F.col("members")).alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _first_of_runs(text_at: int) -> Callable:
    """Keep the first row of each run of equal texts in a sorted partition, numbered by ``place``."""
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place, last_digest, last_text = TaskContext.get().partitionId(), 0, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            digests = batch.column("digest").to_pylist()
            texts = pc.ascii_lower(pc.fill_null(batch.column("row").field(text_at), ""))
            new = []
            for i, digest in enumerate(digests):
                text = texts[i] if digest == last_digest or i == len(digests) - 1 or digests[i + 1] == digest else None
                new.append(digest != last_digest or text != last_text)
                last_digest, last_text = digest, text
            kept = batch.filter(pa.array(new))
            yield pa.record_batch([kept.column("row"), kept.column("digest"), pa.array([part] * len(kept), pa.int32()),
                                   pa.array(range(place, place + len(kept)), pa.int64())], ["row", "digest", "part", "place"])
            place += len(kept)
    return first


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """The input's rows and columns with one row of each group of equal texts.

    Whole rows are sorted, so the row that stays is the first of its group and no decision has
    to be joined back. A group may go on in the next partition; the first row there is compared
    with the text on which the partition before it ended. Of rows that repeat the kept id, or
    that all have none, one stays.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep!r}")
    sign = 1 if keep == "smallest" else -1
    content = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.unhex(F.sha2(content, 256)).alias("digest"), F.substring(content, 1, PREFIX_CHARS).alias("prefix"),
                       (sign * F.col(id_col).cast("bigint")).alias("id"))
    order = [F.col("prefix"), F.col("digest"), F.col("id").asc_nulls_last()]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("row", "digest")
    schema = StructType([*ordered.schema.fields, StructField("part", IntegerType()), StructField("place", LongType())])
    kept = stored(ordered.mapInArrow(_first_of_runs(docs.columns.index(text_col)), schema), "exact-kept")
    # One row per partition: the text on which the partition before it ended.
    ends = kept.groupBy("part").agg(F.max_by("digest", "place").alias("last"))
    before = ends.select("part", F.lag("last").over(Window.orderBy("part")).alias("before"))
    goes_on = (F.col("place") == 0) & F.col("digest").eqNullSafe(F.col("before"))
    return kept.join(F.broadcast(before), "part").where(~goes_on).select("row.*")
