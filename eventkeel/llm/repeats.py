"""Find the windows of texts that occur more than once, without moving every window.

A window is a fixed number of consecutive items: words or bytes. Every window has an anchor,
the short gram inside it with the smallest code; equal windows have equal anchors in the same
place, and neighbouring windows mostly share theirs. The context of an anchor is all that lies
under its windows. So

1. texts that copy a whole other text are told by their digest, and only the first of each takes part;
2. anchors are counted over all texts, then the repeated ones again with what lies next to them;
   those that still repeat are known from filters of fixed size;
3. for each such anchor, its context's code is counted: a context seen twice repeats as a whole;
4. if an anchor has several different contexts, the first text with each one sends the context
   itself, and those with one anchor are compared window by window;
5. an anchor with more contexts than one comparison holds sends the codes of its windows
   instead, which are counted over all tasks;
6. the answers go back to the texts that have a marked context, by a join on its code.

The filters only save work. They never drop what is needed, and may let more pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventkeel.llm.codes import gather, gram_codes, runs, sliding_minima, stretch_codes, text_slices
from eventkeel.llm.tables import FILTER_BITS, bit_filter, may_hold, shared, shuffle_partitions, stored

COMPARED_ITEMS = 2_000_000
# Arrays of this many codes fit a core's cache, which makes each pass over them about twice as fast.
CACHED_ITEMS = 1 << 16
SORTED_ITEMS = 1 << 18
COUNT_BIT, TAG_BIT, ALL = 40, 46, -1
UNPACKED_ROWS = 1_000
LOTS = 1 << 20


@dataclass(frozen=True)
class Contexts:
    """Different contexts laid end to end in ``items``; each has ``counts`` windows from ``starts`` on.

    ``first_id`` is the smallest id among the texts that have the context.
    """

    items: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    first_id: np.ndarray


@dataclass(frozen=True)
class Windows:
    """What a window is: ``size`` items, anchors of ``gram`` items, and how to read and compare them.

    ``read`` turns a slice of texts into one number per item and each text's offset among them.
    ``compare`` returns for each context a bit mask, in which bit i stands for its window i: the
    windows to mark in the first text with that context. ``repeated`` says in SQL whether a
    context, a window or a whole text, that is in ``n`` places, first in text ``first_id``, is to
    be marked altogether in text ``id``.
    """

    size: int
    gram: int
    item: type
    read: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    compare: Callable[[Contexts], np.ndarray]
    repeated: str


Originals = Callable[[pa.RecordBatch], pa.RecordBatch]  # leaves out texts that copy a whole earlier one


def anchors(items: np.ndarray, among: np.ndarray, size: int, gram: int) -> tuple[np.ndarray, ...]:
    """Code and place of each anchor, with its first window and the number of its windows."""
    starts = runs(among, size)
    codes = gram_codes(items.astype(np.uint64) + np.uint64(1), gram)
    place = sliding_minima(codes, size - gram + 1)[starts]
    new = np.flatnonzero(np.append(True, place[1:] != place[:-1])[: len(place)])
    return codes[place[new]], place[new], starts[new], np.diff(np.append(new, len(place)))


def repeated_codes(texts: DataFrame, codes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> np.ndarray:
    """A filter that holds the codes found more than once in ``texts``; ``codes_of`` takes them from a batch."""
    shards = 1 << max(8, (4 * shuffle_partitions(texts)).bit_length())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, seen = np.unique(np.concatenate([np.zeros(0, np.uint64), *codes_of(batch)]), return_counts=True)
            codes = np.repeat(codes, np.minimum(seen, 2))
            shard = (codes & np.uint64(shards - 1)).astype(np.int32)
            order = np.argsort(shard, kind="stable")
            values, names = (codes[order] >> np.uint64(32)).astype(np.uint32), np.unique(shard)
            cuts = np.searchsorted(shard[order], np.append(names, shards))
            yield pa.RecordBatch.from_arrays(
                [pa.array(names), pa.array([values[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())], ["shard", "codes"])

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = [np.zeros(0, np.uint64)]
        for batch in batches:
            for shard, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                codes.append(np.frombuffer(values, np.uint32).astype(np.uint64) | np.uint64(shard) << np.uint64(32))
        codes = np.sort(np.concatenate(codes))
        twice = np.unique(_spot((codes[1:][codes[1:] == codes[:-1]] & np.uint64(0xFFFFFFFF)) << np.uint64(32)))
        yield pa.RecordBatch.from_arrays([pa.array(twice)], ["spot"])

    counted = texts.mapInArrow(count, "shard int, codes binary").repartition("shard")
    return bit_filter(counted.mapInArrow(repeated, "spot bigint"))


def _spot(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(64 - FILTER_BITS.bit_length() + 1)).astype(np.int64)


def wider(items: np.ndarray, spots: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Codes of each anchor with more items on its left, and on its right.

    A window has at least half of its other items on one side of the anchor. If neither wider
    gram repeats, none of the anchor's windows does.
    """
    half, numbers = (windows.size - windows.gram) // 2, items.astype(np.uint64) + np.uint64(1)
    return (stretch_codes(numbers, np.maximum(spots - half, 0), spots + windows.gram),
            stretch_codes(numbers, spots, np.minimum(spots + windows.gram + half, len(items))))


def marked_windows(texts: DataFrame, windows: Windows, originals: Originals) -> DataFrame:
    """Windows to mark in ``texts`` (columns ``id``, ``tag``, ``text`` and ``spot``), per text id: ``marks``, an array of places and bit masks.

    A place holds the number of the first window, the number of windows from bit COUNT_BIT on
    and the text's tag from bit TAG_BIT on. The mask ALL marks all these windows.
    """

    def anchor_codes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, _, data, offsets in text_slices(originals(batch).column(2), CACHED_ITEMS):
            yield anchors(*windows.read(data, offsets), windows.size, windows.gram)[0]

    repeats = shared(texts, repeated_codes(texts, anchor_codes))

    def repeating(batch: pa.RecordBatch) -> Iterator[tuple]:
        """Items of each slice and its repeated anchors, with the codes of their surroundings."""
        batch = originals(batch)
        for first, _, data, offsets in text_slices(batch.column(2), CACHED_ITEMS):
            items, among = windows.read(data, offsets)
            found = anchors(items, among, windows.size, windows.gram)
            keep = may_hold(repeats.value, _spot(found[0]))
            codes, spots, starts, counts = (x[keep] for x in found)
            yield batch, first, items, among, codes, starts, counts, wider(items, spots, windows)

    def wider_codes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for *_, wide in repeating(batch):
            yield from wide

    comparable = shared(texts, repeated_codes(texts, wider_codes))

    def contexts(batch: pa.RecordBatch) -> Iterator[tuple]:
        for rows, first, items, among, codes, starts, counts, (left, right) in repeating(batch):
            keep = may_hold(comparable.value, _spot(left)) | may_hold(comparable.value, _spot(right))
            codes, starts, counts = codes[keep], starts[keep], counts[keep]
            keys = stretch_codes(items.astype(np.uint64) + np.uint64(1), starts, starts + counts + windows.size - 1)
            text = np.searchsorted(among, starts, "right") - 1
            ids, tags = (rows.column(c).to_numpy()[first + text] for c in (0, 1))
            yield items, codes, keys.view(np.int64), starts, counts, starts - among[text], ids, tags

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, codes, keys, _, _, _, ids, _ in contexts(batch):
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(ids), pa.array(_spot(codes).astype(np.int32))], ["context", "id", "spot"])

    known = stored(texts.mapInArrow(found, "context bigint, id bigint, spot int").groupBy("context").agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n"), F.min("spot").alias("spot")), "contexts")
    # Equal windows have equal anchors, so the only context of an anchor has nothing to be compared with.
    several = shared(texts, bit_filter(known.groupBy("spot").agg(F.count(F.lit(1)).alias("contexts")).where("contexts > 1").select(F.col("spot").cast("bigint"))))
    # Anchors are dealt into lots by their code. A lot with too many contexts for one comparison is crowded.
    many = known.groupBy(F.col("spot").bitwiseAND(LOTS - 1).alias("lot")).agg(F.count(F.lit(1)).alias("contexts")).where(F.col("contexts") > COMPARED_ITEMS // (2 * windows.size))
    lots = np.zeros(LOTS, bool)
    lots[many.select("lot").toArrow().column(0).to_numpy()] = True
    crowded = shared(texts, lots)
    firsts = shared(texts, bit_filter(known.select(F.col("context").bitwiseXOR(F.col("first_id")).bitwiseAND(FILTER_BITS - 1))))

    def first_ones(codes: np.ndarray, keys: np.ndarray, ids: np.ndarray, apart: bool) -> np.ndarray:
        """Contexts to compare, of crowded lots or of all others, in the first text that has them."""
        spots = _spot(codes)
        return np.flatnonzero(may_hold(several.value, spots) & may_hold(firsts.value, (keys ^ ids) & (FILTER_BITS - 1))
                              & (crowded.value[spots & (LOTS - 1)] == apart))

    def references(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for items, codes, keys, starts, counts, _, ids, _ in contexts(batch):
                one = first_ones(codes, keys, ids, False)
                sizes = counts[one] + windows.size - 1
                flat = gather(items, starts[one], sizes).astype(windows.item).view(np.uint8)
                ends = np.append(0, np.cumsum(sizes * np.dtype(windows.item).itemsize)).astype(np.int32)
                content = pa.Array.from_buffers(pa.binary(), len(one), [None, pa.py_buffer(ends), pa.py_buffer(flat)])
                yield pa.RecordBatch.from_arrays([pa.array(codes[one].view(np.int64)), pa.array(keys[one]), pa.array(ids[one]), content],
                                                 ["anchor", "context", "id", "items"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare blocks of different contexts; a block ends where the anchor changes."""
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            keys = batch.column(1).to_numpy()
            if not len(keys):
                continue
            new = np.append(last is None or keys[0] != last, keys[1:] != keys[:-1])
            last = keys[-1]
            held.append(batch.filter(pa.array(new)))
            if sum(b.column(3).nbytes for b in held) >= COMPARED_ITEMS * np.dtype(windows.item).itemsize:
                block = pa.concat_batches(held)
                codes = block.column(0).to_numpy()
                cut = int(np.searchsorted(codes, codes[-1]))
                yield from _compared(block[:cut], windows)
                held = [block[cut:]]
        if held:
            yield from _compared(pa.concat_batches(held), windows)

    met = texts.mapInArrow(references, "anchor bigint, context bigint, id bigint, items binary")
    answers = met.repartition("anchor").sortWithinPartitions("anchor", "context", "id").mapInArrow(answer, "context bigint, bits bigint")

    def window_codes(batch: pa.RecordBatch) -> Iterator[tuple]:
        """Codes of the windows in crowded lots, with each one's context, text and number in the context."""
        for items, codes, keys, starts, counts, _, ids, _ in contexts(batch):
            one = first_ones(codes, keys, ids, True)
            counts, begins = counts[one], np.repeat(starts[one], counts[one])
            spots = gather(np.arange(len(items)), starts[one], counts)
            own = stretch_codes(items.astype(np.uint64) + np.uint64(1), spots, spots + windows.size)
            yield own, np.repeat(keys[one], counts), np.repeat(ids[one], counts), spots - begins

    if lots.any():
        twice = shared(texts, repeated_codes(texts, lambda batch: (own for own, *_ in window_codes(batch))))

        def repeating_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for own, *rest in window_codes(batch):
                    keep = may_hold(twice.value, _spot(own))
                    yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (own.view(np.int64), *rest)], ["window", "context", "id", "number"])

        answers = answers.union(_counted(stored(texts.mapInArrow(repeating_windows, "window bigint, context bigint, id bigint, number bigint"), "windows"),
                                         known, windows.repeated))
    verdicts = stored(known.join(answers, "context", "left").where("n > 1 or bits != 0").select("context", "first_id", "n", "bits"), "verdicts")
    marked = shared(texts, bit_filter(verdicts.select(F.col("context").bitwiseAND(FILTER_BITS - 1))))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, keys, _, counts, start, ids, tags in contexts(batch):
                keep = may_hold(marked.value, keys & (FILTER_BITS - 1))
                place = tags << TAG_BIT | counts << COUNT_BIT | start
                yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (keys, ids, place)], ["context", "id", "place"])

    bits = F.when(F.expr(windows.repeated), F.lit(ALL)).otherwise(F.coalesce("bits", F.lit(0)))
    marks = texts.mapInArrow(places, "context bigint, id bigint, place bigint").join(verdicts, "context").select(
        "id", F.struct("place", bits.alias("bits")).alias("mark")).where("mark.bits != 0")
    return marks.groupBy("id").agg(F.collect_list("mark").alias("marks"))  # as many as the text has anchors


def _counted(found: DataFrame, known: DataFrame, repeated: str) -> DataFrame:
    """The bit mask of each context's windows to mark, from counts of the windows over all tasks.

    A filter may let other texts than the first send a context; their rows say in which texts a
    window is, but only the first text's are answered.
    """
    place = F.xxhash64("context", "number")
    groups = found.groupBy("window").agg(F.min("id").alias("first_id"), F.min(place).alias("low"), F.max(place).alias("high")).where("low != high")
    groups = stored(groups.select("window", "first_id", F.lit(2).alias("n")), "window-counts")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("number").cast("int"))
    marked = found.join(groups, "window").where(repeated).groupBy("context", "id").agg(F.bit_or(bit).alias("bits"))
    firsts = known.select("context", F.col("first_id").alias("id"))
    return marked.join(firsts, ["context", "id"], "left_semi").select("context", "bits")


def _compared(block: pa.RecordBatch, windows: Windows) -> Iterator[pa.RecordBatch]:
    """Compare the contexts of a block, about SORTED_ITEMS items at a time, those with one anchor together."""
    if not len(block):
        return
    anchor, keys, first_id = (block.column(c).to_numpy() for c in range(3))
    data, size = block.column(3), np.dtype(windows.item).itemsize
    ends = np.frombuffer(data.buffers()[1], np.int32)[data.offset: data.offset + len(keys) + 1].astype(np.int64)
    items = np.frombuffer(data.buffers()[2], np.uint8)[ends[0]: ends[-1]].view(windows.item)
    starts = (ends - ends[0]) // size
    new = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    part = starts[new] // SORTED_ITEMS
    cuts = np.append(new[np.append(True, part[1:] != part[:-1])], len(keys))
    for a, b in zip(cuts[:-1], cuts[1:]):
        own = starts[a: b + 1]
        bits = windows.compare(Contexts(items[own[0]: own[-1]], own[:-1] - own[0], np.diff(own) - windows.size + 1, first_id[a:b]))
        yield pa.RecordBatch.from_arrays([pa.array(keys[a:b][bits != 0]), pa.array(bits[bits != 0])], ["context", "bits"])


def window_bits(flags: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Pack one flag per window into a bit mask per context."""
    begins = np.cumsum(counts) - counts
    spot = np.arange(len(flags)) - np.repeat(begins, counts)
    return np.add.reduceat(np.where(flags, np.int64(1) << spot, 0), begins)


def covered(marks: pa.Array, tags: np.ndarray, among: np.ndarray, size: int) -> np.ndarray:
    """Which items lie under a marked window, from each text's ``marks``."""
    edges = np.zeros(among[-1] + 1, np.int64)
    counts, flat = np.diff(np.asarray(marks.offsets)), marks.flatten()
    place, bits = flat.field("place").to_numpy(), flat.field("bits").to_numpy()
    own = place >> TAG_BIT == np.repeat(tags, counts)  # rows that repeat an id also get each other's marks
    start = ((place & ((1 << COUNT_BIT) - 1)) + np.repeat(among[:-1], counts))[own]
    last, bits = start + ((place[own] >> COUNT_BIT) & 63) - 1, bits[own]
    np.add.at(edges, start[bits == ALL], 1)
    np.add.at(edges, last[bits == ALL] + size, -1)
    start, bits = start[bits != ALL], bits[bits != ALL]
    for bit in range(63):
        at = start[(bits >> bit) & 1 == 1] + bit
        np.add.at(edges, at, 1)
        np.add.at(edges, at + size, -1)
    return np.cumsum(edges)[:-1] > 0


def apply_marks(docs: DataFrame, windows: Windows, schema: str, finish: Callable, id_col: str, text_col: str) -> DataFrame:
    """Bring each text together with its marks.

    ``finish`` gets a slice of texts and which of their items are marked, and returns the
    columns after ``id``. Texts are compressed on their way to the marks.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = [F.xxhash64("text").alias("d1"), F.xxhash64("text", F.lit(1)).alias("d2")]
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.pmod(F.xxhash64(text), F.lit(1 << 16)).alias("tag"), text.alias("text"))
    named = texts.where("id is not null").select("id", "tag", *digest)
    groups = stored(named.groupBy("d1", "d2").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n")), "equal-texts")
    first = lambda id_col: F.pmod(F.xxhash64("d1", id_col), F.lit(FILTER_BITS))
    firsts = shared(docs, bit_filter(groups.select(first("first_id"))))

    def originals(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(may_hold(firsts.value, batch.column(3).to_numpy())))

    once = texts.where("id is not null").select("*", digest[0]).select("id", "tag", "text", first("id").alias("spot"))
    copies = named.join(groups.where("n > 1"), ["d1", "d2"]).where(windows.repeated).groupBy("id").agg(F.collect_set("tag").alias("whole"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor().compress
        for batch in batches:
            packed = [squeeze(t) for t in batch.column(2).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(packed, pa.binary())], ["id", "tag", "packed"])

    packed = texts.mapInArrow(pack, "id bigint, tag bigint, packed binary")
    none = F.array().cast("array<struct<place:bigint,bits:bigint>>")
    # Both kinds of answers are put together before they meet the texts, which so move only once.
    answers = marked_windows(once, windows, originals).join(copies, "id", "full")
    both = packed.join(answers, "id", "left").select(
        "id", "tag", "packed", F.coalesce("marks", none).alias("marks"), F.coalesce(F.array_contains("whole", F.col("tag")), F.lit(False)).alias("whole"))
    names = [part.split()[0] for part in schema.split(", ")]

    def done(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            tags = batch.column(1).to_numpy()
            for start in range(0, len(batch), UNPACKED_ROWS):
                part = batch[start: start + UNPACKED_ROWS]
                full = pa.array([restore(t) for t in part.column(2).to_pylist()], pa.large_binary()).cast(pa.large_string())
                for first, last, data, offsets in text_slices(full):
                    among = windows.read(data, offsets)[1]
                    gone = covered(part.column(3)[first:last], tags[start + first: start + last], among, windows.size)
                    counts = np.diff(among)
                    gone |= np.repeat(part.column(4)[first:last].to_numpy(zero_copy_only=False) & (counts >= windows.size), counts)
                    yield pa.RecordBatch.from_arrays([part.column(0)[first:last], *finish(data, offsets, gone)], names)

    return both.mapInArrow(done, schema)
