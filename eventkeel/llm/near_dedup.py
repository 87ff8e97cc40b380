"""Near-duplicate detection with SetSketch registers.

A text is the set of its word shingles. Each shingle sends exponentially distributed values to
the registers of a sketch, and each register keeps the smallest, rounded to a power of a base.
Two sets agree in a register about as often as they overlap. Registers are cut into bands, and
texts that agree in a whole band become candidates. In each group of candidates the overlap is
first estimated from all registers by likelihood; likely pairs are verified on the full sets.

Texts with equal sets are one node from the start, so copies cost no comparisons.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventkeel.llm.codes import mix, owners, runs, stretch_codes, text_slices, word_codes, words
from eventkeel.llm.components import components
from eventkeel.llm.tables import FILTER_BITS, bit_filter, may_hold, shared, stored, with_row_keys

BANDS, BAND_SIZE = 40, 8
REGISTERS = BANDS * BAND_SIZE
STEPS_PER_OCTAVE, OFFSET = 8, 40
BASE = 2 ** (1 / STEPS_PER_OCTAVE)
GROUP_SHINGLES = 4_000_000
LIKELIHOOD_MARGIN = 12.0
NO_LEADER = np.iinfo(np.int64).min


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle codes of all texts, and each text's offset among them."""
    starts, ends, among = words(data, offsets)
    codes = word_codes(data, starts, ends, True)
    begin = runs(among, size)
    counts = np.diff(among)
    short = np.flatnonzero((counts > 0) & (counts < size))
    shingles = np.concatenate([stretch_codes(codes, begin, begin + size), stretch_codes(codes, among[short], among[short + 1])])
    row = np.concatenate([np.searchsorted(among, begin, "right") - 1, short])
    order = np.lexsort((shingles, row))
    shingles, row = shingles[order], row[order]
    new = np.append(True, (shingles[1:] != shingles[:-1]) | (row[1:] != row[:-1]))[: len(row)]
    return shingles[new], np.searchsorted(row[new], np.arange(len(offsets)))


def sketches(shingles: np.ndarray, among: np.ndarray) -> np.ndarray:
    """SetSketch registers of every set, one row each; empty sets have zeros.

    A shingle's values come in rising order, each for a random register, and stop at a limit
    above which a value can hardly be a minimum. Sets with a register left empty get a second,
    higher limit, so every register holds its true minimum.
    """
    counts, least = np.diff(among), np.full((len(among) - 1, REGISTERS), np.inf)
    todo = np.flatnonzero(counts)
    for room in (2, 12, 40):
        for small in (True, False):
            rows = todo[(counts[todo] < 64) == small]
            if len(rows):
                _fill(least, rows, shingles, among, (math.log(REGISTERS) + room) / counts[rows], small)
        todo = todo[np.isinf(least[todo]).any(1)]
    with np.errstate(divide="ignore"):
        out = np.clip(np.floor(-np.log2(least) * STEPS_PER_OCTAVE) + OFFSET, 0, 255)
    return out.astype(np.uint8)


def _fill(least: np.ndarray, rows: np.ndarray, shingles: np.ndarray, among: np.ndarray, limit: np.ndarray, small: bool) -> None:
    flat, counts = least.reshape(-1), among[rows + 1] - among[rows]
    item = np.arange(counts.sum()) + np.repeat(among[rows] - np.cumsum(counts) + counts, counts)
    code, at, most = shingles[item], np.repeat(rows * REGISTERS, counts), np.repeat(limit, counts)
    time, turn = np.zeros(len(code)), 0
    # Small sets need many values of each shingle: these are worked out many at a time.
    while len(code):
        expected = most.max() * REGISTERS
        width = max(1, min(int(expected / 4) + 8, 1 + 4_000_000 // len(code))) if small else 1
        turns = np.arange(turn + 1, turn + width + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        random = mix(code[:, None] + turns)
        waits = -np.log(((random >> np.uint64(32)).astype(np.float64) + 0.5) / 2**32) / REGISTERS
        waits[:, 0] += time
        times = np.cumsum(waits, axis=1)
        register = ((random & np.uint64(0xFFFFFFFF)) * np.uint64(REGISTERS)) >> np.uint64(32)
        good = times < most[:, None]
        np.minimum.at(flat, (at[:, None] + register.astype(np.int64))[good], times[good])
        on = good[:, -1]
        code, at, most, time, turn = code[on], at[on], most[on], times[on, -1], turn + width


def may_overlap(own: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray, least: float) -> np.ndarray:
    """Whether each other set can have a Jaccard similarity of ``least`` or more with the own one.

    The similarity's likelihood follows from how many registers are larger, smaller and equal.
    A set is ruled out if the best similarity is below ``least`` and exp(LIKELIHOOD_MARGIN)
    times as likely as ``least`` itself.
    """
    more, less = (own > others).sum(1)[:, None], (own < others).sum(1)[:, None]
    u = (size / (size + sizes))[:, None]
    v, most = 1 - u, np.minimum(size, sizes) / np.maximum(size, sizes)
    levels = np.column_stack([np.full(len(sizes), least), np.linspace(0, 1, 21) * most[:, None]])
    chance = lambda x: np.clip(-np.log(1 - np.clip(x, 0, 1) * (BASE - 1) / BASE) / math.log(BASE), 1e-9, 1)
    up, down = chance(u - v * levels), chance(v - u * levels)
    fit = more * np.log(up) + less * np.log(down) + (REGISTERS - more - less) * np.log(np.clip(1 - up - down, 1e-9, 1))
    best = levels[np.arange(len(sizes)), fit.argmax(1)]
    return (most >= least - 1e-9) & ((best >= least) | (fit[:, 0] >= fit.max(1) - LIKELIHOOD_MARGIN))


def link_group(ids: np.ndarray, sets: list[np.ndarray], registers: np.ndarray, percent: int) -> np.ndarray:
    """For each text of a group, the smallest id that it is linked with inside the group.

    Pairs that are already in one component are not compared any more.
    """
    order = np.argsort(ids)
    label, sizes = np.arange(len(ids)), np.array([len(s) for s in sets])
    for place, i in enumerate(order[:-1]):
        rest = order[place + 1:]
        rest = rest[label[rest] != label[i]]
        if len(rest) > 1:
            rest = rest[may_overlap(registers[i], registers[rest], sizes[i], sizes[rest], percent / 100)]
        for j in rest:
            if label[j] == label[i]:
                continue
            few, many = sorted((sets[i], sets[j]), key=len)
            if 100 * len(few) < percent * len(many):
                continue
            common = int((many[np.minimum(np.searchsorted(many, few), len(many) - 1)] == few).sum())
            if 100 * common >= percent * (len(few) + len(many) - common):
                label[label == label[j]] = label[i]
    smallest = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(smallest, label, ids)
    return smallest[label]


def near_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts linked by a Jaccard similarity of ``percent`` or more, also through other texts.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased; a text
    shorter than a shingle is one shingle. Returns one row per input row: ``id``,
    ``n_shingles`` (distinct), ``component_id`` (the smallest id of the group) and ``kept``
    (whether the row has that id). Null and empty texts and those without words have no
    shingles and are groups of their own. Rows without an id take no part: their component is
    null and they are kept. Rows that repeat an id share its group. An empty table gives an
    empty result.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(1)):
                shingles, among = shingle_sets(data, offsets, shingle_words)
                counts, row = np.diff(among), owners(among)
                keys = np.zeros((last - first, 2), np.uint64)
                np.add.at(keys[:, 0], row, mix(shingles))
                np.bitwise_xor.at(keys[:, 1], row, mix(shingles ^ np.uint64(0x5555555555555555)))
                bands = sketches(shingles, among).view(np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], pa.array(counts), *(pa.array(keys[:, i].view(np.int64), mask=counts == 0) for i in (0, 1)),
                     pa.array(bands.tobytes() and [b.tobytes() for b in bands], pa.binary())], ["id", "n_shingles", "k1", "k2", "sketch"])

    described = stored(texts.mapInArrow(describe, "id bigint, n_shingles bigint, k1 bigint, k2 bigint, sketch binary"), "near-sets")
    nodes = stored(described.where("id is not null and n_shingles > 0").groupBy("k1", "k2").agg(
        F.min("id").alias("node"), F.first("sketch").alias("sketch"), F.first("n_shingles").alias("n")), "near-nodes")
    links = _links(texts, nodes, shingle_words, percent)
    groups = components(links)
    named = nodes.join(groups, F.col("node") == F.col("id"), "left").select(
        "k1", "k2", F.coalesce("component_id", "node").alias("component_id"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return described.join(named, ["k1", "k2"], "left").select(
        "id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def _links(texts: DataFrame, nodes: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Verified links between texts that share a band, few enough to span each group."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
        for batch in batches:
            bands = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint64).reshape(-1, BANDS)
            yield pa.RecordBatch.from_arrays([pa.array(mix(bands ^ salt).reshape(-1).view(np.int64)),
                                              pa.array(np.repeat(batch.column(0).to_numpy(), BANDS))], ["band", "node"])

    bands = nodes.select("node", "sketch").mapInArrow(cut, "band bigint, node bigint")
    # Every text of a band joins the group of the band's leader. Similar texts have few leaders among them.
    rank = F.struct(F.xxhash64("node").alias("rank"), "node")
    leaders = bands.groupBy("band").agg(F.min(rank).alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = bands.join(leaders.select("band", F.col("leader.node").alias("leader")), "band").select("leader", "node").distinct()
    members = stored(members.join(nodes.select("node", "n"), "node"), "near-members")

    # A large group is cut into parts, and its leader meets each. Texts that end up in the leader's
    # component need no comparison with each other across parts; only the others are still loose.
    parts = members.groupBy("leader").agg(F.ceil(F.sum("n") / GROUP_SHINGLES).cast("int").alias("y"))
    part = lambda count: F.pmod(F.xxhash64("node", F.lit("part")), count).cast("int")
    own_parts = F.when(F.col("node") == F.col("leader"), F.sequence(F.lit(0), F.col("y") - 1)).otherwise(F.array(part(F.col("y"))))
    cells = members.join(parts, "leader").select("node", "leader", F.explode(own_parts).alias("x"), "y")
    found = stored(_compare(texts, cells, shingle_words, percent), "near-links")
    links, loose = found.where("loose_in is null").select("a", "b"), found.where("loose_in is not null").select(F.col("loose_in").alias("leader"), F.col("a").alias("node"))
    if loose.isEmpty():
        return links

    # Parts of loose texts meet each other (y from 0) and every part of the leader's component (y below 0).
    still = members.join(loose.select("leader").distinct(), "leader").join(loose.withColumn("loose", F.lit(True)), ["leader", "node"], "left").withColumn(
        "loose", F.coalesce("loose", F.lit(False)))
    count = lambda which: F.ceil(F.sum(F.when(which, F.col("n"))) / GROUP_SHINGLES).cast("int")
    counts = still.groupBy("leader").agg(count(F.col("loose")).alias("loose_parts"), count(~F.col("loose")).alias("other_parts"))
    still = still.join(counts, "leader").withColumn("part", part(F.when(F.col("loose"), F.col("loose_parts")).otherwise(F.col("other_parts"))))
    numbers = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    cell = lambda x, y: F.struct(x.alias("x"), y.alias("y"))
    loose_cells = F.concat(
        F.transform(F.filter(numbers("loose_parts"), lambda p: p != F.col("part")), lambda p: cell(F.least(p, F.col("part")), F.greatest(p, F.col("part")))),
        F.transform(numbers("other_parts"), lambda p: cell(F.col("part"), -1 - p)))
    other_cells = F.transform(numbers("loose_parts"), lambda p: cell(p, -1 - F.col("part")))
    cells = still.select("node", "leader", F.explode(F.when(F.col("loose"), loose_cells).otherwise(other_cells)).alias("cell")).select("node", "leader", "cell.*")
    return links.union(_compare(texts, cells, shingle_words, percent).where("loose_in is null").select("a", "b"))


def _compare(texts: DataFrame, cells: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between the texts (``node``) that share a cell (``leader``, ``x``, ``y``).

    Where the leader is in its cell and has further ones, texts outside its component are also
    returned: as ``a``, with the leader as ``loose_in``.
    """
    hashed = lambda column: F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
    wanted = shared(texts, bit_filter(cells.select(hashed("node"))))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = may_hold(wanted.value, batch.column(2).to_numpy())
            for first, last, data, offsets in text_slices(batch.column(1).filter(pa.array(keep))):
                shingles, among = shingle_sets(data, offsets, shingle_words)
                own = sketches(shingles, among)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).filter(pa.array(keep))[first:last], pa.array([shingles[a:b].tobytes() for a, b in zip(among[:-1], among[1:])], pa.binary()),
                     pa.array([r.tobytes() for r in own], pa.binary())], ["node", "shingles", "sketch"])

    sets = texts.where("id is not null").withColumn("spot", hashed("id")).mapInArrow(full_sets, "node bigint, shingles binary, sketch binary")
    met = cells.join(sets, "node").repartition("leader", "x", "y").sortWithinPartitions("leader", "x", "y")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows, found = None, [], []

        def finish() -> None:
            if len(rows) > 1:
                ids = np.array([r[0] for r in rows], np.int64)
                registers = np.frombuffer(b"".join(r[2] for r in rows), np.uint8).reshape(-1, REGISTERS)
                linked = link_group(ids, [np.frombuffer(r[1], np.uint64) for r in rows], registers, percent)
                found.append((ids[linked != ids], linked[linked != ids], np.full((linked != ids).sum(), NO_LEADER)))
                leader, _, parts = key
                if parts > 1 and leader in ids:
                    loose = ids[linked != linked[ids == leader][0]]
                    found.append((loose, loose, np.full(len(loose), leader)))
            rows.clear()

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("leader", "x", "y", "node", "shingles", "sketch")]
            for *new, node, shingles, sketch in zip(*columns):
                if new != key:
                    finish()
                    key = new
                rows.append((node, shingles, sketch))
        finish()
        a, b, leaders = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*found) if found else ((), (), ())))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(leaders, mask=leaders == NO_LEADER)], ["a", "b", "loose_in"])

    return met.mapInArrow(compare, "a bigint, b bigint, loose_in bigint")


def drop_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input's rows and columns with one text of each group of near-duplicates.

    The row with the smallest id stays. Rows that repeat an id or have none are texts of their
    own; one without an id stays only if its whole group has none.
    """
    keyed, key = with_row_keys(docs, id_col)
    groups = near_groups(keyed, shingle_words, percent, key, text_col).select(F.col("id").alias(key), "component_id")
    number = F.col(id_col).cast("bigint")
    ids = keyed.select(key, F.struct(number.isNull().alias("unnamed"), number.alias("id"), F.col(key).alias("key")).alias("place"))
    kept = groups.join(ids, key).groupBy("component_id").agg(F.min("place").alias("first")).select(F.col("first.key").alias(key))
    return keyed.join(kept, key, "left_semi").select(*docs.columns)
