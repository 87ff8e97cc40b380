"""Near-duplicate detection with SimHash fingerprints.

A text's fingerprint has a bit for each of 64 majority votes of its shingle hashes, so texts
that share most shingles differ in few bits. To find all fingerprints within a few bits, the
64 bits are cut into three pieces more than bits may differ: of two close fingerprints, three
pieces are equal. Every fingerprint is therefore filed under each choice of three pieces, and
only fingerprints under one key are compared.

Equal fingerprints are one node from the start. A key under which too many others are filed is
cut once more in the same way, by its bits that are still free. After that at most as many
fingerprints can share a key as the last free bits allow, 65,536 at a distance of 3.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventkeel.llm.codes import LOWER, gather, owners, runs, text_slices, words
from eventkeel.llm.components import components
from eventkeel.llm.tables import stored

SEED = 42
EQUAL_PIECES = 3
COMPARED_AT_ONCE = 2048
VOTE_BLOCK = 1 << 16


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every shingle, repeats included, and the row of its text, in text order.

    A shingle is ``size`` words, A-Z lower-cased, with one space between; a text with fewer
    words is one shingle.
    """
    starts, ends, among = words(data, offsets)
    lengths = ends - starts + 1
    joined = gather(np.append(LOWER[data], np.uint8(0x20)), starts, lengths)
    begin = np.append(0, np.cumsum(lengths))
    joined[begin[1:] - 1] = 0x20
    counts = np.diff(among)
    short = np.flatnonzero((counts > 0) & (counts < size))
    full = runs(among, size)
    rows = np.concatenate([owners(among)[full], short])
    order = np.argsort(rows, kind="stable")
    first = np.concatenate([begin[full], begin[among[short]]])[order].tolist()
    last = (np.concatenate([begin[full + size], begin[among[short + 1]]])[order] - 1).tolist()
    joined = joined.tobytes()
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(first, last)), np.uint64, len(first))
    return hashes, rows[order]


def majority_bits(hashes: np.ndarray, rows: np.ndarray, texts: int) -> np.ndarray:
    """Each text's fingerprint: the bits set in more than half of its hashes."""
    votes = np.zeros((texts, 64), np.int64)
    for at in range(0, len(hashes), VOTE_BLOCK):
        block, owner = hashes[at: at + VOTE_BLOCK], rows[at: at + VOTE_BLOCK]
        bits = np.unpackbits(block.astype(">u8").view(np.uint8)).reshape(-1, 64)
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        votes[owner[first]] += np.add.reduceat(bits, first, axis=0, dtype=np.int64)
    bits = 2 * votes > np.bincount(rows, minlength=texts)[:, None]
    return np.packbits(bits, axis=1).view(">u8").ravel().astype(np.uint64)


def _fingerprinter(size: int) -> Callable:
    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text")):
                found = majority_bits(*shingle_hashes(data, offsets, size), last - first)
                yield pa.record_batch([batch.column("id").slice(first, last - first), pa.array(found.view(np.int64))], ["id", "bits"])
    return fingerprint


def fingerprints(docs: DataFrame, size: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every whole text: ``id`` and ``bits``, the 64 bits as a signed number.

    A null or empty text, or one of white space, has the fingerprint 0.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_fingerprinter(size), "id bigint, bits bigint")


def choice_masks(free: list[int], distance: int) -> list[tuple[int, list[int]]]:
    """Cut the ``free`` bits into pieces; for each choice of EQUAL_PIECES of them, its mask and the bits left free."""
    count = distance + EQUAL_PIECES
    pieces = [free[len(free) * i // count: len(free) * (i + 1) // count] for i in range(count)]
    masks = []
    for chosen in combinations(range(count), EQUAL_PIECES):
        held = {bit for i in chosen for bit in pieces[i]}
        masks.append((sum(1 << bit for bit in held), [bit for bit in free if bit not in held]))
    return masks


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def linked_in_group(group: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what all pairs within ``distance`` bits would connect, one fewer than members at most."""
    ends, others = [], []
    rest, waiting = group[1:], [group[0]]
    while len(rest):
        node = waiting.pop() if waiting else None
        if node is None:
            node, rest = rest[0], rest[1:]
        near = np.bitwise_count(rest ^ node) <= distance
        found = rest[near]
        if len(found):
            ends.append(np.full(len(found), node))
            others.append(found)
            waiting.extend(found)
            rest = rest[~near]
    empty = np.zeros(0, np.uint64)
    return np.concatenate([empty, *ends]), np.concatenate([empty, *others])


def _linker(distance: int, most: int | None) -> Callable:
    """Compare fingerprints that stand together under one key, in rows sorted by ``choice`` and ``key``.

    Gives links (``a``, ``b``). Groups of over ``most`` are handed on instead: ``a`` is the member
    and ``choice`` its key's choice, ``b`` is null.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_key, passing = np.zeros(0, np.uint64), None, False
        for batch in batches:
            if not batch.num_rows:
                continue
            choice, key, bits = (batch.column(c).to_numpy() for c in ("choice", "key", "bits"))
            bits = bits.view(np.uint64)
            edge = np.flatnonzero(np.append(True, (choice[1:] != choice[:-1]) | (key[1:] != key[:-1])))
            ends = np.append(edge[1:], len(bits))
            links, onward = [], []

            def close() -> None:
                if not passing and len(held) > 1:
                    links.append(linked_in_group(held, distance))

            several = np.flatnonzero((ends - edge > 1) | (edge == 0) | (ends == len(bits)))
            for a, b in zip(edge[several].tolist(), ends[several].tolist()):
                this = (int(choice[a]), int(key[a]))
                if this != held_key:
                    close()
                    held, held_key, passing = np.zeros(0, np.uint64), this, False
                held = np.append(held, bits[a:b])
                if most and (passing or len(held) > most):
                    onward.append((held, this[0]))
                    held, passing = np.zeros(0, np.uint64), True
            yield _linked(links, onward)
        if not passing and len(held) > 1:
            yield _linked([linked_in_group(held, distance)], [])

    def _linked(links: list, onward: list) -> pa.RecordBatch:
        a = np.concatenate([np.zeros(0, np.uint64), *(x for x, _ in links), *(x for x, _ in onward)]).view(np.int64)
        b = np.concatenate([np.zeros(0, np.uint64), *(y for _, y in links)]).view(np.int64)
        passed = len(a) - len(b)
        choice = np.repeat([c for _, c in onward], [len(x) for x, _ in onward]) if onward else np.zeros(0)
        return pa.record_batch([
            pa.array(a), pa.concat_arrays([pa.array(b), pa.nulls(passed, pa.int64())]),
            pa.concat_arrays([pa.nulls(len(b), pa.int32()), pa.array(choice.astype(np.int32))])], ["a", "b", "choice"])
    return link


def close_links(distinct: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints (``bits``, each once) within ``distance`` bits of each other."""
    masks = choice_masks(list(range(64)), distance)

    def compared(filed: DataFrame, most: int | None) -> DataFrame:
        together = filed.repartition("choice", "key").sortWithinPartitions("choice", "key")
        return stored(together.mapInArrow(_linker(distance, most), "a bigint, b bigint, choice int"), "close-links")

    keys = F.array(*[F.col("bits").bitwiseAND(F.lit(_signed(mask)).cast("bigint")) for mask, _ in masks])
    first = compared(distinct.select("bits", F.posexplode(keys).alias("choice", "key")), COMPARED_AT_ONCE)
    # Under the second key all bits of the first stay fixed, so two first keys never mix.
    finer = F.array(*[F.array(*[F.lit(_signed(mask | more)).cast("bigint") for more, _ in choice_masks(free, distance)]) for mask, free in masks])
    crowded = first.where("b is null").select(F.col("a").alias("bits"), "choice", F.posexplode(F.get(finer, F.col("choice"))).alias("finer", "mask"))
    second = compared(crowded.select("bits", (F.col("choice") * len(masks) + F.col("finer")).alias("choice"),
                                     F.col("bits").bitwiseAND(F.col("mask")).alias("key")), None)
    return first.where("b is not null").union(second).select("a", "b")


def simhash_groups(docs: DataFrame, size: int = 5, distance: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints differ in at most ``distance`` bits, directly or through others.

    Returns one row per input row: ``id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id of the group. Texts without words have the fingerprint 0 and are linked like
    any other. Rows that repeat an id are judged each by its own text. A null id never gives its
    name to a group with other ids. Other columns are not read; an empty table gives no rows.
    """
    rows = stored(fingerprints(docs, size, id_col, text_col), "fingerprints")
    distinct = stored(rows.groupBy("bits").agg(F.min("id").alias("least")), "fingerprints")
    grouped = components(close_links(distinct.select("bits"), distance)).select(F.col("id").alias("bits"), F.col("component_id").alias("node"))
    grouped = grouped.union(grouped.select("node", "node").distinct())  # the smallest of a group stands in no row of its own
    named = grouped.join(distinct, "bits").groupBy("node").agg(F.min("least").alias("component_id"))
    linked = grouped.join(named, "node").select("bits", "component_id")
    classes = stored(distinct.join(linked, "bits", "left").select(
        "bits", F.coalesce("component_id", "least").alias("component_id")), "fingerprints")
    return rows.join(classes, "bits").select("id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
