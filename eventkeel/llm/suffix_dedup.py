"""Removing repeated byte strings with a suffix array, built by two-stage sorting.

Only suffixes smaller than their successors are sorted directly. All others follow from them:
a suffix that is larger than its successor has its place among those with the same first byte
in the order of the successors, so one pass over the buckets from the smallest byte up puts it
there. Common prefixes of neighbours then show which strings occur in several texts.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventkeel.llm.codes import gather
from eventkeel.llm.repeats import Contexts, Windows, apply_marks, window_bits

ANCHOR_BYTES = 20


def read_bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return data, offsets


def sort_directly(words: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Order suffixes by their first ``depth`` bytes, eight at a time; only ties look further."""
    order = suffixes[np.argsort(words[suffixes])]
    group = np.cumsum(np.append(True, words[order[1:]] != words[order[:-1]])[: len(order)])
    for at in range(8, depth, 8):
        same = group[1:] == group[:-1]
        tied = np.flatnonzero(np.append(same, False) | np.append(False, same)[: len(order)])
        if not len(tied):
            break
        some, own, next_words = order[tied], group[tied], words[np.minimum(order[tied] + at, len(words) - 1)]
        turn = np.lexsort((next_words, own))
        some, own, next_words = some[turn], own[turn], next_words[turn]
        order[tied] = some
        split = np.zeros(len(order), np.int64)
        split[tied[1:]] = (own[1:] == own[:-1]) & (next_words[1:] != next_words[:-1])
        group = group + np.cumsum(split)
    return order


def suffix_array(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``data`` in the order of their first ``depth`` bytes, and those bytes' first eight for each place."""
    n = len(data)
    padded = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
    words = np.zeros(n + 1, np.uint64)  # past the end all is zero
    for i in range(8):
        words[:n] |= padded[i: i + n] << np.uint64(56 - 8 * i)
    # A suffix is smaller than its successor if the next different byte is larger. The end is smaller than all.
    change = np.append(np.flatnonzero(data[1:] != data[:-1]), n - 1)
    turn = change[np.searchsorted(change, np.arange(n))]
    smaller = np.append(data, np.uint8(0))[turn + 1] > data
    direct = sort_directly(words, np.flatnonzero(smaller), depth)
    cuts = np.searchsorted(data[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    if n and not smaller[-1]:
        waiting[data[-1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        induced = np.concatenate([np.zeros(0, np.int64), *waiting[byte]])
        waiting[byte] = [induced]
        while len(induced):  # runs of one byte induce suffixes of their own bucket
            before = induced - 1
            induced = before[(before >= 0) & (data[before] == byte)]
            waiting[byte].append(induced)
        bucket = np.concatenate([*waiting[byte], direct[cuts[byte]: cuts[byte + 1]]])
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[data[before] > byte]
        first = data[before]
        order = np.argsort(first, kind="stable")
        for value, some in zip(*_by_value(first[order], before[order])):
            waiting[value].append(some)
    return np.concatenate(out), words


def _by_value(values: np.ndarray, rows: np.ndarray) -> tuple[list[int], list[np.ndarray]]:
    new = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
    return values[new].tolist(), np.split(rows, new[1:]) if len(new) else []


def common_prefix_reaches(order: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """For each place in the suffix array after the first, whether it shares ``depth`` bytes with the one before."""
    same = np.ones(max(len(order) - 1, 0), bool)
    for at in [*range(0, depth - 7, 8), depth - 8]:
        left = np.flatnonzero(same)
        a, b = order[left] + at, order[left + 1] + at
        inside = np.maximum(a, b) + 8 < len(words)  # eight whole bytes
        same[left] = inside & (words[np.minimum(a, len(words) - 1)] == words[np.minimum(b, len(words) - 1)])
    return same


def compare_suffixes(block: Contexts, size: int) -> np.ndarray:
    """Mark each context's windows that a text with a smaller id than its first text has in another context."""
    order, words = suffix_array(block.items, size)
    window = np.full(len(block.items), -1)
    starts = gather(np.arange(len(block.items)), block.starts, block.counts)
    window[starts] = np.arange(len(starts))
    own = np.repeat(block.first_id, block.counts)
    string = np.cumsum(np.append(0, ~common_prefix_reaches(order, words, size)))
    used = window[order] >= 0
    string, window = string[used], window[order][used]
    first = np.full(string[-1] + 1 if len(string) else 0, np.iinfo(np.int64).max)
    np.minimum.at(first, string, own[window])
    earlier = np.zeros(len(starts), bool)
    earlier[window] = first[string] < own[window]
    return window_bits(earlier, block.counts)


def remove_repeated_strings(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte under a string of ``length`` bytes that also starts in a text with a smaller id.

    Texts are taken as UTF-8 bytes; strings never cross texts and are judged on the input, not
    on what is left. Returns one row per input row: ``id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs), ``kept`` (the bytes left, which may end inside a character) and
    its ``kept_sha256``. Null and empty texts have no bytes. Rows without an id are neither
    changed nor a reason to change others; rows that repeat an id leave each other alone. An
    empty table gives an empty result. ``length`` is from ANCHOR_BYTES to 62 more than that.
    """
    if not 0 <= length - ANCHOR_BYTES < 62:
        raise ValueError(f"length must be from {ANCHOR_BYTES} to {ANCHOR_BYTES + 61} bytes")
    windows = Windows(length, ANCHOR_BYTES, np.uint8, read_bytes, lambda block: compare_suffixes(block, length), "id > first_id")

    def finish(data: np.ndarray, offsets: np.ndarray, gone: np.ndarray) -> list[pa.Array]:
        edge = gone & ~np.append(False, gone[:-1])[: len(gone)]
        edge[offsets[:-1][offsets[:-1] < len(data)]] |= gone[offsets[:-1][offsets[:-1] < len(data)]]
        removed, spans = (np.diff(np.append(0, np.cumsum(x))[offsets]) for x in (gone, edge))
        kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
        return [pa.array(np.diff(offsets), pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary()),
                pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())]

    return apply_marks(docs, windows, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, kept_sha256 string", finish, id_col, text_col)
