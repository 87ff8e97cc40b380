"""Removing passages that occur elsewhere, by counting windows of words.

A passage repeats where a window of words has the same code as a window in another place. All
contexts of the corpus that share an anchor are compared together, so every place that could
hold the same window is among them.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventkeel.llm.codes import gather, stretch_codes, word_codes, words
from eventkeel.llm.repeats import Contexts, Windows, apply_marks, window_bits

ANCHOR_WORDS = 8


def read_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, among = words(data, offsets)
    return (word_codes(data, starts, ends, False) >> np.uint64(32)).astype(np.uint32), among


def repeated_windows(block: Contexts, size: int) -> np.ndarray:
    """Mark the windows of each context that are in the block more than once."""
    starts = gather(np.arange(len(block.items)), block.starts, block.counts)
    codes = stretch_codes(block.items.astype(np.uint64) + np.uint64(1), starts, starts + size)
    _, index, places = np.unique(codes, return_inverse=True, return_counts=True)
    return window_bits(places[index] > 1, block.counts)


def remove_repeated_passages(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word under a window of ``window`` words that also starts anywhere else.

    Words are runs of characters other than ASCII white space, unchanged. Windows never cross
    texts and are judged on the input, not on what is left. Returns one row per input row:
    ``id``, ``n_words``, ``n_removed``, ``kept_text`` (the kept words joined by one space) and
    its ``kept_sha256``. Null and empty texts have no words. Rows without an id are neither
    changed nor a reason to change others; rows that repeat an id are texts of their own. An
    empty table gives an empty result. ``window`` is from ANCHOR_WORDS to 62 more than that.
    """
    if not 0 <= window - ANCHOR_WORDS < 62:
        raise ValueError(f"window must be from {ANCHOR_WORDS} to {ANCHOR_WORDS + 61} words")
    windows = Windows(window, ANCHOR_WORDS, np.uint32, read_words, lambda block: repeated_windows(block, window), "n > 1")

    def finish(data: np.ndarray, offsets: np.ndarray, gone: np.ndarray) -> list[pa.Array]:
        starts, ends, among = words(data, offsets)
        padded = np.append(data, np.uint8(0x20))
        removed = np.diff(np.append(0, np.cumsum(gone))[among])
        texts = []
        for a, b in zip(among[:-1], among[1:]):
            first, last = starts[a:b][~gone[a:b]], ends[a:b][~gone[a:b]]
            kept = gather(padded, first, last - first + 1)
            kept[np.cumsum(last - first + 1) - 1] = 0x20
            texts.append(kept[:-1].tobytes())
        return [pa.array(np.diff(among), pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string()),
                pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string())]

    return apply_marks(docs, windows, "id bigint, n_words bigint, n_removed bigint, kept_text string, kept_sha256 string", finish, id_col, text_col)
