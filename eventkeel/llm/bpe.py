"""Byte-level BPE encoding and decoding, with merges done for many words at once.

Texts are cut into pieces by comparing the classes of neighbouring characters. The symbols of
all new pieces of a batch then lie in one flat array. Each round looks up every pair of
neighbours by binary search among the sorted merge pairs, finds the lowest rank in each piece,
and merges that pair there. A piece of many symbols would need as many rounds as it has merges;
such pieces share rounds instead that each merge one pair wherever it stands, from the lowest rank
up, and look up only the pairs beside a merge. Pieces repeat, so each task keeps the tokens of
those it has seen.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventkeel.llm.codes import gather, stretch_codes, text_slices

SLICE_BYTES = 1 << 20
KNOWN_PIECES = 1_000_000
PIECES_A_TIME = 20_000
LONG_PIECE = 64
LETTER, NUMBER, SPACE, OTHER = range(4)
# Characters with Unicode's White_Space property.
SPACES = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
_NONE = np.int64(1) << np.int64(62)


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Letter, number, space or other, for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    classes = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    classes[list(SPACES)] = SPACE
    return classes


def piece_starts(chars: np.ndarray, part_starts: np.ndarray) -> np.ndarray:
    """Where pieces start among the code points of texts whose parts start at ``part_starts``.

    A piece is a run of letters, of numbers or of other characters, with one space before it,
    or a run of white space up to such a space. English endings such as 's and 're are pieces
    of their own unless a space or another sign stands before the apostrophe.
    """
    if not len(chars):
        return np.zeros(0, np.int64)
    part = np.zeros(len(chars) + 1, bool)
    part[part_starts] = part[-1] = True
    kind = character_classes()[chars]
    space = kind == SPACE
    starts = part[:-1].copy()
    starts[1:] |= (kind[1:] != kind[:-1]) & (chars[:-1] != 0x20)
    starts[1:] |= space[1:] & ~space[:-1]
    starts[:-1] |= space[:-1] & ~space[1:] & ~part[1:-1]
    marks = np.flatnonzero((chars == ord("'")) & starts)
    if len(marks):
        padded = np.append(chars, [0, 0, 0])
        one, two = padded[marks + 1], padded[marks + 2]
        inside = ~part[np.minimum(marks + 1, len(chars))]
        short = inside & np.isin(one, [ord(c) for c in "stmd"])
        long = inside & ~part[np.minimum(marks + 2, len(chars))] & np.isin(one << 8 | two, [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")])
        long &= (one < 128) & (two < 128)
        starts[marks[short | long] + 1] = False
        after = np.concatenate([marks[short] + 2, marks[long] + 3])
        starts[after[after < len(chars)]] = True
    return np.flatnonzero(starts)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: itself if printable, else one from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Bpe:
    """A tokenizer read from the text of a ``tokenizers`` JSON file with a byte-level BPE model.

    Encoding equals that library's without special tokens added; the strings of added tokens
    in a text become those tokens. Decoding replaces invalid UTF-8 as that library does.
    """

    def __init__(self, text: str):
        spec = json.loads(text)
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.of_byte = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.of_byte[byte] = vocab[letter]
        self.added = {t["content"].encode(): t["id"] for t in spec.get("added_tokens", ())}
        tokens = {i: bytes(letters[c] for c in token) for token, i in vocab.items() if token.encode() not in self.added}
        tokens |= {i: content for content, i in self.added.items()}
        spelled = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.spelling = np.frombuffer(b"".join(spelled), np.uint8)
        self.lengths = np.fromiter(map(len, spelled), np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.forget()

    def forget(self) -> None:
        self.codes, self.at, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def merge(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of pieces that follow each other in ``data``, and their number in each piece."""
        out, long = np.full(len(data), -1, np.int64), sizes > LONG_PIECE
        within = np.repeat(long, sizes)
        out[~within] = self._merge_by_piece(data[~within], sizes[~long])
        if long.any():
            out[within] = self._merge_by_rank(data[within], sizes[long])
        used = out >= 0
        return out[used].astype(np.uint32), np.add.reduceat(used, np.cumsum(sizes) - sizes, dtype=np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which each pair of symbols merges, or _NONE."""
        pairs = left << 32 | right
        place = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.where(self.keys[place] == pairs, self.order[place], _NONE)

    def _merge_by_piece(self, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The token that begins at each byte, or -1; a round merges the lowest pair of every piece."""
        symbols = self.of_byte[data]
        piece = np.repeat(np.arange(len(sizes)), sizes)
        spot = np.arange(len(symbols))  # where each symbol began, to put finished pieces back in order
        out = np.full(len(symbols), -1, np.int64)
        while len(symbols):
            rank = np.append(np.where(piece[:-1] == piece[1:], self._ranks(symbols[:-1], symbols[1:]), _NONE), _NONE)
            first = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(symbols))))
            finished = lowest == _NONE
            out[spot[finished]] = symbols[finished]
            joins = np.flatnonzero((rank == lowest) & ~finished)
            joins = self._alternate(joins, joins + 1)
            symbols[joins] = self.merged[rank[joins]]
            stay = ~finished
            stay[joins + 1] = False
            symbols, piece, spot = symbols[stay], piece[stay], spot[stay]
        return out

    def _merge_by_rank(self, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """As _merge_by_piece; a round merges all pairs of the lowest rank that any piece has.

        Symbols stay in place and know their neighbours, so a round costs as much as it merges.
        """
        end = len(data)
        symbols = np.append(self.of_byte[data], -1)  # the last one stands behind every piece and merges with none
        before, after = np.arange(-1, end), np.arange(1, end + 2)
        bounds = np.cumsum(sizes)
        after[bounds - 1], before[bounds - sizes] = end, end
        rank, waiting, ranks = np.full(end + 1, _NONE), {}, []

        def look_up(spots: np.ndarray) -> None:
            spots = spots[spots < end]
            rank[spots] = found = self._ranks(symbols[spots], symbols[after[spots]])
            spots, found = spots[found < _NONE], found[found < _NONE]
            order = np.argsort(found, kind="stable")
            spots, found = spots[order], found[order]
            cuts = [0, *(np.flatnonzero(np.diff(found)) + 1).tolist(), len(found)]
            for low, high in zip(cuts[:-1], cuts[1:]):
                if low < high:
                    value = int(found[low])
                    if value not in waiting:
                        waiting[value] = []
                        heapq.heappush(ranks, value)
                    waiting[value].append(spots[low:high])

        look_up(np.arange(end))
        while ranks:
            lowest = heapq.heappop(ranks)
            joins = np.unique(np.concatenate(waiting.pop(lowest)))
            joins = joins[rank[joins] == lowest]
            joins = self._alternate(joins, after[joins])
            gone = after[joins]
            symbols[joins], symbols[gone], rank[gone] = self.merged[lowest], -1, _NONE
            after[joins] = after[gone]
            before[after[joins]] = joins
            look_up(np.unique(np.concatenate([joins, before[joins]])))
        return symbols[:-1]

    @staticmethod
    def _alternate(joins: np.ndarray, partners: np.ndarray) -> np.ndarray:
        """The pairs that can merge: where they overlap, such as in aaaa, only every other one."""
        begins = np.append(True, partners[:-1] != joins[1:])[:len(joins)]
        at = np.arange(len(joins))
        return joins[(at - np.maximum.accumulate(np.where(begins, at, 0))) % 2 == 0]

    def tokens_of(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and number, among ``self.ids``, of the tokens of each piece; new pieces are worked out first."""
        codes, first, back = np.unique(stretch_codes(data.astype(np.uint64) + np.uint64(1), starts, ends), return_index=True, return_inverse=True)
        if len(self.codes) > KNOWN_PIECES:
            self.forget()
        place = np.searchsorted(self.codes, codes)
        new = np.ones(len(codes), bool)
        inside = place < len(self.codes)
        new[inside] = self.codes[place[inside]] != codes[inside]
        todo = first[new]
        ids, counts = [self.ids], []
        for i in range(0, len(todo), PIECES_A_TIME):
            some = todo[i: i + PIECES_A_TIME]
            sizes = ends[some] - starts[some]
            more, count = self.merge(gather(data, starts[some], sizes), sizes)
            ids.append(more)
            counts.append(count)
        if counts:
            count = np.concatenate(counts)
            at = len(self.ids) + np.cumsum(count) - count
            self.ids = np.concatenate(ids)
            self.codes, self.at, self.count = (np.insert(old, place[new], added) for old, added in (
                (self.codes, codes[new]), (self.at, at), (self.count, count)))
            place = np.searchsorted(self.codes, codes)
        return self.at[place][back], self.count[place][back]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the texts that ``offsets`` cut from UTF-8 ``data``, and each text's offset among them."""
        raw, special = data.tobytes(), []
        for content, token in self.added.items():
            at = raw.find(content)
            while at >= 0:
                if np.searchsorted(offsets, at, "right") == np.searchsorted(offsets, at + len(content), "left"):
                    special.append((at, at + len(content), token))
                at = raw.find(content, at + len(content))
        chars = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32).astype(np.int64)
        byte_at = np.cumsum(1 + (chars >= 0x80) + (chars >= 0x800) + (chars >= 0x10000))
        byte_at = np.concatenate([[0], byte_at])
        cuts = np.unique(np.concatenate([offsets, *([a, b] for a, b, _ in special)]).astype(np.int64))
        starts = byte_at[piece_starts(chars, np.searchsorted(byte_at, cuts[cuts < len(data)]))]
        ends = np.append(starts[1:], len(data))
        for a, b, _ in special:  # one piece each, whatever signs it has
            inner = (starts > a) & (starts < b)
            starts, ends = starts[~inner], ends[~inner]
            ends[np.searchsorted(starts, a)] = b
        at, count = self.tokens_of(data, starts, ends) if len(starts) else (starts, starts)
        ids = self.ids
        if special:
            ids, at, count = np.append(ids, np.uint32([t for _, _, t in special])), at.copy(), count.copy()
            spots = np.searchsorted(starts, [a for a, _, _ in special])
            at[spots], count[spots] = len(self.ids) + np.arange(len(special)), 1
        sums = np.concatenate([[0], np.cumsum(count)])
        return gather(ids, at, count), sums[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of token ids in UTF-8, special tokens included."""
        spelled = gather(self.spelling, self.begins[ids], self.lengths[ids]).tobytes()
        return spelled.decode("utf-8", "replace").encode()


@lru_cache(maxsize=1)
def _tokenizer(text: str) -> Bpe:
    return Bpe(text)


def _applied(docs: DataFrame, tokenizer_file: str, id_col: str, text_col: str, schema: str,
             columns: Callable[[Bpe, np.ndarray, np.ndarray], list[pa.Array]]) -> DataFrame:
    # The vocabulary is one file of fixed size, and goes to the tasks as a broadcast variable.
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(vocabulary.value)
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(1), SLICE_BYTES):
                ids, among = bpe.encode(data, offsets)
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], *columns(bpe, ids, among)], names)

    names = [part.split()[0] for part in schema.split(", ")]
    return docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).mapInArrow(encode, schema)


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text; returns ``id`` and ``token_ids`` per input row.

    A null text counts as empty and has no tokens. Ids may be null or repeat; other columns
    are not read. An empty table gives an empty result.
    """
    def columns(_: Bpe, ids: np.ndarray, among: np.ndarray) -> list[pa.Array]:
        return [pa.ListArray.from_arrays(pa.array(among, pa.int32()), pa.array(ids.view(np.int32)))]

    return _applied(docs, tokenizer_file, id_col, text_col, "id bigint, token_ids array<int>", columns)


def round_trip(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode its tokens again, to compare runs and tokenizers by digest.

    Returns per input row ``id``, ``n_tokens``, ``ids_sha256`` (ids as little-endian 32-bit
    integers) and ``decoded_sha256`` (the decoded text in UTF-8). Odd rows as in :func:`encode_texts`.
    """
    def columns(bpe: Bpe, ids: np.ndarray, among: np.ndarray) -> list[pa.Array]:
        own = [ids[a:b] for a, b in zip(among[:-1], among[1:])]
        return [pa.array(np.diff(among), pa.int64()), pa.array([hashlib.sha256(i.astype("<u4").tobytes()).hexdigest() for i in own], pa.string()),
                pa.array([hashlib.sha256(bpe.decode(i)).hexdigest() for i in own], pa.string())]

    return _applied(docs, tokenizer_file, id_col, text_col,
                    "id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string", columns)
