"""URL filtering with a cascade of Bloom filters.

One Bloom filter says "listed" for every listed key and, by mistake, for a few others. When
all keys that will ever be asked are known, the mistakes can be encoded as well: the next
filter holds the keys that the first wrongly accepts, the one after that the listed keys which
the second catches by mistake, and so on until no mistake is left. A key's answer is the
parity of the first level that doesn't know it, which is exact over those keys and needs no
join. The filters' size follows the list: with a first-level error rate of about the list's
share of all keys, each level is smaller than the one before.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkeel.llm.codes import mix
from eventkeel.llm.tables import ascii_lower, stored

MOST_LISTED = 10_000_000
MOST_LEVELS = 64


@dataclass(frozen=True)
class BloomLevel:
    """A bit array for 64-bit key codes; ``level`` varies the hash functions."""

    bits: np.ndarray
    hashes: int
    level: int

    def _spots(self, codes: np.ndarray) -> Iterable[np.ndarray]:
        one = mix(codes ^ mix(np.uint64([self.level + 1])))
        two = mix(one) | np.uint64(1)
        for i in range(self.hashes):
            yield (one + np.uint64(i) * two) % np.uint64(8 * len(self.bits))

    @classmethod
    def of(cls, codes: np.ndarray, error_rate: float, level: int) -> BloomLevel:
        hashes = max(1, round(-math.log2(error_rate)))
        size = max(8, math.ceil(len(codes) * hashes / math.log(2) / 8))
        out = cls(np.zeros(size, np.uint8), hashes, level)
        for spot in out._spots(codes):
            np.bitwise_or.at(out.bits, (spot >> np.uint64(3)).astype(np.int64), np.uint8(1) << (spot & np.uint64(7)).astype(np.uint8))
        return out

    def holds(self, codes: np.ndarray) -> np.ndarray:
        out = np.ones(len(codes), bool)
        for spot in self._spots(codes):
            out &= (self.bits[(spot >> np.uint64(3)).astype(np.int64)] >> (spot & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return out


def cascade_answer(levels: Sequence[BloomLevel], codes: np.ndarray) -> np.ndarray:
    """For each code, whether it is listed. Exact for the keys that the cascade was built over."""
    listed, asked = np.zeros(len(codes), bool), np.arange(len(codes))
    for depth, level in enumerate(levels):
        known = level.holds(codes[asked])
        listed[asked[~known]] = depth % 2 == 1
        asked = asked[known]
    listed[asked] = len(levels) % 2 == 1
    return listed


def _membership(levels: Sequence[BloomLevel], code: Column) -> Column:
    levels = tuple(levels)

    @F.pandas_udf("boolean")
    def listed(codes: pd.Series) -> pd.Series:
        return pd.Series(cascade_answer(levels, codes.to_numpy(np.int64).view(np.uint64)))

    return listed(code)


def read_host_list(path: str | Path) -> list[str]:
    """The hosts of a text file: one a line, lower-cased; empty lines and those that start with # are left out."""
    lines = (line.strip().lower() for line in Path(path).read_text("utf-8").splitlines())
    return [line for line in lines if line and not line.startswith("#")]


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[BloomLevel]:
    """Build the cascade for ``listed``'s keys over the distinct keys in ``universe``; both have a column ``key``.

    At most MOST_LISTED keys can be listed, so their codes (8 bytes each) fit the driver and the
    filters (a few bytes a key) each task. The universe stays distributed: the driver gets only the keys
    that a level mistakes, whose expected number is below that of the listed keys.
    """
    codes = lambda rows: rows.select(F.xxhash64("key").alias("code")).toArrow().column(0).to_numpy().astype(np.int64).view(np.uint64)
    listed = listed.where("key is not null").distinct()
    if listed.limit(MOST_LISTED + 1).count() > MOST_LISTED:
        raise ValueError(f"at most {MOST_LISTED} keys can be listed")
    ours = np.sort(codes(listed))
    if not len(ours):
        return []
    count = max(universe.agg(F.approx_count_distinct("key")).first()[0], 1)
    levels = [BloomLevel.of(ours, min(0.5, len(ours) / count / math.sqrt(2)), 0)]
    accepted = universe.where(_membership(levels, F.xxhash64("key"))).select("key").distinct()
    others = np.setdiff1d(codes(accepted), ours)
    hold, catch = others, ours
    while len(hold):
        if len(levels) == MOST_LEVELS:
            raise ValueError("two keys have one code: the cascade can't tell them apart")
        levels.append(BloomLevel.of(hold, 0.5, len(levels)))
        hold, catch = catch[levels[-1].holds(catch)], hold
    return levels


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z lower-cased) and path (up to ``?`` or ``#``); empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    return ascii_lower(host), path


def judge_urls(
    pages: DataFrame, allow: Sequence[str], block: Sequence[str], blocked_hosts: Sequence[str] | DataFrame = (),
    id_col: str = "page_id", url_col: str = "url",
) -> DataFrame:
    """Judge each URL by the longest rule that fits it, else by a list of blocked hosts.

    A rule is a host and the start of a path, such as ``example.org/es/``. It fits that host
    and its subdomains. ``blocked_hosts``, a sequence or for long lists a table with a column
    ``host``, are hosts whose pages, and whose subdomains' pages, are blocked where no rule fits;
    all others are allowed. ``name.*`` blocks every host with ``name`` among its dot-separated parts.

    The keys asked for a URL are its host and parent domains, alone and joined to the starts of
    its path in the lengths that rules have, and the names in its host. Two cascades over all such keys of the table answer which
    of them are rules and which of these block.

    Returns one row per input row: ``id``, ``host``, ``path``, ``rule`` (null if none fits)
    and ``verdict`` ("allow" or "block"). A URL that is null or has no ``://`` has an empty host
    and path, which no rule fits, and is allowed. An empty table gives an empty result.
    """
    for rule in (*allow, *block):
        if "/" not in rule:
            raise ValueError(f"a rule is a host and a path: {rule!r} has no slash")
    if both := set(allow) & set(block):
        raise ValueError(f"both allowed and blocked: {sorted(both)}")
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    parts = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    lengths = sorted({len(rule) - rule.index("/") for rule in (*allow, *block)}) or [1]
    starts = F.transform(F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length("path")), lambda n: F.substr("path", F.lit(1), n))
    keys = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda p: F.concat(d, p))))
    names = F.transform(parts, lambda part: F.concat(part, F.lit(".*")))
    asked = stored(urls.withColumn("keys", F.concat(keys, domains, names)), "url-keys")

    universe = asked.select(F.explode("keys").alias("key"))
    table = lambda keys: pages.sparkSession.createDataFrame([(key,) for key in keys], "key string")
    hosts = blocked_hosts.select(ascii_lower(F.col("host")).alias("key")) if isinstance(blocked_hosts, DataFrame) else table(blocked_hosts)
    rules = build_cascade(table([*allow, *block]).union(hosts), universe)
    blocks = build_cascade(table(block).union(hosts), universe)
    return asked.select("id", "host", "path", _fitting("keys", rules, blocks).alias("found")).select(
        "id", "host", "path", "found.rule", F.coalesce("found.verdict", F.lit("allow")).alias("verdict"))


def _fitting(keys: str, rules: Sequence[BloomLevel], blocks: Sequence[BloomLevel]) -> Column:
    """The longest key of each row that is a rule, and what it says; a host alone counts after all rules."""
    rules, blocks = tuple(rules), tuple(blocks)

    @F.pandas_udf("rule string, verdict string")
    def found(codes: pd.Series, texts: pd.Series) -> pd.DataFrame:
        sizes = codes.map(len).to_numpy(np.int64)
        flat = np.concatenate([np.zeros(0, np.int64), *codes]).astype(np.int64).view(np.uint64)
        row = np.repeat(np.arange(len(codes)), sizes)
        spot = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        hits = np.flatnonzero(cascade_answer(rules, flat))
        blocked = cascade_answer(blocks, flat[hits])
        best: dict[int, tuple] = {}
        for r, s, says in zip(row[hits], spot[hits], blocked):
            key = texts.iat[r][s]
            best[r] = max(best.get(r, ()), ("/" in key, len(key), key, "block" if says else "allow"))
        rule, verdict = [None] * len(codes), [None] * len(codes)
        for r, (has_path, _, key, says) in best.items():
            rule[r], verdict[r] = key if has_path else None, says
        return pd.DataFrame({"rule": pd.Series(rule, dtype=object), "verdict": pd.Series(verdict, dtype=object)})

    return found(F.transform(keys, lambda key: F.xxhash64(key)), F.col(keys))


def drop_blocked(pages: DataFrame, allow: Sequence[str], block: Sequence[str], blocked_hosts: Sequence[str] | DataFrame = (),
                 url_col: str = "url") -> DataFrame:
    """The input's rows and columns without those whose URL is blocked.

    Each row goes by its own URL, so rows that repeat an id or have none are judged apart.
    """
    rows = pages.select(F.struct(*pages.columns).alias("row"), F.col(url_col).alias("url"))
    return judge_urls(rows, allow, block, blocked_hosts, "row", "url").where("verdict = 'allow'").select("id.*")
