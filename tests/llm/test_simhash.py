"""SimHash groups against all pairs of fingerprints computed text by text, on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from eventkeel.llm import simhash
from eventkeel.llm.queries import fingerprint_groups
from eventkeel.llm.simhash import close_links, simhash_groups

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fingerprint(text: str | None, size: int) -> int:
    words = WORD.findall((text or "").translate(LOWER))
    shingles = [" ".join(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))] if words else []
    codes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(c >> bit & 1 for c in codes) > len(codes))


def labels(nodes: list[int], distance: int) -> dict[int, int]:
    """For each fingerprint, one number for all it is linked with."""
    group = {n: n for n in nodes}
    for a in group:
        for b in group:
            if a < b and (a ^ b).bit_count() <= distance and group[a] != group[b]:
                old, new = group[b], group[a]
                group = {n: new if g == old else g for n, g in group.items()}
    return group


def expected(rows: list[tuple], size: int, distance: int) -> set:
    prints = [(i, fingerprint(text, size)) for i, text in rows]
    group = labels(sorted({p for _, p in prints}), distance)
    least = {g: min((i for i, p in prints if group[p] == g and i is not None), default=None) for g in group.values()}
    return {(i, f"{p:016x}", least[group[p]]) for i, p in prints}


def test_groups_match_all_pairs(spark):
    pick = random.Random(2)
    prose = lambda n: " ".join(f"w{pick.randrange(500)}" for _ in range(n))
    texts = [None, "", " \t", "One", "one", "É a b", "a b", "long " * 70_000]
    for _ in range(30):
        words = prose(pick.randint(3, 400)).split(" ")
        texts.append(" ".join(words))
        for _ in range(3):
            words[pick.randrange(len(words))] = "Other"
            texts.append("\n".join(words))
    rows = [(i * 7 + 1, text) for i, text in enumerate(texts)] + [(1, ""), (None, "one"), (None, "nowhere else")]
    docs = spark.createDataFrame([(i, text, 1, "x") for i, text in rows], "doc_id bigint, text string, bits int, id string").repartition(4)
    got = {tuple(r) for r in simhash_groups(docs, 3, 3).collect()}
    assert got == expected(rows, 3, 3)
    assert len({g for *_, g in got}) < len({p for _, p, _ in got})
    assert simhash_groups(docs.limit(0)).count() == 0


def test_crowded_keys_lose_no_link(spark, monkeypatch):
    """Fingerprints that differ in twelve bits only, far more under one key than are compared at once."""
    monkeypatch.setattr(simhash, "COMPARED_AT_ONCE", 8)
    pick = random.Random(4)
    spots = pick.sample(range(64), 12)
    base = pick.getrandbits(64)
    nodes = {base ^ sum(1 << s for s in spots if pick.random() < 0.3) for _ in range(300)} | {pick.getrandbits(64) for _ in range(50)}
    signed = [int(np.uint64(n).astype(np.int64)) for n in nodes]
    for distance in (1, 3):
        links = [(int(np.int64(a).astype(np.uint64)), int(np.int64(b).astype(np.uint64)))
                 for a, b in close_links(spark.createDataFrame([(n,) for n in signed], "bits bigint"), distance).collect()]
        assert all((a ^ b).bit_count() <= distance for a, b in links)
        group = {n: n for n in nodes}
        for a, b in links:
            if group[a] != group[b]:
                old, new = group[b], group[a]
                group = {n: new if g == old else g for n, g in group.items()}
        want = labels(sorted(nodes), distance)
        assert len({(group[n], want[n]) for n in nodes}) == len(set(want.values())) == len(set(group.values()))


def test_stored_documents(spark, tiny):
    rows = [tuple(r) for r in spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text").collect()]
    got = {tuple(r) for r in fingerprint_groups(spark, tiny).collect()}
    assert got == expected(rows, 3, 3) and any(i != c for i, _, c in got)
