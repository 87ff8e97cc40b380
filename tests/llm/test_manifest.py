"""The dataset manifest against a tree hashed in plain Python, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventkeel.llm.manifest import build_manifest, fold, path_digest, prove

SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string, part string, rank int"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    texts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]]
    return sha(*texts)


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top of a run-of-eight tree and, for each node at the bottom, the siblings on its way up."""
    at, ways = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for way, place in zip(ways, at):
            run = nodes[place // 8 * 8: place // 8 * 8 + 8]
            way += run[: place % 8] + run[place % 8 + 1:]
        nodes = [sha(*nodes[i: i + 8]) for i in range(0, len(nodes), 8)]
        at = [place // 8 for place in at]
    return nodes[0], ways


def expected(rows: list[tuple]) -> set:
    parts = defaultdict(list)
    for row in rows:
        parts[row[2]].append((row[0] is not None, row[0] or 0, leaf(row)))
    order = sorted(parts, key=lambda lang: (lang is not None, (lang or "").encode()))
    tops = {lang: climb([node for *_, node in sorted(parts[lang])]) for lang in order}
    root, upper = climb([tops[lang][0] for lang in order])
    return {(known and i or None if not known else i, node, tops[lang][0], root, sha(*way, *upper[n]))
            for n, lang in enumerate(order) for (known, i, node), way in zip(sorted(parts[lang]), tops[lang][1])}


def proofs(docs) -> set:
    manifest = build_manifest(docs)
    found = prove(manifest).select("id", "leaf", "subroot", path_digest(F.col("path")).alias("p"), fold(F.col("leaf"), F.col("path")).alias("r"))
    return {(r.id, r.leaf, r.subroot, r.r, r.p) for r in found.collect() if r.r == manifest.root}


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9}, {None: 70, "": 1, "é": 8, "en": 65, "zz": 2}, {str(i): 1 + i % 3 for i in range(20)}])
def test_proofs_lead_from_every_row_to_the_root(spark, sizes):
    pick = random.Random(3)
    rows = [(pick.randrange(10**9), pick.choice([None, "s", "ü"]), lang, pick.choice([None, 3]), pick.choice([None, "", "A b", "x" * 100_000]), "clash", 7)
            for lang, n in sizes.items() for _ in range(n)]
    assert proofs(spark.createDataFrame(rows, SCHEMA).repartition(3)) == expected(rows)


def test_repeated_rows_and_missing_ids_are_leaves_of_their_own(spark):
    rows = [(5, "s", "en", 1, "same", "", 0)] * 40 + [(None, "s", "en", 1, text, "", 0) for text in "abc"]
    manifest = build_manifest(spark.createDataFrame(rows, SCHEMA))
    found = prove(manifest).select(fold(F.col("leaf"), F.col("path")).alias("r")).collect()
    assert len(found) == 43 and {r.r for r in found} == {manifest.root}


def test_an_empty_table_has_no_root(spark):
    manifest = build_manifest(spark.createDataFrame([], SCHEMA))
    assert manifest.root is None and prove(manifest).count() == 0
