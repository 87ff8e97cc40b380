"""Language of web pages by Bayesian evidence fusion.

Four kinds of evidence are multiplied: how well the text fits each language's letter pairs, the
language that the markup declares, and how common each language is on the page's host. A host's
shares lean on those of its address suffix, and these on all pages, the more the fewer pages it has.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkeel.llm.codes import text_slices
from eventkeel.llm.tables import stored
from eventkeel.llm.url_filter import host_and_path

# How much likelier a page's markup names its true language than another one.
DECLARED_ODDS = 9.0
# The wider group's shares count as this many pages of the narrower one.
PRIOR_PAGES = 10.0
# Letter pairs depend on each other, so a long text counts as this many independent ones.
MOST_PAIRS = 100.0
# Keys that hold more than this share of the pages are joined by broadcast: at most 1,000 of them.
HOT_SHARE = 0.001
PAIRS = 1 << 16


def _pair_counts(data: np.ndarray) -> np.ndarray:
    """How often each pair of neighbouring bytes occurs, for all 65,536 pairs."""
    return np.bincount(data[:-1].astype(np.int64) << 8 | data[1:], minlength=PAIRS)


def _count_pairs(batches):
    """Count byte pairs per language over all texts of a task."""
    totals = defaultdict(lambda: np.zeros(PAIRS, np.int64))
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        for lang in set(langs):
            for _, _, data, _ in text_slices(batch.column(1).filter(pa.array(langs == lang))):
                totals[lang] += _pair_counts(data)
    for lang, total in totals.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(total[used])], ["lang", "pair", "n"])


def pair_chances(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of ``labelled`` (``text``, ``lang``) and each pair's log chance in each of them."""
    known = labelled.where("lang is not null").select("lang", F.lower("text").alias("text"))
    counts = known.mapInArrow(_count_pairs, "lang string, pair bigint, n bigint")
    table = counts.groupBy("lang", "pair").agg(F.sum("n").alias("n")).toPandas()  # at most 65,536 pairs a language
    langs = sorted(table["lang"].unique()) or ["und"]
    chance = np.full((PAIRS, len(langs)), 0.5)
    chance[table["pair"], [langs.index(x) for x in table["lang"]]] += table["n"]
    return langs, np.log(chance / chance.sum(0))


def visible_text(html: Column) -> Column:
    """The page's text without tags, scripts and styles; an unclosed script runs to the end."""
    return F.regexp_replace(F.regexp_replace(html, r"(?is)<(script|style)\b.*?(</\1>|\z)", " "), r"<[^<>]*>", " ")


def _join_groups(rows: DataFrame, groups: DataFrame, key: str, pages: int) -> DataFrame:
    """Join each row to its group; ``groups`` has one row per ``key`` and its size in ``pages``.

    A group that holds much of the table would fill one task of a shuffle. There are few such
    groups, whatever the table's size, so they are broadcast and only the others shuffled.
    """
    hot = F.broadcast(groups.where(F.col("pages") > HOT_SHARE * pages).drop("pages"))
    rest = groups.where(F.col("pages") <= HOT_SHARE * pages).drop("pages")
    return rows.join(hot, key).unionByName(rows.join(hot.select(key), key, "left_anti").join(rest, key))


def identify_languages(pages: DataFrame, labelled: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Return ``id``, ``lang`` and ``declared`` per page; ``labelled`` has ``text`` and ``lang`` to learn from.

    Null and empty pages are judged by their host alone, and pages without a host form one group.
    Ties go to the language first in the alphabet; without labelled texts every page is ``und``.
    Repeated rows are judged one by one. An empty table gives an empty result.
    """
    langs, chance = pair_chances(labelled)

    @F.pandas_udf("array<double>")
    def fit(texts: pd.Series) -> pd.Series:
        found = []
        for text in texts:
            data = np.frombuffer((text or "").encode(), np.uint8)
            counts = _pair_counts(data)
            used = np.flatnonzero(counts)
            found.append(counts[used] @ chance[used] * min(1.0, MOST_PAIRS / max(len(data) - 1, 1)))
        return pd.Series(found)

    host = host_and_path(F.col(url_col))[0]
    declared = F.lower(F.regexp_extract(html_col, r"(?i)<html[^<>]*\blang=[\"']?([a-z]+)", 1))
    rows = pages.select(F.col(id_col).alias("id"), host.alias("host"), F.substring_index(host, ".", -1).alias("suffix"),
                        F.coalesce(declared, F.lit("")).alias("declared"), fit(F.lower(visible_text(F.col(html_col)))).alias("fit"))
    odds = F.array(*[F.when(F.col("declared") == x, float(np.log(DECLARED_ODDS))).otherwise(0.0) for x in langs])
    names = F.array(*map(F.lit, langs))

    def best(scores: Column) -> Column:
        return F.element_at(names, F.array_position(scores, F.array_max(scores)).cast("int"))

    rows = stored(rows.withColumn("fit", F.zip_with("fit", odds, lambda a, b: a + b)), "page-languages")

    # Shares of each language by the pages' own evidence: overall, by suffix and by host.
    guessed = rows.select("suffix", "host", best(F.col("fit")).alias("guess"))
    shares = F.array(*[F.count_if(F.col("guess") == x).cast("double") for x in langs]).alias("n")
    size = F.count(F.lit(1)).alias("pages")

    def smooth(wider: Column) -> Column:
        return F.zip_with("n", wider, lambda n, share: (n + PRIOR_PAGES * share) / (F.col("pages") + PRIOR_PAGES))

    overall = guessed.agg(shares, size).first()
    everywhere = F.array(*[F.lit((n + 1) / (overall["pages"] + len(langs))) for n in overall["n"]])
    suffixes = guessed.groupBy("suffix").agg(shares, size).select("suffix", smooth(everywhere).alias("wider"), "pages")
    hosts = _join_groups(guessed.groupBy("suffix", "host").agg(shares, size), suffixes, "suffix", overall["pages"])
    hosts = stored(hosts.select("host", smooth(F.col("wider")).alias("prior"), "pages"), "host-languages")
    judged = _join_groups(rows.select("id", "host", "declared", "fit"), hosts, "host", overall["pages"])
    return judged.select("id", best(F.zip_with("fit", "prior", lambda a, p: a + F.log(p))).alias("lang"), "declared")
