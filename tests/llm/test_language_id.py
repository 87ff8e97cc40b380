"""Language identification against made-up languages whose true labels are known."""

from __future__ import annotations

import random

import pytest

from eventkeel.llm.language_id import identify_languages

# Made-up languages: words drawn from different letters.
LETTERS = {"aa": "aeioulnrst", "bb": "aeöüzkwxhg", "cc": "àéioumpdvq"}


@pytest.fixture(scope="module")
def labelled(spark):
    pick = random.Random(4)
    rows = [(prose(pick, lang, 60), lang, "x") for lang in LETTERS for _ in range(30)]
    return spark.createDataFrame(rows + [(None, "aa", "x"), ("", "bb", "x"), ("zz", None, "x")], "text string, lang string, host string")


def prose(pick, lang, count):
    return " ".join("".join(pick.choices(LETTERS[lang], k=5)) for _ in range(count))


def page(text, declared=""):
    return f"<html lang='{declared}'><script>{'aeiou ' * 90}</script><p>{text}</p><script>unclosed {'stlnr ' * 90}"


def test_languages_of_held_out_pages_are_found(spark, labelled):
    pick = random.Random(9)
    truth = [pick.choice(list(LETTERS)) for _ in range(300)]
    rows = [(i, f"http://h{i % 7}.net/{i}", page(prose(pick, lang, 12), pick.choice([lang, "aa", ""])), "extra", i) for i, lang in enumerate(truth)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, lang string, pages int")
    got = {r["id"]: r["lang"] for r in identify_languages(pages, labelled).collect()}
    assert len(got) == 300 and sum(got[i] == lang for i, lang in enumerate(truth)) >= 0.97 * 300


def test_pages_without_text_follow_their_markup_then_their_host(spark, labelled):
    pick = random.Random(2)
    rows = [(i, "http://one.net/", page(prose(pick, "bb", 30))) for i in range(40)]
    rows += [(i + 40, "http://two.org/", page(prose(pick, "cc", 30))) for i in range(60)]
    rows += [(100, "http://one.net/x", None), (101, "http://one.net/y", ""), (102, "http://two.org", None), (103, None, None),
             (104, "http://new.net", "<HTML LANG=aa>"), (None, "http://one.net/", None), (100, "http://one.net/x", None),
             (105, "http://one.net/long", "<" * 100_000 + page(prose(pick, "cc", 50_000)))]
    found = identify_languages(spark.createDataFrame(rows, "page_id int, url string, html string"), labelled).collect()
    got = {r["id"]: r["lang"] for r in found}
    assert len(found) == len(rows)
    assert [got[i] for i in (100, 101, 102, 103, 104, None, 105)] == ["bb", "bb", "cc", "cc", "aa", "bb", "cc"]


def test_empty_tables(spark, labelled):
    pages = spark.createDataFrame([(1, "http://a.b/", "text")], "page_id int, url string, html string")
    assert identify_languages(pages.limit(0), labelled).count() == 0
    assert [tuple(r) for r in identify_languages(pages, labelled.limit(0)).collect()] == [(1, "und", "")]
