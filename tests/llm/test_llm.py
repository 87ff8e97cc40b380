"""Training-data operators against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import pickle
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventkeel.llm import near_dedup, passage_dedup, repeats, suffix_dedup
from eventkeel.llm.bpe import encode_texts, round_trip
from eventkeel.llm.exact_dedup import drop_copies, exact_groups
from eventkeel.llm.mixing import apply_mix, mix_sources
from eventkeel.llm.near_dedup import drop_near_copies, near_groups
from eventkeel.llm.passage_dedup import remove_repeated_passages
from eventkeel.llm.suffix_dedup import common_prefix_reaches, remove_repeated_strings, suffix_array
from eventkeel.llm.tables import FILTER_BITS, Packed, bit_filter, may_hold, shared
from eventkeel.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from eventkeel.llm.url_filter import judge_urls
from eventkeel.llm.vector_search import nearest_vectors

SCHEMA = "doc_id bigint, text string, source string, id string, node int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: random words, copies, near copies, shared passages, empty, null and very long ones."""
    pick = random.Random(5)
    words = ["".join(pick.choices("aeioulnrst", k=pick.randint(2, 8))) for _ in range(3000)]
    prose = lambda n: " ".join(pick.choices(words, k=n))
    passage, long = prose(60), prose(9000)
    texts = [None, None, "", "  \n", "Ä", "A b", "a B", "x " * 200, long, long + " end"]
    texts += [prose(pick.randint(1, 200)) for _ in range(60)]
    texts += [f"{prose(20)} {passage}\t{prose(30)}" for _ in range(8)] + [passage.upper(), passage]
    for text in texts[10:25]:
        near = text.split(" ")
        near[len(near) // 2] = "changed"
        texts += [text, " ".join(near)]
    pick.shuffle(texts)
    return [(i * 3 + 1, text, pick.choice(["a", "b", "é", None]), "other", i) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_groups_match_a_dictionary_of_texts(docs, rows, none):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[(text or "").translate(LOWER)].append(i)
    for keep, choose in (("smallest", min), ("largest", max)):
        want = {(i, choose(ids), len(ids), i == choose(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids}
        assert {tuple(r) for r in exact_groups(docs, keep=keep).collect()} == want
    assert drop_copies(docs).columns == docs.columns and drop_copies(docs).count() == len(groups)
    assert exact_groups(none).count() == 0


def groups_of_all_pairs(texts):
    """Each text's three-word shingles and the smallest id of its group, from a comparison of every two texts."""
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(words[j:j + 3]) for j in range(max(len(words) - 2, 1))} if words else set()
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    return sets, label


def test_near_groups_match_all_pairs(docs, rows, none):
    sets, label = groups_of_all_pairs({i: text for i, text, *_ in rows})
    got = {r.id: (r.n_shingles, r.component_id, r.kept) for r in near_groups(docs, 3, 85).collect()}
    assert got == {i: (len(sets[i]), label[i], label[i] == i) for i in sets}
    assert drop_near_copies(docs, 3, 85).count() == len(set(label.values()))
    assert near_groups(none).count() == 0


def test_large_groups_are_compared_in_parts(spark, monkeypatch):
    """Made-up chains: each text differs from the next in a few words and from distant ones in most."""
    pick, texts = random.Random(8), {}
    for chain in range(3):
        words = [f"w{pick.randrange(10**6)}" for _ in range(150)]
        for step in range(50):
            spot = pick.randrange(140)
            words[spot:spot + 1 + step % 4] = [f"w{pick.randrange(10**6)}" for _ in range(1 + step % 4)]
            texts[step * 3 + chain] = " ".join(words)
    monkeypatch.setattr(near_dedup, "GROUP_SHINGLES", 700)
    compare, passes = near_dedup._compare, []
    monkeypatch.setattr(near_dedup, "_compare", lambda *args: passes.append(1) or compare(*args))
    _, label = groups_of_all_pairs(texts)
    got = near_groups(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"), 3, 85)
    assert {r.id: r.component_id for r in got.collect()} == label and len(passes) == 2


def test_rows_that_repeat_an_id_or_have_none_are_rows_of_their_own(spark):
    """Made-up rows: a table loaded twice, and rows without an id, some of them copies."""
    pick = random.Random(7)
    prose = lambda: " ".join(f"w{pick.randrange(10_000)}" for _ in range(40))
    named, unnamed = [(i, prose()) for i in range(30)], [prose() for _ in range(12)]
    rows = named * 2 + [(None, text) for text in [*unnamed, *unnamed[:5], *(text for _, text in named[:4])]]
    docs = spark.createDataFrame([(i, text, "ab"[len(text) % 2], "x", 0) for i, text in rows], SCHEMA).repartition(4)
    once = Counter([*named, *((None, text) for text in unnamed)])
    for drop in (drop_copies, drop_near_copies):
        assert Counter((r.doc_id, r.text) for r in drop(docs).collect()) == once
    mixed = Counter((r.doc_id, r.text) for r in apply_mix(docs, (1, 2)).collect())
    there = Counter(rows)
    assert all(n <= 3 * there[row] for row, n in mixed.items()) and any(i is None for i, _ in mixed)
    assert sum(mixed.values()) == mix_sources(docs, (1, 2)).agg(F.sum("copies")).first()[0]


def test_repeated_passages_match_a_count_of_windows(docs, rows, none):
    size, seen, split = 35, Counter(), {i: WORD.findall(text or "") for i, text, *_ in rows}
    windows = lambda words: [tuple(words[j:j + size]) for j in range(len(words) - size + 1)]
    for words in split.values():
        seen.update(windows(words))
    want = {}
    for i, words in split.items():
        gone = {j + k for j, w in enumerate(windows(words)) if seen[w] > 1 for k in range(size)}
        want[i] = (len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))
    got = {r.id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(docs).collect()}
    assert got == want and any(n for _, n, _ in want.values())
    assert remove_repeated_passages(none).count() == 0


def test_repeated_strings_match_a_table_of_first_texts(docs, rows, none):
    size, first = 50, {}
    texts = {i: (text or "").encode() for i, text, *_ in sorted(rows)}
    for i, data in texts.items():
        for j in range(len(data) - size + 1):
            first.setdefault(data[j:j + size], i)
    want = {}
    for i, data in texts.items():
        gone = np.zeros(len(data) + 1, bool)
        for j in range(len(data) - size + 1):
            if first[data[j:j + size]] < i:
                gone[j:j + size] = True
        spans = int((gone[:-1] & ~np.append(False, gone[:-1])[:len(data)]).sum())
        want[i] = (len(data), int(gone.sum()), spans, bytes(b for b, g in zip(data, gone) if not g))
    got = {r.id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_strings(docs).collect()}
    assert got == want
    assert remove_repeated_strings(none).count() == 0


def test_filters_of_few_values_take_little_disk(spark):
    rows = spark.range(0, FILTER_BITS, FILTER_BITS // 1000)
    bits = bit_filter(rows)
    assert len(pickle.dumps(Packed(bits))) < bits.nbytes // 100
    copy = shared(rows, bits).value
    assert np.array_equal(copy, bits) and may_hold(copy, np.array([0, 1])).tolist() == [True, False]


def test_no_comparison_holds_all_contexts_of_a_common_passage(spark, monkeypatch):
    """Made-up texts: one passage with different words around it in each, more than one comparison holds."""
    pick = random.Random(9)
    prose = lambda n: " ".join(f"{pick.randrange(10**6):06}" for _ in range(n))
    passage = prose(45)
    rows = [(i, f"{prose(40)} {passage} {prose(40)}", "a", "x", 0) for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    most = 7_000
    monkeypatch.setattr(repeats, "COMPARED_ITEMS", most)

    def bounded(compare):
        def checked(block, size):
            assert len(block.items) <= 3 * most
            return compare(block, size)
        return checked

    monkeypatch.setattr(passage_dedup, "repeated_windows", bounded(passage_dedup.repeated_windows))
    monkeypatch.setattr(suffix_dedup, "compare_suffixes", bounded(suffix_dedup.compare_suffixes))
    assert {(r.n_words, r.n_removed) for r in remove_repeated_passages(docs).collect()} == {(125, 45)}
    common = len(passage) + 2  # with the spaces around it
    for r in remove_repeated_strings(docs).collect():
        assert r.n_removed == 0 if r.id == 0 else common <= r.n_removed <= common + 12


@pytest.mark.parametrize("letters", [b"a", b"ab", bytes(range(256))])
def test_two_stage_sorting_orders_suffixes(letters):
    data = bytes(random.Random(3).choices(letters, k=400)) * 2
    order, words = suffix_array(np.frombuffer(data, np.uint8), 50)
    prefixes = [data[i:i + 50] for i in order]
    assert sorted(order) == list(range(len(data))) and [p.ljust(50, b"\0") for p in prefixes] == sorted(p.ljust(50, b"\0") for p in prefixes)
    assert common_prefix_reaches(order, words, 50).tolist() == [a == b and len(a) == 50 for a, b in zip(prefixes, prefixes[1:])]


def assert_filled(source):
    """The source is not above its target, and no document that could have a copy more fits the gap."""
    gap = source["target"].iloc[0] - source["taken"].sum()
    fewest = source["copies"][source["size"] > 0].min()
    left = source["size"][(source["size"] > 0) & (source["copies"] == fewest)]
    assert gap >= -1e-6 and (gap < 1e-6 or gap < left.min())


def test_mix_meets_its_targets(docs, rows, none):
    got = mix_sources(docs).toPandas().merge(docs.select(F.col("doc_id").alias("id"), "source").toPandas())
    assert (got["size"] == [len(WORD.findall(dict((r[0], r[1]) for r in rows)[i] or "")) for i in got["id"]]).all()
    assert (got["taken"] <= 3 * got["size"]).all() and got.groupby("source", dropna=False)["target"].first().sum() == pytest.approx(got["size"].sum())
    for _, source in got.groupby("source", dropna=False):
        assert_filled(source)
    assert sorted(mix_sources(docs).collect()) == sorted(mix_sources(docs.repartition(2)).collect())
    assert apply_mix(docs).count() == got["copies"].sum() and apply_mix(docs).columns == docs.columns
    assert mix_sources(none).count() == 0


def tilted_rates(sizes, target):
    """Rates of at most 3 that are exponentials of the size and reach the target, found by halving."""
    low, high = -50.0, 50.0
    for _ in range(200):
        middle = (low + high) / 2
        rates = np.minimum(np.exp(np.minimum(middle * sizes, 50)), 3)
        low, high = (middle, high) if (rates * sizes).sum() < target else (low, middle)
    return rates


def test_copies_round_rates_that_depend_on_the_size(docs):
    got = mix_sources(docs).toPandas().merge(docs.select(F.col("doc_id").alias("id"), "source").toPandas())
    got = got[got["size"] > 0]
    for _, source in got.groupby("source", dropna=False):
        rates = tilted_rates(source["size"].to_numpy(float), source["target"].iloc[0])
        whole = np.floor(rates + 1e-6)
        assert ((source["copies"] == whole) | (source["copies"] == whole + 1) | (np.abs(source["copies"] - rates) < 1e-6)).all()


def test_mix_fills_the_gap_behind_long_documents(spark):
    """Made-up texts: in each source two documents are more than half as long as all others together."""
    sizes = [5_000, 3_000] + [10 + i % 7 for i in range(1_000)]
    rows = [(i * 10_000 + j, "w " * n, f"s{i}", "x", 0) for i in range(12) for j, n in enumerate(sizes)]
    got = mix_sources(spark.createDataFrame(rows, SCHEMA)).toPandas()
    for _, source in got.groupby(got["id"] // 10_000):
        assert_filled(source)
        assert abs(source["taken"].sum() - source["target"].iloc[0]) < 17


def test_bpe_equals_the_tokenizers_library(docs, rows, none, spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    odd = ["<|endoftext|>", " a<|endoftext|>'s  ", "it's 'll'll're\n\t x", "漢字 😀 é ½²", "aaaaaaaaa\u00a0\u0085b"]
    texts = {i: text or "" for i, text, *_ in rows} | {-i - 1: text for i, text in enumerate(odd)}
    both = docs.select("doc_id", "text").union(spark.createDataFrame([(i, t) for i, t in texts.items() if i < 0], "doc_id bigint, text string"))
    assert {r.id: r.token_ids for r in encode_texts(both, path).collect()} == {
        i: library.encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    assert {r.id: r.decoded_sha256 for r in round_trip(both, path).collect()} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in texts.items()}
    assert encode_texts(none, path).count() == 0


def test_long_unbroken_texts_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    path, pick = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), random.Random(7)
    library = Tokenizer.from_file(path)
    letters = lambda n, signs="abcdefghijklmnopqrstuvwxyz": "".join(pick.choices(signs, k=n))
    texts = [letters(n) for n in range(60, 70)] + [letters(300_000), "a" * 70_001, "ab" * 999 + "a", letters(5_000, "äß漢字é"), letters(900, "ea") + " " + letters(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert {r.id: r.token_ids for r in encode_texts(docs, path).collect()} == {
        i: library.encode(t, add_special_tokens=False).ids for i, t in enumerate(texts)}


def test_urls_are_judged_by_the_longest_rule(spark):
    urls = [None, "", "no address", "http://", "http://a.ORG/x", "http://aorg/x", "https://example.org/es/1?q", "http://x.example.org/en/12#a",
            "http://org", "http://bad.net/", "http://sub.bad.net/a", "http://good.net/a", "http://a.org/x", "//x://a.org/"]
    pages = spark.createDataFrame([(i, u, "extra") for i, u in enumerate(urls)], "page_id int, url string, host string")
    got = {r.id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, ["org/"], ["example.org/es/", "example.org/en/1"], ["bad.net"]).collect()}
    none = ("", "", None, "allow")
    org = ("a.org", "/x", "org/", "allow")
    assert [got[i] for i in range(len(urls))] == [
        none, none, none, none, org, ("aorg", "/x", None, "allow"), ("example.org", "/es/1", "example.org/es/", "block"),
        ("x.example.org", "/en/12", "example.org/en/1", "block"), ("org", "", None, "allow"), ("bad.net", "/", None, "block"),
        ("sub.bad.net", "/a", None, "block"), ("good.net", "/a", None, "allow"), org, ("a.org", "/", "org/", "allow")]
    assert judge_urls(pages.limit(0), ["org/"], []).count() == 0


def test_verdicts_match_a_search_through_all_rules(spark, tiny):
    """The shipped rules and host list against a plain loop over all of them for each page."""
    from urllib.parse import urlsplit

    from eventkeel.llm.queries import ALLOWED_URLS, BLOCKED_HOSTS, BLOCKED_URLS, url_verdicts
    from eventkeel.llm.url_filter import read_host_list

    listed = read_host_list(BLOCKED_HOSTS)

    def verdict(url):
        host, path = (urlsplit(url).netloc.lower(), urlsplit(url).path) if "://" in (url or "") else ("", "")
        fits = [r for r in (*ALLOWED_URLS, *BLOCKED_URLS)
                if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
        if fits:
            return max(fits, key=len), "allow" if max(fits, key=len) in ALLOWED_URLS else "block"
        bad = any(h[:-2] in host.split(".") if h.endswith(".*") else f".{host}".endswith("." + h) for h in listed)
        return None, "block" if bad else "allow"

    urls = dict(spark.read.parquet(f"{tiny}/pages.parquet").select("page_id", "url").collect())
    got = {r.page_id: (r.rule, r.verdict) for r in url_verdicts(spark, tiny).collect()}
    assert got == {page: verdict(url) for page, url in urls.items()}


def test_blocked_hosts_can_come_as_a_table_and_by_name(spark):
    pages = spark.createDataFrame([(i, f"http://{h}/") for i, h in enumerate(["a.bad.net", "xbad.net", "m.pills.org", "pills.com", "pills-info.com"])], "page_id int, url string")
    hosts = spark.createDataFrame([("BAD.net",), ("pills.*",), ("pills.*",), (None,)], "host string")
    assert [r.verdict for r in judge_urls(pages, [], [], hosts).orderBy("id").collect()] == ["block", "allow", "block", "block", "allow"]


def test_nearest_vectors_reach_their_recall(spark):
    random_ = np.random.default_rng(2)
    points = random_.normal(size=(1500, 8)).astype(np.float32)
    points[:40] = points[0]
    odd = [(9001, None), (9002, [0.0] * 8), (9003, [float("nan")] * 8), (9004, [None] + [1.0] * 7), (9005, [1.0]), (9006, [])]
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)] + odd, "vec_id bigint, embedding array<float>")
    got = nearest_vectors(vectors, F.col("vec_id") % 20 == 0, 20).toPandas()
    full = points.astype(np.float64)
    hits = 0
    for query, found in got.groupby("query_id"):
        scores = (full[query] * full).sum(1)
        order = [i for i in np.lexsort((np.arange(len(full)), -scores)) if i != query][:20]
        hits += len(set(order) & set(found["vec_id"]))
        assert np.allclose(found["score"], scores[found["vec_id"]]) and len(found) == 20
    assert hits >= 0.9 * len(got) and len(got) == 20 * 75
    assert nearest_vectors(vectors.limit(0), F.lit(True)).count() == 0


def test_toxicity_is_learned_from_labels(spark, docs, none):
    """The insults are made-up words that stand for the real ones."""
    pick = random.Random(1)
    words = ["".join(pick.choices("aeioulnrst", k=6)) for _ in range(500)]
    texts = [(i, " ".join(pick.choices(words, k=40) + (pick.choices(["grumbol", "zankish", "frobble"], k=2) if i % 8 == 0 else []))) for i in range(800)]
    table = spark.createDataFrame(texts, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(800)] + [(5000, None)], "doc_id bigint, toxic int")
    model = train_toxicity(table, labels, F.col("doc_id") < 600)
    held = score_toxicity(table, model).where("doc_id >= 600").collect()
    assert sum((r.toxicity >= 0.5) == (r.doc_id % 8 == 0) for r in held) >= 0.97 * len(held)
    assert score_toxicity(docs, model).where("toxicity between 0 and 1").count() == docs.count()
    assert score_toxicity(none, model).count() == 0 and drop_toxic(docs, labels.limit(0)).count() == docs.count()


def test_toxicity_training_sends_only_chosen_terms_to_the_driver(spark, monkeypatch):
    """The insult is a made-up word that stands for real ones; every text also has many words of its own."""
    texts = [(i, " ".join(f"w{i}x{j}" for j in range(500)) + (" grumbol" if i % 4 == 0 else "")) for i in range(200)]
    table = spark.createDataFrame(texts, "doc_id bigint, text string")
    sent, collect = [], type(table).toArrow
    monkeypatch.setattr(type(table), "toArrow", lambda rows: sent.append(collect(rows)) or sent[-1])
    model = train_toxicity(table, spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id bigint, toxic int"))
    assert sent and sum(found.nbytes for found in sent) < 20_000  # the texts' terms take more than 800,000 bytes
    assert {(r.doc_id % 4 == 0, r.toxicity >= 0.5) for r in score_toxicity(table, model).collect()} == {(True, True), (False, False)}


def test_each_page_goes_by_its_own_url(spark):
    from eventkeel.llm.url_filter import drop_blocked

    rows = [(1, "http://a.com/x", "p"), (1, "http://bad.net/", "q"), (None, "http://a.com/", "r"), (None, None, "s"), (2, "http://bad.net/ok/1", "t")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, id string")
    kept = drop_blocked(pages, ["bad.net/ok/"], ["bad.net/"])
    assert kept.columns == pages.columns and {r.id for r in kept.collect()} == set("prst")


def test_columns_with_the_names_of_helpers_stay_as_they_are(spark):
    docs = spark.createDataFrame([(i, f"text number {i} of a few", "web", 0.5 + i, 7 - i, "x", None) for i in range(5)],
                                 "doc_id bigint, text string, source string, toxicity double, _row_key int, _TURN string, digest string")
    labels = spark.createDataFrame([(0, 0), (1, 0)], "doc_id bigint, toxic int")
    for stage in (lambda d: drop_toxic(d, labels), drop_copies, drop_near_copies, lambda d: apply_mix(d, (1,))):
        assert sorted(stage(docs).collect()) == sorted(docs.collect())
