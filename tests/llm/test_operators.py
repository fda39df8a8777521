"""Corpus operators against brute force, exact round trips and held-out
accuracy, on small made-up texts with odd rows among them."""

import collections
import hashlib
import random
import re
import time

import numpy as np
import pytest
import xxhash
from encore.llm import decontamination, language, main_text, pieces, quality, search, sharding, simhash, substrings, urls
from pyspark.sql import functions as F

WORDS = ["the", "of", "house", "river", "walking", "Stone", "light", "and", "under", "yellow-green"]


def _texts(seed: int, n: int = 60) -> list[str | None]:
    """Made-up texts: random words, copies, null, empty and a long one."""
    r = random.Random(seed)
    made = [" ".join(r.choice(WORDS) for _ in range(r.randint(0, 50))) for _ in range(n)]
    return [*made, made[0], made[1] + " end", None, "", " \t\n", "again " * 3000, "ÀÉ ß 日本語 of the"]


@pytest.fixture()
def docs(spark):
    # The extra columns have names that the operators use themselves.
    return spark.createDataFrame([(i, t, None, i % 3) for i, t in enumerate(_texts(1))], "doc_id long, text string, id string, n_words int")


def _split(text, pattern="[^\x20\x09-\x0d]+"):
    return re.findall(pattern, text or "")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("slice_bytes", [1 << 20, 200])
def test_contamination_equals_brute_force(spark, docs, slice_bytes):
    rows = docs.collect()
    items = [(1, " ".join(_split(rows[3].text)[:20])), (2, "house river"), (3, ""), (4, None), (None, "light and"), (2, "house river")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    word = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"
    windows = collections.defaultdict(set)
    for i, t in items:
        w = _split(_lower(t), word)
        for a in range(len(w) - min(13, len(w)) + 1) if w else ():
            windows[tuple(w[a : a + 13])] |= {str(i)} if i is not None else set()
    want = {}
    for row in rows:
        w, hit, own = _split(_lower(row.text), word), set(), set()
        for window, ids in windows.items():
            for a in range(len(w) - len(window) + 1):
                if tuple(w[a : a + len(window)]) == window:
                    hit |= set(range(a, a + len(window)))
                    own |= ids
        want[row.doc_id] = (len(w), sorted(hit), sorted(own))
    found = decontamination.find_contamination(docs, bench, slice_bytes=slice_bytes).collect()
    assert {r.doc_id: (r.n_words, r.hit, r["items"]) for r in found} == want
    kept = decontamination.decontaminate(docs, bench, slice_bytes=slice_bytes)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (n, h, _) in want.items() if not h or 20 * len(h) < n}
    cut = {r.doc_id: r.text for r in decontamination.decontaminate(docs, bench, remove="words", slice_bytes=slice_bytes).collect()}
    for row in rows:
        hit = set(want[row.doc_id][1])
        assert _split(cut[row.doc_id], word) == [w for i, w in enumerate(_split(row.text, word)) if i not in hit]


@pytest.mark.parametrize("window", [1, 4, 13])
def test_repeated_passages_equal_brute_force(docs, window, monkeypatch):
    monkeypatch.setattr(substrings, "BUCKET_BYTES", 2000)
    monkeypatch.setattr(substrings, "_PORTION_BYTES", 3000)
    rows, first = docs.collect(), {}
    for row in rows:
        w = _split(row.text)
        for a in range(len(w) - window + 1):
            first.setdefault(tuple(w[a : a + window]), row.doc_id)
    want = {}
    for row in rows:
        w, gone = _split(row.text), set()
        for a in range(len(w) - window + 1):
            if first[tuple(w[a : a + window])] < row.doc_id:
                gone |= set(range(a, a + window))
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        want[row.doc_id] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert {r[0]: tuple(r)[1:] for r in substrings.digest(docs, window=window).collect()} == want
    left = {r.doc_id: r.text for r in substrings.remove_repeats(docs, window=window).collect()}
    assert {i: hashlib.sha256(" ".join(_split(t)).encode()).hexdigest() for i, t in left.items()} == {i: v[2] for i, v in want.items()}


def test_common_passage_travels_once_for_each_task():
    """Portions of documents that all have one passage, in one task."""
    passage = " ".join(f"word{i}" for i in range(40)).encode()
    sent, strings = {}, []
    for start in range(0, 1000, 10):
        ids = np.arange(start, start + 10)
        rows = list(substrings._strings(ids, [b"start%d " % i + passage for i in ids], 13, 50, sent))
        strings.append(sum(r[1] for r in rows))
    # What is left are the windows with each document's own first word.
    assert max(strings[1:]) <= 2 * 10


def test_near_duplicates_equal_brute_force(docs):
    def fingerprint(text):
        w = _split(_lower(text))
        n = min(4, len(w))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[a : a + n]), 42) for a in range(len(w) - n + 1)] if n else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    want = {r.doc_id: fingerprint(r.text) for r in docs.collect()}
    component = {i: i for i in want}
    for _ in want:
        component = {i: min(component[j] for j in want if (want[i] ^ want[j]).bit_count() <= 4) for i in want}
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in found} == {i: (want[i], component[i]) for i in want}


def test_bk_forest_links_what_is_near():
    r = np.random.default_rng(2)
    centre = r.integers(0, 1 << 63, 20, np.uint64)
    prints = np.unique(np.concatenate([centre, *[centre ^ np.uint64(1 << int(b)) ^ np.uint64(1 << int(c)) for b, c in r.integers(0, 63, (30, 2))]]))
    label = simhash.BKForest(prints, np.zeros(len(prints), np.int64)).components(4)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    want = np.arange(len(prints))
    while not np.array_equal(want, step := np.where(near, want, len(prints)).min(axis=1)):
        want = step
    assert len(set(zip(label.tolist(), want.tolist()))) == len(set(want.tolist())) == len(set(label.tolist()))


def test_pieces_equal_the_library_and_round_trip(spark, docs):
    import os

    from sentencepiece import SentencePieceProcessor

    vocabulary = pieces.PieceVocabulary()
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    r = random.Random(4)
    odd = ["", " ", "  a", "a  b ", "\n\nab", "▁x", "<s> <0x0A>", "a\x00b", "𐍈", "a" * 999, " " * 300 + "x", "return" * 90]
    odd += ["".join(r.choice("abcdrnte  ▁\n") for _ in range(r.randint(1, 200))) for _ in range(300)]
    # Longer than any word that merges in rounds.
    odd += ["a" * 9001, "".join(r.choice("abcdrnte▁\n") for _ in range(20_000)), " " * 5000 + "x"]
    found = vocabulary.encode(odd)
    assert [f.tolist() for f in found] == library.encode(odd)
    assert vocabulary.decode(found) == library.decode(library.encode(odd))
    again = pieces.decode(pieces.encode(docs, vocabulary), vocabulary, text="decoded")
    assert again.where("coalesce(text, '') <> decoded").count() == 0


def test_endless_words_are_encoded_soon():
    vocabulary, r = pieces.PieceVocabulary(), random.Random(8)
    vocabulary.encode(["warm up"])
    begin = time.time()
    found = vocabulary.encode(["".join(r.choice("etaoinshrdlu0123") for _ in range(200_000))])
    assert len(found[0]) > 50_000 and time.time() - begin < 6


def test_shards_are_even_gapless_and_reproducible(spark):
    rows = spark.createDataFrame([(i // 2 if i % 7 else None,) for i in range(1003)], "key long")
    found = sharding.assign_shards(rows, 10, seed=3)
    by = collections.defaultdict(list)
    for r in found.collect():
        by[r.shard].append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in by.values())
    assert sorted(map(len, by.values())) == [100] * 7 + [101] * 3
    assert sorted(map(str, found.collect())) == sorted(map(str, sharding.assign_shards(rows.repartition(5), 10, seed=3).collect()))
    assert sharding.assign_shards(rows.limit(0), 10).count() == 0


@pytest.mark.parametrize("count", [1, 2, 7, 1009, 10_007])
def test_permutation_walks_back_into_the_range(spark, count):
    left, right = sharding._sides(count)
    got = spark.range(count).select(sharding.permuted(F.col("id"), count, 3).alias("p")).collect()
    assert sorted(r.p for r in got) == list(range(count)) and (count < 1000 or left * right > count)


def test_top_matches_equal_brute_force(spark):
    r = np.random.default_rng(5)
    vectors = [(i, v.tolist()) for i, v in enumerate(np.repeat(r.normal(size=(150, 40)), 2, axis=0))]
    odd = [(900, None), (901, []), (902, [None] * 40), (903, [float("nan")] * 40), (904, [1.0, 2.0]), (905, [3.0, 1.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = search.top_matches(table, table.where("vec_id % 10 = 0 or vec_id > 899"), 7, scale=64).collect()
    whole = np.floor(64 * np.array([v for _, v in vectors]))
    want = {(904, 1, 905, 64 * 64 * 5), (905, 1, 904, 64 * 64 * 5)}
    for q in range(0, 300, 10):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:7]
        want |= {(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(order)}
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_main_text_leaves_page_furniture_out(spark):
    # A made-up page.
    page = (
        "<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies.</div>"
        "<article><h1>A &amp; B</h1><p>One<br>two <b>three</b>.<p>Four.</article><div id=comments><p>I like it.</div><footer>&copy;</footer></body></html>"
    )
    rows = spark.createDataFrame([(1, page, "x"), (2, None, "x"), (3, "", "x"), (4, "<" * 5000, "x")], "page_id long, html string, text string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(rows).collect()}
    assert found[1] == "A & B\nOne two three.\nFour." and found[2] == found[3] == ""


@pytest.mark.parametrize(
    "article, want",
    [
        ("<h1><a href=/x>My Title</a></h1><p>Body of it.", "My Title\nBody of it."),
        ("<div class=related-work><p>What others did.</div><p id=notice>Mind the gap.", "What others did.\nMind the gap."),
        ("<p>Text.<div class='comments list'><p>I like it.</div><div class=ad>Buy!</div><ul><li><a href=/>Home</a></ul>", "Text."),
    ],
)
def test_articles_lose_clear_furniture_only(article, want):
    # Made-up pages.
    assert main_text.main_text(f"<body><nav><a href=/>Home</a></nav><article>{article}</article><footer>F</footer>") == want


def test_rules_find_the_text_of_pages_without_an_article():
    # A made-up page; one paragraph is in a language without known short words.
    long = "The house was on the hill and it had a view of the river that they all liked to see in the morning."
    other = "Talo seisoi mäellä, josta avautui näkymä joelle; kaikki katselivat sitä mielellään aamuisin."
    page = f"<nav><a href=/>Home</a></nav><div class=ad>Buy!</div><div><h1>Short title</h1><p>{long}<p>{other}<p>Two words.<p>{long}</div><div><a href=/a>More</a> <a href=/b>Others</a></div><footer>{long}</footer>"
    assert main_text.main_text(page) == "\n".join(["Short title", long, other, "Two words.", long])
    assert main_text.main_text("<div>Hello there.</div><footer>F</footer>") == "Hello there."


def test_languages_of_held_out_texts(spark):
    r = random.Random(6)
    # Made-up texts from a few words of each language.
    some = {"en": "the house was there with them when morning came", "de": "das haus war nicht schön und wir gehen heute", "fr": "la maison était très belle avec les enfants"}
    rows = [(i, " ".join(r.choice(some[k].split()) for _ in range(12)), k) for i in range(90) for k in some]
    table = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 !", None), (902, "½ ² Ⅷ", None)], "doc_id long, text string, lang string")
    model = language.fit(table.where("doc_id % 3 > 0"))
    found = language.identify(table.where("doc_id % 3 = 0 or doc_id > 899"), model)
    assert found.where("doc_id < 900 and lang <> lang_pred").count() == 0
    assert {x.lang_pred for x in found.where("doc_id >= 900").collect()} == {language.UNKNOWN}
    assert language.identify(table, language.fit(table.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_quality_rejects_junk_only(spark):
    r = random.Random(7)
    # Made-up good texts, and junk of three kinds.
    good = [" ".join(r.choice("the of and house river stone to was a with morning".split()) for _ in range(40)) + "." for _ in range(300)]
    good = [re.sub(r"\b(\w+)( \1\b)+", r"\1", t).replace(" river", " river,") for t in good]
    junk = [" ".join(r.choice(["XK!!", "ZZT!!", "QW!!"]) for _ in range(30)) for _ in range(30)] + ["buy " * 40] * 20 + [" | ".join(["link", "page"] * 15)] * 20
    table = spark.createDataFrame([(i, t) for i, t in enumerate([*good, *junk, None, ""])], "doc_id long, text string")
    scorer = quality.fit(table)
    kept = {x.doc_id for x in quality.score(table, scorer).where("keep").collect()}
    assert kept == set(range(300))
    assert quality.keep_good(table, scorer).count() == 300
    assert quality.fit(table.limit(0)).score(np.zeros(0, np.int64), np.zeros(0), np.zeros(2, np.int64)).tolist() == [0.5]


def test_url_rules_and_classifier(spark):
    rules = [urls.Rule("allow", "org", "/"), urls.Rule("block", "bad.org", "/x/")]
    rows = [("http://A.Bad.org/x/1?q", "a.bad.org", "/x/1", "bad.org/x/", "block"), ("http://bad.org", "bad.org", "", None, None), ("x://notbad.org/x/#f", "notbad.org", "/x/", "org/", "allow"), (None, "", "", None, None), ("org/", "", "", None, None)]
    labelled = spark.createDataFrame([(f"http://s{i}.net/{'casino' if i % 2 else 'science'}/{i}", i % 2 == 0) for i in range(200)] + [(None, True), ("http://a", None)], "url string, allowed boolean")
    scorer = urls.fit(labelled)
    found = urls.judge(spark.createDataFrame([(r[0], i) for i, r in enumerate(rows)], "url string, path int"), rules, scorer).collect()
    assert sorted((r.host, r.path, r.rule or "") for r in found) == sorted((r[1], r[2], r[3] or "") for r in rows)
    assert {r.rule: r.verdict for r in found if r.rule} == {"bad.org/x/": "block", "org/": "allow"}
    new = spark.createDataFrame([("http://new.net/casino/900",), ("http://new.net/science/901",)], "url string")
    assert {r.path: r.verdict for r in urls.judge(new, [], scorer).collect()} == {"/casino/900": "block", "/science/901": "allow"}


def test_extra_columns_come_back_whatever_their_names(spark, docs):
    extra = ["_id", "_ranges", "_", "rest", "hit", "items", "_text", "_number", "_copies", "a.b", "c0", "tick`s"]
    table = docs.select("doc_id", "text", *[(F.col("doc_id") + i).alias(name) for i, name in enumerate(extra)])
    none = spark.createDataFrame([], "url string, allowed boolean")
    found = {
        "decontaminate": decontamination.decontaminate(table, table.limit(2), remove="words", item_id="doc_id"),
        "remove_repeats": substrings.remove_repeats(table),
        "drop_near_duplicates": simhash.drop_near_duplicates(table),
        "keep_good": quality.keep_good(table, quality.fit(table), threshold=0.0),
        "encode": pieces.encode(table, pieces.PieceVocabulary()),
        "identify": language.identify(table, language.fit(table.withColumn("lang", F.lit("en")))),
        "extract_main_text": main_text.extract_main_text(table, html="text"),
        "judge": urls.judge(table, [], urls.fit(none), url="text"),
        "assign_shards": sharding.assign_shards(table, 3),
    }
    for name, result in found.items():
        rows = result.drop("text").collect()
        assert rows, name
        for row in rows:
            assert [row[c] for c in extra] == [row["doc_id"] + i for i in range(len(extra))], name


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    bench = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_contamination(docs, bench).where(F.size("hit") > 0).count() == 0
    for found in (substrings.digest(none), simhash.near_duplicates(none), decontamination.find_contamination(none, bench), pieces.digest(none, pieces.PieceVocabulary())):
        assert found.count() == 0
