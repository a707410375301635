"""Operators on training corpora against plain Python, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from lakeward.llm import (decontaminate, groups, language, licenses, main_text, mixture, near_copies, nearest, repeats, similar_sets,
                          token_files, urls)

RNG = random.Random(7)
VOCABULARY = ["".join(RNG.choices("abcdefghij", k=RNG.randint(2, 7))) for _ in range(400)]
PASSAGE = " ".join(RNG.choices(VOCABULARY, k=40))


def prose(n: int) -> str:
    return " ".join(RNG.choices(VOCABULARY, k=n))


def edited(text: str, changes: int) -> str:
    words = text.split()
    for i in RNG.sample(range(len(words)), changes):
        words[i] = "changed" + str(RNG.randint(0, 99))
    return " ".join(words)


BASE, LONG = prose(120), prose(400)
TEXTS = [BASE, BASE, *[edited(BASE, k) for k in (1, 1, 2, 3, 4, 9)], LONG, edited(LONG, 2), edited(LONG, 20), None, "", "  \n", "one",
         "one", "ONE two", "one two", "a b c d e f g", "a b c d e f h", prose(5) + " " + PASSAGE + " " + prose(60),
         edited(PASSAGE, 4), prose(3000), "é" * 150, "é" * 400, "x" * 250]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with a clashing extra column, in two partitions."""
    rows = [(i, t, None if i % 5 == 4 else f"s{i % 3}", "extra") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, row string").repartition(2).cache()


def shingles(text: str | None, k: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0d]+", (text or "").lower())
    return frozenset(tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))) if words else frozenset()


@pytest.mark.parametrize("rows", [1000, 3])
@pytest.mark.parametrize(("operator", "k", "num"), [(similar_sets.similar_texts, 3, 90), (similar_sets.similar_texts, 5, 80),
                                                    (near_copies.near_copies, 2, 80)])
def test_similar_texts_match_all_pairs(docs, monkeypatch, operator, k, num, rows):
    monkeypatch.setattr(groups, "PIECE_ROWS", rows)
    monkeypatch.setattr(groups, "PIVOTS", 1)
    sets = [shingles(t, k) for t in TEXTS]
    least = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= num * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in operator(docs, k, num, 100).collect()}
    assert got == {i: (len(s), least[i]) for i, s in enumerate(sets)}


def test_repeats_match_every_string(docs):
    seen, want = set(), {}
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p:p + 100] = True
            seen.add(data[p:p + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[i] = (len(data), int(gone.sum()), hashlib.sha256(kept).hexdigest())
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["kept_sha256"]) for r in repeats.remove_repeats(docs).collect()}
    assert got == want


def test_suffixes_are_in_order():
    strings = [bytes(RNG.choices(b"abc", k=RNG.randint(0, 30))) for _ in range(40)]
    owner, size, common = repeats.collection_suffixes(strings, 8)
    suffixes = [strings[o][len(strings[o]) - n:] for o, n in zip(owner, size)]
    assert suffixes == sorted(suffixes) and len(suffixes) == sum(len(s) + 1 for s in strings)
    for a, b, n in zip(suffixes, suffixes[1:], common[1:]):
        assert n == min(8, next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))))


def test_tokens_round_trip(docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.expandvars(token_files.TOKENIZER))
    want, start = [], 0
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.token_digests(token_files.write_tokens(docs, token_files.TOKENIZER, 1)).collect())) == want


def test_words_keep_their_tokens_when_others_are_forgotten(monkeypatch):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.expandvars(token_files.TOKENIZER))
    monkeypatch.setattr(token_files, "REMEMBERED", 5)
    known = token_files.Words(tokenizer, "<u2")
    # Made-up words; one holds the mark that stands between words.
    for words in (["data", "unbelievably", "x\x01y"], [], ["lake", "unbelievably", "12.5"], ["12.5", "data", "é", "unbelievably"]):
        at = known.places(pa.array(words, pa.string()))
        got = [known.ids[s:s + n].tolist() for s, n in zip(known.starts()[at], known.lengths[at])]
        assert got == [tokenizer.encode(w, add_special_tokens=False).ids for w in words]
        assert len(known.words) <= 5


def test_special_tokens_are_encoded_as_the_library_does(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.expandvars(token_files.TOKENIZER))
    texts = ["one<|endoftext|>Two", "<|endoftext|>", "<|ENDOFTEXT|> x", " a <|startoftext|>b", "<|endoftext |>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["ids_crc32"] for r in token_files.token_digests(token_files.write_tokens(docs, token_files.TOKENIZER, 1)).collect()}
    assert got == {i: zlib.crc32(np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 1], "<u4").tobytes()) for i, t in enumerate(texts)}


def test_numbers_of_every_width_round_trip():
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    for n in range(len(numbers) + 1):
        assert np.array_equal(token_files.unpack(*token_files.pack(numbers[:n]), n), numbers[:n])


def test_benchmark_passages_survive_replaced_words(spark, docs):
    items = spark.createDataFrame([(1, PASSAGE), (2, "too short"), (3, None), (4, prose(40))], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.benchmark_overlaps(docs, items).collect()}
    # Document 21 is the passage with four words replaced.
    assert found == {(i, 1) for i, t in enumerate(TEXTS) if t and PASSAGE in t} | {(21, 1)}


def test_edited_copies_and_excerpts_of_benchmark_items(spark):
    item = [f"w{i}" for i in range(55)]
    short = item[:20]
    fourth = [f"x{i}" if i % 4 == 3 else w for i, w in enumerate(short)]
    scattered = [w for i in range(0, 48, 8) for w in (*item[i:i + 7], *prose(200).split())]
    # Copies made up for the test: every fourth word replaced, 24 words of 55, seven words here and there, one word added.
    texts = [fourth, item[20:44], scattered, [*short[:7], "more", *short[7:14]], prose(300).split()]
    docs = spark.createDataFrame([(i, f"{prose(30)} {' '.join(t)} {prose(30)}") for i, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short))], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["matched_words"] for r in decontaminate.benchmark_overlaps(docs, items).collect()}
    assert found == {(0, 1): 15, (0, 2): 15, (1, 1): 24, (3, 1): 14, (3, 2): 14}


def test_mixture_keeps_targets(docs):
    mixed = mixture.mix_sources(docs, mixture.cycled_weights(docs)).collect()
    again = mixture.mix_sources(docs.repartition(3), mixture.cycled_weights(docs)).collect()
    assert sorted(map(tuple, mixed)) == sorted(map(tuple, again))
    assert all(r["taken"] <= 2 * r["size"] for r in mixed) and len(mixed) == len(TEXTS)
    targets = {(r["source_size"], r["target"]) for r in mixed}
    assert sum(t for _, t in targets) == pytest.approx(1.5 * sum(s for s, _ in targets))


@pytest.mark.parametrize("n", [1, 2, 6, 7])
def test_equal_sources_reach_their_share(spark, n):
    sizes = spark.createDataFrame([(f"s{i}", 100, float((5, 2, 1)[i % 3])) for i in range(n)], "source string, source_size long, weight double")
    targets = [r["target"] for r in mixture.source_targets(sizes, 1.5, 2.0).collect()]
    assert sum(targets) == pytest.approx(150 * n) and max(targets) <= 200


def test_rules_and_aliases(spark):
    rows = [(1, "http://A.Example.org/es/1", ""), (2, "https://x.com/de/1?utm_source=a", ""), (3, "http://y.net/a", '<link rel="canonical" href="http://x.com/de/1">'),
            (4, None, ""), (5, "no scheme", None), (6, "http://z.net/b", "<link rel=canonical href=http://q.com/fr/2>"), (7, "http://q.com/fr/2", "")]
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), urls.RULES).collect()}
    assert got == {1: ("example.org/es/", "block"), 2: ("com/de/", "block"), 3: (None, "block"), 4: (None, "allow"), 5: (None, "allow"),
                   6: (None, "allow"), 7: ("com/fr/", "allow")}


def test_relative_and_double_targets(spark):
    refresh = '<meta http-equiv="refresh" content="0; url={}">'
    rows = [(1, "http://x.com/de/x", ""), (2, "http://x.com/a/b", "<link rel=canonical href=/de/x>"), (3, "http://x.com/c/d", refresh.format("../de/./x")),
            (4, "http://y.net/1", '<link rel="canonical" href="http://y.net/2">' + refresh.format("//x.com/de/x")), (5, "http://y.net/2", ""),
            (6, "http://x.com/de/q?a=1&b=2", ""), (7, "http://z.net/", '<link rel="canonical" href="http://x.com/de/q?a=1&amp;b=2">'),
            (8, "http://w.net/", '<base href="http://x.com/de/"><link rel="canonical" href="x">'), (9, "http://v.net/a", "<link rel=canonical href=b>")]
    got = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), urls.RULES).collect()
    assert {r["page_id"] for r in got if r["verdict"] == "block"} == {1, 2, 3, 4, 5, 6, 7, 8}


def test_licence_places(spark):
    rows = [(1, "The MIT License, and mit license."), (2, "Licensed under the Apache License, Version 2.0"), (3, None), (4, "cc-by-nc 4.0")]
    got = {r["doc_id"]: (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"])
           for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (6, 2, 1, 4, "mit", "mit"), 2: (8, 1, 3, 3, "apache", "apache,apache-2.0"), 3: (0, 0, None, None, "", ""),
                   4: (5, 1, 0, 0, "cc-by", "cc-by,cc-by-nc")}


def test_nearest_matches_all_scores():
    rng = np.random.default_rng(3)
    vectors, ids = rng.integers(-3, 4, (700, 5)), np.arange(700)
    got = nearest.best_of(ids[:9], vectors[:9], ids, vectors, 4)
    for q in range(9):
        scores = vectors @ vectors[q]
        want = [i for i in np.lexsort((ids, -scores)) if i != q][:4]
        assert got[got["query_id"] == q]["vec_id"].tolist() == want


def test_languages_held_out(spark, data_dir):
    rows = language.document_languages(spark, str(data_dir / "sf0.001")).join(
        spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet")).select("doc_id", "lang"), "doc_id").where("held_out")
    assert rows.where(F.col("lang") == F.col("lang_pred")).count() >= 0.95 * rows.count()


def test_language_machine_holds_its_vectors_once():
    data = np.random.default_rng(1).integers(0, 9, (4000, 1000), np.uint8)
    first = np.arange(4000) % 2 == 0
    data[first, 0] = 200
    tracemalloc.start()
    weights, offset = language.fit(data, first)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # Four bytes for each byte of the input, and some more.
    assert peak < 6 * data.nbytes
    assert ((language.unit_vectors(data)[:, :-1] @ weights + offset > 0) == first).all()


def test_article_of_a_page():
    page = ('<header>Site</header><nav>menu</nav><article><h1>A &amp; B</h1><p>one\n two<p>three <b>four</b><div class="ad">buy</div>'
            "<script>'</article>'</script></article><footer>end</footer>")
    assert main_text.main_text(page, "", frozenset()) == "A & B\none two\nthree four"
    assert main_text.main_text("", "", frozenset()) == ""


@pytest.mark.parametrize("around", ['<div class="has-sidebar">', '<div class="elementor-widget">', '<div class="widget">', '<form id="search">',
                                    '<div style="overflow:hidden">', '<div aria-hidden="false" data-role="dialog">'])
def test_elements_around_an_article_do_not_drop_it(around):
    assert main_text.main_text(f"<body>{around}<article><p>text</p></article>", "", frozenset()) == "text"


def test_names_and_attributes_count_as_a_whole():
    page = ('<article><h2 id="related-work">Related</h2><section id="search"><p>one</section><p><a href="/hidden-lake">two</a>'
            '<p class="ad-hoc">three<div class="related-posts">more</div><div hidden>gone</div><div id="comments">bad</div></article>')
    assert main_text.main_text(page, "", frozenset()) == "Related\none\ntwo\nthree"


def test_form_around_a_page_without_article():
    page = "<body><form><nav>menu</nav><div><p>text</p><form><p>your name</p></form></div></form>"
    assert main_text.main_text(page, "", frozenset()) == "text"


def test_content_is_found_on_all_aligned_pages():
    def page(*texts: str) -> str:
        return f"<body><div class=menu>Site</div><div class=text>{''.join(f'<section><p>{t}</p><p>{t} too</p></section>' for t in texts)}</div>"
    pages = [page("one"), page("two", "three"), page("four", "five", "six"), "<body><td class=old><div><p>seven</p><p>eight</p></div></td>"]
    for order in (pages, pages[::-1]):
        paths, template = main_text.induce(order)
        assert main_text.main_text(pages[2], paths, frozenset(template)) == "four\nfour too\nfive\nfive too\nsix\nsix too"
        assert main_text.main_text(pages[3], paths, frozenset(template)) == "seven\neight"


def test_headings_that_recur_stay():
    # Recipes made up for the test; no page marks its article.
    pages = [f"<body><div class=top>All recipes</div><div class=text><h1>{a}</h1><h2>Ingredients</h2><p>{a} and salt</p><h2>Method</h2><p>Boil {a}</p></div>"
             for a in ("peas", "rice", "eggs", "corn")]
    paths, template = main_text.induce(pages)
    assert main_text.main_text(pages[1], paths, frozenset(template)) == "rice\nIngredients\nrice and salt\nMethod\nBoil rice"


def test_alignment_looks_below_the_children():
    a, b = (main_text.parse(p) for p in ("<div><p><b><i></i><i></i></b></p></div>", "<div><p><u></u></p><p><b><i></i></b></p><p><u></u></p></div>"))
    shapes = main_text.Shapes()
    pairs = main_text.align(a, b, shapes, shapes.add(a) | shapes.add(b))
    assert [x.tag for x, _ in pairs] == ["", "div", "p", "b", "i"]


def test_every_layout_of_a_host_has_its_own_wrapper(spark):
    names = ["news", "shop", "wiki", "blog", "help", "team"]
    rows = [(10 * i + k, f"http://a.com/{n}/{k}", f"<body><div class=bar>All of {n}</div><div class={n}><p>{n} text {k}</p><p>more {k}</p></div>")
            for i, n in enumerate(names) for k in range(3)]
    got = {r["page_id"]: r["text"] for r in main_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {10 * i + k: f"{n} text {k}\nmore {k}" for i, n in enumerate(names) for k in range(3)}
