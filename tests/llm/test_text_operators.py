"""Text operators on small made-up rows, with null, empty, repeated and very long texts among them."""

import collections
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from digitspark.llm import decontaminate, language_id, licenses, lines, near_documents, ngram_model, packing, pages, personal_data, quality
from digitspark.llm.boosting import Cell, boost, threshold
from digitspark.llm.sketches import signatures
from digitspark.llm.tokens import word_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "amber basin cedar delta ember fable grove haven inlet jetty knoll ledge maple north ocean plaza quill ridge stone thorn".split()


def prose(seed, n):
    """Invented text of ``n`` words."""
    return " ".join(WORDS[(seed * 7 + k * k * (seed + 3) + k // 5) % len(WORDS)] + str((seed * k) % 13) for k in range(n))


def table(spark, texts):
    return spark.createDataFrame([(k, t, None, None, None) for k, t in enumerate(texts)], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


ODD = [None, "", " \n\t ", "x", "word " * 30_000]


def test_language_of_held_out_texts(spark):
    made = {"aa": "tal mel sol ", "bb": "krx vrx zrx "}
    train = spark.createDataFrame([(made[k] * n, k) for n in range(1, 6) for k in made] + [(None, "aa"), ("tal", None)], "text string, lang string")
    got = by_id(language_id.predict(table(spark, ["SOL! mel", "vrx zrx", "12 34", *ODD[:2]]), language_id.fit(train)))
    assert [got[k]["lang_pred"] for k in range(5)] == ["aa", "bb", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    nothing = language_id.fit(train.limit(0))
    assert by_id(language_id.predict(table(spark, ["tal"]), nothing))[0]["lang_pred"] == "und"


def test_text_statistics_match_a_plain_count(spark):
    texts = ["a b c a b c d", "x x x x", "one #two\none #two\n\nthree", *ODD]
    got = by_id(quality.text_statistics(table(spark, texts)))
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:], strict=False))
        counts = collections.Counter(windows)
        repeated = {p + j for p, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
        assert (got[k]["n_words"], got[k]["word_chars"], got[k]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
    assert got[2]["n_symbols"] == 2 and got[2]["n_dup_lines"] == 1


def test_quality_rules_learn_from_labels(spark):
    texts = [prose(k, 80) if k % 2 else prose(k, 80).upper().replace(" ", "!! ") for k in range(60)]
    docs = table(spark, [*texts, None])
    labels = spark.createDataFrame([(k, k % 2) for k in range(40)], "doc_id long, quality int")
    got = by_id(quality.judge(docs, labels))
    assert all(got[k]["kept"] == (k % 2 == 1) for k in range(60))
    assert got[60]["base_failed"] and not got[60]["kept"]


def test_personal_data(spark):
    # Invented addresses and numbers; the card number is the usual test number.
    base = ["mail bob@site.example.org now", "call +1 (200) 555-0123 ok", "host 10.0.0.7 up", "card 4111 1111 1111 1111.", "host 300.1.1.1 no"]
    got = by_id(personal_data.find_personal_data(table(spark, [*base, *ODD, "é bob@a.b"])))
    assert [got[k]["spans"] for k in range(5)] == ["email:5:25", "phone:5:22", "ip:5:13", "card:5:24", ""]
    assert [(got[k]["n_email"], got[k]["n_phone"], got[k]["n_ip"], got[k]["n_card"]) for k in range(4)] == [(1, 0, 0, 0), (0, 1, 0, 0), (0, 0, 1, 0), (0, 0, 0, 1)]
    assert got[10]["spans"] == "email:2:9" and len(got) == 11


def test_boosted_trees_separate_cells():
    cells = [Cell((a, b), 50.0 * (a > 2 and b == 1), 50.0 * (a <= 2 or b == 0)) for a in range(5) for b in range(2)]
    trees = boost(cells)
    least = threshold(trees, cells, 0.99)
    assert {c.values for c in cells if sum(t.value(c.values) for t in trees) >= least} == {(3, 1), (4, 1)}


def test_model_prefers_seen_order(spark):
    model = ngram_model.fit(table(spark, ["red green blue"] * 20 + ["blue red", None]))
    got = by_id(ngram_model.score(table(spark, ["Red green blue", "green red blue", "new", *ODD[:2]]), model))
    assert got[0]["score"] > got[1]["score"] and got[2]["n_known"] == 1 and got[3]["n_tokens"] == got[4]["n_tokens"] == 1
    assert got[0]["train_tokens"] == 20 * 4 + 3 + 1


def test_article_of_a_page():
    page = ("<html><head><title>t</title><script>var a='<p>no</p>'</script></head><body><nav><a href=/>Home</a></nav><div class='ad'>Buy now, cheap!</div>"
            "<article><h1>Title</h1><p>One &amp; two,<br>three.<p>Four</article><div class=comments><p>Nice, thanks.</div><footer>(c)</footer></body></html>")
    assert pages.main_text(page) == "Title\nOne & two, three.\nFour"
    assert pages.main_text("") == "" and pages.main_text("<!-- open") == ""


@pytest.mark.parametrize("wrapper", ["<form id=aspnetForm>", "<div class='content-sidebar-wrap'>", "<form><div class='has-sidebar'>"])
@pytest.mark.parametrize("element", ["article", "div"])
def test_article_inside_a_form_or_named_wrapper(wrapper, element):
    article = f"<{element}><h1>Title</h1><p>One, two, <b>three</b>, and a few more words.</p></{element}>"
    page = f"<body><nav>Home</nav>{wrapper}{article}<div class=sidebar>Read this, too.</div></div></form><footer>(c)</footer></body>"
    assert pages.main_text(page) == "Title\nOne, two, three, and a few more words."


STORY = ("<p>The water rose over the lower road, and the crews closed it before noon, hours earlier than planned.</p>"
         "<p>By evening, two more streets were under water, the town said, and the school stayed shut.</p>")
STORY_TEXT = re.sub("</?p>", "", STORY.replace("</p><p>", "\n"))


def test_path_ratios_find_articles_without_an_article_element():
    comments = "<p>I saw it too, and it was bad, very bad, for the whole of the day.</p>" * 20
    page = (f"<body><div><a href=/>Home</a> <a href=/n>News</a></div><div><h1>River</h1>{STORY}<ul><li>Red</li><li>Blue</li></ul>{STORY}</div>"
            f"<div>Contact</div><div class=comment-list>{comments}</div></body>")
    assert pages.main_text(page) == f"River\n{STORY_TEXT}\nRed\nBlue\n{STORY_TEXT}"


def test_story_split_over_two_named_elements():
    page = f"<body><div class=promo-article>{STORY}</div><div class=share-story>{STORY}</div><div>Contact</div></body>"
    assert pages.main_text(page) == f"{STORY_TEXT}\n{STORY_TEXT}"


def test_article_keeps_sections_but_not_menus_and_notices():
    aside = ("<div class=menu><ul><li><a href=1>One</a><li><a href=2>Two</a></ul></div><div class='share-buttons'>Share this</div>"
             "<div class=newsletter-box><p>Sign up for our weekly letter, it is free.</p></div><form><p>Your name, please.</p></form>")
    levels = "<section class='alert-levels'><h2>Levels</h2><p>At level two, the lower bridge closes, and all buses turn back.</p></section>"
    comments = f"<section id=comments>{STORY * 9}</section>"
    page = f"<body><article><h1>River</h1>{STORY}{levels}{aside}<ul><li>Red</li><li>Blue</li></ul><p>End.</p>{comments}</article></body>"
    assert pages.main_text(page) == (f"River\n{STORY_TEXT}\nLevels\nAt level two, the lower bridge closes, and all buses turn back.\nRed\nBlue\nEnd.")


def test_pages_as_a_table(spark):
    rows = [(1, f"<article>{STORY}</article>", "a", "old"), (1, f"<article>{STORY}</article>", "a", "old"), (2, None, None, None), (3, "", "b", "old")]
    made = spark.createDataFrame(rows, "page_id long, html string, `_html` string, text string")
    got = pages.extract(made)
    assert got.columns == ["page_id", "_html", "text", "n_chars"] and pages.extract(made.limit(0)).count() == 0
    assert sorted(got.collect(), key=lambda r: r[0]) == [(1, "a", STORY_TEXT, len(STORY_TEXT))] * 2 + [(2, None, "", 0), (3, "b", "", 0)]


def test_repeated_lines_go_once(spark):
    line = "this long notice is printed at the foot of every single page of the site"
    texts = [f"{prose(1, 12)}\n{line}", f"{line}!\n{prose(2, 12)}", f"{prose(3, 12)}\n\n{line}\nshort", line, *ODD]
    docs = table(spark, texts)
    got = by_id(lines.remove_repeated_lines(docs))
    assert got[0]["text"] == texts[0] and got[1]["text"] == prose(2, 12)
    assert got[2]["text"] == f"{prose(3, 12)}\n\nshort" and got[3]["text"] == ""
    assert [got[k]["text"] for k in range(4, 9)] == ODD
    assert lines.remove_repeated_lines(docs.limit(0)).count() == 0


def test_short_lines_and_lines_without_spaces_go_once(spark):
    passage = "这段很长的文字没有空格而且在每一页的末尾都会重复出现一次所以只应该保留第一次出现的那一行"
    texts = [f"Read more\n{passage}\n \n", f"one\nRead more\n{passage}。\n \n", "Read more"]
    got = by_id(lines.remove_repeated_lines(table(spark, texts)))
    assert [got[k]["text"] for k in range(3)] == [texts[0], "one\n \n", ""]


def test_near_documents_match_brute_force(spark):
    texts = [prose(k % 6, 90) + f" end{k}" * (k // 6) for k in range(24)] + [prose(1, 90), "two words", "Two  words", None, ""]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    links = [sum(k != j and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets) if a and b) for k, a in enumerate(sets)]
    got = by_id(near_documents.near_documents(table(spark, texts)))
    assert [got[k]["n_links"] for k in range(len(texts))] == links
    assert got[24]["class_id"] == 1 and got[26]["class_id"] == 25 and got[27]["class_id"] == 27


def test_small_similar_sets_are_always_compared():
    rng = np.random.default_rng(1)
    for size in (5, 10, 15, 20, 40):
        shared = size * 4 // 5
        for _ in range(200):
            union = rng.integers(0, 2**63, size).astype(np.uint64)
            one, other = union[: shared + (size - shared) // 2], np.concatenate([union[:shared], union[shared + (size - shared) // 2 :]])
            table = signatures(np.concatenate([one, other]), np.array([0, len(one), len(one) + len(other)]), near_documents.SIZE)
            likely, _ = near_documents._signature_comparer(pa.chunked_array([[row.tobytes() for row in table]]))(0, 2)
            assert likely(0, np.array([1])).all()


def test_small_sets_with_one_common_phrase_are_not_grouped(spark):
    # Made-up texts: each repeats the same word and adds words of its own, so that all share one 5-gram but none is similar.
    texts = ["la " * 9 + prose(k, 12 + k % 5) for k in range(40)] + ["la " * 9 + prose(3, 60), "la " * 9 + prose(3, 61)]
    sets = near_documents._sketch(table(spark, texts)).withColumnRenamed("doc_id", "id")
    edges = {(min(r), max(r)) for r in near_documents.candidate_edges(sets.select("id", "signature")).collect()}
    assert edges == {(40, 41)}


def test_benchmark_passages(spark):
    item = prose(4, 30)
    edited = item.replace("stone", "stane", 1)
    items = spark.createDataFrame([(1, item), (2, prose(5, 30)), (3, None), (4, "")], "item_id int, text string")
    docs = table(spark, [f"{prose(8, 50)} {item.upper()} {prose(9, 9)}", f"a, {edited} b", prose(10, 200), *ODD])
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_passages(docs, items).collect()}
    assert found == {(0, 1), (1, 1)}


def test_edited_copies_of_items_of_every_length(spark):
    # Made-up items, and copies deliberately corrupted by as many edits as are allowed.
    rng = random.Random(5)
    texts = [prose(k, 80)[k : k + 10 + 3 * k].strip() for k in range(120)]
    copies = []
    for text in texts * 3:
        letters = list(text)
        for at in rng.sample([k for k, letter in enumerate(text) if letter != " "], len(text) // 10):
            letters[at] = rng.choice(["#", "é", "", letters[at] + "#"])
        copies.append(f"{prose(len(text), 9)} {''.join(letters)} {prose(3, 9)}")
    items = spark.createDataFrame(list(enumerate(texts)), "item_id int, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_passages(table(spark, copies), items).collect()}
    assert {(k, k % len(texts)) for k in range(len(copies))} <= found


def test_edit_distance():
    assert decontaminate.edit_distance_within("kitten", "a sitting cat", 3) == (2, 8)
    assert decontaminate.edit_distance_within("kitten", "zzz", 3) is None


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
def test_packing_places_every_token_once(spark):
    docs = table(spark, [prose(k, 40 + 37 * k) for k in range(60)] + ODD)
    rows = packing.pack(docs, packing.default_tokenizer()).collect()
    taken, parts = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        taken[r["sequence_id"]].append((r["offset"], r["length"]))
        parts[r["doc_id"], r["doc_tokens"]].append((r["start"], r["length"]))
    for spans, whole in [(s, None) for s in taken.values()] + [(s, key[1]) for key, s in parts.items()]:
        at = 0
        for start, length in sorted(spans):
            assert start == at
            at += length
        assert at == whole if whole else at <= packing.SEQUENCE_TOKENS
    assert {d for d, _ in parts} == set(range(65)) and len(taken) <= 1.1 * sum(r["length"] for r in rows) / 4096 + 1


def test_licenses(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and its documentation files"
    got = by_id(licenses.scan(table(spark, ["Released under the MIT License. CC-BY too", f"x y {notice}", prose(1, 40), *ODD])))
    assert (got[0]["n_base"], got[0]["first_word"], got[0]["last_word"], got[0]["base_labels"]) == (2, 3, 5, "cc-by,mit")
    assert got[1]["labels"] == "mit" and got[1]["base_labels"] == "" and 0 < got[1]["score"] <= 1
    assert got[2]["labels"] == "" and got[3]["n_words"] == 0 and len(got) == 8


def test_patterns_cover_every_piece(spark):
    # Beside a session and with so many sizes that the program takes hundreds of steps.
    counts = np.array([(k * 37) % 101 for k in range(256)])
    patterns = packing.cutting_patterns(counts)
    assert (sum(times * pattern for times, pattern in patterns) == counts).all()
    assert all(pattern @ np.arange(1, 257) <= 256 for _, pattern in patterns)
    matrix = np.array([[0.0, 2, 1], [1, 0, 0], [3, 1, 1]])
    assert np.allclose(packing.inverted(matrix) @ matrix, np.eye(3))


def test_members_take_the_least_connected_id():
    chain = np.zeros((5, 5), bool)
    for a, b in ((0, 1), (1, 2), (3, 4)):
        chain[a, b] = chain[b, a] = True
    assert near_documents.least_connected(chain, np.array([9, 4, 7, 8, 6])).tolist() == [4, 4, 4, 6, 6]


@pytest.mark.parametrize("label, notice", [
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1"),
    ("agpl", "You should have received a copy of the GNU Affero General Public License along with this program. If not, see the site"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("cc-by-sa", "This work is licensed under the Creative Commons Attribution-ShareAlike 3.0 Unported License."),
    ("cc-by-nc-nd", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
])
def test_related_licenses_are_told_apart(spark, label, notice):
    got = by_id(licenses.scan(table(spark, [f"{prose(3, 30)} {notice} {prose(4, 30)}", notice])))
    assert got[0]["labels"] == got[1]["labels"] == label


def test_personal_data_in_unusual_forms(spark):
    # Invented addresses and numbers.
    known = [f"write to user{k}@site{k % 7}.example.org or call +1 200 555 01{k % 90 + 10}{" 77 88" * (k % 2)}" for k in range(300)]
    got = by_id(personal_data.find_personal_data(table(spark, ["call +49 - 30 - 12 - 34 - 56 now", "ask jo.doe (at) site (dot) org soon", *known])))
    assert (got[0]["n_phone"], got[0]["spans"]) == (1, "phone:5:28")
    assert (got[1]["n_email"], got[1]["spans"]) == (0, "email:4:30")


def test_short_lines_are_compared_without_letter_case(spark):
    docs = table(spark, ["Read More\nalpha", "Read more\nbeta"]).selectExpr("*", "1 as places", "2 as _id", "'x' as n_removed")
    got = by_id(lines.remove_repeated_lines(docs))
    assert (got[0]["text"], got[1]["text"], got[1]["n_removed"], got[1]["places"], got[1]["_id"]) == ("Read More\nalpha", "beta", 1, 1, 2)


def test_counts_beyond_32_bits():
    keys, counts = np.array([3, 9], np.uint64), np.array([2**32 + 5, 1], np.uint64)
    table = pa.table({"run": [ngram_model.pack_run(keys, counts)] * 2})
    assert [a.tolist() for a in ngram_model._merge(table)] == [[3, 9], [2**33 + 10, 2]]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
def test_packed_ids_are_those_of_a_plain_call():
    with open(packing.default_tokenizer(), encoding="utf-8") as f:
        definition = f.read()
    plain = Tokenizer.from_str(definition)
    for text in ["The end<|endoftext|> of <|startoftext|>", "<|ENDOFTEXT|> x", "naïve 中文 <|endoftext|>It's 42", ""]:
        assert memoryview(word_tokenizer(definition).encode(text)).cast("I").tolist() == plain.encode(text, add_special_tokens=False).ids
