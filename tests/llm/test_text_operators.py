"""Text operators against brute force and held-out accuracy, on small invented rows."""

import random
from collections import Counter
from math import log10

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from carecast.llm.decontamination import find_items, within, without_items
from carecast.llm.language_model import fit_language_model, score_texts
from carecast.llm.licences import find_licences, licences, recognised
from carecast.llm.main_text import extract_main_text, main_text
from carecast.llm.mixing import fit_domains, mix_to_targets
from carecast.llm.quality import fit_quality, score_quality
from carecast.llm.simhash import keep_one_per_group, linked, near_duplicates, ring_test
from carecast.llm.toxicity import fit_toxicity, score_toxicity, train

WORDS = "the of and to river stone walks green light over under small house table morning evening road field".split()
INSULTS = ["snarkwit", "blunderoaf", "muckbrain"]  # invented for the tests


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", "er", "ing", "."]) for _ in range(n))


def table(spark, texts, extra="score"):
    """Documents with a column whose name clashes with an output."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], f"doc_id long, text string, {extra} string")


ODD = [None, "", "   \n\t", "word", "ÄÖ ñ 漢字", "a " * 60_000]


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(1)
    texts, labels = [], []
    for i in range(400):
        words, toxic = prose(rng, 60).split(), int(i % 4 == 0)
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        texts.append(" ".join(words))
        labels.append((i, toxic))
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    docs = table(spark, texts + ODD)
    scored = score_toxicity(docs, fit_toxicity(docs, marks.where("doc_id < 300"))).collect()
    assert len(scored) == len(texts) + len(ODD) and all(0 <= r.score <= 1 for r in scored)
    wrong = sum(r.predicted != labels[r.doc_id][1] for r in scored if 300 <= r.doc_id < 400)
    assert wrong <= 5
    assert all(r.predicted == 0 for r in scored if r.doc_id >= 400)


def test_toxicity_with_as_many_toxic_as_ordinary_texts():
    rng = random.Random(10)
    toxic = [i % 2 for i in range(600)]
    texts = [f"{prose(rng, 40)} {' '.join(rng.choices(INSULTS if k else WORDS, k=3))} {prose(rng, 40)}" for k in toxic]
    model = train(texts[:400], toxic[:400], 0.5)
    assert sum((model.score(t) >= 0.5) != k for t, k in zip(texts[400:], toxic[400:])) <= 5


def test_toxicity_knows_every_stem_of_a_wide_vocabulary():
    rng = random.Random(11)
    stems = ["".join(rng.choices("bcdfgjkpqvxz", k=9)) for _ in range(160)]  # invented for the test
    toxic = [int(i % 3 == 0) for i in range(1800)]
    texts = [f"{prose(rng, 40)} {' '.join(rng.sample(stems, 24) if k else [])} {prose(rng, 40)}" for k in toxic]
    model = train(texts, toxic, 0.33)
    gains = model.gains({s.encode() for s in stems})
    assert min(gains.values()) >= 3


def test_toxicity_without_labels_scores_the_share(spark):
    docs = table(spark, ["some text"])
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert score_toxicity(docs, fit_toxicity(docs, none)).first().predicted == 0
    assert score_toxicity(docs.limit(0), fit_toxicity(docs.limit(0), none)).count() == 0


def test_quality_learns_from_good_texts_only(spark):
    rng = random.Random(2)
    texts = [prose(rng, 80) if i % 4 else " ".join([rng.choice(WORDS).upper() + "!!"] * 60) for i in range(400)]
    good = spark.createDataFrame([(i, 1) for i in range(0, 300) if i % 4], "doc_id long, quality int")
    docs = table(spark, texts + ODD)
    scored = score_quality(docs, fit_quality(docs.where("doc_id < 300"), good)).collect()
    assert len(scored) == len(texts) + len(ODD) and all(0 <= r.score <= 1 for r in scored)
    assert sum(r.predicted != int(r.doc_id % 4 > 0) for r in scored if 300 <= r.doc_id < 400) <= 3
    empty = fit_quality(docs.limit(0), good)
    assert score_quality(docs.where("doc_id < 2"), empty).first().score == 0.5


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_against_all_pairs(spark):
    rng = random.Random(3)
    texts = [prose(rng, 300) for _ in range(30)]
    for base in texts[:8]:
        for _ in range(12):
            words = base.split()
            words[rng.randrange(len(words))] = rng.choice(WORDS)
            texts.append(" ".join(words))
    texts += [texts[0]] * 20 + ODD[:5]
    marks = [brute_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = table(spark, texts, "fingerprint")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (f"{m:016x}", g) for i, (m, g) in enumerate(zip(marks, group))}
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_one_row_stays_of_repeated_rows_and_ids(spark):
    rng = random.Random(9)
    one, two, three = (prose(rng, 60) for _ in range(3))
    rows = [(5, one), (5, one), (7, one), (5, two), (3, two), (None, three), (None, three), (None, one), (8, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(map(tuple, keep_one_per_group(docs).collect()), key=str)
    assert kept == sorted([(5, one), (3, two), (None, three), (8, None)], key=str)


def test_ring_test_never_drops_a_link():
    rng = np.random.default_rng(4)
    for bits in (1, 3, 4, 7):
        flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(0, bits + 1), replace=False)) for _ in range(2000)]
        assert ring_test(np.array(flips, np.uint64), bits).all()
    assert list(linked(np.uint64(0), np.array([0b11111, 0b1111], np.uint64), 4)) == [False, True]


def distance(pattern, text):
    row, best = list(range(len(pattern) + 1)), len(pattern)
    for letter in text:
        new = [0]
        for i, own in enumerate(pattern, 1):
            new.append(min(row[i] + 1, new[i - 1] + 1, row[i - 1] + (own != letter)))
        row, best = new, min(best, new[-1])
    return best


def test_bit_parallel_distance_against_the_full_table():
    rng = random.Random(5)
    for _ in range(1500):
        pattern, text = ("".join(rng.choice("abc") for _ in range(rng.randint(a, b))) for a, b in ((1, 9), (0, 15)))
        for budget in range(5):
            assert within(pattern, text, budget) == (distance(pattern, text) <= budget)


def test_benchmark_items_with_edits(spark):
    rng = random.Random(6)
    items = [prose(rng, 40) for _ in range(4)]
    worn = items[1].replace("river", "rivr", 1).upper().replace(" ", "\n", 3)
    texts = [f"{prose(rng, 30)} {items[0]} {prose(rng, 30)}", worn, items[2][: len(items[2]) // 2], prose(rng, 200), *ODD]
    bench = spark.createDataFrame([*enumerate(items), (9, None), (10, " ")], "item_id long, text string")
    docs = table(spark, texts, "item_ids")
    found = {r.doc_id: r.item_ids for r in find_items(docs, bench).collect()}
    assert found == {i: [0] if i == 0 else [1] if i == 1 else [] for i in range(len(texts))}
    in_parts = find_items(docs, bench, at_once=2)
    assert {r.doc_id: r.item_ids for r in in_parts.collect()} == found and in_parts.columns == docs.columns
    clean = without_items(docs.drop("item_ids"), bench)
    assert sorted(r.doc_id for r in clean.collect()) == list(range(2, len(texts)))
    assert without_items(docs.drop("item_ids"), bench.limit(0)).count() == len(texts)
    assert {r.item_ids for r in without_items(docs, bench).collect()} == {"x"}  # the documents' own column


def test_short_items_with_one_word_replaced(spark):
    item = "The extraordinary lighthouse keeper counted every passing ship before the winter storm."
    words = item.split()
    texts = [" ".join([*words[:i], "understanding", *words[i + 1 :]]) for i in range(len(words))]
    texts += [" ".join("understanding" if i in (1, 9) else w for i, w in enumerate(words)), "The keeper counted every passing ship."]
    docs = table(spark, [f"It began so. {t} It ended." for t in texts])
    found = find_items(docs, spark.createDataFrame([(5, item)], "item_id long, text string"))
    assert [r.item_ids for r in found.orderBy("doc_id").collect()] == [[5]] * len(words) + [[], []]


def test_language_model_base_and_gain(spark):
    rng = random.Random(7)
    pairs = ["north wind", "south sea", "red apple", "blue sky"]
    texts = [" ".join(rng.choice(pairs) for _ in range(60)) for _ in range(60)] + ODD
    docs = table(spark, texts)
    train = docs.where("doc_id % 2 = 0")
    rows = {r.doc_id: r for r in score_texts(docs, fit_language_model(train)).collect()}
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in enumerate(texts)}
    counts = Counter(w for i, t in tokens.items() if i % 2 == 0 for w in t)
    total, distinct = sum(counts.values()), len(counts)
    for i, t in tokens.items():
        base = sum(log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in t)
        assert rows[i].base_score == pytest.approx(base)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(t), sum(w in counts for w in t), total)
    assert sum(rows[i].score for i in range(1, 60, 2)) > 0.8 * sum(rows[i].base_score for i in range(1, 60, 2))
    untrained = score_texts(docs.where("doc_id < 2"), fit_language_model(docs.limit(0))).collect()
    assert all(r.n_known == 0 and r.train_tokens == 0 for r in untrained)


def test_probabilities_of_all_tokens_sum_to_one(spark):
    rng = random.Random(9)
    common = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("ad", "eg", "ik", "ol", "um", "anta", "ebor", "idul", "ogan")]
    docs = table(spark, [" ".join(rng.sample(common, 60)) for _ in range(80)] + [f"rare{i}ing only{i}ce" for i in range(200)])
    model = fit_language_model(docs)
    symbols = np.arange(len(model.lexicon.frequency))
    for a, b in ((0, 1), (symbols[-1], symbols[-1]), (symbols[-2], 3)):
        assert (10.0 ** model.vectors.log_probabilities(np.full(len(symbols), a), np.full(len(symbols), b), symbols)).sum() == pytest.approx(1, abs=1e-4)
    # An ending's probability is shared out among its words and those never seen.
    known = {bytes(r.word): r.n for r in model.counts.collect()}
    own = [n for w, n in known.items() if w.endswith(b"ing") and model.lexicon.symbols[model.lexicon.index[w]] >= model.lexicon.words]
    shares = [(n + 0.5) / 10 ** model.lexicon.log_totals[model.lexicon.endings[b"ing"]] for n in own]
    assert len(own) > 100 and 0.99 < sum(shares) < 1


def test_language_model_learns_more_from_more_text(spark):
    # Invented language: each of 300 words is followed by one of two others.
    rng, words = random.Random(12), [f"w{i}x{i % 7}" for i in range(300)]
    following = {w: rng.sample(words, 2) for w in words}

    def text():
        found = [rng.choice(words)]
        while len(found) < 200:
            found.append(rng.choice(following[found[-1]]))
        return " ".join(found)

    held_out, texts = table(spark, [text() for _ in range(20)]), [text() for _ in range(1600)]
    models = [fit_language_model(table(spark, texts[:n])) for n in (40, 1600)]
    scores = [score_texts(held_out, model).agg(F.sum("score")).first()[0] / (20 * 201) for model in models]
    assert models[0].lexicon.words < models[1].lexicon.words
    assert scores[1] > scores[0] + 0.3


def test_licences_by_sentence_rules(spark):
    mit = (
        "/* Permission is hereby granted, free of charge, to any person\n * obtaining a copy of this software. The above "
        "copyright notice and this permission notice shall be included in all copies. The Software is provided \"as is\", "
        "without warranty. In no event shall the authors be liable for any claim. */"
    )
    texts = [
        mit, "Licensed under the Apache License, Version 2.0.", "the licence of a poet", "Licensed under CC BY-NC 4.0.",
        "Nice work | is licensed under the GNU General Public License, version 3. Released under the MIT License.", *ODD,
    ]
    got = {r.doc_id: r.licences for r in find_licences(table(spark, texts, "licences")).collect()}
    want = [["MIT"], ["Apache-2.0"], [], ["CC-BY-NC-4.0"], ["GPL-3", "MIT"]]
    assert got == {i: want[i] if i < len(want) else [] for i in range(len(texts))}


@pytest.mark.parametrize("notice, licence", [
    ("""# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.""", "GPL-2"),
    ("""This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.""", "LGPL-2.1"),
    ("""This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one.""", "MPL-2.0"),
    ("Released under CC BY 4.0", "CC-BY-4.0"),
    ("All of it was released into the public\n * domain.", "Public-Domain"),
    ("// SPDX-License-Identifier: MIT", "MIT"),
    ("# SPDX-License-Identifier: GPL-3.0-or-later", "GPL-3.0-or-later"),
    ("SPDX-License-Identifier: BSD-3-Clause\nimport os", "BSD-3-Clause"),
    ("It is licensed under the BSD 3-Clause License.", "BSD-3-Clause"),
    ("Licensed under GPLv3", "GPL-3"),
    ("Licensed under the Apache 2.0 license", "Apache-2.0"),
    ("Licensed under the Eclipse Public License 2.0", "EPL-2.0"),
    ("Distributed under the terms of the Mozilla Public License, version 2.0.", "MPL-2.0"),
])
def test_standard_licence_notices(notice, licence):
    assert licences(recognised(notice)) == [licence]


def test_mixing_meets_targets(spark):
    rng = random.Random(8)
    other = "der die und von zu mit sich auf haus wald".split()
    texts = [prose(rng, 50) if i % 4 else " ".join(rng.choice(other) for _ in range(50)) for i in range(400)]
    docs = spark.createDataFrame([(i, t, "ab"[i % 4 == 0]) for i, t in enumerate(texts + ODD[:5])], "doc_id long, text string, rate string")
    model = fit_domains(docs.where("doc_id < 200").select("text", F.col("rate").alias("domain")))
    mixed = mix_to_targets(docs, model, {"a": 1, "b": 3}).toPandas()
    assert len(mixed) == len(texts) + 5 and (mixed.rate >= 0).all()
    tokens = (mixed.n_tokens * mixed.rate).groupby(mixed.domain).sum()
    assert tokens["b"] / tokens.sum() == pytest.approx(0.75, abs=0.02)
    assert (mixed.n_tokens * mixed.copies).sum() == pytest.approx(mixed.n_tokens.sum(), rel=0.1)
    assert mixed.target_error.max() <= 1e-3
    assert mix_to_targets(docs.limit(0), model).count() == 0


def test_mixing_without_labels_or_reachable_targets(spark):
    docs = table(spark, ["one two", "three", *ODD], "rate")
    unlabelled = mix_to_targets(docs, fit_domains(docs.limit(0).select("text", F.lit("a").alias("domain"))))
    rows = unlabelled.collect()
    assert len(rows) == docs.count() and {(r.domain, r.rate, r.copies) for r in rows} == {(None, 1.0, 1)}
    # Every text is as likely of one domain as of the other, so they cannot weigh one to three.
    same = spark.createDataFrame([(i, "one two three") for i in range(20)], "doc_id long, text string")
    labelled = same.select("text", F.when(F.col("doc_id") % 2 == 0, "a").otherwise("b").alias("domain"))
    assert mix_to_targets(same, fit_domains(labelled), {"a": 1, "b": 3}).first().target_error > 0.1


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p><p>no";</script></head><body>
<nav><a href=x>Home</a></nav><div class="ad">Buy the best of the things that are on sale for you and your house today.</div>
<article><h1>A &amp; B</h1><p>The r<b>iv</b>er is on the left side of the road&nbsp;and
 it is green in the light of the morning.<p>Short.</p><aside>The other of the things</aside></article>
<section id="comments"><p>I think that the article is the best of all of the things on this page, and so on.</p></section>
<footer>&copy; The owner of the page</footer></body></html>"""


def test_short_article_text_next_to_adverts_stays():
    long = "The river is on the left side of the road and it is green in the light of the morning."
    page = f"<article><p>{long}</p><div class=ad>Buy</div><h2>Then</h2><p>One.</p><p>The end.</p><aside>More</aside></article>"
    assert main_text(page) == f"{long} Then One. The end."


def test_wrappers_and_custom_elements_do_not_take_the_article():
    long = "The river is on the left side of the road and it is green in the light of the morning."
    wrapped = f"<div class='content-sidebar-wrap'><ul class=menu><li>Home</ul><article><p>{long}</p></article></div>"
    assert main_text(wrapped) == long
    assert main_text(f"<main><div class='content-sidebar-wrap'><h1>Top</h1><article>{long}</article></div></main>") == f"Top {long}"
    assert main_text(f"<article>{long}</article><div class=related><article>Other</article></div>") == long
    assert main_text(f"<svg-icon></svg-icon><button-group></button-group><article>{long}</article>") == long


def test_main_text_of_pages(spark):
    body = "The river is on the left side of the road and it is green in the light of the morning."
    assert main_text(PAGE) == f"A & B {body} Short."
    bare = PAGE.replace("<article>", "<div>").replace("</article>", "</div>")
    assert main_text(bare) == f"A & B {body} Short."
    assert main_text("just text") == "just text"
    pages = spark.createDataFrame([(1, PAGE, "x"), (2, None, "x"), (3, "", "x"), (4, "<p", "x")], "page_id long, html string, text string")
    got = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(pages).collect()}
    assert got[1][1] == len(got[1][0]) and got[2] == got[3] == ("", 0)


LONG = "The river is on the left side of the road and it is green in the light of the morning."


@pytest.mark.parametrize("inside, text", [
    (f"<p>{LONG}</p><svg class='i'/><p>The end.</p>", f"{LONG} The end."),
    (f"<p>{LONG}</p><section id='related-work'><h2>Related work</h2><p>{LONG}</p></section>", f"{LONG} Related work {LONG}"),
    (f"<p>{LONG}</p><div class='share-price'><p>{LONG}</p></div>", f"{LONG} {LONG}"),
    (f"<p>{LONG}</p><div class='share-buttons'><a href=x>Post</a></div>", LONG),
    (f"<p>{LONG}</p><div class='related'><p>{LONG}</p></div>", LONG),
])
def test_names_alone_do_not_remove_running_text(inside, text):
    assert main_text(f"<article>{inside}</article>") == text


def test_first_pass_decides_inside_articles(monkeypatch):
    links = "".join(f"<a href={i}>Chapter {i} of the book</a> " for i in range(4))
    page = f"<article><p>{LONG}</p><p>{links}</p><p>{LONG}</p><p>See <a href=x>this page too</a></p></article>"
    assert main_text(page) == f"{LONG} {LONG} See this page too"
    monkeypatch.setattr("carecast.llm.main_text.decide", lambda block: None)
    assert "Chapter" in main_text(page)
