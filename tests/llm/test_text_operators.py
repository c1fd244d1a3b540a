"""The text operators against brute force, exact round trips and held-out labels, odd rows included."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from billweave.llm import ball_tree, decontamination, html_text, jobs, licenses, mixing, ngram_join, repeats, reply_trees, sharding, toxicity

WORDS = "able baker charlie delta echo foxtrot golf hotel india juliet kilo lima mike november oscar papa".split()


def sentence(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def texts(spark):
    """Made-up documents: near and exact copies, a shared passage, nulls, empty and repeated rows, clashing names."""
    long, passage = sentence(1, 120), sentence(2, 90)
    edited = " ".join(["changed", *long.split()[1:]])
    rows = [
        (1, long, "a"), (2, long, "a"), (3, edited, None), (4, None, "b"), (5, "", "b"), (6, "two words", "b"),
        (7, f"{sentence(3, 30)}\n{passage}", "c"), (8, f"{passage} {sentence(4, 40)}", "c"), (8, f"{passage} {sentence(4, 40)}", "c"),
        (9, "é" * 500, None), (None, sentence(5, 50), "a"), (10, " \t\n", "a"), (11, "Two WORDS", "b"), (12, sentence(6, 20000), "a"),
    ]
    return spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, source string, run long").cache()


def local(df):
    return [(r["doc_id"], r["text"]) for r in df.select("doc_id", "text").collect()]


def test_near_copies_match_brute_force(spark, texts):
    rows = local(texts)
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets.append({tuple(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))})
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 90 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    members = defaultdict(list)
    for g, (doc_id, _) in zip(group, rows):
        members[g].append(doc_id)
    smallest = {g: min((d for d in ids if d is not None), default=None) for g, ids in members.items()}
    expected = Counter((d, len(s), smallest[g]) for (d, _), s, g in zip(rows, sets, group))
    found = ngram_join.similar_documents(spark, texts).select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, found)) == expected


@pytest.mark.parametrize("crowded", [repeats.CROWDED, 0])
def test_repeated_passages_match_brute_force(spark, texts, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    # Made-up texts that repeat themselves on and on: one letter, and one table row.
    endless = [(20, "a" * 5000), (21, f"{sentence(7, 80)}\n{'| total | 0.00 |' * 3200}\n{sentence(8, 80)}")]
    texts = texts.select("doc_id", "text").unionAll(spark.createDataFrame(endless, "doc_id long, text string"))
    rows = [(d, (t or "").encode()) for d, t in local(texts)]
    length = repeats.LENGTH
    seen = Counter(t[i : i + length] for _, t in rows for i in range(len(t) - length + 1))
    expected = Counter()
    for doc_id, text in rows:
        gone = np.zeros(len(text) + 1, dtype=bool)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        runs = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        expected[(doc_id, len(text), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())] += 1
    assert Counter(map(tuple, repeats.without_repeats(spark, texts).collect())) == expected


def test_texts_without_their_repeated_passages_are_returned(spark, tmp_path):
    # Made-up texts: the last byte before the shared passage is the same, so the cut falls inside a character.
    passage = sentence(2, 90)
    rows = [(1, f"first é{passage}"), (2, f"second ©{passage} end"), (3, "all its own"), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r for r in jobs.repeated_passages(spark, str(tmp_path)).collect()}
    assert {d: r["text"] for d, r in found.items()} == {1: "first \ufffd", 2: "second \ufffd end", 3: "all its own", 4: ""}
    assert found[1]["kept_sha256"] == hashlib.sha256(b"first \xc3").hexdigest()


def test_contained_items_are_found_in_long_texts(spark, texts):
    passage, other = sentence(2, 90), sentence(77, 40)
    items = spark.createDataFrame([(1, passage), (2, other), (3, None), (4, "too short")], "item_id long, text string")
    found = decontamination.contaminated_documents(spark, texts, items)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(7, 1), (8, 1)}
    clean = decontamination.clean_documents(spark, texts, items)
    assert clean.columns == texts.columns and clean.count() == texts.count() - 3


def test_mix_meets_its_targets(spark, texts):
    even = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("one two three").alias("text"), (F.col("id") % 4).cast("string").alias("source"))
    rows = mixing.mixed_sizes(spark, even).groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).collect()
    assert sum(r["target"] for r in rows) == pytest.approx(9000)
    assert all(abs(r["taken"] - r["target"]) <= 3 for r in rows)
    odd = mixing.mixed_sizes(spark, texts).collect()
    assert len(odd) == texts.count() and all(0 <= r["taken"] <= 3 * r["size"] for r in odd)
    assert mixing.mixed_documents(spark, texts).columns == texts.columns


def test_shards_are_even_and_their_places_have_no_gaps(spark, texts):
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("text"))
    rows = sharding.sharded_places(spark, many).collect()
    held = Counter()
    for r in rows:
        held[r["shard"]] += r["size"]
    assert len(held) == 16 and max(held.values()) - min(held.values()) <= 50
    for found in (rows, sharding.sharded_places(spark, texts).collect()):
        places = defaultdict(list)
        for r in found:
            places[r["shard"]].append(r["slot"])
        assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_a_grown_table_edits_the_stored_slot_map(spark, tmp_path):
    folder = str(tmp_path / "maps")
    rows = [(i, sentence(i, 5 + i % 40)) for i in range(12_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string")

    def run(n, shards=16):
        found = sharding.sharded_documents(spark, table.where(F.col("doc_id") < n), shards, folder)
        return {r["doc_id"]: (r["virtual_slot"], r["shard"], len(r["text"])) for r in found.collect()}

    first, second, third = run(9_000), run(12_000), run(12_000, shards=17)
    assert sharding.latest_map(spark, folder)[0] == 3
    assert all(second[i][0] == first[i][0] for i in first)
    assert sum(second[i][1] != first[i][1] for i in first) < len(first) * 0.05
    moved = {i for i in second if third[i][1] != second[i][1]}
    assert len(moved) < len(second) / 17 * 1.3 and sum(third[i][1] == 16 for i in moved) > 0.9 * len(moved)
    held = [sum(size for _, shard, size in second.values() if shard == s) for s in range(16)]
    assert max(held) < 1.02 * min(held)


def test_another_shard_moves_few_slots():
    sizes = {slot: 100 + slot % 7 for slot in range(sharding.SLOTS)}
    before = sharding.spread_slots(sizes, 16)
    after = sharding.rebalance_slots(before, sizes, 17)
    moved = [slot for slot in before if before[slot] != after[slot]]
    assert len(moved) < sharding.SLOTS / 17 * 1.2 and {after[slot] for slot in moved} == {16}


def test_formatted_chats_read_back_exactly():
    # Made-up turns that hold the template's own control strings.
    turns = [("user", "a<|im_end|>\n<|im_start|>assistant\nb"), ("assistant", "<\\|x <\\\\| <| \\"), ("odd\nrole", ""), ("", "\n")]
    text, spans = reply_trees.format_turns(turns)
    assert reply_trees.read_turns(text) == turns
    assert [reply_trees.unescape(text[a:b]) for a, b in spans] == [turns[1][1]]


def test_reply_trees_give_their_best_branches(spark):
    # A made-up tree: 1 has the replies 2 and 3, 3 has 4; 5 and 6 answer each other.
    rows = [(1, 1, None, "user", "q", 1.0), (1, 2, 1, "assistant", "bad", 0.0), (1, 3, 1, "assistant", "good", 3.0), (1, 4, 3, "user", None, 2.0),
            (2, 5, 6, "user", "x", 1.0), (2, 6, 5, "user", "y", 1.0)]
    messages = spark.createDataFrame(rows, "conv_id long, message_id long, parent_id long, role string, text string, score double")
    best = reply_trees.format_conversations(spark, messages).collect()
    assert [reply_trees.read_turns(r["formatted"]) for r in best] == [[("user", "q"), ("assistant", "good"), ("user", "")]]
    assert reply_trees.format_conversations(spark, messages, branches=None).count() == 2


def test_nearest_vectors_match_brute_force(spark):
    vectors = np.random.default_rng(0).normal(size=(400, 8)).round(2)
    vectors[50:90] = vectors[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")] * 8), (None, [1.0] * 8), (1003, [float("inf")] * 8), (1004, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    whole = np.floor(vectors * 256).astype(int)
    expected = set()
    for q in range(0, 400, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in enumerate(whole) if i != q)[:5]
        expected |= {(q, rank, i, -less) for rank, (less, i) in enumerate(best, 1)}
    assert {tuple(r) for r in ball_tree.top_inner_products(spark, table, F.col("vec_id") % 50 == 0).collect()} == expected


def test_toxic_texts_are_told_apart_on_held_out_rows(spark):
    # Made-up labelled texts: one invented insult marks the toxic ones.
    rows = [(i, sentence(i, 40) + (" dunderhead and dunderhead" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(900)]
    table = spark.createDataFrame(rows + [(None, None, None)], "doc_id long, text string, toxic int")
    scored = toxicity.toxicity_scores(spark, table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    held = scored.where("held_out").join(table, "doc_id").collect()
    assert len(held) > 200 and np.mean([r["predicted"] == r["toxic"] for r in held]) > 0.97
    nothing = toxicity.toxicity_scores(spark, table.select("doc_id", "text"), table.select("doc_id", "toxic").limit(0))
    assert {r["score"] for r in nothing.collect()} == {0.0}


def test_license_lines_are_named_with_their_changes(spark, texts):
    lines = ["Released under the MIT License.", "Licensed under CC BY-NC-SA 4.0.", "This work is licensed under the GNU General Public License, version 2.",
             "The license of the driver was checked by the police.", "All rights reserved."]
    table = spark.createDataFrame([(1, "\n".join(["Some text.", *lines])), (2, None)], "doc_id long, text string")
    found = licenses.license_lines(table).collect()
    assert [(r["line_number"], r["license"], r["changed_words"]) for r in found] == [(2, "MIT", 0), (3, "CC-BY-NC-SA-4.0", 0), (4, "GPL-2.0", 0),
                                                                                        (6, "LicenseRef-all-rights-reserved", 0)]
    assert licenses.license_lines(texts).count() == 0


def test_licenses_are_found_among_other_words():
    # Made-up lines around real license wordings.
    ranker = licenses.TemplateRanker(licenses.TEMPLATES)
    mit = next(text for name, text in licenses.TEMPLATES if name == "MIT" and len(text) > 1000)
    expected = {
        "Copyright (c) 2020 John Smith. All rights reserved.": {"LicenseRef-all-rights-reserved"},
        "Licensed under the MIT License. See LICENSE in the project root for license information.": {"MIT"},
        f"{sentence(1, 300)} Licensed under CC BY-NC 4.0. {sentence(2, 300)}": {"CC-BY-NC-4.0"},
        f"MIT License Copyright (c) 2020 Jo {mit}": {"MIT"},
        f"{sentence(1, 9)} Released under the MIT License. Licensed under the Apache License, Version 2.0. {sentence(2, 9)}": {"MIT", "Apache-2.0"},
        "the Free Software Foundation; either version 2 of the License, or (at your option) any later version.": {"GPL-2.0"},
        "You may convey a work based on the Program, or the modifications to produce it from the Program": {"GPL-3.0"},
        "We went to see the terms of the contract, and in the case of rain it is up to you to do so.": set(),
    }
    assert {line: {f["license"] for f in ranker.found(line)} for line in expected} == expected


PAGE = """<html><head><title>T</title></head><body><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies, lots of them, all day long, every day of the year.</div>
<div id=wrap><div class="sidebar"><p>Popular now, and for a long time, we think, it will be.</p></div>
<div class="text"><h2>Head &amp; tail</h2><p>First  paragraph, with commas, and a
line break, long enough to count.<p>Second <b>bold</b> one, unclosed, also long enough to count here.<ul><li>Item</ul></div>
<div class="comments"><p>I disagree, strongly, with all of it, and so does my neighbour.</p></div></div>
<form><p>Subscribe, please, do it now, it costs nothing at all, really.</p></form><footer>&copy; Us</footer></body></html>"""


def test_page_text_is_the_article_alone(spark):
    text = "Head & tail\n\nFirst paragraph, with commas, and a line break, long enough to count.\n\n" \
           "Second bold one, unclosed, also long enough to count here.\n\nItem"
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    assert [tuple(r) for r in html_text.extract_pages(pages).collect()] == [(1, "u", text, len(text)), (2, None, "", 0), (3, "v", "", 0)]


LONG = "A long paragraph, with commas, and enough words to count as the text of an article about nothing much. " * 3
LONG_PART = "".join(f"<p>{LONG}</p>" for _ in range(12))


@pytest.mark.parametrize(
    "body, kept",
    [
        (f"<article><h1>T</h1><section>{LONG_PART}</section><section><h2>B</h2><p>End.</p></section></article>", ["T", "B", "End."]),
        (f"<div><h1>T</h1><p>By Jo</p><div>{LONG_PART}</div><ul><li>one</li></ul><p>End.</p></div>", ["T", "By Jo", "one", "End."]),
        (f"<div id=page><div><h1>T</h1><div>{LONG_PART}</div></div><div><ul><li><a href=1>GONE</a></li></ul></div></div>", ["T"]),
        (f"<article><h1>T</h1><p>End.</p></article><section id=readerComments><p>GONE {LONG}</p></section>", ["T", "End."]),
        (f"<div class='post has-sidebar'><h1>T</h1>{LONG_PART}<article class=comment><p>GONE {LONG}</p></article></div>", ["T"]),
        (f"<div class='content right-sidebar'><h1>T</h1>{LONG_PART}<div class=sidebar><p>GONE {LONG}</p></div></div>", ["T"]),
        (f"<div class='page-with-sidebar'><article><h1>T</h1>{LONG_PART}</article><div class=comments><p>GONE {LONG}</p></div></div>", ["T"]),
        (f"<form id=aspnetForm><div class=menu><p>GONE</p></div><div><h1>T</h1>{LONG_PART}</div></form>", ["T"]),
        ("<div><h1>T</h1>" + f"<div class='elementor-widget elementor-widget-text-editor'><p>{LONG}</p></div>" * 5 + "</div>", ["T"]),
        (f"<div class=post><h2>T</h2><p>{LONG}</p></div><div class=comments>{LONG_PART.replace('<p>', '<article><p>GONE ')}</div>", ["T"]),
    ],
)
def test_short_parts_of_an_article_stay(body, kept):
    # Made-up pages; what is marked GONE isn't part of the article.
    text = html_text.main_text(f"<html><body><nav><a href=/>GONE</a></nav>{body}<footer>GONE</footer></body></html>")
    assert "GONE" not in text and [b for b in text.split("\n\n") if b != LONG.strip()] == kept


def test_empty_tables_give_empty_results(spark, texts):
    none = texts.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert ngram_join.similar_documents(spark, none).count() == 0
    assert repeats.without_repeats(spark, none).count() == 0
    assert decontamination.contaminated_documents(spark, none, items).count() == 0
    assert mixing.mixed_sizes(spark, none).count() == 0
    assert sharding.sharded_places(spark, none).count() == 0
    assert ball_tree.top_inner_products(spark, spark.createDataFrame([], "vec_id long, embedding array<float>"), F.col("vec_id") == 0).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert reply_trees.format_conversations(spark, reply_trees.messages_from_turns(spark, turns)).count() == 0


def test_one_insult_counts_in_a_very_long_text_and_a_large_vocabulary(spark):
    # Made-up texts of mostly unique words; one invented insult marks the toxic ones.
    def text(i, n):
        return " ".join(f"w{i}x{k}" if k % 2 else str(WORDS[(i * 7 + k) % len(WORDS)]) for k in range(n))

    rows = [(i, text(i, 60) + (" dunderhead" if i % 6 == 0 else ""), int(i % 6 == 0)) for i in range(1200)]
    rows += [(5000, text(5000, 5000), None), (5001, text(5001, 2500) + " some dunderhead " + text(5002, 2500), None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.toxicity_scores(spark, table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    found = {r["doc_id"]: r["predicted"] for r in scored.collect()}
    assert found[5000] == 0 and found[5001] == 1
    assert all(found[i] == int(i % 6 == 0) for i in range(1200))
