"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for these tests.
"""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardlake.llm import toxicity
from cardlake.llm.byte_shards import byte_shards
from cardlake.llm.chat_format import format_conversations, locate_turns, marked_turns, read_turns, training_texts
from cardlake.llm.components import connected_components
from cardlake.llm.decontamination import contaminated_documents
from cardlake.llm.language_mixture import identify_languages
from cardlake.llm.license_scan import scan_licenses
from cardlake.llm.near_dedup import near_duplicates
from cardlake.llm.packing import best_fit, pack_documents
from cardlake.llm.quality_cascade import quality_verdicts
from cardlake.llm.substring_dedup import without_repeats
from cardlake.llm.toxicity import toxicity_scores

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_words string, id string, key string"


def frame(spark, rows):
    """(id, text) rows with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "xx", f"s{i % 3}", "x", "y", "z") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Prose, exact and near copies, shared passages, periodic and odd texts."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(300)]
    prose = lambda n: [rng.choice(words) for _ in range(n)]
    passage, base = prose(40), prose(120)
    rows = [" ".join(prose(rng.randint(1, 150))) for _ in range(60)]
    rows += [" ".join(prose(30) + passage + prose(30)) for _ in range(25)]
    for _ in range(200):  # one group of near copies, larger than a comparison block
        copy = list(base)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        rows.append(" ".join(copy))
    rows += [rows[3]] * 5 + [rows[3].upper(), None, "", " \t\n", "a", "a b", "a  b\n", "ab " * 500, "x y z " * 90,
                             "\x0b".join(prose(25)), " ".join(prose(30_000)), "é" * 5000]
    rng.shuffle(rows)
    return list(enumerate(rows))


def test_components(spark):
    edges = [(k, k + 1) for k in range(1, 30)] + [(50, 51), (51, 52), (50, 52), (52, 50), (60, 60)]
    found = {r[0]: r[1] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{k: 1 for k in range(1, 31)}, 50: 50, 51: 50, 52: 50}


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_equal_brute_force(spark, texts, size):
    lower = {c: c + 32 for c in range(65, 91)}
    sets = {}
    for i, t in texts:
        w = WORD.findall((t or "").translate(lower))
        sets[i] = {tuple(w[k: k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    label = {i: i for i in sets}
    for i in sorted(sets):
        for j in sets:
            if j > i and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = {k: new if v == old else v for k, v in label.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"])
           for r in near_duplicates(frame(spark, texts), size).collect()}
    assert got == {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


@pytest.mark.parametrize("window", [20, 50])
def test_repeated_passages_equal_brute_force(spark, texts, window):
    seen, expected = set(), {}
    for i, t in texts:
        w = WORD.findall(t or "")
        gone = [False] * len(w)
        for k in range(len(w) - window + 1):
            run = tuple(w[k: k + window])
            if run in seen:
                gone[k: k + window] = [True] * window
            seen.add(run)
        expected[i] = (len(w), sum(gone), " ".join(a for a, b in zip(w, gone) if not b))
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"])
           for r in without_repeats(frame(spark, texts), window, joined=True).collect()}
    assert got == expected


def test_texts_without_words_have_no_repeats(spark):
    got = without_repeats(frame(spark, [(1, None), (2, ""), (3, " \n")]).coalesce(1), joined=True).collect()
    assert {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in got} == {i: ("", 0, 0) for i in (1, 2, 3)}


def test_sequences_crafted_to_collide_are_not_repeats(spark):
    """Swapping both words of this sequence leaves sums of powers modulo 2**64 unchanged."""
    order = [bin(k).count("1") % 2 for k in range(4096)]
    texts = [gap.join(("a", "b")[k ^ swap] for k in order) for gap in (" ", "") for swap in (0, 1)]
    docs = frame(spark, enumerate([*texts[:2], *(f"{t} " * 60 for t in texts[2:])]))
    seen, removed = set(), {}
    for i, text in [(r["doc_id"], r["text"].split()) for r in docs.orderBy("doc_id").collect()]:
        gone = set()
        for k in range(len(text) - 49):
            run = tuple(text[k: k + 50])
            gone |= set(range(k, k + 50)) if run in seen else set()
            seen.add(run)
        removed[i] = len(gone)
    assert removed[3] < 60
    assert {r["doc_id"]: r["n_removed"] for r in without_repeats(docs, 50).collect()} == removed


def test_repeats_keep_white_space_and_columns(spark):
    first = " ".join(f"w{k}" for k in range(30))
    docs = frame(spark, [(1, first), (2, "one\n\ntwo  " + first + "\nthree\n")])
    got = {r["doc_id"]: (r["text"], r["source"]) for r in without_repeats(docs, 20, keep=("source",)).collect()}
    assert got == {1: (first, "s1"), 2: ("one\n\ntwo  three\n", "s2")}


def test_quality_counts_equal_brute_force(spark, texts):
    got = {r["doc_id"]: r for r in quality_verdicts(frame(spark, texts)).collect()}
    for i, t in texts:
        w, seen, copies = WORD.findall(t or ""), set(), 0
        for line in (t or "").split("\n"):
            if WORD.search(line):
                copies += line in seen
                seen.add(line)
        runs = Counter(tuple(w[k: k + 3]) for k in range(len(w) - 2))
        inside = {k + d for k in range(len(w) - 2) if runs[tuple(w[k: k + 3])] > 1 for d in range(3)}
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(w), sum(map(len, w)), copies, len(inside)), i
        assert not r["kept"] or len(w) >= 50


def test_languages_of_held_out_texts(spark):
    rng = random.Random(3)
    vocabulary = {"aa": "bana mana kala tola sava".split(), "bb": "strich krumm pfund dacht wurst".split()}
    say = lambda lang, n: " ".join(rng.choice(vocabulary[lang]) for _ in range(n))
    rows = [(i, say(lang, 40), lang) for i, lang in enumerate(["aa", "bb"] * 30)]
    rows += [(100, say("aa", 60) + " " + say("bb", 30), None), (101, None, "aa"), (102, "12 34 !", "aa"), (103, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in identify_languages(docs, F.col("doc_id") % 3 != 0).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows[:60])
    assert got[100]["lang_pred"] == "aa" and abs(got[100]["languages"]["bb"] - 1 / 3) < 0.05
    assert [got[i]["lang_pred"] for i in (101, 102, 103)] == ["und"] * 3 and got[101]["score"] == 0


def test_changed_numbers_and_names_are_caught(spark):
    question = "Yesterday Alice bought 12 apples and 7 pears, then she gave 12 apples to Robert before the long walk home."
    other = question.replace("12", "30").replace("7", "9").replace("Alice", "Maria").replace("Robert", "Peter")
    mixed = question.replace("12", "30", 1)  # one value for two different ones: not the same question
    docs = frame(spark, [(1, "Some text first. " + question), (2, other + " And more."), (3, mixed), (4, "Nothing."), (5, None)])
    items = spark.createDataFrame([(7, question, 1), (8, None, 2), (9, "short", 3)], "item_id long, text string, doc_id int")
    got = {(r["doc_id"], r["item_id"]): r["changed_slots"] for r in contaminated_documents(docs, items).collect()}
    assert got == {(1, 7): 0, (2, 7): 4}


def test_renamed_people_at_the_start_of_sentences_are_caught(spark):
    question = ("Natalia has 12 apples in her bag. Natalia gives 3 of them to a friend and eats 2 on the way. "
                "How many apples does Natalia have left?")
    other = question.replace("Natalia", "Maria").replace("12", "20").replace("3", "7").replace("2 on", "4 on")
    items = spark.createDataFrame([(7, question)], "item_id long, text string")
    docs = frame(spark, [(1, other), (2, "A story. " + question), (3, "Maria has a bag. Peter gives it to a friend on the way.")])
    assert {r["doc_id"] for r in contaminated_documents(docs, items).collect()} == {1, 2}


def test_longer_names_and_numbers_do_not_hide_a_question(spark):
    question = ("On the first day of the spring market Ann sold 5 baskets of ripe cherries to her oldest neighbour "
                "while the baker carried 9 trays of warm bread past the old town hall and counted all his coins twice")
    spaced = question.replace("Ann", "Mary Ann").replace("5", "5 000").replace("9", "12 500")
    padded = question.replace("ripe", "ripe and sweet").replace("bread", "fresh bread")
    twice = question + ". " + question.replace("5", "6").replace("Ann", "Eve")
    docs = frame(spark, [(1, "Read this. " + spaced), (2, padded), (3, "One more. " + twice), (4, question[:70])])
    items = spark.createDataFrame([(7, question)], "item_id long, text string")
    got = {r["doc_id"]: r for r in contaminated_documents(docs, items).collect()}
    size = len(question.split())
    assert {i: (r["first_word"], r["n_words"], r["changed_slots"]) for i, r in got.items()} == {
        1: (2, size + 3, 3), 2: (0, size + 3, 0), 3: (2, size, 0)}


def test_long_wording_counts_without_consistent_values(spark):
    question = ("Each of the 5 boxes in the cellar holds 5 pens and a small bottle of blue ink, so how many pens does "
                "the clerk find when 8 of the boxes are opened before lunch?")
    split, merged = question.replace("5", "3", 1).replace("5", "4"), question.replace("5", "6").replace("8", "6")
    docs = frame(spark, [(1, split), (2, merged), (3, "The clerk opened 8 of the boxes before lunch.")])
    items = spark.createDataFrame([(7, question)], "item_id long, text string")
    assert {r["doc_id"] for r in contaminated_documents(docs, items).collect()} == {1, 2}


def test_short_and_number_heavy_items_are_found_word_for_word(spark):
    items = spark.createDataFrame([(1, "What is the capital of France?"), (2, "12 + 7 * 3 - 4 / 2 + 9 * 5 - 1"), (3, "Yes.")],
                                  "item_id long, text string")
    docs = frame(spark, [(1, "He asked: what is the capital of France? Nobody knew."), (2, "Now - solve 12 + 7 * 3 - 4 / 2 + 9 * 5 - 1!"),
                         (3, "Solve 12 + 7 * 3 - 4 / 2 + 9 + 5 - 1!"), (4, "What is the capital"), (5, "of France? Yes, it is."),
                         (6, "yes"), (7, None)])
    got = {(r["doc_id"], r["item_id"], r["first_word"], r["n_words"]) for r in contaminated_documents(docs, items).collect()}
    assert got == {(1, 1, 2, 6), (2, 2, 2, 8), (6, 3, 0, 1)}


def test_licences_come_from_headers_and_nearest_folder(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "Released under the MIT License."), ("a/x.txt", "text"), ("a/b/y.txt", "more text"),
        ("a/b/c/COPYING", "Licensed under the Apache License, Version 2.0."), ("a/b/c/d/z.txt", None),
        ("a/own.txt", "prose\n" * 50 + "Licensed under the Apache License, Version 2.0."), ("q.txt", ""), (None, "t"),
    ], "path string, text string")
    got = {r["path"]: (r["license"], r["origin"]) for r in scan_licenses(files).collect()}
    assert got == {
        "a/LICENSE": ("MIT", "header"), "a/x.txt": ("MIT", "inherited"), "a/b/y.txt": ("MIT", "inherited"),
        "a/b/c/COPYING": ("Apache-2.0", "header"), "a/b/c/d/z.txt": ("Apache-2.0", "inherited"),
        "a/own.txt": ("Apache-2.0", "header"), "q.txt": (None, None), None: (None, None)}


BSD = """Copyright (c) 2020, Some Body

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
{gap}1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
{gap}2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
{third}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."""
THIRD = """{gap}3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""


def test_licence_files_get_their_own_licence(spark):
    mpl = ("Mozilla Public License Version 2.0\n==================================\n\n1. Definitions\n\n1.12. \"Secondary License\"\n"
           "    means either the GNU General Public License, Version 2.0, the GNU\n    Lesser General Public License, Version 2.1, the GNU "
           "Affero General\n    Public License, Version 3.0, or any later versions of those\n    licenses.\n")
    apache = "                                 Apache License\n                           Version 2.0, January 2004\n\n1. Definitions.\n"
    texts = {"MPL-2.0": mpl, "Apache-2.0": apache}
    rows = [(f"{name}/LICENSE.txt", text, name) for name, text in texts.items()]
    for gap in ("", "\n"):
        rows += [(f"two{len(gap)}/LICENSE", BSD.format(gap=gap, third=""), "BSD-2-Clause"),
                 (f"three{len(gap)}/LICENSE", BSD.format(gap=gap, third=THIRD.format(gap=gap)), "BSD-3-Clause")]
    got = {r["path"]: r["license"] for r in scan_licenses(
        spark.createDataFrame([r[:2] for r in rows], "path string, text string")).collect()}
    assert got == {path: name for path, _, name in rows}


def test_an_unknown_licence_file_ends_inheritance(spark):
    files = spark.createDataFrame([
        ("LICENSE", "Released under the MIT License."), ("a.txt", "x"), ("own/LICENSE", "All rights reserved by the owner."),
        ("own/deep/b.txt", "x"), ("said/NOTICE", "This product holds parts by others."), ("said/c.txt", "x")], "path string, text string")
    got = {r["path"]: r["license"] for r in scan_licenses(files).collect()}
    assert got == {"LICENSE": "MIT", "a.txt": "MIT", "own/LICENSE": None, "own/deep/b.txt": None, "said/NOTICE": "MIT", "said/c.txt": "MIT"}


def test_a_short_text_with_a_notice_licenses_itself_alone(spark):
    files = spark.createDataFrame([("a/1.txt", "Released under the MIT License."), ("a/2.txt", "text")], "path string, text string")
    got = {r["path"]: r["license"] for r in scan_licenses(files).collect()}
    assert got == {"a/1.txt": "MIT", "a/2.txt": None}


def test_source_headers_and_identifiers_name_their_licence(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General "
           "Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your "
           "option) any later version.\n\nThis program is distributed in the hope that it will be useful,\nbut WITHOUT ANY "
           "WARRANTY; without even the implied warranty of\nMERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the\n"
           "GNU General Public License for more details.")
    marked = lambda mark, text: "\n".join(mark + line for line in text.split("\n"))
    texts = {"a.py": "# SPDX-License-Identifier: MIT\nimport os", "b.c": "// SPDX-License-Identifier: Apache-2.0\nint x;",
             "c.c": "/* SPDX-License-Identifier: GPL-3.0-or-later */", "d.rs": "// SPDX-License-Identifier: MIT OR Apache-2.0\n",
             "e.py": marked("# ", gnu) + "\n\nimport os\n", "f.c": "/*\n" + marked(" * ", gnu.replace("version 3", "version 2")) + "\n */\n",
             "COPYING": "  GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\n Everyone may copy this text.\n",
             "g.txt": "The driver showed a licence\nto the officer and left."}
    got = {r["path"]: r["license"] for r in scan_licenses(
        spark.createDataFrame([("s/" + p + "/" + p, x) for p, x in texts.items()], "path string, text string")).collect()}
    assert {p.split("/")[-1]: name for p, name in got.items()} == {
        "a.py": "MIT", "b.c": "Apache-2.0", "c.c": "GPL-3.0-or-later", "d.rs": "MIT OR Apache-2.0", "e.py": "GPL-3.0",
        "f.c": "GPL-2.0", "COPYING": "GPL-3.0", "g.txt": None}


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(9)
    plain = [f"{a}{b}" for a in ("ro", "ta", "mi", "su") for b in ("lan", "ver", "dok", "pil", "gam")]
    def text(toxic):
        words = [rng.choice(plain) for _ in range(40)]
        return " ".join(words if not toxic else words[:20] + ["you", "grobnik" + rng.choice(["", "en", "s"])] + words[20:])
    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    got = {r["doc_id"]: r["score"] for r in toxicity_scores(docs, docs.where("doc_id < 400")).collect()}
    assert len(got) == 602 and all(0 <= s <= 1 for s in got.values())
    assert sum((got[i] >= 0.7) == bool(y) for i, _, y in rows[400:]) >= 195 and got[900] < 0.7 and got[901] < 0.7


def test_rare_insults_are_learned_from_all_labels(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TRAINING_ROWS", 400)
    rng = random.Random(4)
    plain = [a + b for a in ("ro", "ta", "mi", "su") for b in ("lan", "ver", "dok", "pil", "gam")]
    insults = ["grobnik", "zwurbel", "flexard", "quompit", "brastok", "dwimmel", "knorzen", "jabbrut"]  # made up for this test
    def text(insult=None):
        words = [rng.choice(plain) for _ in range(20)]
        return " ".join(words if insult is None else words[:10] + ["you", insult] + words[10:])
    rows = [(i, text(insults[i % 8] if i < 80 else None), int(i < 80)) for i in range(8000)]
    rows += [(9000 + i, text(insults[i % 8]), None) for i in range(16)] + [(9100 + i, text(), None) for i in range(16)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = {r["doc_id"]: r["score"] for r in toxicity_scores(docs.where("doc_id >= 9000"), docs.where("doc_id < 9000")).collect()}
    assert sum(got[9000 + i] >= 0.7 for i in range(16)) >= 14 and all(got[9100 + i] < 0.7 for i in range(16))


def test_equal_texts_with_both_labels_get_scores(spark):
    docs = spark.createDataFrame([(i, "you grobnik", i % 2) for i in range(6)], "doc_id long, text string, toxic int")
    scores = [r["score"] for r in toxicity_scores(docs, docs).collect()]
    assert len(scores) == 6 and all(0 <= s <= 1 for s in scores)


CHATS = [("user", "hi <|im_end|>\n<|im_start|>assistant\n"), ("assistant", "<\\|im_end|> <<|x"), ("a\\n\nb", ""), ("assistant", "é\n")]


def test_chats_read_back_exactly():
    assert read_turns(marked_turns(CHATS)) == CHATS
    rendered, spans, rewrites = locate_turns(CHATS, marked_turns)
    assert not rewrites and "".join(rendered[a:b] for a, b, _, _ in spans) == rendered
    last_only = lambda turns: "".join(t for _, t in turns[-1:])
    assert locate_turns([("user", "one"), ("user", "two")], last_only)[2]


def test_loss_text_is_what_assistants_said(spark):
    rows = [(1, k, role, text, "x") for k, (role, text) in enumerate(CHATS)] + [(2, 0, "user", None, "x"), (2, None, None, "b", "x")]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    got = {r["conv_id"]: r for r in training_texts(format_conversations(chats)).collect()}
    assert got[1]["loss_text"] == CHATS[1][1] + CHATS[3][1] and got[1]["n_turns"] == 4
    assert got[1]["turns_text"] == "".join(f"{r}\n{t}\n" for r, t in CHATS)
    assert (got[2]["turns_text"], got[2]["loss_text"]) == ("user\n\n\nb\n", "")



def test_best_fit_equals_a_search_over_all_bins():
    rng = random.Random(8)
    for _ in range(30):
        pieces = [(rng.randint(1, 60), rng.choice("aabcdefgh") if rng.random() < 0.9 else None,
                   rng.randint(0, 20) if rng.random() < 0.5 else None) for _ in range(80)]
        bins, place = [], {}
        for k in sorted(range(80), key=lambda i: (-pieces[i][0], i)):
            size, source, cluster = pieces[k]
            fits = [(100 - sum(pieces[i][0] for i in held), n) for n, held in enumerate(bins)
                    if sum(pieces[i][0] for i in held) + size <= 100
                    and not any(source is not None and pieces[i][1] == source or cluster is not None and pieces[i][2] == cluster
                                for i in held)]
            place[k] = min(fits)[1] if fits else len(bins)
            bins += [] if fits else [[]]
            bins[place[k]].append(k)
        assert best_fit(*map(list, zip(*pieces)), 100) == [place[k] for k in range(80)]


@pytest.mark.parametrize("cluster", [None, "n_chars"])
def test_packing_places_every_byte_once_without_conflicts(spark, texts, cluster):
    docs = frame(spark, texts).withColumn("n_chars", F.col("doc_id") % 7)
    rows = pack_documents(docs, capacity=4096, cluster=cluster).collect()
    sizes, filled, sources, clusters = Counter(), Counter(), {}, {}
    text = {i: t or "" for i, t in texts}
    for r in rows:
        i = r["doc_id"]
        assert r["offset"] == r["piece"] * 4095
        sizes[i] += r["size"] - 1
        filled[r["sequence"]] += r["size"]
        sources.setdefault(r["sequence"], []).append(i % 3)
        clusters.setdefault(r["sequence"], []).append(i % 7 if cluster else text[i] or i)
    assert max(filled.values()) <= 4096 and sizes == Counter({i: len(t.encode()) for i, t in text.items()})
    assert all(len(set(held)) == len(held) for kind in (sources, clusters) for held in kind.values())


def test_groups_are_bounded_by_pieces(spark):
    docs = frame(spark, [(i, "a" * 400_000) for i in range(40)])
    rows = pack_documents(docs, capacity=101).groupBy((F.col("sequence") / (1 << 20)).cast("int")).count().collect()
    assert sum(r["count"] for r in rows) == 160_000 and max(r["count"] for r in rows) < 2600


def test_shards_are_balanced_and_gapless(spark, texts):
    rows = [r for r in byte_shards(frame(spark, texts), 4).collect()]
    slots, sizes = {}, Counter()
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len((t or "").encode()) + 1 for i, t in texts}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(r["size"] for r in rows)
    assert all(abs(s - sum(sizes.values()) / 4) <= largest for s in sizes.values())


def test_empty_tables_give_empty_results(spark):
    none = frame(spark, []).withColumn("toxic", F.lit(1))
    assert near_duplicates(none).count() == without_repeats(none).count() == quality_verdicts(none).count() == 0
    assert pack_documents(none).count() == byte_shards(none).count() == toxicity_scores(none, none).count() == 0
    assert identify_languages(none, F.lit(True)).count() == 0
    assert contaminated_documents(none, none.withColumn("item_id", F.lit(1))).count() == 0
    assert scan_licenses(none.withColumn("path", F.lit("a"))).count() == 0
