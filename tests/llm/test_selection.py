"""Mixing, search, toxicity, benchmark leaks, licences, personal data and chat repair, on rows made up for the tests."""

import itertools
import random
import re
import time
from collections import Counter

import numpy as np
import pytest

from staffline.llm import chat, decontamination, licenses, mixture, personal_data, toxicity, vector_search


def test_targets_share_the_whole_and_stop_at_three_passes():
    assert mixture.word_targets([10, 100, 100], [5, 1, 1]) == [30.0, 90.0, 90.0]
    assert mixture.word_targets([0, 0], [1, 2]) == [0.0, 0.0] and mixture.word_targets([], []) == []


def test_shards_get_disjoint_blocks_that_add_up():
    quotas = list(mixture.shard_quotas([50, 7, 0, 300], 11, 4, 0, 11))
    assert [shard for shard, _, _ in quotas] == list(range(11))
    for source, blocks in enumerate([50, 7, 0, 300]):
        held = [b for _, first, n in quotas for b in range(first[source], first[source] + n[source])]
        assert sorted(held) == list(range(blocks))
    # A task that looks at some shards only draws the same.
    part = next(mixture.shard_quotas([50, 7, 0, 300], 11, 4, 6, 7))
    assert part[0] == 6 and (part[2] == quotas[6][2]).all()


def test_mix_takes_targets_to_the_word(spark, monkeypatch):
    monkeypatch.setattr(mixture, "BLOCK_WORDS", 16)
    monkeypatch.setattr(mixture, "SHARD_BLOCKS", 4)
    rng = random.Random(1)
    rows = [(i, " ".join(f"w{i}" for _ in range(rng.randint(0, 40))), "abc"[i % 7 % 3] if i % 11 else None, "x") for i in range(150)]
    rows += [rows[5], (None, "no id", "a", "x"), (200, None, "b", "x"), (201, "", "b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, shard string")
    mixed = mixture.mix_sources(docs).collect()
    sizes = Counter()
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = mixture.word_targets([sizes[n] for n in names], [1, 2, 3, 1])
    taken = Counter()
    for row in mixed:
        assert len(row.text.split()) == row.n_words
        taken[row.source] += row.n_words
    assert all(abs(taken[n] - t) < 1 for n, t in zip(names, targets, strict=True))
    assert len({row.shard for row in mixed}) > 5
    assert Counter(mixed) == Counter(mixture.mix_sources(docs.repartition(3)).collect())
    assert not mixture.mix_sources(docs.limit(0)).collect()


@pytest.mark.parametrize("spread", [3, 60])
def test_search_equals_a_full_comparison(spread):
    rng = np.random.default_rng(spread)
    vectors, ids = rng.integers(-spread, spread, (3_000, 6)), np.sort(rng.permutation(10_000)[:3_000])
    queries = np.arange(0, 3_000, 100)
    row, found, scores = vector_search.threshold_top_k(vectors[queries], ids[queries], vectors, ids, 20)
    for i, query in enumerate(queries):
        every = vectors @ vectors[query]
        best = [j for j in np.lexsort((ids, -every)) if j != query][:20]
        assert found[row == i].tolist() == ids[best].tolist() and scores[row == i].tolist() == every[best].tolist()


def test_search_in_whole_numbers_leaves_out_the_query_itself():
    vectors, ids = np.array([[2**27, 1], [2**27, 2], [3, 4], [5, 6]]), np.arange(4)
    row, found, _ = vector_search.threshold_top_k(vectors[:1], ids[:1], vectors, ids, 2)
    assert row.tolist() == [0, 0] and found.tolist() == [1, 3]


def test_search_with_few_and_odd_vectors(spark):
    rows = [(1, [1, 0]), (2, [2, 0]), (2, [2, 0]), (3, [2, 0]), (4, None), (5, []), (None, [9, 9]), (6, [5])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = vector_search.nearest(vectors, vectors.where("vec_id = 1"))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2, 2), (1, 2, 3, 2)]
    assert not vector_search.nearest(vectors.limit(0), vectors.limit(0)).collect()


def test_toxic_words_are_learnt_and_held_out_rows_are_not_needed(spark):
    rng = random.Random(2)
    plain, rude = [f"plain{i}" for i in range(200)], ["nasty", "vile", "foul"]
    rows, labels = [], []
    for i in range(1_200):
        toxic = i % 6 == 0
        text = rng.choices(plain, k=60) + (rng.choices(rude, k=4) if toxic else [])
        rng.shuffle(text)
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame([*rows, (None, "x"), (5_000, None), (5_001, "")], "doc_id long, text string")
    known = spark.createDataFrame([*labels, (None, 1), (3, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r for r in toxicity.toxicity_scores(docs, toxicity.fit(docs, known)).collect()}
    held = [i for i, _ in rows if scores[i].held_out]
    assert len(scores) == 1_203 and 200 < len(held) < 400
    assert sum(scores[i].predicted == int(i % 6 == 0) for i in held) > 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in scores.values()) and scores[5_000].score == scores[5_001].score
    nothing = toxicity.toxicity_scores(docs, toxicity.fit(docs, known.limit(0)))
    assert nothing.count() == 1_203


def test_a_rare_word_counts_if_only_toxic_texts_hold_it(spark):
    # Texts made up for the test: 1,000 words each, all alike but for one word in 20 of the 500 toxic ones.
    filler = [" ".join(f"w{(i * 7 + j * j) % 997}" for j in range(1000)) for i in range(500)]
    rows = [(text + (" grelbin" if toxic and i < 20 else ""), toxic) for toxic in (0, 1) for i, text in enumerate(filler)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    docs = spark.createDataFrame([(1, "w1 w2 w3"), (2, "w1 grelbin w3"), (3, None)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, model).collect()}
    assert scores[2] > scores[1] + 0.1
    assert toxicity.toxicity_scores(docs.limit(0), model).count() == 0


def test_leaks_are_found_with_other_numbers_and_names_if_consistent(spark):
    item = "Yesterday Tom bought 12 apples at the old market and then Tom gave 5 of them to his sister Ann before lunch"
    other = item.replace("Tom", "Bob").replace("12", "31").replace("Ann", "Eve")
    mixed = item.replace("Tom", "Bob", 1)
    filler = " ".join(f"word{i}" for i in range(50))
    docs = [(1, f"{filler} {item} {filler}"), (2, f"a {other}"), (3, f"a {mixed}"), (4, filler), (5, None), (6, ""), (None, item), (1, f"{item}")]
    found = decontamination.contaminated_documents(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(9, item), (8, "too short"), (7, None), (9, item)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.replaced) for r in found.collect()} == {(1, 9, 0), (2, 9, 4 - 1), (None, 9, 0)}


def test_leaks_are_found_in_part_and_with_words_put_in_or_left_out(spark):
    item = [f"{chr(97 + i % 26)}word{i}" for i in range(60)]
    item[40] = item[45] = "12"  # a chance match beside these must not count against a literal part
    short = [f"short{i}" for i in range(24)]
    rest = [f"other{i}" for i in range(60)]
    chance = [*item[:20], *rest[:20], "7", *rest[21:25], "8", *rest[:9]]
    docs = [(1, [*rest, *item[3:19], *rest]), (2, [*rest, *short[:12], "more", *short[12:], *rest]), (3, [*short[:11], *short[12:]]), (4, chance),
            (5, [*rest, *item[3:14], *rest]), (None, short[:12]), (None, [*rest, *short[12:]])]
    found = decontamination.contaminated_documents(
        spark.createDataFrame([(i, " ".join(t)) for i, t in docs], "doc_id long, text string"),
        spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short))], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, round(r.agreement * (60 if r.item_id == 1 else 24)), r.replaced) for r in found} == {
        (1, 1, 16, 0), (2, 2, 24, 0), (3, 2, 23, 0), (4, 1, 20, 0)}


def test_short_questions_are_found_wherever_they_stand(spark):
    items = {1: "which of these rivers flows past the old mill", 2: "name the longest river here", 3: "two words"}
    padding = "some other words stand here before what was copied".split()
    docs = [(10 * item + n, " ".join(padding[:n]) + f" {text} and then more follows") for item, text in items.items() for n in range(8)]
    docs += [(100, "name the longest road here"), (101, None), (102, "")]
    found = decontamination.contaminated_documents(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(10 * item + n, item) for item in (1, 2) for n in range(8)}


def test_rows_without_an_id_go_only_if_they_contain_a_question(spark):
    item = " ".join(f"word{i}" for i in range(20))
    docs = spark.createDataFrame([(None, item), (None, "clean"), (None, None), (1, f"a {item}"), (1, "same id"), (2, "clean")], "doc_id long, text string")
    kept = decontamination.drop_contaminated(docs, spark.createDataFrame([(9, item)], "item_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(None, "clean"), (None, None), (2, "clean")])


def test_long_runs_take_no_longer_than_their_length(spark):
    """With time growing by the square, each of these would take minutes."""
    start = time.monotonic()
    grant = licenses.SENTENCES["mit-grant"]
    docs = spark.createDataFrame([(1, "x" + " " * 200_000 + "y"), (2, "Copyright" + " " * 200_000 + grant)], "doc_id long, text string")
    licenses.licenses_found(docs).collect()
    letters = "x" * 200_000
    assert [(m.start(), len(m[0])) for m in personal_data._STRETCH.finditer(f"{letters} {letters}7 a@b {letters}")] == [(200_001, 200_005)]
    assert time.monotonic() - start < 60


def test_licences_are_found_where_a_text_only_names_them(spark):
    named = {
        "// SPDX-License-Identifier: MIT\n#include <stdio.h>": ["MIT"], "name: x\nLicense: Apache-2.0\nVersion: 3": ["Apache-2.0"],
        "This project is licensed under the MIT License.": ["MIT"], "Licensed under the MIT License - see LICENSE": ["MIT"],
        "The code is MIT licensed.": ["MIT"], "/* SPDX-License-Identifier: GPL-2.0+ */": ["GPL-2.0-or-later"],
        "SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0-only"], "Released under the\nGNU General Public License, version 3.": ["GPL-3.0-only"],
        "made available under the terms of the Eclipse Public License 2.0 which is at hand": ["EPL-2.0"], "License: CC0-1.0, data: CC-BY-4.0": ["CC0-1.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"], "License: 0BSD": ["0BSD"],
        "It is not licensed under the MIT License.": [], "License: MITRE": [], "He has a license: to fish": [], "A MIT graduate": [],
    }
    docs = spark.createDataFrame(list(enumerate(named)), "doc_id long, text string")
    found = {r.doc_id: r.licenses for r in licenses.licenses_found(docs).collect()}
    assert {text: found[i] for i, text in enumerate(named)} == named


def test_licences_need_their_sentences_in_order(spark):
    grant, condition = licenses.SENTENCES["mit-grant"], licenses.SENTENCES["mit-condition"]
    docs = [(1, f"Some code.\n\n{grant}\n\n{condition} More."), (2, f"{condition} {grant}"), (3, "released under the  MIT license.\nAll rights reserved. x"),
            (4, None), (5, ""), (6, " ".join(licenses.SENTENCES[f"bsd-{x}"] for x in ("grant", "source", "binary", "endorse")))]
    found = {r.doc_id: r.licenses for r in licenses.licenses_found(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found == {1: ["MIT"], 2: [], 3: ["MIT", "all-rights-reserved"], 4: [], 5: [], 6: ["BSD-3-Clause"]}


GNU = """    {0} is free software{1} you can redistribute it and/or modify
    it under the terms of the GNU {2} as published by
    the Free Software Foundation{3} either version {4} of the License, or
    (at your option) any later version.

    {0} is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU {2} for more details.
"""
APACHE = """Copyright 2020 A. Person

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License.
"""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES
"""
KERNEL = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License version 2 as
published by the Free Software Foundation.
"""


def test_standard_headers_are_found_plain_in_comments_and_on_one_line(spark):
    headers = [
        (GNU.format("This program", ":", "General Public License", ",", "3"), "GPL-3.0-or-later"),
        (GNU.format("This program", ";", "General Public License", ";", "2"), "GPL-2.0-or-later"),
        (GNU.format("This library", ";", "Lesser General Public License", ";", "2.1"), "LGPL-2.1-or-later"),
        (GNU.format("Some Tool", ":", "Lesser General Public License", ",", "3"), "LGPL-3.0-or-later"),
        (GNU.format("This program", ":", "Affero General Public License", ",", "3"), "AGPL-3.0-or-later"),
        (KERNEL, "GPL-2.0-only"), (APACHE, "Apache-2.0"), (MPL, "MPL-2.0"), (ISC, "ISC"),
    ]
    forms = [lambda t: t, lambda t: "".join(f"# {line}\n" for line in t.split("\n")), lambda t: " ".join(t.split())]
    docs = [(3 * i + j, form(text)) for i, (text, _) in enumerate(headers) for j, form in enumerate(forms)]
    found = {r.doc_id: r.licenses for r in licenses.licenses_found(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found == {3 * i + j: [name] for i, (_, name) in enumerate(headers) for j in range(3)}


# Invented addresses and numbers.
PERSONAL = ["mail a.b@c.d_e@f.gh now", "x@y @z.com a@b..c", "1.2.3.4.5.6.7.8 and 999.1.1.1", "card 4111 1111-1111 1111 or 4111111111111112", "call +1 (988) 555-2485 or +12",
            "é +44 20 7946 0958.", "no data", "@" * 50]


@pytest.mark.parametrize("text", [*PERSONAL, " ".join(PERSONAL)])
def test_patterns_equal_plain_expressions(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) < 256 for x in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and personal_data.passes_luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    assert personal_data.pattern_spans(text) == [(k, *m.span()) for k, (p, ok) in plain.items() for m in re.finditer(p, text) if ok(m[0])]


def test_model_adds_secrets_and_keeps_patterns(spark):
    rng = random.Random(4)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=24))
    docs = [(i, f"the password={key()} and 10.0.0.{i % 200} or {i} of them") for i in range(150)] + [(900, f"it was {key()} there"), (901, None), (902, "")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.personal_data(table, personal_data.train(table)).collect()}
    assert [s.kind for s in found[900].spans] == ["secret"] and found[900].base == [] and found[901].spans == found[902].spans == []
    assert [s.kind for s in found[7].spans] == ["ip", "secret"]


def test_chat_repair_is_the_cheapest():
    def every(roles):
        """The least cost over all ways to rename turns."""
        moves = {(b, a): c for b, a, c, _ in chat._moves(None)}
        for new in itertools.product(range(3), repeat=len(roles)):
            state, cost = chat.START, 0.0
            for role, after in zip(roles, new, strict=True):
                own = 0 if role is not None and chat.ROLES[after] == role else chat.NAME_UNKNOWN if role is None else chat.RELABEL
                cost += moves.get((state, after), float("inf")) - chat.NAME_UNKNOWN + own
                state = after
            yield cost
    for roles in itertools.product(["system", "user", "assistant", None], repeat=4):
        assert chat.repair(list(roles))[0] == min(every(roles))


def test_chat_chunks_join_to_the_same_repair(spark, monkeypatch):
    rng = random.Random(8)
    rows = [(c, t, rng.choice(["system", "user", "assistant", " User", "bot", None]), f"t{t}") for c in (1, None) for t in range(40)]
    rows += [(2, None, "assistant", None), (2, 1, "user", "hi"), (2, 1, "user", "hi")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole = chat.repaired_turns(turns).collect()
    monkeypatch.setattr(chat, "CHUNK_TURNS", 7)
    parts = chat.repaired_turns(turns).collect()
    cost = lambda found: sum((r.action == "merge") + 2 * (r.inserted is not None) + 3 * (r.new_role != (r.role or "").strip().lower()) for r in found)
    assert len(whole) == len(parts) == len(rows) and cost(whole) == cost(parts)
    assert [r.rendered for r in whole if r.conv_id == 2] == ["<|user|>\nhi\n", "hi\n", "<|assistant|>\n\n"]
    assert not chat.repaired_turns(turns.limit(0)).collect()
