"""Corpus operators against brute force on small tables made for the tests.

The texts below are invented; identifiers, notices and damaged texts in them
are made up for the tests.
"""

from __future__ import annotations

import collections
import itertools
import os
import random
import re
import string
from importlib import resources

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from quarry.llm import archives, decontamination, languages, licences, near_duplicates, packing, pii, repeats, search, sharding, tokens
from quarry.session import BATCH_CONF

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    """Random texts with copies, near copies, shared passages and odd rows."""
    rng = random.Random(1)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(400)]
    passage = rng.choices(vocabulary, k=45)
    found = []
    for i in range(120):
        words = rng.choices(vocabulary, k=rng.choice([3, 8, 40, 90, 200]))
        if i % 6 == 0:
            words[2:2] = passage
        found.append(" ".join(words))
        if i % 5 == 0:
            for _ in range(6):
                copy = list(words)
                copy[rng.randrange(len(copy))] = "Changed,"
                found.append("\n".join(copy))
            found.append(found[-7].upper())
    return [*found, found[0], found[0], None, "", "  \n", "one", "\x00 \x0b nul", "¡¿?! 12", "x" * 5000, "a b " * 300]


@pytest.fixture(scope="module")
def documents(spark, texts):
    # Extra columns share names with what the operators return.
    rows = [(i, t, "en", "score", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string, shard long").repartition(5)


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.limit(0)


def test_packing_is_tight_and_whole(documents, nothing, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack_documents(documents, path, limit=512).collect()
    tokenizer = Tokenizer.from_file(path)
    want = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}
    size = collections.Counter()
    for row in rows:
        size[row["doc_id"]] += row["length"]
    assert size == want
    by = collections.defaultdict(list)
    for row in rows:
        by[row["sequence_id"]].append((row["offset"], row["length"]))
    for places in by.values():
        ends = list(itertools.accumulate(n for _, n in sorted(places)))
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 512
    free: list[int] = []
    for n in sorted((r["length"] for r in rows), reverse=True):  # first fit, longest first
        at = next((k for k, room in enumerate(free) if room >= n), len(free))
        free[at : at + 1] = [(free[at] if at < len(free) else 512) - n]
    assert len(by) <= len(free) + 1
    assert packing.pack_documents(nothing, path).count() == 0


def test_word_tokenizer_equals_whole_text():
    import pyarrow as pa

    tokenize = packing.word_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    odd = ["<|endoftext|> a, B.", "H̱ it's a''s...x,y 3.5 \"Q\" don't", "Ça—va,mal (so)", "\x01 mark \x01", None, "é" * 50 + "!?", "İstanbul ẞ"]
    for text, ids in zip(odd, tokenize(pa.array(odd)), strict=True):
        assert ids.tolist() == tokenize.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_shards_are_even_and_keep_equal_texts(documents, nothing, texts):
    rows = sharding.shard_documents(documents, 7).collect()
    assert len(rows) == len(texts)
    size, of = collections.Counter(), {}
    for row in rows:
        size[row["shard"]] += row["size"]
        assert of.setdefault(texts[row["doc_id"]] or "", row["shard"]) == row["shard"]
    largest = max(collections.Counter({t: 0 for t in of}).keys(), key=lambda t: len(t.encode()))
    assert max(size.values()) - min(size.values()) <= len(largest.encode())
    for shard in size:
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
    assert sharding.shard_documents(nothing, 7).count() == 0


def test_personal_data_plain_and_disguised():
    cases = {
        "mail jo.d (at) example (dot) com now": [("email", "jo.d (at) example (dot) com")],
        "mail jo at example dot com": [("email", "jo at example dot com")],
        "jоhn@exаmple.com": [("email", "jоhn@exаmple.com")],
        "host 192[.]168[.]1[.]10, not 300.1.1.1": [("ip", "192[.]168[.]1[.]10")],
        "plus one five five five one two three four five six seven": [("phone", "plus one five five five one two three four five six seven")],
        "plus 49 171 2345678": [("phone", "plus 49 171 2345678")],
        "+1 269 five five 5 3296": [("phone", "+1 269 five five 5 3296")],
        "jo at example\ndot\ncom": [("email", "jo at example\ndot\ncom")],
        "4111 1111 1111 1111 but not 4111 1111 1111 1112": [("card", "4111 1111 1111 1111")],
        "+1 (269) 555-3296 4111111111111111": [("card", "4111111111111111"), ("phone", "+1 (269) 555-3296")],
        "I was at example.com at noon, one or two of us": [],
        "": [],
    }
    for text, want in cases.items():
        assert [(kind, text[a:b]) for kind, spans in pii.find_spans(text)[1].items() for a, b in spans] == want
    assert pii.redacted("to a@b.co, +1 234 567 8901.") == "to [EMAIL], [PHONE]."


def test_personal_data_table(documents, nothing, texts):
    assert pii.find_personal_data(documents).count() == len(texts)
    assert pii.find_personal_data(nothing).count() == 0
    assert documents.select(pii.redact(documents["text"]).alias("t")).where("t is null").count() == 1


def test_language_of_held_out_texts(spark):
    say = {"en": "the quick brown fox jumps over the lazy dog while it rains".split(), "de": "der schnelle braune Fuchs springt über den faulen Hund im Regen".split()}
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(say[lang], k=12)), lang) for i in range(200) for lang in say]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.train(table.where("doc_id < 100"))
    found = languages.identify(table.where("doc_id >= 100"), model).collect()
    assert all(r["lang"] == r["lang_pred"] and 0 <= r["score"] <= 1 for r in found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert {(r["lang_pred"], r["score"]) for r in languages.identify(odd, model).collect()} == {("und", 0.0)}
    mixed = spark.createDataFrame([(1, None), (2, "the fox"), (3, ""), (4, "der Fuchs"), (5, "12 !?"), (6, "the fox")], "doc_id long, text string").coalesce(1)
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in languages.identify(mixed, model).collect()}
    assert found[1] == found[3] == found[5] == ("und", 0.0)
    assert [found[i][0] for i in (2, 4, 6)] == ["en", "de", "en"] and found[2][1] == pytest.approx(found[6][1])
    assert languages.train(table.limit(0)).predict(["text"])[0] == ["und"]


def test_licence_notices(spark, nothing):
    rows = [
        (1, "Some words. Licensed under the Apache License, Version 2.0. More words\nReleased under the MIT license"),
        (2, "Licensed under CC BY-NC 4.0."),
        (3, "A licence to kill the version of the work under the sun"),
        (4, None),
        (5, licences.TEMPLATES[2][1].replace("free of charge", "for free").upper()),
    ]
    found = {r["doc_id"]: r for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [p["licence"] for p in found[1]["passages"]] == ["Apache-2.0", "MIT"]
    assert (found[2]["licence"], found[2]["score"]) == ("CC-BY-NC-4.0", 1.0)
    assert found[3]["licence"] is None and found[4]["n_licences"] == 0
    assert found[5]["licence"] == "MIT" and 0.8 < found[5]["score"] < 1
    assert licences.scan_licences(nothing).count() == 0


def test_licence_scores_are_dice_coefficients(spark):
    # Made-up damage to notices: words dropped, repeated and put in between.
    rng = random.Random(4)
    pairs_of = lambda text: collections.Counter(itertools.pairwise(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(LOWER))))
    rows = [(0, "of the work " * 1200, "")]
    for i, (_, notice) in enumerate(licences.TEMPLATES * 3, 1):
        parts = notice.split()
        for _ in range(len(parts) // 25):
            at = rng.randrange(1, len(parts) - 1)
            parts[at:at + 1] = rng.choice([[], [parts[at]] * 3, ["zebra", parts[at]]])
        rows.append((i, "Zebra zebra. " + " ".join(parts) + " zebra", notice))
    found = {r["doc_id"]: r for r in licences.scan_licences(spark.createDataFrame([x[:2] for x in rows], "doc_id long, text string")).collect()}
    assert found[0]["n_licences"] == 0
    checked = 0
    for i, text, _ in rows[1:]:
        cut = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(LOWER))
        for passage in found[i]["passages"]:
            own = pairs_of(" ".join(cut[passage["start"] : passage["start"] + passage["size"]]))
            known = [pairs_of(notice) for name, notice in licences.TEMPLATES if name == passage["licence"]]
            dice = [2 * sum((own & x).values()) / (sum(own.values()) + sum(x.values())) for x in known]
            assert any(abs(d - passage["score"]) < 1e-9 for d in dice), (i, passage, dice)
            checked += 1
    assert checked > len(licences.TEMPLATES)


def test_close_licences_are_told_apart(spark):
    gnu = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    gpl = (resources.files("quarry.llm") / "licence_texts" / "GPL-3.0.txt").read_text()
    bsd = licences.BSD_OPENING + licences.BSD_CLAUSES
    cases = [
        ("GPL-2.0", gnu.format("program", "", "2")),
        ("GPL-3.0", gnu.format("program", "", "3")),
        ("LGPL-2.1", gnu.format("library", "Lesser ", "2.1")),
        ("AGPL-3.0", gnu.format("program", "Affero ", "3")),
        ("GPL-3.0", gpl),
        ("AGPL-3.0", gpl.replace("13. Use with the GNU Affero General Public License", "13. Remote Network Interaction")),
        ("BSD-2-Clause", bsd + licences.BSD_WARRANTY),
        ("BSD-3-Clause", bsd + "3. " + licences.BSD_NAMES + licences.BSD_WARRANTY),
        ("LicenseRef-BSD", licences.BSD_OPENING),
        ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
        ("ISC", licences.ISC_GRANT + ", provided that the above copyright notice and this permission notice appear in all copies" + licences.ISC_WARRANTY),
        (None, "Licensed under the Apache License, Version 1.1."),
    ]
    table = spark.createDataFrame([(i, f"Some words. {text} More words.") for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in licences.scan_licences(table).collect()}
    assert [(found[i]["licence"], found[i]["n_licences"]) for i in range(len(cases))] == [(name, int(name is not None)) for name, _ in cases]


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(500, 8)).round(1)
    vectors[100:300] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8)]
    table = search.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4))
    got = [tuple(r) for r in search.top_k(table, table.where("vec_id % 50 = 0"), 10, queries_at_once=4).orderBy("query_id", "rank").collect()]
    whole = np.floor(vectors.astype(np.float32).astype(float) * 1024)
    want = []
    for q in range(0, 500, 50):
        scores = whole @ whole[q]
        near = [i for i in np.lexsort((np.arange(500), -scores)).tolist() if i != q][:10]
        want += [(q, k + 1, i, int(scores[i])) for k, i in enumerate(near)]
    assert got == want
    assert search.top_k(table.limit(0), table.limit(0)).count() == 0


def test_benchmark_overlap_equals_brute_force(spark, documents, nothing, texts):
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    rows = [(1, " ".join(texts[0].split()[:30]).upper()), (2, "one"), (3, None), (4, "..."), (5, " ".join(texts[8].split()[-14:]) + "!")]
    items = spark.createDataFrame(rows, "item_id long, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in decontamination.contamination(documents, items).collect()}
    for i, text in enumerate(texts):
        words, hit, found = cut(text), set(), set()
        for item, phrase in rows:
            phrase = cut(phrase)
            size = min(13, len(phrase))
            for a in range(len(phrase) - size + 1 if size else 0):
                for b in range(len(words) - size + 1):
                    if words[b : b + size] == phrase[a : a + size]:
                        hit.update(range(b, b + size))
                        found.add(str(item))
        assert got[i] == (len(words), len(hit), sorted(found))
    assert decontamination.contamination(nothing, items).count() == 0
    assert decontamination.contamination(documents, items.limit(0)).where("contaminated").count() == 0


@pytest.mark.parametrize("step", [
    decontamination.build_index,
    lambda docs: corpus_pipeline.without_personal_data(docs.sparkSession, docs, ""),
    lambda docs: tokens.encode(docs, {b"a": 0}),
    lambda docs: tokens.decode(docs, {b"a": 0}),
])
def test_long_texts_reach_workers_a_few_at_a_time(spark, step):
    session = spark.newSession()
    docs = session.range(3000).selectExpr("id as doc_id", "repeat('word ', 1000) as text", "5000L as n_chars").coalesce(1)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    step(docs)
    found = [row["size"] for row in docs.mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 15_000_000
    assert max(found) <= decontamination.SEGMENT_BYTES
    session.conf.set(BATCH_CONF, "1m")
    step(docs)
    assert session.conf.get(BATCH_CONF) == "1m"


def test_words_near_each_other(spark, documents, nothing, texts):
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    rows = [(1, " ".join(texts[0].split()[:6:2])), (2, "b a a"), (3, None), (4, "absentword a")]
    items = spark.createDataFrame(rows, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["starts"] for r in decontamination.find_near(decontamination.build_index(documents), items, 8, words_at_once=3).collect()}
    want = {}
    for i, text in enumerate(texts):
        found = cut(text)
        for item, sought in rows:
            sought = set(cut(sought))
            starts = [k for k, w in enumerate(found) if w in sought and sought <= set(found[k : k + 8])]
            if starts:
                want[i, str(item)] = starts
    assert got == want and len(want) > 2
    assert decontamination.find_near(decontamination.build_index(nothing), items, 8).count() == 0


def test_few_lengths_are_packed_as_tightly_as_many():
    for lengths, most in [({1800: 1000, 1100: 1000, 900: 1000}, 1000), ({2066: 6, 1078: 6, 1048: 6, 958: 12}, 9), ({1400: 10}, 5), ({4096: 3, 1: 5}, 4), ({}, 0)]:
        counts = np.bincount(list(lengths) or [0], list(lengths.values()) or [0], minlength=4097).astype(np.int64)
        plan = packing.plan_sequences(counts, 4096)
        held = collections.Counter()
        for config, times in plan.items():
            assert sum(config) <= 4096
            for length in config:
                held[length] += times
        assert held == lengths and plan.total() <= most


def test_repeated_ids(spark):
    rows = [(0, [2.0, 1.0]), (0, [2.0, 1.0]), (1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0]), (None, [9.0, 9.0]), (3, [-1.0, 0.0]), (3, [5.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    vectors = table.selectExpr("vec_id", "transform(vector, x -> cast(x as bigint)) as vector")
    assert [tuple(r) for r in search.top_k(vectors, vectors.where("vec_id = 0"), 3).orderBy("rank").collect()] == [(0, 1, 1, 2), (0, 2, 2, 1), (0, 3, 3, -2)]
    pages = [(1, "u", "a" * 1000), (1, "u", "b" * 1000), (2, "v", "b" * 1000), (2, "v", "b" * 1000)]
    got = archives.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert sorted((r["page_id"], r["record_type"], r["refers_to"] or 0) for r in got.collect()) == [(1, "response", 0), (1, "revisit", 2), (2, "response", 0), (2, "response", 0)]


@pytest.mark.parametrize("window", [5, 35])
def test_repeats_equal_brute_force(documents, nothing, texts, window):
    cut = [plain_words(t) for t in texts]
    times = collections.Counter(tuple(w[k : k + window]) for w in cut for k in range(len(w) - window + 1))
    got = {r["doc_id"]: r for r in repeats.remove_repeats(documents, window).collect()}
    for i, words in enumerate(cut):
        gone = set()
        for k in range(len(words) - window + 1):
            if times[tuple(words[k : k + window])] > 1:
                gone.update(range(k, k + window))
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(words), len(gone))
        assert got[i]["kept"] == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert gone == {x for p in got[i]["passages"] for x in range(p["start"], p["start"] + p["size"])}
    assert repeats.remove_repeats(nothing).count() == 0


def test_near_duplicates_equal_brute_force(documents, nothing, texts):
    cut = [plain_words((t or "").translate(LOWER)) for t in texts]
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for w in cut]
    smallest = list(range(len(sets)))
    changed = True
    links = [(a, b) for a, b in itertools.combinations(range(len(sets)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            if smallest[a] != smallest[b]:
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
                changed = True
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.similar_documents(documents).collect()}
    assert got == {i: (len(sets[i]), smallest[i]) for i in range(len(sets))}
    assert near_duplicates.similar_documents(nothing).count() == 0


def test_documents_with_equal_ids_are_kept_apart(spark, tmp_path):
    rng = random.Random(4)
    one, two, three, four, item = (" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(40)) for _ in range(5))
    rows = [(1, one), (1, two), (1, one), (2, two), (None, three), (None, four), (3, four), (3, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = corpus_pipeline.one_of_each(spark, docs, str(tmp_path))
    assert {tuple(r) for r in kept.collect()} == {(1, one), (1, two), (None, three), (3, four), (3, item)} and kept.count() == 5
    clean = corpus_pipeline.clean_of_benchmarks(spark, kept, str(tmp_path))
    assert {tuple(r) for r in clean.collect()} == {(1, one), (1, two), (None, three), (3, four)}


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é</p>" * 400
    rows = [(1, "http://www.Example.org/a?b=1", long), (2, "https://example.org:8080/", long), (3, None, None), (4, "bad url \r\n[", "x"), (5, "http://example.org/a", "x"), (6, "http://www.example.org/a?b=1", long + "!")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: (r["payload_bytes"], r["record_type"], r["refers_to"]) for r in archives.archive_pages(pages).collect()}
    size = len(long.encode())
    assert got == {1: (size, "revisit", 2), 2: (size, "response", None), 3: (0, "response", None), 4: (1, "response", None), 5: (1, "response", None), 6: (size + 1, "response", None)}
    folder = str(tmp_path)
    directory = archives.write_index(archives.write_archives(pages, folder), folder)
    assert sorted(archives.look_up(directory, folder, "http://www.example.org/a?b=1")) == [b"", (long + "!").encode()]
    assert archives.look_up(directory, folder, "http://nowhere.org/") == []
    assert archives.url_key("http://www.Example.org/a?b=1") == "org,example,www)/a?b=1"
    assert archives.archive_pages(pages.limit(0)).count() == 0
