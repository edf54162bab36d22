"""Token ids against the tokenizer library, and the filter audit against a loop over all orders.

The texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import weakref
from itertools import permutations

import numpy as np
import pytest
import tiktoken

from quarry.llm import filters, tokens


@pytest.fixture(scope="module")
def ranks():
    return tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=tokens.WORDS.pattern, mergeable_ranks=ranks, special_tokens={})


def odd_texts(ranks):
    rng = random.Random(5)
    known = list(ranks)
    signs = lambda: chr(rng.choice([rng.randint(0, 0x250), rng.randint(0, 0xD7FF), rng.randint(0x1F300, 0x1F6FF), 32, 10, 0x1C, 0x85, 0xA0]))
    found = ["", " ", "it's 5 o'clock\r\n\n  now  ", "<|endoftext|>", "ab " * 500, "x" * 9000, "the" * 5000, "é" * 4097]
    for _ in range(3000):
        found.append("".join(rng.choices("aeinrst hé", k=rng.randint(1, 30))))
        found.append(b"".join(rng.choices(known, k=rng.randint(1, 6))).decode("utf-8", "replace"))
        found.append("".join(signs() for _ in range(rng.randint(1, 20))))
    return found


def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks, library):
    texts = [None, *odd_texts(ranks)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as ids")
    rows = tokens.decode(tokens.encode(frame, ranks), ranks).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text), text
        assert row.text == text
    got = tokens.digests(frame.where("doc_id in (0, 3)"), ranks).collect()
    for row in got:
        text = texts[row.doc_id] or ""
        ids = np.array(library.encode_ordinary(text), dtype="<u4")
        assert tuple(row)[1:] == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
    assert tokens.digests(frame.limit(0), ranks).collect() == []


def test_long_texts_are_cut_between_words_and_tables_start_anew(ranks, library, monkeypatch):
    monkeypatch.setattr(tokens, "PIECE", 50)
    monkeypatch.setattr(tokens, "MOST_STATES", 300)
    monkeypatch.setattr(tokens, "MOST_WORDS", 20)
    monkeypatch.setattr(tokens, "LONGEST_WAIT", 7)
    encoder, texts = tokens.Transducer(ranks), odd_texts(ranks)
    for i in range(0, len(texts), 40):
        text = "  ".join(texts[i : i + 40])
        assert np.frombuffer(encoder.encode_text(text), "<u4").tolist() == library.encode_ordinary(text)


def test_frequent_words_are_encoded_once_however_many_others_come(ranks, monkeypatch):
    monkeypatch.setattr(tokens, "MOST_WORDS", 20)
    encoder, encoded = tokens.Transducer(ranks), []
    encode = encoder.encode
    monkeypatch.setattr(encoder, "encode", lambda word: encoded.append(word) or encode(word))
    for i in range(200):
        encoder.encode_text(f"frequent {chr(0x4E00 + i)}")
    assert encoded.count(b"frequent") == 1
    assert len(encoded) == 201
    assert len(encoder) + len(encoder.older) <= 40


def test_words_are_the_same_with_every_character():
    for sign in map(chr, [*range(0xD800), *range(0xE000, 0x10000), *range(0x10000, 0x110000, 97)]):
        text = f"a{sign}{sign} {sign}1 {sign}. {sign}"
        assert tokens.words_of(text) == tokens.WORDS.findall(text), hex(ord(sign))
    text = "it's we're I'll 'Tis  \n x\r\n\t'd 've'm't ''s 7's "
    assert tokens.words_of(text) == tokens.WORDS.findall(text)


def test_one_encoder_is_kept_for_all_queries_with_a_vocabulary(ranks):
    first = tokens.transducer(dict(ranks))
    assert tokens.transducer(dict(ranks)) is first
    gone = weakref.ref(first)
    del first
    assert tokens.transducer({bytes([b]): b for b in range(256)}).encode(b"ab") == [97, 98]
    assert gone() is None


def test_decoding_joins_characters_cut_between_runs(ranks):
    vocabulary = [token for token, _ in sorted(ranks.items(), key=lambda x: x[1])]
    ids = [ranks[bytes([b])] for b in "añ😀".encode()]
    assert list(tokens.decode_runs(vocabulary, (np.array([i]) for i in ids))) == ["a", "", "ñ", "", "", "", "😀", ""]
    assert "".join(tokens.decode_runs(vocabulary, [np.array(ids[:-1])])) == "añ�"


def audit_by_hand(documents, labels):
    """Apply the filters one after the other in every order."""
    fails = []
    for doc_id, text, source in documents:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails.append({
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": any(other < doc_id and (copy or "") == text for other, copy, _ in documents),
        })
    found, totals = {}, {}
    for part in {source or "" for _, _, source in documents}:
        mine = [i for i, d in enumerate(documents) if (d[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, name in enumerate(order, 1):
                removed = [i for i in left if fails[i][name]]
                gone = [i for i in mine if i not in left]
                left = [i for i in left if not fails[i][name]]
                marks = [labels.get(documents[i][0], (None, None)) for i in removed]
                found[part, order, step] = [
                    len(left), len(removed), sum(fails[i][name] for i in gone),
                    sum(fails[i][name] and sum(fails[i].values()) == 1 for i in mine),
                    sum(m[0] == 1 for m in marks), sum(m[1] == 1 for m in marks),
                ]
                totals[part, name] = totals.get((part, name), 0) + len(removed)
    return {key: tuple([*row, totals[key[0], key[1][key[2] - 1]]]) for key, row in found.items()}


def test_filter_audit_equals_all_orders_by_hand(spark):
    rng = random.Random(2)
    texts = [None, "", "a b", "A#", "word " * 60, " ".join(f"w{i}" for i in range(60)), " ".join(f"W{i}" for i in range(60)), "|".join(f"q{i} " for i in range(70)), "É é\v\f" * 40]
    documents = [(i, rng.choice(texts), rng.choice(["web", "books", None, ""])) for i in range(60)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 60, 2)}
    frame = spark.createDataFrame([(*d, 0) for d in documents], "doc_id long, text string, source string, part int")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filters.filter_interactions(frame, marks).collect()}
    assert got == audit_by_hand(documents, labels)
    assert filters.filter_interactions(frame.limit(0), marks).collect() == []
