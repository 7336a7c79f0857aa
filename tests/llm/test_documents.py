"""Operators on single documents, with texts made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from graphloom.llm import bpe, credentials, fingerprints, language, packing

ENGLISH = "the quick brown fox jumps over the lazy dog while the rain keeps falling on the old house "
GERMAN = "der schnelle braune fuchs springt ueber den faulen hund und es regnet noch immer auf das haus "


def definition(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, name), encoding="utf-8") as f:
        return f.read()


# -- languages -----------------------------------------------------------------

def test_languages_are_told_apart(spark):
    rows = [(i, (ENGLISH if i % 2 else GERMAN)[i:] * 3, "en" if i % 2 else "de", "x") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string")
    profiles = language.learn_profiles(docs.where("doc_id < 20"))
    found = language.identify_languages(docs.where("doc_id >= 20"), profiles).collect()
    assert all(r.lang_pred == ("en" if r.doc_id % 2 else "de") and 0 < r.score <= 1 for r in found)


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (None, "a")], "doc_id long, text string")
    profiles = language.learn_profiles(docs.withColumn("lang", F.lit("en")))
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(docs, profiles).collect()}
    assert found[1] == found[2] == found[3] == ("und", 0.0)
    assert found[None][0] == "en"


def test_nothing_learned(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    profiles = language.learn_profiles(docs.withColumn("lang", F.lit(None).cast("string")))
    assert language.identify_languages(docs, profiles).first().lang_pred == "und"


# -- fingerprints ----------------------------------------------------------------

def test_fingerprints_ignore_order_and_add_up():
    of = lambda t: fingerprints.to_string(fingerprints.text_vector(t))
    assert of("a\nb\nb") == of("b\na\nb") != of("a\nb")
    assert fingerprints.insert_text(of("a\nb"), "c") == of("c\na\nb")
    assert fingerprints.delete_text(of("a\nb\nc"), "b") == of("a\nc")


def test_likeness_follows_shared_clauses(spark):
    clause = [f"clause number {i}" for i in range(60)]
    rows = [(", ".join(clause), ", ".join(clause[:30] + [c + "x" for c in clause[30:]])), (None, ""), ("a", None)]
    df = spark.createDataFrame(rows, "a string, b string")
    found = [r[0] for r in df.select(fingerprints.likeness(fingerprints.fingerprint("a"), fingerprints.fingerprint("b"))).collect()]
    assert 0.2 < found[0] < 0.8 and found[1] == 1.0 and found[2] == 0.0


def test_likeness_of_very_repetitive_texts():
    clause = "the same clause, " * 20_000
    a, b = (fingerprints.to_string(fingerprints.text_vector(t)) for t in (
        clause * 2, clause + ", ".join(f"clause {i}" for i in range(20_000))))
    assert fingerprints.likeness_of(a, b) > 0.4


# -- secrets -----------------------------------------------------------------------

def test_secret_spans_and_mask(spark):
    # made-up credentials
    key, code = "AKIA" + "Q7" * 8, "0123456789abcdef"
    text = f"é {key} and Password: 'hunter2hunter2' or token=short, {code}."
    docs = spark.createDataFrame([(1, text, "x"), (2, None, "x"), (3, "nothing here", None)], "doc_id long, text string, spans string")
    ratios = credentials.learn_ratios(credentials.label_strings(docs))
    rows = {r.document.doc_id: r for r in credentials.find_secrets(docs, ratios).withColumn(
        "masked", credentials.mask_secrets(F.col("document.text"), F.col("spans"))).collect()}
    found = [(s.kind, text[s.start : s.end]) for s in rows[1].spans]
    assert found == [("access", key), ("assign", "Password: 'hunter2hunter2"), ("hex", code)]
    assert rows[1].masked == "é <secret> and <secret>' or token=short, <secret>."
    assert rows[2].spans == [] and rows[2].masked is None and rows[3].masked == "nothing here"


def test_models_find_random_strings(spark):
    rng = random.Random(3)
    random_string = lambda: "".join(rng.choice("ABCDEFGHJKMNPQRSTVWXYZabcdefghjkmnpqrstvwxyz0123456789") for _ in range(24))
    samples = [(random_string(), True) for _ in range(50)] + [(w, False) for w in (ENGLISH * 40).split()]
    ratios = credentials.learn_ratios(spark.createDataFrame(samples, "string string, random boolean"))
    secret, name = random_string(), "thequickbrownfoxjumpsover"
    docs = spark.createDataFrame([(f"{name} {secret}",)], "text string")
    spans = credentials.find_secrets(docs, ratios).first().spans
    assert [(s.kind, s.match) for s in spans] == [("random", secret)]


def test_base64_keys_are_masked_whole(spark):
    # made-up keys
    rng = random.Random(5)
    base64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    keys = ["wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY"] + ["".join(rng.choice(base64) for _ in range(40)) for _ in range(50)]
    keys += [k + "==" for k in keys[1:10]]
    part = "".join(rng.choice(base64[:62]) for _ in range(24))
    path = "/the/quick/brown/fox/jumps/over/the/lazy/dog/while/the/rain/keeps/falling/on/the/old/house"
    samples = [(k, True) for k in keys[1:]] + [(w, False) for w in (ENGLISH * 40).split()]
    ratios = credentials.learn_ratios(spark.createDataFrame(samples, "string string, random boolean"))
    docs = spark.createDataFrame([(f"aws_secret_access_key = {k}\n",) for k in keys] + [(f"{path}/{part}",), ("/" * 60,)], "text string")
    masked = [r[0] for r in credentials.find_secrets(docs, ratios).select(
        credentials.mask_secrets(F.col("document.text"), F.col("spans"))).collect()]
    assert masked == ["aws_secret_access_key = <secret>\n"] * len(keys) + [f"{path}/<secret>", "/" * 60]


# -- tokens ------------------------------------------------------------------------

ODD_TEXT = st.text(alphabet="aB1 \t\n\x1c\x85'sΣİßé½_-中😀́.,²", max_size=40)


@pytest.mark.parametrize("name, make", [("byte_bpe_50k.json", bpe.BytePairs), ("word_bpe_49k.json", packing.WordIds)])
def test_ids_equal_the_tokenizers_library(name, make):
    from tokenizers import Tokenizer

    text = definition(name)
    reference, ours = Tokenizer.from_str(text), make(text)

    @settings(max_examples=200, deadline=None)
    @given(st.lists(ODD_TEXT, min_size=1, max_size=5))
    def same(texts):
        texts = [*texts, "x<|endoftext|>y", "a" * 500, ""]
        expected = [np.array(e.ids, "<u4").tobytes() for e in reference.encode_batch(texts, add_special_tokens=False)]
        assert ours.encode(texts) == expected
        if isinstance(ours, bpe.BytePairs):
            assert [ours.decode(i) for i in expected] == texts

    same()


def test_codec_columns(spark):
    definition("byte_bpe_50k.json")
    encode, decode = bpe.bpe_codec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    df = spark.createDataFrame([("ein Text\n",), (None,), ("",)], "t string")
    assert [r[0] for r in df.select(decode(encode(F.col("t")))).collect()] == ["ein Text\n", "", ""]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 16), min_size=1, max_size=60))
def test_first_fit_decreasing_equals_a_plain_search(sizes):
    bins, offsets = packing.first_fit_decreasing(np.array(sizes), 16)
    used: list[int] = []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        b = next((b for b, u in enumerate(used) if u + sizes[i] <= 16), len(used))
        used += [0] * (b == len(used))
        assert (bins[i], offsets[i]) == (b, used[b])
        used[b] += sizes[i]


def test_packing_keeps_every_token_once(spark):
    text = definition("word_bpe_49k.json")
    rows = [(i, "word " * (i * 7 % 90)) for i in range(50)] + [(60, None), (61, ""), (None, "a"), (3, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("offset", F.lit("x"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(docs, path, capacity=32, group_bytes=1000).toPandas()
    assert (pieces["ids"].map(len) == 4 * pieces["length"]).all()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(sequence["offset"]) == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 32
    end = np.array([1], "<u4").tobytes()
    expected = sorted(packing.WordIds(text).encode([t or ""])[0] + end for i, t in rows if i not in (3, None))
    found = pieces[pieces["doc_id"].notna() & (pieces["doc_id"] != 3)].sort_values(["doc_id", "start"])
    assert sorted(found.groupby("doc_id")["ids"].agg(b"".join)) == expected
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_plain_words_after_token_teach_nothing(spark):
    docs = spark.createDataFrame([(1, "token: next password = hunter"), (2, "secret: Ab3dEf6hIj9k")], "doc_id long, text string")
    assert {r.string for r in credentials.label_strings(docs).where("random").collect()} == {"Ab3dEf6hIj9k"}


def test_words_are_forgotten(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED", 500)
    words = packing.WordIds(definition("word_bpe_49k.json"))
    for start in range(0, 20_000, 400):
        words.encode([" ".join(f"w{i}" for i in range(start, start + 400))])
    assert len(words._numbers) <= 900 and len(words._known) < 9000 and len(words._ids) < 3000
