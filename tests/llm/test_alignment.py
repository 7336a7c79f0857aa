"""Token alignment equals a plain one over the public libraries."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from graphloom.llm import alignment
from graphloom.llm.bpe import printable_bytes

# made up for the test: odd spaces, letters of several scripts, special tokens and a piece's own mark
TEXTS = [
    "Hello world, hello  worlds", "", None, "ab▁c", "x  y\n\nz 一二三 🙂🙂", "<|endoftext|> </s> <s>", "ÀÉ 1234 don't",
    "hello world", "hello world", "\t\x00 \x1c odd\u0085", "   é", "the " * 700, "a" * 3000,
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _plain(texts, byte_level, pieces):
    a_model, b_model = Tokenizer.from_file(byte_level), sentencepiece.SentencePieceProcessor(model_file=pieces)
    a_model.encode_special_tokens = True
    to_byte = printable_bytes()
    linked, rows, holders = [], [], defaultdict(set)
    for n, text in enumerate(texts):
        whole = (" " + (text or "")).encode()
        a = a_model.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_model.encode(text or "")
        spans = []
        for ids, to_bytes in (
            (a, lambda i: bytes(to_byte[c] for c in a_model.id_to_token(i))),
            (b, lambda i: bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i)
             else b_model.id_to_piece(i).replace("▁", " ").encode())):
            at, found, joined = 0, [], b""
            for i in ids:
                joined += to_bytes(i)
                found.append((at, len(joined), i))
                at = len(joined)
            spans.append(found if text and joined == whole else None)
        if None in spans:
            linked.append([])
            rows.append((0, 0, 0, ""))
            continue
        a, b = spans
        pairs = [(i, j) for s, e, i in a for t, f, j in b if s < f and t < e]
        cuts = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
        groups = [
            "|".join(",".join(str(i) for _, e, i in side if start < e <= end) for side in (a, b))
            for start, end in zip([0, *cuts], cuts)]
        linked.append(pairs)
        rows.append((len(a), len(b), len(cuts), hashlib.sha256(";".join(groups).encode()).hexdigest()))
        for p in pairs:
            holders[p].add(n)
    most = Counter()
    for (i, _), docs in holders.items():
        most[i] = max(most[i], len(docs))
    return [
        (n_a, n_b, groups, len(p), sum(len(holders[x]) == most[x[0]] for x in p), sum(len(holders[x]) for x in p), digest)
        for (n_a, n_b, groups, digest), p in zip(rows, linked)]


@pytest.mark.parametrize("chunk_docs", [alignment.CHUNK_DOCS, 5])
def test_alignment_equals_a_plain_one(spark, files, chunk_docs):
    texts = TEXTS * 3
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, pair int")
    got = alignment.align_tokenizers(docs.repartition(2), *files, chunk_docs=chunk_docs).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == _plain(texts, *files)


def test_pair_counts_hold_every_link(spark, files):
    docs = spark.createDataFrame([(1, "the the cat"), (2, "the cat"), (2, "the cat")], "doc_id long, text string")
    index = alignment.build_index(docs, *files)
    pairs = alignment.count_pairs(index).collect()
    assert sorted((r["n_docs"], r["n_links"]) for r in pairs) == [(3, 3), (3, 4)] and all(r["best"] for r in pairs)


def test_packed_documents_come_back():
    rng = np.random.default_rng(2)
    postings = np.unique(np.concatenate((rng.integers(0, 50 << 16, 4000) & ~np.int64(0xF000), np.arange(3000) + (7 << 16))))
    pair, n, docs = alignment.pack_documents(postings >> 16, postings & 0xFFFF, 1 << 12)
    assert max(map(len, docs.to_pylist())) <= 512
    totals = np.zeros((1 << 12, 1), np.int64)
    alignment.add_scores(n, docs.to_pylist(), pair[:, None], totals)
    expected = np.bincount(postings & 0xFFFF, weights=postings >> 16, minlength=1 << 12)
    assert totals[:, 0].tolist() == expected.tolist()


def test_empty_table(spark, files):
    assert alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0
