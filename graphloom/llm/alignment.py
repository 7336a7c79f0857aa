"""Alignment of two tokenizers by an inverted index of linked tokens.

Both tokenizers cut the same bytes.  Two tokens are linked where their byte ranges overlap,
and a pair of ids is the better a translation, the more documents have it linked.

The index lists, for every pair, the documents that link it: documents are numbered within
chunks, and a pair's documents in a chunk are a bitmap, or a list of numbers while that is
shorter.  Further bitmaps, one for each binary digit, hold how often a document links the pair
beyond once.  Counting documents only adds up the sizes of the bitmaps; scores then go back
to the documents along the same postings.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.llm.bpe import in_parts, printable_bytes
from graphloom.llm.tables import saved

#: How byte-level BPE splits a text into words.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A pair is its first id above so many bits for the second one.
PIECE_BITS = 20
#: Characters that are aligned at once.
AT_ONCE = 1_000_000
#: A chunk ends where one of these is reached.
CHUNK_DOCS, CHUNK_POSTINGS = 1 << 16, 4_000_000


class Aligner:
    """Both vocabularies, with the bytes of every token."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        to_byte = printable_bytes()
        model = json.loads(byte_level)
        special = {t["content"] for t in model["added_tokens"]}
        ranks = {bytes(to_byte[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in special}
        # merges are numbered in the order of their ids
        self._a = tiktoken.Encoding("byte-level", pat_str=WORD, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        n_b = self._b.get_piece_size()
        b_bytes = [
            bytes([int(self._b.id_to_piece(i)[3:5], 16)]) if self._b.is_byte(i)
            else self._b.id_to_piece(i).replace("▁", " ").encode() for i in range(n_b)]
        self._a_length = np.zeros(max(ranks.values()) + 1, np.int64)
        self._a_length[list(ranks.values())] = [len(t) for t in ranks]
        self._b_length = np.array([len(t) for t in b_bytes], np.int64)
        self._b_start = np.cumsum(self._b_length) - self._b_length
        self._b_bytes = np.frombuffer(b"".join(b_bytes), np.uint8)
        # ids in decimal, with what may follow one
        self._text = [
            np.array([f"{i}{end}" for i in range(n)], object)
            for n, ends in ((len(self._a_length), ",|"), (n_b, ",;")) for end in ends]

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both for each text with a space before it; none where the second one
        changes the text."""
        a = [self._a.encode_ordinary(" " + t) if t else [] for t in texts]
        b = self._b.encode(texts, num_threads=1)
        ids = np.fromiter((i for x in b for i in x), np.int64)
        lengths = self._b_length[ids]
        ends = np.cumsum(lengths)
        joined = self._b_bytes[np.repeat(self._b_start[ids] - ends + lengths, lengths) + np.arange(lengths.sum())].tobytes()
        cuts = np.append(0, ends)[np.cumsum([0, *map(len, b)])]
        for i, text in enumerate(texts):
            if not text or joined[cuts[i] : cuts[i + 1]] != b" " + text.encode("utf-8", "replace"):
                a[i], b[i] = [], []
        return a, b

    def align(self, texts: list[str]) -> tuple[list[tuple], np.ndarray, np.ndarray]:
        """For each text ``(n_a, n_b, n_groups, n_links, groups_sha256)``; and for all links
        the number of the text and of the pair."""
        a, b = self.encode(texts)
        n_a, n_b = (np.fromiter(map(len, x), np.int64, len(x)) for x in (a, b))
        a, b = (np.fromiter((i for x in ids for i in x), np.int64) for ids in (a, b))
        a_ends, b_ends = np.cumsum(self._a_length[a]), np.cumsum(self._b_length[b])
        # every text ends both a token of each and a group
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)
        a_text, b_text = np.repeat(np.arange(len(texts)), n_a), np.repeat(np.arange(len(texts)), n_b)
        a_last, b_last = np.append(a_group[1:] != a_group[:-1], True)[: len(a)], np.append(b_group[1:] != b_group[:-1], True)[: len(b)]
        n_groups = np.bincount(a_text[a_last], minlength=len(texts))
        first = np.searchsorted(b_ends, a_ends - self._a_length[a], "right")
        many = np.searchsorted(b_ends, a_ends) - first + 1
        starts = np.cumsum(many) - many
        linked = np.repeat(first - starts, many) + np.arange(many.sum())
        pair, text = (np.repeat(a, many) << PIECE_BITS) + b[linked], np.repeat(a_text, many)
        n_links = np.bincount(text, minlength=len(texts))
        # each group's tokens of one, then of the other
        written = np.empty(len(a) + len(b), object)
        b_before = np.searchsorted(b_group, np.arange(len(common)))
        a_up_to = np.searchsorted(a_group, np.arange(len(common)), "right")
        written[np.arange(len(a)) + b_before[a_group]] = np.where(a_last, self._text[1][a], self._text[0][a])
        written[np.arange(len(b)) + a_up_to[b_group]] = np.where(b_last, self._text[3][b], self._text[2][b])
        cuts = np.append(0, np.cumsum(n_a + n_b)).tolist()
        written = written.tolist()
        digests = [
            hashlib.sha256("".join(written[start:end])[:-1].encode()).hexdigest() if end > start else ""
            for start, end in zip(cuts, cuts[1:])]
        found = list(zip(n_a.tolist(), n_b.tolist(), n_groups.tolist(), n_links.tolist(), digests, strict=True))
        return found, text, pair


@lru_cache(maxsize=1)
def load_aligner(byte_level: str, pieces: bytes) -> Aligner:
    """One aligner for all tasks of a worker."""
    return Aligner(byte_level, pieces)


# -- bitmaps --------------------------------------------------------------------------

def pack_documents(pair: np.ndarray, doc: np.ndarray, n_docs: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """``(pair, n, docs)`` for postings sorted by pair: how many documents each pair has, and
    their 16-bit numbers, or a bitmap if that is shorter."""
    starts = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])[: len(pair)])
    n = np.diff(np.append(starts, len(pair)))
    width = (n_docs + 7) // 8
    dense = 2 * n > width
    offsets = np.append(0, np.cumsum(np.where(dense, width, 2 * n)))
    data = np.zeros(offsets[-1], np.uint8)
    listed = ~np.repeat(dense, n)
    at = (np.repeat(offsets[:-1] - 2 * starts, n) + 2 * np.arange(len(pair)))[listed]
    data[at], data[at + 1] = doc[listed] & 255, doc[listed] >> 8
    for i in np.flatnonzero(dense):
        data[offsets[i] : offsets[i + 1]] = np.packbits(
            np.bincount(doc[starts[i] : starts[i] + n[i]], minlength=n_docs).astype(np.uint8), bitorder="little")
    buffers = [None, pa.py_buffer(offsets.astype("<i8").tobytes()), pa.py_buffer(data.tobytes())]
    return pair[starts], n, pa.Array.from_buffers(pa.large_binary(), len(n), buffers).cast(pa.binary())


def add_scores(n: np.ndarray, docs: list[bytes], scores: np.ndarray, totals: np.ndarray) -> None:
    """Add each row's scores to the totals of the documents it lists."""
    dense = np.fromiter(map(len, docs), np.int64, len(docs)) != 2 * n
    listed = np.frombuffer(b"".join(d for d, x in zip(docs, dense, strict=True) if not x), "<u2")
    np.add.at(totals, listed, np.repeat(scores[~dense], n[~dense], axis=0))
    for i in np.flatnonzero(dense):
        totals[np.flatnonzero(np.unpackbits(np.frombuffer(docs[i], np.uint8), bitorder="little"))] += scores[i]


# -- Spark ----------------------------------------------------------------------------

def build_index(
    docs: DataFrame, byte_level_file: str, pieces_file: str, id_col: str = "doc_id", text_col: str = "text",
    chunk_docs: int = CHUNK_DOCS,
) -> DataFrame:
    """Align every document, and save the inverted index of linked pairs.

    ``byte_level_file`` defines a byte-level BPE vocabulary whose ids follow its merges, and
    ``pieces_file`` is a sentencepiece model that puts a space before the text.  Rows with a
    ``pair`` are postings ``(chunk, pair, digit, n, docs)``; the others describe a document:
    ``(chunk, place, id, n_a, n_b, n_groups, n_links, groups_sha256)``.
    """
    spark = docs.sparkSession
    with open(byte_level_file, encoding="utf-8") as f, open(pieces_file, "rb") as g:
        files = spark.sparkContext.broadcast((f.read(), g.read()))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = (
        f"chunk long, place int, id {rows.schema['id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, "
        "n_links long, groups_sha256 string, pair long, digit int, n long, docs binary")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load_aligner(*files.value)
        chunk, n_docs, postings, n_postings = TaskContext.get().partitionId() << 32, 0, [], 0

        def batch_of(n: int, columns: dict[str, pa.Array | list]) -> pa.RecordBatch:
            columns |= {"chunk": np.full(n, chunk)}
            return pa.RecordBatch.from_arrays([
                pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in fields], schema=fields)

        def finished() -> Iterator[pa.RecordBatch]:
            key, times = (np.concatenate(x) for x in zip(*postings, strict=True))
            order = np.argsort(key)
            key, times = key[order], times[order] - 1
            for digit in range(1 + int(times.max(initial=0)).bit_length()):
                chosen = slice(None) if digit == 0 else (times >> (digit - 1)) & 1 > 0
                pair, n, packed = pack_documents(key[chosen] >> 16, key[chosen] & 0xFFFF, n_docs)
                yield batch_of(len(pair), {"pair": pair, "digit": np.full(len(pair), digit), "n": n, "docs": packed})

        fields = None
        for batch in batches:
            fields = fields or pa.schema([
                ("chunk", pa.int64()), ("place", pa.int32()), ("id", batch.schema.field(0).type), *(
                    (c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")), ("groups_sha256", pa.string()),
                ("pair", pa.int64()), ("digit", pa.int32()), ("n", pa.int64()), ("docs", pa.binary())])
            at = 0
            parts = in_parts([t or "" for t in batch.column(1).to_pylist()], AT_ONCE)
            for texts in (part[i : i + chunk_docs] for part in parts for i in range(0, len(part), chunk_docs)):
                if n_docs and (n_docs + len(texts) > chunk_docs or n_postings > CHUNK_POSTINGS):
                    yield from finished()
                    chunk, n_docs, postings, n_postings = chunk + 1, 0, [], 0
                found, text, pair = aligner.align(texts)
                postings.append(np.unique((pair << 16) + n_docs + text, return_counts=True))
                n_postings += len(postings[-1][0])
                n_a, n_b, n_groups, n_links, digests = map(list, zip(*found, strict=True))
                yield batch_of(len(texts), {
                    "place": np.arange(n_docs, n_docs + len(texts)), "id": batch.column(0).slice(at, len(texts)), "n_a": n_a,
                    "n_b": n_b, "n_groups": n_groups, "n_links": n_links, "groups_sha256": digests})
                n_docs, at = n_docs + len(texts), at + len(texts)
        if n_docs:
            yield from finished()

    return saved(rows.mapInArrow(index, schema), "token-links")


def count_pairs(index: DataFrame) -> DataFrame:
    """``(pair, a, b, n_docs, n_links, best)``: how many documents link each pair of ids and
    how often, and whether no other pair of ``a`` has more documents."""
    pairs = index.where("pair IS NOT NULL").groupBy("pair").agg(
        F.sum(F.when(F.col("digit") == 0, F.col("n")).otherwise(0)).alias("n_docs"),
        F.sum(F.col("n") * _weight()).alias("n_links")).withColumns(
        {"a": F.shiftright("pair", PIECE_BITS), "b": F.col("pair").bitwiseAND((1 << PIECE_BITS) - 1)})
    pairs = saved(pairs, "token-pairs")
    most = pairs.groupBy("a").agg(F.max("n_docs").alias("most"))
    return pairs.join(most, "a").select("pair", "a", "b", "n_docs", "n_links", (F.col("n_docs") == F.col("most")).alias("best"))


def _weight() -> Column:
    """Links that a posting stands for: the first is one, then come the binary digits of the rest."""
    return F.expr("shiftleft(1L, greatest(digit - 1, 0))")


def align_tokenizers(
    docs: DataFrame, byte_level_file: str, pieces_file: str, id_col: str = "doc_id", text_col: str = "text",
    chunk_docs: int = CHUNK_DOCS,
) -> DataFrame:
    """``(id_col, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)`` for every row.

    Tokens of both vocabularies are counted in ``n_a`` and ``n_b``; ``n_groups`` is the number
    of stretches between places where both end a token, and ``groups_sha256`` hashes the ids in
    them.  Of the ``n_links`` linked tokens, ``n_best`` link a pair with the most documents of
    its first id, and ``count_sum`` adds up the documents of all of them.

    Special tokens in a text are plain text.  Texts that are null or empty, or that the
    pieces don't spell out exactly, have no tokens.  Repeated rows count each by itself; other
    columns are ignored.  A chunk of the index has up to ``chunk_docs`` documents, 65536 at most.
    """
    index = build_index(docs, byte_level_file, pieces_file, id_col, text_col, chunk_docs)
    scored = index.where("pair IS NOT NULL").join(
        count_pairs(index).select("pair", "n_docs", "best").hint("merge"), "pair").select(  # the same plan at every size
        "chunk", "n", "docs", (F.col("n_docs") * _weight()).alias("count_sum"),
        (F.col("best").cast("long") * _weight()).alias("n_best"))

    def add_up(table: pa.Table) -> pa.Table:
        totals = np.zeros((CHUNK_DOCS, 2), np.int64)
        scores = np.stack([table["count_sum"].to_numpy(), table["n_best"].to_numpy()], axis=1)
        add_scores(table["n"].to_numpy(), table["docs"].to_pylist(), scores, totals)
        place = np.flatnonzero(totals[:, 0])
        return pa.table({
            "chunk": np.full(len(place), table["chunk"][0].as_py()), "place": pa.array(place, pa.int32()),
            "count_sum": totals[place, 0], "n_best": totals[place, 1]})

    sums = scored.groupBy("chunk").applyInArrow(add_up, "chunk long, place int, count_sum long, n_best long")
    return index.where("pair IS NULL").join(sums, ["chunk", "place"], "left").fillna(0, ["count_sum", "n_best"]).select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
