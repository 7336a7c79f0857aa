"""Document fingerprints that add up: homomorphic multiset hashes.

Each paragraph (line) is hashed to a wide vector, and a document's fingerprint
is the sum of its paragraphs' vectors.  Sums are taken modulo powers of two, so
the order of paragraphs doesn't matter, and a paragraph is inserted or deleted
by adding or subtracting its vector, without the rest of the text.

A vector has two parts:

* 64 lanes modulo 2**32 from an extendable hash of the paragraph.  Documents
  have equal sums only if they have the same paragraphs, equally often.
* 128 lanes modulo 2**32, to which each clause of the paragraph adds +1 or -1
  by a hash.  Their cosine estimates the share of common clauses, with a
  standard error of about 0.09.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

EXACT_LANES, LIKENESS_LANES = 64, 128
_EXACT_BYTES = EXACT_LANES * 4
_CLAUSE_END = re.compile(r"[^\w\s]+|\n")

Vector = tuple[np.ndarray, np.ndarray]


def text_vector(text: str) -> Vector:
    """The sum of the vectors of a text's paragraphs."""
    digests = b"".join(
        hashlib.shake_128(p.encode("utf-8", "surrogatepass")).digest(_EXACT_BYTES)
        for p in text.split("\n"))
    exact = np.frombuffer(digests, "<u4").reshape(-1, EXACT_LANES).sum(axis=0, dtype=np.uint32)
    clauses = [
        hashlib.blake2b(c.encode("utf-8", "surrogatepass"), digest_size=LIKENESS_LANES // 8).digest()
        for c in map(str.strip, _CLAUSE_END.split(text)) if c]
    bits = np.unpackbits(np.frombuffer(b"".join(clauses), np.uint8).reshape(-1, LIKENESS_LANES // 8), axis=1)
    signs = 2 * bits.sum(axis=0, dtype=np.int64) - len(clauses)
    return exact, signs.astype(np.uint32)


def to_string(vector: Vector) -> str:
    exact, signs = vector
    return (exact.astype("<u4").tobytes() + signs.astype("<u4").tobytes()).hex()


def from_string(fingerprint: str) -> Vector:
    data = bytes.fromhex(fingerprint)
    return np.frombuffer(data[:_EXACT_BYTES], "<u4"), np.frombuffer(data[_EXACT_BYTES:], "<u4")


def insert_text(fingerprint: str, paragraphs: str) -> str:
    """The fingerprint after these paragraphs are added to the document."""
    return to_string(tuple(a + b for a, b in zip(from_string(fingerprint), text_vector(paragraphs), strict=True)))


def delete_text(fingerprint: str, paragraphs: str) -> str:
    """The fingerprint after these paragraphs are taken out of the document."""
    return to_string(tuple(a - b for a, b in zip(from_string(fingerprint), text_vector(paragraphs), strict=True)))


def likeness_of(a: str, b: str) -> float:
    """Estimated share of common clauses, 0 to 1; 1 for equal fingerprints."""
    if a == b:
        return 1.0
    x, y = (from_string(f)[1].astype(np.int32).astype(np.float64) for f in (a, b))
    norm = np.sqrt((x @ x) * (y @ y))
    return float(np.clip(x @ y / norm, 0.0, 1.0)) if norm else 0.0


@F.pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """Fingerprint column of a text column; null counts as an empty text."""
    return texts.map(lambda t: to_string(text_vector(t or "")))


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Likeness column of two fingerprint columns; null if either is null."""
    return pd.Series([
        None if x is None or y is None else likeness_of(x, y) for x, y in zip(a, b, strict=True)], dtype="float64")
