"""Language identification by rank-order n-gram profiles.

The method is that of Cavnar and Trenkle, "N-Gram-Based Text Categorization"
(1994).  A language's profile lists its most frequent letter n-grams in order.
A document gets the language whose profile puts the document's own most
frequent n-grams least out of place.

N-grams have one to three letters; a blank marks where a word starts or ends.
Three code points of 21 bits fit one 64-bit integer, so counting and ranking a
text are a few array operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
BLANK = 32


@dataclass(frozen=True)
class Profiles:
    """Ranks of n-grams by language: ``ranks[i, k]`` is the place of
    ``grams[i]`` in the profile of ``languages[k]``, ``size`` if it has none."""

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    size: int


@lru_cache(maxsize=1)
def _letter_table() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def letter_grams(text: str) -> np.ndarray:
    """Every n-gram of the text, as integers; empty if it has no letter."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letter_table()[chars]
    if not letter.any():
        return np.empty(0, np.int64)
    ends = letter.copy()
    ends[1:] |= letter[:-1]  # letters, and the one blank after each word
    c = np.concatenate(([BLANK], np.where(letter, chars, BLANK)[ends], [BLANK])).astype(np.int64)
    pairs = (c[:-1] << 21) | c[1:]
    triples = (pairs[:-1] << 21) | c[2:]
    return np.concatenate((
        c[c != BLANK],
        pairs[(c[:-1] != BLANK) | (c[1:] != BLANK)],
        triples[c[1:-1] != BLANK],
    ))


def most_frequent(grams: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent values, most frequent first, ties by value."""
    values, counts = np.unique(grams, return_counts=True)
    return values[np.argsort(-counts, kind="stable")[:size]]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts: dict[str, list[np.ndarray]] = {}
        for text, language in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            texts.setdefault(language, []).append(letter_grams(text))
        for language, grams in texts.items():
            values, counts = np.unique(np.concatenate(grams), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(values), pa.string()), pa.array(values), pa.array(counts)],
                ["language", "gram", "n"])


def learn_profiles(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    language_col: str = "lang", size: int = 300, sample: int = 8000,
) -> Profiles:
    """Learn one profile per language from labelled documents.

    ``sample`` bounds the labelled documents read for it: a hash of the id picks
    about so many, or all if there are fewer.  Rows without text or language
    teach nothing.  ``size`` is the length of a profile.
    """
    rows = labelled.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(language_col).alias("language")
    ).where("text IS NOT NULL AND language IS NOT NULL")
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(max(rows.count(), 1))) < sample)
    counts = (
        chosen.select("text", "language")
        .mapInArrow(_count_grams, "language string, gram long, n long")
        .groupBy("language", "gram").agg(F.sum("n").alias("n"))
    )
    order = Window.partitionBy("language").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < size)
    found = top.select("language", "gram", "rank").toPandas()
    languages = tuple(sorted(found["language"].unique()))
    grams, row = np.unique(found["gram"].to_numpy(np.int64), return_inverse=True)
    ranks = np.full((len(grams), len(languages)), size, np.int32)
    ranks[row, np.searchsorted(np.array(languages, object), found["language"])] = found["rank"]
    return Profiles(languages, grams, ranks, size)


def closest_language(text: str | None, profiles: Profiles) -> tuple[str, float]:
    """The language and its score: 1 if every n-gram is in place, 0 if the
    profile has none of them."""
    top = most_frequent(letter_grams(text or ""), profiles.size)
    if not len(top) or not profiles.languages:
        return UNDETERMINED, 0.0
    at = np.minimum(np.searchsorted(profiles.grams, top), len(profiles.grams) - 1)
    ranks = np.where((profiles.grams[at] == top)[:, None], profiles.ranks[at], profiles.size)
    places = np.arange(len(top))[:, None]
    out_of_place = np.where(ranks < profiles.size, np.abs(ranks - places), profiles.size).sum(axis=0)
    best = int(out_of_place.argmin())
    return profiles.languages[best], 1.0 - float(out_of_place[best]) / (len(top) * profiles.size)


def language_of(profiles: Profiles) -> Callable[[Column], Column]:
    """A column function from texts to structs ``(lang_pred, score)``.

    It is marked as not deterministic, so that a filter on its result doesn't run it twice.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([closest_language(t, profiles) for t in texts], columns=["lang_pred", "score"])

    return predict.asNondeterministic()


def identify_languages(
    docs: DataFrame, profiles: Profiles, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``(id_col, lang_pred, score)`` for every row, from its whole text.

    Null texts and texts without a letter get ``und`` and score 0, as do all
    texts if nothing was learned.  Equal distances go to the first language by
    name.  Repeated rows each get their result; other columns are ignored.
    """
    return docs.select(F.col(id_col).alias("id"), language_of(profiles)(F.col(text_col)).alias("found")).select(
        F.col("id").alias(id_col), "found.lang_pred", "found.score")
