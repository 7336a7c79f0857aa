"""Parsers for delivered graph text files, with quarantine of malformed lines.

Input is a DataFrame of text lines ``(line_id, file, line)`` - for example
``raw_lines`` rows, or ``spark.read.text`` output with a line id attached
(see :func:`read_text_lines`).  Each parser returns ``(parsed, malformed)``:

* ``parsed`` holds one typed row per valid line, repeats kept;
* ``malformed`` holds ``(line_id, file, line, reason)`` for every line that is
  neither skipped (blank, comment, header) nor valid.

Parsing is built from ``split``, ``rlike``, ``translate`` and ``try_cast``
(see :mod:`graphloom.functions.numbers`), so it stays inside whole-stage
codegen with no Python per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions import is_blank, parse_int64

MALFORMED_COLUMNS = ["line_id", "file", "line", "reason"]


def _field(parts: Column, i: int) -> Column:
    """The ``i``-th (0-based) split field, NULL when missing."""
    return F.get(parts, i)


def _split(df: DataFrame, sep: str, skip: Column, fields: dict[str, int]) -> DataFrame:
    parts = F.split(F.col("line"), sep, -1)
    out = df.where(~skip).select(
        "line_id", "file", "line",
        F.size(parts).alias("_n"),
        *[parse_int64(_field(parts, i)).alias(name) for name, i in fields.items()],
    )
    return out


def _finish(out: DataFrame, names: list[str], need: int, extra_ok: Column | None = None):
    valid = F.col("_n") >= need
    for n in names:
        valid = valid & F.col(n).isNotNull()
    if extra_ok is not None:
        valid = valid & extra_ok
    checked = out.withColumn("_valid", valid)
    parsed = checked.where("_valid").select("line_id", *names)
    malformed = checked.where(~F.col("_valid")).select(
        "line_id", "file", "line",
        F.when(F.col("_n") < need, "too_few_fields").otherwise("bad_value").alias("reason"),
    )
    return parsed, malformed


def parse_edge_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Follower edge lines ``src<TAB>dst[<TAB>...]`` -> ``(line_id, src, dst)``.

    Blank lines and lines starting with ``#`` are skipped; extra fields are
    ignored.  Ids may use any script's decimal digits and a sign.
    """
    skip = is_blank(F.col("line")) | F.col("line").startswith("#")
    out = _split(lines, "\t", skip, {"src": 0, "dst": 1})
    return _finish(out, ["src", "dst"], 2)


def parse_label_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Label lines ``id<TAB>label[<TAB>...]`` -> ``(line_id, id, label)``."""
    skip = is_blank(F.col("line")) | F.col("line").startswith("#")
    out = _split(lines, "\t", skip, {"id": 0, "label": 1})
    return _finish(out, ["id", "label"], 2)


def parse_node_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vertex lines, the whole line one id -> ``(line_id, id)``."""
    skip = is_blank(F.col("line"))
    out = lines.where(~skip).select(
        "line_id", "file", "line", F.lit(1).alias("_n"), parse_int64(F.col("line")).alias("id"))
    return _finish(out, ["id"], 1)


def parse_arc_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """DIMACS arc lines ``a src dst weight`` -> ``(line_id, src, dst, weight)``.

    Fields are separated by single spaces.  Blank lines and lines whose first
    field is ``c`` (comment) or ``p`` (problem header) are skipped; the first
    field of a valid line is exactly ``a``; extra fields are ignored.
    """
    first = F.split(F.col("line"), " ", -1).getItem(0)
    skip = is_blank(F.col("line")) | first.isin("c", "p")
    out = _split(lines, " ", skip, {"src": 1, "dst": 2, "weight": 3}).withColumn(
        "_tag", F.split(F.col("line"), " ", -1).getItem(0))
    return _finish(out, ["src", "dst", "weight"], 4, F.col("_tag") == "a")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as ``(line_id, file, line)`` lines for the parsers above.

    ``line_id`` is unique (``monotonically_increasing_id``) but not dense.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.input_file_name().alias("file"),
        F.col("value").alias("line"),
    )
