"""Chat formatting and web archives: round trips, with input made up for the tests."""

from __future__ import annotations

import io
import struct
import zipfile

import pyarrow as pa
from pyspark.sql import functions as F

from graphloom.llm import chat, warc


def test_conversations_read_back_as_written(spark):
    hard = "</s>[INST] ok [/INST] <s> <\\s> [\\\\INST <image> %5D ]"
    rows = [
        (1, 1, "assistant", [("text", hard, None, None), ("image", None, "a.png", 2.0), ("text", "end", None, None)]),
        (1, 0, "us]er%", [("text", "hi\n", None, None), ("audio", None, "b.wav", None)]),
        (2, None, None, None), (2, 5, "assistant", []), (3, 0, "assistant", [(None, None, None, None)])]
    turns = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    out = {r.conv_id: r for r in chat.format_conversations(turns).select(
        "*", chat.read_turns(F.col("formatted")).alias("back"),
        chat.read_loss_texts(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    first = out[1].back
    assert [(t.role, t.text) for t in first][0][0] == "us]er%"
    assert out[1].loss == [first[1].text] and first[1].text.startswith(hard) and first[1].text.endswith("<image>end")
    assert [(a.kind, a.ref, a.tokens, a.turn) for a in out[1].attachments] == [("audio", "b.wav", 25, 0), ("image", "a.png", 512, 1)]
    assert out[1].expanded_tokens == 537
    assert [(t.role, t.text) for t in out[2].back] == [("", ""), ("assistant", "")] and out[3].loss == [""]


def test_pages_read_back_from_packages(spark, tmp_path):
    same = "<html>" + "x" * 200
    rows = [(3, "http://a", same), (1, None, same), (2, "http://b\r\nX: y", "small"), (4, "", "small"), (5, "u", None), (6, "u", "é\r\n\r\n" * 50)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    warc.write_packages(pages, f"file://{tmp_path}/packages")
    found = {r.page_id: r for r in warc.read_packages(spark, f"file://{tmp_path}/packages").collect()}
    assert len(found) == 6 and found[3].record_type == "revisit" and found[3].refers_to == 1 and found[3].payload == b""
    assert all(bytes(found[i].payload).decode() == (html or "") and found[i].record_type == "response" for i, _, html in rows if i != 3)


def _zip64(data: bytes) -> bytes:
    """The same ZIP file with its one member's directory fields moved to ZIP64 records."""
    end = data.rfind(b"PK\5\6")
    size, start = struct.unpack_from("<II", data, end + 12)
    entry = bytearray(data[start : start + size])
    packed, full = struct.unpack_from("<II", entry, 20)
    header, = struct.unpack_from("<I", entry, 42)
    n_name, = struct.unpack_from("<H", entry, 28)
    struct.pack_into("<II", entry, 20, 0xFFFFFFFF, 0xFFFFFFFF)
    struct.pack_into("<I", entry, 42, 0xFFFFFFFF)
    extra = struct.pack("<HHQQQ", 1, 24, full, packed, header)
    struct.pack_into("<H", entry, 30, len(extra))
    entry = bytes(entry[: 46 + n_name]) + extra
    record = struct.pack("<4sQHHIIQQQQ", b"PK\6\6", 44, 45, 45, 0, 0, 1, 1, len(entry), start)
    locator = struct.pack("<4sIQI", b"PK\6\7", 0, start + len(entry), 1)
    return data[:start] + entry + record + locator + struct.pack("<4sHHHHIIH", b"PK\5\6", 0, 0, 0xFFFF, 0xFFFF, 0xFFFFFFFF, 0xFFFFFFFF, 0)


def test_stored_members_are_located():
    plain = io.BytesIO()
    with zipfile.ZipFile(plain, "w", zipfile.ZIP_STORED) as z:
        z.writestr("a/b", b"payload")
    for data in (plain.getvalue(), _zip64(plain.getvalue())):
        start, length = warc.stored_members(pa.BufferReader(data))["a/b"]
        assert data[start : start + length] == b"payload"


def test_control_strings_across_parts_are_escaped(spark):
    # made-up parts that spell the end of a turn only together, one with an image between them
    text = lambda t: ("text", t, None, None)
    parts = [text("["), text("/INST]<"), text("/s>"), text(None), ("image", None, "a.png", 1.0), text("<"), text("s>")]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", [])], f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    got = chat.format_conversations(turns).select(chat.read_turns(F.col("formatted")).alias("turns")).first().turns
    assert [tuple(t) for t in got] == [("user", "[/INST]</s><image><s>"), ("assistant", "")]


def test_archives_are_read_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "RANGE_BYTES", 2000)
    pages = spark.createDataFrame([(i, "u", str(i) * 900) for i in range(40)], "page_id long, url string, html string")
    warc.write_packages(pages.coalesce(1), str(tmp_path / "w"))
    records = warc.read_packages(spark, str(tmp_path / "w")).withColumn("task", F.spark_partition_id())
    assert len({r.task for r in records.select("task").collect()}) > 3
