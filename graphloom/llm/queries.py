"""The operators applied to a folder of corpus tables.

Every function takes the session and the folder, reads whole tables and returns one
row per document, page or line.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom import workspace
from graphloom.llm import alignment, bpe, credentials, exact, language, lines, neardup, packing, sharding, warc
from graphloom.llm.tables import read_table, saved


def tokenizer_file(name: str) -> str:
    """A vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of those with a label."""
    docs = read_table(spark, folder, "documents", "doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    profiles = language.learn_profiles(docs.where(~held_out))
    found = language.identify_languages(docs, profiles)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of equal text; of each group the largest id stays."""
    return exact.exact_duplicates(read_table(spark, folder, "documents", "doc_id", "text"), keep="largest")


def _list_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: how many of each kind, and where they are."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    found = credentials.find_secrets(docs, credentials.learn_ratios(credentials.label_strings(docs)))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    by_rule = F.filter("spans", lambda s: s["rank"] < len(credentials.RULES))
    return found.select(
        "document.doc_id", *(of_kind(r.kind).alias(f"n_{r.kind}") for r in credentials.RULES),
        F.sha2(_list_spans(by_rule), 256).alias("base_sha256"), _list_spans(F.col("spans")).alias("spans"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens, with a checksum of their ids."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in ZIP packages, and list what the packages hold."""
    packages = workspace.new_run_dir(spark, "web-archive")
    warc.write_packages(read_table(spark, folder, "pages", "page_id", "url", "html"), packages)
    records = saved(warc.read_packages(spark, packages).select(
        "page_id", "record_type", "refers_to",
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest")),
        "archived-records")
    full, revisits = records.where("record_type = 'response'"), records.where("record_type = 'revisit'")
    seen_again = revisits.select("page_id", "record_type", "refers_to").join(
        full.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest"), "refers_to")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return full.select(columns).unionByName(seen_again.select(columns))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 per cent of their five-word shingles."""
    return neardup.near_duplicates(read_table(spark, folder, "documents", "doc_id", "text"), percent=85)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that documents repeat, also with an edit; the first of each group stays."""
    return lines.repeated_lines(read_table(spark, folder, "documents", "doc_id", "text"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document by byte-level BPE, and decode the ids again."""
    encode, decode = bpe.bpe_codec(spark, tokenizer_file("byte_bpe_50k.json"))
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    encoded = docs.select("doc_id", encode(F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids")), 256).alias("decoded_sha256"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 16 shards of equal numbers of documents, shuffled uniformly."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents", "doc_id", "text").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.shuffle_into_shards(docs, 16).select(
        "document.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary match in every document."""
    return alignment.align_tokenizers(
        read_table(spark, folder, "documents", "doc_id", "text"), tokenizer_file("byte_bpe_50k.json"),
        tokenizer_file("piece_bpe_32k.model"))
