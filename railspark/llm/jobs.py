"""The training-data operators applied to whole tables.

Each job takes ``(spark, data_dir)``, reads ``<data_dir>/<table>.parquet`` and
returns one DataFrame. Texts and ids themselves stay with the operators; jobs
return counts and digests by which two runs can be compared.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railspark.llm import (
    chat, language, lines, near_copies, packing, passages, runs, secrets, token_files, topk)
from railspark.llm.bpe import BytePairEncoder, decode_ids, encode_texts
from railspark.llm.common import staged, table
from railspark.llm.tokens import TextTokenizer
from railspark.session import fresh_dir, shared_dir

END_ID = 2
SEQUENCE_TOKENS = 1024
SHARED_LINE_DOCS = 10
# Ids that a task gathers before it hands them on; bounds its memory, not the results.
PART_BYTES = 1 << 20


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the multilingual vocabulary and decode it again."""
    encoder = BytePairEncoder.from_file(_tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    tokens = encode_texts(table(spark, data_dir, "documents"), encoder)
    return decode_ids(tokens, encoder).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 0.8 of their runs of five words."""
    return near_copies.near_copy_groups(table(spark, data_dir, "documents"))


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, read the files back and digest each document."""
    path = fresh_dir(shared_dir(spark), "token-ids")
    token_files.write_token_files(table(spark, data_dir, "documents"), path,
                                  TextTokenizer.from_file(_tokenizer_file("byte_bpe_50k.json")), END_ID)

    @F.pandas_udf("bigint")
    def crc32(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: zlib.crc32(np.asarray(x, "<u4").tobytes()))

    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets of every document."""
    def listed(finds: Column) -> Column:
        return F.array_join(F.transform(finds, lambda f: F.concat_ws(":", f["kind"], f["start"], f["stop"])), ",")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("found", lambda f: f["kind"].isin(*kinds))

    text = F.coalesce("text", F.lit(""))
    return table(spark, data_dir, "documents").select("doc_id", secrets.secrets_in(text).alias("found")).select(
        "doc_id", *(F.size(of_kinds(k)).cast("bigint").alias(f"n_{k}") for k in secrets.STRONG),
        F.sha2(listed(of_kinds(*secrets.STRONG)), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def token_pieces(docs: DataFrame, tokenizer: TextTokenizer, capacity: int, end_id: int) -> DataFrame:
    """Cut every document's ids, closed by ``end_id``, into pieces of at most ``capacity``.

    ``token_ids`` holds a piece's ids as packed little-endian 32-bit integers. The
    pieces are numbered for :func:`packing.place`.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "piece", "start", "length", "token_ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            types = [batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.binary()]

            def part(rows: list[tuple]) -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

            rows, size = [], 0
            texts = (text.as_py() for text in batch.column(1))
            for doc, ids in zip(batch.column(0).to_pylist(), shared.value.encode(texts)):
                ids += end
                rows += [(doc, i, start, length, ids[4 * start:4 * (start + length)])
                         for i, (start, length)
                         in enumerate(packing.cut_pieces(len(ids) // 4, capacity))]
                size += len(ids)
                if size >= PART_BYTES:
                    yield part(rows)
                    rows, size = [], 0
            if rows:
                yield part(rows)

    pieces = StructType.fromDDL(f"doc_id {id_type}, piece int, start bigint, length bigint, token_ids binary")
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: packing.number(cut(batches), capacity), packing.numbered_type(pieces))


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Each row is a piece of a document with its ``token_ids`` and its place.
    """
    tokenizer = TextTokenizer.from_file(_tokenizer_file("byte_bpe_50k.json"))
    pieces = staged(token_pieces(docs, tokenizer, capacity, END_ID), "pieces")
    return packing.place(pieces, capacity)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 1024 tokens."""
    packed = pack_documents(table(spark, data_dir, "documents"))
    return packed.select(*(F.crc32("token_ids").alias("ids_crc32") if c == "token_ids" else c
                           for c in packed.columns))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model that never saw a quarter of them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.train(docs.filter(~held_out))
    return (language.identify(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five best matches of every fiftieth embedding among all others."""
    return topk.top_k(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the lines that ten documents or more share."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    kept = lines.drop_shared_lines(docs, lines.shared_line_bitmaps(docs, SHARED_LINE_DOCS))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every byte of a 200-byte passage that stands anywhere else."""
    return passages.remove_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Write conversations as training text, read them back and digest each one.

    A digest takes the texts of a conversation in order, so its parts meet in one
    task, which holds one part at a time.
    """
    parts = staged(chat.format_conversations(turns), "conversations")
    id_type = turns.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, counts, rows, types = None, None, [], None

        def close() -> None:
            rows.append((key, counts[0], turns_hash.hexdigest(), counts[1], loss_hash.hexdigest(), counts[2]))

        def batch_of_rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            types = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            for conversation, text, spans in zip(batch.column(0).to_pylist(), *batch.columns[1:]):
                if counts is None or conversation != key:
                    if counts:
                        close()
                    key, counts = conversation, [0, 0, 0]
                    turns_hash, loss_hash = hashlib.sha256(), hashlib.sha256()
                text = text.as_py()
                for role, said, _ in chat.parse(text):
                    turns_hash.update(f"{role}\n{said}\n".encode())
                    counts[0] += 1
                for span in spans.as_py():
                    learned = chat.unescape(text[span["start"]:span["stop"]])
                    loss_hash.update(learned.encode())
                    counts[1] += len(learned)
                counts[2] += len(text)
            if rows:
                yield batch_of_rows()
                rows = []
        if counts:
            close()
            yield batch_of_rows()

    return (parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
            .select("conv_id", "text", "loss_spans")
            .mapInArrow(digest, f"conv_id {id_type}, n_turns bigint, turns_sha256 string, "
                                "loss_chars bigint, loss_sha256 string, formatted_chars bigint"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Find the stretches of repeated words in every document and digest them."""
    found = runs.repeated_runs(docs.select("doc_id", "text"))
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    line = F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "longest.start",
        (-F.col("longest.less")).alias("length"), "longest.period",
        F.expr("-1000 * longest.less div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
