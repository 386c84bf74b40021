"""From raw documents to packed training sequences.

``STAGES`` are applied in order; each reads what the one before it kept,
written as Parquet in between. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark.llm import language, lines, near_copies, secrets
from railspark.llm.common import staged, table
from railspark.llm.jobs import SHARED_LINE_DOCS, pack_documents


def _with_text(docs: DataFrame, text, columns: list[str]) -> DataFrame:
    """Put the changed text and its length into the columns of ``documents``."""
    return docs.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("bigint")).select(*columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: null texts and texts without a letter.

    Without labelled documents there is no model, and letters alone decide.
    """
    model = language.train(docs)
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, model)
    return found.filter(F.col("lang_pred") != language.UNKNOWN).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep lines that many documents share only in the first of them.

    Documents that this leaves without text are copies throughout and go.
    """
    kept = lines.drop_shared_lines(
        docs, lines.shared_line_bitmaps(docs, SHARED_LINE_DOCS, keep_first=True))
    return _with_text(kept.filter((F.col("n_dropped") == 0) | F.col("kept").rlike(r"\S")),
                      F.col("kept"), docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and all without an id."""
    copies = (near_copies.near_copy_groups(docs).groupBy("doc_id")
              .agg(F.max("group_id").alias("group_id")).filter("group_id < doc_id"))
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return _with_text(docs, secrets.redacted(F.col("text")), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into token pieces and pack these into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("shared lines", drop_shared_lines),
    ("near copies", keep_one_of_near_copies),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
