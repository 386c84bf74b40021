"""Token ids in ORC files, in document order.

Ids are integers below the vocabulary size, which ORC's run-length encoding
packs into as many bits as they need. Every file is sorted by document id, so
the row indexes and Bloom filters on the id let a reader skip the stripes and
row groups without the wanted documents, and stripes are read in parallel.

Columns of the files: the document id, ``file_no`` (position of the file in
document order), ``file_start`` (ids in the file before the document),
``n_tokens`` and ``token_ids``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railspark.llm.tokens import TextTokenizer


def write_token_files(docs: DataFrame, path: str, tokenizer: TextTokenizer,
                      end_id: int | None = None, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every text and write its ids to new ORC files below ``path``.

    Documents are range-partitioned, so file order is id order; rows with the
    same id stay separate, rows without one come first. Null text counts as
    empty and ``end_id``, if given, closes each document. An empty table gives
    files without rows. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()
    id_type = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_no, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            packed = [ids + end for ids in shared.value.encode(
                text.as_py() for text in batch.column(1))]
            counts = np.array([len(ids) // 4 for ids in packed], np.int64)
            stops = np.cumsum(counts)
            ids = pa.array(np.frombuffer(b"".join(packed), "<i4"))
            offsets = pa.array(np.concatenate([[0], stops]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(packed), file_no, np.int32)),
                 pa.array(total + stops - counts), pa.array(counts),
                 pa.ListArray.from_arrays(offsets, ids)],
                [id_col, "file_no", "file_start", "n_tokens", "token_ids"])
            total += int(counts.sum())

    (docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
     .mapInArrow(encode, f"`{id_col}` {id_type}, file_no int, file_start bigint, "
                         "n_tokens bigint, token_ids array<int>")
     .write.option("orc.bloom.filter.columns", id_col).option("orc.bloom.filter.fpp", "0.01")
     .option("orc.create.index", "true").option("orc.row.index.stride", "1000")
     .option("compression", "zstd").orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back with ``start``, the ids of all documents before each one.

    Filters on the document id reach the file's indexes and Bloom filters.
    """
    files = spark.read.orc(path)
    # One row per file: its place in the whole sequence.
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = (files.groupBy("file_no").agg(F.max(F.expr("file_start + n_tokens")).alias("size"))
              .select("file_no", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("shift")))
    return (files.join(F.broadcast(starts), "file_no")
            .withColumn("start", F.col("file_start") + F.col("shift")).drop("shift"))
