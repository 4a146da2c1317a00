"""Token ids of documents as compact files in the order of the documents' ids.

Each row of the Parquet files is a chunk of consecutive documents: their ids
and lengths, their token ids in Simple-8b words, and where each block of words
starts.  Spark commits the files, so that a lost executor leaves no half file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealflow.llm import simple8b
from dealflow.llm.text import encoder, in_slices


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, spaced: bool, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text, append ``end_id`` to each and write the files to the new folder ``path``.

    ``spaced`` tells whether the tokenizer keeps white space.  Null texts count
    as empty; rows with a null id come first; repeated rows are all written.
    """
    kind = dict(docs.dtypes)[id_column]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, before, chunk = encoder(tokenizer_path, spaced), 0, 0
        for part in in_slices(batches, "text"):
            ids, bounds = encode.encode(part.column("text"))
            ids = np.insert(ids, bounds[1:], end_id)
            words, starts = simple8b.encode(ids)
            lists = [part.column("id").to_pylist(), np.diff(bounds) + 1, starts]
            row = {"part": [TaskContext.get().partitionId()], "chunk": [chunk], "before": [before], "n_tokens": [len(ids)]}
            row |= dict(zip(("ids", "lengths", "blocks"), ([x] for x in lists), strict=True)) | {"words": [words.astype("<u8").tobytes()]}
            types = {"part": pa.int32(), "chunk": pa.int32(), "ids": pa.list_(part.schema.field("id").type), "lengths": pa.list_(pa.int32()), "blocks": pa.list_(pa.int32())}
            yield pa.record_batch({k: pa.array(v, types.get(k)) for k, v in row.items()})
            before, chunk = before + len(ids), chunk + 1

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).repartitionByRange("id").sortWithinPartitions("id", "text")
    schema = f"part int, chunk int, before long, n_tokens long, ids array<{kind}>, lengths array<int>, blocks array<int>, words binary"
    rows.mapInArrow(apply, schema).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(id, start, ids) of every document: the ids of all documents before it, and its own as little-endian unsigned 32-bit integers."""
    rows = spark.read.parquet(path)
    in_order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(in_order), F.lit(0)).alias("first"))
    rows = rows.join(F.broadcast(parts), "part")  # one row for each task that wrote
    kind = dict(rows.dtypes)["ids"].removeprefix("array<").removesuffix(">")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                lengths, blocks = (row.column(c).flatten().to_numpy().astype(np.int64) for c in ("lengths", "blocks"))
                words = np.frombuffer(row.column("words")[0].as_buffer(), "<u8")
                ids = simple8b.decode(words, blocks, int(lengths.sum())).astype("<u4")
                bounds = np.concatenate([[0], np.cumsum(lengths)])
                binary = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.record_batch([row.column("ids").flatten(), pa.array(bounds[:-1] + row.column("start")[0].as_py()), binary], ["id", "start", "ids"])

    return rows.select("ids", "lengths", "blocks", "words", (F.col("first") + F.col("before")).alias("start")).mapInArrow(apply, f"id {kind}, start long, ids binary")
