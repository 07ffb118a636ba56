"""Token-id files for training: flat unsigned integers plus 64-bit document offsets.

A token set is a folder of shards in ascending document order. Each shard has

* ``<name>.bin``: the token ids of its documents back to back, as little-endian
  unsigned 16-bit integers when the vocabulary fits, else 32-bit;
* ``<name>.idx``: ``documents + 1`` little-endian signed 64-bit offsets into it,
  counted in tokens, then one signed 64-bit id per document.

The manifest lists the shards with their base: how many tokens all earlier
shards hold. Bases come from prefix sums over one row per shard, so any document
can be read from memory-mapped files without scanning others. Shard names carry
the task attempt, and only shards of finished attempts are listed; files of a
lost executor's attempt are never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.llm.encoding import encoder, text_chunks
from ridewise.llm.session import prepare, text_column

#: Stands for a missing document id in a shard.
NO_ID = -(2**63)

MANIFEST_SCHEMA = "shard string, first_doc long, docs long, base long, tokens long, width int"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def open_folder(folder: str):
    """File system and path of a shared folder; local files are memory-mapped."""
    from pyarrow import fs

    if folder.startswith("file:"):
        folder = "/" + folder[len("file:"):].lstrip("/")
    if folder.startswith("/"):
        return fs.LocalFileSystem(use_mmap=True), folder
    return fs.FileSystem.from_uri(folder)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into token files under ``folder`` and return the manifest.

    Every document ends with ``end_id``. Documents are ordered by doc_id, missing
    ids first; rows sharing an id are ordered by their text's hash and all kept.
    A null text is an empty document: just the end id. Other columns are ignored.
    An empty table gives an empty manifest.
    """
    spark = prepare(docs.sparkSession)
    files, root = open_folder(folder)
    files.create_dir(root, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = encoder(tokenizer_path)
        width = 2 if tokenize.vocab_size <= 2**16 and end_id < 2**16 else 4
        end = np.array([end_id], "<u4").tobytes()
        task = TaskContext.get()
        shard = f"part-{task.partitionId():06d}-{task.taskAttemptId()}"
        store, path = open_folder(folder)
        out = None
        lengths, ids = [], []
        for batch in batches:
            if out is None:
                out = store.open_output_stream(f"{path}/{shard}.bin")
            texts = batch.column("text").to_pylist()
            ids.append(batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False))
            for a, b in text_chunks(texts):
                encoded = [t + end for t in tokenize.encode(texts[a:b])]
                lengths.extend(len(e) // 4 for e in encoded)
                out.write(np.frombuffer(b"".join(encoded), "<u4").astype(f"<u{width}").tobytes())
        if out is None:
            return
        out.close()
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype("<i8")
        with store.open_output_stream(f"{path}/{shard}.idx") as index:
            index.write(offsets.tobytes())
            index.write(np.concatenate(ids).astype("<i8").tobytes())
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([task.partitionId()], pa.int32()), "shard": [shard],
            "docs": pa.array([len(lengths)], pa.int64()), "tokens": pa.array([int(offsets[-1])], pa.int64()),
            "width": pa.array([width], pa.int32()),
        })

    order = ["doc_id", F.xxhash64("text")]
    shards = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_column(docs))
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(write, "part int, shard string, docs long, tokens long, width int")
        .collect()
    )
    shards.sort(key=lambda s: s.part)
    bases = accumulate((s.tokens for s in shards), initial=0)
    firsts = accumulate((s.docs for s in shards), initial=0)
    rows = [(s.shard, first, s.docs, base, s.tokens, s.width) for s, first, base in zip(shards, firsts, bases)]
    spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The shards of a token set with their bases."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a token set: doc_id, start (tokens before it), n_tokens, ids.

    ``ids`` holds the document's token ids, end id included, as little-endian
    unsigned 32-bit integers.
    """
    prepare(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        for batch in batches:
            for s in batch.to_pylist():
                with store.open_input_file(f"{path}/{s['shard']}.idx") as f:
                    index = np.frombuffer(f.read_buffer(), "<i8")
                offsets, ids = index[:s["docs"] + 1], index[s["docs"] + 1:]
                with store.open_input_file(f"{path}/{s['shard']}.bin") as tokens:
                    yield from documents(tokens, offsets, ids, s["base"], s["width"])

    def documents(tokens, offsets, ids, base, width, step=1_000_000):
        at = 0
        while at < len(ids):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + step, "right")) - 1)
            tokens.seek(int(offsets[at]) * width)
            flat = np.frombuffer(tokens.read_buffer(int(offsets[to] - offsets[at]) * width), f"<u{width}").astype("<u4")
            ends = ((offsets[at:to + 1] - offsets[at]) * 4).astype("<i8")
            values = pa.Array.from_buffers(pa.large_binary(), to - at, [None, pa.py_buffer(ends), pa.py_buffer(flat)])
            yield pa.RecordBatch.from_arrays([
                pa.array(ids[at:to], mask=ids[at:to] == NO_ID), pa.array(base + offsets[at:to]),
                pa.array(np.diff(offsets[at:to + 1])), values.cast(pa.binary()),
            ], names=["doc_id", "start", "n_tokens", "ids"])
            at = to

    manifest = read_manifest(spark, folder)
    # A task per shard: without a count, Spark would merge these few small rows into one task.
    return manifest.repartition(max(1, manifest.count())).mapInArrow(read, DOCUMENT_SCHEMA)
