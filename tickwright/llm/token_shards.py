"""Store a corpus as shards of token ids with random access to individual documents.

Each task attempt writes its shards (see ``token_frames``) under unique file names. The folder's
``manifest``, a Parquet table committed by Spark, lists the shards from successful attempts. Readers
use only the manifest, so executor loss and speculative execution cannot introduce duplicates.
"""

import os
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_set, shiftright

from tickwright.llm.arrays import Batches, to_binary_array, split_batches
from tickwright.llm.tables import (
    select_document_texts,
    published,
    scratch,
    with_exclusive_prefix_sum,
)
from tickwright.llm.token_frames import ShardReader, ShardWriter
from tickwright.llm.tokenizing import TextEncoder
from tickwright.session import get_shuffle_partitions
from tickwright.storage.location import Location, generate_unique_name

SHARD_SCHEMA = (
    "shard string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
)
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
ENCODED_BYTES, READ_TOKENS = 2200 << 10, 1 << 20
MAX_SHARD_DOCUMENTS = 1 << 20
MAX_SEARCHED_SHARDS = 4_000_000


def write_token_shards(
    docs: DataFrame,
    folder: Location,
    tokenizer_file: str | Path,
    eos_token_id: int,
    shard_tokens: int = 1 << 28,
    split_special_tokens: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_token_id``, and write shards by ascending ``doc_id``.

    Returns the manifest: the ``SHARD_SCHEMA`` columns plus ``start``, the token count of all
    preceding shards. A shard is closed once it reaches ``shard_tokens``; documents are never split.
    Null or empty text encodes to just the EOS token. Rows with a null id are dropped, rows are
    deduplicated by id, other columns are ignored, and empty input produces an empty manifest. The
    folder must be on a file system Arrow supports (a shared mount, HDFS, S3 or GCS) and must not
    already contain a manifest.
    """
    spark, root = docs.sparkSession, folder.uri()
    if has_token_shards(folder):
        raise FileExistsError(f"{folder.path} already holds token shards")
    folder.make_folder()
    # The vocabulary has a fixed size, so broadcasting is safe. Each worker keeps its copy and cache.
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = spark.sparkContext.broadcast(
        TextEncoder(tokenizer_json, split_special_tokens)
    )

    def encode_documents(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
        eos = np.array([eos_token_id], np.uint32)
        for batch in split_batches(batches, ENCODED_BYTES):
            token_ids, bounds = encoder.value.encode(batch["text"])
            for doc_id, (start, end) in zip(
                batch["doc_id"].to_pylist(), pairwise(bounds)
            ):
                yield doc_id, np.concatenate([token_ids[start:end], eos])

    def write_partition(batches: Batches) -> Batches:
        # Spark already runs a task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        documents = encode_documents(batches)
        for first_document in documents:
            filename = f"tokens-{first_document[0]}-{generate_unique_name()}.zst"
            fs, path = _resolve_filesystem(f"{root}/{filename}")
            max_token_id = max(len(encoder.value.token_bytes) - 1, eos_token_id)
            with fs.open_output_stream(
                path, compression=None, buffer_size=1 << 20
            ) as stream:
                writer = ShardWriter(stream, 2 if max_token_id < 1 << 16 else 4)
                for document in chain([first_document], documents):
                    writer.add(*document)
                    if (
                        writer.n_tokens >= shard_tokens
                        or len(writer.doc_ids) == MAX_SHARD_DOCUMENTS
                    ):
                        break
                writer.finish()
            row = (
                filename,
                writer.doc_ids[0],
                writer.doc_ids[-1],
                len(writer.doc_ids),
                writer.n_tokens,
            )
            yield pa.record_batch([[value] for value in row], SHARD_SCHEMA.split()[::2])

    partitioned = select_document_texts(docs).repartitionByRange(
        get_shuffle_partitions(spark), "doc_id"
    )
    with scratch(spark, "token-shards") as materialize:
        shards = materialize(
            partitioned.sortWithinPartitions("doc_id").mapInArrow(
                write_partition, SHARD_SCHEMA
            )
        )
        manifest = with_exclusive_prefix_sum(
            shards, ["first_doc_id"], col("n_tokens"), "start"
        )
        return published(manifest, folder, "manifest")


def has_token_shards(folder: Location) -> bool:
    """Return whether the folder contains the manifest of a completed write."""
    return (folder / "manifest").exists()


def read_token_shards(
    folder: Location, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Read all documents, or those whose ``doc_id`` is requested, as ``DOCUMENT_SCHEMA`` rows.

    ``ids`` holds little-endian unsigned 32-bit integers, and ``start`` is the token count of all
    preceding documents. Only the requested frames are fetched and decompressed. Unknown and null
    ids are ignored, and duplicate ids return one row. A frame checksum mismatch fails the job.
    """
    root = folder.uri()
    manifest = folder.spark.read.parquet((folder / "manifest").path)
    if requested_ids is not None:
        manifest = manifest.join(
            _group_ids_by_shard(manifest, requested_ids), "first_doc_id"
        )

    def read_partition(batches: Batches) -> Batches:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            fs, path = _resolve_filesystem(f"{root}/{shard['shard']}")
            with fs.open_input_file(path) as file:
                yield from _read_documents(
                    ShardReader(file), shard["start"], shard.get("wanted")
                )

    return manifest.repartition(get_shuffle_partitions(folder.spark)).mapInArrow(
        read_partition, DOCUMENT_SCHEMA
    )


def _read_documents(
    reader: ShardReader, token_offset: int, requested_ids: list[int] | None
) -> Batches:
    frames = np.arange(len(reader.doc_ids))
    if requested_ids is not None:
        frames = frames[np.isin(reader.doc_ids, requested_ids)]
    is_boundary = (np.diff(frames) > 1) | (
        np.diff(reader.token_bounds[frames] // READ_TOKENS) > 0
    )
    for run in filter(len, np.split(frames, np.flatnonzero(is_boundary) + 1)):
        bounds = reader.token_bounds[run[0] : run[-1] + 2]
        token_ids = reader.read(run[0], run[-1] + 1).astype("<u4").view(np.uint8)
        token_ids = to_binary_array(token_ids, 4 * (bounds - bounds[0]))
        columns = [
            reader.doc_ids[run],
            token_offset + bounds[:-1],
            np.diff(bounds),
            token_ids,
        ]
        yield pa.record_batch(columns, DOCUMENT_SCHEMA.split()[::2])


def _group_ids_by_shard(manifest: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Group ids into lists keyed by the ``first_doc_id`` of the only shard that could hold them."""
    first_doc_ids = (
        manifest.select("first_doc_id").limit(MAX_SEARCHED_SHARDS + 1).toArrow()[0]
    )
    if len(first_doc_ids) > MAX_SEARCHED_SHARDS:
        raise ValueError(
            f"cannot search more than {MAX_SEARCHED_SHARDS} shards; write larger ones"
        )
    sentinel = np.iinfo(np.int64).min
    first_doc_ids = manifest.sparkSession.sparkContext.broadcast(
        np.sort(np.append(first_doc_ids, sentinel))
    )

    @arrow_udf("long")
    def lookup_first_doc_id(doc_ids: pa.Array) -> pa.Array:
        return pa.array(
            first_doc_ids.value[
                np.searchsorted(first_doc_ids.value, doc_ids.to_numpy(), "right") - 1
            ]
        )

    doc_ids = requested_ids.select(col("doc_id").cast("long")).dropna()
    ids_with_shard = doc_ids.withColumn("first_doc_id", lookup_first_doc_id("doc_id"))
    grouped = ids_with_shard.groupBy(
        "first_doc_id", shiftright("doc_id", 16).alias("id_range")
    )
    return grouped.agg(collect_set("doc_id").alias("wanted"))


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # Hadoop and Arrow use different URI schemes for S3.
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
