"""Store a tokenized corpus as binary shards with random access to every token.

A store is a directory. ``shards/*.dac`` hold token IDs in the ``addressable_codes`` format, as whole documents in
ascending ``doc_id`` order. ``index.parquet`` maps each document to its shard and offset. Tasks read and write shards
directly, so the directory must be on a file system that Arrow supports: a shared mount, HDFS, S3, GCS or Azure.

Each task attempt writes to unique file names. The index is committed last and references only shards from
successful attempts, so losing an executor can leave an orphaned file but cannot corrupt the store.
"""

import os
import re
from collections.abc import Callable, Iterator
from itertools import pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, models, pre_tokenizers

from fieldtally.llm import arrays
from fieldtally.llm.addressable_codes import ID_LIMIT, DacReader, encode_ids
from fieldtally.llm.columns import doc_id_column, text_column
from fieldtally.llm.shared import PortableBroadcast
from fieldtally.llm.word_cache import WordCache
from fieldtally.operators.joins import broadcast_if_small, lookup_join
from fieldtally.session import get_shuffle_partitions
from fieldtally.sources import files
from fieldtally.sources.literals import create_literal_df
from fieldtally.sources.scratch import materialize

INDEX_SCHEMA = (
    "doc_id bigint, start bigint, n_tokens bigint, shard string, offset bigint"
)
TEXT_BYTES_PER_SHARD = 12 << 20
WORD_CACHE_SIZE = 1 << 21

_TOKENS_PER_READ = 1 << 18
_BYTES_PER_CALL = 1 << 15


def write_tokens(
    docs: DataFrame, store_dir: str, tokenizer_path: str, eos_id: int
) -> None:
    """Tokenize documents using a ``tokenizers`` JSON file and write a new token store to ``store_dir``.

    ``eos_id`` is appended to every document, so null or empty text yields only that ID. Special tokens in the input
    are encoded as ordinary text. Rows are sorted by ``doc_id``, nulls first, with ties broken by text hash.
    """
    spark = docs.sparkSession
    if not 0 <= eos_id < ID_LIMIT:
        raise ValueError(f"The end id must lie between 0 and {ID_LIMIT - 1}")
    if not files.exists(spark, tokenizer_path):
        raise FileNotFoundError(f"No tokenizer at {tokenizer_path}")
    if files.exists(spark, f"{store_dir}/index.parquet"):
        raise FileExistsError(f"{store_dir} already holds a token store")
    tokenizer = PortableBroadcast(
        spark, files.read_text_file(spark, tokenizer_path), prepare=_build_encoder
    )
    files.make_folder(spark, f"{store_dir}/shards")
    shard_dir_uri = _get_shard_dir_uri(spark, store_dir)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        tokenize = tokenizer.value
        tokens_written = 0
        file_system, path = fs.FileSystem.from_uri(shard_dir_uri)
        for shard_index, batch in enumerate(
            arrays.split_batches(batches, TEXT_BYTES_PER_SHARD)
        ):
            ids, offsets = arrays.flatten_lists(tokenize(batch["text"]))
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            shard_name = f"{task_context.partitionId():06}-{shard_index:05}-{task_context.taskAttemptId()}.dac"
            with file_system.open_output_stream(f"{path}/{shard_name}") as file:
                file.write(encode_ids(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "start": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "shard": pa.repeat(shard_name, len(batch)),
                    "offset": offsets[:-1],
                    "task": pa.repeat(task_context.partitionId(), len(batch)),
                }
            )
            tokens_written += len(ids)

    # The last sort key lets a heavily duplicated row be spread across partitions.
    sorted_docs = docs.select(
        doc_id_column(docs), text_column(docs), spark_partition_id().alias("origin")
    ).orderBy("doc_id", xxhash64("text"), "origin")
    local_index = materialize(
        sorted_docs.mapInArrow(write_shards, f"{INDEX_SCHEMA}, task bigint"),
        "token-places",
    )
    _to_global_offsets(local_index).write.parquet(f"{store_dir}/index.parquet")


def read_index(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read each document's global ``start`` offset, ``n_tokens``, ``shard`` and ``offset`` within that shard."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{store_dir}/index.parquet")


def read_tokens(spark: SparkSession, store_dir: str, packed: bool = False) -> DataFrame:
    """Read each ``doc_id`` with its ``start`` and ``ids`` (an array, or little-endian uint32 bytes if ``packed``)."""
    shard_dir_uri = _get_shard_dir_uri(spark, store_dir)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for reader, entries in _iter_shard_batches(batches, shard_dir_uri):
            for row_slice in arrays.slice_by_size(
                entries["n_tokens"].to_numpy(), _TOKENS_PER_READ
            ):
                chunk = entries[row_slice]
                start = chunk["offset"][0].as_py()
                offsets = arrays.lengths_to_offsets(chunk["n_tokens"].to_numpy())
                ids = reader.between(start, start + offsets[-1])
                ids_column = (
                    arrays.to_binary_array(ids, 4 * offsets)
                    if packed
                    else arrays.to_list_array(ids, offsets)
                )
                yield chunk.select(["doc_id", "start"]).append_column("ids", ids_column)

    index = (
        read_index(spark, store_dir)
        .repartition(get_shuffle_partitions(spark), "shard")
        .sortWithinPartitions("start")
    )
    return index.mapInArrow(
        read_shards,
        f"doc_id bigint, start bigint, ids {'binary' if packed else 'array<int>'}",
    )


def lookup_tokens(queries: DataFrame, store_dir: str) -> DataFrame:
    """Look up the ``token_id`` for each ``doc_id`` and zero-based ``position``, dropping rows with no match."""
    spark = queries.sparkSession
    shard_dir_uri = _get_shard_dir_uri(spark, store_dir)

    def fetch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for reader, batch in _iter_shard_batches(batches, shard_dir_uri):
            ids = reader.at(batch["offset"].to_numpy() + batch["position"].to_numpy())
            yield batch.select(["doc_id", "position"]).append_column(
                "token_id", pa.array(ids)
            )

    positions = queries.select(doc_id_column(queries), col("position").cast("bigint"))
    return (
        lookup_join(positions, read_index(spark, store_dir), ["doc_id"])
        .filter(col("position").between(0, col("n_tokens") - 1))
        .hint("rebalance", "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(fetch_tokens, "doc_id bigint, position bigint, token_id int")
    )


def _build_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build a function that encodes texts as token IDs, using a word cache for tokenizers known to support it."""
    # Disable tokenizer parallelism because each Spark task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.Array) -> pa.ListArray:
        batches = (
            texts[row_slice].to_pylist()
            for row_slice in arrays.slice_by_text_bytes(texts, _BYTES_PER_CALL)
        )
        encodings = (
            enc
            for batch in batches
            for enc in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        )
        return pa.array((encoding.ids for encoding in encodings), pa.list_(pa.int32()))

    if not _is_plain_byte_level(tokenizer):
        return encode
    vocab = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocab.values()) + 1, np.int32)
    token_lengths[list(vocab.values())] = list(map(len, vocab))
    return WordCache(encode, token_lengths, WORD_CACHE_SIZE)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Check for lossless byte-level BPE with the standard split pattern and one token character per input byte."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and isinstance(model, models.BPE)
        and pre_tokenizer.use_regex
        and not (
            pre_tokenizer.add_prefix_space
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
        )
        and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _to_global_offsets(local_index: DataFrame) -> DataFrame:
    """Convert partition-local ``start`` offsets to global offsets within the store."""
    token_counts = dict(sorted(local_index.groupBy("task").sum("n_tokens").collect()))
    offsets = zip(
        token_counts, arrays.lengths_to_offsets(list(token_counts.values())).tolist()
    )
    offsets_df = create_literal_df(
        local_index.sparkSession,
        offsets,
        StructType.fromDDL("task bigint, before bigint"),
    )
    index = local_index.join(broadcast_if_small(offsets_df), "task").withColumn(
        "start", col("start") + col("before")
    )
    return index.drop("task", "before")


def _get_shard_dir_uri(spark: SparkSession, store_dir: str) -> str:
    """Return the shard directory as an Arrow URI, replacing Hadoop's ``s3a`` scheme with ``s3``."""
    return re.sub(
        "^s3a:",
        "s3:",
        quote(files.qualify_path(spark, f"{store_dir}/shards"), safe=":/@"),
    )


def _iter_shard_batches(
    batches: Iterator[pa.RecordBatch], shard_dir_uri: str
) -> Iterator[tuple[DacReader, pa.RecordBatch]]:
    """Yield a reader and batch for each run of rows with the same ``shard``. Local files are memory-mapped."""
    file_system, path = fs.FileSystem.from_uri(shard_dir_uri)
    open_file = (
        pa.memory_map
        if isinstance(file_system, fs.LocalFileSystem)
        else file_system.open_input_file
    )
    for batch in batches:
        for start, end in pairwise(
            arrays.find_run_offsets(
                batch["shard"].dictionary_encode().indices.to_numpy()
            ).tolist()
        ):
            with open_file(f"{path}/{batch['shard'][start]}") as file:
                yield DacReader(memoryview(file.read_buffer())), batch[start:end]
