"""On-disk token id storage, compressed per document with a shared Zstandard dictionary.

Short documents compress poorly on their own, while block compression requires decompressing the
whole block. A dictionary trained on token id arrays provides corpus-level statistics, so each
document can be compressed separately and read with a single range request. Directory layout:

``dictionary.zdict``
    The Zstandard dictionary.
``shards/*.bin``
    One frame per document, in ascending ``doc_id`` order, holding little-endian unsigned ids.
``index/``
    Parquet: each document's ``shard`` and ``file``, the ``offset`` and ``length`` of its frame,
    its ``n_tokens``, and ``shard_start``, its token offset within the shard.
``manifest.json``
    The dictionary's SHA-256, the id dtype, the end token id and the token count per shard. It is
    written last, so a store without it is incomplete.
"""

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siptally.llm.arrays import lengths_to_offsets, run_start_mask, to_lists
from siptally.llm.batches import arrow_schema, map_texts, share, text_slices
from siptally.llm.encoding import TextEncoder
from siptally.llm.tables import KEY, key_columns
from siptally.sources.files import Storage

# Longer documents gain little from a dictionary and are not used to train it.
SHORT_TEXT_BYTES = 8_192

_INDEX_SCHEMA = """
    doc_id bigint, shard int, file string, offset bigint, length bigint, n_tokens bigint,
    shard_start bigint
"""
_SLICE_BYTES = 6 << 20
_READ_BYTES = 4 << 20


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    encoder: TextEncoder,
    dictionary_bytes: int = 110 << 10,
    training_documents: int = 2_000,
    level: int = 3,
) -> None:
    """Tokenize each full ``text`` and write a token store to ``store_dir``, which must not exist.

    The directory must be accessible to executors through ``pyarrow.fs``. One shard is written per
    shuffle partition. The dictionary is trained on at most ``training_documents`` short texts,
    which only affects the size of the store.

    Every row is written, including duplicates. A null or empty text is encoded as just the end
    token. A null ``doc_id`` sorts last, and ties are broken by text hash. Other columns are
    ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    storage = Storage(spark, store_dir)
    if storage.exists(store_dir):
        raise FileExistsError(f"{store_dir} already exists")
    encoder_bc = share(spark, encoder)
    text = F.make_valid_utf8("text").alias("text")
    texts = docs.select(*key_columns(), F.col("doc_id").cast("bigint"), text)
    dictionary = _train_dictionary(
        texts, encoder_bc, dictionary_bytes, training_documents, level
    )
    storage.make_folder(f"{store_dir}/shards")
    storage.write_bytes(f"{store_dir}/dictionary.zdict", dictionary)
    shards_uri = storage.uri(f"{store_dir}/shards")
    batch_schema = arrow_schema(_INDEX_SCHEMA)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        # Each task attempt writes its own file; the index only references the committed attempt.
        shard = TaskContext.get().partitionId()
        filename = f"{shard:06d}-{uuid.uuid4().hex}.bin"
        compressor = zstandard.ZstdCompressor(
            level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        fs, path = FileSystem.from_uri(shards_uri)
        bytes_written = tokens_written = 0
        with fs.open_output_stream(f"{path}/{filename}") as output:
            for batch in chain([first_batch], batches):
                for chunk in text_slices(batch, _SLICE_BYTES):
                    token_arrays = encoder_bc.value.encode(chunk["text"])
                    frames = [compressor.compress(ids) for ids in token_arrays]
                    output.write(b"".join(frames))
                    byte_offsets = bytes_written + lengths_to_offsets(
                        [len(frame) for frame in frames]
                    )
                    token_offsets = tokens_written + lengths_to_offsets(
                        [len(ids) for ids in token_arrays]
                    )
                    bytes_written, tokens_written = byte_offsets[-1], token_offsets[-1]
                    shard_columns = [[shard] * len(chunk), [filename] * len(chunk)]
                    range_columns = [
                        byte_offsets[:-1],
                        np.diff(byte_offsets),
                        np.diff(token_offsets),
                        token_offsets[:-1],
                    ]
                    yield pa.record_batch(
                        [chunk["doc_id"], *shard_columns, *range_columns],
                        schema=batch_schema,
                    )

    sorted_texts = texts.repartitionByRange(*KEY).sortWithinPartitions(*KEY).drop(*KEY)
    sorted_texts.mapInArrow(write_shard, _INDEX_SCHEMA).write.parquet(
        f"{store_dir}/index"
    )

    shard_tokens = dict(
        _read_index(spark, store_dir).groupBy("shard").sum("n_tokens").collect()
    )
    manifest = {
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "dtype": encoder.dtype,
        "end_id": encoder.end_id,
        "shard_tokens": [
            shard_tokens.get(shard, 0)
            for shard in range(max(shard_tokens, default=-1) + 1)
        ],
    }
    storage.write_text(f"{store_dir}/manifest.json", json.dumps(manifest))


def _train_dictionary(
    texts: DataFrame, encoder_bc: Broadcast, size: int, max_samples: int, level: int
) -> bytes:
    def serialize(batch: pa.RecordBatch) -> dict:
        return {
            "ids": [ids.tobytes() for ids in encoder_bc.value.encode(batch["text"])]
        }

    is_sampled = (
        F.pmod(F.xxhash64(*KEY), F.lit(max(1, texts.count() // max_samples))) == 0
    )
    short_texts = texts.filter(
        is_sampled & (F.octet_length("text") <= SHORT_TEXT_BYTES)
    )
    serialized = map_texts(short_texts.select("text"), serialize, "ids binary")
    samples = [
        bytes(row.ids)
        for row in serialized.orderBy(F.xxhash64("ids")).take(max_samples)
    ]
    try:
        return zstandard.train_dictionary(
            size, samples, k=256, d=8, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data; fall back to a raw-content dictionary.
        return bytes(8) + b"".join(samples)[:size]


def _read_index(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{store_dir}/index")


def read_token_store(
    spark: SparkSession,
    store_dir: str,
    where: Column | str = "true",
    with_ids: bool = True,
) -> DataFrame:
    """Read the documents whose index rows match ``where``, skipping all other frames.

    Returns ``doc_id``, ``start`` (token offset within the store), ``n_tokens`` (including the end
    token), ``ids_crc32`` (checksum of the ids as little-endian 32-bit integers) and, if ``with_ids``
    is set, ``ids``. A corrupt frame or a mismatched dictionary raises an error.
    """
    storage = Storage(spark, store_dir)
    manifest = json.loads(storage.read_text(f"{store_dir}/manifest.json"))
    dictionary = storage.read_bytes(f"{store_dir}/dictionary.zdict")
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"the dictionary in {store_dir} is not the one its shards were written with"
        )
    shards_uri = storage.uri(f"{store_dir}/shards")
    dtype = manifest["dtype"]
    shard_offsets = lengths_to_offsets(manifest["shard_tokens"])
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    schema += ", ids array<int>" if with_ids else ""
    batch_schema = arrow_schema(schema)

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        ).decompress
        fs, path = FileSystem.from_uri(shards_uri)
        for entries in chain.from_iterable(map(_adjacent_frames, batches)):
            byte_offsets = lengths_to_offsets(entries["length"].to_numpy())
            with fs.open_input_file(
                f"{path}/{entries['file'][0].as_py()}"
            ) as shard_file:
                data = shard_file.read_at(
                    byte_offsets[-1], entries["offset"][0].as_py()
                )
            token_arrays = [
                np.frombuffer(decompress(data[a:b]), dtype)
                for a, b in pairwise(byte_offsets)
            ]
            ids, token_offsets = np.concatenate(
                token_arrays, dtype="<u4"
            ), lengths_to_offsets(list(map(len, token_arrays)))
            base_offsets = shard_offsets[entries["shard"].to_numpy()]
            columns = {
                "doc_id": entries["doc_id"],
                "start": base_offsets + entries["shard_start"].to_numpy(),
                "n_tokens": np.diff(token_offsets),
                "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in pairwise(token_offsets)],
                "ids": to_lists(ids, token_offsets),
            }
            yield pa.RecordBatch.from_pydict(columns, batch_schema)

    return _read_index(spark, store_dir).filter(where).mapInArrow(read_frames, schema)


def _adjacent_frames(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield groups of index rows whose contiguous frames fit in one size-bounded range request."""
    offsets = entries["offset"].to_numpy()
    skipped_bytes = offsets - lengths_to_offsets(entries["length"].to_numpy())[:-1]
    group_starts = np.flatnonzero(
        run_start_mask(
            entries["shard"].to_numpy(), skipped_bytes, offsets // _READ_BYTES
        )
    )
    for start, stop in pairwise([*group_starts, len(entries)]):
        yield entries.slice(start, stop - start)
