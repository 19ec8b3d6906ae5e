"""Write a corpus as raw token ids for a training data loader, with constant-time access by document id.

A store is a directory that every executor can access through a PyArrow filesystem::

    shard-N.bin     concatenated token ids for a range of documents, little-endian, 16 or 32 bits each
    index-N.bin     one key partition: the pilots of a minimal perfect hash, then one record per key
    entries/        Parquet: the shard, offset and length of every document, for full scans
    manifest.json   the token id dtype and the size of each file; written last

A lookup reads one pilot, one index record and one range of token ids, regardless of the store's size.
"""

import json
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import cached_property
from itertools import pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, spark_partition_id, struct

from tripsieve.llm import perfect_hash
from tripsieve.llm.documents import DOC_KEY_COLUMNS, wrap_documents
from tripsieve.llm.tokens import ENCODING_SLICE_BYTES, SharedTokenizer
from tripsieve.llm.words import to_binary_array, offsets, slice_batches
from tripsieve.llm.workspace import shuffles_released
from tripsieve.sources import folders

INDEX_RECORD_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<u8"), ("shard", "<u4"), ("n_tokens", "<u4")]
)

# Reads of adjacent documents are coalesced, up to roughly this many tokens per read.
TOKENS_PER_READ = 1 << 21

_INDEX_ENTRY_SCHEMA = "id long, shard long, offset long, n_tokens long"
_LOCATION_COLS = ("shard", "offset", "n_tokens")


@dataclass(frozen=True)
class TokenStore:
    """A fully written store, described by its directory URI, token count per shard and key count per index file."""

    folder: str
    id_type: str
    shard_tokens: list[int]
    index_keys: list[int]

    @classmethod
    def open(cls, folder: str) -> "TokenStore":
        """Open a store from a URI or absolute path. Does not require a Spark session."""
        with _open_input_file(folder, "manifest.json") as file:
            return cls(folder, **json.loads(file.read()))

    def get(self, key: int) -> np.ndarray | None:
        """Return a document's token ids, or None if the key is not found. Does not require a Spark session."""
        part = _partition_for_key(key, len(self.index_keys))
        size = self.index_keys[part]
        fingerprints = perfect_hash.fingerprints([key])
        if not size:
            return None
        with _open_input_file(self.folder, _index_name(part)) as index_file:
            pilot = _read_array(
                index_file,
                perfect_hash.PILOT_DTYPE,
                perfect_hash.bucket_indices(fingerprints, size)[0],
                1,
            )
            (record,) = _read_array(
                index_file,
                INDEX_RECORD_DTYPE,
                perfect_hash.slot_indices(fingerprints, pilot, size)[0],
                1,
                _pilot_bytes(size),
            )
        if record["fingerprint"] != fingerprints[0]:
            return None
        with _open_input_file(self.folder, _shard_name(record["shard"])) as shard_file:
            return _read_array(
                shard_file, np.dtype(self.id_type), record["offset"], record["n_tokens"]
            )

    def fetch(self, keys: DataFrame, id_col: str = "doc_id") -> DataFrame:
        """Look up a DataFrame of keys in the index and read the matching documents.

        Returns one row per distinct key found: the id, ``start`` (the document's global token
        offset), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit).
        """
        lookup_keys = (
            keys.select(col(id_col).cast("long").alias("id")).dropna().distinct()
        )
        grouped_keys = lookup_keys.withColumn(
            "part", _partition_column(len(self.index_keys))
        ).groupBy("part")
        return self._documents(
            grouped_keys.applyInArrow(
                lambda part: self._locate(part), _INDEX_ENTRY_SCHEMA
            ),
            id_col,
        )

    def unkeyed(self, spark: SparkSession, id_col: str = "doc_id") -> DataFrame:
        """Read unindexed documents (null ids, and all but the first per id) with the same schema as ``fetch``."""
        entries = _entries(spark, self.folder)
        return self._documents(
            entries.join(
                _deduplicate_entries(entries), ["shard", "offset"], "left_anti"
            ),
            id_col,
        )

    def scan(self, spark: SparkSession, id_col: str = "doc_id") -> DataFrame:
        """Read all documents with the same schema as ``fetch``."""
        return self._documents(_entries(spark, self.folder), id_col)

    @cached_property
    def _shard_starts(self) -> np.ndarray:
        return offsets(np.array(self.shard_tokens, np.int64))

    def _locate(self, lookup_keys: pa.Table) -> pa.Table:
        part = lookup_keys["part"][0].as_py()
        keys = lookup_keys["id"].to_numpy()
        size = self.index_keys[part]
        fingerprints = perfect_hash.fingerprints(keys)
        if not size:
            return pa.table(dict.fromkeys(("id", *_LOCATION_COLS), keys[:0]))
        with _open_input_file(self.folder, _index_name(part)) as index_file:
            pilots = _read_array(
                index_file, perfect_hash.PILOT_DTYPE, 0, perfect_hash.bucket_count(size)
            )
            records = _read_array(
                index_file, INDEX_RECORD_DTYPE, 0, size, _pilot_bytes(size)
            )
        candidates = records[
            perfect_hash.slot_indices(
                fingerprints,
                pilots[perfect_hash.bucket_indices(fingerprints, size)],
                size,
            )
        ]
        locations = pa.table(
            {"id": keys}
            | {name: candidates[name].astype(np.int64) for name in _LOCATION_COLS}
        )
        return locations.filter(candidates["fingerprint"] == fingerprints)

    def _documents(self, entries: DataFrame, id_col: str) -> DataFrame:
        sorted_entries = entries.repartition(
            "shard", expr(f"offset DIV {TOKENS_PER_READ}")
        ).sortWithinPartitions(*_LOCATION_COLS)
        documents = sorted_entries.mapInArrow(
            self._load, "id long, start long, n_tokens long, ids binary"
        )
        return documents.withColumnRenamed("id", id_col)

    def _load(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards, token_offsets, lengths = (
                batch[name].to_numpy() for name in _LOCATION_COLS
            )
            is_read_boundary = (
                (np.diff(shards) != 0)
                | (np.diff(token_offsets) != lengths[:-1])
                | (np.diff(token_offsets // TOKENS_PER_READ) != 0)
            )
            for start, end in pairwise(
                [0, *np.flatnonzero(is_read_boundary) + 1, len(batch)]
            ):
                bounds = offsets(lengths[start:end])
                with _open_input_file(
                    self.folder, _shard_name(shards[start])
                ) as shard_file:
                    token_ids = _read_array(
                        shard_file,
                        np.dtype(self.id_type),
                        token_offsets[start],
                        bounds[-1],
                    )
                yield pa.record_batch(
                    {
                        "id": batch["id"][start:end],
                        "start": self._shard_starts[shards[start]]
                        + token_offsets[start:end],
                        "n_tokens": lengths[start:end],
                        "ids": to_binary_array(token_ids.astype("<u4"), bounds),
                    }
                )


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer: SharedTokenizer,
    end_id: int,
    keys_per_index: int = 1 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> TokenStore:
    """Encode every document, append ``end_id``, and write a store sorted by ascending document id.

    The directory must be new or empty. Each range partition becomes one shard, so Spark's shuffle
    partition settings determine the shard size. Files are renamed into place only when complete,
    and task retries write identical bytes.

    A null or empty text is stored as just ``end_id``, and long texts are not truncated. Every row is
    stored: null ids sort last, and rows with the same id are ordered by text hash, with only the first
    indexed. Other columns are ignored. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    folders.validate_directory_contents(spark, folder, (), "a new token store")
    folders.create_directory(spark, folder)
    fs, path = folders.resolve_hadoop_path(spark, folder)
    uri = fs.makeQualified(path).toUri().toASCIIString()
    id_type = "<u2" if max(tokenizer.vocabulary_size - 1, end_id) < 1 << 16 else "<u4"

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        with _open_atomic_output(uri, _shard_name(shard)) as file:
            for batch in slice_batches(batches, ENCODING_SLICE_BYTES):
                token_ids, bounds = tokenizer.encode(batch["text"], end_id)
                file.write(token_ids.astype(id_type).tobytes())
                locations = (
                    np.full(len(batch), shard),
                    tokens_written + bounds[:-1],
                    np.diff(bounds),
                )
                yield pa.record_batch(
                    [batch["id"], *locations], ["id", *_LOCATION_COLS]
                )
                tokens_written += len(token_ids)

    # Use the source partition id as the last range key, so even duplicate rows are spread across shards.
    wrapped_docs = (
        wrap_documents(docs, id_col, text_col)
        .drop("row")
        .withColumn("origin", spark_partition_id())
    )
    sorted_docs = (
        wrapped_docs.repartitionByRange(*DOC_KEY_COLUMNS, "origin")
        .sortWithinPartitions(*DOC_KEY_COLUMNS)
        .select("id", "text")
    )
    with shuffles_released(spark):
        sorted_docs.mapInArrow(write_shard, _INDEX_ENTRY_SCHEMA).write.parquet(
            f"{folder}/entries"
        )

    entries = _entries(spark, uri)
    shard_stats = (
        entries.groupBy("shard").agg(F.sum("n_tokens"), F.count("id")).collect()
    )
    shard_tokens = {shard: num_tokens for shard, num_tokens, _ in shard_stats}
    num_partitions = (
        sum(num_keys for _, _, num_keys in shard_stats) // keys_per_index + 1
    )
    grouped_entries = (
        _deduplicate_entries(entries)
        .withColumn("part", _partition_column(num_partitions))
        .groupBy("part")
    )
    index_keys = dict(
        grouped_entries.applyInArrow(
            lambda part: _write_index(uri, part), "part long, keys long"
        ).collect()
    )

    store = TokenStore(
        uri,
        id_type,
        [
            shard_tokens.get(shard, 0)
            for shard in range(max(shard_tokens, default=-1) + 1)
        ],
        [index_keys.get(part, 0) for part in range(num_partitions)],
    )
    with _open_atomic_output(uri, "manifest.json") as file:
        file.write(
            json.dumps(
                {
                    name: value
                    for name, value in asdict(store).items()
                    if name != "folder"
                }
            ).encode()
        )
    return store


def _write_index(folder: str, entries: pa.Table) -> pa.Table:
    part = entries["part"][0].as_py()
    size = len(entries)
    fingerprints = perfect_hash.fingerprints(entries["id"].to_numpy())
    pilots = perfect_hash.find_pilots(fingerprints)
    slots = perfect_hash.slot_indices(
        fingerprints, pilots[perfect_hash.bucket_indices(fingerprints, size)], size
    )
    records = np.zeros(size, INDEX_RECORD_DTYPE)
    records["fingerprint"][slots] = fingerprints
    for name in _LOCATION_COLS:
        records[name][slots] = entries[name].to_numpy()
    with _open_atomic_output(folder, _index_name(part)) as file:
        file.write(pilots.tobytes() + records.tobytes())
    return pa.table({"part": [part], "keys": [size]})


def _entries(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INDEX_ENTRY_SCHEMA).parquet(
        f"{folder if folder.startswith('/') else unquote(folder)}/entries"
    )


def _deduplicate_entries(entries: DataFrame) -> DataFrame:
    return (
        entries.dropna()
        .groupBy("id")
        .agg(F.min(struct(*_LOCATION_COLS)).alias("first"))
        .select("id", "first.*")
    )


def _partition_for_key(key: int, num_partitions: int) -> int:
    return zlib.crc32(str(key).encode()) % num_partitions


def _partition_column(num_partitions: int) -> Column:
    return crc32(col("id").cast("string")) % num_partitions


def _shard_name(shard: int) -> str:
    return f"shard-{shard:06}.bin"


def _index_name(part: int) -> str:
    return f"index-{part:06}.bin"


def _pilot_bytes(size: int) -> int:
    return perfect_hash.bucket_count(size) * perfect_hash.PILOT_DTYPE.itemsize


def _read_array(
    file: pa.NativeFile,
    dtype: np.dtype,
    start_index: int,
    count: int,
    skip_bytes: int = 0,
) -> np.ndarray:
    data = file.read_at(
        int(count) * dtype.itemsize, skip_bytes + int(start_index) * dtype.itemsize
    )
    if len(data) < int(count) * dtype.itemsize:
        raise OSError("A file of the token store is cut short")
    return np.frombuffer(data, dtype)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # PyArrow does not support the s3a:// scheme used by Hadoop's S3 connector.
    return FileSystem.from_uri(re.sub("^s3a://", "s3://", uri))


def _open_input_file(folder: str, name: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(f"{folder}/{name}")
    return fs.open_input_file(path)


@contextmanager
def _open_atomic_output(folder: str, name: str) -> Iterator[pa.NativeFile]:
    fs, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as file:
        yield file
    fs.move(temp_path, f"{path}/{name}")
