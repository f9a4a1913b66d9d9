"""Sharded storage for raw token ids, with a minimal perfect hash index for constant-time key lookups.

A store is a directory containing:

- ``shards/N.bin``: raw little-endian token ids. Ordered by N, the shards hold all documents by ascending ``doc_id``.
- ``index/P.mph``: index partition P: its key count, its pilots, and one :data:`SLOT_DTYPE` record per key.
- ``catalog`` and ``shard_starts``: Parquet tables of document locations and of each shard's global token offset.
- ``store.json``: the byte width of a token id and the number of index partitions. It is written last.

Each file is written atomically and its content is deterministic for its name, so tasks are safe to retry.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, count
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldgrade.llm import perfect_hash
from foldgrade.llm.arrays import (
    iter_segment_slices,
    lists,
    lengths_to_offsets,
    packed_ids,
    run_offsets,
)
from foldgrade.llm.frames import iter_text_blocks
from foldgrade.llm.token_encoder import TokenEncoder
from foldgrade.operators.skew import with_running_total
from foldgrade.session import materialize_table, cache_per_worker
from foldgrade.sources import storage
from foldgrade.sources.files import FileStore

SHARD_BYTES = 1 << 30
KEYS_PER_PART = 100_000

# Location of a document's token ids. Offset and length are measured in tokens, not bytes.
SLOT_DTYPE = np.dtype(
    [("fingerprint", "<i8"), ("shard", "<i8"), ("offset", "<i8"), ("n_tokens", "<i8")]
)

_LOCATION_COLUMNS = list(SLOT_DTYPE.names[1:])
_HEADER_BYTES = 8
_BLOCK_BYTES = 8 << 20
_IDS_PER_READ = 1 << 20

# Matches the seed of Spark's xxhash64, so keys hash identically with and without Spark.
_SEED = 42


@dataclass(frozen=True)
class TokenStore:
    """Handle to a token store. Documents are keyed by ``doc_id`` and ``copy`` (0 unless the id is duplicated)."""

    uri: str
    id_bytes: int
    parts: int

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        location: str,
        encoder: TokenEncoder,
        shard_bytes: int = SHARD_BYTES,
        keys_per_part: int = KEYS_PER_PART,
    ) -> TokenStore:
        """Tokenize the full text of each row of ``docs`` into a new store. Fails if ``location`` exists.

        A null or empty text is stored as just the end token. Null document ids sort first. Rows with a
        duplicate id are all stored, as copies 0, 1 and so on, ordered by text hash. Other columns are
        ignored. Texts are shuffled once, and a task holds one text batch or one index partition in memory.
        A very long text needs tens of times its size in worker memory. Empty input produces an empty store.
        """
        spark = docs.sparkSession
        if storage.exists(spark, location):
            raise FileExistsError(location)
        uri = storage.uri(spark, location)
        id_bytes = encoder.id_bytes
        doc_locations = materialize_table(
            _write_shards(docs, FileStore(uri), encoder, shard_bytes // id_bytes)
        )
        numbered = with_running_total(
            doc_locations.withColumn("id", F.struct("doc_id")),
            ["id"],
            ["shard", "offset"],
        )
        numbered.selectExpr(
            "doc_id", "below AS copy", *_LOCATION_COLUMNS
        ).write.parquet(f"{location}/catalog")
        catalog = spark.read.parquet(f"{location}/catalog")
        shard_sizes = catalog.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
        shard_starts = shard_sizes.selectExpr(
            "shard", "sum(size) OVER (ORDER BY shard) - size AS shard_start"
        )
        shard_starts.write.parquet(f"{location}/shard_starts")

        store = cls(uri, id_bytes, catalog.count() // keys_per_part + 1)
        keys_by_part = (
            store._hashed(catalog)
            .select("part", "key", *SLOT_DTYPE.names)
            .groupBy("part")
        )
        all_parts = spark.range(store.parts).toDF("part").groupBy("part")
        written_parts = all_parts.cogroup(keys_by_part).applyInArrow(
            lambda part, keys: store._write_part(part, keys), "part BIGINT"
        )
        written_parts.write.format("noop").mode("append").save()
        metadata = json.dumps({"id_bytes": id_bytes, "parts": store.parts})
        storage.create_text_file(spark, f"{location}/store.json", metadata)
        return store

    @classmethod
    def open(cls, uri: str) -> TokenStore:
        """Open a completed store at an absolute path or URI. No Spark session is required."""
        return cls(uri, **json.loads(FileStore(uri).read("store.json")))

    def get(self, doc_id: int | str | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or ``None`` for an unknown key. Takes four small reads at any store size."""
        key_text = f"{copy}" if doc_id is None else f"{copy}:{doc_id}"
        key, fingerprint = (
            xxhash.xxh64_intdigest(text.encode(), _SEED)
            for text in (key_text, f"#{key_text}")
        )
        keys = np.array([key], np.uint64)
        file_store = FileStore(self.uri)
        with file_store.open(_part_path((key >> 1) % self.parts)) as index:
            if not (
                n_keys := int.from_bytes(index.read_at(_HEADER_BYTES, 0), "little")
            ):
                return None
            bucket = int(perfect_hash.assign_buckets(keys, n_keys)[0])
            pilot = np.frombuffer(index.read_at(4, _HEADER_BYTES + 4 * bucket), "<i4")
            offset = _slots_offset(n_keys) + SLOT_DTYPE.itemsize * int(
                perfect_hash.assign_slots(keys, pilot, n_keys)[0]
            )
            slot = np.frombuffer(index.read_at(SLOT_DTYPE.itemsize, offset), SLOT_DTYPE)
        if slot["fingerprint"].astype(np.uint64)[0] != fingerprint:
            return None
        with file_store.open(_shard_path(slot["shard"][0])) as shard:
            return self._read_ids(shard, slot["offset"], slot["n_tokens"])

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` and ``copy`` of every document."""
        return self._table(spark, "catalog").select("doc_id", "copy")

    def lookup(self, keys: DataFrame, *, packed: bool = False) -> DataFrame:
        """Return ``doc_id``, ``copy``, ``start`` and ``ids`` for each row of ``keys`` found in the index.

        ``start`` is the total token count of all preceding documents. ``copy`` defaults to 0 if the column
        is missing. Only keys and locations are shuffled; each task reads its documents in file order.
        With ``packed``, ids are returned as bytes (unsigned little-endian 32-bit integers) instead of an array.
        """
        lookup_keys = keys.select(
            "doc_id",
            "copy" if "copy" in keys.columns else F.lit(0).cast("long").alias("copy"),
        )
        key_ddl = lookup_keys.schema.toNullable().toDDL()
        num_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        by_part = (
            self._hashed(lookup_keys)
            .repartitionByRange("part", "key")
            .sortWithinPartitions("part")
        )
        located = by_part.mapInArrow(
            self._locate, f"{key_ddl}, shard BIGINT, offset BIGINT, n_tokens BIGINT"
        )
        with_start = located.join(
            self._table(keys.sparkSession, "shard_starts"), "shard"
        )
        with_start = with_start.selectExpr(
            "doc_id", "copy", "shard_start + offset AS start", *_LOCATION_COLUMNS
        )
        # Each small row expands to a whole document, so fix the partition count to prevent coalescing.
        ordered = with_start.repartitionByRange(
            num_partitions, "start"
        ).sortWithinPartitions("start")
        to_column, ids_type = (
            (packed_ids, "BINARY") if packed else (lists, "ARRAY<INT>")
        )
        return ordered.mapInArrow(
            partial(self._fetch, to_column), f"{key_ddl}, start BIGINT, ids {ids_type}"
        )

    def _table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(f"{unquote(self.uri)}/{name}")

    def _hashed(self, df: DataFrame) -> DataFrame:
        key_text = F.concat_ws(":", "copy", "doc_id")
        part = F.shiftrightunsigned(F.xxhash64(key_text), 1) % self.parts
        return df.withColumns(
            {
                "part": part,
                "key": F.xxhash64(key_text),
                "fingerprint": F.xxhash64(F.concat(F.lit("#"), key_text)),
            }
        )

    def _write_part(self, part: pa.Table, entries: pa.Table) -> pa.Table:
        keys = entries["key"].to_numpy().view(np.uint64)
        pilots = perfect_hash.find_pilots(keys)
        slots = np.zeros(len(keys), SLOT_DTYPE)
        slot_indices = perfect_hash.assign_slots(
            keys, pilots[perfect_hash.assign_buckets(keys, len(keys))], len(keys)
        )
        for name in SLOT_DTYPE.names:
            slots[name][slot_indices] = entries[name].to_numpy()
        with FileStore(self.uri).create(_part_path(part["part"][0].as_py())) as file:
            file.write(
                len(keys).to_bytes(_HEADER_BYTES, "little")
                + pilots.tobytes()
                + slots.tobytes()
            )
        return part

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_store = FileStore(self.uri)
        cached_part = None
        content = b""
        for part, batch in _split_batches_by_value(batches, "part"):
            if part != cached_part:
                cached_part = part
                content = file_store.read(_part_path(part))
            if n_keys := int.from_bytes(content[:_HEADER_BYTES], "little"):
                keys = batch["key"].to_numpy().view(np.uint64)
                pilots = np.frombuffer(
                    content, "<i4", perfect_hash.bucket_count(n_keys), _HEADER_BYTES
                )
                slot_indices = perfect_hash.assign_slots(
                    keys, pilots[perfect_hash.assign_buckets(keys, n_keys)], n_keys
                )
                slots = np.frombuffer(
                    content, SLOT_DTYPE, n_keys, _slots_offset(n_keys)
                )[slot_indices]
                columns = {
                    "doc_id": batch["doc_id"],
                    "copy": batch["copy"],
                    **{name: slots[name] for name in _LOCATION_COLUMNS},
                }
                yield pa.record_batch(columns).filter(
                    slots["fingerprint"] == batch["fingerprint"].to_numpy()
                )

    def _fetch(
        self, to_column: Callable, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        file_store = FileStore(self.uri)
        for shard, batch in _split_batches_by_value(batches, "shard"):
            offsets = batch["offset"].to_numpy()
            lengths = batch["n_tokens"].to_numpy()
            with file_store.open(_shard_path(shard)) as file:
                for chunk in iter_segment_slices(
                    lengths_to_offsets(lengths), _IDS_PER_READ
                ):
                    ids = self._read_ids(file, offsets[chunk], lengths[chunk]).astype(
                        np.int32
                    )
                    yield batch[chunk].drop_columns(_LOCATION_COLUMNS).append_column(
                        "ids", to_column(lengths_to_offsets(lengths[chunk]), ids)
                    )

    def _read_ids(
        self, file: pa.NativeFile, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Read the token ids of several documents, merging contiguous documents into a single read."""
        output_offsets = lengths_to_offsets(lengths)
        runs = run_offsets(offsets - output_offsets[:-1])
        reads = zip(
            (np.diff(output_offsets[runs]) * self.id_bytes).tolist(),
            (offsets[runs[:-1]] * self.id_bytes).tolist(),
        )
        return np.frombuffer(
            b"".join(file.read_at(*read) for read in reads), f"<u{self.id_bytes}"
        )


def _write_shards(
    docs: DataFrame, file_store: FileStore, encoder: TokenEncoder, ids_per_shard: int
) -> DataFrame:
    """Return each document's location. Evaluating the result writes consecutive shards for each ``doc_id`` range."""
    get_encoder = cache_per_worker(docs.sparkSession, encoder.on_worker)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = iter_text_blocks(batches, _BLOCK_BYTES)
        for shard, first_block in zip(
            count(TaskContext.get().partitionId() << 24), blocks
        ):
            with file_store.create(_shard_path(shard)) as file:
                ids_written = 0
                for batch, texts in chain([first_block], blocks):
                    ids, offsets = get_encoder().encode(texts)
                    file.write(ids.tobytes())
                    locations = (
                        np.full(len(batch), shard),
                        ids_written + offsets[:-1],
                        np.diff(offsets),
                    )
                    yield pa.record_batch(
                        [batch["doc_id"], *locations],
                        names=["doc_id", *_LOCATION_COLUMNS],
                    )
                    ids_written += len(ids)
                    if ids_written >= ids_per_shard:
                        break

    sort_keys = ["doc_id", F.xxhash64("text")]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    ordered = (
        docs.select("doc_id", "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return ordered.mapInArrow(
        write_partition,
        f"doc_id {id_type}, shard BIGINT, offset BIGINT, n_tokens BIGINT",
    )


def _split_batches_by_value(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        values = batch[column].to_numpy()
        bounds = run_offsets(values).tolist()
        yield from (
            (int(values[start]), batch[start:end])
            for start, end in zip(bounds, bounds[1:])
        )


def _shard_path(shard: int) -> str:
    return f"shards/{shard:016d}.bin"


def _part_path(part: int) -> str:
    return f"index/{part:08d}.mph"


def _slots_offset(n_keys: int) -> int:
    return _HEADER_BYTES + 4 * perfect_hash.bucket_count(n_keys)
