"""Token ids of a corpus in binary files with constant-time access by document id.

A folder holds shard files and, in ``shards/``, a Parquet table that lists the
valid ones in order. Documents lie in ascending id order. A shard file is

    ids of all its documents, little-endian unsigned, of 2 or 4 bytes each
    uint64 end of each document, in ids from the file's start
    int64  key of each document (0 where it is null; null keys come first)
    int32  displacement of each hash bucket    } minimal perfect hash of the
    uint32 fingerprint of each slot            } file's distinct keys to the
    uint32 document number of each slot        } first document of each key
    uint64 documents, null keys, buckets, slots, bytes of an id, and the format's mark

A task that runs again writes new files under new names; only files named by the
listing are ever read.
"""

from __future__ import annotations

import uuid
import zlib
from array import array
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.llm.tokenizer_file import TokenizerFile, added_tokens, kept_by_worker, load_library, word_encoder
from kerbside.llm.words import TextValues

_MARK = 0x31534449_4E454B54  # "TKENIDS1"
_LISTING = "part int, number int, file string, first_key long, last_key long, n_docs long, n_ids long"


def full_address(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme and host, so that it means the same on every machine."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hadoop).toString()
    return found.replace("file:/", "file:///", 1) if not found.startswith("file://") else found


def _mix(keys: np.ndarray, seed) -> np.ndarray:
    """A 64-bit hash of int64 keys, another one for each seed; distinct keys stay distinct."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + np.asarray(seed, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps n distinct keys to the slots 0 to n - 1; other keys are told apart by a fingerprint.

    Keys are dealt into small buckets. From the largest down, each bucket takes
    the first displacement that puts its keys into free slots; a bucket of one
    key then names a slot that is left.
    """

    def __init__(self, displacement: np.ndarray, fingerprint: np.ndarray):
        self.displacement, self.fingerprint = displacement, fingerprint

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        n = len(keys)
        displacement = np.zeros(n // 4 + 1, np.int32)
        bucket = (_mix(keys, 0) % np.uint64(len(displacement))).astype(np.int64)
        by_bucket = np.argsort(bucket, kind="stable")
        sizes = np.bincount(bucket, minlength=len(displacement))
        starts = np.cumsum(sizes) - sizes
        taken = np.zeros(n, bool)
        single = []
        for b in np.argsort(-sizes, kind="stable"):
            if sizes[b] < 2:
                single += [b] * int(sizes[b])
                continue
            own = keys[by_bucket[starts[b] : starts[b] + sizes[b]], None]
            seed = 1
            while True:
                tries = np.sort((_mix(own, np.arange(seed, seed + 64)) % np.uint64(n)).astype(np.int64), axis=0)
                fits = ~taken[tries].any(0) & (np.diff(tries, axis=0) > 0).all(0)
                if fits.any():
                    break
                seed += 64
            first = int(fits.argmax())
            displacement[b] = seed + first
            taken[tries[:, first]] = True
        displacement[single] = -1 - np.flatnonzero(~taken)
        found = cls(displacement, np.zeros(n, np.uint32))
        found.fingerprint[found._slots(keys)] = found._prints(keys)
        return found

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        d = self.displacement[(_mix(keys, 0) % np.uint64(len(self.displacement))).astype(np.int64)].astype(np.int64)
        hashed = (_mix(keys, np.maximum(d, 0)) % np.uint64(len(self.fingerprint))).astype(np.int64)
        return np.where(d < 0, -1 - d, hashed)

    @staticmethod
    def _prints(keys: np.ndarray) -> np.ndarray:
        return (_mix(keys, 1 << 32) >> np.uint64(32)).astype(np.uint32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot, -1 where the fingerprint says that the key is not among them."""
        if not len(self.fingerprint):
            return np.full(len(keys), -1)
        slots = self._slots(keys)
        return np.where(self.fingerprint[slots] == self._prints(keys), slots, -1)


class Shard:
    """One shard file's tables; ids are read from the file on demand."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        size = file.size()
        file.seek(size - 48)
        self.n_docs, self.n_null, buckets, slots, self.width, mark = map(int, np.frombuffer(file.read(48), "<u8"))
        if mark != _MARK:
            raise ValueError("not a token file")
        file.seek(size - 48 - 16 * self.n_docs - 4 * buckets - 8 * slots)
        self.ends = np.frombuffer(file.read(8 * self.n_docs), "<u8").astype(np.int64)
        self.keys = np.frombuffer(file.read(8 * self.n_docs), "<i8")
        displacement = np.frombuffer(file.read(4 * buckets), "<i4")
        self.index = PerfectHash(displacement, np.frombuffer(file.read(4 * slots), "<u4"))
        self.doc_of_slot = np.frombuffer(file.read(4 * slots), "<u4").astype(np.int64)

    def first_docs(self, keys: np.ndarray) -> np.ndarray:
        """For each key the number of its first document here, -1 if it has none."""
        slots = self.index.find(keys)
        if not len(self.doc_of_slot):
            return slots
        docs = self.doc_of_slot[slots]
        return np.where((slots >= 0) & (self.keys[docs] == keys), docs, -1)

    def ids(self, doc: int) -> np.ndarray:
        start = int(self.ends[doc - 1]) if doc else 0
        self.file.seek(self.width * start)
        return np.frombuffer(self.file.read(self.width * (int(self.ends[doc]) - start)), f"<u{self.width}")


class _ShardWriter:
    """Collects documents in order and writes a file whenever one is full."""

    def __init__(self, folder: str, width: int, part: int, max_bytes: int, max_docs: int):
        self.fs, self.folder = pyarrow.fs.FileSystem.from_uri(folder)
        self.width, self.part, self.max_bytes, self.max_docs = width, part, max_bytes, max_docs
        self.listing: list[dict] = []
        self._clear()

    def _clear(self) -> None:
        self.ids: list[bytes] = []
        self.keys: list[int | None] = []
        self.size = 0

    def add(self, key: int | None, ids: bytes) -> None:
        if self.keys and (self.size + len(ids) > self.max_bytes or len(self.keys) >= self.max_docs):
            self.flush()
        self.ids.append(ids)
        self.keys.append(key)
        self.size += len(ids)

    def flush(self) -> None:
        if not self.keys:
            return
        n_null = sum(k is None for k in self.keys)
        keys = np.array([k or 0 for k in self.keys], "<i8")
        distinct, first = np.unique(keys[n_null:], return_index=True)
        index = PerfectHash.build(distinct)
        doc_of_slot = np.zeros(len(distinct), "<u4")
        doc_of_slot[index.find(distinct)] = first + n_null
        ends = np.cumsum([len(x) // self.width for x in self.ids], dtype="<u8")
        name = f"{self.part:06d}-{len(self.listing):04d}-{uuid.uuid4().hex[:12]}.ids"
        with self.fs.open_output_stream(f"{self.folder}/{name}") as out:
            for block in self.ids:
                out.write(block)
            for table in (ends, keys, index.displacement, index.fingerprint, doc_of_slot):
                out.write(table.tobytes())
            last = [len(keys), n_null, len(index.displacement), len(distinct), self.width, _MARK]
            out.write(np.array(last, "<u8").tobytes())
        self.listing.append({
            "part": self.part, "number": len(self.listing), "file": name, "first_key": self.keys[0],
            "last_key": self.keys[-1], "n_docs": len(keys), "n_ids": int(ends[-1]),
        })
        self._clear()


def _id_bytes(tokenizer_text: str) -> tuple[TextValues, str]:
    """Text to its ids' bytes, and the type of an id: two bytes where the vocabulary allows."""
    library = load_library(tokenizer_text)
    word_ids = word_encoder(library)
    kind = "H" if library.get_vocab_size() <= 1 << 16 else "I"
    encode = TextValues(
        lambda text: array(kind, library.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes(),
        b"".join,
        added_tokens(tokenizer_text),
        drops_spaces=not library.encode(" ", add_special_tokens=False).ids,
        word=lambda word: array(kind, word_ids(word)).tobytes(),
        limit=1_500_000,
    )
    return encode, kind


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = 32_000_000,
    shard_docs: int = 100_000,
) -> None:
    """Encode every whole text, append ``end_id``, and write the ids to a new ``folder``.

    ``id_col`` must hold integers. Null texts count as empty; documents with a
    null id are stored first and have no index entry; repeated ids are stored side
    by side. The folder must lie in storage that all executors share.
    """
    spark = docs.sparkSession
    shared = TokenizerFile(spark, tokenizer_path).shared
    address = full_address(spark, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, kind = kept_by_worker(shared, _id_bytes)
        end = array(kind, [end_id]).tobytes()
        out = _ShardWriter(address, len(end), TaskContext.get().partitionId(), shard_bytes, shard_docs)
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1), strict=True):
                out.add(key.as_py(), encode(text.as_py() or "") + end)
        out.flush()
        schema = pa.schema([
            ("part", pa.int32()), ("number", pa.int32()), ("file", pa.string()), ("first_key", pa.int64()),
            ("last_key", pa.int64()), ("n_docs", pa.int64()), ("n_ids", pa.int64()),
        ])
        yield pa.RecordBatch.from_pylist(out.listing, schema)

    pyarrow_fs, inner = pyarrow.fs.FileSystem.from_uri(address)
    pyarrow_fs.create_dir(inner, recursive=True)
    rows = docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).alias("text"))
    rows.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(write, _LISTING).write.parquet(
        f"{folder}/shards"
    )


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored document, read from the files through their index.

    key, start (ids before it in the whole folder), n_tokens and ids_crc32 (of its
    ids as little-endian unsigned 32-bit integers). Each task reads whole shard files, one after another.
    """
    address = full_address(spark, folder)
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file of many documents, so this order is small enough for one task.
    shards = spark.read.schema(_LISTING).parquet(f"{folder}/shards").select(
        "file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, inner = pyarrow.fs.FileSystem.from_uri(address)
        for batch in batches:
            for row in batch.to_pylist():
                with fs.open_input_file(f"{inner}/{row['file']}") as file:
                    yield _contents(Shard(file), row["start"])

    # A stated number of partitions, which Spark does not merge for the listing's small size.
    tasks = max(1, min(10_000, shards.count()))
    return shards.repartition(tasks).mapInArrow(read, "key long, start long, n_tokens long, ids_crc32 long")


def _contents(shard: Shard, before: int) -> pa.RecordBatch:
    docs = np.arange(shard.n_docs)
    keyed = shard.keys[shard.n_null :]
    first = shard.first_docs(keyed)
    if (first < 0).any():
        raise ValueError("the index lacks a stored key")
    # A repeated key's further documents follow its first.
    run = np.searchsorted(keyed, keyed) + shard.n_null
    docs[shard.n_null :] = first + docs[shard.n_null :] - run
    sums = [zlib.crc32(shard.ids(int(d)).astype("<u4").tobytes()) for d in docs]
    starts = np.concatenate([[0], shard.ends[:-1]])[docs]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(shard.keys, mask=np.arange(shard.n_docs) < shard.n_null),
            pa.array(before + starts), pa.array(shard.ends[docs] - starts), pa.array(sums, pa.int64()),
        ],
        names=["key", "start", "n_tokens", "ids_crc32"],
    )


class TokenFiles:
    """Access by document id to a folder of token files, without Spark."""

    def __init__(self, address: str):
        self.fs, self.folder = pyarrow.fs.FileSystem.from_uri(address)
        listing = pyarrow.parquet.read_table(f"{self.folder}/shards", filesystem=self.fs)
        rows = sorted(listing.to_pylist(), key=lambda r: (r["part"], r["number"]))
        self.shards = [r for r in rows if r["last_key"] is not None]
        self.last_keys = [r["last_key"] for r in self.shards]

    def get(self, key: int) -> list[np.ndarray]:
        """The ids of each document with this id; none if it is not stored."""
        found = []
        for row in self.shards[bisect_left(self.last_keys, key) :]:
            if row["first_key"] is not None and row["first_key"] > key:
                break
            with self.fs.open_input_file(f"{self.folder}/{row['file']}") as file:
                shard = Shard(file)
                doc = int(shard.first_docs(np.array([key]))[0])
                while 0 <= doc < shard.n_docs and shard.keys[doc] == key:
                    found.append(shard.ids(doc))
                    doc += 1
        return found
