"""Token files: framed binary records with checksums, and an index for reads in any order.

A file is a sequence of records in ascending document order. A record is::

    length   unsigned 64 bits, little-endian: bytes of the payload
    check    unsigned 32 bits: masked CRC-32 of the length's eight bytes
    payload  document id (64 bits), token count (32 bits), zstd of the ids' low bytes, high bytes and so on
    check    unsigned 32 bits: masked CRC-32 of the payload
    newline  one byte

Spark's text writer puts the records on disk, so files appear whole or not at all on any file system that Spark writes
to, also when executors are lost.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meridian.llm.graphs import small_batches, tidy
from meridian.llm.words import LOWER, PLAIN, text_slices
from meridian.session import new_workspace
from meridian.sources import read_table

HEAD, TAIL, ENTRY = struct.Struct("<QI"), struct.Struct("<I"), struct.Struct("<qI")
NO_ID = -(1 << 63)
FILE_CHARS = 24_000_000
SLICE_BYTES = 2 << 20
JOINED_WORDS = 2000
KNOWN_WORDS = 1_000_000


def masked_crc(data: bytes) -> int:
    """CRC-32, rotated and shifted so that a checksum of data that holds checksums stays useful."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    payload = ENTRY.pack(NO_ID if doc_id is None else doc_id, len(ids)) + pa.compress(planes, "zstd", asbytes=True)
    length = struct.pack("<Q", len(payload))
    return length + TAIL.pack(masked_crc(length)) + payload + TAIL.pack(masked_crc(payload)) + b"\n"


def frames(content: bytes) -> Iterator[tuple[int, int, memoryview]]:
    """(offset, size, payload) of each record; raises ValueError where a checksum doesn't fit."""
    view, at = memoryview(content), 0
    while at < len(view):
        length, check = HEAD.unpack_from(view, at)
        if masked_crc(view[at: at + 8]) != check:
            raise ValueError(f"damaged length at byte {at}")
        payload = view[at + HEAD.size: at + HEAD.size + length]
        end = at + HEAD.size + length
        if len(payload) < length or masked_crc(payload) != TAIL.unpack_from(view, end)[0]:
            raise ValueError(f"damaged record at byte {at}")
        yield at, end + TAIL.size + 1 - at, payload
        at = end + TAIL.size + 1


def entry(payload: memoryview) -> tuple[int | None, int]:
    """Document id and token count of a payload."""
    doc_id, count = ENTRY.unpack_from(payload)
    return None if doc_id == NO_ID else doc_id, count


def unpack(payload: memoryview) -> tuple[int | None, np.ndarray]:
    doc_id, count = entry(payload)
    planes = pa.decompress(payload[ENTRY.size:], 4 * count, "zstd", asbytes=True) if count else b""
    return doc_id, np.frombuffer(planes, np.uint8).reshape(4, count).T.copy().view("<u4").ravel()


def encode_slices(column: pa.Array, tokenizer, known: dict[int, bytes]) -> Iterator[np.ndarray]:
    """Token ids of each text, for a tokenizer whose words never hold white space and end before signs.

    Each distinct word is encoded once; ``known`` keeps the ids by the word's hash for the texts that follow.
    """
    normalizer = tokenizer.normalizer
    lowers = normalizer is not None and normalizer.normalize_str("A") == "a"
    # whether ASCII words (in lower case, if need be) are already normal
    signs = [chr(n) for n in range(1, 128) if not chr(n).isspace() and not (lowers and chr(n).isupper())]
    plain = normalizer is not None and all(normalizer.normalize_str(c) == c for c in signs)
    for _, _, words in text_slices(column, LOWER if lowers else PLAIN, SLICE_BYTES, signs_apart=True):
        hashes, example, which = np.unique(words.hash, return_index=True, return_inverse=True)
        keys = hashes.tolist()
        if len(known) > KNOWN_WORDS:
            known.clear()
        own = list(map(known.get, keys))
        new = np.array([n for n, ids in enumerate(own) if ids is None], np.int64)
        raw = words.data.tobytes()
        distinct = [raw[a:b].decode() for a, b in zip(words.start[example[new]].tolist(), words.end[example[new]].tolist())]
        ascii_only = np.array([w.isascii() for w in distinct], bool) & plain
        for group, rule in ((np.flatnonzero(ascii_only), None), (np.flatnonzero(~ascii_only), normalizer)):
            tokenizer.normalizer = rule
            for at in range(0, len(group), JOINED_WORDS):
                chosen = group[at: at + JOINED_WORDS]
                some = [distinct[n] for n in chosen.tolist()]
                encoded = tokenizer.encode("\n".join(some), add_special_tokens=False)
                ids = np.array(encoded.ids, np.uint32).tobytes()
                starts = np.cumsum([0, *(len(w) + 1 for w in some)])
                offsets = np.fromiter(map(itemgetter(0), encoded.offsets), np.int64, len(encoded))
                cuts = (np.searchsorted(offsets, starts) * 4).tolist()
                for n, a, b in zip(new[chosen].tolist(), cuts, cuts[1:]):
                    own[n] = known[keys[n]] = ids[a:b]
        flat, size = np.frombuffer(b"".join(own), np.uint32), np.fromiter(map(len, own), np.int64, len(own)) // 4
        start = np.cumsum(size) - size
        lengths = size[which]
        ends = np.cumsum(lengths)
        text_ids = flat[np.repeat(start[which] - (ends - lengths), lengths) + np.arange(lengths.sum())]
        cuts = np.append(0, ends)[words.first]
        for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
            yield text_ids[a:b]


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Encode doc_id and text, add ``end_id`` to each document and write records in ascending doc_id order.

    A null text has only the end id. A null doc_id comes first and is read back as null; documents with equal ids
    stand side by side. ``tokenizer_file`` must be open to every executor.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer, known = Tokenizer.from_file(tokenizer_file), {}
        for batch in batches:
            ids = encode_slices(batch.column("text"), tokenizer, known)
            records = [frame(doc_id, np.append(own, np.uint32(end_id)))
                       for doc_id, own in zip(batch.column("doc_id").to_pylist(), ids)]
            yield pa.RecordBatch.from_arrays([pa.array([r[:-1] for r in records], pa.binary())], ["record"])

    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    chars = documents.agg(F.sum(F.length("text"))).first()[0] or 0
    with small_batches(documents.sparkSession):
        (documents.repartitionByRange(1 + chars // FILE_CHARS, "doc_id").sortWithinPartitions("doc_id")
         .mapInArrow(tidy(encoded), "record binary").select(F.col("record").cast("string")).write.text(f"{folder}/records"))
    _index(documents.sparkSession, folder).write.parquet(f"{folder}/index")


def _shard(path: str) -> int:
    return int(re.search(r"part-(\d+)", path)[1])


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{folder}/records")
            .select("path", "content"))


def _index(spark: SparkSession, folder: str) -> DataFrame:
    """shard, offset, size, doc_id, n_tokens and tokens_before (in the same file) of every record."""
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows, before = [], 0
                for offset, size, payload in frames(content.as_buffer()):
                    doc_id, count = entry(payload)
                    rows.append((_shard(path), offset, size, doc_id, count, before))
                    before += count
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or
                                                 [pa.array([], pa.int64())] * 6, names)

    names = ["shard", "offset", "size", "doc_id", "n_tokens", "tokens_before"]
    return _files(spark, folder).mapInArrow(tidy(entries), ", ".join(f"{n} long" for n in names))


def read_token_files(spark: SparkSession, folder: str, seed: int | None = None) -> DataFrame:
    """Records of a folder: shard, offset, doc_id and ids (little-endian unsigned 32-bit integers).

    With a seed, the index's offsets are followed in a random order within each file, as training reads want it.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                path, content = batch.column("path")[row].as_py(), batch.column("content")[row].as_buffer()
                if seed is None:
                    found = ((offset, payload) for offset, _, payload in frames(content))
                else:
                    found = ((e["offset"], next(frames(content[e["offset"]: e["offset"] + e["size"]]))[2])
                             for e in batch.column("entries")[row].as_py())
                rows, held = [], 0
                for offset, payload in found:
                    doc_id, ids = unpack(payload)
                    rows.append((_shard(path), offset, doc_id, ids.tobytes()))
                    held += ids.nbytes
                    if held > SLICE_BYTES:
                        yield _record_batch(rows)
                        rows, held = [], 0
                yield _record_batch(rows)

    files = _files(spark, folder)
    if seed is not None:
        order = (spark.read.parquet(f"{folder}/index").groupBy("shard")
                 .agg(F.array_sort(F.collect_list(F.struct(F.xxhash64("doc_id", "offset", F.lit(seed)).alias("key"),
                                                           "offset", "size"))).alias("entries")))
        shard = F.regexp_extract("path", r"part-(\d+)", 1).cast("long")
        files = files.join(order, shard == order["shard"]).select("path", "content", "entries")
    return files.mapInArrow(tidy(records), "shard long, offset long, doc_id long, ids binary")


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                                      ["shard", "offset", "doc_id", "ids"])


def tokenize_to_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and return each document's place, length and checksum."""
    folder = new_workspace(spark, "token-files")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, data_dir, "documents"), folder, path, end_id=1)
    index = spark.read.parquet(f"{folder}/index")
    # one row per file
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("shard_start"))
    starts = index.join(shards, "shard").select("shard", "offset", (F.col("shard_start") + F.col("tokens_before")).alias("start"))
    records = read_token_files(spark, folder).select(
        "shard", "offset", "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    return records.join(starts, ["shard", "offset"]).select("doc_id", "start", "n_tokens", "ids_crc32")
