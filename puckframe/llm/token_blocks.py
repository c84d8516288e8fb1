"""Token-id files of patched frame-of-reference blocks.

A file holds the ids of consecutive documents. Each block of 1,024 ids stores
their distance from the block's smallest id in as many bits as 90 % of them
need; ids that need more are exceptions, kept in a list of position and value.
An index of block starts lets a reader unpack only the blocks that it needs.

Layout, all numbers little-endian::

    packed blocks | exceptions | block index | document index | footer
"""

from __future__ import annotations

import os
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from puckframe.llm.words import text_slices
from puckframe.session import cut_lineage, read_table, scratch_dir

BLOCK_IDS = 1024
#: Share of a block's ids, in percent, that its bit width must hold.
WIDTH_PERCENTILE = 90
#: A task closes a file once it holds this many ids.
FILE_IDS = 4_000_000
SUFFIX = ".ids"
#: Bytes of text that are split into words at a time.
SLICE_BYTES = 8_000_000
#: Words whose ids a worker keeps before it starts afresh: about 130 MB.
KEPT_WORDS = 600_000

_BLOCK = np.dtype([("start", "<u8"), ("lowest", "<u4"), ("width", "u1"), ("exceptions", "<u2")])
_EXCEPTION = np.dtype([("place", "<u2"), ("value", "<u4")])
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("ids", "<u8")])
_FOOTER = np.dtype([("magic", "S8"), ("ids", "<u8"), ("blocks", "<u8"), ("exceptions", "<u8"), ("documents", "<u8")])
_MAGIC = b"PFORIDS1"


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 64 numbers below 2**width to rows of ``width`` 64-bit words."""
    words, columns = np.zeros((width, len(values)), np.uint64), np.ascontiguousarray(values.T)
    for i in range(64):
        word, bit = divmod(i * width, 64)
        if width:
            words[word] |= columns[i] << np.uint64(bit)
            if bit + width > 64:
                words[word + 1] |= columns[i] >> np.uint64(64 - bit)
    return words.T


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    columns, mask = np.zeros((64, len(words)), np.uint64), np.uint64((1 << width) - 1)
    words = np.ascontiguousarray(words.T)
    for i in range(64 if width else 0):
        word, bit = divmod(i * width, 64)
        columns[i] = words[word] >> np.uint64(bit)
        if bit + width > 64:
            columns[i] |= words[word + 1] << np.uint64(64 - bit)
    return columns.T & mask


def packed_file(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """The bytes of a file for documents with these ids, one after another."""
    count = -(-len(ids) // BLOCK_IDS)
    blocks = np.zeros(count, _BLOCK)
    padded = np.concatenate([ids, np.repeat(ids[-1:], count * BLOCK_IDS - len(ids))]).astype(np.uint64).reshape(count, BLOCK_IDS)
    blocks["lowest"] = padded.min(axis=1) if count else 0
    values = padded - blocks["lowest"].astype(np.uint64)[:, None]
    rank = BLOCK_IDS * WIDTH_PERCENTILE // 100
    usual = np.partition(values, rank, axis=1)[:, rank] if count else np.empty(0)
    widths = np.ceil(np.log2(usual.astype(float) + 1)).astype(np.uint8)
    large = values >= (np.uint64(1) << widths.astype(np.uint64))[:, None]
    exceptions = np.zeros(int(large.sum()), _EXCEPTION)
    exceptions["place"], exceptions["value"] = np.nonzero(large)[1], values[large]
    values[large] = 0
    blocks["width"], blocks["exceptions"] = widths, large.sum(axis=1)
    sizes = widths.astype(np.int64) * (BLOCK_IDS // 8)
    blocks["start"] = np.cumsum(sizes) - sizes
    body = np.empty(int(sizes.sum()) // 8, np.uint64)
    for width in np.unique(widths).tolist():
        own = np.flatnonzero(widths == width)
        packed = _pack(values[own].reshape(-1, 64), width).reshape(len(own), -1)
        body[(blocks["start"][own].astype(np.int64) // 8)[:, None] + np.arange(packed.shape[1])] = packed
    documents = np.zeros(len(doc_ids), _DOCUMENT)
    documents["doc_id"], documents["ids"] = doc_ids, lengths
    footer = np.array([(_MAGIC, len(ids), count, len(exceptions), len(documents))], _FOOTER)
    return b"".join(x.tobytes() for x in (body, exceptions, blocks, documents, footer))


class IdFile:
    """Reader of one file's bytes."""

    def __init__(self, content: bytes) -> None:
        footer = np.frombuffer(content[-_FOOTER.itemsize :], _FOOTER)[0]
        if footer["magic"] != _MAGIC:
            raise ValueError("not a token-id file")
        self.size, end = int(footer["ids"]), len(content) - _FOOTER.itemsize
        parts = []
        for kind, count in ((_DOCUMENT, footer["documents"]), (_BLOCK, footer["blocks"]), (_EXCEPTION, footer["exceptions"])):
            end -= kind.itemsize * int(count)
            parts.append(np.frombuffer(content, kind, int(count), end))
        self.documents, self.blocks, self._exceptions = parts
        self._words = np.frombuffer(content, np.uint64, end // 8)
        self._first_exception = np.concatenate([[0], np.cumsum(self.blocks["exceptions"], dtype=np.int64)])

    def ids(self, begin: int = 0, end: int | None = None) -> np.ndarray:
        """Ids from position ``begin`` up to ``end``, reading only their blocks."""
        end = self.size if end is None else min(end, self.size)
        first, last = begin // BLOCK_IDS, -(-end // BLOCK_IDS)
        blocks = self.blocks[first:last]
        values = np.zeros((len(blocks), BLOCK_IDS), np.uint64)
        for width in np.unique(blocks["width"]).tolist():
            own = np.flatnonzero(blocks["width"] == width)
            places = (blocks["start"][own].astype(np.int64) // 8)[:, None] + np.arange(width * BLOCK_IDS // 64)
            values[own] = _unpack(self._words[places].reshape(-1, width), width).reshape(len(own), -1) if width else 0
        exceptions = self._exceptions[self._first_exception[first] : self._first_exception[last]]
        values[np.repeat(np.arange(len(blocks)), blocks["exceptions"]), exceptions["place"]] = exceptions["value"]
        values += blocks["lowest"].astype(np.uint64)[:, None]
        return values.ravel()[begin - first * BLOCK_IDS : end - first * BLOCK_IDS].astype("<u4")


@lru_cache(maxsize=2)
def _tokenizer(tokenizer_json: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer_json), {}


def _encoded(texts: pa.Array, tokenizer_json: str) -> Iterator[bytes]:
    """Ids of each text as little-endian 32-bit numbers.

    The tokenizer drops white space before it merges, so words encode on their own,
    each distinct one once. It ignores case, except in its special tokens.
    """
    (tokenizer, known), texts = _tokenizer(tokenizer_json), texts.cast(pa.large_string()).fill_null("")
    texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
    for begin, end in text_slices(texts, SLICE_BYTES):
        lists = pc.ascii_split_whitespace(texts[begin:end])
        words = pc.list_flatten(lists).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(known) > KEPT_WORDS:
            known.clear()
        new = [word for word in distinct if word not in known]
        for word, found in zip(new, tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            known[word] = np.array(found.ids, "<u4").tobytes()
        packed = list(map(known.__getitem__, distinct))
        offsets = np.cumsum([0, *map(len, packed)]) // 4
        ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<u4")))
        of_words = ids.take(words.indices)
        packed = pc.list_flatten(of_words).to_numpy().tobytes()
        bounds = (4 * of_words.offsets.to_numpy().astype(np.int64)[lists.offsets.to_numpy()]).tolist()
        yield from (packed[i:j] for i, j in zip(bounds, bounds[1:]))


def write_id_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1) -> DataFrame:
    """Write the ids of all texts in ascending doc_id order; return one row per file.

    The rows hold file, first_doc_id, n_documents and n_ids. Each document ends
    with ``end_id``; a null text is empty. The tokenizer must drop white space.
    Repeated doc_ids stay side by side. An empty table writes no file. A task
    that runs again replaces its files by equal ones; unfinished files have
    hidden names, which readers skip.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        held, count, number, part = [], 0, 0, TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()

        def close() -> pa.RecordBatch:
            name = f"part-{part:06d}-{number:06d}{SUFFIX}"
            hidden = posixpath.join(root, f".{name}-{uuid.uuid4().hex}")
            doc_ids, packed = zip(*held, strict=True)
            ids = np.frombuffer(b"".join(packed), "<u4")
            with store.open_output_stream(hidden) as out:
                out.write(packed_file(np.array(doc_ids), np.array([len(x) // 4 for x in packed]), ids))
            final = posixpath.join(root, name)
            if store.get_file_info(final).type != fs.FileType.NotFound and not isinstance(store, fs.LocalFileSystem):
                store.delete_file(final)  # left by an earlier run of this task; some stores don't replace on rename
            store.move(hidden, final)
            return pa.RecordBatch.from_pylist([{"file": name, "first_doc_id": doc_ids[0], "n_documents": len(doc_ids), "n_ids": len(ids)}])

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), _encoded(batch.column(1), tokenizer_json), strict=True):
                held.append((doc_id, ids + end))
                count += len(ids) // 4 + 1
                if count >= FILE_IDS:
                    yield close()
                    held, count, number = [], 0, number + 1
        if held:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return cut_lineage(ordered.mapInArrow(write, "file string, first_doc_id long, n_documents long, n_ids long"))


def read_id_files(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """Documents of the files: doc_id, start, n_tokens, ids_crc32, file, token_ids.

    ``start`` counts the ids of all documents before it in all files; ``files``
    is what the writer returned. ``ids_crc32`` is the checksum of the ids as
    little-endian 32-bit numbers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                stored = IdFile(content.as_buffer().to_pybytes())
                ids, ends = stored.ids(), np.cumsum(stored.documents["ids"].astype(np.int64))
                starts = ends - stored.documents["ids"].astype(np.int64)
                for i in range(0, len(ends), 1000):
                    own = slice(i, i + 1000)
                    sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts[own].tolist(), ends[own].tolist(), strict=True)]
                    lists = pa.ListArray.from_arrays(pa.array(np.append(starts[own], ends[own][-1]) - starts[i], pa.int32()), pa.array(ids[starts[i] : ends[own][-1]].astype(np.int32)))
                    columns = [pa.array(stored.documents["doc_id"][own]), pa.array(starts[own]), pa.array(ends[own] - starts[own]), pa.array(sums, pa.int64()), pa.array([posixpath.basename(path.as_py())] * len(sums)), lists]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start_in_file", "n_tokens", "ids_crc32", "file", "token_ids"])

    before = Window.orderBy("first_doc_id", "file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    offsets = files.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("offset"))
    stored = spark.read.format("binaryFile").option("pathGlobFilter", f"*{SUFFIX}").load(folder).select("path", "content")
    documents = stored.mapInArrow(read, "doc_id long, start_in_file long, n_tokens long, ids_crc32 long, file string, token_ids array<int>")
    return documents.join(offsets, "file").select("doc_id", (F.col("offset") + F.col("start_in_file")).alias("start"), "n_tokens", "ids_crc32", "file", "token_ids")


def token_id_index(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token-id files and return where each one lies: doc_id, start, n_tokens, ids_crc32, file."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = scratch_dir(spark, "token-ids")
    files = write_id_files(read_table(spark, data_dir, "documents"), folder, tokenizer_file)
    if files.isEmpty():
        return spark.createDataFrame([], "doc_id long, start long, n_tokens long, ids_crc32 long, file string")
    return read_id_files(spark, folder, files).drop("token_ids")
