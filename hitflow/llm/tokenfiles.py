"""Token ids in Arrow files of equal-length sequences.

Documents are dealt out by ranges of their ids; each task writes one Arrow IPC file.  A file's documents
follow each other in one stream of ids, cut into sequences of equal length: a fixed-size list of ids and a
fixed-size list of flags that tell ids from the padding at the end.  Lists of one size need no offsets, so
any sequence, or any place in the stream, is found in a memory-mapped file without reading or copying the
rest.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitflow.llm.workspace import Workspace

#: Ids in a sequence, and sequences in a record batch.
SEQUENCE, BATCH = 2048, 512
#: Distinct words that a worker remembers before it starts anew.
REMEMBERED_WORDS = 1_200_000
#: Marks that never share a token with a letter before them.
_MARKS = ".,;:!?"
_WORDS = re.compile(r"[^ \t\n\r\x0b\x0c]+")


class WordTokenizer:
    """Encodes words with the tokenizers library and remembers them.

    Only for tokenizers that drop white space and case, and join neither words nor letters and marks.
    """

    def __init__(self, definition: str):
        # Tasks already keep all cores busy; the library's own threads would only get in their way.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        self.kind = np.uint16 if self.library.get_vocab_size() <= 1 << 16 else np.uint32
        self.code = np.dtype(self.kind).char
        self.seen: dict[str, bytes] = {}

    def _learn(self, units: list[str]) -> None:
        """Encodes new words; a capital in front and marks behind do not make a word new."""
        if len(self.seen) > REMEMBERED_WORDS:
            self.seen.clear()
        cores = {}
        for unit in set(units).difference(self.seen):
            core = unit.rstrip(_MARKS)
            core = core if core[-1:].isalnum() else unit
            cores[unit] = core[:1].lower() + core[1:] if core[:1].isascii() else core
        new = list({part for unit, core in cores.items() for part in (core, unit[len(core) :])}.difference(self.seen))
        for part, found in zip(new, self.library.encode_batch_fast(new, add_special_tokens=False)):
            self.seen[part] = array(self.code, found.ids).tobytes()
        for unit, core in cores.items():
            self.seen[unit] = self.seen[core] + self.seen[unit[len(core) :]]

    def encode(self, text: str) -> bytes:
        """The text's ids as consecutive little-endian numbers."""
        # str.split also parts at these four, which are no white space to the tokenizer.
        units = _WORDS.findall(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()
        try:
            return b"".join(map(self.seen.__getitem__, units))
        except KeyError:
            self._learn(units)
            return b"".join(map(self.seen.__getitem__, units))


_tokenizers: dict[str, WordTokenizer] = {}


def word_tokenizer(definition: str) -> WordTokenizer:
    """The worker's tokenizer for a definition; it lasts from task to task."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _tokenizers:
        _tokenizers[key] = WordTokenizer(definition)
    return _tokenizers[key]


class SequenceWriter:
    """Writes a stream of ids as sequences of one length."""

    def __init__(self, sink, kind):
        self.kind, self.held, self.size = np.dtype(kind), [], 0
        fields = [("ids", pa.list_(pa.from_numpy_dtype(self.kind), SEQUENCE)), ("mask", pa.list_(pa.bool_(), SEQUENCE))]
        self.file = pa.ipc.new_file(sink, pa.schema(fields))

    def add(self, ids: bytes) -> None:
        self.held.append(ids)
        self.size += len(ids) // self.kind.itemsize
        if self.size >= SEQUENCE * BATCH:
            self._write(self.size // (SEQUENCE * BATCH) * BATCH)

    def _write(self, rows: int) -> None:
        ids = np.frombuffer(b"".join(self.held), dtype=self.kind)
        for at in range(0, rows, BATCH):
            count = min(BATCH, rows - at)
            part = ids[at * SEQUENCE : (at + count) * SEQUENCE]
            mask = np.ones(count * SEQUENCE, dtype=bool)
            mask[len(part) :] = False
            part = np.concatenate((part, np.zeros(count * SEQUENCE - len(part), dtype=self.kind)))
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), SEQUENCE) for x in (part, mask)]
            self.file.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.file_schema(lists)))
        rest = ids[rows * SEQUENCE :]
        self.held, self.size = ([rest.tobytes()] if len(rest) else []), len(rest)

    @staticmethod
    def file_schema(lists) -> pa.Schema:
        return pa.schema([("ids", lists[0].type), ("mask", lists[1].type)])

    def close(self) -> None:
        if self.size:
            self._write(-(-self.size // SEQUENCE))
        self.file.close()


class SequenceReader:
    """Ids from any place of a file's stream."""

    def __init__(self, path: str):
        system, inner = pa.fs.FileSystem.from_uri(path)
        local = isinstance(system, pa.fs.LocalFileSystem)
        self.source = pa.memory_map(inner) if local else system.open_input_file(inner)
        self.file = pa.ipc.open_file(self.source)
        self.at, self.batch = -1, (np.zeros(0), np.zeros(0))

    def _load(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        if k != self.at:
            batch = self.file.get_batch(k)
            ids, mask = (batch.column(c).flatten() for c in (0, 1))
            self.at, self.batch = k, (ids.to_numpy(), mask)
        return self.batch

    def read(self, start: int, count: int) -> np.ndarray:
        parts, size = [], SEQUENCE * BATCH
        while count > 0:
            ids, mask = self._load(start // size)
            part = ids[start % size : start % size + count]
            if not len(part) or not mask[start % size + len(part) - 1].as_py():
                raise ValueError("the stream ends before the ids asked for")
            parts.append(part)
            start, count = start + len(part), count - len(part)
        return np.concatenate(parts) if len(parts) != 1 else parts[0]


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Writes the ids of all documents in the order of their ids and returns (part, file, doc_id, at, n_tokens).

    `at` is a document's place in its file's stream and `part` the file's place among all.  Each document
    ends with `end_id`; a null text has nothing else.  Repeated ids stay side by side.  A task that runs
    again writes another file, and only files of finished tasks are named in the result.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokenizer, part, at, writer = word_tokenizer(definition.value), TaskContext.get().partitionId(), 0, None
        end = np.array([end_id], dtype=tokenizer.kind).tobytes()
        path = f"{folder}/part-{part:05d}-{uuid.uuid4().hex}.arrow"
        for batch in batches:
            if writer is None:
                system, inner = pa.fs.FileSystem.from_uri(path)
                system.create_dir(os.path.dirname(inner), recursive=True)
                sink = system.open_output_stream(inner)
                writer = SequenceWriter(sink, tokenizer.kind)
            starts, counts = [], []
            for value in batch.column(1):
                ids = tokenizer.encode(value.as_py() or "") + end
                writer.add(ids)
                starts.append(at)
                counts.append(len(ids) // writer.kind.itemsize)
                at += counts[-1]
            names = ["part", "file", "doc_id", "at", "n_tokens"]
            own = [pa.array([part] * len(batch), pa.int32()), pa.array([path] * len(batch)), batch.column(0)]
            yield pa.RecordBatch.from_arrays([*own, pa.array(starts, pa.int64()), pa.array(counts, pa.int64())], names=names)
        if writer is not None:
            writer.close()
            sink.close()

    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return rows.mapInArrow(write, "part int, file string, doc_id long, at long, n_tokens long")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the checksum of each document's ids, as 32-bit numbers, read back from its file."""
    path, reader = None, None
    for batch in batches:
        sums = []
        for file, at, count in zip(*(batch.column(c).to_pylist() for c in ("file", "at", "n_tokens"))):
            if file != path:
                path, reader = file, SequenceReader(file)
            sums.append(zlib.crc32(reader.read(at, count).astype("<u4").tobytes()))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("part", "doc_id", "at", "n_tokens")), pa.array(sums, pa.int64())], names=["part", "doc_id", "at", "n_tokens", "ids_crc32"])


def read_checksums(index: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of written documents; `start` counts the ids of all before it."""
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("held"))  # a row for each file
    before = F.sum("held").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select(F.col("part").alias("of"), F.coalesce(before, F.lit(0)).alias("before"))
    found = index.mapInArrow(_checksums, "part int, doc_id long, at long, n_tokens long, ids_crc32 long")
    return found.join(F.broadcast(files), F.col("part") == F.col("of")).select(
        "doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"
    )


def run_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes the `documents` table's ids to files and returns each document's place and checksum in them."""
    space = Workspace(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return read_checksums(space.keep(write_token_files(docs, tokenizer, space.path("files"), end_id=2), "index"))
