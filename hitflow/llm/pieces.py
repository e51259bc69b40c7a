"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text's symbols are merged in the order of the vocabulary's scores: an agenda holds every pair of
neighbours that forms a piece, the best pair is merged, and its new neighbours join the agenda.  A worker
merges each distinct word once, and the agendas of all new words side by side: each round takes the best pair
of every word.  Long words are cut between characters that stand together in no piece.  All parts that are new
in an Arrow batch are also encoded by the sentencepiece library and must agree.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The mark that stands for a space in pieces.
SPACE = "▁"
#: Words, and parts of words, in each of the two generations that a worker remembers.
REMEMBERED = 120_000
#: Characters from which a word is cut into parts, and up to which parts are merged side by side.
CUT, SIDE_BY_SIDE = 24, 64
#: Stands for no pair in an agenda.
_NONE = np.iinfo(np.int64).max
#: A line end, a word with the spaces before it, or a word at the start of a line.
_UNITS = re.compile(r"\n| +[^ \n]*|[^ \n]+")


class Recent(dict):
    """Forgets entries that were not looked up for long, so that a worker's memory stays bounded."""

    def __init__(self) -> None:
        super().__init__()
        self.older: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        value = self[key] = self.older[key]
        return value

    def unknown(self, keys: set[str]) -> set[str]:
        """The keys without an entry; a full generation gives way to a new one first."""
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()
        return {key for key in keys if key not in self and key not in self.older}


class PieceEncoder:
    """Encodes as the library does with the given model, without special ids."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = range(self.library.get_piece_size())
        plain = [i for i in size if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))]
        self.ids = {self.library.id_to_piece(i): i for i in plain}
        self.order = {piece: -self.library.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any("\n" in p or SPACE in p.lstrip(SPACE) for p in self.ids) or not all(map(self.library.is_byte, self.bytes)):
            raise ValueError("the vocabulary must have byte pieces, and none that spans a word's or line's end")
        self.joined = {piece[i : i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        self.names = list(map(str, size))
        self._number_symbols()
        self.words, self.parts = Recent(), Recent()  # ids as 32-bit numbers

    def _number_symbols(self) -> None:
        """Numbers pieces and characters, and lists every pair of them that forms a piece."""
        self.symbols = dict(self.ids)
        for piece in self.ids:
            for char in piece:
                self.symbols.setdefault(char, len(self.names) + len(self.symbols))
        ranks = {score: rank for rank, score in enumerate(sorted(set(self.order.values())))}
        pairs = sorted(
            (self.symbols[piece[:i]] << 32 | self.symbols[piece[i:]], ranks[self.order[piece]], number)
            for piece, number in self.ids.items()
            for i in range(1, len(piece))
            if piece[:i] in self.symbols and piece[i:] in self.symbols
        )
        self.pairs, self.ranks, self.merged = np.array(pairs or [(-1, 0, 0)], dtype=np.int64).T.copy()

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place of each pair among those that form a piece, or -1."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, at, -1)

    def merge_all(self, parts: list[str]) -> list[bytes]:
        """Ids of every part as 32-bit numbers; spaces are already marked."""
        out: list[bytes] = [b""] * len(parts)
        plain = []
        for k, part in enumerate(parts):
            if len(part) <= SIDE_BY_SIDE and all(map(self.ids.__contains__, part)):
                plain.append(k)
            else:
                out[k] = np.array(self.merge(part), dtype=np.int32).tobytes()
        lengths = np.fromiter((len(parts[k]) for k in plain), np.int64, len(plain))
        symbols = np.fromiter(map(self.symbols.__getitem__, "".join(parts[k] for k in plain)), np.int64, int(lengths.sum()))
        words = np.repeat(np.arange(len(plain)), lengths)
        # The pair that begins at each symbol, if it forms a piece.
        pairs = np.full(len(symbols), -1)
        inside = np.flatnonzero(words[1:] == words[:-1])
        pairs[inside] = self._look_up(symbols[inside], symbols[inside + 1])
        done = []
        while len(symbols):
            first = np.flatnonzero(np.diff(words, prepend=-1))
            agenda = np.where(pairs >= 0, self.ranks[pairs] << 32 | np.arange(len(pairs)), _NONE)
            best = np.minimum.reduceat(agenda, first)
            if (closed := best == _NONE).any():
                over = np.repeat(closed, np.diff(first, append=len(words)))
                done.append((words[over], symbols[over]))
                symbols, words, pairs, best = symbols[~over], words[~over], pairs[~over], best[~closed]
                best = (best & 0xFFFFFFFF) - np.cumsum(over)[best & 0xFFFFFFFF]
            else:
                best &= 0xFFFFFFFF
            if not len(best):
                break
            symbols[best] = self.merged[pairs[best]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[best + 1] = False
            symbols, words, pairs = symbols[keep], words[keep], pairs[keep]
            best -= np.arange(len(best))  # one symbol fewer for each word before
            around = np.concatenate((best - 1, best))
            around = around[(around >= 0) & (around < len(symbols))]
            pairs[around] = -1
            around = around[around + 1 < len(symbols)]
            around = around[words[around] == words[around + 1]]
            pairs[around] = self._look_up(symbols[around], symbols[around + 1])
        if done:
            words, symbols = (np.concatenate(x) for x in zip(*done))
            order = np.argsort(words, kind="stable")
            ends = np.cumsum(np.bincount(words, minlength=len(plain))) * 4
            ids, start = symbols[order].astype(np.int32).tobytes(), 0
            for k, end in zip(plain, ends.tolist()):
                out[k], start = ids[start:end], end
        return out

    def merge(self, unit: str) -> list[int]:
        """Ids of one text in which spaces are already marked."""
        parts: list[str] = list(unit)
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        order, end, agenda = self.order, len(parts), []
        for left in range(end - 1):
            if (rank := order.get(parts[left] + parts[left + 1])) is not None:
                agenda.append((rank, left, left + 1, 2))
        heapq.heapify(agenda)
        while agenda:
            _, left, right, size = heapq.heappop(agenda)
            if not parts[left] or not parts[right] or len(parts[left]) + len(parts[right]) != size:
                continue  # one of the two was merged since
            parts[left] += parts[right]
            parts[right] = ""
            after[left] = after[right]
            if after[left] < end:
                before[after[left]] = left
            for a, b in ((before[left], left), (left, after[left])):
                if a >= 0 and b < end and (rank := order.get(piece := parts[a] + parts[b])) is not None:
                    heapq.heappush(agenda, (rank, a, b, len(piece)))
        out: list[int] = []
        for part in parts:
            if part in self.ids:
                out.append(self.ids[part])
            elif part:
                out.extend(self.bytes[b] for b in part.encode())
        return out

    def cut(self, word: str) -> list[str]:
        """The parts of a word that no piece joins."""
        places = [0, *(i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.joined), len(word)]
        return [word[a:b] for a, b in zip(places, places[1:])]

    def _merge_checked(self, parts: list[str]) -> list[bytes]:
        """As merge_all; the library must agree."""
        # A line end in front keeps the library from adding its own space to the part: two more ids.
        checks = self.library.encode(["\n" + part for part in parts], num_threads=1) if parts else []
        found = self.merge_all(parts)
        if b"".join(found) != array("i", chain.from_iterable(check[2:] for check in checks)).tobytes():
            part = next(p for p, ids, check in zip(parts, found, checks) if ids != array("i", check[2:]).tobytes())
            raise ValueError(f"{part!r} was not merged as the library does")
        return found

    def _learn(self, words: set[str]) -> None:
        """Merges new words."""
        new = list(self.words.unknown(words))
        short = [word for word in new if len(word) <= CUT]
        self.words.update(zip(short, self._merge_checked([word.replace(" ", SPACE) for word in short])))
        cuts = {word: self.cut(word.replace(" ", SPACE)) for word in new if len(word) > CUT}
        parts = list(self.parts.unknown(set(chain.from_iterable(cuts.values()))))
        self.parts.update(zip(parts, self._merge_checked(parts)))
        for word, cut in cuts.items():
            self.words[word] = b"".join(map(self.parts.__getitem__, cut))

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text."""
        found = [_UNITS.findall(" " + text.replace(SPACE, " ")) if text else [] for text in texts]
        self._learn(set(chain.from_iterable(found)))
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), dtype=np.int32) for words in found]

    def encode(self, text: str) -> np.ndarray:
        """The text's ids."""
        return self.encode_all([text])[0]


_encoders: dict[str, PieceEncoder] = {}


def piece_encoder(model: bytes) -> PieceEncoder:
    """The worker's encoder for a model; it lasts from task to task."""
    key = hashlib.sha256(model).hexdigest()
    if key not in _encoders:
        _encoders[key] = PieceEncoder(model)
    return _encoders[key]


def encode_pieces(docs: DataFrame, model_file: str, carry: list[str] | None = None, text: str = "text", digests: bool = False) -> DataFrame:
    """(row, ids, decoded): each document's columns, its ids, and the text that these give when decoded.

    With `digests`, ids and decoded text are replaced by n_tokens, ids_sha256 and decoded_sha256.  A null or
    empty text has no ids.  Every row is encoded on its own, whole.
    """
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model.value)
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch = whole.slice(at, 256)
                columns: tuple[list, ...] = ([], [], [])
                for ids in encoder.encode_all([text or "" for text in batch.column(1).to_pylist()]):
                    listed = ids.tolist()
                    decoded = encoder.library.decode(listed)
                    if digests:
                        joined = ",".join(map(encoder.names.__getitem__, listed))
                        found = len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in (joined, decoded))
                    else:
                        found = len(ids), ids, decoded
                    for column, value in zip(columns, found):
                        column.append(value)
                kinds = (pa.int64(), pa.string(), pa.string()) if digests else (pa.int64(), pa.list_(pa.int32()), pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)], names=names)
            pa.default_memory_pool().release_unused()

    own = F.struct(*[docs[c] for c in carry or docs.columns if c != text])
    rows = docs.select(own.alias("row"), docs[text].alias("text"))
    names = ["row", "n_tokens", *(("ids_sha256", "decoded_sha256") if digests else ("ids", "decoded"))]
    kinds = "ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>, decoded string"
    return rows.mapInArrow(encode, f"row {rows.schema['row'].dataType.simpleString()}, n_tokens long, {kinds}")


def default_model() -> str:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def run_piece_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of ids and digests of ids and decoded text of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return encode_pieces(docs, default_model(), ["doc_id"], digests=True).select("row.doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
