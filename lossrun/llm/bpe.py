"""Byte-level BPE encoding and decoding with a contiguous rank array.

A word is held as an array of parts with the merge ranks of neighbouring parts
beside it.  The smallest rank is found by a scan, its boundary deleted, and the
two ranks next to it refreshed, until no neighbours can merge.  For short words
this beats any cleverer structure; long ones use a heap over linked parts.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.llm.tables import read_table

#: How the byte-level vocabulary files split text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_50k.json"
#: Words of more bytes than this are merged with a heap.
SHORT_WORD_BYTES = 128
#: Encoded words that a task remembers, and the longest of them in characters.
REMEMBERED_WORDS, REMEMBERED_CHARS = 50_000, 40
#: Ids are handed over once about this many are held.
HELD_IDS = 1 << 18
#: Texts are cut into pieces of about this many characters, at ends of words.
PIECE_CHARS = 1 << 19

_NONE = 1 << 40


def _byte_characters() -> list[str]:
    """The character that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class BytePairCodec:
    """Encodes and decodes text by the contents of a ``tokenizers`` JSON file."""

    def __init__(self, file_text: str):
        spec = json.loads(file_text)
        ids = spec["model"]["vocab"]
        of_byte = _byte_characters()
        byte_of = {ord(c): b for b, c in enumerate(of_byte)}
        self._first = [ids[c] for c in of_byte]
        # The rank of each pair of ids that merges, and the id that each rank's merge gives.
        self._ranks, self._merged = {}, []
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self._ranks[ids[left] << 20 | ids[right]] = rank
            self._merged.append(ids[left + right])
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._bytes = [b""] * (max([*ids.values(), *self._special.values()]) + 1)
        for token, i in ids.items():
            self._bytes[i] = token.translate(byte_of).encode("latin-1") if token not in self._special else token.encode()
        for token, i in self._special.items():
            self._bytes[i] = token.encode()
        self._words = regex.compile(WORDS)
        self._cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self._special, key=len, reverse=True))) + ")") if self._special else None
        self._known: dict[str, bytes] = {}

    def _merge_short(self, parts: list[int]) -> list[int]:
        rank, merged = self._ranks.get, self._merged
        ranks = [rank(a << 20 | b, _NONE) for a, b in zip(parts, parts[1:], strict=False)]
        while ranks and (least := min(ranks)) < _NONE:
            i = ranks.index(least)
            parts[i] = merged[least]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1] << 20 | parts[i], _NONE)
            if i < len(ranks):
                ranks[i] = rank(parts[i] << 20 | parts[i + 1], _NONE)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        n, rank = len(parts), self._ranks.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, parts[i], parts[i + 1]) for i in range(n - 1) if (r := rank(parts[i] << 20 | parts[i + 1], _NONE)) < _NONE]
        heapq.heapify(heap)
        while heap:
            least, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= n or parts[j] != right:
                continue
            parts[i], parts[j] = self._merged[least], -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (r := rank(parts[a] << 20 | parts[b], _NONE)) < _NONE:
                    heapq.heappush(heap, (r, a, parts[a], parts[b]))
        return [p for p in parts if p >= 0]

    def _word(self, word: str) -> bytes:
        """Ids of one word as little-endian unsigned 32-bit integers."""
        parts = [self._first[b] for b in word.encode()]
        merged = self._merge_short(parts) if len(parts) <= SHORT_WORD_BYTES else self._merge_long(parts)
        out = struct.pack(f"<{len(merged)}I", *merged)
        if len(word) <= REMEMBERED_CHARS:
            if len(self._known) >= REMEMBERED_WORDS:
                self._known.clear()
            self._known[word] = out
        return out

    def encode_pieces(self, text: str) -> Iterator[bytes]:
        """Ids of the text, piece by piece, as little-endian unsigned 32-bit integers.

        A text may be cut wherever white space follows another character:
        no word spans such a place.
        """
        for part in self._cut.split(text) if self._cut else [text]:
            if part in self._special:
                yield np.array([self._special[part]], "<u4").tobytes()
                continue
            at = 0
            while at < len(part):
                gap = _GAP.search(part, at + PIECE_CHARS) if len(part) - at > PIECE_CHARS else None
                end = gap.start() if gap else len(part)
                known, word = self._known.get, self._word
                yield b"".join([known(w) or word(w) for w in self._words.findall(part, at, end)])
                at = end

    def encode(self, text: str) -> np.ndarray:
        """Token ids of the text."""
        return np.frombuffer(b"".join(self.encode_pieces(text)), "<u4")

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        """UTF-8 bytes that the ids stand for."""
        return b"".join(map(self._bytes.__getitem__, ids.tolist()))

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids stand for; ids that cut a character give replacement characters."""
        return self.decode_bytes(ids).decode("utf-8", "replace")


_GAP = regex.compile(r"(?<=\S)\s")


def _digests(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(shared.value)
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                n, ids_hash, text_hash = 0, hashlib.sha256(), hashlib.sha256()
                for piece in codec.encode_pieces(value.as_py() or ""):
                    n += len(piece) // 4
                    ids_hash.update(piece)
                    # Pieces end between characters, so each decodes on its own.
                    text_hash.update(codec.decode(np.frombuffer(piece, "<u4")).encode())
                rows.append((n, ids_hash.hexdigest(), text_hash.hexdigest()))
            n, ids_hex, text_hex = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(ids_hex, pa.string()), pa.array(text_hex, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return digest


def _encoder(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(shared.value)
        for batch in batches:
            start, size, ids = 0, 0, []
            for i, value in enumerate(batch.column("text"), 1):
                ids.append(codec.encode(value.as_py() or "").view(np.int32))
                size += len(ids[-1])
                if size >= HELD_IDS or i == len(batch):
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, i - start), pa.array(ids, pa.list_(pa.int32()))], names=["doc_id", "ids"])
                    start, size, ids = i, 0, []

    return encode


def _vocabulary(spark: SparkSession, folder: str | None):
    """The vocabulary file's text, sent to every executor (a file of about 1.5 MB)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def _texts(docs: DataFrame) -> tuple[DataFrame, str]:
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return docs, docs.schema["doc_id"].dataType.simpleString()


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, ids) for every row of ``docs`` (doc_id, text); a NULL text has no ids."""
    docs, kind = _texts(docs)
    return docs.mapInArrow(_encoder(_vocabulary(docs.sparkSession, tokenizer_dir)), f"doc_id {kind}, ids array<int>")


def round_trip(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every text: (doc_id, n_tokens, ids_sha256, decoded_sha256).

    Every row of ``docs`` (doc_id, text) gives one row; a NULL text counts as
    empty.  ``ids_sha256`` is taken over the ids as little-endian unsigned 32-bit
    integers, ``decoded_sha256`` over the decoded text in UTF-8.
    """
    docs, kind = _texts(docs)
    return docs.mapInArrow(_digests(_vocabulary(docs.sparkSession, tokenizer_dir)), f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def tokens_table(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and round-trip digests of the whole ``documents`` table."""
    return round_trip(read_table(spark, root, "documents"))
