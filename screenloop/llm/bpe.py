"""Byte-pair encoding and decoding with a given word-end vocabulary.

The encoder doesn't replay merges. It takes the longest token at each position of a word, found
by an Aho-Corasick automaton, and accepts it if it is compatible with the token before: two
neighbouring tokens can stand in a BPE result only if merging their joined text gives the same two
again. If no token fits, it steps back and shortens the previous one. The result equals that of
the merge rules, in time linear in the word. Decoding joins slices of one buffer by an offset
table.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenloop.llm.staging import text_blocks

NEVER = 1 << 60
#: Most recent chunks of text (twice as many at most) and pairs of tokens that a task remembers.
CACHED_CHUNKS, CACHED_PAIRS = 100_000, 200_000
BLOCK_BYTES = 1 << 20
WORD_END = "</w>"
#: Added to a symbol's code point if it ends a word, so that each symbol is one character.
FINAL = 0x10000
SEPARATORS = regex.compile("[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the others for U+0100 onwards.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(others)) for b in range(256)]


Pairs = dict[tuple[int, int], int]


def _compatible(rank: Pairs, made: dict[int, int], parts: dict[int, tuple[int, int]], left: int, right: int) -> bool:
    """Whether BPE leaves the border between two neighbouring tokens open.

    Both tokens are taken apart again, the one made last first. At each moment the tokens that
    touch the border must not be a pair that merges before either is used up elsewhere. Of
    equal pairs the leftmost merges first, so a tie counts against the right token only.
    """
    left_used, right_used = NEVER, NEVER
    while True:
        merge = rank.get((left, right), NEVER)
        if merge < left_used and merge <= right_used and merge < NEVER:
            return False
        if made[left] == made[right] == -1:
            return True
        if made[left] > made[right]:
            left_used, left = made[left], parts[left][1]
        else:
            right_used, right = made[right], parts[right][0]


class Encoder:
    """Encoder for one vocabulary, read from a tokenizer's JSON description."""

    def __init__(self, description: str) -> None:
        spec = json.loads(description)
        model = spec["model"]
        vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes = {ord(symbol): byte for byte, symbol in enumerate(byte_symbols())}
        text_of = {i: self._packed(t) for t, i in vocab.items()}
        by_text = {t: i for i, t in text_of.items()}

        # Of each token: when it is made, and from which two tokens.
        made = dict.fromkeys(text_of, -1)
        parts: dict[int, tuple[int, int]] = {}
        rank: Pairs = {}
        for at, (left, right) in enumerate(model["merges"]):
            pair = vocab[left], vocab[right]
            token = vocab[left + right]
            rank[pair] = at
            if token not in parts:
                parts[token], made[token] = pair, at
        # The cache holds the tables, not this object, which so goes as soon as its task ends.
        self.compatible = lru_cache(CACHED_PAIRS)(partial(_compatible, rank, made, parts))

        self.automaton = ahocorasick.Automaton()
        for token, text in text_of.items():
            self.automaton.add_word(text, (len(text), token))
        self.automaton.make_automaton()
        self.shorter = {
            token: next((by_text[text[:k]] for k in range(len(text) - 1, 0, -1) if text[:k] in by_text), None)
            for token, text in text_of.items()
        }
        self.sizes = {token: len(text) for token, text in text_of.items()}
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

        special = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.split_special = regex.compile(f"({special})") if special else None
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}")).findall

    def _packed(self, token: str) -> str:
        """One character for each byte; that of a word's last byte, written ``x</w>``, is raised."""
        if token.endswith(WORD_END) and token != WORD_END:
            return self._ended(token[: -len(WORD_END)].translate(self.bytes))
        return token.translate(self.bytes)

    @staticmethod
    def _ended(word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + FINAL)

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word of the split text."""
        packed = self._ended(word.encode().decode("latin-1"))
        size, sizes, shorter, compatible = len(packed), self.sizes, self.shorter, self.compatible
        longest = self.automaton.iter_long
        tokens: list[int] = []
        closed: set[int] = set()  # positions from which no way leads to the end
        at, last = 0, None
        _, (_, token) = next(longest(packed))
        while True:
            while token is not None:
                end = at + sizes[token]
                if end not in closed and (last is None or compatible(last, token)):
                    break
                token = shorter[token]
            if token is not None:
                tokens.append(token)
                if end == size:
                    return tokens
                at, last = end, token
                _, (_, token) = next(longest(packed, at))
            else:
                closed.add(at)
                token = tokens.pop()
                at -= sizes[token]
                last = tokens[-1] if tokens else None

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; the names of special tokens in it become those tokens.

        No word spans white space, so what stands between is encoded once and remembered.
        """
        ids = bytearray()
        for part in self.split_special.split(text) if self.split_special else [text]:
            if part in self.special:
                ids += array("i", [self.special[part]]).tobytes()
                continue
            # Letters are lower-cased one by one: a sigma that ends a word isn't a special case.
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            # str.split() also splits at the separators U+001C to U+001F, which are symbols here.
            for chunk in [plain] if SEPARATORS.search(plain) else plain.split():
                known = self.recent.get(chunk)
                if known is None:
                    known = self._remember(chunk)
                ids += known
        return np.frombuffer(ids, np.int32)

    def _remember(self, chunk: str) -> bytes:
        """Encode a chunk, or take it from the older half of the bounded cache."""
        if len(self.recent) >= CACHED_CHUNKS:
            self.recent, self.older = {}, self.recent
        known = self.older.get(chunk)
        if known is None:
            known = array("i", [t for word in self.words(chunk) for t in self.encode_word(word)]).tobytes()
        self.recent[chunk] = known
        return known


class Decoder:
    """Texts of all tokens in one buffer, found by an offset table."""

    def __init__(self, description: str) -> None:
        spec = json.loads(description)
        pieces = {i: t.encode() for t, i in spec["model"]["vocab"].items()}
        pieces |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        size = max(pieces) + 1
        table = [pieces.get(i, b"") + b" " for i in range(size)]
        self.buffer = np.frombuffer(b"".join(table), np.uint8)
        self.length = np.array([len(t) for t in table], np.int64)
        self.offset = np.cumsum(self.length) - self.length

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' texts, joined by a space."""
        if not len(ids):
            return ""
        sizes = self.length[ids]
        ends = np.cumsum(sizes)
        source = np.arange(ends[-1]) + np.repeat(self.offset[ids] - ends + sizes, sizes)
        return self.buffer[source[:-1]].tobytes().decode()


def _description(df: DataFrame, tokenizer_path: str) -> Broadcast[str]:
    """The vocabulary file, a few MB whatever the corpus, read on the driver."""
    with open(tokenizer_path, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def _id_type(df: DataFrame) -> str:
    return df.schema["doc_id"].dataType.simpleString()


def _encoded(encoder: Encoder, batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list[np.ndarray], pa.ListArray]]:
    """Blocks of a batch: doc_ids, token ids of each text, and the same as a column."""
    for first, texts in text_blocks(batch, "text", BLOCK_BYTES):
        ids = [encoder.encode(t.decode()) for t in texts]
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
        yield batch.column("doc_id").slice(first, len(texts)), ids, column


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode every whole text: doc_id, ``ids`` (array of int). One row per input row.

    NULL and empty texts give an empty array, repeated rows are each encoded, and other columns are
    ignored. A task builds the encoder's tables (half a second) and frees them when it ends, as Spark
    keeps its Python workers for later tasks.
    """
    description = _description(docs, tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(description.value)
        for batch in batches:
            for doc_ids, _, column in _encoded(encoder, batch):
                yield pa.RecordBatch.from_arrays([doc_ids, column], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {_id_type(docs)}, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` of :func:`encode_texts`: doc_id, ids, ``decoded``. An empty array gives ''."""
    description = _description(encoded, tokenizer_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(description.value)
        for batch in batches:
            ids = batch.column("ids")
            values, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
            texts = [decoder.decode(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), ids, pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"]
            )

    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {_id_type(encoded)}, ids array<int>, decoded string")


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode every whole text in one pass, to check a vocabulary: doc_id, ids, ``decoded``.

    Equals :func:`decode_ids` of :func:`encode_texts` with one Python process per task instead of two.
    """
    description = _description(docs, tokenizer_path)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = Encoder(description.value), Decoder(description.value)
        for batch in batches:
            for doc_ids, ids, column in _encoded(encoder, batch):
                decoded = pa.array(map(decoder.decode, ids), pa.string())
                yield pa.RecordBatch.from_arrays([doc_ids, column, decoded], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(convert, f"doc_id {_id_type(docs)}, ids array<int>, decoded string")


def with_digests(decoded: DataFrame) -> DataFrame:
    """Compact fingerprint of an encoding: doc_id, n_tokens, ids_sha256 and decoded_sha256."""
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
