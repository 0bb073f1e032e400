"""Byte-level BPE: encode text to token ids and decode ids back to bytes.

The merge ranks of a vocabulary file are written out as a sentencepiece BPE
model: each byte becomes one character, each token one piece, scored by its
negative rank, with no normalisation. sentencepiece then merges the pieces of
every pre-token; decoding maps ids back to their bytes.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.llm.columns import open_table, per_value

#: How text is cut into pre-tokens; tokens never cross these cuts.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
VOCABULARY = "byte_bpe_multi_50k.tiktoken"

PRE_TOKENS = regex.compile(SPLIT).findall
WORD_START = re.compile(r" (?=\S)")
BLANK_RUN = re.compile(r" (?!\S)").search

#: Words after which a task forgets what it has encoded.
CACHE_SIZE = 1 << 17
#: Characters cut into words together.
CHARS_AT_ONCE = 1 << 20

#: Bytes as characters: U+0100 to U+01FF, none of which sentencepiece treats specially.
AS_CHARACTERS = {b: 0x100 + b for b in range(256)}


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a vocabulary file with one base64 token and rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: bytes, varint or 32-bit float."""
    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])
    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def mapped(token: bytes) -> str:
    return token.decode("latin-1").translate(AS_CHARACTERS)


def bpe_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks of ``tokens``."""
    normal, unknown, bpe = 1, 2, 2
    pieces = [_field(1, _field(1, mapped(token).encode()) + _field(2, float(-rank)) + _field(3, normal))
              for rank, token in enumerate(tokens)]
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown)))
    no_prefix_kept_spaces_unescaped = _field(3, 0) + _field(4, 0) + _field(5, 0)
    return (b"".join(pieces) + _field(2, _field(3, bpe) + _field(4, len(pieces)))
            + _field(3, _field(1, b"identity") + no_prefix_kept_spaces_unescaped))


class Encoder:
    """Encodes batches of texts; remembers the ids of words it has seen.

    Texts are first cut at every space that stands before another character.
    The split pattern always starts a pre-token there, so each word has the
    same tokens wherever it stands.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        tokens = sorted(ranks, key=ranks.get)
        if [ranks[t] for t in tokens] != list(range(len(tokens))):
            raise ValueError("ranks must run from 0 without gaps")
        self.ranks = ranks
        self.model = sentencepiece.SentencePieceProcessor(model_proto=bpe_model(tokens))
        self.words: dict[str, bytes] = {}

    def learn(self, words: set[str]) -> None:
        """Encode words and keep their ids as 32-bit integers."""
        cut = {word: PRE_TOKENS(word) for word in words}
        ids = {}
        for piece in set(chain.from_iterable(cut.values())):
            raw = piece.encode()
            # a pre-token that is a token stays whole, even if no merge leads to it
            ids[piece] = [self.ranks[raw]] if raw in self.ranks else mapped(raw)
        merged = [piece for piece, known in ids.items() if isinstance(known, str)]
        ids.update(zip(merged, self.model.encode([ids[p] for p in merged], num_threads=1), strict=True))
        for word, pieces in cut.items():
            flat = [*chain.from_iterable(map(ids.__getitem__, pieces))]
            self.words[word] = struct.pack(f"={len(flat)}i", *flat)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text, as 32-bit integers in native byte order."""
        out, group, chars = [], [], 0
        for text in texts:
            group.append(text)
            chars += len(text)
            if chars >= CHARS_AT_ONCE:
                out += self._encode_group(group)
                group, chars = [], 0
        return out + self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> list[bytes]:
        if len(self.words) > CACHE_SIZE:
            self.words.clear()
        cut = []
        for text in texts:
            first, *rest = text.split(" ") if not BLANK_RUN(text) else WORD_START.split(text)
            cut.append([first, *map(" ".__add__, rest)])
        self.learn(set(chain.from_iterable(cut)) - self.words.keys())
        return [b"".join(map(self.words.__getitem__, words)) for words in cut]


def _id_lists(ids: list[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(offsets.astype(np.int32), np.frombuffer(b"".join(ids), np.int32))


class Tokenizer:
    """Column functions for one vocabulary; the ranks travel to the tasks with the query."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        def encoder():
            encode = Encoder(ranks).encode
            return lambda texts: _id_lists(encode([t or "" for t in texts]))

        def decoder():
            tokens = {rank: token for token, rank in ranks.items()}
            return lambda ids: b"".join(map(tokens.__getitem__, ids.tolist()))

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            one = decoder()
            for batch in batches:  # only one row's ids at a time become Python numbers
                yield pa.array([one(row.values.to_numpy()) if row.is_valid else b"" for row in batch], pa.binary())

        def both():
            encode, one = Encoder(ranks).encode, decoder()

            def apply(texts: list) -> pa.Array:
                ids = encode([t or "" for t in texts])
                return pa.StructArray.from_arrays(
                    [_id_lists(ids), pa.array([one(np.frombuffer(row, np.int32)) for row in ids], pa.binary())], ["ids", "decoded"])
            return apply

        #: string column to array<int>; null counts as empty
        self.encode = per_value(encoder, "array<int>")
        #: array<int> column to binary; null counts as empty, an unknown id is an error
        self.decode = lambda ids: F.arrow_udf(decode, "binary")(ids)
        #: string column to its ids and the bytes that these decode to, with one vocabulary a task
        self.round_trip = per_value(both, "struct<ids:array<int>,decoded:binary>")


def load_tokenizer(folder: str | None = None, name: str = VOCABULARY) -> Tokenizer:
    """The tokenizer of a vocabulary file in ``folder`` (default: environment variable TOKENIZER_DIR)."""
    return Tokenizer(read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], name)))


def add_token_ids(df: DataFrame, tokenizer: Tokenizer, text: str = "text", result: str = "ids") -> DataFrame:
    """Add the token ids of each whole text.

    A null or empty text has no ids. An existing column named ``result`` is
    replaced.
    """
    return df.withColumn(result, tokenizer.encode(F.col(text)))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count, with digests of its ids and of the bytes they decode to."""
    docs = open_table(spark, data_dir, "documents").select("doc_id", load_tokenizer().round_trip(F.col("text")).alias("r"))
    return docs.select("doc_id", F.size("r.ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("r.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("r.decoded", 256).alias("decoded_sha256"))
