"""Token counts of a unigram tokenizer, without building the tokens.

Aho-Corasick lists every vocabulary piece in a word; dynamic programming over
their ends keeps the best score and the number of pieces on that path. Ties go
to the piece that starts first, as in unigram tokenizers, which replace a
path only by a strictly better one.
"""

from __future__ import annotations

import math
import os

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.llm.columns import open_table, per_value

SPACE = "▁"
VOCABULARY = "piece_bpe_32k.model"
#: How far an unknown character scores below the worst piece.
UNKNOWN_PENALTY = 10.0
CACHE_SIZE, CACHED_LENGTH = 1 << 19, 64


class PieceCounter(dict):
    """Piece counts by word; a missing word is counted on first use.

    ``byte_fallback``: an unknown character counts as its UTF-8 bytes;
    otherwise a run of unknown characters counts as one piece.
    """

    def __init__(self, pieces: dict[str, float], byte_fallback: bool = True) -> None:
        super().__init__()
        self.pieces = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(pieces.values()) - UNKNOWN_PENALTY
        self.byte_fallback = byte_fallback

    def __missing__(self, word: str) -> int:
        n = self.count_word(SPACE + word)
        if len(word) <= CACHED_LENGTH:
            self[word] = n
        return n

    def count_word(self, word: str) -> int:
        """Pieces on the best path through ``word``.

        For each end, matches come longest first, that is by ascending start,
        and the unknown character comes last.
        """
        score, count, unknown = [0.0], [0], [False]
        matches = self.pieces.iter(word)
        last, match = next(matches, (len(word), None))
        for end in range(len(word)):
            best, at, single = -math.inf, -1, False
            while last == end:
                length, gain = match
                single |= length == 1
                if (total := score[end + 1 - length] + gain) > best:
                    best, at = total, end + 1 - length
                last, match = next(matches, (len(word), None))
            is_unknown = not single and score[end] + self.unknown > best
            if is_unknown:
                best, at = score[end] + self.unknown, end
            if not is_unknown:
                more = 1
            elif self.byte_fallback:
                more = len(word[end].encode())
            else:
                more = int(not unknown[end])
            score.append(best)
            count.append(count[at] + more)
            unknown.append(is_unknown)
        return count[-1]

    def count(self, text: str) -> int:
        """Pieces of a text whose words start at spaces; the first word gets a space of its own."""
        if len(self) > CACHE_SIZE:
            self.clear()
        words = text.replace(" ", SPACE).split(SPACE)
        return sum(map(self.__getitem__, words[1:] if not words[0] else words))


def zipf_pieces(path: str) -> dict[str, float]:
    """The ordinary pieces of a sentencepiece model, scored as log-frequencies under Zipf's law.

    A BPE model stores merge order instead of frequencies; the n-th piece gets
    the score -log(n + 1).
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = (model.is_unknown, model.is_control, model.is_byte, model.is_unused)
    plain = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not any(f(i) for f in special)]
    return {piece: -math.log(n + 2) for n, piece in enumerate(plain)}


def add_token_count(df: DataFrame, pieces: dict[str, float], text: str = "text", result: str = "n_tokens",
                    byte_fallback: bool = True) -> DataFrame:
    """Add the number of unigram pieces of each whole text.

    A null or empty text counts 0. An existing column named ``result`` is
    replaced.
    """
    def prepare():
        count = PieceCounter(pieces, byte_fallback).count
        return lambda texts: pa.array([count(t) if t else 0 for t in texts], pa.int64())
    return df.withColumn(result, per_value(prepare, "long")(F.col(text)))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of unigram tokens, to size training runs."""
    pieces = zipf_pieces(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return add_token_count(open_table(spark, data_dir, "documents").select("doc_id", "text"), pieces).select(
        "doc_id", "n_tokens")
