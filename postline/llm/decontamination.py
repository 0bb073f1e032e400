"""Finds documents that contain benchmark items.

The items form a BM25 index whose terms are five-word shingles. Every passage
of every document is a query; block-max WAND skips the items that cannot
reach the threshold. The threshold of an item is the least score that the
required share of its shingles can give, so no true match is missed. The
retrieved items are then compared with the passage word by word.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.llm.columns import open_table, per_value

#: Letters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = ("\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff"
            "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff")
HAS_UNSPACED = re.compile(f"[{UNSPACED}]").search
SPACED_WORDS = re.compile(r"\w+").findall
MIXED_WORDS = re.compile(rf"[^\W{UNSPACED}]+|(?=\w)[{UNSPACED}]").findall
SHINGLE = 5
#: Words on either side of a short question among which its answer is looked for, besides the answer's own length.
NEAR = 30
OVERLAP = 0.8
K1, B = 1.2, 0.75
BLOCK = 64
#: Characters of benchmark text indexed and sent to the tasks at once; larger benchmarks take several passes.
INDEX_CHARS = 32 << 20


def words_of(text: str | None) -> list[str]:
    """The words of a text in lower case; scripts without spaces are cut into characters."""
    text = (text or "").lower()
    return MIXED_WORDS(text) if not text.isascii() and HAS_UNSPACED(text) else SPACED_WORDS(text)


def shingles(words: list[str]) -> list[tuple[str, ...]]:
    """Every run of five words; a shorter text is one shingle, a text without words has none."""
    size = min(SHINGLE, len(words))
    return list(zip(*(words[i:] for i in range(size)), strict=False))


class ItemIndex:
    """An inverted index of benchmark items; scores are divided by each item's threshold.

    items: (id, question, answer). An item matches a passage that holds at
    least ``overlap`` of its question's shingles and of its answer's words.
    A question of fewer than five words must stand there whole, with its answer
    near it; without an answer to confirm it, it is too common to search for.
    """

    def __init__(self, items: list[tuple[int, str, str | None]], overlap: float = OVERLAP) -> None:
        self.ids, self.questions, self.answers, self.overlap = [], [], [], overlap
        self.longest = SHINGLE
        for item_id, question, answer in items:
            words, answer_words = words_of(question), words_of(answer)
            if len(words) >= SHINGLE or (words and answer_words):
                self.ids.append(item_id)
                self.questions.append(Counter(shingles(words)))
                self.answers.append(frozenset(answer_words))
                self.longest = max(self.longest, len(words) + len(answer_words) + NEAR * (len(words) < SHINGLE))
        n = len(self.ids)
        frequency = Counter(chain.from_iterable(self.questions))
        mean = sum(q.total() for q in self.questions) / max(n, 1)
        lists: dict[tuple[str, ...], list[tuple[int, float]]] = defaultdict(list)
        for at, question in enumerate(self.questions):
            norm = K1 * (1 - B + B * question.total() / mean)
            score = {t: math.log(1 + (n - frequency[t] + 0.5) / (frequency[t] + 0.5)) * tf * (K1 + 1) / (tf + norm)
                     for t, tf in question.items()}
            needed = math.ceil(overlap * len(score) - 1e-9)
            threshold = sum(sorted(score.values())[:needed]) * (1 - 1e-9)
            for term, value in score.items():
                lists[term].append((at, value / threshold))
        #: per term: item positions, scores, and the highest score of each block
        self.postings = {t: ([i for i, _ in p], [s for _, s in p],
                             [max(s for _, s in p[k:k + BLOCK]) for k in range(0, len(p), BLOCK)])
                         for t, p in lists.items()}
        self.highest = {t: max(p[2]) for t, p in self.postings.items()}
        self.sizes = sorted({len(t) for t in self.postings})
        self.vocabulary = {w: i + 1 for i, w in enumerate(sorted(set(chain.from_iterable(self.postings))))}

    def retrieve(self, terms: set[tuple[str, ...]]) -> list[int]:
        """Positions of all items that score 1 or more for the terms of a passage."""
        cursors = [[self.postings[t][0][0], 0, t] for t in terms if t in self.postings]
        found = []
        while cursors:
            cursors.sort(key=lambda c: c[0])
            bound, pivot = 0.0, None
            for k, (_, _, term) in enumerate(cursors):
                bound += self.highest[term]
                if bound >= 1:
                    pivot = k
                    break
            if pivot is None:
                break
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            ahead = cursors[:pivot + 1]
            for c in ahead:  # move to the block and posting that may hold the item
                c[1] = bisect_left(self.postings[c[2]][0], item, c[1])
            inside = [c for c in ahead if c[1] < len(self.postings[c[2]][0])]
            if sum(self.postings[t][2][at // BLOCK] for _, at, t in inside) >= 1:
                here = [c for c in inside if self.postings[c[2]][0][c[1]] == item]
                if sum(self.postings[t][1][at] for _, at, t in here) >= 1:
                    found.append(item)
                beyond = item + 1
            else:  # no item can reach the threshold before one of these blocks ends
                ends = [self.postings[t][0][min(len(self.postings[t][0]), (at // BLOCK + 1) * BLOCK) - 1] + 1
                        for _, at, t in inside]
                beyond = max(item + 1, min([*ends, *(c[0] for c in cursors[pivot + 1:pivot + 2])], default=item + 1))
            for c in ahead:
                c[1] = bisect_left(self.postings[c[2]][0], beyond, c[1])
                c[0] = self.postings[c[2]][0][c[1]] if c[1] < len(self.postings[c[2]][0]) else -1
            cursors = [c for c in cursors if c[0] >= 0]
        return found

    def verified(self, at: int, terms: dict[tuple[str, ...], list[int]], words: list[str]) -> bool:
        """Whether a passage holds enough of an item's question and answer. terms: where each shingle starts."""
        question, answer = self.questions[at], self.answers[at]
        needed = self.overlap * len(answer) - 1e-9
        term = next(iter(question))
        if len(term) < SHINGLE:
            reach = NEAR + len(answer)
            return any(len(answer.intersection(words[max(0, s - reach):s] + words[s + len(term):s + len(term) + reach]))
                       >= needed for s in terms.get(term, ()))
        shared = sum(t in terms for t in question)
        return shared >= self.overlap * len(question) - 1e-9 and len(answer.intersection(words)) >= needed

    def leaks(self, words: list[str], starts: list[tuple[int, int]]) -> set[int]:
        """Ids of the items in a document, given start and size of its shingles of known words, in order.

        Passages are twice as long as the longest item and start one such
        length apart, so each item lies whole in one of them.
        """
        found: set[int] = set()
        step = self.longest
        for passage in sorted({k for s, _ in starts for k in (s // step, s // step - 1) if k >= 0}):
            first, end = passage * step, (passage + 2) * step
            terms: dict[tuple[str, ...], list[int]] = defaultdict(list)
            for s, size in starts[bisect_left(starts, (first, 0)):bisect_left(starts, (end, 0))]:
                if s + size <= end:
                    terms[tuple(words[s:s + size])].append(s - first)
            found.update(self.ids[i] for i in self.retrieve(terms.keys()) if self.verified(i, terms, words[first:end]))
        return found


def find_leaks(index: ItemIndex, texts: list[str | None]) -> list[list[int]]:
    """Ids of the items that each text contains, in ascending order.

    Most texts share no shingle with any item. Words are numbered and runs of
    numbers hashed together to set those texts aside.
    """
    number = index.vocabulary.get
    weights = np.array([pow(0x9E3779B97F4A7C15, k, 2**64) for k in range(SHINGLE)], np.uint64)
    known = {size: np.array(sorted({sum(number(w) * int(weights[k]) for k, w in enumerate(t)) % 2**64
                                    for t in index.postings if len(t) == size}), np.uint64) for size in index.sizes}
    out = []
    for text in texts:
        words = words_of(text)
        numbers = np.fromiter((number(w, 0) for w in words), np.uint64, len(words)) if known else []
        starts: list[tuple[int, int]] = []
        for size, hashes_known in known.items():
            if len(words) >= size:
                hashes = sum(numbers[k:len(words) - size + 1 + k] * weights[k] for k in range(size))
                at = np.minimum(np.searchsorted(hashes_known, hashes), len(hashes_known) - 1)
                starts += [(s, size) for s in np.flatnonzero(hashes_known[at] == hashes).tolist()]
        out.append(sorted(index.leaks(words, sorted(starts))) if starts else [])
    return out


def add_leaks(df: DataFrame, items: DataFrame, text: str = "text", result: str = "leaked_items",
              overlap: float = OVERLAP) -> DataFrame:
    """Add the ids of the benchmark items that each whole text contains.

    items: item_id, text (the question), and optionally answer. Items reach
    the tasks in blocks of about INDEX_CHARS characters, so a benchmark of any
    size fits. Null and empty texts contain no item; equal items are all
    reported. An existing column named ``result`` is replaced.
    """
    answer = F.col("answer") if "answer" in items.columns else F.lit(None).cast("string")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").alias("question"),
                         answer.alias("answer")).where("item_id is not null")
    size = items.agg(F.sum(F.length(F.concat_ws(" ", "question", "answer")))).first()[0] or 0
    n_blocks = size // INDEX_CHARS + 1
    block = F.pmod(F.xxhash64("item_id"), F.lit(n_blocks))
    leaked = []
    for k in range(n_blocks):
        rows = [tuple(r) for r in items.where(block == k).collect()]

        def prepare(rows=rows):
            index = ItemIndex(rows, overlap)
            return lambda texts: pa.array(find_leaks(index, texts), pa.list_(pa.int64()))
        leaked.append(per_value(prepare, "array<long>")(F.col(text)))
    return df.withColumn(result, F.sort_array(F.array_distinct(F.concat(*leaked))))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each document and benchmark item that it contains."""
    docs = open_table(spark, data_dir, "documents").select("doc_id", "text")
    found = add_leaks(docs, open_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaked_items").alias("item_id"))
