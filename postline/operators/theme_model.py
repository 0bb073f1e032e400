"""Themes of texts by latent Dirichlet allocation, learned in steps from parts of the texts.

This is online variational Bayes (Hoffman, Blei and Bach, 2010). In each step
Spark works out, for every text of one part, which themes its words come from,
and adds up by word how much each theme used it; the themes then move towards
these sums. Inside a task many texts are worked out at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A table of word counts: the index and the number of each distinct word of a text.
FEATURES = "features struct<indices: array<int>, values: array<double>>"
#: Texts held by a task at a time, and words of texts worked out together.
TEXTS, WORDS = 50_000, 20_000


def exp_digamma(x: np.ndarray) -> np.ndarray:
    """exp(digamma(x)) for positive x."""
    y = x + 6
    z = 1 / (y * y)
    return y * np.exp(-0.5 / y - z * (1 / 12 - z * (1 / 120 - z / 252)) - sum(1 / (x + i) for i in range(6)))


def trigamma(x: np.ndarray) -> np.ndarray:
    y = x + 6
    z = 1 / (y * y)
    return 1 / y + z / 2 + z / y * (1 / 6 - z * (1 / 30 - z / 42)) + sum(1 / (x + i) ** 2 for i in range(6))


def theme_shares(words: np.ndarray, counts: np.ndarray, use: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """How many words of each text come from each theme, with the prior added.

    words, counts: a row for each text, filled up with counts of zero; use: how
    much each theme uses each word. Each text is worked out until it settles;
    at first every third step also jumps ahead the way the last two went
    (SQUAREM, Varadhan and Roland, 2008), since many texts settle slowly.
    """
    shares = prior + counts.sum(axis=1, keepdims=True) / len(prior)
    rows, used, last, now, step = np.arange(len(words)), use[words], shares, shares.copy(), 0
    while len(rows):
        step += 1
        theme = exp_digamma(now)
        new = prior + theme * np.matmul((counts / _of_words(used, theme))[:, None, :], used)[:, 0, :]
        moving = np.abs(new - now).mean(axis=1) > 1e-3
        shares[rows] = new
        if step % 3 == 2 and step < 300:
            way = now - last
            bend = new - now - way
            far = np.sqrt((way * way).sum(axis=1, keepdims=True) / ((bend * bend).sum(axis=1, keepdims=True) + 1e-30)).clip(1, 30)
            ahead = last + 2 * far * way + far * far * bend
            new = np.where((ahead > prior).all(axis=1, keepdims=True), ahead, new)
        last, now = now, new
        if 2 * moving.sum() <= len(rows):  # settled texts stay until they are half of the rest
            rows, used, counts, last, now = rows[moving], used[moving], counts[moving], last[moving], now[moving]
    return shares


def _of_words(used: np.ndarray, theme: np.ndarray) -> np.ndarray:
    """For each word of each text, the sum over the themes it may come from."""
    return np.matmul(used, theme[:, :, None])[:, :, 0] + 1e-100


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in larger batches, so that enough texts of like length meet."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= TEXTS:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, words and counts of texts of like length, about WORDS words at a time."""
    features = batch.column("features")
    indices, values = features.field("indices"), features.field("values")
    starts = indices.offsets.to_numpy()
    # one word more, so that texts without words have one to point at
    lengths, words, counts = np.diff(starts), np.append(indices.values.to_numpy(), 0), np.append(values.values.to_numpy(), 0.0)
    order = np.argsort(lengths, kind="stable")
    like = np.ceil(4 * np.log2(np.maximum(lengths[order], 4)))
    full = np.cumsum(lengths[order]) // WORDS
    for rows in np.split(order, np.flatnonzero(np.diff(like) + np.diff(full)) + 1):
        if len(rows):
            place = np.arange(max(lengths[rows].max(), 1))
            at = np.where(place < lengths[rows, None], starts[rows, None] + place, len(words) - 1)
            yield rows, words[at], counts[at]


class ThemeModel:
    """weights: a row for each word, a column for each theme; prior: the themes' own frequency."""

    def __init__(self, vocabulary: int, themes: int, seed: int):
        self.weights = np.random.default_rng(seed).gamma(100, 1 / 100, (vocabulary, themes))
        self.prior = np.full(themes, 1 / themes)

    def fit(self, parts: list[tuple[DataFrame, int]], steps: int) -> ThemeModel:
        """Learn from the parts in turn. Each is a table of FEATURES with its number of texts."""
        texts = sum(size for _, size in parts)
        for step in range(steps):
            part, size = parts[step % len(parts)]
            use = self._use()
            sums = np.zeros((len(use) + 1, len(self.prior)))
            for word, *row in self._sums(part, use).collect():
                sums[word] = row
            rate = (1025 + step) ** -0.51
            new = 1 / len(self.prior) + sums[:-1] * use * (texts / size)
            self.weights = (1 - rate) * self.weights + rate * new
            self._move_prior(sums[-1] / size, rate)
        return self

    def _use(self) -> np.ndarray:
        return exp_digamma(self.weights) / exp_digamma(self.weights.sum(axis=0))

    def _sums(self, texts: DataFrame, use: np.ndarray) -> DataFrame:
        """By word, the sums for each theme; the row after the last word has the sums of the texts' log shares."""
        prior, names = self.prior, [f"theme{i}" for i in range(len(self.prior))]

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(use) + 1, len(prior)))
            for batch in _joined(batches):
                for _, words, counts in _blocks(batch):
                    shares = theme_shares(words, counts, use, prior)
                    theme = exp_digamma(shares)
                    parts = counts / _of_words(use[words], theme)
                    for i in range(len(prior)):
                        sums[:-1, i] += np.bincount(words.ravel(), (parts * theme[:, i, None]).ravel(), len(use))
                    sums[-1] += np.log(theme / exp_digamma(shares.sum(axis=1, keepdims=True))).sum(axis=0)
            found = np.flatnonzero(sums.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(found), *(pa.array(sums[found, i]) for i in range(len(prior)))], ["word", *names])
        rows = texts.select("features").mapInArrow(add_up, ", ".join(["word long", *(f"{name} double" for name in names)]))
        return rows.groupBy("word").agg(*(F.sum(name) for name in names))

    def _move_prior(self, log_shares: np.ndarray, rate: float) -> None:
        """One Newton step towards the prior under which the texts' shares are most likely."""
        prior = self.prior
        slope = log_shares - np.log(exp_digamma(prior) / exp_digamma(prior.sum()))
        bend = -trigamma(prior)
        common = (slope / bend).sum() / (1 / trigamma(prior.sum()) + (1 / bend).sum())
        moved = prior - rate * (slope - common) / bend
        if (moved > 0).all():
            self.prior = moved

    def sizes(self, texts: DataFrame) -> DataFrame:
        """theme, posts: the sum of ``n`` over the texts whose main theme each is; a text without words counts for the first."""
        use, prior = self._use(), self.prior

        def main(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(len(prior), int)
            for batch in _joined(batches):
                n = batch.column("n").to_numpy()
                for rows, words, counts in _blocks(batch):
                    theme = np.where(counts.any(axis=1), theme_shares(words, counts, use, prior).argmax(axis=1), 0)
                    np.add.at(sums, theme, n[rows])
            found = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(sums[found])], ["theme", "posts"])
        return texts.select("n", "features").mapInArrow(main, "theme int, posts long").groupBy("theme").agg(F.sum("posts").alias("posts"))

    def typical_words(self, count: int) -> list[list[int]]:
        """For each theme its most used words, most used first."""
        return np.argsort(-self.weights / self.weights.sum(axis=0), axis=0, kind="stable")[:count].T.tolist()
