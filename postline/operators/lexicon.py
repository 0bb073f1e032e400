"""Lexicon classifiers for sentiment, emotion and topic (the gold labels).

Tokens are the maximal runs of Unicode letters of the lower-cased English
text. A label's score is the sum of the cue-word weights over token
occurrences, so repeating a cue word adds its weight again.

- sentiment: POS when the POS score beats NEG, NEG when it is lower, else NEU.
- emotion, topic: the label with the highest positive score, ties to the
  smallest label; the fallback label (neutral / other) when nothing scores.

The lexicon is configuration: its size is checked against a bound and it
travels inside the plan as a constant hash table (word -> its weight for
each label), so scoring is a per-row expression with no join and no shuffle,
and it runs unchanged on streams. Each post's cue words are found once, and
each label's score is the sum of one place of their weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postline.functions.lookup import HashedTable
from postline.functions.text import letter_tokens

SENTIMENT, EMOTION, TOPIC = "sentiment", "emotion", "topic"
FALLBACK = {EMOTION: "neutral", TOPIC: "other"}
OUTPUT_COLUMN = {SENTIMENT: "sentiment_analysis", EMOTION: "emotion_analysis", TOPIC: "topic_detector"}

# Cue words the lexicon may hold before it must be applied as a model instead.
MAX_LEXICON_WORDS = 200_000

_CUES = "_cue_weights"


def _label_weights(rows) -> dict[tuple[str, str], int]:
    """One word's weight for each (task, label) it speaks for; repeated lexicon rows count once."""
    weights: dict = {}
    for task, label, weight in {(r["task"], r["label"], int(r["weight"])) for r in rows}:
        weights[task, label] = weights.get((task, label), 0) + weight
    return weights


class Lexicon:
    """Cue words of the given tasks as a constant hash table word -> [weight for each of ``places``]."""

    def __init__(self, table: HashedTable, places: list[tuple[str, str]]):
        self.table = table
        self.places = places

    @classmethod
    def from_table(cls, label_lexicon: DataFrame, tasks=(SENTIMENT, EMOTION, TOPIC),
                   max_words: int = MAX_LEXICON_WORDS) -> "Lexicon":
        rows = label_lexicon.where(F.col("task").isin(list(tasks)))
        found = HashedTable.from_frame(rows, None, "word", ["task", "label", "weight"], "array<bigint>",
                                       max_words, _label_weights)
        places = sorted({place for buckets in found.tables.values() for bucket in buckets
                         for weights in bucket.values() for place in weights})
        tables = {group: [{word: [weights.get(place, 0) for place in places] for word, weights in bucket.items()}
                          for bucket in buckets] for group, buckets in found.tables.items()}
        return cls(HashedTable(tables, found.buckets, found.value_type), places)

    def cues(self, text: Column) -> Column:
        """The weights of every cue word among the text's tokens, repeats kept."""
        return F.filter(F.transform(letter_tokens(text), lambda t: self.table.lookup(None, t)), lambda w: w.isNotNull())

    def labels(self, task: str) -> list[str]:
        return [label for t, label in self.places if t == task]

    def score(self, cues: Column, task: str, label: str) -> Column:
        if (task, label) not in self.places:
            return F.lit(0).cast("bigint")
        place = self.places.index((task, label))
        return F.aggregate(cues, F.lit(0).cast("bigint"), lambda acc, w: acc + w[place])

    def verdict(self, cues: Column, task: str) -> Column:
        """Sentiment: the POS score less the NEG score. Else the best label with its negated score, ties to the smallest label."""
        if task == SENTIMENT:
            return self.score(cues, task, "POS") - self.score(cues, task, "NEG")
        labels = self.labels(task) or [FALLBACK[task]]
        return F.array_min(F.array(*[F.struct((-self.score(cues, task, l)).alias("neg"), F.lit(l).alias("label")) for l in labels]))


def label_of(text_en: Column, verdict: Column, task: str) -> Column:
    """The label that a verdict stands for: one that scores above zero, else NEU or the fallback."""
    unlabelled = F.when(text_en.isNull(), F.lit(None).cast("string"))
    if task == SENTIMENT:
        return unlabelled.when(verdict > 0, F.lit("POS")).when(verdict < 0, F.lit("NEG")).otherwise(F.lit("NEU"))
    return unlabelled.when(verdict["neg"] < 0, verdict["label"]).otherwise(F.lit(FALLBACK[task]))


def classify(posts: DataFrame, label_lexicon: "DataFrame | Lexicon", tasks=(SENTIMENT, EMOTION, TOPIC),
             text_col: str = "text_en") -> DataFrame:
    """Add one label column per task, computed from ``text_col``.

    ``label_lexicon`` is the lexicon table or a Lexicon built from it once
    (a stream builds it when it starts, not in every micro-batch).
    """
    lex = label_lexicon if isinstance(label_lexicon, Lexicon) else Lexicon.from_table(label_lexicon, tasks)
    text = F.col(text_col)
    # Each step is a projection of its own, so that what the next one uses repeatedly is worked out once.
    with_cues = posts.withColumn(_CUES, lex.cues(text))
    judged = with_cues.withColumns({f"_verdict_{task}": lex.verdict(F.col(_CUES), task) for task in tasks})
    labelled = judged.withColumns({OUTPUT_COLUMN[task]: label_of(text, F.col(f"_verdict_{task}"), task) for task in tasks})
    return labelled.drop(_CUES, *[f"_verdict_{task}" for task in tasks])
