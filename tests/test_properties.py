"""Property checks of translation and lexicon labels on generated posts."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from postline.operators.lexicon import classify
from postline.operators.translate import translate
from tests import brute

# A made-up dictionary and lexicon for the generated posts.
WORDS = {"es": {"la": "the", "casa": "house", "bueno": "good", "malo": "bad", "y": "and"},
         "fr": {"le": "the", "bon": "good", "mauvais": "bad", "et": "and"}}
CUES = [("sentiment", "good", "POS", 2), ("sentiment", "bad", "NEG", 2), ("sentiment", "and", "POS", 1),
        ("emotion", "good", "joy", 1), ("emotion", "bad", "anger", 1), ("emotion", "house", "joy", 1),
        ("topic", "house", "home", 3), ("topic", "the", "news", 1), ("topic", "good", "news", 2)]
VOCAB = ["la", "casa", "bueno", "malo", "y", "le", "bon", "mauvais", "et", "good", "bad", "the", "house",
         "Casa", "BUENO", "Ñandú", "niño", "x2", "!!", "😀", "\n", "...", "and"]

posts = st.lists(st.tuples(
    st.sampled_from(["es", "fr", "en", "pt", None]),
    st.one_of(st.none(), st.lists(st.sampled_from(VOCAB), max_size=12).map(" ".join))),
    min_size=1, max_size=25)


def _expected(rows):
    lex = {}
    for task, word, label, weight in CUES:
        lex.setdefault(task, {}).setdefault(word, []).append((label, weight))
    out = []
    for i, (lang, text) in enumerate(rows):
        en = brute.translate(lang, text, WORDS)
        out.append((str(i), en, brute.sentiment(en, lex["sentiment"]), brute.top(en, lex["emotion"], "neutral"),
                    brute.top(en, lex["topic"], "other")))
    return sorted(out)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=posts, parts=st.integers(min_value=1, max_value=5))
def test_labels_match_row_by_row_definition(spark, rows, parts):
    df = spark.createDataFrame([(str(i), lang, text) for i, (lang, text) in enumerate(rows)],
                               "id string, lang string, text string").repartition(parts)
    word_map = spark.createDataFrame([(l, w, e) for l, m in WORDS.items() for w, e in m.items()],
                                     "lang string, word string, word_en string")
    lexicon = spark.createDataFrame(CUES, "task string, word string, label string, weight int")
    out = classify(translate(df, word_map), lexicon)
    got = sorted(tuple(r) for r in out.select("id", "text_en", "sentiment_analysis", "emotion_analysis",
                                              "topic_detector").collect())
    assert got == _expected(rows)
