"""Trainable text classifiers (MLlib) as a pluggable alternative to the lexicon.

Features are built with column expressions: lower-cased letter-run words,
character trigrams of each word and, for label models, a language token.
Hashing keeps the feature space fixed, so training and scoring are plain
distributed MLlib stages with no Python per row. Fitted pipelines are
deterministic: equal (text, lang) always gets the same label, whatever the
partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.functions.text import letter_tokens

HOLDOUT_MODULUS = 5
TOKENS = "_tokens"


def word_trigrams(words: Column) -> Column:
    """Character trigrams of each word padded with '_' at both ends."""
    padded = F.transform(words, lambda w: F.concat(F.lit("_"), w, F.lit("_")))
    grams = F.transform(padded, lambda w: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(w) - 2, F.lit(1))), lambda i: F.substring(w, i, 3)))
    return F.flatten(grams)


def text_features(text: Column, lang: Column | None, words_only: bool = False) -> Column:
    """Tokens for hashing: words, plus the language code or character trigrams."""
    words = letter_tokens(F.coalesce(text, F.lit("")))
    parts = [words]
    if not words_only:
        parts.append(F.transform(word_trigrams(words), lambda g: F.concat(F.lit("#"), g)))
    if lang is not None:
        parts.append(F.array(F.concat(F.lit("lang="), F.coalesce(F.lower(lang), F.lit("?")))))
    return F.concat(*parts)


def post_labels(labelled: DataFrame, label_col: str, upper: bool = False) -> DataFrame:
    """Per post: text, lang and its majority label; ties and missing labels are left out."""
    value = F.upper(F.col(label_col)) if upper else F.col(label_col)
    votes = (labelled.where(F.col(label_col).isNotNull())
             .groupBy("post_id", value.alias("label")).agg(F.count(F.lit(1)).alias("n")))
    best = votes.groupBy("post_id").agg(F.max(F.struct("n", "label")).alias("top"),
                                        F.collect_list("n").alias("all_n"))
    clear = best.where(F.size(F.filter("all_n", lambda x: x == F.col("top.n"))) == 1)
    texts = labelled.groupBy("post_id").agg(F.min(F.struct("text", "lang")).alias("t"))
    return (clear.join(texts, on="post_id")
            .select("post_id", F.col("t.text").alias("text"), F.col("t.lang").alias("lang"),
                    F.col("top.label").alias("label")))


def post_languages(labelled: DataFrame) -> DataFrame:
    """Per post: text and its language (most frequent lang, ties to the smaller code)."""
    votes = labelled.groupBy("post_id", "lang").agg(F.count(F.lit(1)).alias("n"))
    best = votes.groupBy("post_id").agg(F.min(F.struct((-F.col("n")).alias("nn"), "lang")).alias("pick"))
    texts = labelled.groupBy("post_id").agg(F.min("text").alias("text"))
    return (best.join(texts, on="post_id")
            .select("post_id", "text", F.col("pick.lang").alias("label")))


def is_holdout(post_id: Column) -> Column:
    return F.pmod(post_id, F.lit(HOLDOUT_MODULUS)) == 0


class TextClassifier:
    """A fitted feature pipeline plus the label names of its class indices.

    The label index is kept beside the pipeline, not inside it, so scoring
    needs only text (and lang for label models).
    """

    def __init__(self, pipeline: PipelineModel, labels: list[str], use_lang: bool):
        self.pipeline = pipeline
        self.labels = list(labels)
        self.use_lang = use_lang

    def save(self, path: str) -> None:
        spark = SparkSession.active()
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        meta = spark.createDataFrame([(self.labels, self.use_lang)], "labels array<string>, use_lang boolean")
        meta.write.mode("overwrite").json(f"{path}/labels")

    @classmethod
    def load(cls, path: str) -> "TextClassifier":
        spark = SparkSession.active()
        meta = spark.read.json(f"{path}/labels").first()
        return cls(PipelineModel.load(f"{path}/pipeline"), list(meta["labels"]), bool(meta["use_lang"]))

    def predict(self, df: DataFrame, out: str = "predicted") -> DataFrame:
        """Add ``out`` with the predicted label; null text gives null."""
        lang = F.col("lang") if self.use_lang else None
        scored = self.pipeline.transform(df.withColumn(TOKENS, text_features(F.col("text"), lang, self.use_lang)))
        names = F.array(*[F.lit(l) for l in self.labels])
        label = F.element_at(names, F.col("_pred_idx").cast("int") + 1)
        result = F.when(F.col("text").isNull(), F.lit(None).cast("string")).otherwise(label)
        return scored.withColumn(out, result).select(*df.columns, out)


def _fit(train: DataFrame, classifier, use_lang: bool, num_features: int, idf: bool) -> TextClassifier:
    indexer = StringIndexer(inputCol="label", outputCol="_label_idx", handleInvalid="skip",
                            stringOrderType="alphabetAsc").fit(train)
    lang = F.col("lang") if use_lang else None
    rows = indexer.transform(train.withColumn(TOKENS, text_features(F.col("text"), lang, use_lang)))
    stages = [HashingTF(inputCol=TOKENS, outputCol="_tf" if idf else "_features", numFeatures=num_features)]
    if idf:
        stages.append(IDF(inputCol="_tf", outputCol="_features"))
    stages.append(classifier)
    return TextClassifier(Pipeline(stages=stages).fit(rows), indexer.labels, use_lang)


def fit_label_model(train: DataFrame, num_features: int = 1 << 14, max_iter: int = 30) -> TextClassifier:
    """Multinomial logistic regression over words and the language code."""
    lr = LogisticRegression(featuresCol="_features", labelCol="_label_idx", predictionCol="_pred_idx",
                            maxIter=max_iter, regParam=0.01, family="multinomial")
    return _fit(train, lr, True, num_features, idf=True)


def fit_language_model(train: DataFrame, num_features: int = 1 << 16) -> TextClassifier:
    """Naive Bayes over words and character trigrams; text only."""
    nb = NaiveBayes(featuresCol="_features", labelCol="_label_idx", predictionCol="_pred_idx",
                    smoothing=0.5, modelType="multinomial")
    return _fit(train, nb, False, num_features, idf=False)


def predict(model: TextClassifier, df: DataFrame, out: str = "predicted") -> DataFrame:
    return model.predict(df, out)


def holdout_eval(labelled_posts: DataFrame, label_col: str, upper: bool = False) -> tuple[DataFrame, "TextClassifier"]:
    """Train on posts with post_id mod 5 != 0, predict the held-out posts."""
    posts = post_labels(labelled_posts, label_col, upper)
    model = fit_label_model(posts.where(~is_holdout(F.col("post_id"))))
    test = posts.where(is_holdout(F.col("post_id")))
    return model.predict(test).select("post_id", "label", "predicted"), model


def language_eval(labelled_posts: DataFrame) -> tuple[DataFrame, "TextClassifier"]:
    posts = post_languages(labelled_posts)
    model = fit_language_model(posts.where(~is_holdout(F.col("post_id"))))
    test = posts.where(is_holdout(F.col("post_id")))
    scored = model.predict(test)
    return scored.select("post_id", F.col("label").alias("lang"), "predicted"), model


def detect_unlisted_languages(model: "TextClassifier", posts: DataFrame) -> DataFrame:
    """Guess the language of posts whose lang is not a code the model knows."""
    todo = posts.where(F.col("lang").isNull() | ~F.col("lang").isin(model.labels))
    return model.predict(todo, out="detected_lang")
