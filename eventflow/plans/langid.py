"""Language identification of posts with Spark ML.

Features are hashed counts of the lower-cased words and of the character
trigrams of each text (trigrams also cover scripts without spaces); the
model is multinomial naive Bayes, trained with distributed aggregations.
Accuracy is measured on a held-out random fifth of the labelled posts; the
model used for the targets is then fitted on all labelled posts and saved,
so later captures can be labelled without retraining.  Counting the terms of a
text costs far more than learning from the counts, so they are stored once for
both fits and the accuracy report.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.session import new_run_dir

LABELS = ["en", "de", "es", "fr", "pt", "ja"]
NUM_FEATURES = 1 << 18


def text_features(text) -> F.Column:
    """Words and character trigrams of the lower-cased text."""
    t = F.lower(text)
    words = F.filter(F.split(t, r"[^\p{L}\p{N}_]+"), lambda w: F.length(w) > 0)
    padded = F.concat(F.lit(" "), t, F.lit(" "))
    chars = F.split(padded, "")
    pairs = F.zip_with(chars, F.slice(chars, F.lit(2), F.length(padded)), lambda a, b: F.concat(a, b))
    grams = F.zip_with(pairs, F.slice(chars, F.lit(3), F.length(padded)), lambda a, b: F.concat(F.lit("#"), a, b))
    return F.concat(words, F.array_compact(grams))


def _hashing() -> HashingTF:
    return HashingTF(inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES)


def labelled_posts(posts: DataFrame) -> DataFrame:
    """post_id, lang and the hashed term counts of every post with a text and a known language."""
    terms = (posts.where(F.col("text").isNotNull() & F.col("lang").isin(LABELS))
                  .select("post_id", "lang", text_features(F.col("text")).alias("terms")))
    return _hashing().transform(terms).drop("terms")


def _learn(data: DataFrame) -> PipelineModel:
    """The model of ``labelled_posts``, with the hashing that new texts need."""
    indexer = StringIndexer(inputCol="lang", outputCol="label", stringOrderType="alphabetAsc").fit(data)
    nb = NaiveBayes(modelType="multinomial", smoothing=0.1).fit(indexer.transform(data))
    return PipelineModel(stages=[indexer, _hashing(), nb])


def fit(posts: DataFrame) -> PipelineModel:
    """The model learned from all labelled posts."""
    return _learn(labelled_posts(posts))


def train(posts: DataFrame, seed: int = 42) -> tuple[PipelineModel, DataFrame]:
    """(model fitted on all labelled posts, held-out accuracy report)."""
    path = new_run_dir(posts.sparkSession, "langid-terms")
    labelled_posts(posts).write.parquet(path)
    data = posts.sparkSession.read.parquet(path)
    held_out = F.pmod(F.xxhash64("post_id", F.lit(seed)), F.lit(5)) == 0
    indexer, _, nb = _learn(data.where(~held_out)).stages
    scored = nb.transform(indexer.transform(data.where(held_out)))
    report = scored.agg(F.count(F.lit(1)).alias("held_out"),
                        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
    return _learn(data), report


def predict(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """post_id, predicted_lang for posts whose language is missing or 'und'."""
    unlabelled = posts.where(F.col("lang").isNull() | (F.col("lang") == "und"))
    return label(model, unlabelled).select("post_id", "predicted_lang")


def label(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """post_id, lang as it is, and predicted_lang for every post with a text."""
    targets = posts.where(F.col("text").isNotNull()).select("post_id", "lang", text_features(F.col("text")).alias("terms"))
    indexer = model.stages[0]
    tf, nb = model.stages[1], model.stages[2]
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_lang", labels=indexer.labels)
    return to_label.transform(nb.transform(tf.transform(targets))).select("post_id", "lang", "predicted_lang")
