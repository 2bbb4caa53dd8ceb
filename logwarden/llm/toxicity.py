"""Toxicity scores from boosted trees over a few dense features of a text.

The lexicon is learned: words and word stems that mark the toxic ones among the labelled
training documents, in whatever language. Features are the density of its words, plain and disguised (``1d10t``), how
often they stand near a second-person pronoun, and rates of capitals, punctuation and
words that mix letters with digits or signs. Spark ML fits gradient-boosted trees to
them, and isotonic regression on documents kept apart turns tree scores into
probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.llm.batches import in_small_batches
from logwarden.llm.sampling import bounded_sample
from logwarden.operators.materialize import materialize

FEATURES = [
    "log_words",
    "lexicon_density",
    "lexicon_hits",
    "stem_density",
    "disguised_density",
    "second_person_density",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
]
#: Pronouns addressing the reader, in English, French, German and Spanish.
SECOND_PERSON = "you your yours u tu toi vous votre du dich dir dein ihr te ti usted".split()
_ADDRESS = frozenset(w.encode() for w in SECOND_PERSON)
#: A hit counts as addressed to the reader within this many words of a pronoun.
_REACH = 5
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SIGNS = b"0123456789@$*!|"
_TO_SPACE = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))
#: Letters written as digits or signs: 0 o, 1 i, 3 e, 4 a, 5 s, 7 t, @ a, $ s, ! i, | l.
_UNDISGUISE = bytes.maketrans(b"013457@$!|", b"oieastasil")


#: Bytes of a word's stem; languages that inflect or compound share stems rather than words.
_STEM = 6


def _stem(word: bytes) -> bytes:
    """The start of a longer word, marked so that it cannot be taken for a whole word."""
    return word[:_STEM] + b"*" if len(word) > _STEM else word


def _plain_words(text: str) -> list[bytes]:
    return text.lower().encode("utf-8", "replace").translate(_TO_SPACE).split()


def _is_disguised(token: bytes) -> bool:
    """Whether letters are mixed with digits or signs inside a word."""
    inner = token.strip(_PUNCTUATION)
    letters = inner.translate(None, _SIGNS)
    return 0 < len(letters) < len(inner)


def text_features(text: str | None, lexicon: frozenset[bytes]) -> tuple[float, ...]:
    """The values of ``FEATURES`` for one text; all zero for null and blank texts."""
    if not text or not (words := _plain_words(text)):
        return (0.0,) * len(FEATURES)
    raw = text.encode("utf-8", "replace")
    n, size = len(words), len(raw)
    hits = [k for k, w in enumerate(words) if w in lexicon]
    addressed = sum(any(w in _ADDRESS for w in words[max(0, k - _REACH) : k + _REACH + 1]) for k in hits)
    odd = [t for t in raw.lower().split() if _is_disguised(t)] if len(raw.translate(None, _SIGNS)) < size else []
    disguised = sum(t.strip(_PUNCTUATION).translate(_UNDISGUISE) in lexicon for t in odd)
    return (
        math.log1p(n),
        len(hits) / n,
        float(len(hits)),
        sum(s in lexicon for s in map(_stem, words)) / n,
        disguised / n,
        addressed / n,
        (size - len(raw.translate(None, _CAPITALS))) / size,
        (size - len(raw.translate(None, _PUNCTUATION))) / size,
        raw.count(b"!") / size,
        len(odd) / n,
    )


def learn_lexicon(
    labelled: DataFrame, max_words: int = 1000, min_share: float = 0.02, min_odds: float = 5.0
) -> list[bytes]:
    """Words and stems typical of toxic documents, most typical first.

    ``labelled`` holds ``text`` and ``toxic``. A word qualifies if at least ``min_share``
    of the toxic documents hold it and its odds there are ``min_odds`` times those in the
    others.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [{x for w in _plain_words(t) for x in (w, _stem(w))} for t in batch["text"]]
            pairs = pd.DataFrame({"word": words, "toxic": batch["toxic"].to_numpy()}).explode("word").dropna()
            yield pairs.groupby(["word", "toxic"], as_index=False).size().rename(columns={"size": "n"})

    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    counted = in_small_batches(labelled).select("text", "toxic").mapInPandas(count, "word binary, toxic int, n long")
    words = counted.groupBy("word").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("in_toxic"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("in_clean"),
    )
    odds = ((F.col("in_toxic") + 0.5) / (toxic - F.col("in_toxic") + 0.5)) / (
        (F.col("in_clean") + 0.5) / (clean - F.col("in_clean") + 0.5)
    )
    typical = words.where((F.col("in_toxic") >= max(2.0, min_share * toxic)) & (odds >= min_odds))
    return [bytes(r["word"]) for r in typical.orderBy(odds.desc(), "word").limit(max_words).select("word").collect()]


def add_features(docs: DataFrame, lexicon: list[bytes]) -> DataFrame:
    """``doc_id`` and ``FEATURES`` of every whole text."""
    known = frozenset(lexicon)

    @F.pandas_udf(", ".join(f"{name} double" for name in FEATURES))
    def features(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_features(t, known) for t in texts], columns=FEATURES)

    return in_small_batches(docs).select("doc_id", features("text").alias("f")).select("doc_id", "f.*")


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted trees and their calibration; without them (no examples of both classes) ``base_rate`` applies."""

    lexicon: list[bytes]
    trees: PipelineModel | None
    calibration: IsotonicRegressionModel | None
    base_rate: float


def _raw_scores(featured: DataFrame, trees) -> DataFrame:
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(featured)
    margin = vector_to_array("rawPrediction")[1]
    return trees.transform(vectors).withColumn("margin", margin)


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 20_000, trees: int = 20) -> ToxicityModel:
    """Fit to at most about ``max_documents`` labelled rows; a fifth of them calibrate.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1); rows with nulls or without a
    document are left out.
    """
    sample = bounded_sample(labels.where("toxic in (0, 1) and doc_id is not null"), "doc_id", max_documents)
    # at most about max_documents ids, so the side that is broadcast has a fixed bound
    labelled = docs.select("doc_id", "text").where("text is not null")
    labelled = materialize(labelled.join(F.broadcast(sample.select("doc_id", "toxic")), "doc_id"), "toxicity-sample")
    lexicon = learn_lexicon(labelled)
    featured = add_features(labelled, lexicon).join(labelled.select("doc_id", "toxic"), "doc_id")
    featured = materialize(featured.withColumn("label", F.col("toxic").cast("double")), "toxicity-features")
    fold = F.pmod(F.xxhash64(F.lit("calibrate"), "doc_id"), F.lit(5)) == 0
    fitted, kept = featured.where(~fold), featured.where(fold)
    base_rate = featured.agg(F.avg("label")).first()[0] or 0.0
    if any(part.select("label").distinct().count() < 2 for part in (fitted, kept)):
        return ToxicityModel(lexicon, None, None, base_rate)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(fitted)
    model = GBTClassifier(maxIter=trees, maxDepth=3, stepSize=0.2, seed=7).fit(vectors)
    isotonic = IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="score")
    return ToxicityModel(lexicon, model, isotonic.fit(_raw_scores(kept, model)), base_rate)


def score(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) of every row.

    Null and blank texts are scored like any other, from all-zero features.
    """
    if model.trees is None:
        scored = docs.select("doc_id", F.lit(model.base_rate).alias("score"))
    else:
        scored = model.calibration.transform(_raw_scores(add_features(docs, model.lexicon), model.trees))
    limited = F.least(F.greatest(F.col("score"), F.lit(0.0)), F.lit(1.0))
    return scored.select("doc_id", limited.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
