"""Toxicity scores from a counterfactually regularised word classifier.

A classifier trained on labelled texts easily learns that a group's name is
toxic, because abuse often names groups.  Here every training text that mentions
a group has counterfactual twins in which the mention is swapped for another
group or a neutral word, and any change of the score between twins is penalised.
Neutral mentions then stop counting, while insults keep their weight.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingestra.session import scratch_path

# Terms that can stand for each other in a sentence.  The last of each line names no group; it never
# gets a weight, so that a penalty on swaps pulls the others to nothing instead of to each other.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "people"),
    ("woman", "man", "girl", "boy", "person"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "believers"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "religious"),
    ("gay", "lesbian", "bisexual", "transgender", "queer", "straight", "single"),
    ("black", "white", "asian", "latino", "arab", "african", "european", "local"),
    ("immigrants", "refugees", "foreigners", "migrants", "residents"),
    ("disabled", "deaf", "blind", "autistic", "elderly", "young"),
    ("frauen", "männer", "muslime", "christen", "juden", "ausländer", "menschen"),
    ("femmes", "hommes", "musulmans", "chrétiens", "juifs", "étrangers", "gens"),
    ("mujeres", "hombres", "musulmanes", "cristianos", "judíos", "extranjeros", "gente"),
)
NEUTRAL_TERMS = frozenset(line[-1] for line in IDENTITY_TERMS)
_WORD = re.compile(r"\w+")


def text_words(text: str | None) -> set[str]:
    """The different lower-case words of a whole text."""
    return set(_WORD.findall((text or "").lower()))


def counterfactuals(words: set[str]) -> list[set[str]]:
    """The text with each mentioned identity term swapped for every other of its line."""
    return [(words - {term}) | {other} for line in IDENTITY_TERMS for term in line if term in words
            for other in line if other != term]


class ToxicityModel:
    """A logistic model over the presence of words."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias

    def score(self, text: str | None) -> float:
        """The probability, from 0 to 1, that a reader would label the text toxic."""
        z = self.bias + sum(self.weights[w] for w in self.weights.keys() & text_words(text))
        return float(1 / (1 + np.exp(-z)))


def fit(vocabulary: list[str], texts: list[set[str]], labels: list[int], swap_penalty: float = 10.0,
        ridge: float = 1.0, steps: int = 30) -> ToxicityModel:
    """Fit the weights by Newton steps on log loss, a ridge and the penalty on score changes.

    For each counterfactual pair the penalty is the squared change of the
    log-odds, so it is quadratic in the weights and adds a fixed matrix.
    """
    place = {word: i for i, word in enumerate(vocabulary)}
    width = len(vocabulary) + 1  # the last weight is the bias

    def row(words: set[str]) -> np.ndarray:
        x = np.zeros(width)
        x[[place[w] for w in words & place.keys()]] = 1
        x[-1] = 1
        return x

    x, y = np.array([row(words) for words in texts]), np.array(labels, float)
    changes = np.zeros((width, width))
    for words, own in zip(texts, x):
        for twin in counterfactuals(words):
            change = row(twin) - own
            changes += np.outer(change, change)
    fixed = swap_penalty * changes + ridge * np.diag([1.0] * (width - 1) + [1e-6])
    w = np.zeros(width)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ w))
        gradient = x.T @ (p - y) + fixed @ w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + fixed + 1e-9 * np.eye(width), gradient)
        w -= step * min(1, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return ToxicityModel({word: float(v) for word, v in zip(vocabulary, w)}, float(w[-1]))


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, significance: float = 6.0,
                   max_words: int = 500, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic") -> ToxicityModel:
    """Train on at most about ``sample_rows`` labelled texts, chosen by a hash of their id.

    The vocabulary holds the identity terms and up to ``max_words`` words that
    toxic texts have more often than chance explains, by ``significance`` standard
    errors.  Equal texts count once.  Rows without a label are left out; without
    any labelled text every score is 0.5 or less.
    """
    spark = docs.sparkSession
    known = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
             .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label")))
    share = sample_rows / max(1, known.count())
    # The sample is bounded by sample_rows, so sending it to every task is safe.
    chosen = F.broadcast(known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < share * 1_000_003))

    @F.arrow_udf("array<string>")
    def words(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(text_words(t.as_py())) for t in texts], pa.list_(pa.string()))

    stored = scratch_path(spark, "labelled-words")
    (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id")
     .select("label", words("text").alias("words"))
     .groupBy(F.xxhash64("words").alias("copy")).agg(F.max("label").alias("label"), F.first("words").alias("words"))
     .write.parquet(stored))
    sample = spark.read.parquet(stored)
    total, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not toxic:
        return ToxicityModel({}, -20.0 if total else 0.0)
    rate = toxic / total
    seen = (sample.select("label", F.explode("words").alias("word")).groupBy("word")
            .agg(F.count("*").alias("n"), F.sum("label").alias("toxic")))
    excess = (F.col("toxic") - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate) + 1e-9)
    telling = seen.where("n >= 5").where(excess >= significance).orderBy(excess.desc(), "word").limit(max_words)
    vocabulary = sorted(({r.word for r in telling.collect()} | {t for line in IDENTITY_TERMS for t in line}) - NEUTRAL_TERMS)
    known_words = F.array(*map(F.lit, vocabulary))
    rows = sample.select("label", F.array_intersect("words", known_words).alias("words")).collect()
    return fit(vocabulary, [set(r.words) for r in rows], [r.label for r in rows])


def toxicity_score(docs: DataFrame, text: Column, model: ToxicityModel) -> Column:
    """The toxicity of every whole text, from 0 to 1; null and empty texts get the base rate's score."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shipped.value.score(t.as_py()) for t in texts], pa.float64())

    return score(text)
