"""Language identification with interpolated Kneser-Ney character models.

One model per language gives the probability of each character after the three
before it.  Its n-grams are packed into 64-bit keys and kept in sorted arrays, so
a model is a few arrays and a lookup is a binary search.  A text gets the language
with the lowest cross-entropy per character; a text that no model explains as
well as it explains its own language is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 4
_SHIFT = np.uint64(16)
_PAD = np.full(ORDER - 1, 2, np.uint64)
_DISCOUNT = 0.75
_SLICE = 1 << 20
_LETTER = regex.compile(r"\p{L}")
UNDETERMINED = "und"


def gram_keys(text: str) -> Iterator[np.ndarray]:
    """The keys of every character with the ones before it, in slices of bounded size.

    A key holds the low 16 bits of ORDER code points, the last character lowest.
    """
    held = _PAD
    for start in range(0, len(text), _SLICE):
        part = text[start:start + _SLICE].lower().encode("utf-32-le", "surrogatepass")
        codes = np.concatenate([held, np.frombuffer(part, "<u4").astype(np.uint64) & np.uint64(0xFFFF)])
        held = codes[-len(_PAD):]
        keys = codes[ORDER - 1:].copy()
        for back in range(1, ORDER):
            keys |= codes[ORDER - 1 - back:len(codes) - back] << np.uint64(16 * back)
        yield keys


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``keys`` in a sorted array, and which of them are there."""
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


class KneserNey:
    """The interpolated Kneser-Ney model of one language, from its n-gram counts."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order].astype(np.float64)
        self._levels = []
        for length in range(ORDER, 0, -1):
            contexts, of, followers = np.unique(keys >> _SHIFT, return_inverse=True, return_counts=True)
            totals = np.bincount(of, counts)
            share = np.maximum(counts - _DISCOUNT, 0) / totals[of]
            # What the discount frees in a context goes to the next shorter one.
            self._levels.append((keys, share, contexts, 1 - np.bincount(of, share)))
            # A shorter n-gram counts the different characters seen before it.
            keys, counts = np.unique(keys & np.uint64((1 << 16 * (length - 1)) - 1), return_counts=True)

    def probability(self, keys: np.ndarray) -> np.ndarray:
        """The probability of each key's last character after the others."""
        result, weight = np.zeros(len(keys)), np.ones(len(keys))
        for length, (grams, share, contexts, left) in zip(range(ORDER, 0, -1), self._levels):
            keys = keys & np.uint64((1 << 16 * length) - 1)
            at, there = _find(grams, keys)
            result += np.where(there, weight * share[at], 0)
            at, there = _find(contexts, keys >> _SHIFT)
            weight *= np.where(there, left[at], 1)
        return result + weight / (1 << 16)


class LanguageModels:
    """All languages' models, with one sorted array over the n-grams any of them has seen."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.languages = sorted(counts)
        self._models = [KneserNey(*counts[lang]) for lang in self.languages]
        self._keys = np.unique(np.concatenate([counts[lang][0] for lang in self.languages]))
        self._bits = self._cost(self._keys)
        self.sharpness, self.limits = 1.0, dict.fromkeys(self.languages, np.inf)

    def _cost(self, keys: np.ndarray) -> np.ndarray:
        return np.stack([-np.log2(m.probability(keys)) for m in self._models], axis=1).astype(np.float32)

    def entropies(self, text: str) -> np.ndarray:
        """Bits per character of a non-empty text under each language."""
        total, size = np.zeros(len(self.languages)), 0
        for keys in gram_keys(text):
            at, there = _find(self._keys, keys)
            total += self._bits[at[there]].sum(axis=0, dtype=np.float64)
            if not there.all():
                total += self._cost(keys[~there]).sum(axis=0, dtype=np.float64)
            size += len(keys)
        return total / size

    def shares(self, entropies: np.ndarray, sharpness: float | None = None) -> np.ndarray:
        """How the languages share a text: a softmax of the calibrated entropies."""
        scaled = -(sharpness or self.sharpness) * (entropies - entropies.min(axis=-1, keepdims=True))
        return np.exp(scaled) / np.exp(scaled).sum(axis=-1, keepdims=True)

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, confidence from 0 to 1, and whether the text is rejected."""
        if not text or not _LETTER.search(text):
            return UNDETERMINED, 0.0, True
        entropies = self.entropies(text)
        best = int(entropies.argmin())
        language = self.languages[best]
        return language, float(self.shares(entropies)[best]), bool(entropies[best] > self.limits[language])

    def calibrate(self, languages: list[str], entropies: np.ndarray, kept: float = 0.995) -> None:
        """Fit the confidence and the rejection limits on labelled texts that the models have not seen.

        The sharpness is the one under which the labels are likeliest; a language's
        limit is the entropy that the share ``kept`` of its own texts stays below.
        """
        at = np.array([self.languages.index(lang) for lang in languages])
        grid = 2.0 ** np.arange(0, 8)
        likely = [np.log(self.shares(entropies, s)[np.arange(len(at)), at] + 1e-9).sum() for s in grid]
        self.sharpness = float(grid[int(np.argmax(likely))])
        for i in np.unique(at):
            self.limits[self.languages[i]] = float(np.quantile(entropies[at == i, i], kept))


_SCHEMA = "language string, confidence double, rejected boolean"


def train_language_models(labelled: DataFrame, rows_per_language: int = 1000,
                          text_col: str = "text", lang_col: str = "lang") -> LanguageModels | None:
    """Fit one model per language on a bounded sample of labelled texts.

    About ``rows_per_language`` different whole texts of each language are used, chosen by a
    hash of the text, four fifths for the n-gram counts and the rest to calibrate
    confidence and rejection.  Rows without a text or a language are left out;
    without any row there is no model.
    """
    rows = (labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
            .where("lang IS NOT NULL AND text <> ''"))
    # Copies are drawn together, so they count as one text.
    texts = rows.select("lang", F.xxhash64("text").alias("text")).distinct()
    sizes = {r.lang: r["count"] for r in texts.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, rows_per_language / n)))
    point = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003 / share[F.col("lang")]
    sample = rows.withColumn("point", point).where("point < 1").dropDuplicates(["lang", "text"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
                for keys in gram_keys(text):
                    grams, n = np.unique(keys, return_counts=True)
                    yield pa.record_batch([pa.array([lang] * len(n), pa.string()), pa.array(grams.view(np.int64)),
                                           pa.array(n, pa.int64())], ["lang", "gram", "n"])

    grams = (sample.where("point < 0.8").select("lang", "text")
             .mapInArrow(count, "lang string, gram bigint, n bigint")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    if grams.empty:
        return None
    models = LanguageModels({lang: (g.gram.to_numpy().view(np.uint64), g.n.to_numpy())
                             for lang, g in grams.groupby("lang")})
    shipped = labelled.sparkSession.sparkContext.broadcast(models)

    @F.arrow_udf("array<double>")
    def entropies(texts: pa.Array) -> pa.Array:
        return pa.array([shipped.value.entropies(t.as_py()).tolist() for t in texts], pa.list_(pa.float64()))

    unseen = (sample.where(F.col("point") >= 0.8).where(F.col("lang").isin(models.languages))
              .select("lang", entropies("text").alias("bits")).collect())
    if unseen:
        models.calibrate([r.lang for r in unseen], np.array([r.bits for r in unseen]))
    return models


def identify_language(docs: DataFrame, text: Column, models: LanguageModels | None) -> Column:
    """A struct of ``language``, ``confidence`` and ``rejected`` for every whole text.

    Texts that are null or have no letter are ``und`` with confidence 0, and so
    is every text when there is no model.
    """
    if models is None:
        return F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("confidence"), F.lit(True).alias("rejected"))
    shipped = docs.sparkSession.sparkContext.broadcast(models)

    @F.arrow_udf(_SCHEMA)
    def identify(texts: pa.Array) -> pa.Array:
        language, confidence, rejected = zip(*(shipped.value.identify(t.as_py()) for t in texts)) if len(texts) else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(language, pa.string()), pa.array(confidence, pa.float64()), pa.array(rejected, pa.bool_())],
            ["language", "confidence", "rejected"])

    return identify(text)
