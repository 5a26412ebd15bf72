"""Secrets in text: known forms, and strings that pass a battery of randomness tests.

Keys and passwords made by a machine look random; words, paths and identifiers do
not.  Every long run of key characters is read in the encoding it seems to have,
and three tests ask whether its values are uniform, change sides as often as
chance would have it, and do not follow from their neighbours.  Their combined
p-value is small for ordinary strings.  Dismissing strings one by one at a fixed
level would lose more true keys the more strings a corpus has, and short strings
cannot show much, so the dismissals of each length class are held to a false
discovery rate.

Everything is SQL expressions; only a histogram of p-values reaches the driver.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingestra.llm.expressions import let

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{16,}"
KINDS = ("assign", "access", "hex", "random")
_KEY_RUN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
# Alphabets of the encodings that keys come in, smallest first.
HEX_DIGITS = "0123456789abcdef"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
_CLASSES = 5
# How many matches are listed before the list is added to the others.
_TOGETHER = 128
_BINS_PER_UNIT = 20


def _located(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches of a pattern, in order: ``start``, ``end`` (code points) and the ``found`` group."""
    spans = "array<struct<start:int,end:int,found:string>>"

    def step(state: Column, match: Column) -> Column:
        start = state["end"] + F.char_length(match["before"])
        end = start + F.char_length(match["whole"])
        span = F.struct(start.alias("start"), end.alias("end"), match["found"].alias("found"))
        return F.struct(end.alias("end"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def place(matches: Column) -> Column:
        def some(state: Column, first: Column) -> Column:
            begin = F.struct(state["end"].alias("end"), F.array().cast(spans).alias("spans"))
            part = F.aggregate(F.slice(matches, first, F.lit(_TOGETHER)), begin, step)
            return F.struct(part["end"].alias("end"), F.concat(state["spans"], part["spans"]).alias("spans"))

        # Adding to an array copies it, so long lists of matches are built from short ones.
        none = F.struct(F.lit(0).alias("end"), F.array().cast(spans).alias("spans"))
        return F.aggregate(F.sequence(F.lit(1), F.size(matches), F.lit(_TOGETHER)), none, some, lambda state: state["spans"])

    whole, found = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    matches = let(whole, lambda w: F.slice(F.arrays_zip(
        F.split(text, pattern, -1).alias("before"), w.alias("whole"), found.alias("found")), F.lit(1), F.size(w)))
    return F.when(text.rlike(pattern), let(matches, place)).otherwise(F.array().cast(spans))


def _spans(located: Column, kind: str) -> Column:
    return F.transform(located, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), F.lit(KINDS.index(kind)).alias("kind")))


def known_spans(text: Column) -> Column:
    """Spans of assigned secrets, access keys and long hex strings, by start and then kind."""
    assigned = F.filter(_located(text, ASSIGN, 2), lambda x: F.char_length(x["found"]) >= 12)
    found = F.concat(_spans(assigned, "assign"), _spans(_located(text, ACCESS), "access"), _spans(_located(text, HEX), "hex"))
    return _ordered(found)


def _ordered(spans: Column) -> Column:
    by_place = F.transform(spans, lambda x: F.struct(x["start"], x["kind"], x["end"]))
    return F.transform(F.sort_array(by_place), lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind")))


def _two_sided(z: Column) -> Column:
    """The chance of a normal value at least this far from zero (error below 2e-7)."""
    t = 1 / (1 + 0.3275911 * F.abs(z) / math.sqrt(2))
    series = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
    return F.greatest(series * F.exp(-z * z / 2), F.lit(1e-300))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _battery(values: Column, size: int) -> Column:
    """The combined p-value that digits ``values`` of an alphabet of ``size`` are random."""
    n = F.size(values).cast("double")
    within = lambda c: F.size(F.filter(values, lambda v: F.floor(v * _CLASSES / size) == c))
    counts = [within(c) for c in range(_CLASSES)]
    shares = [sum(v * _CLASSES // size == c for v in range(size)) / size for c in range(_CLASSES)]
    chi = reduce(lambda a, b: a + b, (F.pow(count - n * share, F.lit(2)) / (n * share) for count, share in zip(counts, shares)))
    uniform = F.exp(-chi / 2) * (1 + chi / 2)  # four degrees of freedom

    high = F.size(F.filter(values, lambda v: v >= size // 2)).cast("double")
    low = n - high
    changes = _sum(F.transform(values, lambda v, i: F.when(
        (i > 0) & ((v >= size // 2) != (F.get(values, i - 1) >= size // 2)), 1.0).otherwise(0.0)))
    expected = 2 * high * low / n
    spread = F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(1e-9)))
    runs = _two_sided((changes - expected) / spread)

    mean = _sum(F.transform(values, lambda v: v.cast("double"))) / n
    around = let(mean, lambda m: F.transform(values, lambda v: v - m))
    serial = let(around, lambda d: let(
        _sum(F.transform(d, lambda x: x * x)),
        lambda power: _two_sided(F.sqrt(n) * _sum(F.transform(d, lambda x, i: F.when(i > 0, x * F.get(d, i - 1)).otherwise(0.0)))
                                 / F.greatest(power, F.lit(1e-9)))))
    # Fisher's method: minus the sum of the logarithms is half a chi-squared value of six degrees of freedom.
    joint = -(F.log(F.greatest(uniform, F.lit(1e-300))) + F.log(runs) + F.log(serial))
    return let(joint, lambda half: F.exp(-half) * (1 + half + half * half / 2))


def _digits(run: Column, alphabet: str) -> Column:
    return F.transform(F.split(run, ""), lambda c: F.instr(F.lit(alphabet), c) - 1)


def randomness(run: Column) -> Column:
    """How well a run of key characters passes as random in its encoding, as a p-value.

    All-hex runs are read as hex digits, runs of capitals and 2 to 7 as base 32,
    others as base 64 with ``-`` and ``_`` as its last two digits.
    """
    return (F.when(run.rlike("^([0-9a-f]+|[0-9A-F]+)$"), let(_digits(F.lower(run), HEX_DIGITS), lambda v: _battery(v, 16)))
            .when(run.rlike("^[A-Z2-7]+$"), let(_digits(run, BASE32), lambda v: _battery(v, 32)))
            .otherwise(let(_digits(F.translate(run, "-_", "+/"), BASE64), lambda v: _battery(v, 64))))


def key_like_runs(text: Column) -> Column:
    """Long runs of key characters with a letter: span, ``length_class`` and ``p``."""
    runs = F.filter(_located(text, _KEY_RUN), lambda x: x["found"].rlike("[A-Za-z]"))
    return F.transform(runs, lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"),
        F.floor(F.log2(F.char_length(x["found"]).cast("double"))).cast("int").alias("length_class"),
        randomness(x["found"]).alias("p")))


def dismissal_limits(docs: DataFrame, text_col: str = "text", rate: float = 0.01) -> dict[int, float]:
    """Per length class the p-value up to which a run is dismissed as not random.

    The Benjamini-Hochberg rule over all runs of the corpus, with p-values rounded
    up to twentieths of a power of e.  At most a share ``rate`` of the dismissed runs is
    expected to be truly random.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    bins = (docs.select(F.explode_outer(key_like_runs(text)).alias("run")).where("run IS NOT NULL")
            .groupBy(F.col("run.length_class").alias("length_class"),
                     F.floor(-F.log(F.greatest("run.p", F.lit(1e-300))) * _BINS_PER_UNIT).alias("bin"))
            .count().orderBy("length_class", F.desc("bin")).collect())
    totals: dict[int, int] = {}
    for row in bins:
        totals[row.length_class] = totals.get(row.length_class, 0) + row["count"]
    limits, passed = dict.fromkeys(totals, 0.0), dict.fromkeys(totals, 0)
    for row in bins:
        passed[row.length_class] += row["count"]
        edge = math.exp(-row.bin / _BINS_PER_UNIT)
        if edge <= rate * passed[row.length_class] / totals[row.length_class]:
            limits[row.length_class] = edge
    return limits


def secret_spans(text: Column, limits: dict[int, float], other_limit: float = 0.01) -> Column:
    """All secrets of a whole text: ``start``, ``end`` and ``kind`` (an index into KINDS), in order.

    Known forms are always reported.  Other runs are added when their p-value is
    above their length class's limit and they overlap no known form.  Length
    classes without a limit, which the corpus behind ``limits`` did not have, use
    ``other_limit``.  Offsets count code points; the end is exclusive.  Null texts have none.
    """
    text = F.coalesce(text, F.lit(""))
    limit = F.create_map(*(F.lit(x) for pair in (limits or {0: other_limit}).items() for x in pair))

    def add(known: Column) -> Column:
        random = F.filter(key_like_runs(text), lambda x: (
            (x["p"] > F.coalesce(F.element_at(limit, x["length_class"]), F.lit(other_limit)))
            & ~F.exists(known, lambda k: (k["start"] < x["end"]) & (k["end"] > x["start"]))))
        return _ordered(F.concat(known, _spans(random, "random")))

    return let(known_spans(text), add)


def mask_spans(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with every span replaced by ``mask``; overlapping spans become one."""
    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["end"]
        gap = F.substring(text, state["end"] + 1, F.greatest(span["start"] - state["end"], F.lit(0)))
        return F.struct(F.greatest(state["end"], span["end"]).alias("end"),
                        F.when(fresh, F.concat(state["text"], gap, F.lit(mask))).otherwise(state["text"]).alias("text"))

    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("text"))
    masked = F.aggregate(spans, start, step, lambda state: F.concat(
        state["text"], F.substring(text, state["end"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)
