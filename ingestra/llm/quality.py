"""Quality rules: fixed limits on length and repetition, then robust multivariate outliers.

What is normal differs by language and source, so every such group gets its own
centre and covariance of a few text statistics.  Plain estimates would be pulled
by the very junk they should find; the minimum-covariance-determinant estimate
uses the most concentrated part of the group instead.  A text is rejected when
its Mahalanobis distance from that centre is far beyond what the group shows.

Everything is SQL expressions and aggregates that combine before the shuffle, so
a source with a third of all texts costs no more than the others.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingestra.llm.expressions import count_chars, let, words
from ingestra.session import scratch_path

SYMBOLS = "#*$%&|<>"
_WINDOW = 3
# Each statistic with the least standard deviation a group is taken to have: most clean texts
# have no symbols or repeats at all, and a spread of zero would reject the first that has one.
# All are low enough for a text to be rejected by any one statistic.
STATISTICS = {"word_length": 0.08, "symbol_share": 0.05, "line_repeats": 0.16, "word_repeats": 0.13}
# A repeated line repeats its words as well, so the least spreads of the two are taken to be correlated.
_REPEATS_CORRELATION = 0.5
_NAMES = list(STATISTICS)
_PAIRS = list(combinations_with_replacement(range(len(_NAMES)), 2))


def chi_squared_quantile(share: float, freedom: int = len(STATISTICS)) -> float:
    """The value that a share of a chi-squared distribution stays under (Wilson and Hilferty's approximation)."""
    spread = 2 / (9 * freedom)
    return freedom * (1 - spread + NormalDist().inv_cdf(share) * spread ** 0.5) ** 3


def _least_covariance(i: int, j: int) -> float:
    """What every group's covariance of two statistics has added."""
    floors = STATISTICS[_NAMES[i]] * STATISTICS[_NAMES[j]]
    return floors if i == j else _REPEATS_CORRELATION * floors if {_NAMES[i], _NAMES[j]} == {"line_repeats", "word_repeats"} else 0.0


def _repeated_words(tokens: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text."""
    def covered(windows: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(windows, k)["hash"] == x["hash"], F.lit(False))
        repeated = F.filter(windows, lambda x, k: same(x, k + 1) | same(x, k - 1))
        starts = F.sort_array(F.transform(repeated, lambda x: x["at"]))
        nothing = F.struct(F.lit(-_WINDOW).alias("last"), F.lit(0).cast("bigint").alias("total"))
        return F.aggregate(
            starts, nothing,
            lambda seen, at: F.struct(at.alias("last"), (seen["total"] + F.least(F.lit(_WINDOW), at - seen["last"])).alias("total")),
            lambda seen: seen["total"])

    windows = F.transform(
        F.sequence(F.lit(0), F.size(tokens) - _WINDOW),
        lambda i: F.struct(F.xxhash64(*(F.get(tokens, i + k) for k in range(_WINDOW))).alias("hash"), i.alias("at")))
    return F.when(F.size(tokens) > _WINDOW, let(F.sort_array(windows), covered)).otherwise(F.lit(0).cast("bigint"))


def text_statistics(text: Column) -> Column:
    """Counts over a whole text, as one struct of BIGINT fields.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``;
    ``n_lines``, the lines with a word; ``n_dup_lines``, those equal to an earlier
    one; ``n_repeat_words``, the words in three-word windows that occur at least
    twice.  Null and blank texts give zeros.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(words(text), lambda tokens: let(lines, lambda rows: F.struct(*(
        value.cast("bigint").alias(name) for name, value in {
            "n_words": F.size(tokens),
            "word_chars": F.char_length(F.translate(text, " \t\n\x0b\f\r", "")),
            "n_symbols": count_chars(text, SYMBOLS),
            "n_lines": F.size(rows),
            "n_dup_lines": F.size(rows) - F.size(F.array_distinct(rows)),
            "n_repeat_words": _repeated_words(tokens)}.items()))))


def fails_base_rules(stats: Column, min_words: int = 50, max_repeated: float = 0.5) -> Column:
    """Whether a text is too short or too much of it is repeated."""
    return (stats["n_words"] < min_words) | (stats["n_repeat_words"] > max_repeated * stats["n_words"])


def _vector(stats: Column) -> list[Column]:
    """The statistics, transformed so that clean texts spread evenly around a centre."""
    share = lambda part, whole: F.sqrt(stats[part] / F.greatest(stats[whole], F.lit(1)))
    return [F.log(F.greatest(stats["word_chars"], F.lit(1)) / F.greatest(stats["n_words"], F.lit(1))),
            share("n_symbols", "word_chars"), share("n_dup_lines", "n_lines"), share("n_repeat_words", "n_words")]


def _distance(vector: list[Column], fit: Column) -> Column:
    """The squared Mahalanobis distance, by forward substitution in the covariance's Cholesky factor."""
    solved: list[Column] = []
    for i, value in enumerate(vector):
        rest = reduce(lambda total, k: total - fit[f"l{i}{k}"] * solved[k], range(i), value - fit[f"m{i}"])
        solved.append(rest / fit[f"l{i}{i}"])
    return reduce(lambda a, b: a + b, (z * z for z in solved))


def _with_factor(moments: DataFrame, keys: list[str]) -> DataFrame:
    """Centre, Cholesky factor and log-determinant of each row's moments."""
    for i, j in ((i, j) for i in range(len(_NAMES)) for j in range(i + 1)):
        covariance = F.col(f"s{j}{i}") - F.col(f"m{i}") * F.col(f"m{j}") + _least_covariance(i, j)
        rest = reduce(lambda total, k: total - F.col(f"l{i}{k}") * F.col(f"l{j}{k}"), range(j), covariance)
        # Rounding can leave a tiny negative rest; this is what the diagonal has at least.
        least = _least_covariance(i, i) * (1 - _REPEATS_CORRELATION ** 2)
        moments = moments.withColumn(
            f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(least))) if i == j else rest / F.col(f"l{j}{j}"))
    volume = reduce(lambda a, b: a + b, (F.log(f"l{i}{i}") for i in range(len(_NAMES))))
    fields = [f"m{i}" for i in range(len(_NAMES))] + [f"l{i}{j}" for i in range(len(_NAMES)) for j in range(i + 1)]
    return moments.select(*keys, volume.alias("volume"), F.struct(*fields).alias("fit"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def estimate_groups(stats: DataFrame, core: float = 0.75, steps: int = 3, min_rows: int = 50) -> DataFrame:
    """Minimum-covariance-determinant estimates per group: ``(group, fit, scale)``.

    ``stats`` has ``groups``, the keys a text counts for, and one column per
    statistic.  Groups with fewer than ``min_rows`` texts get no estimate.  Two
    starts are refined, each step keeping the share ``core`` of the texts nearest
    to the last estimate; the start that ends with the smaller determinant wins.
    ``scale`` makes the median distance that of normal data.
    """
    rows = stored(stats.select(F.explode_outer("groups").alias("group"), *_NAMES).where("group IS NOT NULL"), "text-statistics")
    vector = [F.col(name) for name in _NAMES]
    large = rows.groupBy("group").agg(
        F.count("*").alias("n"), *(F.percentile_approx(name, 0.5, 1000).alias(f"c{i}") for i, name in enumerate(_NAMES)))
    centres = stored(large.where(F.col("n") >= min_rows), "group-centres")
    gaps = [F.pow((value - F.col(f"c{i}")) / floor, F.lit(2))
            for i, (value, floor) in enumerate(zip(vector, STATISTICS.values()))]
    starts = F.array(reduce(lambda a, b: a + b, gaps), F.greatest(*gaps))
    near = rows.join(centres, "group").select("group", *_NAMES, F.posexplode(starts).alias("start", "distance"))
    keys = ["group", "start"]
    for step in range(steps + 1):
        # Stored, so that Spark sees how small it is and hands it to all tasks: a group may hold a third of all rows.
        limits = stored(near.groupBy(*keys).agg(F.percentile_approx("distance", core, 1000).alias("limit")), "distance-limits")
        moments = near.join(limits, keys).where("distance <= limit").groupBy(*keys).agg(
            *(F.avg(value).alias(f"m{i}") for i, value in enumerate(vector)),
            *(F.avg(vector[i] * vector[j]).alias(f"s{i}{j}") for i, j in _PAIRS))
        fits = stored(_with_factor(moments, keys), "group-estimates")
        near = rows.join(fits, "group").select(*keys, *_NAMES, _distance(vector, F.col("fit")).alias("distance"))
    best = fits.groupBy("group").agg(F.min_by(F.struct("start", "fit"), F.struct("volume", "start")).alias("best"))
    best = best.select("group", "best.*")
    scales = (rows.join(best, "group").groupBy("group")
              .agg(F.percentile_approx(_distance(vector, F.col("fit")), 0.5, 1000).alias("median")))
    # A group that hardly varies keeps the floors as its scale.
    return stored(best.join(scales, "group").select(
        "group", "fit", F.greatest(F.col("median") / chi_squared_quantile(0.5), F.lit(1.0)).alias("scale")), "group-fits")


def group_keys(lang: Column, source: Column) -> tuple[Column, Column]:
    """The key of a text's own group and of its whole language; nulls are values like any other."""
    return (F.to_json(F.struct(lang.alias("lang"), source.alias("source"), F.lit(1).alias("own"))),
            F.to_json(F.struct(lang.alias("lang"))))


def judge_quality(docs: DataFrame, normal_share: float = 0.9999, text_col: str = "text", lang_col: str = "lang",
                  source_col: str = "source", verdict_col: str = "quality", keep_text: bool = True) -> DataFrame:
    """Add one struct column with the counts, ``base_failed``, ``distance`` and ``kept``.

    A text is kept when it passes the base rules and its squared distance is one
    that the share ``normal_share`` of normal data stays under; groups too small for an estimate, their language included,
    reject nothing by distance.  Estimates come from all texts that pass the base
    rules.  Null and blank texts fail the base rules.  A column named like
    ``verdict_col`` is replaced; all other columns and all rows are returned,
    except the text when ``keep_text`` is false.  The counts are written with those
    columns to the shared folder, so that every text is counted once.
    """
    names = [name for name in docs.columns if name != verdict_col and (keep_text or name != text_col)]
    own, shared = group_keys(F.col(lang_col), F.col(source_col))
    counted = stored(docs.select(
        *(F.col(name).alias(f"c{i}") for i, name in enumerate(names)),
        own.alias("own"), shared.alias("shared"), text_statistics(F.col(text_col)).alias("stats")), "counted-texts")
    stats = F.col("stats")
    failed = fails_base_rules(stats)
    fits = estimate_groups(counted.where(~failed).select(F.array("own", "shared").alias("groups"), *(
        value.alias(name) for name, value in zip(_NAMES, _vector(stats)))))
    fit_of = lambda key: fits.select(F.col("group").alias(key), F.struct("fit", "scale").alias(f"{key}_fit"))
    found = counted.join(fit_of("own"), "own", "left").join(fit_of("shared"), "shared", "left")
    fit = F.coalesce("own_fit", "shared_fit")
    distance = _distance(_vector(stats), fit["fit"]) / fit["scale"]
    return found.select(
        *(F.col(f"c{i}").alias(name) for i, name in enumerate(names)),
        stats.withField("base_failed", failed).withField("distance", distance)
        .withField("kept", ~failed & F.coalesce(distance <= chi_squared_quantile(normal_share), F.lit(True))).alias(verdict_col))
