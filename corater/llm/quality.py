"""Quality rules for texts: fixed limits, and outliers of each language and source.

Besides two fixed limits, a text is judged by how far its statistics lie from what
is usual for its language and source. The usual values are a minimum-covariance-
determinant estimate: the mean and covariance of the most concentrated half of a
group, found by repeated concentration steps, so junk cannot shift them while it
is the smaller part. Everything is a plan of built-in functions and grouped aggregates.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.llm.common import stored

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

#: Part of each group that the estimate rests on.
CORE = 0.5
#: Makes the core's covariance match that of a whole normal sample:
#: CORE / P(chi-square with 5 degrees <= median of chi-square with 3).
CORE_SCALE = 2.46
CONCENTRATION_STEPS = 3
#: Mahalanobis distance beyond which a text is rejected.
MAX_DISTANCE = 6.0
#: Transformed statistics, each with a standard deviation that is always tolerated,
#: since most texts of a group may have exactly the same value (such as no symbol).
STATISTICS = {
    "length": ("ln(word_chars / n_words)", 0.1),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.05),
    "repeats": ("sqrt(n_repeat_words / n_words)", 0.15),
}
#: Shorter texts vary more; their deviations count less.
FULL_WEIGHT_WORDS = 100


def _repeat_words(grams: Column) -> Column:
    """Words covered by windows of five words that occur more than once."""

    def repeated(ordered: Column) -> Column:
        same = lambda x, at: F.get(ordered, at)["gram"] == x["gram"]
        return F.filter(ordered, lambda x, at: F.coalesce(same(x, at - 1), F.lit(False)) | F.coalesce(same(x, at + 1), F.lit(False)))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("words"), F.lit(-5).alias("last")),
            lambda done, at: F.struct((done["words"] + F.least(F.lit(5), at - done["last"])).alias("words"), at.alias("last")),
            lambda done: done["words"],
        )

    # transform() over one element names a value, so that it is computed once.
    ordered = F.array_sort(F.transform(grams, lambda gram, at: F.struct(gram.alias("gram"), at.alias("at"))))
    starts = F.transform(F.array(ordered), lambda o: F.array_sort(F.transform(repeated(o), lambda x: x["at"])))
    return F.when(F.size(F.array_distinct(grams)) == F.size(grams), 0).otherwise(covered(starts[0])).cast("long")


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add word, symbol and repetition counts of each whole text to ``docs``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    bare = F.btrim(text, F.lit(SPACE))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, "[ \\t-\\r]+", -1))
    measured = docs.withColumns(
        {
            "_words": words,
            "_lines": lines,
            "word_chars": F.length(F.translate(text, SPACE, "")).cast("long"),
            "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        }
    )
    word = F.col("_words")
    windows = F.when(F.size(word) < 5, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(word) - 5), lambda at: F.xxhash64(*(F.get(word, at + n) for n in range(5))))
    )
    measured = measured.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_windows": windows,
        }
    )
    return measured.withColumn("n_repeat_words", _repeat_words(F.col("_windows"))).drop("_words", "_lines", "_windows")


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance, from the inverse of the 3 x 3 covariance."""
    s = {(a, b): F.col(f"cov_{a}_{b}") for a, b in combinations_with_replacement(names, 2)}
    s |= {(b, a): c for (a, b), c in s.items()}
    x, y, z = names
    cofactor = {
        (x, x): s[y, y] * s[z, z] - s[y, z] * s[y, z],
        (y, y): s[x, x] * s[z, z] - s[x, z] * s[x, z],
        (z, z): s[x, x] * s[y, y] - s[x, y] * s[x, y],
        (x, y): s[x, z] * s[y, z] - s[x, y] * s[z, z],
        (x, z): s[x, y] * s[y, z] - s[x, z] * s[y, y],
        (y, z): s[x, y] * s[x, z] - s[x, x] * s[y, z],
    }
    determinant = s[x, x] * cofactor[x, x] + s[x, y] * cofactor[x, y] + s[x, z] * cofactor[x, z]
    off = {name: F.col(name) - F.col(f"mean_{name}") for name in names}
    terms = [(1 if a == b else 2) * off[a] * off[b] * c for (a, b), c in cofactor.items()]
    weight = F.least(F.col("n_words"), F.lit(FULL_WEIGHT_WORDS)) / FULL_WEIGHT_WORDS
    return sum(terms[1:], terms[0]) / determinant * weight


def robust_outliers(stats: DataFrame, groups: list[str]) -> DataFrame:
    """Add ``distance``, each row's robust Mahalanobis distance within its group.

    ``stats`` has the columns of ``text_statistics`` and at least one word per row;
    ``groups`` may not hold nulls.
    """
    names = list(STATISTICS)
    stats = stats.withColumns({name: F.expr(rule) for name, (rule, _) in STATISTICS.items()})
    floor = {(name, name): F.lit(least**2) for name, (_, least) in STATISTICS.items()}
    pairs = list(combinations_with_replacement(names, 2))
    # Start from the medians and the tolerated deviations alone.
    usual = stats.groupBy(*groups).agg(
        *(F.percentile_approx(name, 0.5, 10_000).alias(f"mean_{name}") for name in names),
        *(F.first(floor.get((a, b), F.lit(0.0))).alias(f"cov_{a}_{b}") for a, b in pairs),
    )
    for _ in range(CONCENTRATION_STEPS):
        usual = stored(usual, "usual")
        placed = stats.join(usual, groups).withColumn("squared", _distance(names))
        edge = stored(placed.groupBy(*groups).agg(F.percentile_approx("squared", CORE, 10_000).alias("edge")), "edge")
        core = placed.select(*groups, *names, "squared").join(edge, groups).where("squared <= edge")
        usual = core.groupBy(*groups).agg(
            *(F.avg(name).alias(f"mean_{name}") for name in names),
            *((CORE_SCALE * F.covar_pop(a, b) + floor.get((a, b), F.lit(0.0))).alias(f"cov_{a}_{b}") for a, b in pairs),
        )
    usual = stored(usual, "usual")
    return stats.join(usual, groups).withColumn("distance", F.sqrt(_distance(names))).drop(*names, *usual.drop(*groups).columns)


def quality_verdicts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """Judge every text; returns the id, its statistics, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` marks texts of under 10 words, or with over a fifth of their
    words in repeated five-word windows. Others are kept unless their distance
    exceeds ``MAX_DISTANCE``. A null text has no words; null languages and sources
    count as empty ones. Each input row gets one result, repeated rows too. Other
    columns are ignored.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
        F.col(text_col).cast("string").alias("text"),
    )
    stats = stored(text_statistics(rows).drop("text"), "statistics")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    stats = stats.withColumn("base_failed", failed)
    judged = robust_outliers(stats.where("n_words > 0"), ["lang", "source"])
    wordless = stats.where("n_words = 0").withColumn("distance", F.lit(None).cast("double"))
    return (
        judged.unionByName(wordless)
        .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE))
        .select(
            F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance",
            F.coalesce("kept", F.lit(False)).alias("kept"),
        )
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on every document."""
    return quality_verdicts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
