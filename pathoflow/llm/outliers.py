"""Quality rules for documents, with robust multivariate outlier detection.

Every text is reduced to a vector of transformed statistics.  Within each
language and source, the minimum covariance determinant gives a mean and a
covariance that junk cannot pull towards itself; documents too far from them
by Mahalanobis distance are rejected.  All steps are built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
FEATURES = ["word_length", "symbols", "repeats", "line_repeats"]
#: Smallest spread taken for a feature: typical texts have no symbols or repeats at all.  Each is
#: small enough for a document to be rejected for that feature alone.
FLOORS = {"word_length": 0.05, "symbols": 0.25, "repeats": 0.65, "line_repeats": 0.65}
#: Share of a group's documents that the estimate rests on.
CORE = 0.75
#: Makes the covariance of the core 75% unbiased for normal data in four dimensions.
CORE_FACTOR = 1.487
#: Smaller groups are pooled by language, then altogether.
LEAST_DOCS = 100
STEPS = 3
#: A group's documents are joined with the group's figures in this many parts.
PARTS = 64


def _line_and_word_lists(text: Column) -> tuple[Column, Column]:
    trimmed = F.btrim(text, F.lit(SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    return lines, words


def document_statistics(docs: DataFrame) -> DataFrame:
    """Counts of every whole text.

    (doc_id, lang, source, n_words, word_chars, n_symbols, n_lines,
    n_dup_lines, n_repeat_words).  ``n_repeat_words`` counts words that lie in
    a three-word window found again in the text.  Windows are told apart by
    64-bit hashes.  Their leading bits are sorted together with the place, which
    takes as many bits as the text needs, so equal windows become neighbours.
    A null text has no words.
    """
    lines, words = _line_and_word_lists(F.coalesce("text", F.lit("")))
    found = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("lang"),
        F.coalesce("source", F.lit("")).alias("source"),
        F.coalesce(F.length("text") - F.length(F.translate("text", "#*$%&|<>", "")), F.lit(0))
        .cast("long").alias("n_symbols"), lines.alias("lines"), words.alias("words"))
    found = found.withColumn("windows", F.when(F.size("words") > 2, F.transform(
        F.sequence(F.lit(1), F.size("words") - 2),
        lambda i: F.xxhash64(F.get("words", i - 1), F.get("words", i), F.get("words", i + 1))))
        .otherwise(F.array().cast("array<bigint>")))
    place = F.col("place_bits")
    found = found.withColumn("place_bits", F.pow(F.lit(2), F.length(F.bin(F.size("words")))).cast("long") - 1)
    found = found.withColumn("ordered", F.sort_array(F.transform(
        "windows", lambda h, i: h.bitwiseAND(F.bitwise_not(place)).bitwiseOR(i.cast("long")))))

    def window(i: Column) -> Column:
        return F.get("windows", F.get("ordered", i).bitwiseAND(place).cast("int"))

    found = found.withColumn("again", F.sort_array(F.transform(
        F.filter("ordered", lambda h, i: F.coalesce(window(i) == window(i + 1), F.lit(False))
                 | F.coalesce(window(i) == window(i - 1), F.lit(False))),
        lambda h: h.bitwiseAND(place))))
    covered = F.aggregate(
        F.transform("again", lambda at, i: F.least(F.coalesce(F.get("again", i + 1) - at, F.lit(3)), F.lit(3))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    return found.select(
        "doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"))


def _features() -> dict[str, Column]:
    """Transformed statistics.  A short text repeats a line or a phrase by chance more easily, so
    shares of repeats count as if there were 20 more lines or 100 more words without any."""
    words = F.greatest("n_words", F.lit(1))
    return {
        "word_length": F.log1p(F.col("word_chars") / words),
        "symbols": F.log1p(100 * F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
        "repeats": F.log1p(100 * F.col("n_repeat_words") / (F.col("n_words") + 100)),
        "line_repeats": F.log1p(100 * F.col("n_dup_lines") / (F.col("n_lines") + 20)),
    }


def _for_each_part(groups: DataFrame) -> DataFrame:
    """One copy of every group's row per part, so that no join gathers a large group in one task."""
    return groups.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))))


def _pool_small_groups(stats: DataFrame) -> DataFrame:
    """Add ``pool``: the document's language and source, or a wider group if that is small."""
    sizes = stats.groupBy("lang", "source").agg(F.count("*").alias("n"))
    by_lang = sizes.groupBy("lang").agg(F.sum("n").alias("n_lang"))
    pools = sizes.join(by_lang, "lang").select("lang", "source", F.when(
        F.col("n") >= LEAST_DOCS, F.to_json(F.array("lang", "source"))).when(
        F.col("n_lang") >= LEAST_DOCS, F.to_json(F.array("lang"))).otherwise("").alias("pool"))
    return stats.join(_for_each_part(pools), ["lang", "source", "part"])


def _distance(mean: list[Column], low: dict[tuple[int, int], Column]) -> Column:
    """Squared Mahalanobis distance by forward substitution in the Cholesky factor."""
    z: list[Column] = []
    for i, name in enumerate(FEATURES):
        rest = F.col(name) - mean[i]
        for j in range(i):
            rest = rest - low[i, j] * z[j]
        z.append(rest / low[i, i])
    return sum((x * x for x in z[1:]), z[0] * z[0])


def _estimate(core: DataFrame, factor: float) -> DataFrame:
    """Mean and Cholesky factor of the covariance of each pool's core documents."""
    k = len(FEATURES)
    out = core.groupBy("pool").agg(
        *[F.avg(f).alias(f"m{i}") for i, f in enumerate(FEATURES)],
        *[F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"c{i}{j}") for i in range(k) for j in range(i + 1)])
    for i in range(k):
        for j in range(i + 1):
            value = F.col(f"c{i}{j}") * factor
            for x in range(j):
                value = value - F.col(f"l{i}{x}") * F.col(f"l{j}{x}")
            if i == j:
                value = F.sqrt(F.greatest(value, F.lit(0.0)) + FLOORS[FEATURES[i]] ** 2)
            else:
                value = value / F.col(f"l{j}{j}")
            out = out.withColumn(f"l{i}{j}", value)
    return out.drop(*[f"c{i}{j}" for i in range(k) for j in range(i + 1)])


def _with_distance(stats: DataFrame, estimate: DataFrame) -> DataFrame:
    k = len(FEATURES)
    distance = _distance([F.col(f"m{i}") for i in range(k)],
                         {(i, j): F.col(f"l{i}{j}") for i in range(k) for j in range(i + 1)})
    return stats.join(_for_each_part(estimate), ["pool", "part"]).select(*stats.columns, distance.alias("distance"))


def judge(docs: DataFrame, least_words: int = 50, most_repeats: int = 50,
          most_distance: float = 30.0) -> DataFrame:
    """Statistics of every document with ``base_failed``, ``distance`` and ``kept``.

    ``base_failed``: fewer than ``least_words`` words, or more than
    ``most_repeats`` percent of them in repeated windows.  Such documents are
    rejected and have no part in the estimates.  The others are kept up to a
    squared Mahalanobis distance of ``most_distance`` (a normal vector of four
    exceeds 30 about once in 200,000).  Null languages and sources form groups
    of their own; repeated rows count each; other columns are ignored; an
    empty table gives an empty result.
    """
    failed = (F.col("n_words") < least_words) | (
        100 * F.col("n_repeat_words") > most_repeats * F.col("n_words"))
    part = F.pmod(F.xxhash64("doc_id", "n_words", "word_chars"), F.lit(PARTS))
    stats = document_statistics(docs).withColumns({"base_failed": failed, "part": part} | _features()).checkpoint()
    vectors = _pool_small_groups(stats.where("not base_failed"))
    middle = vectors.groupBy("pool").agg(*[F.percentile_approx(f, 0.5).alias(f"m{i}")
                                           for i, f in enumerate(FEATURES)])
    first = vectors.join(_for_each_part(middle), ["pool", "part"])
    first = first.withColumn("distance", sum(
        F.pow((F.col(f) - F.col(f"m{i}")) / FLOORS[f], 2) for i, f in enumerate(FEATURES)))
    for step in range(STEPS):
        cut = first.groupBy("pool").agg(F.percentile_approx("distance", CORE).alias("cut"))
        core = first.join(_for_each_part(cut), ["pool", "part"]).where("distance <= cut")
        estimate = _estimate(core, CORE_FACTOR).checkpoint()
        first = _with_distance(vectors, estimate)
    judged = first.select(*stats.columns, "distance").unionByName(
        stats.where("base_failed").withColumn("distance", F.lit(None).cast("double")))
    return judged.drop("part").withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= most_distance))
