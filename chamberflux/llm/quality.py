"""Quality rules: plain limits, and robust multivariate outliers per language and source.

Every text is described by a vector of transformed statistics. Per language and
source, a minimum-covariance-determinant estimate finds the centre and spread of
the most compact half of the texts, so that junk does not widen the norm it is
measured against, and texts far from it are rejected. Where a language and source
have too few texts for a norm of their own, that of the language or of all texts
is taken.

Everything is built from column expressions; the texts are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chamberflux.llm.texts import set_aside
from chamberflux.session import Workspace

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

#: Share of a group's texts that its centre and spread are taken from, and steps towards the most compact such share.
#: With half of them, the norm holds as long as junk is the smaller part of a group.
COMPACT_SHARE = 0.5
CONCENTRATION_STEPS = 3
#: Squared distances above this are rejected: one in a million of normally distributed texts.
MOST_DISTANCE = 33.4
#: Groups with fewer different texts say too little about their norm and are held to that of a wider group.
LEAST_GROUP = 40
#: Groups that a norm is taken from: a language and source, a language, all texts.
_PAIR, _LANGUAGE, _ALL = range(3)
_SCOPE = ["scope", "scope_lang", "scope_source"]
#: Median of the squared distance of normally distributed vectors with four values.
_MEDIAN_DISTANCE = 3.357

#: The vector's values and the spread that each has at least. Most texts have no symbols or repeats at all;
#: without a least spread, the first symbol would make a text an outlier.
FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.08),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.05),
    "repeated_lines": ("sqrt(n_dup_lines / n_words)", 0.04),
    "repeated_words": ("sqrt(n_repeat_words / n_words)", 0.12),
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """All columns of ``docs(text)`` and ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``.

    n_dup_lines counts lines with a word that equal an earlier one, and
    n_repeat_words the words inside any window of three words found again in the
    text. A null or empty text has zeros. Existing columns with these names are
    replaced.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.length(F.btrim(x, F.lit(" \t\n\x0b\x0c\r"))) > 0)
    docs, restored = set_aside(docs, "text")
    rows = docs.withColumn("_words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).withColumn("_lines", lines)
    last = F.size("_words") - 2
    word = F.col("_words")
    windows = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(word[i - 1], word[i], word[i + 1]))
    rows = rows.withColumn("_windows", F.when(last >= 1, windows).otherwise(F.array().cast("array<bigint>")))

    # Sorted by hash, equal windows stand side by side; the sort is only needed where a hash occurs twice.
    placed = F.sort_array(F.arrays_zip(F.col("_windows").alias("hash"), F.sequence(F.lit(1), F.size("_windows")).alias("place")))
    some = F.size(F.array_distinct("_windows")) < F.size("_windows")
    rows = rows.withColumn("_placed", F.when(some, placed))
    at = F.col("_placed")
    again = F.filter(
        at,
        lambda x, i: (F.get(at, i - 1)["hash"].eqNullSafe(x["hash"])) | (F.get(at, i + 1)["hash"].eqNullSafe(x["hash"])),
    )
    rows = rows.withColumn("_places", F.array_sort(F.transform(again, lambda x: x["place"])))
    places = F.col("_places")
    covered = F.aggregate(
        F.sequence(F.lit(0), F.size(places) - 1), F.lit(0), lambda total, i: total + F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - places[i], F.lit(3)))
    )
    counted = rows.select(
        *docs.columns,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(some, covered).otherwise(0).cast("long").alias("n_repeat_words"),
    )
    return restored(counted, *names)


def _same(keys: list[str]) -> Column:
    """Whether the columns ``keys`` equal those of another table named ``of_...``; nulls are equal."""
    same = F.lit(True)
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"of_{key}"))
    return same


def _as_others(keys: list[str]) -> list[Column]:
    return [F.col(k).alias(f"of_{k}") for k in keys]


def _moments(rows: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """Means and covariances of the vectors of every group, with the least spread added to the variances."""
    means = [F.avg(n).alias(f"mean_{n}") for n in names]
    pairs = [(a, b) for i, a in enumerate(names) for b in names[: i + 1]]
    spreads = [(F.covar_pop(a, b) + (F.lit(FEATURES[a][1] ** 2) if a == b else 0)).alias(f"cov_{a}_{b}") for a, b in pairs]
    return rows.groupBy(*keys).agg(*means, *spreads)


def _with_distance(rows: DataFrame, norms: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """Rows with the squared Mahalanobis ``distance`` from the norm of their group.

    The covariance matrix is factored into a triangle once per group (Cholesky);
    solving it for a vector gives independent values of spread 1.
    """
    triangle: dict[tuple[int, int], str] = {}
    for i, a in enumerate(names):
        for j, b in enumerate(names[: i + 1]):
            rest = F.col(f"cov_{a}_{b}")
            for k in range(j):
                rest = rest - F.col(triangle[i, k]) * F.col(triangle[j, k])
            triangle[i, j] = f"tri_{i}_{j}"
            norms = norms.withColumn(triangle[i, j], F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(triangle[j, j]))
    norms = norms.select(*_as_others(keys), *(f"mean_{n}" for n in names), *triangle.values())
    joined = rows.join(norms, _same(keys))
    for i, name in enumerate(names):
        value: Column = F.col(name) - F.col(f"mean_{name}")
        for k in range(i):
            value = value - F.col(triangle[i, k]) * F.col(f"free_{k}")
        joined = joined.withColumn(f"free_{i}", value / F.col(triangle[i, i]))
    distance = sum((F.col(f"free_{i}") ** 2 for i in range(1, len(names))), F.col("free_0") ** 2)
    return joined.select(*rows.columns, distance.alias("distance"))


def _compact_limit(values: int) -> Column:
    """Largest distance in the compact share. Vectors of n values need n + 1 texts more than that for a spread, which only tells in small groups."""
    steps = 10
    shares = [COMPACT_SHARE + (1 - COMPACT_SHARE) * i / steps for i in range(steps + 1)]
    more = F.least(F.round((values + 1) * steps / F.count("*")), F.lit(steps)).cast("int")
    return F.get(F.percentile_approx("distance", shares, 1000), more)


def outlier_distances(rows: DataFrame, members: DataFrame, keys: list[str], names: list[str], work: Workspace) -> DataFrame:
    """``rows`` with the robust squared ``distance`` from the norm that the vectors in ``members`` set for their group.

    Starts from the vectors near the median of every value, then repeats: estimate
    centre and covariance, keep the closest ``COMPACT_SHARE``. Each such step can
    only make the covariance's determinant smaller. Quantiles are approximate to
    one in a thousand, so no group is ever sorted or gathered.
    """
    middle = members.groupBy(*keys).agg(*(F.percentile_approx(n, [0.25, 0.5, 0.75], 1000).alias(f"mid_{n}") for n in names))
    middle = work.stage(middle.select(*_as_others(keys), *(f"mid_{n}" for n in names)), "medians")
    scaled = [((F.col(n) - F.col(f"mid_{n}")[1]) / ((F.col(f"mid_{n}")[2] - F.col(f"mid_{n}")[0]) / 1.35 + FEATURES[n][1])) ** 2 for n in names]
    measured = members.join(middle, _same(keys)).select(*members.columns, sum(scaled[1:], scaled[0]).alias("distance"))
    for _ in range(CONCENTRATION_STEPS):
        limits = measured.groupBy(*keys).agg(_compact_limit(len(names)).alias("limit"))
        limits = work.stage(limits.select(*_as_others(keys), "limit"), "limits")
        compact = measured.join(limits, _same(keys)).filter("distance <= limit").select(*members.columns)
        norms = work.stage(_moments(compact, keys, names), "norms")
        measured = _with_distance(members, norms, keys, names)
    # The compact share is narrower than the whole; bring the median distance to that of normal data, but never reject more for it.
    scale = measured.groupBy(*keys).agg(F.greatest(F.percentile_approx("distance", 0.5, 1000) / _MEDIAN_DISTANCE, F.lit(1.0)).alias("scale"))
    scale = work.stage(scale.select(*_as_others(keys), "scale"), "scales")
    measured = _with_distance(rows, norms, keys, names)
    return measured.join(scale, _same(keys)).select(*rows.columns, (F.col("distance") / F.col("scale")).alias("distance"))


def _scoped(rows: DataFrame) -> DataFrame:
    """``rows`` with the key of the group that their ``scope`` stands for.

    How long words are is a trait of the language, so among all texts it is
    measured from what is usual in the text's own language.
    """
    scope = F.col("scope")
    length = F.when(scope == _ALL, F.col("word_length") - F.col("usual_length")).otherwise(F.col("word_length"))
    keys = {"scope_lang": F.when(scope < _ALL, F.col("lang")), "scope_source": F.when(scope < _LANGUAGE, F.col("source"))}
    return rows.withColumns({**keys, "word_length": length})


def group_by_norm(sound: DataFrame, names: list[str], work: Workspace) -> tuple[DataFrame, DataFrame]:
    """``sound`` with the key of the narrowest group that has a norm, and the vectors of the different texts in all those groups.

    Copies of a text count once in a group, so that they do not make the norm.
    """
    vectors = work.stage(sound.select("lang", "source", "text_hash", *names).distinct(), "vectors")
    pairs = vectors.groupBy("lang", "source").agg(F.count("*").alias("pair_rows"))
    languages = vectors.groupBy(F.col("lang").alias("of_lang")).agg(
        F.count("*").alias("language_rows"), F.percentile_approx("word_length", 0.5, 1000).alias("usual_length")
    )
    scope = F.when(F.col("pair_rows") >= LEAST_GROUP, _PAIR).when(F.col("language_rows") >= LEAST_GROUP, _LANGUAGE).otherwise(_ALL)
    pairs = pairs.join(languages, _same(["lang"])).select(*_as_others(["lang", "source"]), "usual_length", scope.alias("scope"))
    pairs = work.stage(pairs, "scopes")

    placed = _scoped(sound.join(pairs, _same(["lang", "source"]))).select(*sound.columns, *_SCOPE)
    used = _scoped(pairs.select(F.col("of_lang").alias("lang"), F.col("of_source").alias("source"), "scope", "usual_length", F.lit(0.0).alias("word_length")))
    used = used.select(*_as_others(_SCOPE)).distinct()
    everywhere = vectors.join(pairs.drop("scope"), _same(["lang", "source"])).withColumn("scope", F.explode(F.array(*map(F.lit, (_PAIR, _LANGUAGE, _ALL)))))
    members = _scoped(everywhere).select(*_SCOPE, "text_hash", *names).join(used, _same(_SCOPE), "leftsemi").distinct()
    return placed, work.stage(members, "members")


def judge_quality(docs: DataFrame, least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """``doc_id``, the statistics of ``text_statistics``, ``base_failed, distance, kept`` per row of ``docs(doc_id, text, lang, source)``.

    base_failed marks texts of fewer than ``least_words`` words or with more than
    ``most_repeated`` percent of them in repeated windows; their distance is null.
    Of the others, those far from the norm of their language and source are not
    kept. Null languages and sources are groups of their own; groups of fewer than
    ``LEAST_GROUP`` different texts are held to the norm of their language, or of
    all texts if that has too few as well.
    """
    work = Workspace(docs.sparkSession)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    rows = text_statistics(docs.select("doc_id", "lang", "source", "text")).withColumn("text_hash", F.xxhash64("text"))
    rows = rows.drop("text").withColumn("base_failed", failed)
    rows = work.stage(rows, "text-statistics")
    names = list(FEATURES)
    sound = rows.filter(~F.col("base_failed")).select("*", *(F.expr(value).alias(name) for name, (value, _) in FEATURES.items()))
    placed, members = group_by_norm(sound, names, work)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    judged = outlier_distances(placed, members, _SCOPE, names, work).select(*columns, "distance")
    rest = rows.filter("base_failed").select(*columns, F.lit(None).cast("double").alias("distance"))
    fine = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MOST_DISTANCE)
    return judged.unionAll(rest).withColumn("kept", fine)


def document_quality(spark, folder: str) -> DataFrame:
    """Statistics and verdict for every document."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"))
