"""Quality rules on text statistics, and robust multivariate outliers beside them.

For each language and source, the minimum-covariance-determinant estimate describes the
bulk of its texts: starting from medians, the rows nearest to the present centre give the
next centre and covariance, a few times over.  Texts whose transformed statistics lie far
from it by Mahalanobis distance are rejected.  Small groups are judged by the estimate of
their language, or of all texts if that is small too.  Everything is made of column expressions;
covariances are inverted by an unrolled Cholesky factorization.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.sources.steps import stored

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: The least standard deviation of each transformed statistic: word length, and the shares
#: of symbols, repeated lines and repeated words.
FEATURES = {"length": 0.5, "symbols": 0.05, "lines": 0.05, "repeats": 0.05}
#: Rows that a group has at least to be judged by its own estimate, and the share of them that is its bulk.
LEAST_ROWS, BULK = 50, 0.75
#: The squared distance that one in a thousand normal rows exceeds: the chi-square quantile
#: for four statistics.
FAR = 18.467
#: What the covariance of the bulk is multiplied by to be that of all rows, if they are
#: normal: BULK over the chance that chi-square with six degrees of freedom stays below the
#: BULK quantile of that with four.
WHOLE = 1.486
STEPS = 3
#: The groups a text belongs to: its language and source, its language, and all texts.
GROUPS = "array(array(lang, source), array(lang), cast(array() as array<string>))"


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` without its text, and with ``n_words, word_chars, n_symbols, n_dup_lines``
    and ``n_repeat_words``."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.withColumn("words", F.filter(F.split(text, SPACE), lambda w: w != ""))
    rows = rows.withColumn("windows", F.when(F.size("words") >= WINDOW, F.expr(
        f"transform(sequence(0, size(words) - {WINDOW}), i -> xxhash64({', '.join(f'words[i + {k}]' for k in range(WINDOW))}))")))
    # Windows in the order of their hash: equal ones are neighbours.
    rows = rows.withColumn("repeated", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.expr(
        "array_sort(transform(windows, (h, i) -> struct(h, i)))")))
    places = F.expr("""array_sort(transform(filter(repeated, (x, k) ->
        (k > 0 and repeated[k - 1].h = x.h) or (k + 1 < size(repeated) and repeated[k + 1].h = x.h)), x -> x.i))""")
    covered = F.expr(f"""aggregate(places, struct(0L as n, -{WINDOW} as last),
        (s, i) -> struct(s.n + least({WINDOW}, i - s.last) as n, i as last), s -> s.n)""")
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.regexp_replace(x, SPACE, "") != "")
    return (rows.withColumn("places", places).withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long"),
        "line_list": lines, "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long")})
        .withColumn("n_dup_lines", (F.size("line_list") - F.size(F.array_distinct("line_list"))).cast("long"))
        .drop("text", "words", "windows", "repeated", "places", "line_list"))


def transformed() -> dict[str, Column]:
    """Statistics on scales where texts of a kind lie close together.  Shares are damped
    by 50 words, so that short texts don't stand out by chance."""
    n = F.col("n_words") + 50
    return {"length": F.log((F.col("word_chars") + 250) / n) * 5, "symbols": F.log1p(F.col("n_symbols") / n),
            "lines": F.log1p(10 * F.col("n_dup_lines") / n), "repeats": F.col("n_repeat_words") / n}


def estimates(rows: DataFrame) -> DataFrame:
    """Centre and Cholesky factor of the covariance of each group's chosen rows."""
    names = list(FEATURES)
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    table = rows.groupBy("group").agg(*(F.avg(n).alias(f"m_{n}") for n in names),
                                     *(F.covar_pop(names[i], names[j]).alias(f"c{i}{j}") for i, j in pairs))
    for i, j in pairs:
        rest = WHOLE * F.col(f"c{i}{j}") + (FEATURES[names[i]] ** 2 if i == j else 0.0)
        for k in range(j):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        table = table.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    return table.drop(*(f"c{i}{j}" for i, j in pairs))


def judging_groups(sizes: DataFrame) -> DataFrame:
    """``own`` and ``group``: for each language and source, the smallest of its groups that
    has enough rows, or else that of all texts."""
    own = sizes.where("size(group) = 2").select(F.col("group").alias("own"), F.explode(F.expr("array(group, slice(group, 1, 1), slice(group, 1, 0))")).alias("group"))
    large = sizes.where((F.col("n_rows") >= LEAST_ROWS) | (F.size("group") == 0)).select("group")
    return own.join(large, "group").groupBy("own").agg(F.max_by("group", F.size("group")).alias("group"))


def distances(rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` with ``distance``, the squared Mahalanobis distance from its group."""
    rows = rows.join(table, "group", how)
    for i, name in enumerate(FEATURES):
        rest = F.col(name) - F.col(f"m_{name}")
        for k in range(i):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"z{k}")
        rows = rows.withColumn(f"z{i}", rest / F.col(f"l{i}{i}"))
    return rows.withColumn("distance", sum(F.col(f"z{i}") ** 2 for i in range(len(FEATURES))))


def judged(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` without its text, with its statistics, ``base_failed`` and
    ``kept``.

    The base rules fail texts of fewer than 10 words or with more than a fifth of their
    words in repeated windows.  Texts that pass them are rejected if they are outliers of
    their language and source, or of a larger group if those have fewer than ``LEAST_ROWS``
    such texts.  A null text has no words; null is a language or source like
    others.  Columns of ``docs`` named like a statistic or verdict give way to it; all
    others are kept.
    """
    keep = [c for c in docs.columns if c not in ("text", *STATISTICS, "base_failed", "kept")]
    rows = text_statistics(docs.select(F.struct(*keep).alias("row"), *(F.col(c).cast("string").alias(c) for c in ("lang", "source", "text"))))
    rows = rows.withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))).withColumns(transformed())
    rows = stored(rows, "text-statistics")
    members = rows.where("not base_failed").select(F.explode(F.expr(GROUPS)).alias("group"), *FEATURES)
    middle = members.groupBy("group").agg(*(F.percentile_approx(n, 0.5).alias(f"m_{n}") for n in FEATURES), F.count("*").alias("n_rows"))
    medians = stored(middle, "medians")
    judges = stored(judging_groups(medians), "judging-groups")
    passed = members.join(judges.select("group").distinct(), "group", "left_semi")
    near = passed.join(medians, "group").withColumn(
        "distance", sum(((F.col(n) - F.col(f"m_{n}")) / least) ** 2 for n, least in FEATURES.items())).select("group", *FEATURES, "distance")
    for _ in range(STEPS):
        bulk = near.groupBy("group").agg(F.percentile_approx("distance", BULK).alias("limit"))
        table = stored(estimates(near.join(bulk, "group").where("distance <= limit")), "estimates")
        near = distances(passed, table).select("group", *FEATURES, "distance")
    far = F.coalesce(F.col("distance") > FAR, F.lit(False))
    rows = rows.withColumn("own", F.array("lang", "source")).join(judges, "own", "left")
    return distances(rows, table, "left").withColumn("kept", ~F.col("base_failed") & ~far).select("row.*", *STATISTICS, "base_failed", "kept")
