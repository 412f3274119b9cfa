"""Exploratory statistics over the (enriched) catalogue: the tables behind charts.

Each chart of the dashboard becomes the table it draws: counts, means,
quantiles, histograms, densities, correlations and fitted lines.  All are
single aggregates or grouped aggregates; Catalyst plans them as partial
aggregation before the shuffle, so only one small buffer per group and
partition crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from reelflow.operators.ordering import exact_percentiles, rank_within
from reelflow.operators.sentiment import band_table


def _rank_over(order_cols) -> F.Column:
    # ranking a small aggregate (one row per group value) in one partition is cheap
    return F.row_number().over(Window.orderBy(*order_cols)).cast("int")


def _nan_null(c):
    return F.when(~F.isnan(c), c)


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: type, nulls, and mean/std/min/quartiles/max for numeric columns.

    One wide aggregate over the table computes every figure of every column;
    the result is reshaped into one row per column with ``inline``.
    """
    aggs, specs = [], []
    for pos, field in enumerate(df.schema.fields, start=1):
        name = field.name
        numeric = isinstance(field.dataType, NumericType)
        c = F.col(f"`{name}`")
        if numeric:
            c = _nan_null(c.cast("double"))
        i = len(specs)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        aggs.append(F.count(c).alias(f"c{i}"))
        if numeric:
            aggs += [F.avg(c).alias(f"m{i}"), F.stddev_samp(c).alias(f"s{i}"),
                     F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
        specs.append((name, pos, field.dataType.simpleString(), numeric))
    wide = df.agg(*aggs)
    numeric_cols = [name for name, _, _, numeric in specs if numeric]
    quartiles = {}
    if numeric_cols:
        long = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("v"))
            for c in numeric_cols])).alias("cv")).select("cv.*")
        q = exact_percentiles(long, ["column_name"], F.col("v"), {"q1": 0.25, "median": 0.5, "q3": 0.75})
        quartiles = {r["column_name"]: r for r in q.collect()}  # one row per column
    structs = []
    null_d = F.lit(None).cast("double")
    for i, (name, pos, dtype, numeric) in enumerate(specs):
        if numeric:
            qr = quartiles.get(name)
            qv = [F.lit(qr[k] if qr is not None else None).cast("double") for k in ("q1", "median", "q3")]
            has = F.col(f"c{i}") > 0
            vals = [F.when(has, F.col(f"m{i}")), F.col(f"s{i}"), F.when(has, F.col(f"lo{i}")),
                    F.when(has, qv[0]), F.when(has, qv[1]), F.when(has, qv[2]), F.when(has, F.col(f"hi{i}"))]
        else:
            vals = [null_d] * 7
        names = ["mean", "std", "min", "q1", "median", "q3", "max"]
        structs.append(F.struct(
            F.lit(name).alias("column_name"), F.lit(pos).cast("int").alias("position"),
            F.lit(dtype).alias("data_type"), F.col(f"n{i}").cast("bigint").alias("null_count"),
            F.col(f"c{i}").cast("bigint").alias("non_null"),
            *[v.cast("double").alias(n) for v, n in zip(vals, names)]))
    return wide.select(F.inline(F.array(*structs)))


def catalog_kpis(enriched: DataFrame, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Headline figures: size, distinct genres and directors, means and ranges.

    ``approx`` counts distinct values with HyperLogLog++ sketches (relative
    standard deviation ``rsd``), which merge in fixed memory.
    """
    distinct = ((lambda c: F.approx_count_distinct(c, rsd)) if approx
                else (lambda c: F.count_distinct(c)))
    return enriched.agg(
        F.count(F.lit(1)).alias("n_films"),
        distinct("genre").cast("bigint").alias("n_genres"),
        distinct("director").cast("bigint").alias("n_directors"),
        F.avg("revenue_millions").alias("mean_revenue"),
        F.avg("sentiment_score").alias("mean_sentiment"),
        F.min("budget_millions").alias("min_budget"), F.max("budget_millions").alias("max_budget"),
        F.min("revenue_millions").alias("min_revenue"), F.max("revenue_millions").alias("max_revenue"),
        F.min("sentiment_score").alias("min_sentiment"), F.max("sentiment_score").alias("max_sentiment"))


def value_counts(catalog: DataFrame, dimensions=("genre", "studio_tier", "director")) -> DataFrame:
    """Ranked row counts per value of each dimension ('Unknown' included)."""
    parts = None
    for dim in dimensions:
        counts = catalog.groupBy(F.col(dim).alias("value")).count().where(F.col("value").isNotNull())
        part = counts.select(F.lit(dim).alias("dimension"), "value", F.col("count").alias("n"))
        parts = part if parts is None else parts.unionByName(part)
    # directors and titles grow with the catalogue: rank by a distributed sort
    return rank_within(parts, "dimension", [F.col("n").desc(), F.col("value").asc()]).select(
        "dimension", "value", "n", "rank")


def genre_revenue(catalog: DataFrame) -> DataFrame:
    """Mean revenue per primary genre, highest first."""
    g = catalog.groupBy("genre").agg(F.avg("revenue_millions").alias("mean_revenue"),
                                     F.count(F.lit(1)).alias("n"))
    return g.withColumn("rank", _rank_over([F.col("mean_revenue").desc_nulls_last(), F.col("genre")]))


def genre_sentiment(enriched: DataFrame, min_count: int = 5) -> DataFrame:
    """Mean, sample deviation and count of sentiment per genre, genres with ``min_count``+ rows."""
    g = (enriched.groupBy("genre").agg(F.avg("sentiment_score").alias("mean_sentiment"),
                                       F.stddev_samp("sentiment_score").alias("std_sentiment"),
                                       F.count(F.lit(1)).alias("n"))
         .where(F.col("n") >= min_count))
    return g.withColumn("rank", _rank_over([F.col("mean_sentiment").asc_nulls_last(), F.col("genre")]))


def genre_summary(enriched: DataFrame) -> DataFrame:
    """Per-genre sentiment and revenue summary rounded to 2 places."""
    g = enriched.groupBy("genre").agg(
        F.avg("sentiment_score").alias("_mean"),
        F.stddev_samp("sentiment_score").alias("sentiment_std"),
        F.min("sentiment_score").alias("sentiment_min"), F.max("sentiment_score").alias("sentiment_max"),
        F.count(F.lit(1)).alias("n"),
        F.avg("revenue_millions").alias("revenue_mean"),
        F.stddev_samp("revenue_millions").alias("revenue_std"),
        F.avg("budget_millions").alias("mean_budget"))
    g = g.join(exact_percentiles(enriched, ["genre"], F.col("revenue_millions"), {"revenue_median": 0.5}),
               "genre", "left")
    g = g.withColumn("rank", _rank_over([F.col("_mean").desc_nulls_last(), F.col("genre")]))
    def r(c):
        return F.round(F.col(c), 2).alias(c)
    return g.select("genre", F.round("_mean", 2).alias("sentiment_mean"), r("sentiment_std"),
                    r("sentiment_min"), r("sentiment_max"), "n", r("revenue_mean"),
                    r("revenue_median"), r("revenue_std"), r("mean_budget"), "rank")


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width histogram over [min, max] with exactly ``bins`` bins, empty bins included.

    Bounds come from one aggregate joined back as a one-row broadcast; each
    row's bin is computed in place and counted with a partial aggregate.
    The last bin holds the maximum.  A constant column puts every row in
    bin 1.
    """
    vals = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    bounds = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count("v").alias("cnt"))
    width = (F.col("hi") - F.col("lo")) / bins
    binned = vals.crossJoin(F.broadcast(bounds)).withColumn(
        "bin", F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
            F.least(F.floor((F.col("v") - F.col("lo")) / width).cast("int") + 1, F.lit(bins))))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = (bounds.where(F.col("cnt") > 0)
            .select("lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")))
    constant = F.col("hi") == F.col("lo")
    lw = (F.col("hi") - F.col("lo")) / bins
    return (grid.join(counts, "bin", "left")
            .select(F.lit(column).alias("variable"), F.col("bin").cast("int"),
                    F.when(constant, F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * lw).alias("lower"),
                    F.when(constant, F.col("lo")).otherwise(F.col("lo") + F.col("bin") * lw).alias("upper"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def density_curve(df: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on a fixed grid, Scott bandwidth sd * n^(-1/5).

    The grid (``points`` rows) is broadcast against the values and each grid
    point's kernel sum is a partial aggregate, so the values are never
    gathered in one place.
    """
    vals = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    stats = (vals.agg(F.count("v").alias("n"), F.stddev_samp("v").alias("sd"),
                      F.min("v").alias("lo"), F.max("v").alias("hi"))
             .where((F.col("n") >= 2) & (F.col("sd") > 0))
             .withColumn("h", F.col("sd") * F.pow(F.col("n"), -0.2)))
    grid = stats.select("n", "h", F.posexplode(F.sequence(F.lit(0), F.lit(points - 1))).alias("_p", "point"))
    grid = grid.join(stats.select("lo", "hi"), how="cross").select(
        "point", "n", "h", (F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / (points - 1)).alias("x"))
    # scores are rounded, so equal values are counted first and meet the grid once
    pairs = vals.groupBy("v").agg(F.count("v").alias("times")).crossJoin(F.broadcast(grid))
    kern = F.exp(-F.pow((F.col("x") - F.col("v")) / F.col("h"), 2) / 2) / F.sqrt(F.lit(2 * 3.141592653589793))
    dens = pairs.groupBy("point", "x", "n", "h").agg(F.sum(kern * F.col("times")).alias("k"))
    return dens.select(F.col("point").cast("int"), "x",
                       (F.col("k") / (F.col("n") * F.col("h"))).alias("density"))


def genre_boxplot(catalog: DataFrame) -> DataFrame:
    """Revenue quartiles, whiskers and outlier counts per genre, ranked by median."""
    rev = catalog.select("genre", F.col("revenue_millions").alias("v")).where(F.col("v").isNotNull())
    q = rev.groupBy("genre").agg(F.count(F.lit(1)).alias("n")).join(
        exact_percentiles(rev, ["genre"], F.col("v"), {"q1": 0.25, "median": 0.5, "q3": 0.75}), "genre")
    fences = q.select("genre", (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lo_f"),
                      (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("hi_f"))
    w = (rev.join(F.broadcast(fences), "genre")
         .groupBy("genre").agg(
             F.min(F.when(F.col("v") >= F.col("lo_f"), F.col("v"))).alias("whisker_low"),
             F.max(F.when(F.col("v") <= F.col("hi_f"), F.col("v"))).alias("whisker_high")))
    joined = q.join(w, "genre")
    outliers = (rev.join(F.broadcast(joined.select("genre", "whisker_low", "whisker_high")), "genre")
                .groupBy("genre").agg(F.count_if((F.col("v") < F.col("whisker_low")) |
                                                 (F.col("v") > F.col("whisker_high"))).alias("n_outliers")))
    out = joined.join(outliers, "genre")
    return out.withColumn("rank", _rank_over([F.col("median").desc(), F.col("genre")])).select(
        "genre", "n", "q1", "median", "q3", "whisker_low", "whisker_high",
        F.col("n_outliers").cast("bigint"), "rank")


def correlation_matrix(df: DataFrame, columns) -> DataFrame:
    """Pearson r for every ordered pair of ``columns`` on pairwise-complete rows.

    Null when fewer than 2 rows or either side is constant.  One aggregate
    computes all pairs.
    """
    aggs, pairs = [], []
    for a in columns:
        for b in columns:
            i = len(pairs)
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            x, y = F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))
            aggs += [F.count(x).alias(f"n{i}"), F.covar_samp(x, y).alias(f"c{i}"),
                     F.stddev_samp(x).alias(f"sx{i}"), F.stddev_samp(y).alias(f"sy{i}")]
            pairs.append((a, b))
    wide = df.agg(*aggs)
    structs = []
    for i, (a, b) in enumerate(pairs):
        ok = (F.col(f"n{i}") >= 2) & (F.col(f"sx{i}") > 0) & (F.col(f"sy{i}") > 0)
        r = F.when(ok, F.least(F.lit(1.0), F.greatest(
            F.lit(-1.0), F.col(f"c{i}") / (F.col(f"sx{i}") * F.col(f"sy{i}")))))
        if a == b:
            r = F.when(ok, F.lit(1.0))
        structs.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), r.alias("r"),
                                F.col(f"n{i}").cast("bigint").alias("n")))
    return wide.select(F.inline(F.array(*structs)))


def trend_line(df: DataFrame, x_col: str, y_col: str, points: int = 100) -> DataFrame:
    """Least-squares line of ``y_col`` on ``x_col`` evaluated at ``points`` grid points."""
    both = df.select(F.col(x_col).cast("double").alias("x"), F.col(y_col).cast("double").alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    fit = (both.agg(F.count(F.lit(1)).alias("n"), F.regr_slope("y", "x").alias("slope"),
                    F.regr_intercept("y", "x").alias("intercept"), F.min("x").alias("lo"),
                    F.max("x").alias("hi"))
           .where((F.col("n") >= 2) & (F.col("hi") > F.col("lo"))))
    grid = fit.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / (points - 1)
    return grid.select(F.lit(x_col).alias("x_var"), F.col("point").cast("int"), x.alias("x"),
                       (F.col("intercept") + F.col("slope") * x).alias("y_fit"), "slope", "intercept")


def category_counts(enriched: DataFrame) -> DataFrame:
    """Rows per sentiment band in band order, empty bands included."""
    counts = enriched.groupBy("sentiment_category").agg(F.count(F.lit(1)).alias("n"))
    bands = band_table(enriched.sparkSession)
    return (F.broadcast(bands).join(counts, "sentiment_category", "left")
            .select("sentiment_category", "category_rank",
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def sentiment_shares(enriched: DataFrame) -> DataFrame:
    """Mean, median and percent clearly positive (> 0.05) and clearly negative (< -0.05)."""
    s = F.col("sentiment_score")
    n = F.count(F.lit(1))
    median = exact_percentiles(enriched, [], s, {"median_score": 0.5})
    figures = enriched.agg(
        n.alias("n"), F.avg(s).alias("mean_score"),
        F.when(n > 0, 100 * F.count_if(s > 0.05) / n).alias("pct_positive"),
        F.when(n > 0, 100 * F.count_if(s < -0.05) / n).alias("pct_negative"))
    return figures.crossJoin(median.select(F.first("median_score").alias("median_score")).select(
        "median_score")).select("n", "mean_score", "median_score", "pct_positive", "pct_negative")


def distinct_values(catalog: DataFrame) -> DataFrame:
    """Sorted distinct genres and non-null titles, with their 1-based position per kind."""
    g = catalog.select(F.lit("genre").alias("kind"), F.col("genre").alias("value")).where(F.col("value").isNotNull())
    t = catalog.select(F.lit("title").alias("kind"), F.col("title").alias("value")).where(F.col("value").isNotNull())
    d = g.unionByName(t).distinct()
    # strings compare as UTF-8 bytes; titles grow with the catalogue, so rank by a distributed sort
    return rank_within(d, "kind", [F.col("value").asc()], "position").select("kind", "value", "position")


def scatter_points(enriched: DataFrame) -> DataFrame:
    """Budget-vs-revenue points with the break-even diagonal's extent on every row."""
    pts = enriched.where(F.col("budget_millions").isNotNull() & F.col("revenue_millions").isNotNull())
    ext = pts.agg(F.least(F.min("budget_millions"), F.min("revenue_millions")).alias("diag_low"),
                  F.greatest(F.max("budget_millions"), F.max("revenue_millions")).alias("diag_high"))
    return pts.crossJoin(F.broadcast(ext)).select(
        "movie_id", "title", "genre", F.col("budget_millions").alias("x"),
        F.col("revenue_millions").alias("y"), F.col("sentiment_score").alias("colour"),
        (F.col("revenue_millions") > F.col("budget_millions")).alias("profitable"),
        "diag_low", "diag_high")


COMPARE_ATTRIBUTES = ("genre", "director", "lead_actor", "studio_tier", "budget_millions",
                      "revenue_millions", "vote_average", "sentiment_score")


def double_text(c):
    """A double as plain decimal text in shortest round-trip form (no exponent).

    Spark prints very large and very small doubles as ``d.dddE±n``; the
    decimal point of that shortest form is moved by the exponent instead of
    re-deriving digits, so no binary noise appears.
    """
    s = c.cast("string")
    pattern = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign, lead = F.regexp_extract(s, pattern, 1), F.regexp_extract(s, pattern, 2)
    frac, exp = F.regexp_extract(s, pattern, 3), F.regexp_extract(s, pattern, 4).cast("int")
    frac = F.when(frac == "0", F.lit("")).otherwise(frac)
    digits = F.concat(lead, frac)
    n_frac = F.length(frac)
    positive = F.when(exp >= n_frac, F.concat(sign, digits, F.repeat(F.lit("0"), exp - n_frac), F.lit(".0"))) \
        .otherwise(F.concat(sign, F.substring(digits, F.lit(1), exp + 1), F.lit("."),
                            F.substring(digits, exp + 2, F.length(digits))))
    negative = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    plain = F.when(exp >= 0, positive).otherwise(negative)
    return F.when(F.contains(s, F.lit("E")), plain).otherwise(s)


def _as_text(c, dtype):
    return double_text(c) if dtype == "double" else c.cast("string")


def title_compare(enriched: DataFrame, titles) -> DataFrame:
    """One row per chosen film row and attribute, the attribute as text."""
    chosen = enriched.where(F.col("title").isin(list(titles)))
    types = dict((f.name, f.dataType.simpleString()) for f in enriched.schema.fields)
    structs = [F.struct(F.lit(a).alias("attribute"), _as_text(F.col(a), types[a]).alias("value"))
               for a in COMPARE_ATTRIBUTES]
    return chosen.select("title", "movie_id", F.inline(F.array(*structs)))


PROFILE_VARIABLES = ("budget_millions", "revenue_millions", "sentiment_score", "vote_average")


def minmax_profile(enriched: DataFrame, titles) -> DataFrame:
    """Chosen films' values scaled by the whole catalogue's min and max (0.5 when constant)."""
    bounds = enriched.agg(*[F.min(v).alias(f"lo_{v}") for v in PROFILE_VARIABLES],
                          *[F.max(v).alias(f"hi_{v}") for v in PROFILE_VARIABLES])
    chosen = enriched.where(F.col("title").isin(list(titles))).crossJoin(F.broadcast(bounds))
    structs = []
    for v in PROFILE_VARIABLES:
        lo, hi, x = F.col(f"lo_{v}"), F.col(f"hi_{v}"), F.col(v)
        scaled = F.when(x.isNull(), F.lit(None)).when(hi == lo, F.lit(0.5)).otherwise((x - lo) / (hi - lo))
        structs.append(F.struct(F.lit(v).alias("variable"), scaled.cast("double").alias("scaled")))
    return chosen.select("movie_id", "title", F.inline(F.array(*structs)))
