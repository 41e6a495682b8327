"""Exploratory analytics over staged tables, as small result DataFrames.

Each function returns the table a chart or printout would show; the input
is never collected.  "Latest per key" uses a partial ``max_by`` aggregate
(one winning row per key is kept map-side) instead of a window over all of a
key's rows, so a coin holding a large share of the snapshots does not land
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

from strata.functions.json import strict_variant, vget, vkind
from strata.functions.time import utc_date
from strata.session import materialize

LATEST_COLUMNS = (
    "id",
    "coin_id",
    "symbol",
    "name",
    "current_price",
    "market_cap",
    "market_cap_rank",
    "total_volume",
    "price_change_percentage_24h",
    "circulating_supply",
    "ath",
    "ath_change_percentage",
    "last_updated",
)

CORRELATION_COLUMNS = (
    "current_price",
    "market_cap",
    "total_volume",
    "price_change_percentage_24h",
    "circulating_supply",
)

HISTOGRAM_COLUMNS = ("current_price", "market_cap", "total_volume")


def latest_per_key(
    snapshots: DataFrame,
    key: str = "coin_id",
    time_col: str = "last_updated",
    tie_col: str = "id",
    columns=LATEST_COLUMNS,
) -> DataFrame:
    """Newest row per key; a null time ranks above every time, ties go to the highest ``tie_col``."""
    rest = [c for c in columns if c != key]
    order = F.struct(F.col(time_col).isNull(), F.col(time_col), F.col(tie_col))
    return (
        snapshots.groupBy(key)
        .agg(F.max_by(F.struct(*rest), order).alias("_r"))
        .select(key, "_r.*")
        .select(*columns)
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Row count and, per column in table order, its type and non-null count.

    One aggregate covers every column.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_nn{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.explode(rows).alias("c"), "_rows").select(
        F.col("c.position").cast("int").alias("position"),
        "c.column_name",
        "c.data_type",
        F.col("c.non_null").cast("long").alias("non_null"),
        F.col("_rows").cast("long").alias("row_count"),
    )


def numeric_columns(df: DataFrame, exclude=("id",)) -> list[str]:
    """Integer and decimal columns of ``df``."""
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, (IntegralType, DecimalType)) and f.name not in exclude
    ]


def _long_form(df: DataFrame, columns) -> DataFrame:
    """(column_name, x) rows of the non-null values of ``columns`` as doubles."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in columns]
    )
    return df.select(F.explode(pairs).alias("p")).select("p.*").where(F.col("x").isNotNull())


def quantiles(df: DataFrame, columns, probabilities=(0.25, 0.5, 0.75)) -> DataFrame:
    """Exact quantiles per column, as ``column_name, n, q``; a column without values has no row.

    They interpolate linearly between closest ranks (1, 2, 3, 10 have the
    quartiles 1.75, 2.5, 4.75).  Distinct values are counted and dealt out by
    range; with the count of every range known, each value's ranks follow from
    its own range alone, so no task sorts or holds a whole column.
    """
    counts = _long_form(df, columns).groupBy("column_name", "x").agg(F.count(F.lit(1)).alias("n"))
    ranged = materialize(counts.repartitionByRange("column_name", "x").withColumn("part", F.spark_partition_id()))
    column = Window.partitionBy("column_name")
    parts = ranged.groupBy("column_name", "part").agg(F.sum("n").alias("in_part")).select(
        "column_name",
        "part",
        (F.sum("in_part").over(column.orderBy("part")) - F.col("in_part")).alias("before"),
        F.sum("in_part").over(column).alias("total"),
    )
    inside = Window.partitionBy("column_name", "part").orderBy("x")
    ranks = (
        ranged.withColumn("upto", F.sum("n").over(inside))
        .join(parts, ["column_name", "part"])
        .withColumn("end", F.col("before") + F.col("upto"))
    )

    def at(rank):
        return F.max(F.when((rank < F.col("end")) & (rank >= F.col("end") - F.col("n")), F.col("x")))

    found = []
    for number, share in enumerate(probabilities):
        place = (F.col("total") - 1) * F.lit(float(share))
        found += [at(F.floor(place)).alias(f"low{number}"), at(F.ceil(place)).alias(f"high{number}")]
    neighbours = ranks.groupBy("column_name", "total").agg(*found)

    def between(number, share):
        place = (F.col("total") - 1) * F.lit(float(share))
        low, high = F.col(f"low{number}"), F.col(f"high{number}")
        mixed = (F.ceil(place) - place) * low + (place - F.floor(place)) * high
        return F.when(low == high, low).otherwise(mixed)

    q = F.array(*[between(number, share) for number, share in enumerate(probabilities)])
    return neighbours.select("column_name", F.col("total").alias("n"), q.alias("q"))


def describe(df: DataFrame, columns=None) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles per numeric column, as doubles."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"std{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    stats = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").cast("long").alias("count"),
                F.col(f"mean{i}").alias("mean"),
                F.when(F.col(f"n{i}") >= 2, F.col(f"std{i}")).alias("std"),
                F.col(f"min{i}").alias("min"),
                F.col(f"max{i}").alias("max"),
            )
            for i, c in enumerate(cols)
        ]
    )
    columns_stats = stats.select(F.explode(rows).alias("r")).select("r.*")
    return columns_stats.join(quantiles(df, cols).drop("n"), "column_name", "left").select(
        "column_name",
        "count",
        "mean",
        "std",
        "min",
        F.col("q")[0].alias("q25"),
        F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q75"),
        "max",
    )


def top_ranked_coins(latest: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` coins with the smallest non-null market-cap rank (ties by coin_id), caps in billions."""
    return (
        latest.where(F.col("market_cap_rank").isNotNull())
        .orderBy("market_cap_rank", "coin_id")
        .limit(k)
        .select(
            "coin_id",
            "symbol",
            "name",
            "market_cap_rank",
            "current_price",
            (F.col("market_cap").cast("double") / 1e9).alias("market_cap_billions"),
            (F.col("total_volume").cast("double") / 1e9).alias("total_volume_billions"),
            "price_change_percentage_24h",
            "ath",
            "ath_change_percentage",
        )
    )


def top_volume_coins(latest: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` coins with the largest non-null volume (ties by coin_id), in billions."""
    return (
        latest.where(F.col("total_volume").isNotNull())
        .orderBy(F.col("total_volume").desc(), "coin_id")
        .limit(k)
        .select(
            "coin_id",
            "symbol",
            "name",
            (F.col("total_volume").cast("double") / 1e9).alias("total_volume_billions"),
            "market_cap_rank",
        )
    )


def price_direction(top: DataFrame, change_col: str = "price_change_percentage_24h") -> DataFrame:
    """Label each row from its own change: 'gain' at 0 or more, 'loss' below, null when null."""
    c = F.col(change_col)
    return top.select(
        "coin_id", change_col, F.when(c >= 0, F.lit("gain")).when(c < 0, F.lit("loss")).alias("direction")
    )


def ath_distance(top: DataFrame) -> DataFrame:
    """Upper-case symbol, all-time high, price, stored distance and the largest high among the rows.

    The window spans only the top-k rows it is given.
    """
    return top.select(
        "coin_id",
        F.upper("symbol").alias("symbol_upper"),
        "ath",
        "current_price",
        "ath_change_percentage",
        F.max("ath").over(Window.partitionBy()).alias("max_ath"),
    )


def histogram(df: DataFrame, columns=HISTOGRAM_COLUMNS, bins: int = 30) -> DataFrame:
    """Equal-width bins per column, empty bins included; the last bin holds the maximum.

    A constant column's range is widened by 0.5 each way.  The per-column
    range table has one row per column, so broadcasting it is size-bounded.
    """
    long = _long_form(df, columns)
    rng = long.groupBy("column_name").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    same = F.col("lo") == F.col("hi")
    rng = rng.select(
        "column_name",
        F.when(same, F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(same, F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)

    def edge(b):
        return F.col("lo") + (b - 1) * F.col("w")

    guess = (F.floor((F.col("x") - F.col("lo")) / F.col("w")) + 1).cast("int")
    adjusted = (
        F.when(F.col("x") < edge(F.col("_g")), F.col("_g") - 1)
        .when(F.col("x") >= edge(F.col("_g") + 1), F.col("_g") + 1)
        .otherwise(F.col("_g"))
    )
    counts = (
        long.join(F.broadcast(rng), "column_name")
        .withColumn("_g", guess)
        .withColumn("bin", F.least(F.greatest(adjusted, F.lit(1)), F.lit(bins)).cast("int"))
        .groupBy("column_name", "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = rng.select(
        "column_name", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    ).select(
        "column_name",
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_low"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_high"),
    )
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin", "bin_low", "bin_high", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def box_stats(df: DataFrame, column: str = "price_change_percentage_24h") -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier count of one column (as doubles).

    The quartiles are one scalar subquery; the whiskers a second pass.
    """
    vals = df.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    q = F.col("q")
    stats = quantiles(vals, ["x"]).select(F.struct("n", q[0].alias("q1"), q[1].alias("median"), q[2].alias("q3")))
    s = stats.scalar()
    iqr = s["q3"] - s["q1"]
    low_fence = s["q1"] - 1.5 * iqr
    high_fence = s["q3"] + 1.5 * iqr
    x = F.col("x")
    fences = vals.agg(
        F.min(F.when(x >= low_fence, x)).alias("lower_whisker"),
        F.max(F.when(x <= high_fence, x)).alias("upper_whisker"),
        F.count_if((x < low_fence) | (x > high_fence)).alias("outliers"),
    )
    n = F.coalesce(s["n"], F.lit(0)).cast("long")
    return fences.select(
        n.alias("n"),
        s["q1"].alias("q1"),
        s["median"].alias("median"),
        s["q3"].alias("q3"),
        iqr.alias("iqr"),
        "lower_whisker",
        "upper_whisker",
        F.when(n > 0, F.col("outliers")).cast("long").alias("outliers"),
    )


def correlation_matrix(df: DataFrame, columns=CORRELATION_COLUMNS) -> DataFrame:
    """Pairwise-complete Pearson correlations of every ordered pair of columns.

    Null when fewer than two rows have both values or either column is
    constant over them (``try_divide`` of the sample covariance by the two
    deviations); the diagonal is 1 unless null.  One aggregate computes all
    pairs.
    """
    cols = list(columns)
    xs = {c: F.col(c).cast("double") for c in cols}
    aggs = []
    pairs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            both = xs[a].isNotNull() & xs[b].isNotNull()
            xa, xb = F.when(both, xs[a]), F.when(both, xs[b])
            n = F.count_if(both)
            if i == j:
                corr = F.when((n >= 2) & (F.stddev_samp(xa) > 0), F.lit(1.0))
            else:
                corr = F.when(n >= 2, F.try_divide(F.covar_samp(xa, xb), F.stddev_samp(xa) * F.stddev_samp(xb)))
            aggs += [n.alias(f"n_{i}_{j}"), corr.alias(f"c_{i}_{j}")]
            pairs.append((i, j))
    stats = df.agg(*aggs)
    rows = []
    for i, j in pairs:
        for a, b in {(i, j), (j, i)}:
            rows.append(
                F.struct(
                    F.lit(cols[a]).alias("column_a"),
                    F.lit(cols[b]).alias("column_b"),
                    F.col(f"n_{i}_{j}").cast("long").alias("n"),
                    F.col(f"c_{i}_{j}").alias("correlation"),
                )
            )
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def value_counts(df: DataFrame, column: str, value_name: str | None = None) -> DataFrame:
    """Frequency of each non-null value, most frequent first (ties by value)."""
    name = value_name or column
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias(name))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col(name))
    )


def key_cardinality(df: DataFrame, key: str = "coin_id") -> DataFrame:
    """Total rows against distinct non-null keys (exact)."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_distinct(key).alias("distinct_coin_ids")
    )


def length_distribution(df: DataFrame, column: str = "symbol") -> DataFrame:
    """Frequency of text lengths (Unicode characters) of a column, by length."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.length(column).cast("int").alias("symbol_length"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("symbol_length")
    )


def _positive_years(books: DataFrame, column: str) -> DataFrame:
    return books.where(F.col(column).isNotNull() & (F.col(column) > 0))


def decade_counts(books: DataFrame, column: str = "first_publish_year") -> DataFrame:
    """Rows per decade of positive, non-null years (1987 gives 1980)."""
    return (
        _positive_years(books, column)
        .groupBy((F.floor(F.col(column) / 10) * 10).cast("int").alias("decade"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("decade")
    )


def year_stats(books: DataFrame, column: str = "first_publish_year") -> DataFrame:
    """Smallest, largest and mean of positive, non-null years."""
    years = _positive_years(books, column)
    return years.agg(
        F.min(column).cast("int").alias("min_year"),
        F.max(column).cast("int").alias("max_year"),
        F.avg(F.col(column).cast("double")).alias("mean_year"),
    )


def primary_author_name(authors: Column) -> Column:
    """First author's name from a JSON list of author objects.

    The name when present and a string (kept exactly); 'Unknown' when the
    first object has no name key; null when the name is null or not a
    string, and for null, empty, malformed or non-list input or a first
    element that is not an object.  Parsed in the JVM as a variant.
    """
    v = strict_variant(authors)
    first = vget(v, "$[0]", "variant")
    name_v = vget(first, "$.name", "variant")
    listed = vkind(v).startswith("ARRAY") & vkind(first).startswith("OBJECT")
    return F.when(
        listed,
        F.when(name_v.isNull(), F.lit("Unknown")).when(
            vkind(name_v) == "STRING", vget(first, "$.name", "string")
        ),
    )


def primary_author(books: DataFrame) -> DataFrame:
    """Id and primary author of each book row."""
    return books.select("id", primary_author_name(F.col("authors")).alias("primary_author"))


def top_authors(books: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` most frequent non-null primary authors (ties by name, binary order)."""
    return (
        primary_author(books)
        .where(F.col("primary_author").isNotNull())
        .groupBy(F.col("primary_author").alias("author"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), "author")
        .limit(k)
    )


def flag_shares(books: DataFrame, flags=("public_scan", "has_fulltext")) -> DataFrame:
    """Count and share of each non-null value of each boolean flag.

    The share's denominator is the flag's non-null rows; the window runs
    over the few aggregated rows only.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("flag"), F.col(f).alias("value")) for f in flags])
    counts = (
        books.select(F.explode(pairs).alias("p"))
        .select("p.*")
        .where(F.col("value").isNotNull())
        .groupBy("flag", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    total = F.sum("count").over(Window.partitionBy("flag"))
    return counts.select(
        "flag", "value", "count", (100.0 * F.col("count") / total).alias("percentage")
    ).orderBy("flag", F.col("value").desc())


def catalog_summary(books: DataFrame) -> DataFrame:
    """Books, distinct subjects and primary authors, and counts and shares of both flags."""
    author = primary_author_name(F.col("authors"))

    def share(flag):
        return F.try_divide(100.0 * F.count_if(F.col(flag)), F.count(flag).cast("double"))

    return books.agg(
        F.count(F.lit(1)).alias("total_books"),
        F.count_distinct("subject").alias("distinct_subjects"),
        F.count_distinct(author).alias("distinct_authors"),
        F.count_if(F.col("public_scan")).alias("public_scan_true"),
        share("public_scan").alias("public_scan_pct"),
        F.count_if(F.col("has_fulltext")).alias("has_fulltext_true"),
        share("has_fulltext").alias("has_fulltext_pct"),
    )


def most_edited_books(books: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` rows with the largest non-null edition count (ties by id)."""
    return (
        books.where(F.col("edition_count").isNotNull())
        .orderBy(F.col("edition_count").desc(), "id")
        .limit(k)
        .select("id", "olid", "title", "subject", "edition_count")
    )


def _json_object(v: Column, path: str) -> Column:
    """Object at ``path`` of a variant, also when it arrives as JSON text."""
    inner = vget(v, path, "variant")
    return F.when(vkind(inner) == "STRING", F.try_parse_json(vget(v, path, "string"))).otherwise(inner)


def epoch_seconds(x: Column) -> Column:
    """UTC timestamp of epoch seconds, fractions truncated toward zero."""
    return F.timestamp_seconds(x.try_cast("bigint"))


def global_metrics(records: DataFrame) -> DataFrame:
    """Headline figures of global-market payloads; absent keys count as zero.

    ``records`` holds the payload's ``data`` object as JSON text per page.
    Per-currency objects may arrive as objects or as JSON text of one.
    """
    v = F.try_parse_json("record")
    cap = _json_object(v, "$.total_market_cap")
    pct = _json_object(v, "$.market_cap_percentage")

    def num(o, key):
        return F.coalesce(vget(o, f"$.{key}", "double"), F.lit(0.0))

    return records.select(
        "request_id",
        num(cap, "usd").alias("market_cap_usd"),
        num(cap, "btc").alias("market_cap_btc"),
        num(pct, "btc").alias("btc_dominance"),
        num(pct, "eth").alias("eth_dominance"),
        vget(v, "$.active_cryptocurrencies", "bigint").alias("active_cryptocurrencies"),
        vget(v, "$.markets", "bigint").alias("markets"),
        vget(v, "$.market_cap_change_percentage_24h_usd", "double").alias("change_24h"),
        epoch_seconds(vget(v, "$.updated_at", "double")).alias("updated_at"),
    )


def price_quantiles_approx(snapshots: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile price per coin, with exact counts.

    ``percentile_approx`` merges mergeable sketches map-side, so a coin
    holding a large share of rows is summarised in parallel.  Rank error
    is at most ``1/accuracy`` of the coin's count.
    """
    prices = snapshots.where(F.col("current_price").isNotNull())
    q = F.percentile_approx("current_price", [0.5, 0.9, 0.99], accuracy)
    return (
        prices.groupBy("coin_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "coin_id",
            "n",
            F.col("q")[0].cast("decimal(18,8)").alias("p50"),
            F.col("q")[1].cast("decimal(18,8)").alias("p90"),
            F.col("q")[2].cast("decimal(18,8)").alias("p99"),
        )
    )


def distinct_coins_approx(snapshots: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct coins per UTC day of extraction (HyperLogLog++).

    The estimate is capped by the day's exact row count.
    """
    return (
        snapshots.groupBy(utc_date(F.col("_extracted_at")).alias("extract_date"))
        .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("coin_id", rsd).alias("coins"))
        .select("extract_date", "rows", F.least("coins", "rows").cast("long").alias("coins"))
    )


# Reference SQL (DuckDB) over the staged tables registered as views.

LATEST_PER_KEY_SQL = """
SELECT id, coin_id, symbol, name, current_price, market_cap, market_cap_rank, total_volume,
       price_change_percentage_24h, circulating_supply, ath, ath_change_percentage, last_updated
FROM (SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY last_updated DESC NULLS FIRST, id DESC) AS rn
      FROM market_snapshots)
WHERE rn = 1
"""

TOP_RANKED_COINS_SQL = f"""
SELECT coin_id, symbol, name, market_cap_rank, current_price,
       CAST(market_cap AS DOUBLE) / 1e9 AS market_cap_billions,
       CAST(total_volume AS DOUBLE) / 1e9 AS total_volume_billions,
       price_change_percentage_24h, ath, ath_change_percentage
FROM ({LATEST_PER_KEY_SQL}) WHERE market_cap_rank IS NOT NULL
ORDER BY market_cap_rank, coin_id LIMIT 10
"""

TOP_VOLUME_COINS_SQL = f"""
SELECT coin_id, symbol, name, CAST(total_volume AS DOUBLE) / 1e9 AS total_volume_billions, market_cap_rank
FROM ({LATEST_PER_KEY_SQL}) WHERE total_volume IS NOT NULL
ORDER BY total_volume DESC, coin_id LIMIT 10
"""

PRICE_DIRECTION_SQL = f"""
SELECT coin_id, price_change_percentage_24h,
       CASE WHEN price_change_percentage_24h >= 0 THEN 'gain'
            WHEN price_change_percentage_24h < 0 THEN 'loss' END AS direction
FROM ({TOP_RANKED_COINS_SQL})
"""

ATH_DISTANCE_SQL = f"""
SELECT coin_id, upper(symbol) AS symbol_upper, ath, current_price, ath_change_percentage,
       max(ath) OVER () AS max_ath
FROM ({TOP_RANKED_COINS_SQL})
"""

MOST_EDITED_BOOKS_SQL = """
SELECT id, olid, title, subject, edition_count FROM book_works
WHERE edition_count IS NOT NULL ORDER BY edition_count DESC, id LIMIT 15
"""

SUBJECT_COUNTS_SQL = """
SELECT subject, count(*) AS count FROM book_works WHERE subject IS NOT NULL
GROUP BY subject ORDER BY count DESC, subject
"""

KEY_CARDINALITY_SQL = """
SELECT count(*) AS total_rows, count(DISTINCT coin_id) AS distinct_coin_ids FROM coin_listings
"""

LENGTH_DISTRIBUTION_SQL = """
SELECT CAST(length(symbol) AS INTEGER) AS symbol_length, count(*) AS count
FROM coin_listings WHERE symbol IS NOT NULL GROUP BY 1 ORDER BY 1
"""

DECADE_COUNTS_SQL = """
SELECT CAST(floor(first_publish_year / 10) * 10 AS INTEGER) AS decade, count(*) AS count
FROM book_works WHERE first_publish_year > 0 GROUP BY 1 ORDER BY 1
"""

YEAR_STATS_SQL = """
SELECT CAST(min(first_publish_year) AS INTEGER) AS min_year, CAST(max(first_publish_year) AS INTEGER) AS max_year,
       avg(CAST(first_publish_year AS DOUBLE)) AS mean_year
FROM book_works WHERE first_publish_year > 0
"""

PRIMARY_AUTHOR_SQL = """
SELECT id,
  CASE WHEN json_valid(authors) AND json_type(authors) = 'ARRAY' AND json_array_length(authors) > 0
            AND json_type(json_extract(authors, '$[0]')) = 'OBJECT'
       THEN CASE WHEN NOT json_exists(json_extract(authors, '$[0]'), '$.name') THEN 'Unknown'
                 WHEN json_type(json_extract(authors, '$[0].name')) = 'VARCHAR'
                 THEN json_extract_string(authors, '$[0].name') END
  END AS primary_author
FROM book_works
"""

TOP_AUTHORS_SQL = f"""
SELECT primary_author AS author, count(*) AS count FROM ({PRIMARY_AUTHOR_SQL})
WHERE primary_author IS NOT NULL GROUP BY 1 ORDER BY count DESC, author LIMIT 15
"""

FLAG_SHARES_SQL = """
WITH flags AS (
  SELECT 'public_scan' AS flag, public_scan AS value FROM book_works
  UNION ALL SELECT 'has_fulltext', has_fulltext FROM book_works
)
SELECT flag, value, count(*) AS count,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY flag) AS percentage
FROM flags WHERE value IS NOT NULL GROUP BY flag, value
"""

CATALOG_SUMMARY_SQL = f"""
SELECT count(*) AS total_books,
       count(DISTINCT b.subject) AS distinct_subjects,
       count(DISTINCT a.primary_author) AS distinct_authors,
       count(*) FILTER (WHERE b.public_scan) AS public_scan_true,
       100.0 * count(*) FILTER (WHERE b.public_scan) / nullif(count(b.public_scan), 0) AS public_scan_pct,
       count(*) FILTER (WHERE b.has_fulltext) AS has_fulltext_true,
       100.0 * count(*) FILTER (WHERE b.has_fulltext) / nullif(count(b.has_fulltext), 0) AS has_fulltext_pct
FROM book_works b JOIN ({PRIMARY_AUTHOR_SQL}) a USING (id)
"""

_LATEST_NUMERIC_LONG = f"""
SELECT column_name, x FROM (
  SELECT CAST(current_price AS DOUBLE) AS current_price, CAST(market_cap AS DOUBLE) AS market_cap,
         CAST(market_cap_rank AS DOUBLE) AS market_cap_rank, CAST(total_volume AS DOUBLE) AS total_volume,
         CAST(price_change_percentage_24h AS DOUBLE) AS price_change_percentage_24h,
         CAST(circulating_supply AS DOUBLE) AS circulating_supply, CAST(ath AS DOUBLE) AS ath,
         CAST(ath_change_percentage AS DOUBLE) AS ath_change_percentage
  FROM ({LATEST_PER_KEY_SQL})
) UNPIVOT INCLUDE NULLS (x FOR column_name IN (current_price, market_cap, market_cap_rank, total_volume,
  price_change_percentage_24h, circulating_supply, ath, ath_change_percentage))
"""

DESCRIBE_SQL = f"""
SELECT column_name, count(x) AS count, avg(x) AS mean,
       CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
       max(x) AS max
FROM ({_LATEST_NUMERIC_LONG}) GROUP BY column_name
"""

BOX_STATS_SQL = f"""
WITH v AS (SELECT CAST(price_change_percentage_24h AS DOUBLE) AS x FROM ({LATEST_PER_KEY_SQL})
           WHERE price_change_percentage_24h IS NOT NULL),
q AS (SELECT count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v)
SELECT q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       (SELECT min(x) FROM v WHERE x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       (SELECT max(x) FROM v WHERE x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       CASE WHEN q.n > 0 THEN (SELECT count(*) FROM v WHERE x < q.q1 - 1.5 * (q.q3 - q.q1)
                                                       OR x > q.q3 + 1.5 * (q.q3 - q.q1)) END AS outliers
FROM q
"""

CORRELATION_MATRIX_SQL = f"""
WITH l AS (
  SELECT row_number() OVER () AS rid, CAST(current_price AS DOUBLE) AS current_price,
         CAST(market_cap AS DOUBLE) AS market_cap, CAST(total_volume AS DOUBLE) AS total_volume,
         CAST(price_change_percentage_24h AS DOUBLE) AS price_change_percentage_24h,
         CAST(circulating_supply AS DOUBLE) AS circulating_supply
  FROM ({LATEST_PER_KEY_SQL})
),
u AS (SELECT rid, column_name, x FROM l UNPIVOT INCLUDE NULLS (x FOR column_name IN
      (current_price, market_cap, total_volume, price_change_percentage_24h, circulating_supply))),
p AS (SELECT a.column_name AS column_a, b.column_name AS column_b,
             CASE WHEN a.x IS NOT NULL AND b.x IS NOT NULL THEN a.x END AS xa,
             CASE WHEN a.x IS NOT NULL AND b.x IS NOT NULL THEN b.x END AS xb
      FROM u a JOIN u b USING (rid))
SELECT column_a, column_b, count(xa) AS n,
       CASE WHEN count(xa) < 2 OR stddev_samp(xa) = 0 OR stddev_samp(xb) = 0 THEN NULL
            WHEN column_a = column_b THEN 1.0
            ELSE covar_samp(xa, xb) / (stddev_samp(xa) * stddev_samp(xb)) END AS correlation
FROM p GROUP BY column_a, column_b
"""
