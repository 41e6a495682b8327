"""Market analyses over long series: as-of prices, effect of trending, risk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.warehouse import FACT_LOAD_SQL

WEEK = 7 * 24 * 3600


def latest_values(moments: DataFrame, series: DataFrame, keys, within: int) -> DataFrame:
    """Add to each moment the latest value of its series up to then, at most ``within`` seconds old.

    ``moments`` has the ``keys`` and ``at``; ``series`` has the ``keys``, ``at``, ``id``
    and ``value``.  Of values at one time the highest id counts.  Adds ``value_at`` and
    ``value``, null where there is none.

    Both are sorted into one timeline and the last value is carried along, so the
    work is linear and no pairs are formed.  Timelines are cut into blocks as long as
    ``within``, and a value also counts in the block after its own: a long series
    is shared by many tasks.
    """
    keys = list(keys)
    length = F.lit(within * 1_000_000)
    block = F.floor(F.unix_micros("at") / length)
    fields = [name for name in moments.columns if name not in (*keys, "at")]
    asked = moments.select(
        *keys, "at", block.alias("_block"), F.struct(*fields, F.lit(True).alias("_asked")).alias("_moment"),
        F.lit(None).cast("long").alias("id"), F.lit(None).cast(series.schema["value"].dataType).alias("value"),
    )
    known = series.where("value IS NOT NULL").select(
        *keys, "at", F.explode(F.array(block, block + 1)).alias("_block"), F.lit(None).cast(asked.schema["_moment"].dataType).alias("_moment"), "id", "value"
    )
    # At one time, values come before the moments that may see them.
    timeline = Window.partitionBy(*keys, "_block").orderBy("at", F.col("_moment").isNotNull(), "id")
    carried = F.last(F.when(F.col("_moment").isNull(), F.struct("at", "value")), ignorenulls=True).over(timeline)
    fresh = F.unix_micros("at") - F.unix_micros("_last.at") <= length
    return (
        asked.unionByName(known)
        .withColumn("_last", carried)
        .where("_moment IS NOT NULL")
        .select(*keys, "at", *[F.col(f"_moment.{name}").alias(name) for name in fields], F.when(fresh, F.col("_last")).alias("_last"))
        .select(*keys, "at", *fields, F.col("_last.at").alias("value_at"), F.col("_last.value").alias("value"))
    )


def _before_and_after(appearances: DataFrame, series: DataFrame, keys, within: int) -> DataFrame:
    """The values ``before`` and ``after`` each appearance, by its ``keys`` and ``_extracted_at``.

    The value after it is the latest one up to ``within`` seconds later, if that is a newer one.
    """
    later = F.timestamp_micros(F.unix_micros("_extracted_at") + within * 1_000_000)
    moments = appearances.select(
        *keys, "_extracted_at", F.explode(F.array(F.struct(F.col("_extracted_at").alias("at"), F.lit(False).alias("later")), F.struct(later.alias("at"), F.lit(True).alias("later")))).alias("_m")
    ).select(*keys, "_extracted_at", "_m.*")
    found = latest_values(moments, series, keys, within)
    newer = F.col("later") & (F.col("value_at") > F.col("_extracted_at"))
    return found.groupBy(*keys, "_extracted_at").agg(
        F.max(F.when(~F.col("later"), F.col("value"))).alias("before"), F.max(F.when(newer, F.col("value"))).alias("after")
    )


def _percent(before: Column, after: Column) -> Column:
    return (after.cast("double") / before.cast("double") - 1) * 100


def trending_price_effect(trending: DataFrame, snapshots: DataFrame, market: DataFrame, within: int = WEEK) -> DataFrame:
    """Price change of each trending coin after it appeared, next to the whole market's change.

    One row per coin and appearance, with null for what is missing.
    """
    appearances = trending.groupBy("coin_id", "_extracted_at").agg(F.min("score").cast("int").alias("best_score"))
    prices = snapshots.where("current_price > 0").select("coin_id", F.col("_extracted_at").alias("at"), "id", F.col("current_price").alias("value"))
    caps = market.where("total_market_cap_usd > 0").select(F.col("_extracted_at").alias("at"), "id", F.col("total_market_cap_usd").alias("value"))
    # Only coins that trend need a timeline.
    prices = prices.join(appearances.select("coin_id").distinct(), "coin_id", "left_semi")
    coin = _before_and_after(appearances, prices, ["coin_id"], within)
    whole = _before_and_after(appearances.select("_extracted_at").distinct(), caps, [], within)
    market_pct = whole.select("_extracted_at", _percent(F.col("before"), F.col("after")).alias("market_pct"))
    return (
        appearances.join(coin, ["coin_id", "_extracted_at"])
        .join(market_pct, "_extracted_at")
        .withColumn("change_pct", _percent(F.col("before"), F.col("after")))
        .select(
            "coin_id", "_extracted_at", "best_score", F.col("before").alias("price_before"), F.col("after").alias("price_after"),
            "change_pct", "market_pct", (F.col("change_pct") - F.col("market_pct")).alias("excess_pct"),
        )
    )


def coin_risk(facts: DataFrame) -> DataFrame:
    """Total return, volatility of daily returns and deepest fall from a peak, per coin.

    A day's close is its last extracted price above 0; days without one are
    skipped.  Closes are found by a partial aggregate.  The calendar bounds the days
    that a coin can have, so its closes fit one window however busy it is.
    """
    closes = (
        facts.where("current_price > 0")
        .groupBy("coin_id", "date_key")
        .agg(F.max_by("current_price", "_extracted_at").cast("double").alias("close"))
    )
    days = Window.partitionBy("coin_id").orderBy("date_key")
    upto = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = closes.select(
        "coin_id", "date_key", "close",
        F.ln(F.col("close") / F.lag("close").over(days)).alias("step"),
        (F.col("close") / F.max("close").over(upto) - 1).alias("fall"),
    )

    def day(key: Column) -> Column:
        return F.to_date(key.cast("string"), "yyyyMMdd")

    return steps.groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("days"),
        day(F.min("date_key")).alias("first_day"),
        day(F.max("date_key")).alias("last_day"),
        (F.max_by("close", "date_key") / F.min_by("close", "date_key") - 1).alias("total_return"),
        F.stddev_samp("step").alias("volatility"),
        F.min("fall").alias("max_drawdown"),
    )


# Reference SQL (DuckDB) over the staged tables registered as views.

TRENDING_PRICE_EFFECT_SQL = """
WITH seen AS (SELECT coin_id, _extracted_at AS t, min(score) AS best_score FROM trending_snapshots GROUP BY ALL),
priced AS (
  SELECT s.*,
    (SELECT current_price FROM market_snapshots m WHERE m.coin_id = s.coin_id AND current_price > 0
       AND m._extracted_at BETWEEN s.t - INTERVAL 7 DAY AND s.t ORDER BY m._extracted_at DESC, id DESC LIMIT 1) AS b,
    (SELECT current_price FROM market_snapshots m WHERE m.coin_id = s.coin_id AND current_price > 0
       AND m._extracted_at > s.t AND m._extracted_at <= s.t + INTERVAL 7 DAY ORDER BY m._extracted_at DESC, id DESC LIMIT 1) AS a,
    (SELECT total_market_cap_usd FROM global_snapshots m WHERE total_market_cap_usd > 0
       AND m._extracted_at BETWEEN s.t - INTERVAL 7 DAY AND s.t ORDER BY m._extracted_at DESC, id DESC LIMIT 1) AS mb,
    (SELECT total_market_cap_usd FROM global_snapshots m WHERE total_market_cap_usd > 0
       AND m._extracted_at > s.t AND m._extracted_at <= s.t + INTERVAL 7 DAY ORDER BY m._extracted_at DESC, id DESC LIMIT 1) AS ma
  FROM seen s
),
rated AS (SELECT *, (a::DOUBLE / b::DOUBLE - 1) * 100 AS change_pct, (ma::DOUBLE / mb::DOUBLE - 1) * 100 AS market_pct FROM priced)
SELECT coin_id, t AS _extracted_at, best_score, b AS price_before, a AS price_after, change_pct, market_pct, change_pct - market_pct AS excess_pct
FROM rated
"""

COIN_RISK_SQL = f"""
WITH fact AS ({FACT_LOAD_SQL}),
closes AS (
  SELECT coin_id, strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS d, arg_max(current_price, _extracted_at)::DOUBLE AS c
  FROM fact WHERE current_price > 0 GROUP BY ALL
),
pairs AS (
  SELECT *, (SELECT max(c) FROM closes p WHERE p.coin_id = x.coin_id AND p.d <= x.d) AS peak,
            (SELECT arg_max(c, d) FROM closes p WHERE p.coin_id = x.coin_id AND p.d < x.d) AS previous
  FROM closes x
)
SELECT coin_id, count(*) AS days, min(d) AS first_day, max(d) AS last_day, arg_max(c, d) / arg_min(c, d) - 1 AS total_return,
       CASE WHEN count(*) > 2 THEN stddev_samp(ln(c / previous)) END AS volatility, min(c / peak - 1) AS max_drawdown
FROM pairs GROUP BY coin_id
"""
