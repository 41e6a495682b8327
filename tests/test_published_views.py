"""Published views give what the jobs of the same names give, and follow their tables."""

from __future__ import annotations

from strata import jobs
from strata.operators import views
from strata.operators.loading import Warehouse
from strata.plans.published import SOURCES, publish_views


def test_views_show_rows_loaded_later(spark):
    wh = Warehouse(spark, prefix="views_later_").create_all()
    for name, columns in {
        "book_works": "subject string, first_publish_year int",
        "trending_snapshots": "id bigint, coin_id string, name string, symbol string, market_cap_rank int, score int, price_btc int, _extracted_at timestamp",
        "global_snapshots": "id bigint, active_cryptocurrencies int, markets int, total_market_cap_usd int, total_volume_usd int, "
        "bitcoin_dominance_pct int, ethereum_dominance_pct int, market_cap_change_pct_24h int, updated_at timestamp, _extracted_at timestamp",
    }.items():
        wh.create_table("staging", name, columns)
    publish_views(wh)
    books = wh.name("analytics", "books_by_subject")
    assert spark.table(books).count() == 0 and spark.table(wh.name("analytics", "global_latest")).count() == 0
    wh.append(spark.createDataFrame([("history", 1900), ("history", None)], "subject string, first_publish_year int"), *SOURCES["books"])
    publish_views(wh)
    assert [tuple(r) for r in spark.sql(f"SELECT * FROM {books}").collect()] == [("history", 2, 1900, 1900)]
