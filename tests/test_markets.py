"""Market jobs checked against DuckDB SQL over the same tables."""

import pytest

from quarry import queries
from quarry.plans import markets
from tests.oracle import assert_matches_sql

CASES = [
    ("top_sector_per_year", markets.TOP_SECTOR_PER_YEAR_SQL, False),
    ("sector_volume_per_year", markets.SECTOR_VOLUME_PER_YEAR_SQL, False),
    ("symbol_year_growth", markets.SYMBOL_YEAR_GROWTH_SQL, False),
    ("top_growth_per_sector_year", markets.TOP_GROWTH_PER_SECTOR_YEAR_SQL, True),
    ("unlisted_symbols", markets.UNLISTED_SYMBOLS_SQL, False),
    ("daily_sector_volume", markets.DAILY_SECTOR_VOLUME_SQL, False),
    ("symbol_monthly_returns", markets.SYMBOL_MONTHLY_RETURNS_SQL, False),
    ("top_volume_days_per_year", markets.TOP_VOLUME_DAYS_PER_YEAR_SQL, False),
    ("sector_price_index", markets.SECTOR_PRICE_INDEX_SQL, False),
    ("sector_rotation_per_year", markets.SECTOR_ROTATION_PER_YEAR_SQL, False),
    ("sector_winners_backtest", markets.SECTOR_WINNERS_BACKTEST_SQL, False),
    ("volume_rollup", markets.VOLUME_ROLLUP_SQL, False),
    ("quote_rejects_report", markets.QUOTE_REJECTS_REPORT_SQL, False),
    ("quote_duplicate_days", markets.QUOTE_DUPLICATE_DAYS_SQL, False),
    ("ingest_quotes", markets.INGEST_QUOTES_SQL, False),
    ("ingest_companies", markets.INGEST_COMPANIES_SQL, False),
    ("company_listing_conflicts", markets.COMPANY_LISTING_CONFLICTS_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, name, sql, ordered):
    root = request.getfixturevalue(which)
    df = getattr(queries, name)(spark, root)
    assert_matches_sql(df, root, sql, ordered=ordered)
