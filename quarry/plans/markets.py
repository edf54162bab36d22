"""Stock-market jobs over daily exchange quotes and the company list.

A quote counts only when its ``trade_date`` is a real calendar date written
``YYYY-MM-DD`` (this also drops stray header rows).  Quotes join companies on
the exact symbol, so unlisted symbols drop out and a symbol listed on several
company rows counts once per row.

Scale notes: the quote feed is the large input.  Every job first reduces it
with a partially aggregated ``groupBy`` on (symbol, period) and joins the
company list afterwards, so the join sees one row per symbol and period
instead of one per quote.  Joins are left to adaptive execution, which
broadcasts the company side only when its measured size is under the
broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.formatting import format_double_plain, tuple_line
from quarry.functions.parsing import iso_date
from quarry.functions.predicates import is_gain
from quarry.operators.ranking import first_row_per_group, top_k_per_group
from quarry.operators.series import period_endpoints

QUOTE_COLUMNS = ["exchange", "symbol", "trade_date", "open", "high", "low", "close", "volume", "adj_close"]


def valid_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes with a real ``YYYY-MM-DD`` date, typed as ``date`` plus ``year``."""
    return (
        quotes.withColumn("trade_date", iso_date("trade_date"))
        .filter(F.col("trade_date").isNotNull())
        .withColumn("year", F.year("trade_date"))
    )


def company_sectors(companies: DataFrame) -> DataFrame:
    return companies.select("symbol", "sector")


def _symbol_year_volume(quotes: DataFrame) -> DataFrame:
    return (
        valid_quotes(quotes)
        .filter(F.col("volume").isNotNull())
        .groupBy("symbol", "year")
        .agg(F.sum("volume").alias("volume"), F.count("*").alias("n_quotes"))
    )


def sector_volume_per_year(quotes: DataFrame, companies: DataFrame) -> DataFrame:
    """Total volume, joined quote rows and distinct symbols per (year, sector)."""
    per_symbol = _symbol_year_volume(quotes).join(company_sectors(companies), "symbol")
    return per_symbol.groupBy("year", "sector").agg(
        F.sum("volume").cast("bigint").alias("total_volume"),
        F.sum("n_quotes").cast("bigint").alias("n_quotes"),
        F.count_distinct("symbol").alias("n_symbols"),
    ).select(F.col("year").cast("int").alias("year"), "sector", "total_volume", "n_quotes", "n_symbols")


def top_sector_per_year(quotes: DataFrame, companies: DataFrame) -> DataFrame:
    """The sector with the largest total volume in each year; ties go to the
    smallest sector name."""
    per_symbol = _symbol_year_volume(quotes).join(company_sectors(companies), "symbol")
    totals = per_symbol.groupBy("year", "sector").agg(F.sum("volume").alias("total_volume"))
    best = first_row_per_group(
        totals, ["year"], [-F.col("total_volume"), F.col("sector")], ["sector", "total_volume"]
    )
    return best.select(
        F.col("year").cast("int").alias("year"), "sector", F.col("total_volume").cast("bigint").alias("total_volume")
    )


def symbol_year_endpoints(quotes: DataFrame) -> DataFrame:
    priced = valid_quotes(quotes).filter(F.col("open").isNotNull() & F.col("close").isNotNull())
    return period_endpoints(priced, ["symbol", "year"])


def _pct_change(first: str, last: str):
    return F.when(F.col(first) != 0, (F.col(last) - F.col(first)) / F.col(first) * F.lit(100.0))


def symbol_year_growth(quotes: DataFrame) -> DataFrame:
    """Every symbol and year: endpoints, trading days and percent growth."""
    ends = symbol_year_endpoints(quotes)
    return ends.select(
        "symbol",
        F.col("year").cast("int").alias("year"),
        "first_date",
        "last_date",
        "first_open",
        "last_close",
        "n_days",
        _pct_change("first_open", "last_close").alias("growth_pct"),
    )


def top_growth_per_sector_year(quotes: DataFrame, companies: DataFrame) -> DataFrame:
    """Per sector and year, the symbol whose price rose most from the year's
    first open to its last close.  Only gainers with a positive first open
    compete; ties go to the smallest symbol.  Sorted by sector, then year."""
    ends = symbol_year_endpoints(quotes).filter(is_gain("first_open", "last_close"))
    growth = ends.select(
        "symbol", "year", ((F.col("last_close") - F.col("first_open")) / F.col("first_open") * 100.0).alias("growth_pct")
    )
    joined = growth.join(company_sectors(companies), "symbol")
    best = first_row_per_group(
        joined, ["sector", "year"], [-F.col("growth_pct"), F.col("symbol")], ["symbol", "growth_pct"]
    )
    return best.select("sector", F.col("year").cast("int").alias("year"), "symbol", "growth_pct").orderBy(
        "sector", "year"
    )


def growth_report_lines(quotes: DataFrame, companies: DataFrame) -> DataFrame:
    """``('SECTOR', 'YEAR', 'SYMBOL', 'G%')`` lines of the top growth report."""
    top = top_growth_per_sector_year(quotes, companies)
    line = tuple_line(
        F.col("sector"),
        F.lpad(F.col("year").cast("string"), 4, "0"),
        F.col("symbol"),
        F.concat(format_double_plain(F.col("growth_pct")), F.lit("%")),
    )
    return top.select(line.alias("line"), "sector", "year").orderBy("sector", "year").select("line")


def unlisted_symbols(quotes: DataFrame, companies: DataFrame) -> DataFrame:
    """Symbols in the quote feed that no company row lists."""
    per_symbol = valid_quotes(quotes).groupBy("symbol").agg(
        F.count("*").alias("n_quotes"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    return per_symbol.join(companies.select("symbol"), "symbol", "left_anti")


def daily_sector_volume(quotes: DataFrame, companies: DataFrame) -> DataFrame:
    """Daily volume and distinct trading symbols per sector."""
    per_symbol = (
        valid_quotes(quotes)
        .filter(F.col("volume").isNotNull())
        .groupBy("symbol", "trade_date")
        .agg(F.sum("volume").alias("volume"))
    )
    joined = per_symbol.join(company_sectors(companies), "symbol")
    return joined.groupBy("sector", "trade_date").agg(
        F.sum("volume").cast("bigint").alias("total_volume"),
        F.count_distinct("symbol").alias("n_symbols"),
    )


def symbol_monthly_returns(quotes: DataFrame) -> DataFrame:
    """Return from each month's first open to its last close, per symbol."""
    priced = (
        valid_quotes(quotes)
        .filter(F.col("open").isNotNull() & F.col("close").isNotNull())
        .withColumn("month", F.trunc("trade_date", "month"))
    )
    ends = period_endpoints(priced, ["symbol", "month"])
    return ends.select(
        "symbol", "month", "first_open", "last_close", _pct_change("first_open", "last_close").alias("return_pct")
    )


def top_volume_days_per_year(quotes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` heaviest symbol-days of each year; a symbol-day's volume is
    the largest of its rows, so repeated rows do not add up."""
    days = (
        valid_quotes(quotes)
        .filter(F.col("volume").isNotNull())
        .groupBy("symbol", "trade_date", "year")
        .agg(F.max("volume").alias("volume"))
    )
    ranked = top_k_per_group(
        days, ["year"], [F.col("volume").desc(), F.col("symbol"), F.col("trade_date")], k
    )
    return ranked.select(
        F.col("year").cast("int").alias("year"), F.col("rank").cast("int").alias("rank"), "symbol", "trade_date", "volume"
    )


def approx_volume_quantiles_per_sector_year(
    quotes: DataFrame, companies: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Median and 90th-percentile quote volume per (year, sector).

    ``percentile_approx`` keeps a mergeable sketch per group (relative rank
    error ``1/accuracy``), so a hot sector is summarised map-side.
    """
    joined = (
        valid_quotes(quotes)
        .filter(F.col("volume").isNotNull())
        .select("symbol", "year", "volume")
        .join(company_sectors(companies), "symbol")
    )
    agg = joined.groupBy("year", "sector").agg(
        F.count("*").alias("n_quotes"),
        F.percentile_approx("volume", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select(
        F.col("year").cast("int").alias("year"),
        "sector",
        "n_quotes",
        F.col("_q")[0].cast("bigint").alias("p50_volume"),
        F.col("_q")[1].cast("bigint").alias("p90_volume"),
    )


def ingest_quotes(quotes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw quotes into a typed table and a quarantine.

    The typed table keeps every row with a real date (repeats and conflicting
    quotes included); the quarantine holds the rest with a ``reason``.
    """
    typed_date = iso_date("trade_date")
    typed = (
        quotes.withColumn("_d", typed_date)
        .filter(F.col("_d").isNotNull())
        .select(
            "exchange",
            "symbol",
            F.col("_d").alias("trade_date"),
            F.year("_d").cast("int").alias("year"),
            "open",
            "high",
            "low",
            "close",
            "volume",
            "adj_close",
        )
    )
    rejects = quotes.filter(typed_date.isNull()).withColumn(
        "reason",
        F.when(_is_header(), F.lit("header")).otherwise(F.lit("bad_date")),
    )
    return typed, rejects


def _is_header():
    return (F.col("symbol") == "stock_symbol") | (F.col("trade_date") == "date")


def quote_rejects_report(quotes: DataFrame) -> DataFrame:
    """Rows per data-quality problem of the raw feed."""
    real = iso_date("trade_date").isNotNull()
    reasons = F.when(_is_header(), F.array(F.lit("header"))).otherwise(
        F.filter(
            F.array(
                F.when(~real, F.lit("bad_date")),
                F.when(real & F.col("close").isNull(), F.lit("null_close")),
                F.when(real & F.col("volume").isNull(), F.lit("null_volume")),
                F.when(real & (F.col("open") == 0), F.lit("zero_open")),
            ),
            lambda r: r.isNotNull(),
        )
    )
    return (
        quotes.select(F.explode(reasons).alias("reason"))
        .groupBy("reason")
        .agg(F.count("*").alias("n_rows"))
    )


def sector_price_index(quotes: DataFrame, companies: DataFrame) -> DataFrame:
    """Daily price index of each sector, starting from 100.

    A symbol's price on a day is its highest positive close; its ratio is that
    price over the one before, however long ago.  The index chains the plain
    mean of the ratios of the sector's symbols.  A symbol counts for every
    sector that lists it.  Prices are reduced to one row a symbol and day
    before they are ordered, so the windows hold at most a row for each day.
    """
    priced = valid_quotes(quotes).where(F.col("close") > 0)
    prices = priced.groupBy("symbol", "trade_date").agg(F.max("close").alias("price"))
    before = F.lag("price").over(Window.partitionBy("symbol").orderBy("trade_date"))
    ratios = prices.withColumn("ratio", F.col("price") / before).where(F.col("ratio").isNotNull())
    means = (
        ratios.join(company_sectors(companies).distinct(), "symbol")
        .groupBy("sector", "trade_date")
        .agg(F.count("*").alias("n_symbols"), F.avg("ratio").alias("mean_ratio"))
    )
    so_far = Window.partitionBy("sector").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return means.withColumn("index_value", 100 * F.product("mean_ratio").over(so_far))


def volume_rollup(quotes: DataFrame, companies: DataFrame) -> DataFrame:
    """Traded volume and distinct symbols by year and sector, with the totals
    of each year (null sector), of each sector (null year) and of everything."""
    per_symbol = _symbol_year_volume(quotes).join(company_sectors(companies), "symbol")
    totals = per_symbol.cube("year", "sector").agg(F.sum("volume").alias("total_volume"), F.count_distinct("symbol").alias("n_symbols"))
    return totals.select(F.col("year").cast("int").alias("year"), "sector", F.col("total_volume").cast("bigint").alias("total_volume"), "n_symbols")


def sector_rotation_per_year(quotes: DataFrame, companies: DataFrame) -> DataFrame:
    """Rank of each sector by traded volume in every year, and how many ranks
    it climbed since the year before (null if it was not traded then).  Ties
    go to the smallest sector name."""
    per_symbol = _symbol_year_volume(quotes).join(company_sectors(companies), "symbol")
    totals = per_symbol.groupBy(F.col("year").cast("int").alias("year"), "sector").agg(F.sum("volume").cast("bigint").alias("total_volume"))
    ranked = totals.withColumn("rank", F.row_number().over(Window.partitionBy("year").orderBy(F.desc("total_volume"), "sector")))
    before = Window.partitionBy("sector").orderBy("year")
    previous = F.when(F.lag("year").over(before) == F.col("year") - 1, F.lag("rank").over(before))
    return ranked.withColumn("previous_rank", previous).withColumn("rank_change", F.col("previous_rank") - F.col("rank"))


def sector_winners_backtest(quotes: DataFrame, companies: DataFrame) -> DataFrame:
    """What holding each sector's best company of one year through the next would have earned.

    A year's winners are the symbols that grew most in their sector; ties go
    to the smallest symbol, and a symbol counts for every sector it won.
    ``market_growth_pct`` is the mean over all listed symbols.  Both values
    start from 100 and chain the yearly means.  Only one row for each symbol
    and year is joined, and the last window holds one row for each year.
    """
    growth = symbol_year_growth(quotes).where(F.col("growth_pct").isNotNull()).select("symbol", "year", "growth_pct")
    gainers = growth.where("growth_pct > 0").join(company_sectors(companies).distinct(), "symbol")
    winners = first_row_per_group(gainers, ["sector", "year"], [-F.col("growth_pct"), F.col("symbol")], ["symbol"])
    held = winners.select("symbol", (F.col("year") + 1).alias("year")).join(growth, ["symbol", "year"])
    picks = held.groupBy("year").agg(F.count("*").alias("n_picks"), F.avg("growth_pct").alias("picks_growth_pct"))
    listed = growth.join(companies.select("symbol"), "symbol", "left_semi")
    market = listed.groupBy("year").agg(F.avg("growth_pct").alias("market_growth_pct"))
    so_far = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    value = lambda mean: 100 * F.product(1 + F.col(mean) / 100).over(so_far)
    return (
        picks.join(market, "year")
        .withColumn("picks_value", value("picks_growth_pct"))
        .withColumn("market_value", value("market_growth_pct"))
    )


def quote_duplicate_days(quotes: DataFrame) -> DataFrame:
    """Symbol-days with several rows: how many, and how many distinct versions."""
    rows = quotes.withColumn("_d", iso_date("trade_date")).filter(F.col("_d").isNotNull())
    return (
        rows.groupBy("symbol", F.col("_d").alias("trade_date"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(F.struct(*QUOTE_COLUMNS)).alias("n_versions"),
        )
        .filter(F.col("n_rows") > 1)
    )


def ingest_companies(companies: DataFrame) -> DataFrame:
    """The company list typed: ``ipo_year`` as an integer, null for ``n/a``."""
    ipo = F.when(F.col("ipo_year").rlike(r"^[0-9]+\z"), F.col("ipo_year").try_cast("int"))
    return companies.select("symbol", "name", ipo.alias("ipo_year"), "sector", "industry")


def company_listing_conflicts(companies: DataFrame) -> DataFrame:
    """Symbols listed more than once, with the distinct sectors they claim."""
    return (
        companies.groupBy("symbol")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("sector").alias("n_sectors"),
            F.array_sort(F.collect_set("sector")).alias("sectors"),
        )
        .filter(F.col("n_rows") > 1)
    )


# ---------------------------------------------------------------------------
# DuckDB SQL stating what each job returns, used by the tests.

VALID_QUOTES_CTE = """
vq AS (
  SELECT *, TRY_CAST(trade_date AS DATE) AS d
  FROM quotes
  WHERE regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND TRY_CAST(trade_date AS DATE) IS NOT NULL
)"""

TOP_SECTOR_PER_YEAR_SQL = f"""
WITH {VALID_QUOTES_CTE},
s AS (
  SELECT year(vq.d) AS year, c.sector, SUM(vq.volume) AS total_volume
  FROM vq JOIN companies c ON vq.symbol = c.symbol
  WHERE vq.volume IS NOT NULL
  GROUP BY 1, 2
)
SELECT CAST(year AS INTEGER) AS year, sector, CAST(total_volume AS BIGINT) AS total_volume
FROM (SELECT *, row_number() OVER (PARTITION BY year ORDER BY total_volume DESC, sector) AS rn FROM s)
WHERE rn = 1
"""

SECTOR_VOLUME_PER_YEAR_SQL = f"""
WITH {VALID_QUOTES_CTE}
SELECT CAST(year(vq.d) AS INTEGER) AS year, c.sector,
       CAST(SUM(vq.volume) AS BIGINT) AS total_volume,
       COUNT(*) AS n_quotes, COUNT(DISTINCT vq.symbol) AS n_symbols
FROM vq JOIN companies c ON vq.symbol = c.symbol
WHERE vq.volume IS NOT NULL
GROUP BY 1, 2
"""

SYMBOL_YEAR_ENDPOINTS_CTE = f"""
{VALID_QUOTES_CTE},
pq AS (SELECT *, year(d) AS year FROM vq WHERE open IS NOT NULL AND close IS NOT NULL),
ends AS (
  SELECT symbol, year, MIN(d) AS first_date, MAX(d) AS last_date, COUNT(DISTINCT d) AS n_days
  FROM pq GROUP BY 1, 2
),
ep AS (
  SELECT e.symbol, e.year, e.first_date, e.last_date, e.n_days,
    (SELECT MIN(open) FROM pq WHERE pq.symbol = e.symbol AND pq.d = e.first_date) AS first_open,
    (SELECT MAX(close) FROM pq WHERE pq.symbol = e.symbol AND pq.d = e.last_date) AS last_close
  FROM ends e
)"""

SYMBOL_YEAR_GROWTH_SQL = f"""
WITH {SYMBOL_YEAR_ENDPOINTS_CTE}
SELECT symbol, CAST(year AS INTEGER) AS year, first_date, last_date, first_open, last_close, n_days,
  CASE WHEN first_open <> 0 THEN (last_close - first_open) / first_open * 100 END AS growth_pct
FROM ep
"""

TOP_GROWTH_PER_SECTOR_YEAR_SQL = f"""
WITH {SYMBOL_YEAR_ENDPOINTS_CTE},
g AS (
  SELECT c.sector, ep.year, ep.symbol, (last_close - first_open) / first_open * 100 AS growth_pct
  FROM ep JOIN companies c ON ep.symbol = c.symbol
  WHERE first_open > 0 AND first_open < last_close
)
SELECT sector, CAST(year AS INTEGER) AS year, symbol, growth_pct
FROM (SELECT *, row_number() OVER (PARTITION BY sector, year ORDER BY growth_pct DESC, symbol) AS rn FROM g)
WHERE rn = 1
ORDER BY sector, year
"""

UNLISTED_SYMBOLS_SQL = f"""
WITH {VALID_QUOTES_CTE}
SELECT symbol, COUNT(*) AS n_quotes, MIN(d) AS first_date, MAX(d) AS last_date
FROM vq WHERE symbol NOT IN (SELECT symbol FROM companies WHERE symbol IS NOT NULL)
GROUP BY symbol
"""

DAILY_SECTOR_VOLUME_SQL = f"""
WITH {VALID_QUOTES_CTE}
SELECT c.sector, vq.d AS trade_date, CAST(SUM(vq.volume) AS BIGINT) AS total_volume,
       COUNT(DISTINCT vq.symbol) AS n_symbols
FROM vq JOIN companies c ON vq.symbol = c.symbol
WHERE vq.volume IS NOT NULL
GROUP BY 1, 2
"""

SYMBOL_MONTHLY_RETURNS_SQL = f"""
WITH {VALID_QUOTES_CTE},
pq AS (SELECT *, date_trunc('month', d)::DATE AS month FROM vq WHERE open IS NOT NULL AND close IS NOT NULL),
ends AS (SELECT symbol, month, MIN(d) AS fd, MAX(d) AS ld FROM pq GROUP BY 1, 2),
ep AS (
  SELECT e.symbol, e.month,
    (SELECT MIN(open) FROM pq WHERE pq.symbol = e.symbol AND pq.d = e.fd) AS first_open,
    (SELECT MAX(close) FROM pq WHERE pq.symbol = e.symbol AND pq.d = e.ld) AS last_close
  FROM ends e
)
SELECT symbol, month, first_open, last_close,
  CASE WHEN first_open <> 0 THEN (last_close - first_open) / first_open * 100 END AS return_pct
FROM ep
"""

TOP_VOLUME_DAYS_PER_YEAR_SQL = f"""
WITH {VALID_QUOTES_CTE},
days AS (SELECT symbol, d AS trade_date, MAX(volume) AS volume FROM vq WHERE volume IS NOT NULL GROUP BY 1, 2)
SELECT CAST(year AS INTEGER) AS year, CAST(rank AS INTEGER) AS rank, symbol, trade_date, volume FROM (
  SELECT *, year(trade_date) AS year,
    row_number() OVER (PARTITION BY year(trade_date) ORDER BY volume DESC, symbol, trade_date) AS rank
  FROM days)
WHERE rank <= 10
"""

QUOTE_REJECTS_REPORT_SQL = """
WITH r AS (
  SELECT *,
    (symbol = 'stock_symbol' OR trade_date = 'date') AS is_header,
    (regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND TRY_CAST(trade_date AS DATE) IS NOT NULL) AS real_date
  FROM quotes
), tagged AS (
  SELECT 'header' AS reason FROM r WHERE is_header
  UNION ALL SELECT 'bad_date' FROM r WHERE NOT is_header AND NOT real_date
  UNION ALL SELECT 'null_close' FROM r WHERE NOT is_header AND real_date AND close IS NULL
  UNION ALL SELECT 'null_volume' FROM r WHERE NOT is_header AND real_date AND volume IS NULL
  UNION ALL SELECT 'zero_open' FROM r WHERE NOT is_header AND real_date AND open = 0
)
SELECT reason, COUNT(*) AS n_rows FROM tagged GROUP BY reason
"""

QUOTE_DUPLICATE_DAYS_SQL = f"""
WITH {VALID_QUOTES_CTE}
SELECT symbol, d AS trade_date, COUNT(*) AS n_rows,
  COUNT(DISTINCT (exchange, symbol, trade_date, open, high, low, close, volume, adj_close)) AS n_versions
FROM vq GROUP BY 1, 2 HAVING COUNT(*) > 1
"""

INGEST_QUOTES_SQL = f"""
WITH {VALID_QUOTES_CTE}
SELECT exchange, symbol, d AS trade_date, CAST(year(d) AS INTEGER) AS year,
       open, high, low, close, volume, adj_close
FROM vq
"""

INGEST_COMPANIES_SQL = """
SELECT symbol, name,
  CASE WHEN regexp_full_match(ipo_year, '[0-9]+') THEN TRY_CAST(ipo_year AS INTEGER) END AS ipo_year,
  sector, industry
FROM companies
"""

COMPANY_LISTING_CONFLICTS_SQL = """
SELECT symbol, COUNT(*) AS n_rows, COUNT(DISTINCT sector) AS n_sectors,
       list_sort(list_distinct(list(sector))) AS sectors
FROM companies GROUP BY symbol HAVING COUNT(*) > 1
"""

SECTOR_PRICE_INDEX_SQL = f"""
WITH {VALID_QUOTES_CTE},
prices AS (SELECT symbol, d AS trade_date, MAX(close) AS price FROM vq WHERE close > 0 GROUP BY 1, 2),
ratios AS (SELECT *, price / lag(price) OVER (PARTITION BY symbol ORDER BY trade_date) AS ratio FROM prices),
means AS (
  SELECT sector, trade_date, COUNT(*) AS n_symbols, AVG(ratio) AS mean_ratio
  FROM ratios JOIN (SELECT DISTINCT symbol, sector FROM companies) USING (symbol)
  WHERE ratio IS NOT NULL GROUP BY 1, 2)
SELECT *, 100 * product(mean_ratio) OVER (PARTITION BY sector ORDER BY trade_date) AS index_value FROM means
"""

VOLUME_ROLLUP_SQL = f"""
WITH {VALID_QUOTES_CTE}
SELECT CAST(year(d) AS INTEGER) AS year, sector, CAST(SUM(volume) AS BIGINT) AS total_volume, COUNT(DISTINCT vq.symbol) AS n_symbols
FROM vq JOIN companies USING (symbol) WHERE volume IS NOT NULL GROUP BY CUBE(1, 2) HAVING COUNT(*) > 0
"""

SECTOR_ROTATION_PER_YEAR_SQL = f"""
WITH {VALID_QUOTES_CTE},
totals AS (
  SELECT CAST(year(d) AS INTEGER) AS year, sector, CAST(SUM(volume) AS BIGINT) AS total_volume
  FROM vq JOIN companies USING (symbol) WHERE volume IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY total_volume DESC, sector) AS INTEGER) AS rank FROM totals)
SELECT r.*, p.rank AS previous_rank, p.rank - r.rank AS rank_change
FROM ranked r LEFT JOIN ranked p ON p.sector IS NOT DISTINCT FROM r.sector AND p.year = r.year - 1
"""

SECTOR_WINNERS_BACKTEST_SQL = f"""
WITH {SYMBOL_YEAR_ENDPOINTS_CTE},
growth AS (SELECT symbol, year, (last_close - first_open) / first_open * 100 AS g FROM ep WHERE first_open <> 0),
winners AS (
  SELECT sector, year, symbol FROM growth JOIN (SELECT DISTINCT symbol, sector FROM companies) USING (symbol)
  WHERE g > 0 QUALIFY row_number() OVER (PARTITION BY sector, year ORDER BY g DESC, symbol) = 1),
picks AS (
  SELECT growth.year, COUNT(*) AS n_picks, AVG(g) AS picks_growth_pct
  FROM winners w JOIN growth ON growth.symbol = w.symbol AND growth.year = w.year + 1 GROUP BY 1),
market AS (SELECT year, AVG(g) AS market_growth_pct FROM growth WHERE symbol IN (SELECT symbol FROM companies) GROUP BY 1)
SELECT CAST(year AS INTEGER) AS year, n_picks, picks_growth_pct, market_growth_pct,
  100 * product(1 + picks_growth_pct / 100) OVER (ORDER BY year) AS picks_value,
  100 * product(1 + market_growth_pct / 100) OVER (ORDER BY year) AS market_value
FROM picks JOIN market USING (year)
"""
