"""Reference SQL for the jobs whose result SQL can state.

Each constant is a DuckDB query over the landed tables registered as views
under their own names (raw_pages, statements, prices, shares, code_cache,
stored_cells). The tests run them next to the Spark jobs and compare the
results row for row. They are written independently of the Spark code:
the as-of matches, for instance, are brute-force joins over all earlier
observations rather than a sorted scan.
"""

from __future__ import annotations

# NaN is tested by its text form: DuckDB's isnan misses some NaN values
# read from Parquet.
# Strip surrounding white space (DuckDB's trim removes spaces only).
_STRIP = "regexp_replace({x}, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')"


def _strip(x: str) -> str:
    return _STRIP.format(x=x)


def _lenient(x: str) -> str:
    c = _strip(f"replace(replace({x}, ',', ''), '%', '')")
    return (f"CASE WHEN regexp_full_match({c}, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?') "
            f"THEN TRY_CAST({c} AS DOUBLE) END")


LATEST_PAGES_CTE = """
latest AS (
  SELECT kind, ticker, page_no,
         arg_max(fetch_id, struct_pack(t := fetched_at, i := fetch_id)) AS fetch_id,
         arg_max(status, struct_pack(t := fetched_at, i := fetch_id)) AS status,
         max(fetched_at) AS fetched_at
  FROM raw_pages GROUP BY kind, ticker, page_no)
"""

LATEST_PAGES_SQL = f"""
WITH {LATEST_PAGES_CTE}
SELECT kind, ticker, page_no, fetch_id, status, fetched_at, status >= 400 AS failed FROM latest
"""

FAILED_FETCHES_SQL = f"""
WITH {LATEST_PAGES_CTE}
SELECT kind, ticker, page_no, status, fetched_at FROM latest WHERE status >= 400
"""

STATEMENT_CELLS_CTE = """
cells AS (
  SELECT ticker, freq, statement, item,
         CAST(try_strptime(substr(period, 1, 10), '%Y-%m-%d') AS DATE) AS period_end,
         max(CASE WHEN lower(CAST(value AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE value END) AS value
  FROM statements
  WHERE regexp_full_match(period, '\\d{4}-\\d{2}-\\d{2}( 00:00:00)?')
    AND try_strptime(substr(period, 1, 10), '%Y-%m-%d') IS NOT NULL
  GROUP BY ticker, freq, statement, item, period_end)
"""

STATEMENT_CELLS_SQL = f"WITH {STATEMENT_CELLS_CTE} SELECT * FROM cells"

# The concepts' line items per statement, in priority order.
PICKED_CTE = """
aliases(concept, statement, item, prio) AS (VALUES
  ('net_income', 'income', 'Net Income', 0),
  ('equity', 'balance', 'Stockholders Equity', 0),
  ('equity', 'balance', 'Total Stockholder Equity', 1),
  ('equity', 'balance', 'Common Stock Equity', 2),
  ('assets', 'balance', 'Total Assets', 0),
  ('eps', 'income', 'Diluted EPS', 0),
  ('eps', 'income', 'Basic EPS', 1)),
picked AS (
  SELECT s.ticker, s.freq, a.concept, arg_min(a.item, a.prio) AS item,
         any_value(a.statement) AS statement
  FROM (SELECT DISTINCT ticker, freq, statement, item FROM statements) s
  JOIN aliases a ON s.statement = a.statement AND s.item = a.item
  GROUP BY s.ticker, s.freq, a.concept)
"""

PICKED_LINE_ITEMS_SQL = f"WITH {PICKED_CTE} SELECT ticker, freq, concept, item FROM picked"

ALIGNED_CTE = f"""
{STATEMENT_CELLS_CTE}, {PICKED_CTE},
aligned AS (
  SELECT c.ticker, c.freq, c.period_end,
         max(CASE WHEN p.concept = 'net_income' THEN c.value END) AS net_income,
         max(CASE WHEN p.concept = 'equity' THEN c.value END) AS equity,
         max(CASE WHEN p.concept = 'assets' THEN c.value END) AS assets,
         max(CASE WHEN p.concept = 'eps' THEN c.value END) AS eps
  FROM cells c JOIN picked p
    ON c.ticker = p.ticker AND c.freq = p.freq AND c.statement = p.statement AND c.item = p.item
  GROUP BY c.ticker, c.freq, c.period_end)
"""

ALIGNED_STATEMENTS_SQL = f"WITH {ALIGNED_CTE} SELECT * FROM aligned"

WALL_CLOCK_CTE = """
px AS (
  SELECT ticker, timezone(any_value(tz), ts) AS local_time, seq,
         any_value(CASE WHEN lower(CAST(close AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE close END) AS close
  FROM prices GROUP BY ticker, ts, seq),
sx AS (
  SELECT sh.ticker, timezone(any_value(sh.tz), sh.ts) AS local_time, sh.seq,
         any_value(CASE WHEN lower(CAST(sh.shares AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE sh.shares END) AS shares
  FROM shares AS sh GROUP BY sh.ticker, sh.ts, sh.seq)
"""

WALL_CLOCK_PRICES_SQL = f"WITH {WALL_CLOCK_CTE} SELECT ticker, local_time, seq, close FROM px"
WALL_CLOCK_SHARES_SQL = f"WITH {WALL_CLOCK_CTE} SELECT ticker, local_time, seq, shares FROM sx"

# Brute force: every observation at or before midnight of the period end
# is a candidate; the greatest (time, seq) wins and its value is kept even
# when NULL (a struct is never NULL itself).
ASOF_CTE = """
cm AS (
  SELECT a.ticker, a.freq, a.period_end,
         arg_max(struct_pack(t := px.local_time, v := px.close),
                 struct_pack(t := px.local_time, s := px.seq)) AS m
  FROM probes a JOIN px ON px.ticker = a.ticker
   AND px.local_time <= CAST(a.period_end AS TIMESTAMP)
  GROUP BY a.ticker, a.freq, a.period_end),
sm AS (
  SELECT a.ticker, a.freq, a.period_end,
         arg_max(struct_pack(t := sx.local_time, v := sx.shares),
                 struct_pack(t := sx.local_time, s := sx.seq)) AS m
  FROM probes a JOIN sx ON sx.ticker = a.ticker
   AND sx.local_time <= CAST(a.period_end AS TIMESTAMP)
  GROUP BY a.ticker, a.freq, a.period_end)
"""

ASOF_CLOSE_SQL = f"""
WITH {ALIGNED_CTE}, {WALL_CLOCK_CTE}, probes AS (SELECT * FROM aligned), {ASOF_CTE}
SELECT a.ticker, a.freq, a.period_end, cm.m.t AS price_time, cm.m.v AS close
FROM probes a LEFT JOIN cm USING (ticker, freq, period_end)
"""

ASOF_SHARES_SQL = f"""
WITH {ALIGNED_CTE}, {WALL_CLOCK_CTE}, probes AS (SELECT * FROM aligned), {ASOF_CTE}
SELECT a.ticker, a.freq, a.period_end, sm.m.t AS shares_time, sm.m.v AS shares
FROM probes a LEFT JOIN sm USING (ticker, freq, period_end)
"""

DERIVED_INPUTS_CTE = f"""
{ALIGNED_CTE}, {WALL_CLOCK_CTE},
probes AS (
  SELECT * FROM aligned
  WHERE (freq = 'Annual' AND period_end >= DATE '2022-01-01')
     OR (freq = 'Quarterly' AND period_end >= DATE '2024-10-01')),
{ASOF_CTE},
inputs AS (
  SELECT a.*, cm.m.v AS close, sm.m.v AS shares, cm.m.t AS price_time, sm.m.t AS shares_time
  FROM probes a LEFT JOIN cm USING (ticker, freq, period_end)
  LEFT JOIN sm USING (ticker, freq, period_end))
"""

DERIVED_RATIO_RECORDS_SQL = f"""
WITH {DERIVED_INPUTS_CTE},
e AS (SELECT *, coalesce(eps, net_income / nullif(shares, 0)) AS eps_f,
             CASE WHEN freq = 'Quarterly' THEN 4.0 ELSE 1.0 END AS k FROM inputs)
SELECT ticker, freq, period_end,
       net_income / nullif(equity, 0) AS roe,
       (close * nullif(shares, 0)) / nullif(equity, 0) AS pbr,
       close / nullif(eps_f * k, 0) AS per,
       net_income / nullif(assets, 0) AS roa,
       eps_f AS eps
FROM e
"""

EPS_SOURCES_SQL = f"""
WITH {DERIVED_INPUTS_CTE}
SELECT i.ticker, i.freq, i.period_end,
       CASE WHEN i.eps IS NOT NULL THEN 'reported'
            WHEN i.net_income / nullif(i.shares, 0) IS NOT NULL THEN 'computed' END AS eps_source,
       p.item AS eps_item
FROM inputs i LEFT JOIN picked p
  ON p.ticker = i.ticker AND p.freq = i.freq AND p.concept = 'eps'
"""

ASOF_STALENESS_SQL = f"""
WITH {DERIVED_INPUTS_CTE}
SELECT ticker, freq, period_end, price_time,
       CAST(datediff('day', CAST(price_time AS DATE), period_end) AS INTEGER) AS price_age_days,
       shares_time,
       CAST(datediff('day', CAST(shares_time AS DATE), period_end) AS INTEGER) AS shares_age_days
FROM inputs
"""

LATEST_QUOTES_SQL = f"""
WITH {WALL_CLOCK_CTE}
SELECT ticker, arg_max(local_time, struct_pack(t := local_time, s := seq)) AS price_time,
       arg_max(seq, struct_pack(t := local_time, s := seq)) AS seq,
       arg_max(close, struct_pack(t := local_time, s := seq)) AS close
FROM px WHERE close IS NOT NULL GROUP BY ticker
"""

PRICE_COVERAGE_SQL = f"""
WITH {WALL_CLOCK_CTE},
pmin AS (SELECT ticker, local_time, min(seq) AS ms FROM px GROUP BY ticker, local_time),
p AS (
  SELECT px.ticker, count(*) AS bars, count(*) FILTER (WHERE close IS NULL) AS null_closes,
         count(*) FILTER (WHERE px.seq > pmin.ms) AS corrections,
         min(px.local_time) AS first_price, max(px.local_time) AS last_price
  FROM px JOIN pmin ON px.ticker = pmin.ticker AND px.local_time = pmin.local_time
  GROUP BY px.ticker),
s AS (SELECT ticker, count(*) AS share_rows, count(*) FILTER (WHERE shares = 0) AS zero_shares
      FROM sx GROUP BY ticker)
SELECT coalesce(p.ticker, s.ticker) AS ticker,
       coalesce(bars, 0) AS bars, coalesce(null_closes, 0) AS null_closes,
       coalesce(corrections, 0) AS corrections, first_price, last_price,
       coalesce(share_rows, 0) AS share_rows, coalesce(zero_shares, 0) AS zero_shares
FROM p FULL OUTER JOIN s ON p.ticker = s.ticker
"""

PRICE_HISTORY_WINDOW_SQL = f"""
WITH {WALL_CLOCK_CTE},
bound AS (SELECT max(CAST(local_time AS DATE)) AS d FROM px)
SELECT 'prices' AS source, ticker, local_time, seq, close AS value
FROM px, bound WHERE local_time >= CAST(d - INTERVAL 10 YEAR AS TIMESTAMP)
UNION ALL
SELECT 'shares', ticker, local_time, seq, shares FROM sx
WHERE local_time >= TIMESTAMP '2010-01-01 00:00:00'
"""

CODE_CACHE_MEMBERS_SQL = """
SELECT DISTINCT CASE WHEN length(code) < 6 THEN lpad(code, 6, '0') ELSE code END AS ticker
FROM code_cache
"""

_NORM_TICKER = (
    f"CASE WHEN market = 'KR' THEN "
    f"(CASE WHEN regexp_full_match({_strip('ticker')}, '\\d+') AND length({_strip('ticker')}) < 6 "
    f"THEN lpad({_strip('ticker')}, 6, '0') ELSE {_strip('ticker')} END) "
    f"ELSE upper({_strip('ticker')}) END")

STORED_PANEL_SQL = f"""
SELECT market, freq, ratio, {_NORM_TICKER} AS ticker, {_strip('label')} AS label,
       CASE WHEN lower(CAST(value AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE value END AS value
FROM stored_cells
"""

STORE_KEY_COLLISIONS_SQL = f"""
SELECT market, {_NORM_TICKER} AS ticker, count(DISTINCT ticker) AS variants
FROM stored_cells GROUP BY ALL HAVING count(DISTINCT ticker) > 1
"""

LABEL_ORDER_SQL = f"""
WITH l AS (SELECT DISTINCT market, freq, {_strip('label')} AS label FROM stored_cells),
k AS (SELECT *, regexp_full_match(label, '\\d{{4}}(Q[1-4])?') AS known FROM l)
SELECT market, freq, label,
       CAST(row_number() OVER (PARTITION BY market, freq ORDER BY
            NOT known,
            CASE WHEN known THEN CAST(substr(label, 1, 4) AS INTEGER) END,
            CASE WHEN known AND length(label) = 6 THEN CAST(substr(label, 6, 1) AS INTEGER) ELSE 0 END,
            label) - 1 AS INTEGER) AS position
FROM k
"""

_FEED_PAGES_CTE = f"""
{LATEST_PAGES_CTE},
pages AS (
  SELECT r.ticker, r.body FROM raw_pages r
  JOIN latest l ON r.fetch_id = l.fetch_id
  WHERE l.kind = 'price_feed' AND l.status < 400),
lists AS (
  SELECT ticker, regexp_extract_all(coalesce(body, ''), '\\sdata="(\\d{{8}}\\|[^"]*)"', 1) AS l
  FROM pages),
recs AS (SELECT ticker, unnest(l) AS rec, unnest(range(1, len(l) + 1)) AS pos FROM lists),
parsed AS (
  SELECT ticker, pos, string_split(rec, '|') AS f FROM recs),
checked AS (
  SELECT ticker, pos,
         CASE WHEN len(f) >= 5 THEN CAST(try_strptime(f[1], '%Y%m%d') AS DATE) END AS trade_date,
         CASE WHEN len(f) >= 5 THEN {_lenient('f[5]')} END AS close
  FROM parsed),
feed_rows AS (
  SELECT ticker, trade_date, arg_max(close, pos) AS close
  FROM checked WHERE trade_date IS NOT NULL AND close IS NOT NULL
  GROUP BY ticker, trade_date)
"""

PRICE_FEED_ROWS_SQL = f"WITH {_FEED_PAGES_CTE} SELECT * FROM feed_rows"

FEED_HISTORY_WINDOW_SQL = f"""
WITH {_FEED_PAGES_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS bar
           FROM feed_rows)
SELECT ticker, trade_date, close, CAST(bar AS INTEGER) AS bar FROM ranked WHERE bar <= 3000
"""

FEED_QUALITY_SQL = f"""
WITH {_FEED_PAGES_CTE},
v AS (SELECT *, trade_date IS NOT NULL AND close IS NOT NULL AS ok FROM checked),
s AS (SELECT ticker, count(*) AS records, count(*) FILTER (WHERE NOT ok) AS dropped,
             count(*) FILTER (WHERE ok) - count(DISTINCT trade_date) FILTER (WHERE ok) AS replaced,
             count(DISTINCT trade_date) FILTER (WHERE ok) AS days,
             min(trade_date) FILTER (WHERE ok) AS first_date,
             max(trade_date) FILTER (WHERE ok) AS last_date
      FROM v GROUP BY ticker)
SELECT p.ticker, coalesce(records, 0) AS records, coalesce(dropped, 0) AS dropped,
       coalesce(replaced, 0) AS replaced, coalesce(days, 0) AS days, first_date, last_date
FROM (SELECT DISTINCT ticker FROM pages) p LEFT JOIN s USING (ticker)
"""

PROFILE_NAMES_SQL = f"""
WITH {LATEST_PAGES_CTE},
t AS (
  SELECT r.ticker,
         {_strip("regexp_extract(coalesce(r.body, ''), '(?is)<title[^>]*>(.*?)</title>', 1)")} AS title
  FROM raw_pages r JOIN latest l ON r.fetch_id = l.fetch_id
  WHERE l.kind = 'profile' AND l.status < 400)
SELECT ticker, CASE WHEN contains(title, ':') THEN {_strip("split_part(title, ':', 1)")}
                    ELSE title END AS name
FROM t
"""

FAILED_FETCH_COUNTS_SQL = """
SELECT kind, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour,
       count(*) AS fetches, count(*) FILTER (WHERE status >= 400) AS failed
FROM raw_pages GROUP BY ALL
"""

DAILY_TICKER_COUNTS_EXACT_SQL = f"""
WITH {WALL_CLOCK_CTE}
SELECT CAST(local_time AS DATE) AS trade_date, count(DISTINCT ticker) AS tickers
FROM px WHERE close IS NOT NULL GROUP BY ALL
"""

REFERENCE_SQL: dict[str, str] = {
    "latest_pages": LATEST_PAGES_SQL,
    "failed_fetches": FAILED_FETCHES_SQL,
    "statement_cells": STATEMENT_CELLS_SQL,
    "picked_line_items": PICKED_LINE_ITEMS_SQL,
    "aligned_statements": ALIGNED_STATEMENTS_SQL,
    "wall_clock_prices": WALL_CLOCK_PRICES_SQL,
    "wall_clock_shares": WALL_CLOCK_SHARES_SQL,
    "asof_close": ASOF_CLOSE_SQL,
    "asof_shares": ASOF_SHARES_SQL,
    "derived_ratio_records": DERIVED_RATIO_RECORDS_SQL,
    "eps_sources": EPS_SOURCES_SQL,
    "latest_quotes": LATEST_QUOTES_SQL,
    "asof_staleness": ASOF_STALENESS_SQL,
    "price_coverage": PRICE_COVERAGE_SQL,
    "price_history_window": PRICE_HISTORY_WINDOW_SQL,
    "code_cache_members": CODE_CACHE_MEMBERS_SQL,
    "stored_panel": STORED_PANEL_SQL,
    "store_key_collisions": STORE_KEY_COLLISIONS_SQL,
    "label_order": LABEL_ORDER_SQL,
    "price_feed_rows": PRICE_FEED_ROWS_SQL,
    "feed_history_window": FEED_HISTORY_WINDOW_SQL,
    "feed_quality": FEED_QUALITY_SQL,
    "profile_names": PROFILE_NAMES_SQL,
}
