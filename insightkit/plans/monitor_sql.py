"""Reference SQL (DuckDB dialect) for the catalogue, return-test, property and experiment jobs."""

CATALOGUE_MODEL_LISTS_SQL = """
WITH f AS (SELECT channel, brand, model, min(list_ord) AS o FROM tracked_models GROUP BY ALL)
SELECT channel, brand, list(model ORDER BY o) AS models, CAST(count(*) AS INTEGER) AS n_models FROM f GROUP BY ALL
"""

# Normal upper tail by Abramowitz and Stegun 26.2.17, the same closed form as the job.
_T = "(1.0 / (1.0 + 0.2316419 * abs(z)))"
_Q = (f"(0.3989422804014327 * exp(-abs(z) * abs(z) / 2.0) * {_T} * (0.319381530 + {_T} * (-0.356563782 + {_T} * "
      f"(1.781477937 + {_T} * (-1.821255978 + {_T} * 1.330274429)))))")

def _test_tail(keys: str = "grp") -> str:
    return f"""
wide AS (
  SELECT {keys},
    CAST(coalesce(sum(CASE WHEN cohort = 1 THEN trials END), 0) AS BIGINT) AS n1,
    CAST(coalesce(sum(CASE WHEN cohort = 1 THEN events END), 0) AS BIGINT) AS x1,
    CAST(coalesce(sum(CASE WHEN cohort = 2 THEN trials END), 0) AS BIGINT) AS n2,
    CAST(coalesce(sum(CASE WHEN cohort = 2 THEN events END), 0) AS BIGINT) AS x2
  FROM rates GROUP BY {keys}
),
t0 AS (
  SELECT *, CAST(x1 AS DOUBLE) / nullif(CAST(n1 AS DOUBLE), 0) AS p1, CAST(x2 AS DOUBLE) / nullif(CAST(n2 AS DOUBLE), 0) AS p2,
         CAST(x1 + x2 AS DOUBLE) / nullif(CAST(n1 + n2 AS DOUBLE), 0) AS p_pooled
  FROM wide
),
t1 AS (SELECT *, p_pooled * (1.0 - p_pooled) * (1.0 / nullif(CAST(n1 AS DOUBLE), 0) + 1.0 / nullif(CAST(n2 AS DOUBLE), 0)) AS var FROM t0),
t2 AS (SELECT *, CASE WHEN var > 0 THEN sqrt(var) END AS se FROM t1),
t3 AS (SELECT *, (p1 - p2) / se AS z FROM t2),
t4 AS (SELECT *, 2.0 * (CASE WHEN abs(z) >= 0 THEN {_Q} ELSE 1.0 - {_Q} END) AS p_value FROM t3)
SELECT {keys}, n1, x1, n2, x2, p1, p2, p_pooled, se, z, p_value, p_value < 0.05 AS reject FROM t4
"""


_TEST_TAIL = _test_tail()

_SUPPORT_RATES = """
rows_ AS (SELECT *, CASE install_support WHEN 'Y' THEN 1 WHEN 'N' THEN 2 END AS cohort FROM product_returns
          WHERE returns IS NOT NULL AND unit_sales IS NOT NULL),
r0 AS (SELECT 'ALL' AS grp, cohort, sum(returns) AS r, sum(unit_sales) AS n FROM rows_ WHERE cohort IS NOT NULL GROUP BY cohort
       UNION ALL
       SELECT brand, cohort, sum(returns), sum(unit_sales) FROM rows_ WHERE cohort IS NOT NULL GROUP BY brand, cohort),
rates AS (SELECT grp, CAST(cohort AS INTEGER) AS cohort, CAST(-r AS BIGINT) AS events, CAST(n AS BIGINT) AS trials,
                 -CAST(r AS DOUBLE) / nullif(CAST(n AS DOUBLE), 0) AS rate FROM r0)
"""

RETURN_COHORT_RATES_SQL = "WITH " + _SUPPORT_RATES + "SELECT * FROM rates"

RETURN_RATE_TEST_SQL = "WITH " + _SUPPORT_RATES + "," + _TEST_TAIL

RETURN_THRESHOLD_TEST_SQL = """WITH
rows_ AS (SELECT *, CASE WHEN returns > -50 THEN 1 WHEN returns < -50 THEN 2 END AS cohort FROM product_returns
          WHERE returns IS NOT NULL AND unit_sales IS NOT NULL),
rates AS (SELECT 'ALL' AS grp, cohort, CAST(-sum(returns) AS BIGINT) AS events, CAST(sum(unit_sales) AS BIGINT) AS trials
          FROM rows_ WHERE cohort IS NOT NULL GROUP BY cohort),
""" + _TEST_TAIL

SCREEN_CTE = """
screened AS (
  SELECT transaction_id, CAST(price AS DOUBLE) AS price, transfer_date,
         CAST(date_trunc('month', transfer_date) AS DATE) AS month,
         CASE WHEN instr(postcode, ' ') > 0 THEN split_part(postcode, ' ', 1) END AS location,
         property_type, old_new, duration, town_city, record_status,
         CASE WHEN town_city = 'KINGSMERE' THEN 'Capital' ELSE 'Rest' END AS segment
  FROM property_sales WHERE town_city IN ('KINGSMERE', 'ASHBOROUGH', 'DUNHOLT', 'MERRIDGE', 'CALDERFORD')
),
freq AS (SELECT segment, location, count(*) AS n_rows FROM screened WHERE location IS NOT NULL GROUP BY ALL),
cat_counts AS (
  SELECT segment, 'property_type' AS feature, property_type AS value, count(*) AS n FROM screened GROUP BY ALL
  UNION ALL SELECT segment, 'old_new', old_new, count(*) FROM screened GROUP BY ALL
  UNION ALL SELECT segment, 'duration', duration, count(*) FROM screened GROUP BY ALL
  UNION ALL SELECT segment, 'town_city', town_city, count(*) FROM screened WHERE segment = 'Rest' GROUP BY ALL
),
idx AS (SELECT segment, feature, value,
               CAST(row_number() OVER (PARTITION BY segment, feature ORDER BY n DESC, value) - 1 AS INTEGER) AS idx
        FROM cat_counts),
features AS (
  SELECT s.transaction_id, s.segment, s.price AS label, f.n_rows AS loc_count,
         CAST(month(s.transfer_date) AS INTEGER) AS month_no, CAST(year(s.transfer_date) AS INTEGER) AS year,
         t.idx AS type_idx, o.idx AS old_new_idx, d.idx AS duration_idx,
         CASE WHEN s.segment = 'Rest' THEN c.idx END AS city_idx
  FROM screened s JOIN freq f ON f.segment = s.segment AND f.location = s.location
  LEFT JOIN idx t ON t.segment = s.segment AND t.feature = 'property_type' AND t.value = s.property_type
  LEFT JOIN idx o ON o.segment = s.segment AND o.feature = 'old_new' AND o.value = s.old_new
  LEFT JOIN idx d ON d.segment = s.segment AND d.feature = 'duration' AND d.value = s.duration
  LEFT JOIN idx c ON c.segment = s.segment AND c.feature = 'town_city' AND c.value = s.town_city
)
"""

TRANSACTIONS_SCREEN_SQL = "WITH " + SCREEN_CTE + "SELECT * FROM screened"

TRANSACTION_CHUNKS_SQL = "WITH " + SCREEN_CTE + """
, o AS (SELECT transaction_id, transfer_date, record_status, price,
               row_number() OVER (ORDER BY transfer_date, transaction_id, record_status, price) - 1 AS ord,
               count(*) OVER () AS n FROM screened)
SELECT transaction_id, transfer_date, record_status, price,
       CAST(CASE WHEN n // 25 = 0 THEN ord ELSE least(ord // (n // 25), 24) END AS INTEGER) AS chunk_no
FROM o
"""

LOCATION_FREQUENCY_SQL = "WITH " + SCREEN_CTE + "SELECT * FROM freq"

PROPERTY_FEATURES_SQL = "WITH " + SCREEN_CTE + "SELECT * FROM features"

PRICE_BASELINE_BY_SEGMENT_SQL = "WITH " + SCREEN_CTE + """
SELECT segment, count(*) AS n_rows, avg(label) AS mean_price, stddev_pop(label) AS baseline_rmse
FROM features GROUP BY segment
"""

TOWN_INVENTORY_SQL = """
SELECT town_city, count(*) AS n_rows, count(DISTINCT transaction_id) AS n_ids, min(transfer_date) AS first_date,
       max(transfer_date) AS last_date, count(*) FILTER (WHERE record_status = 'C') AS n_changes,
       count(*) FILTER (WHERE record_status = 'D') AS n_deletes
FROM property_sales GROUP BY town_city
"""

NORMALIZED_ERROR_SQL = """
WITH b AS (SELECT *, min(rmse) OVER () AS lo, max(rmse) OVER () AS hi,
                  min(rmse) OVER (PARTITION BY model, segment) AS glo, max(rmse) OVER (PARTITION BY model, segment) AS ghi
           FROM experiment_runs)
SELECT segment, dataset_size, model, cluster, rmse,
       CASE WHEN hi <> lo THEN (rmse - lo) / (hi - lo) END AS norm_all,
       CASE WHEN ghi <> glo THEN (rmse - glo) / (ghi - glo) END AS norm_group
FROM b
"""

MEAN_ERROR_SQL = """
SELECT model, avg(rmse) AS mean_rmse, count(*) AS n_runs FROM experiment_runs
WHERE segment = 'Rest' AND dataset_size IN ('25%', '50%') GROUP BY model
"""

SCALING_TABLE_SQL = """
WITH long AS (SELECT model, segment, dataset_size, cluster, 'rmse' AS metric, rmse AS v FROM experiment_runs
              UNION ALL SELECT model, segment, dataset_size, cluster, 'seconds', seconds FROM experiment_runs)
SELECT metric, model, segment, dataset_size, TRY_CAST(replace(dataset_size, '%', '') AS INTEGER) AS size_pct,
       avg(v) FILTER (WHERE cluster = 'Local') AS local, avg(v) FILTER (WHERE cluster = 'Node2') AS node2,
       avg(v) FILTER (WHERE cluster = 'Node4') AS node4, avg(v) FILTER (WHERE cluster = 'Node6') AS node6
FROM long GROUP BY metric, model, segment, dataset_size
"""

SPEEDUP_BY_CLUSTER_SQL = """
SELECT r.segment, r.dataset_size, r.model, r.cluster,
       l.seconds / nullif(r.seconds, 0) AS speedup, r.rmse / nullif(l.rmse, 0) AS rmse_ratio
FROM experiment_runs r JOIN experiment_runs l
  ON l.cluster = 'Local' AND l.segment = r.segment AND l.dataset_size = r.dataset_size AND l.model = r.model
WHERE r.cluster <> 'Local'
"""


def _open_tag(tag: str, css_class: str) -> str:
    return rf'<{tag}\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?{css_class}(?:\s[^"]*)?"[^>]*>'


def _text(src: str, tag: str, css_class: str) -> str:
    """Text of the first element with that class in ``src`` (tags removed, entities decoded); null if absent."""
    inner = f"regexp_extract({src}, '(?s){_open_tag(tag, css_class)}(.*?)</{tag}\\s*>', 1)"
    decoded = f"regexp_replace({inner}, '<[^>]*>', '', 'g')"
    for entity, char in [("&quot;", '"'), ("&#34;", '"'), ("&apos;", "''"), ("&#39;", "''"), ("&lt;", "<"),
                         ("&gt;", ">"), ("&nbsp;", " "), ("&copy;", "©"), ("&amp;", "&")]:
        decoded = f"replace({decoded}, '{entity}', '{char}')"
    return f"(CASE WHEN regexp_matches({src}, '(?s){_open_tag(tag, css_class)}') THEN {decoded} END)"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


OFFERS_CTE = f"""
tile_pages AS (
  SELECT page_id, channel, brand, page_no, crawled_at,
         string_split_regex(html, '{_open_tag("li", "sku-item")}') AS parts
  FROM listing_pages WHERE channel = 'Bluebox'
),
tiles AS (
  SELECT page_id, channel, brand, page_no, crawled_at,
         CAST(unnest(generate_series(1, len(parts) - 1)) AS INTEGER) AS tile_no,
         split_part(unnest(parts[2:]), '</li>', 1) AS tile
  FROM tile_pages WHERE len(parts) > 1
),
tile_offers AS (
  SELECT page_id, tile_no, channel, brand, page_no, crawled_at,
         {_strip(_text("tile", "span", "sku-value"))} AS model,
         TRY_CAST(nullif(regexp_extract(replace({_text("tile", "span", "sr-only")}, ',', ''), '[0-9]+(\\.[0-9]+)?', 0), '')
                  AS DECIMAL(18,2)) AS price,
         CASE WHEN {_strip(_text("tile", "div", "fulfillment-fulfillment-summary"))} IN ('Unavailable nearby', 'Sold Out')
              THEN {_strip(_text("tile", "div", "fulfillment-fulfillment-summary"))} ELSE '' END AS status,
         regexp_matches(tile, '(?s){_open_tag(r"\w+", "pricing-price__sale-message")}') AS clearance
  FROM tiles WHERE regexp_matches(tile, '(?s){_open_tag("span", "sku-value")}')
),
club_pages AS (
  SELECT page_id, channel, brand, page_no, crawled_at,
         string_split_regex(html, '{_open_tag("div", "product")}') AS parts
  FROM listing_pages WHERE channel = 'Warehouse Club'
),
club_tiles AS (
  SELECT page_id, channel, brand, page_no, crawled_at,
         CAST(unnest(generate_series(1, len(parts) - 1)) AS INTEGER) AS tile_no, unnest(parts[2:]) AS tile
  FROM club_pages WHERE len(parts) > 1
),
club_fields AS (
  SELECT *, {_strip(_text("tile", "span", "description"))} AS title,
         {_strip(_text("tile", "p", "stock_status_msg"))} AS stock,
         {_strip("translate(" + _text("tile", "div", "price") + ", '$,', '')")} AS price_text
  FROM club_tiles
),
club_tokens AS (
  SELECT *, regexp_extract_all(coalesce(title, ''), '[0-9]+"|[A-Z]+[0-9]+[A-Z]*') AS toks FROM club_fields
),
title_offers AS (
  SELECT page_id, tile_no, channel, brand, page_no, crawled_at, title,
         (CASE WHEN toks[1] LIKE '%"' THEN replace(toks[1], '"', '') ELSE '' END) ||
         (CASE WHEN toks[2] LIKE '%"' THEN '' ELSE toks[2] END) AS model,
         TRY_CAST(price_text AS DECIMAL(18,2)) AS price,
         CASE WHEN substring(stock, 10) = 'Available' THEN '' ELSE 'Out of Stock' END AS status,
         false AS clearance
  FROM club_tokens WHERE len(toks) >= 2
),
offers AS (
  SELECT page_id, tile_no, channel, brand, page_no, crawled_at, model, price, status, clearance,
         CAST(crawled_at AS DATE) AS crawl_date FROM tile_offers
  UNION ALL
  SELECT page_id, tile_no, channel, brand, page_no, crawled_at, model, price, status, clearance,
         CAST(crawled_at AS DATE) FROM title_offers
),
tracked AS (SELECT DISTINCT channel, brand, model FROM tracked_models),
runs AS (SELECT DISTINCT channel, brand, CAST(crawled_at AS DATE) AS crawl_date FROM listing_pages),
first_seen AS (
  SELECT * FROM (
    SELECT o.*, row_number() OVER (PARTITION BY o.channel, o.brand, o.crawl_date, o.model
                                   ORDER BY o.crawled_at, o.page_no, o.tile_no, o.page_id) AS rn
    FROM offers o JOIN tracked t USING (channel, brand, model)) WHERE rn = 1
),
reconciled AS (
  SELECT r.channel, r.brand, r.crawl_date, t.model, f.model IS NOT NULL AS found, f.price, f.status, f.clearance
  FROM runs r JOIN tracked t USING (channel, brand)
  LEFT JOIN first_seen f ON f.channel = r.channel AND f.brand = r.brand AND f.crawl_date = r.crawl_date
                        AND f.model = t.model
)
"""


def with_offers(body: str) -> str:
    return "WITH " + OFFERS_CTE + body


EXTRACT_TILE_OFFERS_SQL = with_offers("SELECT * FROM tile_offers")

EXTRACT_TITLE_OFFERS_SQL = with_offers("SELECT * FROM title_offers")

RECONCILE_OFFERS_SQL = with_offers("SELECT * FROM reconciled")

STOCK_STATUS_SUMMARY_SQL = with_offers("""
SELECT channel, brand, crawl_date, count(*) AS n_tracked, count(*) FILTER (WHERE found) AS n_found,
       count(*) FILTER (WHERE NOT found) AS n_missing,
       count(*) FILTER (WHERE found AND status <> '') AS n_unavailable,
       count(*) FILTER (WHERE found AND clearance) AS n_clearance,
       count(*) FILTER (WHERE found AND price IS NULL) AS n_no_price
FROM reconciled GROUP BY ALL
""")

OFFER_PRICE_HISTORY_SQL = with_offers("""
SELECT channel, brand, model, crawl_date, price,
       lag(crawl_date) OVER w AS prev_date, lag(price) OVER w AS prev_price,
       CAST(price - lag(price) OVER w AS DECIMAL(18,2)) AS price_change
FROM reconciled WHERE found AND price IS NOT NULL
WINDOW w AS (PARTITION BY channel, brand, model ORDER BY crawl_date)
""")

UNSEEN_CATALOGUE_MODELS_SQL = with_offers("""
, nr AS (SELECT channel, brand, count(*) AS n_runs FROM runs GROUP BY ALL)
SELECT t.channel, t.brand, t.model, CAST(coalesce(nr.n_runs, 0) AS BIGINT) AS n_runs
FROM tracked t LEFT JOIN nr USING (channel, brand)
WHERE NOT EXISTS (SELECT 1 FROM reconciled r WHERE r.found AND r.channel = t.channel AND r.brand = t.brand
                  AND r.model = t.model)
""")

LATEST_OFFER_STREAM_SQL = with_offers("""
, matched AS (SELECT o.* FROM offers o JOIN tracked t USING (channel, brand, model))
SELECT channel, brand, model, crawled_at, price, status, clearance, n_sightings FROM (
  SELECT *, row_number() OVER (PARTITION BY channel, brand, model ORDER BY crawled_at DESC, page_no, tile_no, page_id) AS rn,
         count(*) OVER (PARTITION BY channel, brand, model) AS n_sightings
  FROM matched) WHERE rn = 1
""")

CRAWL_COVERAGE_SQL = f"""
WITH p AS (
  SELECT channel, brand, CAST(crawled_at AS DATE) AS crawl_date, page_no,
         CASE WHEN channel = 'Bluebox'
              THEN string_split_regex({_strip(_text("html", "div", "left-side"))}, '\\s+')[3]
              ELSE string_split_regex({_strip(_text("html", "div", "results"))}, '\\s+')[-1] END AS tok
  FROM listing_pages
),
r AS (
  SELECT channel, brand, crawl_date,
         max(CASE WHEN regexp_full_match(tok, '[0-9]+') THEN TRY_CAST(tok AS BIGINT) END) AS n_items,
         count(DISTINCT page_no) AS pages_seen
  FROM p GROUP BY ALL
)
SELECT channel, brand, crawl_date, n_items,
       CAST(ceil(n_items / CASE WHEN channel = 'Bluebox' THEN 18 ELSE 24 END) AS BIGINT) AS expected_pages,
       pages_seen,
       CASE WHEN n_items IS NOT NULL THEN pages_seen >= ceil(n_items / CASE WHEN channel = 'Bluebox' THEN 18 ELSE 24 END) END
         AS complete
FROM r
"""

DAILY_PRICE_REPORT_SQL = with_offers("""
, d AS (SELECT max(CAST(crawled_at AS DATE)) AS run_date FROM listing_pages),
attrs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY channel, brand, model ORDER BY list_ord) AS rn
                         FROM tracked_models) WHERE rn = 1)
SELECT d.run_date, CAST(weekofyear(d.run_date) AS INTEGER) AS iso_week, 'TV' AS division, r.channel, r.brand, r.model,
       a.category, CAST(coalesce(a.model_year, 0) AS INTEGER) AS model_year, a.series, a.size_inch, r.found, r.price,
       r.status, r.clearance,
       CAST(row_number() OVER (ORDER BY CASE r.channel WHEN 'Bluebox' THEN 0 WHEN 'Warehouse Club' THEN 1 ELSE 2 END,
                                        a.list_ord, r.channel, r.brand, r.model) AS BIGINT) AS report_rank
FROM reconciled r JOIN d ON r.crawl_date = d.run_date
LEFT JOIN attrs a ON a.channel = r.channel AND a.brand = r.brand AND a.model = r.model
""")

RETURN_RATE_BY_MODEL_SQL = """WITH
rows_ AS (SELECT *, CASE install_support WHEN 'Y' THEN 1 WHEN 'N' THEN 2 END AS cohort FROM product_returns
          WHERE returns IS NOT NULL AND unit_sales IS NOT NULL),
rates AS (SELECT brand, model, cohort, CAST(-sum(returns) AS BIGINT) AS events,
                 CAST(sum(unit_sales) AS BIGINT) AS trials FROM rows_ WHERE cohort IS NOT NULL GROUP BY ALL),
""" + _test_tail("brand, model")

PRICE_DROP_ALERTS_SQL = with_offers("""
, history AS (
  SELECT *, lag(crawl_date) OVER w AS prev_date, lag(price) OVER w AS prev_price
  FROM reconciled WHERE found AND price IS NOT NULL
  WINDOW w AS (PARTITION BY channel, brand, model ORDER BY crawl_date))
SELECT channel, brand, model, crawl_date, price, prev_date, prev_price,
       100 * CAST(prev_price - price AS DOUBLE) / CAST(prev_price AS DOUBLE) AS drop_pct, clearance
FROM history WHERE price < prev_price * 0.9
""")

COMPETITOR_PRICE_GAP_SQL = with_offers("""
, sizes AS (
  SELECT channel, brand, model, size_inch FROM tracked_models
  QUALIFY row_number() OVER (PARTITION BY channel, brand, model ORDER BY list_ord) = 1),
prices AS (
  SELECT channel, brand, model, crawl_date, size_inch, price
  FROM reconciled JOIN sizes USING (channel, brand, model) WHERE found AND price IS NOT NULL),
rivals AS (
  SELECT p.channel, p.brand, p.model, p.crawl_date, r.brand AS rival_brand, r.model AS rival_model,
         r.price AS rival_price
  FROM prices p JOIN prices r ON r.channel = p.channel AND r.size_inch = p.size_inch AND r.brand <> p.brand
                             AND r.crawl_date <= p.crawl_date
  QUALIFY row_number() OVER (PARTITION BY p.channel, p.brand, p.model, p.crawl_date, r.brand, r.model
                             ORDER BY r.crawl_date DESC) = 1),
cheapest AS (
  SELECT *, count(*) OVER (PARTITION BY channel, brand, model, crawl_date) AS n FROM rivals
  QUALIFY row_number() OVER (PARTITION BY channel, brand, model, crawl_date
                             ORDER BY rival_price, rival_brand, rival_model) = 1)
SELECT channel, brand, model, crawl_date, size_inch, price, coalesce(n, 0) AS n_rivals, rival_brand, rival_model,
       rival_price, CAST(price - rival_price AS DECIMAL(18,2)) AS gap,
       100 * CAST(price - rival_price AS DOUBLE) / nullif(CAST(rival_price AS DOUBLE), 0) AS gap_pct
FROM prices LEFT JOIN cheapest USING (channel, brand, model, crawl_date)
""")

RETURN_RATE_ALERTS_SQL = """WITH
weekly AS (
  SELECT brand, model, week_end, CAST(-sum(returns) AS BIGINT) AS events, CAST(sum(unit_sales) AS BIGINT) AS trials
  FROM product_returns WHERE returns IS NOT NULL AND unit_sales IS NOT NULL GROUP BY ALL),
rated AS (
  SELECT w.*, w.events / nullif(w.trials, 0) AS rate,
         (SELECT CAST(sum(e.events) AS DOUBLE) / nullif(sum(e.trials), 0) FROM weekly e
          WHERE e.brand IS NOT DISTINCT FROM w.brand AND e.model IS NOT DISTINCT FROM w.model
            AND e.week_end < w.week_end) AS base_rate
  FROM weekly w),
scored AS (
  SELECT *, CASE WHEN base_rate > 0 AND base_rate < 1 AND trials > 0
                 THEN (rate - base_rate) / sqrt(base_rate * (1 - base_rate) / trials) END AS z FROM rated)
SELECT *, coalesce(z > 3, false) AS alert FROM scored
"""
