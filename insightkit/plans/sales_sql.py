"""Reference SQL (DuckDB dialect) for the sales jobs, over views named after the input tables.

Each constant states what one job returns, independently of the DataFrame code, and the tests compare the
two. Shares use exact decimal sums and divide once in double precision, like the jobs.
"""

MONEY_REGEX = r"(\$([0-9]{1,3}(,[0-9]{3})+|[0-9]+)\.[0-9]{2}|\(\$([0-9]{1,3}(,[0-9]{3})+|[0-9]+)\.[0-9]{2}\))"

CLEAN_SALES_CTE = f"""
parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(period, 'Ending [0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}$')
         THEN CAST(try_strptime(regexp_extract(period, 'Ending ([0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}})$', 1), '%m-%d-%y') AS DATE)
    END AS _week_end,
    CASE WHEN regexp_full_match(dollars, '{MONEY_REGEX}')
         THEN (CASE WHEN dollars LIKE '(%' THEN -1 ELSE 1 END) * CAST(translate(dollars, '()$,', '') AS DECIMAL(18,2))
    END AS _dollars,
    CASE WHEN regexp_full_match(units, '-?[0-9]+') THEN TRY_CAST(units AS BIGINT) END AS _units,
    (period IS NULL OR size_band IS NULL OR quantum_dot IS NULL OR series IS NULL OR brand IS NULL
     OR outlet IS NULL OR price_band IS NULL OR platform IS NULL OR dollars IS NULL OR units IS NULL) AS _missing
  FROM retail_sales
),
classified AS (
  SELECT *, CASE WHEN _missing THEN 'missing field' WHEN _week_end IS NULL THEN 'bad week'
                 WHEN _dollars IS NULL THEN 'bad dollars' WHEN _units IS NULL THEN 'bad units' END AS reason
  FROM parsed
),
clean AS (
  SELECT line_no, _week_end AS week_end, period,
    CASE size_band WHEN '55' THEN '55-58' WHEN '58' THEN '55-58' WHEN '>75' THEN '77+' ELSE size_band END AS size_band,
    CASE WHEN price_band IN ('<300$', '300$-400$', '400$-500$') THEN '<500$'
         WHEN price_band IN ('2000$-3000$', '3000$+') THEN '2000$+' ELSE price_band END AS price_band,
    quantum_dot, series, brand, outlet, platform,
    CAST(_dollars AS DECIMAL(18,2)) AS dollars, CAST(_units AS DOUBLE) AS units
  FROM classified WHERE reason IS NULL
),
cal0 AS (SELECT week_end, CAST(row_number() OVER (ORDER BY week_end) AS INTEGER) AS week_no
         FROM (SELECT DISTINCT week_end FROM clean)),
cal1 AS (SELECT *, CAST(floor((week_no - 1) / 52) + 1 AS INTEGER) AS block_no FROM cal0),
week_calendar AS (
  SELECT week_end, week_no, block_no, CAST(week_no - 52 * (block_no - 1) AS INTEGER) AS week_in_block,
         block_no = max(block_no) OVER () AS is_last_block,
         CAST(floor(dayofyear(week_end) / 7) AS INTEGER) AS report_week,
         CAST(weekofyear(week_end) AS INTEGER) AS iso_week
  FROM cal1
),
periods AS (
  SELECT strftime(week_end, '%Y-%m-%d') AS period, week_end FROM week_calendar
  WHERE week_no > (SELECT max(week_no) FROM week_calendar) - 4
  UNION ALL
  SELECT 'YTD' AS period, week_end FROM week_calendar WHERE is_last_block
),
period_list AS (SELECT DISTINCT period FROM periods),
pc AS (
  SELECT p.period, c.brand, c.size_band, c.price_band, c.outlet,
         sum(c.dollars) AS dollars, CAST(sum(c.units) AS DECIMAL(38,2)) AS units
  FROM clean c JOIN periods p USING (week_end)
  GROUP BY ALL
),
listed_bands AS (SELECT * FROM (VALUES ('32'), ('40'), ('43'), ('50'), ('55-58'), ('65'), ('70'), ('75'), ('77+')) t(size_band)),
report_bands AS (SELECT size_band FROM listed_bands UNION ALL SELECT 'Total'),
tracked AS (SELECT * FROM (VALUES ('Vantor'), ('Kelso'), ('Aurex'), ('Myrra'), ('Delphin'), ('Tessaro')) t(brand)),
measures AS (SELECT * FROM (VALUES ('dollars'), ('units')) t(measure))
"""


def with_sales(body: str) -> str:
    return "WITH " + CLEAN_SALES_CTE + body


def _r2(x: str) -> str:
    return f"(round_even(({x}) * 100.0, 0) / 100.0 + 0.0)"


def _share_clamped(num: str, den: str) -> str:
    r = _r2(f"100.0 * (CAST({num} AS DOUBLE) / CAST(nullif({den}, 0) AS DOUBLE))")
    return f"(CASE WHEN {r} < 0 THEN 0.0 ELSE {r} END)"


SALES_INGEST_SQL = with_sales("""
SELECT line_no, week_end, period, size_band, price_band, quantum_dot, series, brand, outlet, platform, dollars, units
FROM clean
""")

SALES_REJECTS_SQL = with_sales("""
SELECT line_no, reason, period, dollars, units FROM classified WHERE reason IS NOT NULL
""")

WEEK_CALENDAR_SQL = with_sales("SELECT * FROM week_calendar")

REPORTING_PERIODS_SQL = with_sales("SELECT period, week_end FROM periods")

INDUSTRY_SIZE_MIX_SQL = with_sales(f"""
, band AS (SELECT period, size_band, sum(dollars) AS dollars, sum(units) AS units FROM pc GROUP BY ALL),
long AS (SELECT period, size_band, 'dollars' AS measure, dollars AS v FROM band
         UNION ALL SELECT period, size_band, 'units', units FROM band),
tot AS (SELECT period, measure, sum(v) AS den FROM long GROUP BY ALL)
SELECT p.period, m.measure, b.size_band,
       {_share_clamped("CASE WHEN b.size_band = 'Total' THEN t.den ELSE coalesce(l.v, 0) END", "t.den")} AS mix_pct
FROM period_list p CROSS JOIN measures m CROSS JOIN report_bands b
LEFT JOIN long l ON l.period = p.period AND l.measure = m.measure AND l.size_band = b.size_band
LEFT JOIN tot t ON t.period = p.period AND t.measure = m.measure
""")

BRAND_SHARE_CELLS = """
, cell AS (SELECT period, brand, size_band, sum(dollars) AS dollars, sum(units) AS units FROM {src} GROUP BY ALL
           UNION ALL
           SELECT period, brand, 'Total', sum(dollars), sum(units) FROM {src} GROUP BY period, brand),
long AS (SELECT period, brand, size_band, 'dollars' AS measure, dollars AS v FROM cell
         UNION ALL SELECT period, brand, size_band, 'units', units FROM cell),
market AS (SELECT period, size_band, measure, sum(v) AS den FROM long GROUP BY ALL)
"""

BRAND_SHARE_BY_SIZE_SQL = with_sales(BRAND_SHARE_CELLS.format(src="pc") + f"""
SELECT p.period, m.measure, t.brand, b.size_band, {_share_clamped("coalesce(l.v, 0)", "k.den")} AS share_pct
FROM period_list p CROSS JOIN measures m CROSS JOIN tracked t CROSS JOIN report_bands b
LEFT JOIN long l ON l.period = p.period AND l.measure = m.measure AND l.brand = t.brand AND l.size_band = b.size_band
LEFT JOIN market k ON k.period = p.period AND k.measure = m.measure AND k.size_band = b.size_band
""")

OUTLET_UNIT_SHARE_SQL = with_sales(
    ", pco AS (SELECT * FROM pc WHERE outlet = 'Warehouse Club')"
    + BRAND_SHARE_CELLS.format(src="pco") + f"""
SELECT p.period, t.brand, b.size_band, {_share_clamped("coalesce(l.v, 0)", "k.den")} AS share_pct
FROM period_list p CROSS JOIN tracked t CROSS JOIN report_bands b
LEFT JOIN long l ON l.period = p.period AND l.measure = 'units' AND l.brand = t.brand AND l.size_band = b.size_band
LEFT JOIN market k ON k.period = p.period AND k.measure = 'units' AND k.size_band = b.size_band
""")

PRICE_BAND_SHARE_SQL = with_sales(f"""
, price_bands AS (SELECT * FROM (VALUES ('<500$'), ('500$-700$'), ('700$-800$'), ('800$-1000$'), ('1000$-1500$'),
                                         ('1500$-2000$'), ('2000$+'), ('500$+')) t(price_band)),
b7 AS (SELECT period, brand, price_band, sum(dollars) AS d FROM pc
       WHERE price_band IN ('<500$', '500$-700$', '700$-800$', '800$-1000$', '1000$-1500$', '1500$-2000$', '2000$+')
       GROUP BY ALL),
cells AS (SELECT * FROM b7 UNION ALL
          SELECT period, brand, '500$+', sum(d) FROM b7 WHERE price_band <> '<500$' GROUP BY period, brand),
market AS (SELECT period, price_band, sum(d) AS den FROM cells GROUP BY ALL),
seven AS (SELECT period, sum(d) AS den FROM b7 GROUP BY period),
entities AS (SELECT 'Industry' AS entity UNION ALL SELECT brand FROM tracked)
SELECT p.period, e.entity, pb.price_band,
  CASE WHEN e.entity = 'Industry' THEN {_share_clamped("coalesce(k.den, 0)", "s.den")}
       ELSE {_share_clamped("coalesce(c.d, 0)", "k.den")} END AS share_pct
FROM period_list p CROSS JOIN entities e CROSS JOIN price_bands pb
LEFT JOIN cells c ON c.period = p.period AND c.brand = e.entity AND c.price_band = pb.price_band
LEFT JOIN market k ON k.period = p.period AND k.price_band = pb.price_band
LEFT JOIN seven s ON s.period = p.period
""")

BRAND_PRICE_INDEX_SQL = with_sales(BRAND_SHARE_CELLS.format(src="pc") + f"""
, shares AS (
  SELECT p.period, m.measure, t.brand, b.size_band, {_share_clamped("coalesce(l.v, 0)", "k.den")} AS share_pct
  FROM period_list p CROSS JOIN measures m CROSS JOIN tracked t CROSS JOIN report_bands b
  LEFT JOIN long l ON l.period = p.period AND l.measure = m.measure AND l.brand = t.brand AND l.size_band = b.size_band
  LEFT JOIN market k ON k.period = p.period AND k.measure = m.measure AND k.size_band = b.size_band
),
wide AS (SELECT period, brand, size_band,
                max(CASE WHEN measure = 'dollars' THEN share_pct END) AS ds,
                max(CASE WHEN measure = 'units' THEN share_pct END) AS us
         FROM shares GROUP BY ALL)
SELECT period, brand, size_band,
       CAST(coalesce(CASE WHEN us <> 0 THEN round_even(ds / us * 100.0, 0) END, 0) AS BIGINT) AS bpi
FROM wide
""")

VOLUME_CTE = """
, vb AS (SELECT period, brand, size_band, sum(dollars) AS dollars, sum(units) AS units FROM pc
         WHERE size_band IN (SELECT size_band FROM listed_bands) GROUP BY ALL),
ventity AS (SELECT period, brand AS entity, size_band, dollars, units FROM vb WHERE brand IN (SELECT brand FROM tracked)
            UNION ALL SELECT period, 'Industry', size_band, sum(dollars), sum(units) FROM vb GROUP BY period, size_band),
vall AS (SELECT * FROM ventity UNION ALL
         SELECT period, entity, 'Total', sum(dollars), sum(units) FROM ventity GROUP BY period, entity),
entities AS (SELECT 'Industry' AS entity UNION ALL SELECT brand FROM tracked),
volumes AS (
  SELECT p.period, e.entity, b.size_band, CAST(coalesce(v.dollars, 0) AS DECIMAL(18,2)) AS dollars,
         CAST(coalesce(v.units, 0) AS DOUBLE) AS units
  FROM period_list p CROSS JOIN entities e CROSS JOIN report_bands b
  LEFT JOIN vall v ON v.period = p.period AND v.entity = e.entity AND v.size_band = b.size_band
)
"""

VOLUME_TABLE_SQL = with_sales(VOLUME_CTE + "SELECT * FROM volumes")

AVERAGE_SELLING_PRICE_SQL = with_sales(VOLUME_CTE + """
SELECT period, entity, size_band,
       CAST(CASE WHEN units <> 0 THEN round_even(CAST(dollars AS DOUBLE) / units, 0) ELSE 0 END AS BIGINT) AS asp
FROM volumes
""")

WEEKLY_BRAND_SHARE_SERIES_SQL = with_sales("""
, wb AS (SELECT week_end, brand, sum(dollars) AS d, sum(units) AS u FROM clean GROUP BY ALL),
wm AS (SELECT week_end, sum(d) AS d, sum(u) AS u FROM wb GROUP BY week_end)
SELECT c.week_end, t.brand,
       100.0 * (CAST(coalesce(b.d, 0) AS DOUBLE) / CAST(nullif(m.d, 0) AS DOUBLE)) AS dollar_share,
       100.0 * (coalesce(b.u, 0) / nullif(m.u, 0)) AS unit_share
FROM week_calendar c CROSS JOIN tracked t
LEFT JOIN wb b ON b.week_end = c.week_end AND b.brand = t.brand
LEFT JOIN wm m ON m.week_end = c.week_end
""")

OUTLET_ROLLUP_SQL = with_sales("""
, o AS (SELECT *, CASE WHEN outlet = 'Mass Merchant Online' THEN 'Mass Merchant' ELSE outlet END AS outlet2 FROM clean),
g AS (SELECT week_end, outlet2 AS outlet, sum(units) AS units, arg_min(brand, line_no) AS first_brand,
             arg_min(platform, line_no) AS first_platform, avg(line_no) AS mean_line
      FROM o GROUP BY week_end, outlet2)
SELECT *, CAST(row_number() OVER (ORDER BY mean_line, week_end, outlet) AS BIGINT) AS order_rank FROM g
""")

# Weekly brief: cur is the latest week, lw and ly by date offsets, ytd the last 52-week block.
BRIEF_CTE = """
, cur AS (SELECT max(week_end) AS cur FROM week_calendar),
bridge AS (
  SELECT 'cur' AS p, cur AS week_end FROM cur
  UNION ALL SELECT 'lw', CAST(cur - INTERVAL 7 DAY AS DATE) FROM cur
  UNION ALL SELECT 'ly', CAST(cur - INTERVAL 364 DAY AS DATE) FROM cur
  UNION ALL SELECT 'ytd', week_end FROM week_calendar WHERE is_last_block
),
bp AS (
  SELECT c.brand, c.size_band, c.price_band,
    sum(CASE WHEN p = 'cur' THEN dollars END) AS dollars_cur, sum(CASE WHEN p = 'lw' THEN dollars END) AS dollars_lw,
    sum(CASE WHEN p = 'ly' THEN dollars END) AS dollars_ly, sum(CASE WHEN p = 'ytd' THEN dollars END) AS dollars_ytd,
    sum(CASE WHEN p = 'cur' THEN units END) AS units_cur, sum(CASE WHEN p = 'lw' THEN units END) AS units_lw,
    sum(CASE WHEN p = 'ly' THEN units END) AS units_ly, sum(CASE WHEN p = 'ytd' THEN units END) AS units_ytd
  FROM clean c JOIN bridge b USING (week_end) GROUP BY ALL
),
ent AS (SELECT 'Industry' AS entity UNION ALL SELECT brand FROM tracked),
esum AS (
  SELECT brand AS entity, sum(dollars_cur) dc, sum(dollars_lw) dl, sum(dollars_ly) dy, sum(dollars_ytd) dt,
         sum(units_cur) uc, sum(units_lw) ul, sum(units_ly) uy, sum(units_ytd) ut FROM bp GROUP BY brand
  UNION ALL
  SELECT 'Industry', sum(dollars_cur), sum(dollars_lw), sum(dollars_ly), sum(dollars_ytd),
         sum(units_cur), sum(units_lw), sum(units_ly), sum(units_ytd) FROM bp
),
snapshot AS (
  SELECT e.entity,
    CAST(coalesce(dc, 0) AS DECIMAL(18,2)) AS dollars_cur, CAST(coalesce(dl, 0) AS DECIMAL(18,2)) AS dollars_lw,
    CAST(coalesce(dy, 0) AS DECIMAL(18,2)) AS dollars_ly, CAST(coalesce(dt, 0) AS DECIMAL(18,2)) AS dollars_ytd,
    CAST(coalesce(uc, 0) AS DOUBLE) AS units_cur, CAST(coalesce(ul, 0) AS DOUBLE) AS units_lw,
    CAST(coalesce(uy, 0) AS DOUBLE) AS units_ly, CAST(coalesce(ut, 0) AS DOUBLE) AS units_ytd
  FROM ent e LEFT JOIN esum s USING (entity)
),
ind AS (SELECT * FROM snapshot WHERE entity = 'Industry'),
shares AS (
  SELECT s.entity AS brand,
    100.0 * (CAST(s.dollars_cur AS DOUBLE) / CAST(nullif(i.dollars_cur, 0) AS DOUBLE)) AS ds_cur,
    100.0 * (CAST(s.dollars_lw AS DOUBLE) / CAST(nullif(i.dollars_lw, 0) AS DOUBLE)) AS ds_lw,
    100.0 * (CAST(s.dollars_ly AS DOUBLE) / CAST(nullif(i.dollars_ly, 0) AS DOUBLE)) AS ds_ly,
    100.0 * (CAST(s.dollars_ytd AS DOUBLE) / CAST(nullif(i.dollars_ytd, 0) AS DOUBLE)) AS ds_ytd,
    100.0 * (s.units_cur / nullif(i.units_cur, 0)) AS us_cur,
    100.0 * (s.units_lw / nullif(i.units_lw, 0)) AS us_lw,
    100.0 * (s.units_ly / nullif(i.units_ly, 0)) AS us_ly,
    100.0 * (s.units_ytd / nullif(i.units_ytd, 0)) AS us_ytd
  FROM snapshot s CROSS JOIN ind i WHERE s.entity <> 'Industry'
)
"""


def _r1(x: str) -> str:
    return f"(round_even(({x}) * 10.0, 0) / 10.0 + 0.0)"


def _signed(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL THEN NULL WHEN {x} > 0 THEN '+' || printf('%.1f', {x}) ELSE printf('%.1f', {x}) END)"


def _growth(cur: str, prev: str) -> str:
    return _r1(f"(CAST({cur} AS DOUBLE) - CAST({prev} AS DOUBLE)) / CAST(nullif({prev}, 0) AS DOUBLE) * 100.0")


WEEKLY_SNAPSHOT_SQL = with_sales(BRIEF_CTE + "SELECT * FROM snapshot")

SALES_GROWTH_SQL = with_sales(BRIEF_CTE + f"""
, g AS (SELECT entity, {_growth('dollars_cur', 'dollars_lw')} AS dollars_wow_pct,
               {_growth('dollars_cur', 'dollars_ly')} AS dollars_yoy_pct,
               {_growth('units_cur', 'units_lw')} AS units_wow_pct,
               {_growth('units_cur', 'units_ly')} AS units_yoy_pct FROM snapshot)
SELECT *, {_signed('dollars_wow_pct')} AS signed_dollars_wow, {_signed('dollars_yoy_pct')} AS signed_dollars_yoy,
          {_signed('units_wow_pct')} AS signed_units_wow, {_signed('units_yoy_pct')} AS signed_units_yoy
FROM g
""")

SHARE_CHANGE_SQL = with_sales(BRIEF_CTE + f"""
SELECT brand, {_r1('ds_cur')} AS dollar_share, {_r1('ds_cur - ds_lw')} AS dollar_chg_lw,
       {_r1('ds_cur - ds_ly')} AS dollar_chg_ly, {_r1('us_cur')} AS unit_share,
       {_r1('us_cur - us_lw')} AS unit_chg_lw, {_r1('us_cur - us_ly')} AS unit_chg_ly
FROM shares
""")

PREMIUM_SHARE_CHANGE_SQL = with_sales(BRIEF_CTE + f"""
, tiers AS (SELECT * FROM (VALUES
    ('500+', '500$-700$'), ('500+', '700$-800$'), ('500+', '800$-1000$'), ('500+', '1000$-1500$'),
    ('500+', '1500$-2000$'), ('500+', '2000$+'),
    ('1000+', '1000$-1500$'), ('1000+', '1500$-2000$'), ('1000+', '2000$+')) t(tier, price_band)),
tb AS (SELECT tier, brand, sum(dollars_cur) AS dc, sum(dollars_lw) AS dl, sum(dollars_ly) AS dy
       FROM bp JOIN tiers USING (price_band) GROUP BY ALL),
tm AS (SELECT tier, sum(dc) AS mc, sum(dl) AS ml, sum(dy) AS my FROM tb GROUP BY tier),
cells AS (
  SELECT t.tier, b.brand,
    CAST(coalesce(x.dc, 0) AS DOUBLE) / CAST(nullif(m.mc, 0) AS DOUBLE) AS fc,
    CAST(coalesce(x.dl, 0) AS DOUBLE) / CAST(nullif(m.ml, 0) AS DOUBLE) AS fl,
    CAST(coalesce(x.dy, 0) AS DOUBLE) / CAST(nullif(m.my, 0) AS DOUBLE) AS fy
  FROM (SELECT DISTINCT tier FROM tiers) t CROSS JOIN tracked b
  LEFT JOIN tb x ON x.tier = t.tier AND x.brand = b.brand
  LEFT JOIN tm m ON m.tier = t.tier
)
SELECT tier, brand, {_r1('100.0 * fc')} AS share_cur, {_r1('100.0 * (fc - fl)')} AS chg_lw,
       {_r1('100.0 * (fc - fy)')} AS chg_ly
FROM cells
""")


def _raw(ds: str, us: str) -> str:
    return f"(CASE WHEN {us} <> 0 THEN {ds} / {us} * 100.0 END)"


def _long(x: str) -> str:
    return f"CAST(round_even({x}, 0) AS BIGINT)"


PRICE_INDEX_TREND_SQL = with_sales(BRIEF_CTE + f"""
, raw AS (SELECT brand, {_raw(_r1('ds_cur'), _r1('us_cur'))} AS rc, {_raw('ds_lw', 'us_lw')} AS rl,
                 {_raw('ds_ly', 'us_ly')} AS ry, {_raw('ds_ytd', 'us_ytd')} AS rt FROM shares)
SELECT brand, {_long('rc')} AS bpi_cur, {_long('rc - rl')} AS chg_lw, {_long('rc - ry')} AS chg_ly,
       {_long('rt')} AS bpi_ytd
FROM raw
""")

PRICE_INDEX_SCORECARD_SQL = with_sales(BRIEF_CTE + f"""
, raw AS (SELECT brand, {_raw(_r1('ds_cur'), _r1('us_cur'))} AS rc, {_raw('ds_lw', 'us_lw')} AS rl,
                 {_raw('ds_ly', 'us_ly')} AS ry, {_raw('ds_ytd', 'us_ytd')} AS rt FROM shares),
totals AS (SELECT brand, 'Total' AS size_band, {_long('rc')} AS bpi_cur, {_long('rc - rl')} AS chg_lw,
                  {_long('rc - ry')} AS chg_ly, {_long('rt')} AS bpi_ytd
           FROM raw WHERE brand IN ('Vantor', 'Kelso')),
sizes AS (SELECT * FROM (VALUES ('50'), ('55-58'), ('65'), ('75')) t(size_band)),
lead AS (SELECT * FROM (VALUES ('Vantor'), ('Kelso')) t(brand)),
sb AS (SELECT brand, size_band, sum(dollars_cur) dc, sum(dollars_lw) dl, sum(dollars_ly) dy, sum(dollars_ytd) dt,
              sum(units_cur) uc, sum(units_lw) ul, sum(units_ly) uy, sum(units_ytd) ut
       FROM bp WHERE size_band IN (SELECT size_band FROM sizes) GROUP BY ALL),
sm AS (SELECT size_band, sum(dc) dc, sum(dl) dl, sum(dy) dy, sum(dt) dt, sum(uc) uc, sum(ul) ul, sum(uy) uy,
              sum(ut) ut FROM sb GROUP BY size_band),
ss AS (
  SELECT l.brand, z.size_band,
    100.0 * (CAST(coalesce(b.dc, 0) AS DOUBLE) / CAST(nullif(m.dc, 0) AS DOUBLE)) AS ds_cur,
    100.0 * (CAST(coalesce(b.dl, 0) AS DOUBLE) / CAST(nullif(m.dl, 0) AS DOUBLE)) AS ds_lw,
    100.0 * (CAST(coalesce(b.dy, 0) AS DOUBLE) / CAST(nullif(m.dy, 0) AS DOUBLE)) AS ds_ly,
    100.0 * (CAST(coalesce(b.dt, 0) AS DOUBLE) / CAST(nullif(m.dt, 0) AS DOUBLE)) AS ds_ytd,
    100.0 * (CAST(coalesce(b.uc, 0) AS DOUBLE) / CAST(nullif(m.uc, 0) AS DOUBLE)) AS us_cur,
    100.0 * (CAST(coalesce(b.ul, 0) AS DOUBLE) / CAST(nullif(m.ul, 0) AS DOUBLE)) AS us_lw,
    100.0 * (CAST(coalesce(b.uy, 0) AS DOUBLE) / CAST(nullif(m.uy, 0) AS DOUBLE)) AS us_ly,
    100.0 * (CAST(coalesce(b.ut, 0) AS DOUBLE) / CAST(nullif(m.ut, 0) AS DOUBLE)) AS us_ytd
  FROM lead l CROSS JOIN sizes z
  LEFT JOIN sb b ON b.brand = l.brand AND b.size_band = z.size_band
  LEFT JOIN sm m ON m.size_band = z.size_band
),
sraw AS (SELECT brand, size_band, {_raw('ds_cur', 'us_cur')} AS rc, {_raw('ds_lw', 'us_lw')} AS rl,
                {_raw('ds_ly', 'us_ly')} AS ry, {_raw('ds_ytd', 'us_ytd')} AS rt FROM ss),
rows_ AS (SELECT * FROM totals UNION ALL
          SELECT brand, size_band, {_long('rc')}, {_long('rc - rl')}, {_long('rc - ry')}, {_long('rt')} FROM sraw),
tg AS (SELECT brand, CASE WHEN display_size = '55' THEN '55-58' ELSE display_size END AS size_band,
              min(target_index) AS target_index FROM brand_targets GROUP BY ALL)
SELECT r.*, CAST(t.target_index AS INTEGER) AS target_index
FROM rows_ r LEFT JOIN tg t USING (brand, size_band)
""")

WEEKLY_PRICE_INDEX_SERIES_SQL = with_sales("""
, cells AS (SELECT week_end, brand, size_band, sum(dollars) AS d, sum(units) AS u FROM clean GROUP BY ALL
            UNION ALL SELECT week_end, brand, 'Total', sum(dollars), sum(units) FROM clean GROUP BY week_end, brand),
market AS (SELECT week_end, size_band, sum(d) AS md, sum(u) AS mu FROM cells GROUP BY ALL),
s AS (
  SELECT c.week_end, t.brand, b.size_band,
         100.0 * (CAST(coalesce(x.d, 0) AS DOUBLE) / CAST(nullif(m.md, 0) AS DOUBLE)) AS dollar_share,
         100.0 * (CAST(coalesce(x.u, 0) AS DOUBLE) / CAST(nullif(m.mu, 0) AS DOUBLE)) AS unit_share
  FROM week_calendar c CROSS JOIN tracked t CROSS JOIN report_bands b
  LEFT JOIN cells x ON x.week_end = c.week_end AND x.brand = t.brand AND x.size_band = b.size_band
  LEFT JOIN market m ON m.week_end = c.week_end AND m.size_band = b.size_band
)
SELECT *, CAST(CASE WHEN unit_share <> 0 THEN round_even(dollar_share / unit_share * 100.0, 0) END AS BIGINT) AS bpi FROM s
""")

OUTLET_SHARE_SERIES_SQL = with_sales("""
, ob AS (SELECT week_end, outlet, brand, sum(units) AS units FROM clean GROUP BY ALL),
ot AS (SELECT week_end, outlet, sum(units) AS units FROM ob GROUP BY ALL)
SELECT c.week_end, o.outlet, t.brand, coalesce(b.units, 0) AS units,
       100 * coalesce(b.units, 0) / nullif(m.units, 0) AS unit_share
FROM week_calendar c CROSS JOIN (SELECT DISTINCT outlet FROM clean) o CROSS JOIN tracked t
LEFT JOIN ob b ON b.week_end = c.week_end AND b.outlet IS NOT DISTINCT FROM o.outlet AND b.brand = t.brand
LEFT JOIN ot m ON m.week_end = c.week_end AND m.outlet IS NOT DISTINCT FROM o.outlet
""")

_SHEET_TABLES = {
    "industry_size_mix": INDUSTRY_SIZE_MIX_SQL, "brand_share_by_size": BRAND_SHARE_BY_SIZE_SQL, "outlet_unit_share": OUTLET_UNIT_SHARE_SQL,
    "brand_price_index": BRAND_PRICE_INDEX_SQL, "price_band_share": PRICE_BAND_SHARE_SQL, "volume_table": VOLUME_TABLE_SQL,
    "average_selling_price": AVERAGE_SELLING_PRICE_SQL,
}
_SHEET_SLOTS = {"ytd": "period = 'YTD'", **{f"w{i}": f"period <> 'YTD' AND age = {i}" for i in (4, 3, 2, 1)}}

VALUE_MAP_SHEET_SQL = f"""
WITH {", ".join(f"{name} AS ({sql})" for name, sql in _SHEET_TABLES.items())},
cells AS (
  SELECT CASE measure WHEN 'dollars' THEN 1 ELSE 2 END AS block, size_band AS band, 'industry' AS entity, period, mix_pct::DOUBLE || '%' AS v
  FROM industry_size_mix
  UNION ALL SELECT CASE measure WHEN 'dollars' THEN 1 ELSE 2 END, size_band, lower(brand), period, share_pct::DOUBLE || '%' FROM brand_share_by_size
  UNION ALL SELECT 3, size_band, lower(brand), period, share_pct::DOUBLE || '%' FROM outlet_unit_share
  UNION ALL SELECT 4, size_band, lower(brand), period, bpi::BIGINT::VARCHAR FROM brand_price_index
  UNION ALL SELECT 5, price_band, lower(entity), period, share_pct::DOUBLE || '%' FROM price_band_share
  UNION ALL SELECT 6, size_band, lower(entity), period, units::BIGINT::VARCHAR FROM volume_table
  UNION ALL SELECT 7, size_band, lower(entity), period, '$' || asp::BIGINT FROM average_selling_price
),
aged AS (SELECT *, dense_rank() OVER (PARTITION BY period = 'YTD' ORDER BY period DESC) AS age FROM cells)
SELECT block,
  list_position(CASE WHEN block = 5 THEN ['2000$+', '1500$-2000$', '1000$-1500$', '800$-1000$', '700$-800$', '500$-700$', '<500$', '500$+']
                ELSE ['Total', '77+', '75', '70', '65', '55-58', '50', '43', '40', '32'] END, band)::INTEGER AS row_no,
  band,
  {", ".join(f"max(v) FILTER (WHERE entity = '{entity}' AND {when}) AS {entity}_{slot}"
             for entity in ("industry", "vantor", "kelso", "aurex", "myrra", "delphin", "tessaro") for slot, when in _SHEET_SLOTS.items())}
FROM aged GROUP BY ALL
"""
