"""Reference SQL (DuckDB dialect) for the community and link jobs, over views named after the input tables."""

CLEAN_POSTS_CTE = r"""
cl AS (
  SELECT *,
    lower(CASE WHEN instr(source_file, '_') > 0 THEN regexp_extract(source_file, '^(.*)_[^_]*$', 1)
               ELSE source_file END) AS community,
    CASE WHEN regexp_full_match(utc_datetime_str, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
         THEN try_strptime(utc_datetime_str, '%Y-%m-%d %H:%M:%S') END AS _ts
  FROM forum_posts
),
classified AS (
  SELECT *, CASE WHEN author = '[deleted]' THEN 'deleted author'
                 WHEN lower(subreddit) IS DISTINCT FROM community THEN 'other community'
                 WHEN has_ts AND _ts IS NULL THEN 'bad time'
                 WHEN has_ts AND _ts >= TIMESTAMP '2020-11-04 00:00:00' THEN 'after cutoff' END AS drop_reason
  FROM cl
),
posts AS (
  SELECT community, kind, post_id, author, lower(subreddit) AS subreddit, subreddit_id,
         CASE WHEN has_ts THEN _ts END AS ts, has_ts
  FROM classified WHERE drop_reason IS NULL
),
sid_counts AS (SELECT community, author, subreddit_id, count(*) AS c FROM posts GROUP BY ALL),
sid_mode AS (SELECT community, author, subreddit_id FROM (
  SELECT *, row_number() OVER (PARTITION BY community, author ORDER BY c DESC, subreddit_id) AS rn FROM sid_counts)
  WHERE rn = 1),
sub_counts AS (SELECT community, author, subreddit, count(*) AS c FROM posts GROUP BY ALL),
sub_mode AS (SELECT community, author, subreddit FROM (
  SELECT *, row_number() OVER (PARTITION BY community, author ORDER BY c DESC, subreddit) AS rn FROM sub_counts)
  WHERE rn = 1),
activity AS (
  SELECT a.community, a.author, a.n_posts, m.subreddit AS modal_subreddit, s.subreddit_id AS modal_subreddit_id
  FROM (SELECT community, author, count(*) AS n_posts FROM posts GROUP BY ALL) a
  JOIN sub_mode m USING (community, author) JOIN sid_mode s USING (community, author)
),
gz0 AS (
  SELECT lower(regexp_replace(subreddit, '^\s+|\s+$', '', 'g')) AS subreddit,
         lower(regexp_replace(place_name, '^\s+|\s+$', '', 'g')) AS place_name,
         regexp_replace(state_name, '^\s+|\s+$', '', 'g') AS state_name,
         CASE WHEN TRY_CAST(regexp_replace(is_city, '^\s+|\s+$', '', 'g') AS DOUBLE) = 1.0 THEN 1 ELSE 0 END AS is_city,
         CASE WHEN TRY_CAST(regexp_replace(is_district, '^\s+|\s+$', '', 'g') AS DOUBLE) = 1.0 THEN 1 ELSE 0 END AS is_district,
         CASE WHEN TRY_CAST(regexp_replace(is_state, '^\s+|\s+$', '', 'g') AS DOUBLE) = 1.0 THEN 1 ELSE 0 END AS is_state,
         row_ord
  FROM place_gazetteer
),
gz1 AS (
  SELECT *, CASE WHEN is_state = 1 THEN 'state' WHEN is_city = 1 OR is_district = 1 THEN 'local' END AS level
  FROM gz0
  WHERE subreddit IS NOT NULL AND lower(subreddit) <> 'null' AND place_name IS NOT NULL AND lower(place_name) <> 'null'
    AND state_name IS NOT NULL AND lower(state_name) <> 'null'
),
gazetteer AS (
  SELECT subreddit, level, place_name, state_name, row_ord FROM (
    SELECT *, row_number() OVER (PARTITION BY subreddit ORDER BY row_ord) AS rn FROM gz1 WHERE level IS NOT NULL)
  WHERE rn = 1
),
sums AS (
  SELECT a.author, g.place_name, g.state_name, CAST(sum(a.n_posts) AS BIGINT) AS n_posts
  FROM activity a JOIN gazetteer g ON g.level = 'local' AND g.subreddit = a.community GROUP BY ALL
),
candidates AS (
  SELECT author, place_name, state_name, n_posts, count(*) OVER (PARTITION BY author) AS n_candidates FROM (
    SELECT *, max(n_posts) OVER (PARTITION BY author) AS mx FROM sums) WHERE n_posts = mx
),
ties AS (
  SELECT author, count(*) AS n_candidates, count(DISTINCT state_name) AS n_states,
         CASE WHEN count(*) = 1 THEN 'unique' WHEN count(DISTINCT state_name) < count(*) THEN 'intra-state'
              ELSE 'out-of-state' END AS tie_class
  FROM candidates GROUP BY author
),
state_posts AS (
  SELECT a.author, g.state_name, CAST(sum(a.n_posts) AS BIGINT) AS state_posts
  FROM activity a JOIN gazetteer g ON g.level = 'state' AND g.subreddit = a.community GROUP BY ALL
),
scored AS (
  SELECT c.*, CAST(coalesce(s.state_posts, 0) AS BIGINT) AS sp FROM candidates c
  JOIN ties t ON t.author = c.author AND t.tie_class = 'out-of-state'
  LEFT JOIN state_posts s ON s.author = c.author AND s.state_name = c.state_name
),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY author ORDER BY sp DESC, place_name, state_name) AS rn
                 FROM scored) WHERE rn = 1
),
resolved AS (
  SELECT author, sp > 0 AS resolved,
         CASE WHEN sp > 0 THEN place_name END AS place_name, CASE WHEN sp > 0 THEN state_name END AS state_name,
         CASE WHEN sp > 0 THEN n_posts END AS n_posts, CASE WHEN sp > 0 THEN sp END AS state_posts
  FROM best
),
report AS (
  SELECT c.author, 'unique' AS tie_class, 'resolved' AS status, c.place_name, c.state_name, c.n_posts
  FROM candidates c JOIN ties t ON t.author = c.author AND t.tie_class = 'unique'
  UNION ALL
  SELECT r.author, 'out-of-state', CASE WHEN r.resolved THEN 'resolved' ELSE 'unresolved' END, r.place_name,
         r.state_name, r.n_posts FROM resolved r
  UNION ALL
  SELECT author, tie_class, 'unresolved', NULL, NULL, NULL FROM ties WHERE tie_class = 'intra-state'
),
urls0 AS (
  SELECT post_id, author, subreddit, subreddit_id, parent_id, score,
         list_transform(regexp_extract_all(body, 'https?://[!$-_a-z]+'), lambda x: translate(x, '[]()', '')) AS urls
  FROM forum_posts WHERE body IS NOT NULL
),
urls AS (
  SELECT post_id, CAST(unnest(generate_series(1, len(urls))) AS INTEGER) AS url_no, unnest(urls) AS url,
         author, subreddit, subreddit_id, parent_id, score
  FROM urls0 WHERE len(urls) > 0
),
urls_d AS (SELECT *, regexp_extract(url, '^https?://([^/?#]*)', 1) AS domain FROM urls),
listed AS (SELECT * FROM urls_d WHERE domain IN (SELECT domain FROM news_sites))
"""


def with_posts(body: str) -> str:
    return "WITH " + CLEAN_POSTS_CTE + body


POSTS_INGEST_SQL = with_posts("SELECT * FROM posts")

POSTS_DROP_SUMMARY_SQL = with_posts("""
SELECT community, drop_reason AS reason, count(*) AS n_lines FROM classified WHERE drop_reason IS NOT NULL GROUP BY ALL
""")

AUTHOR_ACTIVITY_SQL = with_posts("SELECT * FROM activity")

AUTHOR_TOP_COMMUNITIES_SQL = with_posts("""
, mx AS (SELECT author, max(n_posts) AS max_posts FROM activity GROUP BY author)
SELECT a.author, m.max_posts, list_sort(list_distinct(list(a.community))) AS communities,
       CAST(len(list_distinct(list(a.community))) AS INTEGER) AS n_tied
FROM activity a JOIN mx m ON m.author = a.author AND a.n_posts = m.max_posts GROUP BY a.author, m.max_posts
""")

GAZETTEER_SPLIT_SQL = with_posts("SELECT * FROM gazetteer")

TOP_PLACES_SQL = with_posts("SELECT * FROM candidates")

CLASSIFY_TIES_SQL = with_posts("SELECT * FROM ties")

RESOLVE_HOME_SQL = with_posts("SELECT * FROM resolved")

HOME_LOCATION_REPORT_SQL = with_posts("SELECT * FROM report")

HOME_LOCATION_COUNTS_SQL = with_posts("""
SELECT tie_class, status, count(DISTINCT author) AS n_authors FROM report GROUP BY ALL
UNION ALL SELECT 'ALL', 'ALL', count(DISTINCT author) FROM report
""")

DUPLICATE_POST_LINES_SQL = """
SELECT post_id, count(*) AS n_lines,
       count(DISTINCT (post_id, kind, source_file, author, author_fullname, subreddit, subreddit_id, parent_id, body,
                       score, utc_datetime_str, has_ts, retrieved_on)) = 1 AS identical
FROM forum_posts GROUP BY post_id HAVING count(*) > 1
"""

COMMUNITY_MONTHLY_ACTIVITY_SQL = with_posts("""
SELECT community, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS n_posts,
       count(DISTINCT author) AS n_authors
FROM posts WHERE ts IS NOT NULL GROUP BY ALL
""")

STATE_ACTIVITY_SHARE_SQL = with_posts("""
, j AS (SELECT a.*, g.level, g.state_name FROM activity a JOIN gazetteer g ON g.subreddit = a.community),
s AS (SELECT state_name,
             CAST(coalesce(sum(CASE WHEN level = 'local' THEN n_posts END), 0) AS BIGINT) AS local_posts,
             CAST(coalesce(sum(CASE WHEN level = 'state' THEN n_posts END), 0) AS BIGINT) AS state_posts,
             count(DISTINCT CASE WHEN level = 'local' THEN author END) AS local_authors,
             count(DISTINCT CASE WHEN level = 'state' THEN author END) AS state_authors
      FROM j GROUP BY state_name)
SELECT *, CAST(state_posts AS DOUBLE) / CAST(nullif(local_posts + state_posts, 0) AS DOUBLE) AS state_share FROM s
""")

LINK_MENTIONS_SQL = with_posts("""
SELECT u.post_id, u.url_no, u.url, u.domain, u.author, u.subreddit, u.subreddit_id, u.parent_id, u.score,
       s.site_name, s.country, s.scope, s.lean
FROM urls_d u JOIN news_sites s ON s.domain = u.domain
""")

SITE_MENTION_COUNTS_SQL = with_posts("""
SELECT domain, lower(subreddit) AS community, count(*) AS n_mentions, count(DISTINCT post_id) AS n_posts,
       count(DISTINCT CASE WHEN author <> '[deleted]' THEN author END) AS n_authors
FROM listed GROUP BY ALL
""")

URL_DOMAIN_COUNTS_SQL = with_posts("""
SELECT domain, count(*) AS n_urls, count(DISTINCT post_id) AS n_posts,
       domain IN (SELECT domain FROM news_sites) AS listed
FROM urls_d GROUP BY domain
""")

SITE_MENTIONS_BY_HOME_SQL = with_posts("""
SELECT l.domain, r.state_name, count(*) AS n_mentions, count(DISTINCT l.author) AS n_authors,
       count(DISTINCT r.place_name) AS n_places
FROM listed l JOIN report r ON r.author = l.author AND r.status = 'resolved'
GROUP BY ALL
""")

ACTIVITY_STREAM_COUNTS_SQL = with_posts("""
SELECT community, author, count(*) AS n_posts, max(retrieved_on) AS last_retrieved
FROM classified WHERE drop_reason IS NULL GROUP BY ALL
""")

NEWS_LEAN_STUDY_SQL = with_posts("""
, leans AS (
  SELECT DISTINCT domain, lean FROM news_sites WHERE lean IS NOT NULL
  UNION ALL SELECT domain, 'unrated' FROM news_sites GROUP BY domain HAVING count(lean) = 0),
mentions AS (
  SELECT r.state_name, n.lean, l.author
  FROM listed l JOIN report r ON r.author = l.author AND r.status = 'resolved' JOIN leans n ON n.domain = l.domain),
counted AS (
  SELECT state_name, lean, count(*) AS n_mentions, count(DISTINCT author) AS n_authors
  FROM (FROM mentions UNION ALL SELECT 'ALL', lean, author FROM mentions) GROUP BY ALL),
shares AS (
  SELECT *, CAST(100 * n_mentions / sum(n_mentions) OVER (PARTITION BY state_name) AS DOUBLE) AS share_pct FROM counted)
SELECT s.*, s.share_pct - a.share_pct AS diff_pts
FROM shares s JOIN shares a ON a.lean = s.lean AND a.state_name = 'ALL'
""")
