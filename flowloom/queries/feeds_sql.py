"""DuckDB SQL equivalents of the queries in :mod:`flowloom.queries.feeds`."""

from flowloom.queries.common_sql import is_valid_address, private_range

# DuckDB's regex word boundaries are ASCII-only, so first replace letters and non-ASCII digits
# with underscores.
FEED_VIEWS = r"""
texts AS (SELECT fetch_id, line_no, try(decode(raw_line)) AS text FROM feed_lines),
content AS (
    SELECT fetch_id, line_no, regexp_replace(
        regexp_replace(text, '\p{L}', '_', 'g'), '[^\P{N}0-9]', '_', 'g') AS text
    FROM texts WHERE NOT regexp_matches(text, '^[\t-\r\x{85}\p{Z}]*(#|$)')),
usable AS (
    SELECT * FROM feed_fetches
    WHERE http_status = 200 AND fetch_id NOT IN (SELECT fetch_id FROM texts WHERE text IS NULL)),
matches AS (
    SELECT fetch_id, line_no,
           unnest(regexp_extract_all(text, '\b(?:[0-9]{1,3}\.){3}[0-9]{1,3}\b')) AS ip
    FROM content WHERE fetch_id IN (SELECT fetch_id FROM usable)),
listed AS (SELECT DISTINCT fetch_id, ip FROM matches),
newest AS (
    SELECT * FROM feed_fetches
    QUALIFY row_number() OVER (PARTITION BY feed_name ORDER BY fetched_at DESC, fetch_id DESC) = 1),
newest_usable AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY feed_name ORDER BY fetched_at DESC, fetch_id DESC) = 1),
loaded AS (
    SELECT feed_name, kind, fetch_id FROM feed_registry JOIN newest USING (feed_name)
    WHERE enabled AND fetch_id IN (SELECT fetch_id FROM usable)),
fallbacks(kind, ip) AS (VALUES ('malicious', '198.51.100.1'), ('benign', '8.8.8.8')),
given AS (
    SELECT kind, ip, count(fetch_id) AS feed_count, count(fetch_id) < count(*) AS is_static
    FROM (SELECT kind, ip, fetch_id FROM loaded JOIN listed USING (fetch_id)
          UNION SELECT kind, ip, NULL FROM static_addresses)
    WHERE kind IN ('malicious', 'benign') GROUP BY kind, ip),
pools AS (
    SELECT * FROM given UNION ALL
    SELECT kind, ip, 0, false FROM fallbacks WHERE kind NOT IN (SELECT kind FROM given))"""

ADDRESS_POOLS = f"WITH {FEED_VIEWS} SELECT * FROM pools"

LOADED_FEED_TEXT = f"""WITH {FEED_VIEWS}
SELECT kind, feed_name, line_no, text AS line
FROM loaded JOIN texts USING (fetch_id) SEMI JOIN content USING (fetch_id, line_no)"""

ADDRESSES_PER_FETCH = f"""WITH {FEED_VIEWS}
SELECT fetch_id, ip, feed_name, count(*) AS occurrences, min(line_no) AS first_line_no
FROM matches JOIN usable USING (fetch_id) GROUP BY ALL"""

FEED_HEALTH = f"""WITH {FEED_VIEWS}
SELECT r.feed_name, r.kind, n.fetch_id,
       CASE WHEN enabled IS NOT TRUE THEN 'disabled' WHEN n.fetch_id IS NULL THEN 'never_fetched'
            WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
            WHEN l.fetch_id IS NULL THEN 'bad_encoding' ELSE 'loaded' END AS status,
       (SELECT count(*) FROM texts t WHERE t.fetch_id = l.fetch_id) AS line_count,
       (SELECT count(*) FROM texts t ANTI JOIN content USING (fetch_id, line_no)
        WHERE t.fetch_id = l.fetch_id) AS skipped_lines,
       (SELECT count(*) FROM listed a WHERE a.fetch_id = l.fetch_id) AS address_count,
       (SELECT count(*) FROM (SELECT min(fetch_id) AS giver FROM loaded JOIN listed USING (fetch_id)
                              GROUP BY kind, ip HAVING count(*) = 1)
        WHERE giver = l.fetch_id) AS exclusive_count
FROM feed_registry r LEFT JOIN newest n USING (feed_name) LEFT JOIN loaded l USING (feed_name)"""

POOL_PROBLEMS = f"""WITH {FEED_VIEWS}
SELECT kind, ip, 'malformed' AS problem FROM pools WHERE NOT {is_valid_address("ip")}
UNION ALL SELECT kind, ip, 'private' FROM pools
    WHERE {is_valid_address("ip")} AND {private_range("ip")} IS NOT NULL
UNION ALL SELECT kind, ip, 'loopback' FROM pools WHERE {is_valid_address("ip")} AND ip LIKE '127.%'
UNION ALL SELECT a.kind, ip, 'both_pools' FROM pools a JOIN pools b USING (ip)
    WHERE a.kind != b.kind"""

BLOCKED_IN_ALLOWED_BLOCKS = rf"""WITH {FEED_VIEWS},
written AS (
    SELECT DISTINCT feed_name, unnest(
        regexp_extract_all(text, '\b(?:[0-9]{{1,3}}\.){{3}}[0-9]{{1,3}}\b(/[0-9]+)?')) AS b
    FROM content JOIN loaded USING (fetch_id) WHERE kind = 'benign'),
blocks AS (
    SELECT feed_name, split_part(b, '/', 1) AS ip,
           CASE WHEN b LIKE '%/%' THEN TRY_CAST(split_part(b, '/', 2) AS INT) ELSE 32 END AS length
    FROM written),
numbers AS (
    SELECT ip, list_dot_product(
        TRY_CAST(string_split(ip, '.') AS DOUBLE[]), [2 ^ 24, 2 ^ 16, 2 ^ 8, 1]) AS number
    FROM (SELECT ip FROM blocks UNION SELECT ip FROM pools) WHERE {is_valid_address("ip")})
SELECT p.ip, feed_name, b.ip AS block_address, length AS prefix_length
FROM (SELECT * FROM pools JOIN numbers USING (ip) WHERE kind = 'malicious') p
JOIN (SELECT *, 2 ^ (32 - length) AS size FROM blocks JOIN numbers USING (ip) WHERE length <= 32) b
  ON p.number >= b.number - b.number % size AND p.number < b.number - b.number % size + size
QUALIFY row_number() OVER (PARTITION BY p.ip, feed_name ORDER BY length DESC, b.ip) = 1"""

FEED_OVERLAP = f"""WITH {FEED_VIEWS},
members AS (
    SELECT feed_name, ip, count(*) OVER (PARTITION BY feed_name) AS size
    FROM newest_usable JOIN feed_registry USING (feed_name) JOIN listed USING (fetch_id))
SELECT a.feed_name AS feed_a, b.feed_name AS feed_b, a.size AS size_a, b.size AS size_b,
       count(*) AS shared_count, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members a JOIN members b ON a.ip = b.ip AND a.feed_name < b.feed_name GROUP BY 1, 2, 3, 4"""

FEED_CHURN = f"""WITH {FEED_VIEWS},
steps AS (
    SELECT fetch_id, feed_name, lag(fetch_id) OVER feed AS previous, row_number() OVER feed AS step
    FROM usable WINDOW feed AS (PARTITION BY feed_name ORDER BY fetched_at, fetch_id)),
members AS (SELECT * FROM steps JOIN listed USING (fetch_id)),
added AS (SELECT * FROM members m ANTI JOIN listed p ON p.fetch_id = m.previous AND p.ip = m.ip),
removed AS (
    SELECT s.fetch_id FROM steps s JOIN listed p ON p.fetch_id = s.previous
    ANTI JOIN listed n ON n.fetch_id = s.fetch_id AND n.ip = p.ip),
returned AS (
    SELECT * FROM added a
    SEMI JOIN members e ON e.feed_name = a.feed_name AND e.ip = a.ip AND e.step < a.step)
SELECT fetch_id, feed_name, previous AS previous_fetch_id,
       (SELECT count(*) FROM listed x WHERE x.fetch_id = s.fetch_id) AS address_count,
       (SELECT count(*) FROM added x WHERE x.fetch_id = s.fetch_id) AS added_count,
       (SELECT count(*) FROM removed x WHERE x.fetch_id = s.fetch_id) AS removed_count,
       (SELECT count(*) FROM returned x WHERE x.fetch_id = s.fetch_id) AS returned_count
FROM steps s"""

POOL_SIZES_OVER_TIME = f"""WITH {FEED_VIEWS},
times AS (SELECT DISTINCT fetched_at AS as_of FROM feed_fetches),
in_force AS (
    SELECT as_of, kind, fetch_id
    FROM times JOIN feed_fetches ON fetched_at <= as_of JOIN feed_registry USING (feed_name)
    WHERE enabled QUALIFY 1 = row_number() OVER (
        PARTITION BY as_of, feed_name ORDER BY fetched_at DESC, fetch_id DESC)),
sizes AS (
    SELECT as_of, kind, count(DISTINCT fetch_id) AS feeds, count(DISTINCT ip) AS size
    FROM (SELECT as_of, unnest(['malicious', 'benign']) AS kind FROM times)
    LEFT JOIN (SELECT * FROM in_force SEMI JOIN usable USING (fetch_id)) USING (as_of, kind)
    LEFT JOIN listed USING (fetch_id) GROUP BY ALL)
SELECT as_of, kind, feeds AS loaded_feeds, greatest(size, 1) AS pool_size,
       CASE WHEN size = 0 THEN ip END AS fallback_ip
FROM sizes JOIN fallbacks USING (kind)"""

ADDRESS_HISTORY = f"""WITH {FEED_VIEWS}
SELECT feed_name, ip, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(*) AS fetch_count,
       bool_or(fetch_id IN (SELECT fetch_id FROM newest_usable)) AS is_listed
FROM usable JOIN listed USING (fetch_id) GROUP BY feed_name, ip"""

FLOWS_AGAINST_BLOCKLISTS = f"""WITH {FEED_VIEWS},
blocklists AS (
    SELECT * FROM feed_fetches
    WHERE feed_name IN (SELECT feed_name FROM feed_registry WHERE enabled AND kind = 'malicious')
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY feed_name, fetched_at)),
in_force AS (
    SELECT flow_id, src_ip, dst_ip, feed_name, arg_max(fetch_id, fetched_at) AS fetch_id
    FROM campus_flows JOIN blocklists ON fetched_at <= started_at GROUP BY ALL),
hits AS (
    SELECT flow_id, list(feed_name ORDER BY feed_name) FILTER (s.ip NOT NULL) AS sources,
           list(feed_name ORDER BY feed_name) FILTER (d.ip NOT NULL) AS destinations
    FROM in_force f
    LEFT JOIN listed s ON s.fetch_id = f.fetch_id AND s.ip = src_ip
    LEFT JOIN listed d ON d.fetch_id = f.fetch_id AND d.ip = dst_ip GROUP BY flow_id),
later AS (
    SELECT flow_id, min(fetched_at) AS listed_at
    FROM campus_flows JOIN listed ON ip = src_ip JOIN blocklists USING (fetch_id)
    WHERE fetched_at > started_at GROUP BY flow_id)
SELECT flow_id,
       CASE WHEN started_at NOT NULL THEN coalesce(sources, []) END AS src_feeds,
       CASE WHEN started_at NOT NULL THEN coalesce(destinations, []) END AS dst_feeds,
       CASE WHEN sources IS NULL THEN listed_at END AS src_listed_later
FROM campus_flows LEFT JOIN hits USING (flow_id) LEFT JOIN later USING (flow_id)"""
