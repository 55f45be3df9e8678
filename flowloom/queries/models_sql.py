"""DuckDB SQL equivalents of the :mod:`flowloom.queries.models` queries with exact results."""

CONTEXT_PAIRS = """
WITH tokens AS (
    SELECT 'ip:' || nullif(src_ip, '') AS s, 'ip:' || nullif(dst_ip, '') AS d,
           'port:' || dst_port AS port, 'proto:' || protocol AS proto
    FROM stored_flows),
pairs AS (
    SELECT unnest([s, s, s, port, proto]) AS token, unnest([d, port, proto, d, d]) AS context
    FROM tokens)
SELECT token, context, count(*) AS pair_count,
       count(*) / sum(count(*)) OVER (PARTITION BY token) AS token_share
FROM pairs WHERE token IS NOT NULL AND context IS NOT NULL GROUP BY token, context"""
