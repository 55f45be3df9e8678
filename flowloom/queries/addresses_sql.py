"""DuckDB reference queries for :mod:`flowloom.queries.addresses`."""

from flowloom.queries.common_sql import BOTH_EDITIONS, IS_ATTACK, union_for_each

LABEL_LEAKAGE = union_for_each(
    ("src_ip", "dst_ip", "dst_port", "protocol", "src_port"),
    lambda name: f"""
        SELECT edition, '{name}' AS field_name, count(DISTINCT [{name}]) AS value_count,
               avg(best / same_value) AS lookup_accuracy,
               avg(log2(n / same_label)) AS label_entropy,
               avg(log2(same_value / same_pair)) AS remaining_entropy
        FROM (SELECT *, max(same_pair) OVER (PARTITION BY edition, {name}) AS best
              FROM (SELECT *, count(*) OVER (PARTITION BY edition) AS n,
                           count(*) OVER (PARTITION BY edition, label) AS same_label,
                           count(*) OVER (PARTITION BY edition, {name}) AS same_value,
                           count(*) OVER (PARTITION BY edition, {name}, label) AS same_pair
                    FROM ({BOTH_EDITIONS})))
        WHERE edition = 'lab' OR '{name}' != 'src_port' GROUP BY edition""",
)

MEMORISATION_BY_DAY = f"""
WITH days AS (
    SELECT edition, source_day, src_ip, count(*) FILTER ({IS_ATTACK}) AS attacks,
           count(*) FILTER (NOT {IS_ATTACK}) AS benign
    FROM ({BOTH_EDITIONS}) GROUP BY 1, 2, 3),
compared AS (
    SELECT *, (SELECT sum(o.attacks - o.benign) FROM days o WHERE o.edition = d.edition
               AND o.src_ip = d.src_ip AND o.source_day != d.source_day) AS lead
    FROM days d)
SELECT edition, source_day, sum(attacks + benign)::BIGINT AS flow_count,
       sum(attacks)::BIGINT AS attack_flows,
       coalesce(sum(attacks + benign) FILTER (lead IS NOT NULL), 0)::BIGINT AS seen_flows,
       coalesce(sum(attacks) FILTER (lead > 0), 0)::BIGINT AS true_alarms,
       coalesce(sum(benign) FILTER (lead > 0), 0)::BIGINT AS false_alarms
FROM compared GROUP BY edition, source_day"""
