"""Data quality checks for the address pools, which are built without validating feed addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    max_by,
    when,
)

from flowloom.functions.addresses import (
    address_to_int,
    extract_cidr_blocks,
    is_private,
    is_valid,
)
from flowloom.operators.feeds import filter_content_lines, line_text
from flowloom.operators.sizing import look_up, materialize

_ADDRESS_BITS = 32


def find_address_problems(pool_addresses: DataFrame) -> DataFrame:
    """Return one row per ``kind``, ``ip`` and ``problem`` that would make flows unrealistic.

    An address can be one of 'malformed', 'private' or 'loopback', and independently 'both_pools'.
    """
    ip = col("ip")
    address_problem = (
        when(~is_valid(ip), "malformed")
        .when(is_private(ip), "private")
        .when(ip.startswith("127."), "loopback")
    )
    pool_conflict = when(count("*").over(Window.partitionBy("ip")) > 1, "both_pools")
    return (
        pool_addresses.select(
            "kind", "ip", array(address_problem, pool_conflict).alias("problems")
        )
        .select("kind", "ip", explode("problems").alias("problem"))
        .filter("problem IS NOT NULL")
    )


def listed_blocks(lines: DataFrame) -> DataFrame:
    """Return the distinct valid CIDR blocks per ``feed_name``, treating a bare address as /32."""
    prefix_length_expr = "try_cast(split_part(block, '/', 2) AS int)"
    blocks = (
        filter_content_lines(lines)
        .select("feed_name", explode(extract_cidr_blocks(line_text())).alias("block"))
        .distinct()
        .selectExpr(
            "feed_name",
            "split_part(block, '/', 1) AS block_address",
            f"IF(contains(block, '/'), {prefix_length_expr}, {_ADDRESS_BITS}) AS prefix_length",
        )
    )
    return blocks.filter(is_valid(col("block_address"))).filter(
        f"prefix_length <= {_ADDRESS_BITS}"
    )


def match_longest_prefix(addresses: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the longest prefix match for each valid ``ip`` in each feed with a matching block.

    To avoid a range join, each address is truncated to every prefix length in use (at most 33)
    and the prefixes are matched with an equi-join.
    """
    network_prefix = expr(f"shiftright(number, {_ADDRESS_BITS} - prefix_length)")
    networks = materialize(
        blocks.withColumn("number", address_to_int(col("block_address")))
        .groupBy("feed_name", "prefix_length", network_prefix.alias("network"))
        .agg(F.min("block_address").alias("block_address"))
    )
    prefix_lengths = networks.table.agg(collect_set("prefix_length")).collect()[0][0]
    address_prefixes = (
        addresses.filter(is_valid(col("ip")))
        .select("ip", address_to_int(col("ip")).alias("number"))
        .withColumn(
            "prefix_length", explode(lit(sorted(prefix_lengths)).cast("array<int>"))
        )
        .withColumn("network", network_prefix)
    )
    return (
        look_up(address_prefixes, networks, ["prefix_length", "network"], "inner")
        .groupBy("ip", "feed_name")
        .agg(
            max_by("block_address", "prefix_length").alias("block_address"),
            F.max("prefix_length").alias("prefix_length"),
        )
    )
