"""Compare the original lab addresses with the injected ones for label leakage and connectivity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowloom.operators import leakage, sketches, topology
from flowloom.session import scratch_folder
from flowloom.sources.tables import read_table
from flowloom.sources.versions import SnapshotTable


def _read_editions(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "lab": read_table(spark, data_dir, "lab_flows"),
        "store": read_table(spark, data_dir, "stored_flows"),
    }


def address_label_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure label leakage from addresses, ports and protocol in each edition."""
    return leakage.compute_label_leakage(_read_editions(spark, data_dir))


def address_memorisation_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how well source IPs memorised from other days predict a day's attacks, per edition."""
    return leakage.score_memorisation_by_day(_read_editions(spark, data_dir))


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each edition's most frequent addresses, which a model is likely to memorise."""
    return sketches.frequent_addresses(_read_editions(spark, data_dir))


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sources, destinations and pairs per day and overall from saved sketches."""
    sketch_table = SnapshotTable(spark, scratch_folder(spark, "address-sketches"))
    sketch_table.publish(
        sketches.sketch_addresses(read_table(spark, data_dir, "stored_flows"))
    )
    return sketches.estimate_distinct_addresses(sketch_table.read())


def address_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each edition's address graph."""
    return topology.find_address_components(_read_editions(spark, data_dir))


def attack_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop count from an external attacker to each lab host."""
    return topology.find_reachable_from_attackers(
        read_table(spark, data_dir, "lab_flows")
    )
