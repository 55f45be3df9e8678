"""Tests for report queries, using small tables with hand-computed expected results."""

import math
from datetime import datetime

import pytest

from flowloom.queries import addresses, feeds, profiles
from tests.support import assert_same_rows, write_tables


def make_datetime(day):
    return datetime(2025, 1, day)


@pytest.fixture(scope="module")
def feed_dir(spark, tmp_path_factory):
    """Write the feed and campus flow tables and return their directory.

    Feed 'a' removes an address, has one failed fetch, then re-adds the address. Feed 'b' has two
    fetches with the same timestamp.
    """
    fetches = [
        (1, "a", make_datetime(2), 200, "1.1.1.1 2.2.2.2"),
        (2, "a", make_datetime(4), 200, "2.2.2.2"),
        (3, "a", make_datetime(6), 503, "9.9.9.9"),
        (4, "a", make_datetime(8), 200, "1.1.1.1 3.3.3.3"),
        (5, "b", make_datetime(3), 200, "3.3.3.3"),
        (6, "b", make_datetime(3), 200, "1.1.1.1"),
    ]
    flows = [(1, "1.1.1.1", None), (3, "1.1.1.1", "2.2.2.2"), (4, "1.1.1.1", "2.2.2.2")]
    flows += [
        (2, "3.3.3.3", "9.9.9.9"),
        (7, "2.2.2.2", "9.9.9.9"),
        (None, "1.1.1.1", "1.1.1.1"),
    ]
    tables = {
        "feed_registry": [(name, "malicious", "-", True) for name in "ab"],
        "feed_fetches": [fetch[:4] for fetch in fetches],
        "feed_lines": [(fetch[0], 1, fetch[4].encode()) for fetch in fetches],
        "campus_flows": [
            {
                "flow_id": flow_id,
                "started_at": day and make_datetime(day),
                "src_ip": src_ip,
                "dst_ip": dst_ip,
            }
            for flow_id, (day, src_ip, dst_ip) in enumerate(flows)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("feeds"), tables)


@pytest.fixture(scope="module")
def edition_dir(spark, tmp_path_factory):
    """Write the original and lab editions of the flows and return their directory.

    In the lab edition, the flow on port 1 matches, port 2 is relabelled, port 3 is missing and
    port 4 is added twice. One original flow has a null port.
    """

    def make_flow(port, label):
        times = {"flow_time": "01/01/2025 00:00:00", "started_at": make_datetime(1)}
        measures = {"dst_port": port, "protocol": 6, "flow_duration": 5}
        return (
            {"flow_id": port or 0, "source_day": "day", "label": label}
            | times
            | measures
        )

    tables = {
        "flows": [
            make_flow(1, "Benign"),
            make_flow(2, "Benign"),
            make_flow(3, "Bot"),
            make_flow(None, None),
        ],
        "lab_flows": [
            make_flow(1, "BENIGN"),
            make_flow(2, "Bot"),
            make_flow(4, "Bot"),
            make_flow(4, "Scan"),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("editions"), tables)


def test_feed_churn(spark, feed_dir):
    expected = [
        (1, "a", None, 2, 2, 0, 0),
        (2, "a", 1, 1, 0, 1, 0),
        (4, "a", 2, 2, 2, 1, 1),
    ]
    expected += [(5, "b", None, 1, 1, 0, 0), (6, "b", 5, 1, 1, 1, 0)]
    assert_same_rows(feeds.feed_churn(spark, feed_dir).collect(), expected)


def test_merge_address_history(spark, feed_dir):
    expected = [
        ("a", "1.1.1.1", make_datetime(2), make_datetime(8), 2, True),
        ("a", "2.2.2.2", make_datetime(2), make_datetime(4), 2, False),
        ("a", "3.3.3.3", make_datetime(8), make_datetime(8), 1, True),
        ("b", "1.1.1.1", make_datetime(3), make_datetime(3), 1, True),
        ("b", "3.3.3.3", make_datetime(3), make_datetime(3), 1, False),
    ]
    assert_same_rows(feeds.merge_address_history(spark, feed_dir).collect(), expected)


def test_screen_flows_by_blocklists(spark, feed_dir):
    expected = [
        (0, [], [], make_datetime(2)),
        (1, ["a", "b"], ["a"], None),
        (2, ["b"], ["a"], None),
    ]
    expected += [
        (3, [], [], make_datetime(8)),
        (4, [], [], None),
        (5, None, None, None),
    ]
    assert_same_rows(
        feeds.screen_flows_by_blocklists(spark, feed_dir).collect(), expected
    )


def test_compare_edition_labels(spark, edition_dir):
    expected = [("benign", 2, 1, -1, 0.5, 0.25), ("bot", 1, 2, 1, 0.25, 0.5)]
    expected += [("0", 1, 0, -1, 0.25, 0.0), ("scan", 0, 1, 1, 0.0, 0.25)]
    rows = (
        profiles.compare_edition_labels(spark, edition_dir).drop("source_day").collect()
    )
    assert_same_rows(rows, expected)


def test_match_edition_flows(spark, edition_dir):
    expected = [("same_label", 1, 1), ("relabelled", 1, 1), ("only_original", 1, 0)]
    expected += [("only_lab", 0, 2), ("unmatchable", 1, 0)]
    rows = profiles.match_edition_flows(spark, edition_dir).drop("source_day").collect()
    assert_same_rows(rows, expected)


def test_address_label_leakage(spark, edition_dir):
    entropy = -sum(p * math.log2(p) for p in (0.25, 0.5, 0.25))
    expected = [("lab", "dst_port", 3, 0.75, entropy, 0.5)]
    constant_columns = ("src_ip", "dst_ip", "src_port", "protocol")
    expected += [("lab", name, 1, 0.5, entropy, entropy) for name in constant_columns]
    assert_same_rows(
        addresses.address_label_leakage(spark, edition_dir).collect(), expected
    )
