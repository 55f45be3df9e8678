"""Column names, types and defaults shared by all jobs."""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple


class CsvColumn(NamedTuple):
    """A column in the daily CSV files: its table column name, CSV header name and SQL type."""

    name: str
    header: str
    type: str


FLOW_COLUMNS = (
    CsvColumn("dst_port", "Dst Port", "bigint"),
    CsvColumn("protocol", "Protocol", "bigint"),
    CsvColumn("flow_time", "Timestamp", "string"),
    CsvColumn("flow_duration", "Flow Duration", "bigint"),
    CsvColumn("fwd_pkts", "Fwd Pkts", "bigint"),
    CsvColumn("bwd_pkts", "Bwd Pkts", "bigint"),
    CsvColumn("fwd_byts", "Fwd Byts", "bigint"),
    CsvColumn("bwd_byts", "Bwd Byts", "bigint"),
    CsvColumn("flow_byts_s", "Flow Byts/s", "double"),
    CsvColumn("flow_pkts_s", "Flow Pkts/s", "double"),
    CsvColumn("flow_iat_mean", "Flow IAT Mean", "double"),
    CsvColumn("syn_flag_cnt", "SYN Flag Cnt", "bigint"),
    CsvColumn("ack_flag_cnt", "ACK Flag Cnt", "bigint"),
    CsvColumn("init_win_byts", "Init Win Byts", "bigint"),
    CsvColumn("bwd_psh_flags", "Bwd PSH Flags", "bigint"),
    CsvColumn("fwd_urg_flags", "Fwd URG Flags", "bigint"),
    CsvColumn("blk_rate_avg", "Blk Rate Avg", "double"),
    CsvColumn("label", "Label", "string"),
)
FLOW_TYPES = {column.name: column.type for column in FLOW_COLUMNS}
FLOW_NAMES = tuple(FLOW_TYPES)
MEASURES = tuple(column.name for column in FLOW_COLUMNS if column.type != "string")

# Measures that are also present in the lab flow dataset.
LAB_MEASURES = (
    "dst_port",
    "protocol",
    "flow_duration",
    "fwd_pkts",
    "bwd_pkts",
    "flow_byts_s",
)

ADDRESS_NAMES = ("src_ip", "dst_ip")
ADDRESS_TYPES = dict.fromkeys(ADDRESS_NAMES, "string")
ADDRESS_HEADERS = ("Src IP", "Dst IP")
LABEL_HEADER = "Label"


class FlowNames(NamedTuple):
    """Names of the label, source IP and destination IP columns in a table or file."""

    label: str
    source: str
    destination: str


TABLE_NAMES = FlowNames("label", *ADDRESS_NAMES)
CAPTURE_NAMES = FlowNames(LABEL_HEADER, *ADDRESS_HEADERS)


def detect_flow_names(columns: Collection[str]) -> FlowNames:
    """Return the capture-tool names if the columns use them, otherwise this library's names."""
    for table_column, capture_column in zip(TABLE_NAMES, CAPTURE_NAMES):
        if table_column in columns or capture_column in columns:
            return TABLE_NAMES if table_column in columns else CAPTURE_NAMES
    return TABLE_NAMES


# A flow is benign or an attack; a feed or an address pool is benign or malicious.
BENIGN = "benign"
ATTACK = "attack"
MALICIOUS = "malicious"
RECORD_CLASSES = (BENIGN, ATTACK)
POOL_KINDS = (MALICIOUS, BENIGN)

DEFAULT_SEED = 42
DEFAULT_SAMPLE_SIZE = 500_000
