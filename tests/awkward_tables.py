"""A small test dataset in which nearly every value is an edge case.

All data is synthetic, including the deliberately corrupted lines and bytes.
"""

import random
from datetime import datetime

from flowloom.schema import MEASURES, RECORD_CLASSES
from tests.support import INF, NAN

DAYS = [
    "Monday",
    "monday",
    "Monday ",
    "../up",
    "007",
    "a=b/c%41+",
    "Märchen {1} [*]",
    "",
    "it's",
]

LABELS = [
    *[
        "Benign",
        "BENIGN",
        "benign",
        " Benign",
        "Benign ",
        "",
        None,
        "0",
        "10",
        "2",
        "NA",
        "Écho",
    ],
    *[
        'say "hi", twice',
        "two\nlines",
        "cr\rlf\r\n",
        "back\\slash\\",
        "#hash",
        "\U0001f600",
        "～",
    ],
]

TIMES = [
    *[
        "30/03/2025 02:30:15",
        "30/03/2025 02:30:59",
        "26/10/2025 02:15:00",
        "01/01/1970 00:00:00",
    ],
    *[
        "31/12/1969 23:59:59",
        "10/10/1582 10:10:10",
        "29/02/2024 23:59:59",
        "29/02/2025 10:00:00",
    ],
    *[
        "01/01/2025 24:00:00",
        "01/01/2025 10:00:60",
        "1/1/2025 10:00:00",
        "01/01/2025 10:00:00\n",
    ],
    *[" 01/01/2025 10:00:00", "01/01/0000 10:00:00", "", None],
]

ADDRESSES = [
    *[
        "10.0.0.1",
        "10.0.0.2",
        "172.16.0.1",
        "172.31.9.9",
        "172.32.0.1",
        "192.168.1.1",
        "10.x",
    ],
    *[
        "192.0.2.1",
        "192.0.2.9",
        "198.51.100.7",
        "010.0.0.1",
        "256.0.0.1",
        "1.2.3.4\n",
        "",
        None,
    ],
]

DAY_FILES = {
    "plain.csv": [
        "Dst Port,Protocol,Flow Byts/s,Label,Note",
        "80,6,1.5,Benign,",
        '+80,-0,1.e3," Benign","a ""b"", c"',
        '"443","NA",-INF,"NA",","',
        "9223372036854775807,9223372036854775808,.5e-3,,True",
        "1d,0x1F,2f,Bot,x",
        " 80,6 ,+Infinity,BENIGN\r",
        "80.0,６,NaN",
        '53,17,1,Bot,"100% + a\r\nline end"',
        "Dst Port,Protocol,Flow Byts/s,Label,Note",
        "",
        " ",
        ",,,,",
        ",,,,,",
        '80,6,1,"open',
        '80,6,1,in"side',
        '80,6,1,"closed"early',
        '80,6,1,"""",""',
        '80,6,1,Bot,"' + 'long "" note, ' * 5000 + '"',
    ],
    "twins (1).csv": [
        'Label,"Dst Port",Label,Dst Port,label,,Src IP,source_day,a.b`c,Is Retry',
        "Bot,22,Benign,x,Benign,nameless,10.0.0.1,elsewhere,1,TRUE",
        "Benign,z,Bot,23,,,,,2.5,false",
    ],
    "no label.csv": ["Protocol,Note,Is Retry", "6,1,1", "17,2", "1e2,3,"],
    "only-header.csv": ["Dst Port,Label,Rare"],
    "empty-header.csv": ["", "80,Benign"],
    "bad-header.csv": ['Dst Port,"Label', "80,Benign"],
}

FEED_TEXTS = [
    *[
        "# 192.0.2.100",
        "  \t# 192.0.2.101",
        "",
        "\u3000",
        "192.0.2.1",
        "192.0.2.1 192.0.2.1\r",
    ],
    *[
        "192.0.2.9 # 198.51.100.7",
        "999.1.1.1",
        "192.0.2.3.4",
        "host192.0.2.5",
        "é192.0.2.6",
    ],
    *[
        "\U0001d400192.0.2.7",
        "\U0001f600192.0.2.8",
        "192.0.2.10²",
        "1.2.3.4_",
        "1234.1.1.1.1",
    ],
    *["::ffff:192.0.2.11", "2001:db8::1", "10.1.2.3,127.0.0.1;172.31.0.1", "01.2.3.4"],
    *[
        "192.0.2.77/24",
        "192.0.2.0/24",
        "192.0.2.8/029",
        "0.0.0.0/0",
        "192.0.2.1/33",
        "10.1.2.3/",
    ],
    "198.51.100.7/99999999999999999999",
]


def _random_flow(rng, flow_id):
    row = {name: rng.choice([0, 1, -5, 80, None]) for name in MEASURES}
    return row | {
        "flow_id": flow_id,
        "source_day": rng.choice(DAYS),
        "flow_time": rng.choice(TIMES),
        "dst_port": rng.choice([80, 80, 80, 0, None]),
        "protocol": rng.choice([6, 6, 6, 6, None]),
        "fwd_byts": rng.choice([2**62, -(2**62), 2**53 + 1]),
        "flow_byts_s": rng.choice(
            [0.0, -0.0, 0.1, 1e-300, 1e100, NAN, INF, -INF, None]
        ),
        "flow_pkts_s": rng.choice([INF, -INF]),
        "flow_iat_mean": 0.1,
        "bwd_psh_flags": 7,
        "fwd_urg_flags": rng.choice([0, None]),
        "blk_rate_avg": rng.choice([NAN, None]),
        "label": rng.choice(LABELS),
    }


def _random_endpoints(rng):
    return {"src_ip": rng.choice(ADDRESSES), "dst_ip": rng.choice(ADDRESSES)}


def _build_feed_tables(rng):
    registry = [
        *[(f"block{i}", "malicious", "-", True) for i in range(4)],
        *[(f"allow{i}", "benign", "-", True) for i in range(3)],
        *[("off", "malicious", "-", False), ("unset", "benign", "-", None)],
        *[("grey", "other", "-", True), ("unfetched", "benign", "-", True)],
    ]
    feed_names = [name for name, *_ in registry[:-1]] + ["unregistered"]
    fetches, lines = [], []
    for fetch_id in rng.sample(range(-20, 100), 55):
        fetched_at = datetime(2025, 3, 30, rng.randrange(6), 30)
        status = rng.choice([200] * 8 + [404, None])
        fetches.append(
            (fetch_id, feed_names[len(fetches) % len(feed_names)], fetched_at, status)
        )
        texts = rng.choices(FEED_TEXTS, k=rng.choice([0, 9, 30]))
        raw_lines = [text.encode() for text in texts]
        if rng.random() < 0.15:
            raw_lines.append(
                rng.choice([b"# \xff", b"\xed\xa0\x80 192.0.2.1", b"\xc0\xaf"])
            )
        lines += [(fetch_id, 3 * index, raw) for index, raw in enumerate(raw_lines)]
    static_addresses = [("benign", "192.0.2.1")] * 2
    static_addresses += [("malicious", "not an address"), ("other", "1.1.1.1")]
    return {
        "feed_registry": registry,
        "feed_fetches": fetches,
        "feed_lines": lines,
        "static_addresses": static_addresses,
    }


def build_tables(seed=7):
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    start_times = [
        datetime(2025, 3, 30, 2, 30, 15, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        datetime(2025, 10, 26, 2, 15),
        None,
    ]
    lab_flows = [
        _random_flow(rng, 0)
        | _random_endpoints(rng)
        | {"started_at": rng.choice(start_times), "src_port": port}
        for port in [None, *range(150)]
    ]
    lab_flows = [row for row in lab_flows if row["source_day"] != DAYS[1]]
    stored_flows = [
        _random_flow(rng, flow_id)
        | _random_endpoints(rng)
        | {"record_class": rng.choice(RECORD_CLASSES)}
        for flow_id in range(60)
    ]
    lines = [
        (name, 7 * index - 10, text)
        for name, texts in DAY_FILES.items()
        for index, text in enumerate(texts)
    ]
    rng.shuffle(lines)
    completed_files = [(day, "benign") for day in DAYS[2:]] + [
        (day, "attack") for day in DAYS[5:]
    ]
    completed_files += [("no rows", "benign"), ("no rows", "attack")]
    tables = _build_feed_tables(rng) | {
        "flows": [
            _random_flow(rng, flow_id)
            for flow_id in [-(2**63), 2**63 - 1, *range(-9, 400)]
        ],
        "lab_flows": lab_flows + lab_flows[:3] * 20,
        "stored_flows": stored_flows,
        "store_files": [
            (day, name, datetime(2025, 4, 1)) for day, name in completed_files
        ],
        "flow_csv_lines": lines,
        "day_catalog": list(zip(DAYS, [*DAY_FILES, "plain.csv", "twins (1).csv"]))
        + [("no flows", "absent.csv")],
        "day_requests": list(
            enumerate([*DAYS[1:], DAYS[1], "no flows", "no rows", "unknown"])
        ),
    }
    start_times += [
        datetime(2025, 3, 30, hour, minute) for hour in range(6) for minute in (0, 30)
    ]
    tables["campus_flows"] = [
        _random_flow(rng, flow_id)
        | _random_endpoints(rng)
        | {"started_at": rng.choice(start_times)}
        for flow_id in range(400)
    ]
    return tables
