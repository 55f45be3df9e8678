"""Test column expressions against plain Python equivalents on randomly generated strings."""

import csv
import ipaddress
import random
import re
from datetime import datetime

from pyspark.sql.functions import col, expr

from flowloom.functions import addresses, csv_fields, times
from flowloom.operators.sizing import local_table
from tests.support import private_network

TEXT_COLUMN = "text"


def make_random_texts(tokens, longest, count=5000):
    rng = random.Random(11)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, longest))) for _ in range(count)
    ]


def evaluate(spark, texts, *expressions):
    return (
        local_table(spark, zip(texts), f"{TEXT_COLUMN} string")
        .select(TEXT_COLUMN, *expressions)
        .collect()
    )


def try_convert(convert, *args):
    try:
        return convert(*args)
    except ValueError:
        return None


def parse_fields_strictly(line):
    """Return the fields of a CSV line, or None if they do not round-trip with the original quoting."""
    fields = next(csv.reader([line])) or [""]
    remaining = line + ","
    for field in fields:
        needs_quotes = remaining.startswith('"') or '"' in field
        serialized = (
            '"' + field.replace('"', '""') + '",' if needs_quotes else field + ","
        )
        if not remaining.startswith(serialized):
            return None
        remaining = remaining.removeprefix(serialized)
    return fields


def test_field_splitting_matches_strict_csv_parser(spark):
    lines = make_random_texts(
        [",", ",", '"', '""', '"a,b"', "x", " ", "é", "\\"], longest=7
    )
    funcs = [
        csv_fields.has_sound_quotes,
        csv_fields.split_fields,
        csv_fields.count_fields,
    ]
    for line, is_valid, fields, count in evaluate(
        spark, lines, *(func(TEXT_COLUMN) for func in funcs)
    ):
        assert (fields if is_valid else None) == parse_fields_strictly(line), line
        assert not is_valid or count == len(fields)


def test_numeric_casts_are_strict(spark):
    tokens = [
        "1",
        "0",
        "9" * 18,
        "+",
        "-",
        ".",
        "e",
        "E",
        "d",
        "0x",
        "Inf",
        "inity",
        " ",
        "_",
        "٣",
    ]
    casts = [
        expr(csv_fields.cast_field(TEXT_COLUMN, sql_type))
        for sql_type in ("bigint", "double")
    ]
    for text, as_bigint, as_double in evaluate(
        spark, make_random_texts(tokens, longest=4), *casts
    ):
        has_valid_chars = text.isascii() and not {" ", "_"} & set(text)
        number = try_convert(int, text) if has_valid_chars else None
        assert as_bigint == (
            number if number is not None and -(2**63) <= number < 2**63 else None
        )
        assert as_double == (
            try_convert(float, text) if has_valid_chars else None
        ), text


def test_address_extraction_respects_word_boundaries(spark):
    tokens = [
        "1.2.3.4",
        "10.0",
        "255",
        "7",
        ".",
        ".",
        " ",
        "/",
        "a",
        "é",
        "_",
        "٣",
        "²",
        "𝐀",
        "😀",
    ]
    ipv4_pattern = r"\.".join(["[0-9]{1,3}"] * 4)
    text_col = col(TEXT_COLUMN)
    expressions = addresses.extract_addresses(text_col), addresses.extract_cidr_blocks(
        text_col
    )
    for line, ips, cidr_blocks in evaluate(
        spark, make_random_texts(tokens, longest=7), *expressions
    ):
        expected = re.findall(rf"\b({ipv4_pattern})\b(?=(/[0-9]+)?)", line)
        assert ips == [address for address, _ in expected], line
        assert cidr_blocks == [
            address + cidr_suffix for address, cidr_suffix in expected
        ], line


def test_address_classification_and_integer_conversion(spark):
    rng = random.Random(11)
    octets = [
        "0",
        "00",
        "010",
        "10",
        "15",
        "16",
        "31",
        "32",
        "168",
        "172",
        "192",
        "255",
        "256",
        "",
    ]
    texts = [
        ".".join(rng.choices(octets, k=rng.choice([3, 4, 4, 5]))) for _ in range(9000)
    ]
    text_col = col(TEXT_COLUMN)
    rows = evaluate(
        spark,
        texts,
        addresses.classify_address(text_col),
        addresses.address_to_int(text_col),
    )
    assert len({category for _, category, _ in rows}) == 5
    for ip, category, ip_int in rows:
        address = try_convert(ipaddress.IPv4Address, ip)
        if address is None:
            assert category == "malformed", ip
        else:
            assert category == str(private_network(ip) or "public").replace(".0", "")
            assert ip_int == int(address)


def test_parses_only_valid_timestamps_in_exact_format(spark):
    rng = random.Random(11)
    parts = [
        "00",
        "01",
        "02",
        "03",
        "12",
        "13",
        "24",
        "29",
        "30",
        "31",
        "59",
        "60",
        "1",
    ]
    years = ["1582", "1900", "1969", "2024", "2025", "25"]
    texts = [
        "{}/{}/{year} {}:{}:{}".format(*rng.choices(parts, k=5), year=rng.choice(years))
        for _ in range(9000)
    ]
    time_format = "%d/%m/%Y %H:%M:%S"
    truncated_cols = [
        times.truncate_timestamp(unit, "time") for unit in ("minute", "hour")
    ]
    for text, *timestamps in evaluate(
        spark, texts, times.parse_flow_time(TEXT_COLUMN).alias("time"), *truncated_cols
    ):
        expected = try_convert(datetime.strptime, text, time_format)
        if expected is not None and expected.strftime(time_format) == text:
            assert timestamps == [
                expected,
                expected.replace(second=0),
                expected.replace(minute=0, second=0),
            ]
        else:
            assert timestamps == [None] * 3, text
