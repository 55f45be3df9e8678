"""Column expressions to extract, validate and generate IPv4 addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
    shiftright,
    shiftrightunsigned,
    split_part,
    when,
)

# Match four groups of one to three digits not adjacent to a Unicode letter, digit or underscore.
# The preceding character is consumed because a lookbehind would see only half a surrogate pair.
_LEFT_BOUNDARY = r"(?:^|[^\p{L}\p{N}_])"
_DOTTED_QUAD = r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![\p{L}\p{N}_])"
_ADDRESS_PATTERN = rf"{_LEFT_BOUNDARY}({_DOTTED_QUAD})"
_CIDR_PATTERN = rf"{_LEFT_BOUNDARY}(?=({_DOTTED_QUAD}(?:/[0-9]+)?)){_DOTTED_QUAD}"
_BLANK_OR_COMMENT = r"^\p{IsWhite_Space}*+(?:#|\z)"

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_VALID_ADDRESS = rf"^(?:{_OCTET}\.){{3}}{_OCTET}\z"

# RFC 1918 private ranges, mapped to their prefix patterns.
PRIVATE_RANGES = {
    "10/8": r"^10\.",
    "172.16/12": r"^172\.(?:1[6-9]|2[0-9]|3[01])\.",
    "192.168/16": r"^192\.168\.",
}


def is_blank_or_comment(line: Column) -> Column:
    """Return true if a feed line is blank or its first non-whitespace character is '#'."""
    return line.rlike(_BLANK_OR_COMMENT)


def extract_addresses(line: Column) -> Column:
    """Extract all dotted quads from left to right, without normalising or validating them."""
    return regexp_extract_all(line, lit(_ADDRESS_PATTERN), 1)


def extract_cidr_blocks(line: Column) -> Column:
    """Like :func:`extract_addresses`, but include the CIDR '/length' suffix when present."""
    return regexp_extract_all(line, lit(_CIDR_PATTERN), 1)


def is_present(address: Column) -> Column:
    """Return true if the address is neither null nor empty."""
    return coalesce(address, lit("")) != ""


def is_valid(address: Column) -> Column:
    """Return true for exactly four decimal octets (0-255) without leading zeros."""
    return address.rlike(_VALID_ADDRESS)


def is_private(address: Column) -> Column:
    """Return true if the string has an RFC 1918 prefix. The remainder is not validated."""
    return address.rlike("|".join(PRIVATE_RANGES.values()))


def classify_address(address: Column) -> Column:
    """Classify an address as 'none', 'malformed', the name of its private range, or 'public'."""
    category = when(~is_present(address), "none").when(~is_valid(address), "malformed")
    for range_name, prefix_pattern in PRIVATE_RANGES.items():
        category = category.when(address.rlike(prefix_pattern), range_name)
    return category.otherwise("public")


def address_to_int(address: Column) -> Column:
    """Convert a valid address to its unsigned 32-bit value."""
    octets = (split_part(address, lit("."), lit(position)) for position in (1, 2, 3, 4))
    a, b, c, d = (octet.try_cast("bigint") for octet in octets)
    return ((a * 256 + b) * 256 + c) * 256 + d


def generate_private_address(random_bits: Column) -> Column:
    """Generate a private address from 64 uniformly random bits.

    The three ranges are equally likely regardless of size, and addresses are uniform within each.
    """
    b, c, d = (shiftright(random_bits, shift).bitwiseAND(255) for shift in (16, 8, 0))
    range_index = shiftrightunsigned(random_bits, 24) % 3
    network = (
        when(range_index == 0, concat(lit("10."), b))
        .when(range_index == 1, concat(lit("172."), b % 16 + 16))
        .otherwise("192.168")
    )
    return concat_ws(".", network, c, d)
