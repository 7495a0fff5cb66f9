"""Client addresses by value: their bits, however they are written, and a form that names no single client."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
IPV4 = rf"{OCTET}(?:\.{OCTET}){{3}}"
GROUP = "[0-9A-Fa-f]{1,4}"
SOME_GROUPS = f"(?:{GROUP}(?::{GROUP})*)?"
IPV6 = rf"\A(?:(?:{GROUP}:){{7}}{GROUP}|{SOME_GROUPS}::{SOME_GROUPS})\z"


def _joined_bits(parts: Column, base: int, width: int) -> Column:
    return F.array_join(F.transform(parts, lambda part: F.lpad(F.conv(part, base, 2), width, "0")), "")


def is_ipv4(address: Column) -> Column:
    return address.rlike(rf"\A{IPV4}\z")


def address_bits(address: Column) -> Column:
    """``4`` and 32 binary digits for an IPv4 address, ``6`` and 128 for an IPv6 address, null for any other text.

    Equal addresses have equal bits in every spelling (letter case, zeros left out, an IPv4 tail), and a network holds an address
    whose bits start with the network's.
    """
    ipv4 = lambda text: _joined_bits(F.split(text, r"\."), 10, 8)
    tail = F.regexp_extract(address, rf":({IPV4})\z", 1)
    tail_bits = ipv4(tail)
    tail_groups = F.concat(F.conv(F.substring(tail_bits, 1, 16), 2, 16), F.lit(":"), F.conv(F.substring(tail_bits, 17, 16), 2, 16))
    plain = F.when(tail == "", address).otherwise(F.concat(F.left(address, F.length(address) - F.length(tail)), tail_groups))
    groups = lambda text: F.regexp_extract_all(text, F.lit(GROUP), F.lit(0))
    written = F.size(groups(plain))
    full = F.replace(plain, F.lit("::"), F.concat(F.lit(":"), F.repeat(F.lit("0:"), F.lit(8) - written)))
    valid = plain.rlike(IPV6) & ((written < 8) | ~plain.contains("::"))
    return F.when(is_ipv4(address), F.concat(F.lit("4"), ipv4(address))).when(valid, F.concat(F.lit("6"), _joined_bits(groups(full), 16, 16)))


def shortened_address(address: Column) -> Column:
    """The address of the client's network: the last number of an IPv4 address becomes 0, an IPv6 address keeps 48 bits.

    IPv6 is written in its canonical form.  Text that is no address becomes null.
    """
    bits = address_bits(address)
    kept = F.concat_ws(":", *[F.lower(F.conv(F.substring(bits, 2 + 16 * i, 16), 2, 16)) for i in range(3)])
    ipv6 = F.concat(F.regexp_replace(kept, r"(?:\A0|:0)(?::0)*\z", ""), F.lit("::"))
    return F.when(is_ipv4(address), F.regexp_replace(address, r"\d+\z", "0")).when(bits.isNotNull(), ipv6)
