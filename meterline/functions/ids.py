"""Name-based (version 5) UUIDs as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterline.settings import UUID_NAMESPACE_DNS_HEX


def uuid5_dns(name: Column) -> Column:
    """RFC 4122 version-5 UUID of ``name`` (UTF-8) in the DNS namespace.

    SHA-1 over the namespace bytes and the name, first 16 bytes kept, the
    version nibble set to 5 and the variant bits to ``10``; lower-case
    8-4-4-4-12 text.  Equal to Python's ``uuid.uuid5(uuid.NAMESPACE_DNS, name)``.
    """
    digest = F.sha1(F.concat(F.unhex(F.lit(UUID_NAMESPACE_DNS_HEX)), F.encode(name, "UTF-8")))
    # Variant: the top two bits of byte 8 become 10, mapping hex digit d to 8 + d % 4.
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.concat(F.lit("5"), F.substring(digest, 14, 3)),
        F.concat(variant, F.substring(digest, 18, 3)),
        F.substring(digest, 21, 12),
    )


def event_id(workspace: Column, sku: Column, start_iso: Column) -> Column:
    """Id of a billing event or storage sample: workspace, SKU and start time."""
    return uuid5_dns(F.concat_ws("-", workspace, sku, start_iso))
