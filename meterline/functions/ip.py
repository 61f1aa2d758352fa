"""IP address text to comparable numbers, and back to canonical text.

An address becomes three columns: ``family`` and two ``decimal(20,0)`` values
``hi`` and ``lo``, the high and low 64 bits of a 128-bit position, so
positions order correctly as ``(hi, lo)``.  IPv4 lives in the low 32 bits
(``hi = 0``), which lets both families share one set of prefix formulas.

The helpers are DataFrame transforms that add columns one step at a time, so
each intermediate value is computed once per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.columns import pinned

IPV4 = "ipv4"
IPV6 = "ipv6"

POSITION_TYPE = "decimal(20,0)"

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"


def dec(value: int) -> Column:
    return F.lit(Decimal(value)).cast(POSITION_TYPE)


def pow2(exponent: Column) -> Column:
    """2**exponent as ``decimal(20,0)`` for exponents 0 to 64."""
    table = F.array(*[F.lit(Decimal(2**k)).cast(POSITION_TYPE) for k in range(65)])
    return F.element_at(table, exponent + 1)


def ipv4_value(text: Column) -> Column:
    """The 32-bit value of dotted-quad text (no leading zeros), as a long; else null."""
    octets = [F.regexp_extract(text, IPV4_PATTERN, i).cast("long") for i in range(1, 5)]
    value = (octets[0] * 16777216) + (octets[1] * 65536) + (octets[2] * 256) + octets[3]
    return F.when(text.rlike(IPV4_PATTERN), value)


def with_address(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``{out}_family``, ``{out}_hi`` and ``{out}_lo`` for the address text in ``text``.

    IPv6 may use any hex case, ``::`` zero compression and a dotted-quad tail.
    Text that is neither an IPv4 dotted quad nor IPv6 gets nulls.
    """
    t = f"__{out}"
    df = (
        df.withColumn(f"{t}_s", F.lower(F.col(text)))
        .withColumn(f"{t}_v4", ipv4_value(F.col(text)))
        .withColumn(f"{t}_tail", F.substring_index(F.col(f"{t}_s"), ":", -1))
    )
    s, tail = F.col(f"{t}_s"), F.col(f"{t}_tail")
    df = df.withColumn(f"{t}_tv4", F.when(F.instr(s, ".") > 0, ipv4_value(tail)))
    tv4 = F.col(f"{t}_tv4")
    tail_hex = F.concat(
        F.conv(F.floor(tv4 / 65536).cast("string"), 10, 16), F.lit(":"),
        F.conv((tv4 % 65536).cast("string"), 10, 16),
    )
    df = df.withColumn(
        f"{t}_s6",
        F.when(F.instr(s, ":") == 0, F.lit(None).cast("string"))
        .when(F.instr(s, ".") > 0,
              F.when(tv4.isNotNull(),
                     F.concat(F.expr(f"substring(`{t}_s`, 1, length(`{t}_s`) - length(`{t}_tail`))"),
                              F.lower(tail_hex))))
        .otherwise(s),
    )
    s6 = F.col(f"{t}_s6")
    empty = F.array().cast("array<string>")
    left = F.substring_index(s6, "::", 1)
    right = F.substring_index(s6, "::", -1)
    df = df.withColumn(
        f"{t}_parts",
        F.struct(
            ((F.length(s6) - F.length(F.regexp_replace(s6, "::", ""))) / 2).cast("int").alias("n_double"),
            F.when(left == "", empty).otherwise(F.split(left, ":")).alias("left"),
            F.when(right == "", empty).otherwise(F.split(right, ":")).alias("right"),
        ),
    )
    p = F.col(f"{t}_parts")
    n_given = F.size(p.left) + F.size(p.right)
    df = df.withColumn(
        f"{t}_groups",
        F.when(p.n_double == 1,
               F.when(n_given <= 7, F.concat(p.left, F.array_repeat(F.lit("0"), 8 - n_given), p.right)))
        .when(p.n_double == 0, F.split(s6, ":")),
    )
    g = F.col(f"{t}_groups")
    valid6 = (
        s6.rlike(r"^[0-9a-f:]+$") & ~s6.contains(":::") & (F.size(g) == 8)
        & F.forall(g, lambda x: x.rlike(r"^[0-9a-f]{1,4}$"))
    )

    def half(first: int) -> Column:
        padded = F.concat(*[F.lpad(F.element_at(g, first + i), 4, "0") for i in range(4)])
        return F.conv(padded, 16, 10).cast(POSITION_TYPE)

    v4 = F.col(f"{t}_v4")
    is6 = v4.isNull() & s6.isNotNull() & valid6
    return pinned(df, [c for c in df.columns if not c.startswith(t)], {
        f"{out}_family": F.when(v4.isNotNull(), F.lit(IPV4)).when(is6, F.lit(IPV6)),
        f"{out}_hi": F.when(v4.isNotNull(), dec(0)).when(is6, half(1)),
        f"{out}_lo": F.when(v4.isNotNull(), v4.cast(POSITION_TYPE)).when(is6, half(5)),
    })


def with_prefix_block(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add the address block of CIDR text ``a/n``.

    Adds ``{out}_family``, ``{out}_bits``, the first covered position
    ``{out}_start_hi/lo`` (host bits cleared) and ``{out}_end_hi/lo``, the
    first position after the block.  Malformed prefixes get a null family.
    """
    t = f"__{out}"
    df = (
        df.withColumn(f"{t}_addr", F.substring_index(F.col(text), "/", 1))
        .withColumn(f"{t}_len", F.when(F.instr(F.col(text), "/") > 0, F.substring_index(F.col(text), "/", -1)))
    )
    df = with_address(df, f"{t}_addr", f"{t}_a")
    fam, hi, lo = F.col(f"{t}_a_family"), F.col(f"{t}_a_hi"), F.col(f"{t}_a_lo")
    length_text = F.col(f"{t}_len")
    width = F.when(fam == IPV4, F.lit(32)).otherwise(F.lit(128))
    bits = F.when(length_text.rlike("^[0-9]{1,3}$"), length_text.cast("int"))
    df = df.withColumn(f"{t}_bits", F.when(fam.isNotNull() & bits.between(0, width), bits))
    b = F.col(f"{t}_bits")
    # The block in the 128-bit space: IPv4 sits 96 bits down.
    df = df.withColumn(f"{t}_b128", F.when(fam == IPV4, b + 96).otherwise(b))
    b128 = F.col(f"{t}_b128")
    df = df.withColumn(f"{t}_hblk", pow2(F.greatest(64 - b128, F.lit(0)))).withColumn(
        f"{t}_lblk", pow2(F.least(128 - b128, F.lit(64))))
    hblk, lblk = F.col(f"{t}_hblk"), F.col(f"{t}_lblk")
    df = df.withColumn(
        f"{t}_start_hi", F.when(b128 <= 64, hi - (hi % hblk)).otherwise(hi).cast(POSITION_TYPE)
    ).withColumn(
        f"{t}_start_lo", F.when(b128 <= 64, dec(0)).otherwise(lo - (lo % lblk)).cast(POSITION_TYPE)
    )
    start_hi, start_lo = F.col(f"{t}_start_hi"), F.col(f"{t}_start_lo")
    low_end = start_lo + lblk
    carry = low_end >= dec(2**64)
    ok = b.isNotNull()
    return pinned(df, [c for c in df.columns if not c.startswith(t)], {
        f"{out}_family": F.when(ok, fam),
        f"{out}_bits": b,
        f"{out}_start_hi": F.when(ok, start_hi),
        f"{out}_start_lo": F.when(ok, start_lo),
        f"{out}_end_hi": F.when(ok, F.when(b128 <= 64, start_hi + hblk).when(carry, start_hi + 1)
                                .otherwise(start_hi)).cast(POSITION_TYPE),
        f"{out}_end_lo": F.when(ok, F.when(b128 <= 64, dec(0)).when(carry, dec(0)).otherwise(low_end))
        .cast(POSITION_TYPE),
    })


def previous_position(hi: Column, lo: Column) -> tuple[Column, Column]:
    """The position one before ``(hi, lo)`` (which must be above zero)."""
    prev_hi = F.when(lo == 0, hi - 1).otherwise(hi).cast(POSITION_TYPE)
    prev_lo = F.when(lo == 0, dec(2**64 - 1)).otherwise(lo - 1).cast(POSITION_TYPE)
    return prev_hi, prev_lo


def with_address_text(df: DataFrame, family: str, hi: str, lo: str, out: str) -> DataFrame:
    """Add ``out``: dotted-quad IPv4 or RFC 5952 IPv6 text of a position.

    IPv6 text is lower case without leading zeros, with the first longest run
    of two or more zero groups written as ``::``.
    """
    t = f"__{out}"
    hex32 = F.concat(F.lpad(F.conv(F.col(hi).cast("string"), 10, 16), 16, "0"),
                     F.lpad(F.conv(F.col(lo).cast("string"), 10, 16), 16, "0"))
    df = df.withColumn(f"{t}_hex", F.when(F.col(family) == IPV6, hex32))
    h = F.col(f"{t}_hex")
    df = df.withColumn(f"{t}_g", F.array(*[F.lower(F.conv(F.substring(h, 1 + 4 * i, 4), 16, 16)) for i in range(8)]))
    g = F.col(f"{t}_g")
    df = df.withColumn(f"{t}_flags", F.concat(*[F.when(F.element_at(g, i + 1) == "0", "1").otherwise("0") for i in range(8)]))
    flags = F.col(f"{t}_flags")
    df = df.withColumn(f"{t}_run", F.coalesce(*[F.when(F.instr(flags, "1" * k) > 0, F.lit(k)) for k in range(8, 1, -1)]))
    run = F.col(f"{t}_run")
    df = df.withColumn(f"{t}_at", F.coalesce(*[F.when(run == k, F.instr(flags, "1" * k)) for k in range(8, 1, -1)]))
    at = F.col(f"{t}_at")
    v6 = F.when(run.isNull(), F.concat_ws(":", g)).otherwise(
        F.concat(F.concat_ws(":", F.slice(g, F.lit(1), at - 1)), F.lit("::"),
                 F.concat_ws(":", F.slice(g, at + run, 9 - (at + run)))))
    low32 = (F.col(lo) % dec(2**32)).cast("long")
    quad = F.concat_ws(".", *[(F.shiftright(low32, s) % 256).cast("string") for s in (24, 16, 8, 0)])
    # IPv4-mapped IPv6 keeps the dotted-quad tail (RFC 5952 section 5).
    mapped = (F.col(hi) == 0) & (F.floor(F.col(lo) / dec(2**32)) == 65535)
    return df.select(
        *[c for c in df.columns if not c.startswith(t)],
        F.when(F.col(family) == IPV4, quad)
        .when((F.col(family) == IPV6) & mapped, F.concat(F.lit("::ffff:"), quad))
        .when(F.col(family) == IPV6, v6).alias(out),
    )
