"""Egress classes of remote addresses from published address ranges.

Prefixes overlap and nest, so they are first flattened into disjoint runs of
one class: REGION where any home-region prefix covers an address, else
INTERREGION where any prefix does.  An address then matches at most one run,
found by an equi-join on a coarse bucket of its leading bits plus a range
check, never a nested loop over all ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.ip import IPV4, IPV6, dec, previous_position, with_address, with_address_text, with_prefix_block
from meterline.operators import checks_sql as _sql
from meterline.session import broadcast_if_small
from meterline.settings import EGRESS_INTERNET, EGRESS_INTERREGION, EGRESS_REGION

# Longest run of buckets one range may be copied to; bucket width adapts to it.
MAX_BUCKET_BITS_SPAN = 16
# Leading bits that name a bucket, at most: /16 for IPv4 and /32 for IPv6.
MAX_BUCKET_BITS = {IPV4: 16, IPV6: 32}


def prefix_blocks(ip_ranges: DataFrame, home_region: str) -> DataFrame:
    """Each parseable prefix as a block ``[start, end)`` with an ``is_home`` flag."""
    blocks = with_prefix_block(ip_ranges.select("ip_prefix", "region"), "ip_prefix", "b")
    return blocks.where(F.col("b_family").isNotNull()).select(
        F.col("b_family").alias("family"), F.col("b_bits").alias("bits"),
        F.col("b_start_hi").alias("start_hi"), F.col("b_start_lo").alias("start_lo"),
        F.col("b_end_hi").alias("end_hi"), F.col("b_end_lo").alias("end_lo"),
        (F.col("region") == home_region).alias("is_home"),
    )


def flatten_ranges(ip_ranges: DataFrame, home_region: str) -> DataFrame:
    """Disjoint maximal runs ``[start, end)`` per family, each with one egress class.

    A sweep over block edges: running counts of open home and any blocks give
    the class of each stretch between edges; equal neighbouring stretches
    merge.  The published range list is a fixed-size dimension, so each
    family's sweep runs as one window partition.
    """
    return _flatten(prefix_blocks(ip_ranges, home_region))


def _flatten(blocks: DataFrame) -> DataFrame:
    home = F.when(F.col("is_home"), 1).otherwise(0)
    edges = blocks.select("family", F.col("start_hi").alias("hi"), F.col("start_lo").alias("lo"),
                          home.alias("d_home"), F.lit(1).alias("d_any")).unionByName(
        blocks.select("family", F.col("end_hi").alias("hi"), F.col("end_lo").alias("lo"),
                      (-home).alias("d_home"), F.lit(-1).alias("d_any")))
    points = edges.groupBy("family", "hi", "lo").agg(F.sum("d_home").alias("d_home"), F.sum("d_any").alias("d_any"))
    order = Window.partitionBy("family").orderBy("hi", "lo")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = points.select(
        "family", "hi", "lo",
        F.lead("hi").over(order).alias("next_hi"), F.lead("lo").over(order).alias("next_lo"),
        F.sum("d_home").over(running).alias("n_home"), F.sum("d_any").over(running).alias("n_any"),
    ).withColumn(
        "egress_class",
        F.when(F.col("n_home") > 0, F.lit(EGRESS_REGION)).when(F.col("n_any") > 0, F.lit(EGRESS_INTERREGION)),
    )
    changed = F.coalesce(F.lag("egress_class").over(order) != F.col("egress_class"),
                         F.lag("egress_class").over(order).isNull() != F.col("egress_class").isNull(),
                         F.lit(True))
    islands = stretches.withColumn("__new", changed.cast("int")).withColumn(
        "__island", F.sum("__new").over(running))
    runs = islands.where(F.col("egress_class").isNotNull()).groupBy("family", "__island", "egress_class").agg(
        F.min(F.struct("hi", "lo")).alias("s"), F.max(F.struct("next_hi", "next_lo")).alias("e"))
    return runs.select(
        "family",
        F.col("s.hi").alias("start_hi"), F.col("s.lo").alias("start_lo"),
        F.col("e.next_hi").alias("end_hi"), F.col("e.next_lo").alias("end_lo"),
        "egress_class",
    )


def flatten_ip_ranges_text(ip_ranges: DataFrame, home_region: str) -> DataFrame:
    """The flattened runs as text: ``family, first_address, last_address, egress_class``."""
    runs = flatten_ranges(ip_ranges, home_region)
    last_hi, last_lo = previous_position(F.col("end_hi"), F.col("end_lo"))
    runs = runs.withColumn("last_hi", last_hi).withColumn("last_lo", last_lo)
    runs = with_address_text(runs, "family", "start_hi", "start_lo", "first_address")
    runs = with_address_text(runs, "family", "last_hi", "last_lo", "last_address")
    return runs.select("family", "first_address", "last_address", "egress_class")


def _bucket(family, hi, lo, bits4: int, bits6: int):
    return F.when(family == IPV4, F.floor(lo / dec(2 ** (32 - bits4)))).otherwise(
        F.floor(hi / dec(2 ** (64 - bits6)))).cast("long")


def _bucket_bits(blocks: DataFrame) -> tuple[int, int]:
    """Bucket widths such that no prefix spans more than 2**16 buckets (one small aggregate)."""
    shortest = {r["family"]: r["bits"] for r in blocks.groupBy("family").agg(F.min("bits").alias("bits")).collect()}
    bits4 = min(MAX_BUCKET_BITS[IPV4], shortest.get(IPV4, 32) + MAX_BUCKET_BITS_SPAN)
    bits6 = min(MAX_BUCKET_BITS[IPV6], shortest.get(IPV6, 128) + MAX_BUCKET_BITS_SPAN)
    return bits4, bits6


# What a broadcast run of addresses takes: eight fields and a short label.
RUN_BYTES = 96


class EgressClassifier:
    """Classifies address text against published ranges for one home region."""

    def __init__(self, ip_ranges: DataFrame, home_region: str):
        self.home_region = home_region
        # The published list is small; parse it once for both uses below.
        blocks = prefix_blocks(ip_ranges, home_region).cache()
        self.bits4, self.bits6 = _bucket_bits(blocks)
        runs = _flatten(blocks)
        last_hi, last_lo = previous_position(F.col("end_hi"), F.col("end_lo"))
        runs = runs.withColumn("last_hi", last_hi).withColumn("last_lo", last_lo)
        first_b = _bucket(F.col("family"), F.col("start_hi"), F.col("start_lo"), self.bits4, self.bits6)
        last_b = _bucket(F.col("family"), F.col("last_hi"), F.col("last_lo"), self.bits4, self.bits6)
        bucketed = runs.select(
            F.col("family").alias("r_family"),
            F.explode(F.sequence(first_b, last_b)).alias("r_bucket"),
            F.col("start_hi").alias("r_start_hi"), F.col("start_lo").alias("r_start_lo"),
            F.col("end_hi").alias("r_end_hi"), F.col("end_lo").alias("r_end_lo"),
            F.col("egress_class").alias("r_class"),
        )
        # A small dimension read by every classification; keep it once built.
        bucketed = bucketed.cache()
        self.runs = broadcast_if_small(bucketed, bucketed.count() * RUN_BYTES)

    def classify(self, df: DataFrame, address: str, out: str = "egress_class") -> DataFrame:
        """Add ``out``: REGION, INTERREGION or INTERNET, or null for text that is no address."""
        parsed = with_address(df, address, "__ip")
        fam, hi, lo = F.col("__ip_family"), F.col("__ip_hi"), F.col("__ip_lo")
        parsed = parsed.withColumn("__ip_bucket", _bucket(fam, hi, lo, self.bits4, self.bits6))
        r = self.runs
        after_start = (hi > r.r_start_hi) | ((hi == r.r_start_hi) & (lo >= r.r_start_lo))
        before_end = (hi < r.r_end_hi) | ((hi == r.r_end_hi) & (lo < r.r_end_lo))
        cond = (fam == r.r_family) & (F.col("__ip_bucket") == r.r_bucket) & after_start & before_end
        joined = parsed.join(r, cond, "left")
        label = F.when(fam.isNull(), F.lit(None).cast("string")).otherwise(F.coalesce(r.r_class, F.lit(EGRESS_INTERNET)))
        return joined.select(*df.columns, label.alias(out))


def unclassifiable_addresses(logs: DataFrame) -> DataFrame:
    """Remote address values that are not addresses (besides ``-`` and null), with row counts."""
    counts = logs.where(F.col("remoteip").isNotNull() & (F.col("remoteip") != "-")).groupBy("remoteip").agg(
        F.count("*").alias("n_rows"))
    parsed = with_address(counts, "remoteip", "__ip")
    return parsed.where(F.col("__ip_family").isNull()).select("remoteip", "n_rows")


# Classifiers built in this process, per session, published-list version and home region.
_CLASSIFIERS: dict[tuple, EgressClassifier] = {}


def _file_versions(spark: SparkSession, files: list[str]) -> tuple:
    """(path, modification time) of each file, so a replaced list is a new version."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    versions = []
    for f in sorted(files):
        path = jvm.org.apache.hadoop.fs.Path(f)
        versions.append((f, path.getFileSystem(conf).getFileStatus(path).getModificationTime()))
    return tuple(versions)


def classifier_for(ip_ranges: DataFrame, home_region: str) -> EgressClassifier:
    """The classifier of a published range list, built once per version of its files.

    The list is small and read by every billing job; its flattened runs stay
    cached in the session.  A list not read from files is classified afresh.
    """
    files = ip_ranges.inputFiles()
    if not files:
        return EgressClassifier(ip_ranges, home_region)
    spark = ip_ranges.sparkSession
    key = (id(spark), home_region, ip_ranges.semanticHash(), _file_versions(spark, files))
    if key not in _CLASSIFIERS:
        _CLASSIFIERS[key] = EgressClassifier(ip_ranges, home_region)
    return _CLASSIFIERS[key]


# What flatten_ip_ranges returns, in DuckDB SQL: elementary pieces between block
# edges, labelled by the blocks covering their first address, then merged.
_MAX_POSITION = ("(CASE WHEN family = 'ipv4' THEN CAST(4294967295 AS UHUGEINT) "
        "ELSE CAST(340282366920938463463374607431768211455 AS UHUGEINT) END)")
_WIDTH = "(CASE WHEN family = 'ipv4' THEN 32 ELSE 128 END)"


def _address_text_ctes(src: str, col: str, out: str, name: str) -> str:
    groups = ", ".join(f"printf('%x', CAST(({col} >> {112 - 16 * i}) & 65535 AS INTEGER))" for i in range(8))
    flags = " || ".join(f"CASE WHEN (({col} >> {112 - 16 * i}) & 65535) = 0 THEN '1' ELSE '0' END" for i in range(8))
    quad = " || '.' || ".join(f"CAST(CAST(({col} >> {24 - 8 * i}) & 255 AS INTEGER) AS VARCHAR)" for i in range(4))
    run = " ".join(f"WHEN contains({name}_flags, '{'1' * k}') THEN {k}" for k in range(8, 1, -1))
    return f"""{name}_a AS (SELECT *, [{groups}] AS {name}_g, {flags} AS {name}_flags, {quad} AS {name}_quad FROM {src}),
{name}_b AS (SELECT *, CASE {run} END AS {name}_run FROM {name}_a),
{name} AS (SELECT *, CASE WHEN family = 'ipv4' THEN {name}_quad
                           WHEN {name}_run IS NULL THEN array_to_string({name}_g, ':')
                           ELSE array_to_string(list_slice({name}_g, 1, instr({name}_flags, repeat('1', {name}_run)) - 1), ':')
                                || '::' || array_to_string(list_slice({name}_g, instr({name}_flags, repeat('1', {name}_run))
                                + {name}_run, 8), ':') END AS {out} FROM {name}_b)"""



FLATTEN_IP_RANGES_SQL = _sql.with_ctes(
    _sql.PREFIXES_CTE,
    f"""blocks AS (
  SELECT family, (value >> sh) << sh AS s, ((value >> sh) << sh) + CASE WHEN sh = 128 THEN {_MAX_POSITION} ELSE (CAST(1 AS UHUGEINT) << sh) - 1 END AS l,
         region = '{_sql._S.home_region}' AS home
  FROM (SELECT *, CAST({_WIDTH} - bits AS UHUGEINT) AS sh FROM prefixes))""",
    f"""points AS (SELECT family, s AS p FROM blocks UNION SELECT family, l + 1 AS p FROM blocks WHERE l < {_MAX_POSITION})""",
    f"""pieces AS (SELECT family, p AS a, coalesce(lead(p) OVER (PARTITION BY family ORDER BY p) - 1, {_MAX_POSITION}) AS b FROM points)""",
    """labeled AS (
  SELECT x.family, x.a, x.b,
         CASE WHEN bool_or(k.home) THEN 'REGION' WHEN count(k.family) > 0 THEN 'INTERREGION' END AS egress_class
  FROM pieces x LEFT JOIN blocks k ON k.family = x.family AND k.s <= x.a AND x.a <= k.l GROUP BY ALL)""",
    """islands AS (
  SELECT *, sum(CASE WHEN prev_class IS DISTINCT FROM egress_class OR prev_b + 1 <> a THEN 1 ELSE 0 END)
              OVER (PARTITION BY family ORDER BY a) AS island
  FROM (SELECT *, lag(egress_class) OVER w AS prev_class, lag(b) OVER w AS prev_b FROM labeled
        WHERE egress_class IS NOT NULL WINDOW w AS (PARTITION BY family ORDER BY a)))""",
    """merged AS (SELECT family, egress_class, min(a) AS first, max(b) AS last FROM islands GROUP BY family, egress_class, island)""",
    _address_text_ctes("merged", "first", "first_address", "ft"),
    _address_text_ctes("ft", "last", "last_address", "lt"),
) + "SELECT family, first_address, last_address, egress_class FROM lt"
