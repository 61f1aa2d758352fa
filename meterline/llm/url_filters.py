"""Allow and block rules on URLs, found by a sorted sweep over prefix intervals.

A rule names a host with all its subdomains and a path prefix.  Host labels are
reversed and followed by the path, so that a rule covers one interval of sorted
keys and nested rules have nested intervals.  A URL has one key for each of its
parent domains.  The sorted keys of a batch are merged with the sorted rules,
and a stack holds the rules whose interval is open.  URLs are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.frames import ascii_lower

# Rules handed to a pass over the URLs: some tens of MB at common URL lengths.
RULES_PER_PASS = 200_000


def url_host(url: str | Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def domain_keys(host: str, path: str) -> list[str]:
    """The keys of a URL, one for each parent domain: reversed labels, then the path."""
    keys, domain = [], ""
    for label in reversed(host.split(".")) if host else ():
        domain += label + "\x00"
        keys.append(domain + path)
    return keys


def sweep(keys: Sequence[str], prefixes: Sequence[str]) -> list[int]:
    """For each of the ascending ``keys``, the longest of the ascending ``prefixes`` it starts with, or -1."""
    found, active, following = [], [], 0
    for key in keys:
        while following < len(prefixes) and prefixes[following] <= key:
            while active and not prefixes[following].startswith(prefixes[active[-1]]):
                active.pop()
            active.append(following)
            following += 1
        while active and not key.startswith(prefixes[active[-1]]):
            active.pop()
        found.append(active[-1] if active else -1)
    return found


def rule_matcher(rules: list[tuple[str, str, str]]):
    """A function of (host, path) columns giving the longest rule that fits, or null.

    ``rules`` are (host, path, verdict); the result holds the rule's length, the
    rule as host and path, and its verdict.
    """
    keyed = {domain_keys(host, path)[-1]: (host + path, verdict) for host, path, verdict in rules if host}
    prefixes = sorted(keyed)

    @F.pandas_udf("rule_chars int, rule string, verdict string")
    def longest_rule(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        keys = sorted(
            (key, at) for at, (host, path) in enumerate(zip(hosts, paths)) for key in domain_keys(host, path)
        )
        best: list[tuple] = [(None, None, None)] * len(hosts)
        for (_, at), found in zip(keys, sweep([key for key, _ in keys], prefixes)):
            if found >= 0:
                rule, verdict = keyed[prefixes[found]]
                if best[at][0] is None or len(rule) > best[at][0]:
                    best[at] = (len(rule), rule, verdict)
        return pd.DataFrame(best, columns=["rule_chars", "rule", "verdict"]).astype({"rule_chars": "Int32"})

    return longest_rule


def rule_blocks(rules: DataFrame, size: int) -> Iterator[list[tuple[str, str, str]]]:
    """The rules in lists of ``size``; of equal rules the one that blocks is kept."""
    distinct = (
        rules.where(F.col("host").isNotNull() & F.col("path").isNotNull() & F.col("verdict").isNotNull())
        .groupBy(ascii_lower(F.col("host")).alias("host"), "path")
        .agg(F.max("verdict").alias("verdict"))
    )
    block: list[tuple[str, str, str]] = []
    for row in distinct.toLocalIterator():
        block.append(tuple(row))
        if len(block) == size:
            yield block
            block = []
    if block:
        yield block


def judge_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", rules_per_pass: int = RULES_PER_PASS
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``, judging its column ``url``.

    ``rules`` has the string columns ``host``, ``path`` and ``verdict`` (``allow``
    or ``block``).  A rule fits its host and all subdomains if the URL's path
    starts with the rule's; the longest rule (host and path together) wins, and
    ``default`` holds where none fits.  A long rule list is handed to the URLs in
    blocks of ``rules_per_pass``, so no task holds all of it.

    A null URL, or one without ``://``, has an empty host and path and gets the
    default.  The new columns replace columns of the same name.  Rules with a
    null are ignored.
    """
    judged = pages.withColumn("host", url_host("url")).withColumn("path", url_path("url"))
    best = F.lit(None).cast("struct<rule_chars:int,rule:string,verdict:string>")
    for block in rule_blocks(rules, rules_per_pass):
        hit = rule_matcher(block)(F.col("host"), F.col("path"))
        best = F.greatest(best, F.when(hit["rule_chars"].isNotNull(), hit))
    return (
        judged.withColumn("__longest_rule", best)
        .withColumn("rule", F.col("__longest_rule.rule"))
        .withColumn("verdict", F.coalesce("__longest_rule.verdict", F.lit(default)))
        .drop("__longest_rule")
    )
