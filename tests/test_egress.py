"""Address parsing, range flattening and classification against Python's ipaddress."""

import ipaddress
import random

from meterline.functions.ip import with_address
from meterline.operators.egress import EgressClassifier, flatten_ip_ranges_text


def _brute_class(ip, nets, home):
    try:
        a = ipaddress.ip_address(ip)
    except ValueError:
        return None
    covering = [region for net, region in nets if a.version == net.version and a in net]
    if home in covering:
        return "REGION"
    return "INTERREGION" if covering else "INTERNET"


def test_address_parsing_matches_python(spark):
    rng = random.Random(11)
    texts = ["-", "", "1.2.3", "01.2.3.4", "256.1.1.1", "1.2.3.4", "::", "::1", "1::", "2a05:D501::1",
             "::ffff:1.2.3.4", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7:8:9", "1::2::3", ":1", "abc", "1.2.3.4.5"]
    for _ in range(400):
        if rng.random() < 0.5:
            texts.append(str(ipaddress.IPv4Address(rng.getrandbits(32))))
        else:
            a = ipaddress.IPv6Address(rng.getrandbits(128) & ~((1 << rng.randint(0, 100)) - 1))
            texts.append(rng.choice([a.compressed, a.exploded, a.exploded.upper()]))
    df = with_address(spark.createDataFrame([(t,) for t in texts], "s string"), "s", "a")
    for r in df.collect():
        try:
            a = ipaddress.ip_address(r.s)
            expected = ("ipv4" if a.version == 4 else "ipv6", int(a) >> 64, int(a) & (2 ** 64 - 1))
        except ValueError:
            expected = (None, None, None)
        got = (r.a_family, None if r.a_hi is None else int(r.a_hi), None if r.a_lo is None else int(r.a_lo))
        assert got == expected, r.s


def _made_up_ranges(spark):
    # Made-up published ranges: nested, repeated across services, adjacent and overlapping regions.
    rows = [("3.8.0.0/14", "eu-west-2"), ("3.8.0.0/24", "eu-west-2"), ("3.5.140.0/22", "ap-northeast-2"),
            ("3.8.0.0/16", "us-east-1"), ("3.12.0.0/15", "us-east-1"), ("3.14.0.0/16", "eu-west-2"),
            ("10.0.0.0/8", "GLOBAL"), ("10.1.0.0/16", "eu-west-2"), ("2a05:d501::/32", "eu-west-2"),
            ("2a05:d500::/31", "us-west-2"), ("2600:1f00::/24", "GLOBAL"), ("2600:1f00:ab::/48", "eu-west-2"),
            ("255.255.255.0/24", "eu-west-2"), ("ffff:ffff:ffff:ffff:ffff:ffff:ffff:ff00/120", "us-west-2")]
    return spark.createDataFrame([(p, r, "S3", r) for p, r in rows],
                                 "ip_prefix string, region string, service string, network_border_group string"), rows


def test_classification_matches_brute_force(spark, data_dir):
    ranges, rows = _made_up_ranges(spark)
    nets = [(ipaddress.ip_network(p, strict=False), r) for p, r in rows]
    rng = random.Random(5)
    ips = ["3.8.0.146", "3.8.0.147", "3.5.140.0", "89.241.216.125", "-", "not-an-ip", "10.1.2.3", "10.2.0.1",
           "3.13.255.255", "3.14.0.0", "3.16.0.0", "2a05:d501::1", "2a05:d500:1::", "2600:1f00:ab::5", "2600:1f00:ac::",
           "255.255.255.255", "ffff:ffff:ffff:ffff:ffff:ffff:ffff:ffff", "::"]
    for net, _ in nets:
        for _ in range(20):
            ips.append(str(net.network_address + rng.randrange(net.num_addresses)))
        ips.append(str(net.network_address - 1) if int(net.network_address) > 0 else "0.0.0.0")
        ips.append(str(net.broadcast_address))
    df = spark.createDataFrame([(ip,) for ip in ips], "remoteip string")
    got = {r.remoteip: r.egress_class for r in EgressClassifier(ranges, "eu-west-2").classify(df, "remoteip").collect()}
    for ip in ips:
        assert got[ip] == _brute_class(ip, nets, "eu-west-2"), ip


def test_classification_on_published_ranges(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    ranges = spark.read.parquet(f"{folder}/ip_ranges.parquet")
    nets = [(ipaddress.ip_network(r.ip_prefix, strict=False), r.region) for r in ranges.collect()]
    ips = [r[0] for r in spark.read.parquet(f"{folder}/access_logs.parquet").select("remoteip").distinct().collect()
           if r[0] not in (None, "-")]
    df = spark.createDataFrame([(ip,) for ip in ips], "remoteip string")
    got = {r.remoteip: r.egress_class for r in EgressClassifier(ranges, "eu-west-2").classify(df, "remoteip").collect()}
    for ip in ips:
        assert got[ip] == _brute_class(ip, nets, "eu-west-2"), ip


def test_flattened_runs_cover_exactly_the_classified_addresses(spark):
    ranges, rows = _made_up_ranges(spark)
    nets = [(ipaddress.ip_network(p, strict=False), r) for p, r in rows]
    runs = flatten_ip_ranges_text(ranges, "eu-west-2").collect()
    by_family = {}
    for r in runs:
        first, last = ipaddress.ip_address(r.first_address), ipaddress.ip_address(r.last_address)
        assert str(first) == r.first_address and str(last) == r.last_address
        by_family.setdefault(r.family, []).append((int(first), int(last), r.egress_class))
    for fam, items in by_family.items():
        items.sort()
        for (a0, a1, c0), (b0, b1, c1) in zip(items, items[1:]):
            assert a1 < b0, "runs overlap"
            assert not (a1 + 1 == b0 and c0 == c1), "adjacent runs of one class are merged"
        for lo, hi, cls in items:
            for probe in (lo, hi, (lo + hi) // 2):
                addr = ipaddress.ip_address(probe) if fam == "ipv6" or probe < 2 ** 32 else None
                if fam == "ipv6":
                    addr = ipaddress.IPv6Address(probe)
                assert _brute_class(str(addr), nets, "eu-west-2") == cls
