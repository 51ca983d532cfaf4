"""Tests for URL rule matching and block propagation to aliases. All sites are synthetic."""

import random
import re
from itertools import pairwise

from moodmix.llm import aliases
from moodmix.llm.jobs import URL_RULES, url_verdicts
from moodmix.llm.urls import RULES_SCHEMA, filter_urls
from tests.llm.support import read_rows, table
from tests.support import MULTI_PARTITION_CONF, collect_sorted_tuples, with_settings

PAGES_SCHEMA = "page_id bigint, url string, html string"


def plain_verdict(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(domain + prefix), domain + prefix, action)
        for action, domain, prefix in URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


def canonical(target):
    return f'<html><link href="{target}" REL="canonical"></html>'


def test_url_verdicts_match_brute_force(spark, sample_dir, tmp_path):
    urls = [row["url"] for row in read_rows(sample_dir, "pages")]
    urls += [
        None,
        "",
        "example.org/es/",
        "://",
        "x://org",
        "x://ORG/",
        "x://Ä.Com/de/É?a#b",
    ]
    urls += [
        "x://notexample.org/es/",
        "x://example.org:80/es/",
        "x://com?/de/",
        "x://a.com./de/",
    ]
    urls += [
        "a?u=x://com/de/\ny://org/",
        "x://example.org/en/1",
        f"x://{'a.' * 9000}com/de/",
    ]
    rows = [(n, url, None) for n, url in enumerate(urls)] + [(None, urls[0], "")] * 2
    table(spark, rows, PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    actual = collect_sorted_tuples(
        url_verdicts(spark, str(tmp_path)).drop("alias_rule")
    )
    assert actual == [(page_id, *plain_verdict(url)) for page_id, url, _ in rows]


def test_block_propagation_matches_brute_force_across_cycles_and_partitions(
    spark, tmp_path
):
    rng = random.Random(2)
    prefixes = ["a.net/x"] * 30 + [
        "example.org/es/",
        "b.com/de/",
        "b.com/fr/",
        "c.org/y",
        "c.org/z",
    ]
    urls = [f"http://{rng.choice(prefixes)}{n}" for n in range(400)]
    edges = [tuple(rng.choices(urls, k=2)) for _ in range(150)]
    edges += [*pairwise(urls[:40] + urls[:1]), *pairwise(urls[50:55] + urls[50:51])]
    rng.shuffle(edges)
    components = {url: {url} for url in urls}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)

    def get_expected_verdict(url):
        *_, rule, action = plain_verdict(url)
        block_rules = [
            verdict[2]
            for verdict in map(plain_verdict, components[url])
            if verdict[3] == "block"
        ]
        return (
            (action, None) if rule or not block_rules else ("block", min(block_rules))
        )

    pages = [(url, canonical(target)) for url, target in edges[::2]]
    pages += [(url, "") for url in urls[::2]]
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    table(spark, rows, PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    table(spark, edges[1::2], "url string, target string").write.parquet(
        f"{tmp_path}/hops.parquet"
    )
    with with_settings(spark, MULTI_PARTITION_CONF):
        actual = url_verdicts(spark, str(tmp_path), redirects="hops")
        actual = collect_sorted_tuples(actual, "page_id", "verdict", "alias_rule")
    assert actual == [(page_id, *get_expected_verdict(url)) for page_id, url, _ in rows]
    assert len({row[1:] for row in actual}) == 4


def test_long_chain_and_hub_contract_in_few_iterations(spark, monkeypatch):
    def spy_hosts(edges_df, seed, original_hosts=aliases._hosts):
        seeds.append(seed)
        return original_hosts(edges_df, seed)

    seeds = []
    monkeypatch.setattr(aliases, "_hosts", spy_hosts)
    edges_df = spark.range(-3000, 3000).selectExpr(
        "id AS one", "if(id < 0, -1, id + 1) AS other"
    )
    components_df = (
        aliases.connected_components(edges_df)
        .groupBy("component")
        .agg({"node": "min", "*": "count"})
    )
    assert (
        collect_sorted_tuples(components_df, "min(node)", "count(1)")
        == [(-3000, 3000), (0, 3001)]
        and len(seeds) < 16
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    meta_refresh = "<META content='0; URL=../hop?a=1&amp;b=2#x' http-equiv=Refresh>"
    ignored_html = f"<!-- {canonical('//bad.test/')} --><script>'{canonical('//bad.test/')}'</script>"
    cases = [
        ("http://a.test/1", canonical("https://www.bad.test/x"), "block", "bad.test"),
        ("https://A.test/1?utm_source=x&gclid=y#top", None, "block", "bad.test"),
        ("http://a.test/1?utm_source=x&page=2", None, "allow", None),
        ("http://a.test/dir/2", "x" * 500_000 + meta_refresh, "block", "bad.test"),
        (
            "http://a.test/3",
            '<base href="//bad.test/">' + canonical("z"),
            "block",
            "bad.test",
        ),
        ("http://bad.test/4", canonical("http://a.test/5"), "block", None),
        ("http://a.test/5", "", "block", "bad.test"),
        ("http://bad.test/6", canonical("http://good.test/7"), "block", None),
        ("http://good.test/7", "", "allow", None),
        ("http://a.test/8", canonical("http://bad.test/6"), "block", "bad.test"),
        ("http://a.test/10", canonical("http://good.test/11"), "allow", None),
        ("http://a.test/9", ignored_html + canonical("http://[broken"), "allow", None),
        (None, canonical("http://bad.test/"), "allow", None),
        ("http://tie.test/", canonical(""), "allow", None),
    ]
    hops = ["http://a.test/hop?a=1&b=2", *(f"http://hop.test/{n}" for n in range(40))]
    redirects = [
        *zip(hops, [*hops[1:], "http://bad.test/end"]),
        (None, "http://bad.test/"),
    ]
    rules = [
        ("block", "BAD.test", None),
        ("allow", "good.test", "/"),
        ("block", None, ""),
    ]
    rules += [
        ("block", "tie.test", "/"),
        ("allow", "tie.test", "/"),
        (None, "a.test", "/"),
    ]
    actual_df = filter_urls(
        table(spark, [(n, *case[:2]) for n, case in enumerate(cases)], PAGES_SCHEMA),
        table(spark, rules * 2, RULES_SCHEMA),
        table(spark, redirects, "url string, target string"),
    )
    expected = [(n, *case[2:]) for n, case in enumerate(cases)]
    assert (
        collect_sorted_tuples(actual_df, "page_id", "verdict", "alias_rule") == expected
    )
