"""Apply URL allow and block rules, propagating blocks through redirects and canonical links.

URLs connected by redirects or canonical links, directly or transitively, are aliases of the same
resource. Blocking one alias blocks all the others, except those that a rule explicitly allows.
"""

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    concat,
    explode,
    expr,
    length,
    lit,
    nvl,
    regexp_extract,
    regexp_replace,
    struct,
    translate,
    when,
)

from moodmix.llm.aliases import connected_components
from moodmix.llm.links import extract_link_targets
from moodmix.llm.staging import stage
from moodmix.operators.joins import join_lookup, materialize_for_joins
from moodmix.scratch import materialize

RULES_SCHEMA = "action string, host string, path string"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Query parameters used only for traffic attribution.
_TRACKING_PARAMS_PATTERN = r"(?<=[?&])(?:utm_\w+|gclid|fbclid)=[^&]*&?"


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Classify each page's ``url`` using its matching rule, falling back to its aliases' rules.

    Links come from each page's ``html`` and from crawler ``redirects`` (``url``, ``target``); their
    endpoints need not appear in ``pages``. Returns one row per input row, including duplicates:
    ``page_id``, ``host``, ``path``, the matching ``rule`` (see ``RuleBook``), the ``verdict``, and
    the ``alias_rule`` that blocks the page through an alias (the first by code point if several do).

    URLs are allowed by default. A URL that is null or lacks ``://`` has an empty host and path, and
    no aliases. Null HTML has no links, and long HTML is scanned without truncation. Other columns
    are ignored. Empty ``pages`` gives an empty result, and empty ``rules`` allows everything.
    """
    targets = extract_link_targets(
        col("url").cast("string"), col("html").cast("string")
    )
    pages = stage(pages.select("page_id", "url", targets.alias("targets")))
    links = pages.select("url", explode("targets").alias("target"))
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    rule_book = RuleBook.of(rules)
    parsed_urls = pages.select(
        "page_id", *_split_url(col("url")), _normalize_url("url").alias("address")
    )
    with_rules = join_lookup(
        parsed_urls,
        rule_book.match(parsed_urls.select("host", "path")),
        ["host", "path"],
    )
    return (
        join_lookup(with_rules, _blocked_aliases(links, rule_book), ["address"])
        .withColumn("alias_rule", expr("if(rule IS NULL, alias_rule, NULL)"))
        .withColumn(
            "verdict", expr("coalesce(action, nvl2(alias_rule, 'block', 'allow'))")
        )
        .select("page_id", "host", "path", "rule", "verdict", "alias_rule")
    )


class RuleBook(NamedTuple):
    """URL rules indexed so that matching requires only equi-joins.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest match takes precedence; ties prefer ``allow``, then the first rule by code point. A null
    rule path is treated as empty. Rules without a host, or with an action other than ``allow`` or
    ``block``, are ignored.
    """

    rules: DataFrame
    prefix_lengths: DataFrame
    most_labels: int

    @classmethod
    def of(cls, rules: DataFrame) -> "RuleBook":
        """Build the rule index from rows of ``action``, ``host`` and ``path``."""
        domain = _ascii_lower(col("host")).alias("domain")
        prefix = expr("nvl(path, '') AS prefix")
        valid_rules = rules.filter("action IN ('allow', 'block') AND host != ''")
        rules = materialize(valid_rules.select("action", domain, prefix))
        lengths = rules.groupBy("domain").agg(
            collect_set(length("prefix")).alias("lengths")
        )
        (max_labels,) = rules.selectExpr(
            r"coalesce(max(size(split(domain, '\\.'))), 1)"
        ).first()
        return cls(
            materialize_for_joins(rules.distinct()),
            materialize_for_joins(lengths),
            max_labels,
        )

    def match(self, df: DataFrame) -> DataFrame:
        """Return distinct rows whose host and path match, with the best ``rule`` and ``action``."""
        domains = f"transform(sequence(1, {self.most_labels}), n -> substring_index(host, '.', -n))"
        return (
            df.withColumn("domain", explode(array_distinct(expr(domains))))
            .join(self.prefix_lengths, "domain")
            .withColumn(
                "prefix", expr("explode(transform(lengths, n -> left(path, n)))")
            )
            .join(self.rules, ["domain", "prefix"])
            .withColumn("rule", concat("domain", "prefix"))
            .groupBy(*df.columns)
            .agg(F.min(struct(-length("rule"), "action", "rule")).alias("best"))
            .select(*df.columns, "best.rule", "best.action")
        )


def _blocked_aliases(links: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Return each ``address`` in a component with a blocked URL, plus its ``alias_rule``."""
    edges = links.select(
        _normalize_url("url").alias("one"), _normalize_url("target").alias("other")
    )
    members = connected_components(edges).withColumnRenamed("node", "address")
    blocked = (
        rule_book.match(
            members.select("component", *_split_url(concat(lit("://"), "address")))
        )
        .filter("action = 'block'")
        .groupBy("component")
        .agg(F.min("rule").alias("alias_rule"))
    )
    return join_lookup(members, blocked, ["component"], "inner").select(
        "address", "alias_rule"
    )


def _split_url(url: Column) -> list[Column]:
    host, path = (
        regexp_extract(nvl(url, lit("")), _URL_PARTS_PATTERN, n) for n in (1, 2)
    )
    return [_ascii_lower(host).alias("host"), path.alias("path")]


def _normalize_url(url_col: str) -> Column:
    """Strip the scheme, tracking parameters and fragment; return null if the URL has no host."""
    host, path, query = (
        regexp_extract(url_col, _URL_PARTS_PATTERN, n) for n in (1, 2, 3)
    )
    query = regexp_replace(
        regexp_replace(query, _TRACKING_PARAMS_PATTERN, ""), r"[?&]\z", ""
    )
    path = when(path == "", "/").otherwise(path)
    return when(host != "", concat(_ascii_lower(host), path, query))


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
