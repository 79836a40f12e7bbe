"""Allow or block web pages using explicit rules, falling back to host reputation when no rule matches."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.llm import shrinkage
from netlens.llm.urls import (
    COMPOUND_SUFFIXES,
    host_name,
    public_suffix,
    registered_domain,
    url_host,
    url_path,
)
from netlens.operators.lookup import HotKeyLookup
from netlens.operators.ranking import first_per_key
from netlens.operators.sets import literal_table
from netlens.schemas import INT, extend_schema, make_struct, string_fields
from netlens.workspace import write_through

_LEVELS = ("suffix", "domain", "host_name")


class UrlRule(NamedTuple):
    """An allow or block rule for ``host`` and all its subdomains, matching paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] | DataFrame = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    compound_suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Allow or block each ``(page_id, url)`` in ``pages``, using the ``(url, bad)`` labels in ``outcomes``.

    Returns ``page_id, host, path, rule, verdict, domain, bad_rate, lower_bound``. The longest matching rule applies,
    with ties broken by rule order. If no rule matches, a page is blocked when its host's bad-page rate exceeds
    ``max_bad_rate`` at the given ``confidence``; see ``host_reputation``.

    Large blocklists can be passed as a DataFrame of ``(verdict, host, path)``. Ties between rules of equal length
    are then broken by an optional ``rank`` column, and then in favour of block rules.

    Every row gets a verdict, including duplicates and rows with a null ID. Extra columns are ignored. URLs that are
    null or lack ``://`` have an empty host and path, and share the empty host's reputation. URL length is unlimited.
    If ``outcomes`` is empty, no page is blocked by reputation. If ``pages`` is empty, so is the result.
    """
    parsed_urls = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    unlabelled = pages.select("url", F.lit(None).cast("boolean").alias("bad"))
    reputation = host_reputation(
        outcomes.select("url", "bad").union(unlabelled), confidence, compound_suffixes
    )
    host_lookup = HotKeyLookup(
        reputation.select("host_name", "domain", "bad_rate", "lower_bound"),
        ["host_name"],
    )

    if not isinstance(rules, DataFrame):
        ranked = ((*rule, rank) for rank, rule in enumerate(rules))
        rules = literal_table(
            pages.sparkSession,
            extend_schema(make_struct(**string_fields(*UrlRule._fields)), rank=INT),
            ranked,
        )
    with_rules = HotKeyLookup(
        _match_url_rules(parsed_urls, rules), ["host", "path"]
    ).attach(parsed_urls)
    verdict = F.coalesce(
        "verdict",
        F.when(F.col("lower_bound") > max_bad_rate, "block").otherwise("allow"),
    )
    return host_lookup.attach(with_rules, [host_name("host")]).select(
        *parsed_urls.columns,
        "rule",
        verdict.alias("verdict"),
        "domain",
        "bad_rate",
        "lower_bound",
    )


def _match_url_rules(parsed_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``(host, path, rule, verdict)`` for each distinct host and path that matches a rule.

    Uses only equi-joins: each host suffix is joined to the path lengths of its rules, then the URL path is
    truncated to each of those lengths and joined to the rules.
    """
    rule_name = F.concat("host", "path")
    rank = F.col("rank") if "rank" in rules.columns else F.lit(0)
    precedence = F.struct(
        -F.length(rule_name),
        rank,
        F.col("verdict") != "block",
        rule_name.alias("rule"),
        "verdict",
    )
    join_keys = ["rule_host", "rule_path"]
    rule_lookup = (
        rules.dropna(subset=list(UrlRule._fields))
        .select("host", "path", precedence)
        .toDF(*join_keys, "precedence")
    )
    rule_lookup = HotKeyLookup(
        first_per_key(rule_lookup, join_keys, ["precedence"]), join_keys
    )
    path_lengths = rule_lookup.entries.groupBy("rule_host").agg(
        F.collect_set(F.length("rule_path")).alias("lengths")
    )

    def count_labels(host_col: str) -> Column:
        return F.size(F.split(host_col, r"\."))

    max_depth = F.least(
        count_labels("host"),
        F.lit(
            rule_lookup.entries.agg(F.max(count_labels("rule_host"))).first()[0] or 1
        ),
    )
    suffixes = parsed_urls.withColumn(
        "depth", F.explode(F.sequence(F.lit(1), max_depth))
    )
    suffixes = suffixes.withColumn(
        "rule_host", F.expr("substring_index(host, '.', -depth)")
    )
    candidates = (
        HotKeyLookup(path_lengths, ["rule_host"])
        .attach(suffixes, how="inner")
        .withColumn("cut", F.explode("lengths"))
    )
    matches = rule_lookup.attach(
        candidates, ["rule_host", F.left("path", "cut")], how="inner"
    )
    best_matches = matches.groupBy("host", "path").agg(
        F.min("precedence").alias("best")
    )
    return best_matches.select("host", "path", "best.rule", "best.verdict")


def host_reputation(
    outcomes: DataFrame,
    confidence: float = 0.95,
    compound_suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Estimate each host's posterior ``bad_rate`` and its ``lower_bound``. A null ``bad`` is treated as unlabelled.

    Uses hierarchical shrinkage: each suffix is shrunk towards the other suffixes, each registered domain towards its
    suffix, and each host towards its domain, with the beta prior strength fitted per level. Hosts with few or no
    outcomes are therefore scored from related hosts, while a single host has limited influence on the others
    regardless of how many outcomes it has.
    """
    host_counts = write_through(
        outcomes.groupBy(host_name(url_host("url")).alias("host_name"))
        .agg(F.count("bad").alias("trials"), F.count_if("bad").alias("failures"))
        .withColumn("suffix", public_suffix("host_name", compound_suffixes))
        .withColumn("domain", registered_domain("host_name", compound_suffixes))
    )
    return _with_hierarchical_priors(host_counts, _LEVELS[:2]).select(
        *_LEVELS,
        "trials",
        "failures",
        "prior_mean",
        "prior_strength",
        shrinkage.posterior_mean().alias("bad_rate"),
        shrinkage.posterior_lower_bound(confidence).alias("lower_bound"),
    )


def _with_hierarchical_priors(
    groups: DataFrame, parent_keys: Sequence[str]
) -> DataFrame:
    """Recursively pool counts up the hierarchy, then propagate priors back down."""
    if not parent_keys:
        return shrinkage.with_pooled_prior(groups)
    strength = shrinkage.fit_prior_strength(groups, parent_keys)
    parents = _with_hierarchical_priors(
        shrinkage.pool_counts_by_parent(groups, strength, parent_keys), parent_keys[:-1]
    )
    with_parents = HotKeyLookup(parents, parent_keys).attach(groups, prefix="parent_")
    with_priors = shrinkage.with_prior(
        with_parents, strength, *shrinkage.posterior_counts("parent_")
    )
    return with_priors.select(*groups.columns, "prior_mean", "prior_strength")
