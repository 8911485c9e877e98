"""URL filtering by explicit rules, falling back to host reputation when no rule matches.

Reputation is an empirical Bayes estimate. A host's share of good pages has a beta prior centred on
its registered domain's share, a domain's on its suffix's, and a suffix's on the global share. Prior
strength is estimated per level from the variance between its members (Jewell's hierarchical
credibility model, with method-of-moments estimates). A host with many labelled pages is therefore
scored mostly on its own data, one with few or none shrinks towards its domain, and no single host,
however large, dominates its domain's estimate.

Pages are aggregated by host first, so the whole model runs on one row per host.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from statistics import NormalDist
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    greatest,
    least,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
    zeroifnull,
)

from watchmill.llm.cluster import Materializer, stored_steps
from watchmill.sources import scratch

ALLOW, BLOCK = "allow", "block"
MIN_GOOD_SHARE = 0.5
CONFIDENCE = 0.95

# Common multi-label public suffixes, under which a registered domain has one more label. See the
# Public Suffix List for the full set.
MULTI_LABEL_SUFFIXES = """
    ac.jp ac.uk co.id co.il co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.hk
    com.mx com.sg com.tr com.tw com.ua com.vn edu.au gov.uk ne.jp net.au or.jp org.au org.uk
""".split()

# Prior strength as a pseudo-count of pages: its bounds, and the fallback when labels are too sparse.
_PRIOR_STRENGTH_RANGE = (1.0, 200.0)
_DEFAULT_PRIOR_STRENGTH = 10.0

# When estimating prior strength, each member's weight is capped at this many pages.
_FULL_WEIGHT_PAGES = 20.0

_HIERARCHY_LEVELS = ["root", "suffix", "domain", "site"]


class UrlRule(NamedTuple):
    """An allow or block rule matching a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path after the first "://", or two empty strings."""
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return coalesce(host, lit("")).alias("host"), coalesce(path, lit("")).alias("path")


def _with_domain_hierarchy(
    hosts: DataFrame, multi_label_suffixes: Collection[str]
) -> DataFrame:
    """Add site (the host without user info, port or trailing dot), domain, suffix and root."""
    site = col("site")
    suffix_label_count = lit(1)
    for label_count in sorted(
        {suffix.count(".") + 1 for suffix in multi_label_suffixes}
    ):
        has_known_suffix = substring_index(site, ".", -label_count).isin(
            list(multi_label_suffixes)
        )
        suffix_label_count = when(has_known_suffix, label_count).otherwise(
            suffix_label_count
        )

    def last_labels(count: Column) -> Column:
        return call_function("substring_index", site, lit("."), -count)

    is_ip_address = site.rlike(r"^([0-9.]+|\[.*\])$")
    host_and_port = substring_index("host", "@", -1)
    return hosts.withColumn(
        "site", regexp_replace(host_and_port, r"\.?(:\d*)?$", "")
    ).withColumns(
        {
            "domain": when(is_ip_address, site).otherwise(
                last_labels(suffix_label_count + 1)
            ),
            "suffix": when(is_ip_address, site).otherwise(
                last_labels(suffix_label_count)
            ),
            "root": lit(""),
        }
    )


def _estimate_prior_strength(level_counts: DataFrame, parent_col: str) -> float:
    """Estimate prior strength in pages: within-member variance over variance between siblings."""
    pages = col("pages")
    good_share = col("good") / col("pages")
    weight = least(pages, lit(_FULL_WEIGHT_PAGES))
    total_weight = F.sum(weight)
    parent_stats = (
        level_counts.filter(pages > 0)
        .groupBy(parent_col)
        .agg(
            (F.sum(weight / pages) - F.sum(weight**2 / pages) / total_weight).alias(
                "chance"
            ),
            (
                F.sum(weight * good_share**2)
                - F.sum(weight * good_share) ** 2 / total_weight
            ).alias("between"),
            (total_weight - F.sum(weight**2) / total_weight).alias("weight"),
            F.sum(weight * good_share * (1 - good_share)).alias("within"),
            F.sum(weight * (1 - 1 / pages)).alias("repeats"),
        )
    )
    totals = parent_stats.drop(parent_col).groupBy().sum().first()
    noise_factor, between_ss, between_dof, within_ss, within_dof = (
        total or 0 for total in totals
    )
    if between_dof < 1 or within_dof < 1:
        return _DEFAULT_PRIOR_STRENGTH
    within_var = within_ss / within_dof
    between_var = (between_ss - noise_factor * within_var) / between_dof
    lower, upper = _PRIOR_STRENGTH_RANGE
    return (
        min(max(within_var / between_var, lower), upper) if between_var > 0 else upper
    )


def beta_lower_bound(a: Column, b: Column, confidence: float) -> Column:
    """Return the one-sided lower bound of Beta(a, b) at `confidence`, by Paulson's approximation."""
    z = NormalDist().inv_cdf(confidence)
    # The approximation breaks down for tiny shape parameters; these guards err on the low side.
    b = greatest(b, lit(0.5))
    u, v = 1 / (9 * a), 1 / (9 * b)
    root = ((1 - u) ** 2 - u * z * z) / (
        (1 - u) * (1 - v)
        + z * sqrt((1 - u) ** 2 * v + (1 - v) ** 2 * u - u * v * z * z)
    )
    is_valid = (9 * a > 1) & ((9 * a - 1) ** 2 > 9 * a * z * z)
    return when(is_valid, a * root**3 / (a * root**3 + b)).otherwise(0.0)


def _compute_posteriors(hosts: DataFrame, materialize: Materializer) -> DataFrame:
    """Compute the posterior mean and variance of each site's share of good pages."""
    level_counts, fitted_levels = hosts, []
    for depth in range(len(_HIERARCHY_LEVELS), 1, -1):
        *ancestors, level = _HIERARCHY_LEVELS[:depth]
        sums = (F.sum(name).cast("double").alias(name) for name in ("pages", "good"))
        level_counts = materialize(level_counts.groupBy(*ancestors, level).agg(*sums))
        strength = _estimate_prior_strength(level_counts, ancestors[-1])
        fitted_levels.append((level_counts, ancestors[-1], level, strength))
        # A member's pages are correlated, so discount its counts before rolling up to the parent.
        discount = (strength + 1) / (strength + col("pages"))
        level_counts = level_counts.withColumns(
            {name: discount * col(name) for name in ("pages", "good")}
        )

    good, pages = level_counts.agg(
        *(zeroifnull(F.sum(name)) for name in ("good", "pages"))
    ).first()
    global_mean = (good + 1) / (pages + 2)
    root_prior = {
        "prior": lit(global_mean),
        "doubt": lit(global_mean * (1 - global_mean) / (pages + 3)),
    }
    posteriors = None
    for level_counts, parent_col, level, strength in reversed(fitted_levels):
        if posteriors is None:
            level_counts = level_counts.withColumns(root_prior)
        else:
            level_counts = level_counts.join(
                posteriors.toDF(parent_col, *root_prior), parent_col
            )
        concentration = strength + col("pages")
        mean = (strength * col("prior") + col("good")) / concentration
        # Propagate the parent's variance to the extent that the member relies on the prior.
        variance = (
            mean * (1 - mean) + col("doubt") * strength**2 / concentration
        ) / (concentration + 1)
        posteriors = materialize(
            level_counts.select(level, mean.alias("mean"), variance.alias("variance"))
        )
    return posteriors


def _with_rules(hosts: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add a `rules` column with the rules matching each host or any of its parent domains."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    rule_rows = [
        {"scope": r.host.lower(), "path": r.path, "verdict": r.verdict} for r in rules
    ]
    schema = pa.schema([(name, pa.string()) for name in ("scope", "path", "verdict")])
    rules_df = hosts.sparkSession.createDataFrame(
        pa.Table.from_pylist(rule_rows, schema)
    )
    max_labels = max((rule.host.count(".") + 1 for rule in rules), default=1)
    scopes = array(*(substring_index("host", ".", -n - 1) for n in range(max_labels)))
    rule = concat("scope", "path").alias("rule")
    matching_rules = (
        hosts.select("host", explode(array_distinct(scopes)).alias("scope"))
        .join(rules_df, "scope")
        .groupBy("host")
        .agg(collect_list(struct(length(rule), "verdict", rule, "path")).alias("rules"))
    )
    return hosts.join(matching_rules, "host", "left")


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    min_good_share: float = MIN_GOOD_SHARE,
    confidence: float = CONFIDENCE,
    multi_label_suffixes: Collection[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Allow or block each (page_id, url) row using rules and labelled `outcomes` (url, good).

    Returns page_id, host, path, rule, verdict, the host's good_share and its upper bound good_bound.
    The longest matching rule applies, with block rules winning ties. If no rule matches, a page is
    blocked only when the upper bound is below `min_good_share`, so a host is never blocked for
    lack of evidence. Null URLs and those without "://" are grouped under the empty host. Outcomes
    are not deduplicated, and null outcomes are ignored.
    """
    host, path = parse_host_and_path(col("url"))
    labels = outcomes.select(host, col("good").cast("boolean"))
    observations = labels.unionByName(pages.select(host), allowMissingColumns=True)
    hosts = observations.groupBy("host").agg(
        F.count("good").alias("pages"), count_if("good").alias("good")
    )
    with stored_steps(pages.sparkSession, "reputation") as materialize:
        hosts = materialize(_with_domain_hierarchy(hosts, multi_label_suffixes))
        # Moment-match a beta distribution to the posterior mean and variance.
        concentration = col("mean") * (1 - col("mean")) / col("variance") - 1
        alpha = col("mean") * concentration
        scored_hosts = (
            _with_rules(hosts, rules)
            .join(_compute_posteriors(hosts, materialize), "site")
            .select(
                "host",
                "rules",
                col("mean").alias("good_share"),
                (1 - beta_lower_bound(concentration - alpha, alpha, confidence)).alias(
                    "good_bound"
                ),
            )
        )
        scored_hosts = scratch.materialize(scored_hosts, "hosts")

    longest_match = array_max(
        F.filter("rules", lambda rule: col("path").startswith(rule.path))
    )
    reputation_verdict = when(col("good_bound") < min_good_share, BLOCK).otherwise(
        ALLOW
    )
    return (
        pages.select("page_id", host, path)
        .join(scored_hosts, "host")
        .withColumn("longest", longest_match)
        .withColumn("verdict", coalesce("longest.verdict", reputation_verdict))
        .select(
            "page_id",
            "host",
            "path",
            "longest.rule",
            "verdict",
            "good_share",
            "good_bound",
        )
    )
