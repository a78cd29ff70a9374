"""URL filtering using manual rules and empirical Bayes host reputation.

A host's bad-page rate is noisy when few of its pages are labelled. Estimates are therefore shrunk hierarchically:
public suffix towards the whole crawl, registered domain towards its suffix, and host towards its domain, using
beta-binomial priors whose strength is estimated from the labels. A host is blocked only if the lower bound of its
posterior exceeds the threshold.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.columns import ColumnOrName
from runlens.llm.frames import with_struct_fields
from runlens.llm.text import ascii_lower, coalesce_text
from runlens.plans.joins import join_summary
from runlens.plans.materialize import Stages

# Common multi-label public suffixes. Pass the full public suffix list to cover all registries.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "com.tw",
    "edu.au",
    "github.io",
    "gov.uk",
    "ne.jp",
    "net.au",
    "org.au",
    "org.uk",
)

# Prior strength bounds, in pseudo-counts: weakest when sibling rates differ most, strongest when indistinguishable.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1000.0

_LEVELS = ("crawl", "suffix", "domain", "site")


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a path prefix on a host and its subdomains, e.g. ``example.org/news/``."""

    verdict: Literal["allow", "block"]
    pattern: str

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"unknown verdict: {self.verdict!r}")

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        domain, slash, path_prefix = self.pattern.partition("/")
        return F.concat(F.lit("."), host).endswith(
            f".{domain.lower()}"
        ) & path.startswith(slash + path_prefix)


@dataclass(frozen=True)
class ReputationSettings:
    """Settings for blocking hosts whose bad-page rate exceeds ``max_bad_share`` at the given confidence level."""

    max_bad_share: float = 0.5
    confidence: float = 0.95
    compound_suffixes: tuple[str, ...] = COMPOUND_SUFFIXES


def extract_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host after the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(F.regexp_extract(coalesce_text(url), "://([^/?#]*)", 1))


def extract_path(url: ColumnOrName) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.regexp_extract(coalesce_text(url), "://[^/?#]*([^?#]*)", 1)


def filter_urls(
    pages_df: DataFrame,
    outcomes_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: ReputationSettings = ReputationSettings(),
) -> DataFrame:
    """Add ``host, path, rule, verdict, bad_share, bad_share_bound`` to a DataFrame with a ``url`` column.

    ``outcomes_df`` holds labelled pages as ``url, is_bad``. The longest matching rule takes precedence, with ties
    resolved in favour of block. If no rule matches, ``rule`` is null and host reputation determines the verdict.

    URLs that are null or lack ``://`` get an empty host and path, and share one reputation. Duplicate rows are
    preserved, and input columns with the same names as the added ones are replaced. URLs are never truncated. Empty
    ``pages_df`` gives an empty result; with empty ``outcomes_df``, only rules block pages.
    """
    unlabelled_df = pages_df.select("url", F.lit(None).cast("boolean").alias("is_bad"))
    reputation_df = compute_host_reputation(
        outcomes_df.select("url", "is_bad").unionByName(unlabelled_df), settings
    )
    parsed_df = pages_df.select(
        F.struct("*").alias("page"),
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
    )
    scored_df = parsed_df.withColumn("site", _normalise_host(F.col("host"))).join(
        reputation_df, "site", "left"
    )

    rule = _longest_matching_rule(rules, F.col("host"), F.col("path"))
    reputation_verdict = F.when(
        F.col("bad_share_bound") > settings.max_bad_share, "block"
    ).otherwise("allow")
    classified_df = with_struct_fields(
        scored_df,
        F.struct(
            rule["pattern"].alias("rule"),
            F.coalesce(rule["verdict"], reputation_verdict).alias("verdict"),
        ),
    )
    page = F.col("page")
    for name in ("host", "path", "rule", "verdict", "bad_share", "bad_share_bound"):
        page = page.withField(name, F.col(name))
    return classified_df.select(page.alias("page")).select("page.*")


def compute_host_reputation(
    outcomes_df: DataFrame, settings: ReputationSettings = ReputationSettings()
) -> DataFrame:
    """Aggregate ``url, is_bad`` by host into ``site, domain, suffix, labelled, bad, bad_share, bad_share_bound``.

    ``site`` is the host without credentials, port or trailing dot. ``bad_share`` is the posterior mean, and
    ``bad_share_bound`` is its one-sided lower bound. A null ``is_bad`` is treated as unlabelled: a host without labels
    inherits from its domain or suffix, and with no labels at all every ``bad_share`` is 0.5. Each row counts as one
    observation, including duplicates.
    """
    stages = Stages(outcomes_df.sparkSession, "reputation")
    counts_df = outcomes_df.groupBy(
        _normalise_host(extract_host("url")).alias("site")
    ).agg(F.count("is_bad").alias("labelled"), F.count_if("is_bad").alias("bad"))
    sites_df = stages.save(
        counts_df.withColumns(
            _extract_domain_hierarchy(F.col("site"), settings.compound_suffixes)
        )
    )

    def aggregate_counts(*keys: str) -> DataFrame:
        return sites_df.groupBy(*keys).agg(
            F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")
        )

    posteriors_df = aggregate_counts("crawl").selectExpr(
        "*", "(bad + 1) / (labelled + 2) AS bad_share", "labelled + 2 AS evidence"
    )
    for depth, parent_col in enumerate(_LEVELS[:-1], 2):
        children_df = aggregate_counts(*_LEVELS[:depth])
        priors_df = posteriors_df.select(
            parent_col, F.struct("bad_share", "evidence").alias("prior")
        )
        posteriors_df = join_summary(children_df, priors_df, parent_col).withColumns(
            _posterior(estimate_prior_strength(children_df, parent_col))
        )
    lower_bound = beta_lower_bound(
        F.col("bad_share"), F.col("evidence"), settings.confidence
    ).alias("bad_share_bound")
    return stages.save(
        posteriors_df.select(
            "site", "domain", "suffix", "labelled", "bad", "bad_share", lower_bound
        )
    )


def estimate_prior_strength(children_df: DataFrame, parent_col: str) -> float:
    """Estimate one level's beta prior strength (alpha + beta) from ``labelled, bad`` counts by the method of moments.

    The strength is the within-child outcome variance divided by the variance of true rates between siblings. If no
    parent has two labelled children it cannot be estimated, and ``WEAKEST_PRIOR`` is returned.
    """
    labelled_df = children_df.filter("labelled > 0").selectExpr(
        parent_col, "double(labelled) AS n", "double(bad) AS x"
    )
    parent_stats_df = labelled_df.groupBy(parent_col).agg(
        F.expr("sum(x * x / n) - pow(sum(x), 2) / sum(n) AS between_squares"),
        F.expr("count(*) - 1 AS between_freedom"),
        F.expr("sum(x - x * x / n) AS within_squares"),
        F.expr("sum(n - 1) AS within_freedom"),
        F.expr("sum(n) - sum(n * n) / sum(n) AS weight"),
    )
    sums = parent_stats_df.agg(
        *(F.sum(name).alias(name) for name in parent_stats_df.columns[1:])
    ).first()
    if not sums.between_freedom or not sums.within_freedom:
        return WEAKEST_PRIOR
    within_var = sums.within_squares / sums.within_freedom
    between_var = (
        sums.between_squares - sums.between_freedom * within_var
    ) / sums.weight
    return (
        min(max(within_var / between_var, WEAKEST_PRIOR), STRONGEST_PRIOR)
        if between_var > 0
        else STRONGEST_PRIOR
    )


def beta_lower_bound(mean: Column, concentration: Column, confidence: float) -> Column:
    """Approximate a beta distribution's lower quantile from its mean and alpha + beta (Cornish-Fisher expansion)."""
    z = NormalDist().inv_cdf(confidence)
    stddev = F.sqrt(mean * (1 - mean) / (concentration + 1))
    skew_term = (z * z - 1) * (1 - 2 * mean) / (3 * (concentration + 2))
    return F.greatest(F.least(mean - z * stddev + skew_term, mean), F.lit(0.0))


def _posterior(prior_strength: float) -> dict[str, Column]:
    """Return a child's posterior mean (``bad_share``) and effective sample size (``evidence``).

    The prior mean is itself an estimate, so its variance is propagated to the child according to the prior's weight.
    Otherwise a strong prior would give a new domain with one labelled page an effective sample size of a thousand.
    """
    total_count = F.col("labelled") + prior_strength
    prior_weight = prior_strength / total_count
    return {
        "bad_share": (F.col("bad") + prior_strength * F.col("prior.bad_share"))
        / total_count,
        "evidence": 1
        / (1 / total_count + prior_weight * prior_weight / F.col("prior.evidence")),
    }


def _normalise_host(host: Column) -> Column:
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")


def _extract_domain_hierarchy(
    site: Column, compound_suffixes: Sequence[str]
) -> dict[str, Column]:
    """Derive the hierarchy columns from the longest matching suffix, falling back to the last DNS label.

    Each IP address is its own domain under a shared placeholder suffix.
    """
    suffix = F.substring_index(site, ".", -1)
    domain = F.substring_index(site, ".", -2)
    for num_labels in sorted({name.count(".") + 1 for name in compound_suffixes}):
        candidate_suffix = F.substring_index(site, ".", -num_labels)
        is_listed = candidate_suffix.isin(
            [name for name in compound_suffixes if name.count(".") + 1 == num_labels]
        )
        suffix = F.when(is_listed, candidate_suffix).otherwise(suffix)
        domain = F.when(
            is_listed, F.substring_index(site, ".", -num_labels - 1)
        ).otherwise(domain)
    is_ip_address = site.rlike(r"^(\[.*\]|[\d.]+)\z")
    return {
        "domain": F.when(is_ip_address, site).otherwise(domain),
        "suffix": F.when(is_ip_address, "(address)").otherwise(suffix),
        "crawl": F.lit(""),
    }


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.pattern), rule.verdict != "block", rule.pattern),
    )
    matches = [
        F.when(
            rule.fits(host, path), F.struct(F.lit(rule.pattern), F.lit(rule.verdict))
        )
        for rule in sorted_rules
    ]
    return F.coalesce(*matches, F.lit(None)).cast(
        "struct<pattern:string,verdict:string>"
    )
