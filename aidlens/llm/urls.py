"""Filter web pages by URL, applying explicit rules first and falling back to host reputation.

Most hosts have few or no labelled pages, so their bad-page rate is estimated by empirical Bayes.
A host's prior is a beta distribution centred on the estimate for its registered domain, a domain's is
centred on its suffix, and a suffix's on the whole crawl. The prior strength is fitted per level from
the variance between that level's groups.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
)

from aidlens.operators.joins import skew_aware_join
from aidlens.workspace import materialize

# Common two-label public suffixes. For any other host, the suffix is its last label.
COMPOUND_SUFFIXES = (
    "ac.jp",
    "ac.uk",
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
    "edu.au",
    "gov.au",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_IP_ADDRESS = r"^([0-9.]+|\[.*\])$"

# Limits on prior strength, in pseudo-counts of labelled pages, so that enough evidence always outweighs the prior.
_WEAKEST_PRIOR, _FIRMEST_PRIOR = 2.0, 1000.0


class Rule(NamedTuple):
    """An allow or block rule for paths that start with ``path`` on ``host`` and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlFilter:
    """Classifies pages by the longest match in ``rules`` (block wins ties), falling back to host reputation.

    A host is blocked if its bad-page rate exceeds ``max_bad_share`` with a posterior probability of at
    least ``confidence``. ``outcomes`` has the columns ``url`` and ``bad``, where null means unlabelled;
    duplicate rows are each counted. If there are no labels, no host is blocked. A URL that is null or
    lacks ``://`` gets an empty host and path, and the empty host is scored like any other.
    """

    rules: Sequence[Rule] = ()
    max_bad_share: float = 0.5
    confidence: float = 0.95
    suffixes: Sequence[str] = COMPOUND_SUFFIXES

    def judge(self, pages: DataFrame, outcomes: DataFrame) -> DataFrame:
        """Return each row's ``page_id``, ``host``, ``path``, nullable ``rule``, ``verdict`` and host statistics."""
        parsed = pages.select(
            "page_id", _extract_host().alias("host"), _extract_url_part(2).alias("path")
        )
        unlabelled = pages.select("url", lit(None).cast("boolean").alias("bad"))
        reputation = self.reputation(
            outcomes.select("url", col("bad").cast("boolean")).union(unlabelled)
        )
        scored = skew_aware_join(parsed, reputation, ["host"], "left").withColumn(
            "rule", self._longest_rule()
        )
        host_verdict = when(
            col("bad_share_bound") > self.max_bad_share, "block"
        ).otherwise("allow")
        return scored.select(
            *parsed.columns,
            col("rule.name").alias("rule"),
            coalesce("rule.verdict", host_verdict).alias("verdict"),
            "labelled_pages",
            "bad_share",
            "bad_share_bound",
        )

    def reputation(self, outcomes: DataFrame) -> DataFrame:
        """Compute label counts, posterior mean ``bad_share`` and lower bound ``bad_share_bound`` per ``host``."""
        host_counts = outcomes.groupBy(_extract_host().alias("host")).agg(
            F.count("bad").alias("labelled_pages"), count_if("bad").alias("bad_pages")
        )
        hosts = materialize(host_counts.withColumns(self._ancestors()))
        sums = [F.sum(name).alias(name) for name in ("labelled_pages", "bad_pages")]
        num_labelled, num_bad = (total or 0 for total in hosts.agg(*sums).first())

        posteriors = _with_beta_posterior(
            hosts.groupBy("suffix")
            .agg(*sums)
            .withColumn("prior", lit((num_bad + 0.5) / (num_labelled + 1)))
        )
        for counts, parent_key in (
            (hosts.groupBy("suffix", "domain").agg(*sums), "suffix"),
            (hosts, "domain"),
        ):
            priors = posteriors.select(parent_key, col("bad_share").alias("prior"))
            posteriors = _with_beta_posterior(
                skew_aware_join(counts, priors, [parent_key], "left")
            )
        lower_bound = beta_lower_bound(col("alpha"), col("beta"), self.confidence)
        return posteriors.select(
            *hosts.columns, "bad_share", lower_bound.alias("bad_share_bound")
        )

    def _ancestors(self) -> dict[str, Column]:
        """Extract a host's ``domain`` and ``suffix``, ignoring userinfo and port. An IP address is its own domain."""
        hostname = regexp_replace("host", r"^.*@|\.?(:[0-9]*)?$", "")
        suffix_depth = lit(1)
        for num_labels in sorted({suffix.count(".") + 1 for suffix in self.suffixes}):
            suffixes = [
                suffix
                for suffix in self.suffixes
                if suffix.count(".") + 1 == num_labels
            ]
            suffix_depth = when(
                substring_index(hostname, ".", -num_labels).isin(suffixes), num_labels
            ).otherwise(suffix_depth)

        def get_last_labels(count: Column) -> Column:
            return call_function("substring_index", hostname, lit("."), -count)

        is_ip_address = hostname.rlike(_IP_ADDRESS)
        return {
            "domain": when(is_ip_address, hostname).otherwise(
                get_last_labels(suffix_depth + 1)
            ),
            "suffix": when(is_ip_address, "").otherwise(get_last_labels(suffix_depth)),
        }

    def _longest_rule(self) -> Column:
        rule_matches = [
            when(
                concat(lit("."), "host").endswith(f".{rule.host.lower()}")
                & col("path").startswith(rule.path),
                struct(
                    lit(rule.host + rule.path).alias("name"),
                    lit(rule.verdict).alias("verdict"),
                ),
            )
            for rule in sorted(
                self.rules,
                key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block"),
            )
        ]
        return coalesce(
            *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
        )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Estimate the ``1 - confidence`` quantile of a beta distribution with Paulson's cube-root approximation.

    The approximation fails for ``beta`` below 0.5, so it is clamped to 0.5, which can only lower the bound.
    """
    z = NormalDist().inv_cdf(confidence)
    beta = greatest(beta, lit(0.5))
    a, b = 1 / (9 * alpha), 1 / (9 * beta)
    spread = sqrt((1 - a) ** 2 * b + (1 - b) ** 2 * a - a * b * z**2)
    odds = (
        alpha
        / beta
        * (((1 - a) ** 2 - a * z**2) / ((1 - a) * (1 - b) + z * spread)) ** 3
    )
    return when(1 - a > z * sqrt(a), odds / (1 + odds)).otherwise(0.0)


def _extract_host() -> Column:
    return translate(_extract_url_part(1), ascii_uppercase, ascii_lowercase)


def _extract_url_part(group: int) -> Column:
    return coalesce(regexp_extract("url", _HOST_AND_PATH, group), lit(""))


def _with_beta_posterior(counts: DataFrame) -> DataFrame:
    """Add the beta posterior for each group in a hierarchy level, given its counts and ``prior`` mean.

    A beta-binomial count over ``n`` trials has ``1 + (n - 1) / (strength + 1)`` times the binomial
    variance, so the prior strength is estimated from the overdispersion of the whole level.
    """
    counts = materialize(counts)
    excess_var, scale = (
        counts.filter("labelled_pages > 1")
        .selectExpr(
            "sum(try_divide(pow(bad_pages - labelled_pages * prior, 2), labelled_pages * prior * (1 - prior)) - 1)",
            "sum(labelled_pages - 1)",
        )
        .first()
    )
    strength = (
        min(max(scale / excess_var - 1, _WEAKEST_PRIOR), _FIRMEST_PRIOR)
        if (excess_var or 0) > 0
        else _FIRMEST_PRIOR
    )
    return counts.selectExpr(
        "*",
        f"bad_pages + {strength}D * prior as alpha",
        f"labelled_pages - bad_pages + {strength}D * (1 - prior) as beta",
        "alpha / (alpha + beta) as bad_share",
    )
