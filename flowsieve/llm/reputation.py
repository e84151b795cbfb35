"""Filter URLs by explicit rules and by the record of their hosts, with built-in expressions only.

A host's share of bad pages has a beta prior. Its mean is what the other hosts of the registered
domain suggest, which is in turn shrunk towards the other domains of the suffix and then towards
all pages. The strength of each level's prior is estimated from how much its members differ
(empirical Bayes, by the method of moments). So one bad page does not condemn a host, while a new
host of a thoroughly bad domain is blocked unseen.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from statistics import NormalDist
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.frames import unpack_row, pack_row
from flowsieve.llm.skew import lookup_join
from flowsieve.runtime import materialize

# Public suffixes of two labels, such as co.uk and com.au. Any other suffix is the last label.
TWO_LABEL_SUFFIX = r"(ac|co|com|edu|go|gov|ne|net|or|org)\.[a-z]{2}"

# Words of gambling, pharmacy and adult spam.
SPAM_WORDS = (
    "bets",
    "betting",
    "casino",
    "jackpot",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)

# A prior counts as this many pages at least and at most.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


class UrlRule(NamedTuple):
    """A verdict on the URLs of a host and its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


def split_url(url: Column | str) -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path. Both are empty for null or without ://."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)([^?#]*)", part)
        for part in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def contains_spam_words(
    html: Column | str, words: Sequence[str] = SPAM_WORDS
) -> Column:
    """A weak label for pages that nobody has judged: whether one of the words occurs."""
    choices = "|".join(rf"\Q{word}\E" for word in words)
    return F.regexp_like(html, F.lit(rf"(?i)\b(?:{choices})\b"))


def _parse_domain_and_suffix(host: Column) -> dict[str, Column]:
    """User, port and a final dot do not count. An IP address is its own domain, without suffix."""
    name = F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")
    last_one, last_two, last_three = (
        F.substring_index(name, ".", -count) for count in (1, 2, 3)
    )
    is_address = name.rlike(r"\A(\[|[0-9.]+\z)")
    is_long = last_two.rlike(rf"\A{TWO_LABEL_SUFFIX}\z")
    return {
        "domain": F.when(is_address, name)
        .when(is_long, last_three)
        .otherwise(last_two),
        "suffix": F.when(is_address, "").when(is_long, last_two).otherwise(last_one),
    }


def _estimate_prior_strength(members: DataFrame) -> float:
    """How many pages a prior is worth, given how far true rates stray from their prior means."""
    n = F.col("n_labelled")
    bad = F.col("n_bad")
    mean = F.col("prior_mean")
    # This is unbiased for (true rate - mean)^2, as it leaves the binomial noise out.
    squared_gap = bad / n * ((bad - 1) / (n - 1) - 2 * mean) + mean * mean
    seen, most = (
        members.filter(n > 1).agg(F.sum(squared_gap), F.sum(mean * (1 - mean))).first()
    )
    if seen is None:
        return _WEAKEST_PRIOR
    strength = most / seen - 1 if seen > 0 else _STRONGEST_PRIOR
    return min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR)


def _with_priors(members: DataFrame) -> DataFrame:
    """Give members a prior from their ``parent``, without their own pages, which count later."""
    parent = F.col("parent")
    others_bad = (
        parent["n_bad"] - F.col("n_bad") + parent["strength"] * parent["prior_mean"]
    )
    others = parent["n_labelled"] - F.col("n_labelled") + parent["strength"]
    centred = members.withColumn("prior_mean", others_bad / others).drop("parent")
    return centred.withColumn("strength", F.lit(_estimate_prior_strength(centred)))


def host_reputation(
    pages: DataFrame, bad: Column | str, url: str = "url", confidence: float = 0.95
) -> DataFrame:
    """One row per ``host``, from the outcome ``bad`` of its pages: true, false or null if unknown.

    It has ``domain``, ``suffix``, ``n_labelled``, ``n_bad``, the posterior mean ``bad_rate``, and
    ``bad_rate_floor``, which the rate exceeds with that confidence by the normal approximation.
    """
    outcome = (F.col(bad) if isinstance(bad, str) else bad).cast("boolean")
    hosts = materialize(
        pages.select(split_url(url)[0].alias("host"), outcome.alias("bad"))
        .groupBy("host")
        .agg(F.count("bad").alias("n_labelled"), F.count_if("bad").alias("n_bad"))
        .withColumns(_parse_domain_and_suffix(F.col("host")))
    )
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("n_labelled", "n_bad")
    ]
    everything = hosts.agg(*totals).first().asDict() | {
        "prior_mean": 0.5,
        "strength": 2.0,
    }
    top = F.struct(*(F.lit(value).alias(name) for name, value in everything.items()))

    def below(
        parents: DataFrame, level: str, members: DataFrame, own: str
    ) -> DataFrame:
        records = parents.select(level, F.struct(*everything).alias("parent"))
        return _with_priors(lookup_join(members, records, level, own))

    suffixes = _with_priors(
        hosts.groupBy("suffix").agg(*totals).withColumn("parent", top)
    )
    by_domain = hosts.groupBy("domain").agg(F.min("suffix").alias("suffix"), *totals)
    judged = below(
        below(suffixes, "suffix", by_domain, "domain"), "domain", hosts, "host"
    )

    evidence = F.col("strength") + F.col("n_labelled")
    rate = (F.col("strength") * F.col("prior_mean") + F.col("n_bad")) / evidence
    margin = NormalDist().inv_cdf(confidence) * F.sqrt(
        rate * (1 - rate) / (evidence + 1)
    )
    return judged.select(
        *("host", "domain", "suffix", "n_labelled", "n_bad"),
        rate.alias("bad_rate"),
        F.greatest(rate - margin, F.lit(0.0)).alias("bad_rate_floor"),
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits. Blocking wins a tie."""
    fitting = []
    ranked = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    )
    for verdict, host, path in ranked:
        in_host = F.concat(F.lit("."), "host").endswith(f".{host.lower()}")
        found = F.struct(
            F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")
        )
        fitting.append(F.when(in_host & F.col("path").startswith(path), found))
    return F.coalesce(
        *fitting, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame,
    bad: Column | str,
    rules: Sequence[UrlRule] = (),
    *,
    key: str = "page_id",
    url: str = "url",
    max_bad_rate: float = 0.3,
    confidence: float = 0.95,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_floor``.

    The longest fitting rule gives the verdict, ``allow`` or ``block``. Without one, a page is
    blocked if the floor of its :func:`host_reputation` exceeds ``max_bad_rate``.

    Null and malformed URLs share the empty host. Without any outcome only rules block. Repeated
    rows count each time. ``key`` may be null or repeat; it only spreads a hot host's pages over
    tasks. Results replace columns of their name, and no rows give no rows.
    """
    host, path = split_url(url)
    rows = pages.select(
        pack_row(), F.col(key).alias("id"), host.alias("host"), path.alias("path")
    )
    rates = ("bad_rate", "bad_rate_floor")
    hosts = host_reputation(pages, bad, url, confidence).select("host", *rates)
    by_record = F.when(F.col("bad_rate_floor") > max_bad_rate, "block").otherwise(
        "allow"
    )
    ruled = lookup_join(rows, hosts, "host", "id").withColumn(
        "ruling", _match_longest_rule(rules)
    )
    verdicts = {
        "rule": F.col("ruling.rule"),
        "verdict": F.coalesce("ruling.verdict", by_record),
    }
    return unpack_row(
        ruled.withColumns(verdicts), "host", "path", "rule", "verdict", *rates
    )
