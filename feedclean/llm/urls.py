"""Allow or block pages using host and path rules and a URL blocklist of any size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedclean.llm.bloom import BlockedBloomFilter
from feedclean.llm.corpus import ascii_lower, saved
from feedclean.operators.joins import join_lookup

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_AUTHORITY_PATH_AND_QUERY = (
    r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?#]*)([^?#]*)\??([^#]*)"
)

# Query parameters that only track the traffic source and do not identify the page.
_TRACKING_PARAMETER = r"(?i)^(utm_\w+|fbclid|gclid|msclkid)(=|$)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a ``path`` prefix on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        host_suffix = ascii_lower(F.lit(f".{self.host}"))
        return F.concat(F.lit("."), host).endswith(host_suffix) & path.startswith(
            self.path
        )


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Strips the scheme, user info, ``www.``, ports 80 and 443, repeated and trailing slashes,
    tracking parameters and the fragment. Lowercases the host and sorts the query parameters.
    """
    authority, path, query = (
        F.regexp_extract(F.trim(url), _AUTHORITY_PATH_AND_QUERY, group)
        for group in (1, 2, 3)
    )
    host = F.regexp_replace(
        F.lower(authority), r"^(.*@)?(www\.)?|\.?(:(80|443)?)?$", ""
    )
    parameters = F.filter(
        F.split(query, "&"), lambda p: (p != "") & ~p.rlike(_TRACKING_PARAMETER)
    )
    return F.concat(
        F.nullif(host, F.lit("")),
        F.regexp_replace(path, "/(?=/|$)", ""),
        F.regexp_replace(
            F.array_join(F.sort_array(parameters), "&"), "(?s)^(?=.)", "?"
        ),
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict == ALLOW, rule.name)
    )
    matches = (
        F.when(
            rule.fits(F.col("host"), F.col("path")), F.lit([rule.name, rule.verdict])
        )
        for rule in ranked
    )
    return F.coalesce(*matches, F.lit(None).cast("array<string>"))


def _with_blocklist_flag(
    pages: DataFrame, blocklist: DataFrame, **bloom_options: float
) -> DataFrame:
    """Add ``is_listed``. Only Bloom filter hits are shuffled for the exact check."""
    blocklist = saved(
        blocklist.select(canonical_url(F.col("url")).alias("canonical")).distinct()
    )
    bloom = BlockedBloomFilter.of(blocklist, "canonical", **bloom_options)
    probed = bloom.probe(pages, "canonical", "is_listed")
    candidates = saved(probed.where("is_listed").drop("is_listed"))
    lookup_keys = candidates.select("canonical").distinct().hint("shuffle_hash")
    confirmed = saved(
        blocklist.join(lookup_keys, "canonical").withColumn("is_listed", F.lit(True))
    )
    checked = join_lookup(candidates, confirmed, "canonical", "left").fillna(
        {"is_listed": False}
    )
    return probed.where("not is_listed").unionByName(checked)


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    keys: Sequence[str] = ("page_id",),
    **bloom_options: float,
) -> DataFrame:
    """Classify each page's ``url`` by the longest matching rule, falling back to the blocklist.

    ``blocklist`` has a ``url`` column, matched on ``canonical_url``. Returns one row per input row
    with its ``keys``, ``host``, ``path``, ``rule`` (null if none matches), ``verdict``,
    ``canonical`` and ``is_listed``. Block rules take precedence over allow rules of equal length.
    ``bloom_options`` are passed to ``BlockedBloomFilter.of`` and never affect the result, because
    an exact join removes false positives.

    The host is everything between the first ``://`` and the path, ASCII-lowercased. A null URL, or
    one without ``://``, has an empty host and path. Null and duplicate blocklist entries are
    ignored, as are any other columns in either table.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    parsed = pages.select(
        F.struct(*keys).alias("keys"),
        ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        canonical_url(url).alias("canonical"),
    )
    blocklist_verdict = F.when(F.col("is_listed"), BLOCK).otherwise(ALLOW)
    return (
        _with_blocklist_flag(parsed, blocklist, **bloom_options)
        .withColumn("best", _longest_matching_rule(rules))
        .select(
            "keys.*",
            "host",
            "path",
            F.col("best")[0].alias("rule"),
            F.coalesce(F.col("best")[1], blocklist_verdict).alias("verdict"),
            "canonical",
            "is_listed",
        )
    )
