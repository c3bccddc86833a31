"""Allow and block decisions for web addresses, by rules and by a list of addresses.

Rules name a host and the start of a path. Addresses without a rule are looked up in the list of
blocked ones: a filter of fixed size, blocks of 512 bits with one bit in each of their eight words
for a listed address, lets nearly all others pass without a shuffle, and a join with the
list itself decides about the rest, so a chance hit in the filter blocks nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_BLOCKS = 1 << 17  # 8 MB of filter bits
ADDRESSES_IN_BLOCK = 32
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Applies to ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str  # allow or block

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """Between the first :// and the next / ? # or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """From the host's end up to ? # or the end; empty if there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One form for addresses of the same page.

    Drops scheme, www., fragment, tracking parameters and a slash at the end; null without a host.
    """
    host = F.regexp_replace(host_of(url), r"^www\.|:(80|443)$", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    query = F.array_sort(F.filter(F.split(query, "&"), lambda p: ~p.rlike(r"^($|utm_|ref=|fbclid=|gclid=)")))
    page = F.concat(host, F.regexp_replace(path_of(url), "/+$", ""), F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))
    return F.when(host != "", page)


def _bits(key: Column) -> list[Column]:
    more = F.xxhash64(key, F.lit("bits"))
    return [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(more, 6 * k).bitwiseAND(63).cast("int")) for k in range(8)]


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def bloom_blocks(listed: DataFrame, key: str, blocks: int) -> DataFrame:
    """The filter as a table: ``block`` and its words w0 to w7; blocks without any address are left out."""
    words = [F.bit_or(bit).alias(f"w{k}") for k, bit in enumerate(_bits(F.col(key)))]
    return listed.groupBy(_block(F.col(key), blocks).alias("block")).agg(*words)


def judge_urls(pages: DataFrame, listed: DataFrame, rules: tuple[Rule, ...], url: str = "url") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to each page.

    Of the rules that apply the longest decides. Without one ``rule`` is null, and an address whose canonical form
    is that of a row of ``listed`` (column url) is blocked, any other allowed, null and malformed ones
    among them. Columns of these names are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict", "canonical", "listed")
    pages = pages.withColumn("host", host_of(F.col(url))).withColumn("path", path_of(F.col(url)))
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        name, verdict = F.when(fits, rule.name).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    pages = pages.withColumn("rule", name).withColumn("verdict", verdict)

    listed = listed.select(canonical(F.col("url")).alias("canonical")).where("canonical IS NOT NULL").distinct()
    blocks = min(MOST_BLOCKS, max(1, listed.count() // ADDRESSES_IN_BLOCK))
    words = F.broadcast(bloom_blocks(listed, "canonical", blocks))  # at most MOST_BLOCKS rows of nine numbers
    open_ = pages.where("rule IS NULL").withColumn("canonical", canonical(F.col(url)))
    open_ = open_.withColumn("block", _block(F.col("canonical"), blocks)).join(words, "block", "left")
    maybe = F.coalesce(F.reduce(F.array(*[F.col(f"w{k}").bitwiseAND(b) != 0 for k, b in enumerate(_bits(F.col("canonical")))]), F.lit(True), lambda a, b: a & b), F.lit(False))
    open_ = open_.withColumn("maybe", maybe & F.col("canonical").isNotNull())
    hits = open_.where("maybe").join(listed.withColumn("listed", F.lit(True)), "canonical", "left")
    columns = [c for c in pages.columns if c != "verdict"]
    return (
        pages.where("rule IS NOT NULL").select(*columns, "verdict")
        .union(open_.where("NOT maybe").select(*columns, F.lit("allow")))
        .union(hits.select(*columns, F.when(F.col("listed"), "block").otherwise("allow")))
    )
