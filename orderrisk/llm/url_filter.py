"""URL filtering by host and path rules, and by language models where no rule fits.

URLs that a rule accepts or rejects teach two character models of variable
order. Each predicts a character after up to ``order`` characters before it
and mixes in shorter contexts the more, the less it has seen the longer one.
Other URLs are judged by the length-normalised difference of their two
log-likelihoods, cut where rules and models agree best on URLs kept from
training.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderrisk.llm.common import best_cut, map_texts

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """Fits a host with all its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, number sign
    or the end, with A-Z lower-cased; empty without it."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark, number sign or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: list[UrlRule], field: str) -> Column:
    """``field`` of the longest rule that fits, or null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        out = F.when(fits, F.lit(getattr(rule, field))).otherwise(out)
    return out


class CharacterModel:
    """Counts of the bytes that follow each context of up to ``order`` bytes."""

    def __init__(self, texts: list[bytes], order: int):
        self.order = order
        self.following: dict[bytes, dict[int, int]] = defaultdict(lambda: defaultdict(int))
        for text in texts:
            text = b"\n" + text + b"\n"
            for i in range(1, len(text)):
                for start in range(max(0, i - order), i + 1):
                    self.following[text[start:i]][text[i]] += 1
        self.following = {context: dict(seen) for context, seen in self.following.items()}
        self.totals = {context: sum(seen.values()) for context, seen in self.following.items()}

    def log_likelihood(self, text: bytes) -> float:
        text = b"\n" + text + b"\n"
        total = 0.0
        for i in range(1, len(text)):
            chance = 1 / 256
            for start in range(i, max(0, i - self.order) - 1, -1):
                seen = self.following.get(text[start:i])
                if seen is None:
                    break
                n = self.totals[text[start:i]]
                chance = (seen.get(text[i], 0) + len(seen) * chance) / (n + len(seen))
            total += math.log(chance)
        return total


@dataclass
class UrlModel:
    accepted: CharacterModel
    rejected: CharacterModel
    cut: float = 0.0

    def difference(self, url: bytes) -> float:
        """For each byte of a URL, how much likelier it is among accepted ones."""
        return (self.accepted.log_likelihood(url) - self.rejected.log_likelihood(url)) / (len(url) + 1)


def fit_urls(judged: DataFrame, order: int = 5, max_rows: int = 20_000) -> UrlModel:
    """Learn from ``judged`` (url, verdict), from about ``max_rows`` different
    URLs at most. A quarter of them is kept to find the cut. URLs of one
    verdict only leave the cut at 0."""
    urls = judged.where(F.col("url").isNotNull() & F.col("verdict").isNotNull()).distinct()
    share = min(1.0, max_rows / max(urls.count(), 1))
    part = F.pmod(F.xxhash64("url"), F.lit(1_000_000))
    rows = [(r["url"].encode(), r["verdict"] == ALLOW, r["part"] % 4 == 0) for r in urls.withColumn("part", part)
            .where(F.col("part") < math.ceil(share * 1_000_000)).orderBy("url").collect()]
    model = UrlModel(*(CharacterModel([u for u, allowed, kept in rows if allowed == side and not kept], order)
                       for side in (True, False)))
    seen = [(model.difference(u), int(allowed)) for u, allowed, kept in rows if kept]
    if len({label for _, label in seen}) == 2:
        model.cut = best_cut(seen)[0]
    return model


def filter_urls(pages: DataFrame, rules: list[UrlRule], id_col: str = "page_id", url_col: str = "url",
                order: int = 5, max_rows: int = 20_000) -> DataFrame:
    """(id, host, path, rule, verdict, difference) for every row of ``pages``.

    ``rule`` is the longest one that fits, else null and the verdict is the
    models'. Null URLs and those without ``://`` have an empty host and path,
    so no rule fits them; a null is judged as an empty URL.
    """
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    judged = pages.select(F.col(url_col).alias("url"), longest_rule(host, path, rules, "verdict").alias("verdict"))
    model = fit_urls(judged, order, max_rows)
    shared = pages.sparkSession.sparkContext.broadcast(model)
    keyed = pages.select(F.struct(F.col(id_col).alias("id"), host.alias("host"), path.alias("path")).alias("page"),
                         F.col(url_col).alias("url"))
    rated = map_texts(keyed, "page", "url", "difference double", lambda url: (shared.value.difference(url),))
    host, path = F.col("page.host"), F.col("page.path")
    by_model = F.when(F.col("difference") >= model.cut, ALLOW).otherwise(BLOCK)
    return rated.select(F.col("page.id").alias(id_col), host.alias("host"), path.alias("path"),
                        longest_rule(host, path, rules, "name").alias("rule"),
                        F.coalesce(longest_rule(host, path, rules, "verdict"), by_model).alias("verdict"), "difference")
