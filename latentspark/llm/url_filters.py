"""Allowing and blocking URLs: listed rules first, then rules mined from all URLs."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latentspark.llm.common import lower_ascii, stored

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.8
VERDICT_MARK = "="


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, A-Z in lower case; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Host labels, path segments (runs of digits as ``#``) and names of query parameters."""
    def marked(mark: str, parts: Column) -> Column:
        return F.transform(F.filter(parts, lambda x: x != ""), lambda x: F.concat(F.lit(mark), x))

    query = F.coalesce(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), F.lit(""))
    names = F.transform(F.split(query, "&"), lambda x: F.substring_index(x, "=", 1))
    return F.array_sort(F.array_distinct(F.concat(
        marked("host:", F.split(host, r"\.")), marked("path:", F.split(F.regexp_replace(path, r"\d+", "#"), "/")), marked("query:", names))))


def listed_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule ``(host/path, verdict)`` that fits, as a struct, else null. A rule fits its
    host and all subdomains where the path starts with the rule's."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Association rules from tokens to a verdict: ``tokens, verdict, confidence, support``.

    ``labelled`` has ``tokens`` and ``verdict``; rows with a null verdict make every rule that fits
    them less sure. A rule is left out when one with a token less is
    at least as sure of the same verdict.
    """
    baskets = labelled.select(F.concat("tokens", F.array_compact(F.array(F.concat(F.lit(VERDICT_MARK), "verdict")))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = stored(model.associationRules
                   .where(F.col("consequent")[0].startswith(VERDICT_MARK))
                   .where(~F.exists("antecedent", lambda x: x.startswith(VERDICT_MARK)))
                   .select(F.array_sort("antecedent").alias("tokens"), F.substring(F.col("consequent")[0], 2, 1 << 30).alias("verdict"),
                           "confidence", "support"), "mined-rules")
    shorter = rules.select(F.col("tokens").alias("less"), F.col("verdict").alias("same"), F.col("confidence").alias("sure"))
    needless = (rules.where(F.size("tokens") > 1)
                .select("tokens", "verdict", "confidence", F.explode(F.transform("tokens", lambda x: F.array_remove("tokens", x))).alias("part"))
                .join(shorter, (F.col("part") == F.col("less")) & (F.col("verdict") == F.col("same")) & (F.col("sure") >= F.col("confidence")))
                .select("tokens", "verdict").distinct())
    return rules.join(needless, ["tokens", "verdict"], "left_anti")


def filter_urls(pages: DataFrame, rules: list[tuple[str, str]], url: str = "url", default: str = "allow",
                min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (added or replaced).

    URLs that a listed rule fits get its verdict and serve as labels: frequent combinations of
    tokens that nearly always go with one verdict, among all URLs, become rules for the others. URLs
    without a label count against every verdict. The surest
    mined rule decides (then the better supported, then ``block``); without any, ``default`` does.
    A null url, or one without ``://``, has an empty host and path.
    """
    address = F.col(url)
    host, path = url_host(address), url_path(address)
    row = F.struct(*[F.col(f"`{c}`") for c in pages.columns])
    judged = pages.select(row.alias("_row"), host.alias("host"), path.alias("path"),
                          F.coalesce(url_tokens(address, host, path), F.array().cast("array<string>")).alias("tokens"))
    judged = judged.withColumn("listed", listed_rule(F.col("host"), F.col("path"), rules))
    mined = mine_rules(judged.select("tokens", "listed.verdict"), min_support, min_confidence)

    # Inverted index: each mined rule stands under its rarest token.
    heads = mined.select("tokens", F.explode("tokens").alias("token"))
    common = heads.groupBy("token").count()
    index = (heads.join(common, "token").groupBy("tokens").agg(F.min_by("token", F.struct("count", "token")).alias("token"))
             .join(mined, "tokens").withColumnRenamed("tokens", "needed"))
    index = stored(index.select("token", "needed", "verdict", "confidence", "support"), "rule-index")
    open_sets = judged.where("listed is null").select("tokens").distinct()
    decided = (open_sets.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
               .where(F.size(F.array_except("needed", "tokens")) == 0)
               .groupBy("tokens").agg(F.max_by("verdict", F.struct("confidence", "support", "verdict")).alias("mined")))
    made = {"host", "path", "rule", "verdict"}
    return (judged.join(stored(decided, "decided-tokens"), "tokens", "left")
            .select(*[F.col("_row")[c].alias(c) for c in pages.columns if c.lower() not in made],
                    "host", "path", F.col("listed.rule").alias("rule"),
                    F.coalesce("listed.verdict", "mined", F.lit(default)).alias("verdict")))
