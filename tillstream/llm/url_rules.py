"""Filters URLs by a short list of hosts and paths and, where the list is silent, by association rules.

The URLs that the list judges serve as labels.  FP-growth finds combinations of URL tokens that mostly go with one
verdict; those with enough support and confidence become rules.  Tokens that only occur together, like the words of a
long path, are one item there, as FP-growth's work doubles with each item that many URLs share.  Each rule is indexed by
its rarest item, so a URL is only compared with rules that share it.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tillstream.llm.tables import kept, table

#: Verdicts for hosts with all their subdomains, below a path.
LISTED = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_parts(urls: DataFrame) -> DataFrame:
    """Adds host (A-Z in lower case), path and tokens; all are empty without a URL or a ``://`` in it.

    Tokens are the distinct words of the host and, marked by a slash, of the path; words without a letter are left out.
    """
    part = "coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', {}), '')"
    split = urls.withColumn("host", F.expr(f"translate({part.format(1)}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')")).withColumn("path", F.expr(part.format(2)))
    words = r"concat(regexp_extract_all(host, '[^.:@_-]+', 0), transform(regexp_extract_all(lower(path), '[\\p{L}\\p{N}]+', 0), w -> concat('/', w)))"
    return split.withColumn("tokens", F.expr(f"array_distinct(filter({words}, w -> w rlike '\\\\p{{L}}'))"))


def judged_by_list(parts: DataFrame, listed: dict[str, str]) -> DataFrame:
    """Adds rule, the longest entry of ``listed`` that fits host and path, or null."""
    rule = F.lit(None).cast("string")
    for entry in sorted(listed, key=len):
        host, slash, path = entry.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        rule = F.when(fits, entry).otherwise(rule)
    return parts.withColumn("rule", rule)


def _items(sets: DataFrame, least: float) -> DataFrame:
    """(token, item) for tokens in at least ``least`` sets; those in exactly the same sets are one item, named by the first.

    Few tokens can be so frequent, so the table is small whatever the number of sets.
    """
    each = sets.select(F.explode("tokens").alias("token"), F.xxhash64(*sets.columns).alias("place"))
    places = each.groupBy("token").agg(F.count("*").alias("times"), F.sum(F.col("place").cast("decimal(38,0)")).alias("sum"), F.bit_xor("place").alias("mix"))
    same = Window.partitionBy("times", "sum", "mix")
    return kept(places.filter(F.col("times") >= least).select("token", F.min("token").over(same).alias("item")), "url-items")


def _with_items(sets: DataFrame, items: DataFrame) -> DataFrame:
    """Adds known, the frequent tokens of each distinct set with their items, and items."""
    each = sets.withColumn("token", F.explode("tokens")).join(F.broadcast(items), "token", "left")
    known = F.sort_array(F.collect_set(F.when(F.col("item").isNotNull(), F.struct("item", "token"))))
    return each.groupBy(sets.columns).agg(known.alias("known")).withColumn("items", F.array_distinct("known.item"))


def _matches(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Every set of items with each rule whose items it holds."""
    return sets.withColumn("key", F.explode("items")).join(rules, "key").filter("size(array_except(antecedent, items)) = 0")


def association_rules(labelled: DataFrame, min_support: float, min_count: int, min_confidence: float) -> tuple[DataFrame, DataFrame]:
    """Learns rules (antecedent, verdict, confidence, support, key) from ``labelled`` (tokens, verdict, origin).

    Also returns the items (token, item) that the antecedents consist of.  Repeated combinations count once.  A rule
    whose examples all have the same origin would only restate it, so rules need two.
    """
    sets = kept(labelled.filter("size(tokens) > 0").distinct(), "labelled-urls")
    total = max(sets.count(), 1)
    support = min(max(min_support, min_count / total), 1.0)
    items = _items(sets, support * total)
    sets = kept(_with_items(sets, items), "labelled-urls")
    model = FPGrowth(minSupport=support, minConfidence=min_confidence).fit(sets.selectExpr("concat(items, array(concat('=', verdict))) items"))
    found = model.associationRules.filter("startswith(consequent[0], '=')").selectExpr("antecedent", "substring(consequent[0], 2) verdict", "confidence", "support")
    alone = model.freqItemsets.filter("size(items) = 1").selectExpr("items[0] key", "freq")
    rarest = found.withColumn("key", F.explode("antecedent")).join(alone, "key").groupBy(found.columns).agg(F.min_by("key", F.struct("freq", "key")).alias("key"))
    rules = kept(rarest, "url-rules")
    origins = _matches(sets.select("items", "origin"), rules).groupBy(rules.columns).agg(F.count_distinct("origin").alias("origins"))
    return kept(origins.filter("origins > 1").drop("origins"), "url-rules"), items


def url_verdicts(urls: DataFrame, listed: dict[str, str], min_support: float = 0.005, min_count: int = 5, min_confidence: float = 0.9) -> DataFrame:
    """Adds host, path, rule, verdict, matched and confidence to every row of ``urls`` (url).

    ``listed`` maps entries like ``example.org/shop/`` to "block" or "allow"; an entry holds for its host and all
    subdomains below its path, and the longest wins.  For other URLs the most confident association rule decides, then
    the one with the most support; ``matched`` holds its tokens.  Without one, a URL is allowed.

    Rows without a URL have an empty host and path and are allowed.  Repeated rows all stay.  If the list judges no URL,
    there are no association rules.
    """
    names = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict", "matched", "confidence", "tokens")]
    parts = judged_by_list(url_parts(urls.select(names)), listed)
    verdict = F.lit(None).cast("string")
    for entry, outcome in listed.items():
        verdict = F.when(F.col("rule") == entry, outcome).otherwise(verdict)
    judged = parts.withColumn("listed", verdict)
    rules, items = association_rules(judged.filter("rule is not null").selectExpr("tokens", "listed verdict", "rule origin"), min_support, min_count, min_confidence)
    matched = F.expr("transform(filter(known, k -> array_contains(antecedent, k.item)), k -> k.token)")
    best = F.max_by(F.struct("verdict", matched.alias("matched"), "confidence"), F.struct("confidence", "support", "verdict", "antecedent")).alias("best")
    learned = _matches(_with_items(judged.filter("rule is null").select("tokens").distinct(), items), rules).groupBy("tokens").agg(best)
    known = judged.filter("rule is not null").selectExpr(*names, "host", "path", "rule", "listed verdict", "cast(null as array<string>) matched", "cast(null as double) confidence")
    others = judged.filter("rule is null").join(learned, "tokens", "left")
    return known.union(others.selectExpr(*names, "host", "path", "rule", "coalesce(best.verdict, 'allow') verdict", "best.matched", "best.confidence"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each of ``pages`` may be used, judged by its URL."""
    return url_verdicts(table(spark, tables_dir, "pages").select("page_id", "url"), LISTED).drop("url")
