"""Allow or block pages using URL rules, and propagate blocks to the aliases of blocked URLs.

URLs connected by redirects or canonical links, in either direction and over any number of hops, serve the same
content. The implementation uses only built-in Spark functions, joins and aggregations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamlake.llm.components import connected_components
from loamlake.llm.urls import normalize_url, extract_aliases, extract_host, extract_path
from loamlake.session import materialize
from loamlake.sources.scratch import Stored, scratch_tables

ALLOW, BLOCK = "allow", "block"


def evaluate_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return one row per page with `page_id`, `host`, `path`, `rule`, `verdict` and `alias_rule`.

    A rule (`verdict`, `host`, `path`) matches its host and all subdomains if its path is a prefix of the page's path.
    The longest matching rule takes precedence, with ties resolved in favour of allow. A page with no matching rule is
    blocked if a rule blocks one of its aliases and no rule explicitly allows another; `alias_rule` then holds the
    blocking rule. All other pages are allowed. Aliases come from the pages' `html` and from `redirects`
    (`url`, `target`), and do not have to appear in `pages`.

    A URL that is null or lacks `://` has an empty host and path, has no aliases and is allowed. Null html yields
    no aliases. Rules without a host or a valid verdict are ignored, and a null path matches every path. Duplicate rows
    are preserved, extra columns are ignored, and empty input produces an empty result.
    """
    aliases = extract_aliases(pages)
    if redirects is not None:
        aliases = aliases.union(redirects.select("url", "target"))
    url = F.col("url")
    target = F.col("target")
    address = F.col("address")
    aliases = aliases.filter((extract_host(url) != "") & (extract_host(target) != ""))
    page_addresses = pages.select("page_id", normalize_url(url).alias("address"))

    with scratch_tables(pages.sparkSession, "url-verdicts") as checkpoint:
        edges = checkpoint(
            aliases.select(
                normalize_url(url).alias("address"),
                normalize_url(target).alias("alias"),
            )
        )
        components = checkpoint(
            connected_components(edges, checkpoint).toDF("address", "component")
        )
        addresses = (
            page_addresses.select("address")
            .union(components.select("address"))
            .distinct()
        )
        rule_matches = checkpoint(
            _match_rules(addresses, checkpoint(_filter_valid_rules(rules)))
        )
        alias_blocks = checkpoint(
            _propagate_blocks(components, rule_matches, checkpoint)
        )
        verdict = F.coalesce(
            "verdict", F.when(F.col("alias_rule").isNull(), ALLOW).otherwise(BLOCK)
        )
        joined = page_addresses.join(rule_matches, "address", "left").join(
            alias_blocks, "address", "left"
        )
        return materialize(
            joined.select(
                "page_id",
                extract_host(address).alias("host"),
                extract_path(address).alias("path"),
                "rule",
                verdict.alias("verdict"),
                F.when(F.col("rule").isNull(), F.col("alias_rule")).alias("alias_rule"),
            )
        )


def _filter_valid_rules(rules: DataFrame) -> DataFrame:
    domain = extract_host(F.concat(F.lit("://"), "host"))
    rules = rules.select(
        "verdict", domain.alias("domain"), F.coalesce("path", F.lit("")).alias("prefix")
    )
    return rules.filter(F.col("verdict").isin(ALLOW, BLOCK) & (F.col("domain") != ""))


def _match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best `rule` and its `verdict` for each matched address, joining on its host and parent domains."""
    max_depth = rules.select(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    parsed = addresses.withColumns(
        {"host": extract_host(F.col("address")), "path": extract_path(F.col("address"))}
    )
    depths = F.sequence(
        F.lit(1), F.least(F.size(F.split("host", r"\.")), F.lit(max_depth))
    )
    domains = F.transform(
        depths,
        lambda depth: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -depth
        ),
    )
    candidates = parsed.withColumn("domain", F.explode(domains)).join(rules, "domain")
    rule = F.concat("domain", "prefix")
    precedence = F.struct(
        F.length(rule), F.col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    best = (
        candidates.filter(F.startswith("path", "prefix"))
        .groupBy("address")
        .agg(F.max(precedence).alias("best"))
    )
    return best.select("address", "best.rule", "best.verdict")


def _propagate_blocks(
    components: DataFrame, rule_matches: DataFrame, checkpoint: Stored
) -> DataFrame:
    """Return the `alias_rule` for each address in a component that has a blocked address and no allowed address."""
    decisions = components.join(rule_matches, "address").groupBy("component")
    decisions = decisions.agg(
        F.every(F.col("verdict") == BLOCK).alias("blocked"),
        F.min("rule").alias("alias_rule"),
    )
    return components.join(checkpoint(decisions.filter("blocked")), "component").select(
        "address", "alias_rule"
    )
