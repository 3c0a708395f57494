"""Classify URLs with allow and block rules, falling back to host reputation in the link graph.

Pages allowed by a rule seed their host's trust score, and blocked pages seed its distrust score.
Trust propagates along links by personalised PageRank (TrustRank; Gyöngyi et al., 2004). Distrust
propagates in reverse (Krishnan and Raj, 2006): a host is penalised for its outbound links, not its
inbound links.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.expressions import ascii_lower, literal_df, url_host, url_path
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

DAMPING = 0.85

# Scores are scaled so that a host whose pages all match rules with the same verdict has a seed of 1.
BLOCK_MARGIN = 0.5
PRECISION = 1e-3

# Skips comments and scripts. The capture group is the host of an absolute link.
_LINK_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
    r"""|<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Create a rules DataFrame from pairs such as `("block", "example.com/ads/")`."""
    rows = ({"verdict": verdict, "rule": rule} for verdict, rule in rules)
    return literal_df(spark, rows, "verdict: string, rule: string")


def filter_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    block_margin: float = BLOCK_MARGIN,
    damping: float = DAMPING,
    tolerance: float = PRECISION,
) -> DataFrame:
    """Assign an allow or block verdict to each row of `pages_df` (`page_id`, `url`, `html`).

    A `rule` is a host and a path prefix, and applies to that host and its subdomains. The longest
    matching rule sets the `verdict`, with block rules winning ties. An unmatched page is blocked
    if its host's distrust exceeds its trust by more than `block_margin`.

    Returns `page_id`, `host`, `path`, `rule`, `verdict`, `trust` and `distrust`, one row per input
    row, including duplicates and null ids. A URL that is null or lacks `://` has an empty host and
    path, is excluded from the graph and is allowed. Null or empty HTML has no links, and HTML is
    never truncated. Rules containing a null are ignored, as are other columns. An empty input
    returns no rows.
    """
    url = F.col("url")
    urls_df = pages_df.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    links_df = materialize(extract_host_links(pages_df))
    hosts_df = urls_df.select("host").union(links_df.select("target")).distinct()
    host_rules_df = materialize(_rules_by_host(hosts_df, rules_df))
    labeled_df = _with_longest_rule(urls_df, host_rules_df)
    # Classify uncrawled hosts by their root path.
    uncrawled_df = host_rules_df.join(
        urls_df.select("host").distinct(), "host", "left_anti"
    )
    root_pages_df = _with_longest_rule(
        uncrawled_df.select("host", F.lit("/").alias("path")), host_rules_df
    )
    seeds_df = _compute_seed_scores(
        labeled_df.unionByName(root_pages_df, allowMissingColumns=True)
    )
    scores_df = materialize(propagate_trust(links_df, seeds_df, damping, tolerance))
    graph_verdict = F.when(
        F.col("distrust") - F.col("trust") > block_margin, BLOCK
    ).otherwise(ALLOW)
    return (
        lookup(labeled_df, scores_df, ["host"])
        .fillna(0.0, ["trust", "distrust"])
        .withColumn("verdict", F.coalesce("verdict", graph_verdict))
    )


def extract_host_links(pages_df: DataFrame) -> DataFrame:
    """Extract distinct (`source`, `target`) links between hosts, excluding self-links."""
    targets = F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK_PATTERN), 1))
    links_df = pages_df.select(
        url_host(F.col("url")).alias("source"), F.explode(targets).alias("target")
    )
    return (
        links_df.withColumn("target", ascii_lower(F.col("target")))
        .filter("source <> '' AND target <> '' AND source <> target")
        .distinct()
    )


def propagate_trust(
    links_df: DataFrame,
    seeds_df: DataFrame,
    damping: float = DAMPING,
    tolerance: float = PRECISION,
) -> DataFrame:
    """Propagate seed `trust` forward and seed `distrust` backward along distinct links.

    A host's score is its seed plus `damping` times its neighbours' contributions, which is
    personalised PageRank up to a constant factor. Each iteration propagates only the previous
    iteration's delta and is materialized. Iteration continues until every seed's residual mass is
    below `tolerance`, regardless of its fan-out or the number of other seeds, and no host's delta
    reaches `tolerance`.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must be from 0 to below 1, and precision above 0")
    join_keys = ["kind", "host"]
    forward_df = links_df.select(F.lit("trust"), "source", "target")
    edges_df = forward_df.union(
        links_df.select(F.lit("distrust"), "target", "source")
    ).toDF(*join_keys, "to")
    degrees_df = materialize(
        edges_df.groupBy(*join_keys).agg(F.count("*").alias("degree"))
    )
    initial_df = seeds_df.unpivot("host", ["trust", "distrust"], "kind", "mass").filter(
        "mass > 0"
    )
    deltas = [materialize(initial_df)]
    while not _has_converged(deltas[-1], len(deltas) - 1, damping, tolerance):
        contribution = F.col("mass") * damping / F.col("degree")
        contributions_df = (
            deltas[-1]
            .join(degrees_df, join_keys)
            .select(*join_keys, contribution.alias("mass"))
        )
        messages_df = lookup(
            edges_df, materialize(contributions_df), join_keys, "inner"
        )
        by_target = messages_df.groupBy("kind", F.col("to").alias("host"))
        deltas.append(materialize(by_target.agg(F.sum("mass").alias("mass"))))
    by_host = reduce(DataFrame.unionByName, deltas).groupBy("host")
    return by_host.pivot("kind", ["trust", "distrust"]).sum("mass").fillna(0.0)


def _has_converged(
    delta_df: DataFrame, iterations: int, damping: float, tolerance: float
) -> bool:
    """Return whether the mass left to propagate from `delta_df` is negligible.

    Small per-host deltas alone are not sufficient: thousands of hosts in a link farm can each send
    a tiny contribution to the same target.
    """
    total_mass, max_mass = delta_df.agg(F.sum("mass"), F.max("mass")).first()
    if total_mass is None:
        return True
    max_seed_residual = min(total_mass, damping**iterations)
    return (
        max_seed_residual * damping / (1 - damping) < tolerance and max_mass < tolerance
    )


def _rules_by_host(hosts_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Collect each host's applicable `rules` in precedence order, omitting hosts with none."""
    domain = ascii_lower(F.substring_index("rule", "/", 1))
    entry = F.struct(
        F.length("rule").alias("length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        "rule",
        "verdict",
        F.regexp_extract("rule", "(?s)/.*", 0).alias("path"),
    )
    valid_rules_df = rules_df.select("rule", "verdict").dropna().distinct()
    domain_rules_df = materialize(
        valid_rules_df.select(domain.alias("domain"), entry.alias("entry"))
    )
    max_labels = (
        domain_rules_df.agg(F.max(F.size(_host_labels("domain")))).first()[0] or 1
    )
    label_counts = F.sequence(
        F.lit(1), F.least(F.size(_host_labels("host")), F.lit(max_labels))
    )
    domains_df = hosts_df.filter("host <> ''").select(
        "host", F.explode(label_counts).alias("labels")
    )
    domains_df = domains_df.withColumn(
        "domain", F.expr("substring_index(host, '.', -labels)")
    )
    return (
        lookup(domains_df, domain_rules_df, ["domain"], "inner")
        .groupBy("host")
        .agg(F.sort_array(F.collect_list("entry"), asc=False).alias("rules"))
    )


def _host_labels(host_col: str) -> Column:
    return F.split(host_col, r"\.")


def _with_longest_rule(urls_df: DataFrame, host_rules_df: DataFrame) -> DataFrame:
    best_match = F.get(
        F.filter("rules", lambda rule: F.col("path").startswith(rule["path"])), 0
    )
    return lookup(urls_df, host_rules_df, ["host"]).select(
        *urls_df.columns,
        best_match["rule"].alias("rule"),
        best_match["verdict"].alias("verdict")
    )


def _compute_seed_scores(labeled_df: DataFrame) -> DataFrame:
    """Compute the fractions of each host's pages that the rules allow and block."""

    def verdict_fraction(verdict: str) -> Column:
        return F.avg(F.col("verdict").eqNullSafe(verdict).cast("int"))

    return labeled_df.groupBy("host").agg(
        verdict_fraction(ALLOW).alias("trust"),
        verdict_fraction(BLOCK).alias("distrust"),
    )
