"""Filter URLs by rules, and by trust that spreads over links between hosts.

A rule names a host and the beginning of a path and holds for subdomains too.
Where no rule fits, the host decides.  Trust is a PageRank that starts at the hosts
whose pages rules allow and follows links; distrust starts at those whose pages rules
block and follows links backwards, as who links to blocked hosts is suspect.  Both are
judged as shares of the rank that reaches a host from anywhere, so neither the size of
a host nor the number of its links matters.  A host is blocked when distrust outweighs
trust by enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stancewatch.llm.common import materialize
from stancewatch.session import broadcast_if_small

DAMPING = 0.85
ROUNDS = 12
# A host is blocked if its distrust less its trust is above this.
THRESHOLD = 0.5
# An edge between a host and its parent domain counts as so many links.
PARENT_LINKS = 1
CHECKPOINT_EVERY = 6
LEAST_RANK = 1e-12
LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?((?:https?:)?//[^"'\s>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower
    case; empty without ``://``."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _domains(host: Column) -> Column:
    """The host and all domains above it."""
    labels = F.split(host, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."),
    )


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule`` and ``rule_verdict`` of the longest rule that fits.

    ``pages`` has host and path; ``rules`` has host, path (beginning with ``/``)
    and verdict.  Rules are looked up once for each host.
    """
    longest = F.struct(
        (F.length("rule_host") + F.length("path")).alias("length"),
        F.concat("rule_host", "path").alias("rule"),
        "path",
        "verdict",
    )
    named = rules.select(F.col("host").alias("rule_host"), "path", "verdict")
    fitting = (
        pages.select("host")
        .distinct()
        .select(F.col("host").alias("known_host"), F.explode(_domains(F.col("host"))).alias("rule_host"))
        .join(broadcast_if_small(named), "rule_host")
        .groupBy("known_host")
        .agg(F.sort_array(F.collect_set(longest), asc=False).alias("fitting"))
    )
    first = F.get(F.filter("fitting", lambda r: F.col("path").startswith(r["path"])), F.lit(0))
    return (
        pages.join(broadcast_if_small(fitting), F.col("host") == F.col("known_host"), "left")
        .withColumn("first", first)
        .withColumns({"rule": F.col("first.rule"), "rule_verdict": F.col("first.verdict")})
        .drop("known_host", "fitting", "first")
    )


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, n): links between different hosts in the pages' HTML, and
    between each host and its parent domain, both ways.  Top-level domains such as
    ``org`` connect nobody."""
    links = (
        pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("url"))
        .select("source", host_of(F.when(F.col("url").startswith("//"), F.concat(F.lit("http:"), "url")).otherwise(F.col("url"))).alias("target"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("n"))
    )
    chain = _domains(F.col("host"))
    steps = F.transform(F.sequence(F.lit(1), F.size(chain) - 2), lambda k: F.struct(F.get(chain, k - 1).alias("a"), F.get(chain, k).alias("b")))
    parents = pages.select("host").distinct().where(F.size(chain) > 2).select(F.explode(steps).alias("s")).select("s.a", "s.b").distinct()
    both = parents.select(F.col("a").alias("source"), F.col("b").alias("target")).unionAll(parents.select("b", "a"))
    return (
        links.unionAll(both.withColumn("n", F.lit(PARENT_LINKS).cast("long")))
        .where("source <> target and source <> '' and target <> ''")
        .groupBy("source", "target")
        .agg(F.sum("n").alias("n"))
    )


def spread_trust(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, rounds: int = ROUNDS) -> DataFrame:
    """(host, trust, distrust) by personalised PageRank over ``links``.

    ``seeds`` has host, trust and distrust, the shares of its pages that rules allow
    and block.  Trust starts at its seeds and is split over a host's links; distrust
    starts at its own and is split over the links to a host.  Each runs beside a rank
    that starts at every host alike.  Of what reaches a host over links, the part that
    stems from seeds is a share from 0 to 1; it holds for the pages without a rule.

    Hosts without links keep what reaches them: passing it back to the seeds, as is
    usual, would scale all ranks alike and no share would change.
    """
    out = links.groupBy("source").agg(F.sum("n").alias("n_out"))
    into = links.groupBy("target").agg(F.sum("n").alias("n_in"))
    shares = links.join(out, "source").join(into, "target")
    none = F.lit(0.0)
    # Both ways in one table, so that a step reads the step before it only once.
    passed = materialize(
        shares.select(F.col("source").alias("from"), F.col("target").alias("to"), (F.col("n") / F.col("n_out")).alias("forward"), none.alias("back"))
        .unionAll(shares.select("target", "source", none, F.col("n") / F.col("n_in")))
        .groupBy("from", "to")
        .agg((damping * F.sum("forward")).alias("forward"), (damping * F.sum("back")).alias("back"))
    )
    ranks = {"trust": "forward", "seen": "forward", "distrust": "back", "seen_back": "back"}
    known = seeds.select("host", "trust", "distrust").unionAll(passed.select("to", none, none))
    start = known.groupBy("host").agg(F.max("trust").alias("trust"), F.max("distrust").alias("distrust"))
    start = materialize(start.withColumns({"seen": F.lit(1.0), "seen_back": F.lit(1.0)}).select("host", *ranks))
    first = start.select("host", *((1 - damping) * F.col(rank) for rank in ranks)).toDF("host", *ranks)
    now = first
    for step in range(1, rounds + 1):
        moved = passed.join(now, F.col("from") == F.col("host"))
        moved = moved.select(F.col("to").alias("host"), *((F.col(way) * F.col(rank)).alias(rank) for rank, way in ranks.items()))
        now = first.unionAll(moved).groupBy("host").agg(*(F.sum(rank).alias(rank) for rank in ranks))
        if step % CHECKPOINT_EVERY == 0 or step == rounds:
            now = materialize(now)

    def reached(rank: str) -> Column:
        return F.col(f"now.{rank}") - (1 - damping) * F.col(f"start.{rank}")

    rest = 1 - F.col("start.trust") - F.col("start.distrust")

    def share(rank: str, all_ranks: str) -> Column:
        # What no link brought is rounding.
        stems = F.when(reached(all_ranks) > LEAST_RANK, reached(rank) / reached(all_ranks)).otherwise(0.0)
        return (F.col(f"start.{rank}") + rest * stems).alias(rank)

    both = now.alias("now").join(start.alias("start"), "host")
    return both.select("host", share("trust", "seen"), share("distrust", "seen_back"))


def filter_urls(pages: DataFrame, rules: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Judge every page: page_id, host, path, rule and verdict (allow or block).

    ``pages`` has page_id, url and html, ``rules`` has host, path and verdict.
    Pages whose URL is null or has no host have an empty host, which no rule and
    no link reaches; they are allowed, like every host without distrust.
    """
    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = apply_rules(parsed, rules)
    seeds = materialize(
        judged.groupBy("host").agg(
            (F.count_if(F.col("rule_verdict") == "allow") / F.count("*")).alias("trust"),
            (F.count_if(F.col("rule_verdict") == "block") / F.count("*")).alias("distrust"),
        )
    )
    links = host_links(pages.select(host_of(F.col("url")).alias("host"), "html"))
    spread = spread_trust(materialize(links), seeds)
    blocked = (
        spread.join(seeds.select("host"), "host")
        .where(F.col("distrust") - F.col("trust") > threshold)
        .select("host", F.lit("block").alias("host_verdict"))
    )
    return judged.join(broadcast_if_small(blocked), "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("rule_verdict", "host_verdict", F.lit("allow")).alias("verdict")
    )
