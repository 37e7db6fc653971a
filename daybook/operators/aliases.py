"""Project list maintenance: resolve alias chains and fuzzy-match typos to listed names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    levenshtein,
    lit,
    lower,
    struct,
    when,
    zeroifnull,
)

from daybook.keys import PROJECT_KEY
from daybook.operators.near_names import MAX_EDITS, candidate_pairs
from daybook.vocabulary import DEFAULT_RULES
from daybook.workspace import IterationCheckpoint, stage


def resolve_alias_chains(links: DataFrame) -> DataFrame:
    """Follow each team's ``name -> target`` links to a name that has no target or maps to itself.

    Returns ``name``, ``end`` and ``hops``; the last two are null if the chain reaches a cycle.
    Uses pointer doubling, so a chain of n links takes about log2(n) iterations. If an iteration
    resolves no new chains, all remaining chains lead to cycles.
    """
    is_self_loop = col("name") == col("target")
    chains = links.select(
        "team_id",
        "name",
        col("target").alias("head"),
        (~is_self_loop).cast("long").alias("hops"),
        is_self_loop.alias("ended"),
    )
    checkpoint = IterationCheckpoint()
    num_unresolved = None
    while True:
        successors = chains.select(
            "team_id",
            col("name").alias("head"),
            struct("head", "hops", "ended").alias("next"),
        )
        doubled = chains.join(successors, ["team_id", "head"], "left").select(
            "team_id",
            "name",
            coalesce("next.head", "head").alias("head"),
            (col("hops") + zeroifnull("next.hops")).alias("hops"),
            coalesce("next.ended", lit(True)).alias("ended"),
        )
        chains = checkpoint.stage(doubled)
        prev_unresolved = num_unresolved
        num_unresolved = chains.filter("NOT ended").count()
        if num_unresolved in (0, prev_unresolved):
            break
    is_resolved = col("ended")
    return chains.select(
        "team_id",
        "name",
        when(is_resolved, col("head")).alias("end"),
        when(is_resolved, col("hops")).alias("hops"),
    )


def alias_closure(
    mapping: DataFrame, max_hops: int = DEFAULT_RULES.alias_hops
) -> DataFrame:
    """Compare each fully resolved alias with the name that billing reaches within ``max_hops``."""
    links = stage(
        mapping.select(*PROJECT_KEY, "map_to").toDF("team_id", "name", "target")
    )
    next_hop = links.withColumnRenamed("name", "billed_name")
    names = resolve_alias_chains(links).withColumn("billed_name", col("name"))
    for _ in range(max_hops):
        names = (
            names.join(next_hop, ["team_id", "billed_name"], "left")
            .withColumn("billed_name", coalesce("target", "billed_name"))
            .drop("target")
        )
    hops = col("hops")
    status = (
        when(hops.isNull(), "cycle").when(hops > max_hops, "cut_short").otherwise("ok")
    )
    return names.select(
        "team_id",
        col("name").alias("project"),
        col("end").alias("final_name"),
        hops.cast("int").alias("hops"),
        "billed_name",
        status.alias("chain_status"),
    )


def suggest_aliases(inactive: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match each unlisted name to the team's closest listed name within two edits, ignoring case."""
    unlisted = stage(
        inactive.filter(~col("is_listed") & (col("project") != "")).select(
            *PROJECT_KEY, "entries"
        )
    ).withColumn("typed", lower("project"))
    preferred = F.min(
        struct((~col("is_active")).alias("is_inactive"), "project")
    ).alias("choice")
    named_projects = catalog.filter(col("project") != "")
    listed = stage(
        named_projects.groupBy("team_id", lower("project").alias("listed")).agg(
            preferred
        )
    )
    best_matches = (
        candidate_pairs(
            unlisted.select("team_id", "typed"), listed.select("team_id", "listed")
        )
        .withColumn("edits", levenshtein("typed", "listed", MAX_EDITS))
        .filter("edits >= 0")
        .join(listed, ["team_id", "listed"])
        .groupBy("team_id", "typed")
        .agg(F.min(struct("edits", "choice")).alias("best"))
    )
    return unlisted.join(best_matches, ["team_id", "typed"], "left").selectExpr(
        *PROJECT_KEY, "entries", "best.choice.project AS suggestion", "best.edits"
    )
