"""Resolve raw project names to the project billed and the place visited.

Workers enter the same few names repeatedly, so alias joins and keyword matching run on each
worker's distinct raw names. The result is then joined back to the entries once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    size,
    when,
    zeroifnull,
)

from daybook.functions.keywords import (
    case_fold_names_sql,
    is_invalid_regex,
    find_matching_patterns,
    prepare_keyword_sql,
)
from daybook.functions.text import (
    build_any_word_pattern,
    normalize_case_sql,
    clean_name,
    null_to_empty,
    quoted,
    string_array_sql,
    trim_whitespace,
)
from daybook.keys import PROJECT_KEY, WORKER_KEY
from daybook.operators.config import with_settings
from daybook.operators.lanes import SaltPlan, plan_salting
from daybook.operators.tuning import computed_once
from daybook.vocabulary import DEFAULT_RULES, Rules
from daybook.workspace import stage, stage_all

RAW_NAME_KEY = [*WORKER_KEY, "raw_name"]

_NAMES_TO_MATCH_SQL = "array_distinct(array(first_hop, project))"


def clean_names(entries: DataFrame) -> DataFrame:
    """Return each team's distinct raw project names with their cleaned form and entry count."""
    return (
        entries.groupBy("team_id", null_to_empty("project").alias("raw_name"))
        .agg(count("*").alias("entries"))
        .select(
            "team_id", "raw_name", clean_name("raw_name").alias("clean_name"), "entries"
        )
    )


def resolve_names(
    entries: DataFrame,
    mapping: DataFrame,
    settings: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per worker and raw name, with all columns derived from the name alone.

    ``project`` is the name after exactly ``rules.alias_hops`` alias lookups, which makes cycles
    harmless, and ``place`` takes one more lookup. ``keywords_hit`` and ``is_summary`` hold the
    results of the two name filters.

    This runs entirely in the JVM. Regex keywords (``patterns``) are only compared for equality
    here; ``apply_patterns`` evaluates them as regexes.
    """
    raw_entries = entries.withColumn("raw_name", null_to_empty("project"))
    raw_names = raw_entries.groupBy(RAW_NAME_KEY).agg(count("*").alias("entries"))
    raw_names, mapping = stage_all(raw_names, mapping)
    salt_plan = plan_salting(raw_names, mapping)
    cleaned = salt_plan.deal(raw_names, "raw_name").withColumn(
        "name", clean_name("raw_name")
    )
    names = _with_prepared_settings(cleaned, settings, rules, salt_plan)
    names = names.selectExpr(
        "*", "name AS clean_name", "name AS first_hop", "name AS project"
    )

    aliases = mapping.selectExpr("team_id", "project AS name", "map_to")
    is_home = (
        f"array_contains({string_array_sql(rules.home_words)}, name) AND home <> ''"
    )
    mapped_name = expr(f"coalesce(map_to, if({is_home}, home, name))")
    next_hop = {"project": mapped_name, "name": trim_whitespace(mapped_name)}
    for hop in range(rules.alias_hops):
        updates = next_hop if hop else {"first_hop": mapped_name, **next_hop}
        names = (
            salt_plan.join(names, aliases, ["team_id", "name"])
            .withColumns(updates)
            .drop("map_to")
        )

    derived_cols = {
        "place": trim_whitespace(coalesce("map_to", "name")),
        **_name_filters(rules),
    }
    names = salt_plan.join(names, aliases, ["team_id", "name"])
    return (
        salt_plan.join(names, mapping.drop("map_to"), PROJECT_KEY)
        .transform(
            computed_once, {"folded": expr(case_fold_names_sql("first_hop", "project"))}
        )
        .withColumns(derived_cols)
        .selectExpr(
            *RAW_NAME_KEY,
            "entries",
            "home",
            "clean_name",
            "first_hop",
            "project",
            *derived_cols,
            "is_active IS NOT NULL AS is_listed",
            "is_active IS TRUE AS is_active",
        )
    )


def _with_prepared_settings(
    df: DataFrame, settings: DataFrame, rules: Rules, salt_plan: SaltPlan
) -> DataFrame:
    """Join the settings, case-folding keywords once per settings row instead of once per name."""
    custom_keywords = expr(
        f"transform(array_distinct(ignore_keywords), it -> {prepare_keyword_sql('it')})"
    )
    elements_sql = ", ".join(
        prepare_keyword_sql(quoted(keyword))
        for keyword in dict.fromkeys(rules.default_keywords)
    )
    default_sql = (
        f"CAST(array({elements_sql}) AS array<struct<keyword string, word string>>)"
    )
    return with_settings(
        df,
        settings.withColumn("ignore_keywords", custom_keywords),
        default_sql,
        salt_plan,
    )


def _name_filters(rules: Rules) -> dict[str, Column]:
    if rules.whole_names:
        is_match = _equals_any("it.keyword", _NAMES_TO_MATCH_SQL)
        is_pattern = "false"
        is_summary = _equals_any("project", string_array_sql(rules.summary_words))
    else:
        is_match = "it.keyword IN (first_hop, project) OR contains(folded, it.word)"
        is_pattern = "it.word IS NULL"
        is_summary = (
            f"project RLIKE {quoted(build_any_word_pattern(rules.summary_words))}"
        )
    return {
        "keywords_hit": expr(f"filter(ignore_keywords, it -> {is_match}).keyword"),
        "patterns": expr(f"filter(ignore_keywords, it -> {is_pattern}).keyword"),
        "is_summary": expr(is_summary),
    }


def _equals_any(name_sql: str, words_sql: str) -> str:
    return f"exists({words_sql}, word -> {normalize_case_sql('word')} = {normalize_case_sql(name_sql)})"


def apply_patterns(resolved: DataFrame) -> DataFrame:
    """Add regex matches to ``keywords_hit`` in a staged result of ``resolve_names``.

    Also adds ``name_filter``: the filter that excludes the name (``keyword`` or ``summary``), or
    null if it passes. Only rows of workers with regex patterns go to Python, without a shuffle.
    """
    has_patterns = size("patterns") > 0
    keywords_hit = array_union(
        "keywords_hit",
        find_matching_patterns(expr(_NAMES_TO_MATCH_SQL), col("patterns")),
    )
    pattern_rows = resolved.filter(has_patterns).sortWithinPartitions("team_id")
    matched = stage(pattern_rows.withColumn("keywords_hit", keywords_hit))
    name_filter = when(size("keywords_hit") > 0, "keyword").when(
        col("is_summary"), "summary"
    )
    return (
        resolved.filter(~has_patterns)
        .union(matched)
        .withColumn("name_filter", name_filter)
    )


def find_invalid_patterns(names: DataFrame) -> DataFrame:
    """Return keywords that fell back to equality matching because they are invalid regexes."""
    patterns = names.select(
        *WORKER_KEY, "entries", explode("patterns").alias("keyword")
    )
    invalid = stage(patterns.select("keyword").distinct()).filter(
        is_invalid_regex("keyword")
    )
    return (
        patterns.join(invalid.withColumn("fault", lit("invalid")), "keyword")
        .groupBy("team_id", "keyword", "fault")
        .agg(
            F.sum("entries").alias("entries"),
            count_distinct("worker_id").alias("workers"),
        )
    )


def inactive_projects(names: DataFrame) -> DataFrame:
    """Return projects that pass the name filters but are inactive and therefore not billed."""
    return (
        names.filter(col("name_filter").isNull() & ~col("is_active"))
        .groupBy(*PROJECT_KEY, "is_listed")
        .agg(
            F.sum("entries").alias("entries"),
            count_distinct("worker_id").alias("workers"),
        )
    )


def idle_projects(names: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return active projects that no entry resolves to, with how often each name was entered."""
    included_names = names.filter("name_filter IS NULL")
    entry_counts = names.groupBy("team_id", col("clean_name").alias("project")).sum(
        "entries"
    )
    return (
        catalog.filter("is_active")
        .join(included_names.select(PROJECT_KEY).distinct(), PROJECT_KEY, "left_anti")
        .join(entry_counts.toDF(*PROJECT_KEY, "typed"), PROJECT_KEY, "left")
        .select(*PROJECT_KEY, "map_to", zeroifnull("typed").alias("typed_entries"))
    )
