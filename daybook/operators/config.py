"""Build lookup tables from manually maintained project lists and settings. Later rows take precedence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, expr, lit, max_by

from daybook.functions.text import (
    clean_name,
    parse_active,
    string_array_sql,
    split_keywords,
    trim_whitespace,
)
from daybook.keys import PLACE_KEY, PROJECT_KEY, WORKER_KEY
from daybook.operators.lanes import NO_SALTING, SaltPlan
from daybook.operators.skew import aggregate_for_join
from daybook.vocabulary import DEFAULT_RULES, HOME_KEY, KEYWORDS_KEY, Rules


def _clean_project_rows(project_rows: DataFrame) -> DataFrame:
    return project_rows.filter("project IS NOT NULL").withColumns(
        {
            "project": clean_name("project"),
            "map_to": clean_name("if(map_to <> '', map_to, project)"),
            "active": parse_active("active"),
        }
    )


def project_catalog(project_rows: DataFrame) -> DataFrame:
    """Return each listed project with its latest alias target and whether any of its rows is active."""
    return aggregate_for_join(
        _clean_project_rows(project_rows),
        PROJECT_KEY,
        max_by("map_to", "row_id").alias("map_to"),
        bool_or("active").alias("is_active"),
        count("*").alias("source_rows"),
    )


def name_mapping(project_rows: DataFrame, project_renames: DataFrame) -> DataFrame:
    """Map each project name to its target, with renames overriding the project list.

    ``is_active`` is null for names that appear only in the renames.
    """
    valid_renames = project_renames.withColumns(
        {"project": clean_name("old_name"), "map_to": clean_name("new_name")}
    ).filter("project <> '' AND map_to <> ''")
    return aggregate_for_join(
        _clean_project_rows(project_rows).unionByName(
            valid_renames, allowMissingColumns=True
        ),
        PROJECT_KEY,
        expr("max_by(map_to, struct(new_name IS NOT NULL, row_id)) AS map_to"),
        expr("bool_or(active) AS is_active"),
    )


def current_settings(setting_rows: DataFrame) -> DataFrame:
    """Return the latest home and ignore keywords for each worker or team (null ``worker_id``).

    A column is null if its key was never set. A blank value counts as set.
    """
    cleaned = setting_rows.withColumns(
        {"key": clean_name("setting_key"), "value": clean_name("setting_value")}
    )
    latest_value_sql = "max_by(value, if(key = '{}', row_id, NULL))".format
    return aggregate_for_join(
        cleaned,
        WORKER_KEY,
        trim_whitespace(expr(latest_value_sql(HOME_KEY))).alias("home"),
        split_keywords(latest_value_sql(KEYWORDS_KEY)).alias("ignore_keywords"),
    )


def with_settings(
    df: DataFrame,
    settings: DataFrame,
    default_keywords: str,
    salt_plan: SaltPlan = NO_SALTING,
) -> DataFrame:
    """Add each worker's settings, falling back to the team's settings and then the defaults.

    ``default_keywords`` is a SQL expression of the same type as ``settings.ignore_keywords``.
    """
    defaults = {"home": "''", "ignore_keywords": default_keywords}
    struct_sql = f"struct({', '.join(defaults)})"
    worker_lookup = settings.selectExpr(*WORKER_KEY, f"{struct_sql} AS own")
    team_lookup = settings.filter("worker_id IS NULL").selectExpr(
        "team_id", f"{struct_sql} AS team"
    )
    setting_exprs = [
        f"coalesce(own.{name}, team.{name}, {defaults[name]}) AS {name}"
        for name in defaults
    ]
    joined = salt_plan.join(
        salt_plan.join(df, worker_lookup, WORKER_KEY), team_lookup, ["team_id"]
    )
    return joined.selectExpr(*df.columns, *setting_exprs)


def worker_settings(
    entries: DataFrame, settings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the effective home and ignore keywords for every worker with entries."""
    workers = entries.select(WORKER_KEY).distinct()
    default_sql = string_array_sql(rules.default_keywords)
    return with_settings(workers, settings, default_sql).select(
        *WORKER_KEY, "home", "ignore_keywords"
    )


def team_locations(catalog: DataFrame, settings: DataFrame) -> DataFrame:
    """Return each team's configured project sites and home locations."""
    sites = catalog.select(
        "team_id", trim_whitespace("map_to").alias("place"), lit(False).alias("is_home")
    )
    homes = settings.select(
        "team_id", col("home").alias("place"), lit(True).alias("is_home")
    )
    return (
        sites.unionByName(homes)
        .filter(col("place") != "")
        .groupBy(PLACE_KEY)
        .agg(
            bool_or("is_home").alias("is_home"),
            count_if(~col("is_home")).alias("projects"),
        )
    )
