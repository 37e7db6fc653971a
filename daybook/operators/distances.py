"""Read, validate and extend the distance tables.

Operators that extend a table return the rows to append. A *placeholder* is a row for a pair
whose distance has not been measured yet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from daybook.functions.lengths import format_km, metres_to_km, parse_metres
from daybook.functions.text import to_raw_name, clean_name
from daybook.keys import DIRECTED_PAIR_KEY, PAIR_KEY
from daybook.operators.skew import distinct_for_join, place_pairs
from daybook.operators.tuning import computed_once


def canonical_pair(origin: str = "origin", dest: str = "dest") -> list[Column]:
    """Return the two endpoints as ``place_a`` and ``place_b``, sorted by name."""
    return [
        least(origin, dest).alias("place_a"),
        greatest(origin, dest).alias("place_b"),
    ]


def expand_both_directions(
    pairs: DataFrame, col_a: str = "place_a", col_b: str = "place_b"
) -> DataFrame:
    """Emit each pair once per direction, with its endpoints as ``origin`` and ``dest``."""
    stack_sql = f"stack(2, {col_a}, {col_b}, {col_b}, {col_a}) AS (origin, dest)"
    return pairs.selectExpr(
        "team_id", stack_sql, f"* EXCEPT (team_id, {col_a}, {col_b})"
    )


def distinct_teams(df: DataFrame) -> DataFrame:
    """Return the distinct team IDs, for joining against a larger table."""
    return distinct_for_join(df, ["team_id"])


def _clean_pairs(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Clean both place names and drop rows where either is empty or the two are equal."""
    name_cols = {endpoint: clean_name(endpoint) for endpoint in ("origin", "dest")}
    cleaned = computed_once(df, {**name_cols, **extra_cols})
    return cleaned.filter("origin <> '' AND dest <> '' AND origin <> dest")


def known_pairs(distance_rows: DataFrame) -> DataFrame:
    """Deduplicate to the latest stored distance for each pair, regardless of direction.

    Rows with a blank distance are ignored, so a placeholder never overrides a measured distance.
    """
    return (
        _clean_pairs(distance_rows, metres=parse_metres("km_text"))
        .filter("metres IS NOT NULL")
        .groupBy("team_id", *canonical_pair())
        .agg(
            expr("max_by(metres, row_id) AS metres"),
            expr("max(row_id) AS row_id"),
            expr("count(*) AS stored_rows"),
            expr("min(metres) AS min_metres"),
            expr("max(metres) AS max_metres"),
        )
    )


def distance_lookup(distance_rows: DataFrame) -> DataFrame:
    """Return ``known_pairs`` in both directions, as a lookup table for leg distances."""
    return expand_both_directions(
        known_pairs(distance_rows).select(*PAIR_KEY, "metres", "row_id")
    )


def distance_conflicts(distance_rows: DataFrame) -> DataFrame:
    """Find pairs with conflicting distances. ``is_erased`` flags a positive one overridden by 0."""
    return (
        known_pairs(distance_rows)
        .filter(col("min_metres") < col("max_metres"))
        .select(
            *PAIR_KEY,
            "stored_rows",
            metres_to_km("min_metres").alias("min_km"),
            metres_to_km("max_metres").alias("max_km"),
            metres_to_km("metres").alias("km"),
            ((col("metres") == 0) & (col("max_metres") > 0)).alias("is_erased"),
        )
    )


def distance_table_diff(distance_rows: DataFrame, imports: DataFrame) -> DataFrame:
    """Return the pairs that overwriting each importing team's table would add, remove or change."""
    replaced = distance_rows.join(distinct_teams(imports), "team_id", "left_semi")
    before = known_pairs(replaced).select(*PAIR_KEY, col("metres").alias("old"))
    after = known_pairs(imports).select(*PAIR_KEY, col("metres").alias("new"))
    old, new = col("old"), col("new")
    change_kind = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        before.join(after, PAIR_KEY, "full")
        .filter(~old.eqNullSafe(new))
        .select(
            *PAIR_KEY,
            change_kind.alias("change_kind"),
            metres_to_km(old).alias("old_km"),
            metres_to_km(new).alias("new_km"),
        )
    )


def replace_by_team(stored: DataFrame, imports: DataFrame) -> DataFrame:
    """Replace the stored rows of each team in ``imports``, keeping those of all other teams."""
    retained = stored.join(distinct_teams(imports), "team_id", "left_anti")
    return retained.withColumn("is_imported", lit(False)).unionByName(
        imports.withColumn("is_imported", lit(True))
    )


def find_unlisted_pairs(pairs: DataFrame, distance_rows: DataFrame) -> DataFrame:
    """Return the directed pairs missing from the table. A blank distance counts as present."""
    return pairs.join(_clean_pairs(distance_rows), DIRECTED_PAIR_KEY, "left_anti")


def _build_additions(pairs: DataFrame, km: Column, *extra_cols: Column) -> DataFrame:
    return pairs.select(
        *DIRECTED_PAIR_KEY,
        coalesce(km, lit(0.0)).alias("km"),
        km.isNull().alias("is_placeholder"),
        *extra_cols,
    )


def to_distance_rows(additions: DataFrame) -> DataFrame:
    """Convert additions to the stored schema. Placeholders stay blank so that lookups skip them."""
    return additions.select(
        "team_id",
        to_raw_name("origin").alias("origin"),
        to_raw_name("dest").alias("dest"),
        when(~col("is_placeholder"), format_km(col("km"))).alias("km_text"),
        "is_placeholder",
    )


def location_pairs(locations: DataFrame) -> DataFrame:
    """Return every ordered pair of distinct places per team, i.e. its full distance matrix."""
    pairs = place_pairs(locations.select("team_id", "place"))
    return expand_both_directions(
        pairs.select("team_id", *canonical_pair("a.place", "b.place"))
    )


def complete_matrix(distance_rows: DataFrame, locations: DataFrame) -> DataFrame:
    """Return a placeholder for every cell of the distance matrix missing from the table."""
    return _build_additions(
        find_unlisted_pairs(location_pairs(locations), distance_rows), lit(None)
    )


def backfill(distance_rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the requested pairs missing from the table, using the reverse distance if known."""
    requested_pairs = _clean_pairs(requests.select(DIRECTED_PAIR_KEY)).distinct()
    missing_pairs = find_unlisted_pairs(requested_pairs, distance_rows)
    return _build_additions(
        missing_pairs.join(distance_lookup(distance_rows), DIRECTED_PAIR_KEY, "left"),
        metres_to_km("metres"),
    )


def entered_pairs(requests: DataFrame) -> DataFrame:
    """Return each request in both directions. Those without a finite km become placeholders."""
    km = when(F.abs("km") < float("inf"), col("km"))
    return _build_additions(
        expand_both_directions(_clean_pairs(requests), "origin", "dest"), km
    )


def build_repair_rows(missing_pairs: DataFrame, imports: DataFrame) -> DataFrame:
    """Build a row for each travelled pair with no distance, filled from imports where possible."""
    named_pairs = missing_pairs.filter((col("origin") != "") & (col("dest") != ""))
    recovered_km = metres_to_km(zeroifnull("metres") * col("legs"))
    return _build_additions(
        named_pairs.join(distance_lookup(imports), DIRECTED_PAIR_KEY, "left"),
        metres_to_km("metres"),
        recovered_km.alias("recovered_km"),
    )


def drop_existing_placeholders(additions: DataFrame, published: DataFrame) -> DataFrame:
    """Drop placeholders from ``additions`` that already exist in the published table."""
    existing_placeholders = _clean_pairs(published.filter("is_placeholder"))
    new_rows = additions.join(
        existing_placeholders, [*DIRECTED_PAIR_KEY, "is_placeholder"], "left_anti"
    )
    return new_rows.select(additions.columns)
