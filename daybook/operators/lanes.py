"""Salt and shuffle a large table once, then co-partition its lookup tables with it.

The name, alias and distance tables grow with the teams, so on large inputs none can be broadcast
and each join would reshuffle every row. Instead, rows are partitioned by team and a salt (the
``lane`` column), so each salt bucket holds one team or part of a large one. The matching lookup
rows are replicated to each bucket. Windows and aggregations that include the salt in their keys
also avoid a further shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from daybook.keys import WORKER_KEY
from daybook.operators import skew
from daybook.operators.sets import union_all

SALT_COLUMN = "lane"
ROWS_PER_TASK = 250_000

# Maximum rows per team or worker to replicate to a bucket. Above this, regular joins split them up.
COPIED_ROWS = 1_000_000


def salt_key(rows: DataFrame) -> list[str]:
    """Return the salt column, if present, to add to grouping keys to preserve the partitioning."""
    return [SALT_COLUMN] if SALT_COLUMN in rows.columns else []


def salted_left_join(
    rows: DataFrame, table: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join to a table with unique, non-null keys, within salt buckets if rows are salted."""
    if not salt_key(rows):
        return rows.join(table, list(join_keys), "left")
    window_sql = f"PARTITION BY {', '.join(join_keys)}, {SALT_COLUMN} ORDER BY _asks ROWS UNBOUNDED PRECEDING"
    lookup_exprs = (
        f"first({col}) OVER ({window_sql}) AS {col}"
        for col in table.drop(*join_keys, SALT_COLUMN).columns
    )
    return (
        union_all(
            [rows.selectExpr("*", "true _asks"), table.selectExpr("*", "false _asks")]
        )
        .selectExpr(*rows.columns, *lookup_exprs, "_asks")
        .filter("_asks")
        .drop("_asks")
    )


@dataclass(frozen=True)
class SaltPlan:
    """The task count and the number of salt buckets for each skewed team and worker.

    A task count of zero disables salting, and joins fall back to regular joins.
    """

    tasks: int = 0
    teams: Mapping[int, int] = field(default_factory=dict)
    workers: Mapping[int, int] = field(default_factory=dict)

    def deal(self, rows: DataFrame, colocate_by: str) -> DataFrame:
        """Salt and repartition rows. A worker's rows with equal ``colocate_by`` share a bucket."""
        if not self.tasks or salt_key(rows):
            return rows
        salt_sql = self._worker_lane(
            f"pmod(xxhash64({colocate_by}), {self._of_worker})"
        )
        return self._partitioned(rows, salt_sql)

    def join(
        self, rows: DataFrame, table: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        """Left join to a table with unique keys. Salted rows are not reshuffled."""
        if not salt_key(rows):
            return rows.join(table, list(join_keys), "left")
        salts_sql = f"sequence(0L, {self._of_team} - 1)"
        if "worker_id" in join_keys:
            salts_sql = f"transform(sequence(0, {self._of_worker} - 1), n -> {self._worker_lane('n')})"
        replicated = self._partitioned(
            table.dropna(subset=list(join_keys)), f"explode({salts_sql})"
        )
        return salted_left_join(rows, replicated, join_keys)

    @property
    def _of_team(self) -> str:
        return _salt_count_sql("team_id", self.teams)

    @property
    def _of_worker(self) -> str:
        return f"least({_salt_count_sql('worker_id', self.workers)}, {self._of_team})"

    def _worker_lane(self, offset_sql: str) -> str:
        return f"pmod(bigint(hash(worker_id)) + {offset_sql}, {self._of_team})"

    def _partitioned(self, rows: DataFrame, salt_sql: str) -> DataFrame:
        return rows.selectExpr("*", f"{salt_sql} AS {SALT_COLUMN}").repartition(
            self.tasks, "team_id", SALT_COLUMN
        )


NO_SALTING = SaltPlan()


def plan_salting(
    rows: DataFrame, table: DataFrame | None = None, counts: str | None = None
) -> SaltPlan:
    """Build a salting plan for joining worker-level ``rows`` to a team-level lookup ``table``.

    If ``counts`` names a column, each row represents that many rows and will itself be replicated.
    Bucket counts are capped so that a team's or worker's replicated rows stay within about twice
    its own row count. Only oversized teams and workers are collected to the driver. Small inputs
    are not salted.
    """
    size_sql, replicated_sql = (
        (f"sum({counts})", "count(*)") if counts else ("count(*)", "0L")
    )
    worker_sizes = rows.groupBy(WORKER_KEY).agg(
        expr(f"{size_sql} AS size"), expr(f"{replicated_sql} AS copied")
    )
    total_rows = rows.selectExpr(size_sql).first()[0] or 0
    row_limit = skew.task_row_limit(rows, total_rows)
    if total_rows <= row_limit:
        return NO_SALTING
    partial_sizes = [worker_sizes.selectExpr("team_id", "size", "0L AS copied")]
    if table is not None:
        partial_sizes.append(table.selectExpr("team_id", "0L AS size", "1L AS copied"))
    sums = (F.sum(col).alias(col) for col in ("size", "copied"))
    skewed_groups = (
        union_all(
            [worker_sizes, union_all(partial_sizes).groupBy("team_id").agg(*sums)]
        )
        .filter(f"size > {row_limit} OR copied > {COPIED_ROWS}")
        .collect()
    )
    if any(group.copied > COPIED_ROWS for group in skewed_groups):
        return NO_SALTING
    team_buckets, worker_buckets = {}, {}
    for group in skewed_groups:
        bucket_counts, key = (
            (team_buckets, group.team_id)
            if group.worker_id is None
            else (worker_buckets, group.worker_id)
        )
        min_buckets = ceil(group.size / max(row_limit, group.copied))
        if key is not None:
            bucket_counts[key] = max(
                bucket_counts.get(key, 1), 1 << (min_buckets - 1).bit_length()
            )
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return SaltPlan(
        cores * ceil(total_rows / (cores * ROWS_PER_TASK)), team_buckets, worker_buckets
    )


def find_oversized_teams(table: DataFrame) -> list[int]:
    """Return the teams too large to replicate. There is at most one per ``COPIED_ROWS`` rows."""
    sizes = table.dropna(subset="team_id").groupBy("team_id").count()
    return sorted(
        row.team_id for row in sizes.filter(F.col("count") > COPIED_ROWS).collect()
    )


def _salt_count_sql(column: str, counts: Mapping[int, int]) -> str:
    """Build SQL for a key's bucket count. Counts are powers of two, so the CASE stays short."""
    keys_by_count: dict[int, list[str]] = {}
    for key, count in sorted(counts.items()):
        keys_by_count.setdefault(count, []).append(f"{key}L")
    cases = " ".join(
        f"WHEN {column} IN ({', '.join(keys_by_count[n])}) THEN {n}"
        for n in keys_by_count
    )
    return f"CASE {cases} ELSE 1 END" if cases else "1"
