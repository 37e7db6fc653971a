"""The pipeline of DataFrames derived from a set of input tables."""

from __future__ import annotations

from collections import ChainMap
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from daybook.functions.times import month_key, parse_date
from daybook.keys import WORKER_DAY_KEY, WORKER_MONTH_KEY, WORKER_KEY
from daybook.operators import cleaning, config, distances, names, routes
from daybook.operators.lanes import (
    SALT_COLUMN,
    NO_SALTING,
    SaltPlan,
    find_oversized_teams,
    plan_salting,
)
from daybook.operators.sets import union_all
from daybook.operators.skew import row_limit_if_exceeded
from daybook.sources.tables import TableFolder, Tables
from daybook.vocabulary import DEFAULT_RULES, Rules
from daybook.workspace import stage, stage_all


class Worklog:
    """Time entries, their configuration, and the DataFrames derived from them.

    Each DataFrame is built lazily on first access, from only the tables it depends on::

        entries -> names -> screened -> presence -+-> billable
                                                  +-> steps -> legs, days

    Accessing ``names``, or anything downstream of it, triggers a Spark job to resolve the names.
    """

    def __init__(self, tables: Tables, rules: Rules = DEFAULT_RULES):
        self.tables = tables
        self.rules = rules
        self._is_parsed = False
        self._keeps_lane = False

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        folder: str,
        rules: Rules = DEFAULT_RULES,
        **tables: DataFrame,
    ) -> Worklog:
        """Load the tables in ``folder``, overriding any that are passed as keyword arguments."""
        return cls(ChainMap(tables, TableFolder(spark, folder)), rules)

    @property
    def spark(self) -> SparkSession:
        return self.entries.sparkSession

    @cached_property
    def entries(self) -> DataFrame:
        """The raw entries, with time formats normalized if ``rules.more_time_formats`` is set."""
        entries = self.tables["time_entries"]
        return (
            cleaning.normalize_time_formats(entries)
            if self.rules.more_time_formats
            else entries
        )

    @cached_property
    def catalog(self) -> DataFrame:
        """One row per configured project."""
        return config.project_catalog(self.tables["project_rows"])

    @cached_property
    def mapping(self) -> DataFrame:
        """The alias mapping for project names, including renames."""
        return config.name_mapping(
            self.tables["project_rows"], self.tables["project_renames"]
        )

    @cached_property
    def settings(self) -> DataFrame:
        """The current home locations and ignore keywords."""
        return config.current_settings(self.tables["setting_rows"])

    @cached_property
    def lookup(self) -> DataFrame:
        """The lookup table of current distances, in both directions."""
        return distances.distance_lookup(self.tables["distance_rows"])

    @cached_property
    def names(self) -> DataFrame:
        """The resolved names, staged so that Spark picks a join strategy from their actual size."""
        resolved = names.resolve_names(
            self.entries, self.mapping, self.settings, self.rules
        )
        return names.apply_patterns(stage(resolved))

    @cached_property
    def screened(self) -> DataFrame:
        """All entries, parsed and resolved, with a rejection reason for the invalid ones."""
        return cleaning.validate_entries(self.entries, self.names, self.rules)

    @cached_property
    def presence(self) -> DataFrame:
        """The entries that passed validation."""
        return cleaning.presence_entries(self.screened)

    @cached_property
    def billable(self) -> DataFrame:
        """The entries of active projects, deduplicated by worker, date and start time."""
        return cleaning.billable_entries(self.presence)

    @cached_property
    def crowded(self) -> DataFrame | None:
        """The skewed workers, which have a day too large for one task.

        Dates are parsed only for workers whose total entry count exceeds the row limit.
        """
        row_limit = row_limit_if_exceeded(
            self.names.groupBy(WORKER_KEY).agg(F.sum("entries").alias("size"))
        )
        if row_limit is None:
            return None
        candidates = routes.find_skewed_workers(
            self.names, WORKER_KEY, row_limit, entries="entries"
        )
        candidate_entries = self.entries.join(candidates, WORKER_KEY, "left_semi")
        with_dates = candidate_entries.withColumn("work_date", parse_date("date_text"))
        return routes.find_skewed_workers(with_dates, WORKER_DAY_KEY, row_limit)

    @cached_property
    def steps(self) -> routes.RouteSteps:
        """Each day's ordered route legs, together with its attendance."""
        if self.lanes.tasks and self._oversized:
            salted_log, unsalted_log = self._without_and_with(self._oversized)
            return routes.union_steps(salted_log.steps, unsalted_log.steps)
        return routes.build_route_steps(
            *self._presence_apart(self.lanes), lanes=self.lanes
        )

    @cached_property
    def lanes(self) -> SaltPlan:
        """The salt plan for joining entries with their names and distances."""
        can_salt = ~_is_in_teams(self._oversized)
        distance_rows = self.tables["distance_rows"].filter(can_salt)
        return plan_salting(
            self.names.filter(can_salt), distance_rows, counts="entries"
        )

    @cached_property
    def _oversized(self) -> list[int]:
        """The teams that need unsalted joins, as their distances do not fit in a salt bucket."""
        return find_oversized_teams(self.tables["distance_rows"])

    def _without_and_with(self, team_ids: list[int]) -> tuple[Worklog, Worklog]:
        """Split into two worklogs: all other teams, which keep this salt plan, and ``team_ids``."""
        others, selected = (
            self._where(cond)
            for cond in (~_is_in_teams(team_ids), _is_in_teams(team_ids))
        )
        others.lanes, others._oversized = self.lanes, []
        return others, selected

    def _where(self, team_filter: Column) -> Worklog:
        filtered = {
            name: self.tables[name].filter(team_filter)
            for name in ("time_entries", "distance_rows")
        }
        subset = Worklog(ChainMap(filtered, self.tables), self.rules)
        subset.names = self.names.filter(team_filter)
        if self._is_parsed:
            subset.presence, subset._is_parsed = self.presence.filter(team_filter), True
        return subset

    def presence_by_day(self) -> DataFrame:
        """Return ``presence``, salted if possible so grouping by day needs no extra shuffle."""
        salt_plan = plan_salting(self.names, counts="entries")
        if not salt_plan.tasks or self.crowded is not None:
            return self.presence
        return self._presence_apart(salt_plan)[0]

    def _presence_apart(
        self, salt_plan: SaltPlan, months: DataFrame | None = None
    ) -> list[DataFrame]:
        """Return the presence entries of non-skewed workers, then of skewed workers, if any."""
        if self._is_parsed:
            return routes.split_by_skew(self.presence, self.crowded)
        # Split before parsing, so that each subset parses only its own entries.
        return [
            cleaning.presence_entries(
                cleaning.validate_entries(
                    subset, self.names, self.rules, subset_plan, months
                )
            )
            for subset, subset_plan in zip(
                routes.split_by_skew(self.entries, self.crowded),
                (salt_plan, NO_SALTING),
            )
        ]

    @cached_property
    def legs(self) -> DataFrame:
        """The route legs, without distances."""
        return routes.route_legs(self.steps).drop(SALT_COLUMN)

    @cached_property
    def priced_legs(self) -> DataFrame:
        """The route legs, joined with their distances."""
        return routes.price_legs(
            routes.route_legs(self.steps), self.lookup, self.lanes
        ).drop(SALT_COLUMN)

    @cached_property
    def days(self) -> DataFrame:
        """One row per worker and day, with attendance, route and mileage."""
        return routes.work_days(self.steps, self.lookup, keep_lane=self._keeps_lane)

    @cached_property
    def active_only_days(self) -> DataFrame:
        """``days`` under the legacy rule: only billed entries count, and tags are ignored."""
        # Keep referencing the tag columns so the shuffle matches ``days`` and Spark reuses it.
        always_false = ~col("is_billed") if self._keeps_lane else lit(False)
        cleared_tags = {
            tag: col(tag) & always_false for tag in ("is_outside", "is_no_travel")
        }
        steps = routes.build_route_steps(
            self.billable.withColumns(cleared_tags), lanes=self.lanes
        )
        return routes.work_days(steps, self.lookup, keep_lane=self._keeps_lane)

    def divided(self, *, parse_once: bool = False) -> list[Worklog]:
        """Split the teams into one or two worklogs, whose results the caller unions.

        If each of a team's workers falls in a single salt bucket, its days and billable entries
        keep the salt column and can be combined by worker, month or day without another shuffle.
        Any other teams go into a separate worklog, to which ``parse_once`` applies.
        """
        if not self.lanes.tasks:
            return [self.parse_once() if parse_once else self]
        excluded_teams = list(self._oversized)
        if split_workers := list(self.lanes.workers):
            is_split = col("worker_id").isin(split_workers) & _is_in_teams(
                list(self.lanes.teams)
            )
            split_teams = self.names.filter(is_split).select("team_id").distinct()
            excluded_teams += [row.team_id for row in split_teams.collect()]
        salted_log, excluded_log = self._without_and_with(excluded_teams)
        salted_log.crowded, salted_log._keeps_lane = None, True
        # Each task holds the sort buffers of two relations at once, so halve its salt buckets.
        salt_plan = salted_log.lanes = SaltPlan(2 * self.lanes.tasks, self.lanes.teams)
        presence = salt_plan.deal(salted_log._presence_apart(salt_plan)[0], "work_date")
        billed = cleaning.mark_billed(presence).filter("is_billed")
        salted_log.billable = billed.withColumn("work_month", month_key("work_date"))
        if not excluded_teams:
            return [salted_log]
        return [salted_log, excluded_log.parse_once() if parse_once else excluded_log]

    def parse_once(self, *extra_cols: str, months: DataFrame | None = None) -> Worklog:
        """Stage ``presence`` with any ``extra_cols``. Call this before deriving several results.

        If ``months`` is given, only entries matching its worker-month keys are kept.
        """
        salt_plan = (
            NO_SALTING
            if self._is_parsed
            else plan_salting(self.names, counts="entries")
        )
        month_keys = None if months is None else months.select(WORKER_MONTH_KEY)
        subsets = (
            self._presence_apart(salt_plan, month_keys)
            if salt_plan.tasks
            else [self.presence]
        )
        if month_keys is not None:
            distinct_keys = month_keys.distinct().withColumn("is_wanted", lit(True))
            subsets = [
                salt_plan.join(df, distinct_keys, WORKER_MONTH_KEY).filter("is_wanted")
                for df in subsets
            ]
        flagged = union_all(map(cleaning.mark_billed, subsets))
        flag_cols = {"is_billed"}.intersection(flagged.columns)
        output_cols = [
            *cleaning.PRESENCE_COLUMNS,
            "home",
            "is_active",
            *extra_cols,
            *flag_cols,
        ]
        self.presence = stage(flagged.selectExpr(*output_cols))
        self._is_parsed = True
        return self

    def stage_for_reports(self) -> Worklog:
        """Stage ``days`` and ``billable`` for the monthly reports, parsing the entries once."""
        if not self._is_parsed:
            self.parse_once("full_notes")
        billable = self.billable.selectExpr(*cleaning.BILLABLE_COLUMNS, "full_notes")
        self.days, self.billable = stage_all(self.days, billable)
        return self

    def stage_configuration(self) -> Worklog:
        """Stage the aliases and settings. Call this before applying them to many batches."""
        self.mapping, self.settings = stage_all(self.mapping, self.settings)
        return self

    def with_entries(self, entries: DataFrame) -> Worklog:
        """Return a new worklog for ``entries`` with the same configuration."""
        log = Worklog(ChainMap({"time_entries": entries}, self.tables), self.rules)
        log.mapping, log.settings = self.mapping, self.settings
        return log


def _is_in_teams(team_ids: list[int]) -> Column:
    return col("team_id").isin(team_ids).eqNullSafe(True)
