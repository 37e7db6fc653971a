"""Composite keys for joins and grouping. Identifiers are scoped to a team."""

WORKER_KEY = ["team_id", "worker_id"]
WORKER_MONTH_KEY = [*WORKER_KEY, "work_month"]
WORKER_DAY_KEY = [*WORKER_KEY, "work_date"]
SLOT_KEY = [*WORKER_DAY_KEY, "start_s"]

PROJECT_KEY = ["team_id", "project"]
PLACE_KEY = ["team_id", "place"]
DIRECTED_PAIR_KEY = ["team_id", "origin", "dest"]
PAIR_KEY = ["team_id", "place_a", "place_b"]
