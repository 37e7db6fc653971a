"""Billing, attendance and mileage reports from workforce time logs."""

from daybook.session import build_session
from daybook.sinks.store import Store
from daybook.vocabulary import Rules
from daybook.worklog import Worklog

__all__ = ["Rules", "Store", "Worklog", "build_session"]
