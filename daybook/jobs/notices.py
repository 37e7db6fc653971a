"""Log findings that need manual review and store them as tables alongside a job's output."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from daybook.sinks.store import Store, new_version

logger = logging.getLogger("daybook")


def report(
    store: Store, name: str, findings: DataFrame, *, add: bool = False
) -> DataFrame:
    """Write findings to table ``name``, log a warning if there are any, and return them.

    Overwrites the table by default, or appends to it if ``add`` is true.
    """
    if not add:
        store.drop(name)
    stored = store.append(name, findings)
    log_findings(store, name, stored)
    return stored


def log_findings(store: Store, name: str, findings: DataFrame) -> None:
    """Log a warning with the row count and a sample row if there are any findings."""
    count, example = findings.selectExpr(
        "count(*)", "to_json(first(struct(*)))"
    ).collect()[0]
    if count:
        logger.warning("%d %s in %s, such as %s", count, name, store.root, example)


def publish_scores(out: str, name: str, scores: DataFrame) -> None:
    """Publish and log a single-row table of model scores."""
    with new_version(scores.sparkSession, out) as store:
        store.replace(name, scores)
    logger.info("%s: %s", name, store[name].first().asDict())
