"""Job metrics: counts and facts a job reports besides its result table.

Metrics go to the ``prepwright`` logger and are kept in memory per job name,
so callers (and tests) can read the last values a job reported.
"""

from __future__ import annotations

import logging

log = logging.getLogger("prepwright")

_LAST: dict[str, dict[str, object]] = {}


def report(job: str, **metrics: object) -> None:
    """Record metrics of ``job`` and log them."""
    _LAST.setdefault(job, {}).update(metrics)
    log.info("%s: %s", job, ", ".join(f"{k}={v}" for k, v in metrics.items()))


def last(job: str) -> dict[str, object]:
    """The metrics ``job`` reported most recently (empty if none)."""
    return dict(_LAST.get(job, {}))
