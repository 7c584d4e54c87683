"""Reference SQL (DuckDB dialect) for the reports that plain SQL states exactly.

Each ``<name>.sql`` file beside this module computes what the job of the same name in
:mod:`tallystream.plans.batch` returns, over views named after the tables. They use the
default settings of :class:`tallystream.config.JobConfig`.
"""

from __future__ import annotations

from importlib import resources

NAMES = (
    "assign_arrival_batches",
    "compact_stats_changelog",
    "encode_actions_json",
    "find_total_regressions",
    "redelivery_report",
    "stats_by_namespace",
    "upsert_user_stats",
    "write_stats_partitioned",
)


def reference_sql() -> dict[str, str]:
    folder = resources.files(__package__)
    return {name: folder.joinpath(f"{name}.sql").read_text() for name in NAMES}
