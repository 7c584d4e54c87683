"""Job settings and the working folder for streaming checkpoints and written tables."""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import SparkSession

DEFAULT_NAMESPACE = "example"
DEFAULT_KIND = "ExampleUserStats"
DEFAULT_TRIGGER_SECONDS = 10

CONF_PREFIX = "tallystream."


@dataclass(frozen=True)
class StatsTarget:
    """The key prefix a counting job writes under: (project, namespace, kind).

    Values are used exactly as given: no trimming or case folding, and the empty
    namespace is a namespace of its own.
    """

    project: str
    namespace: str = DEFAULT_NAMESPACE
    kind: str = DEFAULT_KIND


def to_epoch_ms(value: datetime | int) -> int:
    """Epoch milliseconds of an aware datetime (naive ones are taken as UTC) or an int."""
    if isinstance(value, int):
        return value
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1000 + delta.microseconds // 1000


def parse_instant(text: str) -> int:
    """Epoch ms of an ISO-8601 instant such as ``2026-04-01T00:00:00Z`` or of plain digits."""
    text = text.strip()
    if text.lstrip("-").isdigit():
        return int(text)
    return to_epoch_ms(datetime.fromisoformat(text.replace("Z", "+00:00")))


@dataclass(frozen=True)
class JobConfig:
    """Settings of the archive reports and jobs in :mod:`tallystream.plans`.

    ``now_ms`` is the clock written into ``updated`` and used to stamp events without a
    time; ``window_seconds`` is the arrival-batch length of the per-batch reports;
    ``cut_ms`` splits the archive for the restart scenarios; ``erased_users`` lists the users of
    an erasure request. Every field can be
    overridden through the Spark session conf, key ``tallystream.<field>`` (for example
    ``--conf tallystream.project=my-project``).
    """

    project: str = "actv-demo-41207"
    namespace: str = DEFAULT_NAMESPACE
    kind: str = DEFAULT_KIND
    now_ms: int = 1775001600000  # 2026-04-01T00:00:00Z, the as-of time of the archive
    window_seconds: int = 86400  # daily arrival batches for reports over a month of data
    cut_ms: int = 1773532800000  # 2026-03-15T00:00:00Z
    trigger_seconds: int = DEFAULT_TRIGGER_SECONDS
    max_files_per_trigger: int = 1000
    erased_users: str = "3,7"

    @property
    def target(self) -> StatsTarget:
        return StatsTarget(self.project, self.namespace, self.kind)

    @classmethod
    def from_session(cls, spark: SparkSession) -> "JobConfig":
        base = cls()
        updates = {}
        for name, current in base.__dict__.items():
            raw = spark.conf.get(CONF_PREFIX + name, None)
            if raw is None:
                continue
            if name.endswith("_ms"):
                updates[name] = parse_instant(raw)
            elif isinstance(current, int):
                updates[name] = int(raw)
            else:
                updates[name] = raw
        return replace(base, **updates)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables, from ``spark.checkpoint.dir``.

    On a cluster the setting is required, since executors and restarts must see the same
    files. In local mode, where the machine's disk is the shared storage, a fresh temporary
    folder becomes the checkpoint folder when none is set.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallystream-"))
        found = sc.getCheckpointDir()
    return found.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder for one run of ``job`` under the shared folder; a new one on every call."""
    path = f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
