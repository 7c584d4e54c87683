"""Repairing quarantined messages whose user is still clear, so that they can be counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.operators.ingest import parse_payloads
from tallystream.operators.publish import canonical_messages
from tallystream.sources.messages import as_messages, read_messages, write_messages


def repaired_messages(quarantine: DataFrame) -> DataFrame:
    """The quarantined messages that two changes make valid, as messages to send again.

    A ``userId`` in quotes that has only the digits 0-9 becomes that number, and a ``timestamp``
    that is not an integer is left out. Ids and arrival stay. Repeated rows stay repeated.
    """
    events = parse_payloads(quarantine.drop("reason"), repair=True).where("valid")
    return as_messages(canonical_messages(events), F.col("publish_time"))


def resend_repaired(quarantine: DataFrame, landing: str) -> DataFrame:
    """Write what can be repaired into the folder ``landing`` and return what stays quarantined.

    The folder must exist and tells what was sent before, so nothing is sent twice. All rows of a
    delivery (``ack_id``) go into one file: a job that dies while it writes has sent all or none.
    """
    sent = read_messages(quarantine.sparkSession, landing).select("ack_id")
    new = repaired_messages(quarantine).join(sent, "ack_id", "left_anti")
    write_messages(new.repartition("ack_id"), landing)
    sent = read_messages(quarantine.sparkSession, landing).select("ack_id")  # lists the new files too
    return quarantine.join(sent, "ack_id", "left_anti")
