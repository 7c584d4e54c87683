"""Erasing users from the stored tables, as privacy requests demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.operators.ingest import BAD, VALID, classify_messages


def without_users(table: DataFrame, users: list[int]) -> DataFrame:
    """The rows of other users and those without a user; ``users`` is the list of one request."""
    return table.where(F.col("user_id").isNull() | ~F.col("user_id").isin(users))


def _names(payload: Column, users: list[int]) -> Column:
    """Whether a text that is not a valid event still gives one of the users as its ``userId``."""
    numbers = "|".join(str(int(u)) for u in users)
    return payload.rlike(rf"""["']userId["']\s*:\s*["']?(?:{numbers})(?![\w.])""")


def messages_without_users(messages: DataFrame, users: list[int]) -> DataFrame:
    """Messages but for the users' valid events and the bad ones that name them.

    Messages without a body that can be decoded stay. Rows are unchanged.
    """
    if not users:
        return messages
    theirs = F.when(F.col("status") == VALID, F.col("user_id").isin(users)).when(F.col("status") == BAD, _names(F.col("payload"), users))
    return classify_messages(messages).where(~F.coalesce(theirs, F.lit(False))).select(*messages.columns)
