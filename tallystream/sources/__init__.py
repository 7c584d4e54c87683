"""Reading and writing the job's tables: queue messages, stats and the change log."""

from tallystream.sources.messages import read_messages, union_streams, write_messages
from tallystream.sources.tables import read_table, stream_table

__all__ = ["read_messages", "read_table", "stream_table", "union_streams", "write_messages"]
