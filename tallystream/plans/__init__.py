"""Jobs and reports over a folder of tables (``<folder>/<table>.parquet``).

Every function takes ``(spark, data_dir)``, reads the tables it needs, and returns a
DataFrame. Settings come from :class:`tallystream.config.JobConfig`, overridable through
the session conf. Jobs that write (streams, exports, backfills) write under a fresh folder
in the session's shared checkpoint folder and return what they wrote, read back.
"""
