"""DataFrame-to-DataFrame operators; they compose with ``df.transform`` and work on streams
wherever Spark allows the underlying operation."""
