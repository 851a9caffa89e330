"""DataFrame -> DataFrame operators; all chain with ``df.transform(op, ...)``."""
