"""Publishing: versioned Parquet tables with all-or-nothing commits."""

__all__ = []
