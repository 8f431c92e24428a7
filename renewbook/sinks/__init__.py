"""Writers for report datasets."""

__all__ = []
