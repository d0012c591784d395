"""Turn a sample panel of site-level drug sales into full-market estimates, on Spark."""

from panelcast.settings import Settings

__all__ = ["Settings"]
