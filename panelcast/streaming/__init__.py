"""Structured Streaming consumers of the feed, which arrives as Parquet files in an inbox directory."""

from panelcast.streaming.monitors import ArrivalMonitor, PriceAlerts, SiteReadiness
from panelcast.streaming.tables import CityPrices, DistinctLines, LivePanel

__all__ = [
    "ArrivalMonitor",
    "CityPrices",
    "DistinctLines",
    "LivePanel",
    "PriceAlerts",
    "SiteReadiness",
]
