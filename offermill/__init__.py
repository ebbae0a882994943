"""Spark jobs that turn captured property-offer pages into clean tables and market reports."""

from offermill.config import AdApi, ListingSite
from offermill.functions.html import Selector
from offermill.session import build_session
from offermill.sources.inputs import Inputs, Pace, Source

__all__ = [
    "AdApi",
    "Inputs",
    "ListingSite",
    "Pace",
    "Selector",
    "Source",
    "build_session",
]
