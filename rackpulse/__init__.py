"""Server monitoring on Spark: publish metric samples to topics, land them, and alert on them."""

from rackpulse.model import Limits, SlidingWindow
from rackpulse.session import build_session

__all__ = ["Limits", "SlidingWindow", "build_session"]
