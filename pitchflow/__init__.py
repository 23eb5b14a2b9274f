"""Football tracking and event analytics on Apache Spark."""

from pitchflow.config import DEFAULT, Config
from pitchflow.session import build_session

__all__ = ["DEFAULT", "Config", "build_session"]
