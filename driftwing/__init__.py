"""PySpark data processing for a fleet of underwater gliders."""

from driftwing.session import build_session

__all__ = ["build_session"]
__version__ = "0.1.0"
