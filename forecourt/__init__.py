"""Sales reports and incentive payouts for dealer networks, on Apache Spark."""

from forecourt.programme import STANDARD, Programme
from forecourt.session import build_session
from forecourt.sources.inputs import Inputs
from forecourt.sources.store import Store

__all__ = ["STANDARD", "Inputs", "Programme", "Store", "build_session"]
