"""Sales bonus payouts on Spark: validate inputs, compute payouts, reconcile and flag anomalies."""

from bonusbook.rules import Rules
from bonusbook.session import build_session
from bonusbook.sources.inputs import Inputs, read_inputs

__all__ = ["Inputs", "Rules", "build_session", "read_inputs"]
