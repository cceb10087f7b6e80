"""Default reporting period and revenue activation policy."""

from dataclasses import dataclass
from datetime import date

from revpulse.errors import ConfigurationError

# Defaults for every job that takes a year or an anchor (the report's as-of date).
YEAR = 2026
ANCHOR = date(YEAR, 12, 31)


@dataclass(frozen=True)
class ActivationPolicy:
    """An account is activated once it uses ``gate_pct`` percent of its credits over ``window_days``.

    Contracts less than ``grace_days`` days old are still onboarding and are exempt from this threshold.
    """

    window_days: int = 90
    gate_pct: float = 50.0
    grace_days: int = 45

    def __post_init__(self) -> None:
        if self.window_days < 1 or self.gate_pct <= 0 or self.grace_days < 0:
            raise ConfigurationError(
                f"window and gate must be positive and grace not negative: {self}"
            )


STANDARD_POLICY = ActivationPolicy()
