"""Reporting configuration.

Every deployment-specific constant of the fact pipeline and the reports lives
in one frozen dataclass, so a job is a pure function of its inputs and this
configuration.  The defaults describe the test-automation warehouse the
library ships with; override fields with ``dataclasses.replace``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Test bundles whose runs are reportable: <os>_<suite>_release_e2e for the two
# mobile operating systems and twelve release suites.
BUNDLE_OSES = ("android", "ios")
BUNDLE_SUITES = (
    "core", "checkout", "courier", "merchant", "wallet", "growth",
    "search", "support", "l10n", "a11y", "canary", "smoke",
)

# Substrings of a build version that mark a release build, in the order used
# to name the release bucket of a build.
RELEASE_TOKENS = ("10000", "10001", "10002", "10003", "10004")

# Labels that make a tracker issue "tracked" (an issue without any of them
# does not join the facts at all).  Matched as case-sensitive substrings of
# the comma-joined label list.
TRACKED_LABEL_PATTERNS = (
    "E2EProductBug", "E2EProductFlowChange", "E2ETestScript", "E2EStudio",
    "E2EDeviceinfra", "E2E-EmulatorInfra", "E2ETestInfra", "E2EUserFunnel",
    "E2EWeb", "E2ELocalization", "E2EUserWorkFlow", "E2EAutomation",
    "E2EProductSafetyAndInsuranceSpecific", "#E2EMetesDelay",
    "#E2EOutOfRotation", "#E2EMaskedInfra", "#E2EFramework",
    "Needs-CAP-Attention",
)

# Allowed days to fix a ticket by priority (product bugs and infra failures).
SLA_DAYS_BY_PRIORITY = (("P0", 1), ("P1", 7), ("P2", 30), ("P3", 120), ("P4", 365))
# Allowed days to absorb a product flow change.
SLA_DAYS_FLOW_CHANGE = 14


def default_bundles() -> tuple[str, ...]:
    return tuple(f"{os_}_{suite}_release_e2e" for os_ in BUNDLE_OSES for suite in BUNDLE_SUITES)


@dataclass(frozen=True)
class ReportConfig:
    """Constants of the fact pipeline and the dashboard reports."""

    as_of: dt.date = dt.date(2025, 3, 31)
    floor_date: dt.date = dt.date(2025, 1, 1)
    framework: str = "appium"
    trigger: str = "auto-trigger"
    aborted_state: str = "aborted"
    evicted_l2: str = "evicted"
    bundles: tuple[str, ...] = field(default_factory=default_bundles)
    release_tokens: tuple[str, ...] = RELEASE_TOKENS
    lookback_days: int = 4
    excluded_lobs: tuple[str, ...] = ("Localization",)
    primary_tag: str = "primary"
    secondary_tag: str = "secondary"
    tracked_label_patterns: tuple[str, ...] = TRACKED_LABEL_PATTERNS
    sla_days_by_priority: tuple[tuple[str, int], ...] = SLA_DAYS_BY_PRIORITY
    sla_days_flow_change: int = SLA_DAYS_FLOW_CHANGE
    window_days: int = 30
    # Store whose published facts the reports read; None builds them from the sources.
    store_root: str | None = None

    @property
    def lookback_start(self) -> dt.date:
        return self.as_of - dt.timedelta(days=self.lookback_days)

    @property
    def window_start(self) -> dt.date:
        return self.as_of - dt.timedelta(days=self.window_days)


DEFAULT_CONFIG = ReportConfig()
