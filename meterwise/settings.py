"""Run parameters of the interval sync and the shape of the wide profile row."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timedelta

# Start used for a meter that has no stored checkpoint yet.
DEFAULT_START = datetime(2023, 5, 18, 0, 0)

# Channels a metering head-end sends, and the phases each may carry.
ENERGY_CHANNELS = ("kwh_imp", "kwh_exp", "kvarh_imp", "kvarh_exp")
PHASED_CHANNELS = ("i", "v", "ang", "thdi", "thdv")
POWER_FACTOR = "pf"
ALL_PHASES = 3  # phase number of the all-phase power factor

# One node per measure of the wide row: (column, channel, phase, parent column, match).
# A measure is filled only when its parent's reading exists; "exact" nodes must
# also share the parent's exact timestamp, "minute" nodes only its minute.
PROFILE_TREE = (
    ("i_a", "i", 0, None, "minute"),
    ("i_b", "i", 1, "i_a", "exact"),
    ("i_c", "i", 2, "i_a", "exact"),
    ("v_a", "v", 0, "i_a", "minute"),
    ("v_b", "v", 1, "v_a", "exact"),
    ("v_c", "v", 2, "v_a", "exact"),
    ("pf", "pf", 3, "i_a", "minute"),
    ("ang_a", "ang", 0, "i_a", "minute"),
    ("ang_b", "ang", 1, "ang_a", "exact"),
    ("ang_c", "ang", 2, "ang_a", "exact"),
    ("kvarh_imp", "kvarh_imp", None, "ang_a", "minute"),
    ("kvarh_exp", "kvarh_exp", None, "kvarh_imp", "minute"),
    ("kwh_imp", "kwh_imp", None, "i_a", "minute"),
    ("kwh_exp", "kwh_exp", None, "kwh_imp", "minute"),
)

MEASURES = tuple(node[0] for node in PROFILE_TREE)

# Columns of a profile row, in storage order.
PROFILE_COLUMNS = ("meter_id", "device_no") + MEASURES + (
    "ts",
    "contract_account",
    "period_year",
    "period_month",
)


def floor_datetime(moment: datetime, minutes: int = 15) -> datetime:
    """Floor a Python datetime to a multiple of ``minutes`` within its hour."""
    return moment.replace(minute=moment.minute - moment.minute % minutes, second=0, microsecond=0)


@dataclass(frozen=True)
class SyncSettings:
    """Parameters of one sync run.

    ``now`` is the moment the run starts. The cut-off is ``now`` floored to the
    slot, minus ``lag_slots`` slots: the latest interval the run may read, so a
    run at 10:44 reads up to 10:15.
    """

    now: datetime
    default_start: datetime = DEFAULT_START
    slot_minutes: int = 15
    lag_slots: int = 1

    @property
    def slot(self) -> timedelta:
        return timedelta(minutes=self.slot_minutes)

    @property
    def cutoff(self) -> datetime:
        return floor_datetime(self.now, self.slot_minutes) - self.lag_slots * self.slot

    def at(self, now: datetime) -> "SyncSettings":
        """The same settings for a run started at another moment."""
        return replace(self, now=now)


# The run the bundled sample tables are built around.
SAMPLE_RUN = SyncSettings(now=datetime(2023, 6, 3, 12, 20))
