"""Run parameters of one reporting cycle for one client."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class RunParams:
    """Parameters every cleansing rule and report reads.

    ``eoc`` is the cycle end ("end of cycle"), ``cycle_start`` its first day,
    ``client_type`` decides the government-client rule for relationship codes,
    and ``master_version`` is the version grouping masters must carry.
    """

    eoc: dt.date = dt.date(2014, 9, 30)
    cycle_start: dt.date = dt.date(2009, 10, 1)
    client_type: str = "Commercial"
    master_version: str = "M1.5"

    @property
    def is_government_client(self) -> bool:
        return self.client_type.lower() in ("medicare", "medicaid")


DEFAULT_PARAMS = RunParams()
