"""Checking job arguments on the driver before any data is read."""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

_ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|([+-])(\d{2}):(\d{2}))")
_INT = re.compile(r"[+-]?\d+")

MODES = ("default", "literal")


def parse_cutoff(text: str) -> int:
    """Epoch ms of a strict ISO 8601 cutoff (seconds, then ``Z`` or ``±hh:mm``).

    Raises ``ValueError`` for anything else, including impossible dates.
    """
    m = _ISO.fullmatch(text or "")
    if not m:
        raise ValueError(f"cutoff {text!r} is not yyyy-MM-ddTHH:mm:ss with Z or +hh:mm")
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    if m.group(7) == "Z":
        offset = timedelta(0)
    else:
        hh, mm = int(m.group(9)), int(m.group(10))
        if hh > 18 or mm > 59 or (hh == 18 and mm > 0):
            raise ValueError(f"cutoff {text!r} has an offset out of range")
        offset = timedelta(hours=hh, minutes=mm) * (1 if m.group(8) == "+" else -1)
    local = datetime(y, mo, d, h, mi, s, tzinfo=timezone(offset))
    return int(local.timestamp()) * 1000


def parse_iterations(text) -> int:
    """A 32-bit iteration count of at least 1; raises ``ValueError`` otherwise."""
    s = str(text)
    if not _INT.fullmatch(s):
        raise ValueError(f"iterations {text!r} is not an integer")
    n = int(s)
    if not -2**31 <= n < 2**31:
        raise ValueError(f"iterations {text!r} does not fit 32 bits")
    if n < 1:
        raise ValueError(f"iterations must be at least 1, got {n}")
    return n


def parse_mode(mode: str | None) -> str:
    """``default`` (also for NULL) or ``literal``."""
    m = "default" if mode is None else mode
    if m not in MODES:
        raise ValueError(f"mode {mode!r} is not one of {MODES}")
    return m
