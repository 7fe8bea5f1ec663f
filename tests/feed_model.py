"""A plain-Python model of feed record checking, written independently of the
library, to test its Spark expressions against."""

from __future__ import annotations

import datetime as dt
import math
import re

import numpy as np

INT_RE = re.compile(r"[-+]?[0-9]+")
FLOAT_RE = re.compile(r"[-+]?[0-9]*\.?[0-9]+([eE][-+]?[0-9]+)?")
BLANK_RE = re.compile(r"[ \t\r\n]*")
SEP = "^%~"


def check_time(rest: str) -> None:
    """Raises ValueError unless ``rest`` is empty or a time of day, read part by part."""
    def take(width: int, below: int, needed: bool) -> bool:
        nonlocal rest
        for skip in (0, 1):
            part = rest[skip:skip + width]
            if len(part) == width and part.isascii() and part.isdigit() and not rest[:skip].isdigit():
                if int(part) < below:
                    rest = rest[skip + width:]
                    return True
        if needed:
            raise ValueError
        return False

    if rest:
        take(2, 24, True)
        take(2, 60, True)
        if len(rest) not in (3, 4) or not rest[-3:].isdigit():
            take(2, 60, False)
        take(3, 1000, False)
    if rest:
        raise ValueError


def convert(x: str, t: str):
    """Typed value of a non-empty field, or raise ValueError."""
    if t in ("int", "long"):
        if not INT_RE.fullmatch(x):
            raise ValueError
        v = int(x)
        bound = 2 ** 31 if t == "int" else 2 ** 63
        if not -bound <= v < bound:
            raise ValueError
        return v
    if t in ("float", "double"):
        if not FLOAT_RE.fullmatch(x):
            raise ValueError
        v = float(np.float32(x)) if t == "float" else float(x)
        if math.isinf(v):
            raise ValueError
        return v
    if t == "date":
        check_time(x[10:])
        return dt.date.fromisoformat(x[:10])
    return x.replace('"', "")


def check(value: str, layout: list[tuple[str, str]]):
    """(status, typed values or None, errors, field count)."""
    if BLANK_RE.fullmatch(value):
        return "skipped", None, [], 0
    fields = value.split(SEP)
    if len(fields) < len(layout):
        return "short", None, [], len(fields)
    typed, errors = [], []
    for x, (name, t) in zip(fields, layout):
        if x == "":
            typed.append("" if t == "string" else None)
            continue
        try:
            typed.append(convert(x, t))
        except (ValueError, OverflowError):
            typed.append(None)
            errors.append((name, t, x))
    return ("invalid" if errors else "accepted"), typed, errors, len(fields)
