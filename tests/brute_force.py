"""Brute-force Python statement of the game-message rules, row by row, for tests."""

from __future__ import annotations

import json
import math
import re

import pyarrow.parquet as pq

FIELDS = [
    "casino", "game", "provider", "rtp", "volatility", "jackpot", "country_availability",
    "min_bet", "max_win", "game_type", "game_category", "license_jurisdiction", "release_year",
    "currency", "mobile_compatible", "free_spins_feature", "bonus_buy_available",
    "max_multiplier", "languages", "last_updated",
]
_NUMBER = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")
_INT = re.compile(r"([+-]?[0-9]+)([.][0-9]+)?")


def _strip(s: str) -> str:
    return s.strip()


def decode(value):
    if value is None:
        return None
    try:
        text = value.decode("utf-8")
        obj = json.loads(text, parse_float=lambda x: ("n", x), parse_int=lambda x: ("n", x),
                         parse_constant=lambda x: ("n", x))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for f in FIELDS:
        v = obj.get(f)
        if isinstance(v, tuple):
            v = v[1]
        elif isinstance(v, bool):
            v = "true" if v else "false"
        elif isinstance(v, (dict, list)):
            v = json.dumps(v, separators=(",", ":"), ensure_ascii=False)
        out[f] = v
    return out


def to_double(s):
    if s is None:
        return None
    t = _strip(s)
    if t == "NaN":
        return float("nan")
    if _NUMBER.fullmatch(t):
        return float(t)
    return None


def to_int(s):
    if s is None:
        return None
    m = _INT.fullmatch(_strip(s))
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


def to_flag(s):
    return None if s is None else s in ("True", "true", "1")


def messages(path):
    rows = pq.read_table(path).to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def detail(path):
    out = []
    for m in messages(path):
        d = decode(m["value"]) or {f: None for f in FIELDS}
        rtp = to_double(d["rtp"])
        if d["casino"] is None or d["game_category"] is None or rtp is None:
            continue
        if not (math.isnan(rtp) or rtp >= 96.0):
            continue
        out.append((
            d["casino"], d["game"], d["provider"], rtp, d["volatility"], d["jackpot"], d["game_type"],
            d["game_category"], to_double(d["min_bet"]), to_double(d["max_win"]), to_int(d["release_year"]),
            to_flag(d["mobile_compatible"]), to_double(d["max_multiplier"]),
            m["offset"], m["partition"],
        ))
    return out
