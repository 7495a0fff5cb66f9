"""Brute-force Python models of the click rules, used as independent test oracles.

They work row by row on plain Python values with the standard ``json``
module, so they share no code or Spark behaviour with the library.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from decimal import Decimal, InvalidOperation

FIELDS = ("short_id", "short_created_by", "long_url", "ip_address", "user_agent",
          "referer", "x_forwarded_for", "request_host")

_NUMERIC = re.compile(r"^[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$")


class _Obj(list):
    """A JSON object kept as its list of (name, value) pairs, repeats included."""


class _Number(str):
    """A JSON number with a fraction or exponent, as it is spelled."""


def _reject_constant(name):
    raise ValueError(f"non-numeric constant {name}")


_DECODER = json.JSONDecoder(object_pairs_hook=_Obj, parse_constant=_reject_constant, parse_float=_Number)


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return str(v)
    return json.dumps(_plain(v), separators=(",", ":"), ensure_ascii=False)


def _plain(v):
    if isinstance(v, _Obj):
        return {k: _plain(x) for k, x in v}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return float(v) if isinstance(v, _Number) else v


def _creator(v):
    """(value, ok) for the raw JSON value of short_created_by."""
    if v is None or v == "":
        return None, True
    if isinstance(v, bool) or isinstance(v, (list, _Obj)):
        return None, False
    if isinstance(v, str):
        if not _NUMERIC.match(v):
            return None, False
        try:
            d = Decimal(v)
        except InvalidOperation:
            return None, False
    else:
        d = Decimal(str(v))
    t = int(d)  # truncates toward zero
    if -2**31 <= t <= 2**31 - 1:
        return t, True
    return None, False


def decode(value):
    """(reason, fields dict) for one payload; reason None when accepted."""
    if value is None:
        return "malformed", None
    text = value.lstrip(" \t\r\n")
    try:
        obj, _end = _DECODER.raw_decode(text)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, _Obj):
        return "malformed", None
    pairs = list(obj)
    if any(k not in FIELDS for k, _ in pairs):
        return "unknown_field", None
    last = {}
    for k, v in pairs:
        last[k] = v
    if last.get("short_id") is None:
        return "null_key", None
    creator, ok = _creator(last.get("short_created_by"))
    if not ok:
        return "bad_type", None
    fields = {k: _as_text(last.get(k)) for k in FIELDS}
    fields["short_created_by"] = creator
    return None, fields


def accepted(rows):
    """Accepted clicks from message rows (dicts), one per distinct position."""
    out = {}
    for r in rows:
        pos = (r["topic_partition"], r["topic_offset"])
        if pos in out:
            continue
        reason, fields = decode(r["value"])
        if reason is None:
            out[pos] = dict(fields, event_ts=r["event_ts"], topic_partition=pos[0],
                            topic_offset=pos[1], msg_key=r.get("msg_key"))
    return list(out.values())


def window_of(ts_micros, seconds=10):
    step = seconds * 1_000_000
    return ts_micros - ts_micros % step


def totals(clicks, merge="overwrite", null_key=None, previous=None):
    """Per-link totals by replaying windows in start order, as the upsert does.

    ``clicks`` are dicts with short_id, ts (microseconds), country, referer.
    Returns {short_id: (count, countries dict, referers dict)}.
    """
    windows = defaultdict(list)
    for c in clicks:
        windows[(c["short_id"], window_of(c["ts"]))].append(c)
    state = {}
    for sid, (cnt, cmap, rmap) in (previous or {}).items():
        state[sid] = [cnt, dict(cmap), dict(rmap)]
    for (sid, _w), group in sorted(windows.items(), key=lambda kv: (kv[0][0], kv[0][1])):
        maps = []
        for dim in ("country", "referer"):
            hist = defaultdict(int)
            blank = False
            for c in group:
                k = c[dim]
                if k is None:
                    if null_key is None:
                        blank = True
                        continue
                    k = null_key
                hist[k] += 1
            maps.append({} if blank else dict(hist))
        st = state.setdefault(sid, [0, {}, {}])
        st[0] += len(group)
        for i, m in enumerate(maps, start=1):
            for k, v in m.items():
                st[i][k] = st[i].get(k, 0) + v if merge == "add" else v
    return {sid: (v[0], v[1], v[2]) for sid, v in state.items()}


def to_json_text(m):
    """Compact JSON object text with keys in code-point order."""
    return json.dumps(dict(sorted(m.items())), separators=(",", ":"), ensure_ascii=False)
