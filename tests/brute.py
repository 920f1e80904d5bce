"""Plain-Python restatements of the decoding rules, used as test oracles."""

from __future__ import annotations

import datetime as dt
import json
import re

WHITE = set("\t\n\x0b\x0c\r \x85\xa0     　") | {
    chr(c) for c in range(0x2000, 0x200B)}
ISO = re.compile(r"(\d{4}-\d{2}-\d{2})(?:T(\d{2}:\d{2})(:\d{2})?(\.\d{1,9})?)?"
                 r"(Z|[+-]\d{2}:?\d{2})?")
US = re.compile(r"(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2})")
FIELDS = {"id": ("id", "Id"), "source": ("source", "Source"), "level": ("level", "Level"),
          "message": ("message", "Message"), "partition_key": ("partitionKey", "PartitionKey"),
          "timestamp": ("timestamp", "Timestamp")}
ABSENT = object()


def blank(s) -> bool:
    return s is None or all(ch in WHITE for ch in s)


def u16(s: str) -> int:
    return len(s.encode("utf-16-le")) // 2


def _reject(_):
    raise ValueError("non-standard constant")


def parse_ts(s: str):
    m = ISO.fullmatch(s)
    if m:
        date, hm, ss, frac, zone = m.groups()
        try:
            base = dt.datetime.strptime(f"{date}T{hm or '00:00'}{ss or ':00'}",
                                        "%Y-%m-%dT%H:%M:%S")
        except ValueError:
            return None
        if frac:
            base = base.replace(microsecond=int((frac[1:] + "000000")[:6]))
        if zone and zone != "Z":
            sign = 1 if zone[0] == "+" else -1
            z = zone[1:].replace(":", "")
            base -= sign * dt.timedelta(hours=int(z[:2]), minutes=int(z[2:]))
        return base
    m = US.fullmatch(s)
    if m:
        mo, d, y, h, mi, se = map(int, m.groups())
        try:
            return dt.datetime(y, mo, d, h, mi, se)
        except ValueError:
            return None
    return None


def decode(body, env_pk, seq, offset, now):
    """(record dict or None, poison reason or None); times naive UTC."""
    if blank(body):
        return None, "blank_body"
    try:
        obj = json.loads(body, parse_constant=_reject)
    except (ValueError, RecursionError):
        return None, "malformed_json"
    if not isinstance(obj, dict):
        return None, "wrong_type"
    chosen = {}
    for name, (camel, pascal) in FIELDS.items():
        chosen[name] = obj[camel] if camel in obj else obj.get(pascal, ABSENT)
    for name in ("id", "source", "level", "message", "partition_key"):
        v = chosen[name]
        if not (v is ABSENT or v is None or isinstance(v, str)):
            return None, "wrong_type"
    if chosen["id"] is not ABSENT and blank(chosen["id"]):
        return None, "blank_id"
    key = chosen["id"] if chosen["id"] is not ABSENT else \
        f"{env_pk if env_pk is not None else 'none'}_{seq}_{offset}"

    def text(n, default):
        v = chosen[n]
        return default if v is ABSENT or v is None else v
    source, level, message = text("source", "Unknown"), text("level", "INFO"), text("message", "")
    pk = env_pk if chosen["partition_key"] is ABSENT else chosen["partition_key"]
    if u16(key) > 256 or u16(source) > 100 or u16(level) > 50 or (pk is not None and u16(pk) > 100):
        return None, "too_long"
    ts = chosen["timestamp"]
    event_time = (parse_ts(ts) if isinstance(ts, str) else None) or now
    return dict(event_key=key, source=source, level=level, message=message,
                partition_key=pk, event_time=event_time), None


REQUEST_FIELDS = ("message", "source", "level", "partitionkey")


def _ci(obj: dict, name: str):
    keys = sorted(k for k in obj if k.lower() == name)
    return obj[keys[0]] if keys else ABSENT


def parse_request(endpoint: str, body: str):
    """(shape, events): events are dicts of bound fields, or None for a null element."""
    try:
        obj = json.loads(body, parse_constant=_reject)
    except (ValueError, RecursionError):
        return "unparsable", []
    if not isinstance(obj, dict):
        return "unparsable", []
    if endpoint == "single":
        items = [obj]
    else:
        ev = _ci(obj, "events")
        if ev is ABSENT or ev is None:
            return "empty_list", []
        if not isinstance(ev, list):
            return "unparsable", []
        items = ev
    events = []
    for item in items:
        if item is None:
            events.append(None)
            continue
        if not isinstance(item, dict):
            return "unparsable", []
        fields = {}
        for f in REQUEST_FIELDS:
            v = _ci(item, f)
            if not (v is ABSENT or v is None or isinstance(v, str)):
                return "unparsable", []
            fields[f] = None if v is ABSENT else v
        events.append(fields)
    if endpoint != "single" and not events:
        return "empty_list", []
    return "ok", events


def admit_event(e):
    """(reason or None, defaulted fields)."""
    if e is None:
        return "null_event", None
    source = "API" if e["source"] is None else e["source"]
    level = "INFO" if e["level"] is None else e["level"]
    if blank(e["message"]):
        return "blank_message", None
    if blank(source):
        return "blank_source", None
    return None, dict(message=e["message"], source=source, level=level,
                      partition_key=e["partitionkey"])


def outcome(endpoint, shape, events):
    if shape != "ok":
        return 400, 0
    if endpoint == "single":
        e = events[0]
        if blank(e["message"]):
            return 400, 0
        if e["source"] is not None and blank(e["source"]):
            return 500, 0
        return 202, 1
    if any(e is None for e in events):
        return 500, 0
    for i, e in enumerate(events):
        if blank(e["message"]) or (e["source"] is not None and blank(e["source"])):
            return 500, i
    return 202, len(events)


def pack(sizes, cap):
    """Greedy order-keeping packing; None marks an oversize event."""
    out, send, total = [], -1, 0
    for s in sizes:
        if s > cap:
            out.append(None)
        elif send >= 0 and total + s <= cap:
            total += s
            out.append(send)
        else:
            send, total = send + 1, s
            out.append(send)
    return out
