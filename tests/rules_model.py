"""A plain-Python statement of the job's rules, record by record.

It uses Python's strict ``json`` module instead of Spark's parser, so the
tests compare two independent implementations. It is slow and single
threaded on purpose: it only ever sees small test tables.
"""

from __future__ import annotations

import json

MEMBERS = (("errorCode", "string"), ("timestamp", "integer"), ("description", "string"), ("moreInfo", "string"))
NAMES = tuple(n for n, _ in MEMBERS)
LONG_MIN, LONG_MAX = -(1 << 63), (1 << 63) - 1


class IntToken(int):
    pass


class FloatToken(float):
    pass


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def parse_strict(text):
    """(ok, value) under RFC 8259: one value, JSON white space around it."""
    if text is None:
        return False, None
    try:
        value = json.loads(
            text,
            parse_int=lambda s: IntToken(int(s)),
            parse_float=lambda s: FloatToken(float(s)),
            parse_constant=_reject_constant,
            object_pairs_hook=dict,
        )
    except (ValueError, RecursionError):
        return False, None
    return True, value


def reason_of(text, allow_unknown=False):
    ok, doc = parse_strict(text)
    if not ok:
        return "malformed"
    if not isinstance(doc, dict):
        return "not_object"
    if any(n not in doc for n in NAMES):
        return "required"
    for name, kind in MEMBERS:
        v = doc[name]
        if kind == "string" and not isinstance(v, str):
            return "type"
        if kind == "integer" and not isinstance(v, IntToken):
            return "type"
    if not allow_unknown and any(k not in NAMES for k in doc):
        return "unknown_field"
    if not LONG_MIN <= doc["timestamp"] <= LONG_MAX:
        return "overflow"
    return None


def all_violations(text):
    """(field, rule) of every broken rule; [] when valid."""
    ok, doc = parse_strict(text)
    if not ok:
        return [(None, "malformed")]
    if not isinstance(doc, dict):
        return [(None, "not_object")]
    out = [(n, "required") for n in NAMES if n not in doc]
    for name, kind in MEMBERS:
        if name not in doc:
            continue
        v = doc[name]
        if (kind == "string" and not isinstance(v, str)) or (kind == "integer" and not isinstance(v, IntToken)):
            out.append((name, "type"))
    out += [(k, "unknown_field") for k in doc if k not in NAMES]
    ts = doc.get("timestamp")
    if isinstance(ts, IntToken) and not LONG_MIN <= ts <= LONG_MAX:
        out.append(("timestamp", "overflow"))
    return out


def event_of(text):
    return json.loads(text, parse_int=int)


def json_string(s: str) -> str:
    out = ['"']
    short = {'"': '\\"', "\\": "\\\\", "\b": "\\b", "\f": "\\f", "\n": "\\n", "\r": "\\r", "\t": "\\t"}
    for ch in s:
        if ch in short:
            out.append(short[ch])
        elif ord(ch) < 0x20:
            out.append("\\u%04X" % ord(ch))
        else:
            out.append(ch)
    out.append('"')
    return "".join(out)


def serialize(event: dict) -> str:
    return (
        '{"errorCode":' + json_string(event["errorCode"])
        + ',"timestamp":' + str(int(event["timestamp"]))
        + ',"description":' + json_string(event["description"])
        + ',"moreInfo":' + json_string(event["moreInfo"]) + "}"
    )


def fold_with(table: dict, s: str) -> str:
    return "".join(table.get(c, c) for c in s)


def decode(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def route_of(text, code, fold_table, allow_unknown=False):
    """('failure', text) / ('output', json) / None for dropped."""
    reason = reason_of(text, allow_unknown)
    if reason is not None:
        return ("failure", text)
    event = event_of(text)
    if fold_with(fold_table, event["errorCode"]) == fold_with(fold_table, code) and len(
        event["errorCode"].encode("utf-16-le")
    ) == len(code.encode("utf-16-le")):
        return ("output", serialize(event))
    return None
