"""Straightforward pure-Python versions of the message semantics, used as test oracles.

They load whole tables into memory and loop over rows, which is fine for the
small test tables and independent of the Spark code paths under test.
"""

from __future__ import annotations

import base64
import ipaddress
import json
import re

import pyarrow.parquet as pq

DEFAULTS = {"show_recommendation": "false", "recommendation": True}


class _Dup(ValueError):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup("repeated key")
    return dict(pairs)


def _no_constants(name):
    raise ValueError(name)


def parse(data):
    """(route, obj, text) of one message's bytes."""
    if data is None:
        return "unparsed", None, None
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8", None, None
    try:
        obj = json.loads(text, object_pairs_hook=_pairs, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return "unparsed", None, text
    if not isinstance(obj, dict):
        return "unparsed", None, text
    if not isinstance(obj.get("device_id"), str):
        return "no_device_id", obj, text
    return "profile", obj, text


def load(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def distinct_messages(tables_dir):
    best = {}
    for r in load(tables_dir, "messages"):
        cur = best.get(r["message_id"])
        if cur is None or r["seq"] < cur["seq"]:
            best[r["message_id"]] = r
    return list(best.values())


def with_defaults(obj):
    out = dict(obj)
    for k, v in DEFAULTS.items():
        if k not in out:
            out[k] = v
    return out


def time_stamp(obj):
    v = obj.get("time_stamp")
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -2**63 <= v < 2**63 else None
    if isinstance(v, str) and re.fullmatch(r"-?[0-9]+", v, flags=re.ASCII):
        n = int(v)
        return n if -2**63 <= n < 2**63 else None
    return None


def _ip_value(text):
    if not isinstance(text, str):
        return None
    if ":" in text:
        if "%" in text:
            return None
        try:
            return 6, int(ipaddress.IPv6Address(text))
        except ValueError:
            return None
    if not re.fullmatch(r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3}", text):
        return None
    return 4, int(ipaddress.IPv4Address(text))


class Ranges:
    def __init__(self, tables_dir):
        import bisect
        self._bisect = bisect
        rows = load(tables_dir, "ip_ranges")
        self.by_family = {}
        for r in rows:
            self.by_family.setdefault(r["family"], []).append((int(r["ip_from"]), int(r["ip_to"]), r))
        for v in self.by_family.values():
            v.sort(key=lambda t: t[0])
        self.starts = {f: [t[0] for t in v] for f, v in self.by_family.items()}

    def lookup(self, ip_text):
        """The matching assigned range row, or None."""
        key = _ip_value(ip_text)
        if key is None:
            return None
        fam, n = key
        lst = self.by_family.get(fam, [])
        i = self._bisect.bisect_right(self.starts.get(fam, []), n) - 1
        if i < 0:
            return None
        lo, hi, row = lst[i]
        if lo <= n <= hi and row["country_code"] != "-":
            return row
        return None


def dead_letter_raw(route, data, obj, text):
    if route == "invalid_utf8":
        return base64.b64encode(data).decode()
    if route == "unparsed":
        return "" if data is None else text
    return json.dumps(with_defaults(obj))


_B64 = re.compile(r"(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?")
_INSTANT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})")


def strict_object(text):
    try:
        obj = json.loads(text, object_pairs_hook=_pairs, parse_constant=_no_constants)
    except (ValueError, RecursionError, TypeError):
        return None
    return obj if isinstance(obj, dict) else None


def decode_envelopes(tables_dir):
    """{delivery_id: (message_id, reason, payload dict or None)} after dedupe by message id."""
    kept = {}
    for r in sorted(load(tables_dir, "envelopes"), key=lambda r: r["delivery_id"]):
        body = strict_object(r["body"])
        msg = body.get("message") if body is not None else None
        msg = msg if isinstance(msg, dict) else {}
        mid = msg.get("messageId") if isinstance(msg.get("messageId"), str) else None
        key = ("m", mid) if mid is not None else ("d", r["delivery_id"])
        if key in kept:
            continue
        if body is None:
            kept[key] = (r["delivery_id"], mid, "bad_envelope", None)
            continue
        data = msg.get("data")
        if data is None:
            kept[key] = (r["delivery_id"], mid, "no_data", None)
        elif not isinstance(data, str) or not _B64.fullmatch(data):
            kept[key] = (r["delivery_id"], mid, "bad_base64", None)
        else:
            route, obj, _ = parse(base64.b64decode(data))
            if route in ("invalid_utf8", "unparsed"):
                kept[key] = (r["delivery_id"], mid, route, None)
            else:
                kept[key] = (r["delivery_id"], mid, None, with_defaults(obj))
    return {v[0]: v[1:] for v in kept.values()}


def sessions(items, gap):
    """Split sorted (key, t) items into sessions: [(key, start, end, count)]."""
    out = []
    by_key = {}
    for k, t in items:
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        ts.sort()
        start = prev = ts[0]
        n = 0
        for t in ts:
            if t - prev > gap:
                out.append((k, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((k, start, prev, n))
    return out
