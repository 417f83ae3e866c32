"""A plain-Python decoder of ticker payloads, written from the decoding rules,
used to check the Spark decoder record by record."""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from marketfeed.schema import TICKER_DECIMAL_KEYS, TICKER_INTEGER_KEYS

_NUMBER = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
_STEP = Decimal("0.00000001")
_LIMIT = Decimal("1000000000000")
_LONG = 2**63


def _decimal(v):
    """(value, damaged) for a decimal field."""
    if v is None:
        return None, False
    if isinstance(v, bool):
        return None, True
    if isinstance(v, str):
        s = v.replace(",", "")
        if not _NUMBER.match(s):
            return None, True
        d = Decimal(s)
    elif isinstance(v, (int, Decimal)):
        d = Decimal(v)
    else:
        return None, True
    try:
        d = d.quantize(_STEP, rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None, True
    if abs(d) >= _LIMIT:
        return None, True
    return d, False


def _integer(v):
    if v is None:
        return None, False
    if isinstance(v, bool) or not isinstance(v, int):
        return None, True
    if not -_LONG <= v < _LONG:
        return None, True
    return v, False


def decode(value: bytes | None) -> dict:
    keys = ["symbol"] + list(TICKER_DECIMAL_KEYS) + list(TICKER_INTEGER_KEYS)
    out = {k: None for k in keys}
    if value is None or len(value) == 0:
        return {**out, "corrupt": False}
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return {**out, "corrupt": True}
    try:
        obj = json.loads(text, parse_float=Decimal)
    except ValueError:
        return {**out, "corrupt": True}
    if not isinstance(obj, dict):
        return {**out, "corrupt": True}
    damaged = False
    s = obj.get("symbol")
    if s is not None:
        out["symbol"] = s if isinstance(s, str) else json.dumps(s, separators=(",", ":"))
    for k in TICKER_DECIMAL_KEYS:
        out[k], bad = _decimal(obj.get(k))
        damaged |= bad
    for k in TICKER_INTEGER_KEYS:
        out[k], bad = _integer(obj.get(k))
        damaged |= bad
    return {**out, "corrupt": damaged}


def reason(value: bytes | None) -> str | None:
    """Why a record cannot be loaded, None when it decodes to a symbol."""
    if value is None:
        return "null_payload"
    if len(value) == 0:
        return "empty_payload"
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8"
    try:
        obj = json.loads(text, parse_float=Decimal)
    except ValueError:
        return "not_json_object"
    if not isinstance(obj, dict):
        return "not_json_object"
    if obj.get("symbol") is None:
        return "missing_symbol"
    return None
