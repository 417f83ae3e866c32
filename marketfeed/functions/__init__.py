"""Column-level functions: payload decoding and encoding, time and symbol helpers."""

from marketfeed.functions.decode import decode_messages, payload_to_text, rejection_reason
from marketfeed.functions.encode import encode_messages
from marketfeed.functions.timeconv import (
    epoch_ms_to_timestamp,
    ntz_literal,
    utc_date,
    utc_instant,
    utc_wall_clock,
)
from marketfeed.functions.symbols import normalize_symbol

__all__ = [
    "decode_messages",
    "encode_messages",
    "epoch_ms_to_timestamp",
    "normalize_symbol",
    "ntz_literal",
    "payload_to_text",
    "rejection_reason",
    "utc_date",
    "utc_instant",
    "utc_wall_clock",
]
