"""Column expressions.  Every function takes and returns ``Column`` objects and
stays inside the JVM, so it runs in whole-stage generated code."""

from tickloom.functions.bytes import epoch_date, local_micros, price_decimal, unscaled_integer, upper_hex
from tickloom.functions.change import change_pct_exact, change_pct_rounded, to_cents
from tickloom.functions.formats import (
    instant_text,
    local_text,
    quote_key_json,
    quote_value_json,
    utc_wall_clock,
)
from tickloom.functions.headers import header_last_value

__all__ = [
    "change_pct_exact",
    "change_pct_rounded",
    "epoch_date",
    "header_last_value",
    "instant_text",
    "local_micros",
    "local_text",
    "price_decimal",
    "quote_key_json",
    "quote_value_json",
    "to_cents",
    "unscaled_integer",
    "upper_hex",
    "utc_wall_clock",
]
