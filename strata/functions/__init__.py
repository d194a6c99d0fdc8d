"""Column functions: pure Spark expressions, evaluated in the JVM under code generation."""

from strata.functions.game import (
    decode_game_json,
    empty_to_null,
    encode_game_json,
    lenient_double,
    lenient_int,
    message_key,
    normalize_label,
    parse_flag,
    risk_tier,
)
from strata.functions.numeric import parent_or_self, percent_half_up, ratio_half_up, safe_ratio

__all__ = [
    "decode_game_json", "empty_to_null", "encode_game_json", "lenient_double", "lenient_int",
    "message_key", "normalize_label", "parse_flag", "risk_tier", "parent_or_self",
    "percent_half_up", "ratio_half_up", "safe_ratio",
]
