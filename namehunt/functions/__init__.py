"""Column expressions: every function takes and returns a ``Column`` and runs in the JVM."""

from namehunt.functions.hangul import (
    code_points, final_consonant_index, is_hangul_syllable, is_open_syllable_name,
)
from namehunt.functions.hashing import md5_prefix_int, sample_order_key
from namehunt.functions.names import (
    char_length, has_length, matches_two_char_pattern, name_script,
)
from namehunt.functions.scores import (
    SCORE_RANGE_LABELS, is_usable_score, score_bin, score_range_label, signed_score,
)

__all__ = [
    "code_points", "final_consonant_index", "is_hangul_syllable", "is_open_syllable_name",
    "md5_prefix_int", "sample_order_key",
    "char_length", "has_length", "matches_two_char_pattern", "name_script",
    "SCORE_RANGE_LABELS", "is_usable_score", "score_bin", "score_range_label", "signed_score",
]
