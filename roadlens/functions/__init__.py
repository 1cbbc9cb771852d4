"""Column expressions used by the operators (all built-in, JVM-side)."""

from roadlens.functions.columns import (
    circular_difference, clip, norm3, rate, sign_int, trimmed,
)

__all__ = ["circular_difference", "clip", "norm3", "rate", "sign_int", "trimmed"]
