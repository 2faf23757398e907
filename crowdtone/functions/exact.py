"""Fast, exact score aggregation using fixed-point integer arithmetic.

Scores are decimals, which cancel to exactly zero in any summation order, so partitioning can't change a vote.
However, Spark sums high-precision decimals as heap objects. On the hot path, each score is therefore split into
two 64-bit integers that are summed separately: its whole millionths and the remaining twelve digits.
"""

from __future__ import annotations

# Four spare digits of precision let Spark add a post's score totals without reducing the scale.
SCORE_TYPE = "decimal(34,18)"


def split_score_sql(score: str) -> tuple[str, str]:
    """Return SQL for a score's two integer parts. Each can be summed over millions of tokens without overflow."""
    return (
        f"bigint({score} * 1000000)",
        f"bigint({score} * 1000000 % 1 * 1000000000000)",
    )


def combine_score_sql(millionths: str, rest: str) -> str:
    """Return SQL that reconstructs a decimal score from its two integer parts, or from their sums."""
    high_part = f"CAST(CAST({millionths} AS decimal(19)) * 1e-6BD AS decimal(19,6))"
    low_part = f"CAST(CAST({rest} AS decimal(19)) * 1e-18BD AS decimal(19,18))"
    return f"CAST({high_part} + {low_part} AS {SCORE_TYPE})"


def multiply_score_sql(score: str, multiplier: str) -> str:
    """Return SQL that multiplies a score by an integer. Spark's decimal multiplication would reduce the scale."""
    product = combine_score_sql(
        *[f"{multiplier} * {part}" for part in split_score_sql(score)]
    )
    return f"IF({multiplier} = 1, CAST({score} AS {SCORE_TYPE}), {product})"
