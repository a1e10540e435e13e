"""Schema-independent building blocks: top-k, ranked groups, folded counts, graphs."""

from quarry.operators.relational import (
    folded_counts,
    rank_within,
    top_k,
)

__all__ = ["folded_counts", "rank_within", "top_k"]
