"""Table operators: preparation, keyed upserts, grouped aggregates and checks."""

from chronopaie.operators.aggregate import grouped

__all__ = [
    
    "grouped",
    
]
