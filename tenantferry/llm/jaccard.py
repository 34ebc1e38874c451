"""A Jaccard similarity threshold and its derived overlap and size bounds, in exact integer arithmetic."""

from fractions import Fraction
from typing import NamedTuple


class Threshold(NamedTuple):
    """The similarity threshold ``part / whole``. Sizes may be scalars or NumPy arrays, or columns in :meth:`is_met`."""

    part: int
    whole: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        if not 0.001 <= similarity <= 1:
            raise ValueError("the similarity must be between 0.001 and 1")
        return cls(*Fraction(similarity).limit_denominator(1000).as_integer_ratio())

    @property
    def distance(self) -> float:
        return 1 - self.part / self.whole

    def is_met(self, overlap, size, other_size):
        return self.whole * overlap >= self.part * (size + other_size - overlap)

    def least_overlap(self, size):
        """Return the minimum overlap between a set of ``size`` and any match. This is also the minimum match size."""
        return -(-size * self.part // self.whole)

    def largest_match(self, size, overlap):
        """Return the maximum size of a matching set that shares at most ``overlap`` elements."""
        return overlap * (self.whole + self.part) // self.part - size
