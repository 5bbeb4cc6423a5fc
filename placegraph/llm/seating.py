"""Gibbs sampling of per-dish table counts in a Pitman-Yor Chinese restaurant process.

Given an auxiliary variable `g ~ Gamma(strength / discount + tables)` for the restaurant and the
parent probability `p` of a dish, the seating arrangements of different dishes are independent. The
probability that `c` customers of a dish occupy `t` tables is proportional to
`S(c, t) * (discount * g * p)^t`, where `S` are the generalised Stirling numbers (Teh, "A Bayesian
interpretation of interpolated Kneser-Ney", 2006). Many tasks can therefore resample one restaurant
in parallel.
"""

from typing import NamedTuple

import numpy as np

from placegraph.llm.arrays import bounded_slices, lengths_to_offsets, concat_ranges

# A dish's customers are sampled in chunks of this size, which bounds the Stirling number lookup.
# Sampling is exact up to this count. Above it, every customer is still counted, but no table spans
# two chunks, which shifts less than 1/512 of the dish's weight to the parent distribution.
RESTAURANT_CAPACITY = 512

_CUSTOMERS_PER_SLICE = 1 << 18


class PitmanYorPrior(NamedTuple):
    """The parameters of a Pitman-Yor process: 0 < discount < 1 and 0 < strength."""

    discount: float
    strength: float

    def draw_appetite(
        self, table_counts: np.ndarray | int, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the new-table factor `discount * g` given each restaurant's table count."""
        return self.discount * rng.gamma(self.strength / self.discount + table_counts)

    def parent_weight(self, table_counts: np.ndarray | float) -> np.ndarray | float:
        """Return the backoff weight of the parent distribution, as a customer pseudo-count."""
        return self.strength + self.discount * table_counts

    def draw_tables(
        self, customer_counts: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each dish's table count. A rate is `discount * g` times the parent probability."""
        log_rates = np.log(np.maximum(rates, np.finfo(float).tiny))
        stirling = log_stirling(
            self.discount, min(RESTAURANT_CAPACITY, customer_counts.max(initial=1))
        )
        full_chunks, remainders = np.divmod(customer_counts, RESTAURANT_CAPACITY)
        table_counts = np.minimum(remainders, 1)

        dishes = np.flatnonzero(remainders > 1)
        for batch in bounded_slices(
            lengths_to_offsets(remainders[dishes]), _CUSTOMERS_PER_SLICE
        ):
            sizes = remainders[dishes[batch]]
            dish = np.repeat(dishes[batch], sizes)
            candidate = concat_ranges(1, sizes)
            # Gumbel-max trick: the argmax of log weight plus noise is a sample proportional to weight.
            logits = stirling[remainders[dish], candidate] + candidate * log_rates[dish]
            logits -= np.log(rng.standard_exponential(len(logits)))
            is_max = logits == np.repeat(
                np.maximum.reduceat(logits, lengths_to_offsets(sizes)[:-1]), sizes
            )
            table_counts[dish[is_max]] = candidate[is_max]

        candidates = np.arange(1, RESTAURANT_CAPACITY + 1)
        for dish in np.flatnonzero(full_chunks):
            logits = stirling[RESTAURANT_CAPACITY, 1:] + candidates * log_rates[dish]
            weights = np.exp(logits - logits.max())
            table_counts[dish] += (
                rng.multinomial(full_chunks[dish], weights / weights.sum()) @ candidates
            )
        return table_counts


def log_stirling(discount: float, max_customers: int) -> np.ndarray:
    """Compute `log S(c, t)`, the log total weight of all seatings of `c` customers at `t` tables."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[0, 0] = 0.0
    for c in range(max_customers):
        table_counts = np.arange(1, c + 1)
        existing_table_term = log_s[c, 1 : c + 1] + np.log(c - discount * table_counts)
        log_s[c + 1, 1 : c + 1] = np.logaddexp(log_s[c, :c], existing_table_term)
        log_s[c + 1, c + 1] = 0.0
    return log_s
