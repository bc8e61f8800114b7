"""Exact top-k inner product search within one shard, using term-at-a-time MaxScore (Turtle and Flood, 1995)."""

import numpy as np

from boardsift.llm.batches import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)

_UNBOUNDED = -(2**63) + 1
_TERMS_PER_THRESHOLD = 12


class IndexShard:
    """An inverted index over sparse integer vectors. Ties are broken by row order.

    Weights may be negative. A term's score contribution is at most the query weight times the maximum or
    minimum weight in its posting list, and is 0 for rows without the term.
    """

    def __init__(self, terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray):
        self.size = len(offsets) - 1
        self._terms, self._row_terms = np.unique(terms, return_inverse=True)
        self._row_weights = weights
        self._row_offsets = offsets
        term_order = np.argsort(self._row_terms, kind="stable")
        self._rows = offsets_to_parent_indices(offsets)[term_order]
        self._weights = weights[term_order]
        self._starts = sizes_to_offsets(np.bincount(self._row_terms))
        self._highest = np.maximum.reduceat(self._weights, self._starts[:-1])
        self._lowest = np.minimum.reduceat(self._weights, self._starts[:-1])
        self.postings_read = 0

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int, excluded: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top k rows outside `excluded` and their scores, in descending score order."""
        terms, weights, bounds = self._bounded(terms, weights)
        remaining_bounds = np.append(np.cumsum(bounds[::-1])[::-1], 0).tolist()
        scores = np.zeros(self.size, np.int64)
        is_candidate = np.zeros(self.size, bool)

        # A term is essential if a row with none of the preceding terms could still reach the top k.
        num_essential, threshold = 0, _UNBOUNDED
        while (
            num_essential < len(terms) and remaining_bounds[num_essential] >= threshold
        ):
            rows, values = self._postings(terms[num_essential])
            np.add.at(scores, rows, weights[num_essential] * values)
            is_candidate[rows] = True
            self.postings_read += len(rows)
            if num_essential % _TERMS_PER_THRESHOLD == 0 or threshold == _UNBOUNDED:
                is_candidate[excluded] = False
                threshold = max(
                    threshold,
                    self._threshold(
                        np.flatnonzero(is_candidate), scores, terms, weights, k
                    ),
                )
            num_essential += 1

        is_candidate |= remaining_bounds[num_essential] >= threshold
        is_candidate[excluded] = False
        candidates = np.flatnonzero(is_candidate)
        scores = scores[candidates]
        for i in range(num_essential, len(terms)):
            is_competitive = scores + remaining_bounds[i] >= threshold
            candidates = candidates[is_competitive]
            scores = scores[is_competitive]
            scores += weights[i] * self._probe(terms[i], candidates)

        candidates = candidates[scores >= threshold]
        scores = scores[scores >= threshold]
        top_k = np.argsort(-scores, kind="stable")[:k]
        return candidates[top_k], scores[top_k]

    def _bounded(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query terms present in this shard, with their weights and upper bounds, highest bound first."""
        _, term_ids, query_indices = np.intersect1d(
            self._terms, terms, assume_unique=True, return_indices=True
        )
        weights = weights[query_indices]
        max_weights = self._highest[term_ids]
        min_weights = self._lowest[term_ids]
        if (
            np.abs(weights.astype(float))
            @ np.maximum(max_weights, -min_weights.astype(float))
            >= 2.0**62
        ):
            raise OverflowError(
                "The weights are so large that a score might not fit in 64 bits."
            )
        bounds = np.maximum(np.maximum(weights * max_weights, weights * min_weights), 0)
        order = np.argsort(-bounds, kind="stable")
        return term_ids[order], weights[order], bounds[order]

    def _postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        term_slice = slice(self._starts[term], self._starts[term + 1])
        return self._rows[term_slice], self._weights[term_slice]

    def _probe(self, term: int, candidates: np.ndarray) -> np.ndarray:
        """Look up a term's weight in each candidate by binary search of its posting list."""
        rows, values = self._postings(term)
        positions = np.minimum(rows.searchsorted(candidates), len(rows) - 1)
        self.postings_read += len(candidates)
        return values[positions] * (rows[positions] == candidates)

    def _threshold(
        self,
        candidates: np.ndarray,
        partial_scores: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        k: int,
    ) -> int:
        """Return a lower bound on the k-th best score: the minimum full score of the top k rows by partial score."""
        if len(candidates) < k:
            return _UNBOUNDED
        top_rows = candidates[np.argpartition(partial_scores[candidates], -k)[-k:]]
        sizes = self._row_offsets[top_rows + 1] - self._row_offsets[top_rows]
        entries = concat_ranges(self._row_offsets[top_rows], sizes)
        term_order = np.argsort(terms)
        positions = term_order[
            np.minimum(
                terms[term_order].searchsorted(self._row_terms[entries]), len(terms) - 1
            )
        ]
        products = (
            self._row_weights[entries]
            * weights[positions]
            * (terms[positions] == self._row_terms[entries])
        )
        return int(np.add.reduceat(products, sizes_to_offsets(sizes)[:-1]).min())
