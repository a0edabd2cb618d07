"""Per-shard inverted index with top-k search using block-max WAND (Ding and Suel 2011).

The published algorithm advances one cursor at a time. This vectorised version applies each of its three
pruning checks to all documents in the shard at once, using the same upper bounds.
"""

from functools import reduce

import numpy as np

from starclean.llm.tokens import lengths_to_offsets

# Each posting is packed into one integer: the document ID in the low DOC_BITS bits and the score above them.
DOC_BITS = 16
MAX_DOCS = 1 << DOC_BITS

# Blocks are document ID ranges shared by all posting lists, as in Dimopoulos et al. (2013).
_BLOCK_DOCS = 8

# The max scores of the skipped lists must sum to less than the threshold divided by this value.
_SKIPPED_PART = 4

# Each upper bound takes two bytes, so this ratio makes the bounds table the same size as the postings.
_BOUNDS_PER_POSTING = 4
_MAX_BOUND = np.iinfo(np.uint16).max


class ShardIndex:
    """Posting lists with positive integer scores, which make sums independent of term order.

    Only the longest lists are worth skipping. They get block maxima and a dense lookup table whose rows
    are sorted by ascending max score. Both store upper bounds quantised by rounding up to units of
    ``step``, which is large enough that no document's sum overflows. Exact scores are stored in a forward
    index and are read only for documents that survive pruning.
    """

    def __init__(
        self,
        terms: np.ndarray,
        docs: np.ndarray,
        scores: np.ndarray,
        n_terms: int,
        n_docs: int,
    ):
        self.size = n_docs + -n_docs % _BLOCK_DOCS
        lengths = np.bincount(terms, minlength=n_terms)
        max_scores = np.zeros(n_terms, np.int64)
        np.maximum.at(max_scores, terms, scores)

        n_long = min(_BOUNDS_PER_POSTING * len(terms) // n_docs + 1, _MAX_BOUND // 2)
        long_terms = np.argsort(-lengths)[:n_long]
        long_terms = long_terms[np.argsort(max_scores[long_terms])]
        self.list_max = max_scores[long_terms]
        self.table_row = np.full(n_terms, -1, np.int16)
        self.table_row[long_terms] = np.arange(len(long_terms))

        rows = self.table_row[terms]
        short_idx = np.flatnonzero(rows < 0)
        short_idx = short_idx[np.argsort(terms[short_idx])]
        lengths[long_terms] = 0
        self.lists = _posting_lists(
            scores[short_idx] << DOC_BITS | docs[short_idx], lengths
        )
        del short_idx

        long_idx = np.flatnonzero(rows >= 0)
        long_idx = long_idx[np.argsort(docs[long_idx].astype(np.uint16), kind="stable")]
        self.doc_rows = rows[long_idx]
        self.doc_scores = scores[long_idx]
        docs = docs[long_idx]
        self.doc_bounds = lengths_to_offsets(np.bincount(docs, minlength=self.size))
        self.step = (
            int(np.bincount(docs, self.doc_scores, 1).max())
            // (_MAX_BOUND - n_long - 1)
            + 1
        )
        self.table = np.zeros((len(long_terms), self.size), np.uint16)
        self.table[self.doc_rows, docs] = -(-self.doc_scores // self.step)
        self.table_rows = list(self.table)
        self.block_max = reduce(
            np.maximum,
            (self.table[:, offset::_BLOCK_DOCS] for offset in range(_BLOCK_DOCS)),
        )

    def search(
        self, terms: np.ndarray, k: int, threshold: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return document IDs and exact scores, covering every top-k document or tie that reaches ``threshold``."""
        rows = self.table_row.take(terms)
        scores = np.zeros(self.size, np.int64)
        self._walk(terms[rows < 0], scores)
        rows = np.sort(rows[rows >= 0]).astype(np.int64)

        # Lists whose max scores sum to less than the threshold cannot produce a pivot, so they can be skipped.
        # Skipping all of them would turn nearly every document in the remaining lists into a pivot.
        cumulative_bounds = self.list_max[rows].cumsum()
        n_skipped = cumulative_bounds.searchsorted((threshold or 0) // _SKIPPED_PART)
        quantised_bounds = np.zeros(self.size, np.uint16)
        for row in rows[n_skipped:].tolist():
            quantised_bounds += self.table_rows[row]
        bounds = quantised_bounds * np.int64(self.step)
        bounds += scores
        threshold = threshold or self._first_threshold(bounds, scores, rows, k)
        docs = (
            bounds >= threshold - (cumulative_bounds[n_skipped - 1] if n_skipped else 0)
        ).nonzero()[0]

        # Fully score a pivot only if its block-max upper bound reaches the threshold.
        if n_skipped and len(docs):
            blocks = (
                rows[:n_skipped, None] * self.block_max.shape[1] + docs // _BLOCK_DOCS
            )
            docs = docs[
                bounds[docs]
                + self.step * self.block_max.take(blocks).sum(axis=0, dtype=np.int64)
                >= threshold
            ]
        if not len(docs):
            return docs, scores[:0]
        exact_scores = scores[docs] + self._probe(rows, docs)
        return docs[exact_scores >= threshold], exact_scores[exact_scores >= threshold]

    def _first_threshold(
        self, bounds: np.ndarray, scores: np.ndarray, rows: np.ndarray, k: int
    ) -> int:
        """Return the initial threshold: the lowest exact score among the k documents with the highest bounds."""
        candidates = bounds.nonzero()[0]
        if len(candidates) < k:
            return 1
        candidates = candidates[np.argpartition(bounds[candidates], -k)[-k:]]
        return (scores[candidates] + self._probe(rows, candidates)).min()

    def _walk(self, terms: np.ndarray, scores: np.ndarray) -> None:
        postings = np.frombuffer(b"".join(self.lists.take(terms).tolist()), np.int64)
        np.add.at(scores, postings & (MAX_DOCS - 1), postings >> DOC_BITS)

    def _probe(self, rows: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Return each document's exact score summed over the given long posting lists."""
        query_mask = np.zeros(len(self.table), bool)
        query_mask[rows] = True
        starts = self.doc_bounds[docs]
        counts = self.doc_bounds[docs + 1] - starts
        ends = counts.cumsum()
        positions = (starts - ends + counts).repeat(counts) + np.arange(ends[-1])
        prefix_sums = np.zeros(len(positions) + 1, np.int64)
        np.cumsum(
            self.doc_scores.take(positions)
            * query_mask.take(self.doc_rows.take(positions)),
            out=prefix_sums[1:],
        )
        return prefix_sums[ends] - prefix_sums[ends - counts]


def _posting_lists(postings: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Serialise each term's postings to bytes, which are much faster to concatenate than array slices."""
    lists = np.full(len(lengths), b"", object)
    nonempty_terms = np.flatnonzero(lengths)
    offsets = lengths_to_offsets(lengths).tolist()
    for term in nonempty_terms.tolist():
        lists[term] = postings[offsets[term] : offsets[term + 1]].tobytes()
    return lists
