"""Vectorized tokenization and hashing for batches of texts. ``owners`` holds each item's source text index."""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

OTHER, SPACE, LETTER, NUMBER, MARK = range(5)
_CLASS_PATTERNS = {SPACE: r"\s+", LETTER: r"\p{L}+", NUMBER: r"\p{N}+", MARK: r"\p{M}+"}


@cache
def _char_class_table() -> np.ndarray:
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    table = np.full(len(all_chars), OTHER, np.uint8)
    for char_class, pattern in _CLASS_PATTERNS.items():
        for match in regex.finditer(pattern, all_chars):
            table[match.start() : match.end()] = char_class
    return table


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets, including the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the offset range that contains each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive ranges to offsets, including the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the given ranges into one flat array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to distribute unsigned 64-bit values uniformly."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_multipliers(count: int, family: int = 0) -> np.ndarray:
    """Return deterministic pseudo-random odd multipliers. A sequence is hashed as its dot product with them."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) + np.uint64(family << 32)
    ) | np.uint64(1)


@dataclass(frozen=True)
class Characters:
    """The concatenated code points of a batch of texts, with their character classes and per-text offsets."""

    codes: np.ndarray
    classes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Characters":
        codes = np.frombuffer(
            str(raw_bytes(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
        )
        return cls(
            codes,
            _char_class_table().take(codes),
            lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
        )

    def run_starts(self, char_classes: np.ndarray) -> np.ndarray:
        """Return a mask of characters that start a text or differ in class from the previous character."""
        is_start = run_start_mask(char_classes)
        is_start[self.bounds[self.bounds < len(is_start)]] = True
        return is_start


@dataclass(frozen=True)
class Hashes:
    """64-bit hashes of tokens, n-grams or skip-grams."""

    values: np.ndarray
    owners: np.ndarray

    def grams(self, offsets: tuple[int, ...]) -> "Hashes":
        """Hash the n-grams defined by ascending token ``offsets``: (0, 1) is a bigram, (0, 2) a skip-gram."""
        count = max(len(self.values) - offsets[-1], 0)
        multipliers = hash_multipliers(offsets[-1] + 1, family=len(offsets))
        sums = sum(
            self.values[offset : offset + count] * multipliers[offset]
            for offset in offsets
        )
        within_text = self.owners[:count] == self.owners[offsets[-1] :]
        return Hashes(mix64(sums[within_text]), self.owners[:count][within_text])

    def buckets(
        self, ngram_offsets: tuple[tuple[int, ...], ...], bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Hash the given n-gram patterns into ``2 ** bits`` buckets and return the bucket ids and text indices."""
        ngrams = [self.grams(offsets) for offsets in ngram_offsets]
        bucket_ids = np.concatenate([hashes.values for hashes in ngrams]) >> (64 - bits)
        return bucket_ids.view(np.int64), np.concatenate(
            [hashes.owners for hashes in ngrams]
        )


def hash_spans(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash the spans of bytes or code points delimited by ``offsets``. Spans must be non-empty."""
    starts, lengths = offsets[:-1], np.diff(offsets)
    positions = np.arange(len(values)) - np.repeat(starts, lengths)
    products = hash_multipliers(int(lengths.max(initial=0))).take(positions)
    products *= values
    return mix64(np.add.reduceat(products, starts) + lengths.astype(np.uint64))


def hash_terms(texts: pa.Array, with_punctuation: bool = False) -> Hashes:
    """Hash alphanumeric tokens, plus runs of other non-whitespace characters if ``with_punctuation`` is set."""
    characters = Characters.of(texts)
    char_classes = np.minimum(characters.classes, LETTER)
    starts = np.flatnonzero(characters.run_starts(char_classes))
    hashes = hash_spans(characters.codes, np.append(starts, len(char_classes)))
    is_term = (
        char_classes[starts] != SPACE
        if with_punctuation
        else char_classes[starts] == LETTER
    )
    return Hashes(
        hashes[is_term],
        offsets_to_parent_indices(np.searchsorted(starts[is_term], characters.bounds)),
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the non-empty words and their text indices."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    return (
        tokens.flatten().filter(is_word),
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(),
    )


def join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Join the words in each offset range with single spaces."""
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), words),
        pa.scalar(" ", words.type),
    )


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode values as zero-based integer codes."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0
