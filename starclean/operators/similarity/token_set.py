"""An exact similarity join of names on their token-set score.

Let I be two names' shared tokens, sorted and joined by spaces, and let A and B be I followed by
either name's other tokens. The score is the maximum of ratio(I, A), ratio(I, B) and ratio(A, B),
where a ratio is twice the longest common subsequence over the summed lengths, in percent. So a
pair can only score high in two cases, and each gives signatures that such a pair must share:

* Containment: one name is nearly contained in the other. Then one of its rarest tokens is in the other name.
* Edit distance: A and B are few deletions apart. A deletion removes at most two bigrams, regardless
  of token order, so the names share one of their rarest bigrams.

The two lengths bound the number of deletions, and therefore how rare that shared bigram has to be.

Token, character and bigram bitmaps prune most candidates inside the join; the rest are scored. The
edit-distance case uses parity (XOR) bitmaps. Shared items cancel out and cannot mask a difference,
and the Hamming distance between two bitmaps is still a lower bound on the number of differing items.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    count,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    when,
)

from starclean.functions.text import common_subsequence_length, char_bigrams, pad_words
from starclean.operators.joins import lookup_join, signature_join
from starclean.operators.similarity.names import (
    NAME_COLUMNS,
    PAIR_COLUMNS,
    PIECES_FACTOR,
    normalize_pair_order,
    spread,
)
from starclean.operators.staging import Staged, evaluate_once, materialize

_BIGRAM_BITMAP_WORDS = 2
_EPSILON = 1e-9


def token_set(name: Column | str) -> Column:
    """Return a name's sorted distinct tokens. The score is defined to ignore code points 128 to 255."""
    cleaned = regexp_replace(name, r"[\x80-\xff]", "")
    return sort_array(
        array_distinct(regexp_extract_all(cleaned, lit(r"[\p{L}\p{N}_]+"), 0))
    )


@dataclass(frozen=True)
class _Tolerance:
    """Upper bounds on how much two names may differ and still reach a score, as fractions of their lengths."""

    score: int

    @property
    def deletions(self) -> float:
        """Maximum deletions to make A and B equal, relative to their combined length. Allows for score rounding."""
        return 1 - (self.score - 0.5) / 100 + _EPSILON

    @property
    def own_deletions(self) -> float:
        """Maximum deletions from one string, relative to its length. This also bounds the suffix of A after I."""
        return 2 * self.deletions / (1 + self.deletions)

    @property
    def lost_pairs(self) -> float:
        """Maximum bigrams one string loses, relative to its length. Its own deletions are the worst case."""
        return 2 * self.own_deletions


@dataclass(frozen=True)
class TokenSetIndex:
    """An index of at most ``size`` names for joins at a fixed threshold, with one row per name and signature."""

    profiles: DataFrame
    size: int
    threshold: int

    @classmethod
    def build(cls, names: Staged, threshold: int) -> "TokenSetIndex":
        # Below two thirds, names that share no bigram could reach the threshold.
        if not 68 <= threshold <= 100:
            raise ValueError(
                f"the token-set threshold must lie between 68 and 100, not {threshold}"
            )
        return cls(
            materialize(_build_signatures(names, _Tolerance(threshold))),
            names.rows,
            threshold,
        )

    def pairs(self) -> DataFrame:
        """Return all pairs of distinct names that reach the threshold, with their ``score``."""
        pair_condition = "if(a_is_token OR a_length < b_block, a_first_id != b_first_id, a_first_id < b_first_id)"
        candidates = self._candidates(
            self, pair_condition, blocks="a_is_token OR a_length <= b_block"
        )
        # The score is symmetric, so the tokens need not stay with their names; they only need a canonical order.
        ordered_tokens = (
            "least(a_tokens, b_tokens) AS a_tokens",
            "greatest(a_tokens, b_tokens) AS b_tokens",
        )
        return self._scored(normalize_pair_order(candidates, *ordered_tokens))

    def matches(self, other: "TokenSetIndex") -> DataFrame:
        """Return matches between ``self`` (``a``) and ``other`` (``b``), which must be subsets of the same index."""
        # Containment is asymmetric, so also search in the reverse direction.
        reverse_candidates = other._candidates(self, "a_is_token")
        swapped = reverse_candidates.toDF(
            "b_first_id", "b_name", "a_first_id", "a_name", "b_tokens", "a_tokens"
        )
        return self._scored(self._candidates(other, "true").unionByName(swapped))

    def _candidates(
        self, other: "TokenSetIndex", pair_condition: str, blocks: str = "true"
    ) -> DataFrame:
        """Return pairs that share a signature and pass both SQL conditions and the bitmap filters.

        The result may contain duplicates. The only right-side column that ``blocks`` may reference
        is ``b_block``, which is that name's length.
        """
        tolerance = _Tolerance(self.threshold)
        max_deletions = f"{tolerance.deletions}D * (double(a_length) + b_block)"
        # A deletion from the other string breaks only one of this string's bigrams.
        min_lcs = f"shiftright(a_length + b_block - int({max_deletions}) + 1, 1)"
        a_max_loss = f"2 * a_length + b_block - 3 * {min_lcs}"
        b_max_loss = f"a_length + 2 * b_block - 3 * {min_lcs}"
        prefilter = f"""({blocks}) AND (a_is_token OR abs(a_length - b_block) <= {max_deletions} AND a_rarer <= {a_max_loss})
            AND if(a_is_token, (a_letters & ~b_sketch) = 0, bit_count(a_sketch ^ b_sketch) <= {max_deletions})"""
        only_in_a = " + ".join(
            f"bit_count(a_pairs{word} & ~b_pairs{word})"
            for word in range(_BIGRAM_BITMAP_WORDS)
        )
        hamming_distance = " + ".join(
            f"bit_count(a_pairs{word} ^ b_pairs{word})"
            for word in range(_BIGRAM_BITMAP_WORDS)
        )
        filters = f"""({pair_condition}) AND if(
            a_is_token,
            {only_in_a} <= {tolerance.own_deletions}D * a_length,
            b_rarer <= {b_max_loss} AND bit_count(a_letters ^ b_letters) <= {max_deletions}
                AND {hamming_distance} <= {a_max_loss} + {b_max_loss})"""
        left = self.profiles.filter("is_rare")
        right = other.profiles.withColumnRenamed("length", "block")
        joined = signature_join(
            left, right, expr(filters), max(self.size, other.size), expr(prefilter)
        )
        return joined.select(*PAIR_COLUMNS, "a_tokens", "b_tokens")

    def _scored(self, candidates: DataFrame) -> DataFrame:
        """Deduplicate the candidates and keep those whose exact score reaches the threshold."""
        parts = evaluate_once(
            candidates.distinct().selectExpr(
                "*", "split(a_tokens, ' ') AS a_set", "split(b_tokens, ' ') AS b_set"
            ),
            shared=expr("length(array_join(array_intersect(a_set, b_set), ' '))"),
            a_rest=expr("array_join(array_except(a_set, b_set), ' ')"),
            b_rest=expr("array_join(array_except(b_set, a_set), ' ')"),
        )
        # A and B both start with I and a space, so only their suffixes need to be aligned.
        max_deletions = f"int({_Tolerance(self.threshold).deletions}D * (length(a_tokens) + length(b_tokens)))"
        within_distance = expr(
            f"a_rest != '' AND b_rest != '' AND levenshtein(a_rest, b_rest, {max_deletions}) >= 0"
        )
        aligned = parts.withColumn(
            "aligned",
            when(within_distance, common_subsequence_length("a_rest", "b_rest")),
        )
        score = expr(
            """int(bround(greatest(
            200D * shared / (shared + least(length(a_tokens), length(b_tokens))),
            200D * (shared + sign(shared) + aligned) / (length(a_tokens) + length(b_tokens)))))"""
        )
        return (
            evaluate_once(aligned, score=score)
            .filter(f"score >= {self.threshold}")
            .select(*PAIR_COLUMNS, "score")
        )


def _bitmap_sql(items: str, word_index: int = 0, num_words: int = 1) -> str:
    """Build SQL for one 64-bit word of a bitmap in which each array item sets a hashed bit."""
    bit = f"shiftleft(bigint(pmod(xxhash64(item), {num_words}) = {word_index}), pmod(hash(item), 64))"
    return f"coalesce(aggregate({items}, 0L, (bits, item) -> bits | {bit}), 0)"


def _parity_sql(
    items: str, word_index: int = 0, num_words: int = 1, seed: int = 0
) -> str:
    """Build SQL for one 64-bit word of a parity bitmap in which each array item flips a hashed bit."""
    bit = f"shiftleft(bigint(pmod(xxhash64(item), {num_words}) = {word_index}), pmod(hash(item, {seed}), 64))"
    return f"coalesce(aggregate({items}, 0L, (bits, item) -> bits ^ {bit}), 0)"


def _explode_tokens_and_bigrams(names: Staged, tolerance: _Tolerance) -> DataFrame:
    """Return one row per token or bigram (``piece``) of each name, with the name's tokens and bitmaps.

    Tokens are prefixed with ``#``, which never occurs in a bigram and accounts for the token's separating space.
    """
    tokenized = evaluate_once(
        spread(names), tokens=array_join(token_set("name"), " ")
    ).filter("tokens != ''")
    bigrams = array_distinct(char_bigrams(pad_words("tokens")))
    sorted_chars = sort_array(split("tokens", ""))
    # Hash each occurrence of a repeated character as a distinct item.
    char_hashes = expr(
        "transform(in_order, (letter, i) -> xxhash64(letter, i - array_position(in_order, letter)))"
    )
    token_array = "split(tokens, ' ')"
    required_tokens = f"filter({token_array}, word -> length(word) + 1 > {tolerance.own_deletions}D * length(tokens))"
    profiles = evaluate_once(
        evaluate_once(tokenized, pairs=bigrams, in_order=sorted_chars), uses=char_hashes
    ).selectExpr(
        *NAME_COLUMNS,
        "tokens",
        "length(tokens) AS length",
        f"{_parity_sql('uses')} AS sketch",
        f"{_parity_sql('uses', seed=1)} AS letters",
        f"{_bitmap_sql(token_array)} AS all_tokens",
        f"{_bitmap_sql(required_tokens)} AS vital_tokens",
        *(
            f"{_parity_sql('pairs', word, _BIGRAM_BITMAP_WORDS)} AS flipped{word}"
            for word in range(_BIGRAM_BITMAP_WORDS)
        ),
        *(
            f"{_bitmap_sql('pairs', word, _BIGRAM_BITMAP_WORDS)} AS pairs{word}"
            for word in range(_BIGRAM_BITMAP_WORDS)
        ),
        "pairs || split('#' || replace(tokens, ' ', ' #'), ' ') AS pieces",
    )
    return profiles.selectExpr("* EXCEPT (pieces)", "explode(pieces) AS piece")


def _build_signatures(names: Staged, tolerance: _Tolerance) -> DataFrame:
    """Build prefix-filter signatures from all tokens and the rare bigrams.

    A piece ``is_rare`` if a match is still possible without any of the name's rarer pieces of that kind,
    so it may be the rarest one that the two names share. In token rows, ``sketch`` encodes all of the
    name's tokens, and ``letters`` encodes those required in any name that nearly contains it.
    """
    pieces = _explode_tokens_and_bigrams(names, tolerance)
    frequencies = names.bounding(
        pieces.groupBy("piece").agg(count("*").alias("frequency")), PIECES_FACTOR
    )
    prefix_weight = """coalesce(sum(if(is_token, length(piece), 1)) OVER (
        PARTITION BY first_id, name, is_token ORDER BY frequency, piece
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"""
    max_loss = (
        f"length * if(is_token, {tolerance.own_deletions}D, {tolerance.lost_pairs}D)"
    )
    word_indices = range(_BIGRAM_BITMAP_WORDS)
    return (
        lookup_join(pieces, frequencies, "piece", "inner", spread_by=NAME_COLUMNS)
        .selectExpr(
            "*", "xxhash64(piece) AS signature", "startswith(piece, '#') AS is_token"
        )
        .selectExpr("* EXCEPT (piece, frequency)", f"{prefix_weight} AS rarer")
        .selectExpr("*", f"rarer <= {max_loss} AS is_rare")
        .filter("is_token OR is_rare")
        .withColumns(
            {
                f"pairs{word}": expr(f"if(is_token, pairs{word}, flipped{word})")
                for word in word_indices
            }
        )
        .withColumn("sketch", expr("if(is_token, all_tokens, sketch)"))
        .withColumn("letters", expr("if(is_token, vital_tokens, letters)"))
        .drop(
            "all_tokens", "vital_tokens", *(f"flipped{word}" for word in word_indices)
        )
    )
