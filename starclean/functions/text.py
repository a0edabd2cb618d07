"""Text normalization, match keys and tokenization. Lengths and positions are measured in code points."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    expr,
    initcap,
    java_method,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    substr,
    transform,
    translate,
    trim,
    when,
)

WHITE_SPACE = r"\p{IsWhite_Space}"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` leaves tabs and non-breaking spaces."""
    return regexp_replace(
        text, rf"^{WHITE_SPACE}+|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", ""
    )


def match_key(text: Column | str) -> Column:
    """Build a key for matching names by trimming spaces and lowercasing."""
    return lower(trim(text))


def fold_accents(text: Column | str) -> Column:
    """Strip, lowercase and remove accents. ``đ`` is a distinct letter and is kept; null becomes ``''``."""
    lowercased = coalesce(lower(strip(text)), lit(""))
    # Spark has no built-in Unicode decomposition (NFD), so call its bundled ICU library.
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), lowercased, lit(False)
    )
    return regexp_replace(decomposed, r"\p{Mn}", "")


def rule_key(text: Column | str) -> Column:
    """Build the lookup key for match rules: fold accents and replace ``đ`` with ``d``."""
    return translate(fold_accents(text), "đ", "d")


def token_sort_key(text: Column | str) -> Column:
    """Lowercase and sort the ASCII alphanumeric tokens: ``GOLD-BAR`` becomes ``bar gold``."""
    tokens = split(match_key(regexp_replace(text, "[^A-Za-z0-9]+", " ")), " ")
    return array_join(sort_array(tokens), " ")


def title_case(text: Column | str) -> Column:
    """Capitalize every run of letters, including after a digit: ``24k coin`` becomes ``24K Coin``."""
    segments = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(transform(segments, lambda segment: initcap(segment)), "")


def null_if_placeholder(text: Column, placeholders: Sequence[str]) -> Column:
    """Replace values that equal a placeholder with null, ignoring case and surrounding whitespace."""
    return when(~lower(strip(text)).isin(*placeholders), text)


def pad_words(text: Column | str) -> Column:
    """Pad each word with a space on both sides and concatenate them. Return null if there are no words."""
    words = nullif(trim(regexp_replace(text, f"{WHITE_SPACE}+", "  ")), lit(""))
    return concat(lit(" "), words, lit(" "))


def char_bigrams(padded_text: Column | str) -> Column:
    """Extract the character bigrams within each padded word of a ``pad_words`` result."""
    bigram_pattern = lit("(?s)..")
    even_bigrams = regexp_extract_all(padded_text, bigram_pattern, 0)
    odd_bigrams = regexp_extract_all(substr(padded_text, lit(2)), bigram_pattern, 0)
    return array_remove(concat(even_bigrams, odd_bigrams), "  ")


def common_subsequence_length(left: str, right: str) -> Column:
    """Compute the longest common subsequence (LCS) length of two string columns in quadratic time.

    Uses the bit-parallel algorithm of Crochemore et al. (2001), with 62 characters of ``left`` per machine word.
    Each word stores its carry in the next bit and lags the previous word by one character of ``right``,
    so each step depends only on the state from the previous step.
    """
    word_mask = f"{2**62 - 1}L"
    chunks = f"transform(sequence(0L, length({left}) div 62), i -> split(substr({left}, int(62 * i + 1), 62), ''))"
    position_mask = (
        "aggregate(reverse(chunk), 0L, (mask, each) -> 2 * mask + int(each = own))"
    )
    char_masks = f"map_from_entries(transform(array_distinct(chunk), own -> (own, {position_mask})))"
    match_mask = "coalesce(given.masks[i][get(given.letters, step - i)], 0)"
    carry = "shiftright(coalesce(get(words, i - 1), 0), 62)"
    return expr(
        f"""transform(
        array(named_struct('masks', transform({chunks}, chunk -> {char_masks}), 'letters', split({right}, ''))),
        given -> aggregate(
            sequence(0, length({right}) + size(given.masks)),
            array_repeat({word_mask}, size(given.masks)),
            (words, step) -> transform(words, (word, i) ->
                ((word & {word_mask}) + (word & {match_mask}) + {carry}) | (word & {word_mask} & ~{match_mask})),
            words -> least(aggregate(words, 0, (n, word) -> n + bit_count(~word & {word_mask})), length({left}))))[0]"""
    )
