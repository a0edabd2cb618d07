"""Exact cosine similarity join on the TF-IDF vectors of names.

An n-gram's *mass* is its squared weight; a name's masses sum to 1. By Cauchy-Schwarz, the squared
cosine of two names is at most the product of their masses on shared n-grams. This bound gives
two filters, neither of which produces false negatives:

* Prefix filter (Bayardo, Ma and Srikant 2007; Anastasiu and Karypis 2014). An n-gram's ``reach`` is
  its cumulative mass: its own plus that of the name's more frequent n-grams. The cumulative masses at a
  pair's rarest shared n-gram bound the shared masses, so only a name's rarest n-grams are needed as join keys.
* Bitmap filter. Each prefix n-gram stores a bitmap of the hashed n-grams in its cumulative mass and, in a
  few bit planes, their masses rounded down. Bit counts give a lower bound on the mass missing from the
  other name, which prunes nearly all remaining candidates inside the join.

A name is replicated once per signature, so the join represents it by a numeric id and its bitmaps.
Distinct pairs that pass both filters are co-partitioned with one name's vector, and carry only the other name's
text and a short fingerprint of each of its n-grams (``marks``). Fingerprints rarely collide, so they give a much
tighter version of the bitmap bound, and few non-matching pairs are scored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    expr,
    monotonically_increasing_id,
    split,
    transform,
)

from starclean.functions.text import pad_words
from starclean.operators.joins import signature_join
from starclean.operators.similarity.names import (
    NAME_COLUMNS,
    PAIR_COLUMNS,
    normalize_pair_order,
)
from starclean.operators.similarity.tfidf import (
    CUMULATIVE_GRAM_WINDOW,
    FULL_NAME_WINDOW,
    fit_vocabulary,
    gram_scores,
)
from starclean.operators.staging import Staged, evaluate_once, materialize
from starclean.session import run_concurrently

# Cosines are rounded before comparison, so the filters allow a small tolerance.
_DECIMALS = 9
_MARGIN = 1e-8

# A bitmap has _WORDS 64-bit words. The bit planes store squared TF-IDF, quantised in units of _STEP.
_WORDS = 4
_PLANES = 5
_STEP = 2.0

# An n-gram's fingerprint is its hash, followed by _MARK_BITS bits storing its squared IDF in units of _MARK_STEP.
_MARK_BITS = 12
_MARK_STEP = 1 / 16

# N-grams whose cumulative masses round up to the same multiple of this are prefiltered as one block.
_BLOCK_REACH = 1 / 32

# Target number of vectors that a task holds in memory while scoring pairs.
_VECTORS_PER_TASK = 50_000

_NUMBERED = ("first_id", "number AS name")
_SUMMARY = ("number", *NAME_COLUMNS, "total", "marks", "marked")


@dataclass(frozen=True)
class CosineIndex:
    """An index for cosine joins at a fixed threshold, with one row per name and at most ``size`` rows."""

    profiles: DataFrame
    size: int
    threshold: float

    @classmethod
    def build(
        cls, names: Staged, threshold: float, vocabulary: Staged | None = None
    ) -> "CosineIndex":
        """Index names using the ``vocabulary`` of the other join side, or fit one on ``names`` if omitted."""
        if not 0 < threshold <= 1:
            raise ValueError(
                f"the cosine threshold must lie in (0, 1], not {threshold}"
            )
        scores = gram_scores(names, vocabulary or fit_vocabulary(names))
        profiles = _build_name_profiles(scores, threshold).withColumn(
            "number", monotonically_increasing_id()
        )
        return cls(materialize(profiles), names.rows, threshold)

    def pairs(self) -> DataFrame:
        """Return all pairs of distinct names that meet the threshold, with their ``cosine``."""
        # The larger cumulative mass is at least the geometric mean of the two, so its side can use a shorter prefix.
        left = self._postings(self.threshold**2)
        right = self._postings(self.threshold)
        ordering = "a_reach < b_reach OR a_reach = b_reach AND a_first_id < b_first_id"
        return normalize_pair_order(
            self._scored(
                None, left, right, ordering, self._screen("a_reach <= b_block")
            ),
            "cosine",
        )

    def pairs_sharing(self, signatures: DataFrame) -> DataFrame:
        """Return the matching pairs that share a signature, given the ``signatures`` of each ``name``."""
        # The rarest n-gram's cumulative mass and bitmaps cover the entire name.
        joined = self.profiles.join(signatures, "name")
        rarest_postings = joined.selectExpr(
            *_NUMBERED, "signatures", "inline(slice(prefix, 1, 1))"
        )
        postings = rarest_postings.selectExpr(
            "* EXCEPT (signature, signatures)", "explode(signatures) AS signature"
        )
        return normalize_pair_order(
            self._scored(None, postings, postings, "a_first_id < b_first_id"), "cosine"
        )

    def matches(self, other: "CosineIndex") -> DataFrame:
        """Return all pairs between this index (``a``) and ``other`` (``b``) that meet the threshold."""
        min_mass = self.threshold**2
        return self._scored(
            other,
            self._postings(min_mass),
            other._postings(min_mass),
            "true",
            self._screen("true"),
        )

    def _postings(self, min_mass: float) -> DataFrame:
        postings = self.profiles.selectExpr(*_NUMBERED, "inline(prefix)").filter(
            f"reach >= {min_mass - _MARGIN}D"
        )
        block_sql = f"ceil(reach / {_BLOCK_REACH}D) * {_BLOCK_REACH}D AS block"
        return postings.selectExpr("*", block_sql)

    def _screen(self, condition: str) -> Column:
        """Build a coarse prefilter from both filters, treating ``b``'s rounded-up cumulative mass as fully shared."""
        cutoff = f"{self.threshold**2 - _MARGIN}D"
        a_mass = _shared_mass_bound_sql("a", "b")
        return expr(
            f"({condition}) AND a_reach * b_block >= {cutoff} AND {a_mass} * b_block >= {cutoff}"
        )

    def _side(self, side: str, *columns: str) -> DataFrame:
        return self.profiles.selectExpr(
            *(f"{column} AS {side}_{column}" for column in (*_SUMMARY, *columns))
        )

    def _scored(
        self,
        other: "CosineIndex | None",
        left: DataFrame,
        right: DataFrame,
        condition: str,
        prefilter: Column | None = None,
    ) -> DataFrame:
        cutoff = f"{self.threshold**2 - _MARGIN}D"
        # In a self-join, different n-grams can produce the same pair in either order.
        pair_keys = (
            ("a_name", "b_name")
            if other
            else ("least(a_name, b_name)", "greatest(a_name, b_name)")
        )
        other = other or self
        a_mass = _shared_mass_bound_sql("a", "b")
        b_mass = _shared_mass_bound_sql("b", "a")
        filter_sql = f"a_reach * b_reach >= {cutoff} AND ({condition}) AND {a_mass} * {b_mass} >= {cutoff}"
        # With few partitions, the copies of a name sent to each one are adjacent and compress to about one copy.
        num_partitions = max(
            other.size // _VECTORS_PER_TASK,
            self.profiles.sparkSession.sparkContext.defaultParallelism,
        )
        candidates = (
            signature_join(
                left, right, expr(filter_sql), max(self.size, other.size), prefilter
            )
            .selectExpr(*pair_keys)
            .toDF("a_number", "b_number")
            .distinct()
            .join(self._side("a").hint("merge"), "a_number")
            .repartition(num_partitions, "b_number")
            .join(
                other._side("b", "vector")
                .repartition(num_partitions, "b_number")
                .hint("shuffle_hash"),
                "b_number",
            )
        )
        return _cosines(_filter_by_bitmap_bound(candidates, cutoff)).filter(
            f"cosine >= {self.threshold}D"
        )


def _filter_by_bitmap_bound(pairs: DataFrame, cutoff: str) -> DataFrame:
    """Keep pairs whose product of masses, excluding unshared fingerprints, is at least ``cutoff``."""
    diff_df = evaluate_once(pairs, only_in_a=array_except("a_marks", "b_marks")).drop(
        "a_marks", "b_marks"
    )
    mass_df = evaluate_once(diff_df, absent=expr(_bitmap_mass_sql("only_in_a")))
    return mass_df.filter(
        f"(1 - absent / a_total) * (1 - (b_marked - a_marked + absent) / b_total) >= {cutoff}"
    )


def _cosines(pairs: DataFrame) -> DataFrame:
    """Compute each pair's cosine by looking up the n-grams of side ``a``'s text in side ``b``'s vector."""
    code_points = transform(split(pad_words("a_name"), ""), lambda char: F.ascii(char))
    grams = _encode_gram_sql("letter", "0", "1"), _encode_gram_sql(
        "letter", "get(letters, place + 1)", "2"
    )
    contributions = " + ".join(f"coalesce(b_vector[{gram}], 0)" for gram in grams)
    cosine = expr(
        f"round(sum({contributions}) / sqrt(max(a_total)), {_DECIMALS}) AS cosine"
    )
    exploded = evaluate_once(pairs, letters=code_points).selectExpr(
        "*", "posexplode(letters) AS (place, letter)"
    )
    return exploded.groupBy("b_number", *PAIR_COLUMNS).agg(cosine).drop("b_number")


def _build_name_profiles(scores: DataFrame, threshold: float) -> DataFrame:
    """Return one row per name with its fingerprints (``marks``) and join n-grams (``prefix``, rarest first).

    ``total`` is the squared norm, and ``marked`` is the part that the fingerprints account for. ``vector`` maps
    each n-gram to its cosine contribution per occurrence in another name, before dividing by that name's norm.
    """
    hashed = scores.selectExpr(
        "*",
        f"pmod(xxhash64(gram), {_WORDS}) AS word",
        "shiftleft(1L, pmod(hash(gram), 64)) AS bit",
        f"least(floor(tfidf * tfidf / {_STEP}D), {2**_PLANES - 1}) AS level",
    )
    bit_conditions = {f"grams{word}": f"word = {word}" for word in range(_WORDS)} | {
        f"plane{plane}_{word}": f"word = {word} AND getbit(level, {plane}) = 1"
        for plane in range(_PLANES)
        for word in range(_WORDS)
    }
    cumulative = hashed.selectExpr(
        *NAME_COLUMNS,
        "tfidf * idf AS gain",
        f"shiftleft(hash(gram, 1), {_MARK_BITS}) | least(int(idf * idf / {_MARK_STEP}D), {2**_MARK_BITS - 1}) AS mark",
        f"{_encode_gram_sql('ascii(gram)', 'ascii(substr(gram, 2))', 'length(gram)')} AS signature",
        f"sum(tfidf * tfidf) {FULL_NAME_WINDOW} AS total",
        f"sum(tfidf * tfidf) {CUMULATIVE_GRAM_WINDOW} AS reached",
        *(
            f"bit_or(if({cond}, bit, 0)) {CUMULATIVE_GRAM_WINDOW} AS {name}"
            for name, cond in bit_conditions.items()
        ),
    )
    # Non-nullable columns keep the generated join code small enough for the JVM to compile.
    bitmaps_sql = ", ".join(f"coalesce({name}, 0) AS {name}" for name in bit_conditions)
    posting_sql = f"struct(reached / total AS reach, signature, {_STEP}D / total AS step, {bitmaps_sql})"
    in_prefix = f"reached / total >= {threshold**2 - _MARGIN}D"
    profiles = cumulative.groupBy(*NAME_COLUMNS).agg(
        expr("max(total) AS total"),
        expr("array_distinct(collect_list(mark)) AS marks"),
        expr(
            "map_from_entries(collect_list(struct(signature, gain / sqrt(total)))) AS vector"
        ),
        expr(
            f"sort_array(collect_list({posting_sql}) FILTER (WHERE {in_prefix}), false) AS prefix"
        ),
    )
    return profiles.withColumn("marked", expr(_bitmap_mass_sql("marks")))


def _bitmap_mass_sql(fingerprints_col: str) -> str:
    """Return SQL for a lower bound on a name's total squared TF-IDF over the fingerprinted n-grams."""
    return f"aggregate({fingerprints_col}, 0D, (steps, mark) -> steps + (mark & {2**_MARK_BITS - 1})) * {_MARK_STEP}D"


def _encode_gram_sql(first: str, second: str, length: str) -> str:
    """Return SQL that losslessly packs an n-gram's one or two code points into a bigint."""
    return f"shiftleft(bigint({first}), 23) | shiftleft(bigint({second}), 2) | {length}"


def _shared_mass_bound_sql(own: str, other: str) -> str:
    """Return SQL for an upper bound on the mass that side ``own`` of a candidate pair has on shared n-grams.

    Bit counts are summed as doubles because Spark's integer overflow checks cost more than the counting.
    """

    def missing_bit_count_sql(plane: int) -> str:
        missing_bits = (
            f"{own}_plane{plane}_{word} & ~{other}_grams{word}"
            for word in range(_WORDS)
        )
        return " + ".join(f"double(bit_count({bits}))" for bits in missing_bits)

    missing_steps = " + ".join(
        f"{2**plane} * ({missing_bit_count_sql(plane)})" for plane in range(_PLANES)
    )
    return f"({own}_reach - {own}_step * ({missing_steps}))"


def find_best_matches(names: Staged, known: Staged, threshold: float) -> DataFrame:
    """Return the ``match_id`` and ``cosine`` of the most similar known name for each ``name``.

    The vocabulary is fitted on the known names only. Ties are broken by the smallest id, and both
    columns are null if no known name meets the threshold.
    """
    vocabulary = fit_vocabulary(known)
    query_index, reference_index = run_concurrently(
        names.frame.sparkSession,
        lambda: CosineIndex.build(names, threshold, vocabulary),
        lambda: CosineIndex.build(known, threshold, vocabulary),
    )
    best_matches = (
        query_index.matches(reference_index)
        .groupBy(col("a_name").alias("name"))
        .agg(
            expr("min_by(b_first_id, struct(-cosine, b_first_id)) AS match_id"),
            F.max("cosine").alias("cosine"),
        )
    )
    return names.frame.select("name").join(best_matches, "name", "left")
