"""Mix sources to target weights on a low-discrepancy schedule, using only DataFrame functions.

Each source's documents are shuffled, concatenated, repeated as needed to reach its target, and split into
blocks with a fixed word count. The van der Corput sequence, mapped through the cumulative targets, assigns
each slot to a source, so any contiguous range of the mix approximates the target proportions. A source's
n-th slot is then filled with its n-th shuffled block.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    create_map,
    expr,
    least,
    lit,
    row_number,
    size,
    split,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from starclean.llm.columns import (
    KEY_TYPE,
    document_key,
    unique_column_name,
    sanitize_text,
    split_on_whitespace,
)
from starclean.llm.ranking import with_running_total
from starclean.operators.joins import lookup_join
from starclean.operators.staging import Staged, evaluate_once, stage, store

# Bin size, in blocks, that turns the range join between points and sources into an equi-join.
_STRIDE = 64

Weights = Mapping[str, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """Each row's offset in its source's word stream, and the row segments (``pieces``) that fill the slots.

    A segment covers ``words`` words starting at ``first_word``, in repetition ``repeat`` of a row. The mix
    is ordered by ``slot``, whose values have gaps, and then by ``position``.
    """

    rows: DataFrame
    pieces: DataFrame

    def report(self) -> DataFrame:
        """Return each row's ``doc_id``, ``source``, ``size``, source size and target, and word count ``taken``."""
        taken_df = self.pieces.groupBy("key", "offset").agg(
            F.sum("words").alias("taken")
        )
        return self.rows.join(taken_df, ["key", "offset"], "left").selectExpr(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the selected rows, once per repetition. At most one text per source is truncated to fit its quota."""
        key_col, words_col, size_col = (
            unique_column_name(docs, name) for name in ("_key", "_words", "_size")
        )
        repeats_df = self.pieces.groupBy("key", "offset", "repeat", "size").agg(
            F.sum("words").alias("words")
        )
        deduped_df = docs.withColumn(key_col, _row_key()).dropDuplicates([key_col])
        selected_df = deduped_df.join(
            repeats_df.select("key", "words", "size").toDF(
                key_col, words_col, size_col
            ),
            key_col,
        )
        words_with_whitespace = split(
            sanitize_text(), r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
        )
        truncated_text = array_join(
            F.slice(words_with_whitespace, 1, col(words_col).cast("int")), ""
        )
        text = when(col(words_col) < col(size_col), truncated_text).otherwise(
            col("text")
        )
        return selected_df.withColumn("text", text).drop(key_col, words_col, size_col)

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return the mix as training blocks: one row per ``slot``, with its ``source`` and its words as ``text``."""
        segments_df = self.pieces.groupBy("key").agg(
            expr("collect_list((slot, position, first_word, words)) AS cuts")
        )
        texts_df = docs.select(
            _row_key().alias("key"), "source", sanitize_text().alias("text")
        ).dropDuplicates(["key"])
        tokenized_df = evaluate_once(
            texts_df.join(segments_df, "key"),
            all_words=split_on_whitespace(col("text")),
        )
        parts_df = tokenized_df.selectExpr(
            "source", "all_words", "inline(cuts)"
        ).selectExpr(
            "slot",
            "source",
            "(position, slice(all_words, int(first_word) + 1, int(words)) AS words) AS part",
        )
        text = expr(
            "array_join(flatten(sort_array(collect_list(part)).words), ' ') AS text"
        )
        return parts_df.groupBy("slot", "source").agg(text)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_repeats: int = 2,
    block_words: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``volume`` times the corpus word count, allocated across the values of ``source``.

    ``weights`` is either a mapping, where missing sources get weight 0, or a sequence assigned cyclically
    to the sources in code point order. Null is a separate source and sorts last. Each target is capped at
    ``max_repeats`` times its source's size, and the excess is redistributed by weight. Each source
    contributes its target, rounded to whole words, so only its last block can be partial.

    Empty and null texts have size 0 and are never selected. Duplicate rows count separately. The plan
    is deterministic for the same rows and ``seed``, regardless of row order or partitioning.

    Texts are counted in full, other columns are ignored, and empty input produces an empty mix.
    """
    word_count = size(split_on_whitespace(sanitize_text())).cast("bigint")
    source = col("source").cast("string")
    # Wrap the source in an array to get a null-safe join key.
    sizes_df = store(
        docs.select(
            "doc_id",
            _row_key().alias("key"),
            array(source).alias("origin"),
            word_count.alias("size"),
        )
    )
    targets_df = _compute_source_targets(sizes_df, weights, volume, max_repeats)
    sources = stage(_with_block_ranges(targets_df, block_words), blocks=F.sum("blocks"))

    hashed_df = lookup_join(sizes_df, sources, "origin", spread_by=["key"]).withColumn(
        "draw", xxhash64(lit(seed), "key")
    )
    offsets_df = store(
        with_running_total(
            hashed_df, "offset", col("size"), ["draw", "key"], ["number"]
        )
    )
    schedule_df = _schedule_blocks(sources, seed)
    return MixPlan(
        offsets_df,
        _split_into_segments(offsets_df, max_repeats, block_words).join(
            schedule_df, ["number", "block"]
        ),
    )


def _row_key() -> Column:
    return struct(document_key(), "source").cast(
        f"struct<document: {KEY_TYPE}, source: string>"
    )


def _compute_source_targets(
    sizes_df: DataFrame, weights: Weights, volume: float, max_repeats: int
) -> DataFrame:
    """Return one row per source, with its ``number`` in code point order, ``source_size`` and ``target``.

    Uses water-filling: sources reach their caps in order of cap / weight. Each candidate level (words per unit
    weight) assumes all earlier sources are capped and the rest share the remainder. The highest is the true level.
    """
    totals_df = (
        sizes_df.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source", col("origin")[0])
    )
    numbered_df = totals_df.withColumn(
        "number", row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    )
    if isinstance(weights, Mapping):
        map_args = chain.from_iterable(
            (lit(name), lit(float(weight))) for name, weight in weights.items()
        )
        weight = coalesce(try_element_at(create_map(*map_args), "source"), lit(0.0))
    else:
        weight = lit([float(weight) for weight in weights])[
            col("number") % len(weights)
        ]
    caps_df = numbered_df.withColumns(
        {"weight": weight, "cap": col("source_size") * max_repeats}
    )

    cap_window = Window.orderBy(try_divide("cap", "weight").asc_nulls_last(), "number")
    budget = volume * F.sum("source_size").over(Window.partitionBy())
    allocated = F.sum("cap").over(cap_window) - col("cap")
    remaining_weight = (
        F.sum("weight").over(Window.partitionBy())
        - F.sum("weight").over(cap_window)
        + col("weight")
    )
    levels_df = caps_df.withColumn(
        "level",
        when(col("weight") > 0, (budget - allocated) / remaining_weight).otherwise(0.0),
    )
    target = least(
        col("cap").cast("double"),
        col("weight") * F.max("level").over(Window.partitionBy()),
    )
    return levels_df.select(
        "origin", "source", "number", "source_size", target.alias("target")
    )


def _with_block_ranges(targets_df: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word ``quota``, block count ``blocks`` and starting offset ``first_block``."""
    quotas_df = targets_df.withColumn("quota", F.round("target").cast("bigint"))
    block_counts_df = quotas_df.withColumn(
        "blocks", expr(f"(quota + {block_words - 1}) div {block_words}")
    )
    return block_counts_df.withColumn(
        "first_block", F.sum("blocks").over(Window.orderBy("number")) - col("blocks")
    )


def _schedule_blocks(sources: Staged, seed: int) -> DataFrame:
    """Assign a ``slot`` to every ``block`` of every source.

    The first 2**n van der Corput points, scaled by 2**n, are the n-bit reversals of the slot numbers. They
    cover each global block index exactly once. Slots whose point is past the last block stay unused.
    """
    n_bits = max(((sources.metrics["blocks"] or 1) - 1).bit_length(), 1)
    point_expr = " | ".join(
        f"shiftleft(shiftright(id, {bit}) & 1, {n_bits - 1 - bit})"
        for bit in range(n_bits)
    )
    points_df = sources.frame.sparkSession.range(1 << n_bits).selectExpr(
        "id AS slot", f"{point_expr} AS point"
    )
    bins_expr = f"explode(sequence(first_block div {_STRIDE}, (first_block + blocks - 1) div {_STRIDE})) AS stretch"
    ranges_df = sources.frame.filter("blocks > 0").selectExpr(
        "number", "first_block", "blocks", bins_expr
    )
    candidates_df = lookup_join(
        points_df.selectExpr("*", f"point div {_STRIDE} AS stretch"),
        ranges_df,
        "stretch",
        spread_by=["slot"],
    )
    matched_df = candidates_df.filter(
        "point >= first_block AND point < first_block + blocks"
    )
    assigned_df = store(
        matched_df.selectExpr("number", "slot", "point - first_block AS block")
    )

    ranked_slots_df = with_running_total(
        assigned_df.drop("block"), "rank", lit(1), ["slot"], ["number"], 1 << n_bits
    )
    hashed_df = assigned_df.select(
        "number", "block", xxhash64(lit(seed), "number", "block").alias("draw")
    )
    ranked_blocks_df = with_running_total(
        hashed_df, "rank", lit(1), ["draw", "block"], ["number"]
    )
    return ranked_slots_df.join(ranked_blocks_df, ["number", "rank"]).select(
        "number", "block", "slot"
    )


def _split_into_segments(
    offsets_df: DataFrame, max_repeats: int, block_words: int
) -> DataFrame:
    """Split each repetition of a row at block boundaries and truncate it at its source's quota."""
    repeats_df = (
        offsets_df.selectExpr("*", f"explode(sequence(0, {max_repeats - 1})) AS repeat")
        .selectExpr("*", "repeat * source_size + offset AS opening")
        .selectExpr("*", "least(opening + size, quota) AS closing")
        .filter("opening < closing")
    )
    blocks_expr = f"explode(sequence(opening div {block_words}, (closing - 1) div {block_words})) AS block"
    segments_df = repeats_df.selectExpr("*", blocks_expr).selectExpr(
        "*", f"greatest(opening, block * {block_words}) AS position"
    )
    return segments_df.selectExpr(
        *("number", "block", "position", "doc_id", "key", "offset", "size", "repeat"),
        "position - opening AS first_word",
        f"least(closing, (block + 1) * {block_words}) - position AS words",
    )
