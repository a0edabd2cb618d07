"""Queries for fuzzy name matching and clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lower

from starclean.domain import (
    CITY_COSINE_THRESHOLD,
    PRODUCT_COSINE_THRESHOLD,
    TOKEN_SET_THRESHOLD,
)
from starclean.operators.documents import extract_product_names
from starclean.operators.joins import lookup_join
from starclean.operators.resolve import group_types
from starclean.operators.similarity.approximate import approximate_pairs
from starclean.operators.similarity.cosine import CosineIndex, find_best_matches
from starclean.operators.similarity.matching import NameMatcher, name_components
from starclean.operators.similarity.names import distinct_names, format_report_pairs
from starclean.operators.similarity.tfidf import fit_vocabulary, gram_weights
from starclean.operators.similarity.token_set import TokenSetIndex
from starclean.operators.staging import Staged, stage
from starclean.plans.attributes import WHITE_SPACE_SQL, folded_sql
from starclean.session import run_concurrently
from starclean.sources.raw import read_table, read_tables

PRODUCTS_SQL = "(SELECT id, lower(type_name) AS name FROM type_dim)"
CITIES_SQL = "(SELECT id, lower(city) AS name FROM location_dim)"


def weights_sql(corpus: str, names: str | None = None) -> str:
    """Build SQL for the TF-IDF weights of ``names`` (default: ``corpus``), with IDF computed from ``corpus``."""

    def ngram_counts_sql(relation: str) -> str:
        return f"""
            SELECT name, substr(word, start, size) AS gram, count(*) AS tf
            FROM (SELECT name, ' ' || unnest(regexp_split_to_array(name, '{WHITE_SPACE_SQL}+')) || ' ' AS word
                  FROM (SELECT DISTINCT name FROM {relation})),
                (VALUES (1), (2)) sizes(size), unnest(range(1, length(word) - size + 2)) starts(start)
            WHERE word != '  ' GROUP BY ALL"""

    return f"""
        SELECT name, gram, tf, df, raw / sqrt(sum(raw * raw) OVER (PARTITION BY name)) AS weight
        FROM (SELECT *, tf * (ln((1 + (SELECT count(*) FROM {corpus})) / (1 + df)) + 1) AS raw
              FROM ({ngram_counts_sql(names or corpus)})
              JOIN (SELECT gram, count(*) AS df FROM {corpus} JOIN ({ngram_counts_sql(corpus)}) USING (name) GROUP BY gram)
              USING (gram))"""


def cosines_sql(relation: str, threshold: float) -> str:
    """Build SQL for name pairs with a cosine similarity of at least ``threshold``, including self-pairs."""
    return f"""
        WITH weights AS MATERIALIZED ({weights_sql(relation)})
        SELECT a.name AS name_a, b.name AS name_b, round(sum(a.weight * b.weight), 9) AS cosine
        FROM weights a JOIN weights b ON a.gram = b.gram AND a.name <= b.name
        GROUP BY ALL HAVING cosine >= {threshold}"""


def token_scores_sql(relation: str) -> str:
    """Build SQL for name pairs with a token-set score of at least 90, including self-pairs.

    ``ends[k]`` is the length of the shortest prefix of y that shares a subsequence of length k - 1
    with the processed prefix of x.
    """
    return rf"""
        WITH RECURSIVE sets AS (
            SELECT DISTINCT name, list_sort(list_distinct(regexp_extract_all(
                regexp_replace(name, '[\x{{80}}-\x{{ff}}]', '', 'g'), '[\p{{L}}\p{{N}}_]+'))) AS tokens
            FROM {relation}),
        texts AS (
            SELECT a.name AS name_a, b.name AS name_b, [t FOR t IN a.tokens IF t IN b.tokens] AS shared,
                coalesce(length(array_to_string(shared, ' ')), 0) AS i,
                array_to_string(shared || [t FOR t IN a.tokens IF t NOT IN b.tokens], ' ') AS x,
                array_to_string(shared || [t FOR t IN b.tokens IF t NOT IN a.tokens], ' ') AS y
            FROM sets a JOIN sets b ON a.name <= b.name WHERE len(a.tokens) > 0 AND len(b.tokens) > 0),
        aligned AS (
            SELECT name_a, name_b, i, x, y, 0 AS done, [0::BIGINT] AS ends FROM texts
            UNION ALL
            SELECT name_a, name_b, i, x, y, done + 1, [0] || [e FOR e IN
                [least(ends[k + 1], ends[k] + nullif(instr(y[ends[k] + 1:], x[done + 1]), 0))
                 FOR k IN range(1, len(ends) + 1)] IF e IS NOT NULL]
            FROM aligned WHERE done < length(x))
        SELECT name_a, name_b, round_even(greatest(200 * i / (i + length(x)), 200 * i / (i + length(y)),
            200 * (len(ends) - 1) / (length(x) + length(y))), 0)::INTEGER AS score
        FROM aligned WHERE done = length(x) AND score >= 90"""


def match_reasons_sql(relation: str, threshold: float) -> str:
    """Build SQL for the highest-priority match or block reason of each name pair, including self-pairs."""
    return f"""
        WITH keyed AS (SELECT DISTINCT name, replace({folded_sql("name")}, 'đ', 'd') AS key FROM {relation})
        SELECT name_a, name_b, ['block', 'force', 'cosine', 'token_set'][min(rank)] AS reason, min(rank) > 1 AS matched
        FROM (SELECT x.name AS name_a, y.name AS name_b, if(kind = 'block', 1, 2) AS rank
              FROM keyed x JOIN keyed y ON x.name <= y.name
              JOIN match_rules ON list_sort([a, b]) = list_sort([x.key, y.key]) AND kind IN ('block', 'force')
              UNION ALL SELECT name_a, name_b, 3 FROM ({cosines_sql(relation, threshold)})
              UNION ALL SELECT name_a, name_b, 4 FROM ({token_scores_sql(relation)}))
        GROUP BY ALL"""


def leaders_sql(relation: str, matching_pairs: str) -> str:
    """Build SQL that assigns each row a ``leader_id`` by greedy leader clustering in id order."""
    return f"""
        WITH RECURSIVE pairs AS MATERIALIZED ({matching_pairs}),
        links AS (SELECT name_a, name_b FROM pairs UNION SELECT name_b, name_a FROM pairs),
        members AS MATERIALIZED (
            SELECT r.id, row_number() OVER (ORDER BY r.id) AS turn, list(e.id) FILTER (e.id < r.id) AS earlier
            FROM {relation} r LEFT JOIN links ON name_a = r.name LEFT JOIN {relation} e ON e.name = name_b GROUP BY r.id),
        walk AS (
            SELECT 0 AS turn, NULL::BIGINT AS id, NULL::BIGINT AS leader_id, []::BIGINT[] AS leaders
            UNION ALL
            SELECT m.turn, m.id, coalesce(list_min(list_intersect(m.earlier, leaders)), m.id) AS chosen,
                list_distinct(leaders || [chosen])
            FROM walk JOIN members m ON m.turn = walk.turn + 1)
        SELECT id, leader_id FROM walk WHERE turn > 0"""


PRODUCT_LEADERS_SQL = leaders_sql(
    PRODUCTS_SQL, f"FROM ({match_reasons_sql(PRODUCTS_SQL, 0.75)}) WHERE matched"
)
CITY_LEADERS_SQL = leaders_sql(
    CITIES_SQL, f"FROM ({match_reasons_sql(CITIES_SQL, 0.80)}) WHERE matched"
)


def _read_product_names(spark: SparkSession, data_dir: str) -> Staged:
    return distinct_names(read_table(spark, data_dir, "type_dim"), lower("type_name"))


def _read_city_names(spark: SparkSession, data_dir: str) -> Staged:
    return distinct_names(read_table(spark, data_dir, "location_dim"), lower("city"))


def _build_city_matcher(spark: SparkSession, data_dir: str) -> NameMatcher:
    return NameMatcher.build(
        _read_city_names(spark, data_dir),
        read_table(spark, data_dir, "match_rules"),
        CITY_COSINE_THRESHOLD,
    )


def tfidf_char_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the character n-gram TF-IDF vectors used to compare product names."""
    names = _read_product_names(spark, data_dir)
    return gram_weights(names, fit_vocabulary(names)).drop("first_id")


TFIDF_CHAR_NGRAMS_SQL = weights_sql(PRODUCTS_SQL)


def cosine_similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all product name pairs with a TF-IDF cosine similarity of at least 0.75."""
    return format_report_pairs(
        CosineIndex.build(
            _read_product_names(spark, data_dir), PRODUCT_COSINE_THRESHOLD
        ).pairs()
    )


COSINE_SIMILARITY_JOIN_SQL = (
    f"SELECT * FROM ({cosines_sql(PRODUCTS_SQL, 0.75)}) WHERE name_a < name_b"
)


def approx_similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``cosine_similarity_join`` for dimensions too large for exact search. May miss a few pairs."""
    return format_report_pairs(
        approximate_pairs(
            _read_product_names(spark, data_dir), PRODUCT_COSINE_THRESHOLD
        )
    )


def token_set_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all city name pairs with a token-set score of at least 90."""
    return format_report_pairs(
        TokenSetIndex.build(
            _read_city_names(spark, data_dir), TOKEN_SET_THRESHOLD
        ).pairs()
    )


TOKEN_SET_JOIN_SQL = (
    f"SELECT * FROM ({token_scores_sql(CITIES_SQL)}) WHERE name_a < name_b"
)


def apply_match_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match decisions and reasons for city name pairs. Manual rules override similarity scores."""
    return format_report_pairs(_build_city_matcher(spark, data_dir).verdicts())


APPLY_MATCH_RULES_SQL = (
    f"SELECT * FROM ({match_reasons_sql(CITIES_SQL, 0.80)}) WHERE name_a < name_b"
)


def similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products by name similarity using leader clustering, for enrichment and fuzzy merging."""
    clusters = stage(
        group_types(*read_tables(spark, data_dir, "type_dim", "match_rules")).select(
            "id", "leader_id"
        )
    )
    cluster_sizes = clusters.narrowed(
        lambda df: df.groupBy("leader_id").agg(count("*").alias("group_size"))
    )
    return lookup_join(clusters.frame, cluster_sizes, "leader_id").select(
        "id", "leader_id", "group_size"
    )


SIMILARITY_GROUPS_SQL = f"SELECT *, count(*) OVER (PARTITION BY leader_id) AS group_size FROM ({PRODUCT_LEADERS_SQL})"


def location_match_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of matching city names, to show where clustering split them and rules are needed."""
    return name_components(_build_city_matcher(spark, data_dir))


LOCATION_MATCH_COMPONENTS_SQL = f"""
    WITH RECURSIVE pairs AS MATERIALIZED ({APPLY_MATCH_RULES_SQL} AND matched),
    links AS (SELECT name_a, name_b FROM pairs UNION SELECT name_b, name_a FROM pairs),
    reached AS (
        SELECT name, name AS other FROM {CITIES_SQL}
        UNION SELECT name, name_b FROM reached JOIN links ON name_a = other),
    components AS (SELECT name, min(other) AS component FROM reached GROUP BY name)
    SELECT name, component, name_count, row_count FROM components JOIN (
        SELECT component, count(DISTINCT name) AS name_count, count(*) AS row_count
        FROM components JOIN {CITIES_SQL} USING (name) GROUP BY component) USING (component)"""


def match_feed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product name in the feeds with its best match in the product dimension, if any."""
    raw_names = extract_product_names(read_table(spark, data_dir, "quote_archive"))
    unique_names = raw_names.distinct().selectExpr("name", "xxhash64(name) AS id")
    feed_names, dimension_names = run_concurrently(
        spark,
        lambda: distinct_names(unique_names, lower("name")),
        lambda: _read_product_names(spark, data_dir),
    )
    return find_best_matches(
        feed_names, dimension_names, PRODUCT_COSINE_THRESHOLD
    ).withColumnRenamed("match_id", "type_id")


FEED_PRODUCTS_SQL = """(
    SELECT DISTINCT lower(product.name) AS name
    FROM quote_archive, unnest(data.locations) places(place), unnest(place.gold_type) products(product)
    WHERE product.name IS NOT NULL)"""
MATCH_FEED_PRODUCTS_SQL = f"""
    WITH scores AS (
        SELECT f.name, t.id AS type_id, round(sum(f.weight * k.weight), 9) AS cosine
        FROM ({weights_sql(PRODUCTS_SQL, FEED_PRODUCTS_SQL)}) f
        JOIN ({weights_sql(PRODUCTS_SQL)}) k USING (gram) JOIN {PRODUCTS_SQL} t ON t.name = k.name
        GROUP BY ALL HAVING cosine >= 0.75)
    SELECT * FROM {FEED_PRODUCTS_SQL} LEFT JOIN scores USING (name)
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY cosine DESC, type_id) = 1"""
