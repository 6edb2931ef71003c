"""Identity resolution: deterministic matching on email and fuzzy matching on names.

Neither report does a pairwise comparison within a group. Ids that share a key are each linked to
the group's minimum id, which gives the same connected components with one edge per member.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedflow.functions.cleansing import is_ipv4, normalize_email, parse_day_first_date
from feedflow.functions.columns import zero_if_null
from feedflow.functions.text import null_if_empty, skeleton
from feedflow.operators.components import connected_components
from feedflow.operators.skew import skew_aware_join
from feedflow.storage.scratch import materialize

# Records with similar names must also match on at least one of these column combinations.
_MATCH_RULES = (("date", "country"), ("date", "network"), ("address", "country"))
_MATCH_COLUMNS = sorted({column for rule in _MATCH_RULES for column in rule})

# Below this length, a one-letter difference indicates a different name rather than a typo.
MIN_TYPO_LETTERS = 5


def cluster_by_email(records: DataFrame) -> DataFrame:
    """Cluster ids by shared email and return each id with its cluster's minimum id and size."""
    records_with_id = records.filter(F.col("id") != "")
    labels = _label_email_components(records_with_id)
    clusters = labels.groupBy("label").agg(
        F.min("id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    clustered_ids = skew_aware_join(
        labels, clusters, ["label"], spread_by="id", how="inner"
    )
    all_ids = records_with_id.select("id").distinct().join(clustered_ids, "id", "left")
    return all_ids.select(
        "id",
        F.coalesce("cluster_id", "id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def find_similar_customers(
    records: DataFrame, typo_letters: int = MIN_TYPO_LETTERS
) -> DataFrame:
    """Find likely duplicate customers in raw records, excluding ids already linked by email.

    One name must match exactly and the other within one typo, ignoring case and punctuation. A typo
    is one deletion, insertion, substitution or adjacent transposition, where the longer spelling
    has at least `typo_letters` letters. The records must also match on date and country, date and
    network, or address and country.

    Returns `id`, the lexicographically smaller `similar_id`, `same_names` (whether the names match
    exactly) and `agree_on` (the other matching attributes).
    """
    records_with_id = records.filter(F.col("id") != "")
    blocking_keys = _build_blocking_keys(
        materialize(_normalize_match_attributes(records_with_id), "details")
    )
    # Most blocks contain a single id and cannot match, so only generate variants for the rest.
    candidates = _filter_shared_keys(blocking_keys, "context").withColumn(
        "spelling", F.xxhash64("name")
    )
    patterns = _shared_typo_patterns(
        candidates.select("spelling", "name"), typo_letters
    )
    variants = F.array_append(F.coalesce("patterns", F.array()), F.col("spelling"))
    variant_keys = (
        skew_aware_join(candidates, patterns, ["spelling"], spread_by="id")
        .withColumn("variant", F.explode(variants))
        .select(
            "id", "rule", "spelling", F.xxhash64("context", "variant").alias("variant")
        )
    )
    links = _link_to_first_id(
        _filter_shared_keys(variant_keys, "variant"), "variant", "spelling"
    )
    pairs = links.groupBy("id", F.col("first.id").alias("similar_id")).agg(
        F.bool_or(F.col("spelling") == F.col("first.spelling")).alias("same_names"),
        *(F.bool_or(_rule_uses(column)).alias(column) for column in _MATCH_COLUMNS),
    )

    pairs = materialize(pairs, "similar-pairs")
    labels = _label_email_components(records_with_id)
    for join_key, salt_col in (("id", "similar_id"), ("similar_id", "id")):
        pairs = skew_aware_join(
            pairs,
            labels.toDF(join_key, f"{join_key}_label"),
            [join_key],
            spread_by=salt_col,
        )
    same_cluster = F.coalesce(
        F.col("id_label") == F.col("similar_id_label"), F.lit(False)
    )
    agree_on = F.concat_ws(
        ",", *(F.when(F.col(column), column) for column in _MATCH_COLUMNS)
    )
    return pairs.filter(~same_cluster).select(
        "id", "similar_id", "same_names", agree_on.alias("agree_on")
    )


def _label_email_components(records: DataFrame) -> DataFrame:
    """Return each `id` that shares an email with another id, and its connected component `label`."""
    emails = (
        records.select("id", normalize_email("email").alias("email"))
        .dropna()
        .distinct()
    )
    links = _link_to_first_id(materialize(emails, "emails"), "email")
    edges = links.select(F.col("id").alias("a"), F.col("first.id").alias("b"))
    return connected_components(edges).withColumnRenamed("node", "id")


def _link_to_first_id(df: DataFrame, key: str, *extra_cols: str) -> DataFrame:
    """Link each row to the minimum id for its key, dropping the rows of that id itself.

    The `first` struct holds the minimum id and its `extra_cols`.
    """
    groups = df.groupBy(key).agg(
        F.min(F.struct("id", *extra_cols)).alias("first"), F.count("*").alias("members")
    )
    linked = skew_aware_join(
        df, groups.filter(F.col("members") > 1), [key], spread_by="id", how="inner"
    )
    return linked.filter(F.col("id") != F.col("first.id"))


def _filter_shared_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct rows whose key is shared by more than one id."""
    has_multiple_ids = F.min(F.xxhash64("id")) != F.max(F.xxhash64("id"))
    shared_keys = (
        df.groupBy(key).agg(has_multiple_ids.alias("several")).filter("several")
    )
    return materialize(
        skew_aware_join(df, shared_keys, [key], "id", "left_semi").distinct(),
        f"crowded-{key}s",
    )


def _normalize_match_attributes(records: DataFrame) -> DataFrame:
    """Return each id's distinct names and match attributes, normalized for comparison."""
    attributes = records.select(
        "id",
        *(
            skeleton(name).alias(name)
            for name in ("first_name", "last_name", "country")
        ),
        parse_day_first_date("date").alias("date"),
        F.when(is_ipv4("ip_address"), F.col("ip_address")).alias("address"),
    )
    return attributes.distinct().withColumns(
        {
            **{
                name: null_if_empty(name)
                for name in ("first_name", "last_name", "country")
            },
            "network": F.substring_index("address", ".", 2),
        }
    )


def _build_blocking_keys(attributes: DataFrame) -> DataFrame:
    """Return one row per id, `name` and match rule, with its blocking key in `context`.

    The blocking key is a hash of the id's other name and the rule's columns.
    """

    def build_key_struct(fuzzy_col: str, exact_col: str, rule_index: int) -> Column:
        key_cols = [exact_col, *_MATCH_RULES[rule_index]]
        all_not_null = reduce(and_, map(F.isnotnull, [fuzzy_col, *key_cols]))
        return F.struct(
            F.when(
                all_not_null, F.xxhash64(F.lit(f"{fuzzy_col} {rule_index}"), *key_cols)
            ).alias("context"),
            F.col(fuzzy_col).alias("name"),
            F.lit(rule_index).alias("rule"),
        )

    name_pairs = (("first_name", "last_name"), ("last_name", "first_name"))
    key_structs = [
        build_key_struct(*pair, i)
        for pair in name_pairs
        for i in range(len(_MATCH_RULES))
    ]
    return attributes.select("id", F.inline(F.array(*key_structs))).filter(
        F.isnotnull("context")
    )


def _rule_uses(column: str) -> Column:
    return F.col("rule").isin(
        [i for i, rule_cols in enumerate(_MATCH_RULES) if column in rule_cols]
    )


def _shared_typo_patterns(names: DataFrame, typo_letters: int) -> DataFrame:
    """Collect the typo `patterns` that each `spelling` shares with at least one other spelling."""
    patterns = _typo_patterns(names, typo_letters).withColumnRenamed("spelling", "id")
    shared_patterns = _filter_shared_keys(materialize(patterns, "patterns"), "pattern")
    by_spelling = shared_patterns.groupBy(F.col("id").alias("spelling"))
    return by_spelling.agg(F.collect_list("pattern").alias("patterns"))


def _typo_patterns(names: DataFrame, typo_letters: int) -> DataFrame:
    """Hash each name with a wildcard at one position, or with two adjacent letters in either order.

    A pattern fixes the prefix and suffix around that position, so two names share a pattern if and
    only if they are at most one typo apart, and matches need no verification step. Prefixes and
    suffixes are cumulative hashes, which keeps the cost linear in the length of the name.
    """
    letters = names.dropDuplicates(["spelling"]).select(
        "spelling",
        F.length("name").alias("size"),
        F.posexplode(F.array_append(F.split("name", ""), "")).alias("place", "letter"),
    )
    length = F.col("size")
    position = F.col("place")
    letter = F.col("letter")
    name_window = Window.partitionBy("spelling")
    asc_window = name_window.orderBy(position)
    desc_window = name_window.orderBy(position.desc())
    prefix_window = asc_window.rowsBetween(Window.unboundedPreceding, -1)
    hashed = letters.withColumns(
        {
            "beginning": zero_if_null(
                F.bit_xor(F.xxhash64(position, letter)).over(prefix_window)
            ),
            "ending": F.bit_xor(F.xxhash64(length - position, letter)).over(
                desc_window
            ),
        }
    )

    def look_ahead(column: str, offset: int) -> Column:
        return F.lag(column, offset).over(desc_window)

    sorted_bigram = F.sort_array(F.array(letter, look_ahead("letter", 1)))
    meets_min_length = length >= typo_letters
    pattern_hashes = F.array(
        F.when(length + 1 >= typo_letters, F.xxhash64("beginning", "ending")),
        F.when(
            meets_min_length & (position < length),
            F.xxhash64("beginning", look_ahead("ending", 1)),
        ),
        F.when(
            meets_min_length & (position + 1 < length),
            F.xxhash64("beginning", sorted_bigram, look_ahead("ending", 2)),
        ),
    )
    pattern_arrays = hashed.select("spelling", pattern_hashes.alias("options"))
    return pattern_arrays.select(
        "spelling", F.explode("options").alias("pattern")
    ).dropna()
