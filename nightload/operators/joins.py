"""Join operations that the DataFrame API doesn't provide directly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the Bloom filter built by ``split_by_bloom_filter``.
SIEVE_WORDS = 1 << 19


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on columns with the same name, using null-safe equality."""
    aliases = {column: f"_right_{column}" for column in on}
    condition = " AND ".join(
        f"`{column}` <=> `{alias}`" for column, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def split_by_bloom_filter(
    rows: DataFrame, key: Sequence[Column], keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without shuffling them, into those whose ``key`` may be in ``keys`` and the rest.

    Matching is null-safe and has no false negatives. Only a Bloom filter of bounded size is
    broadcast, so more keys just mean more false positives for the exact join that must follow.
    """

    def get_word_and_mask(values: Sequence[Column]) -> tuple[Column, Column]:
        key_hash = F.xxhash64(*values)
        first_bit, second_bit = (
            F.call_function(
                "shiftleft", F.expr("1L"), F.pmod(hash_part, 64).cast("int")
            )
            for hash_part in (key_hash, F.shiftright(key_hash, 6))
        )
        return F.pmod(F.shiftright(key_hash, 12), SIEVE_WORDS), first_bit.bitwiseOR(
            second_bit
        )

    word_index, mask = get_word_and_mask([F.col(f"`{name}`") for name in keys.columns])
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    # Cast first, because equal values of different types hash differently.
    word_index, mask = get_word_and_mask(
        [value.cast(field.dataType) for value, field in zip(key, keys.schema)]
    )
    joined = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(might_match).drop(*bloom_filter.columns), joined.filter(
        ~might_match
    ).drop(*bloom_filter.columns)


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    at: str,
    event_column: str,
    forward: bool,
) -> DataFrame:
    """Add the nearest ``event_column`` value with the same join key, or null if there is none.

    A forward join takes the smallest value greater than the row's ``at``; a backward join takes
    the largest value less than or equal to it. Only each key's distinct ``at`` values are sorted
    with its events, which avoids a many-to-many join and sorting all of a key's rows in one task.
    """
    lookup_keys = rows.select(*on, at).distinct()
    timeline = lookup_keys.unionByName(
        events.select(*on, F.col(event_column).alias(at), event_column),
        allowMissingColumns=True,
    )
    if forward:
        nearest = F.min(event_column)
        order_by = [F.desc(at), F.asc_nulls_first(event_column)]
    else:
        nearest = F.max(event_column)
        order_by = [F.asc(at), F.asc_nulls_last(event_column)]
    window = (
        Window.partitionBy(*on)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = (
        timeline.withColumn("_nearest", nearest.over(window))
        .filter(F.isnull(event_column))
        .select(*on, at, F.col("_nearest").alias(event_column))
    )
    return rows.join(matches, [*on, at], "left")


def contains_join(
    texts: DataFrame, text: str, search_terms: DataFrame, term_column: str
) -> DataFrame:
    """Join each text once to every search term it contains as a literal, case-sensitive substring.

    Texts are exploded into substrings of the same lengths as the terms and then equi-joined, so the
    cost scales with the amount of text rather than texts times terms. Only segments made up of the
    terms' alphabet are exploded. The lengths and alphabet are derived from the terms and are the
    only data collected to the driver.
    """
    term_chars = search_terms.select(
        F.length(term_column).alias("length"),
        F.explode_outer(F.array_distinct(F.split(term_column, ""))).alias("letter"),
    )
    lengths, alphabet = term_chars.select(
        F.collect_set("length"), F.collect_set(F.ascii("letter"))
    ).first()
    lengths = sorted(lengths or [1])
    char_class = "".join(
        rf"\x{{{code_point:x}}}" for code_point in sorted(alphabet or [0])
    )
    segments = F.regexp_extract_all(text, F.lit(f"[{char_class}]{{{lengths[0]},}}"), 0)
    substrings_sql = f"""array_distinct(flatten(transform(_stretches, stretch -> flatten(transform(
        filter(array({", ".join(map(str, lengths))}), size -> size <= length(stretch)),
        size -> transform(sequence(1, length(stretch) - size + 1),
                          start -> substring(stretch, start, size)))))))"""
    candidates = texts.withColumn("_stretches", segments).withColumn(
        term_column, F.explode(F.expr(substrings_sql))
    )
    return candidates.drop("_stretches").join(search_terms, term_column)
