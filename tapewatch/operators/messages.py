"""Message field extraction, validation and profiling. Raw messages are never shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    flatten,
    get,
    inline,
    instr,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from tapewatch.functions import fix, layouts
from tapewatch.operators.rows import block_filter_pushdown, alias_columns

# Nullable decoded fields, mapped to their tags and decoders.
_NULLABLE_FIELDS = {
    "Symbol": (55, fix.decode_symbol),
    "Text": (58, fix.decode_text),
    "Quantity": (38, fix.decode_quantity),
    "Price": (44, fix.decode_price),
    "SideSign": (54, fix.decode_side_sign),
}


def _segment_matches(message: Column, pattern: str) -> Column:
    """Extract group 1 of `pattern` wherever it matches the start of a pipe-delimited segment."""
    return regexp_extract_all(concat(lit("|"), message), lit(rf"\|{pattern}"), 1)


def _occurrence_numbers(tags: Column) -> Column:
    """Return each array element's 1-based occurrence number among equal elements.

    Sorting makes equal elements adjacent, which keeps the cost near linear on very large messages.
    """

    def number_sorted_tags(items: Column) -> Column:
        indices = sequence(lit(0), size(items) - 1)
        run_starts = F.filter(
            indices, lambda i: ~items[i]["tag"].eqNullSafe(get(items, i - 1)["tag"])
        )
        run_ends = array_append(F.slice(run_starts, 2, size(items)), size(items))
        counts = flatten(
            zip_with(run_starts, run_ends, lambda a, b: sequence(lit(1), b - a))
        )
        numbered = zip_with(
            items, counts, lambda item, n: struct(item["place"], n.alias("n"))
        )
        return sort_array(numbered)["n"]

    indexed_tags = transform(
        tags, lambda tag, i: struct(tag.alias("tag"), i.alias("place"))
    )
    return transform(array(sort_array(indexed_tags)), number_sorted_tags)[0]


def explode_message_fields(envelopes: DataFrame) -> DataFrame:
    """Return one row per `tag=value` segment, with its position and tag occurrence number."""
    message = col("fixlog_message")
    tags = col("tags")
    position = col("place")
    # One entry per segment: its tag without leading zeros, or empty if it is not a field.
    segment_tags = _segment_matches(message, "(?:(?=[0-9]{1,9}=)0*([0-9]+))?")
    field_tags = array_remove(tags, "")
    has_duplicate_tags = size(array_distinct(field_tags)) < size(field_tags)
    segment = col("segment")
    return (
        envelopes.filter(message.isNotNull())
        .withColumn("tags", segment_tags)
        .withColumn("occurrences", when(has_duplicate_tags, _occurrence_numbers(tags)))
        .select("*", posexplode(split(message, r"\|")).alias("place", "segment"))
        # Compare null-safely, or Catalyst would push down an inferred null check and rerun the regex.
        .filter(~tags[position].eqNullSafe(""))
        .select(
            "record_id",
            (position + 1).alias("field_no"),
            tags[position].try_cast("int").alias("tag"),
            substr(segment, instr(segment, "=") + 1).alias("field_value"),
            coalesce(col("occurrences")[position], lit(1)).alias("occurrence"),
        )
    )


def _missing_tags(message: Column, type_code: Column) -> Column:
    """Return a message's missing required tags, comma-separated; null if its type has no layout."""
    present_tags = regexp_extract_all(
        message, lit(rf"\|([0-9]++)={fix.ANY_VALUE}(?=\|)"), 1
    )
    result = lit(None)
    for code, body_tags in layouts.BODY_TAGS.items():
        tags = [str(tag) for tag in layouts.HEADER_TAGS + body_tags]
        missing = array_join(array_except(lit(tags), present_tags), ",")
        # Fast path: most messages match the layout, which one regex confirms without extracting tags.
        matches_layout = message.rlike(
            "".join(rf"\|{tag}={fix.ANY_VALUE}" for tag in tags) + r"\|"
        )
        missing_for_type = when(matches_layout, "").otherwise(missing)
        result = when(type_code == code, missing_for_type).otherwise(result)
    return result


def validate_messages(envelopes: DataFrame) -> DataFrame:
    """Add `declared_length`, `actual_length`, `missing_tags` and a `status` to every envelope.

    The status is the first of `unframed`, `bad_length`, `missing_tags` and `ok` that applies.
    Orders, fills and rejects require every tag in their layout; other types have no required tags.
    """
    message, declared, actual = map(
        col, ("fixlog_message", "declared_length", "actual_length")
    )
    missing = when(declared.isNotNull(), _missing_tags(message, col("type")))
    status = (
        when(declared.isNull(), "unframed")
        .when(declared != actual, "bad_length")
        .when(col("missing_tags").isNotNull(), "missing_tags")
        .otherwise("ok")
    )
    return (
        envelopes.withColumn("type", fix.type_code(message))
        .withColumn("actual_length", length(fix.extract_payload(message)))
        .withColumn(
            "declared_length",
            when(actual.isNotNull(), fix.extract_body_length(message)),
        )
        .withColumn("missing_tags", nullif(missing, lit("")))
        .withColumn("status", status)
        .drop("type")
    )


def message_layout_census(envelopes: DataFrame) -> DataFrame:
    """Count messages and distinct sessions by message type and tag sequence."""
    message = col("fixlog_message")
    layout = concat_ws(",", _segment_matches(message, "([0-9]++)="))
    return envelopes.groupBy(
        *alias_columns(type_code=fix.extract_tag(message, 35), layout=layout)
    ).agg(
        count("*").alias("messages"),
        count_distinct("fixlog_session").alias("sessions"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
        F.min("record_id").alias("example_record_id"),
    )


def decode_failure_profile(envelopes: DataFrame) -> DataFrame:
    """Count decoded, absent and unusable values by message type and field."""
    message = col("fixlog_message")
    flags, profiles = {}, []
    for field, (tag, decoder) in _NULLABLE_FIELDS.items():
        flags[f"decodes_{tag}"] = decoder(message).isNotNull()
        flags[f"holds_{tag}"] = message.contains(f"|{tag}=")
        decoded_count = count_if(f"decodes_{tag}")
        present_count = count_if(f"holds_{tag}")
        profile = alias_columns(
            field_name=lit(field),
            messages=count("*"),
            decoded=decoded_count,
            absent=count("*") - present_count,
            unusable=present_count - decoded_count,
        )
        profiles.append(struct(*profile))
    flags_df = envelopes.select(
        *alias_columns(message_type=fix.decode_message_type(message), **flags)
    )
    return (
        block_filter_pushdown(flags_df)
        .groupBy("message_type")
        .agg(array(*profiles).alias("profiles"))
        .select("message_type", inline("profiles"))
    )
