"""Strict JSON validation that runs entirely in the JVM.

``from_json`` accepts trailing content and duplicate keys and coerces numbers to strings, so it
cannot validate a record against a schema. Variants are strict and preserve each value's JSON type.

Spark's parser has fixed limits, as the JSON standard allows: 1,000 nesting levels (the sentinel
wrapper uses one), 1,000 characters per number, 50,000 per key and 20 million per string. Input that
exceeds a limit is treated as malformed, even if the offending field is never read.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_OBJECT_START_PATTERN = r"\A[ \t\r\n]*\{"

# Matches a string literal (with its trailing colon if it is a key) or the text between literals.
_JSON_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"(?:[ \t\r\n]*+:)?|[^"]++|".*+'


def parse_with_sentinel(text: Column) -> Column:
    """Parse ``text`` into a variant array holding the value followed by a sentinel.

    The parser stops after one value and ignores trailing content. The input was exactly one value
    only if the sentinel, a hash of the text, is parsed as the second element.

    Variants reject duplicate keys at any depth, but only top-level keys need to be unique. If
    parsing fails, it is therefore retried with the nested keys numbered.
    """

    def try_parse(value: Column) -> Column:
        wrapped = F.concat(F.lit("["), value, F.lit(","), F.xxhash64(text), F.lit("]"))
        return F.try_parse_json(wrapped)

    return F.coalesce(try_parse(text), try_parse(_number_nested_keys(text)))


def _number_nested_keys(text: Column) -> Column:
    """Make nested keys unique by prefixing each with its token index.

    A first pass numbers every key to find the top-level ones, which the second pass skips.
    """

    def number_keys(tokens: Column, skip_indices: Column) -> Column:
        def prefix_key(token: Column, index: Column) -> Column:
            is_key = token.startswith('"') & token.endswith(":")
            prefixed = F.concat(
                F.lit('"'), index, F.lit(" "), F.substr(token, F.lit(2))
            )
            return F.when(
                is_key & ~F.array_contains(skip_indices, index), prefixed
            ).otherwise(token)

        return F.array_join(F.transform(tokens, prefix_key), "")

    def number_except_top_level(tokens: Column) -> Column:
        keys = F.json_object_keys(number_keys(tokens, F.array().cast("array<int>")))
        top_level_indices = F.transform(
            keys, lambda key: F.substring_index(key, " ", 1).try_cast("int")
        )
        return F.transform(
            F.array(top_level_indices), lambda indices: number_keys(tokens, indices)
        )[0]

    # Transforming a single-element array binds the value to a variable, so it is evaluated once.
    tokens = F.regexp_extract_all(text, F.lit(_JSON_TOKEN_PATTERN), 0)
    return F.transform(F.array(tokens), number_except_top_level)[0]


def is_single_json_object(text: Column, parsed: Column) -> Column:
    """Return whether ``text`` is exactly one valid JSON object with unique top-level keys."""
    sentinel = F.try_variant_get(parsed, "$[1]", "long")
    return sentinel.eqNullSafe(F.xxhash64(text)) & text.rlike(_OBJECT_START_PATTERN)


def get_field_type(parsed: Column, field_name: str) -> Column:
    """Return a field's SQL type by case-sensitive name, or null if it is missing or JSON null."""
    value = F.try_variant_get(parsed, f"$[0].{field_name}", "variant")
    return F.nullif(F.schema_of_variant(value), F.lit("VOID"))


def is_number(sql_type: Column) -> Column:
    """Return whether a type from :func:`get_field_type` represents a JSON number."""
    return sql_type.isin("BIGINT", "DOUBLE") | sql_type.startswith("DECIMAL")


def is_text(sql_type: Column) -> Column:
    """Return whether a type from :func:`get_field_type` represents a JSON string."""
    return sql_type == "STRING"
