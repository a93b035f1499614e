"""Strict parsing, comparison and embedding of JSON text."""

from __future__ import annotations

from tabletrace.functions.arrays import let

_STRICT_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'misfit')"""

JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def parse_json_strict(text: str, schema: str) -> str:
    """Parse `text` with `schema`, returning null unless it is a single well-formed JSON value.

    On its own, `from_json` returns partial results for malformed input and ignores trailing text.
    To prevent this, the document is wrapped in an envelope as the first of exactly two fields. The
    second is a sentinel keyed by a hash of the text, which verifies that nothing trails the
    document. The few documents that do not match the schema are parsed again to distinguish type
    mismatches from syntax errors.
    """
    envelope = (
        f"""concat('{{"members":{{"document":', {text}, ',"', seal, '":null}}}}')"""
    )
    envelope_schema = f"members MAP<STRING, {schema}>, misfit STRING"
    is_well_formed = f"""map_keys(json.members) = array('document', seal)
        AND (json.misfit IS NULL OR try_parse_json({text}) IS NOT NULL)"""
    parsed = let(
        "json",
        f"from_json({envelope}, '{envelope_schema}', {_STRICT_OPTIONS})",
        f"IF({is_well_formed}, json.members['document'], NULL)",
    )
    return let("seal", f"string(xxhash64({text}))", parsed)


def split_entries(text: str) -> str:
    """Split a JSON array into element strings. Any other text, even malformed, yields one entry.

    Parsing elements as strings is fast, but unquotes string elements, which could then be mistaken
    for objects. That can only happen if the text contains escapes.
    """
    variant_elements = f"transform({parse_json_strict(text, 'ARRAY<VARIANT>')}, element -> to_json(element))"
    elements = f"""CASE
        WHEN NOT {text} RLIKE r'^\\s*\\[' THEN NULL
        WHEN contains({text}, chr(92)) THEN {variant_elements}
        ELSE {parse_json_strict(text, "ARRAY<STRING>")} END"""
    return f"coalesce({elements}, array({text}))"


def fingerprint(variant: str) -> str:
    """Return the SHA-256 digest of a JSON value's `canonical_text`."""
    return f"unhex(sha2({canonical_text(variant)}, 256))"


def canonical_text(variant: str) -> str:
    """Serialize a JSON value with normalized whitespace, escapes and key order, and no null fields.

    Variants serialize with sorted keys and consistent escapes. The regex then removes each null
    field along with one comma. It consumes whole string literals, so it never matches inside one.
    """
    null_field_pattern = f",{JSON_STRING_PATTERN}:null|{JSON_STRING_PATTERN}:null,?"
    stripped = (
        f"regexp_replace(text, r'{null_field_pattern}|({JSON_STRING_PATTERN})', '$1')"
    )
    return let(
        "text", f"to_json({variant})", f"IF(contains(text, ':null'), {stripped}, text)"
    )


def remove_line_breaks(json: str) -> str:
    """Replace line breaks with spaces. In well-formed JSON they only occur between tokens."""
    return f"replace(replace({json}, chr(10), ' '), chr(13), ' ')"
