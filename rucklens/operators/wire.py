"""The feed's wire format: one JSON object per line, with the 14 fields of an event.

Decoding tolerates common producer variations (quoted numbers and missing, null or unknown fields)
and rejects everything else line by line, so a malformed line never affects the others. It needs no
shuffle and works on both batch and streaming DataFrames.

Nearly all lines take the *fast path*: every field in order, unquoted numbers, no escapes. A single
regex parses those in about half the time of the JSON parser, which handles the rest. Spark's parser
enforces limits against malicious input, so a line is also rejected if it has a number of over
1,000 digits, a name of over 50,000 characters, or values nested about 1,000 deep.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from rucklens import schemas
from rucklens.functions.zones import PITCH, Pitch, field_zone

#: The minimum and maximum value of each integer field.
INTEGER_RANGES = {
    "match_id": (0, 4_294_967_295),
    "event_id": (0, 4_294_967_295),
    "phase_number": (0, 65_535),
    "team_id": (0, 65_535),
    "player_id": (0, 4_294_967_295),
    "gain_line": (-128, 127),
    "minute": (0, 255),
    "half": (0, 255),
    "is_set_piece": (0, 255),
}

_FIELDS = schemas.EVENT.names

_JSON_INTEGER_PATTERN = r"-?(?:0|[1-9]\d*+)"
_JSON_NUMBER_PATTERN = _JSON_INTEGER_PATTERN + r"(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"

# Patterns by type: how a value appears on the fast path, and the format required in any line.
_FAST_PATH_PATTERNS = {
    "string": r'"([^"\\\x00-\x1f]*+)"',
    "timestamp": f'"({_TIMESTAMP_PATTERN})"',
    "float": f"({_JSON_NUMBER_PATTERN})",
    "integer": f"({_JSON_INTEGER_PATTERN})",
}
_VALID_FORMAT_PATTERNS = {
    "timestamp": _TIMESTAMP_PATTERN,
    "float": _JSON_NUMBER_PATTERN,
    "integer": r"-?\d++",
}

_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd HH:mm:ss", "timeZone": "UTC"}
_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'unparsed'
)"""


class Tally(NamedTuple):
    """Parse counts for a set of messages. ``events`` and ``broken_lines`` add up to ``lines``."""

    lines: int
    events: int
    broken_lines: int
    broken_messages: int


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each non-blank line of ``value`` into a row, keeping the message's other columns.

    Adds ``line_no`` (1-based, counting blank lines), the event's fields, and ``reason``, which is
    null for a valid line. A malformed line has a ``reason`` and its ``raw_line``; its field values
    are undefined.
    """
    passthrough_columns = [name for name in messages.columns if name != "value"]
    indexed_lines = F.posexplode(F.split("value", "\n")).alias("index", "line")
    lines = messages.select(*passthrough_columns, indexed_lines).filter(
        F.col("line").rlike(r"[^ \t\r]")
    )
    raw_values = F.when(F.size("pieces") > 1, F.col("pieces")).otherwise(
        _extract_fields_from_json()
    )
    extracted = lines.withColumn("pieces", _extract_fields_with_regex()).withColumn(
        "texts", raw_values
    )
    typed = extracted.selectExpr("*", *map(_field_value_sql, schemas.EVENT))

    error_cases = " ".join(map(_field_error_sql, schemas.EVENT))
    reason = f"CASE WHEN texts IS NULL THEN 'not exactly one JSON object' {error_cases} END AS reason"
    # The generator blocks predicate pushdown. Filters pushed below a projection would be rewritten
    # to reparse the line for every field they reference.
    validated = typed.selectExpr("*", reason).selectExpr(
        *passthrough_columns,
        "index",
        "line",
        f"inline(array(struct({', '.join(_FIELDS)}, reason)))",
    )
    return validated.selectExpr(
        *passthrough_columns,
        "index + 1 AS line_no",
        *_FIELDS,
        "if(reason IS NULL, NULL, line) AS raw_line",
        "reason",
    )


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid events from the output of :func:`parse_messages`."""
    return parsed.filter("reason IS NULL").drop("raw_line", "reason")


def filter_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines from the output of :func:`parse_messages`."""
    return parsed.filter("reason IS NOT NULL").drop(*_FIELDS)


def compute_parse_stats(parsed: DataFrame) -> Tally:
    """Count the rows of :func:`parse_messages`. A line with no offset counts as its own message."""
    counts = parsed.selectExpr(
        "count(*)",
        "count_if(reason IS NULL)",
        "count(reason)",
        """count(DISTINCT if(reason IS NULL, NULL, message_offset))
           + count_if(reason IS NOT NULL AND message_offset IS NULL)""",
    )
    return Tally(*counts.collect()[0])


def decode_events(messages: DataFrame) -> DataFrame:
    """Decode ``messages`` into events, skipping malformed lines."""
    return filter_valid_lines(parse_messages(messages))


def enrich_events(events: DataFrame, pitch: Pitch = PITCH) -> DataFrame:
    """Add the team-relative ``field_zone`` after the coordinates, matching the stored schema."""
    columns = [name for name in events.columns if name != "field_zone"]
    columns.insert(columns.index("y_coord") + 1, field_zone(pitch).alias("field_zone"))
    return events.select(*columns)


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each event to a message ``value``. Timestamps are truncated to whole seconds."""
    return events.select(
        F.to_json(F.struct(*_FIELDS), _TIMESTAMP_OPTIONS).alias("value")
    )


def unpack_encoded(messages: DataFrame) -> DataFrame:
    """Return each ``value`` from :func:`encode_events` with its fields, skipping range checks."""
    event = F.from_json("value", schemas.EVENT, _TIMESTAMP_OPTIONS).alias("event")
    return messages.select("value", event).select("value", "event.*")


def _extract_fields_with_regex() -> Column:
    """Extract raw field values from a fast-path line. Other lines yield a single-element array."""
    members_pattern = ", ?".join(
        f'"{field.name}": ?{_FAST_PATH_PATTERNS[_get_type_name(field)]}'
        for field in schemas.EVENT
    )
    replacement = "\n".join(f"${group}" for group in range(1, len(_FIELDS) + 1))
    return F.split(
        F.regexp_replace("line", rf"\A\{{{members_pattern}\}}\r?\z", replacement), "\n"
    )


def _extract_fields_from_json() -> Column:
    """Extract raw field values with the JSON parser; null unless the line is exactly one object.

    On its own, ``from_json`` stops after the first value and ignores trailing content. The line is
    therefore parsed inside an array, where it must be the only element between two sentinels. Each
    sentinel holds the line's hash, so a line that closes the array and opens another cannot forge
    one.
    """
    fields_ddl = ", ".join(f"{name} string" for name in [*_FIELDS, "_seal"])
    sentinel = """concat('{"_seal":', xxhash64(line), '}')"""
    envelope = f"""from_json(
        concat('{{"objects":[', {sentinel}, ',', line, ',', {sentinel}, ']}}'),
        'objects array<struct<{fields_ddl}>>, unparsed string',
        {_STRICT_JSON_OPTIONS}
    )"""
    is_single_object = """it.unparsed IS NULL
        AND get(it.objects, 0)._seal = string(xxhash64(line))
        AND get(it.objects, 1) IS NOT NULL
        AND get(it.objects, 2)._seal = string(xxhash64(line))"""
    raw_values = ", ".join(
        _validated_text_sql("it.objects[1]", field) for field in schemas.EVENT
    )
    return F.expr(
        f"transform(array({envelope}), it -> if({is_single_object}, array({raw_values}), NULL))[0]"
    )


def _validated_text_sql(struct_expr: str, field: StructField) -> str:
    """Build SQL for a field's raw value, or '?' if its format is invalid.

    This rejects values such as '+7' or '1f' that a cast would accept.
    """
    raw_value = f"{struct_expr}.{field.name}"
    pattern = _VALID_FORMAT_PATTERNS.get(_get_type_name(field))
    return (
        rf"if({raw_value} NOT RLIKE r'\A{pattern}\z', '?', {raw_value})"
        if pattern
        else raw_value
    )


def _field_value_sql(field: StructField) -> str:
    """Build SQL to cast a field, giving its type's zero value if missing and null on failure."""
    raw_value = f"get(texts, {_FIELDS.index(field.name)})"
    sql_type = field.dataType.simpleString()
    if sql_type == "string":
        default, value = "string('')", raw_value
    elif sql_type == "timestamp":
        default = "timestamp_seconds(0)"
        value = f"try_cast({raw_value} || 'Z' AS timestamp_ltz)"
    else:
        default = f"{sql_type}(0)"
        value = f"try_cast({raw_value} AS {sql_type})"
    return f"if({raw_value} IS NULL, {default}, {value}) AS {field.name}"


def _field_error_sql(field: StructField) -> str:
    """Build the SQL ``CASE`` branch that reports a field if its value is invalid."""
    name = field.name
    conditions = [f"{name} IS NULL"]
    if _get_type_name(field) == "integer":
        min_value, max_value = INTEGER_RANGES[name]
        conditions += [f"{name} < {min_value}", f"{name} > {max_value}"]
    elif _get_type_name(field) == "float":
        conditions.append(f"abs({name}) = float('inf')")
    return f"WHEN {' OR '.join(conditions)} THEN 'invalid {name}'"


def _get_type_name(field: StructField) -> str:
    return "integer" if field.name in INTEGER_RANGES else field.dataType.typeName()
