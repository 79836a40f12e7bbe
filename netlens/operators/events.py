"""Transform raw sensor log lines into rows of the intrusion event index.

Apart from the per-sensor allow/deny lists and high-water marks, every step is a narrow transformation, so the
pipeline runs in one stage without a shuffle and the same code serves batch and streaming.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, StructType

from netlens.functions.columns import any_of, fill_null
from netlens.functions.ip import ipv4_or_null
from netlens.functions.json_values import is_integer, has_string_marker, mark_strings
from netlens.functions.text import concat_parts, is_filled
from netlens.functions.times import EPOCH, parse_iso_time
from netlens.operators.lookup import Lookup
from netlens.operators.parsing import (
    NOT_OBJECT,
    add_columns_with_pushdown_barrier,
    parse_objects,
)
from netlens.schemas import (
    BOOLEAN,
    INT,
    LONG,
    TEXT,
    get_address_fields,
    make_struct,
    string_fields,
    mark_address_fields,
)

SENSOR_EVENT_SCHEMA = make_struct(
    **string_fields(
        "timestamp", "event_type", "in_iface", "src_ip", "dest_ip", "proto", "app_proto"
    ),
    flow_id=LONG,
    src_port=INT,
    dest_port=INT,
    alert=make_struct(
        action=TEXT,
        gid=INT,
        signature_id=INT,
        rev=INT,
        signature=TEXT,
        category=TEXT,
        severity=INT,
    ),
    anomaly=make_struct(type=TEXT, event=TEXT),
)

_EVENT_FIELDS = make_struct(
    line_no=LONG,
    sensor=TEXT,
    timestamp_ms=LONG,
    flow_id=LONG,
    in_iface=TEXT,
    event_type=TEXT,
    src_ip=TEXT,
    src_port=INT,
    dest_ip=TEXT,
    dest_port=INT,
    client_ip=TEXT,
    client_port=INT,
    server_ip=TEXT,
    server_port=INT,
    proto=TEXT,
    alert_action=TEXT,
    alert_gid=INT,
    alert_signature_id=INT,
    alert_rev=INT,
    event_signature=TEXT,
    event_category=TEXT,
    alert_severity=INT,
    app_proto=TEXT,
)
SIDES = ("src_ip", "dest_ip")
EVENT_INDEX_SCHEMA = mark_address_fields(_EVENT_FIELDS, *SIDES)

# Transformations for individual index columns, keyed by column name.
ColumnTransforms = Mapping[str, Callable[[Column], Column]]

# Index columns that depend on the event type, mapped to their source field for each type.
FIELDS_BY_TYPE = {
    "alert_action": {"alert": "alert.action"},
    "alert_gid": {"alert": "alert.gid"},
    "alert_signature_id": {"alert": "alert.signature_id"},
    "alert_rev": {"alert": "alert.rev"},
    "alert_severity": {"alert": "alert.severity"},
    "event_signature": {"alert": "alert.signature", "anomaly": "anomaly.event"},
    "event_category": {"alert": "alert.category", "anomaly": "anomaly.type"},
}

# Event types that have a rule key to match against allow and deny lists.
KEYED_TYPES = ("alert", "anomaly")
# Rejection reasons that indicate a faulty sensor. The others are routine and count as skipped.
INVALID_REASONS = (NOT_OBJECT, "bad_timestamp", "bad_port")
# Blank lines are dropped without being counted or quarantined. Late lines are counted but not quarantined.
BLANK, LATE = "blank", "late"


@dataclass(frozen=True)
class EventRules:
    """Event filtering rules. A non-empty allow list takes precedence; otherwise the deny list applies."""

    event_types: Collection[str] = KEYED_TYPES
    alert_allow: Collection[int] = ()
    alert_deny: Collection[int] = ()
    anomaly_allow: Collection[str] = ()
    anomaly_deny: Collection[str] = ()

    def __post_init__(self) -> None:
        if any(isinstance(values, str) for values in vars(self).values()):
            raise ValueError(
                "event types and lists must be collections, not single texts"
            )
        if not self.event_types:
            raise ValueError("at least one event type is required")

    def denies(self, event_type: Column, rule_key: Column) -> Column:
        """Return a condition that is true for events excluded by the allow or deny list for their type."""
        lists_by_type = {
            "alert": (self.alert_allow, self.alert_deny),
            "anomaly": (self.anomaly_allow, self.anomaly_deny),
        }
        return any_of(
            (event_type == type_name)
            & (
                ~rule_key.isin(*map(str, allow))
                if allow
                else rule_key.isin(*map(str, deny))
            )
            for type_name, (allow, deny) in lists_by_type.items()
            if allow or deny
        )


def parse_and_validate_lines(
    lines: DataFrame,
    rules: EventRules = EventRules(),
    target: StructType = EVENT_INDEX_SCHEMA,
) -> DataFrame:
    """Parse and validate each log line.

    Adds the ``event`` struct, its ``event_time`` and a rejection ``reason``, which is null for accepted lines.
    Every event with a type and a valid timestamp gets an ``event_time``, even if rejected, because it still shows
    the sensor's progress. Extra fields in ``target`` are read from the top level of the event. Extra string fields
    accept only JSON strings, as do source and destination fields that are not marked as addresses.
    """
    known_names = {
        *lines.columns,
        *SENSOR_EVENT_SCHEMA.names,
        *EVENT_INDEX_SCHEMA.names,
    }
    extra_fields = [field for field in target if field.name not in known_names]
    parsed = parse_objects(
        lines, "line", StructType(SENSOR_EVENT_SCHEMA.fields + extra_fields)
    )
    string_field_names = [
        *SIDES,
        *(field.name for field in extra_fields if field.dataType == TEXT),
    ]
    parsed = _nullify_non_strings(
        parsed,
        [name for name in string_field_names if name not in get_address_fields(target)],
    )

    event_type = F.col("parsed.event_type")
    with_event_time = add_columns_with_pushdown_barrier(
        parsed,
        event_time=F.when(is_filled(event_type), parse_iso_time("parsed.timestamp")),
    )
    rule_key = _rule_key(
        event_type, F.col("parsed.alert.signature_id"), F.col("parsed.anomaly.event")
    )
    parse_failure_reason = F.when(
        F.col("line").rlike(r"[^ \t\r\n]"), F.col("defect")
    ).otherwise(BLANK)
    reason = (
        F.when(F.col("defect").isNotNull(), parse_failure_reason)
        .when(~is_filled(event_type) | ~is_filled("parsed.timestamp"), "missing_field")
        .when(F.col("event_time").isNull(), "bad_timestamp")
        .when(F.col("event_time") <= EPOCH, "too_old")
        .when(~event_type.isin(*rules.event_types), "other_type")
        .when(event_type.isin(*KEYED_TYPES) & rule_key.isNull(), "missing_key")
        .when(
            ~F.col("well_typed")
            & (_is_bad_port("src_port") | _is_bad_port("dest_port")),
            "bad_port",
        )
        .when(rules.denies(event_type, rule_key), "denied")
    )
    validated_lines = add_columns_with_pushdown_barrier(with_event_time, reason=reason)
    return validated_lines.select(
        *lines.columns, F.col("parsed").alias("event"), "event_time", "reason"
    )


def _rule_key(event_type: Column, signature_id: Column, anomaly_name: Column) -> Column:
    return F.when(event_type == "alert", signature_id.cast("string")).when(
        event_type == "anomaly", anomaly_name
    )


def _nullify_non_strings(parsed: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Set the given parsed fields to null where the raw JSON value is not a string."""
    if not field_names:
        return parsed
    event = F.col("parsed")
    for name in field_names:
        event = event.withField(
            name,
            F.when(has_string_marker(F.col("_marks")[name]), F.col("parsed")[name]),
        )
    return add_columns_with_pushdown_barrier(
        parsed, _marks=mark_strings("line", make_struct(**string_fields(*field_names)))
    ).withColumn("parsed", event)


def _is_bad_port(field_name: str) -> Column:
    """Check the raw line for a malformed port, since typed parsing gives null for both missing and malformed ones."""
    return ~is_integer(
        mark_strings("line", make_struct(**string_fields(field_name)))[field_name]
    )


def flatten_events(
    validated_lines: DataFrame,
    target: StructType = EVENT_INDEX_SCHEMA,
    actions: ColumnTransforms | None = None,
) -> DataFrame:
    """Flatten validated events to the ``target`` schema, applying the column transformations in ``actions`` last.

    The event time is written to ``timestamp_ms`` or ``timestamp``, as epoch milliseconds if the field is a long.
    Only fields marked as addresses are validated as IPv4; invalid values become null.
    """
    event_schema = validated_lines.schema["event"].dataType
    top_level_columns = {
        field.name: (
            F.col("event")[field.name]
            if field.name in SENSOR_EVENT_SCHEMA.names
            else _null_if_blank(field)
        )
        for field in event_schema
    }
    type_specific_columns = {
        name: F.coalesce(
            *(
                F.when(F.col("event.event_type") == type_name, F.col(f"event.{path}"))
                for type_name, path in paths.items()
            )
        )
        for name, paths in FIELDS_BY_TYPE.items()
    }
    time_ms = F.unix_millis("event_time")
    is_long_timestamp = StructField("timestamp", LONG) in target.fields
    time_columns = {
        "timestamp_ms": time_ms,
        "timestamp": time_ms if is_long_timestamp else F.col("event_time"),
    }
    flattened = validated_lines.withColumns(
        top_level_columns | type_specific_columns | time_columns
    )
    address_fields = get_address_fields(target)
    flattened = assign_client_server(
        validate_ipv4(flattened, [name for name in address_fields if name in SIDES])
    )
    flattened = validate_ipv4(
        flattened, [name for name in address_fields if name not in SIDES]
    )
    transformed_columns = {
        name: transform(F.col(name)) for name, transform in (actions or {}).items()
    }
    return flattened.withColumns(transformed_columns).select(*target.names)


def _null_if_blank(field: StructField) -> Column:
    """Read an extra top-level field, converting 0, false and ``''`` to null because they mean "not reported"."""
    value = F.col("event")[field.name]
    if field.dataType == TEXT:
        return F.nullif(value, F.lit(""))
    if field.dataType == BOOLEAN or isinstance(field.dataType, NumericType):
        return F.nullif(value, F.lit(0).cast(field.dataType))
    return value


def validate_ipv4(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace invalid IPv4 addresses in ``columns`` with null, without dropping rows."""
    return df.withColumns({name: ipv4_or_null(name) for name in columns})


def assign_client_server(events: DataFrame) -> DataFrame:
    """Assign the endpoint with the higher port as the client, or the source on a tie. Null ports compare as 0."""
    source_is_client = fill_null("src_port", 0) >= fill_null("dest_port", 0)

    def choose_column(if_source_is_client: str, otherwise: str) -> Column:
        return F.when(source_is_client, F.col(if_source_is_client)).otherwise(
            F.col(otherwise)
        )

    return events.withColumns(
        {
            "client_ip": choose_column("src_ip", "dest_ip"),
            "client_port": choose_column("src_port", "dest_port"),
            "server_ip": choose_column("dest_ip", "src_ip"),
            "server_port": choose_column("dest_port", "src_port"),
        }
    )


def ingest_events(
    lines: DataFrame,
    rules: EventRules = EventRules(),
    target: StructType = EVENT_INDEX_SCHEMA,
    actions: ColumnTransforms | None = None,
) -> DataFrame:
    """Return event index rows for the log lines that pass validation and ``rules``."""
    return flatten_events(
        parse_and_validate_lines(lines, rules, target).filter(F.col("reason").isNull()),
        target,
        actions,
    )


def rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the raw lines to quarantine, each with its first rejection reason and its ``event_time``, if any."""
    rejected = validated_lines.filter(~F.col("reason").isin(BLANK, LATE))
    return rejected.select(
        "line_no", "sensor", "log_file", "reason", "line", "event_time"
    )


def filter_allow_deny(events: DataFrame, sensor_lists: DataFrame) -> DataFrame:
    """Filter index rows by their sensor's allow and deny lists, adding the ``rule_key`` used for matching.

    ``sensor_lists`` has ``(sensor, list_name, rule_key)`` with names such as ``alert_allow`` or ``anomaly_deny``.
    An allow list for the row's event type takes precedence; without one the deny list applies.
    """
    list_event_type = F.regexp_extract(
        "list_name", r"\A(alert|anomaly)_(allow|deny)\z", 1
    )
    entries = (
        sensor_lists.filter(F.col("rule_key").isNotNull() & (list_event_type != ""))
        .groupBy("sensor", list_event_type.alias("event_type"), "rule_key")
        .agg(
            F.bool_or(
                F.col("list_name") == concat_parts(list_event_type, "_allow")
            ).alias("_allowed")
        )
    )
    rule_lookup = Lookup(entries, ["sensor", "event_type", "rule_key"])
    with_allow_list = (
        rule_lookup.entries.filter("_allowed").select("sensor", "event_type").distinct()
    )
    restricted_lookup = Lookup(
        with_allow_list.withColumn("_restricted", F.lit(True)), ["sensor", "event_type"]
    )

    rule_key = _rule_key(
        F.col("event_type"), F.col("alert_signature_id"), F.col("event_signature")
    )
    flagged_events = restricted_lookup.attach(
        rule_lookup.attach(events.withColumn("rule_key", rule_key))
    )
    return flagged_events.filter(
        F.coalesce("_allowed", F.col("_restricted").isNull())
    ).drop("_allowed", "_restricted")


def apply_high_water_marks(
    validated_lines: DataFrame, high_water_marks: Lookup
) -> DataFrame:
    """Join each line to its high-water ``mark`` and flag accepted lines at or before it as ``late``."""
    late_reason = F.when(F.col("event_time") <= F.col("mark"), LATE)
    return high_water_marks.attach(validated_lines).withColumn(
        "reason", F.coalesce("reason", late_reason)
    )


def outcome_counts() -> list[Column]:
    """Return aggregates counting processed, skipped, invalid and late lines. Late lines also count as skipped."""
    reason = F.col("reason")
    return [
        F.count_if(reason.isNull()).alias("processed"),
        F.count_if(~reason.isin(BLANK, *INVALID_REASONS)).alias("skipped"),
        F.count_if(reason.isin(*INVALID_REASONS)).alias("invalid"),
        F.count_if(reason == LATE).alias("late"),
    ]


def ingest_counters(
    validated_lines: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the outcome counts and latest event time (``newest``) for each group of validated lines."""
    return validated_lines.groupBy(*group_by).agg(
        *outcome_counts(), F.max("event_time").alias("newest")
    )


def advance_high_water_marks(
    high_water_marks: DataFrame, counters: DataFrame
) -> DataFrame:
    """Advance the high-water marks using a run's per-sensor counters. A mark never decreases."""
    run_marks = counters.select(
        "sensor", F.greatest("newest", F.lit(EPOCH)).alias("mark")
    )
    return (
        high_water_marks.unionByName(run_marks)
        .groupBy("sensor")
        .agg(F.max("mark").alias("mark"))
    )


def counters_per_file(validated_lines: DataFrame) -> DataFrame:
    """Compute ingest counters and before/after high-water marks, treating each log file as one run of its sensor.

    The runs are not replayed: each mark is the running maximum of the files' latest event times.
    ``validated_lines`` is read twice.
    """
    run_keys = ["sensor", "log_file"]
    earlier_files = (
        Window.partitionBy("sensor")
        .orderBy("log_file")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    high_water_marks = (
        validated_lines.groupBy(*run_keys)
        .agg(F.max("event_time").alias("newest"))
        .select(
            *run_keys,
            F.greatest(F.max("newest").over(earlier_files), F.lit(EPOCH)).alias("mark"),
        )
    )
    return ingest_counters(
        apply_high_water_marks(validated_lines, Lookup(high_water_marks, run_keys)),
        [*run_keys, "mark"],
    ).select(
        *run_keys,
        "processed",
        "skipped",
        "invalid",
        "late",
        F.col("mark").alias("mark_before"),
        F.greatest("mark", "newest").alias("mark_after"),
    )
