"""Decode landed records and validate them against each feed's rules.

Every record is decoded once: bytes to text, text to a struct of variant
fields. ``decode_records`` classifies the damage (tombstone, bad UTF-8, text
that is not JSON, JSON that is not an object). ``validate_records`` then applies
the feed's checks in order and joins the failure messages with ``"; "``; a record
with no message is accepted, any other goes to the dead-letter queue. A
malformed value fails alone with ``Malformed message``.

All checks are built-in column expressions, so validation stays inside one
whole-stage-codegen scan and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstream import config
from civicstream.functions import json_values as jv
from civicstream.sources import landed

STATUS_OK = "ok"
STATUS_TOMBSTONE = "tombstone"
STATUS_BAD_UTF8 = "bad_utf8"
STATUS_NOT_OBJECT = "not_object"
STATUS_BAD_JSON = "bad_json"


def parsed_fields(feed: str) -> tuple[str, ...]:
    """JSON fields decoded for a feed: its own fields plus the ids the dead-letter reader consults."""
    return tuple(dict.fromkeys(config.FEED_FIELDS[feed] + config.DLQ_DEVICE_FIELDS))


def _one_object(text: Column) -> Column:
    """True when nothing follows the first JSON object; fields may repeat, as the last one counts."""
    objects = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<struct<timestamp: string>>", jv.JSON_OPTIONS)
    return F.coalesce(F.size(objects) == 1, F.lit(False))


def _held(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns that are worked out once per record, whatever reads or filters them later.

    A filter on a plain column is pushed below the projection that makes it,
    and works the column out at each use. It can't cross a one-row generator.
    The generator only hands the columns on, since Spark compiles projections
    but not generators.
    """
    made = df.withColumn("_made", F.struct(*[c.alias(name) for name, c in columns.items()]))
    return made.select(*[F.col(f"`{c}`") for c in df.columns if c not in columns], F.inline(F.array("_made")))


def decode_records(df: DataFrame, feed: str) -> DataFrame:
    """Add ``raw_text``, ``status``, ``is_object`` and the parsed ``payload`` struct to landed records.

    Decoding is the heaviest per-record step, so a batch input read by fewer
    tasks than there are cores is spread first (see ``spread_narrow_scan``).
    """
    df = landed.spread_narrow_scan(df)
    value_text = F.col("msg_value").cast("string")
    valid_utf8 = F.is_valid_utf8(value_text)
    # Valid bytes are used as they are; only damaged values get U+FFFD replacements.
    text = F.when(valid_utf8, value_text).otherwise(F.make_valid_utf8(value_text))
    out = _held(df, {
        "utf8_ok": valid_utf8,
        "raw_text": text,
        "payload": F.when(valid_utf8, jv.parse_payload(text, parsed_fields(feed))),
        # Text after a closing brace is rare, so only such records are parsed a second time.
        "nothing_after": F.when(text.rlike(r"\}\s*\S"), _one_object(text)).otherwise(True),
    })
    is_object = jv.is_json_object(F.col("payload")) & F.col("nothing_after")
    status = (
        F.when(F.col("msg_value").isNull(), F.lit(STATUS_TOMBSTONE))
        .when(~F.col("utf8_ok"), F.lit(STATUS_BAD_UTF8))
        .when(is_object, F.lit(STATUS_OK))
        .when(jv.is_one_value(F.col("raw_text")), F.lit(STATUS_NOT_OBJECT))
        .otherwise(F.lit(STATUS_BAD_JSON))
    )
    return out.withColumn("status", status).withColumn("is_object", F.col("status") == STATUS_OK)


def _field(name: str) -> Column:
    return F.col("payload").getField(name)


# Numeric fields whose checks read the value as a JSON number or boolean.
RANGE_FIELDS = ("lat", "lon", "speed_kmh", "voltage", "power_factor")


def _kinds(df: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Materialise the JSON kind of each field once (``k_<field>``), then numeric readings (``n_<field>``)."""
    df = df.withColumns({f"k_{f}": jv.json_kind(_field(f)) for f in fields})
    nums = {f"n_{f}": jv.number_or_bool(_field(f), _kind(f)) for f in fields if f in RANGE_FIELDS}
    return df.withColumns(nums) if nums else df


def _kind(name: str) -> Column:
    return F.col(f"k_{name}")


def _as_sent(name: str, number: Column | None = None) -> Column:
    """A field's value for a message. Only records that fail a check parse their text again for it."""
    written = F.from_json(F.col("raw_text"), f"`{name}` STRING", jv.JSON_OPTIONS)[name]
    return jv.python_text(_field(name), _kind(name), number, written)


def _missing(name: str, label: str | None = None) -> Column:
    return F.when(jv.is_missing_id(_field(name)), F.lit(f"Missing {label or name}"))


def _missing_timestamp() -> Column:
    return F.when(_kind("timestamp").isNull() | (_kind("timestamp") == jv.NULL), F.lit("Missing timestamp"))


def _out_of_range(name: str, lo: float, hi: float, template: str) -> Column:
    """Message when a field is not a JSON number/boolean in [lo, hi]; ``{v}`` shows the value as sent."""
    v = F.col(f"n_{name}")
    ok = F.coalesce(v.between(lo, hi), F.lit(False))
    left, right = template.split("{v}")
    return F.when(~ok, F.concat(F.lit(left), _as_sent(name, v), F.lit(right)))


def _air_checks() -> list[Column]:
    aqi = jv.coerced_number(_field("aqi"), _kind("aqi"))
    # Truncation toward zero lands in [0, 500] exactly when -1 < aqi < 501.
    in_range = (aqi > config.MIN_AQI - 1) & (aqi < config.MAX_AQI + 1)
    return [
        _missing("sensor_id"),
        _missing("zone"),
        _missing_timestamp(),
        F.when(aqi.isNull(), F.lit("AQI reading is null/missing due to sensor timeout")).when(
            ~in_range,
            F.concat(
                F.lit("AQI reading "),
                _as_sent("aqi"),
                F.lit(f" is out of range [{config.MIN_AQI}, {config.MAX_AQI}]"),
            ),
        ),
    ]


def _bus_checks() -> list[Column]:
    return [
        _missing("bus_id"),
        _missing("route_id"),
        _missing_timestamp(),
        _out_of_range("lat", config.MIN_LATITUDE, config.MAX_LATITUDE, "Latitude {v} out of bounds [-90.0, 90.0]"),
        _out_of_range("lon", config.MIN_LONGITUDE, config.MAX_LONGITUDE, "Longitude {v} out of bounds [-180.0, 180.0]"),
        _out_of_range("speed_kmh", config.MIN_SPEED_KMH, config.MAX_SPEED_KMH, "Speed {v} km/h is impossible"),
    ]


def _meter_checks() -> list[Column]:
    kwh = jv.coerced_number(_field("kwh_reading"), _kind("kwh_reading"))
    return [
        _missing("meter_id"),
        _missing("ward_id"),
        _missing_timestamp(),
        F.when(kwh.isNull(), F.lit("kWh reading is missing")).when(
            kwh < 0,
            F.concat(
                F.lit("kWh reading "), _as_sent("kwh_reading"), F.lit(" cannot be negative")
            ),
        ),
        _out_of_range("voltage", config.MIN_VOLTAGE, config.MAX_VOLTAGE, "Voltage {v} is out of bounds [180, 260]"),
        _out_of_range("power_factor", config.MIN_POWER_FACTOR, config.MAX_POWER_FACTOR, "Power factor {v} is out of bounds [0, 1]"),
    ]


def _traffic_checks() -> list[Column]:
    wait = jv.coerced_number(_field("avg_wait_sec"), _kind("avg_wait_sec"))
    return [
        _missing("junction_id"),
        _missing("zone"),
        _missing_timestamp(),
        # NaN is not negative (NaN < 0 is false in Spark).
        F.when(wait.isNull(), F.lit("Missing avg_wait_sec")).when(wait < 0, F.lit("avg_wait_sec cannot be negative")),
    ]


_CHECKS = {
    config.AIR_QUALITY: _air_checks,
    config.BUS_GPS: _bus_checks,
    config.SMART_METERS: _meter_checks,
    config.TRAFFIC_SIGNALS: _traffic_checks,
}


def validate_records(decoded: DataFrame, feed: str) -> DataFrame:
    """Add ``k_<field>`` kinds, ``error_reason`` and ``is_valid`` to decoded records.

    A feed without rules passes every well-formed record; only malformed values are rejected.
    """
    fields = parsed_fields(feed)
    df = _kinds(decoded, fields)
    checks = _CHECKS.get(feed)
    if checks is None:
        reason = F.when(~F.col("is_object"), F.lit(config.MALFORMED_MESSAGE))
    else:
        joined = F.concat_ws("; ", *checks())  # leaves out nulls
        reason = F.when(~F.col("is_object"), F.lit(config.MALFORMED_MESSAGE)).otherwise(F.nullif(joined, F.lit("")))
    found = [c for c in df.columns if c not in decoded.columns]
    df = _held(df.withColumn("error_reason", reason), {c: F.col(c) for c in [*found, "error_reason"]})
    return df.withColumn("is_valid", F.col("error_reason").isNull())


def typed_columns(feed: str) -> dict[str, Column]:
    """Typed readings of a validated record, as the analytics read them.

    Ids are the JSON value's text as sent; numeric fields follow each feed's
    declared types (see the per-column comments).
    """
    f, k = _field, _kind
    ts = {"timestamp": jv.json_integer(f("timestamp"), k("timestamp"))}
    if feed == config.AIR_QUALITY:
        return {
            "sensor_id": jv.as_text(f("sensor_id")),
            "zone": jv.as_text(f("zone")),
            "pm25": jv.json_number(f("pm25"), k("pm25")),
            "pm10": jv.json_number(f("pm10"), k("pm10")),
            "no2": jv.json_number(f("no2"), k("no2")),
            # Declared int: only a JSON integer fills it.
            "aqi": jv.json_integer(f("aqi"), k("aqi"), "int"),
            # As the alert rules read it: numbers, booleans and numeric text.
            "aqi_value": jv.coerced_number(f("aqi"), k("aqi")),
            "aqi_text": jv.python_text(f("aqi"), k("aqi")),
            **ts,
        }
    if feed == config.BUS_GPS:
        return {
            "bus_id": jv.as_text(f("bus_id")),
            "route_id": jv.as_text(f("route_id")),
            "lat": jv.number_or_bool(f("lat"), k("lat")),
            "lon": jv.number_or_bool(f("lon"), k("lon")),
            "speed_kmh": jv.number_or_bool(f("speed_kmh"), k("speed_kmh")),
            "occupancy_pct": jv.json_integer(f("occupancy_pct"), k("occupancy_pct"), "int"),
            **ts,
        }
    if feed == config.TRAFFIC_SIGNALS:
        return {
            "junction_id": jv.as_text(f("junction_id")),
            "zone": jv.as_text(f("zone")),
            "vehicle_count": jv.json_integer(f("vehicle_count"), k("vehicle_count")),
            "avg_wait_sec": jv.coerced_number(f("avg_wait_sec"), k("avg_wait_sec")),
            "signal_phase": jv.as_text(f("signal_phase")),
            **ts,
        }
    if feed == config.SMART_METERS:
        return {
            "meter_id": jv.as_text(f("meter_id")),
            "ward_id": jv.as_text(f("ward_id")),
            "kwh_reading": jv.json_number(f("kwh_reading"), k("kwh_reading")),
            "voltage": jv.json_number(f("voltage"), k("voltage")),
            "power_factor": jv.json_number(f("power_factor"), k("power_factor")),
            **ts,
        }
    raise ValueError(f"unknown feed {feed!r}")


def device_key(feed: str) -> Column:
    """Key of a rejected record's message: its device's id if that is a non-empty string, else null."""
    name = config.DEVICE_FIELD[feed]
    return F.nullif(jv.json_string(_field(name), _kind(name)), F.lit(""))


def dlq_device_id(fields: tuple[str, ...] = config.DLQ_DEVICE_FIELDS) -> Column:
    """First of the device fields whose JSON value is a non-empty string, else ``Unknown``."""
    candidates = [F.nullif(jv.json_string(_field(n), _kind(n)), F.lit("")) for n in fields]
    return F.coalesce(*candidates, F.lit(config.DLQ_UNKNOWN_DEVICE))
