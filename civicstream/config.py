"""Thresholds, names and defaults shared by the jobs.

The values below define the behaviour the city teams rely on; every operator
takes them as keyword parameters so a deployment can override them.
"""

from __future__ import annotations

# Topic (feed) names, in the order reports list them.
BUS_GPS = "bus_gps"
TRAFFIC_SIGNALS = "traffic_signals"
AIR_QUALITY = "air_quality"
SMART_METERS = "smart_meters"
DLQ_TOPIC = "dlq"
FEEDS = (BUS_GPS, TRAFFIC_SIGNALS, AIR_QUALITY, SMART_METERS)

# Landed table holding each feed's raw topic records.
RAW_TABLE = {
    BUS_GPS: "bus_gps_raw",
    TRAFFIC_SIGNALS: "traffic_signal_raw",
    AIR_QUALITY: "air_quality_raw",
    SMART_METERS: "smart_meter_raw",
}

# Landed table of the devices that report through gateways; records are those of the feed.
GATEWAY_TABLE = {SMART_METERS: "meter_gateway_raw", AIR_QUALITY: "air_gateway_raw"}

# JSON fields each feed's devices send.
FEED_FIELDS = {
    AIR_QUALITY: ("sensor_id", "zone", "pm25", "pm10", "no2", "aqi", "timestamp"),
    BUS_GPS: ("bus_id", "route_id", "lat", "lon", "speed_kmh", "occupancy_pct", "timestamp"),
    TRAFFIC_SIGNALS: ("junction_id", "zone", "vehicle_count", "avg_wait_sec", "signal_phase", "timestamp"),
    SMART_METERS: ("meter_id", "ward_id", "kwh_reading", "voltage", "power_factor", "timestamp"),
}

# Field naming the reporting device, per feed.
DEVICE_FIELD = {
    BUS_GPS: "bus_id",
    TRAFFIC_SIGNALS: "junction_id",
    AIR_QUALITY: "sensor_id",
    SMART_METERS: "meter_id",
}

# Fields the dead-letter reader consults, in order, to name a rejected device.
DLQ_DEVICE_FIELDS = ("bus_id", "sensor_id", "meter_id")

# Validation bounds (inclusive).
MIN_AQI, MAX_AQI = 0, 500
MIN_LATITUDE, MAX_LATITUDE = -90.0, 90.0
MIN_LONGITUDE, MAX_LONGITUDE = -180.0, 180.0
MIN_SPEED_KMH, MAX_SPEED_KMH = 0.0, 120.0
MIN_VOLTAGE, MAX_VOLTAGE = 180.0, 260.0
MIN_POWER_FACTOR, MAX_POWER_FACTOR = 0.0, 1.0

MALFORMED_MESSAGE = "Malformed message"

# Dead-letter categories: (keywords matched in the lower-cased reason, category), first match wins.
DLQ_CATEGORY_RULES = (
    (("null", "missing"), "AQI Value Null/Sensor Timeout"),
    (("latitude", "longitude"), "Geospatial Boundary Violation (GPS)"),
    (("speed",), "Impossible Speed Telemetry (GPS)"),
    (("kwh", "negative"), "Negative Power Reading (Smart Meter)"),
    (("voltage",), "Voltage Spike/Out of Bounds (Smart Meter)"),
)
DLQ_DEFAULT_CATEGORY = "Other Validation Error"
DLQ_UNKNOWN_DEVICE = "Unknown"
DLQ_REPORT_HEADER = ("Error Category", "Count", "Percentage")
DLQ_COLLECTION_PERIOD_SEC = 300

# Incident detectors.
GRIDLOCK_WAIT_SEC = 180
GRIDLOCK_CYCLES = 3
AQI_EMERGENCY_LEVEL = 300
AQI_TIMER_MS = 120_000
DETECTOR_WATERMARK_MS = 10_000
BUNCHING_DISTANCE_M = 200.0
BUNCHING_DURATION_MS = 300_000
BUNCHING_MAX_AGE_MS = 600_000
EARTH_RADIUS_M = 6_371_000.0

# Windowed analytics.
WARD_WINDOW = "15 minutes"
WARD_WATERMARK = "45 minutes"
WARD_WATERMARK_MS = 45 * 60 * 1000
AQI_WINDOW = "10 minutes"
AQI_SLIDE = "1 minute"
ADVISORY_AQI = 150

# Route enrichment for pings whose route is not in the timetable.
UNMAPPED_ROUTE_NAME = "UNKNOWN_ROUTE"
UNMAPPED_TERMINAL = "UNKNOWN"
UNMAPPED_ARRIVAL = "00:00"
ENRICH_OK = "SUCCESS"
ENRICH_UNMAPPED = "UNMAPPED_ROUTE"

# Topic retention, in days.
RETENTION_DAYS = {BUS_GPS: 1, TRAFFIC_SIGNALS: 7, AIR_QUALITY: 90, SMART_METERS: 365}
DAY_MS = 86_400_000

# Declared timestamp skew limits: 5 minutes ahead, one year behind.
MAX_FUTURE_SKEW_MS = 300_000
MAX_PAST_SKEW_MS = 31_536_000_000

# Consumer-lag sampling: report every Nth position of a group.
LAG_SAMPLE_EVERY = {"alerts-priority": 100}
LAG_SAMPLE_DEFAULT = 5

# A meter can't use more than this in an hour; a steeper rise of its register is a fault.
MAX_KWH_PER_HOUR = 50.0
# A sensor whose reported AQI is further off its pollutant levels than this, in percent, needs calibration.
MAX_AQI_DRIFT_PCT = 5.0

# A bus this close to its route's terminal has arrived there.
TERMINAL_RADIUS_M = 200.0

# A longer pause between two alerts at one place, or two pings of one bus, separates episodes and duties.
EPISODE_PAUSE_MS = 600_000
