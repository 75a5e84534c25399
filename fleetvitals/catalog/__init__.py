"""Catalog of the input layers, fields, metrics and datasets, and their types."""

RUN_KEYS = ["instance", "week"]
RUN_SCHEMA = "instance string, week date"

INVENTORY, METRICS, OBJECTS, SLOWLOG = LAYERS = ("0", "A", "B", "C")
LAYER_NAMES = {
    INVENTORY: "inventory",
    METRICS: "metrics",
    OBJECTS: "objects",
    SLOWLOG: "slowlog",
}

OK = "OK"
INFO = "INFO"
WARNING = "WARNING"
CRITICAL = "CRITICAL"

# UTC offset assumed for exported timestamps that do not specify one.
DEFAULT_TZ_OFFSET_HOURS = -3
