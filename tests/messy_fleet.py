"""Generate a small fleet of dirty data: blanks, duplicates, ties, boundary values, malformed files and unusual names.

All names, addresses, dates, statements and corrupted text are synthetic test data.
"""

from __future__ import annotations

import csv
import io
from datetime import date, timedelta
from random import Random

from fleetvitals.catalog import inventory, metrics, objects, slowlog
from fleetvitals.sources.calendars import CALENDARS
from tests.support import WEEK, timestamp_at, week

INSTANCES = ["alpha", "Alpha", "b [1]+x", "ção", "_e=1%20", "f<b>&", "g😀", "h～"]
_NAN, _INF = float("nan"), float("inf")

_HINTS = [
    None,
    " ",
    "mysql_community",
    " MySQL_Community",
    "mysql",
    "AURORA ",
    "Aurora Serverless",
    "aurora_serverless_v2",
]
_NUMBERS = [
    "1",
    "20",
    "20",
    "19.9",
    "40",
    "-3.7",
    "0",
    "+.5",
    "7.",
    "1 200",
    "1\xa0000",
    "2,5",
    "1.2E+03",
    "1e999",
    "1d",
]
_NUMBERS += [
    "NaN",
    "N/A",
    "",
    " ",
    "\t8\n",
    "0x10",
    "١",
    "3000000000",
    "1e30",
    "--1",
    ".",
]
_NAMES = [
    "a",
    "A",
    "b",
    " b\u2003",
    "é",
    "z😀",
    "z～",
    "NULL",
    "\\N",
    '"',
    "",
    "\xa0",
    "x" * 230,
]
_VERSIONS = [
    "8.0.35",
    "8.0.36",
    "8.0",
    "5.7.44-rds.1",
    "8.0.mysql_aurora.3.4.1",
    "8.0.mysql_aurora.3.100",
    "MYSQL_AURORA.3.4",
]
_STATEMENTS = [
    None,
    "",
    " \u2028",
    "COMMIT",
    "commit",
    " COMMIT\xa0",
    "SELECT * FROM t1 WHERE id IN (1, 2 ,3.5)",
    "select *\r\nfrom t1 where id in (77)",
    "UPDATE É SET a = 'it''s, \"so\"', b = '\\' WHERE v1.2.3 = 1e5",
    "SELECT 'never closed''",
    "SELECT '<script>alert(1)</script>'\t--\r" + "long 😀 " * 130,
]


def generate_messy_fleet(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all eight input tables, keyed by table name."""
    random = Random(seed)
    tables = {"support_calendars": _generate_calendars(random)}
    generators = {
        "run_configs": _generate_configs,
        "input_files": _files,
        "inventory_rows": _generate_inventory_rows,
        "metric_samples": _generate_samples,
        "object_lines": _generate_object_lines,
        "slowlog_summaries": _generate_summaries,
        "slow_executions": _generate_executions,
    }
    weeks = [week(0), week(1), week(1) + timedelta(days=3), week(2), week(4), week(5)]
    for name, generator in generators.items():
        runs = [
            (instance, label)
            for instance in INSTANCES
            for label in weeks
            if random.random() < 0.9
        ]
        rows = [
            {"instance": run[0], "week": run[1], **row}
            for run in runs
            for row in generator(random, *run)
        ]
        tables[name] = random.sample(rows, len(rows))
    return tables


def _some(random: Random, values, fraction: float = 0.8) -> list:
    return [value for value in values if random.random() < fraction]


def _generate_configs(random: Random, instance: str, label: date):
    for copy_no in range(random.choice([1] * 9 + [2])):
        yield {
            "config_path": f"{instance}/run-{label}-{copy_no}.yaml",
            "instance": random.choice([instance, f"\t{instance}\u3000", "", None]),
            "week": random.choice([label] * 15 + [None]),
            "engine_hint": random.choice(_HINTS),
            "tz_offset_hours": random.choice([None, 0, -5, 14]),
        }


def _generate_calendars(random: Random) -> list[dict]:
    def random_date() -> str | None:
        day = WEEK + timedelta(
            days=random.choice([-1, 29, 30, 37, 50, 57, 90, 97, 180, 187, 400])
        )
        formats = ["%Y-%m-%d", "%Y-%m-%dT10:00", "%Y%m%d", "%d-%b-%Y", " %d\xa0 %B, %Y"]
        return random.choice(
            [
                *map(day.strftime, formats * 3),
                "31-Feb-2026",
                "May 5, 2026",
                "5-May 2026",
                None,
            ]
        )

    keys = [
        "8.0.35",
        " 8.0.36\t",
        "8.0.35",
        "3.04",
        "3.100",
        "MySQL 8.0",
        "MySQL 5.7",
        "Aurora MySQL 3",
        "",
        None,
    ]
    return [
        {
            "file_name": file,
            "row_no": row_no,
            **{col: random_date() for col in cols.values()},
            cols["version_key"]: key,
        }
        for file, (_, _, cols) in CALENDARS.items()
        for row_no, key in enumerate(keys, start=1)
    ]


def _generate_inventory_rows(random: Random, *_):
    choices = {
        "Engine": [None, "MySQL Community", "MySQL Community", "AURORA"],
        "Engine version": _VERSIONS,
        "Instance class": ["db.m5.large"] * 3 + ["DB.Serverless "],
        **dict.fromkeys(
            inventory.YES_NO_LABELS,
            ["Sim", "ON", "NÃ£o", "NÃO", "não", "0", "maybe", ""],
        ),
        **{
            field.label: ["16", "100", "100", "-8", *random.sample(_NUMBERS, 3)]
            for field in inventory.FIELDS
            if field.type != "string"
        },
    }
    labels = [
        *inventory.LABELS.values(),
        "Secondary AZ",
        "Deployment type",
        "note",
        "Note",
        'a "b" \\ ç',
        "",
        None,
    ]
    labels = random.choice(
        [_some(random, labels) + random.sample(labels, 4)] * 12 + [[None, " "]]
    )
    for row_no, label in enumerate(labels):
        yield {
            "row_no": 3 * row_no - 5,
            "secao": random.choice(["Compute", " Não  sei", "", None]),
            "campo": label
            and random.choice([label, label, f" {label}\n".replace(" ", "\xa0 ")]),
            "primary_value": random.choice(
                choices.get(label, [*_NAMES, None, "two\r\nlines, too"])
            ),
        }


def _generate_metric_value(random: Random, metric: str, scale: float) -> float:
    """Generate a value near the metric's threshold, using multiples of powers of two so that sums are exact."""
    baselines = {
        metrics.CPU: 80,
        metrics.CONNECTIONS: 2000,
        metrics.READ_IOPS: 40,
        metrics.WRITE_IOPS: 40,
    }
    baselines |= dict.fromkeys(
        (metrics.FREE_MEMORY, metrics.FREE_STORAGE), 20 * metrics.GIB
    )
    baselines |= dict.fromkeys((metrics.READ_LATENCY, metrics.WRITE_LATENCY), 1 / 32)
    return (
        baselines.get(metric, 1)
        * random.choice([0.5, 0.75, 0.875, 1, 1, 1.125])
        * scale
    )


def _generate_samples(random: Random, _: str, label: date):
    # Each series crosses midnight, and every other week's timestamps fall in the previous week.
    start = ((label - WEEK).days // 14 * 14 + 1) * 86400 - 3000
    offsets = [*range(0, 6000, 300), 5700.000001, 9300, 12900.5, 3 * 86400]
    valid_fraction = random.choice([0.85] * 12 + [0])
    for metric in _some(
        random, [*metrics.SOURCE_METRIC_COLUMNS, "TotalIOPS", "cpuutilization"], 0.9
    ):
        scale = random.choice([0, 0.5, 1, 1, 1, 8])
        all_invalid = random.random() < 0.07
        for offset in _some(random, offsets) + random.sample(offsets, 3):
            is_valid = not all_invalid and random.random() < valid_fraction
            row = {
                "ts": timestamp_at(start + offset),
                "resource_id": random.choice(["r1"] * 6 + ["R1", "", None]),
                "metric": metric,
                "stat": random.choice(["Average", "Maximum", None]),
                "period_sec": random.choice([300] * 12 + [900, 0, -1, None]),
                "value": (
                    _generate_metric_value(random, metric, scale)
                    if is_valid
                    else random.choice([None, _NAN, _INF, -_INF])
                ),
                "received_at": timestamp_at(
                    start + offset + random.choice([60, 86400, 86400.000001])
                ),
            }
            yield from [row] * random.choice([1] * 9 + [2])


def _generate_object_lines(random: Random, *_):
    schemas = {
        **objects.COLUMNS,
        objects.ALIAS: objects.COLUMNS[objects.ALIASED],
        "Top_Tables": "ab",
        "": "a",
    }
    for dataset in _some(random, schemas, 0.7):
        columns = [*schemas[dataset], "x", "y"]
        numeric_columns = {
            "max_connections",
            *(name for name in columns if objects.get_column_type(name) != "string"),
        }
        for line_no in range(random.choice([1, 4, 12, 12, 55])):
            num_fields = random.choice([len(columns) - 2] * 5 + [0, 1, len(columns)])
            cells = (
                random.choice(_NUMBERS if name in numeric_columns else _NAMES)
                for name in columns[:num_fields]
            )
            yield {
                "file_name": f"{dataset}.tsv",
                "line_no": 2 * line_no,
                "line": "\t".join(cells),
            }
        yield {
            "file_name": f"{dataset}.tsv",
            "line_no": 1,
            "line": random.choice(["d\tt\ti\t0\t4"] * 8 + ["\t \u2003"]),
        }


def _generate_summaries(random: Random, *_):
    for dataset in _some(random, [*slowlog.LISTINGS, "other"]):
        for row_no in range(random.choice([1, 8, 14])):
            yield {
                "dataset": dataset,
                "source_file": dataset + random.choice([".csv", " (1).csv"]),
                "row_no": row_no,
                **{
                    dimension: random.choice(_STATEMENTS)
                    for dimension in slowlog.DIMENSION_ALIASES
                },
                **{
                    measure: random.choice([*_NUMBERS, None])
                    for measure in slowlog.MEASURE_TYPES
                },
            }


def _generate_executions(random: Random, instance: str, label: date):
    offset_seconds = ((label - WEEK).days // 14 * 14 + 1) * 86400 - 3600
    host_no = INSTANCES.index(instance)
    slowdown = random.choice([1, 1, 4])
    for _ in range(70):
        offset_seconds += random.choice(
            [0, 0, 1, 149, 150, 150, 300, 300.000001, 449.999999]
        )
        row = {
            "execution_id": random.getrandbits(62),
            "ts": timestamp_at(offset_seconds),
            "statement": random.choice(_STATEMENTS),
            "db_user": random.choice(["app", "App", "", None]),
            "src_ip": random.choice(
                [
                    f"192.0.2.{host_no}",
                    f"192.0.2.{host_no + (host_no % 3 > 0)}",
                    " ",
                    None,
                ]
            ),
            "query_time_s": random.choice(
                [None, _NAN, _INF, *(slowdown * eighths / 8 for eighths in range(12))]
            ),
            "lock_time_s": random.choice(
                [None, _NAN, 0.0, 0.25 if slowdown > 1 else 1.25]
            ),
            "rows_sent": random.choice([None, 0, 7]),
            "rows_examined": random.choice([None, 0, 2**40]),
            "received_at": timestamp_at(offset_seconds + 5),
        }
        yield from [row] * random.choice([1, 1, 1, 3])


def _files(random: Random, instance: str, label: date):
    sheet = [
        [row["campo"], "ignored", row["secao"], row["primary_value"]]
        for row in _generate_inventory_rows(random)
    ]
    header = random.choice(
        [["campo", "primary", "secao", "primary"]] * 8
        + [["campo", "x", "secao", "Primary"]]
    )
    contents = {
        "0/inputs/layer0_inventory.csv": _render_delimited(random, header, sheet, ",")
    }
    contents |= {
        f"A/inputs/{name}": text for name, text in _generate_metric_exports(random)
    }
    contents["A/collected/cloudwatch_wide.csv"] = _generate_wide_sheet(random)
    for line in _generate_object_lines(random):
        name = f"B/inputs/{line['file_name']}"
        contents[name] = (
            contents.get(name, "") + line["line"] + random.choice(["\n", "\r\n", "\r"])
        )
    contents |= {
        f"C/inputs/{name}": text for name, text in _generate_slowlog_exports(random)
    }
    contents |= dict.fromkeys(
        [
            "A/inputs/old/ReadIOPS.csv",
            "A/inputs/ReadIOPS.CSV",
            "0/inputs/x.csv",
            "D/inputs/x.csv",
        ],
        "x",
    )
    layers = _some(random, "0ABCD", 0.85)
    for name, content in contents.items():
        layer, subdir, file_name = name.split("/", 2)
        if layer in layers:
            yield {
                "path": f"{instance}/layer{layer}/{subdir}/{label}/{file_name}",
                "modified_at": timestamp_at(random.randrange(10**6)),
                "content": random.choice([content] * 14 + [""]),
            }


def _render_delimited(
    random: Random, header: list[str], rows: list[list], delimiter: str
) -> str:
    """Render RFC 4180 text, randomly adding a byte-order mark, empty lines, ragged rows or an unclosed quote."""
    quoting = random.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    line_break = random.choice(["\n", "\r\n", "\r"])
    records = [
        header,
        *(random.choice([row] * 6 + [row[:-1], [*row, "more"]]) for row in rows),
    ]
    text = random.choice(["", "", "\ufeff", "\ufeff\n"])
    for record in random.choice([records] * 12 + [[header]]):
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=delimiter, quoting=quoting).writerow(record)
        text += buffer.getvalue().removesuffix("\r\n") + line_break * random.choice(
            [1, 1, 1, 2]
        )
    return random.choice([text] * 8 + [text.rstrip("\r\n"), text + '"cut off'])


def _generate_metric_exports(random: Random):
    labels = [
        "Full label,AWS/RDS DBInstanceIdentifier:db1 Read IOPS Average 300",
        "Full label, DBClusterIdentifier:\xa0a b c d",
        "Full label,a b DBClusterIdentifier:c:d -5",
        "Full label,a b c 60",
        "Full label,DBInstanceIdentifier:short Sum 60",
        "Label, fallback, too ",
        "Label,",
        "Messages,\n" * 37,
    ]
    malformed_lines = [
        "2025/02/30 00:00:00,1",
        "2025/09/01 24:00:00,1",
        "2025/09/01 00:00:60,1",
        " 2025/09/01 00:00:00,1",
        "",
    ]
    suffixes = [
        "-2025_09_01_00_00_00-2025_09_08_00_00_00-UTC+3.csv",
        "_(Average).csv",
        "-week (1).csv",
    ]
    for metric in _some(random, [*metrics.SOURCE_METRIC_COLUMNS, " Swap ", "-"]):
        lines = random.sample(labels, 3) + random.sample(malformed_lines, 2)
        for minute in range(0, 30, 5):
            value = _generate_metric_value(random, metric, 1)
            text = random.choice(
                [
                    value,
                    value,
                    f'"{value}"',
                    f" {value:.12E}\t",
                    random.choice(_NUMBERS),
                ]
            )
            lines.append(
                f"2025{random.choice('/-')}09{random.choice('/-')}01 23:{minute:02}:00,{text}"
            )
        name = random.choice(
            [metric, metric.lower(), f"{metric[:3]}-{metric[3:]}"]
        ) + random.choice(suffixes)
        yield name, random.choice(["\n", "\r\n", "\r"]).join(lines)


def _generate_wide_sheet(random: Random) -> str:
    columns = [
        *metrics.WIDE_COLUMNS,
        "CPUUtilization_(Average)",
        "FreeStorageSpace",
        "other",
    ]
    header = random.sample(["ts", "timestamp", "when", "TS"], 2) + _some(
        random, columns, 0.7
    )
    timestamps = [
        "2025-09-01 10:00:00",
        "2025-09-01T10:00:00Z",
        "2025-11-02 01:30:00-03:30",
        "2025-09-01T00:00:00+05:45",
    ]
    timestamps += ["2025-02-30 00:00:00", "2025-09-01 10:00", "2025/09/01 10:00:00", ""]
    rows = [
        random.choices(timestamps, k=2) + random.choices(_NUMBERS, k=len(header) - 2)
        for _ in range(8)
    ]
    return _render_delimited(random, header, rows, ",")


def _generate_slowlog_exports(random: Random):
    for index, (dataset, listing) in enumerate(_some(random, slowlog.LISTINGS.items())):
        aliases = random.sample(slowlog.DIMENSION_ALIASES[listing.subject], 2)
        header = [
            *aliases,
            *_some(random, listing.columns, 0.9),
            *random.sample(["@ptr", "", "calls", "dataset"], 2),
        ]
        header = random.choice(
            [random.sample(header, len(header))] * 15 + [["@ptr", " "]]
        )
        values = {
            **dict.fromkeys(aliases, _STATEMENTS),
            "dataset": random.choice([["mine", " mine", ""], ["a", "b"]]),
        }
        rows = [
            [random.choice(values.get(name, _NUMBERS)) for name in header]
            for _ in range(4)
        ]
        name = random.choice(
            [
                dataset,
                f" {dataset.upper()} ",
                f"export-{index}",
                f"_{index}",
                "top_sql_lock" + " " * index,
            ]
        )
        padded_header = [random.choice([column, f" {column}\xa0"]) for column in header]
        yield f"{name}.csv", _render_delimited(
            random, padded_header, rows, random.choice(",\t")
        )
