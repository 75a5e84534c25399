"""Tests for ingesting native MySQL slow query logs. All users, statements and malformed entries are synthetic."""

from __future__ import annotations

import pytest

from fleetvitals.__main__ import main
from fleetvitals.operators import executions
from fleetvitals.plans.assessment import collect_slow_logs
from fleetvitals.plans.warehouse import Warehouse
from fleetvitals.sources import trees
from fleetvitals.sources.landing import LandingTable
from tests.support import WEEK, timestamp_at, table, collect_tuples, write_tree

BANNER = (
    "/usr/sbin/mysqld, Version: 8.0.35 (Source distribution). started with:\n"
    "Tcp port: 3306  Unix socket: /tmp/mysql.sock\n"
    "Time                 Id Command    Argument\n"
)
USER_HOST_LINE = "# User@Host: app[app] @  [10.0.0.7]  Id:    42\n"
QUERY_STATS_LINE = "# Query_time: 2.500000  Lock_time: 1.0E-4 Rows_sent: 1  Rows_examined: 9007199254740993\n"
DEFAULT_FIELDS = ("app", "10.0.0.7", 2.5, 0.0001, 1, 9007199254740993)
COLUMNS = "entry_no ts statement db_user src_ip query_time_s lock_time_s rows_sent rows_examined".split()


def format_log_entry(
    statement: str,
    timestamp: str = "2025-09-01T00:00:01.000250Z",
    header: str = USER_HOST_LINE + QUERY_STATS_LINE,
) -> str:
    return f"# Time: {timestamp}\n{header}SET timestamp=1756684801;\n{statement}\n"


EDGE_CASE_STATEMENT = (
    f"use x;\nSET timestamp=1;\r\nSELECT ';',\n\n # Time: 1\n{BANNER};"
)
LOG_CASES = [
    (
        "\ufeff" + BANNER + format_log_entry("SELECT 1;"),
        (timestamp_at(1.00025), "SELECT 1", *DEFAULT_FIELDS),
    ),
    (
        format_log_entry("SELECT 1;") + BANNER + BANNER,
        (timestamp_at(1.00025), "SELECT 1", *DEFAULT_FIELDS),
    ),
    (
        format_log_entry(
            f"{EDGE_CASE_STATEMENT};",
            header=f"{USER_HOST_LINE}{QUERY_STATS_LINE}use shop;\n",
        ),
        (timestamp_at(1.00025), EDGE_CASE_STATEMENT, *DEFAULT_FIELDS),
    ),
    (format_log_entry("SELECT 'cut") + BANNER, "cut_off"),
    (format_log_entry("COMMIT;", "2025-02-30T00:00:00Z"), "no_time"),
    (format_log_entry("COMMIT;").partition("\n")[2], "no_time"),
    (
        format_log_entry(
            "\xa0;", "2025-09-01T02:00:00+02:00", "# User@Host: [] @  []\n#\n"
        ),
        (timestamp_at(), *[None] * 7),
    ),
    (
        format_log_entry(
            "é;",
            "250901  0:00:09",
            "# User@Host: a @ Rows_sent: 5[x] @ localhost []\n# Lock_time: 3\n",
        ),
        (timestamp_at(9), "é", "a @ Rows_sent: 5", "localhost", None, 3, None, None),
    ),
    (
        format_log_entry("SELECT\n2;").replace("\n", "\r\n"),
        (timestamp_at(1.00025), "SELECT\r\n2", *DEFAULT_FIELDS),
    ),
    (f"# Time: 2025-09-01T00:00:00Z\n{USER_HOST_LINE}# Query_ti", "cut_off"),
]


@pytest.mark.parametrize("piece_bytes", [50, 2**20])
def test_parsed_entries_are_independent_of_chunk_size(
    spark, tmp_path, configure, piece_bytes
):
    configure(trees.CHUNK_SIZE_CONF, piece_bytes)
    log_dir = f"in/db/layerC/inputs/{WEEK}"
    text = "".join(entry for entry, _ in LOG_CASES)
    write_tree(
        tmp_path,
        {
            f"{log_dir}/slow.log.1": text,
            f"{log_dir}/idle.log": BANNER,
            f"{log_dir}/slow.txt": text,
        },
    )
    main(["logs", f"--inputs={tmp_path}/in", f"--output={tmp_path}/out"])
    store = Warehouse(spark, tmp_path / "out").executions
    expected = [
        (entry_no, outcome) for entry_no, (_, outcome) in enumerate(LOG_CASES, start=1)
    ]
    assert collect_tuples(store.read("executions"), *COLUMNS) == [
        (entry_no, *row) for entry_no, row in expected if isinstance(row, tuple)
    ]
    quarantined = collect_tuples(store.read("quarantine"), "entry_no", "reason")
    assert quarantined == [row for row in expected if isinstance(row[1], str)]
    assert collect_tuples(
        store.read("manifest"), "status", "entries", "quarantined"
    ) == [("no_entries", 0, 0), ("ok", 10, 4)]


def test_reload_overwrites_only_its_runs_and_stored_executions_roll_up(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    long_statement = "INSERT INTO t VALUES" + "\n(1)," * 200_000

    def load_logs(**logs: str) -> list[tuple]:
        files = [
            {"path": f"{instance}/layerC/inputs/{WEEK}/slow.log", "content": text}
            for instance, text in logs.items()
        ]
        collect_slow_logs(warehouse, LandingTable(table(spark, "input_files", files)))
        return collect_tuples(
            warehouse.executions.read("executions"), "instance", "execution_id"
        )

    initial_rows = load_logs(
        a=format_log_entry("COMMIT;") * 3, b=format_log_entry(f"{long_statement};")
    )
    assert load_logs(a=format_log_entry("COMMIT;") * 2) == [
        *initial_rows[:2],
        initial_rows[3],
    ]
    summary_df = executions.rollup(warehouse.executions.read("executions")).filter(
        "dimension = 'statement'"
    )
    assert collect_tuples(summary_df, "instance", "subject", "calls") == [
        ("a", "COMMIT", 2),
        ("b", long_statement, 1),
    ]
