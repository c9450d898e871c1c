"""End-to-end CLI tests, from raw input to query results."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import collect_sorted_rows
from tests.rows import DAY, change, header, line, log_line, ms, rule, time_text
from tillhouse.catalog import queries
from tillhouse.cli import main
from tillhouse.sources.parquet import SchemaMismatchError
from tillhouse.streaming.chain import JOBS

pytestmark = pytest.mark.usefixtures("few_state_stores")


@pytest.fixture
def places(inbox, tmp_path):
    """Return the CLI options for the input, warehouse and checkpoint directories."""
    paths = {
        "input": inbox.path,
        "warehouse": tmp_path / "w",
        "checkpoints": tmp_path / "c",
    }
    return [f"--{option}={path}" for option, path in paths.items()]


def test_built_warehouse_serves_dashboard_sql_and_report_queries(inbox, places, capsys):
    order = {"id": "1", "order_id": "1", "sku_id": "7", "order_price": "19.99"}
    order["create_time"] = time_text(0)
    tables = list(enumerate(["order_info", "order_detail"]))
    inbox.add(
        table_process=[
            rule(n, t, "kafka", f"dwd_{t}", ",".join(order)) for n, t in tables
        ],
        db_changes=[change(n, table, after=order) for n, table in tables],
    )
    main(["build", *places, "--mode=flush"])
    first_report = capsys.readouterr().out
    assert "|product_stats|1|" in first_report.replace(" ", "")
    main(["build", *places, "--mode=flush"])
    assert capsys.readouterr().out == first_report

    for date_option, gmv in ((["--date=20240220"], 19.99), ([], None)):
        main(["gmv", places[1], *date_option])
        assert json.loads(capsys.readouterr().out) == {"status": 0, "data": gmv}
    main(["sql", places[1], "SELECT sum(order_price) AS gmv FROM wide_orders"])
    assert "19.99" in capsys.readouterr().out
    main(["query", "gmv_by_day", places[1].replace("--warehouse", "--input")])
    assert "|2024-02-20|19.99|" in capsys.readouterr().out


def test_schema_mismatch_fails_build_before_any_write(inbox, places, tmp_path):
    (file,) = Path(inbox.path, "app_log.parquet").iterdir()
    pq.write_table(pa.table({"seq": ["1"], "line": ["{}"]}), file)
    with pytest.raises(
        SchemaMismatchError, match="seq is string.*received_ms is missing"
    ):
        main(["build", *places])
    assert not (tmp_path / "w").exists()


def test_jobs_can_run_in_separate_commands(inbox, places, capsys):
    inbox.add(
        app_log=[log_line(1, {"common": {"mid": "phone"}, "page": {}, "ts": ms(0)})]
    )
    main(["stream", "log_intake", *places])
    main(
        [
            "stream",
            "log_split",
            "unique_visits",
            *places,
            "--zone=-05:00",
            "--after=log_intake",
        ]
    )
    main(["sql", places[1], "SELECT mid, dt FROM unique_visits"])
    assert "|phone|2024-02-19|" in capsys.readouterr().out


def test_query_rebuilds_only_requested_days(spark, inbox, tmp_path):
    inbox.add(
        order_info=[header(n, n * DAY) for n in range(3)],
        order_detail=[line(n, n, n * DAY) for n in range(3)],
    )
    day_options = ["--first-day=2024-02-21", "--last-day=2024-02-21"]
    main(
        [
            "query",
            "order_wide_backfill",
            f"--input={inbox.path}",
            f"--output={tmp_path}",
            *day_options,
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "order_backfill")), "detail_id"
    ) == [(1,)]


def test_query_rejects_unsupported_option(inbox):
    with pytest.raises(SystemExit, match="does not take: top"):
        main(["query", "page_flow", f"--input={inbox.path}", "--top=3"])


def test_missing_warehouse_exits_with_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        main(["gmv", f"--warehouse={tmp_path / 'typo'}"])


def test_every_job_and_query_is_documented():
    root = Path(__file__).parents[1]
    for doc_path, names in (("README.md", JOBS), ("docs/queries.md", queries())):
        text = (root / doc_path).read_text(encoding="utf-8")
        assert [name for name in names if f"`{name}`" not in text] == []


def test_list_command_describes_jobs_and_queries(capsys):
    main(["list"])
    listing = capsys.readouterr().out
    assert "wide_payments" in listing
    assert "Count the moves from page to page" in listing
