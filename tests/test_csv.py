"""Tests for CSV file ingestion. All input lines are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import gzip
import re
from datetime import date
from decimal import Decimal

import pytest

from storeflow.errors import InvalidInputError
from storeflow.functions import cells
from storeflow.model import PRODUCTS, SALES, STORES
from storeflow.plans import csv_feeds
from storeflow.sources import csv_files, csv_parsing
from storeflow.sources.inputs import Inputs
from storeflow.sources.outputs import Outputs
from storeflow.toolkit.scratch import Scratch
from tests.support import (
    assert_tables_equal,
    query_duckdb,
    tag_jobs,
    read_task_metrics,
    to_tuples,
    to_multiset,
)

LINE_SCHEMA = "file_name string, line_no int, line string"
STORE_HEADER = ",".join(STORES.columns)


def test_parse_by_position_reports_leftmost_error(frame):
    expected_by_line = {
        "1,2024-02-29,1,1,1,1,0.1,cash,5\r": (None, None),
        ",,,,,,,,": (None, None),
        "": ("cell_count", None),
        '1,2024-01-01,1,1,1,1,0,"cash, card",5': ("cell_count", None),
        "+1,2024-01-01,1,1,1,two,0,cash,5": ("malformed", "transaction_id"),
        "9223372036854775808,,,,,,,,": ("out_of_range", "transaction_id"),
        "1,2023-02-29,,,,,,,": ("malformed", "transaction_date"),
        "1,2024-1-5,,,,,,,": ("malformed", "transaction_date"),
        "1,,,,,2147483648,,,": ("out_of_range", "quantity"),
        "1,,,,, 1,,,": ("malformed", "quantity"),
        "1,,,,,,999.995,,": ("out_of_range", "discount_pct"),
        f"1,,,,,,,{'😀' * 50},": (None, None),
        f"1,,,,,,,{'😀' * 51},": ("too_long", "payment_method"),
        "1,,,,,,,,1e3": ("malformed", "gross_amount"),
        "1,,,,,,,,5\r\r": ("malformed", "gross_amount"),
    }
    parsed_df = csv_parsing.parse_by_position(
        frame(
            LINE_SCHEMA,
            [("a", line_no, line) for line_no, line in enumerate(expected_by_line, 2)],
        ),
        SALES,
    )
    assert to_tuples(
        parsed_df.orderBy("line_no").select("reason", "column_name")
    ) == list(expected_by_line.values())


def test_decimals_of_any_length_round_half_away_from_zero(frame):
    expected_by_cell = {
        "0.125": "0.13",
        "-0.125": "-0.13",
        "0.124" + "9" * 60: "0.12",
        "0" * 60 + "7": "7",
    }
    lines_df = frame(
        LINE_SCHEMA,
        [
            ("a", line_no, f",,,,,,,,{cell}")
            for line_no, cell in enumerate(expected_by_cell, 2)
        ],
    )
    parsed_df = csv_parsing.parse_by_position(lines_df, SALES).orderBy("line_no")
    assert to_tuples(parsed_df.select("gross_amount")) == [
        (Decimal(value),) for value in expected_by_cell.values()
    ]


def test_parses_each_file_by_its_header_and_quarantines_invalid_lines(
    either_scale, tmp_path
):
    feed_dir = tmp_path / "in put+%" / "stores"
    feed_dir.mkdir(parents=True)
    files = {
        "a b+%20.csv": f'\ufeff{STORE_HEADER}\r\n1,"Hill, ""Top""", Ayr ,"",\r\n\r\n2,ab"c,,,\r\nx,,,,\r\n',
        "reordered.csv": 'note,region,state,city,store_name,"store_id"\nhi,North,,,Dale,3',
        "wrong.csv": "id,store_name,city,state,region\n4,,,,\n",
    }
    for name, text in files.items():
        (feed_dir / name).write_bytes(text.encode())
    outputs = Outputs(either_scale, tmp_path / "out")
    assert sorted(
        to_tuples(Inputs(either_scale, feed_dir.parent, outputs).csv(STORES, "name"))
    ) == [
        ("stores/a b+%20.csv", 2, 1, 'Hill, "Top"', " Ayr ", None, None),
        ("stores/reordered.csv", 2, 3, "Dale", None, None, "North"),
    ]
    assert sorted(
        to_tuples(either_scale.read.parquet(outputs.path("quarantine/stores_lines")))
    ) == [
        ("stores/a b+%20.csv", 3, "cell_count", None, "\r"),
        ("stores/a b+%20.csv", 4, "stray_quote", None, '2,ab"c,,,\r'),
        ("stores/a b+%20.csv", 5, "malformed", "store_id", "x,,,,\r"),
        ("stores/wrong.csv", 2, "bad_header", None, "4,,,,"),
    ]


@pytest.mark.parametrize("match", ["name", "position"])
def test_preserves_line_numbers_in_split_and_compressed_files(
    large_scale, tmp_path, match
):
    text = "\n".join(
        [STORE_HEADER, *(f"{line_no},Store,,," for line_no in range(2, 4001))]
    )
    (tmp_path / "stores").mkdir()
    (tmp_path / "stores" / "plain.csv").write_text(text)
    (tmp_path / "stores" / "packed.csv.gz").write_bytes(gzip.compress(text.encode()))
    stores_df = Inputs(large_scale, tmp_path).csv(STORES, match)
    assert to_multiset(stores_df.select("line_no", "store_id")) == {
        (line_no, line_no): 2 for line_no in range(2, 4001)
    }


def test_splits_only_on_unquoted_commas(frame):
    expected_by_line = {
        '"a",b,"c\nd"': ['"a"', "b", '"c\nd"'],
        ',"","""a""",': ["", '""', '"""a"""', ""],
        '"a,b","c"': ['"a,b"', '"c"'],
        '"a"",""b"': ['"a"",""b"'],
        '😀"a",b': None,
        '"a"b,c': None,
        '"a""': None,
        '"a"\n': None,
    }
    lines_df = frame("line string", [(line,) for line in expected_by_line])
    assert (
        dict(to_tuples(lines_df.select("line", cells.split_quoted(lines_df.line))))
        == expected_by_line
    )


def test_tolerant_parsing_strips_only_time_of_day_and_zero_fraction(spark, frame):
    expected_by_fragment = {
        "2024-02-29T8:00:59.5+01:00,,,,-3.": (date(2024, 2, 29), -3, None),
        '"2024-02-29 23:45",,,,"3.00"': (date(2024, 2, 29), 3, None),
        "2024-02-29 24:00,,,,3": (None, 3, "malformed"),
        "2023-02-29 10:00,,,,3": (None, 3, "malformed"),
        ",,,,3.01": (None, None, "malformed"),
        ",,,,3.0.0": (None, None, "malformed"),
        ",,,,.0": (None, None, "malformed"),
        ",,,,2147483648.0": (None, None, "out_of_range"),
    }
    lines = [
        ",".join(SALES.columns),
        *(f"1,{fragment},,," for fragment in expected_by_fragment),
    ]
    lines_df = frame(
        LINE_SCHEMA, [("a", line_no, line) for line_no, line in enumerate(lines, 1)]
    )
    with Scratch(spark) as scratch:
        parsed_df = csv_parsing.parse_by_header(
            lines_df, SALES, scratch, tolerant=True
        ).orderBy("line_no")
        assert to_tuples(
            parsed_df.select("transaction_date", "quantity", "reason")
        ) == list(expected_by_fragment.values())


@pytest.mark.parametrize("tolerant", [False, True])
def test_parser_codegen_stays_under_jit_method_size_limit(
    spark, tmp_path, capsys, tolerant
):
    (csv_path := tmp_path / "transactions.csv").write_text(",".join(SALES.columns))
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    with Scratch(session) as scratch:
        records_df = csv_files.scan_records(session, str(csv_path), str(tmp_path))
        csv_parsing.parse_by_header(records_df, SALES, scratch, tolerant).explain(
            "codegen"
        )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_export_is_scanned_only_once(spark, event_log_dir, tmp_path):
    file_size = (tmp_path / "stores.csv").write_text(
        f"{STORE_HEADER}\n" + f'1.0,"{"Store " * 40}",,,\n' * 20_000
    )
    with Scratch(spark) as scratch, tag_jobs(spark, "export.read", "stores"):
        assert (
            Inputs(spark, tmp_path).parsed(STORES, "export", scratch).count() == 20_000
        )
    stages = read_task_metrics(spark, event_log_dir, "export.read")["stores"]
    assert (
        file_size
        <= sum(
            task["Input Metrics"]["Bytes Read"] for tasks in stages for task in tasks
        )
        < 1.5 * file_size
    )


def test_invalid_line_raises_without_quarantine(spark, tmp_path):
    (tmp_path / "stores.csv").write_text(f"{STORE_HEADER}\n1,,,,\none,,,,\n")
    with pytest.raises(InvalidInputError, match="line 3 of stores.csv: malformed"):
        Inputs(spark, tmp_path).table(STORES)


def test_csv_round_trip_preserves_values(spark, frame, tmp_path):
    products_df = frame(
        PRODUCTS.schema,
        [(1, " a, b ", 'say "hi"', "東京\\", "-0.05", "99999999.99"), (-(2**63),)],
    )
    assert_tables_equal(
        Outputs(spark, tmp_path).csv("products", products_df), products_df
    )
    assert_tables_equal(Inputs(spark, tmp_path).products, products_df)


def test_load_accounts_for_every_line_and_preserves_raw_text(
    spark, messy_dir, tmp_path
):
    typed_df = csv_feeds.csv_load_transactions(spark, messy_dir, str(tmp_path))
    quarantined_rows = to_tuples(
        spark.read.parquet(str(tmp_path / "quarantine/transactions_lines"))
    )
    data_lines_sql = "SELECT file_name, line_no, line FROM csv_lines WHERE feed = 'transactions' AND line_no > 1"
    raw_lines = {
        (name, line_no): line
        for name, line_no, line in to_tuples(query_duckdb(messy_dir, data_lines_sql))
    }
    assert_tables_equal(
        spark.read.parquet(str(tmp_path / "typed_transactions")), typed_df
    )
    assert sorted(row[:2] for row in to_tuples(typed_df) + quarantined_rows) == sorted(
        raw_lines
    )
    assert all(row[-1] == raw_lines[row[:2]] for row in quarantined_rows)
