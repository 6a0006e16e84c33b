"""Test scalability: hot keys must not cause task skew, and scans must read only the data they need."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from storeflow.jobs import BATCH_JOBS, STREAM_JOBS
from storeflow.model import SALES
from storeflow.plans import loads, reports, stock
from storeflow.plans.statements import load_sql
from storeflow.sources.inputs import Inputs
from storeflow.sources.warehouse import Warehouse
from storeflow.streaming.runtime import Feed
from storeflow.toolkit import distinct
from tests.support import assert_tables_equal, query_duckdb, tag_jobs, read_task_metrics

NUM_ROWS = 48_000
NUM_INPUT_FILES = 16
NUM_PARTITIONS = 24
# Each hot key accounts for 1/4 of the rows; an even distribution gives each task 1/24.
MAX_TASK_SHARE = 0.18
# Stages that shuffle fewer rows process aggregates and are exempt from the skew check.
LARGE_STAGE_ROWS = NUM_ROWS // 5

# Of every four rows, one has the hot key, one is an exact duplicate, one has a null key, and one has a regular key.
HOT_KEY_SQL = "CASE i % 4 WHEN 0 THEN 1 WHEN 1 THEN 2 WHEN 3 THEN {} END"
VARIED_VALUE_SQL = "if(i % 4 = 1, 7, {})"
ARRIVAL_METADATA_SQL = "i AS arrival_id, TIMESTAMP '2025-01-01' AS received_at"
SALE_SQL = f"""
    {HOT_KEY_SQL.format("i")} AS transaction_id, DATE '2024-12-31' - ({HOT_KEY_SQL.format("i % 997")})::INT AS transaction_date,
    {HOT_KEY_SQL.format("i % 11003")} AS customer_id, {HOT_KEY_SQL.format("i % 199")} AS store_id,
    {HOT_KEY_SQL.format("i % 1999")} AS product_id, ({VARIED_VALUE_SQL.format("1 + i % 9973")})::INT AS quantity,
    0.1::DECIMAL(5, 2) AS discount_pct, 'till ' || {VARIED_VALUE_SQL.format("i % 3")} AS payment_method,
    ({VARIED_VALUE_SQL.format("i")})::DECIMAL(12, 2) AS gross_amount
"""
STOCK_SQL = f"""
    {HOT_KEY_SQL.format("i % 1999")} AS product_id, DATE '2024-12-31' - ({HOT_KEY_SQL.format("i % 61")})::INT AS date,
    ({VARIED_VALUE_SQL.format("i")})::INT AS opening_stock, 0 AS purchased, 1 AS sold, 3 AS closing_stock
"""
CUSTOMER_SQL = f"{HOT_KEY_SQL.format('i')} AS customer_id, 'name ' || {VARIED_VALUE_SQL.format('i')} AS customer_name"
SKEWED_TABLES = {
    "pos_transactions": (SALE_SQL, NUM_ROWS),
    "transaction_feed": (f"{ARRIVAL_METADATA_SQL}, {SALE_SQL}", NUM_ROWS),
    "inventory": (STOCK_SQL, NUM_ROWS),
    "customers": (
        "i AS customer_id, 'region ' || least(i % 5, 1) AS region, DATE '2022-01-01' AS signup_date",
        11_003,
    ),
    "customers_staging": (CUSTOMER_SQL, NUM_ROWS),
    "customer_feed": (
        f"i AS arrival_id, TIMESTAMP '2025-01-01' + to_seconds(i) AS received_at, {CUSTOMER_SQL}",
        NUM_ROWS,
    ),
    "products": (
        "i AS product_id, 'all' AS category, 1::DECIMAL(10, 2) AS cost, 2::DECIMAL(10, 2) AS price",
        1999,
    ),
    "products_staging": ("i AS product_id, 3::DECIMAL(10, 2) AS price", 1999),
    "stores": ("i AS store_id", 199),
    "stores_staging": ("i AS store_id", 199),
    "csv_lines": (
        f"""'one.csv' AS file_name, (i + 1)::INT AS line_no, 'transactions' AS feed,
        if(i = 0, '{",".join(SALES.columns)}', i || ',2024-01-01,1,1,1,1,0,cash,1') AS line""",
        NUM_ROWS,
    ),
}


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("skewed")
    for name, (columns, size) in SKEWED_TABLES.items():
        rows = query_duckdb(
            input_dir, f"SELECT {columns} FROM range({size}) numbers(i)"
        )
        rows_per_file = -(-size // NUM_INPUT_FILES)
        pq.write_to_dataset(
            rows,
            input_dir / f"{name}.parquet",
            max_rows_per_file=rows_per_file,
            row_group_size=rows_per_file,
        )
    return str(input_dir)


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with Spark's built-in skew mitigations disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set("spark.sql.files.minPartitionNum", NUM_INPUT_FILES)
    session.conf.set("spark.sql.shuffle.partitions", NUM_PARTITIONS)
    return session


@pytest.fixture(scope="module")
def stages_by_job(request, session, skewed_dir, event_log_dir):
    """Run the selected jobs and return their task metrics, grouped by job and stage."""

    def run_job(name: str) -> None:
        session.sparkContext.setLocalProperty("skewed.job", name)
        BATCH_JOBS[name](session, skewed_dir).write.format("noop").mode(
            "overwrite"
        ).save()

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "stages_by_job" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=3) as pool:
        list(pool.map(run_job, job_names))
    return read_task_metrics(session, event_log_dir, "skewed.job")


def assert_no_skew(stages: list[list[dict]]) -> None:
    assert stages
    for tasks in stages:
        row_counts = [
            task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
        ]
        assert sum(row_counts) < LARGE_STAGE_ROWS or max(
            row_counts
        ) <= MAX_TASK_SHARE * sum(row_counts)


def sum_task_metric(stages: list[list[dict]], group: str, metric: str) -> int:
    return sum(task[group][metric] for tasks in stages for task in tasks)


@pytest.mark.filterwarnings("ignore::storeflow.errors.RepeatedEdgesWarning")
@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_job_avoids_hot_key_skew(stages_by_job, name):
    assert_no_skew(stages_by_job[name])


@pytest.mark.parametrize(
    "name", ["clean_sales", "live_kpis_monthly", "customer_activity"]
)
def test_stream_started_on_empty_directory_avoids_hot_product_skew(
    session, skewed_dir, event_log_dir, tmp_path, name
):
    feed = Feed(str(tmp_path / "landing"), every="0 seconds")
    job = STREAM_JOBS[name](
        feed, Warehouse(session, tmp_path / "house"), Inputs(session, skewed_dir)
    )
    with tag_jobs(session, "skewed.stream", name):
        (query,) = job.start()
    try:
        (tmp_path / "landing" / "drop").symlink_to(
            f"{skewed_dir}/transaction_feed.parquet"
        )
        while not any(progress["numInputRows"] for progress in query.recentProgress):
            query.processAllAvailable()
    finally:
        query.stop()
    assert_no_skew(read_task_metrics(session, event_log_dir, "skewed.stream")[name])


@pytest.mark.parametrize(
    "name",
    ["store_daily_revenue", "customer_activity", "customer_updates", "stockout_alerts"],
)
def test_micro_batch_io_does_not_grow_with_history_size(
    spark, skewed_dir, event_log_dir, tmp_path, name
):
    columns = """
        i AS transaction_id, i AS customer_id, i AS product_id, i % 5 AS store_id, 1 AS quantity, 3 AS closing_stock,
        0::DECIMAL(5, 2) AS discount_pct, DATE '2024-01-01' + night AS transaction_date, transaction_date AS date,
        2 * i + night AS arrival_id, transaction_date::TIMESTAMP AS received_at
    """
    session = spark.newSession()
    sizes = (2000, 20_000)
    session.conf.set("spark.sql.shuffle.partitions", 2)
    for size in sizes:
        (landing_dir := tmp_path / f"landing{size}").mkdir()
        warehouse = Warehouse(session, tmp_path / str(size))
        job = STREAM_JOBS[name](
            Feed(str(landing_dir)), warehouse, Inputs(session, skewed_dir)
        )
        # The second batch updates only the oldest and newest rows.
        for batch, step in enumerate((1, size - 1)):
            rows = query_duckdb(
                tmp_path,
                f"SELECT {columns} FROM range(0, {size}, {step}) ids(i), (SELECT {batch} AS night)",
            )
            pq.write_table(rows, landing_dir / f"{batch}.parquet")
            with tag_jobs(session, f"history.{name}", f"{size}/{batch}"):
                job.run()
    stages = read_task_metrics(session, event_log_dir, f"history.{name}")
    for metric in (
        ("Input Metrics", "Records Read"),
        ("Output Metrics", "Records Written"),
    ):
        small_history_io, large_history_io = (
            sum_task_metric(stages[f"{size}/1"], *metric) for size in sizes
        )
        assert 0 < large_history_io <= small_history_io + 10
    # These two jobs copy the products table on every start.
    copied_rows = (
        SKEWED_TABLES["products"][1]
        if name in ("customer_activity", "stockout_alerts")
        else 0
    )
    assert large_history_io - copied_rows < 50


def test_load_without_broadcasts_shuffles_valid_rows_once_each_for_validation_and_partitioning(
    session, skewed_dir, event_log_dir, tmp_path
):
    sales_sql = f"""
        SELECT if(i % 500 = 0, i + 1, i) AS transaction_id, DATE '2024-01-01' + (i % 300)::INT AS transaction_date,
               if(i % 700 = 0, -1, i % 97) AS customer_id, i % 7 AS store_id, i % 31 AS product_id
        FROM range({NUM_ROWS}) numbers(i)
    """
    pq.write_table(
        query_duckdb(tmp_path, sales_sql), tmp_path / "pos_transactions.parquet"
    )
    for table in ("customers", "stores", "products"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{skewed_dir}/{table}.parquet")
    with tag_jobs(session, "large.load", "sales"):
        loads.reload_transactions(session, str(tmp_path))
    stages = read_task_metrics(session, event_log_dir, "large.load")["sales"]
    shuffle_counts = (
        sum_task_metric([tasks], "Shuffle Write Metrics", "Shuffle Records Written")
        for tasks in stages
    )
    *other_counts, partitioning_count, validation_count = sorted(shuffle_counts)
    assert (
        max(other_counts)
        <= SKEWED_TABLES["customers"][1]
        < partitioning_count
        <= validation_count
        == NUM_ROWS
    )


@pytest.mark.parametrize(
    "name", ["store_kpis_rollup", "store_kpis", "payment_method_mix"]
)
def test_store_reports_scale_distinct_count_parallelism(
    spark, event_log_dir, tmp_path, monkeypatch, name
):
    store_cols = "i AS store_id, 'a' AS store_name, 'b' AS city, 's' || i % 7 AS state, 'r' || nullif(i % 3, 0) AS region"
    sales_sql = f"SELECT * REPLACE (transaction_id * 67 AS transaction_id) FROM (SELECT {SALE_SQL} FROM range({NUM_ROWS}) ids(i))"
    pq.write_table(
        query_duckdb(tmp_path, f"SELECT {store_cols} FROM range(190) ids(i)"),
        tmp_path / "stores.parquet",
    )
    pq.write_table(
        query_duckdb(tmp_path, sales_sql),
        tmp_path / "pos_transactions.parquet",
        row_group_size=NUM_ROWS // 48,
    )
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    monkeypatch.setattr(
        distinct,
        "IDS_PER_TASK",
        16_000 if name == "store_kpis_rollup" else 2000,
        raising=False,
    )
    with tag_jobs(session, "counted.report", name):
        assert_tables_equal(
            BATCH_JOBS[name](session, str(tmp_path)),
            query_duckdb(tmp_path, load_sql(name)),
        )
    stages = read_task_metrics(session, event_log_dir, "counted.report")[name]
    row_counts = max(
        (
            [task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks]
            for tasks in stages
        ),
        key=sum,
    )
    assert max(row_counts) <= MAX_TASK_SHARE * sum(row_counts)


def test_reports_use_column_pruning_and_predicate_pushdown(spark, messy_dir, capsys):
    reports.revenue_by_month(spark, messy_dir).explain("formatted")
    assert (
        "ReadSchema: struct<transaction_date:date,gross_amount:decimal(12,2)>"
        in capsys.readouterr().out
    )
    stock.stockouts(spark, messy_dir).explain("formatted")
    assert "LessThan(closing_stock,10)" in capsys.readouterr().out


def test_top_products_avoids_global_sort(spark, messy_dir, capsys):
    reports.top_products(spark, messy_dir).explain()
    plan = capsys.readouterr().out
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
