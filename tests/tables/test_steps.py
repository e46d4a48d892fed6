import pytest

from tarnhouse.errors import OperationRejectedError, StepFailedError
from tarnhouse.plans.order_ranking import rank_customers
from tarnhouse.plans.steps import Command, Step, load_steps, run_steps
from tests.comparison import assert_rows

STEPS = [
    ("raw.numbers", "SELECT * FROM ${given};"),
    ("com.large", "SELECT id FROM ${raw}.numbers WHERE id >= :least -- inclusive"),
    (
        "cur.total",
        "WITH n AS (FROM ${com}.large) SELECT sum(id) AS total, :label AS label FROM n",
    ),
]
PARAMETERS = {"least": 3, "label": "it's"}


def test_steps_read_upstream_tables_and_overwrite_on_rerun(spark, lake):
    for _ in range(2):
        assert_rows(
            run_steps(lake, STEPS, PARAMETERS, {"given": spark.range(5)}), (7, "it's")
        )
    assert [lake.tables(layer) for layer in lake.databases()] == [
        ["large"],
        ["total"],
        ["numbers"],
    ]


@pytest.mark.parametrize(
    "broken",
    [
        "SELECT nothing",
        "SELECT 1 DIV id AS id FROM ${raw}.numbers",
        "DROP TABLE ${com}.large",
    ],
)
def test_failed_step_is_reported_and_preserves_target_and_downstream_tables(
    spark, lake, broken
):
    run_steps(lake, STEPS, PARAMETERS, {"given": spark.range(5)})
    steps = [STEPS[0], ("com.large", broken), STEPS[2]]
    with pytest.raises(StepFailedError) as exc_info:
        run_steps(lake, steps, PARAMETERS, {"given": spark.range(6)})
    assert exc_info.value.target == "com.large"
    assert_rows(lake.read("com.large"), (3,), (4,))
    assert_rows(lake.read("cur.total"), (7, "it's"))
    assert_rows(
        run_steps(lake, STEPS, PARAMETERS, {"given": spark.range(6)}), (12, "it's")
    )


def test_step_can_read_its_own_target(lake):
    steps = [("com.t", "SELECT 1 AS n"), ("com.t", "SELECT n + 1 AS n FROM ${com}.t")]
    assert_rows(run_steps(lake, steps), (2,))


def test_versioned_step_preserves_history(lake):
    for run_number in (1, 2):
        run_steps(
            lake, [Step("cur.t", "SELECT :n AS n", versioned=True)], {"n": run_number}
        )
    assert_rows(lake.read("cur.t"), (2,))
    assert_rows(lake.versioned_table("cur.t").read(1), (1,))


def test_merge_step_upserts_idempotently(lake, frame):
    steps = load_steps(
        '[[step]]\ntarget = "cur.t"\nsql = "FROM ${given}"\nmerge_on = ["k"]'
    )
    initial_df = frame("k int, v string", (1, "a"), (2, "b"))
    updates_df = frame("k int, v string", (2, "c"), (None, "d"))
    for input_df in (initial_df, updates_df, updates_df):
        result = run_steps(lake, steps, inputs={"given": input_df})
    assert_rows(result, (1, "a"), (2, "c"), (None, "d"))


def test_merge_step_rejects_unversioned_target(lake):
    steps = [
        Step("cur.t", "SELECT 1 AS k"),
        Step("cur.t", "SELECT 2 AS k", merge_on=["k"]),
    ]
    with pytest.raises(StepFailedError, match="not a versioned table"):
        run_steps(lake, steps)
    assert_rows(lake.read("cur.t"), (1,))


@pytest.mark.parametrize(
    "text", ["", "[[step", '[[step]]\ntarget = "cur.t"\nquery = "SELECT 1"']
)
def test_load_steps_rejects_invalid_config(text):
    with pytest.raises(OperationRejectedError):
        load_steps(text)


def test_orders_without_a_customer_or_nation_are_quarantined(lake, frame):
    orders = [(1, 1, 5.0), (2, 2, 9.0), (3, 3, 1.0), (4, 4, 1.0), (5, None, 1.0)]
    inputs = {
        "orders": frame(
            "o_orderkey bigint, o_custkey bigint, o_totalprice double", *orders
        ),
        "customer": frame("c_custkey bigint, c_nationkey int", (1, 0), (2, 0), (3, 7)),
        "nation": frame("n_nationkey int, n_name string", (0, "North")),
    }
    assert_rows(rank_customers(lake, inputs, customers=1).select("c_custkey"), (2,))
    assert_rows(
        lake.read("com.orders_quarantine").select("o_orderkey", "problem"),
        (3, "unknown_nation"),
        (4, "unknown_customer"),
        (5, "unknown_customer"),
    )


def test_commands_manage_parquet_table_lifecycle(lake):
    commands = [
        "CREATE TABLE ${raw}.t (n int) USING parquet",
        "INSERT INTO ${raw}.t VALUES (:n); -- done",
        "DESCRIBE ${raw}.t",
    ]
    assert_rows(run_steps(lake, map(Command, commands), {"n": 4}), ("n", "int", None))
    assert_rows(run_steps(lake, [("com.t", "SELECT n FROM ${raw}.t; -- done")]), (4,))
    assert (
        run_steps(lake, [Command("SHOW TABLES IN ${raw} LIKE 't'")]).first().tableName
        == "t"
    )
    with pytest.raises(StepFailedError, match="step 2 failed"):
        run_steps(lake, load_steps('[[step]]\ncommand = "DROP TABLE ${raw}.t"\n' * 2))
    assert lake.tables("raw") == []


def test_merge_step_rejects_duplicate_keys_on_initial_load(lake):
    with pytest.raises(StepFailedError, match="repeats a key"):
        run_steps(lake, [Step("cur.t", "FROM VALUES 1, 1 AS t(k)", merge_on=["k"])])
    assert_rows(run_steps(lake, [Step("cur.t", "SELECT 1 AS k", merge_on=["k"])]), (1,))


def test_overwrite_preserves_table_partitioning_and_comment(spark, lake):
    lake.create_layers()
    lake.create_parquet_table(
        "com.t", "n int, day int", comment="by day", partition_by=["day"]
    )
    assert_rows(run_steps(lake, [("com.t", "SELECT 1 AS n, 2 AS day")]), (1, 2))
    assert lake.describe("com.t").first().comment == "by day"
    assert all("/day=2/" in path for path in lake.read("com.t").inputFiles())
