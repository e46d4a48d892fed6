import pytest

from tarnhouse.jobs.lineage import table_downstream
from tarnhouse.jobs.lineage.columns import trace_columns
from tarnhouse.sources.datasets import load

CATALOG = {
    "cur.renamed": "key total c",
    "cur.joined": "x y z",
    "raw.s": "id a",
    "com.s": "id a b",
    "raw.n": "u w",
    "com.n": "u w",
    "com.c1": "a",
    "cur.circular": "a",
    "cur.long": "a n",
    "raw.o": "id price",
    "raw.d": "a b year day v tags secret",
    "cur.updated": "a b",
    "cur.drifted": "a b",
}

# Maps each curated table to the statements that build it and each column's raw source columns.
# None marks a column whose lineage could not be fully resolved.
CASES = {
    "renamed": (
        [
            "CREATE TABLE com.r AS SELECT o.id, price * (1 - coalesce(cut, 0)) AS net FROM raw.r o",
            "INSERT INTO cur.renamed SELECT id key, sum(net) total, 'from x' AS c FROM com.r "
            "GROUP BY id -- join raw.comment",
        ],
        {"key": ["r.id"], "total": ["r.price", "r.cut"]},
    ),
    "joined": (
        [
            "insert overwrite table cur.joined select a.x, CAST(b.y AS decimal(9, 2)) as y, "
            "case when a.p is null then b.q end as z from raw.ja as a "
            "left join raw.jb b on a.k = b.k join raw.filter f on f.k = a.k where f.keep"
        ],
        {"x": ["ja.x"], "y": ["jb.y"], "z": ["ja.p", "jb.q"]},
    ),
    "starred": (
        [
            "INSERT INTO com.s SELECT t0.*, t0.a + 1 AS b "
            "FROM raw.s t0 JOIN raw.u t1 ON t0.id = t1.id",
            "CREATE TABLE cur.starred AS WITH fresh AS (SELECT * FROM com.s s WHERE s.b > 0)\n"
            "SELECT * FROM fresh;",
        ],
        {"id": ["s.id"], "a": ["s.a"], "b": ["s.a"]},
    ),
    "narrowed": (
        [
            "INSERT INTO com.n SELECT * FROM raw.n",
            "INSERT INTO cur.narrowed (first, second) SELECT DISTINCT v, w + 1 "
            "FROM (SELECT u AS v, w FROM (SELECT * FROM com.n)) inner_rows",
        ],
        {"first": ["n.u"], "second": ["n.w"]},
    ),
    "united": (
        [
            "CREATE VIEW cur.united AS"
            " WITH fresh AS (SELECT a FROM raw.ua), b AS (SELECT z FROM raw.ub)"
            " SELECT a AS v FROM fresh UNION ALL SELECT z FROM b EXCEPT SELECT c FROM raw.uc"
        ],
        {"v": ["ua.a", "ub.z"]},
    ),
    "merged": (
        [
            "MERGE INTO cur.merged t USING (SELECT k, n AS m FROM raw.m) s ON t.k = s.k "
            "WHEN MATCHED THEN UPDATE SET t.total = t.total + s.m, seen = greatest(s.k, s.m) "
            "WHEN NOT MATCHED THEN INSERT (k, total) VALUES (s.k, coalesce(s.m, 0))"
        ],
        {"k": ["m.k"], "total": ["m.n"], "seen": ["m.k", "m.n"]},
    ),
    "circular": (
        [
            "INSERT INTO com.c1 SELECT a FROM raw.c",
            "MERGE INTO cur.circular t USING com.c1 s ON true WHEN NOT MATCHED THEN INSERT *",
            "INSERT INTO com.c1 SELECT * FROM cur.circular",
        ],
        {"a": ["c.a"]},
    ),
    "long": (
        [
            "INSERT INTO cur.long VALUES "
            + ", ".join(f"({n}, 'x')" for n in range(50_000)),
            "insert " + "word " * 50_000,
            "INSERT INTO cur.long SELECT a, count(*) n FROM raw.l WHERE a IN (1, 2) GROUP BY a",
        ],
        {"a": ["l.a"]},
    ),
    "swapped": (
        [
            "create table cur.swapped (a int, m map<string, array<int>>, b decimal(9, 2))",
            "insert into cur.swapped select b, null, a from raw.d",
        ],
        {"a": ["d.b"], "b": ["d.a"]},
    ),
    "unqualified": (
        [
            "create table raw.buyers (id bigint, name string) using parquet",
            "create table cur.unqualified as select price, name from raw.o o join raw.buyers c",
        ],
        {"price": ["o.price"], "name": ["buyers.name"]},
    ),
    "keywords": (
        [
            "create table cur.keywords as select extract(year from a) y, b + interval 1 day AS z, "
            "sum(v) over (order by a desc nulls last rows between unbounded preceding and current "
            "row) w, date '2024-01-01' since, year * 1e3 + day both, a is not null from raw.d"
        ],
        {"y": ["d.a"], "z": ["d.b"], "w": ["d.v", "d.a"], "both": ["d.year", "d.day"]}
        | {"_c5": ["d.a"]},
    ),
    "scalar": (
        [
            "create table cur.scalar as select (select max(v) from raw.d) as m from raw.o"
        ],
        {"m": ["d.v"]},
    ),
    "exploded": (
        [
            "create table cur.exploded as select tag from raw.d lateral view explode(tags) t as tag"
        ],
        {"tag": ["d.tags"]},
    ),
    "omitted": (
        [
            "create table cur.omitted as select * except (secret, year, day, v, tags) from raw.d"
        ],
        {"a": ["d.a"], "b": ["d.b"]},
    ),
    "updated": (
        [
            "insert into cur.updated (a) select price from raw.o",
            "update cur.updated t set b = t.a + 1 where a > 0",
        ],
        {"a": ["o.price"], "b": ["o.price"]},
    ),
    "drifted": (
        [
            "insert into cur.drifted select price, dropped from raw.o",
            "insert into cur.drifted (a, gone) select id, price from raw.o",
            "insert into cur.drifted (a) select id, price from raw.o",
        ],
        {"a": ["o.price", "o.id", None], "b": [None]},
    ),
    "unlisted": (
        ["insert into cur.unlisted select * from raw.unlisted"],
        {"*": [None]},
    ),
    "constant": (
        ["INSERT INTO cur.constant VALUES (1, 'x')", "insert into ((", None, ""],
        {},
    ),
}


@pytest.fixture(scope="module")
def traced(frame):
    finished_rows = [
        ("FINISHED", sql) for sql_texts, _ in CASES.values() for sql in sql_texts
    ]
    failed_row = ("ERROR", "INSERT INTO cur.constant SELECT a FROM raw.never")
    catalog_rows = [
        (table, *col)
        for table, names in CATALOG.items()
        for col in enumerate(names.split())
    ]
    catalog_df = frame(
        "table_name string, position int, column_name string", *catalog_rows
    )
    statements_df = frame("status string, sql_text string", *finished_rows, failed_row)
    return trace_columns(statements_df, catalog_df).collect()


@pytest.mark.parametrize("table", CASES)
def test_traces_columns_to_raw_sources(traced, table):
    actual = [
        (
            row.cur_column,
            f"{row.raw_table}.{row.raw_column}" if row.resolved else "raw.None",
        )
        for row in traced
        if row.cur_table == f"cur.{table}"
    ]
    _, lineage = CASES[table]
    expected = [
        (name, f"raw.{source}")
        for name, sources in lineage.items()
        for source in sources
    ]
    assert sorted(actual) == sorted(expected)


def test_column_lineage_is_subset_of_table_lineage(spark, data_dir):
    inputs = (
        load(spark, data_dir, name) for name in ("sql_statements", "table_columns")
    )
    table_pairs_df = (
        trace_columns(*inputs).filter("resolved").select("raw_table", "cur_table")
    )
    assert not table_pairs_df.isEmpty()
    assert table_pairs_df.subtract(
        table_downstream(spark, data_dir).drop("hops")
    ).isEmpty()
