"""Generate small synthetic test datasets in which edge cases are frequent.

Values are drawn from small sets, so that ties, duplicates, nulls and boundary values occur often.
Line numbers and timestamps cross the block boundaries that operators use to split large groups.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tarnhouse.sources.datasets import SCHEMAS
from tarnhouse.sources.literals import as_schema

ALL_SCHEMAS = SCHEMAS | {
    "documents": "doc_id bigint, text string, lang string",
    "orders": "o_orderkey bigint, o_custkey bigint, o_totalprice double",
    "customer": "c_custkey bigint, c_nationkey int, c_mktsegment string",
    "nation": "n_nationkey int, n_name string",
    "lineitem": "l_orderkey bigint, l_discount double",
}

START = datetime(2024, 3, 9, 22)
START_MS = int(START.replace(tzinfo=UTC).timestamp() * 1000)
APPS = ["app_1", "app_2", "app_3"]
HOSTS = ["h1", "h2", "H1"]
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "😀",
    "￮",
    "a,b",
    "a\nb",
    "a\r",
    r"\N",
    '"',
    "\\",
]
REGIONS = [None, "", "1", "1", "01", " 1", "2", r"\N", "3,4"]
TOKENS = [
    "The",
    "the",
    "it's",
    "a",
    "B",
    "naïve",
    "Über",
    "9a",
    '"x"',
    "",
    "q\tr",
    "a b",
    "K",
]


class EdgeCaseData:
    """Test data generator. Each public method returns the rows of the dataset with that name."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def book_lines(self):
        lines = [
            (book, n, self._prose())
            for book in range(4)
            for n in self._line_numbers(40)
        ]
        return [*lines, (8, 1, None), (9, 1, "9 ..."), (10, 1, "solitary")]

    def documents(self):
        return [(n, self._prose(), self._pick("en", "EN", None)) for n in range(60)]

    def region_rows(self):
        rows = [
            (self._pick(*REGIONS), self._pick(*TEXTS), self._pick(2, 3, 9))
            for _ in range(80)
        ]
        return self._repeated(
            [*rows, ("1", "first", 1), (None, None, 0), ("1", None, -1)]
        )

    def employees(self):
        return [(n, *self._person()) for n in range(-3, 60)]

    def employee_changes(self):
        return self._repeated(
            (
                change_id,
                self._pick(None, 7, 7, self.random.randrange(40, 80)),
                self._pick("I", "U", "U", "D", "u", "", None),
                *self._person(departments=[None, "a", "A"], regions=[None, "1"]),
                self._pick(*TEXTS),
                self._time(hours=6, steps=8),
                self._time(hours=-23, steps=5),
            )
            for change_id in range(300)
        )

    def employee_lines(self):
        numbers = [
            "1",
            "+2",
            " 3\t",
            "-0",
            "007",
            "4.0",
            "4e1",
            "",
            r"\N",
            "٣",
            "\x0b5",
            "9" * 12,
        ]
        texts = [text for text in TEXTS if text is not None and text.isprintable()]

        def make_line():
            ids = [*numbers, "9" * 19, str(-(2**63))]
            fields = [
                self._pick(*values)
                for values in (ids, texts, texts, numbers, texts, texts)
            ]
            return ",".join(fields[: self._pick(5, 5, 5, 5, 0, 1, 4, 6)])

        return [(path, n, make_line()) for path in "ab" for n in range(1, 150)]

    def event_log_lines(self):
        rows = [
            (
                app,
                f"{app}/{part}",
                n,
                self._damaged(self._event()),
                self._time(hours=30, steps=3),
            )
            for app in APPS
            for part in range(2)
            for n in self._line_numbers(250)
        ]
        single_line_logs = [
            ("app_cut", "app_cut", 3, '{"Event":', START),
            ("app_new", "new", 1, "{}", START),
        ]
        return self._repeated(rows + single_line_logs)

    def service_log_lines(self):
        return self._repeated(
            (
                f"{host}/{log_format}/{app}",
                host,
                log_format,
                app,
                n,
                self._log_line(log_format),
                self._arrival(),
            )
            for host in HOSTS
            for log_format in ("spark", "hadoop", "hive", "other")
            for app in (None, "app_1")
            for n in self._line_numbers(90)
        )

    def audit_log_lines(self):
        def make_line():
            day = self._pick("02-30", "03-01", "03-02", "03-07", "03-08", "03-10")
            fields = [
                f"allowed={self._pick('true', 'true', 'true', 'false', 'maybe')}",
                f"ugi={self._pick('ann (auth:SIMPLE)', 'bo via ann', 'cy', '')}",
                f"ip={self._pick('/192.0.2.1', '//x', '', '192.0.2.2')}",
                f"cmd={self._pick('open', 'open', 'Open', 'delete')}",
                f"src={self._pick(self._path(), self._path(), 'null', '', '/a=b c')}",
                f"dst={self._pick('null', '/é')}",
                "perm=null",
                "proto=rpc",
            ]
            message = "\t".join(fields[: self._pick(8, 8, 7, 6)])
            return f"2024-{day} 02:30:00,001 INFO FSNamesystem.audit: {message}"

        return self._repeated(
            ("audit.log", n, make_line(), START) for n in range(1, 400)
        )

    def file_listing(self):
        listing = []
        for path in sorted(
            {self._path() for _ in range(250)} | {"bare", "/top.jar", "//twice"}
        ):
            size = self._pick(0, 1, 1, 70_000, 2**27, 2**27 + 1)
            file_status = self._pick(
                (True, 0, 0), *[(False, size, self._pick(1, 3))] * 5
            )
            listing.append(
                (
                    path,
                    *file_status,
                    self._pick("ann", None),
                    self._time(hours=1, steps=9),
                )
            )
        return listing

    mirror_listing = file_listing

    def sql_statements(self):
        def make_statement(statement_id):
            submitted_at = self._time(hours=0.25, steps=120) + self._pick(
                0, 0, 1
            ) * timedelta(0, 0, 1)
            return (
                statement_id,
                self._pick("ann", "Ann", "bo", None),
                submitted_at,
                self._pick(
                    None, datetime(2024, 3, 8), datetime(2024, 3, 7), self._time(1, 40)
                ),
                self._pick("FINISHED", "FINISHED", "ERROR", "finished", None),
                self._sql(),
                submitted_at
                + timedelta(
                    hours=self._pick(0, 24, 25 if submitted_at.day == 9 else 1)
                ),
            )

        return self._repeated(map(make_statement, range(200)))

    def transform_statements(self):
        return self.sql_statements()

    def table_columns(self):
        tables = [f"{layer}.{name}" for layer in ("raw", "com", "cur") for name in "ab"]
        return [
            (table, position, "idx"[:position], "int")
            for table in tables
            for position in (1, 2)
        ]

    def aggregated_log_lines(self):
        marker_lines = [
            "Container: container_17_0007_01_000002 on h1_8041",
            "Container: container_e03_17_08_02_000001 on my_host:1:45454",
            "Container: container_17_0007_01 on h1_8041",
            "Container: container_17_0007_01_000002 on h1_8041 ",
            *(
                "LogType:stderr",
                "LogType:",
                "End of LogType:stderr.Still running",
                " LogContents:",
            ),
            *["LogContents:"] * 3,
        ]
        return self._repeated(
            (
                app,
                line_number,
                self._pick(*marker_lines, "", "text", "é"),
                self._time(hours=1, steps=5),
            )
            for app in APPS
            for line_number in self._line_numbers(150)
        )

    def orders(self):
        prices = [
            None,
            float("nan"),
            float("inf"),
            1e15,
            -1e15,
            0.005,
            1.005,
            -2.675,
            9e14,
            10.0,
        ]
        return [
            (n, self._pick(None, *range(45)), self._pick(*prices)) for n in range(200)
        ]

    def customer(self):
        return [
            (n, self._pick(None, 0, 0, 0, 1, 5), self._pick("A", None))
            for n in range(40)
        ]

    def nation(self):
        return [(0, "North"), (1, "South"), (2, "Unvisited")]

    def lineitem(self):
        return [
            (self.random.randrange(220), self._pick(None, 0.05, 0.1))
            for _ in range(300)
        ]

    def _pick(self, *values):
        return self.random.choice(values)

    def _repeated(self, rows):
        rows = list(rows)
        rows += self.random.choices(rows, k=len(rows) // 4)
        self.random.shuffle(rows)
        return rows

    def _line_numbers(self, count):
        boundary_numbers = [
            block * 2**16 + n for block in (0, 1, 2, 5) for n in range(-60, 60)
        ]
        return self.random.sample([n for n in boundary_numbers if n > 0], count)

    def _time(self, hours, steps):
        return START + timedelta(hours=hours) * self.random.randrange(steps)

    def _arrival(self):
        return self._time(hours=1 / 6, steps=200)

    def _prose(self):
        tokens = self.random.choices(TOKENS, k=self._pick(0, 1, 2, 9))
        text = "".join(
            token + self._pick(" ", " ", "\n", "\r", "\r\n") for token in tokens
        )
        return self._pick(None, text, text, text.strip())

    def _person(self, departments=TEXTS, regions=REGIONS):
        age = self._pick(None, -1, 0, 17, 18, 29, 30, 120, 121, 2**31 - 1)
        return self._pick(*TEXTS), self._pick(*departments), age, self._pick(*regions)

    def _path(self):
        folder = self._pick(
            "/user/hive/warehouse/raw.db", "/user/hive/warehouse/.db", "/a", "/a_b"
        )
        names = ["t", "u%", "_SUCCESS", ".crc", "x.jar", "x.JAR", "é [1]"]
        return "/".join([folder, *self.random.choices(names, k=self._pick(1, 2, 2, 3))])

    def _sql(self):
        source_index = self.random.randrange(40)
        target, source = (
            f"com.t{n}"
            for n in (source_index + self._pick(1, 1, 1, 2, 3, 0, -1), source_index)
        )
        return self._pick(
            f"INSERT INTO {target} SELECT * FROM {source} a JOIN\n\traw.codes b, raw.unseen",
            f"-- from cur.old\nmerge into {target} using {source} on 1 -- join cur.old",
            f"create table {target} as select * from({source}) join {source} join raw.a.b",
            f"select * from {source} join {target}",
            f"insert from {source}",
            None,
            "",
        )

    def _some_of(self, fields):
        return {
            name: value for name, value in fields.items() if self.random.random() < 0.92
        }

    def _event(self):
        def random_time_ms():
            return START_MS + self._pick(
                5_000, 300_000, 3_600_000
            ) * self.random.randrange(8)

        def random_metric():
            return self._pick(0, 1, 2, 3, 65_535, 65_536, 900_000)

        def random_stage_ids():
            return self.random.choices(range(14), k=self._pick(0, 1, 3))

        sample_fields = self._some_of
        pick = self._pick
        randrange = self.random.randrange
        executor = {"Timestamp": random_time_ms(), "Executor ID": str(randrange(25))}
        task = {
            "Stage ID": randrange(4),
            "Stage Attempt ID": randrange(2),
            "Task Info": sample_fields(
                {
                    "Task ID": randrange(120),
                    "Attempt": randrange(2),
                    "Locality": "NODE_LOCAL",
                    "Launch Time": random_time_ms(),
                    "Finish Time": pick(0, random_time_ms(), random_time_ms()),
                    "Executor ID": str(randrange(30)),
                    "Host": pick(*HOSTS),
                    "Failed": pick(True, False),
                }
            ),
        }
        metrics = {
            "Executor Run Time": random_metric(),
            "JVM GC Time": random_metric(),
            "Disk Bytes Spilled": random_metric(),
            "Shuffle Read Metrics": sample_fields(
                {
                    "Remote Bytes Read": random_metric(),
                    "Local Bytes Read": random_metric(),
                }
            ),
            "Shuffle Write Metrics": {"Shuffle Bytes Written": random_metric()},
            "Input Metrics": {"Bytes Read": random_metric()},
        }
        reason = {
            "Reason": pick("Success", "Success", "Lost"),
            "Class Name": pick("E", None),
        }
        properties = {
            "spark.scheduler.pool": pick("a", "A", "", "default"),
            "spark.sql.execution.id": pick("1", "2", "3", "01", "x"),
        }
        stage = {"Stage ID": randrange(14), "Parent IDs": random_stage_ids()}
        times = {
            "Submission Time": random_time_ms(),
            "Completion Time": random_time_ms(),
        }
        execution = {"executionId": randrange(6), "time": random_time_ms()}
        payloads = {
            "ApplicationStart": {
                "App Name": pick(*TEXTS),
                "User": pick(*TEXTS),
                **executor,
            },
            "ApplicationEnd": {"Timestamp": random_time_ms()},
            "ExecutorAdded": {**executor, "Executor Info": {"Host": pick(*HOSTS)}},
            "ExecutorRemoved": {**executor, "Removed Reason": pick(*TEXTS)},
            "JobStart": {
                **times,
                "Job ID": randrange(30),
                "Stage IDs": random_stage_ids(),
                "Properties": sample_fields(properties),
            },
            "JobEnd": {
                **times,
                "Job ID": randrange(30),
                "Job Result": {
                    "Result": pick("JobSucceeded", "JobSucceeded", "JobFailed")
                },
            },
            "StageCompleted": {"Stage Info": sample_fields({**stage, **times})},
            "TaskStart": task,
            "TaskEnd": {
                **task,
                "Task End Reason": sample_fields(reason),
                "Task Metrics": sample_fields(metrics),
            },
            "SQLExecutionStart": {
                **execution,
                "description": pick("SparkListenerTaskEnd", *TEXTS),
            },
            "SQLExecutionEnd": execution,
        }
        event_type = pick(*payloads, "TaskEnd", "TaskEnd", "TaskEnd")
        package = (
            "org.apache.spark.sql.execution.ui." if event_type.startswith("SQL") else ""
        )
        event = sample_fields(
            {"Event": f"{package}SparkListener{event_type}", **payloads[event_type]}
        )
        spark_json_options = {"separators": (",", ":")}
        return json.dumps(
            event, **pick(spark_json_options, spark_json_options, {"sort_keys": True})
        )

    def _damaged(self, line):
        if self.random.random() < 0.85:
            return line
        split_index = self.random.randrange(len(line))
        return self._pick(
            line[:split_index],
            line[split_index:],
            line[:-1],
            line + line,
            f"{line},{line}",
            f"[{line}]",
            f" {line} ",
            line.replace('"', "'"),
            line.replace("Listener", rf"\u{ord('L'):04x}istener"),
            "null",
            "",
        )

    def _log_line(self, log_format):
        if self.random.random() < 0.35:
            return self._pick(
                "",
                "\tat a.B.c(B.java:1)",
                "a.OuterException: no",
                "Caused by: b.Inner$Error",
                "Caused by: Exception: x",
                "a.OuterException in text",
                " a.IndentedError",
            )
        step = timedelta(seconds=self._pick(5, 300, 300, 10_800))
        logged_at = START + step * self.random.randrange(10)
        line_format = self._pick(
            log_format, log_format, log_format, log_format, "spark", "hive"
        )
        time_format = (
            "%y/%m/%d %H:%M:%S" if line_format == "spark" else "%Y-%m-%d %H:%M:%S,000"
        )
        timestamp = logged_at.strftime(time_format)
        timestamp = self._pick(
            timestamp,
            timestamp,
            timestamp.replace(",000", ",001"),
            timestamp.replace(" ", "T"),
        )
        timestamp = self._pick(
            *[timestamp] * 9, timestamp.replace("3-10", "2-30").replace("3/10", "2/30")
        )
        level = self._pick("INFO", " WARN", "ERROR", "ERROR", "FATAL", "warn")
        thread = (
            self._pick("[main] ", "[] ", "[a: [b] ") if line_format == "hive" else ""
        )
        summary = (
            f"appId=a{self.random.randrange(30)},name=x\\,user=no,user={self._pick('u', 'v\\,w')},"
            f"user=second,{self._pick('queue=q', 'queue=', 'queue')},finalStatus=SUCCEEDED,"
            f"memorySeconds={self._pick('5', 'N/A', '1' * 16, '-1')},vcoreSeconds=1\\2"
        )
        message = self._pick(
            "a.B: disk 12 of 3: full",
            "a.B: ",
            "a.C:  é ٣ ",
            "[x]: ERROR a: b",
            "a.C:",
            f"rm$ApplicationSummary: {summary}",
            "rm$ApplicationSummary: user=u",
        )
        return f"{timestamp} {level} {thread}{message}"


def write_data_folder(folder: Path, seed: int | None) -> str:
    """Write every dataset to ``folder`` as Parquet. The datasets are empty if ``seed`` is None."""
    for name, ddl in ALL_SCHEMAS.items():
        schema = to_arrow_schema(as_schema(ddl))
        rows = [] if seed is None else getattr(EdgeCaseData(seed + len(name)), name)()
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)
