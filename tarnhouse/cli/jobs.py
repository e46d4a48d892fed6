"""Commands for the batch jobs."""

import inspect

from pyspark.sql import DataFrame, SparkSession

from tarnhouse import plans, streaming
from tarnhouse.cli.commands import EMPLOYEES_ARG, Argument, CommandGroup
from tarnhouse.errors import TarnhouseError
from tarnhouse.functions.words import ASCII_WORD
from tarnhouse.jobs import (
    events,
    lineage,
    logs,
    models,
    staff,
    storage,
    text,
    warehouse,
)
from tarnhouse.jobs.events.applications import write_event_table
from tarnhouse.jobs.logs.containers import land_container_logs
from tarnhouse.jobs.logs.entries import write_log_table
from tarnhouse.jobs.models import failure_risk, run_time
from tarnhouse.jobs.staff.ages import export_department_ages
from tarnhouse.jobs.storage.inventory import summarize_folder
from tarnhouse.jobs.storage.mirrors import COMPARISON_MODES, sync_dataset
from tarnhouse.jobs.text.frequency import top_words_in_folder
from tarnhouse.session import configure_shuffle_partitions
from tarnhouse.sources import filesystem
from tarnhouse.sources.event_logs import load_event_lines, read_event_log_folder
from tarnhouse.sources.landing import READERS, land_dataset
from tarnhouse.sources.parquet import check_no_overlap, overwrite_folder
from tarnhouse.sources.service_logs import LAYOUTS, read_service_log_folder
from tarnhouse.sources.text import read_numbered_lines

_JOB_PACKAGES = (
    text,
    staff,
    warehouse,
    plans,
    events,
    logs,
    storage,
    lineage,
    models,
    streaming,
)
JOBS = {
    name: getattr(package, name)
    for package in _JOB_PACKAGES
    for name in package.__all__
}

TRAINERS = {
    "run-time": run_time.model_run_times,
    "failure-risk": failure_risk.model_failure_risk,
}
SCORERS = {"run-time": run_time.apply_model, "failure-risk": failure_risk.apply_model}

_DATA_DIR = Argument("data_dir", "a data folder, with one <name>.parquet per dataset")
_OUTPUT = Argument("output", "the Parquet folder to replace")
_OPTIONAL_OUTPUT = Argument("--output", "a Parquet folder to replace with the result")
_MODEL = Argument("model", "what is predicted for each task", choices=TRAINERS)

_FILES_OF_DATASETS = """\
book_lines                    one text file per book
employee_lines                the files of the delimited staff export
event_log_lines               a spark.eventLog.dir
service_log_lines             daemon and container logs, in one subfolder per host
audit_log_lines               the file system's audit logs
file_listing, mirror_listing  the saved output of hdfs dfs -ls -R
"""

commands = CommandGroup()


@commands.add(
    Argument("job", "one of those below", choices=JOBS, metavar="job"),
    _DATA_DIR,
    _OPTIONAL_OUTPUT,
    epilog="\n".join(f"{name}: {inspect.getdoc(job)}" for name, job in JOBS.items()),
)
def run(
    spark: SparkSession, job: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a job on the datasets in a data directory and optionally save its result as Parquet."""
    _prepare_job(spark, data_dir, output)
    return _save_if_requested(JOBS[job](spark, data_dir), output)


@commands.add(
    Argument("dataset", "one of those below", choices=READERS, metavar="dataset"),
    Argument("folder", "the files to read"),
    _DATA_DIR,
    epilog=_FILES_OF_DATASETS,
)
def land(spark: SparkSession, dataset: str, folder: str, data_dir: str) -> DataFrame:
    """Ingest a directory of logs, books or file listings as an input dataset for the jobs."""
    configure_shuffle_partitions(spark, folder)
    return land_dataset(spark, dataset, folder, data_dir)


@commands.add(
    Argument("folder", "the output of yarn logs, one file per application"), _DATA_DIR
)
def land_containers(spark: SparkSession, folder: str, data_dir: str) -> DataFrame:
    """Split aggregated YARN logs by container and ingest them as the service log dataset."""
    check_no_overlap(spark, folder, data_dir)
    configure_shuffle_partitions(spark, folder)
    return land_container_logs(read_numbered_lines(spark, folder), data_dir)


@commands.add(
    Argument("folder", "text files, at any depth"),
    Argument("-k", "how many words to show (default: 10)", type=int),
    Argument(
        "--pattern",
        f"the word at the start of a lower-case token (default: {ASCII_WORD})",
    ),
)
def words(
    spark: SparkSession, folder: str, k: int = 10, pattern: str = ASCII_WORD
) -> None:
    """Show the most frequent words in a directory of text files."""
    top_words_in_folder(spark, folder, k, pattern).show(k, truncate=False)


@commands.add(EMPLOYEES_ARG, _OUTPUT)
def department_ages(spark: SparkSession, employees: str, output: str) -> None:
    """Overwrite a Parquet directory with the mean age per department."""
    export_department_ages(spark, employees, output)


@commands.add(Argument("folder", "a spark.eventLog.dir"), _OUTPUT)
def scan_events(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Parse a directory of Spark event logs into a typed Parquet table."""
    check_no_overlap(spark, folder, output)
    configure_shuffle_partitions(spark, folder)
    return write_event_table(read_event_log_folder(spark, folder), output)


@commands.add(
    Argument("folder", "log files, at any depth"),
    Argument("layout", "the form of their entries", choices=LAYOUTS),
    _OUTPUT,
)
def scan_logs(spark: SparkSession, folder: str, layout: str, output: str) -> DataFrame:
    """Parse a directory of service logs into a typed Parquet table."""
    check_no_overlap(spark, folder, output)
    configure_shuffle_partitions(spark, folder)
    return write_log_table(read_service_log_folder(spark, folder, layout), output)


@commands.add(_MODEL, _DATA_DIR, Argument("folder", "a new folder for the model"))
def train(spark: SparkSession, model: str, data_dir: str, folder: str) -> None:
    """Train a model on the event logs in a data directory and report its holdout metrics."""
    configure_shuffle_partitions(spark, data_dir)
    TRAINERS[model](load_event_lines(spark, data_dir), folder)


@commands.add(
    _MODEL, _DATA_DIR, Argument("folder", "the trained model"), _OPTIONAL_OUTPUT
)
def score(
    spark: SparkSession,
    model: str,
    data_dir: str,
    folder: str,
    output: str | None = None,
) -> DataFrame:
    """Score the tasks in a data directory's event logs with a trained model."""
    _prepare_job(spark, data_dir, output)
    return _save_if_requested(
        SCORERS[model](load_event_lines(spark, data_dir), folder), output
    )


@commands.add(
    Argument("root", "the top of the tree"),
    Argument("--pattern", "count only the names that fit, such as *.jar"),
)
def inventory(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Count the files and bytes in each directory of a tree."""
    return summarize_folder(spark, root, pattern).orderBy("directory")


@commands.add(
    Argument("source", "a Parquet dataset"),
    Argument("target", "the folder of its copy"),
    Argument(
        "--compare",
        "how to tell that they differ (default: count)",
        choices=COMPARISON_MODES,
    ),
)
def sync(spark: SparkSession, source: str, target: str, compare: str = "count") -> None:
    """Mirror a Parquet dataset to a directory, writing only if the target is empty or differs."""
    configure_shuffle_partitions(spark, source)
    result = sync_dataset(spark.read.parquet(source), target, compare)
    print(result)
    if not result.in_sync:
        raise TarnhouseError(f"{target} is not in sync with {source}")


def _prepare_job(spark: SparkSession, data_dir: str, output: str | None) -> None:
    # Check all datasets for overlap: a result read from intermediate tables loses its lineage.
    if output:
        for dataset_path in filesystem.glob_paths(spark, data_dir, "*.parquet"):
            check_no_overlap(spark, dataset_path, output)
    configure_shuffle_partitions(spark, data_dir)


def _save_if_requested(result: DataFrame, output: str | None) -> DataFrame:
    return overwrite_folder(result, output) if output else result
