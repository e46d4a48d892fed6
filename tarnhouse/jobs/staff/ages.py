"""Summary statistics for the staff table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.operators import quantiles
from tarnhouse.operators.profile import profile_columns
from tarnhouse.operators.ranking import PREVIEW_ROWS, preview
from tarnhouse.sources.datasets import dataset_path, load
from tarnhouse.sources.literals import inline_table, create_literal_df
from tarnhouse.sources.parquet import read_folder, overwrite_folder
from tarnhouse.workspace import new_folder_path

PEOPLE_SCHEMA = "name string, department string, age int"

BAND_SCHEMA = "band_id int, band string, low int, high int"
AGE_BANDS = (
    (1, "minor", 1, 17),
    (2, "early", 18, 29),
    (3, "middle", 30, 49),
    (4, "late", 50, 120),
)
UNKNOWN_BAND = (0, "unknown")


def compute_mean_ages(employees: DataFrame, group_col: str = "department") -> DataFrame:
    """Return the mean age per ``group_col`` as ``avg_age``, ignoring null ages."""
    return employees.groupBy(group_col).agg(F.avg("age").alias("avg_age"))


def export_department_ages(
    spark: SparkSession, source_path: str, folder: str, preview_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Overwrite ``folder`` with the mean age per department and return the result.

    Prints the first ``preview_rows`` rows of the input and of the result; 0 disables the preview.
    """
    employees = read_folder(spark, source_path, PEOPLE_SCHEMA)
    mean_ages = overwrite_folder(compute_mean_ages(employees), folder)
    if preview_rows:
        employees.show(preview_rows)
        mean_ages.show(preview_rows)
    return mean_ages


def summarize_bands(employees: DataFrame, bands: DataFrame) -> DataFrame:
    """Return the headcount and mean age per age band, including empty bands.

    Null or unmatched ages go into an extra ``unknown`` band. Employees are pre-aggregated by age
    and each band is exploded into one row per age, so the lookup is a small equi-join.
    """
    band_cols = ["band_id", "band"]
    exploded_age = F.explode(F.sequence("low", "high")).alias("value")
    band_lookup = bands.filter("low <= high").select(*band_cols, exploded_age)
    banded_ages = (
        quantiles.histogram(employees, [], "age")
        .join(band_lookup, "value", "left")
        .fillna(dict(zip(band_cols, UNKNOWN_BAND, strict=True)))
    )
    all_bands = bands.select(*band_cols).union(
        inline_table(bands.sparkSession, [UNKNOWN_BAND], band_cols)
    )
    return (
        banded_ages.unionByName(all_bands, allowMissingColumns=True)
        .groupBy(*band_cols)
        .agg(
            quantiles.row_count().alias("employees"), quantiles.mean().alias("avg_age")
        )
    )


def build_age_cube(employees: DataFrame) -> DataFrame:
    """Compute headcount, mean age and exact median age by department and region, with subtotals.

    ``level`` distinguishes nulls in subtotal rows from null departments or regions in the data.
    """
    levels = F.lit(["both", "department", "region", "total"])
    level = F.get(levels, F.grouping("department") * 2 + F.grouping("region_id"))
    grouping_sets = (["department", "region_id"], ["department"], ["region_id"], [])
    age_counts = (
        quantiles.histogram(employees, grouping_sets[0], "age")
        .groupingSets(
            [[*keys, "value"] for keys in grouping_sets], *grouping_sets[0], "value"
        )
        .agg(level.alias("level"), F.sum("frequency").alias("frequency"))
    )
    group_cols = ["level", "department", "region_id"]
    return quantiles.summarize(
        quantiles.rank_values(age_counts, group_cols, in_blocks=False),
        group_cols,
        employees=quantiles.row_count(),
        avg_age=quantiles.mean(),
        median_age=quantiles.median(),
    )


def department_age_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the mean age per department as Parquet and return it."""
    source_path = dataset_path(data_dir, "employees")
    return export_department_ages(
        spark, source_path, new_folder_path(spark, "department-ages")
    )


def literal_band_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize employees by age band."""
    bands = create_literal_df(spark, AGE_BANDS, BAND_SCHEMA)
    return summarize_bands(load(spark, data_dir, "employees"), bands)


def department_age_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employee age statistics by department and region, with all subtotals."""
    return build_age_cube(load(spark, data_dir, "employees"))


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 20 arbitrary rows of the staff table."""
    return preview(load(spark, data_dir, "employees"))


def column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the staff table."""
    return profile_columns(load(spark, data_dir, "employees"))
