"""Jobs that inject a single defect class, to test its effect on a check or report in isolation.

Each returns the full table with a ``defects`` column. The affected rows are the same as when the
class is injected together with all the others using the same seed.
"""

from pyspark.sql import DataFrame, SparkSession

from cratewise.functions.draws import DEFAULT_SEED
from cratewise.operators.defects import inject_defects
from cratewise.plans.defects.classes import get_table_defects
from cratewise.plans.star import infer_scale
from cratewise.sources.dataset import Dataset
from cratewise.sources.schemas import CENTERS, PROMOTIONS, PURCHASES, SALES


def inject_defect_class(
    data: Dataset, table_name: str, defect_name: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the table with the given defect class injected."""
    df = data.table(table_name)
    defects_by_name = {
        defect.name: defect
        for defect in get_table_defects(table_name, infer_scale(df, table_name))
    }
    return inject_defects(df, [defects_by_name[defect_name]], seed, table_name).table


def plant_null_dates(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Set the date of some sales reports to null."""
    return inject_defect_class(Dataset(spark, data_dir), SALES, "null_date", seed)


def plant_orphan_regions(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign an unconfigured region and a placeholder outlet to some purchases."""
    return inject_defect_class(
        Dataset(spark, data_dir), PURCHASES, "orphan_region", seed
    )


def plant_duplicate_ids(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Overwrite the ID of some centers with another center's ID."""
    return inject_defect_class(Dataset(spark, data_dir), CENTERS, "duplicate_id", seed)


def plant_lower_case_brands(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Lowercase the brand of some purchases."""
    return inject_defect_class(Dataset(spark, data_dir), PURCHASES, "wrong_case", seed)


def plant_unknown_centers(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign distinct, nonexistent center IDs to some purchases."""
    return inject_defect_class(
        Dataset(spark, data_dir), PURCHASES, "unknown_center", seed
    )


def plant_raised_fill_rates(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Increase the fill rate of some sales reports, usually to above 1."""
    return inject_defect_class(Dataset(spark, data_dir), SALES, "bad_fill_rate", seed)


def plant_inverted_periods(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Make some promotions end before they start."""
    return inject_defect_class(
        Dataset(spark, data_dir), PROMOTIONS, "inverted_period", seed
    )
