"""Input table lookup and schema validation."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from stayledger.filesystem import Location
from stayledger.functions.sql import literals
from stayledger.session import apply_runtime_settings

Tables = Mapping[str, DataFrame]

# Strings that represent null in spreadsheet and CSV exports.
NULL_TEXTS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


class UnusableInputError(ValueError):
    """Raised when an entire input cannot be processed, aborting the run before any output is written."""


class MissingColumnsError(UnusableInputError):
    """Raised when an input is missing required columns."""


class ParquetTables(dict):
    """A mapping of table names to DataFrames, each lazily loaded from a ``<name>.parquet`` file or directory."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__()
        self._spark = apply_runtime_settings(spark)
        self._folder = folder

    def locate(self, name: str) -> Location:
        location = Location(self._spark, f"{self._folder}/{name}.parquet")
        if not location.exists():
            raise FileNotFoundError(f"There is no table at {location.path}")
        return location

    def __missing__(self, name: str) -> DataFrame:
        return self.setdefault(name, self._spark.read.parquet(self.locate(name).path))


def require_columns(
    df: DataFrame, required_columns: Iterable[str], input_name: str
) -> None:
    """Raise if a required column is missing. The check runs while the plan is built, before any output is written."""
    missing_columns = sorted(set(required_columns) - set(df.columns))
    if missing_columns:
        raise MissingColumnsError(
            f"The {input_name} lack the columns {', '.join(missing_columns)}"
        )


def text_columns(df: DataFrame) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type == "string"]


def nullify_na_text(expr: str) -> str:
    """Return SQL that converts values in ``NULL_TEXTS`` to null and leaves all other values unchanged."""
    return f"if({expr} IN ({literals(NULL_TEXTS)}), NULL, {expr})"
