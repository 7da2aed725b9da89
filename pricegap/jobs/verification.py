"""Value-level reconciliation of the stored catalog against its source exports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pricegap.operators.integrity import (
    referenced_files,
    content_differences,
    summarize_content_differences,
)
from pricegap.session import checkpoint
from pricegap.sources.tables import CATALOG_DIFFERENCES, EXPORT_ROWS, PRODUCTS, VARIANTS
from pricegap.sources.warehouse import Warehouse

# A catalog usually comes from only a few exports. Use an IN filter for up to this many files, and a semi join for more.
_MAX_LISTED_FILES = 100


@dataclass(frozen=True)
class ContentReport:
    """``verdicts`` has one row per checked export, and ``differences`` one per mismatched product or variant."""

    verdicts: DataFrame
    differences: DataFrame


def check_content(warehouse: Warehouse, file_name: str | None = None) -> ContentReport:
    """Compare the catalog with every export its variants reference, or only ``file_name``, and store the differences.

    This detects mismatches that row counts miss, such as a re-downloaded export with different prices. The catalog is
    not modified.
    """
    raw, (products, variants) = warehouse.read(EXPORT_ROWS), warehouse.read_together(
        PRODUCTS, VARIANTS
    )
    files = checkpoint(
        referenced_files(
            raw.filter(col("file_name") == file_name) if file_name else raw, variants
        )
    )
    file_names = [file.file_name for file in files.take(_MAX_LISTED_FILES + 1)]

    def filter_by_files(df: DataFrame) -> DataFrame:
        if len(file_names) > _MAX_LISTED_FILES:
            return df.join(files, "file_name", "semi")
        return df.filter(col("file_name").isin(file_names))

    warehouse.replace(
        {
            CATALOG_DIFFERENCES: content_differences(
                *map(filter_by_files, (raw, products, variants))
            )
        }
    )
    differences = warehouse.read(CATALOG_DIFFERENCES)
    return ContentReport(summarize_content_differences(files, differences), differences)
