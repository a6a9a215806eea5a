"""Table names: dotted full names and the two table-family rules.

The log side and the catalog side deliberately use different family rules,
as the audit has always done: the log rule cuts everything from the first
underscore followed by a digit (so ``sales_2023`` becomes ``sales``), while the
catalog rule only removes underscore-plus-eight-digit date suffixes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Log side: a numeric suffix and everything after it, or a wildcard suffix.
LOG_FAMILY_PATTERN = r"_[0-9]{1,10}.*|_\*"
# Catalog side: every underscore followed by an eight-digit date.
DATE_SUFFIX_PATTERN = r"_[0-9]{8}"


def qualified_name(project: Column, dataset: Column, table: Column) -> Column:
    """``project.dataset.table``; null if any part is null (never skips a part)."""
    return F.concat(project, F.lit("."), dataset, F.lit("."), table)


def log_table_family(table_id: Column) -> Column:
    """Family of a table name as written in the job log."""
    return F.regexp_replace(table_id, LOG_FAMILY_PATTERN, "")


def strip_date_suffix(name: Column) -> Column:
    """Remove every ``_YYYYMMDD`` from a catalog name (or a dotted name)."""
    return F.regexp_replace(name, DATE_SUFFIX_PATTERN, "")
