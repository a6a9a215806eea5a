"""Column expressions shared by the audit's operators."""

from idlescope.functions.costs import annual_cost, monthly_cost, size_gb, validate_discount
from idlescope.functions.dates import age_cutoffs, age_days, days_before, epoch_millis_date, utc_date
from idlescope.functions.labels import (
    column_severity,
    last_run_or_sentinel,
    table_severity,
    table_type_label,
)
from idlescope.functions.mining import column_refs
from idlescope.functions.names import log_table_family, qualified_name, strip_date_suffix

__all__ = [
    "age_cutoffs", "age_days", "annual_cost", "column_refs", "column_severity", "days_before",
    "epoch_millis_date", "last_run_or_sentinel", "log_table_family", "monthly_cost",
    "qualified_name", "size_gb", "strip_date_suffix", "table_severity",
    "table_type_label", "utc_date", "validate_discount",
]
