"""DataFrame operators of the audit, grouped by what they work on."""
