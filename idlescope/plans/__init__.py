"""Report plans, the audit entry point and runnable jobs."""
