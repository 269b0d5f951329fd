"""Every job function by name, as the command-line runner finds them in the plans modules."""

from tenantlens.__main__ import jobs as all_jobs

__all__ = ["all_jobs"]
