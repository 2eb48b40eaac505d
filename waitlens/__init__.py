"""waitlens: Spark jobs that turn landed emergency-department wait-time extracts into
clean, checked, report-ready tables and dashboard measures."""

__version__ = "0.3.0"
