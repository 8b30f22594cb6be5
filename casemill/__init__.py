"""Casemill: Spark jobs that turn service-desk complaint feeds into a warehouse and reports."""

__version__ = "0.1.0"
