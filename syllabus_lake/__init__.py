"""Curriculum warehouse on Spark.

Raw curriculum tables (plan records, plan headers, unit lists, markup, assessment
tools, online courses, review state, discipline detail, taught disciplines and
state captures) are validated into a staging layer, normalised into dimensions,
entities and bridges, and summarised into marts, audits and dashboard
indicators.  Every transform is a function from Spark DataFrames to a Spark
DataFrame; I/O happens only in ``sources`` and ``operators.sinks``.
"""

__all__ = ["session", "functions", "sources", "operators", "plans", "streaming", "runs"]
