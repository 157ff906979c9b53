"""One planner per strategy, plus orchestration of planning, execution and reporting.

A planner takes a catalog and settings and returns a :class:`~lakeshift.plans.plan.Plan`. All tables
are planned together using joins and column expressions rather than a per-table loop.
"""
