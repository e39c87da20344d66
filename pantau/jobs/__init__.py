"""Refresh jobs that publish the dashboard's tables into a TableStore.

Each job computes its new tables as lazy plans, validates what must be valid
before anything is written, and then publishes every output table exactly
once. ``run_*`` helpers run a job over tables stored under one folder, with a
fresh store for the outputs, and return the published table.
"""
