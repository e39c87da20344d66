"""Report plans: chart breakdowns, dashboard totals, the province map and data
quality checks. Each plan maps input DataFrames to a result DataFrame."""
