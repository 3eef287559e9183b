"""The metric jobs, one module per report."""
