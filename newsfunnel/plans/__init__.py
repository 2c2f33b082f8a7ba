"""Composite reports built from the operators: overview, project report, scorecard."""
