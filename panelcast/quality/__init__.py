"""Data quality checks on the inputs, and audits of the transformations applied by a run."""
