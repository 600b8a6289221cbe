"""Batch jobs that read input, run the operators and write the results. Invoked from the CLI."""
