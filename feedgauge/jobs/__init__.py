"""Batch jobs that read events and write tables. Each can be rerun or resumed safely."""
