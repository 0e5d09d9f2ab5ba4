"""Batch jobs. Each reads its input, writes under an output directory and is safe to rerun."""
