"""End-to-end batch jobs that read input paths, write results and produce reports."""
