"""Batch jobs that apply operators to the stored layers."""
