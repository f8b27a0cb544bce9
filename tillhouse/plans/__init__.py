"""Batch jobs that write tables: loading and correcting bronze, and building gold."""
