"""Batch entry points: each reads its input, applies a plan and writes tables or files."""
