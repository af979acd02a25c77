"""Schema-agnostic DataFrame operators."""
