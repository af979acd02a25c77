"""Command-line interface. Commands map to job entry points, and options to job parameters."""

from dayloom.cli.commands import COMMANDS
from dayloom.cli.run import main

__all__ = ["COMMANDS", "main"]
