"""Relational operators of the metering model: workspaces, periods, attribution, usage."""
