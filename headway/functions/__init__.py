"""Expressions shared by the operators: exact rounding, feed-text validation,
clock-time parsing, additive delay measures and delay scoring.  Most are built
as SQL expression text, which the JVM parses in one call."""
