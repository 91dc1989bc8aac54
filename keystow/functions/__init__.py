"""Pure column expressions, with no I/O or shuffles."""
