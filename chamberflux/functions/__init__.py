"""Column-level building blocks: text, time formats and gas readings."""
