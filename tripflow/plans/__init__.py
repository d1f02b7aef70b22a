"""Jobs over stored or raw tables: each composes sources, operators and sinks."""
