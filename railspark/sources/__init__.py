"""Sources and sinks: raw text drops, ``.dat`` text and JDBC."""
