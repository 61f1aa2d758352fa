"""Sources and sinks: raw log lines, the access-point listing, inventories and output sinks."""
