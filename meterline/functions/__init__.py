"""Column expressions: time, ids, units and addresses.  All run inside the JVM."""
