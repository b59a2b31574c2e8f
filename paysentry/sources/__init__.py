"""Readers and writers: input tables, the message stream, the decision table,
CSV exports, dead letters and published messages."""
