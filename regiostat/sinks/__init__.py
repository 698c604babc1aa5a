"""Sinks: the versioned warehouse store, file exports, raw archive and the JDBC sink."""
