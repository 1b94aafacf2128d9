"""Inputs and outputs: tables and lookups, the shared-folder warehouse, export-file decoding, CSV and JDBC."""
