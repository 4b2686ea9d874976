"""Readers and writers: named Parquet tables, CSV, text, LIBSVM, local frames."""
