"""Readers and writers for tables, delimited text, dump archives, workbooks and FASTA files."""
