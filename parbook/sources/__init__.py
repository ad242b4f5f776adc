"""Readers and writers: landed tables, CSV and sheet exports, workbooks, rate responses."""
