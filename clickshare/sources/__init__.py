"""Readers and writers: raw text logs, stored counts, totals and reports."""
