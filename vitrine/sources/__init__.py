"""Readers and writers: catalogue tables, headed CSV, JSON vector files, photo folders."""
