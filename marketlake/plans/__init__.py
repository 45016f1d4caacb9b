"""Runnable jobs: they read table folders or DataFrames, write tables and report what they wrote."""
