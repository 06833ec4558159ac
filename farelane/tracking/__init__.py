"""Run tracking and model registry as tables: selection, curves, versions."""
