"""Readers and writers of the stored inputs and outputs: laboratory files, credit exports,
digit images (flat rows and IDX files), saved models and run reports."""
