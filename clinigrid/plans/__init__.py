"""The jobs a user runs: dataset conform jobs, workbook consolidation and reports."""
