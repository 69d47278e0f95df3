"""The batch pipeline from raw extracts to published files, plus standalone jobs for each stage."""
