"""CSV, workbook and Parquet readers for single files, directories and upload tables."""
