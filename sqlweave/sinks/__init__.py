"""Writers: views, console previews, files, delimited text, catalog tables and partition replacement."""
