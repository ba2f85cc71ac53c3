"""Reading and writing data: files, text lines, file layouts, JDBC and catalog tables."""
