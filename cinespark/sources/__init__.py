"""Reading and writing: declared table schemas, CSV, JSON document collections, HTML pages."""
